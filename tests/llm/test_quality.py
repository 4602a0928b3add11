"""Tests for document quality filtering. The spam and boilerplate samples are synthetic."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, lit

from shoptrail.llm import queries
from shoptrail.llm.line_crf import LineCrf
from shoptrail.llm.quality import PRIOR_MODEL, assess_quality, fit_line_labeller
from shoptrail.llm.text_profile import profile_texts
from shoptrail.operators.lookup import create_dataframe
from tests.helpers import assert_same_rows, run_sql, to_sorted_tuples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_dicts,
    create_texts_df,
    words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PROSE_LINES = [
    "The council met on a wet evening to talk about the bridge, which has been closed since the spring.",
    "Why?",
    "Engineers say that its two middle piers have moved, and that a repair would take at least a year.",
]
SPAM_LINES = [
    "Home | News | Sport | Weather | Contact | Login",
    "BUY!! NOW!! CHEAP!! WATCHES!! FREE!! SHIPPING!! TODAY!!",
]


def compute_reference_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def score(model: LineCrf, features: np.ndarray, labels) -> float:
    return features @ model.weights @ labels + sum(
        model.transitions[pair] for pair in pairwise(labels)
    )


@pytest.fixture(scope="module")
def trained(spark, data_dir) -> LineCrf:
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    return fit_line_labeller(
        queries.read_corpus_table(spark, data_dir, "documents"),
        labels_df.filter("doc_id % 2 = 0"),
    )


def test_quality_verdicts_match_reference_sql(spark, data_dir):
    result = queries.quality_verdicts(spark, data_dir)
    assert_same_rows(
        result.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        run_sql(data_dir, queries.BASE_QUALITY_SQL),
    )
    assert result.filter("kept AND base_failed").isEmpty()


def test_drops_low_quality_and_keeps_clean_held_out_documents(spark, data_dir, trained):
    held_out_df = queries.read_corpus_table(spark, data_dir, "labels").filter(
        "doc_id % 2 = 1"
    )
    assessed_df = assess_quality(
        queries.read_corpus_table(spark, data_dir, "documents").join(
            held_out_df, "doc_id"
        ),
        trained,
    )
    retention_rates = dict(
        to_sorted_tuples(
            assessed_df.filter("NOT base_failed")
            .groupBy("quality")
            .agg(avg(col("kept").cast("int")))
        )
    )
    assert retention_rates[1] == 1 and retention_rates[0] < 0.1


@pytest.mark.parametrize("is_trained", [False, True])
def test_labels_lines_and_filters_documents_by_content_ratio(
    spark, trained, is_trained
):
    link_lines = [
        " | ".join(f"link{line_index}x{link_index}" for link_index in range(12))
        for line_index in range(4)
    ]
    docs = create_texts_df(
        spark,
        [
            "\n".join([SPAM_LINES[0], *PROSE_LINES, SPAM_LINES[1]]),
            "\n".join([*PROSE_LINES, *SPAM_LINES, *link_lines]),
        ],
    )
    rows = collect_sorted_dicts(
        assess_quality(docs, trained if is_trained else PRIOR_MODEL, with_content=True)
    )
    assert [
        (row["content"], row["n_boilerplate_lines"], row["kept"]) for row in rows
    ] == [
        ("\n".join(PROSE_LINES), 2, True),
        ("\n".join(PROSE_LINES), 6, False),
    ]


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    docs = create_texts_df(spark, EDGE_CASE_TEXTS * 2).withColumns(
        dict.fromkeys(("kept", "n_words"), lit("mine"))
    )
    rows = collect_sorted_dicts(assess_quality(docs))
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == [
        compute_reference_counts(text) for text in EDGE_CASE_TEXTS
    ] * 2
    assert all(
        row["base_failed"] and not row["kept"] and 0 <= row["content_share"] <= 1
        for row in rows
    )
    assert assess_quality(docs.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(3, 0), (4, None), (None, 1), (0, 1)], [(3, 1), (3, 1), (99, 0)]]
)
def test_falls_back_to_prior_when_a_line_class_is_missing(spark, labels):
    labels_df = create_dataframe(spark, labels, "doc_id bigint, quality int")
    assert (
        fit_line_labeller(create_texts_df(spark, EDGE_CASE_TEXTS), labels_df)
        is PRIOR_MODEL
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "a ", "é# ", "\n", "a\n", "\r"]), max_size=60
        ).map("".join)
    )
)
def test_per_text_counts_match_brute_force(texts):
    profile = profile_texts(pa.array(texts, pa.string()))
    assert list(zip(*(getattr(profile, name).tolist() for name in COUNT_COLUMNS))) == [
        compute_reference_counts(text) for text in texts
    ]


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(0)
    for _ in range(30):
        model = LineCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
        sequences = [
            rng.normal(size=(n_lines, 3))
            for n_lines in random.Random(0).sample(range(8), 8)
        ]
        expected = [
            max(
                product((0, 1), repeat=len(sequence)),
                key=lambda labels: score(model, sequence, labels),
            )
            for sequence in sequences
        ]
        actual = model.decode(
            np.vstack(sequences), np.cumsum([0, *map(len, sequences)])
        )
        assert actual.tolist() == [label for labels in expected for label in labels]


def test_gradient_matches_finite_differences_of_log_likelihood():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(3, 5, 2))
    labels = rng.integers(2, size=(3, 5))
    params = rng.normal(size=6)

    def log_likelihood(params: np.ndarray) -> float:
        model = LineCrf(params[:2], params[2:].reshape(2, 2))
        all_paths = list(product((0, 1), repeat=5))
        log_normalisers = [
            np.logaddexp.reduce([score(model, sequence, path) for path in all_paths])
            for sequence in features
        ]
        return sum(
            score(model, sequence, true_labels)
            for sequence, true_labels in zip(features, labels)
        ) - sum(log_normalisers)

    numerical_gradient = [
        (log_likelihood(params + step) - log_likelihood(params - step)) / 2e-6
        for step in np.eye(6) * 1e-6
    ]
    assert LineCrf(params[:2], params[2:].reshape(2, 2)).gradient(
        features, labels
    ) == pytest.approx(numerical_gradient, abs=1e-5)
