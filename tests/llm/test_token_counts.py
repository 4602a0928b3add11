import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from shoptrail.llm import queries
from shoptrail.llm.token_counts import (
    ALLOCATION_RULES,
    SENTENCE_BOUNDARY_PATTERN,
    allocate_tokens,
    attribute_tokens,
    concat_fields_with_spans,
)
from shoptrail.llm.vocabulary import resolve_tokenizer_path
from shoptrail.operators.lookup import create_dataframe
from tests.helpers import collect_dicts
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_dicts, create_texts_df


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.COUNTING_VOCABULARY)


@pytest.fixture(scope="module")
def library():
    """Return a Hugging Face reference tokenizer that uses the same vocabulary and computes its own offsets."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = None
    return tokenizer


def compute_reference_allocation(
    token_spans, section_spans, rule: str
) -> tuple[list[float], list[int]]:
    token_spans = np.array(token_spans, int).reshape(-1, 2)
    section_spans = np.array(section_spans, int).reshape(-1, 2)
    allocations = np.zeros(len(section_spans))
    overlap_counts = []
    for start, end in token_spans:
        overlaps = (
            np.minimum(end, section_spans[:, 1])
            - np.maximum(start, section_spans[:, 0])
        ).clip(0)
        overlap_counts.append(np.count_nonzero(overlaps))
        if overlaps.any() and rule == "proportional":
            allocations += overlaps / overlaps.sum()
        elif overlaps.any():
            allocations[(overlaps if rule == "largest" else overlaps > 0).argmax()] += 1
    return allocations.tolist(), overlap_counts


def assert_matches_library(tokenizer, row: dict, text: str | None, rule: str) -> None:
    token_spans = tokenizer.encode(text or "", add_special_tokens=False).offsets
    allocations, overlap_counts = compute_reference_allocation(
        token_spans,
        [(section["start"], section["end"]) for section in row["sections"]],
        rule,
    )
    assert (row["n_tokens"], row["n_crossing"], row["n_unattributed"]) == (
        len(token_spans),
        sum(n > 1 for n in overlap_counts),
        0,
    )
    assert [section["tokens"] for section in row["sections"]] == pytest.approx(
        allocations
    )


def test_sentence_tokens_match_reference_tokenizer_offsets(
    spark, data_dir, documents, library
):
    texts_by_id = {row["doc_id"]: row["text"] for row in documents}
    rows = collect_dicts(queries.sentence_tokens(spark, data_dir))
    assert len(rows) == len(texts_by_id)
    for row in rows:
        assert_matches_library(library, row, texts_by_id[row["doc_id"]], "largest")


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, path, library):
    docs = create_texts_df(
        spark, [*EDGE_CASE_TEXTS, "One. Two.", "One. Two."]
    ).withColumn("sections", lit("mine"))
    for row in collect_dicts(
        attribute_tokens(docs, path, SENTENCE_BOUNDARY_PATTERN, rule="proportional")
    ):
        assert_matches_library(library, row, row["text"], "proportional")
    assert attribute_tokens(docs.limit(0), path).isEmpty()


def test_counts_tokens_in_very_long_whitespace_runs(spark, path):
    rows = collect_sorted_dicts(
        attribute_tokens(
            create_texts_df(spark, [f"a{' ' * 1_200_000}word", "\n" * 1_200_000]), path
        )
    )
    assert [row["n_tokens"] for row in rows] == [1_200_001, 600_000]


@pytest.mark.parametrize(
    ("rule", "tokens"),
    [("first", [2, 0, 1]), ("largest", [1, 0, 2]), ("proportional", [1.25, 0, 1.75])],
)
def test_token_spanning_fields_follows_allocation_rule(spark, path, rule, tokens):
    df = create_dataframe(
        spark,
        [("The in", None, "formation age")],
        "title string, note string, body string",
    )
    text, spans = concat_fields_with_spans(["title", "note", "body"], separator="")
    [row] = collect_dicts(
        attribute_tokens(df.withColumn("text", text), path, spans, rule=rule)
    )
    assert (row["n_tokens"], row["n_crossing"]) == (3, 1)
    assert [
        (section["name"], section["tokens"]) for section in row["sections"]
    ] == list(zip(["title", "note", "body"], tokens))


def test_explicit_spans_are_made_disjoint_and_unattributed_tokens_are_counted(
    spark, path
):
    spans = [
        ("late", 14, 99),
        None,
        ("open", None, 3),
        ("early", -5, 3),
        ("overlapping", 2, 7),
        ("backwards", 9, 8),
    ]
    schema = "doc_id int, text string, spans array<struct<name: string, start: int, end: int>>"
    docs = create_dataframe(
        spark, [(1, "one two three four", spans), (2, "one two", None)], schema
    )
    with_spans, without_spans = collect_sorted_dicts(
        attribute_tokens(docs, path, col("spans"))
    )
    expected = [
        ("early", 0, 3, 1),
        ("overlapping", 3, 7, 1),
        ("backwards", 9, 9, 0),
        ("late", 14, 18, 1),
    ]
    assert [
        tuple(section.values()) for section in with_spans["sections"]
    ] == expected and with_spans["n_unattributed"] == 1
    assert (without_spans["sections"], without_spans["n_unattributed"]) == ([], 2)


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 9))),
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 4))),
    st.sampled_from(ALLOCATION_RULES),
)
def test_interval_join_matches_brute_force(starts_and_lengths, gaps_and_lengths, rule):
    token_spans = np.array(starts_and_lengths, int).reshape(-1, 2).cumsum(axis=1)
    section_spans = np.array(gaps_and_lengths, int).cumsum().reshape(-1, 2)
    allocations, overlap_counts = allocate_tokens(
        *token_spans.T, *section_spans.T, rule
    )
    expected_allocations, expected_overlap_counts = compute_reference_allocation(
        token_spans, section_spans, rule
    )
    assert (
        allocations.tolist() == pytest.approx(expected_allocations)
        and overlap_counts.tolist() == expected_overlap_counts
    )
