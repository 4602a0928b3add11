import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from shoptrail.llm import queries
from shoptrail.llm.language_id import (
    MAX_LANGUAGES,
    Lattice,
    fit_language_model,
    identify_languages,
)
from shoptrail.llm.vocabulary import PieceTrie, resolve_tokenizer_path
from shoptrail.operators.lookup import create_dataframe
from tests.helpers import to_sorted_tuples
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_dicts, create_texts_df

SCHEMA = "doc_id bigint, text string, lang string"
VOCAB_PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b" bb", b"aaaa"]


def enumerate_segmentations(data: bytes) -> list[list[int]]:
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(VOCAB_PIECES)
        if data.startswith(piece)
    ]
    return (
        [
            [piece_id, *rest]
            for piece_id, piece in prefixes
            for rest in enumerate_segmentations(data[len(piece) :])
        ]
        if data
        else [[]]
    )


def fit(docs, **options):
    return fit_language_model(
        docs, resolve_tokenizer_path(queries.LANGUAGE_VOCABULARY), **options
    )


def test_lattice_sums_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(VOCAB_PIECES)), 3).T
    words = ["a", "abababa", "bbaaaaab", "b"]
    lattice = Lattice(
        PieceTrie((piece, piece_id) for piece_id, piece in enumerate(VOCAB_PIECES)),
        pa.array(words),
    )
    likelihoods = np.zeros((len(words), 3))
    expected_counts = np.zeros(len(VOCAB_PIECES))
    for index, word in enumerate(words):
        paths = enumerate_segmentations(f" {word}".encode())
        likelihoods[index] = sum(probabilities[path].prod(axis=0) for path in paths)
        for path in paths:
            np.add.at(
                expected_counts,
                path,
                probabilities[path, 0].prod() / likelihoods[index, 0],
            )
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    assert np.bincount(
        lattice.pieces, lattice.edge_shares(np.log(probabilities[:, 0]))
    ) == pytest.approx(expected_counts)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, documents, tmp_path
):
    rows = collect_sorted_dicts(queries.document_languages(spark, data_dir))
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0 for row in rows
    ]
    true_labels = {row["doc_id"]: row["lang"] for row in documents}
    held_out = [row for row in rows if row["held_out"]]
    assert (
        np.mean([row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out])
        > 0.98
    )
    assert all(0 < row["score"] <= 1 for row in rows)

    masked_lang = when(
        col("doc_id").isin([row["doc_id"] for row in held_out]), "xx"
    ).otherwise(col("lang"))
    docs = queries.read_corpus_table(spark, data_dir, "documents").withColumns(
        {"lang": masked_lang, "source": lit("one")}
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    masked_rows = collect_sorted_dicts(queries.document_languages(spark, str(tmp_path)))
    assert [row["lang_pred"] for row in masked_rows] == [
        row["lang_pred"] for row in rows
    ]
    assert [row["score"] for row in masked_rows] == pytest.approx(
        [row["score"] for row in rows]
    )


def test_handles_edge_cases_rare_languages_and_long_texts(spark):
    english = "the weather is fine and the water is warm "
    russian = "погода хорошая и вода тёплая "
    rows = [(doc_id, english, "en") for doc_id in range(300)]
    rows += [(None, russian, "ru"), (1, None, "ru"), (2, "x", None)]
    model = fit(create_dataframe(spark, rows, SCHEMA), sample_documents=20)
    assert model.languages == ["en", "ru"] and np.exp(model.log_probabilities).sum(
        axis=0
    ) == pytest.approx(1)

    texts = [
        "12 + 3 = 🙂 \u0301",
        "ВОДА!!",
        english * 500 + russian * 20_000,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    predictions = collect_sorted_dicts(
        identify_languages(
            create_texts_df(spark, texts).withColumn("score", lit("mine")), model
        )
    )
    assert [row["lang_pred"] for row in predictions[:3]] == ["und", "ru", "ru"]
    for row in predictions:
        has_letter = any(character.isalpha() for character in row["text"] or "")
        assert (row["lang_pred"] != "und") == has_letter
        assert 0.5 <= row["score"] <= 1 if has_letter else row["score"] == 0
    assert set(
        Counter(
            (row["text"], row["lang_pred"], row["score"]) for row in predictions[3:]
        ).values()
    ) == {2}
    assert identify_languages(create_texts_df(spark, []), model).isEmpty()


def test_text_without_spaces_is_not_truncated(spark):
    model = fit(
        create_dataframe(
            spark, [(1, "water" * 200_000, "en"), (2, "вода" * 200_000, "ru")], SCHEMA
        )
    )
    result = identify_languages(
        create_texts_df(spark, ["water" * 20_000 + "вода" * 1_000_000]), model
    )
    assert to_sorted_tuples(result.select("lang_pred", "score")) == [("ru", 1.0)]


def test_tie_resolves_to_first_language_alphabetically(spark):
    model = fit(create_dataframe(spark, [(1, None, "b"), (2, "", "a")], SCHEMA))
    assert to_sorted_tuples(
        identify_languages(create_texts_df(spark, ["word"]), model)
    ) == [(0, "word", "a", 0.5)]


def test_predicts_undetermined_without_training_data(spark):
    model = fit(create_dataframe(spark, [], SCHEMA))
    assert to_sorted_tuples(
        identify_languages(create_texts_df(spark, ["word"]), model)
    ) == [(0, "word", "und", 0.0)]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than"):
        fit(
            spark.range(MAX_LANGUAGES + 1).selectExpr(
                "id AS doc_id", "'word' AS text", "id AS lang"
            )
        )
