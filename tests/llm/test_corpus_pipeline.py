import shutil
from collections import Counter

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from shoptrail.llm import queries
from shoptrail.llm.simhash import simhash_groups
from shoptrail.llm.vocabulary import resolve_tokenizer_path
from shoptrail.operators.lookup import create_dataframe
from shoptrail.storage import materialize
from tests.helpers import collect_dicts, to_sorted_tuples
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS

CONFLICTING_COLUMNS = (
    "row",
    "kept",
    "score",
    "lang_pred",
    "size",
    "copy",
    "component_id",
    "fingerprint",
    "n_words",
)


def ids(docs) -> Counter:
    return Counter(doc_id for (doc_id,) in docs.select("doc_id").collect())


def test_each_stage_processes_previous_stage_output(
    spark, data_dir, documents, tmp_path
):
    labels = collect_dicts(queries.read_corpus_table(spark, data_dir, "labels"))
    high_quality_ids = {row["doc_id"] for row in labels if row["quality"] == 1}
    clean_doc = max(
        (row for row in documents if row["doc_id"] in high_quality_ids),
        key=lambda row: len(set(row["text"].split())),
    )
    # Synthetic documents: a text without letters, spam, an exact duplicate and a near-duplicate.
    synthetic_texts = {
        -1: " ".join(map(str, range(100))),
        -2: "$$$ ".join(clean_doc["text"].split()),
        10**9: clean_doc["text"],
        10**9 + 1: clean_doc["text"] + " Thanks.",
    }
    synthetic_rows = [
        (doc_id, text, clean_doc["lang"], clean_doc["source"], len(text))
        for doc_id, text in synthetic_texts.items()
    ]
    create_dataframe(
        spark,
        [*(tuple(row.values()) for row in documents), *synthetic_rows],
        DOCUMENTS_SCHEMA,
    ).write.parquet(str(tmp_path / "documents.parquet"))
    shutil.copy(f"{data_dir}/labels.parquet", tmp_path)

    stage_dfs = [queries.read_corpus_table(spark, str(tmp_path), "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    (
        input_ids,
        after_language,
        after_quality,
        after_dedup,
        after_mixing,
        after_encoding,
    ) = map(ids, stage_dfs)
    assert (
        -1 in input_ids - after_language
        and after_language.total() > 0.99 * input_ids.total()
    )
    assert (
        -2 in after_language - after_quality
        and after_quality.total() > 0.7 * input_ids.total()
    )
    assert {10**9, 10**9 + 1} <= set(after_quality - after_dedup) and clean_doc[
        "doc_id"
    ] in after_dedup
    assert after_dedup == ids(
        simhash_groups(stage_dfs[2]).filter("doc_id = component_id")
    )
    assert (
        set(after_mixing) < set(after_dedup)
        and 1 < max(after_mixing.values()) <= 3
        and after_encoding == after_mixing
    )
    assert all(
        df.schema == stage_dfs[0].schema and df.subtract(stage_dfs[0]).isEmpty()
        for df in stage_dfs[1:-1]
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.ENCODING_TOKENIZER))
    expected = [
        (row["doc_id"], tokenizer.encode(row["text"], add_special_tokens=False).ids)
        for row in collect_dicts(stage_dfs[4])
    ]
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "token_ids")
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, data_dir, documents, name, stage
):
    rows = [tuple(row.values()) for row in documents[:30]] * 2
    rows += [
        (None, text, None, None, None)
        for text in [*EDGE_CASE_TEXTS, documents[31]["text"]]
    ]
    docs = create_dataframe(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )
    result = materialize(stage(spark, docs, data_dir))
    assert result.count() >= 20 and to_sorted_tuples(
        result.select(*CONFLICTING_COLUMNS).distinct()
    ) == [("mine",) * len(CONFLICTING_COLUMNS)]
    assert name == "bpe_encoding" or (
        result.dtypes == docs.dtypes and result.subtract(docs).isEmpty()
    )
    assert stage(spark, docs.limit(0), data_dir).isEmpty()


def test_pipeline_runs_on_unlabelled_corpus(spark, documents, tmp_path):
    rows = [
        (row["doc_id"], row["text"], None, None, None) for row in documents[:30]
    ] + [(-1, "1 2 3", None, None, 5)]
    create_dataframe(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).count() >= 20
    )
    assert spark.read.parquet(str(tmp_path / "out" / "language_id")).count() == 30
