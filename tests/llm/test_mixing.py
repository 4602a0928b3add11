import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from shoptrail.llm import queries
from shoptrail.llm.mixing import cyclic_weights, mix_sources, named_weights
from shoptrail.operators.lookup import create_dataframe
from tests.helpers import assert_same_rows, collect_dicts, run_sql, to_sorted_tuples
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_dicts, words

SCHEMA = "doc_id bigint, text string, source string"


def compute_redistributed_targets(sizes: dict) -> dict:
    """Allocate the total by cyclic weights 1, 2, 3, capping each source at 3x its size and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3.0 * sizes[source]
            del weights[source]
    return targets


def test_source_mix_meets_targets_within_sampling_error(spark, data_dir):
    result = queries.source_mix(spark, data_dir)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(
        result.select("doc_id", "size", "source_size"),
        run_sql(data_dir, queries.SOURCE_SIZES_SQL),
    )
    rows = collect_dicts(result)
    for source, target in compute_redistributed_targets(
        {row["source"]: row["source_size"] for row in rows}
    ).items():
        source_rows = [row for row in rows if row["source"] == source]
        rate = target / source_rows[0]["source_size"]
        assert source_rows[0]["target"] == pytest.approx(target)
        assert all(
            row["taken"]
            in (math.floor(rate) * row["size"], math.ceil(rate) * row["size"])
            for row in source_rows
        )
        stddev = math.sqrt(
            rate % 1 * (1 - rate % 1) * sum(row["size"] ** 2 for row in source_rows)
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target) <= 4 * stddev + 1e-6
        )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, many_partitions):
    sizes = {
        "Z": 9000,
        "a": 10,
        "b": 900,
        "c": 0,
        "é": 700,
        "\uffff": 2500,
        "\U00010000": 330,
        None: 40,
    }
    docs = create_dataframe(
        spark,
        [
            (doc_id, "w " * size, source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
        SCHEMA,
    )
    rows = collect_dicts(mix_sources(docs, cyclic_weights(1, 2, 3), keep_unused=True))
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(
        compute_redistributed_targets(sizes)
    )
    assert sorted(row["copy"] for row in rows if row["source"] == "a") == [1, 2, 3]
    assert [(row["copy"], row["copies"]) for row in rows if row["source"] == "c"] == [
        (0, 0)
    ]


def test_downsampling_skewed_source_is_independent_of_partitioning(spark, setting):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "if(id % 5 = 0, 'rare', 'hot') AS source"
    )
    weights = named_weights({"hot": 1, "rare": 1})
    mixed_rows = to_sorted_tuples(
        mix_sources(docs, weights).select("source", "doc_id", "copy")
    )
    assert Counter(row[0] for row in mixed_rows) == pytest.approx(
        {"hot": 15_000, "rare": 15_000}, rel=0.02
    )
    assert (
        to_sorted_tuples(
            mix_sources(docs, weights, seed=1).select("source", "doc_id", "copy")
        )
        != mixed_rows
    )
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        to_sorted_tuples(
            mix_sources(docs.repartition(7), weights).select("source", "doc_id", "copy")
        )
        == mixed_rows
    )


def test_custom_size_column_with_budget_exceeding_source_capacity(spark):
    rows = [
        (1, "", "wanted", 10),
        (2, "", "wanted", None),
        (3, "", "wanted", -4),
        (4, "", "unwanted", 500),
    ]
    docs = create_dataframe(spark, rows, f"{SCHEMA}, tokens int")
    mixed_df = mix_sources(
        docs,
        named_weights({"wanted": 2}),
        budget=2,
        max_repeats=2,
        size_column="tokens",
    )
    copy_counts_df = mixed_df.groupBy("doc_id", "size", "target").count()
    assert to_sorted_tuples(copy_counts_df) == [
        (1, 10, 20.0, 2),
        (2, 0, 20.0, 2),
        (3, 0, 20.0, 2),
    ]


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] * 2
    conflicting_columns = dict.fromkeys(
        ("size", "row", "draw", "weight", "_key"), lit("mine")
    )
    docs = create_dataframe(spark, [*rows, (None, "a b", None)], SCHEMA).withColumns(
        conflicting_columns
    )
    mixed_rows = collect_sorted_dicts(
        mix_sources(docs, cyclic_weights(1)).fillna({"doc_id": -1})
    )
    assert [row["size"] for row in mixed_rows] == [2] + [
        len(words(text)) for text in EDGE_CASE_TEXTS for _ in range(2)
    ]
    assert {
        row[name] for row in mixed_rows for name in ("row", "draw", "weight", "_key")
    } == {"mine"}


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "a"), (2, " ", None)]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_returns_no_rows(spark, rows):
    assert mix_sources(
        create_dataframe(spark, rows, SCHEMA), cyclic_weights(1, 2, 3)
    ).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        named_weights({"a": -1})
