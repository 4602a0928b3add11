import pickle

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import avg, col, least, lit, when

from shoptrail.operators import aggregator
from shoptrail.operators.aggregator import Aggregator, aggregate, register_aggregate
from shoptrail.plans.averages import MEAN, SQL_MEAN
from tests.helpers import assert_same_rows, to_sorted_tuples


@pytest.fixture
def numbers(spark):
    id_col = col("id")
    return spark.range(3000).select(
        when(id_col % 7 > 0, least(id_col % 50, lit(20))).alias("key"),
        (id_col % 2).cast("string").alias("side"),
        when((id_col % 5 > 0) & (id_col % 50 != 3), id_col + 2**31).alias("value"),
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_grouped_mean_matches_builtin_avg_regardless_of_partitioning(
    numbers, partitions
):
    actual_df = aggregate(
        numbers.repartition(partitions), MEAN, ["value"], ["key", "side"]
    )
    assert_same_rows(actual_df, numbers.groupBy("key", "side").avg("value"))


def test_custom_aggregator_supports_multiple_input_columns(numbers):
    distinct_sides_and_max = Aggregator(
        start=lambda: (frozenset(), 0),
        add=lambda acc, sides, values: (
            acc[0] | set(sides.to_pylist()),
            max(acc[1], pc.max(values).as_py()),
        ),
        merge=lambda left, right: (left[0] | right[0], max(left[1], right[1])),
        finish=lambda acc: (sorted(acc[0]), acc[1]),
        result="sides array<string>, top bigint",
    )
    assert to_sorted_tuples(
        aggregate(numbers, distinct_sides_and_max, ["side", "value"])
    ) == [(["0", "1"], 2999 + 2**31)]


def test_empty_input_returns_one_global_row_and_no_grouped_rows(numbers):
    empty_df = numbers.limit(0)
    assert to_sorted_tuples(aggregate(empty_df, MEAN, ["value"])) == [(None,)]
    assert to_sorted_tuples(aggregate(empty_df, MEAN, ["value"], ["key"])) == []


def test_task_flushes_buffers_at_limit(monkeypatch):
    monkeypatch.setattr(aggregator, "MAX_OPEN_BUFFERS", 2)
    batch = pa.record_batch({"key": ["a", "b", "a"], "value": [1, 2, 3]})
    emitted = [
        (key, pickle.loads(buffer))
        for key, buffer in aggregator._aggregate_partition(MEAN, 1, iter([batch] * 2))
    ]
    assert sorted(emitted) == [
        ("a", (4, 2)),
        ("a", (4, 2)),
        ("b", (2, 1)),
        ("b", (2, 1)),
    ]


def test_registered_aggregate_supports_direct_and_two_phase_sql(spark, numbers):
    register_aggregate(spark, "own_mean", MEAN, keys="key bigint")
    numbers.createOrReplaceTempView("numbers")
    expected = to_sorted_tuples(numbers.groupBy("key").avg("value"))
    assert_same_rows(
        spark.sql("SELECT key, own_mean(value) FROM numbers GROUP BY key"), expected
    )
    partials_sql = "own_mean_parts(TABLE(SELECT key, value FROM numbers))"
    assert_same_rows(
        spark.sql(f"SELECT key, own_mean(part) FROM {partials_sql} GROUP BY key"),
        expected,
    )


def test_finish_function_works_with_builtin_aggregates_and_returns_null_for_empty_input(
    spark, numbers
):
    register_aggregate(spark, "own_mean", MEAN)
    numbers.createOrReplaceTempView("numbers")
    statement = "SELECT own_mean_finish(collect_list(part)), count(*) > 0 FROM own_mean_parts(TABLE({}))"
    assert_same_rows(
        spark.sql(statement.format("SELECT value FROM numbers")),
        numbers.agg(avg("value"), lit(True)),
    )
    assert to_sorted_tuples(
        spark.sql(statement.format("SELECT value FROM numbers WHERE key < 0"))
    ) == [(None, False)]


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT {mean}, count(*) FROM numbers",
        "SELECT {mean}, count(*) FROM numbers WHERE key < 0",
        "SELECT key, side, {mean}, max(value) FROM numbers GROUP BY ROLLUP (key, side) HAVING count(*) > 51",
        "SELECT key, {mean} AS mean FROM numbers GROUP BY key HAVING mean > 2147485148",
    ],
)
def test_sql_mean_matches_builtin_avg(spark, numbers, statement):
    build_mean_expr = SQL_MEAN.register(spark, "step_mean")
    numbers.createOrReplaceTempView("numbers")
    actual_df = spark.sql(statement.format(mean=build_mean_expr("value")))
    plan = actual_df._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "Python" not in plan
    assert_same_rows(actual_df, spark.sql(statement.format(mean="avg(value)")))


def test_sql_mean_handles_grouping_key_and_buffer_name_collision(numbers):
    renamed_df = numbers.withColumnRenamed("key", "total")
    assert_same_rows(
        SQL_MEAN.apply(renamed_df, ["value"], ["total"]),
        renamed_df.groupBy("total").avg("value"),
    )
    assert to_sorted_tuples(SQL_MEAN.apply(numbers.limit(0), ["value"])) == [(None,)]
