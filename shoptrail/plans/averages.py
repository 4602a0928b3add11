"""Sums, counts and means computed with built-in and user-defined aggregates."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shoptrail.functions.records import quoted
from shoptrail.operators.aggregator import (
    Aggregator,
    aggregate,
    combine_by_key,
    register_aggregate,
)
from shoptrail.operators.sql_aggregator import BufferField, SqlAggregator


def add_elementwise(one: tuple, other: tuple) -> tuple:
    """Merge two aggregation buffers by adding them element-wise."""
    return tuple(a + b for a, b in zip(one, other, strict=True))


def _sum_and_count(values: pa.Array) -> tuple:
    return pc.sum(values, min_count=0).as_py(), len(values) - values.null_count


def _add_values(totals: tuple, values: pa.Array) -> tuple:
    return add_elementwise(totals, _sum_and_count(values))


MEAN = Aggregator(
    start=lambda: (0, 0),
    add=_add_values,
    merge=add_elementwise,
    finish=lambda totals: (totals[0] / totals[1] if totals[1] else None,),
    result="mean double",
)

SQL_MEAN = SqlAggregator(
    inputs="value bigint",
    buffer=[
        BufferField(
            "total", "bigint", start="0", add="total + coalesce(value, 0)", merge="sum"
        ),
        BufferField(
            "known",
            "bigint",
            start="0",
            add="known + if(value IS NULL, 0, 1)",
            merge="sum",
        ),
    ],
    finish="try_divide(total, known)",
)


def rate_totals(rates: DataFrame) -> DataFrame:
    """Return the sum and count of rates per airline, which can be rolled up across periods before averaging."""
    return rates.groupBy("airline").agg(
        F.sum("rate").alias("rate_sum"), count("rate").alias("rate_count")
    )


def rate_totals_by_combiner(
    rates: DataFrame, create=_sum_and_count, add=_add_values, merge=add_elementwise
) -> DataFrame:
    """Compute :func:`rate_totals` with overridable combiner functions on a ``(sum, count)`` buffer."""
    totals = combine_by_key(
        rates,
        ["airline"],
        "rate",
        create,
        add,
        merge,
        "rate_sum bigint, rate_count bigint",
    )
    return totals.withColumn("rate_sum", when(col("rate_count") > 0, col("rate_sum")))


def average_salary(employees: DataFrame, aggregator: Aggregator = MEAN) -> DataFrame:
    """Average the non-null salaries with a user-defined aggregate. The result is null if there are none."""
    return aggregate(employees, aggregator, ["salary"]).toDF("average_salary")


def average_salary_by_sql(
    employees: DataFrame,
    function: str = "salary_mean",
    view: str = "employees",
    aggregator: Aggregator = MEAN,
) -> DataFrame:
    """Compute :func:`average_salary` in Spark SQL. ``function`` and ``view`` stay registered for further queries.

    Each partition of the view is aggregated locally, so individual salaries are never shuffled.
    """
    spark = employees.sparkSession
    register_aggregate(spark, function, aggregator)
    employees.select("name", "salary").createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT {quoted(f"{function}_finish")}(collect_list(part)) AS average_salary
        FROM {quoted(f"{function}_parts")}(TABLE(SELECT salary FROM {quoted(view)}))
    """)
