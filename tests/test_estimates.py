"""Tests that approximate queries stay within their error bounds relative to the exact results."""

import math
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, timestamp_seconds, trunc

from shoptrail.plans import browsing
from shoptrail.queries import clickstream, orders, words
from shoptrail.queries.shared_sql import CLICKS_CTE, ORDER_TIMES_CTE
from tests.helpers import collect_dicts, run_sql, to_sorted_tuples


def test_approx_distinct_visitors_within_error_bound(spark, any_dir):
    sql = f"""
        WITH {CLICKS_CTE}
        SELECT product_id, period, count(*), count(DISTINCT client_id)
        FROM (SELECT *, unnest(['all', strftime(happened_at, '%Y-%m-%d')]) AS period FROM visits) GROUP BY 1, 2
    """
    exact = to_sorted_tuples(run_sql(any_dir, sql))
    estimated = to_sorted_tuples(clickstream.approx_distinct_visitors(spark, any_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(actual[3] - expected[3]) <= max(1, 0.05 * expected[3])
        for actual, expected in zip(estimated, exact)
    )


def test_daily_sketches_have_bounded_size_and_merge_by_period(spark):
    id_col = col("id")
    visits_df = spark.range(600_000).select(
        lit("p").alias("product_id"),
        (id_col % 250_000).cast("string").alias("client_id"),
        timestamp_seconds(id_col).alias("happened_at"),
    )
    sketches_df = browsing.daily_visitor_sketches(visits_df)
    assert sketches_df.agg(F.max(length("visitors"))).first()[0] < 20_000
    (monthly_row,) = collect_dicts(
        browsing.estimate_visitors_by_period(sketches_df, trunc("day", "month"))
    )
    assert monthly_row["visit_count"] == 600_000
    assert math.isclose(monthly_row["visitor_estimate"], 250_000, rel_tol=0.03)


def test_approx_duration_quantiles_within_rank_error_bound(spark, any_dir):
    estimates = collect_dicts(orders.approx_duration_quantiles(spark, any_dir))
    assert len(estimates) == 12
    for leg, start_col, end_col in (
        ("shipping", "approved_at", "shipped_at"),
        ("total", "created_at", "completed_at"),
    ):
        sql = f"WITH {ORDER_TIMES_CTE} SELECT (epoch_us({end_col}) - epoch_us({start_col})) // 1000 FROM order_times"
        durations = sorted(
            run_sql(any_dir, f"{sql} WHERE {end_col} >= {start_col}")[0].to_pylist()
        )
        for row in (row for row in estimates if row["leg"] == leg):
            min_rank = bisect_left(durations, row["duration_ms"]) + 1
            max_rank = bisect_right(durations, row["duration_ms"])
            tolerance = 0.001 * len(durations) + 1
            assert row["order_count"] == len(durations) and min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= len(durations) * row["pct"] / 100
                <= max_rank + tolerance
            )


def test_approx_frequent_words_within_error_bound(spark, any_dir):
    exact = dict(to_sorted_tuples(run_sql(any_dir, words.WORD_COUNT_SQL)))
    total = sum(exact.values())
    estimates = to_sorted_tuples(words.approx_frequent_words(spark, any_dir))
    assert {word for word, count in exact.items() if count >= 0.002 * total} <= {
        row[0] for row in estimates
    }
    for word, estimate, total_tokens in estimates:
        assert total_tokens == total and exact[word] >= 0.001 * total
        assert 0 <= exact[word] - estimate <= 0.0005 * total
