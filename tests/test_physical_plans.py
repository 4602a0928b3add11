"""Test physical plan properties that affect performance at scale but are not visible in small query results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shoptrail.operators.joins import join_details
from shoptrail.plans.order_reports import ALL_REPORTS, compute_report_amounts
from shoptrail.queries import (
    app_log,
    clickstream,
    event_logs,
    inputs,
    models,
    orders,
    records,
    words,
)
from shoptrail.sources.tables import INPUT_PARTITIONS_SETTING


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


@pytest.fixture(autouse=True)
def unabridged_plans(setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    setting("spark.sql.debug.maxToStringFields", "1000")


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (orders.event_stage_lookup, 0),
        (models.train_test_split, 0),
        (records.department_employees, 0),
        (orders.slowest_orders, 1),
        (orders.slowest_orders_by_aggregator, 1),
        (orders.record_fit_report, 1),
        (orders.top_customers, 1),
        (orders.order_lifecycle_audit, 1),
        (event_logs.reconcile_order_logs, 1),
        (app_log.app_log_hourly_levels, 1),
        (words.top_words, 1),
        (orders.category_monthly_revenue, 2),
        (orders.customer_order_summary, 2),
        (clickstream.product_conversion, 2),
        (records.department_payroll_sql, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_query_runs_in_jvm_with_expected_shuffle_count(
    spark, awkward_dir, query, shuffles
):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert count_shuffles(plan) == shuffles
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)


def test_slowest_orders_uses_column_pruning_filter_pushdown_and_top_k(
    spark, awkward_dir
):
    plan = get_physical_plan(orders.slowest_orders(spark, awkward_dir))
    assert (
        "ReadSchema: struct<order_id:string,created_date:timestamp,completed_date:timestamp>"
        in plan
    )
    assert (
        "PushedFilters: [Or(IsNotNull(created_date),IsNotNull(completed_date))]" in plan
    )
    assert "TakeOrderedAndProject" in plan


def test_all_four_order_reports_share_one_scan_and_one_shuffle(spark, awkward_dir):
    plan = get_physical_plan(
        compute_report_amounts(inputs.events(spark, awkward_dir), ALL_REPORTS)
    )
    assert count_shuffles(plan) == plan.count("FileScan") == 1


def test_visits_before_purchase_scans_each_log_once_without_a_join(spark, awkward_dir):
    plan = get_physical_plan(clickstream.visits_before_purchase(spark, awkward_dir))
    assert plan.count("FileScan") == 2 and "Join" not in plan


def test_input_is_repartitioned_only_when_configured_regardless_of_size(
    spark, data_root, setting
):
    assert (
        count_shuffles(
            get_physical_plan(app_log.parse_app_log(spark, data_root / "sf0.1"))
        )
        == 0
    )
    setting(INPUT_PARTITIONS_SETTING, "5")
    assert "RoundRobinPartitioning(5)" in get_physical_plan(
        app_log.parse_app_log(spark, data_root / "sf0.001")
    )


def test_top_k_per_category_applies_partial_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(orders.slowest_shipments_by_category(spark, awkward_dir)),
    )


def test_product_pairs_are_shuffled_by_rank_or_by_rare_product(
    spark, data_dir, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = clickstream.products_viewed_together(spark, data_dir)
    result_df.collect()
    plan = re.sub(
        r"#\d+L?", "", get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    )
    assert re.findall(r"keys=\[(.*?)\], functions=\[partial_count", plan) == [
        "rank, partner_rank"
    ]
    # The three joins have six inputs but share three shuffles: one of popular-item rows and two of rare-item rows.
    assert plan.count("- Exchange hashpartitioning(owner,") == 3


def test_log_regex_is_evaluated_once_when_filtering_on_multiple_fields(
    spark, awkward_dir
):
    errors_df = app_log.parse_app_log(spark, awkward_dir).filter(
        "log_level = 'ERROR' AND thread = 'main'"
    )
    assert get_physical_plan(errors_df).count("regexp_replace(") == 1


def test_join_details_uses_aqe_skew_join_when_too_large_to_broadcast(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(0, 100_000, 1, 8).withColumn(
        "key", when(col("id") % 50 == 0, col("id")).otherwise(-1)
    )
    totals_df = (
        join_details(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.sum(col("id") / col("count")))
    )
    assert len(totals_df.collect()) == 2001
    assert "skew=true" in get_physical_plan(totals_df)
