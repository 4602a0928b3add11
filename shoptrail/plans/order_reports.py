"""The four standard reports on order events, as one table of ``report, place, subject, amount``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, desc, inline, lit, struct, when

from shoptrail.functions.times import elapsed_days
from shoptrail.operators.lookup import create_dataframe
from shoptrail.operators.ranking import (
    build_sort_order,
    add_global_row_number_small,
    top_k_per_group,
)
from shoptrail.order_model import DATE_COLUMNS, SHIPPING, STAGES, TOTAL, StageTransition
from shoptrail.plans.lifecycle import stage_time_aggregates

REPORT_SCHEMA = "report string, place int, subject string, amount bigint"
# Report name -> grouping column that populates ``subject``.
_SUBJECT_COLUMNS = {
    "event_counts": "event_name",
    "slowest_orders": "order_id",
    "slowest_shipments": "order_id",
    "top_customers": "customer_id",
}


@dataclass(frozen=True)
class ReportSelection:
    """Flags that select which reports to build."""

    event_counts: bool = False
    slowest_orders: bool = False
    slowest_shipments: bool = False
    top_customers: bool = False


NO_REPORTS = ReportSelection()
ALL_REPORTS = ReportSelection(
    event_counts=True, slowest_orders=True, slowest_shipments=True, top_customers=True
)


def build_order_reports(
    events: DataFrame,
    reports: ReportSelection,
    k: int = 10,
    by_event_count: bool = False,
    rarest_first: bool = False,
) -> DataFrame:
    """Build the selected reports, limiting all but the event counts to the top ``k`` rows.

    Args:
        by_event_count: Compute durations only for orders with at least as many events as there are stages up to
            the end of the transition and at most five in total, without validating their dates. Otherwise include
            every order that has both dates and a non-negative duration in days.
        rarest_first: Sort the event counts in ascending order.
    """
    if reports == NO_REPORTS:
        return create_dataframe(events.sparkSession, [], REPORT_SCHEMA)
    # Each event name gets its own group so that top-k drops none. These rows then sort first in a global ranking.
    is_count_report = col("report") == "event_counts"
    amounts = compute_report_amounts(events, reports, by_event_count).withColumn(
        "group", when(is_count_report, col("subject"))
    )
    top_rows = top_k_per_group(
        amounts, ["report", "group"], build_sort_order("amount", "subject"), max(k, 1)
    )
    top_rows = top_rows.filter(is_count_report | (col("place") <= k)).withColumnRenamed(
        "place", "place_in_group"
    )
    ranked = add_global_row_number_small(
        top_rows,
        [
            desc(is_count_report),
            *build_sort_order("amount", "subject", not rarest_first),
        ],
    )
    rank = when(is_count_report, col("place").cast("int")).otherwise(
        col("place_in_group")
    )
    return ranked.select("report", rank.alias("place"), "subject", "amount")


def compute_report_amounts(
    events: DataFrame, reports: ReportSelection, by_event_count: bool = False
) -> DataFrame:
    """Compute the ``amount`` for every ``subject`` of the selected reports, with one scan and one shuffle."""
    selected_reports = {
        report: column
        for report, column in _SUBJECT_COLUMNS.items()
        if getattr(reports, report)
    }
    subjects = [
        struct(lit(name).alias("of"), col(name).alias("subject"))
        for name in sorted({*selected_reports.values()})
    ]
    totals = (
        events.select(inline(array(*subjects)), *DATE_COLUMNS)
        .filter(col("subject").isNotNull())
        .groupBy("of", "subject")
        .agg(*stage_time_aggregates(), count("*").alias("event_count"))
    )

    def duration_days(transition: StageTransition) -> Column:
        elapsed = elapsed_days(transition.start.time_column, transition.end.time_column)
        has_expected_count = col("event_count").between(
            STAGES.index(transition.end) + 1, len(STAGES)
        )
        return when(has_expected_count if by_event_count else elapsed >= 0, elapsed)

    def build_report_struct(report: str, column: str) -> Column:
        transition = {"slowest_orders": TOTAL, "slowest_shipments": SHIPPING}.get(
            report
        )
        amount = when(
            col("of") == column,
            duration_days(transition) if transition else col("event_count"),
        )
        return struct(lit(report).alias("report"), "subject", amount.alias("amount"))

    return totals.select(
        inline(
            array(*(build_report_struct(*item) for item in selected_reports.items()))
        )
    ).dropna(subset="amount")
