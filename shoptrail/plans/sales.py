"""Sales metrics by customer and item category, derived from order events."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    inline,
    lit,
    map_from_entries,
    min_by,
    month,
    sequence,
    struct,
    try_element_at,
    when,
    year,
)

from shoptrail.functions.logic import any_of, is_finite
from shoptrail.functions.times import utc_month, elapsed_days
from shoptrail.operators.aggregator import Aggregator, aggregate
from shoptrail.operators.ranking import build_sort_order, top_k, top_k_per_group
from shoptrail.order_model import APPROVED, COMPLETED, CREATED, SHIPPED, Stage
from shoptrail.plans.averages import add_elementwise
from shoptrail.plans.lifecycle import stage_time_aggregates


def get_created_orders(events: DataFrame, *later_stages: Stage) -> DataFrame:
    """Return one row per created order: ``customer_id``, ``order_items``, ``created_at`` and later stage timestamps.

    Duplicate creation events are resolved by keeping the earliest, with ties broken by the smallest event id and
    then by the earliest ``logged_at``.
    """
    stages = (CREATED, *later_stages)
    precedence = when(
        col("created_date").isNotNull(), struct("created_date", "event_id", "logged_at")
    )
    return (
        events.filter(any_of(col(stage.date_column).isNotNull() for stage in stages))
        .groupBy("order_id")
        .agg(
            min_by(struct("customer_id", "order_items"), precedence).alias("creation"),
            *stage_time_aggregates(stages)
        )
        .filter(col("created_at").isNotNull())
        .select("order_id", "creation.*", *(stage.time_column for stage in stages))
    )


def priced_items() -> Column:
    """Filter ``order_items`` to items with a non-null quantity and a finite price."""
    return F.filter(
        "order_items",
        lambda item: item["quantity"].isNotNull() & is_finite(item["price"]),
    )


def total_quantity(items: Column) -> Column:
    """Sum the quantities in an array of items, treating null quantities as zero."""
    zero = lit(0).cast("bigint")
    return F.aggregate(
        items, zero, lambda acc, item: acc + coalesce(item["quantity"], zero)
    )


def total_price(items: Column) -> Column:
    """Sum quantity times price over an array of priced items."""
    return F.aggregate(
        items, lit(0.0), lambda acc, item: acc + item["quantity"] * item["price"]
    )


def top_customers(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by event count, including duplicate events."""
    customer_events = events.filter(col("customer_id").isNotNull())
    counts = customer_events.groupBy("customer_id").agg(count("*").alias("order_count"))
    return top_k(counts, build_sort_order("order_count", "customer_id"), k)


def customer_summary(events: DataFrame) -> DataFrame:
    """Summarise order counts, completions and spend per customer over deduplicated orders."""
    return (
        get_created_orders(events, COMPLETED)
        .filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            count("completed_at").alias("completed_orders"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
            coalesce(F.sum(total_price(priced_items())), lit(0.0)).alias("total_spend"),
        )
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by the month of the first order."""
    # Null out order_items so the column is pruned from the scan and the shuffle.
    orders = get_created_orders(events.withColumn("order_items", lit(None))).filter(
        col("customer_id").isNotNull()
    )
    # Pre-aggregate so the window sees at most one row per customer and month, regardless of order volume.
    activity = (
        orders.groupBy("customer_id", utc_month("created_at").alias("month"))
        .count()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(
            struct(count("*").alias("customers"), F.sum("count").alias("orders")).alias(
                "figures"
            )
        )
    )
    # The unpartitioned window is safe because this aggregation leaves only one row per cohort month.
    cohorts = activity.groupBy("cohort_month").agg(
        map_from_entries(collect_list(struct("month", "figures"))).alias("by_month"),
        F.max(F.max("month")).over(Window.partitionBy()).alias("last_month"),
    )
    month_span = (
        12 * (year("last_month") - year("cohort_month"))
        + month("last_month")
        - month("cohort_month")
    )
    month_counts = try_element_at(
        "by_month", add_months("cohort_month", "months_since")
    )
    cohort_size = element_at("by_month", col("cohort_month")).customers
    active_customers = coalesce(month_counts.customers, lit(0))
    return cohorts.withColumn(
        "months_since", explode(sequence(lit(0), month_span))
    ).select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        active_customers.alias("active_customers"),
        coalesce(month_counts.orders, lit(0)).alias("order_count"),
        (active_customers / cohort_size).alias("retention_rate"),
    )


def monthly_category_revenue(events: DataFrame) -> DataFrame:
    """Compute order count, quantity and revenue per month and item category over deduplicated orders."""
    items = get_created_orders(events, COMPLETED).select(
        "order_id",
        utc_month("created_at").alias("order_month"),
        "completed_at",
        inline(priced_items()),
    )
    # The rows are still partitioned by order_id, so this grouping needs no shuffle, unlike a distinct count.
    per_order = items.groupBy(
        "order_id", "order_month", "completed_at", "category"
    ).agg(
        F.sum("quantity").alias("quantity"),
        F.sum(col("quantity") * col("price")).alias("amount"),
    )
    completed_amount = when(col("completed_at").isNotNull(), col("amount")).otherwise(
        0.0
    )
    return per_order.groupBy("order_month", "category").agg(
        count("*").alias("order_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("amount").alias("revenue"),
        F.sum(completed_amount).alias("completed_revenue"),
    )


def slowest_shipments_by_category(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` orders per item category by whole days from approval to shipment."""
    days_to_ship = elapsed_days("approved_at", "shipped_at")
    categories = array_distinct(array_compact("order_items.category"))
    shipments = (
        get_created_orders(events, APPROVED, SHIPPED)
        .filter(days_to_ship >= 0)
        .select(
            explode(categories).alias("category"),
            "order_id",
            days_to_ship.alias("whole_days"),
        )
    )
    return top_k_per_group(
        shipments, ["category"], build_sort_order("whole_days", "order_id"), k
    )


def _add_items(totals: tuple, quantities: pa.Array, prices: pa.Array) -> tuple:
    amount = pc.sum(pc.multiply(quantities, prices)).as_py()
    return add_elementwise(
        totals, (len(quantities), pc.sum(quantities).as_py(), amount)
    )


def _finish_items(totals: tuple) -> tuple:
    item_count, quantity, amount = totals
    return item_count, quantity, amount / quantity if quantity else None


WEIGHTED_PRICE = Aggregator(
    start=lambda: (0, 0, 0.0),
    add=_add_items,
    merge=add_elementwise,
    finish=_finish_items,
    result="item_count bigint, total_quantity bigint, weighted_price double",
)


def category_prices(
    events: DataFrame, aggregator: Aggregator = WEIGHTED_PRICE
) -> DataFrame:
    """Apply a user-defined aggregator to item quantity and price per category, without deduplicating events."""
    return aggregate(
        events.select(inline(priced_items())),
        aggregator,
        ["quantity", "price"],
        ["category"],
    )
