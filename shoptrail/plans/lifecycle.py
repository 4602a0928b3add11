"""Order lifecycle analysis: stage timestamps, durations, funnel and backlog.

An order's timestamp for a stage is the earliest date for that stage across its events. This makes the results
here independent of arrival order and duplicate deliveries, and lets Spark partially aggregate an order's events
before the shuffle, however many the order has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    when,
)

from shoptrail.functions.logic import any_of
from shoptrail.functions.times import elapsed_millis, utc_date, utc_month, elapsed_days
from shoptrail.operators.quantiles import exact_percentiles
from shoptrail.operators.ranking import (
    build_sort_order,
    add_global_row_number_small,
    add_global_row_number,
    top_k,
)
from shoptrail.operators.sql_aggregator import BufferField, SqlAggregator
from shoptrail.order_model import (
    COMPLETED,
    CREATED,
    DATE_COLUMNS,
    TRANSITIONS,
    SHIPPING,
    STAGES,
    TOTAL,
    StageTransition,
    Stage,
)


def event_time() -> Column:
    """Return the event time: the first non-null date column, in stage order."""
    return coalesce(*DATE_COLUMNS)


def stage_time_aggregates(stages: Sequence[Stage] = STAGES) -> list[Column]:
    """Return the aggregate expressions that compute an order's timestamp for each stage."""
    return [F.min(stage.date_column).alias(stage.time_column) for stage in stages]


def current_stage() -> Column:
    """Return the name of the furthest stage for which an order has a timestamp."""
    return coalesce(
        *(
            when(col(stage.time_column).isNotNull(), stage.name)
            for stage in reversed(STAGES)
        )
    )


def get_order_milestones(events: DataFrame) -> DataFrame:
    """Return one row per order with its five stage timestamps and its ``event_count``."""
    return events.groupBy("order_id").agg(
        *stage_time_aggregates(), count("*").alias("event_count")
    )


def get_stage_times(events: DataFrame, *stages: Stage) -> DataFrame:
    """Return the given stages' timestamps for each order that has any. Other events are filtered at the scan."""
    stage_events = events.filter(
        any_of(col(stage.date_column).isNotNull() for stage in stages)
    )
    return stage_events.groupBy("order_id").agg(*stage_time_aggregates(stages))


def transition_days(
    orders: DataFrame, transition: StageTransition, keep_negative: bool = False
) -> DataFrame:
    """Return a transition's duration in ``whole_days`` for each order that has both timestamps."""
    days = elapsed_days(transition.start.time_column, transition.end.time_column)
    return orders.filter(days.isNotNull() if keep_negative else days >= 0).select(
        "order_id", days.alias("whole_days")
    )


def top_slowest_orders(
    events: DataFrame, transition: StageTransition, k: int = 10
) -> DataFrame:
    """Return the ``k`` orders with the longest duration for a transition, in whole days."""
    return top_k(
        transition_days(
            get_stage_times(events, transition.start, transition.end), transition
        ),
        build_sort_order("whole_days", "order_id"),
        k,
    )


EARLIEST_START_AND_END = SqlAggregator(
    inputs="start_date timestamp, end_date timestamp",
    buffer=[
        BufferField(
            "started_at",
            "timestamp",
            start="NULL",
            add="least(started_at, start_date)",
            merge="min",
        ),
        BufferField(
            "ended_at",
            "timestamp",
            start="NULL",
            add="least(ended_at, end_date)",
            merge="min",
        ),
    ],
    finish="struct(started_at, ended_at)",
)


def top_slowest_orders_by_aggregator(
    events: DataFrame,
    transition: StageTransition,
    k: int = 10,
    aggregator: SqlAggregator = EARLIEST_START_AND_END,
) -> DataFrame:
    """Compute :func:`top_slowest_orders` with a user-defined aggregate selecting each order's start and end times.

    Pass a custom ``aggregator`` to apply another rule, such as the latest dates; the default gives the same result.
    """
    date_columns = [transition.start.date_column, transition.end.date_column]
    aggregated = aggregator.apply(
        events.dropna(how="all", subset=date_columns), date_columns, ["order_id"]
    ).select("order_id", "result.*")
    orders = aggregated.toDF(
        "order_id", transition.start.time_column, transition.end.time_column
    )
    return top_k(
        transition_days(orders, transition),
        build_sort_order("whole_days", "order_id"),
        k,
    )


def rank_by_duration(
    events: DataFrame, transition: StageTransition = TOTAL, descending: bool = True
) -> DataFrame:
    """Rank all orders that completed a transition by duration in whole days, storing the rank in ``place``."""
    durations = transition_days(
        get_stage_times(events, transition.start, transition.end), transition
    )
    return add_global_row_number(
        durations, build_sort_order("whole_days", "order_id", descending)
    )


def event_counts(events: DataFrame, descending: bool = True) -> DataFrame:
    """Count events by name, including unknown names, and store each name's rank in ``place``."""
    counts = events.groupBy("event_name").agg(count("*").alias("event_count"))
    ranked = add_global_row_number_small(
        counts, build_sort_order("event_count", "event_name", descending)
    )
    return ranked.withColumn("place", col("place").cast("int"))


def stage_funnel(events: DataFrame) -> DataFrame:
    """Return the number of orders that reached each stage and the completion rate, by order creation day."""
    stage_counts = [
        count(stage.time_column).alias(f"{stage.name}_orders") for stage in STAGES
    ]
    return (
        get_order_milestones(events)
        .filter(col("created_at").isNotNull())
        .groupBy(utc_date("created_at").alias("created_day"))
        .agg(*stage_counts)
        .withColumn("completion_rate", col("completed_orders") / col("created_orders"))
    )


def transition_durations(
    events: DataFrame, transitions: Sequence[StageTransition]
) -> DataFrame:
    """Return ``leg``, ``started_at`` and ``duration_ms`` for each order and transition with a non-negative duration."""
    intervals = [
        struct(
            lit(transition.name).alias("leg"),
            col(transition.start.time_column).alias("started_at"),
            col(transition.end.time_column).alias("ended_at"),
        )
        for transition in transitions
    ]
    return (
        get_order_milestones(events)
        .select(inline(array(*intervals)))
        .filter(col("ended_at") >= col("started_at"))
        .select(
            "leg",
            "started_at",
            elapsed_millis("started_at", "ended_at").alias("duration_ms"),
        )
    )


def monthly_duration_percentiles(
    events: DataFrame,
    transitions: Sequence[StageTransition] = TRANSITIONS,
    percents: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute exact percentiles and the maximum of each transition's duration, by start month."""
    durations = transition_durations(events, transitions).withColumn(
        "start_month", utc_month("started_at")
    )
    percent_by_column = {f"p{percent}_ms": percent for percent in percents} | {
        "max_ms": 100
    }
    percentiles = exact_percentiles(
        durations, ["leg", "start_month"], "duration_ms", percent_by_column
    )
    return percentiles.withColumnRenamed("value_count", "order_count")


def approximate_duration_percentiles(
    events: DataFrame,
    transitions: Sequence[StageTransition] = (SHIPPING, TOTAL),
    percents: Sequence[int] = (25, 50, 75, 90, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate duration percentiles per transition from mergeable sketches; rank error is about ``1 / accuracy``."""
    estimates = percentile_approx(
        "duration_ms", [percent / 100 for percent in percents], accuracy
    )
    return (
        transition_durations(events, transitions)
        .groupBy("leg")
        .agg(
            count("*").alias("order_count"),
            map_from_arrays(lit(list(percents)), estimates).alias("by_pct"),
        )
        .select("*", explode("by_pct").alias("pct", "duration_ms"))
        .select("leg", "pct", "order_count", "duration_ms")
    )


def open_orders(events: DataFrame) -> DataFrame:
    """Return open orders with their current stage and days spent in it, as of the archive's latest ``logged_at``."""
    as_of = events.agg(F.max("logged_at")).scalar()
    waiting_since = coalesce(*(stage.time_column for stage in reversed(STAGES)))
    return (
        get_order_milestones(events)
        .filter(col("completed_at").isNull() & waiting_since.isNotNull())
        .select(
            "order_id",
            current_stage().alias("current_stage"),
            waiting_since.alias("waiting_since"),
            elapsed_days(waiting_since, as_of).alias("waiting_days"),
        )
    )


def daily_backlog(events: DataFrame) -> DataFrame:
    """Count orders opened, closed and still open on every calendar day from the first order to the last change."""
    day = col("backlog_day")
    closed_at = when(
        col("completed_at").isNotNull(), greatest("created_at", "completed_at")
    )
    daily_changes = (
        get_stage_times(events, CREATED, COMPLETED)
        .filter(col("created_at").isNotNull())
        .select(
            posexplode(array(utc_date("created_at"), utc_date(closed_at))).alias(
                "closes", "backlog_day"
            )
        )
        .filter(day.isNotNull())
        .groupBy(day)
        .agg(
            count_if(col("closes") == 0).alias("opened"),
            count_if(col("closes") == 1).alias("closed"),
        )
    )
    # An unpartitioned window is safe here because there is at most one row per calendar day.
    day_window = Window.orderBy(day)
    gap_days = coalesce(datediff(lead(day).over(day_window), day) - 1, lit(0))
    backlog = daily_changes.withColumns(
        {
            "open_orders": F.sum(col("opened") - col("closed")).over(day_window),
            "quiet_days": gap_days,
        }
    )
    offset = col("offset")
    return backlog.withColumn("offset", explode(sequence(lit(0), "quiet_days"))).select(
        date_add(day, offset).alias("backlog_day"),
        when(offset == 0, col("opened")).otherwise(0).alias("opened_orders"),
        when(offset == 0, col("closed")).otherwise(0).alias("closed_orders"),
        "open_orders",
    )
