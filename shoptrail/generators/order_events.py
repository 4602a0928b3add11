"""Synthetic order events that match the archive schema."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    sequence,
    struct,
    timestamp_millis,
    transform,
    unix_millis,
    when,
)

from shoptrail.functions.draws import Draws
from shoptrail.functions.times import DAY, add_seconds
from shoptrail.generators import DEFAULT_SEED, DEFAULT_START
from shoptrail.order_model import (
    APPROVED,
    CATEGORIES,
    COMPLETED,
    SHIPPED,
    STAGES,
    VALIDATED,
)


class DelayRange(NamedTuple):
    """A delay of ``low`` to ``high`` units of ``unit`` seconds, selected with a probability of ``percent``."""

    percent: int
    low: int
    high: int
    unit: int = 1


# Distribution of the delay between each stage and the previous one.
STAGE_DELAYS = {
    VALIDATED: [DelayRange(100, 1, 299)],
    APPROVED: [DelayRange(100, 1, 1799)],
    SHIPPED: [
        DelayRange(3, 30, 59, DAY),
        DelayRange(7, 10, 29, DAY),
        DelayRange(45, 3, 9, DAY),
        DelayRange(45, 1, 3 * DAY - 1),
    ],
    COMPLETED: [
        DelayRange(10, 7, 13, DAY),
        DelayRange(40, 3, 6, DAY),
        DelayRange(50, 1, 3 * DAY - 1),
    ],
}
# Inclusive ranges for the other generated values.
CUSTOMER_NUMBER_RANGE = (0, 1_000_000)
ITEMS_PER_ORDER_RANGE = (1, 2)
QUANTITY_RANGE = (1, 5)
PRICE_RANGE = (0, 9999)
LOGGING_DELAY_RANGE_MS = (1, 499)
PROCESS_ID_RANGE = (0, 19_999)
THREAD_NUMBER_RANGE = (0, 49)


def generate_order_events(
    spark: SparkSession,
    order_count: int,
    seed: int = DEFAULT_SEED,
    start: datetime = DEFAULT_START,
    unfinished_share: float = 0.1,
    span_days: int = 90,
) -> DataFrame:
    """Generate events for ``order_count`` orders created within ``span_days`` after ``start``.

    An unfinished order stops after one to four stages.
    """
    if not 0 <= unfinished_share <= 1:
        raise ValueError("unfinished_share must be from 0 to 1")
    order_rng = Draws(seed, col("id"))
    stage_times = [
        timestamp_millis(
            unix_millis(lit(start))
            + order_rng.integer("creation", 0, span_days * DAY * 1000)
        )
    ]
    for stage in STAGES[1:]:
        stage_times.append(
            add_seconds(
                stage_times[-1],
                _sample_delay_seconds(
                    order_rng.within(lit(stage.name)), STAGE_DELAYS[stage]
                ),
            )
        )
    orders = spark.range(order_count).withColumns(
        {"order_id": order_rng.uuid("order"), "times": array(*stage_times)}
    )

    is_unfinished = order_rng.fraction("unfinished") < unfinished_share
    stage_count = when(
        is_unfinished, order_rng.integer("stages", 1, len(STAGES) - 1)
    ).otherwise(len(STAGES))
    stage_numbers = sequence(lit(0), stage_count.cast("int") - 1)
    return _stages_to_events(
        orders.withColumn("stage_no", explode(stage_numbers)), seed
    )


def generate_writer_columns(seed: int = DEFAULT_SEED) -> dict[str, Column]:
    """Generate per-event ``pid`` and ``thread`` columns to pass to ``append_event_log``."""
    event_rng = Draws(seed, col("event_id"))
    thread = concat(
        lit("thread-"), event_rng.integer("thread", *THREAD_NUMBER_RANGE).cast("string")
    )
    return {"pid": event_rng.integer("pid", *PROCESS_ID_RANGE), "thread": thread}


def _stages_to_events(stages: DataFrame, seed: int) -> DataFrame:
    stage_no = col("stage_no")
    stage_time = col("times")[stage_no]
    order_rng = Draws(seed, col("id"))
    event_rng = order_rng.within(stage_no)
    customer_rng = Draws(seed, order_rng.integer("customer", *CUSTOMER_NUMBER_RANGE))
    return stages.select(
        event_rng.uuid("event").alias("event_id"),
        lit([stage.event_name for stage in STAGES])[stage_no].alias("event_name"),
        lit([stage.status for stage in STAGES])[stage_no].alias("status"),
        "order_id",
        when(stage_no == 0, customer_rng.uuid("customer")).alias("customer_id"),
        when(stage_no == 0, _generate_items(order_rng)).alias("order_items"),
        *(
            when(stage_no == index, stage_time).alias(stage.date_column)
            for index, stage in enumerate(STAGES)
        ),
        timestamp_millis(
            unix_millis(stage_time)
            + event_rng.integer("delay", *LOGGING_DELAY_RANGE_MS)
        ).alias("logged_at"),
    )


def _sample_delay_seconds(rng: Draws, delay_ranges: list[DelayRange]) -> Column:
    options = [
        (delay.percent, rng.integer("length", delay.low, delay.high) * delay.unit)
        for delay in delay_ranges
    ]
    return rng.weighted("kind of wait", options)


def _generate_items(order_rng: Draws) -> Column:
    def generate_item(item_no: Column) -> Column:
        item_rng = order_rng.within(item_no)
        return struct(
            item_rng.uuid("item").alias("id"),
            concat(lit("Article "), item_no.cast("string")).alias("description"),
            item_rng.integer("quantity", *QUANTITY_RANGE).cast("int").alias("quantity"),
            item_rng.integer("price", *PRICE_RANGE).cast("double").alias("price"),
            order_rng.choice("category", CATEGORIES).alias("category"),
        )

    return transform(
        sequence(lit(1), order_rng.integer("items", *ITEMS_PER_ORDER_RANGE)),
        generate_item,
    )
