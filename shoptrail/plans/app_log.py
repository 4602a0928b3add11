"""Application log analysis. ``entries`` is the DataFrame returned by ``parse_app_log``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from shoptrail.functions.text import UUID_PATTERN
from shoptrail.functions.times import HOUR, MINUTE, floor_timestamp, utc_date
from shoptrail.operators.running import with_preceding_aggregates
from shoptrail.operators.sessions import sessionize
from shoptrail.sources.app_log import parse_app_log
from shoptrail.sources.log_header import TIME_PATTERN
from shoptrail.storage import materialize

_REPORTED_LEVELS = ("ERROR", "WARN", "INFO")
_CAUSE_PREFIX = "Caused by: "


def is_error() -> Column:
    """Return whether an entry's log level is exactly ``ERROR``."""
    return col("log_level") == "ERROR"


def daily_thread_stats(entries: DataFrame) -> DataFrame:
    """Count lines per logger, thread and day, with the earliest line's level (ties broken alphabetically)."""
    keys = ["logger", "thread", "log_date"]
    # Grouping by level first keeps the buffers fixed-width, so Spark can aggregate without sorting.
    per_level = (
        entries.withColumn("log_date", utc_date("logged_at"))
        .groupBy(*keys, "log_level")
        .agg(count("*").alias("line_count"), F.min("logged_at").alias("first_at"))
    )
    first_level = F.min(struct("first_at", "log_level"))["log_level"]
    return per_level.groupBy(*keys).agg(
        F.sum("line_count").alias("line_count"), first_level.alias("log_level")
    )


def hourly_level_counts(entries: DataFrame) -> DataFrame:
    """Count lines by level for each logger and hour, and compute the error rate."""
    level = col("log_level")
    return entries.groupBy(
        "logger", floor_timestamp("logged_at", HOUR).alias("hour_start")
    ).agg(
        *(
            count_if(level == name).alias(f"{name.lower()}_count")
            for name in _REPORTED_LEVELS
        ),
        count_if(~level.isin(*_REPORTED_LEVELS)).alias("other_count"),
        (count_if(is_error()) / count("*")).alias("error_share"),
    )


def detect_error_bursts(
    entries: DataFrame, gap_seconds: int = MINUTE, min_errors: int = 3
) -> DataFrame:
    """Find bursts of at least ``min_errors`` errors per logger, with no gap longer than ``gap_seconds``."""
    errors = entries.filter(is_error())
    bursts = sessionize(
        errors,
        "logger",
        "logged_at",
        gap_seconds,
        {"error_count": is_error()},
        distinct="log_file",
    )
    return bursts.filter(col("error_count") >= min_errors).withColumnRenamed(
        "distinct_count", "file_count"
    )


def count_message_patterns(entries: DataFrame) -> DataFrame:
    """Count lines per logger, level and message, with UUIDs masked as ``<id>`` and other numbers as ``<n>``."""
    pattern = regexp_replace(
        regexp_replace("message", UUID_PATTERN, "<id>"), "[0-9]+", "<n>"
    )
    return entries.groupBy("logger", "log_level", pattern.alias("pattern")).agg(
        count("*").alias("line_count"),
        F.min("logged_at").alias("first_seen_at"),
        F.max("logged_at").alias("last_seen_at"),
    )


def orders_with_errors(entries: DataFrame, events: DataFrame) -> DataFrame:
    """Return orders mentioned in error messages, with error counts, first and last error times and completion flag."""
    order_ids = array_distinct(
        transform(regexp_extract_all("message", lit(UUID_PATTERN), 0), lower)
    )
    errors = (
        entries.filter(is_error())
        .select(explode(order_ids).alias("order_id"), "logged_at")
        .groupBy("order_id")
        .agg(
            count("*").alias("error_count"),
            F.min("logged_at").alias("first_error_at"),
            F.max("logged_at").alias("last_error_at"),
        )
    )
    orders = events.groupBy("order_id").agg(
        (count("completed_date") > 0).alias("is_completed")
    )
    return errors.join(orders, "order_id")


def extract_stack_traces(lines: DataFrame) -> DataFrame:
    """Return multiline log entries, each with its ``trace`` and the trace's ``root_cause``.

    Takes raw log lines: a line with a leading timestamp starts an entry, and any other continues the previous entry
    in the same file. The root cause is the exception on the last ``Caused by:`` line, or else on the first trace line.
    """
    traces = (
        _with_entry_start_id(lines)
        .groupBy("log_file", "opening_id")
        .agg(
            sort_array(collect_list(struct("line_id", "continuation")))[
                "continuation"
            ].alias("trace")
        )
        .select(col("opening_id").alias("line_id"), "trace")
    )
    last_cause = try_element_at(
        F.filter("trace", lambda line: line.startswith(_CAUSE_PREFIX)), lit(-1)
    )
    cause = coalesce(substr(last_cause, lit(len(_CAUSE_PREFIX) + 1)), col("trace")[0])
    return parse_app_log(lines.join(traces, "line_id")).select(
        "line_id",
        "log_file",
        "logger",
        "log_level",
        size("trace").cast("bigint").alias("trace_lines"),
        array_join("trace", "\n").alias("trace"),
        substring_index(cause, ":", 1).alias("root_cause"),
    )


def _with_entry_start_id(lines: DataFrame) -> DataFrame:
    """Return the continuation lines, each with the ID of its entry's first line.

    Each file is bucketed at two levels by the high bits of ``line_id``, so that window partitions stay bounded
    regardless of file size, whether the IDs are dense or sparse.
    """
    is_entry_start = col("line").rlike(rf"\A{TIME_PATTERN}")
    marked = lines.select(
        "log_file",
        shiftright("line_id", 40).alias("section"),
        shiftright("line_id", 16).alias("block"),
        "line_id",
        when(is_entry_start, col("line_id")).alias("own_opening"),
        when(~is_entry_start, col("line")).alias("continuation"),
    )
    sort_columns = ["section", "block", "line_id"]
    forward_filled = with_preceding_aggregates(
        materialize(marked),
        ["log_file"],
        sort_columns,
        maxima={"opening_id": "own_opening"},
    )
    return forward_filled.filter(
        col("continuation").isNotNull() & col("opening_id").isNotNull()
    )
