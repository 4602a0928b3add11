"""Queries on the application log."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import jobs
from shoptrail.plans import app_log
from shoptrail.queries import inputs
from shoptrail.queries.shared_sql import (
    ENTRIES_CTE,
    LOG_TIME_PATTERN,
    UUID_PATTERN,
    build_sessionize_cte,
)
from shoptrail.sources import app_log as app_log_format
from shoptrail.sources.bad_lines import DROP, BadLinePolicy
from shoptrail.sources.tables import read_repartitioned_table, read_table


def app_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per logger, thread and day, and report the log level of each group's earliest line."""
    return jobs.summarise_app_log(spark, inputs.text_files(spark, data_dir, "app_log"))


APP_LOG_STATS_SQL = f"""
    WITH {ENTRIES_CTE}
    SELECT logger, thread, logged_at::DATE AS log_date, count(*) AS line_count,
        first(log_level ORDER BY logged_at, log_level) AS log_level
    FROM entries GROUP BY 1, 2, 3
"""


def parse_app_log(
    spark: SparkSession, data_dir: str, bad_lines: BadLinePolicy = DROP
) -> DataFrame:
    """Parse the log into typed timestamp, level, process, thread, logger and message columns."""
    return app_log_format.parse_app_log(
        read_repartitioned_table(spark, data_dir, "app_log"), bad_lines
    )


PARSE_APP_LOG_SQL = f"WITH {ENTRIES_CTE} SELECT * FROM entries"


def app_log_multiline_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach each stack trace to the preceding log entry and extract its root cause."""
    return app_log.extract_stack_traces(read_table(spark, data_dir, "app_log"))


APP_LOG_MULTILINE_ENTRIES_SQL = f"""
    WITH {ENTRIES_CTE},
    owned AS (
        SELECT line_id AS position, line, max(if(regexp_matches(line, '^{LOG_TIME_PATTERN}'), line_id, NULL))
            OVER (PARTITION BY log_file ORDER BY line_id) AS owner
        FROM app_log
    )
    SELECT line_id, log_file, logger, log_level, count(*) AS trace_lines,
        string_agg(line, chr(10) ORDER BY position) AS trace,
        split_part(coalesce(arg_max(line[12:], position) FILTER (starts_with(line, 'Caused by: ')),
            arg_min(line, position)), ':', 1) AS root_cause
    FROM entries JOIN owned ON owner = line_id AND position <> line_id GROUP BY 1, 2, 3, 4
"""


def app_log_hourly_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line counts by log level and the error rate for each logger and hour."""
    return app_log.hourly_level_counts(inputs.read_log_entries(spark, data_dir))


APP_LOG_HOURLY_LEVELS_SQL = f"""
    WITH {ENTRIES_CTE}
    SELECT logger, date_trunc('hour', logged_at) AS hour_start,
        count(*) FILTER (log_level = 'ERROR') AS error_count, count(*) FILTER (log_level = 'WARN') AS warn_count,
        count(*) FILTER (log_level = 'INFO') AS info_count,
        count(*) - error_count - warn_count - info_count AS other_count, error_count / count(*) AS error_share
    FROM entries GROUP BY 1, 2
"""


def app_log_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of closely spaced errors for each logger."""
    return app_log.detect_error_bursts(inputs.read_log_entries(spark, data_dir))


APP_LOG_ERROR_BURSTS_SQL = f"""
    WITH {ENTRIES_CTE}, errors AS (FROM entries WHERE log_level = 'ERROR'), {build_sessionize_cte("errors", "logger", "logged_at", 60)}
    SELECT logger, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS error_count,
        count(DISTINCT log_file) AS file_count
    FROM runs GROUP BY logger, run_no HAVING count(*) >= 3
"""


def app_log_message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by pattern after masking UUIDs and numbers."""
    return app_log.count_message_patterns(inputs.read_log_entries(spark, data_dir))


APP_LOG_MESSAGE_PATTERNS_SQL = f"""
    WITH {ENTRIES_CTE}
    SELECT logger, log_level,
        regexp_replace(regexp_replace(message, '{UUID_PATTERN}', '<id>', 'g'), '[0-9]+', '<n>', 'g') AS pattern,
        count(*) AS line_count, min(logged_at) AS first_seen_at, max(logged_at) AS last_seen_at
    FROM entries GROUP BY 1, 2, 3
"""


def orders_with_logged_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders referenced in error messages, with their completion status."""
    return app_log.orders_with_errors(
        inputs.read_log_entries(spark, data_dir), inputs.events(spark, data_dir)
    )


ORDERS_WITH_LOGGED_ERRORS_SQL = f"""
    WITH {ENTRIES_CTE},
    named AS (
        SELECT DISTINCT line_id, logged_at, lower(unnest(regexp_extract_all(message, '{UUID_PATTERN}'))) AS order_id
        FROM entries WHERE log_level = 'ERROR'
    )
    SELECT order_id, count(*) AS error_count, min(logged_at) AS first_error_at, max(logged_at) AS last_error_at,
        order_id IN (SELECT order_id FROM order_events WHERE completed_date IS NOT NULL) AS is_completed
    FROM named WHERE order_id IN (SELECT order_id FROM order_events) GROUP BY order_id
"""
