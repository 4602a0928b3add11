"""Parse application logs in the format ``<header> <logger> : <message>``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from shoptrail.sources.bad_lines import DROP, BadLinePolicy
from shoptrail.sources.log_header import split_log_line

# Matches a qualified class name, its padding, and the colon and space before the message.
LOGGER_PATTERN = r"((?:[A-Za-z0-9-]++\.)++[\w$]++) *+: ?"


def classify_app_log(
    lines: DataFrame, logger_pattern: str = LOGGER_PATTERN
) -> DataFrame:
    """Add ``logged_at``, ``log_level``, ``pid``, ``thread``, ``logger``, ``message`` and ``reason``.

    ``logger_pattern`` must match everything between the header and the message, and capture the logger name.
    """
    reason = when(col("log_level") == "", "bad_layout").when(
        col("logged_at").isNull(), "bad_time"
    )
    return split_log_line(lines, logger_pattern, "logger", "message").withColumn(
        "reason", reason
    )


def parse_app_log(
    lines: DataFrame,
    bad_lines: BadLinePolicy = DROP,
    logger_pattern: str = LOGGER_PATTERN,
) -> DataFrame:
    """Parse an application log into typed records. Banners and stack traces are treated as malformed lines."""
    return bad_lines.apply(classify_app_log(lines, logger_pattern))
