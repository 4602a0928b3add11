"""Parse the line header shared by the event log and the application log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.functions.text import extract_leading_fields, null_if_empty
from shoptrail.functions.times import parse_utc
from shoptrail.operators.evaluation import with_columns_evaluated_once

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
TIME_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}"
# <time> <level> <pid> --- [<thread>], where the level may be padded and the thread ends at the first closing bracket.
_HEADER_PATTERN = rf"({TIME_PATTERN}) ++([^ \n]++) ([^ \n]++) --- \[([^\]\n]*+)\]"


def split_log_line(
    lines: DataFrame, source_pattern: str, source_column: str, body_column: str
) -> DataFrame:
    """Split each log line into its header fields, source and body.

    ``source_column`` holds the single group that ``source_pattern`` captures after the header, and ``body_column``
    holds the rest of the line. ``logged_at`` is null if the line doesn't match or its timestamp is invalid.
    """
    fields = col("_fields")
    extracted_fields = extract_leading_fields(
        col("line"), f"{_HEADER_PATTERN} {source_pattern}"
    )
    column_names = ("log_level", "pid", "thread", source_column, body_column)
    return with_columns_evaluated_once(lines, _fields=extracted_fields).select(
        *lines.columns,
        parse_utc(null_if_empty(fields[0])).alias("logged_at"),
        *(
            fields[index].alias(name)
            for index, name in enumerate(column_names, start=1)
        ),
    )
