"""Helpers for parsing text lines into fields."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_replace, split, when

UUID_PATTERN = r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}"


def extract_leading_fields(line: Column, pattern: str) -> Column:
    """Return an array of the groups that ``pattern`` captures at the start of a line, followed by the remainder.

    All elements are empty if the line doesn't match. The pattern is evaluated once per line, whereas
    ``regexp_extract`` would evaluate it once per field. Capture groups must not match a newline.
    """
    group_count = re.compile(pattern).groups
    replacement = "".join(f"${index}\n" for index in range(1, group_count + 1))
    return split(
        regexp_replace(line, rf"(?s)\A(?:{pattern}|.*)", replacement),
        "\n",
        group_count + 1,
    )


def split_fields(line: Column, separator: str, field_count: int) -> Column:
    """Split a line into its first ``field_count`` fields plus any remainder. Quoting is not supported."""
    pattern = separator if separator == " " else re.escape(separator)
    return split(line, pattern, field_count + 1)


def trim_blanks(text: Column) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return btrim(text, lit(" \t"))


def small_integer(text: Column) -> Column:
    """Parse an optionally signed integer of 1 to 9 digits, returning null for anything else."""
    return when(text.rlike(r"\A[+-]?[0-9]{1,9}\z"), text.try_cast("bigint"))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)
