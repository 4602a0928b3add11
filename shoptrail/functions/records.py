"""Helpers for quoting column names and for formatting and hashing row fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    map_from_arrays,
    xxhash64,
)


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def format_labelled_field(df: DataFrame, field: int | str, label: str) -> Column:
    """Format a field, selected by index or name, as ``<label>: <value>``. Nulls are rendered as ``null``."""
    name = df.columns[field] if isinstance(field, int) else field
    return concat(
        lit(f"{label}: "), coalesce(col(quoted(name)).cast("string"), lit("null"))
    )


def field_map(names: Sequence[str]) -> Column:
    """Build a map from the given column names to their values cast to string."""
    values = [col(quoted(name)).cast("string") for name in names]
    return map_from_arrays(lit(list(names)), array(*values))


def content_checksum(*columns: Column | str) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent checksum string."""
    # xxhash64 skips nulls, so hash a null flag for each column as well.
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return concat_ws("-", count("*"), F.sum(row_hash.cast("decimal(28)")))
