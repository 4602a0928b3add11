"""Avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed exactly once per row.

    Predicate pushdown inlines projected expressions into the filter, which reruns a parser for every field the
    filter references. Spark doesn't push these filters below a generator, so the columns are added through a
    generator that yields one output row per input row.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))
