"""Helpers for adding an operator's output columns to a DataFrame with an arbitrary schema."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.functions.records import quoted
from shoptrail.llm.arrays import iter_slices

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 4 * 2**20
# Sending a batch to Python keeps several off-heap copies of it, and Spark's default limit is eight times this.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if the name contains dots."""
    return col(quoted(name))


def text_of(name: str) -> Column:
    """Cast the named column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(quoted_col(name).cast("string")), lit(""))


def pack_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the working ``columns``."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_columns(df: DataFrame, *names: str) -> DataFrame:
    """Restore the input columns nested by ``pack_columns`` and add the named working columns."""
    struct_name = _unique_column_name(df.schema["row"].dataType.names)
    return _flatten_struct(
        df.select("row.*", struct(*names).alias(struct_name)), struct_name
    )


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of the DDL ``schema``, computed in an Arrow UDF without a shuffle.

    ``compute`` takes one Arrow array per input and returns one array or list per new column. Each call receives at
    most ``slice_bytes``, or a single larger row, so its memory use doesn't depend on the session's batch size.
    If the session has no Arrow batch byte limit, this sets one suited to long texts.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    @arrow_udf(return_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, slice_bytes):
                columns = zip(compute(*batch_slice.flatten()), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(data, field.type) for data, field in columns],
                    fields=fields,
                )
                pa.default_memory_pool().release_unused()

    input_struct = struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    struct_name = _unique_column_name(df.columns)
    # The explode blocks predicate pushdown, so filtering on the new columns doesn't evaluate the UDF twice.
    return _flatten_struct(
        df.withColumn(struct_name, explode(array(compute_udf(input_struct)))),
        struct_name,
    )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply an expensive ``compute`` function to each group. The caller must ensure that groups are small."""

    def compute_group(group: pa.Table) -> pa.Table:
        return compute(group)

    return repartition_and_group(df, keys).applyInArrow(compute_group, schema)


def repartition_and_group(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Repartition and group by ``keys`` for expensive per-group work, using the session's shuffle partition count."""
    # An explicit count stops AQE from coalescing partitions that are small in bytes but expensive to process.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def _unique_column_name(existing_names: Sequence[str]) -> str:
    return "_added".ljust(1 + max(map(len, existing_names), default=0), "_")


def _flatten_struct(df: DataFrame, struct_name: str) -> DataFrame:
    field_names = df.schema[struct_name].dataType.names
    return df.withColumns({name: col(struct_name)[name] for name in field_names}).drop(
        struct_name
    )
