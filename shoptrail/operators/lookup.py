"""Create DataFrames from in-memory records and use them as lookup tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.operators.joins import salted_join

MAX_BROADCAST_BYTES = 32 * 2**20


def _to_arrow(records: Sequence, schema: StructType) -> pa.Table:
    columns = pa.array(records, type=pa.struct(to_arrow_schema(schema))).flatten()
    return pa.table(columns, names=schema.names)


def create_dataframe(spark: SparkSession, records: Sequence, schema: str) -> DataFrame:
    """Create a DataFrame with a DDL ``schema`` from flat or nested records, given as tuples or dicts.

    Passing an Arrow table gives Spark the exact size and avoids starting Python workers on the executors.
    """
    parsed_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow(records, parsed_schema), parsed_schema)


def enrich_with_lookup(
    df: DataFrame,
    records: Sequence,
    schema: str,
    keys: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join ``df`` to the lookup ``records`` on ``keys``. Unmatched rows get null lookup fields.

    A lookup table within ``max_broadcast_bytes`` is broadcast to avoid shuffling ``df``.
    """
    lookup = create_dataframe(df.sparkSession, records, schema)
    if _to_arrow(records, lookup.schema).nbytes <= max_broadcast_bytes:
        return df.join(broadcast(lookup), list(keys), "left")
    return salted_join(df, lookup, keys, "left").drop("is_matched")
