"""Helpers that load tables from a data directory in the formats the jobs expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.sources.app_log import parse_app_log
from shoptrail.sources.arrivals import read_parquet_stream
from shoptrail.sources.clickstream import parse_clickstream, parse_visits
from shoptrail.sources.libsvm import parse_examples
from shoptrail.sources.tables import (
    SCHEMAS,
    read_repartitioned_table,
    read_table,
    table_path,
)
from shoptrail.storage import new_scratch_path


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``order_events`` table."""
    return read_table(spark, data_dir, "order_events")


def read_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the application log, dropping malformed lines."""
    return parse_app_log(read_repartitioned_table(spark, data_dir, "app_log"))


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the visit log, dropping malformed lines."""
    return parse_visits(read_repartitioned_table(spark, data_dir, "visit_log"))


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the visit and purchase logs, dropping malformed lines."""
    return parse_clickstream(
        *(
            read_repartitioned_table(spark, data_dir, name)
            for name in ("visit_log", "purchase_log")
        )
    )


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the LIBSVM labelled vectors, dropping malformed lines."""
    return parse_examples(read_repartitioned_table(spark, data_dir, "libsvm_lines"))


def text_files(
    spark: SparkSession, data_dir: str, table: str, feed: str | None = None
) -> str:
    """Write a table's raw lines to text files, optionally filtered by ``feed``, and return the output directory."""
    lines = read_repartitioned_table(spark, data_dir, table)
    output_dir = new_scratch_path(spark, feed or table)
    (lines.filter(col("feed") == feed) if feed else lines).select("line").write.text(
        output_dir
    )
    return output_dir


def read_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's Parquet files as a streaming DataFrame."""
    return read_parquet_stream(spark, table_path(data_dir, table), SCHEMAS[table])
