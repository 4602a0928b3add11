"""Read text files into a DataFrame of lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from shoptrail.operators.joins import join_details
from shoptrail.storage import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line from ``path``, which may be a file, folder or glob on any file system.

    ``line_id`` is unique and increasing within a file, but not consecutive; ``log_file`` is the file's URI.
    Compressed files are decompressed based on their extension.
    """
    return spark.read.text(str(path)).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias("log_file"),
        col("value").alias("line"),
    )


def add_line_numbers(
    df: DataFrame, file_column: str = "log_file", across_files: bool = False
) -> DataFrame:
    """Materialize ``df`` and add ``line_no``, the 1-based line number per file. Rows must still be in file order.

    Unlike ``line_id``, it doesn't depend on how the files were split across tasks. With ``across_files``, numbering
    continues from file to file in name order. Only one row per file and task is sorted.
    """
    position_columns = {
        "_task": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    indexed_df = materialize(df.withColumns(position_columns))
    split_keys = [file_column, "_task"]
    split_stats = indexed_df.groupBy(*split_keys).agg(
        count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    window = (
        Window.orderBy(*split_keys)
        if across_files
        else Window.partitionBy(file_column).orderBy("_task")
    )
    offsets = split_stats.select(
        *split_keys, (F.sum("size").over(window) - col("last_serial")).alias("_shift")
    )
    return join_details(indexed_df, offsets, split_keys).select(
        *df.columns, (col("_serial") + col("_shift")).alias("line_no")
    )
