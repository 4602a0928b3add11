"""Structured Streaming file sources for Parquet and text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from shoptrail.storage import Location

# Caps micro-batch input per core regardless of backlog size, unless a file limit is given.
_BATCH_BYTES_PER_CORE = 128 * 2**20


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option(
        "maxBytesPerTrigger",
        _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in a folder, or a single file, with an explicit schema."""
    path = str(path)
    if Location(spark, path).is_file():
        # The file source requires a folder or a glob, so express a single file as a glob.
        parent, _, name = path.rpartition("/")
        path = f"{parent or '.'}/{{{name}}}"
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the text files arriving in a folder, with each line's source path in ``text_file``.

    Streaming DataFrames don't support row numbering, so ``line_id`` is null here; ``StreamJob`` populates it
    for each micro-batch.
    """
    lines = _create_stream_reader(spark, files_per_batch).text(str(folder))
    return lines.select(lit(None).cast("bigint"), "_metadata.file_path", "value").toDF(
        "line_id", "text_file", "line"
    )
