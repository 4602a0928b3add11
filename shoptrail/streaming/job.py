"""Base class and utilities for streaming jobs with large state and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from shoptrail.sinks.batch_table import BatchTable
from shoptrail.sources.lines import add_line_numbers
from shoptrail.storage import runs_locally, temporary_steps

# Session config overrides these defaults. Without a watermark, state must be able to grow beyond the JVM heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MAX_LINES_PER_BATCH = 10**12


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires ``update`` output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task; partial aggregation combines them before
    the shuffle. ``current_timestamp`` is constant within a micro-batch, so a row is new if its minimum and maximum
    batch timestamps are equal.
    """
    grouped = stream_df.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream_df.columns
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables under ``folder``.

    A new instance with the same folder resumes from the checkpoint. Spark replays the unfinished micro-batch
    with the same batch ID, and each table skips batches it has already committed.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @cached_property
    def text_files(self) -> BatchTable:
        """Table recording the ``line_id`` range assigned to each source text file."""
        return self._output_log(
            "text_files", "text_file string, first_line_id bigint, last_line_id bigint"
        )

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming DataFrame from the input streams."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Apply one micro-batch of :meth:`transform` output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"1 minute"``).

        Without an interval, process the available files and stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
        )
        with self._session_defaults():
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def _table(
        self, name: str, schema: str, keys: Sequence[str] = (), **table_options
    ) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/{name}", schema, keys, **table_options
        )

    def _output_log(self, name: str, schema: str) -> BatchTable:
        """Return an append-only table. Compaction is disabled because micro-batches never read it."""
        return BatchTable(self.spark, f"{self.folder}/{name}", schema, fold_every=None)

    @temporary_steps()
    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Force evaluation so that Spark updates its state store even if every table skips this batch.
            batch_df.count()
            self.apply(
                (
                    self._with_line_ids(batch_df, batch_id)
                    if "text_file" in batch_df.columns
                    else batch_df
                ),
                str(batch_id),
            )
        finally:
            batch_df.unpersist()

    def _with_line_ids(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Add a ``line_id`` derived from the batch ID and the row's position in the batch, stable across replays."""
        numbered_df = add_line_numbers(batch_df, "text_file", across_files=True)
        numbered_df = numbered_df.withColumn(
            "line_id", col("line_no") + batch_id * _MAX_LINES_PER_BATCH
        ).drop("line_no")
        line_id_bounds = F.min("line_id").alias("first_line_id"), F.max(
            "line_id"
        ).alias("last_line_id")
        self.text_files.append(
            numbered_df.groupBy("text_file").agg(*line_id_bounds), str(batch_id)
        )
        return numbered_df.drop("text_file")

    @contextmanager
    def _session_defaults(self) -> Iterator[None]:
        """Temporarily apply defaults for unset config keys.

        A query copies the session config at startup, so the defaults are only needed while it starts.
        """
        defaults = dict(_STATE_DEFAULTS)
        if runs_locally(self.spark):
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        unset_keys = [key for key in defaults if self.spark.conf.get(key, None) is None]
        for key in unset_keys:
            self.spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)
