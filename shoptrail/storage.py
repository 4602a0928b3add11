"""Utilities for accessing shared cluster storage.

Intermediate results are written to ``spark.checkpoint.dir`` so that they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_materialized_locations: ContextVar[list["Location"] | None] = ContextVar(
    "own_steps", default=None
)


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate results. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not runs_locally(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this application's scratch directory, which is safe to delete after it exits."""
    return f"{shared_folder(spark)}/shoptrail-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so downstream steps can reuse it without recomputation.

    Storing the result as Parquet gives Spark size statistics and enables column and partition pruning
    in later steps.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.partitionBy(*partition_by).parquet(path)
    if (locations := _materialized_locations.get()) is not None:
        locations.append(Location(df.sparkSession, path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete only the directories that :func:`materialize` created within this context.

    Write the final result elsewhere before exiting: DataFrames backed by these directories become unreadable.
    """
    locations = []
    token = _materialized_locations.set(locations)
    try:
        yield
    finally:
        _materialized_locations.reset(token)
        for location in locations:
            location._files.delete(location._path, True)


class Location:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._path)

    def create_marker(self) -> None:
        """Create an empty marker file at this path, failing if it already exists."""
        self._files.create(self._path, False).close()
