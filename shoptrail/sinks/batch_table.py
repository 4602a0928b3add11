"""A Parquet table that incremental and streaming jobs update one named batch at a time.

Each batch writes its rows to a new folder under ``data/`` and then creates an empty marker under ``commits/``.
Readers see only committed folders, so a failed job leaves the last committed snapshot intact. Writes are
idempotent: a batch whose name is already committed is skipped. A batch stores only its changed rows, and data
files are immutable. Tables that batches also read are partitioned by day or by a hash of the key, so a batch
scans only the affected partitions.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from shoptrail.operators.lookup import create_dataframe
from shoptrail.storage import Location

MIN_BUCKETS = 16


class _Commit(NamedTuple):
    """Metadata for a data folder containing the changes of all versions from ``since`` through ``version``."""

    version: int
    since: int
    buckets: int
    data_name: str
    batch: str

    @classmethod
    def from_marker(cls, marker: str) -> "_Commit":
        version, since, buckets, data_name, batch_name = marker.split("_", 4)
        return cls(
            int(version), int(since), int(buckets), data_name, unquote(batch_name)
        )

    @property
    def marker(self) -> str:
        return f"{self.version:012d}_{self.since}_{self.buckets}_{self.data_name}_{quote(self.batch, safe='')}"


class BatchTable:
    """A single-writer table. An instance sees the snapshot as of its creation, plus its own commits.

    Args:
        schema: The table schema as a DDL string.
        keys: The primary key columns, used by :meth:`upsert`. They must not be null.
        fold_every: The compaction interval. With 16, every 16th batch is compacted with the previous 15, every
            256th with the previous 255, and so on. Reads then span few folders, and write amplification stays
            low. ``None`` disables compaction.
        partition: A non-null, low-cardinality integer partition expression, such as a day number. If the table has
            keys, it may depend only on the key columns.
        bucketed: Partition by a hash of the keys instead. The bucket count is the cluster's core count at the first
            batch, with a minimum of ``MIN_BUCKETS``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str] = (),
        fold_every: int | None = 16,
        partition: Column | None = None,
        bucketed: bool = False,
    ):
        if fold_every is not None and fold_every < 2:
            raise ValueError("fold_every must be at least 2")
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._keys = list(keys)
        self._fold_every = fold_every
        self._commits = [
            _Commit.from_marker(name)
            for name in Location(spark, f"{self._folder}/commits").names()
        ]
        if any(
            commit.version != version for version, commit in enumerate(self._commits)
        ):
            raise RuntimeError(
                f"{folder} has lost a commit, or has had two writers at once"
            )
        num_cores = spark.sparkContext.defaultParallelism
        self._buckets = (
            self._commits[0].buckets if self._commits else max(MIN_BUCKETS, num_cores)
        )
        self._partition = (
            pmod(xxhash64(*self._keys), lit(self._buckets)) if bucketed else partition
        )

    @property
    def batches(self) -> list[str]:
        """The names of the committed batches, oldest first."""
        return [commit.batch for commit in self._commits]

    def read(
        self,
        matching: DataFrame | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the current snapshot. Either argument enables partition pruning.

        Args:
            matching: Return only rows whose key appears in this DataFrame. It must have exactly the key columns.
            partitions: Return only rows in these partitions.
        """
        live_commits = self._live_commits()
        if (
            live_commits
            and matching is not None
            and partitions is None
            and self._partition is not None
        ):
            partitions = self.partitions_of(matching)
        df = self._scan(live_commits, partitions)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        if len(live_commits) > 1:
            df = self._newest(df)
        return df.filter(~col("_removed")).select(*self._columns)

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of the rows in ``df``."""
        return {
            partition
            for (partition,) in df.select(self._partition).distinct().collect()
        }

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Append rows to a table without keys."""
        self._commit(self._present(df), batch_name)

    def replace(self, df: DataFrame, batch_name: str) -> None:
        """Replace the table's entire contents with ``df``."""
        self._commit(self._present(df), batch_name, replaces_all=True)

    def upsert(
        self, df: DataFrame, batch_name: str, remove: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``remove``. Keys must be unique across both inputs."""
        changes = self._present(df)
        if remove is not None:
            tombstones = remove.select(*self._keys, lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(changes, batch_name)

    def merge(
        self, df: DataFrame, batch_name: str, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Union ``df`` with the existing rows for its keys, reduce to one row per key with ``combine``, and upsert."""
        if batch_name not in self.batches:
            existing_df = self.read(matching=df.select(*self._keys))
            self.upsert(combine(existing_df.unionByName(df)), batch_name)

    def accumulate(self, df: DataFrame, batch_name: str) -> None:
        """Add the non-key values in ``df`` to the stored totals for each key."""
        sums = [
            F.sum(name).alias(name) for name in self._columns if name not in self._keys
        ]
        self.merge(
            df,
            batch_name,
            lambda combined_df: combined_df.groupBy(*self._keys).agg(*sums),
        )

    def superseded_folders(self) -> list[str]:
        """List the data folders that the current snapshot no longer references, for external retention cleanup."""
        return [
            self._data_folder(commit)
            for commit in sorted(set(self._commits) - set(self._live_commits()))
        ]

    def _live_commits(self) -> list[_Commit]:
        """Return the commits that make up the current snapshot, newest first."""
        live_commits, version = [], len(self._commits) - 1
        while version >= 0:
            live_commits.append(self._commits[version])
            version = live_commits[-1].since - 1
        return live_commits

    def _commits_to_fold(self, version: int) -> list[_Commit]:
        span = 1
        while self._fold_every and (version + 1) % (span * self._fold_every) == 0:
            span *= self._fold_every
        return [
            commit for commit in self._live_commits() if commit.version > version - span
        ]

    def _data_folder(self, commit: _Commit) -> str:
        return f"{self._folder}/data/{commit.data_name}"

    def _scan(
        self, commits: Sequence[_Commit], partitions: Collection[int] | None = None
    ) -> DataFrame:
        folders = [self._data_folder(commit) for commit in commits]
        if partitions is not None:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in Location(self._spark, folder).names()
                if name.startswith("_part=")
                and int(name.removeprefix("_part=")) in partitions
            ]
        schema = f"{self._schema}, _removed boolean, _version bigint"
        if not folders:
            return create_dataframe(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        """Deduplicate to the latest version per key. A key has at most one row per folder, so the windows are small."""
        if not self._keys:
            return df
        version_rank = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("_version"))
        )
        return df.withColumn("_age", version_rank).filter(col("_age") == 1).drop("_age")

    def _present(self, df: DataFrame) -> DataFrame:
        return df.select(*self._columns, lit(False).alias("_removed"))

    def _commit(
        self, changes: DataFrame, batch_name: str, replaces_all: bool = False
    ) -> None:
        if batch_name in self.batches:
            return
        version = len(self._commits)
        start_version = 0 if replaces_all else version
        df = changes.withColumn("_version", lit(version).cast("bigint"))
        if not replaces_all and (to_compact := self._commits_to_fold(version)):
            start_version = to_compact[-1].since
            df = self._newest(self._scan(to_compact).unionByName(df))
        if start_version == 0:
            df = df.filter(~col("_removed"))
        commit = _Commit(
            version, start_version, self._buckets, uuid.uuid4().hex, batch_name
        )
        if self._partition is None:
            df.write.parquet(self._data_folder(commit))
        else:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            rebalanced_df = df.withColumn("_part", self._partition).hint(
                "rebalance", "_part"
            )
            rebalanced_df.write.partitionBy("_part").parquet(self._data_folder(commit))
        Location(self._spark, f"{self._folder}/commits/{commit.marker}").create_marker()
        self._commits.append(commit)
