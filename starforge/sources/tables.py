"""File-based Parquet and JSON tables with atomic writes."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from starforge import files
from starforge.operators.dedupe import last_per_key
from starforge.workspace import run_concurrently

logger = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def replace_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    file_format: str = "parquet",
    **options: str,
) -> dict[str, DataFrame]:
    """Atomically overwrite ``folder`` with one subfolder per table, and read the tables back."""
    spark = next(iter(tables.values())).sparkSession

    def write_tables(staging_dir: str) -> None:
        def write_table(name: str) -> None:
            tables[name].write.save(f"{staging_dir}/{name}", file_format, **options)

        run_concurrently(spark, write_table, tables)

    files.replace_folder(folder, write_tables)
    return {
        name: spark.read.load(f"{folder}/{name}", file_format, df.schema)
        for name, df in tables.items()
    }


def replace_partitioned(
    df: DataFrame, folder: str, partition_col: str, key: str
) -> DataFrame:
    """Overwrite ``folder`` with Parquet partitioned by ``partition_col``, and read it back.

    The secondary sort on the unique ``key`` keeps small partitions in few files, spreads skewed
    ones across tasks, and enables file skipping for key lookups. Values that start with the Hive
    null partition name are escaped with an underscore after that prefix.
    """
    escaped_df = df.withColumn(
        partition_col, F.regexp_replace(partition_col, f"^({_NULL_PARTITION})", "$1_")
    )
    files.replace_folder(
        folder,
        escaped_df.orderBy(partition_col, key).write.partitionBy(partition_col).parquet,
    )
    stored_df = (
        df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)
    )
    return stored_df.withColumn(
        partition_col, F.regexp_replace(partition_col, f"^({_NULL_PARTITION})_", "$1")
    )


class AppendTable:
    """An append-only table in which each commit is a subfolder published by an atomic rename.

    Spark's built-in append moves files one at a time, so a failure can expose a partial load.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format
        files.make_folder(path)

    def read(self, commits: Sequence[str] = ()) -> DataFrame:
        """Read the given commits, or all by default. Later commits are not visible in the result."""
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        paths = [f"{self.path}/{commit}" for commit in commits] or [self.path]
        return reader.load(paths, self.file_format)

    def has_commit(self, commit: str) -> bool:
        """Return whether the named commit has completed."""
        return files.exists(f"{self.path}/{commit}")

    def append(
        self,
        df: DataFrame,
        commit: str,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Append rows as a single named commit. Does nothing if the commit already exists.

        ``audit`` receives the written rows before they are published and can raise to abort.
        """
        if self.has_commit(commit):
            return
        staging_dir = f"_drafts/{files.generate_unique_name()}"
        df.write.save(f"{self.path}/{staging_dir}", self.file_format)
        if audit:
            audit(self.read([staging_dir]))
        files.move(f"{self.path}/{staging_dir}", f"{self.path}/{commit}")
        logger.info("committed %s to %s", commit, self.path)


class BatchTable(AppendTable):
    """An `AppendTable` with one commit per micro-batch and tiered compaction.

    Every `TIER` commits in a tier are compacted into one, so the active commit count and write
    amplification grow logarithmically with the number of batches. Compacted commits are sorted by
    ``order`` to enable file skipping for key lookups. Superseded commits move to ``_merged``.
    """

    TIER = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        order: Sequence[str],
        file_format: str = "parquet",
    ):
        super().__init__(spark, path, schema, file_format)
        self.order = order

    def add_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it is already committed."""
        self.append(df, self._name(batch_id))

    def compact_before(self, batch_id: int) -> None:
        """Compact the tier completed by the batches before ``batch_id``, if any.

        Call this before the batch reads the table. An interrupted compaction leaves duplicate rows
        visible, and is then completed when the batch is retried.
        """
        span = 1
        while batch_id and batch_id % (span * self.TIER) == 0:
            span *= self.TIER
        if span == 1:
            return
        start = self._name(batch_id - span)
        stop = self._name(batch_id)
        target_commit = f"{start}-span-{span}"
        commits = files.list_visible_names(self.path)
        source_commits = [
            name for name in commits if start <= name < stop and name != target_commit
        ]
        if source_commits:
            self.append(self.read(source_commits).orderBy(*self.order), target_commit)
            files.make_folder(f"{self.path}/_merged")
        for name in source_commits:
            files.move(f"{self.path}/{name}", f"{self.path}/_merged/{name}")

    @staticmethod
    def _name(batch_id: int) -> str:
        return f"batch-{batch_id:012d}"


class KeyedTable:
    """A merge-on-read table whose upsert cost is proportional to the size of the changes.

    A merge appends the changed rows, and a read returns the latest row per key. Once the change
    sets exceed the last full snapshot in size, or are too many to list quickly, they are compacted
    into a new snapshot. Commits before the latest snapshot are no longer read and may be expired.
    """

    _VERSION = "_version"
    _MOST_CHANGE_SETS = 100

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.keys = keys
        self._log = AppendTable(
            spark, path, StructType([*schema]).add(self._VERSION, LongType())
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current(self._live_commits()).drop(self._VERSION)

    def merge(self, changes: DataFrame, version: int) -> None:
        """Upsert rows by key. Versions must increase; replaying a version is idempotent."""
        versioned_df = changes.withColumn(self._VERSION, F.lit(version).cast("bigint"))
        # Write replayed versions too, as a stream only saves its state when the batch is consumed.
        self._log.append(
            versioned_df, f"{version:012d}-changes-{files.generate_unique_name()}"
        )
        base, *deltas = live_commits = self._live_commits()
        if len(deltas) >= self._MOST_CHANGE_SETS or sum(
            map(self._size, deltas)
        ) > self._size(base):
            self._log.append(self._current(live_commits), f"{version:012d}-snapshot")

    def _live_commits(self) -> list[str]:
        commits = files.list_visible_names(self._log.path)
        snapshot_indices = [
            index for index, name in enumerate(commits) if name.endswith("-snapshot")
        ]
        return commits[max(snapshot_indices, default=0) :]

    def _current(self, commits: Sequence[str]) -> DataFrame:
        df = self._log.read(commits)
        return last_per_key(df, self.keys, [self._VERSION]) if len(commits) > 1 else df

    def _size(self, commit: str) -> int:
        return files.size(f"{self._log.path}/{commit}")
