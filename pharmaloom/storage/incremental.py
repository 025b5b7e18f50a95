"""Incremental tables updated through versioned, atomic and idempotent commits.

This makes it safe to replay a stream's last micro-batch or rerun a merge after a crash.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from pharmaloom.storage.buckets import create_partitioned_writer
from pharmaloom.storage.files import exists, publish, list_visible_children

DELETED = "is_deleted"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table stored as a directory of files, partitioned by ingestion ``batch``."""

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()

    def append(self, df: DataFrame, batch: int) -> None:
        writer = create_partitioned_writer(
            df.select(*self.schema.names), *self.partition_by
        )
        publish(
            self.spark,
            f"{self.path}/batch={batch}",
            writer.format(self.file_format).save,
        )

    def read_batches(self) -> DataFrame:
        """Read all rows, including the ``batch`` column."""
        schema = StructType(list(self.schema)).add("batch", "long")
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).format(self.file_format).load(self.path)

    def read(self) -> DataFrame:
        return self.read_batches().drop("batch")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per non-null key, stored as a snapshot plus deltas.

    Write cost is proportional to the size of the changes. After ``max_changes`` updates, the next
    one compacts the table into a new snapshot to keep reads cheap. Directories older than the
    latest snapshot are no longer read. If ``keys`` includes the bucket column, the files are
    sorted by it and filters on it are pushed down to the scan.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    max_changes: int = 16

    @classmethod
    def existing(
        cls, spark: SparkSession, path: str, keys: Sequence[str]
    ) -> "KeyedTable":
        """Open an existing table, inferring its schema from its snapshots."""
        return cls(spark, path, spark.read.parquet(f"{path}/*.snapshot").schema, keys)

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        version_dirs = self._live_folders()
        return _parse_version(version_dirs[-1]) if version_dirs else -1

    def read(self) -> DataFrame:
        return self._read(self._live_folders())

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Upsert ``df`` by key, deleting the keys of rows where ``is_deleted`` is true.

        Return False without writing if the table is already at or past ``version``.
        """
        version_dirs = self._live_folders()
        if version_dirs and version <= _parse_version(version_dirs[-1]):
            return False
        is_deleted = col(DELETED) if DELETED in df.columns else lit(False)
        changes = df.select(*self.schema.names, is_deleted.alias(DELETED))
        if not version_dirs:
            commit_type = "snapshot"
            output_df = _drop_deleted_rows(changes)
        elif len(version_dirs) > self.max_changes:
            commit_type = "snapshot"
            output_df = self._apply(self._read(version_dirs), changes)
        else:
            commit_type = "changes"
            output_df = changes.withColumn("version", lit(version).cast("long"))
        publish(
            self.spark,
            f"{self.path}/{version:012d}.{commit_type}",
            create_partitioned_writer(output_df).parquet,
        )
        return True

    def _live_folders(self) -> list[str]:
        names = list_visible_children(self.spark, self.path)
        snapshot_indexes = [
            i for i, name in enumerate(names) if name.endswith(".snapshot")
        ]
        return names[snapshot_indexes[-1] :] if snapshot_indexes else []

    def _read(self, version_dirs: list[str]) -> DataFrame:
        if not version_dirs:
            return self.spark.createDataFrame([], self.schema)
        snapshot_path, *change_paths = (f"{self.path}/{name}" for name in version_dirs)
        snapshot_df = self.spark.read.schema(self.schema).parquet(snapshot_path)
        if not change_paths:
            return snapshot_df
        changes = self.spark.read.parquet(*change_paths)
        columns = [*self.schema.names, DELETED]
        if len(change_paths) > 1:
            values = struct(*(name for name in columns if name not in self.keys))
            latest_values = max_by(values, "version").alias("newest")
            changes = (
                changes.groupBy(*self.keys)
                .agg(latest_values)
                .select(*self.keys, "newest.*")
            )
        return self._apply(snapshot_df, changes.select(*columns))

    def _apply(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        return _drop_deleted_rows(changes).unionByName(
            base_df.join(changes, list(self.keys), "left_anti")
        )


def _drop_deleted_rows(changes: DataFrame) -> DataFrame:
    return changes.filter(~col(DELETED)).drop(DELETED)


def _parse_version(folder: str) -> int:
    return int(folder.partition(".")[0])
