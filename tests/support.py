"""Test helpers for comparing results, simulating large inputs and injecting job failures."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from pathlib import Path
from types import ModuleType
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from pharmaloom.catalogue.inputs import SOURCES
from pharmaloom.operators import frames, joins, sets
from pharmaloom.storage.files import publish

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


class Catalogue:
    """A directory of Parquet source tables, registered as DuckDB views."""

    def __init__(self, folder: Path | str):
        self.folder = str(folder)
        self.database = duckdb.connect()
        for name in SOURCES:
            self.database.read_parquet(f"{folder}/{name}.parquet").create_view(name)

    def rows(self, sql: str) -> list[tuple]:
        return self.database.sql(sql).fetchall()

    def value(self, sql: str):
        return self.rows(sql)[0][0]

    def assert_equal(self, actual_df: DataFrame, sql: str) -> None:
        """Assert that column names, types and rows (with duplicates) match the SQL result."""
        expected = self.database.sql(sql)
        types = (str(dtype).lower() for dtype in expected.types)
        columns = zip(
            expected.columns, (_SPARK_TYPES.get(dtype, dtype) for dtype in types)
        )
        assert actual_df.dtypes == list(columns)
        assert_rows_equal(actual_df, expected.fetchall())


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Return the rows as a multiset, with floats rounded to 12 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert (
        not extra and not missing
    ), f"extra: {extra!r:.1500}\nmissing: {missing!r:.1500}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    with ExitStack() as stack:
        for key, value in values.items():
            if (previous_value := spark.conf.get(key, None)) is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths: disable auto-broadcast and coalescing, lower skew limits."""
    values = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with (
        patch.object(joins, "ROWS_PER_CELL", 2),
        patch.object(frames, "COPIES_PER_PIECE", 3),
        patch.object(sets, "TILE_SIDE", 2),
        settings(spark, values),
    ):
        yield


def crash_before_publish(module: ModuleType, suffix: str) -> AbstractContextManager:
    """Patch `module` to fail between writing and publishing a path that ends with `suffix`."""

    def publish_or_crash(spark, path, write):
        def write_and_crash(staging_path: str) -> None:
            write(staging_path)
            raise InterruptedError(path)

        return publish(spark, path, write_and_crash if path.endswith(suffix) else write)

    return patch.object(module, "publish", publish_or_crash)
