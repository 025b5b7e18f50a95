"""Write-once Parquet tables. Writing to an existing directory is an error."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

from pharmaloom.storage.files import publish, require_path_absent, write_report


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a new directory and return a DataFrame that reads from it."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return _read_back(rows, path)


def write_table_with_metrics(rows: DataFrame, path: str, *metrics: Column) -> None:
    """Write ``rows`` with a report of ``metrics`` (default ``n_rows``) observed during the write."""
    observation = Observation()
    rows.observe(observation, *(metrics or [count("*").alias("n_rows")])).write.parquet(
        path
    )
    write_report(rows.sparkSession, path, **observation.get)


def write_table_atomically(rows: DataFrame, path: str) -> DataFrame:
    """Like :func:`write_table`, but publish the directory atomically, with an ``n_rows`` report."""
    require_path_absent(rows.sparkSession, path)
    publish(
        rows.sparkSession,
        path,
        lambda staging_path: write_table_with_metrics(rows, staging_path),
    )
    return _read_back(rows, path)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
