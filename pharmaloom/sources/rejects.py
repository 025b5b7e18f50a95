"""Quarantine malformed input in a JSON Lines reject log instead of failing the job.

Every parser sets a ``reason`` on rejected rows and keeps the raw input in ``record``.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from pharmaloom.functions.columns import ColumnOrName

REJECT_SCHEMA = (
    StructType()
    .add("file_name", "string")
    .add("record", "string")
    .add("reason", "string")
)


def accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reason").isNull()).drop("record", "reason")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected rows as log entries, including ``file_name`` if available."""
    columns = [name for name in REJECT_SCHEMA.names if name in parsed_df.columns]
    return parsed_df.filter(col("reason").isNotNull()).select(*columns)


def select_with_reject_columns(
    parsed_df: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Select only ``columns`` and the reject columns (null for accepted rows) to reduce storage."""
    is_rejected = col("reason").isNotNull()
    reject_cols = (
        when(is_rejected, col(name)).alias(name) for name in rejected(parsed_df).columns
    )
    return parsed_df.select(*columns, *reject_cols)


def quarantine(parsed_df: DataFrame, log_path: str) -> DataFrame:
    """Write the rejected rows to a new log and return the accepted rows.

    This evaluates ``parsed_df`` twice, which costs no more than materializing it in full. Jobs
    that need only some columns, or that reuse them, should first materialize the result of
    :func:`select_with_reject_columns` so that the input is parsed only once.
    """
    rejected(parsed_df).write.json(log_path)
    return accepted(parsed_df)


def new_run_log_path(log_dir: str) -> str:
    """Return a unique, timestamped path under ``log_dir`` for this run's reject log."""
    return f"{log_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Read all reject logs written by :func:`quarantine` at or under ``path``."""
    return spark.read.schema(REJECT_SCHEMA).json(path, recursiveFileLookup=True)
