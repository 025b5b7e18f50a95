"""DataFrame utilities shared by the other operators."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, explode, least, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pharmaloom.functions.columns import explode_structs, record
from pharmaloom.storage.scratch import checkpoint

COPIES_PER_PIECE = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, with a size known to the Spark optimizer."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated once per row, however often later steps use them.

    Spark inlines an ordinary column's expression into every filter that references it, which would
    run a parser once per condition. Using a generator blocks this predicate pushdown.
    """
    return rows.select("*", explode_structs([record(**columns)]))


def with_totals(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to every row, computing the input only once."""
    rows = checkpoint(rows)
    return rows.withColumns(
        {name: rows.agg(expr).scalar() for name, expr in aggregates.items()}
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent ``steps`` concurrently to use idle cores, returning their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def fan_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a row explosion so AQE cannot coalesce based on the small input size."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def expand_copies(
    rows: DataFrame, count: str, in_place: int | None = None
) -> DataFrame:
    """Repeat each row ``count`` times, distributing large counts across tasks in chunks.

    Only rows with at most ``in_place`` copies skip the shuffle. This threshold defaults to, and is
    capped at, ``COPIES_PER_PIECE``.
    """
    other_columns = [name for name in rows.columns if name != count]
    n_copies = col(count)
    skip_shuffle = n_copies <= min(in_place or COPIES_PER_PIECE, COPIES_PER_PIECE)
    remaining_copies = explode(sequence(n_copies, lit(1), lit(-COPIES_PER_PIECE)))
    chunks_df = fan_out(rows.where(~skip_shuffle).withColumn(count, remaining_copies))
    repeats = array_repeat(lit(0), least(n_copies, lit(COPIES_PER_PIECE)).cast("int"))
    combined_df = rows.where(skip_shuffle).unionByName(chunks_df)
    return combined_df.select(*other_columns, explode(repeats).alias(count)).drop(count)
