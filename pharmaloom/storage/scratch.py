"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They outlive any executor, so losing one never restarts an iterative job from its beginning.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from pharmaloom.storage.files import resolve_hadoop_path
from pharmaloom.storage.sizes import is_small
from pharmaloom.storage.tables import write_table

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the warehouse directory in local mode."""
    context = spark.sparkContext
    root_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if root_dir is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root_dir)
        return get_scratch_root(spark)
    return root_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique, unused scratch path."""
    parent = _current_scope.get() or f"{get_scratch_root(spark)}/pharmaloom"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a temporary directory that is deleted on exit."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _current_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, scope_dir)
        fs.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitions and their order."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`checkpoint`, but also count the rows in the same pass."""
    observation = Observation()
    return (
        checkpoint(rows.observe(observation, F.count("*").alias("n"))),
        observation.get["n"],
    )


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch table, which supports pruning and has a known size."""
    return write_table(rows, new_scratch_path(rows.sparkSession), partition_by)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    table = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return table, observation.get


def materialize_counting(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows matching ``condition`` in the same pass."""
    count = F.count("*") if condition is None else count_if(condition)
    table, metrics = materialize_with_metrics(rows, n=count)
    return table, metrics["n"]


def materialize_if_needed(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse, unless they are small enough that recomputing is cheaper."""
    return rows if is_small(rows) else materialize(rows)
