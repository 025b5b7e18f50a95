"""Table size estimates, from file statistics (free) or by scanning the rows (reliable)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    VariantType,
)

from pharmaloom.functions.columns import total

SMALL_TABLE_MAX_ROWS = 1000

# Spark's broadcast threshold applies to compressed files. Rows in memory may be this much larger.
_MEMORY_EXPANSION_FACTOR = 4


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes and ignores filter selectivity."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(rows: DataFrame) -> bool:
    """Whether the estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(rows) <= _get_broadcast_threshold(rows.sparkSession)


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the size limit for a broadcast table, as measured by :func:`estimate_row_bytes`."""
    return _MEMORY_EXPANSION_FACTOR * _get_broadcast_threshold(spark)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` are small enough to broadcast, both on disk and in memory.

    File size alone is not enough: a tiny compressed file can hold a billion duplicate rows.
    """
    if not is_small(rows):
        return False
    ((n_bytes,),) = rows.coalesce(1).agg(total(estimate_row_bytes(rows))).collect()
    return n_bytes <= get_max_broadcast_bytes(rows.sparkSession)


def is_small_local_relation(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a small ``LocalRelation``, such as a table of parameters."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    return (
        plan.nodeName() == "LocalRelation"
        and plan.data().size() <= SMALL_TABLE_MAX_ROWS
    )


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's in-memory size: eight bytes per column, plus variable-length values."""
    variable_length_cols = (
        field.name for field in rows.schema if _is_variable_length(field)
    )
    size_terms = (
        f" + nvl(octet_length(CAST(`{name}` AS STRING)), 0)"
        for name in variable_length_cols
    )
    return expr(f"{8 * (len(rows.columns) + 1)}L{''.join(size_terms)}")


def _is_variable_length(field: StructField) -> bool:
    is_nested = not isinstance(field.dataType, AtomicType)
    return is_nested or isinstance(
        field.dataType, StringType | BinaryType | VariantType
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
