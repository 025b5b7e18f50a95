"""Global row numbers and exact quantiles, without shuffling a whole group to a single task.

Rows are range-partitioned and sorted. Only the partition sizes are shared, and their cumulative
sums offset the positions computed within each partition.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from pharmaloom.functions.columns import ColumnOrName
from pharmaloom.operators.frames import literal_table
from pharmaloom.storage.scratch import checkpoint
from pharmaloom.storage.sizes import SMALL_TABLE_MAX_ROWS

_RANGE_ID_COLUMN = "_range"


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return partitioned.withColumn(_RANGE_ID_COLUMN, spark_partition_id())


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers from ``start`` and return the result with its row count.

    ``order_by`` must have no ties. The result is range-partitioned in that order.
    """
    # Range boundaries are resampled on every evaluation, so checkpoint to keep partitions stable.
    partitioned = checkpoint(
        _range_partition_and_sort(df, order_by).withColumn(
            output_col, monotonically_increasing_id()
        )
    )
    partition_stats = sorted(
        partitioned.groupBy(_RANGE_ID_COLUMN)
        .agg(F.min(output_col), count("*"))
        .collect()
    )
    starts = list(accumulate((size for _, _, size in partition_stats), initial=start))
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, min_id, _), position in zip(partition_stats, starts):
        offsets[partition_id] = position - min_id
    offset = from_json(lit(str(offsets)), "array<bigint>")[col(_RANGE_ID_COLUMN)]
    return (
        partitioned.withColumn(output_col, col(output_col) + offset).drop(
            _RANGE_ID_COLUMN
        ),
        starts[-1] - start,
    )


def add_row_numbers_small(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> tuple[DataFrame, int]:
    """Number a small table in a single job, falling back to :func:`add_row_numbers` if large."""
    collected = df.orderBy(*order_by).limit(SMALL_TABLE_MAX_ROWS + 1).collect()
    if len(collected) > SMALL_TABLE_MAX_ROWS:
        return add_row_numbers(df, order_by, output_col)
    numbered = [(*row, index) for index, row in enumerate(collected)]
    schema = f"{df.schema.toDDL()}, `{output_col}` bigint"
    return literal_table(df.sparkSession, numbered, schema), len(collected)


def exact_quantiles(
    counts: DataFrame,
    group_col: str,
    value_col: str,
    weight_col: str,
    probabilities: Sequence[Fraction],
) -> DataFrame:
    """Compute an array of exact ``quantiles`` per group, using ``weight_col`` as the frequency.

    The quantile for probability p is the smallest value with at least a fraction p of the group at
    or below it. Null values are ignored, and groups with no non-null values are omitted.
    """
    value_counts = (
        counts.filter(col(value_col).isNotNull())
        .groupBy(struct(group_col).alias("group"), col(value_col).alias("value"))
        .agg(F.sum(weight_col).alias("n"))
    )
    partitioned = checkpoint(
        _range_partition_and_sort(value_counts, ["group", "value"])
    )
    group_window = Window.partitionBy("group")
    partition_stats = (
        partitioned.groupBy("group", _RANGE_ID_COLUMN)
        .agg(F.sum("n").alias("n"))
        .select(
            "group",
            _RANGE_ID_COLUMN,
            (F.sum("n").over(group_window.orderBy(_RANGE_ID_COLUMN)) - col("n")).alias(
                "n_before"
            ),
            F.sum("n").over(group_window).alias("n_group"),
        )
    )
    partition_window = Window.partitionBy("group", _RANGE_ID_COLUMN).orderBy("value")
    ranked = partitioned.join(partition_stats, ["group", _RANGE_ID_COLUMN]).withColumn(
        "rank", col("n_before") + F.sum("n").over(partition_window)
    )
    quantiles = (
        expr(f"min(if(rank * {p.denominator} >= n_group * {p.numerator}, value, null))")
        for p in probabilities
    )
    per_group = ranked.groupBy("group").agg(array(*quantiles).alias("quantiles"))
    return per_group.select("group.*", "quantiles")
