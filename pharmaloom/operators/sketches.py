"""Approximate aggregations that scan the data once and shuffle only mergeable sketches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from pharmaloom.functions.amounts import MONEY_TYPE
from pharmaloom.functions.columns import ColumnOrName, as_column

# 2^15 registers or samples give a standard error of about 0.6%.
_PRECISION_BITS = 15
# A KLL sketch of this size has a normalized rank error of about 0.15%.
_QUANTILE_SKETCH_SIZE = 2000
# The error of a frequent-items sketch is at most 3.5 / size of the total row count.
_COUNTERS_PER_HEAVY_HITTER = 50


def approx_distinct(column: ColumnOrName) -> Column:
    """Estimate the number of distinct non-null values in a group using HyperLogLog."""
    # Hash the values first, because the sketch ignores empty strings.
    hashed = when(as_column(column).isNotNull(), xxhash64(column))
    return hll_sketch_estimate(hll_sketch_agg(hashed, _PRECISION_BITS))


def approx_overlap(
    df: DataFrame, group_col: str, key: str, other_df: DataFrame
) -> DataFrame:
    """Estimate distinct key counts for each group, ``other_df`` and their intersection."""

    def estimate_cardinality(sketch: ColumnOrName) -> Column:
        return theta_sketch_estimate(sketch).cast("long")

    sketch = theta_sketch_agg(key, _PRECISION_BITS)
    sketches = df.groupBy(group_col).agg(sketch.alias("own"))
    estimates = sketches.withColumn("other", other_df.agg(sketch).scalar()).select(
        group_col,
        estimate_cardinality("own").alias("n_own"),
        estimate_cardinality("other").alias("n_other"),
        estimate_cardinality(theta_intersection("own", "other")).alias("n_shared"),
    )
    return estimates.withColumn("n_shared", least("n_own", "n_other", "n_shared"))


def approx_amount_quantiles(
    df: DataFrame, group_col: str, amount_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's non-null amount count ``n_rows`` and an estimate of each named quantile.

    The sketch stores integer cents, so every quantile is an actual input amount, however large.
    """
    cents = (col(amount_col) * 100).cast("long")
    sketch = kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE)
    sketches = df.groupBy(group_col).agg(
        count(amount_col).alias("n_rows"), sketch.alias("sketch")
    )
    quantiles = (
        (kll_sketch_get_quantile_bigint("sketch", lit(p)).cast("decimal(20,0)") / 100)
        .cast(MONEY_TYPE)
        .alias(name)
        for name, p in probabilities.items()
    )
    return sketches.filter(col("n_rows") > 0).select(group_col, "n_rows", *quantiles)


def approx_heavy_hitters(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return the frequent non-null values of a column as ``key_text``, with their ``approx_rows``.

    Includes every value with a relative frequency of at least ``min_support``, and none below half
    that threshold.
    """
    cutoff = 0.75 * min_support
    n_candidates = int(1 / cutoff) + 1
    top_k = call_function(
        "approx_top_k",
        col(column),
        lit(n_candidates),
        lit(n_candidates * _COUNTERS_PER_HEAVY_HITTER),
    )
    return (
        df.filter(col(column).isNotNull())
        .agg(count("*").alias("n_rows"), top_k.alias("top"))
        .select("n_rows", inline("top"))
        .filter(col("count") >= cutoff * col("n_rows"))
        .select(
            col("item").cast("string").alias("key_text"),
            col("count").alias("approx_rows"),
        )
    )
