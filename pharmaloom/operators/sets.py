"""Per-group item sets: signatures for set equality and item co-occurrence counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from pharmaloom.functions.columns import record
from pharmaloom.operators.frames import fan_out
from pharmaloom.operators.joins import join_lookup_tables
from pharmaloom.storage.scratch import materialize, materialize_if_needed

TILE_SIDE = 256


def compute_set_signatures(df: DataFrame, group_col: str, item_col: str) -> DataFrame:
    """Compute a ``signature`` per group that is identical for equal sets of non-null items.

    The signature holds the set's ``size`` and a 128-bit order-independent hash, so it supports
    partial aggregation and has a fixed size regardless of the number of items.
    """
    digests = {
        f"digest_{seed}": bit_xor(
            when(col(item_col).isNotNull(), xxhash64(lit(seed), item_col))
        )
        for seed in (1, 2)
    }
    signature = record(size=count(item_col), **digests)
    return (
        df.select(group_col, item_col)
        .distinct()
        .groupBy(group_col)
        .agg(signature.alias("signature"))
    )


def collect_sorted_sets(df: DataFrame, group_col: str, item_col: str) -> DataFrame:
    """Collect the distinct non-null ``items`` of each non-null group, in ascending order.

    Intended for outputs that list the set or its pairs, and so are at least as large as the array.
    Items are deduplicated before the shuffle. To compare sets, use :func:`compute_set_signatures`.
    """
    items = sort_array(collect_set(item_col)).alias("items")
    return df.na.drop(subset=[group_col, item_col]).groupBy(group_col).agg(items)


def collect_sets_as_strings(
    df: DataFrame, group_col: str, item_col: str, output_col: str
) -> DataFrame:
    """Return :func:`collect_sorted_sets` as comma-separated strings in ``output_col``."""
    items_str = array_join(col("items").cast("array<string>"), ",")
    return collect_sorted_sets(df, group_col, item_col).select(
        group_col, items_str.alias(output_col)
    )


def compute_cooccurrence(
    df: DataFrame, group_col: str, item_col: str, keep_disjoint: bool = False
) -> DataFrame:
    """Compute per-item and joint group counts and the Jaccard index for pairs ``item_a < item_b``.

    Groups are never paired, and identical sets are aggregated before being exploded into pairs.
    ``keep_disjoint`` also includes item pairs that never co-occur.
    """
    item_sets = materialize(
        collect_sorted_sets(df, group_col, item_col)
        .groupBy("items")
        .agg(count("*").alias("n"))
    )
    item_counts = materialize_if_needed(
        item_sets.select(explode("items").alias("item"), "n").groupBy("item").sum("n")
    )
    if keep_disjoint:
        item_sets = item_sets.union(
            item_counts.agg(sort_array(collect_list("item")), lit(0))
        )
    pairs = (
        _explode_pairs(item_sets)
        .groupBy("item_a", "item_b")
        .agg(F.sum("n").alias("n_together"))
    )
    pairs = join_lookup_tables(
        pairs,
        {
            "item_a": item_counts.toDF("item_a", "n_a"),
            "item_b": item_counts.toDF("item_b", "n_b"),
        },
    )
    jaccard = col("n_together") / (col("n_a") + col("n_b") - col("n_together"))
    return pairs.select(
        "item_a", "item_b", "n_together", "n_a", "n_b", jaccard.alias("jaccard")
    )


def _explode_pairs(item_sets: DataFrame) -> DataFrame:
    """Explode each sorted set into pairs, tiling large sets to spread the work across tasks."""

    def explode_tile_starts(start: Column) -> Column:
        return explode(sequence(start, size("items"), lit(TILE_SIDE)))

    tile_rows = fan_out(
        item_sets.filter(size("items") > 1).withColumn(
            "start_a", explode_tile_starts(lit(1))
        )
    )
    tiles = tile_rows.withColumn("start_b", explode_tile_starts(col("start_a"))).select(
        F.slice("items", col("start_a"), TILE_SIDE).alias("item_a"),
        F.slice("items", col("start_b"), TILE_SIDE).alias("item_b"),
        "n",
    )
    return (
        tiles.withColumn("item_a", explode("item_a"))
        .withColumn("item_b", explode("item_b"))
        .filter(col("item_a") < col("item_b"))
    )
