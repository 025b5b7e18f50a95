"""Deterministic hash-based splits that are independent of row order and partitioning."""

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, shiftrightunsigned, xxhash64

from pharmaloom.functions.columns import explode_structs, first_match, record
from pharmaloom.operators.frames import expand_copies

SEED = 42
HOLDOUT = {"train": 0.7, "test": 0.3}

SplitWeights = Mapping[str, float] | Mapping[int, float]


def fold_weights(n_folds: int) -> dict[int, float]:
    """Return equal weights for folds numbered from 1."""
    return {fold: 1 / n_folds for fold in range(1, n_folds + 1)}


def _draw(columns: Sequence[str], seed: int) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 32) / float(2**32)


def _split_boundaries(shares: SplitWeights) -> list[float]:
    if not shares or min(shares.values()) <= 0:
        raise ValueError(f"Every side needs a share above zero: {shares}")
    return [bound / sum(shares.values()) for bound in accumulate(shares.values())][:-1]


def assign_split(
    keys: Sequence[str], shares: SplitWeights = HOLDOUT, seed: int = SEED
) -> Column:
    """Assign each row to a split, keeping rows with equal ``keys`` together."""
    random_value = _draw(keys, seed)
    *splits, last_split = shares
    return first_match(
        zip((random_value < bound for bound in _split_boundaries(shares)), splits),
        last_split,
    )


def count_by_split(
    df: DataFrame,
    group_columns: Sequence[str] | None = None,
    shares: SplitWeights = HOLDOUT,
    seed: int = SEED,
) -> DataFrame:
    """Split ``df`` and count its rows as ``n_rows`` by ``side`` and ``group_columns``.

    Duplicate rows have the same hash. Assigning them all to one split would skew the split sizes,
    so their count is allocated in proportion to ``shares`` and the hash determines the rounding.
    For a unique row, this is equivalent to ordinary random assignment.
    """
    columns = list(group_columns or df.columns)
    grouped_df = df.groupBy(_draw(df.columns, seed).alias("_draw"), *columns).agg(
        count("*").alias("_copies")
    )
    n_copies = col("_copies")
    cutoffs = [
        floor(n_copies * bound + col("_draw")) for bound in _split_boundaries(shares)
    ]
    allocations = explode_structs(
        record(side=split, n_rows=upper - lower)
        for split, (lower, upper) in zip(shares, pairwise([lit(0), *cutoffs, n_copies]))
    )
    counts_df = grouped_df.select(*columns, allocations).filter(col("n_rows") > 0)
    if group_columns is None:
        return counts_df
    return counts_df.groupBy(*columns, "side").agg(F.sum("n_rows").alias("n_rows"))


def split_rows(
    df: DataFrame, shares: SplitWeights = HOLDOUT, seed: int = SEED
) -> DataFrame:
    """Return every input row with the ``side`` assigned by :func:`count_by_split`."""
    return expand_copies(count_by_split(df, shares=shares, seed=seed), "n_rows")
