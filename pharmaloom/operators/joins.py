"""Equi-joins that keep tasks balanced when join keys are skewed.

Spark splits skewed partitions only when a join reads directly from two shuffles, and it detects
skew by input size. That misses chained joins, joins to an aggregate, and keys whose output explodes.

These joins count rows per key first. Non-skewed keys use a regular join. Each skewed key is salted
over a grid with one axis per join side. A row is hashed to one position on its own side's axis and
replicated along the other axes, so every combination of rows matches in exactly one cell, and the
cells are joined by different tasks. Duplicate rows are collapsed into one row with a count before
the join and expanded in parallel afterwards.

A side is broadcast instead only after its rows have been measured, and if it has few rows per key.
A side may be read three times, so wrap expensive inputs in ``materialize_if_needed``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_sort,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from pharmaloom.functions.columns import product_of, total
from pharmaloom.operators.frames import (
    expand_copies,
    fan_out,
    shuffle_partitions,
    union_all,
)
from pharmaloom.operators.overlap import key_counts
from pharmaloom.storage.buckets import BUCKET_COLUMN, build_bucket_filter
from pharmaloom.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_if_needed,
)
from pharmaloom.storage.sizes import (
    get_max_broadcast_bytes,
    estimated_bytes,
    fits_broadcast,
    is_small_local_relation,
    is_small,
    estimate_row_bytes,
)

# Minimum work per grid cell, and maximum number of cells per shuffle partition for the whole join.
# A key is skewed if it fills two cells. This bounds the number of skewed keys by the partition
# count alone, and splits every key that exceeds 1/16 of an average task.
ROWS_PER_CELL = 20_000
CELLS_PER_PARTITION = 32

# Maximum matches per row in a broadcast join, since a single task produces all of a row's matches.
MAX_BROADCAST_MATCHES = 256

# Joined rows with a duplicate count above this are repartitioned before they are expanded.
_COPIES_IN_PLACE = 4

_CELL, _COPIES = "_cell", "_copies"


def skew_join(sides: Sequence[DataFrame], key: str) -> DataFrame:
    """Inner-join any number of tables on ``key``. Duplicates multiply; null keys never match."""
    _validate_key_types(sides, key)
    sides = [side.filter(col(key).isNotNull()) for side in sides]
    columns = [key, *(name for side in sides for name in side.columns if name != key)]
    if len(sides) == 2:
        by_size = sorted(sides, key=estimated_bytes)
        for build_side, probe_side in (by_size, by_size[::-1]):
            if _can_broadcast(build_side, key):
                if is_small(probe_side):
                    probe_side = probe_side.repartition(
                        build_side.sparkSession.sparkContext.defaultParallelism
                    )
                return probe_side.join(broadcast(build_side), key).select(*columns)
    if (grids := _build_salt_grids(sides, key)) is None:
        return _shuffle_join(sides, [key]).select(*columns)
    non_skewed = _shuffle_join(
        [_with_salt_grid(side, key, grids, "left_anti") for side in sides], [key]
    )
    return non_skewed.select(*columns).union(
        _join_skewed_keys(sides, key, grids, columns)
    )


def lookup(rows: DataFrame, table: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``rows`` to a ``table`` with one row per ``key``. A large table is computed only once.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``rows`` may be a stream.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup can't be a {how} join")
    _validate_key_types([rows, table], key)
    if is_small_local_relation(table):
        is_broadcastable = True
    elif is_small(table):
        is_broadcastable = fits_broadcast(table)
    elif rows.isStreaming or fits_broadcast(rows):
        return rows.join(table, key, how)
    else:
        table, metrics = materialize_with_metrics(
            table, n_bytes=total(estimate_row_bytes(table))
        )
        is_broadcastable = metrics["n_bytes"] <= get_max_broadcast_bytes(
            table.sparkSession
        )
    if is_broadcastable:
        return rows.join(broadcast(table), key, how)
    if rows.isStreaming or (grids := _build_salt_grids([rows], key)) is None:
        return _shuffle_join([rows, table], [key], how)
    # A lookup has no fan-out, so salting by partition ID spreads duplicate rows well enough. The
    # partition ID is stable across task retries.
    left = _replicate_to_cells(rows, key, grids, 0, 2, spark_partition_id())
    return _shuffle_join(
        [left, _replicate_to_cells(table, key, grids, 1, 2)], [key, _CELL], how
    ).drop(_CELL)


def join_lookup_tables(rows: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join several lookup tables, each on its own key. Small tables share a single pass."""
    tables = {key: materialize_if_needed(table) for key, table in tables.items()}
    large_table_keys = [key for key, table in tables.items() if not is_small(table)]
    for index, key in enumerate(large_table_keys):
        rows = lookup(materialize(rows) if index else rows, tables.pop(key), key)
    for key, table in tables.items():
        rows = lookup(rows, table, key)
    return rows


def rows_for_keys(stored: DataFrame, requested: DataFrame, key: str) -> DataFrame:
    """Semi-join a table bucketed by ``key`` to ``requested``, reading only the matching buckets."""
    keys = materialize(requested.select(key).distinct())
    pruned = stored.filter(build_bucket_filter(keys, key)).drop(BUCKET_COLUMN)
    return materialize(lookup(pruned, keys, key, "left_semi"))


def skew_outer_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Compute a full outer join by padding each side with a null row for every key it lacks."""
    counts = key_counts(n_left=left.select(key), n_right=right.select(key))
    unmatched_keys = materialize_if_needed(
        counts.filter((col("n_left") == 0) | (col("n_right") == 0))
    )
    padded = [
        union_all(
            [
                side,
                unmatched_keys.filter(col(count_col) == 0).select(
                    col("key").alias(key)
                ),
            ]
        )
        for side, count_col in ((left, "n_left"), (right, "n_right"))
    ]
    null_key_rows = [side.filter(col(key).isNull()) for side in (left, right)]
    return union_all([skew_join(padded, key), *null_key_rows])


def _validate_key_types(sides: Sequence[DataFrame], key: str) -> None:
    """Require matching key types, as equal values of different types hash to different cells."""
    types = {side.schema[key].dataType.simpleString() for side in sides}
    if len(types) > 1:
        raise TypeError(
            f"Cast {key} to one type before joining; it has {sorted(types)}"
        )


def _can_broadcast(side: DataFrame, key: str) -> bool:
    if not is_small(side):
        return False
    by_key = side.coalesce(1).groupBy(key)
    key_stats = by_key.agg(
        count("*").alias("n"), F.sum(estimate_row_bytes(side)).alias("n_bytes")
    )
    max_matches, n_bytes = key_stats.agg(F.max("n"), total("n_bytes")).collect()[0]
    within_match_limit = (max_matches or 0) <= MAX_BROADCAST_MATCHES
    return within_match_limit and n_bytes <= get_max_broadcast_bytes(side.sparkSession)


def _shuffle_join(
    sides: Sequence[DataFrame], on: list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join, so Spark won't broadcast a side just because its files are small."""
    return reduce(lambda left, right: left.join(right.hint("merge"), on, how), sides)


def _build_salt_grids(sides: Sequence[DataFrame], key: str) -> DataFrame | None:
    """Return the salt grid dimensions per skewed key hash, or None if no key is skewed.

    The choice of grid affects only load balancing, not the join result.
    """
    hashed_keys = {
        f"n_{axis}": side.select(xxhash64(key)) for axis, side in enumerate(sides)
    }
    sizes = [col(name).cast("double") for name in hashed_keys]
    n_output_rows = product_of(sizes)
    work = col("work")
    observation = Observation()
    candidates = materialize(
        key_counts(**hashed_keys)
        .withColumn("work", greatest(n_output_rows, *sizes))
        .observe(observation, total(work).alias("all"), F.max(work).alias("most"))
        .filter(work >= 2 * ROWS_PER_CELL)
    )
    n_cells = CELLS_PER_PARTITION * shuffle_partitions(candidates.sparkSession)
    work_per_cell = max(ROWS_PER_CELL, observation.get["all"] / n_cells)
    if (observation.get["most"] or 0) < 2 * work_per_cell:
        return None
    # To minimize replication, each cell gets all rows of the small sides and an equal number of
    # rows from each remaining side.
    sorted_sizes = array_sort(array(*(greatest(size, lit(1.0)) for size in sizes)))
    edge_lengths = (
        F.pow(
            work_per_cell / product_of(sorted_sizes[i] for i in range(n_small)),
            1 / (len(sides) - n_small),
        )
        for n_small in range(len(sides))
    )
    skewed_keys = candidates.filter(work >= 2 * work_per_cell).withColumn(
        "edge", array_max(array(*edge_lengths))
    )
    # A key missing from any side has no output, so give it no cells to avoid joining the others.
    axes = (
        when(n_output_rows > 0, ceil(size / col("edge"))).otherwise(0) for size in sizes
    )
    axis_lengths = array(*axes).cast("array<int>")
    return skewed_keys.select(
        col("key").alias("_heavy_key"), axis_lengths.alias("_axes")
    )


def _with_salt_grid(side: DataFrame, key: str, grids: DataFrame, how: str) -> DataFrame:
    return side.join(broadcast(grids), xxhash64(key) == col("_heavy_key"), how)


def _join_skewed_keys(
    sides: Sequence[DataFrame], key: str, grids: DataFrame, columns: Sequence[str]
) -> DataFrame:
    salted_sides = []
    for axis, side in enumerate(sides):
        skewed_rows = _with_salt_grid(side, key, grids, "left_semi")
        deduplicated = skewed_rows.groupBy(*side.columns).agg(
            count("*").alias(f"{_COPIES}_{axis}")
        )
        salted_sides.append(
            fan_out(
                _replicate_to_cells(deduplicated, key, grids, axis, len(sides)),
                key,
                _CELL,
            )
        )
    n_copies = product_of(col(f"{_COPIES}_{axis}") for axis in range(len(sides)))
    joined = _shuffle_join(salted_sides, [key, _CELL]).select(
        *columns, n_copies.alias(_COPIES)
    )
    return expand_copies(joined, _COPIES, in_place=_COPIES_IN_PLACE)


def _replicate_to_cells(
    side: DataFrame, key: str, grids: DataFrame, axis: int, n_axes: int, *salts: Column
) -> DataFrame:
    """Hash each row to a position on ``axis`` and replicate it along the other grid axes."""
    axis_lengths = [expr(f"coalesce(get(_axes, {i}), 1)") for i in range(n_axes)]
    stride = product_of(axis_lengths[:axis])
    axis_length = axis_lengths[axis]
    n_copies = product_of(axis_lengths[:axis] + axis_lengths[axis + 1 :])
    hashable_cols = (
        name
        for name, dtype in side.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    row_hash = xxhash64(*salts, *hashable_cols)
    replicated = (
        _with_salt_grid(side, key, grids, "left")
        .filter(axis_length > 0)
        .select(
            "*",
            when(axis_length > 1, pmod(row_hash, axis_length))
            .otherwise(0)
            .alias("_position"),
            explode(sequence(lit(0), n_copies - 1)).alias("_copy"),
        )
    )
    offset = col("_copy") % stride
    cell_id = (col("_copy") - offset) * axis_length + col("_position") * stride + offset
    return replicated.select(*side.columns, cell_id.alias(_CELL))
