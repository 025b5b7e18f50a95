"""Parallel earliest-deadline-first (EDF) scheduling of blocks, without iterating over slots.

Slots are the leaves of a binary tree in which a node at level k spans 2**k slots (based on Dekel
and Sahni, 1983). The bottom-up pass sets bit k of a block's ``fits`` if the block would be
scheduled in its release node given no backlog. A block that doesn't fit then can never be scheduled
in that node. The top-down pass assigns the first half of each node to the earliest-deadline blocks
that are backlogged or fit that half, and defers the rest to the second half.

Each task processes several levels of one node. Blocks whose release and deadline both fall within
the node can't leave it, so higher levels see only their count and the few boundary-crossing blocks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, getbit, lit, shiftleft, shiftright, when

from pharmaloom.operators.frames import union_all
from pharmaloom.storage.scratch import materialize

_LEVELS_PER_TASK = 12


def assign_slots(blocks: DataFrame, horizon: int) -> DataFrame:
    """Add ``slot``, assigning each slot to the released block with the earliest deadline, if any.

    Blocks must have a ``stream``, a ``release`` and a ``deadline`` of at most ``horizon``, and a
    feasible schedule must exist. Ties are broken by ascending stream.
    """
    initial = blocks.withColumns({"n_blocks": _long_lit(1), "fits": _long_lit(0)})
    return _assign_to_level(initial, 0, horizon.bit_length()).select(
        *blocks.columns, "slot"
    )


def _assign_to_level(blocks: DataFrame, min_level: int, root_level: int) -> DataFrame:
    """Set ``slot`` to the first slot of the ``min_level`` node in which each block is scheduled."""
    max_level = min(min_level + _LEVELS_PER_TASK, root_level)
    blocks = _repartition_by_node(blocks, "release", max_level)
    for level in range(min_level + 1 if min_level else 0, max_level + 1):
        blocks = _with_fit_flags(blocks, level)
    if max_level == root_level:
        blocks = blocks.withColumn("slot", _long_lit(0))
    else:
        blocks = _repartition_by_node(
            _assign_crossing_blocks(materialize(blocks), max_level, root_level),
            "slot",
            max_level,
        )
    for level in reversed(range(min_level, max_level)):
        blocks = _choose_half(blocks, level)
    return blocks


def _assign_crossing_blocks(
    blocks: DataFrame, level: int, root_level: int
) -> DataFrame:
    """Run :func:`_assign_to_level` with each node's contained blocks aggregated into one row."""
    first_slot = shiftleft("node", level)
    is_contained = shiftright(col("deadline") - 1, level) == col("node")
    contained = blocks.filter(is_contained).withColumn("slot", first_slot)
    placeholders = contained.groupBy("node").agg(F.sum("n_blocks").alias("n_blocks"))
    placeholders = placeholders.withColumns(
        {"release": first_slot, "deadline": first_slot + 1, "fits": _long_lit(2**level)}
    )
    assigned = _assign_to_level(
        union_all([blocks.filter(~is_contained), placeholders]), level, root_level
    )
    return union_all([contained, assigned.filter(col("stream").isNotNull())])


def _with_fit_flags(blocks: DataFrame, level: int) -> DataFrame:
    """Set bit ``level`` of ``fits``, ranking first-half overflow with blocks fitting the second."""
    node = shiftright("release", level)
    if level == 0:
        fits = _deadline_rank(lit(True), node) == 1
    else:
        fits_half = _is_bit_set("fits", level - 1)
        is_candidate = fits_half == _is_bit_set("release", level - 1)
        fits = when(
            is_candidate, _deadline_rank(is_candidate, node) <= 2 ** (level - 1)
        ).otherwise(fits_half)
    return blocks.withColumn("fits", col("fits") + shiftleft(fits.cast("long"), level))


def _choose_half(blocks: DataFrame, level: int) -> DataFrame:
    slot = col("slot")
    release = col("release")
    half = 2**level
    is_candidate = (release < slot) | (
        (release < slot + half) & _is_bit_set("fits", level)
    )
    in_first_half = is_candidate & (_deadline_rank(is_candidate, slot) <= half)
    return blocks.withColumn("slot", when(in_first_half, slot).otherwise(slot + half))


def _deadline_rank(is_candidate: Column, partition_key: Column) -> Column:
    """Return the running count of candidate blocks, ordered by deadline and stream."""
    by_deadline = Window.partitionBy("node", partition_key).orderBy(
        "deadline", "stream"
    )
    running_window = by_deadline.rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(when(is_candidate, col("n_blocks"))).over(running_window)


def _repartition_by_node(blocks: DataFrame, slot: str, level: int) -> DataFrame:
    return blocks.withColumn("node", shiftright(slot, level)).repartition("node")


def _is_bit_set(column: str, position: int) -> Column:
    return getbit(column, lit(position)) == 1


def _long_lit(value: int) -> Column:
    return lit(value).cast("long")
