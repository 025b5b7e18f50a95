"""Interleave sources at target weights with Pfair scheduling, using only built-in Spark functions.

Each source is shuffled and split into fixed-size blocks, and the mix is a sequence of slots holding
one block each. Block j of a source with weight w is released at slot floor(j/w) and is due before
slot ceil((j+1)/w) (Baruah et al., 1996). Each slot takes the released block with the earliest
deadline. No block misses its deadline, and at every point in the mix each source is less than one
block away from its target share.

Weights and slots are DataFrames, with one row per source and per block respectively. Each source is
hash-partitioned into cells that are offset by the cumulative size of the preceding cells, so no
single task processes a whole source. Heavily duplicated rows don't cause skew either: each is
assigned an offset once, and its copies are then generated across many tasks.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    rank,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from pharmaloom.functions.columns import ColumnOrName, as_column
from pharmaloom.llm.columns import (
    content_hash,
    hash_to_unit_interval,
    integer_divide,
    unpack_struct,
)
from pharmaloom.llm.deadlines import assign_slots
from pharmaloom.operators.frames import (
    fan_out,
    literal_table,
    shuffle_partitions,
    run_concurrently,
    union_all,
)
from pharmaloom.storage.scratch import (
    materialize,
    materialize_counting,
    materialize_with_metrics,
)

_CELLS_PER_PARTITION = 16
_COPIES_PER_TASK = 10_000
_BROADCAST_ROWS = 500_000
_WEIGHTS_SCHEMA = "source string, weight double"


@dataclass(frozen=True)
class Mixture:
    """Mixing configuration: relative target weights per source and the scheduling block size.

    ``weights`` is a mapping, or a DataFrame with one row per ``source`` and its ``weight``.
    Unlisted sources, including the null source, share a single stream with weight ``others``. A
    weight of 0 excludes a source. ``block_size`` uses the same unit as the document sizes.

    The mix ends at the first slot whose source is exhausted. To keep a tiny source from ending it
    prematurely, sources totalling up to an ``expendable`` fraction of the weight may run out early.
    """

    weights: Mapping[str, float] | DataFrame
    others: float = 0.0
    block_size: int = 1
    expendable: float = 0.01
    seed: int = 0

    def __post_init__(self):
        source_weights = (
            () if isinstance(self.weights, DataFrame) else self.weights.values()
        )
        if not all(0 <= weight < math.inf for weight in (*source_weights, self.others)):
            raise ValueError("Weights must be finite and not negative")
        if self.block_size < 1 or not 0 <= self.expendable < 1:
            raise ValueError("block_size must be at least 1, and expendable below 1")


def temperature_weights(
    docs: DataFrame,
    temperature: float = 2.0,
    size: ColumnOrName | None = None,
    source: str = "source",
) -> tuple[DataFrame, float]:
    """Compute a mixture's ``weights`` and ``others`` as source size to the power 1/temperature.

    This upweights small sources relative to large ones. ``weights`` has one row per non-null
    source, and ``others`` is the weight of the null source.
    """
    source_col = col("source")
    weight = F.pow(F.sum(_document_size(size)), 1 / temperature)
    weights, metrics = materialize_with_metrics(
        docs.groupBy(col(source).cast("string").alias("source")).agg(
            weight.alias("weight")
        ),
        others=F.max(when(source_col.isNull(), col("weight"))),
    )
    return weights.filter(source_col.isNotNull()), metrics["others"] or 0.0


def schedule_blocks(
    docs: DataFrame,
    mixture: Mixture,
    size: ColumnOrName | None = None,
    source: str = "source",
) -> DataFrame:
    """Return one row per document and block it overlaps, keeping the document's columns.

    A document occupies ``size`` units, such as tokens, or 1 if the size is omitted, null or below
    1. The range [``part_start``, ``part_end``) is located at ``block_offset`` in its source's
    ``block``. The block's ``release`` and ``deadline`` follow from the source's ``weight``, and it
    is assigned to ``slot``. ``in_mix`` is true if the slot precedes the end of the mix; later slots
    hold the leftover data. A document from a zero-weight source gets one row, with null scheduling
    columns and ``in_mix`` set to false. Documents within a source are ordered by a hash of their
    columns, and duplicate rows are retained.
    """
    positioned_df, slots = _assign_offsets_and_slots(
        docs, mixture, size, source, with_leftover=True
    )
    start = col("start")
    size = col("size")
    block_size = mixture.block_size
    has_weight = col("share").isNotNull()
    first_block = integer_divide(start, block_size)
    last_block = when(
        has_weight, integer_divide(start + size - 1, block_size)
    ).otherwise(first_block)
    parts = positioned_df.withColumn(
        "block", explode(sequence(first_block, last_block))
    )
    # Set zero-weight blocks to null only after the join, as null keys would skew it onto one task.
    parts = _with_slots(parts, slots).withColumn(
        "block", when(has_weight, col("block"))
    )
    relative_start = col("block") * block_size - start
    return unpack_struct(
        parts,
        "doc",
        weight=coalesce(col("share") / col("all_shares"), lit(0.0)),
        block=col("block"),
        release=_release_slot(),
        deadline=_deadline_slot(),
        slot=col("slot"),
        block_offset=when(relative_start > 0, 0).otherwise(-relative_start),
        part_start=when(relative_start < 0, 0).otherwise(relative_start),
        part_end=when(relative_start + block_size > size, size).otherwise(
            relative_start + block_size
        ),
        in_mix=coalesce(col("slot") < col("end_slot"), lit(False)),
    )


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    size: ColumnOrName | None = None,
    source: str = "source",
) -> DataFrame:
    """Return the whole documents that start within the mix, in order, with their first ``slot``.

    Uses the same schedule as :func:`schedule_blocks`. No document is oversampled, and leftover
    documents are dropped.
    """
    positioned_df, slots = _assign_offsets_and_slots(
        docs, mixture, size, source, with_leftover=False
    )
    mixed_df = _filter_starting_in_mix(positioned_df, "start", slots, mixture)
    return unpack_struct(mixed_df.orderBy("slot", "start"), "doc", slot=col("slot"))


def _assign_offsets_and_slots(
    docs: DataFrame,
    mixture: Mixture,
    size: ColumnOrName | None,
    source: str,
    with_leftover: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return each ``doc`` with its ``size``, ``start`` and stream columns, plus the slot table.

    Unless ``with_leftover`` is set, cells that start after the end of the mix are pruned before
    the shuffle.
    """
    shares, default_stream = _shares(docs.sparkSession, mixture)
    df = docs.select(
        struct("*").alias("doc"),
        col(source).cast("string").alias("source"),
        _document_size(size).alias("size"),
        content_hash(docs, mixture.seed).alias("draw"),
    )
    df = _join_with_auto_broadcast(
        df, shares.select("source", "stream"), ["source"], "left"
    ).select(
        "doc", coalesce("stream", lit(default_stream)).alias("stream"), "size", "draw"
    )
    metadata_df, n_rows = materialize_counting(df.drop("doc"))
    (streams, slots), (skewed_df, n_skewed) = run_concurrently(
        docs.sparkSession,
        lambda: _build_schedule(metadata_df, shares, mixture),
        lambda: materialize_counting(_find_skewed_rows(metadata_df, n_rows)),
    )
    cells = _compute_cell_offsets(metadata_df, streams)
    if not with_leftover:
        cells = _filter_starting_in_mix(cells, "cell_start", slots, mixture)
    cells = materialize(cells.select("stream", "cell", "cell_start"))
    if n_skewed == 0:
        return _with_start_offsets(df, streams, cells), slots
    joined_df = df.join(broadcast(skewed_df), metadata_df.columns, "left")
    is_skewed = col("copies").isNotNull()
    deduplicated_df = joined_df.filter(is_skewed).dropDuplicates(metadata_df.columns)
    collapsed_df = deduplicated_df.withColumn("size", col("size") * col("copies"))
    positioned_df = _with_start_offsets(
        union_all([joined_df.filter(~is_skewed), collapsed_df]), streams, cells
    )
    return (
        union_all(
            [
                positioned_df.filter(~is_skewed),
                _explode_copies(positioned_df.filter(is_skewed)),
            ]
        ),
        slots,
    )


def _find_skewed_rows(metadata_df: DataFrame, n_rows: int) -> DataFrame:
    """Find rows whose ``copies`` exceed both the average rows per cell and ``_COPIES_PER_TASK``.

    The result always has fewer rows than there are cells.
    """
    rows_per_cell = n_rows // _n_cells(metadata_df.sparkSession)
    counts_df = metadata_df.groupBy(*metadata_df.columns).agg(
        count("*").alias("copies")
    )
    return counts_df.filter(col("copies") > max(rows_per_cell, _COPIES_PER_TASK))


def _explode_copies(df: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, splitting its offset range evenly between them."""
    chunk_start = col("first")
    copies = col("copies")
    step = lit(_COPIES_PER_TASK)
    chunks = df.withColumn("first", explode(sequence(lit(0), copies - 1, step)))
    copy_indices = sequence(chunk_start, least(chunk_start + step, copies) - 1)
    exploded_df = fan_out(chunks, "draw", "first").withColumn(
        "copy", explode(copy_indices)
    )
    size = integer_divide(col("size"), copies)
    return exploded_df.withColumns(
        {"size": size, "start": col("start") + col("copy") * size}
    )


def _with_start_offsets(
    df: DataFrame, streams: DataFrame, cells: DataFrame
) -> DataFrame:
    """Add ``start``, the total size of the preceding rows in the stream, ordered by ``draw``."""
    joined_df = _join_with_auto_broadcast(
        _assign_cells(df, streams), cells, ["stream", "cell"]
    )
    start = col("cell_start") + _preceding_size_sum("stream", "cell", "draw")
    return joined_df.withColumn("start", start)


def _compute_cell_offsets(metadata_df: DataFrame, streams: DataFrame) -> DataFrame:
    """Compute ``cell_start`` for each cell (16 per shuffle partition, plus one per stream)."""
    by_cell = _assign_cells(metadata_df, streams).groupBy("stream", "cell", "end_slot")
    # Use a two-level prefix sum, so only a large source's run totals go through a single task.
    run_length = math.isqrt(_n_cells(metadata_df.sparkSession))
    size = F.sum("size").alias("size")
    cells = by_cell.agg(size).withColumn("run", integer_divide(col("cell"), run_length))
    runs = cells.groupBy("stream", "run").agg(size)
    runs = runs.select(
        "stream", "run", _preceding_size_sum("stream", "run").alias("run_start")
    )
    start = col("run_start") + _preceding_size_sum("stream", "run", "cell")
    return cells.join(runs, ["stream", "run"]).withColumn("cell_start", start)


def _n_cells(spark: SparkSession) -> int:
    return _CELLS_PER_PARTITION * shuffle_partitions(spark)


def _assign_cells(df: DataFrame, streams: DataFrame) -> DataFrame:
    cell = floor(hash_to_unit_interval(col("draw")) * col("n_cells"))
    return _join_with_auto_broadcast(df, streams, ["stream"]).withColumn("cell", cell)


def _preceding_size_sum(*keys: str) -> Column:
    """Sum ``size`` over preceding rows, ordering by the last key and partitioning by the rest."""
    window = Window.partitionBy(*keys[:-1]).orderBy(keys[-1])
    return F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "size"
    )


def _filter_starting_in_mix(
    df: DataFrame, start: str, slots: DataFrame, mixture: Mixture
) -> DataFrame:
    first_blocks = df.withColumn(
        "block", integer_divide(col(start), mixture.block_size)
    )
    return _with_slots(first_blocks, slots).filter(col("slot") < col("end_slot"))


def _shares(spark: SparkSession, mixture: Mixture) -> tuple[DataFrame, int]:
    """Return each ``source`` with its ``stream`` and ``share``, plus the default stream ID.

    The default stream comes last and holds the unlisted sources. A share is the weight scaled by a
    power of two and rounded up to an integer, so that releases and deadlines are exact. Shares sum
    to roughly 2**62. A zero-weight stream has a null share.
    """
    source_weights, source, weight = mixture.weights, col("source"), col("weight")
    if not isinstance(source_weights, DataFrame):
        pairs = ((name, float(value)) for name, value in source_weights.items())
        source_weights = literal_table(spark, pairs, _WEIGHTS_SCHEMA)
    others_df = literal_table(spark, [(None, float(mixture.others))], _WEIGHTS_SCHEMA)
    weights = source_weights.select(source.cast("string"), weight.cast("double")).union(
        others_df
    )
    window = Window.partitionBy(lit(0)).orderBy(source.asc_nulls_last())
    rank_cols = {"stream": row_number().over(window), "rank": rank().over(window)}
    weights, metrics = materialize_with_metrics(
        weights.withColumns(rank_cols),
        n_streams=count("*"),
        n_valid=count_if((weight >= 0) & (weight < math.inf)),
        n_repeated=count_if(col("stream") != col("rank")),
        total=F.sum(weight),
    )
    if metrics["n_valid"] < metrics["n_streams"] or metrics["total"] == math.inf:
        raise ValueError("Weights must be finite and not negative")
    if metrics["n_repeated"]:
        raise ValueError("Listed sources must be distinct and not null")
    scale = math.ldexp(0.5, math.frexp(metrics["total"])[1])
    share = when(weight > 0, ceil(weight / scale * 2.0**61))
    return (
        weights.select("source", "stream", share.alias("share")),
        metrics["n_streams"],
    )


def _build_schedule(
    df: DataFrame, shares: DataFrame, mixture: Mixture
) -> tuple[DataFrame, DataFrame]:
    """Build the streams (``share``, ``all_shares``, ``n_cells``, ``end_slot``) and slot table."""
    sizes = union_all([df.select("stream", "size"), shares.select("stream", "share")])
    totals = sizes.groupBy("stream").agg(
        coalesce(F.sum("size"), lit(0)).alias("size"), F.max("share").alias("share")
    )
    first_missing = integer_divide(
        col("size") + mixture.block_size - 1, mixture.block_size
    )
    totals, metrics = materialize_with_metrics(
        totals.withColumn("first_missing", first_missing),
        all_sizes=F.sum("size"),
        all_shares=coalesce(F.sum("share"), lit(0)),
        longest=coalesce(F.max((col("first_missing") + 1) / col("share")), lit(0.0)),
    )
    # Add a margin for floating-point error.
    horizon = math.ceil(metrics["longest"] * metrics["all_shares"] * 1.000001) + 1
    if horizon >= 2**62:
        raise ValueError(
            "A weight is too small for the slots of its source to fit 64 bits"
        )
    totals = totals.withColumn("all_shares", lit(metrics["all_shares"]).cast("long"))
    slots = materialize(
        assign_slots(_generate_blocks(totals), horizon).drop("release", "deadline")
    )
    max_exhausted_share = math.floor(
        Fraction(str(mixture.expendable)) * metrics["all_shares"]
    )
    size_fraction = try_divide("size", lit(metrics["all_sizes"]))
    streams = totals.select(
        "stream",
        "share",
        "all_shares",
        ceil(size_fraction * _n_cells(df.sparkSession)).alias("n_cells"),
        lit(_find_end_slot(slots, max_exhausted_share)).cast("long").alias("end_slot"),
    )
    return streams, slots.select("stream", "block", "slot")


def _generate_blocks(streams: DataFrame) -> DataFrame:
    """Generate each weighted stream's blocks, plus an end sentinel with its share in ``lost``."""
    chunk_start = col("first")
    sentinel_block = col("first_missing")
    step = lit(_COPIES_PER_TASK)
    weighted_streams = streams.filter(col("share").isNotNull())
    chunks = weighted_streams.withColumn(
        "first", explode(sequence(lit(0), sentinel_block, step))
    )
    block_indices = sequence(chunk_start, least(chunk_start + step - 1, sentinel_block))
    blocks = fan_out(chunks, "stream", "first").withColumn(
        "block", explode(block_indices)
    )
    return blocks.select(
        "stream",
        "block",
        _release_slot().alias("release"),
        _deadline_slot().alias("deadline"),
        when(col("block") == sentinel_block, col("share")).alias("lost"),
    )


def _find_end_slot(slots: DataFrame, max_exhausted_share: int) -> int | None:
    """Find the first slot where exhausted streams' total share exceeds ``max_exhausted_share``."""
    exhausted_share = F.sum("lost").over(Window.partitionBy(lit(0)).orderBy("slot"))
    exhausted_df = slots.filter(col("lost").isNotNull()).withColumn(
        "lost", exhausted_share
    )
    return (
        exhausted_df.filter(col("lost") > max_exhausted_share)
        .agg(F.min("slot"))
        .first()[0]
    )


def _with_slots(blocks: DataFrame, slots: DataFrame) -> DataFrame:
    """Add the ``slot`` for each ``stream`` and ``block``, or null for zero-weight streams."""
    return _join_with_auto_broadcast(blocks, slots, ["stream", "block"], "left")


def _join_with_auto_broadcast(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized lookup table, broadcasting it if small to avoid shuffling the texts."""
    return df.join(
        broadcast(lookup_df) if lookup_df.count() <= _BROADCAST_ROWS else lookup_df,
        on,
        how,
    )


def _release_slot() -> Column:
    return integer_divide(_scale_by_total_shares(col("block")), col("share"))


def _deadline_slot() -> Column:
    return integer_divide(
        _scale_by_total_shares(col("block") + 1) + (col("share") - 1), col("share")
    )


def _scale_by_total_shares(value: Column) -> Column:
    return value.cast("decimal(19, 0)") * col("all_shares").cast("decimal(19, 0)")


def _document_size(size: ColumnOrName | None) -> Column:
    min_size = lit(1).cast("long")
    return (
        min_size if size is None else greatest(as_column(size).cast("long"), min_size)
    )
