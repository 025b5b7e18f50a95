import random
from collections import Counter, defaultdict
from fractions import Fraction
from math import ceil, floor, sqrt

import pytest

import corpus_pipeline
from pharmaloom.llm import deadlines, mixing, queries
from pharmaloom.llm.mixing import (
    Mixture,
    mix_sources,
    schedule_blocks,
    temperature_weights,
)
from pharmaloom.operators.frames import literal_table
from tests.support import assert_rows_equal, settings, get_partition_sizes


def earliest_deadline_first(weights: dict, n_slots: int) -> list:
    counts, order = Counter(), []
    for slot in range(n_slots):
        released = [
            name for name, w in weights.items() if w and floor(counts[name] / w) <= slot
        ]
        order.append(
            min(released, key=lambda name: ceil((counts[name] + 1) / weights[name]))
        )
        counts[order[-1]] += 1
    return order


def max_lag(order: list, weights: dict) -> float:
    counts, lag = Counter(), 0
    for n_slots, name in enumerate(order, 1):
        counts[name] += 1
        lag = max(
            lag, *(abs(counts[source] - w * n_slots) for source, w in weights.items())
        )
    return lag


def make_sources_df(spark, sizes: dict):
    names = [name for name, size in sizes.items() for _ in range(size)]
    return literal_table(spark, enumerate(names), "doc_id bigint, source string")


@pytest.mark.parametrize(
    "shares", [[1], [3, 0, 2], [50, *[1] * 50], [97, 61, 23, 11, 7, 1]]
)
def test_source_lag_stays_below_one_block_over_full_periods(spark, shares):
    weights = {
        source_id: Fraction(share, sum(shares))
        for source_id, share in enumerate(shares)
    }
    shares_by_source = {
        f"{source_id:02}": share for source_id, share in enumerate(shares)
    }
    docs = make_sources_df(
        spark, {name: 2 * share for name, share in shares_by_source.items()}
    )
    order = [
        int(row.source)
        for row in mix_sources(docs, Mixture(shares_by_source)).collect()
    ]
    assert order == earliest_deadline_first(weights, 2 * sum(shares))
    assert max_lag(order, weights) < 1


def test_mix_matches_sequential_schedule_until_source_is_exhausted(spark, at_scale):
    docs = make_sources_df(
        spark, {"books": 90, "code": 400, "web": 3000, "spam": 7, None: 150}
    )
    mixture = Mixture({"books": 3, "code": 5, "web": 10, "spam": 0}, others=2)
    weights = dict(
        zip(["books", "code", "web", None], (Fraction(n, 20) for n in (3, 5, 10, 2)))
    )
    expected = earliest_deadline_first(weights, 700)
    expected = expected[
        : [slot for slot, name in enumerate(expected) if name == "books"][90]
    ]
    mixed_rows = mix_sources(docs, mixture).collect()
    assert [(row.slot, row.source) for row in mixed_rows] == list(enumerate(expected))

    scheduled_df = schedule_blocks(docs.repartition(5), mixture)
    rows = scheduled_df.collect()
    assert_rows_equal(
        ((r.doc_id, r.source, r.slot) for r in rows if r.in_mix), mixed_rows
    )
    assert len(rows) == 3647 and max(get_partition_sizes(scheduled_df)) < 1500
    assert all(
        r.slot is None if r.source == "spam" else r.release <= r.slot < r.deadline
        for r in rows
    )


def test_variable_length_documents_fill_blocks_without_gaps(spark):
    rng = random.Random(13)
    sizes = [None, 0, -3, 1000, *(rng.randint(1, 90) for _ in range(300))]
    rows = [(doc_id, "abc"[doc_id % 3], size) for doc_id, size in enumerate(sizes)]
    docs = literal_table(spark, rows, "doc_id bigint, source string, n_tokens int")
    parts_df = schedule_blocks(
        docs, Mixture({"a": 2, "b": 1, "c": 1}, block_size=64), "n_tokens"
    )
    doc_offsets = defaultdict(list)
    source_offsets = defaultdict(list)
    for part in parts_df.collect():
        doc_offsets[part.doc_id] += range(part.part_start, part.part_end)
        start = part.block * 64 + part.block_offset
        source_offsets[part.source] += range(
            start, start + part.part_end - part.part_start
        )
        assert part.block_offset + part.part_end - part.part_start <= 64
    assert all(
        sorted(doc_offsets[n]) == list(range(max(size or 1, 1)))
        for n, size in enumerate(sizes)
    )
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in source_offsets.values()
    )


def test_heavily_duplicated_rows_are_spread_across_partitions(
    spark, at_scale, monkeypatch
):
    rows = [(doc_id, "abc"[doc_id % 3], doc_id % 5) for doc_id in range(600)]
    rows += [(7, "a", 3)] * 2001 + [(None, None, None)] * 90 + [(9, "c", 2)] * 45
    docs = literal_table(spark, rows, "doc_id bigint, source string, copies int")
    mixture = Mixture({"a": 9, "b": 1, "c": 0}, others=1, block_size=4)
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        skewed_df = schedule_blocks(docs, mixture, "copies")
        monkeypatch.setattr(mixing, "_COPIES_PER_TASK", 20)
        balanced_df = schedule_blocks(docs, mixture, "copies")
        assert_rows_equal(balanced_df, skewed_df)
        assert (
            max(get_partition_sizes(balanced_df))
            < 600
            < 2000
            < max(get_partition_sizes(skewed_df))
        )


def test_single_tiny_source_does_not_truncate_mix(spark):
    docs = make_sources_df(spark, {"a": 4000, "b": 4000, "typo": 1})
    weights, others_weight = temperature_weights(docs)
    assert mix_sources(docs, Mixture(weights, others_weight)).count() == 8001
    assert (
        mix_sources(docs, Mixture(weights, others_weight, expendable=0)).count() < 300
    )


def test_small_and_null_sources_are_weighted_separately(spark):
    docs = make_sources_df(spark, {"a": 100, "b": 25, "c": 4, "d": 2, None: 3})
    weights, others_weight = temperature_weights(docs)
    assert_rows_equal(weights, [("a", 10.0), ("b", 5.0), ("c", 2.0), ("d", sqrt(2))])
    assert others_weight == pytest.approx(sqrt(3))
    assert mix_sources(docs, Mixture({})).count() == 0
    with pytest.raises(ValueError):
        Mixture({"a": -1})


def test_mixing_schedule_stays_within_one_block_of_reported_weights(spark, data_dir):
    rows = queries.mixing_schedule(spark, str(data_dir / "sf0.01")).collect()
    slots, order = zip(*sorted({(row.slot, row.source) for row in rows if row.in_mix}))
    assert (
        slots == tuple(range(len(slots))) and len({row.doc_id for row in rows}) == 1000
    )
    assert max_lag(order, {row.source: row.weight for row in rows}) < 1


@pytest.mark.parametrize(
    "rows", [[("a", -1.0)], [("a", None)], [(None, 1.0)], [("a", 1.0)] * 2]
)
def test_rejects_invalid_weights_table(spark, rows):
    weights = literal_table(spark, rows, "source string, weight double")
    with pytest.raises(ValueError):
        mix_sources(make_sources_df(spark, {"a": 1}), Mixture(weights))


def test_many_equal_sources_are_fully_included(spark):
    docs = make_sources_df(spark, {f"s{i:03}": 3 for i in range(1000)})
    rows = schedule_blocks(docs, Mixture(*temperature_weights(docs))).collect()
    assert sum(row.in_mix for row in rows) == 3000
    assert_rows_equal(
        ((r.source, r.weight, r.release, r.slot, r.deadline) for r in rows),
        (
            (f"s{i:03}", 0.001, release, release + i, release + 1000)
            for i in range(1000)
            for release in (0, 1000, 2000)
        ),
    )


def test_many_tiny_sources_do_not_truncate_mix(spark):
    # The texts are synthetic. The tiny sources account for 0.9% of the total weight.
    rows = [(f"large{i % 4}", "x" * 4096) for i in range(1000)]
    rows += [(f"tiny{i}", "x") for i in range(36)]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs = literal_table(
        spark, rows_with_ids, "doc_id bigint, source string, text string"
    )
    docs = docs.selectExpr("doc_id", "source", "repeat(text, 10) AS text")
    assert corpus_pipeline.mix_to_weights(spark, docs, "").count() == 1036


def test_schedule_follows_exact_weights_across_tasks(spark, at_scale, monkeypatch):
    monkeypatch.setattr(deadlines, "_LEVELS_PER_TASK", 4)
    monkeypatch.setattr(mixing, "_BROADCAST_ROWS", 0)
    sizes = dict(zip("abcdefghi", [700, 1, 310, 2, 97, 13, 450, 5, 41]))
    docs = make_sources_df(spark, sizes)
    sqrt_sizes = {name: Fraction(sqrt(size)) for name, size in sizes.items()}
    weights = {
        name: sqrt_size / sum(sqrt_sizes.values())
        for name, sqrt_size in sqrt_sizes.items()
    }
    # In deadline order, assign each block the first free slot at or after its release time.
    # Also schedule one block past the end of each source.
    pending_blocks = [
        (ceil((j + 1) / w), s, j)
        for s, w in weights.items()
        for j in range(sizes[s] + 1)
    ]
    blocks_by_slot = {}
    for deadline, name, block in sorted(pending_blocks):
        release = floor(block / weights[name])
        slot = next(
            slot for slot in range(release, deadline) if slot not in blocks_by_slot
        )
        blocks_by_slot[slot] = (name, block, release, deadline)
    scheduled_df = schedule_blocks(docs, Mixture(*temperature_weights(docs)))
    assert_rows_equal(
        scheduled_df.select("slot", "source", "block", "release", "deadline"),
        (
            (slot, *block)
            for slot, block in blocks_by_slot.items()
            if block[1] < sizes[block[0]]
        ),
    )


def test_tiny_weight_is_not_rounded_up_or_dropped(spark):
    docs = make_sources_df(spark, {"a": 5, "b": 2, "c": 1})
    rows = schedule_blocks(docs, Mixture({"a": 1, "b": 1e-9, "c": 0})).collect()
    assert {row.source: row.weight for row in rows} == pytest.approx(
        {"a": 1, "b": 1e-9, "c": 0}
    )
    assert all(
        row.release <= row.slot < row.deadline for row in rows if row.source != "c"
    )
    with pytest.raises(ValueError, match="too small"):
        schedule_blocks(docs, Mixture({"a": 1, "b": 1e-30}))


def test_mixing_schedule_stays_within_one_block_of_sqrt_size_weights(spark, data_dir):
    rows = queries.mixing_schedule(spark, str(data_dir / "sf0.1")).collect()
    sizes = Counter()
    for _, name, n_chars in {(row.doc_id, row.source, row.n_chars) for row in rows}:
        sizes[name] += max(n_chars, 1)
    target_weights = {
        name: sqrt(size) / sum(map(sqrt, sizes.values()))
        for name, size in sizes.items()
    }
    _, order = zip(*sorted({(row.slot, row.source) for row in rows if row.in_mix}))
    assert max_lag(order, target_weights) < 1
    assert {row.source: row.weight for row in rows} == pytest.approx(
        target_weights, rel=1e-12
    )
