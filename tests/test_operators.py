"""Tests that the distributed operators match their plain Spark or Python equivalents."""

import random
from collections import Counter
from fractions import Fraction
from functools import reduce
from math import ceil

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from pharmaloom.operators import graphs, joins, rules
from pharmaloom.operators.comparison import rows_only_in, has_same_rows
from pharmaloom.operators.frames import expand_copies
from pharmaloom.operators.ranking import exact_quantiles, add_row_numbers
from pharmaloom.storage.sizes import fits_broadcast, is_small
from tests.brute_force import shortest_distances
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    settings,
    get_partition_sizes,
)


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = get_partition_sizes(df)
    return max(sizes) / sum(sizes)


@pytest.fixture
def sides(spark) -> list[DataFrame]:
    rng = random.Random(5)
    keys = [None] * 3 + [1] * 8 + [2] * 3 + list(range(3, 25))
    return [
        spark.createDataFrame(
            [(rng.choice(keys + [30 + i] * 5), rng.randrange(6)) for _ in range(70)],
            f"k long, v{i} long",
        )
        for i in range(3)
    ]


@pytest.mark.parametrize("cells_per_partition", [1, 1000])
def test_skew_join_matches_plain_join(
    sides, at_scale, monkeypatch, cells_per_partition
):
    monkeypatch.setattr(joins, "CELLS_PER_PARTITION", cells_per_partition)
    assert_rows_equal(
        joins.skew_join(sides, "k"), reduce(lambda a, b: a.join(b, "k"), sides)
    )


def test_skew_outer_join_matches_plain_join(sides, at_scale):
    left, right, _ = sides
    assert_rows_equal(
        joins.skew_outer_join(left, right, "k"), left.join(right, "k", "full")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(sides, at_scale, how):
    df = sides[0]
    lookup_df = sides[1].groupBy("k").count()
    assert_rows_equal(
        joins.lookup(df, lookup_df, "k", how), df.join(lookup_df, "k", how)
    )


def test_joins_spread_hot_key_across_partitions(spark, at_scale, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_CELL", 500)
    facts = spark.range(0, 60_000, 1, 32).selectExpr("if(id % 10 > 0, 0, id) AS k")
    names = spark.range(60_000).selectExpr("id AS k", "id AS name")
    assert largest_partition_share(facts.join(names, "k")) > 0.9
    assert largest_partition_share(joins.lookup(facts, names, "k")) < 0.5
    assert largest_partition_share(joins.skew_join([names, facts], "k")) < 0.5


def test_skew_join_balances_small_tables_with_high_fanout(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_CELL", 500)
    tables = [
        spark.range(40).selectExpr("id DIV 99 AS k", f"id AS v{n}") for n in range(3)
    ]
    joined = joins.skew_join(tables, "k")
    assert joined.distinct().count() == joined.count() == 40**3
    assert largest_partition_share(joined) < 0.5


@pytest.fixture
def sixteen_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield


@pytest.mark.parametrize("n_values", [(1, 1, 1), (1, 2, 200), (1, 200, 200)])
def test_skew_join_balances_duplicate_rows_from_single_partition(
    spark, sixteen_partitions, n_values
):
    tables = [
        spark.range(0, 200, 1, 1).selectExpr("id DIV 999 AS k", f"id % {n} AS v{i}")
        for i, n in enumerate(n_values)
    ]
    sizes = get_partition_sizes(joins.skew_join(tables, "k"))
    assert sum(sizes) == 200**3 and max(sizes) < 0.25 * 200**3


def test_skew_join_balances_duplicate_keys_on_small_side(spark, sixteen_partitions):
    large = spark.range(2_000_000).selectExpr("if(id < 2000, 0, id) AS k", "id")
    small = spark.range(3000).selectExpr("id DIV 9999 AS k", "id AS name")
    sizes = get_partition_sizes(joins.skew_join([large, small], "k"))
    assert sum(sizes) == 6_000_000 and max(sizes) < 0.25 * 6_000_000


def test_small_file_with_many_rows_is_not_broadcast(spark, tmp_path):
    spark.range(0, 300_000, 1, 1).selectExpr(
        "id AS k", "repeat('x', 500) AS name"
    ).write.parquet(f"{tmp_path}/names")
    names = spark.read.parquet(f"{tmp_path}/names")
    facts = spark.range(2_000_000).selectExpr("id AS k")
    assert is_small(names) and not fits_broadcast(names)
    for joined in (
        joins.skew_join([facts, names], "k"),
        joins.lookup(facts, names, "k"),
    ):
        assert "Broadcast" not in get_physical_plan(joined)


def test_salt_grid_scales_with_shuffle_partitions(spark):
    skewed_dfs = [
        spark.range(100_000).selectExpr("id DIV 999999 AS k", "id") for _ in range(2)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        grid_rows, grid_columns = joins._build_salt_grids(skewed_dfs, "k").first()[
            "_axes"
        ]
    assert grid_rows * grid_columns >= 2000 * joins.CELLS_PER_PARTITION


def test_hot_key_missing_from_one_side_does_not_fan_out(spark):
    skewed_dfs = [
        spark.range(500_000).selectExpr("least(id, 1) k", f"id AS v{n}")
        for n in range(2)
    ]
    other_df = spark.range(2).selectExpr("id * 2 AS k")
    assert_rows_equal(joins.skew_join([*skewed_dfs, other_df], "k"), [(0, 0, 0)])


def test_mismatched_join_key_types_raise(spark):
    longs = spark.range(3)
    ints = spark.range(3).selectExpr("int(id) AS id")
    with pytest.raises(TypeError, match="one type"):
        joins.skew_join([longs, ints], "id")
    with pytest.raises(TypeError, match="one type"):
        joins.lookup(longs, ints, "id")


def test_small_side_is_broadcast_without_shuffle(spark):
    large = spark.range(10**10).selectExpr("id % 7 AS k", "id")
    small = spark.range(7).selectExpr("id AS k", "id AS name")
    for joined in (
        joins.skew_join([small, large], "k"),
        joins.lookup(large, small, "k"),
    ):
        assert "BroadcastHashJoin" in get_physical_plan(
            joined
        ) and "artitioning" not in get_physical_plan(joined)


def test_expand_copies_spreads_rows_across_partitions(spark):
    counts = {"none": 0, "one": 1, "edge": 10_000, "over": 10_001, "heavy": 400_000}
    copies = expand_copies(
        spark.createDataFrame(counts.items(), "name string, n long"), "n"
    )
    assert dict(copies.groupBy("name").count().collect()) == +Counter(counts)
    assert largest_partition_share(copies) < 0.3


def test_rows_are_numbered_across_partitions(spark, at_scale):
    numbered, n = add_row_numbers(
        spark.range(1000).repartition(5), [desc("id")], "place", start=1
    )
    assert n == 1000 and largest_partition_share(numbered) < 0.5
    assert_rows_equal(numbered, [(value, 1000 - value) for value in range(1000)])


def test_exact_quantiles_of_groups_that_span_partitions(spark, at_scale):
    rng = random.Random(6)
    rows = [
        (
            rng.choice(["a"] * 8 + ["b", None]),
            rng.randrange(200),
            rng.choice([1, 2, 40]),
        )
        for _ in range(500)
    ]
    fractions = [Fraction(1, 100), Fraction(1, 3), Fraction(1, 2), Fraction(1)]
    expected = {}
    for group in ("a", "b", None):
        values = sorted(value for g, value, n in rows if g == group for _ in range(n))
        expected[group] = [
            values[ceil(fraction * len(values)) - 1] for fraction in fractions
        ]
    rows += [("a", None, 9), ("c", None, 1)]
    counts = spark.createDataFrame(rows, "g string, v int, n int")
    assert dict(exact_quantiles(counts, "g", "v", "n", fractions).collect()) == expected


def generate_graph_edges() -> list[tuple[int, int]]:
    """Return the edges of a 150-edge chain, a cycle, a sparse random graph and a self-loop."""
    rng = random.Random(7)
    chain = [(node, node + 1) for node in range(150)]
    cycle = [(200 + node, 200 + (node + 1) % 16) for node in range(16)]
    random_edges = {
        (rng.randrange(300, 380), rng.randrange(300, 380)) for _ in range(70)
    }
    return [*chain, *cycle, *random_edges, (400, 400)]


def test_shortest_paths_converge_in_few_iterations(spark, monkeypatch):
    calls = []
    original = graphs.materialize_counting
    monkeypatch.setattr(
        graphs, "materialize_counting", lambda *a: calls.append(a) or original(*a)
    )
    edges = generate_graph_edges()
    paths = graphs.shortest_paths(
        spark.createDataFrame(edges, "source long, target long")
    )
    assert_rows_equal(
        paths, [(*pair, hops) for pair, hops in shortest_distances(edges).items()]
    )
    assert len(calls) == 8


def test_connected_components(spark):
    edges = generate_graph_edges()
    result = graphs.connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    component = dict(result.collect())
    actual_pairs = {
        (a, b) for a in component for b in component if component[a] == component[b]
    }
    distances = shortest_distances(
        edges + [(target, source) for source, target in edges]
    )
    assert {(a, b) for a, b in actual_pairs if a != b} == set(distances)


@pytest.mark.parametrize(("keep_null", "kept"), [(False, [1]), (True, [1, 2])])
def test_keyword_rules_respect_keep_null(spark, keep_null, kept):
    df = spark.createDataFrame(
        [(1, "Pen", ""), (2, "gel", None), (3, None, "open")],
        "id int, a string, b string",
    )
    keyword_rules = rules.exclude_keywords(["a", "b"], ["pen"], keep_null)
    assert_rows_equal(
        df.filter(rules.passes_all_rules(keyword_rules)).select("id"), zip(kept)
    )
    assert rules.audit_rejected_rows(df, keyword_rules, ["id"]).count() == 3 - len(kept)


def test_comparisons_count_duplicates_and_are_null_safe(spark):
    def make_df(*values):
        return spark.createDataFrame(zip(values), "v string")

    assert has_same_rows(make_df("a", None, "a"), make_df(None, "a", "a"))
    assert not has_same_rows(make_df("a", None, "a"), make_df(None, None, "a"))
    assert_rows_equal(
        rows_only_in(make_df("a", "a", None), make_df(None, "b")), [("a",)]
    )
    with pytest.raises(ValueError, match="columns differ"):
        rows_only_in(make_df("1"), spark.range(1).toDF("v"))


def test_trim_to_cycles_keeps_only_edges_on_or_between_cycles(spark):
    core_edges = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 5)]
    inbound = [(node, node + 1) for node in range(-20, 1)]
    outbound = [(node, node + 1) for node in range(5, 30)]
    edges = spark.createDataFrame(
        inbound + core_edges + outbound, "source long, target long"
    )
    assert_rows_equal(graphs.trim_to_cycles(edges), core_edges)


def test_long_chain_is_pruned_without_materializing_transitive_closure(
    spark, monkeypatch
):
    sizes, original = [], graphs.materialize

    def materialize_and_count(df: DataFrame) -> DataFrame:
        sizes.append((materialized := original(df)).count())
        return materialized

    monkeypatch.setattr(graphs, "materialize", materialize_and_count)
    chain = spark.range(200).selectExpr("id AS source", "id + 1 AS target")
    assert graphs.trim_to_cycles(chain).count() == 0
    assert max(sizes) < 200 and len(sizes) < 12
