"""Reachability in graphs of any depth, in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from pharmaloom.functions.columns import explode_structs, record
from pharmaloom.operators.frames import union_all
from pharmaloom.operators.joins import skew_join, lookup, join_lookup_tables
from pharmaloom.storage.scratch import materialize, materialize_counting

# Scale partitions with the edge count, so a contracting graph uses fewer tasks and output files.
EDGES_PER_TASK = 100_000


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Like :func:`shortest_paths`, but optimized for graphs where most edges end in a leaf.

    Only edges between internal nodes are iterated over; the last hop of each path is joined once,
    at the end. ``is_leaf`` is true if the target has no outgoing edges. A node on a cycle is also
    returned as its own target.
    """
    internal_nodes = edges.select(
        col("source").alias("target"), lit(False).alias("is_leaf")
    )
    edges = materialize(
        lookup(edges, internal_nodes.distinct(), "target").na.fill(True, ["is_leaf"])
    )
    prefixes = shortest_paths(edges.filter(~col("is_leaf"))).withColumnRenamed(
        "target", "via"
    )
    paths = skew_join([prefixes, edges.withColumnRenamed("source", "via")], "via")
    return (
        union_all([edges.withColumn("n_links", lit(0)), paths])
        .groupBy("source", "target")
        .agg(
            (F.min("n_links") + 1).alias("n_links"), bool_or("is_leaf").alias("is_leaf")
        )
    )


def trim_to_cycles(edges: DataFrame) -> DataFrame:
    """Return the ``edges`` that lie on a cycle or on a path between cycles.

    These edges connect the end of an arbitrarily long walk to the start of one. Each iteration
    keeps only walks of exactly twice the length, so a chain of n nodes needs at most n pairs.
    """
    walks, endpoint_counts = edges, None
    while endpoint_counts != (0, 0):
        halves = [walks.toDF("source", "via"), walks.toDF("via", "target")]
        walks = materialize(
            skew_join(halves, "via").select("source", "target").distinct()
        )
        previous_counts = endpoint_counts
        endpoint_counts = tuple(walks.agg(*map(count_distinct, walks.columns)).first())
        if endpoint_counts == previous_counts:
            break
    reachable_edges = lookup(
        edges, walks.select("target").distinct().toDF("source"), "source", "left_semi"
    )
    walk_starts = walks.select("source").distinct().toDF("target")
    return materialize(
        lookup(reachable_edges, walk_starts, "target", "left_semi").select(
            *edges.columns
        )
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum hop count ``n_links`` from each ``source`` to each reachable ``target``.

    ``edges`` holds distinct ``source`` and ``target`` pairs and may contain cycles. Paths from a
    node to itself are excluded. Each iteration doubles the search depth: a shortest path longer
    than k has a prefix of exactly k hops, so only those paths are extended. Each iteration
    materializes only the newly discovered pairs.
    """
    endpoints_differ = col("source") != col("target")
    frontier = edges.filter(endpoints_differ).select(
        "source", "target", lit(1).alias("n_links")
    )
    path_batches = [frontier]
    depth = 1
    while True:
        known_paths = union_all(path_batches)
        prefixes = frontier.select("source", col("target").alias("via"))
        suffixes = known_paths.withColumnRenamed("source", "via")
        new_paths = (
            skew_join([prefixes, suffixes], "via")
            .filter(endpoints_differ)
            .groupBy("source", "target")
            .agg((F.min("n_links") + depth).alias("n_links"))
            .join(known_paths, ["source", "target"], "left_anti")
        )
        depth *= 2
        is_frontier = col("n_links") == depth
        new_paths, n_frontier = materialize_counting(new_paths, is_frontier)
        path_batches.append(new_paths)
        if n_frontier == 0:
            return union_all(path_batches)
        frontier = new_paths.filter(is_frontier)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with a representative node of its ``component``.

    ``edges`` has ``source`` and ``target`` and is treated as undirected. Uses randomised
    contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with the
    lowest hash, which shrinks any graph, even a long chain, by a constant factor per iteration.
    """
    source, target = col("source"), col("target")
    symmetric_edges = explode_structs(
        [record(node=source, other=target), record(node=target, other=source)]
    )
    node_mappings = []
    edges, n_edges = materialize_counting(_to_simple_graph(edges))
    while n_edges or not node_mappings:
        seed = lit(len(node_mappings))
        hashed_nodes = (
            record(draw=xxhash64(seed, endpoint), node=col(endpoint))
            for endpoint in ("node", "other")
        )
        representative = F.min(least(*hashed_nodes))["node"].alias("into")
        n_tasks = n_edges // EDGES_PER_TASK + 1
        edges = edges.coalesce(n_tasks)
        node_mapping = edges.select(symmetric_edges).groupBy("node").agg(representative)
        node_mappings.append(materialize(node_mapping.coalesce(n_tasks)))
        contracted = _to_simple_graph(
            _remap_merged_nodes(edges, node_mappings[-1], *edges.columns)
        )
        edges, n_edges = materialize_counting(contracted.coalesce(n_tasks))
    components = node_mappings.pop()
    while node_mappings:
        components = _remap_merged_nodes(node_mappings.pop(), components, "into")
    return components.select("node", col("into").alias("component"))


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = col("source"), col("target")
    ordered = edges.select(
        least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    )
    return ordered.filter(col("source") != col("target")).distinct()


def _remap_merged_nodes(
    df: DataFrame, node_mapping: DataFrame, *columns: str
) -> DataFrame:
    """Replace the nodes in ``columns`` with their representatives from ``node_mapping``."""
    joined = join_lookup_tables(
        df, {name: node_mapping.toDF(name, f"_new_{name}") for name in columns}
    )
    remapped = joined.withColumns(
        {name: coalesce(f"_new_{name}", name) for name in columns}
    )
    return remapped.select(*df.columns)


def rollup_members(members: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Count each ``node``'s ``n_direct`` members and ``n_total`` distinct members at or below it.

    ``members`` holds distinct ``member`` and ``node`` pairs, and ``hierarchy`` holds distinct edges
    from a child ``source`` to its parent ``target``. Nearly all members belong to a single node and
    are pre-aggregated to one count per node. Only the rest need deduplication during the rollup.
    """
    shared_members = members.groupBy("member").count().filter(col("count") > 1)
    direct_counts = materialize(
        lookup(members, shared_members, "member")
        .groupBy("node", when(col("count").isNotNull(), col("member")).alias("member"))
        .agg(count("*").alias("n"))
    )
    ancestors = shortest_paths(hierarchy).select(col("source").alias("node"), "target")
    descendant_counts = skew_join([direct_counts, ancestors], "node").withColumn(
        "node", col("target")
    )
    all_nodes = hierarchy.select(explode(array("source", "target")).alias("node"))
    n_members = when(col("member").isNull(), F.sum("n")).otherwise(1)
    return (
        union_all(
            [
                direct_counts.withColumn("n_direct", col("n")),
                descendant_counts,
                all_nodes,
            ]
        )
        .groupBy("node", "member")
        .agg(F.sum("n_direct").alias("n_direct"), n_members.alias("n_total"))
        .groupBy("node")
        .agg(F.sum("n_direct").alias("n_direct"), F.sum("n_total").alias("n_total"))
        .na.fill(0, ["n_direct", "n_total"])
    )
