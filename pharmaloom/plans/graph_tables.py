"""Jobs that build pack, bundle and market class tables from the stored graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from pharmaloom.catalogue import graph
from pharmaloom.catalogue.inputs import DataLocation, load, resolve_output_dir
from pharmaloom.operators.graphs import (
    trim_to_cycles,
    transitive_closure,
    rollup_members,
)
from pharmaloom.operators.joins import skew_join, lookup
from pharmaloom.operators.triples import (
    get_distinct_edges,
    select_property_statements,
    star_join,
)
from pharmaloom.storage.scratch import materialize_if_needed
from pharmaloom.storage.tables import write_table


def filter_triple_pattern(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Write pack property statements to ``properties``, keyed by pack id and partitioned by property."""
    statements = select_property_statements(
        load(spark, data, "triples"), graph.PACK_PROPERTIES, "cip13"
    )
    return write_table(
        statements.select("property_name", "cip13", "obj", "obj_id"),
        f"{resolve_output_dir(spark, out_dir)}/properties",
        partition_by=["property_name"],
    )


def join_triple_star(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Flatten each bundle's name, holder and members into rows with a star join."""
    return star_join(load(spark, data, "triples"), graph.BUNDLE_PROPERTIES, "bundle_id")


def product_sheet(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Build one row per pack, including incomplete packs, from the minimum value of each property.

    French names take precedence over all others.
    """
    return graph.build_pack_attributes(load(spark, data, "triples"))


def bundle_market_classes(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Derive bundles' market classes from their direct members, as bundles rarely have their own."""
    members, classes = get_distinct_edges(
        load(spark, data, "triples"),
        graph.MEMBER.predicate,
        graph.MARKET_CLASS.predicate,
    )
    members = members.toDF("bundle", "member")
    classes = classes.toDF("member", "market_class")
    class_counts = (
        skew_join([members, classes], "member")
        .groupBy("bundle", "market_class")
        .agg(count("*").alias("n_members"))
    )
    bundle_sizes = members.groupBy("bundle").agg(count("*").alias("all_members"))
    return lookup(materialize_if_needed(class_counts), bundle_sizes, "bundle")


def _load_membership_edges(spark: SparkSession, data: DataLocation) -> DataFrame:
    (edges,) = get_distinct_edges(load(spark, data, "triples"), graph.MEMBER.predicate)
    return edges.toDF("source", "target")


def bundle_closure(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the transitive closure of bundle membership, handling cycles and excluding self-pairs."""
    closure = transitive_closure(_load_membership_edges(spark, data)).toDF(
        "bundle", "member", "n_links", "is_leaf"
    )
    return closure.filter(col("bundle") != col("member"))


def bundle_loops(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find the bundles in a membership cycle, with each one's shortest cycle length as ``n_links``."""
    closure = transitive_closure(trim_to_cycles(_load_membership_edges(spark, data)))
    cycles = closure.filter(col("source") == col("target"))
    return cycles.select(col("source").alias("bundle"), "n_links")


def market_class_rollup(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count each market class's direct packs, and its total including all descendant classes."""
    packs, parents = get_distinct_edges(
        load(spark, data, "triples"),
        graph.MARKET_CLASS.predicate,
        graph.PARENT_CLASS.predicate,
    )
    counts = rollup_members(
        packs.toDF("member", "node"), parents.toDF("source", "target")
    )
    return counts.toDF("market_class", "direct_packs", "total_packs")
