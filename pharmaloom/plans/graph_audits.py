"""Jobs that diagnose empty or exploding joins on the graph without running the joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from pharmaloom.catalogue import graph
from pharmaloom.catalogue.inputs import DataLocation, load
from pharmaloom.functions.codes import extract_id
from pharmaloom.functions.columns import product_of
from pharmaloom.operators.overlap import compute_key_overlap
from pharmaloom.operators.sets import compute_cooccurrence
from pharmaloom.operators.sketches import approx_distinct, approx_overlap
from pharmaloom.operators.triples import select_property_statements

_STATEMENT_COUNTS = {
    "n_names": graph.NAME,
    "n_holders": graph.HOLDER,
    "n_classes": graph.MARKET_CLASS,
    "n_units": graph.UNIT,
}


def _load_subject_ids(spark: SparkSession, data: DataLocation) -> DataFrame:
    return load(spark, data, "triples").select("pred", extract_id("subj").alias("id"))


def join_key_overlap(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the subject ids that have members (left), a market class (right) or both."""
    triples = load(spark, data, "triples")
    with_members = select_property_statements(triples, [graph.MEMBER], "id")
    with_class = select_property_statements(triples, [graph.MARKET_CLASS], "id")
    return compute_key_overlap(with_members, with_class, "id")


def predicate_overlap(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the subject overlap of each predicate pair to show which star joins can return rows."""
    pairs = compute_cooccurrence(
        _load_subject_ids(spark, data), "id", "pred", keep_disjoint=True
    )
    return pairs.select("item_a", "item_b", "n_a", "n_b", "n_together", "jaccard").toDF(
        "pred_a", "pred_b", "ids_a", "ids_b", "shared_ids", "jaccard"
    )


def star_join_fanout(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List the pack ids that the product table join drops, fans out or merges from several IRIs."""
    count_exprs = (
        count_if(col("property_name") == prop.name).alias(name)
        for name, prop in _STATEMENT_COUNTS.items()
    )
    return (
        select_property_statements(
            load(spark, data, "triples"), graph.PACK_PROPERTIES, "cip13"
        )
        .groupBy("subj")
        .agg(*count_exprs)
        .groupBy(extract_id("subj").alias("cip13"))
        .agg(
            count("*").alias("n_subjects"),
            *(F.sum(name).alias(name) for name in _STATEMENT_COUNTS),
        )
        .withColumn("n_rows", product_of(col(name) for name in _STATEMENT_COUNTS))
        .filter(
            col("cip13").isNotNull() & ((col("n_rows") != 1) | (col("n_subjects") > 1))
        )
    )


def approx_graph_profile(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count each predicate's statements, and estimate its distinct subjects and objects."""
    return (
        load(spark, data, "triples")
        .groupBy("pred")
        .agg(
            count("*").alias("n_statements"),
            count("lang").alias("n_tagged"),
            approx_distinct("subj").alias("approx_subjects"),
            approx_distinct("obj").alias("approx_objects"),
        )
    )


def approx_key_overlap(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate how many subjects of each predicate are packs with a price declaration."""
    declared_ids = load(spark, data, "presentations").select(col("cip13").alias("id"))
    estimates = approx_overlap(
        _load_subject_ids(spark, data), "pred", "id", declared_ids
    )
    return estimates.toDF(
        "pred", "approx_graph_ids", "approx_price_ids", "approx_shared"
    )
