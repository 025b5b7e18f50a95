"""Pre-integration join audits: key overlap, key conflicts, fan-out and skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pharmaloom.catalogue import prices
from pharmaloom.catalogue.compositions import eligible
from pharmaloom.catalogue.inputs import DataLocation, load
from pharmaloom.catalogue.training import parse_pack_labels
from pharmaloom.functions.codes import extract_id
from pharmaloom.functions.columns import first_match, holds
from pharmaloom.operators.frames import union_all, with_totals
from pharmaloom.operators.joins import lookup
from pharmaloom.operators.overlap import (
    find_conflicting_keys,
    key_counts,
    compute_join_overlap,
)
from pharmaloom.operators.rules import Rule, passes_all_rules, count_rules_passed
from pharmaloom.operators.sketches import approx_heavy_hitters

# Integration joins, as (left key, right key).
LINKS = {
    "pack_product": ("pack_cis", "product_cis"),
    "pack_composition": ("pack_cis", "composition_cis"),
    "composition_product": ("composition_cis", "product_cis"),
    "pack_class": ("pack_cip7", "label_cip7"),
    "pack_graph": ("pack_cip13", "subject_id"),
}

# Functional dependencies assumed by the joins, as (source, key column, dependent column).
DEPENDENCIES = {
    "pack_product": ("presentations", "cip7", "cis"),
    "pack_long_code": ("presentations", "cip7", "cip13"),
    "product_name": ("products", "cis", "product"),
    "substance_name": ("compositions", "substance_code", "substance_name"),
}

SHUFFLE_KEYS = {
    "triples": "subj",
    "presentations": "cis",
    "compositions": "substance_code",
    "labelled_packs": "class_id",
}


def source_overlap(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Measure join key overlap across the five sources and count the rows each join would drop."""
    packs = load(spark, data, "presentations")
    counts = key_counts(
        pack_cis=packs.select("cis"),
        pack_cip7=packs.select("cip7"),
        pack_cip13=packs.select("cip13"),
        product_cis=load(spark, data, "products").select("cis"),
        composition_cis=load(spark, data, "compositions").select("cis"),
        label_cip7=parse_pack_labels(load(spark, data, "class_lines")).select("cip7"),
        subject_id=load(spark, data, "triples").select(extract_id("subj")),
    )
    return compute_join_overlap(counts, LINKS)


def key_conflicts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find keys that map to multiple values, violating the assumed functional dependencies."""
    return union_all(
        find_conflicting_keys(load(spark, data, source), key_col, value_col).select(
            lit(name).alias("check_name"), "*"
        )
        for name, (source, key_col, value_col) in DEPENDENCIES.items()
    )


def join_fanout(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute how many rows joining packs to compositions will produce for each product."""
    packs = prices.filter_packs_on_sale(
        prices.get_valid_presentations(load(spark, data, "presentations"))
    )
    counts = key_counts(
        pack_rows=packs.select("cis"),
        composition_rows=eligible(load(spark, data, "compositions")).select("cis"),
        product_rows=load(spark, data, "products").select("cis"),
    ).withColumnRenamed("key", "cis")
    joined_rows = col("pack_rows") * col("composition_rows") * col("product_rows")
    products = counts.withColumn("joined_rows", joined_rows).filter(joined_rows > 0)
    return with_totals(products, n_all=F.sum("joined_rows")).select(
        *products.columns, (col("joined_rows") / col("n_all")).alias("row_share")
    )


def pack_exclusion_reasons(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report the furthest training-data filter stage reached by any declaration of each pack."""
    compositions = load(spark, data, "compositions")
    product_counts = key_counts(
        n_compositions=compositions.select("cis"),
        n_eligible=eligible(compositions).select("cis"),
        n_names=load(spark, data, "products").select("cis"),
    ).withColumnRenamed("key", "cis")
    declarations = load(spark, data, "presentations").select(
        "cip7",
        "cis",
        holds(passes_all_rules([prices.date_rule(), *prices.cleaning_rules()])).alias(
            "is_sound"
        ),
        prices.is_on_sale().alias("on_sale"),
    )
    rules = [
        Rule("sound", col("is_sound"), "unsound"),
        Rule("on_sale", col("on_sale"), "not_on_sale"),
        Rule("composition", col("n_compositions") > 0, "no_composition"),
        Rule("eligible", col("n_eligible") > 0, "not_eligible"),
        Rule("product", col("n_names") > 0, "no_product"),
    ]
    rules_passed = lookup(declarations, product_counts, "cis").select(
        "cip7", count_rules_passed(rules).alias("passed")
    )
    # Labels are keyed by pack, so union them into the per-pack aggregation to avoid a join.
    packs = (
        union_all([rules_passed, parse_pack_labels(load(spark, data, "class_lines"))])
        .groupBy("cip7")
        .agg(F.max("passed").alias("passed"), count("class_id").alias("n_labels"))
        .na.drop()
    )
    is_included = (col("passed") == len(rules)) & (col("n_labels") > 0)
    stage_no = col("passed") + is_included.cast("int") + 1
    outcomes = [*(rule.failure for rule in rules), "no_class", "included"]
    outcome = first_match(
        (stage_no == stage, name) for stage, name in enumerate(outcomes, 1)
    )
    return packs.select("cip7", stage_no.alias("stage_no"), outcome.alias("outcome"))


def approx_hot_keys(
    spark: SparkSession, data: DataLocation, share: float = 0.01
) -> DataFrame:
    """Find hot keys that account for a large share of a source's rows and will skew its joins."""
    return union_all(
        approx_heavy_hitters(load(spark, data, source), key_col, share).select(
            lit(f"{source}.{key_col}").alias("column_name"), "*"
        )
        for source, key_col in SHUFFLE_KEYS.items()
    )
