"""Jobs that filter, analyze and normalize product compositions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from pharmaloom.catalogue.compositions import (
    FORM_TEXT_COLUMNS,
    INJECTION_KEYWORDS,
    get_active_substances,
    eligibility_rules,
    ingredients,
)
from pharmaloom.catalogue.inputs import DataLocation, load, resolve_output_dir
from pharmaloom.catalogue.routes import classify_routes
from pharmaloom.functions.columns import all_of, first_match
from pharmaloom.functions.text import any_contains, lower_ascii
from pharmaloom.operators.entities import normalize
from pharmaloom.operators.joins import skew_outer_join, lookup
from pharmaloom.operators.rules import Rule, compute_key_funnel
from pharmaloom.operators.sets import compute_cooccurrence, collect_sets_as_strings
from pharmaloom.storage.scratch import materialize, materialize_if_needed
from pharmaloom.storage.tables import write_table_atomically

ENTITIES = {
    "drug": ("cis", "product"),
    "ingredient": ("substance_code", "substance_name"),
    "form": ("form",),
}


def eligible_compositions(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Select the active substances of known, non-injectable products, with the product name.

    Writes them to ``ingredients`` with a row count report.
    """
    eligible = ingredients(
        load(spark, data, "compositions"), load(spark, data, "products")
    )
    return write_table_atomically(
        eligible, f"{resolve_output_dir(spark, out_dir)}/ingredients"
    )


def composition_funnel(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the composition rows and products remaining after each exclusion rule."""
    known_products = (
        load(spark, data, "products")
        .select("cis", lit(True).alias("is_known"))
        .distinct()
    )
    compositions = load(spark, data, "compositions").select(
        "cis", *FORM_TEXT_COLUMNS, "nature"
    )
    joined = lookup(compositions, known_products, "cis")
    rules = [*eligibility_rules(), Rule("product", col("is_known"), "no_product")]
    return compute_key_funnel(joined, rules, "cis").withColumnRenamed(
        "keys_left", "products_left"
    )


def keyword_exclusion_review(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report which form texts the injection keywords exclude, and which match only when ignoring case."""
    text_counts = (
        load(spark, data, "compositions")
        .groupBy(*FORM_TEXT_COLUMNS)
        .agg(count("*").alias("n_rows"), count_distinct("cis").alias("n_products"))
    )
    exact_case_match, ignore_case_match = (
        first_match(
            (any_contains(columns, keyword), keyword) for keyword in INJECTION_KEYWORDS
        )
        for columns in (
            FORM_TEXT_COLUMNS,
            [lower_ascii(name) for name in FORM_TEXT_COLUMNS],
        )
    )
    is_complete = all_of(col(name).isNotNull() for name in FORM_TEXT_COLUMNS)
    verdict_cases = [
        (~is_complete, "null_text"),
        (exact_case_match.isNotNull(), "excluded"),
        (ignore_case_match.isNotNull(), "case_only"),
    ]
    return text_counts.select(
        *FORM_TEXT_COLUMNS,
        first_match(verdict_cases, "kept").alias("verdict"),
        when(is_complete, coalesce(exact_case_match, ignore_case_match)).alias(
            "keyword"
        ),
        "n_rows",
        "n_products",
    )


def classify_injection_route(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Identify injected and infused products, handling cases that the keywords misclassify."""
    return classify_routes(load(spark, data, "compositions"))


def generic_groups(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Group products by their set of active substances, regardless of brand or form."""
    substances = get_active_substances(load(spark, data, "compositions"))
    products = materialize_if_needed(
        collect_sets_as_strings(substances, "cis", "substance_code", "substances")
    )
    groups = products.groupBy("substances").agg(
        F.min("cis").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(products, groups, "substances").select("cis", *groups.columns)


def substance_cooccurrence(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find active substances that co-occur in products, the usual cause of an ambiguous class."""
    substances = get_active_substances(load(spark, data, "compositions"))
    pairs = compute_cooccurrence(substances, "cis", "substance_code")
    return pairs.withColumnsRenamed({"item_a": "code_a", "item_b": "code_b"})


def normalize_entities(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Normalize compositions and products into ``drug``, ``ingredient``, ``form`` and ``bridge``.

    Verifies that the decomposition is lossless and returns the four written tables rejoined.
    """
    compositions = load(spark, data, "compositions")
    products = load(spark, data, "products")
    denormalized = materialize(skew_outer_join(compositions, products, "cis"))
    return normalize(denormalized, ENTITIES, resolve_output_dir(spark, out_dir))
