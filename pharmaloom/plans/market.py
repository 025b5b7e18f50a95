"""Jobs that analyze the packs on sale and their prices."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_diff,
    lag,
    struct,
    trim,
    when,
)

from pharmaloom.catalogue import prices
from pharmaloom.catalogue.compositions import get_active_substances
from pharmaloom.catalogue.graph import HOLDER, MARKET_CLASS
from pharmaloom.catalogue.inputs import DataLocation, load
from pharmaloom.catalogue.training import parse_pack_labels
from pharmaloom.functions.amounts import MONEY_TYPE
from pharmaloom.functions.columns import total
from pharmaloom.functions.text import strip_percent
from pharmaloom.ml.evaluation import get_majority_labels
from pharmaloom.operators.joins import skew_join, lookup
from pharmaloom.operators.ranking import exact_quantiles
from pharmaloom.operators.sets import compute_set_signatures
from pharmaloom.operators.sketches import approx_amount_quantiles
from pharmaloom.operators.triples import select_property_statements
from pharmaloom.storage.scratch import materialize, materialize_if_needed

PRICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def active_presentations(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Select the cleaned declarations of packs that are active and marketed."""
    return prices.filter_packs_on_sale(
        prices.get_valid_presentations(load(spark, data, "presentations"))
    )


def class_price_summary(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Summarize the prices of the packs on sale per therapeutic class, with the exact median."""
    packs = active_presentations(spark, data).groupBy("cip7", "final_price").count()
    labels = parse_pack_labels(load(spark, data, "class_lines")).distinct()
    class_prices = materialize(
        skew_join([materialize_if_needed(packs), materialize_if_needed(labels)], "cip7")
    )
    medians = exact_quantiles(
        class_prices, "class_id", "final_price", "count", [Fraction(1, 2)]
    )
    class_stats = class_prices.groupBy("class_id").agg(
        F.sum("count").alias("n_rows"),
        count_distinct("cip7").alias("n_packs"),
        total("count", col("final_price").isNotNull()).alias("n_priced"),
        F.min("final_price").alias("min_price"),
        F.max("final_price").alias("max_price"),
    )
    return class_stats.join(medians, "class_id", "left").select(
        *class_stats.columns[:-1],
        col("quantiles")[0].alias("median_price"),
        "max_price"
    )


def holder_price_summary(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count each holder's packs and products on sale and compute their price range."""
    packs = (
        active_presentations(spark, data)
        .groupBy("cip13", "cis")
        .agg(
            F.min("final_price").alias("min_price"),
            F.max("final_price").alias("max_price"),
        )
    )
    statements = select_property_statements(
        load(spark, data, "triples"), [HOLDER], "cip13"
    )
    holders = statements.select("cip13", col("obj").alias("holder")).distinct()
    return (
        skew_join(
            [materialize_if_needed(packs), materialize_if_needed(holders)], "cip13"
        )
        .groupBy("holder")
        .agg(
            count_distinct("cip13").alias("n_packs"),
            count_distinct("cis").alias("n_products"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
    )


def cheapest_equivalent(spark: SparkSession, data: DataLocation) -> DataFrame:
    """For each product on sale, find the cheapest product with the same active substances."""
    substances = get_active_substances(load(spark, data, "compositions"))
    min_prices = (
        active_presentations(spark, data)
        .groupBy("cis")
        .agg(F.min("final_price").alias("own_price"))
        .na.drop()
    )
    signatures = compute_set_signatures(substances, "cis", "substance_code")
    products = materialize(min_prices.join(signatures, "cis"))
    cheapest = products.groupBy("signature").agg(
        F.min(struct("own_price", "cis")).alias("best")
    )
    return lookup(products, cheapest, "signature").select(
        "cis",
        "own_price",
        col("best.cis").alias("cheapest_cis"),
        col("best.own_price").alias("cheapest_price"),
        (col("own_price") - col("best.own_price")).cast(MONEY_TYPE).alias("saving"),
    )


def price_changes(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List the dates on which a pack's declared price differs from its previous price.

    The history combines stored declarations with later price files. It is deduplicated to the
    latest received price per pack and day, so the window ordering has no ties.
    """
    updates = prices.parse_price_lines(load(spark, data, "price_lines"))
    valid_declarations = prices.get_valid_declarations(
        load(spark, data, "presentations"), updates
    )
    price = col("final_price")
    previous_price = col("previous_price")
    latest_priced_record = F.max(when(price.isNotNull(), struct("received_at", price)))
    pack_window = Window.partitionBy("cip7").orderBy("declared_on")
    return (
        valid_declarations.groupBy("cip7", "declared_on")
        .agg(latest_priced_record["final_price"].alias("final_price"))
        .na.drop()
        .withColumn("previous_price", lag(price).over(pack_window))
        .withColumn(
            "days_since", date_diff("declared_on", lag("declared_on").over(pack_window))
        )
        .filter(price != previous_price)
        .withColumn("difference", (price - previous_price).cast(MONEY_TYPE))
    )


def market_class_agreement(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Measure how well the graph's market class predicts a pack's therapeutic class.

    Each pack is counted once per distinct (market class, therapeutic class) pair.
    """
    statements = select_property_statements(
        load(spark, data, "triples"), [MARKET_CLASS], "cip13"
    )
    market_classes = materialize_if_needed(
        statements.select("cip13", col("obj").alias("market_class")).distinct()
    )
    pack_codes = materialize_if_needed(
        load(spark, data, "presentations").select("cip13", "cip7").distinct()
    )
    labels = materialize_if_needed(
        parse_pack_labels(load(spark, data, "class_lines")).distinct()
    )
    packs = materialize_if_needed(
        skew_join([pack_codes, market_classes], "cip13").drop("cip13").distinct()
    )
    pairs = skew_join([packs, labels], "cip7").groupBy("market_class", "class_id")
    majority_labels = get_majority_labels(
        pairs.agg(count("*").alias("n_rows")), "market_class", "class_id"
    )
    return majority_labels.withColumn("agreement", col("majority_rows") / col("n_rows"))


def approx_price_quantiles(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute approximate price quantiles for each refund rate."""
    valid_presentations = prices.get_valid_presentations(
        load(spark, data, "presentations")
    )
    normalized = valid_presentations.withColumn(
        "refund_rate", trim(strip_percent("refund_rate"))
    )
    return approx_amount_quantiles(
        normalized, "refund_rate", "final_price", PRICE_QUANTILES
    )
