"""Audit jobs that show how cleaning affects the stored price declarations, and why."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pharmaloom.catalogue import prices
from pharmaloom.catalogue.inputs import DataLocation, load
from pharmaloom.functions.amounts import (
    MONEY_TYPE,
    parse_amount,
    parse_double,
    total_if_present,
)
from pharmaloom.functions.codes import parse_date
from pharmaloom.functions.columns import first_match
from pharmaloom.functions.text import full_match, strip_percent
from pharmaloom.operators.comparison import rows_only_in
from pharmaloom.operators.frames import with_columns_evaluated_once
from pharmaloom.operators.profiling import (
    profile_amounts,
    profile_nulls,
    compute_value_frequencies,
)
from pharmaloom.operators.rules import (
    audit_rejected_rows,
    compute_row_funnel,
    find_dropped_keys,
)


def audit_rejections(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List every declaration rejected by cleaning, with the first rule it fails."""
    rules = [prices.date_rule(), *prices.cleaning_rules()]
    return audit_rejected_rows(load(spark, data, "presentations"), rules, prices.CODES)


def filter_funnel(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the declarations remaining after each cleaning and selection rule."""
    rules = [prices.date_rule(), *prices.cleaning_rules(), *prices.sale_rules()]
    return compute_row_funnel(load(spark, data, "presentations"), rules)


def except_keys(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List the keys that each cleaning step drops entirely.

    A step that checks one code for nulls uses the other two codes as its key.
    """
    rules = prices.cleaning_rules()
    keys_by_step = {
        rule.step: [code for code in prices.CODES if code != rule.step]
        for rule in rules
    }
    parsed_df = prices.parse_presentations(load(spark, data, "presentations"))
    return find_dropped_keys(parsed_df, rules, keys_by_step)


def except_rows(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List the distinct original declarations that strict cleaning removes or changes."""
    df = load(spark, data, "presentations").select(*prices.FIELDS)
    parsed_df = df.withColumn("declared_on", parse_date("declared_on"))
    return rows_only_in(prices.parse_amounts(parsed_df), prices.clean_strict(parsed_df))


def price_repair_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List the declarations whose stated total is corrected, filled or nulled by price repair."""
    df = load(spark, data, "presentations").withColumn("stated", col("final_price"))
    totals_df = with_columns_evaluated_once(
        prices.get_valid_presentations(df),
        stated_price=parse_amount("stated"),
        repaired_price=col("final_price"),
    )
    stated = col("stated_price")
    repaired = col("repaired_price")
    change_kind = first_match(
        [(stated.isNull(), "filled"), (repaired.isNull(), "erased")], "corrected"
    )
    return totals_df.filter(~stated.eqNullSafe(repaired)).select(
        *prices.CODES,
        stated,
        repaired,
        change_kind.alias("change_kind"),
        (repaired - stated).cast(MONEY_TYPE).alias("difference"),
    )


def float_amount_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Parse each declaration's amounts as doubles and flag floating-point errors in the total.

    ``totals_agree`` is true when base price plus tax, added as doubles, equals the double nearest
    to their exact decimal sum. It is null if either total is null.
    """
    amounts_df = with_columns_evaluated_once(
        load(spark, data, "presentations"),
        base_value=parse_double("base_price"),
        final_value=parse_double("final_price"),
        tax_value=parse_double("tax"),
        exact_total=total_if_present(parse_amount("base_price"), parse_amount("tax")),
    )
    float_total = col("base_value") + col("tax_value")
    return amounts_df.select(
        "cip7",
        "base_value",
        "final_value",
        "tax_value",
        float_total.alias("float_total"),
        "exact_total",
        (float_total == col("exact_total").cast("string").cast("double")).alias(
            "totals_agree"
        ),
    )


def amount_profile(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Profile the decimal-comma amounts by parse outcome, including the total of each outcome."""
    return profile_amounts(load(spark, data, "presentations"), prices.AMOUNTS)


def null_profile(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Profile nulls to show which columns cause strict cleaning to drop the most declarations."""
    return profile_nulls(load(spark, data, "presentations").select(*prices.FIELDS))


def refund_rate_profile(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Show whether each refund rate parses as an integer after stripping its percent sign."""
    rates_df = compute_value_frequencies(
        load(spark, data, "presentations"), "refund_rate"
    )
    stripped = strip_percent("refund_rate")
    value = when(full_match(stripped, " *[0-9]{1,3} *"), stripped.try_cast("int"))
    return rates_df.select(
        "refund_rate",
        stripped.alias("stripped"),
        value.alias("rate_value"),
        "n_rows",
        "row_share",
    )
