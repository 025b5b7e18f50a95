"""Price file schema, with lenient and strict cleaning of price declarations.

Parsed rows have integer codes and ``declared_on`` as a date; amounts are still strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when
from pyspark.sql.types import StructType

from pharmaloom.functions.amounts import (
    is_negative_amount,
    null_if_negative,
    parse_amount,
    total_if_positive,
    total_if_present,
)
from pharmaloom.functions.codes import parse_date
from pharmaloom.functions.columns import all_of, first_match, holds
from pharmaloom.functions.text import strip_percent
from pharmaloom.operators.frames import with_columns_evaluated_once
from pharmaloom.operators.rules import (
    Rule,
    require_equal,
    first_failure_reason,
    passes_all_rules,
    require_not_null,
)
from pharmaloom.sources.delimited import DelimitedFormat, parse_delimited
from pharmaloom.sources.rejects import accepted

PRICE_FILE = DelimitedFormat(
    schema=StructType()
    .add("cis", "long")
    .add("cip7", "long")
    .add("pack_label", "string")
    .add("admin_status", "string")
    .add("market_status", "string")
    .add("declared_on", "date")
    .add("cip13", "long")
    .add("institutional", "string")
    .add("refund_rate", "string")
    .add("base_price", "string")
    .add("final_price", "string")
    .add("tax", "string")
    .add("info", "string"),
    separator="\t",
    encoding="windows-1252",
    date_format="dd/MM/yyyy",
)
FIELDS = tuple(PRICE_FILE.schema.names)
PACK_FIELDS = tuple(name for name in FIELDS if name not in ("base_price", "tax"))
CURRENT_FIELDS = ("cip7", "cis", "cip13", "declared_on", "final_price", "on_sale")
CODES = ("cis", "cip7", "cip13")
AMOUNTS = ("base_price", "final_price", "tax")
STATUS_FIELDS = ("admin_status", "market_status", "declared_on", "received_at")
LINE_OUTCOMES = ("malformed", "dropped", "clean")

# The admin_status and market_status values of a pack that is on sale.
ACTIVE = "Présentation active"
MARKETED = "Déclaration de commercialisation"


def date_rule() -> Rule:
    """Require the unparsed ``declared_on`` string to be null or a valid date."""
    return Rule(
        "date",
        col("declared_on").isNull() | parse_date("declared_on").isNotNull(),
        "bad_date",
    )


def code_rules() -> list[Rule]:
    return [require_not_null(code) for code in CODES]


def amount_rules() -> list[Rule]:
    """Return rules that reject negative amounts. Null and unparseable amounts pass."""
    return [
        Rule("base_price", ~is_negative_amount("base_price"), "negative_base"),
        Rule("tax", ~is_negative_amount("tax"), "negative_tax"),
        Rule("final_price", ~is_negative_amount("final_price"), "negative_final"),
    ]


def cleaning_rules() -> list[Rule]:
    """Return the rules that a parsed row must pass in lenient cleaning."""
    return code_rules() + amount_rules()


def sale_rules() -> list[Rule]:
    return [
        require_equal("active", "admin_status", ACTIVE),
        require_equal("marketed", "market_status", MARKETED),
    ]


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Parse price file lines into typed rows, setting ``reason`` on malformed lines."""
    return parse_delimited(lines, PRICE_FILE)


def validate_price_lines(lines: DataFrame) -> DataFrame:
    """Apply lenient cleaning without filtering, setting ``outcome`` to one of ``LINE_OUTCOMES``.

    Malformed lines have a ``record`` and a ``reason``; dropped lines have a ``rule_name``.
    """
    well_formed = col("reason").isNull()
    failed_rule = when(well_formed, first_failure_reason(cleaning_rules()))
    validated = with_columns_evaluated_once(
        parse_price_lines(lines), rule_name=failed_rule
    )
    cases = [(~well_formed, "malformed"), (col("rule_name").isNotNull(), "dropped")]
    return repair_amounts(validated).withColumn("outcome", first_match(cases, "clean"))


def is_clean() -> Column:
    return col("outcome") == "clean"


def outcome_counts() -> list[Column]:
    """Return aggregates that count validated lines in total (``n_lines``) and per outcome."""
    counts = (
        count_if(col("outcome") == name).alias(f"n_{name}") for name in LINE_OUTCOMES
    )
    return [count("*").alias("n_lines"), *counts]


def parse_presentations(presentations: DataFrame) -> DataFrame:
    """Parse stored declarations into typed rows, dropping those with a malformed date."""
    return presentations.filter(date_rule().keep).withColumn(
        "declared_on", parse_date("declared_on")
    )


def parse_amounts(df: DataFrame, missing: int | None = None) -> DataFrame:
    return df.withColumns({name: parse_amount(name, missing) for name in AMOUNTS})


def repair_amounts(df: DataFrame) -> DataFrame:
    """Parse amounts, treating null as 0, and recompute ``final_price`` from base price and tax."""
    return parse_amounts(df, missing=0).withColumn(
        "final_price", total_if_positive("base_price", "tax")
    )


def clean_lenient(parsed: DataFrame) -> DataFrame:
    """Keep rows with all three codes and no negative amounts, and recompute ``final_price``."""
    return repair_amounts(parsed.filter(passes_all_rules(cleaning_rules())))


def get_valid_presentations(presentations: DataFrame) -> DataFrame:
    """Parse the stored declarations and apply lenient cleaning."""
    return clean_lenient(parse_presentations(presentations))


def get_valid_declarations(
    presentations: DataFrame, parsed_lines: DataFrame
) -> DataFrame:
    """Union the stored declarations with incoming price lines and apply lenient cleaning."""
    incoming = accepted(parsed_lines).drop("file_name")
    stored = parse_presentations(presentations).select(*incoming.columns)
    return clean_lenient(stored.unionByName(incoming))


def with_strict_amounts(df: DataFrame) -> DataFrame:
    """Parse base price and tax, null out negative values, and set ``final_price`` to their sum."""
    temp_cols = {name: f"_{name}" for name in ("base_price", "tax")}
    parsed = with_columns_evaluated_once(
        df, **{temp: parse_amount(name) for name, temp in temp_cols.items()}
    )
    return (
        parsed.withColumns(
            {name: null_if_negative(temp) for name, temp in temp_cols.items()}
        )
        .withColumn("final_price", total_if_present("base_price", "tax"))
        .drop(*temp_cols.values())
    )


def is_complete() -> Column:
    return all_of(col(name).isNotNull() for name in FIELDS)


def clean_strict(parsed: DataFrame) -> DataFrame:
    """Recompute ``final_price`` and keep only rows with no null fields or negative amounts."""
    return with_strict_amounts(parsed).filter(is_complete())


def is_on_sale() -> Column:
    return holds(passes_all_rules(sale_rules()))


def filter_packs_on_sale(cleaned: DataFrame) -> DataFrame:
    """Return active, marketed packs without base price or tax, stripping the refund rate's ``%``."""
    return (
        cleaned.filter(passes_all_rules(sale_rules()))
        .withColumn("refund_rate", strip_percent("refund_rate"))
        .select(*PACK_FIELDS)
    )


def latest_declaration(*tie_breakers: str) -> Column:
    """Return an aggregate for a pack's latest declaration by ``declared_on``, then ``received_at``.

    It uses ``max``, so the result is unaffected by row order or duplicates.
    """
    return F.max(
        struct("declared_on", "received_at", "final_price", "cis", *tie_breakers)
    )


def get_current_declarations(cleaned: DataFrame) -> DataFrame:
    """Return the latest declaration per pack. The columns after ``cip7`` are in sort key order."""
    latest = latest_declaration("cip13", "on_sale").alias("latest")
    packs = cleaned.withColumn("on_sale", is_on_sale()).groupBy("cip7")
    return packs.agg(latest).select("cip7", "latest.*")
