"""Jobs that identify recoverable price data dropped by cleaning.

Cleaning never guesses a value. These jobs list the cases with an unambiguous fix, for the supplier
or an analyst to confirm.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    is_valid_utf8,
    left,
    length,
    lit,
    regexp_replace,
    split,
    substring,
    when,
)

from pharmaloom.catalogue import prices
from pharmaloom.catalogue.inputs import DataLocation, load
from pharmaloom.functions.codes import parse_date, parse_integer
from pharmaloom.functions.columns import explode_structs, first_match, record
from pharmaloom.functions.text import fold_words, full_match
from pharmaloom.operators.frames import with_columns_evaluated_once, union_all
from pharmaloom.operators.joins import lookup
from pharmaloom.plans.json_files import scan_reject_log
from pharmaloom.sources.delimited import parse_delimited
from pharmaloom.sources.rejects import accepted
from pharmaloom.storage.scratch import materialize

_GROUPED_AMOUNT = r"[+-]?[0-9]{1,3}(?:[,. \xa0][0-9]{3}){1,4}[.,][0-9]{2}(?:[ \xa0]?€)?"
_AMOUNT_IN_EUROS = r"[+-]?[0-9]{1,15}[.,][0-9]{2}[ \xa0]?€"


def encoding_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the lines of each price file that are already UTF-8, and the packs on sale among them.

    Decoding these lines as Windows-1252 garbles their accents, so their statuses fail to match and
    the packs are silently dropped from the training table.
    """
    lines_df = load(spark, data, "price_lines")
    text = col("line_bytes").cast("string")
    is_utf8 = is_valid_utf8(text) & (length(text) < length("line_bytes"))
    utf8_df = parse_delimited(
        lines_df.filter(is_utf8), replace(prices.PRICE_FILE, encoding="utf-8")
    )
    dropped_df = prices.clean_lenient(accepted(utf8_df)).filter(prices.is_on_sale())
    return (
        union_all([lines_df.select("file_name", is_utf8.alias("is_utf8")), dropped_df])
        .groupBy("file_name")
        .agg(
            count("is_utf8").alias("n_lines"),
            count_if("is_utf8").alias("n_utf8"),
            count("cip7").alias("n_lost_on_sale"),
        )
    )


def field_repairs(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Propose a value for each invalid declaration field that has an unambiguous fix.

    Covers amounts with thousands separators or a euro sign, dates in ISO format or without leading
    zeros, statuses in a different case or Unicode form, and missing short codes. A short code is
    extracted from the long code only if other declarations confirm that layout for its prefix.
    """
    declarations_df = load(spark, data, "presentations")
    short_code = _extract_short_code(col("cip13"), declarations_df)
    # Repair the amounts in a separate step, or the generated method is too large for the JVM to compile.
    amount_repairs = {f"_{name}": _repair_amount(col(name)) for name in prices.AMOUNTS}
    df = with_columns_evaluated_once(declarations_df, **amount_repairs)
    proposals = {
        "cip7": when(col("cip7").isNull(), short_code).cast("string"),
        "admin_status": _repair_status(col("admin_status"), prices.ACTIVE),
        "market_status": _repair_status(col("market_status"), prices.MARKETED),
        "declared_on": _repair_date(col("declared_on")),
        **{name: col(f"_{name}") for name in prices.AMOUNTS},
    }
    fields = explode_structs(
        record(column_name=name, stated=col(name).cast("string"), proposed=proposal)
        for name, proposal in proposals.items()
    )
    repairs_df = df.select(*prices.CODES, fields)
    return repairs_df.filter(col("proposed").isNotNull())


def reject_follow_up(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report for each record in the reject logs whether its pack now has a valid declaration.

    Checks both the stored declarations and the later price files. ``status`` is ``declared``,
    ``missing``, or ``unidentified`` if neither pack code can be parsed.
    """
    declarations_df = load(spark, data, "presentations")
    fields = split("record", prices.PRICE_FILE.separator)
    short_code, long_code = (
        parse_integer(get(fields, prices.FIELDS.index(name)))
        for name in ("cip7", "cip13")
    )
    rejects_df = (
        scan_reject_log(spark, data)
        .filter(col("record").isNotNull())
        .groupBy("record")
        .agg(count("*").alias("n_entries"))
        .withColumn(
            "cip7",
            coalesce(short_code, _extract_short_code(long_code, declarations_df)),
        )
    )
    incoming_df = prices.parse_price_lines(load(spark, data, "price_lines"))
    valid_df = prices.get_valid_declarations(declarations_df, incoming_df)
    pack_counts_df = valid_df.groupBy("cip7").agg(count("*").alias("n_declarations"))
    cases = [
        (col("cip7").isNull(), "unidentified"),
        (col("n_declarations") > 0, "declared"),
    ]
    return lookup(materialize(rejects_df), pack_counts_df, "cip7").select(
        *rejects_df.columns, first_match(cases, "missing").alias("status")
    )


def _extract_short_code(long_code: Column, declarations_df: DataFrame) -> Column:
    """Extract the short code from a long code, if most declarations with its prefix embed theirs.

    A 13-digit pack code consists of a five-digit prefix, the short code and a check digit.
    """

    def extract_prefix(code: Column) -> Column:
        return when(code.between(10**12, 10**13 - 1), left(code.cast("string"), lit(5)))

    def extract_cip7(code: Column) -> Column:
        return substring(code.cast("string"), 6, 7).try_cast("long")

    is_match = (extract_cip7(col("cip13")) == col("cip7")).cast("int")
    by_prefix = declarations_df.groupBy(extract_prefix(col("cip13")).alias("prefix"))
    match_rates_df = by_prefix.agg(avg(is_match).alias("share"))
    confirmed_prefixes = (
        match_rates_df.filter(col("share") > 0.5).agg(collect_list("prefix")).scalar()
    )
    return when(
        array_contains(confirmed_prefixes, extract_prefix(long_code)),
        extract_cip7(long_code),
    )


def _repair_status(text: Column, status: str) -> Column:
    return when(
        (text != status) & (fold_words(text) == fold_words(lit(status))), status
    )


def _repair_date(text: Column) -> Column:
    reordered = regexp_replace(
        text, r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$3/$2/$1"
    )
    padded = regexp_replace(reordered, "(?<![0-9])([0-9]/)", "0$1")
    return when(parse_date(text).isNull() & parse_date(padded).isNotNull(), padded)


def _repair_amount(text: Column) -> Column:
    cents = regexp_replace(text, "[^-+0-9]", "")
    is_repairable = full_match(text, f" *(?:{_GROUPED_AMOUNT}|{_AMOUNT_IN_EUROS}) *")
    return when(is_repairable, regexp_replace(cents, r"([0-9]{2})\z", ",$1"))
