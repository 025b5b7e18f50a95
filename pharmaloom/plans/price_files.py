"""Jobs that ingest and clean the incoming price files."""

from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, length, struct, when

from pharmaloom.catalogue import prices
from pharmaloom.catalogue.inputs import DataLocation, load, resolve_output_dir
from pharmaloom.operators.frames import with_columns_evaluated_once
from pharmaloom.operators.rules import passes_all_rules
from pharmaloom.sources.delimited import parse_delimited, skip_headers
from pharmaloom.sources.lines import transcode
from pharmaloom.sources.rejects import (
    REJECT_SCHEMA,
    select_with_reject_columns,
    new_run_log_path,
    quarantine,
    read_rejects,
)
from pharmaloom.storage.files import write_report
from pharmaloom.storage.incremental import KeyedTable
from pharmaloom.storage.scratch import materialize
from pharmaloom.storage.tables import write_table


def transcode_text(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Transcode the price files from Windows-1252 to UTF-8 so that other tools preserve accents.

    Writes the files to ``utf8`` and returns their lines, numbered within each file.
    """
    lines_df = load(spark, data, "price_lines")
    return transcode(
        lines_df,
        prices.PRICE_FILE.encoding,
        f"{resolve_output_dir(spark, out_dir)}/utf8",
    )


def scan_delimited(
    spark: SparkSession, data: DataLocation, encoding: str = prices.PRICE_FILE.encoding
) -> DataFrame:
    """Read the price files permissively: invalid fields become null and headers are skipped."""
    layout = replace(prices.PRICE_FILE, encoding=encoding)
    lines_df = skip_headers(load(spark, data, "price_lines"), layout)
    parsed_df = parse_delimited(lines_df.filter(length("line_bytes") > 0), layout)
    return parsed_df.select("file_name", *prices.FIELDS)


def scan_quarantine(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the price lines that don't match the schema and return the reject log.

    The lines are parsed once, into the table ``lines``, whose partition ``outcome=accepted`` holds
    the typed rows. The log is written to ``rejects``.
    """
    base_dir = resolve_output_dir(spark, out_dir)
    parsed_df = prices.parse_price_lines(load(spark, data, "price_lines"))
    outcome = when(col("reason").isNull(), "accepted").otherwise("rejected")
    stored_df = write_table(
        parsed_df.withColumn("outcome", outcome), f"{base_dir}/lines", ["outcome"]
    )
    quarantine(stored_df.filter(col("outcome") == "rejected"), f"{base_dir}/rejects")
    return read_rejects(spark, f"{base_dir}/rejects")


def scan_quoted_fields(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Read price files with optionally double-quoted fields. Malformed lines go to ``rejects``.

    An unterminated quote consumes the rest of its line but does not affect other lines.
    """
    layout = replace(prices.PRICE_FILE, quote='"')
    parsed_df = parse_delimited(load(spark, data, "price_lines"), layout)
    accepted_df = quarantine(parsed_df, f"{resolve_output_dir(spark, out_dir)}/rejects")
    return accepted_df.select("file_name", *prices.FIELDS)


def clean_strict(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Keep only the complete price lines without negative amounts, and recompute their total.

    Writes the result to ``clean``, with a report of how many lines were kept and removed.
    """
    path = f"{resolve_output_dir(spark, out_dir)}/clean"
    df = prices.with_strict_amounts(
        prices.parse_price_lines(load(spark, data, "price_lines"))
    )
    df = df.withColumn("is_kept", col("reason").isNull() & prices.is_complete())
    observation = Observation()
    is_valid = col("is_kept")
    observed_df = df.select(*prices.FIELDS, is_valid).observe(
        observation,
        count_if(is_valid).alias("n_kept"),
        count_if(~is_valid).alias("n_removed"),
    )
    clean_df = write_table(observed_df.filter(is_valid).select(*prices.FIELDS), path)
    write_report(spark, path, **observation.get)
    return clean_df


def clean_tolerant(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Keep the price lines with all three codes and no negative amount, and repair their total.

    Malformed lines are logged to ``rejects``. All other dropped lines are written to the table
    ``removed``, with their codes and the rule they failed.
    """
    base_dir = resolve_output_dir(spark, out_dir)
    validated_df = prices.validate_price_lines(load(spark, data, "price_lines"))
    invalid_df = validated_df.filter(~prices.is_clean()).select(
        "rule_name", *prices.CODES, *REJECT_SCHEMA.names
    )
    write_table(
        quarantine(materialize(invalid_df), f"{base_dir}/rejects"),
        f"{base_dir}/removed",
    )
    return validated_df.filter(prices.is_clean()).select(*prices.FIELDS)


def count_rows(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compare how many lines of each input file pass strict and tolerant cleaning."""
    parsed_df = prices.parse_price_lines(load(spark, data, "price_lines"))
    is_well_formed = col("reason").isNull()
    flagged_df = with_columns_evaluated_once(
        parsed_df, tolerant=is_well_formed & passes_all_rules(prices.cleaning_rules())
    )
    flagged_df = with_columns_evaluated_once(
        prices.with_strict_amounts(flagged_df),
        strict=is_well_formed & prices.is_complete(),
    )
    passes_strict = col("strict")
    passes_tolerant = col("tolerant")
    return flagged_df.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if(passes_strict).alias("strict_rows"),
        count_if(passes_tolerant).alias("tolerant_rows"),
        count_if(passes_strict & passes_tolerant).alias("both_rows"),
        count_if(~passes_strict & ~passes_tolerant).alias("neither_rows"),
    )


def price_upsert(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming price files into the table of each pack's current declaration.

    The first run initializes ``current_prices`` from the stored declarations. An upsert writes only
    the changed packs and commits atomically, so it is safe to interrupt and retry. Each run logs
    its malformed lines to its own subdirectory of ``rejects``.
    """
    base_dir = resolve_output_dir(spark, out_dir)
    parsed_df = prices.parse_price_lines(load(spark, data, "price_lines"))
    projected_df = select_with_reject_columns(
        parsed_df, *prices.CODES, *prices.AMOUNTS, *prices.STATUS_FIELDS
    )
    accepted_df = quarantine(
        materialize(projected_df), new_run_log_path(f"{base_dir}/rejects")
    )
    incoming_df = prices.get_current_declarations(prices.clean_lenient(accepted_df))

    table = KeyedTable(
        spark, f"{base_dir}/current_prices", incoming_df.schema, ["cip7"]
    )
    if table.version() < 0:
        history_df = prices.get_valid_presentations(load(spark, data, "presentations"))
        table.upsert(prices.get_current_declarations(history_df), version=0)

    version = table.version()
    declaration = struct(*incoming_df.drop("cip7").columns)
    existing_df = table.read().select("cip7", declaration.alias("stored"))
    is_newer = col("stored").isNull() | (declaration > col("stored"))
    if not table.upsert(
        incoming_df.join(existing_df, "cip7", "left").filter(is_newer), version + 1
    ):
        raise FileExistsError(
            f"Another merge has changed {table.path}; run this one again"
        )
    return table.read().select(*prices.CURRENT_FIELDS)
