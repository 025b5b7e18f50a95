"""Streaming jobs for price lines and declarations."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from pharmaloom.catalogue import prices
from pharmaloom.catalogue.compositions import ingredients
from pharmaloom.catalogue.inputs import DataLocation, load, resolve_output_dir
from pharmaloom.catalogue.training import parse_pack_labels, training_rows
from pharmaloom.functions.amounts import MONEY_SUM_TYPE
from pharmaloom.functions.columns import total
from pharmaloom.operators.frames import literal_table
from pharmaloom.operators.joins import rows_for_keys
from pharmaloom.sources.rejects import REJECT_SCHEMA, rejected
from pharmaloom.storage.buckets import with_bucket, create_partitioned_writer
from pharmaloom.storage.files import publish
from pharmaloom.storage.incremental import AppendTable, KeyedTable
from pharmaloom.storage.scratch import materialize, temporary_scratch
from pharmaloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_batch_lines,
    read_stream,
    run_stream,
)

_LINE_SCHEMA = "file_name string, received_at timestamp, line_bytes binary"
_TRAINING_SCHEMA = (
    "cip7 bigint, cis bigint, class_id bigint, substance_code bigint, form string, "
    "product string, final_price decimal(18,2)"
)


def stream_price_ingest(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Clean incoming price lines and return the cumulative counts per file.

    Appends clean rows to ``clean``, malformed lines to ``rejects`` and counts to ``file_counts``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    template_df = prices.validate_price_lines(literal_table(spark, [], _LINE_SCHEMA))
    clean_schema = template_df.drop("record", "reason", "rule_name", "outcome").schema
    clean_table = AppendTable(spark, f"{output_dir}/clean", clean_schema)
    rejects_table = AppendTable(spark, f"{output_dir}/rejects", REJECT_SCHEMA, "json")
    counts_table = AppendTable(
        spark, f"{output_dir}/file_counts", _count_outcomes(template_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(spark):
            lines = prices.validate_price_lines(
                read_batch_lines(batch_df, data, "price_lines")
            )
            validated = materialize(lines, partition_by=["outcome"])
            clean_table.append(validated.filter(prices.is_clean()), batch_id)
            rejects_table.append(
                rejected(validated.filter(col("outcome") == "malformed")), batch_id
            )
            counts_table.append(_count_outcomes(validated), batch_id)

    price_stream = read_stream(spark, data, "price_lines", pace)
    run_stream(price_stream.writeStream.foreachBatch(process_batch), output_dir, pace)
    sums = (
        F.sum(name).alias(name)
        for name in counts_table.schema.names
        if name != "file_name"
    )
    return counts_table.read().groupBy("file_name").agg(*sums)


def _count_outcomes(lines: DataFrame) -> DataFrame:
    price_sum = total("final_price", prices.is_clean()).cast(MONEY_SUM_TYPE)
    return lines.groupBy("file_name").agg(
        *prices.outcome_counts(), price_sum.alias("price_sum")
    )


def stream_current_prices(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``current_prices`` from declarations that may be late or duplicated.

    Streaming state holds each pack's latest declaration; only changed packs are upserted.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    current_prices = (
        prices.get_valid_presentations(read_stream(spark, data, "presentations", pace))
        .groupBy("cip7")
        .agg(
            prices.latest_declaration().alias("latest"),
            count("*").alias("n_declarations"),
        )
        .select(
            "cip7",
            "latest.cis",
            "latest.declared_on",
            "latest.final_price",
            "n_declarations",
        )
    )
    table = KeyedTable(
        spark, f"{output_dir}/current_prices", current_prices.schema, ["cip7"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            # The table already has this micro-batch, but it must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()

    run_stream(
        current_prices.writeStream.outputMode("update").foreachBatch(process_batch),
        output_dir,
        pace,
    )
    return table.read()


def stream_training_rows(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append to ``training_rows`` as declarations arrive.

    Ingredients and labels are static tables, built once in ``standing`` and reused across restarts.
    They are bucketed by join key, and each micro-batch reads and joins only the rows for its packs.
    """
    output_dir = resolve_output_dir(spark, out_dir)

    def load_or_build_static_table(
        name: str, join_key: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        def write(path: str) -> None:
            create_partitioned_writer(with_bucket(build(), join_key)).parquet(path)

        return spark.read.parquet(
            publish(spark, f"{output_dir}/standing/{name}", write)
        )

    def build_ingredients() -> DataFrame:
        ingredients_df = ingredients(
            load(spark, data, "compositions"), load(spark, data, "products")
        )
        return ingredients_df.select("cis", "substance_code", "form", "product")

    ingredients_df = load_or_build_static_table("ingredients", "cis", build_ingredients)
    labels_df = load_or_build_static_table(
        "labels", "cip7", lambda: parse_pack_labels(load(spark, data, "class_lines"))
    )
    valid_presentations = prices.get_valid_presentations(
        read_stream(spark, data, "presentations", pace)
    )
    packs = prices.filter_packs_on_sale(valid_presentations).select(
        "cip7", "cis", "final_price"
    )
    table = AppendTable(
        spark, f"{output_dir}/training_rows", StructType.fromDDL(_TRAINING_SCHEMA)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(spark):
            new_packs = materialize(batch_df)
            pruned_lookups = rows_for_keys(labels_df, new_packs, "cip7"), rows_for_keys(
                ingredients_df, new_packs, "cis"
            )
            table.append(training_rows(new_packs, *pruned_lookups), batch_id)

    run_stream(packs.writeStream.foreachBatch(process_batch), output_dir, pace)
    return table.read()
