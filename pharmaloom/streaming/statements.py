"""Streaming jobs for RDF statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pharmaloom.catalogue.graph import PACK_PROPERTIES
from pharmaloom.catalogue.inputs import DataLocation, resolve_output_dir
from pharmaloom.operators.triples import (
    join_properties,
    incremental_star_join,
    star_join_schema,
    select_star_statements,
)
from pharmaloom.storage.buckets import with_bucket
from pharmaloom.storage.incremental import AppendTable
from pharmaloom.storage.scratch import temporary_scratch
from pharmaloom.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream


def stream_product_table(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append to ``product_table`` whenever new statements complete or extend a pack's properties.

    Statement history is stored in the ``statements`` table rather than in stream-stream join state,
    which would put all of a pack's statements on a single task. The table is bucketed by key, so
    each micro-batch reads only the buckets that contain its packs.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    triples = read_stream(spark, data, "triples", pace)
    statement_stream = with_bucket(
        select_star_statements(triples, PACK_PROPERTIES, "cip13"), "cip13"
    )
    statements_table = AppendTable(
        spark,
        f"{output_dir}/statements",
        statement_stream.schema,
        partition_by=["property_name"],
    )
    products_table = AppendTable(
        spark, f"{output_dir}/product_table", star_join_schema(PACK_PROPERTIES, "cip13")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        statements_table.append(batch_df, batch_id)
        history_df = statements_table.read_batches()
        previous_df = history_df.filter(col("batch") < batch_id)
        new_df = history_df.filter(col("batch") == batch_id)
        with temporary_scratch(spark):
            if batch_id == 0:
                new_products = join_properties(new_df, PACK_PROPERTIES, "cip13")
            else:
                new_products = incremental_star_join(
                    previous_df, new_df, PACK_PROPERTIES, "cip13"
                )
            products_table.append(new_products, batch_id)

    run_stream(
        statement_stream.writeStream.foreachBatch(process_batch), output_dir, pace
    )
    return products_table.read()
