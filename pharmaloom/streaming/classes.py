"""Streaming jobs that monitor and predict therapeutic classes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from pharmaloom.catalogue.cohorts import (
    PAIR_COLUMNS,
    WORKING_COHORT,
    count_pairs,
    load_or_fit_cohort_model,
)
from pharmaloom.catalogue.compositions import nature_rule
from pharmaloom.catalogue.inputs import DataLocation, load, resolve_output_dir
from pharmaloom.ml.evaluation import get_majority_labels
from pharmaloom.ml.trees import predict
from pharmaloom.operators.joins import lookup, rows_for_keys
from pharmaloom.storage.buckets import BUCKET_COLUMN, with_bucket
from pharmaloom.storage.incremental import DELETED, KeyedTable
from pharmaloom.storage.scratch import materialize, temporary_scratch
from pharmaloom.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

_ALERT_SCHEMA = (
    "substance_code bigint, class_id bigint, n_rows bigint, majority_class bigint, "
    "majority_rows bigint"
)


def stream_ambiguity_alerts(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain an ``alerts`` table of each substance's non-majority classes.

    Substance-class pair counts are kept in streaming state and mirrored to ``pair_counts``,
    bucketed by substance. Only the substances in a micro-batch are read and re-evaluated; an alert
    is deleted when its class becomes the majority.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    pair_counts = count_pairs(read_stream(spark, data, "labelled_packs", pace))
    pair_counts = with_bucket(pair_counts, "substance_code")
    counts_table = KeyedTable(
        spark,
        f"{output_dir}/pair_counts",
        pair_counts.schema,
        [BUCKET_COLUMN, *PAIR_COLUMNS],
    )
    alerts_table = KeyedTable(
        spark, f"{output_dir}/alerts", StructType.fromDDL(_ALERT_SCHEMA), PAIR_COLUMNS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(spark):
            updated_counts = materialize(batch_df)
            counts_table.upsert(updated_counts, batch_id)
            affected_counts = rows_for_keys(
                counts_table.read(), updated_counts, "substance_code"
            )
            majority_classes = get_majority_labels(affected_counts, *PAIR_COLUMNS).drop(
                "n_rows", "n_classes"
            )
            alert_candidates = lookup(
                affected_counts, majority_classes, "substance_code"
            )
            is_majority = col("class_id") == col("majority_class")
            alerts_table.upsert(
                alert_candidates.withColumn(DELETED, is_majority), batch_id
            )

    run_stream(
        pair_counts.writeStream.outputMode("update").foreachBatch(process_batch),
        output_dir,
        pace,
    )
    return alerts_table.read()


def stream_predictions(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each incoming active substance's predicted class to ``predictions`` (null if unknown).

    Uses the decision tree saved in ``model``, which the first run fits on the working cohort.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    labelled_packs = load(spark, data, "labelled_packs")
    model = load_or_fit_cohort_model(
        labelled_packs, WORKING_COHORT, f"{output_dir}/model"
    )
    active_substances = read_stream(spark, data, "compositions", pace).filter(
        nature_rule().keep
    )
    predictions = predict(
        model, active_substances.select("cis", "substance_code"), known_only=True
    )
    path = f"{output_dir}/predictions"
    run_stream(
        predictions.writeStream.format("parquet").option("path", path), output_dir, pace
    )
    return spark.read.schema(predictions.schema).parquet(path)
