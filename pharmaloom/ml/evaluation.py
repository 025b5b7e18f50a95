"""Accuracy metrics and upper bounds for examples weighted by ``n_rows``, and label drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, try_divide, when

from pharmaloom.functions.columns import explode_structs, most_frequent, record, total
from pharmaloom.operators.frames import union_all, with_totals
from pharmaloom.operators.joins import lookup
from pharmaloom.storage.scratch import materialize


def get_majority_labels(counts_df: DataFrame, feature: str, label: str) -> DataFrame:
    """Return the row count, class count and majority label (lowest on a tie) per feature value.

    ``majority_rows`` is an upper bound on correct predictions for any model using only this feature.
    """
    return counts_df.groupBy(feature).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_classes"),
        most_frequent(label, "n_rows").alias("majority_class"),
        F.max("n_rows").alias("majority_rows"),
    )


def holdout_metrics(label: str) -> list[Column]:
    """Build aggregates for total ``n_rows`` and each split's row count, correct count and accuracy.

    Accuracy is null if the split is empty or has no predictions.
    """
    metrics = [total("n_rows").alias("n_rows")]
    for split in ("train", "test"):
        in_split = col("side") == split
        n_correct = total("n_rows", in_split & (col("predicted_class") == col(label)))
        n_predicted = total("n_rows", in_split & col("predicted_class").isNotNull())
        metrics += [
            total("n_rows", in_split).alias(f"{split}_rows"),
            n_correct.alias(f"{split}_correct"),
            try_divide(n_correct, n_predicted).alias(f"{split}_accuracy"),
        ]
    return metrics


def classification_report(predictions_df: DataFrame, label: str) -> DataFrame:
    """Compute recall and precision per label, with the overall ``accuracy`` on every row."""
    n_rows = col("n_rows")
    prediction = col("predicted_class")
    n_correct = when(prediction == col(label), n_rows).otherwise(0)
    label_counts = explode_structs(
        [
            record(label=col(label), n_true=n_rows, n_predicted=0, n_correct=n_correct),
            record(label=prediction, n_true=0, n_predicted=n_rows, n_correct=0),
        ]
    )
    class_metrics_df = (
        predictions_df.select(label_counts)
        .filter(col("label").isNotNull())
        .groupBy(col("label").alias(label))
        .agg(
            F.sum("n_true").alias("n_rows"),
            F.sum("n_predicted").alias("n_predicted"),
            F.sum("n_correct").alias("n_correct"),
        )
        .withColumn("class_recall", try_divide("n_correct", "n_rows"))
        .withColumn("class_precision", try_divide("n_correct", "n_predicted"))
    )
    return with_totals(
        class_metrics_df, accuracy=try_divide(F.sum("n_correct"), F.sum("n_rows"))
    )


def label_drift(
    old_df: DataFrame, new_df: DataFrame, feature: str, label: str
) -> DataFrame:
    """Return ``n_old`` and ``n_new`` per feature value and label, with per-value drift statistics.

    The statistics are ``old_rows`` and ``new_rows``, the majority labels ``old_class`` and
    ``new_class``, and ``drift``: the total variation distance between the label distributions,
    or null if the value is missing from either dataset.
    """
    datasets = {"old": old_df, "new": new_df}
    tagged_df = union_all(
        df.select(feature, label, lit(1).alias(version))
        for version, df in datasets.items()
    )
    count_exprs = (count(version).alias(f"n_{version}") for version in datasets)
    counts_df = materialize(tagged_df.groupBy(feature, label).agg(*count_exprs))
    stats_df = counts_df.groupBy(feature).agg(
        *(F.sum(f"n_{version}").alias(f"{version}_rows") for version in datasets),
        *(
            when(F.sum(f"n_{version}") > 0, most_frequent(label, f"n_{version}")).alias(
                f"{version}_class"
            )
            for version in datasets
        ),
    )
    # Use integers until the final division so equal distributions give exactly 0, disjoint ones 1.
    old_rows, new_rows = (
        col(f"{version}_rows").cast("decimal(18,0)") for version in datasets
    )
    positive_diff = greatest(col("n_old") * new_rows - col("n_new") * old_rows, lit(0))
    drift = try_divide(
        F.sum(positive_diff).cast("double"), (old_rows * new_rows).cast("double")
    )
    drift_df = (
        lookup(counts_df, stats_df, feature)
        .groupBy(*stats_df.columns)
        .agg(drift.alias("drift"))
    )
    return lookup(counts_df, drift_df, feature)
