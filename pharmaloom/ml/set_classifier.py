"""A frequency-based classifier whose only feature is an item set. The model is a lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from pharmaloom.functions.columns import most_frequent, record
from pharmaloom.ml.evaluation import get_majority_labels
from pharmaloom.ml.splits import assign_split
from pharmaloom.operators.joins import lookup, join_lookup_tables
from pharmaloom.operators.sets import compute_set_signatures
from pharmaloom.storage.scratch import materialize, materialize_if_needed


def classify_sets(df: DataFrame, group_key: str, item: str, label: str) -> DataFrame:
    """Split by ``group_key``, fit on the training groups and predict for each group and label.

    A set seen in training gets its majority training label. An unseen set falls back to its
    highest-confidence item, or to the overall majority label if none of its items is known.
    The result includes ``n_items``, ``side`` and ``predicted_class``.
    """
    split = assign_split([group_key])
    group_labels_df = materialize_if_needed(df.select(group_key, label).distinct())
    examples_df = materialize(
        lookup(group_labels_df, compute_set_signatures(df, group_key, item), group_key)
    )

    train_df = examples_df.filter(split == "train")
    set_counts_df = materialize_if_needed(
        train_df.groupBy("signature", label).agg(count("*").alias("n_rows"))
    )
    set_predictions_df = set_counts_df.groupBy("signature").agg(
        most_frequent(label, "n_rows").alias("by_set")
    )
    majority_label_df = (
        train_df.groupBy(label).count().agg(most_frequent(label, "count"))
    )
    item_predictions_df = _predict_from_best_item(
        df.filter(split == "train"), df.filter(split == "test"), group_key, item, label
    )

    predictions_df = join_lookup_tables(
        examples_df, {"signature": set_predictions_df, group_key: item_predictions_df}
    )
    return predictions_df.select(
        group_key,
        label,
        col("signature.size").alias("n_items"),
        split.alias("side"),
        coalesce("by_set", "by_item", majority_label_df.scalar()).alias(
            "predicted_class"
        ),
    )


def _predict_from_best_item(
    train_df: DataFrame, test_df: DataFrame, group_key: str, item: str, label: str
) -> DataFrame:
    """For each test group, predict the majority label of its highest-confidence item."""
    counts_df = train_df.groupBy(item, label).agg(count("*").alias("n_rows"))
    # Smooth the denominator so an item seen once does not outrank one with high support.
    confidence = col("majority_rows") / (col("n_rows") + 1)
    votes_df = get_majority_labels(counts_df, item, label).select(
        item, record(clarity=confidence, label=col("majority_class")).alias("vote")
    )
    matched_df = lookup(test_df.select(group_key, item), votes_df, item, "inner")
    return matched_df.groupBy(group_key).agg(F.max("vote")["label"].alias("by_item"))
