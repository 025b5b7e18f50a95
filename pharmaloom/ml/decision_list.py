"""Gini decision trees on one categorical feature, with unbounded feature and label cardinality.

An equality split leaves nothing to split in its matching branch, so the tree is a decision list
that splits off one value per level. MLlib would keep a dense value-by-label matrix in every task;
here the counts stay sparse and distributed, and only aggregates for candidate values are collected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, explode, lit, when

from pharmaloom.functions.columns import total
from pharmaloom.operators.frames import literal_table, union_all
from pharmaloom.operators.joins import lookup
from pharmaloom.storage.scratch import materialize_with_metrics

# More candidates resolve more tree levels per iteration. This never changes the fitted tree.
SHORTLIST = 200


def greedy_split_order(
    counts_df: DataFrame, feature: str, label: str, max_depth: int
) -> list:
    """Return the split values of a greedy tree from the root down, breaking ties by lowest value.

    ``counts_df`` must contain ``n_rows`` per feature value and label.
    """
    counts_df = counts_df.select(
        col(feature).alias("value"),
        col(label).alias("label"),
        col("n_rows").cast("double").alias("n"),
    )
    splits = []
    while len(splits) < max_depth:
        next_splits = _select_next_splits(
            counts_df.filter(~col("value").isin(splits)), max_depth - len(splits)
        )
        if not next_splits:
            break
        splits += next_splits
    return splits


def _gini_gain(n, square, dot, n_node: float, square_node: float):
    """Compute the Gini gain of splitting off one value. Accepts numbers or columns.

    Rows with label counts c have weighted Gini impurity n - sum(c^2) / n, so the gain is
    sum(c^2) / n for both children minus that of the parent. ``dot`` is the dot product of the
    value's label counts and the node's.
    """
    return (
        square / n
        + (square_node - 2 * dot + square) / (n_node - n)
        - square_node / n_node
    )


def _select_next_splits(node: DataFrame, max_splits: int) -> list:
    """Return the node's best split and any later splits provably optimal among the candidates.

    Candidates are the most frequent values. A split's gain is at most twice its value's row count,
    so the best candidate is globally optimal while it exceeds that bound for all non-candidates.
    """
    n = col("n")
    label_counts_df = node.groupBy("label").agg(F.sum(n).alias("n_label"))
    agg_exprs = {
        "n": F.sum(n),
        "square": F.sum(n * n),
        "dot": F.sum(n * col("n_label")),
    }
    per_value_df = (
        lookup(node, label_counts_df, "label").groupBy("value").agg(*agg_exprs.values())
    )
    stats_df, metrics = materialize_with_metrics(
        per_value_df.toDF("value", *agg_exprs),
        n=F.sum(n),
        square=F.sum("dot"),
        n_values=count("*"),
    )
    if metrics["n_values"] < 2:
        return []
    n_node, square_node = metrics["n"], metrics["square"]
    gain = _gini_gain(n, col("square"), col("dot"), n_node, square_node)
    best_split = stats_df.orderBy(gain.desc(), "value").first()
    top_values = stats_df.orderBy(n.desc(), "value").limit(SHORTLIST + 1).collect()
    gain_bound = (
        2 * top_values.pop().n if len(top_values) > SHORTLIST else float("-inf")
    )
    candidates = {
        value: list(stats) for value, *stats in sorted([best_split, *top_values])
    }
    dot_products = _pairwise_dot_products(
        node.filter(col("value").isin(list(candidates)))
    )

    splits = [best_split.value]
    while len(splits) < min(max_splits, metrics["n_values"] - 1):
        n_removed, square_removed, dot_removed = candidates.pop(splits[-1])
        n_node, square_node = (
            n_node - n_removed,
            square_node - 2 * dot_removed + square_removed,
        )
        for value, stats in candidates.items():
            stats[-1] -= dot_products.get((value, splits[-1]), 0)
        gains = {
            value: _gini_gain(*stats, n_node, square_node)
            for value, stats in candidates.items()
        }
        if max(gains.values(), default=gain_bound) <= gain_bound:
            break
        splits.append(max(gains, key=gains.get))
    return splits


def _pairwise_dot_products(candidates_df: DataFrame) -> dict[tuple, float]:
    """Return the dot product of label counts for each pair of candidates that share a label."""
    pairs_df = candidates_df.join(
        candidates_df.toDF("other", "label", "n_other"), "label"
    )
    products_df = pairs_df.groupBy("value", "other").agg(
        F.sum(col("n") * col("n_other"))
    )
    return {(value, other): product for value, other, product in products_df.collect()}


def count_correct_by_depth(
    counts_df: DataFrame, feature: str, label: str, depths: Sequence[int]
) -> DataFrame:
    """Count correctly classified training rows (``correct_rows``) for each ``max_depth``.

    A shallower tree is a prefix of a deeper one, so a single fit covers all depths.
    """
    splits = greedy_split_order(counts_df, feature, label, max(depths))
    split_order = lit(splits).cast(
        f"array<{counts_df.schema[feature].dataType.simpleString()}>"
    )
    level = array_position(split_order, col(feature)).alias("level")
    leaf = (
        when(col("level") <= col("max_depth"), col("level")).otherwise(0).alias("leaf")
    )
    leaves_df = (
        counts_df.groupBy(level, label)
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn("max_depth", explode(lit(list(depths))))
        .groupBy("max_depth", leaf, label)
        .agg(F.sum("n_rows").alias("n_rows"))
        .groupBy("max_depth", "leaf")
        .agg(F.max("n_rows").alias("n_correct"))
    )
    depths_df = literal_table(counts_df.sparkSession, zip(depths), "max_depth int")
    by_depth = union_all([leaves_df, depths_df]).groupBy("max_depth")
    return by_depth.agg(total("n_correct").alias("correct_rows"))
