"""Export a fitted tree as a DataFrame of nodes, with splits decoded to original feature values."""

import json
from typing import NamedTuple

from pyspark.ml.feature import VectorIndexerModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    inline,
    sort_array,
    to_json,
)

from pharmaloom.functions.vectors import entries
from pharmaloom.ml.tree_features import ColumnEncoding
from pharmaloom.ml.trees import TreeModel
from pharmaloom.operators.frames import literal_table, union_all
from pharmaloom.operators.joins import lookup
from pharmaloom.storage.scratch import new_scratch_path

NODE_COLUMNS = (
    "node_path",
    "split_feature",
    "threshold",
    "categories",
    "predicted_class",
    "n_rows",
    "gini",
)

_NODE_SCHEMA = (
    "node_path string, n_rows bigint, gini double, index int, split_feature string, "
    "threshold double, categories string, slot int"
)


class _SplitCondition(NamedTuple):
    """A decoded split. If ``slot`` is set, it matches categories whose code has a 1 in that slot."""

    feature: str | None = None
    threshold: float | None = None
    categories: str | None = None
    slot: int | None = None


def describe_tree(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Return one row per node, including the number of training rows that reach it.

    ``node_path`` is ``r`` for the root; a child appends ``y`` if its rows match the parent's split
    condition, otherwise ``n``. ``split_feature`` is a column name or a one-based vector index.
    Numeric values match if they are at most ``threshold``, in their original units. Categories
    match if they are in the JSON array ``categories``.
    """
    nodes = _read_saved_nodes(spark, model)
    node_rows = []
    stack = [("r", nodes[0])] if nodes else []
    while stack:
        path, node = stack.pop()
        condition = _SplitCondition()
        if node.leftChild >= 0:
            condition = _decode_split(model.encoding, node.split)
            branches = "yn" if condition.slot is None else "ny"
            children = nodes[node.leftChild], nodes[node.rightChild]
            stack += [
                (path + branch, child) for branch, child in zip(branches, children)
            ]
        gini = 1 - node.squares / node.n_rows**2
        node_rows.append(
            (path, round(node.n_rows), gini, int(node.prediction), *condition)
        )
    nodes_df = literal_table(spark, node_rows, _NODE_SCHEMA)
    if isinstance(model.encoding, ColumnEncoding) and model.encoding.codes:
        category_dfs = (
            _get_split_categories(nodes_df, name, codes_df)
            for name, codes_df in model.encoding.codes.items()
        )
        nodes_df = nodes_df.drop("categories").join(
            union_all(category_dfs), "node_path", "left"
        )
    labels_df = model.labels.toDF("predicted_class", "index")
    return lookup(nodes_df, labels_df, "index").select(*NODE_COLUMNS)


def _read_saved_nodes(spark: SparkSession, model: TreeModel) -> dict[int, Row]:
    """Save the tree and read back its nodes, which PySpark only exposes in the saved model."""
    if model.tree is None:
        return {}
    model_dir = new_scratch_path(spark, "tree")
    model.tree.write().session(spark).save(model_dir)
    # Leaves that MLlib creates by pruning a subtree have label counts but no impurity.
    nodes_df = spark.read.parquet(f"{model_dir}/data").selectExpr(
        "* EXCEPT (impurityStats)",
        "aggregate(impurityStats, 0D, (sum, n) -> sum + n) AS n_rows",
        "aggregate(impurityStats, 0D, (sum, n) -> sum + n * n) AS squares",
    )
    return {node.id: node for node in nodes_df.collect()}


def _decode_split(
    encoding: ColumnEncoding | VectorIndexerModel, split: Row
) -> _SplitCondition:
    slot = split.featureIndex
    split_values = split.leftCategoriesOrThreshold
    if isinstance(encoding, VectorIndexerModel):
        if split.numCategories < 0:
            return _SplitCondition(str(slot + 1), threshold=split_values[0])
        categories = (
            value
            for value, index in encoding.categoryMaps[slot].items()
            if index in split_values
        )
        return _SplitCondition(str(slot + 1), categories=json.dumps(sorted(categories)))
    name, offset = encoding.column_at(slot)
    if name in encoding.bounds:
        return _SplitCondition(
            name, threshold=float(encoding.bounds[name][int(split_values[0])])
        )
    return _SplitCondition(name, slot=offset)


def _get_split_categories(
    nodes_df: DataFrame, column: str, codes_df: DataFrame
) -> DataFrame:
    """Return the matching ``categories`` for each node that splits on ``column``."""
    splits_df = nodes_df.filter(col("split_feature") == column).select(
        "node_path", "slot"
    )
    categories = sort_array(collect_list("value"))["value"]
    return (
        codes_df.select("value", inline(entries("code")))
        .join(broadcast(splits_df), "slot")
        .groupBy("node_path")
        .agg(to_json(categories).alias("categories"))
    )
