"""MLlib Gini decision trees fitted on weighted examples.

Examples are weighted by ``n_rows``. Training only needs class counts per feature value, so the
input is aggregated once and each training pass reads only those counts.

A model maps raw columns to a predicted label. Labels and categories are stored in DataFrames, so
their cardinality is unbounded. Ties within a leaf are broken by overall label frequency, then by
lowest label. A model fitted on empty input predicts null.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import VectorIndexer, VectorIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    when,
)

from pharmaloom.ml.splits import SEED
from pharmaloom.ml.tree_features import (
    N_BINS,
    ColumnEncoding,
    TreeSpec,
    fit_bin_boundaries,
    fit_category_codes,
    index_by_weight,
)
from pharmaloom.operators.frames import run_concurrently, union_all
from pharmaloom.operators.joins import lookup
from pharmaloom.storage.files import publish, read_report, write_report
from pharmaloom.storage.scratch import checkpoint_with_count

# Target number of aggregated rows per task, which limits the task count in each training pass.
COUNTS_PER_TASK = 20_000


@dataclass(frozen=True)
class TreeModel:
    """A feature ``encoding``, a fitted ``tree`` and a ``labels`` table keyed by ``index``."""

    encoding: ColumnEncoding | VectorIndexerModel | None
    tree: DecisionTreeClassificationModel | None
    labels: DataFrame


def count_examples(df: DataFrame, spec: TreeSpec) -> DataFrame:
    """Aggregate raw rows into examples weighted by ``n_rows``."""
    return df.groupBy(*spec.inputs, spec.label).agg(count("*").alias("n_rows"))


def fit_encoding(examples_df: DataFrame, spec: TreeSpec) -> ColumnEncoding:
    """Fit an encoding for any estimator: one-hot categories and unbinned numeric values."""
    one_hot_spec = TreeSpec(spec.label, categorical=spec.categorical + spec.grouped)
    return ColumnEncoding(
        *fit_category_codes(examples_df, one_hot_spec), dict.fromkeys(spec.numeric)
    )


def fit_tree(examples_df: DataFrame, spec: TreeSpec) -> TreeModel:
    """Fit the label index, the encodings and the tree as one model."""
    examples_df = examples_df.na.drop(subset=[spec.label])
    bin_encoding = ColumnEncoding(
        {}, {}, {name: fit_bin_boundaries(examples_df, name) for name in spec.numeric}
    )
    bin_exprs = (
        bin_encoding.number(examples_df, name).alias(f"_bin_{name}")
        for name in spec.numeric
    )
    counts_df, n_counts = checkpoint_with_count(
        examples_df.groupBy(
            spec.label, *spec.categorical, *spec.grouped, *bin_exprs
        ).agg(
            F.sum("n_rows").alias("n_rows"),
            *(F.min(name).alias(name) for name in spec.numeric),
        )
    )
    counts_df = counts_df.coalesce(n_counts // COUNTS_PER_TASK + 1)
    labels_df, n_labels = index_by_weight(counts_df, col(spec.label))
    if n_labels == 0:
        return TreeModel(None, None, labels_df)
    encoding = ColumnEncoding(
        *fit_category_codes(counts_df, spec, labels_df, n_labels), bin_encoding.bounds
    )
    # MLlib picks thresholds from a sample of maxBins^2 rows, which could miss a high-weight row.
    max_bins = max(N_BINS, math.isqrt(n_counts) + 1)
    features_df = encoding.transform(_ensure_min_rows(counts_df, n_counts, 2))
    tree = _fit_classifier(
        features_df,
        spec.label,
        labels_df,
        n_labels,
        maxDepth=spec.max_depth,
        maxBins=max_bins,
    )
    return TreeModel(encoding, tree, labels_df)


def fit_vector_tree(
    examples_df: DataFrame, label: str, max_categories: int, max_depth: int = 5
) -> TreeModel:
    """Fit a tree on ``features`` vectors, treating low-cardinality features as categorical."""
    examples_df = examples_df.na.drop(subset=[label])
    labels_df, n_labels = index_by_weight(examples_df, col(label))
    if n_labels == 0:
        return TreeModel(None, None, labels_df)
    min_bins = max_categories + 1
    examples_df = _ensure_min_rows(
        examples_df, examples_df.limit(min_bins).count(), min_bins
    )
    indexer = VectorIndexer(
        inputCol="features",
        outputCol="_indexed",
        maxCategories=max_categories,
        handleInvalid="keep",
    ).fit(examples_df)
    params = {
        "featuresCol": "_indexed",
        "maxDepth": max_depth,
        "maxBins": max(N_BINS, min_bins),
    }
    tree = _fit_classifier(
        indexer.transform(examples_df), label, labels_df, n_labels, **params
    )
    return TreeModel(indexer, tree, labels_df)


def predict(
    model: TreeModel,
    df: DataFrame,
    known_only: bool = False,
    probabilities: bool = False,
) -> DataFrame:
    """Add ``predicted_class`` to a batch or streaming DataFrame.

    ``known_only`` predicts null for unseen values and is meant for trees on categorical columns.
    ``probabilities`` adds each row's ``leaf_id`` and a ``probabilities`` map from every training
    label to its fraction of that leaf's training rows.
    """
    dtype = model.labels.schema["value"].dataType.simpleString()
    output_types = {"predicted_class": dtype}
    if probabilities:
        output_types |= {"leaf_id": "int", "probabilities": f"map<{dtype},double>"}
    if model.tree is None:
        return df.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in output_types.items()}
        )
    tree = model.tree
    params = (
        {tree.leafCol: "_leaf", tree.probabilityCol: "_shares"}
        if probabilities
        else None
    )
    scored_df = tree.transform(model.encoding.transform(df), params)
    index = col("_prediction").cast("int")
    scored_df = scored_df.withColumn(
        "_index", when(col("_is_coded"), index) if known_only else index
    )
    scored_df = lookup(
        scored_df, model.labels.toDF("predicted_class", "_index"), "_index"
    )
    if probabilities:
        ordered_labels = sort_array(collect_list(struct("index", "value")))["value"]
        probability_map = map_from_arrays(
            model.labels.agg(ordered_labels).scalar(), vector_to_array("_shares")
        )
        scored_df = scored_df.withColumns(
            {"leaf_id": col("_leaf").cast("int"), "probabilities": probability_map}
        )
    return scored_df.select(*df.columns, *output_types)


def run_experiments(
    experiments: Mapping[object, tuple[DataFrame, DataFrame]], spec: TreeSpec
) -> DataFrame:
    """Fit and score each (training, scoring) pair concurrently, tagging rows by ``experiment``."""
    spark = next(iter(experiments.values()))[0].sparkSession

    def fit_and_score(name: object) -> DataFrame:
        train_df, scoring_df = experiments[name]
        return predict(fit_tree(train_df, spec), scoring_df).withColumn(
            "experiment", lit(name)
        )

    return union_all(
        run_concurrently(spark, *(partial(fit_and_score, name) for name in experiments))
    )


def load_or_fit_tree(
    examples_df: DataFrame, spec: TreeSpec, path: str, fitted_on: object = None
) -> TreeModel:
    """Load the model at ``path``, fitting and saving it first if it does not exist.

    ``fitted_on`` is a JSON-serializable description of the training data, saved alongside ``spec``.
    Raises ``ValueError`` if either differs from the saved model's metadata.
    """
    spark = examples_df.sparkSession
    provenance = json.loads(json.dumps({"spec": asdict(spec), "fitted_on": fitted_on}))
    publish(
        spark,
        path,
        lambda model_dir: _save_model(
            fit_tree(examples_df, spec), model_dir, provenance
        ),
    )
    metadata = read_report(spark, path)
    if metadata["origin"] != provenance:
        raise ValueError(
            f"The model at {path} is of {metadata['origin']}, not of {provenance}"
        )
    return _load_model(spark, path, metadata)


def _save_model(model: TreeModel, model_dir: str, provenance: dict) -> None:
    spark = model.labels.sparkSession
    encoding = model.encoding
    model.labels.write.parquet(f"{model_dir}/labels")
    if model.tree is None:
        write_report(spark, model_dir, origin=provenance)
        return
    model.tree.write().session(spark).save(f"{model_dir}/tree")
    for index, codes_df in enumerate(encoding.codes.values()):
        codes_df.write.parquet(f"{model_dir}/codes/{index}")
    write_report(
        spark,
        model_dir,
        origin=provenance,
        widths=encoding.widths,
        bounds=encoding.bounds,
    )


def _load_model(spark: SparkSession, model_dir: str, metadata: dict) -> TreeModel:
    labels_df = spark.read.parquet(f"{model_dir}/labels")
    if "widths" not in metadata:
        return TreeModel(None, None, labels_df)
    indexed_columns = enumerate(metadata["widths"])
    codes = {
        name: spark.read.parquet(f"{model_dir}/codes/{index}")
        for index, name in indexed_columns
    }
    tree = (
        DecisionTreeClassificationModel.read().session(spark).load(f"{model_dir}/tree")
    )
    return TreeModel(
        ColumnEncoding(codes, metadata["widths"], metadata["bounds"]), tree, labels_df
    )


def _fit_classifier(
    features_df: DataFrame,
    label: str,
    labels_df: DataFrame,
    n_labels: int,
    **params: object,
) -> DecisionTreeClassificationModel:
    indexed_df = lookup(features_df, labels_df.toDF(label, "_label"), label)
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_labels}}
    classifier = DecisionTreeClassifier(
        labelCol="_label",
        weightCol="n_rows",
        predictionCol="_prediction",
        probabilityCol="",
        rawPredictionCol="",
        seed=SEED,
        **params,
    )
    return classifier.fit(indexed_df.withMetadata("_label", label_metadata))


def _ensure_min_rows(
    examples_df: DataFrame, n_examples: int, min_rows: int
) -> DataFrame:
    """Replicate examples and divide their weights evenly if there are fewer than ``min_rows``.

    MLlib requires at least as many rows as a feature has categories.
    """
    if n_examples >= min_rows:
        return examples_df
    n_copies = 2 ** math.ceil(math.log2(min_rows))
    weights = array_repeat(col("n_rows") / n_copies, n_copies)
    return examples_df.withColumn("n_rows", explode(weights))
