"""Jobs that train, evaluate and apply classifiers for a pack's therapeutic class."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    from_json,
    lit,
    try_divide,
    try_element_at,
    when,
)

from pharmaloom.catalogue.cohorts import (
    COHORTS,
    EXAMPLE_COLUMNS,
    EXTENDED_COHORT,
    MAX_CATEGORIES,
    N_POINT_FEATURES,
    NUMERIC_TREE,
    PACK_TREE,
    PAIR_COLUMNS,
    SUBSTANCE_TREE,
    WORKING_COHORT,
    Cohort,
    count_pairs,
    fit_and_predict_holdout,
    count_pairs_by_split,
    load_or_fit_cohort_model,
    filter_train_split,
    filter_with_substance,
)
from pharmaloom.catalogue.compositions import get_active_substances
from pharmaloom.catalogue.inputs import DataLocation, load, resolve_output_dir
from pharmaloom.catalogue.training import parse_pack_labels
from pharmaloom.functions.columns import any_of, first_match, most_frequent, total
from pharmaloom.ml.decision_list import count_correct_by_depth, greedy_split_order
from pharmaloom.ml.evaluation import holdout_metrics, get_majority_labels
from pharmaloom.ml.set_classifier import classify_sets
from pharmaloom.ml.splits import fold_weights, count_by_split
from pharmaloom.ml.tree_nodes import describe_tree
from pharmaloom.ml.trees import (
    count_examples,
    fit_tree,
    fit_vector_tree,
    predict,
    run_experiments,
)
from pharmaloom.operators.frames import (
    expand_copies,
    literal_table,
    union_all,
    with_totals,
)
from pharmaloom.operators.joins import skew_join, lookup
from pharmaloom.sources.libsvm import parse_libsvm, with_features
from pharmaloom.sources.rejects import accepted
from pharmaloom.storage.scratch import checkpoint, materialize, materialize_if_needed
from pharmaloom.storage.tables import write_table

SWEEP_DEPTHS = (1, 2, 5, 10, 20, 30)


def classify_cohort(
    spark: SparkSession, data: DataLocation, cohort: Cohort = WORKING_COHORT
) -> DataFrame:
    """Predict the class from the substance within a cohort, and measure held-out accuracy."""
    examples = count_pairs_by_split(
        load(spark, data, "labelled_packs").filter(cohort.has_row())
    )
    scored = fit_and_predict_holdout(examples).groupBy(*PAIR_COLUMNS, "predicted_class")
    accuracy = try_divide(F.sum("test_correct"), F.sum("test_rows"))
    return with_totals(
        scored.agg(*holdout_metrics("class_id")), test_accuracy=accuracy
    ).select(
        *PAIR_COLUMNS,
        "n_rows",
        "train_rows",
        "test_rows",
        "predicted_class",
        "test_accuracy",
        (1 - col("test_accuracy")).alias("test_error"),
    )


def class_probabilities(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    cohort: Cohort = WORKING_COHORT,
) -> DataFrame:
    """Score a cohort's rows with class probabilities to show prediction confidence.

    A class's probability is its share of the training rows in the row's leaf. The ``scored`` table
    stores the probabilities of all training classes, keyed by class id. The returned DataFrame
    includes only the probabilities of the predicted class and the true class.
    """
    cohort_rows = load(spark, data, "labelled_packs").filter(cohort.has_row())
    examples = materialize(count_by_split(cohort_rows.select(*EXAMPLE_COLUMNS)))
    model = fit_tree(filter_train_split(examples), SUBSTANCE_TREE)
    scored = predict(model, expand_copies(examples, "n_rows"), probabilities=True)
    probs = col("probabilities")
    true_prob = coalesce(
        try_element_at(probs, "class_id"), when(probs.isNotNull(), 0.0)
    )
    return write_table(scored, f"{resolve_output_dir(spark, out_dir)}/scored").select(
        "cip7",
        *PAIR_COLUMNS,
        "side",
        col("leaf_id").cast("string"),
        "predicted_class",
        try_element_at(probs, "predicted_class").alias("predicted_probability"),
        true_prob.alias("true_probability"),
    )


def cohort_experiments(
    spark: SparkSession, data: DataLocation, cohorts: Mapping[str, Cohort] = COHORTS
) -> DataFrame:
    """Fit a tree per cohort and compare train and test accuracy, scanning the input once."""
    in_any_cohort = any_of(cohort.has_row() for cohort in cohorts.values())
    examples = count_pairs_by_split(
        load(spark, data, "labelled_packs").filter(in_any_cohort)
    )
    cohort_examples = {
        name: examples.filter(cohort.has_row()) for name, cohort in cohorts.items()
    }
    experiments = {
        name: (filter_train_split(df), df) for name, df in cohort_examples.items()
    }
    all_cohorts = literal_table(spark, zip(cohorts), "experiment string")
    return (
        union_all([run_experiments(experiments, SUBSTANCE_TREE), all_cohorts])
        .groupBy(col("experiment").alias("cohort"))
        .agg(*holdout_metrics("class_id"))
        .select(
            "cohort",
            "n_rows",
            "train_rows",
            "test_rows",
            "train_accuracy",
            "test_accuracy",
        )
    )


def cross_validate_tree(
    spark: SparkSession,
    data: DataLocation,
    cohort: Cohort = WORKING_COHORT,
    n_folds: int = 5,
) -> DataFrame:
    """Cross-validate the cohort tree to measure how its accuracy varies across folds."""
    weights = fold_weights(n_folds)
    examples = count_pairs_by_split(
        load(spark, data, "labelled_packs").filter(cohort.has_row()), weights
    )
    fold = col("side")
    experiments = {
        i: (examples.filter(fold != i), examples.filter(fold == i)) for i in weights
    }
    all_folds = literal_table(spark, zip(weights), "experiment int")
    is_correct = col("predicted_class") == col("class_id")
    return (
        union_all([run_experiments(experiments, SUBSTANCE_TREE), all_folds])
        .groupBy(col("experiment").alias("fold_no"))
        .agg(
            total("n_rows").alias("test_rows"),
            total("n_rows", is_correct).alias("correct_rows"),
        )
        .select(
            "fold_no",
            examples.agg(total("n_rows")).scalar().alias("n_rows"),
            "test_rows",
            "correct_rows",
            try_divide("correct_rows", "test_rows").alias("accuracy"),
        )
    )


def tree_nodes(
    spark: SparkSession, data: DataLocation, cohort: Cohort = EXTENDED_COHORT
) -> DataFrame:
    """Fit a tree on a whole cohort and list its nodes for inspection."""
    pairs = count_pairs(load(spark, data, "labelled_packs").filter(cohort.has_row()))
    return describe_tree(spark, fit_tree(pairs, SUBSTANCE_TREE)).select(
        "node_path",
        from_json("categories", "array<bigint>")[0].alias("split_code"),
        col("predicted_class").cast("long"),
        "n_rows",
        "gini",
    )


def tree_numeric_feature(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Fit a tree on the full labelled dataset, treating the substance code as a numeric feature."""
    examples = count_pairs_by_split(
        filter_with_substance(load(spark, data, "labelled_packs"))
    )
    return (
        fit_and_predict_holdout(examples, NUMERIC_TREE)
        .groupBy(*PAIR_COLUMNS, "predicted_class")
        .agg(*holdout_metrics("class_id"))
        .select(*PAIR_COLUMNS, "n_rows", "train_rows", "predicted_class")
    )


def tree_multi_feature(
    spark: SparkSession, data: DataLocation, cohort: Cohort = WORKING_COHORT
) -> DataFrame:
    """Fit a tree with form, approval and price as extra features to disambiguate substances."""
    columns = [*PACK_TREE.inputs, PACK_TREE.label]
    cohort_rows = load(spark, data, "labelled_packs").filter(cohort.has_row())
    examples = checkpoint(
        count_by_split(cohort_rows.select("cip7", "cis", *columns), columns)
    )
    return (
        fit_and_predict_holdout(examples, PACK_TREE)
        .groupBy("substance_code", "form")
        .agg(*holdout_metrics("class_id"))
        .select(
            "substance_code",
            "form",
            "n_rows",
            "train_rows",
            "test_rows",
            "train_correct",
            "test_correct",
        )
    )


def tree_from_libsvm(
    spark: SparkSession,
    data: DataLocation,
    n_features: int = N_POINT_FEATURES,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Fit a tree on LIBSVM points and count correct predictions per label."""
    points = accepted(parse_libsvm(load(spark, data, "svm_lines"), n_features))
    counts = count_by_split(points.select("label", "slots", "values"))
    examples = materialize(with_features(counts, n_features).drop("slots", "values"))
    model = fit_vector_tree(filter_train_split(examples), "label", max_categories)
    return (
        predict(model, examples)
        .groupBy("label")
        .agg(*holdout_metrics("label"))
        .select(
            "label",
            col("n_rows").alias("n_points"),
            col("train_rows").alias("train_points"),
            col("test_rows").alias("test_points"),
            "train_correct",
            "test_correct",
        )
    )


def inspect_trees(
    spark: SparkSession, data: DataLocation, cohort: Cohort = WORKING_COHORT
) -> DataFrame:
    """List the nodes of the numeric, multi-feature and LIBSVM trees, decoded to original values.

    Each tree is fitted without a train/test split and named after the job that evaluates it.
    """
    labelled = load(spark, data, "labelled_packs")
    packs = checkpoint(count_examples(labelled.filter(cohort.has_row()), PACK_TREE))
    points = accepted(parse_libsvm(load(spark, data, "svm_lines"), N_POINT_FEATURES))
    counts = points.groupBy("label", "slots", "values").agg(count("*").alias("n_rows"))
    vectors = materialize(
        with_features(counts, N_POINT_FEATURES).drop("slots", "values")
    )
    models = {
        "tree_numeric_feature": fit_tree(
            checkpoint(count_pairs(labelled)), NUMERIC_TREE
        ),
        "tree_multi_feature": fit_tree(packs, PACK_TREE),
        "tree_from_libsvm": fit_vector_tree(vectors, "label", MAX_CATEGORIES),
    }
    return union_all(
        describe_tree(spark, model).select(
            lit(name).alias("model_name"),
            "node_path",
            col("split_feature").alias("feature_name"),
            "threshold",
            "categories",
            "n_rows",
            "gini",
            col("predicted_class").cast("double").alias("predicted_label"),
        )
        for name, model in models.items()
    )


def tree_error_causes(
    spark: SparkSession, data: DataLocation, max_depth: int = 5
) -> DataFrame:
    """Count correct test predictions and errors by cause for a tree over all substances.

    A row is misclassified because its substance is missing from the training set (``unseen``), it
    needs a deeper tree (``too_shallow``), or it isn't in its substance's majority class
    (``ambiguous``).
    """
    examples = count_pairs_by_split(
        filter_with_substance(load(spark, data, "labelled_packs"))
    )
    training = filter_train_split(examples)
    has_own_leaf = col("substance_code").isin(
        greedy_split_order(training, *PAIR_COLUMNS, max_depth)
    )
    default_leaf = (
        training.filter(~has_own_leaf)
        .groupBy("class_id")
        .agg(F.sum("n_rows").alias("n"))
    )
    majority_class = col("majority_class")
    class_id = col("class_id")
    predicted_class = when(has_own_leaf, majority_class).otherwise(col("default_class"))
    causes = [
        (predicted_class == class_id, "correct"),
        (majority_class.isNull(), "unseen"),
        (majority_class == class_id, "too_shallow"),
    ]
    majority_labels = get_majority_labels(training, *PAIR_COLUMNS).select(
        "substance_code", majority_class
    )
    return (
        lookup(
            examples.filter(col("side") == "test"), majority_labels, "substance_code"
        )
        .withColumn(
            "default_class", default_leaf.agg(most_frequent(class_id, "n")).scalar()
        )
        .groupBy(first_match(causes, "ambiguous").alias("outcome"))
        .agg(
            F.sum("n_rows").alias("test_rows"),
            count_distinct("substance_code").alias("n_substances"),
        )
    )


def tree_depth_sweep(
    spark: SparkSession, data: DataLocation, depths: Sequence[int] = SWEEP_DEPTHS
) -> DataFrame:
    """Compare tree accuracy at each maximum depth with its upper bound, over all substances."""
    pairs = materialize(count_pairs(load(spark, data, "labelled_packs")))
    majority_labels = get_majority_labels(pairs, *PAIR_COLUMNS)
    n_rows, best_rows = majority_labels.agg(
        total("n_rows"), total("majority_rows")
    ).first()
    return count_correct_by_depth(pairs, *PAIR_COLUMNS, depths).select(
        "max_depth",
        lit(n_rows).cast("long").alias("n_rows"),
        "correct_rows",
        try_divide("correct_rows", lit(n_rows)).alias("accuracy"),
        lit(best_rows).cast("long").alias("best_rows"),
    )


def classify_by_substance_set(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Predict each pack's class from its full set of substances, holding out 30% of packs."""
    labelled = load(spark, data, "labelled_packs").select("cip7", *PAIR_COLUMNS)
    return classify_sets(labelled, "cip7", *PAIR_COLUMNS).withColumnRenamed(
        "n_items", "n_substances"
    )


def score_unclassified_packs(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    cohort: Cohort = WORKING_COHORT,
) -> DataFrame:
    """Predict a class for each known substance of the packs missing from the class map.

    Uses the tree saved in the ``model`` directory, fitting it on the cohort first if none exists.
    """
    labelled = load(spark, data, "labelled_packs")
    model = load_or_fit_cohort_model(
        labelled, cohort, f"{resolve_output_dir(spark, out_dir)}/model"
    )
    substances = get_active_substances(load(spark, data, "compositions")).filter(
        cohort.has_substance()
    )
    predictions = predict(model, substances.distinct(), known_only=True).na.drop()

    packs = load(spark, data, "presentations").select("cip7", "cis").na.drop()
    classified = (
        parse_pack_labels(load(spark, data, "class_lines")).select("cip7").distinct()
    )
    unclassified = lookup(packs, classified, "cip7", "left_anti").distinct()
    scored = skew_join(
        [materialize_if_needed(unclassified), materialize_if_needed(predictions)], "cis"
    )
    return scored.select("cip7", "substance_code", "predicted_class").distinct()
