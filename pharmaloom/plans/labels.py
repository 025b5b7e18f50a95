"""Jobs that analyze substance-class co-occurrence and the limit it puts on model accuracy."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    try_divide,
    when,
)

from pharmaloom.catalogue.cohorts import (
    BASE_COHORT,
    COHORTS,
    PAIR_COLUMNS,
    MONITORED_PAIRS,
    WORKING_COHORT,
    Cohort,
    count_pairs,
    find_non_conflicting_pairs,
)
from pharmaloom.catalogue.inputs import DataLocation, load
from pharmaloom.functions.columns import any_of, explode_structs, record, total
from pharmaloom.ml.evaluation import classification_report, get_majority_labels
from pharmaloom.operators.frames import literal_table, union_all
from pharmaloom.operators.graphs import connected_components
from pharmaloom.operators.joins import lookup
from pharmaloom.storage.scratch import materialize, materialize_if_needed

_GROWTH_SCHEMA = "round_no int, substance_code bigint, class_id bigint, n_rows bigint, cohort_rows bigint"


def _load_pair_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    return count_pairs(load(spark, data, "labelled_packs"))


def distinct_pairs(
    spark: SparkSession, data: DataLocation, cohort: Cohort = WORKING_COHORT
) -> DataFrame:
    """Return the distinct substance-class pairs in a cohort."""
    return (
        load(spark, data, "labelled_packs")
        .filter(cohort.has_row())
        .select(*PAIR_COLUMNS)
        .distinct()
    )


def pair_exists(
    spark: SparkSession,
    data: DataLocation,
    pairs: Sequence[tuple[int, int]] = MONITORED_PAIRS,
    cohort: Cohort = WORKING_COHORT,
) -> DataFrame:
    """Check whether each given substance-class pair exists in the cohort and in the full table."""
    pair_conditions = {
        (substance, class_id): (col("substance_code") == substance)
        & (col("class_id") == class_id)
        for substance, class_id in pairs
    }
    existence_flags = explode_structs(
        record(
            substance_code=lit(substance).cast("long"),
            class_id=lit(class_id).cast("long"),
            in_cohort=(count_if(matches_pair & cohort.has_row()) > 0).cast("int"),
            in_table=(count_if(matches_pair) > 0).cast("int"),
        )
        for (substance, class_id), matches_pair in pair_conditions.items()
    )
    return (
        load(spark, data, "labelled_packs")
        .filter(any_of(pair_conditions.values()))
        .select(existence_flags)
    )


def pair_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the labelled rows, packs and products per substance and class."""
    return (
        load(spark, data, "labelled_packs")
        .groupBy(*PAIR_COLUMNS)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("cip7").alias("n_packs"),
            count_distinct("cis").alias("n_products"),
        )
    )


def label_ambiguity(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each substance's majority class and the minimum error of a substance-only model."""
    return (
        get_majority_labels(_load_pair_counts(spark, data), *PAIR_COLUMNS)
        .withColumn("minority_rows", col("n_rows") - col("majority_rows"))
        .withColumn("error_floor", col("minority_rows") / col("n_rows"))
    )


def evaluate_accuracy(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Evaluate the baseline that predicts each substance's majority class, overall and by class."""
    pairs = materialize_if_needed(_load_pair_counts(spark, data))
    baseline = get_majority_labels(pairs, *PAIR_COLUMNS).select(
        "substance_code", col("majority_class").alias("predicted_class")
    )
    return classification_report(lookup(pairs, baseline, "substance_code"), "class_id")


def cohort_accuracy_ceiling(
    spark: SparkSession, data: DataLocation, cohorts: Mapping[str, Cohort] = COHORTS
) -> DataFrame:
    """Compute the maximum accuracy of a substance-only model, per cohort and overall (``all``)."""
    cohort_names = [when(cohort.has_row(), name) for name, cohort in cohorts.items()]
    memberships = explode(array_compact(array(*cohort_names, lit("all"))))
    pairs = materialize_if_needed(_load_pair_counts(spark, data)).withColumn(
        "cohort", memberships
    )
    substances = pairs.groupBy("cohort", "substance_code").agg(
        F.sum("n_rows").alias("n"), F.max("n_rows").alias("best")
    )
    classes = pairs.select("cohort", "class_id").distinct()
    all_cohorts = literal_table(spark, zip([*cohorts, "all"]), "cohort string")
    return (
        union_all([substances, classes, all_cohorts])
        .groupBy("cohort")
        .agg(
            total("n").alias("n_rows"),
            count("substance_code").alias("n_substances"),
            count("class_id").alias("n_classes"),
            count_if(col("best") < col("n")).alias("n_ambiguous"),
            total("best").alias("best_rows"),
        )
        .withColumn("best_accuracy", try_divide("best_rows", "n_rows"))
    )


def safe_pairs(
    spark: SparkSession, data: DataLocation, cohort: Cohort = BASE_COHORT
) -> DataFrame:
    """Find the pairs that can be added to a cohort without making any substance ambiguous."""
    return find_non_conflicting_pairs(
        materialize_if_needed(_load_pair_counts(spark, data)), cohort
    )


def grow_cohort(
    spark: SparkSession,
    data: DataLocation,
    cohort: Cohort = BASE_COHORT,
    n_pairs: int = 3,
) -> DataFrame:
    """Greedily add the most frequent non-conflicting pairs to a cohort and report each addition."""
    pairs = materialize(_load_pair_counts(spark, data))
    additions = []
    for round_no in range(1, n_pairs + 1):
        top_pair = (
            find_non_conflicting_pairs(pairs, cohort)
            .orderBy(desc("n_rows"), *PAIR_COLUMNS)
            .first()
        )
        if top_pair is None:
            break
        cohort = cohort.plus(
            classes=(top_pair.class_id,), substances=(top_pair.substance_code,)
        )
        (cohort_rows,) = pairs.filter(cohort.has_row()).agg(F.sum("n_rows")).first()
        additions.append(
            (
                round_no,
                top_pair.substance_code,
                top_pair.class_id,
                top_pair.n_rows,
                cohort_rows,
            )
        )
    return literal_table(spark, additions, _GROWTH_SCHEMA)


def ambiguity_components(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Group substances linked by shared classes into components that can be modelled separately.

    Each substance adds an edge from each of its classes to its lowest class id, so connected
    components are computed on the class graph, which is much smaller than the substance graph.
    """
    pairs = materialize(_load_pair_counts(spark, data))
    substances = materialize_if_needed(
        pairs.groupBy("substance_code").agg(
            F.min("class_id").alias("node"), F.sum("n_rows").alias("n")
        )
    )
    edges = lookup(pairs, substances, "substance_code").select("class_id", "node")
    components = connected_components(edges.toDF("source", "target"))
    class_components = materialize(
        lookup(
            pairs.select(col("class_id").alias("node")).distinct(), components, "node"
        ).select("node", coalesce("component", "node").alias("component"))
    )
    substance_components = materialize_if_needed(
        lookup(substances, class_components, "node").drop("node")
    )
    component_stats = (
        union_all([substance_components, class_components])
        .groupBy("component")
        .agg(
            F.min("substance_code").alias("group_id"),
            count("substance_code").alias("n_substances"),
            count("node").alias("n_classes"),
            F.sum("n").alias("n_rows"),
        )
    )
    return lookup(substance_components, component_stats, "component").drop(
        "component", "n"
    )
