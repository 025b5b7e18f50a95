"""Define and extend cohorts: the substances and classes that a model is trained on."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from pharmaloom.ml.splits import HOLDOUT, SplitWeights, count_by_split
from pharmaloom.ml.tree_features import TreeSpec
from pharmaloom.ml.trees import (
    TreeModel,
    count_examples,
    fit_tree,
    load_or_fit_tree,
    predict,
)
from pharmaloom.operators.joins import lookup
from pharmaloom.storage.scratch import checkpoint

PAIR_COLUMNS = ("substance_code", "class_id")
EXAMPLE_COLUMNS = ("cip7", "cis", *PAIR_COLUMNS)

SUBSTANCE_TREE = TreeSpec(
    label="class_id", categorical=("substance_code",), max_depth=5
)
NUMERIC_TREE = TreeSpec(label="class_id", numeric=("substance_code",), max_depth=5)
PACK_TREE = TreeSpec(
    label="class_id",
    categorical=("substance_code",),
    grouped=("form", "institutional"),
    numeric=("final_price",),
    max_depth=10,
)

# Feature vector size of the LIBSVM points, and the maximum cardinality of a categorical feature.
N_POINT_FEATURES = 64
MAX_CATEGORIES = 4


@dataclass(frozen=True)
class Cohort:
    """A set of classes and substances. Any combination of the two belongs to the cohort."""

    classes: tuple[int, ...]
    substances: tuple[int, ...]

    def plus(
        self, classes: tuple[int, ...] = (), substances: tuple[int, ...] = ()
    ) -> "Cohort":
        return Cohort(self.classes + classes, self.substances + substances)

    def described(self, split: str = "all") -> dict:
        """Return metadata identifying the rows that a saved model was trained on."""
        codes = {
            "classes": sorted(set(self.classes)),
            "substances": sorted(set(self.substances)),
        }
        return codes | {"side": split}

    def has_class(self) -> Column:
        return col("class_id").isin(list(self.classes))

    def has_substance(self) -> Column:
        return col("substance_code").isin(list(self.substances))

    def has_row(self) -> Column:
        return self.has_class() & self.has_substance()


# Class ids and substance codes for the predefined experiments.
COHORTS = {"q6": Cohort(classes=(117, 372), substances=(94037, 2202))}
COHORTS["q7"] = COHORTS["q6"].plus(substances=(2092,))
COHORTS["q8"] = COHORTS["q7"].plus(classes=(394,), substances=(1014,))
COHORTS["q9"] = COHORTS["q8"].plus(classes=(204,), substances=(24245,))
COHORTS["q11"] = COHORTS["q8"].plus(classes=(56, 422), substances=(24563, 23957, 30981))

BASE_COHORT = COHORTS["q8"]
WORKING_COHORT = COHORTS["q9"]
EXTENDED_COHORT = COHORTS["q11"]

# (substance_code, class_id) pairs monitored by analysts.
MONITORED_PAIRS = ((2202, 117), (2202, 394), (2092, 204), (2092, 117), (159, 1810))


def filter_with_substance(labelled: DataFrame) -> DataFrame:
    return labelled.filter(col("substance_code").isNotNull())


def count_pairs(labelled: DataFrame) -> DataFrame:
    """Count rows per substance and class as ``n_rows``. Label analyses need only these counts."""
    return count_examples(filter_with_substance(labelled), SUBSTANCE_TREE)


def count_pairs_by_split(
    labelled: DataFrame, weights: SplitWeights = HOLDOUT
) -> DataFrame:
    """Count rows per substance, class and split (``side``) as ``n_rows``.

    A row is assigned to the same split in every cohort.
    """
    return checkpoint(
        count_by_split(labelled.select(*EXAMPLE_COLUMNS), PAIR_COLUMNS, weights)
    )


def filter_train_split(examples: DataFrame) -> DataFrame:
    return examples.filter(col("side") == "train")


def fit_and_predict_holdout(
    examples: DataFrame, spec: TreeSpec = SUBSTANCE_TREE
) -> DataFrame:
    """Fit a tree on the training split, then score both the training and holdout splits."""
    return predict(fit_tree(filter_train_split(examples), spec), examples)


def load_or_fit_cohort_model(
    labelled: DataFrame, cohort: Cohort, path: str
) -> TreeModel:
    """Load the cohort's model from ``path``, first fitting it on all cohort rows if it is missing.

    Raises ``ValueError`` if the saved model was trained on a different cohort.
    """
    pairs = count_pairs(labelled.filter(cohort.has_row()))
    return load_or_fit_tree(pairs, SUBSTANCE_TREE, path, cohort.described())


def find_non_conflicting_pairs(pairs: DataFrame, cohort: Cohort) -> DataFrame:
    """Return the ``pairs`` that can extend a cohort without giving a substance two cohort classes.

    The substance must be new to the cohort and have no cohort class other than the pair's. The
    class must either be in the cohort or have no cohort substance. ``is_exclusive`` flags
    substances with exactly one class overall; their pairs can all be added at once.
    """
    conflicting_classes = pairs.filter(
        cohort.has_substance() & ~cohort.has_class()
    ).select("class_id")
    new_pairs = pairs.filter(~cohort.has_substance())
    class_counts = new_pairs.groupBy("substance_code").agg(
        count("*").alias("n_classes"), count_if(cohort.has_class()).alias("n_in_cohort")
    )
    candidates = lookup(
        new_pairs, conflicting_classes.distinct(), "class_id", "left_anti"
    )
    return (
        lookup(candidates, class_counts, "substance_code")
        .filter(col("n_in_cohort") == cohort.has_class().cast("long"))
        .select(*PAIR_COLUMNS, "n_rows", (col("n_classes") == 1).alias("is_exclusive"))
    )
