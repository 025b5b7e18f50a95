"""Test the model jobs against brute-force trees and statistical bounds for random splits."""

import json
import random
from collections import Counter, defaultdict
from itertools import groupby
from math import sqrt

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pharmaloom.catalogue import definitions_sql as sql
from pharmaloom.catalogue.cohorts import (
    COHORTS,
    EXTENDED_COHORT,
    WORKING_COHORT,
    Cohort,
)
from pharmaloom.ml import decision_list, splits
from pharmaloom.ml.tree_features import TreeSpec
from pharmaloom.ml.tree_nodes import describe_tree
from pharmaloom.ml.trees import fit_tree, load_or_fit_tree, predict
from pharmaloom.plans import features, models, steps
from pharmaloom.plans.features_sql import POINTS
from tests import catalogues
from tests.brute_force import (
    LabelCounts,
    count_labels_by_feature,
    count_max_correct,
    equality_tests,
    gini_gain,
    weighted_gini_impurity,
    majority_label,
    merge_label_counts,
    count_tree_correct,
)
from tests.support import Catalogue, assert_rows_equal


def cohort_counts(catalogue: Catalogue, cohort: Cohort) -> LabelCounts:
    pairs = catalogue.rows(f"FROM {sql.PAIRS}")
    return count_labels_by_feature(
        p for p in pairs if p[0] in cohort.substances and p[1] in cohort.classes
    )


def assert_share(count: int, total: int, fraction: float = 0.7) -> None:
    assert abs(count - fraction * total) <= 3 * sqrt(total)


def test_classify_cohort_predicts_majority_training_class(spark, catalogue):
    rows = models.classify_cohort(spark, catalogue.folder).collect()
    assert count_labels_by_feature(row[:3] for row in rows) == cohort_counts(
        catalogue, WORKING_COHORT
    )
    assert_share(sum(row.train_rows for row in rows), sum(row.n_rows for row in rows))
    train_counts = count_labels_by_feature((*row[:2], row.train_rows) for row in rows)
    n_correct = sum(
        row.test_rows for row in rows if row.class_id == row.predicted_class
    )
    for row in rows:
        label_counts = train_counts[row.substance_code]
        assert label_counts[row.predicted_class] == max(label_counts.values())
        assert row.n_rows == row.train_rows + row.test_rows
        assert row.test_accuracy == pytest.approx(
            n_correct / sum(r.test_rows for r in rows)
        )
        assert row.test_error == pytest.approx(1 - row.test_accuracy)


def test_cohort_experiments_accuracy_is_close_to_full_data_tree(spark, catalogue):
    rows = {
        row.cohort: row
        for row in models.cohort_experiments(spark, catalogue.folder).collect()
    }
    assert set(rows) == set(COHORTS)
    for name, row in rows.items():
        counts = cohort_counts(catalogue, COHORTS[name])
        assert (
            row.n_rows
            == row.train_rows + row.test_rows
            == merge_label_counts(counts.values()).total()
        )
        assert_share(row.train_rows, row.n_rows)
        if not counts:
            assert row.train_accuracy is None and row.test_accuracy is None
            continue
        n_correct = round(
            row.train_rows * row.train_accuracy + row.test_rows * row.test_accuracy
        )
        lower_bound = count_tree_correct(counts, equality_tests, 5) - 2 * sqrt(
            row.n_rows
        )
        assert lower_bound <= n_correct <= count_max_correct(counts)


def test_cross_validation_scores_every_row_once(spark, catalogue):
    rows = sorted(models.cross_validate_tree(spark, catalogue.folder).collect())
    counts = cohort_counts(catalogue, WORKING_COHORT)
    n = merge_label_counts(counts.values()).total()
    assert [(row.fold_no, row.n_rows) for row in rows] == [
        (fold, n) for fold in range(1, 6)
    ]
    assert sum(row.test_rows for row in rows) == n
    assert (
        count_max_correct(counts) - 2 * sqrt(n)
        <= sum(row.correct_rows for row in rows)
        <= count_max_correct(counts)
    )
    for row in rows:
        assert_share(row.test_rows, n, 0.2)
        assert row.accuracy == (
            row.correct_rows / row.test_rows if row.test_rows else None
        )


def test_tree_node_splits_maximize_gini_gain(spark, catalogue):
    nodes = {
        row.node_path: row
        for row in models.tree_nodes(spark, catalogue.folder).collect()
    }
    counts = cohort_counts(catalogue, EXTENDED_COHORT)
    stack = [("r", counts)] if counts else []
    while stack:
        path, node_counts = stack.pop()
        node, label_counts = nodes.pop(path), merge_label_counts(node_counts.values())
        assert node.n_rows == label_counts.total()
        assert node.gini == pytest.approx(
            float(weighted_gini_impurity(label_counts) / label_counts.total())
        )
        assert label_counts[node.predicted_class] == max(label_counts.values())
        if node.split_code is None:
            assert count_tree_correct(
                node_counts, equality_tests, 6 - len(path)
            ) == max(label_counts.values())
            continue
        split_counts = node_counts.pop(node.split_code)
        assert all(
            gini_gain(label_counts, split_counts) >= gini_gain(label_counts, other)
            for other in node_counts.values()
        )
        stack += [
            (path + "y", {node.split_code: split_counts}),
            (path + "n", node_counts),
        ]
    assert not nodes


def test_depth_sweep_matches_brute_force_trees(spark, catalogue):
    counts = count_labels_by_feature(catalogue.rows(f"FROM {sql.PAIRS}"))
    n = merge_label_counts(counts.values()).total()
    correct_by_depth = {
        depth: count_tree_correct(counts, equality_tests, depth)
        for depth in models.SWEEP_DEPTHS
    }
    assert_rows_equal(
        models.tree_depth_sweep(spark, catalogue.folder),
        [
            (d, n, n_correct, n_correct / n if n else None, count_max_correct(counts))
            for d, n_correct in correct_by_depth.items()
        ],
    )


def test_error_causes_account_for_every_held_out_row(spark, catalogue):
    rows = features.split_train_test(spark, catalogue.folder).dropna().collect()
    train_counts = count_labels_by_feature(
        (row.substance_code, row.class_id, row.side == "train") for row in rows
    )
    default_leaf = dict(sorted(train_counts.items()))
    for _ in range(min(5, len(train_counts) - 1)):
        label_counts = merge_label_counts(default_leaf.values())
        del default_leaf[
            max(
                default_leaf,
                key=lambda code: gini_gain(label_counts, default_leaf[code]),
            )
        ]
    default_class = majority_label(merge_label_counts(default_leaf.values()))
    outcomes = defaultdict(list)
    for _, _, code, class_id, split in rows:
        majority_class = majority_label(train_counts.get(code, {}))
        predicted = (
            default_class
            if code in default_leaf or majority_class is None
            else majority_class
        )
        cause = (
            "unseen"
            if majority_class is None
            else "too_shallow" if majority_class == class_id else "ambiguous"
        )
        if split == "test":
            outcomes["correct" if predicted == class_id else cause].append(code)
    assert_rows_equal(
        models.tree_error_causes(spark, catalogue.folder),
        [(outcome, len(codes), len(set(codes))) for outcome, codes in outcomes.items()],
    )


def test_numeric_tree_predicts_majority_class_per_range(spark, catalogue):
    rows = sorted(models.tree_numeric_feature(spark, catalogue.folder).collect())
    counts = count_labels_by_feature(catalogue.rows(f"FROM {sql.PAIRS}"))
    n = merge_label_counts(counts.values()).total()
    assert count_labels_by_feature(row[:3] for row in rows) == counts
    assert_share(sum(row.train_rows for row in rows), n)
    runs = [
        (label, list(run))
        for label, run in groupby(rows, lambda row: row.predicted_class)
    ]
    assert len(runs) <= 32
    for label, run in runs:
        label_counts = merge_label_counts(
            Counter({row.class_id: row.train_rows}) for row in run
        )
        assert label_counts[label] == max(label_counts.values())

    codes = sorted(
        code for code, labels in counts.items() for _ in range(labels.total())
    )
    thresholds = {codes[-(-step * n // 32) - 1] for step in range(1, 32) if n}
    reference_correct = count_tree_correct(
        counts,
        lambda node_counts: ({c for c in node_counts if c <= t} for t in thresholds),
        5,
    )
    n_correct = sum(row.n_rows for row in rows if row.class_id == row.predicted_class)
    assert n_correct >= 0.9 * reference_correct - 2 * sqrt(n)


def test_multi_feature_tree_resolves_ambiguous_substances(spark, catalogue):
    rows = models.tree_multi_feature(spark, catalogue.folder).collect()
    counts = count_labels_by_feature(
        catalogue.rows(
            f"""SELECT (substance_code, form), class_id, count(*) FROM labelled_packs
            WHERE {sql.IN_WORKING_COHORT} GROUP BY ALL"""
        )
    )
    n = merge_label_counts(counts.values()).total()
    assert {row[:2]: row.n_rows for row in rows} == {
        key: c.total() for key, c in counts.items()
    }
    assert all(row.n_rows == row.train_rows + row.test_rows for row in rows)
    assert_share(sum(row.train_rows for row in rows), n)
    assert sum(
        row.train_correct + row.test_correct for row in rows
    ) >= count_max_correct(counts) - sqrt(n)


def count_exhaustive_tree_correct(
    vectors: np.ndarray, one_hot: np.ndarray, depth: int
) -> int:
    """Count the points correctly classified by a Gini tree that considers every threshold."""
    label_counts = one_hot.sum(0)
    best_gain = 1e-9
    best_mask = None
    for column in vectors.T if depth else ():
        order = np.argsort(column)
        split_indices = np.flatnonzero(np.diff(column[order]))
        left_counts = one_hot[order].cumsum(0)[split_indices]
        purity = sum(
            (counts**2).sum(1) / counts.sum(1)
            for counts in (left_counts, label_counts - left_counts)
        )
        gains = purity - (label_counts**2).sum() / label_counts.sum()
        if len(split_indices) and gains.max() > best_gain:
            best_gain = gains.max()
            best_mask = column <= column[order][split_indices[gains.argmax()]]
    if best_mask is None:
        return label_counts.max()
    child_masks = (best_mask, ~best_mask)
    return sum(
        count_exhaustive_tree_correct(vectors[m], one_hot[m], depth - 1)
        for m in child_masks
    )


def test_tree_from_libsvm_accuracy_is_close_to_exhaustive_tree(spark, catalogue):
    rows = models.tree_from_libsvm(spark, catalogue.folder).collect()
    points = catalogue.rows(f"FROM {POINTS}")
    assert {row.label: row.n_points for row in rows} == Counter(
        label for label, _ in points
    )
    assert all(row.n_points == row.train_points + row.test_points for row in rows)
    assert_share(sum(row.train_points for row in rows), len(points))
    if points:
        vectors = np.zeros((len(points), 64))
        for row_index, (_, entries) in enumerate(points):
            for entry in entries:
                vectors[row_index, int(entry["index"]) - 1] = entry["value"]
        one_hot = np.array(
            [[label == row.label for row in rows] for label, _ in points], int
        )
        lower_bound = 0.9 * count_exhaustive_tree_correct(
            vectors, one_hot, 5
        ) - 2 * sqrt(len(points))
        assert sum(row.train_correct + row.test_correct for row in rows) >= lower_bound


def test_substance_set_classifier_predicts_majority_training_class(spark, catalogue):
    rows = models.classify_by_substance_set(spark, catalogue.folder).collect()
    substance_sets = defaultdict(frozenset)
    for pack, code in catalogue.rows("SELECT cip7, substance_code FROM labelled_packs"):
        substance_sets[pack] |= {code} - {None}
    examples = catalogue.rows("SELECT DISTINCT cip7, class_id FROM labelled_packs")
    assert_rows_equal(
        (row[:3] for row in rows),
        ((*example, len(substance_sets[example[0]])) for example in examples),
    )
    pack_splits = {(row.cip7, row.side) for row in rows}
    assert len(pack_splits) == len(substance_sets)
    assert_share(sum(split == "train" for _, split in pack_splits), len(substance_sets))

    train_counts = count_labels_by_feature(
        (substance_sets[row.cip7], row.class_id, row.side == "train") for row in rows
    )
    predictions = {(substance_sets[row.cip7], row.predicted_class) for row in rows}
    assert len(predictions) == len(set(substance_sets.values()))
    classes = merge_label_counts(train_counts.values())
    for substances, predicted in predictions:
        assert predicted in classes
        if label_counts := train_counts.get(substances):
            assert predicted == majority_label(label_counts)


def test_held_out_labels_do_not_leak_into_substance_set_classifier(
    spark, awkward, tmp_path
):
    before = models.classify_by_substance_set(spark, awkward.folder).collect()
    held_out = {row.cip7 for row in before if row.side == "test"}
    relabelled_rows = [
        (pack, 12345 if pack in held_out else class_id, *other_fields)
        for pack, class_id, *other_fields in catalogues.generate_edge_case_rows()[
            "labelled_packs"
        ]
    ]
    relabelled_catalogue = catalogues.write(tmp_path, labelled_packs=relabelled_rows)
    after = models.classify_by_substance_set(
        spark, relabelled_catalogue.folder
    ).collect()
    assert {(r.cip7, r.predicted_class) for r in after} == {
        (r.cip7, r.predicted_class) for r in before
    }


@pytest.mark.parametrize("draw", [0.9, 0.1], ids=["train", "test"])
def test_models_handle_single_row_in_either_split(spark, tmp_path, monkeypatch, draw):
    monkeypatch.setattr(splits, "_draw", lambda *_: lit(draw))
    single_row_catalogue = catalogues.write(
        tmp_path, labelled_packs=[(1, 117, 1, 2202, "gel")], svm_lines=[(1, "7 1:1")]
    )
    (row,) = models.classify_cohort(spark, single_row_catalogue.folder).collect()
    assert row.predicted_class == (117 if row.train_rows else None)
    assert (row.train_rows, row.test_accuracy) == ((1, None) if draw > 0.3 else (0, 0))
    (row,) = models.tree_numeric_feature(spark, single_row_catalogue.folder).collect()
    assert row.predicted_class == (117 if row.train_rows else None)
    (row,) = models.tree_multi_feature(spark, single_row_catalogue.folder).collect()
    assert (row.train_correct, row.test_correct) == (row.train_rows, 0)
    (row,) = models.tree_from_libsvm(spark, single_row_catalogue.folder).collect()
    assert (row.train_correct, row.test_correct) == (row.train_points, 0)


def test_saved_tree_distinguishes_null_empty_and_unseen_categories(spark, tmp_path):
    train_df = spark.createDataFrame(
        [(None, "a", 5), ("", "b", 4), ("null", "c", 3), ("l'x", "d", 2)],
        "form string, kind string, n_rows long",
    )
    spec = TreeSpec("kind", categorical=("form",))
    load_or_fit_tree(train_df, spec, f"{tmp_path}/model")
    model = load_or_fit_tree(train_df.limit(0), spec, f"{tmp_path}/model")
    forms_df = train_df.select("form").union(spark.range(1).select(lit("new")))
    expected = [*train_df.select("form", "kind").collect(), ("new", None)]
    assert_rows_equal(predict(model, forms_df, known_only=True), expected)
    split_nodes_df = (
        describe_tree(spark, model)
        .filter("split_feature = 'form'")
        .orderBy("node_path")
    )
    assert [json.loads(node.categories) for node in split_nodes_df.collect()] == [
        [None],
        [""],
        ["null"],
    ]


def test_rejects_saved_model_from_different_cohort(spark, generated, tmp_path):
    models.score_unclassified_packs(
        spark, generated.folder, str(tmp_path), COHORTS["q6"]
    )
    with pytest.raises(ValueError, match="not of"):
        models.score_unclassified_packs(spark, generated.folder, str(tmp_path))
    with pytest.raises(FileExistsError):
        steps.fit_classifier(spark, generated.folder, str(tmp_path))


def test_fit_handles_high_cardinality_forms(spark, tmp_path):
    rows = [
        (n, (117, 372)[n % 2], n, (2202, 2092)[n % 2], f"form {n}")
        for n in range(150_000)
    ]
    result_df = models.tree_multi_feature(
        spark, catalogues.write(tmp_path, labelled_packs=rows).folder
    )
    assert tuple(
        result_df.selectExpr("count(*)", "sum(train_correct + test_correct)").first()
    ) == (
        150_000,
        150_000,
    )


def test_fit_handles_high_cardinality_labels(spark):
    rare_labels_df = spark.range(120_000).selectExpr(
        "id % 4 AS code", "id + 9 AS kind", "1L AS n_rows"
    )
    train_df = rare_labels_df.union(spark.range(4).selectExpr("id", "id", "50000L"))
    model = fit_tree(train_df, TreeSpec("kind", numeric=("code",), max_depth=3))
    assert_rows_equal(
        predict(model, spark.range(4).toDF("code")), zip(range(4), range(4))
    )
    assert decision_list.greedy_split_order(train_df, "code", "kind", 2) == [0, 1]


@pytest.mark.parametrize("substances", [(2202,), WORKING_COHORT.substances])
def test_multi_feature_tree_distinguishes_many_predictive_forms(
    spark, tmp_path, substances
):
    rng = random.Random(7)
    class_by_features = {
        (substance, f"form {n}"): rng.choice(WORKING_COHORT.classes)
        for substance in substances
        for n in range(30)
    }
    feature_pairs = rng.choices(list(class_by_features), k=6000)
    rows = [
        (n, class_by_features[pair], n, *pair) for n, pair in enumerate(feature_pairs)
    ]
    result_df = models.tree_multi_feature(
        spark, catalogues.write(tmp_path, labelled_packs=rows).folder
    )
    assert (
        sum(row.train_correct + row.test_correct for row in result_df.collect()) == 6000
    )


def test_split_order_is_independent_of_shortlist_size(spark, generated, monkeypatch):
    pairs = generated.rows(f"FROM {sql.PAIRS}")
    counts_df = spark.createDataFrame(pairs, "code long, kind long, n_rows long")
    expected = decision_list.greedy_split_order(counts_df, "code", "kind", 4)
    monkeypatch.setattr(decision_list, "SHORTLIST", 1)
    assert decision_list.greedy_split_order(counts_df, "code", "kind", 4) == expected


def test_class_probabilities_match_leaf_training_distribution(
    spark, catalogue, tmp_path
):
    rows = models.class_probabilities(spark, catalogue.folder, str(tmp_path)).collect()
    cohort_sql = f"FROM labelled_packs WHERE {sql.IN_WORKING_COHORT}"
    cohort_rows = catalogue.rows(f"SELECT cip7, substance_code, class_id {cohort_sql}")
    assert_rows_equal((row[:3] for row in rows), cohort_rows)
    assert_share(sum(row.side == "train" for row in rows), len(rows))
    counts_by_leaf = count_labels_by_feature(
        (row.leaf_id, row.class_id, row.side == "train") for row in rows
    )
    counts_by_substance = count_labels_by_feature(
        (row.substance_code, row.class_id, row.side == "train") for row in rows
    )
    assert len({(row.substance_code, row.leaf_id) for row in rows}) == len(
        {r[1] for r in rows}
    )
    for row in rows:
        leaf_counts, substance_counts = counts_by_leaf[
            row.leaf_id
        ], counts_by_substance.get(row.substance_code)
        assert row.predicted_probability == pytest.approx(
            max(leaf_counts.values()) / leaf_counts.total()
        )
        assert row.true_probability == pytest.approx(
            leaf_counts[row.class_id] / leaf_counts.total()
        )
        assert substance_counts is None or substance_counts[row.predicted_class] == max(
            substance_counts.values()
        )
    for row in (
        spark.read.parquet(f"{tmp_path}/scored").dropDuplicates(["leaf_id"]).collect()
    ):
        leaf_counts = counts_by_leaf[str(row.leaf_id)]
        expected = {
            label: leaf_counts[label] / leaf_counts.total()
            for label in merge_label_counts(counts_by_leaf.values())
        }
        assert row.probabilities == pytest.approx(expected)


def test_reported_split_conditions_reproduce_node_statistics(spark, catalogue):
    nodes = {
        row[:2]: row for row in models.inspect_trees(spark, catalogue.folder).collect()
    }
    columns = ("substance_code", "form", "institutional", "final_price")
    select_sql = (
        f"SELECT class_id, {', '.join(columns[:3])}, coalesce(final_price, 0)::DOUBLE"
    )

    def load_examples(condition: str) -> list[tuple]:
        rows = catalogue.rows(f"{select_sql} FROM labelled_packs WHERE {condition}")
        return [(label, dict(zip(columns, values))) for label, *values in rows]

    points = [
        (
            label,
            defaultdict(
                float, {str(int(entry["index"])): entry["value"] for entry in entries}
            ),
        )
        for label, entries in catalogue.rows(f"FROM {POINTS}")
    ]
    stack = [
        ("tree_numeric_feature", "r", load_examples("substance_code IS NOT NULL")),
        ("tree_multi_feature", "r", load_examples(sql.IN_WORKING_COHORT)),
        ("tree_from_libsvm", "r", points),
    ]
    while stack:
        model_name, path, node_examples = stack.pop()
        if not node_examples:
            continue
        node = nodes.pop((model_name, path))
        label_counts = Counter(label for label, _ in node_examples)
        assert node.n_rows == len(node_examples)
        assert node.gini == pytest.approx(
            float(weighted_gini_impurity(label_counts) / len(node_examples))
        )
        assert label_counts[node.predicted_label] == max(label_counts.values())
        if node.feature_name is None:
            assert node.threshold is None and node.categories is None
            continue
        categories, children = json.loads(node.categories or "null"), {"y": [], "n": []}
        for example in node_examples:
            value = example[1][node.feature_name]
            matches = (
                value <= node.threshold if categories is None else value in categories
            )
            children["y" if matches else "n"].append(example)
        stack += [
            (model_name, path + branch, examples)
            for branch, examples in children.items()
        ]
    assert not nodes


def test_tree_fit_uses_only_training_split(spark, generated):
    root = steps.tree_fit(spark, generated.folder).filter("node_path = 'r'").first()
    scored_rows = models.classify_cohort(spark, generated.folder).collect()
    assert root.n_rows == sum(row.train_rows for row in scored_rows)


def test_assembled_vectors_have_one_slot_per_category(spark, generated):
    cohort_sql = f"FROM labelled_packs WHERE {sql.IN_WORKING_COHORT}"
    n_categories = sum(
        len(generated.rows(f"SELECT DISTINCT {column} {cohort_sql}"))
        for column in ("substance_code", "form", "institutional")
    )
    slots = steps.assemble_features(spark, generated.folder).collect()
    assert {row.slot for row in slots} == set(range(n_categories + 1))
    assert_rows_equal(
        ((*row[:3], row.slot_value) for row in slots if row.slot < n_categories),
        generated.rows(f"SELECT cip7, substance_code, class_id, 1 {cohort_sql}") * 3,
    )
    assert_rows_equal(
        ((*row[:3], row.slot_value) for row in slots if row.slot == n_categories),
        generated.rows(f"""SELECT cip7, substance_code, class_id, final_price::DOUBLE
            {cohort_sql} AND final_price <> 0"""),
    )
