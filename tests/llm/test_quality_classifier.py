from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pharmaloom.llm import queries
from pharmaloom.llm.quality_classifier import (
    FactorisationMachine,
    Features,
    QualityModelSpec,
    fit_quality_model,
    score_quality,
)
from pharmaloom.operators.frames import literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    make_texts_df,
)

FEATURES = Features(
    np.array([0, 3, 4, 8]), np.array([0, 2, 5, 1, 0, 1, 2, 7]), np.arange(1, 9) / 8
)


@pytest.fixture
def machine() -> FactorisationMachine:
    model = FactorisationMachine(
        QualityModelSpec(n_word_buckets=1, n_metadata_buckets=1, penalty=0)
    )
    rng = np.random.default_rng(6)
    model.bias, model.weights, model.factors = (
        rng.normal(0, 0.5, param.shape)
        for param in (model.bias, model.weights, model.factors)
    )
    return model


def test_logits_match_explicit_pairwise_interactions(machine):
    for row_idx, logit in enumerate(machine.logits(FEATURES)):
        row_features = list(zip(*FEATURES.take(np.array([row_idx]))[1:]))
        linear_term = sum(machine.weights[i] * x for i, x in row_features)
        interaction_term = sum(
            machine.factors[:, i] @ machine.factors[:, j] * x * y
            for (i, x), (j, y) in combinations(row_features, 2)
        )
        assert logit == pytest.approx(machine.bias[0] + linear_term + interaction_term)


def test_gradients_match_finite_differences(machine):
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss() -> float:
        return np.logaddexp(0, machine.logits(FEATURES) * (1 - 2 * labels)).mean()

    parameters = (machine.bias, machine.weights, machine.factors)
    for param, grad in zip(
        parameters, machine.gradients(FEATURES, labels), strict=True
    ):
        for idx in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[idx] += 1e-7
            assert grad[idx] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-4
            )


def test_learns_interactions_between_words_and_metadata(spark):
    positive_pairs = {("import", "code"), ("dear", "mail")}
    cases = [*product(["import", "dear"], ["code", "mail"])] * 200
    rows = [
        (n, f"{generate_text(n, 6)} {pair[0]}", pair[1], pair in positive_pairs)
        for n, pair in enumerate(cases)
    ]
    docs = literal_table(
        spark, rows, "doc_id bigint, text string, kind string, quality boolean"
    )
    model = fit_quality_model(
        docs, docs.filter("doc_id < 600"), QualityModelSpec(metadata=("kind",))
    )
    held_out = score_quality(docs.filter("doc_id >= 600"), model).collect()
    assert sum(row.predicted == row.quality for row in held_out) >= 190


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    docs = make_texts_df(spark, [generate_text(n, 10) for n in range(100)])
    labels = spark.range(-100, 100).selectExpr("id AS doc_id", "pmod(id, 2) AS quality")
    samples = []
    monkeypatch.setattr(
        FactorisationMachine, "fit", lambda _, features, y: samples.append(features)
    )
    for input_df in (docs, docs.union(docs).repartition(7)):
        fit_quality_model(input_df, labels, QualityModelSpec(max_examples=30))
    assert len(samples[0].offsets) == 31 and all(map(np.array_equal, *samples))


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_texts_df(spark, EDGE_CASE_TEXTS)
    model = fit_quality_model(docs, docs.select("doc_id", lit(None).alias("quality")))
    assert set(collect_sorted_by_id(score_quality(docs, model), "score")) == {0.5}


def test_predicts_held_out_labels_without_leakage(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    docs = queries.read_documents(spark, corpus_dir)
    labels = queries.read_labels(spark, corpus_dir)
    rows = sorted(queries.quality_scores(spark, corpus_dir).collect())
    true_labels = dict(labels.select("doc_id", "quality").collect())
    for label in (0, 1):
        class_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert (
            sum(row.predicted == label for row in class_rows)
            >= 0.95 * len(class_rows)
            > 0
        )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    flipped_labels = labels.withColumn(
        "quality", F.abs(queries.is_held_out().cast("int") - col("quality"))
    )
    assert collect_sorted_by_id(
        queries.with_quality_scores(docs, flipped_labels), "score"
    ) == [row.score for row in rows]
