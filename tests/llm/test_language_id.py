import numpy as np
import pytest

from pharmaloom.llm import queries
from pharmaloom.llm.language_id import (
    ByteNetwork,
    NetworkSpec,
    fit_language_model,
    identify_language,
)
from pharmaloom.llm.training import softmax
from pharmaloom.operators.frames import literal_table
from tests.llm.corpora import collect_sorted_by_id, generate_text, make_texts_df


def reference_probabilities(network: ByteNetwork, windows: np.ndarray) -> np.ndarray:
    """Compute class probabilities by naively convolving each filter with one-hot encoded bytes."""
    pooled = [
        [
            max(
                (
                    np.eye(256)[window[offset : offset + len(kernel)]]
                    * kernel[:, :, filter_idx]
                ).sum()
                for offset in range(len(window) - len(kernel) + 1)
            )
            for kernel in network.filters
            for filter_idx in range(network.spec.n_filters)
        ]
        for window in windows
    ]
    return softmax(np.maximum(pooled, 0) @ network.weights + network.bias)


def test_gradients_match_finite_differences_of_reference_convolution():
    network = ByteNetwork(
        ["a", "b", "c"], NetworkSpec(widths=(1, 3), n_filters=2, window=6)
    )
    network.filters = [kernel.astype(float) for kernel in network.filters]
    network.weights, network.bias = network.weights.astype(float), network.bias.astype(
        float
    )
    windows = np.random.default_rng(7).integers(4, size=(3, 6))
    labels = np.array([0, 2, 1])

    def compute_loss() -> float:
        return -np.log(
            reference_probabilities(network, windows)[range(3), labels]
        ).mean()

    parameters = (network.bias, network.weights, *network.filters)
    for param, grad in zip(parameters, network.gradients(windows, labels), strict=True):
        for idx in np.ndindex(tuple(min(size, 4) for size in param.shape)):
            base_loss = compute_loss()
            param[idx] += 1e-7
            assert grad[idx] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-4
            )


@pytest.fixture(scope="module")
def network(spark) -> ByteNetwork:
    """Fit a model on data where Russian is so rare that an unstratified sample would miss it."""
    languages = ["en"] * 3000 + ["de"] * 300 + ["ru"] * 5
    rows = [
        (generate_text(seed, 40, lang), lang) for seed, lang in enumerate(languages)
    ]
    rows += [(None, "xx"), ("12 34", "xx"), ("unlabelled", None)]
    train_df = literal_table(spark, rows, "text string, lang string")
    return fit_language_model(train_df, NetworkSpec(max_examples=60, n_steps=150))


def test_learns_rare_languages_and_scores_full_text(spark, network):
    assert network.languages == ["de", "en", "ru"]
    mostly_german = (
        generate_text(-1, 20_000, "en") + " " + generate_text(-2, 60_000, "de")
    )
    texts = [
        *(generate_text(9999, 30, lang) for lang in network.languages),
        mostly_german,
    ]
    rows = sorted(identify_language(make_texts_df(spark, texts), network).collect())
    assert [row.lang_pred for row in rows] == ["de", "en", "ru", "de"]
    assert min(row.score for row in rows[:3]) > 0.9 > rows[3].score > 0.6


def test_texts_without_letters_are_undetermined(spark, network):
    rows = sorted(
        identify_language(
            make_texts_df(spark, [None, "", " 12 💊!", "й"]), network
        ).collect()
    )
    assert [row[2:] for row in rows[:3]] == [("und", 0.0)] * 3 and rows[
        3
    ].lang_pred != "und"


def test_model_without_training_examples_predicts_undetermined(spark):
    docs = make_texts_df(spark, ["some words"]).selectExpr(
        "*", "CAST(NULL AS STRING) AS lang"
    )
    assert collect_sorted_by_id(
        identify_language(docs, fit_language_model(docs)), "lang_pred"
    ) == ["und"]


def test_predicts_language_of_held_out_documents(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    true_labels = dict(
        queries.read_documents(spark, corpus_dir).select("doc_id", "lang").collect()
    )
    rows = queries.document_languages(spark, corpus_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(true_labels) and 0.3 < len(held_out) / len(rows) < 0.37
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.99 * len(held_out)


def test_learns_language_from_few_heavily_duplicated_texts(spark):
    rows = [(generate_text(seed, 40), "en", 1) for seed in range(200)]
    rows += [(generate_text(seed, 40, "ru"), "ru", 20_000) for seed in range(3)]
    counts_df = literal_table(spark, rows, "text string, lang string, n_copies int")
    train_df = counts_df.selectExpr("text", "lang", "explode(sequence(1, n_copies))")
    network = fit_language_model(train_df, NetworkSpec(max_examples=60, n_steps=150))
    test_df = make_texts_df(spark, [generate_text(500), generate_text(500, lang="ru")])
    assert collect_sorted_by_id(identify_language(test_df, network), "lang_pred") == [
        "en",
        "ru",
    ]
