"""Document quality scoring with a factorisation machine (Rendle, 2010).

A document's features are its hashed words, structural statistics and hashed metadata. Each feature
has a weight and a low-rank latent vector. Pairwise interactions are dot products of these vectors,
so the model can learn that symbols are fine alongside some words but signal junk alongside others.
The sum over all pairs is half the difference between the square of a sum and a sum of squares, so
it is computed in time linear in the number of features.

The model is fitted on a bounded sample of labelled documents. Scoring is a single pass over all
documents without a shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from pharmaloom.llm.batches import with_arrow_columns
from pharmaloom.llm.columns import sanitize_text
from pharmaloom.llm.structure import (
    SYMBOLS,
    ByteCounts,
    count_lines,
    count_repeated_words,
)
from pharmaloom.llm.training import Adam, sigmoid
from pharmaloom.llm.words import Terms, runs, split_words

# Each class yields one feature, based on the fraction of a text's bytes that belong to it.
BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode(),
    string.digits.encode(),
    SYMBOLS,
    b".,;:",
    b"!?",
    b"\n",
    bytes(range(128, 256)),
)
N_STATISTICS = len(BYTE_CLASSES) + 7


@dataclass(frozen=True)
class QualityModelSpec:
    """Model dimensions and training hyperparameters.

    ``metadata`` lists document columns to use as categorical features; null is its own category.
    At most ``max_examples`` labelled documents are sampled by a hash of their id. Training runs in
    a single process, and each document takes 8 bytes per distinct word, up to ``n_word_buckets``.
    """

    metadata: Sequence[str] = ()
    n_word_buckets: int = 1 << 15
    n_metadata_buckets: int = 1 << 10
    rank: int = 8
    max_examples: int = 8000
    n_steps: int = 300
    batch_size: int = 64
    rate: float = 0.05
    penalty: float = 1e-4
    seed: int = 0

    @property
    def n_features(self) -> int:
        return N_STATISTICS + self.n_metadata_buckets + self.n_word_buckets


class Features(NamedTuple):
    """A feature matrix in compressed sparse row (CSR) format. Rows are never empty."""

    offsets: np.ndarray
    indexes: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "Features":
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        offsets = np.append(0, np.cumsum(sizes))
        entries = np.arange(offsets[-1]) + np.repeat(
            self.offsets[rows] - offsets[:-1], sizes
        )
        return Features(offsets, self.indexes[entries], self.values[entries])

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entries, self.offsets[:-1], axis=-1)


class FactorisationMachine:
    """A second-order model with a bias, linear weights and ``rank`` latent factors per feature."""

    def __init__(self, spec: QualityModelSpec):
        self.spec = spec
        self.bias = np.zeros(1, np.float32)
        self.weights = np.zeros(spec.n_features, np.float32)
        self.factors = np.zeros((spec.rank, spec.n_features), np.float32)

    def logits(self, features: Features) -> np.ndarray:
        return self._forward(features)[0]

    def fit(self, features: Features, labels: np.ndarray) -> None:
        """Minimise the L2-regularised logistic loss."""
        spec = self.spec
        rng = np.random.default_rng(self.spec.seed)
        self.factors[:] = rng.normal(0, 0.01, self.factors.shape)
        optimiser = Adam(
            [self.bias, self.weights, self.factors], spec.rate, spec.n_steps
        )
        for _ in range(spec.n_steps):
            rows = rng.integers(len(labels), size=spec.batch_size)
            optimiser.step(self.gradients(features.take(rows), labels[rows]))

    def gradients(self, features: Features, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean loss with respect to the bias, weights and factors."""
        logits, terms, sums = self._forward(features)
        errors = (sigmoid(logits) - labels) / len(labels)
        sizes = np.diff(features.offsets)
        entry_grads = np.repeat(errors, sizes) * features.values
        other_sums = np.repeat(sums, sizes, axis=1) - terms
        sum_by_feature = partial(
            np.bincount, features.indexes, minlength=self.spec.n_features
        )
        grads = np.array(
            [sum_by_feature(row) for row in (entry_grads, *(entry_grads * other_sums))],
            np.float32,
        )
        return [
            errors.sum(keepdims=True),
            grads[0] + self.spec.penalty * self.weights,
            grads[1:] + self.spec.penalty * self.factors,
        ]

    def _forward(self, features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(features.indexes, axis=1) * features.values
        sums = features.row_sums(terms)
        pairwise = 0.5 * sum(sums * sums - features.row_sums(terms * terms))
        linear = features.row_sums(
            self.weights.take(features.indexes) * features.values
        )
        return self.bias + linear + pairwise, terms, sums


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    spec: QualityModelSpec = QualityModelSpec(),
    key: str = "doc_id",
    label: str = "quality",
    text: str = "text",
) -> FactorisationMachine:
    """Fit a model on the documents whose ``key`` has a ``label`` of 0 or 1 in ``labels``.

    Null or invalid labels, and labels with no matching document, are ignored. Rows are
    deduplicated. With no training examples, the model scores every document 0.5.
    """
    target = col(label).try_cast("double")
    valid_labels = labels.filter(target.isin(0, 1)).select(
        col(key).alias("key"), target.alias("label")
    )
    examples = docs.select(
        col(key).alias("key"),
        sanitize_text(text).alias("text"),
        _metadata(spec).alias("metadata"),
    )
    sampled_labels = (
        valid_labels.distinct()
        .join(examples.select("key").distinct(), "key", "left_semi")
        .orderBy(xxhash64(lit(spec.seed), "key"), "key", "label")
        .limit(spec.max_examples)
    )
    features_df = with_arrow_columns(
        examples.join(broadcast(sampled_labels), "key").distinct(),
        partial(_feature_arrays, spec),
        "indexes array<int>, values array<float>",
        col("text"),
        col("metadata"),
    )
    sample = (
        features_df.select(
            xxhash64("text", "metadata").alias("draw"), "label", "indexes", "values"
        )
        .orderBy("draw", "label")
        .limit(spec.max_examples)
        .toArrow()
    )
    model = FactorisationMachine(spec)
    if sample.num_rows:
        indexes = sample["indexes"].combine_chunks()
        values = sample["values"].combine_chunks()
        csr_arrays = (indexes.offsets, indexes.values, values.values)
        targets = sample["label"].to_numpy().astype(np.float32)
        model.fit(Features(*(array.to_numpy() for array in csr_arrays)), targets)
    return model


def score_quality(
    docs: DataFrame,
    model: FactorisationMachine,
    text: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if >= ``threshold``, else 0).

    Long texts are not truncated. A null or empty text is scored on its metadata and its statistics,
    which are all 0. Documents with identical text and metadata get identical scores.
    """

    def score_batch(texts: pa.Array, metadata: pa.Array) -> list[np.ndarray]:
        scores = sigmoid(
            model.logits(extract_features(model.spec, texts, metadata)).astype(float)
        )
        return [scores, (scores >= threshold).astype(np.int32)]

    schema = "score double, predicted int"
    return with_arrow_columns(
        docs, score_batch, schema, sanitize_text(text), _metadata(model.spec)
    )


def extract_features(
    spec: QualityModelSpec, texts: pa.Array, metadata: pa.ListArray
) -> Features:
    """Build each text's statistics, one-hot ``metadata`` buckets and L2-normalised bag of words."""
    words = split_words(pc.ascii_lower(texts))
    buckets = (words.hashes % spec.n_word_buckets).astype(np.int64)
    row_bucket_keys = np.sort(words.rows * spec.n_word_buckets + buckets)
    run_starts, counts = runs(row_bucket_keys)
    rows, buckets = np.divmod(row_bucket_keys[run_starts], spec.n_word_buckets)
    term_freqs = counts / np.bincount(words.rows)[rows]

    metadata_buckets = metadata.flatten().to_numpy().reshape(len(texts), -1)
    fixed_indexes = [
        np.tile(np.arange(N_STATISTICS), (len(texts), 1)),
        N_STATISTICS + metadata_buckets,
    ]
    fixed_values = [
        _compute_text_statistics(texts, words, rows, term_freqs),
        np.ones(metadata_buckets.shape),
    ]
    n_fixed = N_STATISTICS + metadata_buckets.shape[1]
    word_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    insert_positions = np.repeat(word_offsets[:-1], n_fixed)
    word_indexes = N_STATISTICS + spec.n_metadata_buckets + buckets
    indexes = np.insert(
        word_indexes, insert_positions, np.hstack(fixed_indexes).ravel()
    )
    values = np.insert(
        np.sqrt(term_freqs), insert_positions, np.hstack(fixed_values).ravel()
    )
    offsets = word_offsets + n_fixed * np.arange(len(texts) + 1)
    return Features(
        offsets.astype(np.int32), indexes.astype(np.int32), values.astype(np.float32)
    )


def _compute_text_statistics(
    texts: pa.Array, words: Terms, rows: np.ndarray, term_freqs: np.ndarray
) -> np.ndarray:
    """Return ``N_STATISTICS`` features per text, each roughly in the range [0, 1].

    ``term_freqs`` holds the relative frequency of each distinct word within its text.
    """
    sum_by_text = partial(np.bincount, minlength=len(texts))
    counts = ByteCounts(texts)
    n_words = sum_by_text(words.rows)
    n_lines, n_repeated_lines = count_lines(texts)
    word_counts = (
        sum_by_text(rows),
        sum_by_text(words.rows[words.sizes <= 3]),
        sum_by_text(words.rows[words.sizes > 15]),
        count_repeated_words(words, len(texts)),
    )
    return np.column_stack(
        [
            *(
                np.sqrt(counts.of(byte_class) / np.maximum(counts.total, 1))
                for byte_class in BYTE_CLASSES
            ),
            *(count / np.maximum(n_words, 1) for count in word_counts),
            n_repeated_lines / np.maximum(n_lines, 1),
            np.sqrt(sum_by_text(rows, term_freqs * term_freqs)),
            n_words / (n_words + 50),
        ]
    )


def _feature_arrays(
    spec: QualityModelSpec, texts: pa.Array, metadata: pa.Array
) -> list[pa.Array]:
    offsets, indexes, values = extract_features(spec, texts, metadata)
    return [
        pa.ListArray.from_arrays(offsets, indexes),
        pa.ListArray.from_arrays(offsets, values),
    ]


def _metadata(spec: QualityModelSpec) -> Column:
    hashes = (xxhash64(lit(name), col(name).cast("string")) for name in spec.metadata)
    return F.array(*(pmod(value, spec.n_metadata_buckets) for value in hashes)).cast(
        "array<int>"
    )
