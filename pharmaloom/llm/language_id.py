"""Language identification with a small byte-level convolutional neural network.

Filters of several widths are convolved over a window of UTF-8 bytes. Their activations are
max-pooled and fed to a softmax over languages (Kim, 2014). The input is one-hot encoded, so a
convolution reduces to summing one table row per byte, and no tokenizer or vocabulary is needed.

The network is trained on a bounded sample of labelled texts. Inference splits each text into
fixed-length windows, scores them in batches and averages the scores, in one pass without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    substring,
    xxhash64,
)

from pharmaloom.llm.batches import with_arrow_columns
from pharmaloom.llm.columns import hash_to_unit_interval, sanitize_text
from pharmaloom.llm.training import Adam, softmax
from pharmaloom.llm.words import text_bytes

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

# Pads a window past the end of its text. This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class NetworkSpec:
    """Network architecture and training hyperparameters.

    The network has ``n_filters`` filters for each of ``widths`` and an input of ``window`` bytes.
    Training runs in one process on at most ``max_examples`` texts, sampled by hash and balanced
    across languages, using an excerpt of up to ``excerpt_chars`` characters from each.
    """

    widths: Sequence[int] = (2, 3, 4)
    n_filters: int = 16
    window: int = 128
    max_examples: int = 8000
    excerpt_chars: int = 1024
    n_steps: int = 400
    batch_size: int = 64
    rate: float = 0.03
    seed: int = 0


class ByteNetwork:
    """Byte-level CNN. ``filters`` holds one kernel per width, shaped (width, 256, n_filters)."""

    def __init__(self, languages: Sequence[str], spec: NetworkSpec):
        self.languages, self.spec = list(languages), spec
        rng = np.random.default_rng(spec.seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        self.filters = [
            init_weights(width, 256, spec.n_filters) for width in spec.widths
        ]
        self.weights = init_weights(len(spec.widths) * spec.n_filters, len(languages))
        self.bias = np.zeros(len(languages), np.float32)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities as a byte-weighted mean over its windows."""
        data, offsets = text_bytes(texts)
        n_windows = -(-np.diff(offsets) // self.spec.window)
        rows = np.repeat(np.arange(len(texts)), n_windows)
        window_idx = np.arange(len(rows)) - (np.cumsum(n_windows) - n_windows)[rows]
        starts = offsets[rows] + window_idx * self.spec.window
        sizes = np.minimum(offsets[rows + 1] - starts, self.spec.window)
        windows = self._windows(self._padded(data), starts, sizes)
        pooled = np.empty((len(rows), len(self.weights)), np.float32)
        for batch_start in range(0, len(rows), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            pooled[batch] = _max_pool(self._responses(windows[batch]))
        totals = np.zeros((len(texts), len(self.languages)))
        np.add.at(totals, rows, softmax(self._logits(pooled)) * sizes[:, None])
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)

    def fit(self, texts: pa.Array, labels: np.ndarray) -> None:
        """Minimise cross-entropy on random windows of ``texts``, which must all be non-empty."""
        spec = self.spec
        rng = np.random.default_rng(self.spec.seed)
        data, offsets = text_bytes(texts)
        data = self._padded(data)
        lengths = np.diff(offsets)
        optimiser = Adam(
            [self.bias, self.weights, *self.filters], spec.rate, spec.n_steps
        )
        for _ in range(spec.n_steps):
            rows = rng.integers(len(labels), size=spec.batch_size)
            # Truncate half of the windows to simulate short texts.
            target_sizes = rng.integers(1, 2 * spec.window, spec.batch_size).clip(
                max=spec.window
            )
            sizes = np.minimum(target_sizes, lengths[rows])
            starts = offsets[rows] + rng.integers(lengths[rows] - sizes + 1)
            optimiser.step(
                self.gradients(self._windows(data, starts, sizes), labels[rows])
            )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean loss for the bias, weights and each width's filters."""
        feature_maps = self._responses(windows)
        pooled = _max_pool(feature_maps)
        logit_grads = (
            softmax(self._logits(pooled)) - np.eye(len(self.languages))[labels]
        ) / len(labels)
        grads = [
            logit_grads.sum(axis=0),
            np.einsum("wf,wl->fl", np.maximum(pooled, 0), logit_grads),
        ]
        pooled_grads = np.einsum("wl,fl->wf", logit_grads, self.weights) * (pooled > 0)
        for kernel, feature_map, pooled_grad in zip(
            self.filters, feature_maps, np.hsplit(pooled_grads, len(feature_maps))
        ):
            # Max pooling routes the gradient only to the bytes at each filter's argmax.
            offsets = np.arange(len(kernel))[:, None, None]
            argmax_bytes = windows[
                np.arange(len(windows))[:, None], feature_map.argmax(axis=0) + offsets
            ]
            grads.append(np.zeros_like(kernel))
            np.add.at(
                grads[-1],
                (offsets, argmax_bytes, np.arange(self.spec.n_filters)),
                pooled_grad,
            )
        return grads

    def _padded(self, data: np.ndarray) -> np.ndarray:
        return np.append(data, np.full(self.spec.window, _PADDING, np.uint8))

    def _windows(
        self, padded: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        windows = sliding_window_view(padded, self.spec.window)[starts]
        windows[np.arange(self.spec.window) >= sizes[:, None]] = _PADDING
        return windows

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per filter width, shaped (n_positions, n_windows, n_filters)."""
        by_position = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for kernel in self.filters:
            n_positions = self.spec.window - len(kernel) + 1
            feature_map = kernel[0].take(by_position[:n_positions], axis=0)
            for offset in range(1, len(kernel)):
                feature_map += kernel[offset].take(
                    by_position[offset : offset + n_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def _logits(self, pooled: np.ndarray) -> np.ndarray:
        return np.einsum("wf,fl->wl", np.maximum(pooled, 0), self.weights) + self.bias


def _max_pool(feature_maps: list[np.ndarray]) -> np.ndarray:
    return np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])


def fit_language_model(
    examples: DataFrame,
    spec: NetworkSpec = NetworkSpec(),
    label: str = "lang",
    text: str = "text",
) -> ByteNetwork:
    """Train a network on deduplicated texts that have a ``label`` and at least one letter."""
    valid_examples = examples.filter(
        col(label).isNotNull() & col(text).rlike(LETTER_PATTERN)
    ).select(col(label).cast("string").alias("language"), col(text).alias("text"))
    text_hash = xxhash64(lit(spec.seed), "text")
    counts_df = valid_examples.groupBy("language").agg(approx_count_distinct(text_hash))
    counts = dict(counts_df.limit(spec.max_examples + 1).collect())
    if len(counts) > spec.max_examples:
        raise ValueError(
            f"{label} has more values than max_examples, which is {spec.max_examples}"
        )
    if not counts:
        return ByteNetwork([], spec)
    n_texts = map_from_arrays(lit(list(counts)), lit(list(counts.values())))
    n_starts = greatest(length("text") - spec.excerpt_chars + 1, lit(1))
    excerpt = substring(
        "text", pmod(text_hash, n_starts).cast("int") + 1, spec.excerpt_chars
    )
    # "turn" approximates a random rank within each language, so sorting on it samples round-robin.
    sample = (
        valid_examples.withColumn(
            "turn", hash_to_unit_interval(text_hash) * n_texts[col("language")]
        )
        .filter(col("turn") < spec.max_examples)
        .select("turn", "language", sanitize_text(excerpt).alias("excerpt"))
        .distinct()
        .orderBy("turn", "language")
        .limit(spec.max_examples)
        .toArrow()
    )
    languages, labels = np.unique(sample["language"].to_numpy(), return_inverse=True)
    network = ByteNetwork(languages, spec)
    if sample.num_rows:
        network.fit(pc.ascii_lower(sample["excerpt"].combine_chunks()), labels)
    return network


def identify_language(
    docs: DataFrame, network: ByteNetwork, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the predicted language of the full text, and its probability ``score``.

    Texts with no letters, including null and empty ones, get ``und`` with a score of 0, as do all
    texts if the network had no training data. Ties go to the language that sorts first.
    """

    def predict(texts: pa.Array, has_letter: pa.Array) -> list[np.ndarray]:
        probabilities = network.probabilities(pc.ascii_lower(texts))
        probabilities *= has_letter.to_numpy(zero_copy_only=False)[:, None]
        scores = np.column_stack([np.zeros(len(texts)), probabilities])
        labels = np.array([UNDETERMINED, *network.languages], object)
        return [labels[scores.argmax(axis=1)], scores.max(axis=1)]

    has_letter = coalesce(col(text).rlike(LETTER_PATTERN), lit(False))
    return with_arrow_columns(
        docs, predict, "lang_pred string, score double", sanitize_text(text), has_letter
    )
