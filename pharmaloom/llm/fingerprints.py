"""Weighted MinHash fingerprints for estimating text similarity, using consistent weighted sampling.

Each text is a bag of terms weighted by term frequency. A sample selects a term and a quantised
level below its weight (Ioffe, 2010). The random draws depend only on the term, so two texts collide
with a probability equal to their generalised Jaccard similarity: the sum of the per-term minimum
weights divided by the sum of the per-term maximum weights.

Fingerprinting runs in a single pass without a shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, sequence, size, substring

from pharmaloom.functions.columns import ColumnOrName
from pharmaloom.llm.batches import with_arrow_columns
from pharmaloom.llm.columns import sanitize_text
from pharmaloom.llm.words import Terms, mix64, runs, split_words

SAMPLE_BYTES = 4

# Two uniform variates for each of the two gamma draws, plus one for the quantisation offset.
_UNIFORMS_PER_SAMPLE = 5


def fingerprint_documents(
    docs: DataFrame,
    n_samples: int = 64,
    term_words: int = 1,
    seed: int = 0,
    text: str = "text",
    output: str = "fingerprint",
) -> DataFrame:
    """Add the binary fingerprint column ``output``, holding ``n_samples`` four-byte samples.

    Terms are ASCII-lowercased n-grams of ``term_words`` words; shorter texts fall back to unigrams.
    Long texts are never truncated. Identical texts have identical fingerprints, and texts with no
    words (null, empty or blank) have an all-zero fingerprint.
    """
    if n_samples < 1 or term_words < 1:
        raise ValueError("n_samples and term_words must be at least 1")
    counters = np.arange(1, n_samples * _UNIFORMS_PER_SAMPLE + 1, dtype=np.uint64)
    multipliers = (mix64(mix64(counters) + seed % 2**64) | 1).reshape(n_samples, -1)
    compute = partial(_compute_fingerprints, multipliers, term_words)
    return with_arrow_columns(docs, compute, f"`{output}` binary", sanitize_text(text))


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching samples. The standard error is below 0.5/sqrt(n)."""
    starts = sequence(lit(1), length(left), lit(SAMPLE_BYTES))
    matches = F.filter(
        starts,
        lambda pos: substring(left, pos, SAMPLE_BYTES)
        == substring(right, pos, SAMPLE_BYTES),
    )
    return size(matches) * SAMPLE_BYTES / length(right)


def _compute_fingerprints(
    multipliers: np.ndarray, term_words: int, texts: pa.Array
) -> list[list[bytes]]:
    rows, terms, weights = _count_terms(split_words(pc.ascii_lower(texts)), term_words)
    # Most (term, weight) pairs repeat across texts, so deduplicate them before sampling.
    _, unique_idx, inverse_idx = np.unique(
        terms + weights.astype(np.uint64), True, True
    )
    terms = terms[unique_idx]
    log_weights = np.log(weights[unique_idx]).astype(np.float32)
    term_idx = np.arange(len(terms), dtype=np.uint64)
    text_starts, _ = runs(rows)
    samples = np.zeros((len(texts), len(multipliers)), ">u4")
    for sample_idx, sample_multipliers in enumerate(multipliers):
        level, rank = _draw(terms, log_weights, sample_multipliers)
        # Positive floats sort by bit pattern, so packing rank and index gives both min and argmin.
        packed = rank.view(np.uint32).astype(np.uint64) << 32 | term_idx
        min_idx = np.minimum.reduceat(packed.take(inverse_idx), text_starts).astype(
            np.uint32
        )
        sample = mix64(terms[min_idx] + level[min_idx].astype(np.uint64))
        samples[rows[text_starts], sample_idx] = sample >> 32
    return [[signature.tobytes() for signature in samples]]


def _count_terms(
    words: Terms, term_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and frequency of each distinct term per text, sorted by row."""
    terms = words.ngrams(term_words)
    too_short = np.bincount(words.rows)[words.rows] < term_words
    rows = np.append(terms.rows, words.rows[too_short])
    hashes = mix64(np.append(terms.hashes, words.hashes[too_short]))
    keys = hashes + rows.astype(np.uint64)
    key_order = np.argsort(keys)
    run_starts, counts = runs(keys[key_order])
    row_order = np.argsort(rows[key_order[run_starts]])
    unique_idx = key_order[run_starts[row_order]]
    return rows[unique_idx], hashes[unique_idx], counts[row_order]


def _draw(
    terms: np.ndarray, log_weights: np.ndarray, multipliers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each weighted term's level and rank for one sample. The lowest rank is selected."""
    u1, u2, u3, u4, offset = (
        _hash_to_uniform(terms, multiplier) for multiplier in multipliers
    )
    # The negative log of the product of two uniform variates follows Gamma(2, 1).
    step, scale = -np.log(u1 * u2), -np.log(u3 * u4)
    level = np.floor(log_weights / step + offset)
    return level, scale * np.exp(step * (offset - level - 1))


def _hash_to_uniform(terms: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    """Map each term to the open interval (0, 1) using multiply-shift hashing."""
    bits = (terms * multiplier >> 41).astype(np.int32)
    return (bits.astype(np.float32) + 0.5) * 2**-23
