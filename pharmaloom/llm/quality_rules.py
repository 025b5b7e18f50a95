"""Quality filtering by similarity to trusted documents, using a hashed n-gram likelihood ratio.

Unigrams and bigrams are hashed into a fixed number of buckets. Their counts define two multinomial
distributions, one over the trusted documents and one over the whole corpus (as in Xie et al.,
2023). A document's score is the trusted-to-corpus log-likelihood ratio averaged over its n-grams,
so the same threshold applies to long and short texts. No random sampling is involved.

There are two passes over all documents. In the first, each task pre-aggregates its counts, so only
one bucket table per task is shuffled. The second scores the documents without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from pharmaloom.functions.columns import ColumnOrName, as_column, holds, total
from pharmaloom.llm.batches import (
    with_arrow_columns,
    repartition_small_input,
    slice_arrays,
)
from pharmaloom.llm.columns import sanitize_text, unique_column_name
from pharmaloom.llm.structure import (
    SYMBOLS,
    WORD_CHARACTER_STARTS,
    ByteCounts,
    count_lines,
    count_repeated_words,
)
from pharmaloom.llm.words import Terms, split_words
from pharmaloom.operators.frames import union_all
from pharmaloom.operators.joins import lookup
from pharmaloom.storage.scratch import materialize, materialize_with_metrics
from pharmaloom.storage.sizes import estimate_row_bytes

# Broadcast threshold: about two million integer keys.
MAX_SENT_BYTES = 48 << 20

# Bloom filter size in 64-bit words. The false positive rate is about 1% with ten million keys and
# about a third with fifty million.
FILTER_WORDS = 1 << 21

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class NgramRatios:
    """Per-bucket log-likelihood ratios of trusted text to the whole corpus."""

    log_ratios: np.ndarray
    max_n: int

    def mean_per_text(self, words: Terms, n_texts: int) -> np.ndarray:
        rows, buckets = hashed_ngrams(words, self.max_n, len(self.log_ratios))
        totals = np.bincount(rows, self.log_ratios[buckets], n_texts)
        return totals / np.maximum(np.bincount(rows, minlength=n_texts), 1)


def mark_trusted(docs: DataFrame, trusted: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``is_trusted``: whether a document's ``key`` is in ``trusted``. Null keys never match.

    The trusted set is usually a small fraction of the corpus. If its keys fit in
    ``MAX_SENT_BYTES``, they are broadcast and no text is shuffled. Otherwise a fixed-size Bloom
    filter is broadcast, and only the documents that pass it are shuffled for the join.
    """
    keys = trusted.select(key).distinct().withColumn("is_trusted", lit(True))
    keys, metrics = materialize_with_metrics(
        keys, n_bytes=total(estimate_row_bytes(keys))
    )
    docs = docs.drop("is_trusted")
    if metrics["n_bytes"] <= MAX_SENT_BYTES:
        flagged = docs.join(broadcast(keys), key, "left")
    else:
        candidates, unmatched = prefilter_by_keys(docs, keys, key)
        flagged = union_all([lookup(candidates, keys, key), unmatched])
    return flagged.withColumn("is_trusted", holds(col("is_trusted")))


def prefilter_by_keys(
    docs: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible matches and definite misses using a Bloom filter of ``keys``."""
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 18), FILTER_WORDS)
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
    index_col = unique_column_name(docs, "_word")
    bits_col = unique_column_name(docs, "_bits")
    bloom_filter = materialize(
        keys.groupBy(word_index.alias(index_col)).agg(bit_or(mask).alias(bits_col))
    )
    probed = docs.join(broadcast(bloom_filter), word_index == col(index_col), "left")
    might_match = holds(col(bits_col).bitwiseAND(mask) == mask)
    return probed.filter(might_match).drop(index_col, bits_col), probed.filter(
        ~might_match
    ).drop(index_col, bits_col)


def fit_ngram_ratios(
    docs: DataFrame,
    is_trusted: ColumnOrName,
    n_buckets: int = 1 << 17,
    max_n: int = 2,
    smoothing: float = 5.0,
    text: str = "text",
) -> NgramRatios:
    """Fit likelihood ratios from the 1- to ``max_n``-gram counts of trusted versus all ``docs``.

    A null ``is_trusted`` is treated as false, and rows are not deduplicated. ``smoothing`` is added
    to each trusted bucket count and a proportional amount to each corpus count, so a bucket with
    few observations has a ratio near 1. If there are no trusted words, all ratios are 1.
    """
    flagged = docs.select(
        sanitize_text(text).alias("text"), holds(as_column(is_trusted)).alias("trusted")
    )
    count_partition = partial(_count_buckets, max_n, n_buckets)
    totals = (
        repartition_small_input(flagged)
        .mapInArrow(count_partition, "bucket bigint, n_all bigint, n_trusted bigint")
        .groupBy("bucket")
        .agg(F.sum("n_all"), F.sum("n_trusted"))
        .toArrow()
    )
    buckets, *counts = (column.to_numpy() for column in totals.columns)
    corpus_counts, trusted_counts = np.zeros((2, n_buckets))
    corpus_counts[buckets], trusted_counts[buckets] = counts
    expected = corpus_counts * trusted_counts.sum() / max(corpus_counts.sum(), 1)
    return NgramRatios(
        np.log((trusted_counts + smoothing) / (expected + smoothing)), max_n
    )


def apply_quality_rules(
    docs: DataFrame,
    ratios: NgramRatios,
    min_log_ratio: float = -0.15,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text: str = "text",
) -> DataFrame:
    """Add count columns, a ``log_ratio`` score and a ``kept`` flag, computed on the full text.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a repeated trigram). ``base_failed`` flags texts with fewer
    than ``min_words`` words, or with more than ``max_repeat_percent`` of them in repeated trigrams.
    Other texts are kept if they score at least ``min_log_ratio``. Text typical of the corpus scores
    near 0, so a slightly negative threshold removes junk, while a positive one selects for
    similarity to the trusted set.

    A null or empty text gets 0 for all counts and the score, and fails the minimum word count.
    """

    def compute_metrics(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts)
        counts = ByteCounts(texts)
        return [
            np.bincount(words.rows, minlength=len(texts)),
            counts.of(WORD_CHARACTER_STARTS),
            counts.of(SYMBOLS),
            count_lines(texts)[1],
            count_repeated_words(words, len(texts)),
            ratios.mean_per_text(words, len(texts)),
        ]

    schema = ", ".join(
        [*(f"{name} bigint" for name in COUNT_COLUMNS), "log_ratio double"]
    )
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeated > max_repeat_percent * n_words
    )
    passes_rules = ~base_failed & (col("log_ratio") >= min_log_ratio)
    scored = with_arrow_columns(docs, compute_metrics, schema, sanitize_text(text))
    return scored.withColumns({"base_failed": base_failed, "kept": passes_rules})


def hashed_ngrams(
    words: Terms, max_n: int, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every n-gram of 1 to ``max_n`` words."""
    ngrams = [words, *(words.ngrams(n) for n in range(2, max_n + 1))]
    hashes = np.concatenate([terms.hashes for terms in ngrams])
    buckets = (hashes >> 32) * n_buckets >> 32
    return np.concatenate([terms.rows for terms in ngrams]), buckets.view(np.int64)


def _count_buckets(
    max_n: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_all, n_trusted = np.zeros((2, n_buckets), np.int64)
    for batch in batches:
        for texts, trusted in slice_arrays(batch.columns):
            rows, buckets = hashed_ngrams(split_words(texts), max_n, n_buckets)
            is_trusted = trusted.to_numpy(zero_copy_only=False)[rows]
            n_all += np.bincount(buckets, minlength=n_buckets)
            n_trusted += np.bincount(buckets[is_trusted], minlength=n_buckets)
    nonzero = np.flatnonzero(n_all)
    yield pa.record_batch(
        {"bucket": nonzero, "n_all": n_all[nonzero], "n_trusted": n_trusted[nonzero]}
    )
