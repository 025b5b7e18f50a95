"""Structural statistics for each text in a batch: character, line and repetition counts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from pharmaloom.llm.words import WHITE_SPACE, Terms, mix64, text_bytes

SYMBOLS = b"#*$%&|<>"

# Each code point in a word has exactly one byte that is not whitespace or a UTF-8 continuation.
WORD_CHARACTER_STARTS = bytes(
    byte for byte in range(256) if byte not in WHITE_SPACE and byte & 0xC0 != 0x80
)


class ByteCounts:
    """A histogram of byte values for each text."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        counts = [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
        self._counts = np.array(counts)
        self.total = np.diff(offsets)

    def of(self, byte_values: bytes) -> np.ndarray:
        return self._counts[:, list(byte_values)].sum(axis=1)


def count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    n_lines, n_distinct = np.zeros((2, len(texts)), np.int64)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        lines = list(filter(bytes.strip, text.split(b"\n")))
        n_lines[row], n_distinct[row] = len(lines), len(set(lines))
    return n_lines, n_lines - n_distinct


def count_repeated_words(words: Terms, n_texts: int, ngram_size: int = 3) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    ngrams = words.ngrams(ngram_size)
    keys = mix64(ngrams.hashes) + ngrams.rows.astype(np.uint64)
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    starts = words.run_starts(ngram_size)[order[np.append(duplicates, duplicates + 1)]]
    covered = np.zeros(len(words.rows), bool)
    covered[starts[:, None] + np.arange(ngram_size)] = True
    return np.bincount(words.rows[covered], minlength=n_texts)
