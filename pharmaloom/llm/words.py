"""Whitespace tokenization of a batch of texts into flat NumPy arrays of word hashes.

Words are delimited by ASCII whitespace. Words and n-grams are identified by a 64-bit hash, so for a
text with a million distinct n-grams the collision probability is below one in ten million.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(_LANE_BYTES + 1)], np.uint64
)


class Terms(NamedTuple):
    """Words or n-grams in text order, as parallel arrays of hash, row index and size in bytes."""

    hashes: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray

    def ngrams(self, n: int) -> "Terms":
        """Return all n-grams of ``n`` terms that do not cross a text boundary."""
        n_windows = max(len(self.rows) - n + 1, 0)
        hashes = self.hashes[:n_windows]
        sizes = self.sizes[:n_windows]
        for shift in range(1, n):
            hashes = mix64(hashes) + self.hashes[shift : shift + n_windows]
            sizes = sizes + self.sizes[shift : shift + n_windows]
        valid_starts = self.run_starts(n)
        return Terms(hashes[valid_starts], self.rows[valid_starts], sizes[valid_starts])

    def run_starts(self, n: int) -> np.ndarray:
        """Return the start index of each n-gram."""
        last_rows = self.rows[n - 1 :]
        return np.flatnonzero(self.rows[: len(last_rows)] == last_rows)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mixer, with its standard constants."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their ``len(texts) + 1`` boundary offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> Terms:
    padded, _, rows, starts, sizes = _locate_words(texts)
    return Terms(_hash_spans(padded, starts, sizes), rows, sizes)


def normalize_whitespace(
    texts: pa.Array,
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of space-terminated words, with each word's row, start and end offset."""
    padded, is_space, rows, starts, sizes = _locate_words(texts)
    padded[starts + sizes], is_space[starts + sizes] = ord(" "), False
    ends = np.cumsum(sizes + 1) - 1
    return padded[~is_space].tobytes(), rows, ends - sizes, ends


def _locate_words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the padded text bytes, their whitespace mask, and each word's row, start and size."""
    data, offsets = text_bytes(texts)
    # Insert a space before each text, and pad the end so that full-lane reads stay in bounds.
    padded = np.insert(
        data, np.append(offsets, [offsets[-1]] * 2 * _LANE_BYTES), ord(" ")
    )
    is_space = (padded == ord(" ")) | ((padded >= ord("\t")) & (padded <= ord("\r")))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2].copy()
    sizes = boundaries[1::2] - boundaries[::2]
    n_words = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return padded, is_space, np.repeat(np.arange(len(texts)), n_words), starts, sizes


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each byte span to 64 bits.

    Nearly all words fit in two 8-byte lanes and are hashed in bulk; the rest are hashed one by one.
    """
    lanes = np.ndarray(len(data) - _LANE_BYTES + 1, "<u8", data, strides=(1,))
    hashes = mix64(lanes[starts] & _LANE_MASKS[np.minimum(sizes, _LANE_BYTES)])
    multi_lane = np.flatnonzero(sizes > _LANE_BYTES)
    tail_sizes = np.minimum(sizes[multi_lane] - _LANE_BYTES, _LANE_BYTES)
    hashes[multi_lane] = mix64(
        hashes[multi_lane]
        + (lanes[starts[multi_lane] + _LANE_BYTES] & _LANE_MASKS[tail_sizes])
    )
    oversized = np.flatnonzero(sizes > 2 * _LANE_BYTES)
    spans = zip(starts[oversized].tolist(), sizes[oversized].tolist())
    hashes[oversized] = [
        xxhash.xxh3_64_intdigest(data[start : start + size]) for start, size in spans
    ]
    return mix64(hashes + sizes.astype(np.uint64))


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(values))
