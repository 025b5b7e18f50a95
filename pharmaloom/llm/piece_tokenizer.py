"""Encode and decode text with a SentencePiece model, using shared-prefix Viterbi segmentation.

No piece crosses a word boundary marker, so each distinct word in a batch is segmented only once.
Iterating over the sorted words is equivalent to a depth-first traversal of a trie. The forward
scores of a prefix don't depend on what follows it, so each word reuses the scores of the prefix it
shares with the previous word. Viterbi therefore takes one step per trie node instead of one per
input character.

A unigram model scores a path by the log-probabilities of its pieces. A BPE model has merge ranks
instead, which can't be meaningfully summed. However, a sequence of pieces is the BPE output if and
only if every adjacent pair, encoded in isolation, yields the same two pieces. Scoring those
transitions as 0 and all others as negative infinity lets the same search reproduce the BPE
model's token IDs.

Encoding and decoding each run in a single pass without a shuffle.
"""

import math
import sys
from array import array
from collections.abc import Iterable
from functools import cached_property, lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from sentencepiece import SentencePieceProcessor

from pharmaloom.llm.batches import with_arrow_columns, slice_arrays
from pharmaloom.llm.columns import sanitize_text
from pharmaloom.llm.vocabularies import read_vocabulary

SPACE_MARKER = "▁"
NEG_INF = -math.inf

# SentencePiece's text for an unknown piece, and its score penalty relative to the rarest known one.
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10

# Larger slices reuse more words and prefixes, but need about 20 times their size in memory.
TRIE_TEXT_BYTES = 8 << 20

_CACHE_ENTRIES = 1 << 18

# Word delimiter; this byte never occurs in valid UTF-8.
_SEPARATOR_BYTE = b"\xff"


def encode_documents(
    docs: DataFrame,
    model: "PieceModel | None" = None,
    text: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Add ``token_ids``, the SentencePiece encoding of the full text without BOS or EOS tokens.

    Null or empty text produces no IDs. With ``verify``, the IDs are decoded and ``round_trip``
    indicates whether the result matches the input. It matches unless the model normalizes text or
    lacks byte fallback, or the text contains U+2581, which SentencePiece always treats as a space.
    Without byte fallback, consecutive out-of-vocabulary characters become one unknown piece.
    """
    model = model or PieceModel.load()

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = model.encode(texts)
        return [ids, pc.equal(model.decode(ids), texts)] if verify else [ids]

    schema = "token_ids array<int>" + (", round_trip boolean" if verify else "")
    return with_arrow_columns(
        docs, encode_batch, schema, sanitize_text(text), slice_bytes=TRIE_TEXT_BYTES
    )


def decode_documents(
    df: DataFrame, model: "PieceModel | None" = None, ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the text decoded from the ``ids`` array column.

    Null or empty arrays decode to an empty string, and control pieces are skipped. Null and
    out-of-vocabulary IDs are treated as the unknown piece. Invalid UTF-8 is replaced with U+FFFD.
    """
    model = model or PieceModel.load()
    ids_col = coalesce(col(ids).try_cast("array<int>"), F.array())
    return with_arrow_columns(
        df, lambda batch: [model.decode(batch)], "decoded string", ids_col
    )


class PieceModel:
    """Tokenizer that uses the SentencePiece library for its vocabulary and text normalization."""

    def __init__(self, processor: SentencePieceProcessor):
        self._processor = processor
        self._adds_mark = processor.normalize("a").startswith(SPACE_MARKER)
        ids, scores, byte_ids, surfaces = {}, {}, {}, []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[ord(surfaces[-1])] = piece_id
            elif processor.is_unknown(piece_id):
                surfaces.append(UNKNOWN_TEXT.encode())
            elif processor.is_control(piece_id) or processor.is_unused(piece_id):
                surfaces.append(b"")
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                ids[piece], scores[piece] = piece_id, processor.get_score(piece_id)
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in ids):
            raise ValueError("The model has pieces that reach across words")
        self._ends_at_newline = not any(
            "\n" in piece for piece in ids if len(piece) > 1
        )
        self._surfaces = pa.array(surfaces, pa.binary())
        self._has_bytes = bool(byte_ids)
        self._search = PrefixViterbi(ids, scores, byte_ids, processor.unk_id())

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        return cls(
            SentencePieceProcessor(
                model_proto=read_vocabulary(path, "piece_bpe_32k.model")
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        distinct_words, ranks, text_offsets = self._sorted_words(texts)
        # Release the memory used for splitting; the search can't reuse it while Arrow pools it.
        pa.default_memory_pool().release_unused()
        words = chain.from_iterable(
            chunk.to_pylist() for (chunk,) in slice_arrays([distinct_words], 1 << 16)
        )
        ids_by_word = self._search.segment(words).take(ranks)
        ids = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )
        return ids if self._has_bytes else self._with_unknowns_joined(ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        unknown_id = self._processor.unk_id()
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, unknown_id
        )
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(flat_ids)), b""
        )
        dummy_prefix = b" " if self._adds_mark else b""
        texts = (
            data.as_py().removeprefix(dummy_prefix).decode(errors="replace")
            for data in text_bytes
        )
        return pa.array(texts, pa.string())

    def _with_unknowns_joined(self, ids: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown pieces into one, across words but not across texts."""
        offsets = ids.offsets.to_numpy()
        flat_ids = ids.values.to_numpy()
        is_unknown = flat_ids == self._processor.unk_id()
        duplicate_indices = np.setdiff1d(
            np.flatnonzero(is_unknown[:-1] & is_unknown[1:]) + 1, offsets
        )
        offsets = offsets - np.searchsorted(duplicate_indices, offsets).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(flat_ids, duplicate_indices))

    def _sorted_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
        """Return sorted distinct words, each word's rank among them, and per-text word offsets."""
        word_chunks, word_counts = [], [[0]]
        for (chunk,) in slice_arrays([texts.cast(pa.binary())]):
            words = pc.split_pattern(
                pa.array(map(self._cut_into_words, chunk), pa.binary()), _SEPARATOR_BYTE
            )
            word_chunks.append(words.values)
            word_counts.append(words.value_lengths().to_numpy())
        encoded = (
            pa.chunked_array(word_chunks, pa.binary())
            .dictionary_encode()
            .combine_chunks()
        )
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        ranks = np.argsort(order).astype(np.int32)[encoded.indices.to_numpy()]
        text_offsets = pa.array(np.cumsum(np.concatenate(word_counts)))
        return encoded.dictionary.take(order).cast(pa.string()), ranks, text_offsets

    def _cut_into_words(self, text: pa.BinaryScalar) -> bytes:
        """Normalize the text and insert a delimiter before each run of space markers.

        Newlines are also delimited, unless a multi-character piece contains one.
        """
        marker = SPACE_MARKER.encode()
        normalized = self._processor.normalize(text.as_py()) or b""
        normalized = normalized.replace(marker, _SEPARATOR_BYTE + marker).replace(
            marker + _SEPARATOR_BYTE, marker
        )
        return (
            normalized.replace(b"\n", _SEPARATOR_BYTE + b"\n" + _SEPARATOR_BYTE)
            if self._ends_at_newline
            else normalized
        )


class PrefixViterbi:
    """Viterbi segmenter that reuses the scores of shared prefixes across sorted words.

    ``scores`` are treated as merge ranks if they are all integers, and as log-probabilities
    otherwise. An out-of-vocabulary character falls back to its ``byte_ids``, or to ``unknown_id``
    if there are none.
    """

    def __init__(
        self,
        ids: dict[str, int],
        scores: dict[str, float],
        byte_ids: dict[int, int],
        unknown_id: int,
    ):
        self._ids, self._scores = ids, scores
        self._byte_ids = byte_ids
        self._unknown_id = unknown_id
        self._by_merges = all(float(score).is_integer() for score in scores.values())
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._prefixes = {piece[:end] for piece in ids for end in range(len(piece))}

    def __getstate__(self) -> dict:
        """Exclude the caches from pickling, so each task builds its own."""
        return {name: value for name, value in vars(self).items() if name != "_cached"}

    @cached_property
    def _cached(self) -> tuple:
        methods = (self._endings, self._step_score, self._merge_history)
        return tuple(lru_cache(_CACHE_ENTRIES)(method) for method in methods)

    def segment(self, words: Iterable[str]) -> pa.ListArray:
        """Return the token IDs of each word, breaking score ties by the longer final piece."""
        match_suffixes, score_transition, _ = self._cached
        ids, offsets = array("i"), array("i", [0])
        # Path from the trie root to the current node. Each entry holds a prefix's forward score,
        # the last piece of its best path, and its longest suffix that can extend into a piece.
        path, prev_word = [(0.0, "", "")], ""
        for word in words:
            depth = 0
            for word_char, prev_char in zip(word, prev_word):
                if word_char != prev_char:
                    break
                depth += 1
            del path[depth + 1 :]
            partial_match = path[-1][2]
            for char in word[depth:]:
                partial_match, pieces = match_suffixes(partial_match + char)
                best_score, best_piece = NEG_INF, char
                for piece in pieces:
                    score, prev_piece, _ = path[-len(piece)]
                    score += score_transition(prev_piece, piece)
                    if score > best_score:
                        best_score, best_piece = score, piece
                        if best_score == 0:
                            break
                path.append((best_score, best_piece, partial_match))
            ids.extend(self._backtrack(path))
            offsets.append(len(ids))
            prev_word = word
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, np.int32)
        )

    def _backtrack(self, path: list[tuple]) -> list[int]:
        token_ids, end = [], len(path) - 1
        while end:
            piece = path[end][1]
            end -= len(piece)
            if piece in self._ids:
                token_ids.append(self._ids[piece])
            elif self._byte_ids:
                token_ids += (self._byte_ids[byte] for byte in reversed(piece.encode()))
            else:
                token_ids.append(self._unknown_id)
        return token_ids[::-1]

    def _endings(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix that starts a longer piece, and the pieces ending ``text``."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        partial_match = next(suffix for suffix in suffixes if suffix in self._prefixes)
        # Intern the strings, since the same piece appears in many cache entries.
        pieces = (
            sys.intern(suffix)
            for suffix in suffixes
            if suffix in self._ids or len(suffix) == 1
        )
        return sys.intern(partial_match), tuple(pieces)

    def _step_score(self, prev_piece: str, piece: str) -> float:
        """Return the transition score from ``prev_piece`` to ``piece``, which is never positive."""
        if not self._by_merges:
            return self._scores.get(piece, self._unknown_score)
        get_merge_history = self._cached[2]
        left_merges = iter(get_merge_history(prev_piece))
        right_merges = iter(get_merge_history(piece))
        (_, left_end, left_rank), (right_start, _, right_rank) = next(
            left_merges
        ), next(right_merges)
        while True:
            boundary_rank = (
                self._scores.get(left_end + right_start, NEG_INF)
                if prev_piece
                else NEG_INF
            )
            # When ranks are tied, the leftmost merge is applied first.
            if boundary_rank > left_rank and boundary_rank >= right_rank:
                return NEG_INF
            if left_rank == right_rank == NEG_INF:
                return 0.0 if right_start == piece else NEG_INF
            if left_rank >= right_rank:
                _, left_end, left_rank = next(left_merges)
            else:
                right_start, _, right_rank = next(right_merges)

    def _merge_history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, merge rank) before each BPE merge in ``piece``."""
        symbols, history = list(piece) or [""], []
        while True:
            ranks = [self._scores.get(a + b, NEG_INF) for a, b in pairwise(symbols)]
            best_rank = max(ranks, default=NEG_INF)
            history.append((symbols[0], symbols[-1], best_rank))
            if best_rank == NEG_INF:
                return history
            index = ranks.index(best_rank)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
