import random
import struct
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor

from pharmaloom.llm import queries
from pharmaloom.llm.piece_tokenizer import (
    PieceModel,
    PrefixViterbi,
    decode_documents,
    encode_documents,
)
from pharmaloom.llm.vocabularies import read_vocabulary
from pharmaloom.operators.frames import literal_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_by_id, make_texts_df


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_proto=read_vocabulary(None, "piece_bpe_32k.model")
    )


def test_token_ids_match_sentencepiece_and_round_trip(spark, library):
    rng = random.Random(4)
    pieces = [
        library.id_to_piece(rng.randrange(259, 32_000)).replace("▁", " ")
        for _ in range(3000)
    ]
    pieces += [
        " ",
        "  ",
        " " * 19,
        "\n",
        "\r\n",
        "\t",
        "💊",
        "𓀀",
        "<s>",
        "<0x41>",
        "=" * 7,
        "aaa",
    ] * 60
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(pieces, k=30)) for _ in range(1500)),
    ]
    encoded_df = encode_documents(make_texts_df(spark, texts), verify=True)
    rows = sorted(decode_documents(encoded_df).drop("text").collect())
    for row, text in zip(rows, (text or "" for text in texts), strict=True):
        assert row.token_ids == library.encode(text)
        assert row.decoded == text and row.round_trip


def test_piece_tokens_encodes_all_documents_without_truncation(
    spark, data_dir, library
):
    corpus_dir = str(data_dir / "sf0.001")
    texts = collect_sorted_by_id(queries.read_documents(spark, corpus_dir), "text")
    assert collect_sorted_by_id(
        queries.piece_tokens(spark, corpus_dir), "token_ids"
    ) == library.encode(texts)


def test_literal_word_boundary_marker_fails_round_trip_check(spark, library):
    (row,) = encode_documents(make_texts_df(spark, ["a▁b"]), verify=True).collect()
    assert row.token_ids == library.encode("a▁b") and not row.round_trip


def test_decode_handles_null_special_and_invalid_ids(spark, library):
    word_ids = library.encode("word")
    id_sequences = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None, 99_999, -1],
        [*word_ids, 3 + 0xFF],
    ]
    decoded_df = decode_documents(
        literal_table(
            spark, enumerate(id_sequences), "doc_id int, token_ids array<int>"
        )
    )
    assert collect_sorted_by_id(decoded_df, "decoded") == [
        "",
        "",
        "word",
        "word ⁇  ⁇  ⁇ ",
        "word�",
    ]


def enumerate_segmentations(word: str, pieces: list[str]) -> list[list[str]]:
    if not word:
        return [[]]
    prefixes = (piece for piece in pieces if word.startswith(piece))
    return [
        [piece, *rest]
        for piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :], pieces)
    ]


def test_viterbi_finds_best_segmentation_in_one_step_per_trie_node():
    rng = random.Random(5)
    pieces = ["a", "b", "ab", "ba", "aa", "bab", "abba", "bbb"]
    scores = {piece: -rng.uniform(1, 6) for piece in pieces}
    viterbi = PrefixViterbi(
        {piece: token_id for token_id, piece in enumerate(pieces)}, scores, {}, 99
    )
    words = sorted(
        "".join(letters) for n in (0, 3, 8) for letters in product("ab", repeat=n)
    )
    for word, ids in zip(words, viterbi.segment(words).to_pylist(), strict=True):
        best_score = max(
            sum(map(scores.get, path)) for path in enumerate_segmentations(word, pieces)
        )
        assert "".join(pieces[token_id] for token_id in ids) == word
        assert sum(scores[pieces[token_id]] for token_id in ids) == pytest.approx(
            best_score
        )
    cache_info = viterbi._cached[0].cache_info()
    assert cache_info.hits + cache_info.misses == 2**9 - 2
    assert viterbi.segment(["a?"]).to_pylist() == [[0, 99]]


def build_unigram_model(scores: dict[str, float]) -> SentencePieceProcessor:
    """Build a unigram model by serialising the given pieces and <unk> as a protocol buffer."""

    def serialise_piece(piece: str, score: float, piece_type: int) -> bytes:
        piece_bytes = piece.encode()
        fields = (
            bytes([0x0A, len(piece_bytes)])
            + piece_bytes
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    normal_type, unknown_type = 1, 2
    pieces = (
        serialise_piece(piece, score, normal_type) for piece, score in scores.items()
    )
    return SentencePieceProcessor(
        model_proto=b"".join([serialise_piece("<unk>", 0, unknown_type), *pieces])
    )


def test_unigram_model_without_byte_fallback_matches_sentencepiece(spark):
    rng = random.Random(6)
    pieces = ["▁", "a", "b", "▁a", "▁ab", "ab", "ba", "aa", "bab", "abba", "bbb", "ca"]
    # Sums of eighths are also exact in single precision, so both implementations see the same ties.
    processor = build_unigram_model(
        {piece: -rng.randint(8, 48) / 8 for piece in pieces}
    )
    texts = [None, "", "?", "??", "?\n?"]
    texts += ["".join(rng.choices("aaabbbc ?é\n", k=40)) for _ in range(500)]
    model = PieceModel(processor)
    encoded_df = encode_documents(make_texts_df(spark, texts), model)
    rows = sorted(decode_documents(encoded_df, model).drop("text").collect())
    for row, text in zip(rows, texts, strict=True):
        assert row.token_ids == processor.encode(text or "")
        assert row.decoded == processor.decode(row.token_ids)
