"""Credential detection and redaction using regex patterns and token efficiency.

A BPE vocabulary is trained on natural language, so it encodes words and identifiers as tokens of
several characters each. A generated key has no such structure and splits into tokens of one or two
characters, which reveals keys in formats that no pattern covers. Digests, UUIDs and similar ids are
just as random but are not credentials, so they are allowlisted before the test.

The scan is a single pass without a shuffle.
"""

import base64
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from pharmaloom.llm.batches import with_arrow_columns
from pharmaloom.llm.columns import sanitize_text, unique_column_name
from pharmaloom.llm.vocabularies import read_vocabulary

RANDOM_KIND = "random"

# Regex for each kind of secret. The capture group is the value to redact.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
    r"([A-Za-z0-9+/_.=-]+)",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
    RANDOM_KIND: r"([A-Za-z0-9+/_-]{20,}={0,2})",
}
MIN_VALUE_LENGTH = 6

# Strings that have low token efficiency but aren't credentials.
ALLOWLIST_PATTERNS = {
    "MD5, SHA-1 or SHA-2 digest": r"(?:0x)?(?:[0-9a-fA-F]{32}){1,4}|(?:0x)?[0-9a-fA-F]{40}"
    r"|[0-9a-fA-F]{56}",
    "subresource integrity digest": r"(?:md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]+=*",
    "UUID": r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    "ULID": r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "IPFS content id": r"Qm[1-9A-HJ-NP-Za-km-z]{44}|baf[a-z2-7]{56}",
    "IBAN": r"[A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{11,26}",
    "number or timestamp": r"[0-9TZ+/_-]+",
}
# Prefixes that immediately precede embedded files and base64-encoded digests.
ALLOWLIST_PREFIXES = (
    "base64,",
    "h1:",
    "md5=",
    "sha1:",
    "sha256:",
    "sha256=",
    "sha512:",
    "sha512=",
)

# Pre-tokenization regex used by the 50k byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()
}
_ALLOWLIST_REGEX = re.compile("|".join(ALLOWLIST_PATTERNS.values()))
_NAME_PART = re.compile(r"[0-9]*+(?:[A-Z]?[a-z]{0,12}|[A-Z]{0,12})[0-9]*")
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>"
)

# BPE merging is superlinear in string length, so long strings are tokenized in chunks.
_PIECE_LENGTH = 512


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int


class TokenEfficiencyTest:
    """Classifies a string as random if its characters per token are below ``min_chars_per_token``.

    ``vocabulary`` is the path to a tiktoken rank file. With the default one, long words in European
    languages average at least 2.2 characters per token, and base32 to base64 keys about 1.4.
    """

    def __init__(self, vocabulary: str | None = None, min_chars_per_token: float = 1.9):
        lines = read_vocabulary(vocabulary, "byte_bpe_50k.tiktoken").splitlines()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self._encoding = tiktoken.Encoding(
            "secret_scan",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._min_chars_per_token = min_chars_per_token

    def chars_per_token(self, string: str) -> float:
        chunks = (
            string[i : i + _PIECE_LENGTH] for i in range(0, len(string), _PIECE_LENGTH)
        )
        return len(string) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )

    def is_random(self, string: str) -> bool:
        return self.chars_per_token(string) < self._min_chars_per_token


def find_secrets(
    docs: DataFrame, test: TokenEfficiencyTest | None = None, text: str = "text"
) -> DataFrame:
    """Add ``secrets``, a sorted array of (``kind``, ``start``, ``end``, ``value_start``) spans.

    The kinds are ``assign`` (a value assigned to a name such as ``password``), ``access`` (a cloud
    access key id), ``hex`` (a long hexadecimal string) and ``random`` (any other string flagged by
    ``test``). Offsets are zero-based, end-exclusive and measured in code points. Spans of different
    kinds may overlap; ties on ``start`` follow the order of the kinds above. A null or empty text
    yields an empty array, and long texts are scanned in full.
    """
    scan = partial(_scan_texts, test or TokenEfficiencyTest())
    return with_arrow_columns(
        docs,
        lambda texts: [scan(texts)],
        f"secrets {_SPANS_SCHEMA}",
        sanitize_text(text),
    )


def redact_secrets(
    docs: DataFrame,
    test: TokenEfficiencyTest | None = None,
    text: str = "text",
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each value detected by :func:`find_secrets` with ``mask`` and add ``n_secrets``.

    Overlapping values share one mask. Null texts and texts without secrets are left unchanged.
    """
    test = test or TokenEfficiencyTest()

    def redact_batch(texts: pa.Array) -> list[list]:
        secrets_by_row = _scan_texts(test, texts)
        redacted_texts = [
            _mask_text(original.as_py(), secrets, mask) if secrets else None
            for original, secrets in zip(texts, secrets_by_row)
        ]
        return [redacted_texts, [len(secrets) for secrets in secrets_by_row]]

    redacted_col = unique_column_name(docs, "_redacted")
    scanned = with_arrow_columns(
        docs,
        redact_batch,
        f"{redacted_col} string, n_secrets bigint",
        sanitize_text(text),
    )
    return scanned.withColumn(text, coalesce(redacted_col, text)).drop(redacted_col)


def _scan_texts(test: TokenEfficiencyTest, texts: pa.Array) -> list[list[Secret]]:
    secrets_by_row = [[] for _ in range(len(texts))]
    for kind, pattern in PATTERNS.items():
        # Prefilter with Arrow's regex engine, which rules out most texts far faster than Python's.
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            secrets_by_row[row] += _iter_matches(kind, texts[row].as_py(), test)
    return [
        _sort_and_deduplicate(secrets) if secrets else secrets
        for secrets in secrets_by_row
    ]


def _iter_matches(kind: str, text: str, test: TokenEfficiencyTest) -> Iterator[Secret]:
    for match in _COMPILED_PATTERNS[kind].finditer(text):
        if kind == RANDOM_KIND and (
            _is_allowlisted(match) or not test.is_random(match[1])
        ):
            continue
        if len(match[1]) >= MIN_VALUE_LENGTH:
            yield Secret(kind, match.start(), match.end(), match.start(1))


def _is_allowlisted(match: re.Match) -> bool:
    """Check whether a match is a known digest or id, or a name or path of words and such ids."""
    if _ALLOWLIST_REGEX.fullmatch(match[0]) or match.string.endswith(
        ALLOWLIST_PREFIXES, 0, match.start()
    ):
        return True
    return all(
        _ALLOWLIST_REGEX.fullmatch(segment)
        or all(map(_NAME_PART.fullmatch, re.split("[_+-]", segment)))
        for segment in match[0].rstrip("=").split("/")
    )


def _sort_and_deduplicate(secrets: list[Secret]) -> list[Secret]:
    """Sort by start offset, dropping ``random`` matches that duplicate another kind's value."""
    value_spans = {
        (secret.value_start, secret.end)
        for secret in secrets
        if secret.kind != RANDOM_KIND
    }
    deduplicated = (
        s
        for s in secrets
        if s.kind != RANDOM_KIND or (s.start, s.end) not in value_spans
    )
    return sorted(deduplicated, key=lambda secret: secret.start)


def _mask_text(text: str, secrets: list[Secret], mask: str) -> str:
    segments, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*segments, text[cursor:]])
