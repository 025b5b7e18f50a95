"""Text decoding, matching and normalisation."""

import codecs
import string
import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    decode,
    lit,
    lower,
    make_valid_utf8,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)

from pharmaloom.functions.columns import ColumnOrName, any_of, as_column

# Maps accented letters in the Latin-1 and Latin Extended-A blocks to their base letters.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x180))
    if (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether all of ``text`` matches. Unlike ``$``, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def decode_text(data: ColumnOrName, encoding: str) -> Column:
    """Decode bytes from UTF-8 or a single-byte code page such as Windows-1252.

    Bytes that are undefined in the code page map to the code point with the same value, so no data
    is lost.
    """
    return finish_decoding(decode_ascii(data, encoding), encoding)


def decode_ascii(data: ColumnOrName, encoding: str) -> Column:
    """Run the cheap first step of :func:`decode_text`: correct for ASCII, enough for splitting."""
    if _is_utf8(encoding):
        return make_valid_utf8(as_column(data).cast("string"))
    return decode(data, "ISO-8859-1")


def finish_decoding(text: Column, encoding: str) -> Column:
    """Finish :func:`decode_text` by translating from ISO-8859-1, as Spark supports few charsets."""
    mapping = {} if _is_utf8(encoding) else _latin1_translation_map(encoding)
    if not mapping:
        return text
    # translate() is slow, so skip it unless the text contains the lead byte of a mapped character.
    lead_bytes = sorted({char.encode()[:1] for char in mapping})
    needs_translation = any_of(
        contains(text.cast("binary"), lit(byte)) for byte in lead_bytes
    )
    translated = translate(text, "".join(mapping), "".join(mapping.values()))
    return when(needs_translation, translated).otherwise(text)


def _is_utf8(encoding: str) -> bool:
    return codecs.lookup(encoding).name == "utf-8"


@cache
def _latin1_translation_map(encoding: str) -> dict[str, str]:
    mapping = {}
    for byte in range(256):
        try:
            char = codecs.getincrementaldecoder(encoding)().decode(bytes([byte]))
        except UnicodeDecodeError:
            continue
        if len(char) != 1 or (byte < 128 and char != chr(byte)):
            raise ValueError(
                f"{encoding} is neither UTF-8 nor a single-byte extension of ASCII"
            )
        if char != chr(byte):
            mapping[chr(byte)] = char
    return mapping


def strip_percent(text: ColumnOrName) -> Column:
    """Remove all percent signs from ``text`` without trimming whitespace."""
    return replace(text, lit("%"))


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold_words(text: ColumnOrName) -> Column:
    """Normalise ``text`` in any Unicode form to lowercase, unaccented, single-spaced words."""
    translated = translate(
        text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    unaccented = regexp_replace(lower(translated), r"\p{M}+", "")
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))


def any_contains(texts: Iterable[ColumnOrName], substring: str) -> Column:
    """Check whether any of ``texts`` contains ``substring``; null if none does and any is null."""
    return any_of(as_column(text).contains(substring) for text in texts)
