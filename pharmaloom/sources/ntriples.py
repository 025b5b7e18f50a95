"""Read and write N-Triples 1.1, with one statement per line.

In a statements DataFrame, IRIs have no angle brackets, blank nodes keep their ``_:`` prefix and
literals are plain values. ``obj_kind`` is ``iri``, ``blank`` or ``literal``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    decode,
    format_string,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    translate,
    unhex,
    when,
)

from pharmaloom.functions.columns import first_match
from pharmaloom.functions.text import full_match
from pharmaloom.operators.frames import with_columns_evaluated_once
from pharmaloom.sources.lines import read_lines

STATEMENT_COLUMNS = ("subj", "pred", "obj", "obj_kind", "lang", "datatype")

# Terminals of the W3C grammar. Possessive quantifiers on groups avoid stack overflows. Escapes
# must encode valid characters, so unpaired surrogates and values above U+10FFFF are rejected.
_HEX = "[0-9A-Fa-f]"
_NON_SURROGATE = f"(?![Dd][89A-Fa-f]){_HEX}{{4}}"
_SURROGATE_PAIR = rf"[Dd][89ABab]{_HEX}{{2}}\\u[Dd][C-Fc-f]{_HEX}{{2}}"
_UCHAR = (
    rf"\\u(?:{_NON_SURROGATE}|{_SURROGATE_PAIR})"
    rf"|\\U00(?:00{_NON_SURROGATE}|(?:0[1-9A-Fa-f]|10){_HEX}{{4}})"
)
# Java's regex engine matches an explicit character list faster than a range.
_IRI_FORBIDDEN_CHARS = "".join(rf"\x{code:02x}" for code in range(0x21)) + r'<>"{}|^`\\'
_IRI = f"[^{_IRI_FORBIDDEN_CHARS}]*(?:(?:{_UCHAR})[^{_IRI_FORBIDDEN_CHARS}]*)*+"
_LITERAL_BODY = rf"""[^"\\]*(?:(?:\\[tbnrf"'\\]|{_UCHAR})[^"\\]*)*+"""
_LANGUAGE_TAG = "[a-zA-Z]++(?:-[a-zA-Z0-9]++)*+"
_NAME_START_CHARS = (
    r"A-Za-z0-9_:\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C\u200D"
    r"\u2070-\u218F\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD\x{10000}-\x{EFFFF}"
)
_NAME_CHARS = rf"{_NAME_START_CHARS}\-\u00B7\u0300-\u036F\u203F\u2040"
_BLANK_NODE = rf"_:[{_NAME_START_CHARS}](?:\.*+[{_NAME_CHARS}]++)*+"
_WHITESPACE = r"[ \t]*"
_COMMENT = "(?:#(?s:.*))?"
_SCHEME = rf"(?=(?:[A-Za-z]|{_UCHAR})(?:[A-Za-z0-9+.-]++|{_UCHAR})*+:)"
_CAPTURE_GROUPS = {
    "subj": "$1$2",
    "pred": "$3",
    "obj_start": "$4",
    "obj": "$5$6$7",
    "lang": "$8",
    "type_mark": "$9",
    "datatype": "$10",
}
_TERM_KINDS_BY_PREFIX = {"<": "iri", "_": "blank", '"': "literal"}


def read_ntriples(
    spark: SparkSession, path: str, relative_iris: bool = False
) -> DataFrame:
    """Read and parse the N-Triples files at ``path``."""
    return parse_ntriples(read_lines(spark, path), relative_iris)


def _statement_pattern(iri: str) -> str:
    return (
        rf"\A{_WHITESPACE}(?:<({iri})>|({_BLANK_NODE})){_WHITESPACE}<({iri})>{_WHITESPACE}(?=(.))"
        rf'(?:<({iri})>|({_BLANK_NODE})|"({_LITERAL_BODY})"(?:@({_LANGUAGE_TAG})|(\^\^)<({iri})>)?)'
        rf"{_WHITESPACE}\.{_WHITESPACE}{_COMMENT}\z"
    )


def parse_ntriples(lines: DataFrame, relative_iris: bool = False) -> DataFrame:
    """Parse each line into a statement, setting ``record`` and ``reason`` if it is invalid.

    Blank and comment lines are skipped. The standard requires every IRI to have a scheme; set
    ``relative_iris`` to also accept IRIs without one.
    """
    pattern = _statement_pattern(_IRI if relative_iris else _SCHEME + _IRI)
    metadata_cols = [name for name in ("file_name",) if name in lines.columns]
    # Extract all groups in one regex match. A newline is a safe delimiter, as no line contains one.
    parts = split(
        regexp_replace("line_text", pattern, "\n".join(_CAPTURE_GROUPS.values())), "\n"
    )
    is_valid = size("parts") == len(_CAPTURE_GROUPS)
    groups = {
        name: when(is_valid, col("parts")[i]) for i, name in enumerate(_CAPTURE_GROUPS)
    }
    obj_kind = first_match(
        (groups["obj_start"] == prefix, name)
        for prefix, name in _TERM_KINDS_BY_PREFIX.items()
    )
    return (
        with_columns_evaluated_once(
            lines.select(*metadata_cols, "line_text"), parts=parts
        )
        .filter(is_valid | ~full_match("line_text", _WHITESPACE + _COMMENT))
        .select(
            *metadata_cols,
            *(
                _unescape_term(groups[name]).alias(name)
                for name in ("subj", "pred", "obj")
            ),
            obj_kind.alias("obj_kind"),
            nullif(groups["lang"], lit("")).alias("lang"),
            when(groups["type_mark"] != "", _unescape_term(groups["datatype"])).alias(
                "datatype"
            ),
            when(~is_valid, col("line_text")).alias("record"),
            when(~is_valid, "invalid_statement").alias("reason"),
        )
    )


def _unescape_term(term: Column) -> Column:
    tokens = regexp_extract_all(term, lit(rf"[^\\]+|{_UCHAR}|\\."), 0)
    unescaped = array_join(transform(tokens, _decode_escape), "")
    return when(term.contains("\\"), unescaped).otherwise(term)


def _decode_escape(piece: Column) -> Column:
    """Decode an escape sequence, or return plain text unchanged."""
    hex_digits = substr(piece, lit(3))
    utf16_char = decode(unhex(replace(hex_digits, lit(r"\u"))), "UTF-16BE")
    utf32_char = decode(unhex(concat(lit("0000FEFF"), hex_digits)), "UTF-32")
    ascii_char = translate(substr(piece, lit(2)), "tbnrf", "\t\b\n\r\f")
    return first_match(
        [
            (~piece.startswith("\\"), piece),
            (piece.startswith(r"\u"), utf16_char),
            (piece.startswith(r"\U"), utf32_char),
        ],
        ascii_char,
    )


def find_dropped_annotations(statements: DataFrame) -> DataFrame:
    """Return statements whose tag or datatype :func:`write_ntriples` drops, with a ``reason``."""
    is_literal = col("obj_kind") == "literal"
    has_lang = col("lang").isNotNull()
    has_datatype = col("datatype").isNotNull()
    reason = first_match(
        [
            (~is_literal, "annotation_on_resource"),
            (has_lang & ~full_match("lang", _LANGUAGE_TAG), "malformed_language_tag"),
            (has_lang & has_datatype, "datatype_beside_language_tag"),
        ]
    )
    annotated_df = statements.filter(has_lang | has_datatype).withColumn(
        "reason", reason
    )
    return annotated_df.filter(col("reason").isNotNull())


def write_ntriples(statements: DataFrame, path: str) -> None:
    """Write statements as N-Triples files that round-trip, leaving relative IRIs unchanged.

    RDF allows either a well-formed language tag or a datatype on literals, and neither on other
    objects. If a literal has both, only the tag is written. Use :func:`find_dropped_annotations`
    to list what is omitted.
    """
    obj = col("obj")
    lang = col("lang")
    datatype = col("datatype")
    text = obj
    for char, escape in (("\\", r"\\"), ('"', r"\""), ("\n", r"\n"), ("\r", r"\r")):
        text = replace(text, lit(char), lit(escape))
    annotation = first_match(
        [
            (full_match(lang, _LANGUAGE_TAG), concat(lit("@"), lang)),
            (datatype.isNotNull(), concat(lit("^^"), _format_iri(datatype))),
        ],
        "",
    )
    literal = concat(lit('"'), text, lit('"'), annotation)
    obj_kind = col("obj_kind")
    terms = (
        when(full_match("subj", _BLANK_NODE), col("subj")).otherwise(
            _format_iri(col("subj"))
        ),
        _format_iri(col("pred")),
        first_match(
            [(obj_kind == "literal", literal), (obj_kind == "blank", obj)],
            _format_iri(obj),
        ),
    )
    statements.select(concat_ws(" ", *terms, lit("."))).write.text(path)


def _format_iri(value: Column) -> Column:
    def escape(char: Column) -> Column:
        unicode_escape = format_string(r"\u%04X", F.ascii(char))
        return when(char.rlike(f"[{_IRI_FORBIDDEN_CHARS}]"), unicode_escape).otherwise(
            char
        )

    escaped = array_join(transform(split(value, ""), escape), "")
    text = when(value.rlike(f"[{_IRI_FORBIDDEN_CHARS}]"), escaped).otherwise(value)
    return concat(lit("<"), text, lit(">"))
