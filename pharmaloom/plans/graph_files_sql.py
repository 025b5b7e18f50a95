"""DuckDB reference queries for the N-Triples jobs in :mod:`pharmaloom.plans.graph_files`."""

from pharmaloom.catalogue import definitions_sql as sql

_UNICODE_ESCAPE = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
_IRI = rf'<[A-Za-z][A-Za-z0-9+.-]*:(?:[^\x00-\x20<>"{{}}|^`\\]|{_UNICODE_ESCAPE})*>'
_BLANK_NODE = r"_:[\pL0-9_:](?:[\pL0-9_:.-]*[\pL0-9_:-])?"
_QUOTED_LITERAL = rf""""(?:[^"\\]|\\[tbnrf"''\\]|{_UNICODE_ESCAPE})*\""""
_STATEMENT_PATTERN = (
    rf"^[ \t]*({_IRI}|{_BLANK_NODE})[ \t]*({_IRI})[ \t]*"
    rf"(?:({_IRI}|{_BLANK_NODE})|({_QUOTED_LITERAL})(?:@([a-zA-Z]+(?:-[a-zA-Z0-9]+)*)|\^\^({_IRI}))?)"
    r"[ \t]*\.[ \t]*(?:#.*)?$"
)


def _decode_term_sql(term: str) -> str:
    return rf"""CASE WHEN {term}[1] = '_' THEN {term} WHEN {term} <> '' THEN coalesce(
        array_to_string([CASE
            WHEN piece[1] <> '\' THEN piece
            WHEN len(piece) > 2 THEN chr(('0x' || piece[3:])::INT)
            ELSE translate(piece[2], 'tbnrf', chr(9) || chr(8) || chr(10) || chr(13) || chr(12)) END
            FOR piece IN regexp_extract_all({term}[2:-2], '[^\\]+|{_UNICODE_ESCAPE}|\\.')], ''), '') END"""


SCAN_NTRIPLES = f"""
    SELECT {_decode_term_sql("s")} AS subj, {_decode_term_sql("p")} AS pred, {_decode_term_sql("(node || quoted)")} AS obj,
        CASE node[1] WHEN '<' THEN 'iri' WHEN '_' THEN 'blank' ELSE 'literal' END AS obj_kind,
        nullif(tag, '') AS lang, {_decode_term_sql("kind")} AS datatype
    FROM (SELECT unnest(regexp_extract(line_text, '{_STATEMENT_PATTERN}',
            ['s', 'p', 'node', 'quoted', 'tag', 'kind']))
        FROM nt_lines WHERE regexp_matches(line_text, '{_STATEMENT_PATTERN}'))"""

RDF_PRODUCT_TABLE = (
    f"WITH triples AS MATERIALIZED ({SCAN_NTRIPLES}) {sql.PRODUCT_TABLE}"
)
