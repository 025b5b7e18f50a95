"""DuckDB SQL equivalents of the jobs in :mod:`pharmaloom.plans.recovery`."""

from pharmaloom.catalogue import definitions_sql as sql
from pharmaloom.plans.json_files_sql import SCAN_REJECT_LOG

_UTF8_LINES = """(
    SELECT line_id, file_name, received_at, TRY(decode(line_bytes)) AS line_text FROM price_lines
    WHERE length(line_text) < octet_length(line_bytes))"""


def _extract_short_code_sql(long_code: str) -> str:
    return f"""CASE WHEN {long_code} > 0 AND length(({long_code})::VARCHAR) = 13
            AND {long_code} // 100000000 IN (SELECT cip13 // 100000000 FROM presentations
                GROUP BY 1 HAVING avg((cip13 // 10 % 10000000 = cip7)::INT) > 0.5)
        THEN {long_code} // 10 % 10000000 END"""


def _repair_status_sql(column: str, status: str) -> str:
    normalized = f"trim(regexp_replace(lower(strip_accents({column})), '[^\\pL\\pN]+', ' ', 'g'))"
    return f"""CASE WHEN {column} <> '{status}' AND {normalized} = lower(strip_accents('{status}'))
        THEN '{status}' END"""


def _repair_amount_sql(column: str) -> str:
    return rf"""CASE WHEN ({sql.amount(column)}) IS NULL AND regexp_full_match({column},
            ' *[+-]?(\d{{1,15}}|\d{{1,3}}([,. \xa0]\d{{3}}){{1,4}})[.,]\d\d([ \xa0]?€)? *')
        THEN regexp_replace({column}, '[^-+\d]', '', 'g')[:-3] || ','
            || regexp_replace({column}, '\D', '', 'g')[-2:] END"""


_REPAIR_EXPRESSIONS = {
    "cip7": f"if(cip7 IS NULL, {_extract_short_code_sql('cip13')}, NULL)::VARCHAR",
    "admin_status": _repair_status_sql("admin_status", "Présentation active"),
    "market_status": _repair_status_sql(
        "market_status", "Déclaration de commercialisation"
    ),
    "declared_on": r"""CASE WHEN declared_on NOT LIKE '%0000%'
            AND regexp_full_match(declared_on, '\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d')
        THEN nullif(strftime(try_strptime(declared_on, ['%d/%m/%Y', '%Y-%m-%d']), '%d/%m/%Y'),
            declared_on) END""",
    **{
        column: _repair_amount_sql(column)
        for column in ("base_price", "final_price", "tax")
    },
}

ENCODING_AUDIT = f"""
    SELECT file_name, count(*) AS n_lines, count(line_text) AS n_utf8,
        count(*) FILTER (fault IS NULL AND on_sale) AS n_lost_on_sale
    FROM price_lines LEFT JOIN {sql.VALIDATED_LINES.replace(sql.DECODED_LINES, _UTF8_LINES)}
        USING (line_id, file_name)
    GROUP BY file_name"""

FIELD_REPAIRS = " UNION ALL ".join(
    f"""SELECT cis, cip7, cip13, '{column}' AS column_name, {column}::VARCHAR AS stated,
        {proposal} AS proposed
    FROM presentations WHERE proposed IS NOT NULL"""
    for column, proposal in _REPAIR_EXPRESSIONS.items()
)

REJECT_FOLLOW_UP = f"""
    SELECT record, count(*) AS n_entries, cip7, CASE WHEN cip7 IS NULL THEN 'unidentified'
        WHEN cip7 IN (SELECT cip7 FROM {sql.ALL_VALID_DECLARATIONS}) THEN 'declared'
        ELSE 'missing' END AS status
    FROM (SELECT record, {sql.integer("split_part(record, chr(9), 7)")} AS code,
            coalesce({sql.integer("split_part(record, chr(9), 2)")}, {_extract_short_code_sql("code")}) AS cip7
        FROM ({SCAN_REJECT_LOG}) WHERE record IS NOT NULL)
    GROUP BY record, cip7"""
