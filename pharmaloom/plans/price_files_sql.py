"""DuckDB SQL equivalents of the jobs in :mod:`pharmaloom.plans.price_files`."""

from pharmaloom.catalogue import definitions_sql as sql

TRANSCODE_TEXT = f"""
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
        line_text
    FROM {sql.DECODED_LINES}"""

SCAN_DELIMITED = f"""
    SELECT file_name, {sql.FIELDS} FROM {sql.PARSED_LINES}
    QUALIFY line_text <> '' AND NOT (line_id = min(line_id) OVER (PARTITION BY file_name)
        AND regexp_full_match(coalesce(first_field, ''), '[cC][iI][sS]'))"""

SCAN_QUARANTINE = f"""
    SELECT file_name, line_text AS record, reason FROM {sql.PARSED_LINES}
    WHERE reason IS NOT NULL"""

CLEAN_STRICT = f"""
    SELECT {sql.FIELDS}
    FROM (SELECT * REPLACE ({sql.STRICT_AMOUNTS}) FROM {sql.VALIDATED_LINES} WHERE is_complete)"""

CLEAN_TOLERANT = f"""
    SELECT {sql.FIELDS}
    FROM (SELECT * REPLACE ({sql.REPAIRED_AMOUNTS}) FROM {sql.VALIDATED_LINES} WHERE fault IS NULL)"""

COUNT_ROWS = f"""
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_complete) AS strict_rows,
        count(*) FILTER (fault IS NULL) AS tolerant_rows,
        count(*) FILTER (is_complete AND fault IS NULL) AS both_rows,
        count(*) FILTER (NOT is_complete AND fault IS NOT NULL) AS neither_rows
    FROM {sql.VALIDATED_LINES} GROUP BY file_name"""

PRICE_UPSERT = f"""
    SELECT cip7, cis, cip13, declared_on, price AS final_price, on_sale
    FROM {sql.ALL_VALID_DECLARATIONS}
    QUALIFY row_number() OVER (PARTITION BY cip7 ORDER BY declared_on DESC NULLS LAST,
        received_at DESC, price DESC NULLS LAST, cis DESC, cip13 DESC, on_sale DESC) = 1"""
