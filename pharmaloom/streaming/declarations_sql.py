"""DuckDB reference queries for the final results of :mod:`pharmaloom.streaming.declarations`."""

from pharmaloom.catalogue import definitions_sql as sql

STREAM_PRICE_INGEST = f"""
    SELECT file_name, count(*) AS n_lines, count(reason) AS n_malformed,
        count(fault) - count(reason) AS n_dropped, count(*) - count(fault) AS n_clean,
        coalesce(sum(price) FILTER (fault IS NULL), 0) AS price_sum
    FROM {sql.VALIDATED_LINES} GROUP BY file_name"""

STREAM_CURRENT_PRICES = f"""
    SELECT cip7, cis, declared_on, price AS final_price,
        count(*) OVER (PARTITION BY cip7) AS n_declarations
    FROM {sql.VALID_PRESENTATIONS}
    QUALIFY row_number() OVER (PARTITION BY cip7 ORDER BY declared_on DESC NULLS LAST,
        received_at DESC, price DESC NULLS LAST, cis DESC) = 1"""

STREAM_TRAINING_ROWS = f"""
    SELECT cip7, cis, class_id, substance_code, form, product, price AS final_price
    FROM {sql.ON_SALE} JOIN {sql.LABELS} USING (cip7) JOIN {sql.ELIGIBLE} USING (cis)
        JOIN products USING (cis)"""
