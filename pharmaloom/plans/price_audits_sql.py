"""DuckDB SQL equivalents of the jobs in :mod:`pharmaloom.plans.price_audits`."""

from pharmaloom.catalogue import definitions_sql as sql

_REJECT_REASONS = [
    "bad_date",
    "null_cis",
    "null_cip7",
    "null_cip13",
    "negative_base",
    "negative_tax",
    "negative_final",
]
_FIRST_FAILED_STEPS = f"""(
    SELECT *, coalesce(list_position({_REJECT_REASONS}, fault), CASE WHEN on_sale THEN 10
        WHEN admin_status = 'Présentation active' THEN 9 ELSE 8 END) AS stop_no
    FROM {sql.VALIDATED_PRESENTATIONS})"""

AUDIT_REJECTIONS = f"""
    SELECT fault AS rule_name, cis, cip7, cip13 FROM {sql.VALIDATED_PRESENTATIONS}
    WHERE fault IS NOT NULL"""

FILTER_FUNNEL = f"""
    WITH stops AS MATERIALIZED {_FIRST_FAILED_STEPS}
    SELECT step_no::INT AS step_no, step_name,
        (SELECT count(*) FROM stops WHERE stop_no > step_no) AS rows_left,
        (SELECT count(*) FROM stops WHERE stop_no = step_no) AS rows_removed
    FROM (SELECT unnest(range(10)) AS step_no, unnest(['input', 'date', 'cis', 'cip7', 'cip13',
        'base_price', 'tax', 'final_price', 'active', 'marketed']) AS step_name)"""

EXCEPT_KEYS = f"""
    WITH keyed AS (
        SELECT stop_no, step_no, rule_name, if(rule_name = 'null_cis', NULL, cis) AS cis,
            if(rule_name = 'null_cip7', NULL, cip7) AS cip7,
            if(rule_name = 'null_cip13', NULL, cip13) AS cip13
        FROM (SELECT *, unnest(range(2, 8)) AS step_no, unnest({_REJECT_REASONS[1:]}) AS rule_name
            FROM {_FIRST_FAILED_STEPS}))
    SELECT rule_name, cis, cip7, cip13 FROM keyed WHERE stop_no >= step_no
    EXCEPT SELECT rule_name, cis, cip7, cip13 FROM keyed WHERE stop_no > step_no"""

EXCEPT_ROWS = f"""
    WITH judged AS {sql.VALIDATED_PRESENTATIONS}
    SELECT {sql.FIELDS} FROM (
        SELECT * REPLACE (base AS base_price, stated AS final_price, levy AS tax) FROM judged)
    EXCEPT SELECT {sql.FIELDS} FROM (
        SELECT * REPLACE ({sql.STRICT_AMOUNTS}) FROM judged WHERE is_complete)"""

PRICE_REPAIR_AUDIT = f"""
    SELECT cis, cip7, cip13, stated AS stated_price, price AS repaired_price,
        CASE WHEN stated IS NULL THEN 'filled' WHEN price IS NULL THEN 'erased'
            ELSE 'corrected' END AS change_kind,
        (price - stated)::DECIMAL(18, 2) AS difference
    FROM {sql.VALID_PRESENTATIONS} WHERE stated IS DISTINCT FROM price"""

AMOUNT_PROFILE = f"""
    SELECT column_name,
        CASE WHEN cell IS NULL THEN 'missing' WHEN value IS NULL THEN 'junk'
            WHEN value < 0 THEN 'negative' WHEN value = 0 THEN 'zero'
            ELSE 'positive' END AS outcome,
        count(*) AS n_cells, min(value) AS min_amount, max(value) AS max_amount,
        sum(value) AS sum_amount
    FROM (SELECT *, {sql.amount("cell")} AS value FROM presentations
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (base_price, final_price, tax)))
    GROUP BY ALL"""

NULL_PROFILE = f"""
    WITH cells AS (
        SELECT unnest(range(1, 14)) AS place, unnest(cells) AS cell, list_count(cells) AS n_filled
        FROM (SELECT [{sql.FIELDS}] AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM presentations)))
    SELECT column_name, count(n_filled) FILTER (cell IS NULL) AS n_null,
        count(*) FILTER (cell IS NULL AND n_filled = 12) AS n_only_null,
        count(DISTINCT cell) AS n_distinct
    FROM (SELECT unnest(range(1, 14)) AS place,
            unnest(regexp_extract_all('{sql.FIELDS}', '[a-z0-9_]+')) AS column_name)
        LEFT JOIN cells USING (place)
    GROUP BY column_name"""

REFUND_RATE_PROFILE = """
    SELECT refund_rate, replace(refund_rate, '%', '') AS stripped,
        CASE WHEN regexp_full_match(trim(stripped, ' '), '[0-9]{1,3}')
            THEN trim(stripped, ' ')::INT END AS rate_value,
        n_rows, n_rows / sum(n_rows) OVER () AS row_share
    FROM (SELECT refund_rate, count(*) AS n_rows FROM presentations GROUP BY refund_rate)"""

FLOAT_AMOUNT_AUDIT = f"""
    SELECT cip7, {sql.double("base_price")} AS base_value,
        {sql.double("final_price")} AS final_value, {sql.double("tax")} AS tax_value,
        base_value + tax_value AS float_total,
        (({sql.amount("base_price")}) + ({sql.amount("tax")}))::DECIMAL(18, 2) AS exact_total,
        float_total = exact_total::VARCHAR::DOUBLE AS totals_agree
    FROM presentations"""
