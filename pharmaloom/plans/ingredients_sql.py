"""DuckDB reference queries for the deterministic results of :mod:`pharmaloom.plans.ingredients`."""

from pharmaloom.catalogue import definitions_sql as sql

_INJECTION_KEYWORDS = ["inject", "perf", "seringue", "stylo", "vaccin"]


def _first_keyword_sql(text: str) -> str:
    return f"[word FOR word IN {_INJECTION_KEYWORDS} IF contains({text}, word)][1]"


ELIGIBLE_COMPOSITIONS = f"SELECT * FROM {sql.ELIGIBLE} JOIN products USING (cis)"

COMPOSITION_FUNNEL = f"""
    WITH stops AS MATERIALIZED (
        SELECT cis, form || ' ' || dose_ref AS texts, CASE
            WHEN texts IS NULL THEN 1
            WHEN NOT ({sql.HAS_NO_KEYWORD})
                THEN list_position({_INJECTION_KEYWORDS}, {_first_keyword_sql("texts")})
            WHEN nature IS DISTINCT FROM 'SA' THEN 6
            WHEN cis IN (SELECT cis FROM products) THEN 8 ELSE 7 END AS stop_no
        FROM compositions)
    SELECT step_no::INT AS step_no, step_name, count(stop_no) AS rows_left,
        count(DISTINCT cis) AS products_left
    FROM (SELECT unnest(range(8)) AS step_no,
            unnest({["input", *_INJECTION_KEYWORDS, "nature", "product"]}) AS step_name)
        LEFT JOIN stops ON stop_no > step_no
    GROUP BY ALL"""

KEYWORD_EXCLUSION_REVIEW = f"""
    SELECT form, dose_ref,
        CASE WHEN texts IS NULL THEN 'null_text' WHEN as_written IS NOT NULL THEN 'excluded'
            WHEN any_case IS NOT NULL THEN 'case_only' ELSE 'kept' END AS verdict,
        coalesce(as_written, any_case) AS keyword, count(*) AS n_rows,
        count(DISTINCT cis) AS n_products
    FROM (SELECT *, {_first_keyword_sql("texts")} AS as_written, {_first_keyword_sql("lowered")} AS any_case
        FROM (SELECT *, form || ' ' || dose_ref AS texts,
            translate(texts, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
            FROM compositions))
    GROUP BY ALL"""

GENERIC_GROUPS = f"""
    SELECT cis, substances, min(cis) OVER equivalents AS group_id,
        count(*) OVER equivalents AS group_size
    FROM {sql.SUBSTANCE_SETS} WINDOW equivalents AS (PARTITION BY substances)"""

SUBSTANCE_COOCCURRENCE = f"""
    WITH uses AS (
        SELECT *, count(*) OVER (PARTITION BY substance_code) AS n FROM {sql.ACTIVE_SUBSTANCES})
    SELECT a.substance_code AS code_a, b.substance_code AS code_b, count(*) AS n_together,
        a.n AS n_a, b.n AS n_b, count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM uses a JOIN uses b ON a.cis = b.cis AND a.substance_code < b.substance_code
    GROUP BY code_a, code_b, a.n, b.n"""

WIDE_COMPOSITIONS = "SELECT * FROM compositions FULL JOIN products USING (cis)"
