"""DuckDB SQL equivalents of the exact jobs in :mod:`pharmaloom.plans.join_audits`."""

from pharmaloom.catalogue import definitions_sql as sql


def _join_overlap_sql(name: str, left: str, right: str) -> str:
    return f"""
        SELECT '{name}' AS link_name, count(l.k) FILTER (r.k IS NULL) AS left_only,
            count(*) FILTER (l.k = r.k) AS shared_keys,
            count(r.k) FILTER (l.k IS NULL) AS right_only,
            coalesce(sum(n) FILTER (r.k IS NULL), 0)::BIGINT AS lost_rows
        FROM (SELECT k, count(*) AS n FROM (SELECT {left}) keys (k) GROUP BY k) l
            FULL JOIN (SELECT DISTINCT {right}) r (k) ON l.k = r.k"""


def _key_conflicts_sql(name: str, table: str, key_col: str, value_col: str) -> str:
    return f"""
        SELECT '{name}' AS check_name, {key_col} AS code, count(DISTINCT {value_col}) AS n_values,
            count({value_col}) AS n_rows
        FROM {table} WHERE {key_col} IS NOT NULL GROUP BY {key_col} HAVING n_values > 1"""


SOURCE_OVERLAP = " UNION ALL ".join(
    [
        _join_overlap_sql(
            "pack_product", "cis FROM presentations", "cis FROM products"
        ),
        _join_overlap_sql(
            "pack_composition", "cis FROM presentations", "cis FROM compositions"
        ),
        _join_overlap_sql(
            "composition_product", "cis FROM compositions", "cis FROM products"
        ),
        _join_overlap_sql(
            "pack_class", "cip7 FROM presentations", f"cip7 FROM {sql.LABELS}"
        ),
        _join_overlap_sql(
            "pack_graph",
            "cip13 FROM presentations",
            f"{sql.term_id('subj')} FROM triples",
        ),
    ]
)

KEY_CONFLICTS = " UNION ALL ".join(
    [
        _key_conflicts_sql("pack_product", "presentations", "cip7", "cis"),
        _key_conflicts_sql("pack_long_code", "presentations", "cip7", "cip13"),
        _key_conflicts_sql("product_name", "products", "cis", "product"),
        _key_conflicts_sql(
            "substance_name", "compositions", "substance_code", "substance_name"
        ),
    ]
)

JOIN_FANOUT = f"""
    SELECT *, pack_rows * composition_rows * product_rows AS joined_rows,
        joined_rows / sum(joined_rows) OVER () AS row_share
    FROM (SELECT cis, count(*) AS pack_rows FROM {sql.ON_SALE} GROUP BY cis)
        JOIN (SELECT cis, count(*) AS composition_rows FROM {sql.ELIGIBLE} GROUP BY cis) USING (cis)
        JOIN (SELECT cis, count(*) AS product_rows FROM products GROUP BY cis) USING (cis)"""

PACK_EXCLUSION_REASONS = f"""
    SELECT cip7, max(stage)::INT AS stage_no,
        ['unsound', 'not_on_sale', 'no_composition', 'not_eligible', 'no_product', 'no_class',
            'included'][stage_no] AS outcome
    FROM (SELECT cip7, CASE WHEN fault IS NOT NULL THEN 1 WHEN NOT on_sale THEN 2
            WHEN NOT EXISTS (FROM compositions c WHERE c.cis = p.cis) THEN 3
            WHEN NOT EXISTS (FROM {sql.ELIGIBLE} c WHERE c.cis = p.cis) THEN 4
            WHEN NOT EXISTS (FROM products c WHERE c.cis = p.cis) THEN 5
            WHEN NOT EXISTS (FROM {sql.LABELS} c WHERE c.cip7 = p.cip7) THEN 6 ELSE 7 END AS stage
        FROM {sql.VALIDATED_PRESENTATIONS} p)
    WHERE cip7 IS NOT NULL GROUP BY cip7"""
