"""DuckDB reference queries for the exact results of :mod:`pharmaloom.plans.graph_audits`."""

from pharmaloom.catalogue import definitions_sql as sql
from pharmaloom.plans.graph_tables_sql import PACK_STATEMENTS

JOIN_KEY_OVERLAP = f"""
    WITH ids AS (
        SELECT {sql.term_id("subj")} AS id, count(*) FILTER (pred LIKE '%composedBy') AS n_left,
            count(*) FILTER (pred LIKE '%ephMRA') AS n_right
        FROM triples WHERE pred IN ('{sql.NS}composedBy', '{sql.NS}ephMRA') GROUP BY ALL)
    SELECT side, count(id) AS n_ids, coalesce(sum(n_left), 0)::BIGINT AS left_rows,
        coalesce(sum(n_right), 0)::BIGINT AS right_rows
    FROM (SELECT unnest(['left_only', 'shared', 'right_only', 'no_id']) AS side)
        LEFT JOIN ids ON side = CASE WHEN id IS NULL THEN 'no_id' WHEN n_right = 0 THEN 'left_only'
            WHEN n_left = 0 THEN 'right_only' ELSE 'shared' END
    GROUP BY side"""

PREDICATE_OVERLAP = f"""
    WITH ids AS (
        SELECT DISTINCT pred, {sql.term_id("subj")} AS id FROM triples WHERE id IS NOT NULL),
    sizes AS (SELECT pred, count(*) AS n FROM ids GROUP BY pred),
    shared AS (
        SELECT a.pred AS pred_a, b.pred AS pred_b, count(*) AS n
        FROM ids a JOIN ids b USING (id) GROUP BY ALL)
    SELECT a.pred AS pred_a, b.pred AS pred_b, a.n AS ids_a, b.n AS ids_b,
        coalesce(shared.n, 0) AS shared_ids, shared_ids / (a.n + b.n - shared_ids) AS jaccard
    FROM sizes a JOIN sizes b ON a.pred < b.pred
        LEFT JOIN shared ON shared.pred_a = a.pred AND shared.pred_b = b.pred"""

STAR_JOIN_FANOUT = f"""
    SELECT cip13, count(DISTINCT subj) AS n_subjects,
        count(*) FILTER (property_name = 'name') AS n_names,
        count(*) FILTER (property_name = 'holder') AS n_holders,
        count(*) FILTER (property_name = 'market_class') AS n_classes,
        count(*) FILTER (property_name = 'ucd13') AS n_units,
        n_names * n_holders * n_classes * n_units AS n_rows
    FROM {PACK_STATEMENTS} WHERE cip13 IS NOT NULL
    GROUP BY cip13 HAVING n_rows <> 1 OR n_subjects > 1"""
