"""DuckDB reference queries for :mod:`pharmaloom.plans.graph_tables`."""

from pharmaloom.catalogue import definitions_sql as sql

_MEMBERS = (
    f"(SELECT DISTINCT subj, obj FROM {sql.triples_with_predicate('composedBy')})"
)

PACK_STATEMENTS = f"""(
    SELECT CASE pred WHEN '{sql.NS}label' THEN 'name' WHEN '{sql.NS}titulaire' THEN 'holder'
            WHEN '{sql.NS}ephMRA' THEN 'market_class' WHEN '{sql.NS}notation' THEN 'ucd13'
            END AS property_name,
        {sql.term_id("subj")} AS cip13, obj,
        CASE WHEN property_name = 'ucd13' THEN {sql.term_id("obj")} END AS obj_id, subj, lang
    FROM triples WHERE property_name IS NOT NULL)"""

FILTER_TRIPLE_PATTERN = (
    f"SELECT property_name, cip13, obj, obj_id FROM {PACK_STATEMENTS}"
)

JOIN_TRIPLE_STAR = f"""
    SELECT id AS bundle_id, n.obj AS name, h.obj AS holder, {sql.term_id("m.obj")} AS member_id
    FROM {sql.triples_with_predicate("label")} n JOIN {sql.triples_with_predicate("titulaire")} h USING (id)
        JOIN {sql.triples_with_predicate("composedBy")} m USING (id)"""

PRODUCT_SHEET = f"""
    SELECT cip13,
        coalesce(min(obj) FILTER (property_name = 'name' AND lang = 'fr'),
            min(obj) FILTER (property_name = 'name')) AS name,
        min(obj) FILTER (property_name = 'holder') AS holder,
        min(obj) FILTER (property_name = 'market_class') AS market_class,
        min(obj_id) AS ucd13, count(DISTINCT obj_id) AS n_units
    FROM {PACK_STATEMENTS} WHERE cip13 IS NOT NULL GROUP BY cip13"""

BUNDLE_MARKET_CLASSES = f"""
    SELECT m.subj AS bundle, c.obj AS market_class, count(DISTINCT m.obj) AS n_members, all_members
    FROM (SELECT *, count(*) OVER (PARTITION BY subj) AS all_members FROM {_MEMBERS}) m
        JOIN {sql.triples_with_predicate("ephMRA")} c ON c.subj = m.obj
    GROUP BY ALL"""

_REACHABILITY_CTE = f"""
    WITH RECURSIVE links AS MATERIALIZED {_MEMBERS},
    reached (bundle, member, n_links) USING KEY (bundle, member) AS (
        SELECT subj, obj, 1 FROM links
        UNION ALL
        SELECT DISTINCT r.bundle, l.obj, r.n_links + 1
        FROM reached r JOIN links l ON l.subj = r.member
            ANTI JOIN recurring.reached known ON known.bundle = r.bundle AND known.member = l.obj)
    """

BUNDLE_CLOSURE = f"""{_REACHABILITY_CTE}
    SELECT *, member NOT IN (SELECT subj FROM links) AS is_leaf
    FROM reached WHERE bundle <> member"""

BUNDLE_LOOPS = (
    f"{_REACHABILITY_CTE} SELECT bundle, n_links FROM reached WHERE bundle = member"
)

MARKET_CLASS_ROLLUP = f"""
    WITH RECURSIVE parents AS MATERIALIZED {sql.triples_with_predicate("subClassOf")},
    packs AS MATERIALIZED {sql.triples_with_predicate("ephMRA")},
    below (market_class, descendant) AS (
        SELECT obj, obj
        FROM (SELECT obj FROM packs UNION SELECT obj FROM parents UNION SELECT subj FROM parents)
        UNION
        SELECT market_class, subj FROM below JOIN parents ON obj = descendant)
    SELECT market_class, count(DISTINCT subj) FILTER (obj = market_class) AS direct_packs,
        count(DISTINCT subj) AS total_packs
    FROM below LEFT JOIN packs ON obj = descendant GROUP BY market_class"""
