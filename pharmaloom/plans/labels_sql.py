"""DuckDB SQL equivalents of the jobs in :mod:`pharmaloom.plans.labels`."""

from pharmaloom.catalogue import definitions_sql as sql

_BASE_COHORT = """
    SELECT [117, 372, 394]::BIGINT[] AS classes,
        [94037, 2202, 2092, 1014]::BIGINT[] AS substances"""


def _safe_pairs_sql(cohort: str) -> str:
    return f"""
        FROM pairs p JOIN {cohort} c ON NOT list_contains(c.substances, p.substance_code)
        WHERE NOT EXISTS (FROM pairs o WHERE o.substance_code = p.substance_code
                AND o.class_id <> p.class_id AND list_contains(c.classes, o.class_id))
            AND (list_contains(c.classes, p.class_id) OR NOT EXISTS (FROM pairs o
                WHERE o.class_id = p.class_id AND list_contains(c.substances, o.substance_code)))"""


def _grow_cohort_cte(round_no: int) -> str:
    return f"""cohort_{round_no} AS MATERIALIZED (
        SELECT {round_no} AS round_no, p.substance_code, p.class_id, n AS n_rows,
            list_append(classes, p.class_id) AS classes,
            list_append(substances, p.substance_code) AS substances
        {_safe_pairs_sql(f"cohort_{round_no - 1}")}
        ORDER BY n DESC, p.substance_code, p.class_id LIMIT 1)"""


DISTINCT_PAIRS = f"""
    SELECT DISTINCT substance_code, class_id FROM labelled_packs WHERE {sql.IN_WORKING_COHORT}"""

PAIR_EXISTS = f"""
    SELECT substance_code::BIGINT AS substance_code, class_id::BIGINT AS class_id,
        (n IS NOT NULL AND {sql.IN_WORKING_COHORT})::INT AS in_cohort,
        (n IS NOT NULL)::INT AS in_table
    FROM (VALUES (2202, 117), (2202, 394), (2092, 204), (2092, 117), (159, 1810))
            probes (substance_code, class_id)
        LEFT JOIN {sql.PAIRS} USING (substance_code, class_id)"""

PAIR_COUNTS = """
    SELECT substance_code, class_id, count(*) AS n_rows, count(DISTINCT cip7) AS n_packs,
        count(DISTINCT cis) AS n_products
    FROM labelled_packs GROUP BY ALL"""

LABEL_AMBIGUITY = f"""
    SELECT *, n_rows - majority_rows AS minority_rows, minority_rows / n_rows AS error_floor
    FROM (SELECT substance_code, count(*) AS n_rows, count(DISTINCT class_id) AS n_classes
            FROM labelled_packs GROUP BY ALL)
        JOIN {sql.MAJORITY_CLASSES} USING (substance_code)"""

EVALUATE_ACCURACY = f"""
    WITH scored AS MATERIALIZED (FROM labelled_packs JOIN {sql.MAJORITY_CLASSES} USING (substance_code))
    SELECT class_id, n_rows, coalesce(n_chosen, 0) AS n_predicted, n_correct,
        n_correct / n_rows AS class_recall, n_correct / n_chosen AS class_precision,
        sum(n_correct) OVER () / sum(n_rows) OVER () AS accuracy
    FROM (SELECT class_id, count(*) AS n_rows,
            count(*) FILTER (class_id = majority_class) AS n_correct FROM scored GROUP BY ALL)
        LEFT JOIN (SELECT majority_class AS class_id, count(*) AS n_chosen
            FROM scored GROUP BY majority_class) USING (class_id)"""

COHORT_ACCURACY_CEILING = f"""
    WITH cohorts (cohort, classes, substances) AS (VALUES
        ('q6', [117, 372], [94037, 2202]),
        ('q7', [117, 372], [94037, 2202, 2092]),
        ('q8', [117, 372, 394], [94037, 2202, 2092, 1014]),
        ('q9', [117, 372, 394, 204], [94037, 2202, 2092, 1014, 24245]),
        ('q11', [117, 372, 394, 56, 422], [94037, 2202, 2092, 1014, 24563, 23957, 30981]),
        ('all', NULL, NULL)),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY cohort, substance_code ORDER BY n DESC) AS place
        FROM cohorts LEFT JOIN {sql.PAIRS} ON cohort = 'all'
            OR list_contains(classes, class_id) AND list_contains(substances, substance_code))
    SELECT cohort, coalesce(sum(n), 0)::BIGINT AS n_rows,
        count(DISTINCT substance_code) AS n_substances, count(DISTINCT class_id) AS n_classes,
        count(*) FILTER (place = 2) AS n_ambiguous,
        coalesce(sum(n) FILTER (place = 1), 0)::BIGINT AS best_rows,
        best_rows / nullif(n_rows, 0) AS best_accuracy
    FROM ranked GROUP BY cohort"""

SAFE_PAIRS = f"""
    WITH pairs AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY substance_code) = 1 AS is_exclusive FROM {sql.PAIRS})
    SELECT substance_code, class_id, n AS n_rows, is_exclusive {_safe_pairs_sql(f"({_BASE_COHORT})")}"""

GROW_COHORT = f"""
    WITH pairs AS MATERIALIZED {sql.PAIRS}, cohort_0 AS ({_BASE_COHORT}),
        {_grow_cohort_cte(1)}, {_grow_cohort_cte(2)}, {_grow_cohort_cte(3)}
    SELECT round_no, substance_code, class_id, n_rows,
        (SELECT sum(n) FROM pairs o WHERE list_contains(classes, o.class_id)
            AND list_contains(substances, o.substance_code))::BIGINT AS cohort_rows
    FROM (FROM cohort_1 UNION ALL FROM cohort_2 UNION ALL FROM cohort_3)"""

AMBIGUITY_COMPONENTS = f"""
    WITH RECURSIVE pairs AS MATERIALIZED {sql.PAIRS},
    ties AS MATERIALIZED (
        SELECT DISTINCT a.class_id, b.class_id AS other
        FROM pairs a JOIN pairs b USING (substance_code)),
    reach AS (
        FROM ties
        UNION SELECT r.class_id, t.other FROM reach r JOIN ties t ON t.class_id = r.other),
    grouped AS (
        FROM pairs JOIN (SELECT class_id, min(other) AS root FROM reach GROUP BY ALL)
            USING (class_id))
    SELECT unnest(list(DISTINCT substance_code)) AS substance_code, min(substance_code) AS group_id,
        count(DISTINCT substance_code) AS n_substances, count(DISTINCT class_id) AS n_classes,
        sum(n)::BIGINT AS n_rows
    FROM grouped GROUP BY root"""
