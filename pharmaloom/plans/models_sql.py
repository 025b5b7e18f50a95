"""DuckDB SQL equivalents of the deterministic jobs in :mod:`pharmaloom.plans.models`."""

from pharmaloom.catalogue import definitions_sql as sql

SCORE_UNCLASSIFIED_PACKS = f"""
    SELECT DISTINCT cip7, substance_code, predicted_class
    FROM presentations ANTI JOIN {sql.LABELS} USING (cip7)
        JOIN {sql.ACTIVE_SUBSTANCES} USING (cis)
        JOIN {sql.COHORT_PREDICTIONS} USING (substance_code)
    WHERE cip7 IS NOT NULL"""
