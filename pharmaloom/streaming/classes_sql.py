"""DuckDB reference queries for the final results of :mod:`pharmaloom.streaming.classes`."""

from pharmaloom.catalogue import definitions_sql as sql

STREAM_AMBIGUITY_ALERTS = f"""
    SELECT substance_code, class_id, n AS n_rows, majority_class, majority_rows
    FROM {sql.PAIRS} JOIN {sql.MAJORITY_CLASSES} USING (substance_code)
    WHERE class_id <> majority_class"""

STREAM_SCORING = f"""
    SELECT cis, substance_code, predicted_class
    FROM compositions LEFT JOIN {sql.COHORT_PREDICTIONS} USING (substance_code)
    WHERE nature = 'SA'"""
