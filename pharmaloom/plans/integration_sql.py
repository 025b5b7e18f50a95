"""DuckDB reference queries for the training table and drift check in :mod:`pharmaloom.plans.integration`."""

from pharmaloom.catalogue import definitions_sql as sql

TRAINING_TABLE = f"""
    SELECT cip7, class_id, cis, pack_label, admin_status, market_status, declared_on, cip13,
        institutional, replace(refund_rate, '%', '') AS refund_rate, price AS final_price, info,
        form, substance_code, substance_name, dosage, dose_ref, nature, product
    FROM (SELECT * FROM {sql.VALIDATED_LINES} WHERE fault IS NULL AND on_sale)
        JOIN {sql.LABELS} USING (cip7) JOIN {sql.ELIGIBLE} USING (cis) JOIN products USING (cis)"""

MODEL_DRIFT_CHECK = f"""
    WITH pairs AS (
        SELECT substance_code, class_id, count(*) FILTER (is_old) AS n_old,
            count(*) FILTER (NOT is_old) AS n_new,
            n_old / nullif(sum(n_old) OVER substance, 0) AS old_share,
            n_new / nullif(sum(n_new) OVER substance, 0) AS new_share
        FROM (SELECT substance_code, class_id, true AS is_old FROM labelled_packs
            UNION ALL SELECT substance_code, class_id, false FROM ({TRAINING_TABLE}))
        WHERE substance_code IS NOT NULL
        GROUP BY substance_code, class_id
        WINDOW substance AS (PARTITION BY substance_code))
    SELECT substance_code, sum(n_old)::BIGINT AS old_rows, sum(n_new)::BIGINT AS new_rows,
        first(class_id ORDER BY n_old DESC, class_id) FILTER (n_old > 0) AS old_class,
        first(class_id ORDER BY n_new DESC, class_id) FILTER (n_new > 0) AS new_class,
        sum(abs(old_share - new_share)) / 2 AS drift, predicted_class,
        sum((class_id = predicted_class)::INT * n_new)::BIGINT AS new_correct
    FROM pairs LEFT JOIN {sql.COHORT_PREDICTIONS} USING (substance_code)
    GROUP BY substance_code, predicted_class"""
