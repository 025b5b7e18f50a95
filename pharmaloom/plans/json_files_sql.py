"""DuckDB SQL equivalents of the jobs in :mod:`pharmaloom.plans.json_files`."""

from pharmaloom.catalogue import definitions_sql as sql

_LOG_ENTRIES = f"""(
    SELECT line_id, log_path, {sql.json_member("reason")} AS reason,
        {sql.json_member("record")} AS record
    FROM {sql.json_objects("reject_lines")})"""

SCAN_REJECT_LOG = f"SELECT log_path, reason, record FROM {_LOG_ENTRIES}"

LIMIT_ROWS = f"""
    SELECT log_path, row_number() OVER (PARTITION BY log_path ORDER BY line_id)::INT AS entry_no,
        reason, record
    FROM {_LOG_ENTRIES} QUALIFY entry_no <= 100"""

REJECT_REASONS = f"""
    SELECT regexp_extract(reason, '^[^:]*') AS reason_kind, count(*) AS n_entries,
        count(DISTINCT record) AS n_records, count(DISTINCT log_path) AS n_logs
    FROM {_LOG_ENTRIES} GROUP BY ALL"""

SCAN_JSON = f"SELECT * FROM {sql.LABELS}"

INFER_JSON_SCHEMA = f"""
    WITH objects AS MATERIALIZED {sql.json_objects("class_lines")},
    members AS (
        SELECT key AS member_name, CASE
            WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
            WHEN regexp_full_match(value::VARCHAR, '-?[0-9]+') THEN 'integer'
            ELSE 'number' END AS json_type
        FROM objects, json_each(line_text)
        QUALIFY id = max(id) OVER (PARTITION BY line_id, key))
    SELECT member_name, json_type, count(*) AS n_lines,
        ((SELECT count(*) FROM objects) - sum(count(*)) OVER (PARTITION BY member_name))::BIGINT
            AS n_absent
    FROM members GROUP BY member_name, json_type"""
