"""DuckDB reference queries for the deterministic results of :mod:`pharmaloom.plans.features`."""

_NUMBER_PATTERN = "[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?"

POINTS = f"""(
    SELECT label, [entry FOR entry IN entries IF entry.value <> 0] AS entries
    FROM (SELECT TRY_CAST(words[1] AS DOUBLE) + 0 AS label,
            [{{'index': TRY_CAST(split_part(word, ':', 1) AS DOUBLE),
                'value': TRY_CAST(split_part(word, ':', 2) AS DOUBLE)}} FOR word IN words[2:]]
                AS entries
        FROM (SELECT regexp_extract_all(line_text, '[^ ]+') AS words FROM svm_lines
            WHERE regexp_full_match(line_text, ' *{_NUMBER_PATTERN}( +[0-9]+:{_NUMBER_PATTERN})* *')))
    WHERE isfinite(label) AND len(entries) = len([place FOR place IN range(1, len(entries) + 1)
        IF entries[place].index BETWEEN coalesce(entries[place - 1].index, 0) + 1 AND 64
            AND isfinite(entries[place].value)]))"""

INDEX_LABELS = """
    SELECT class_id, count(*) AS n_rows,
        row_number() OVER (ORDER BY count(*) DESC, class_id::VARCHAR)::INT - 1 AS label_index
    FROM labelled_packs GROUP BY class_id"""

ONE_HOT = """
    SELECT cip7, class_id, codes.*
    FROM labelled_packs JOIN (
        SELECT substance_code, max(substance_code) OVER () AS raw_size,
            nullif(substance_code, raw_size) AS raw_slot, count(*) OVER () AS compact_size,
            row_number() OVER (ORDER BY count(*) DESC, substance_code::VARCHAR) - 1 AS compact_slot
        FROM labelled_packs WHERE substance_code >= 0 GROUP BY substance_code
    ) codes USING (substance_code)"""

EXPORT_LIBSVM = """
    SELECT class_id || ' ' || dense_rank() OVER (ORDER BY substance_code) || ':1' AS line_text,
        substance_code, count(*) AS n_lines
    FROM labelled_packs WHERE substance_code IS NOT NULL GROUP BY substance_code, class_id"""

SCAN_LIBSVM = f"""
    SELECT label, entry.index::INT - 1 AS slot, entry.value AS slot_value, n_nonzero
    FROM (SELECT label, len(entries)::INT AS n_nonzero,
        unnest(list_resize(entries, greatest(len(entries), 1))) AS entry FROM {POINTS})"""

INDEX_VECTOR = f"""
    WITH counts AS (
        SELECT slot::INT AS slot,
            coalesce([entry.value FOR entry IN entries IF entry.index = slot + 1][1], 0) AS value,
            count(*) AS n
        FROM (SELECT entries, unnest(range(64)) AS slot FROM {POINTS}) GROUP BY ALL)
    SELECT slot, if(n_values <= 4, place::INT - 1, NULL) AS category_index,
        if(n_values <= 4, value, NULL) AS slot_value, sum(n)::BIGINT AS n_points
    FROM (SELECT *, count(*) OVER (PARTITION BY slot) AS n_values,
        row_number() OVER (PARTITION BY slot ORDER BY value <> 0, value) AS place FROM counts)
    GROUP BY ALL"""
