"""DuckDB SQL for the catalogue's formats and datasets, used by the jobs' reference queries.

The SQL reads views named after the sources and shares no code with the jobs it validates.
"""

NS = "http://vocab.example/ns#"

_C1_BYTES = [
    byte for byte in range(0x80, 0xA0) if bytes([byte]).decode("cp1252", "ignore")
]


def integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def day(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
        AND {expr} NOT LIKE '%0000' THEN try_strptime({expr}, '%d/%m/%Y')::DATE END"""


def amount(expr: str) -> str:
    normalized = f"replace(trim({expr}, ' '), ',', '.')"
    return f"""CASE WHEN regexp_full_match({normalized}, '[+-]?[0-9]{{1,15}}([.][0-9]+)?')
        THEN round(regexp_extract({normalized}, '[^.]+([.][0-9]{{1,3}})?')::DECIMAL(20, 3), 2)
        END::DECIMAL(18, 2)"""


def double(expr: str) -> str:
    normalized = (
        rf"regexp_replace(replace({expr}, ',', '.'), '^[\x00- ]+|[\x00- ]+$', '', 'g')"
    )
    return rf"""CASE WHEN regexp_full_match({normalized}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST({normalized} AS DOUBLE)) THEN TRY_CAST({normalized} AS DOUBLE) END"""


def term_id(expr: str) -> str:
    return f"TRY_CAST(left(regexp_extract({expr}, '[0-9]{{7,}}'), 13) AS BIGINT)"


def triples_with_predicate(predicate: str) -> str:
    return f"(SELECT {term_id('subj')} AS id, * FROM triples WHERE pred = '{NS}{predicate}')"


def json_objects(table: str) -> str:
    return f"""(SELECT * FROM {table}
        WHERE CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' END)"""


def json_member(name: str) -> str:
    """Return SQL that extracts the last occurrence of a top-level JSON field as a string."""
    return f"""CASE WHEN json_valid(line_text) THEN list_reverse(line_text ->> '$.*')[
        list_position(list_reverse(json_keys(line_text)), '{name}')] END"""


FIELDS = """cis, cip7, pack_label, admin_status, market_status, declared_on, cip13, institutional,
    refund_rate, base_price, final_price, tax, info"""

DECODED_LINES = f"""(
    SELECT line_id, file_name, received_at, translate(
        coalesce(array_to_string(
            [chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(line_bytes), '..')], ''
        ), ''),
        {" || ".join(f"chr({byte})" for byte in _C1_BYTES)},
        '{bytes(_C1_BYTES).decode("cp1252")}'
    ) AS line_text
    FROM price_lines)"""

PARSED_LINES = f"""(
    SELECT line_id, file_name, received_at, line_text, f[1] AS first_field,
        {integer("f[1]")} AS cis, {integer("f[2]")} AS cip7, f[3] AS pack_label,
        f[4] AS admin_status, f[5] AS market_status, {day("f[6]")} AS declared_on,
        {integer("f[7]")} AS cip13, f[8] AS institutional, f[9] AS refund_rate,
        f[10] AS base_price, f[11] AS final_price, f[12] AS tax, f[13] AS info,
        CASE WHEN len(f) <> 13 THEN 'field_count'
            WHEN f[1] IS NOT NULL AND cis IS NULL THEN 'cis'
            WHEN f[2] IS NOT NULL AND cip7 IS NULL THEN 'cip7'
            WHEN f[6] IS NOT NULL AND declared_on IS NULL THEN 'declared_on'
            WHEN f[7] IS NOT NULL AND cip13 IS NULL THEN 'cip13' END AS reason
    FROM (SELECT *, [nullif(field, '') FOR field IN string_split(line_text, chr(9))] AS f
        FROM {DECODED_LINES}))"""

PARSED_PRESENTATIONS = f"""(
    SELECT * REPLACE ({day("p.declared_on")} AS declared_on),
        CASE WHEN p.declared_on IS NOT NULL AND ({day("p.declared_on")}) IS NULL
            THEN 'bad_date' END AS reason
    FROM presentations p)"""


def _validation_sql(parsed_sql: str) -> str:
    return f"""(
        SELECT *, {amount("base_price")} AS base, {amount("final_price")} AS stated,
            {amount("tax")} AS levy,
            CASE WHEN base > 0 AND levy > 0 THEN base + levy END::DECIMAL(18, 2) AS price,
            coalesce(reason, CASE WHEN cis IS NULL THEN 'null_cis'
                WHEN cip7 IS NULL THEN 'null_cip7' WHEN cip13 IS NULL THEN 'null_cip13'
                WHEN base < 0 THEN 'negative_base' WHEN levy < 0 THEN 'negative_tax'
                WHEN stated < 0 THEN 'negative_final' END) AS fault,
            coalesce(admin_status = 'Présentation active'
                AND market_status = 'Déclaration de commercialisation', false) AS on_sale,
            coalesce(reason IS NULL AND base >= 0 AND levy >= 0 AND cis IS NOT NULL
                AND cip7 IS NOT NULL AND cip13 IS NOT NULL AND declared_on IS NOT NULL
                AND (pack_label || admin_status || market_status || institutional || refund_rate
                    || info) IS NOT NULL, false) AS is_complete
        FROM {parsed_sql})"""


VALIDATED_LINES = _validation_sql(PARSED_LINES)
VALIDATED_PRESENTATIONS = _validation_sql(PARSED_PRESENTATIONS)
VALID_PRESENTATIONS = f"(SELECT * FROM {VALIDATED_PRESENTATIONS} WHERE fault IS NULL)"
ALL_VALID_DECLARATIONS = f"""(
    FROM (FROM {VALIDATED_PRESENTATIONS} UNION ALL BY NAME FROM {VALIDATED_LINES}) WHERE fault IS NULL)"""
ON_SALE = f"(SELECT * FROM {VALID_PRESENTATIONS} WHERE on_sale)"

REPAIRED_AMOUNTS = """if(base_price IS NULL, 0, base)::DECIMAL(18, 2) AS base_price,
    price AS final_price, if(tax IS NULL, 0, levy)::DECIMAL(18, 2) AS tax"""
STRICT_AMOUNTS = (
    "base AS base_price, (base + levy)::DECIMAL(18, 2) AS final_price, levy AS tax"
)

HAS_NO_KEYWORD = (
    "NOT regexp_matches(form || ' ' || dose_ref, 'inject|perf|seringue|stylo|vaccin')"
)
ELIGIBLE = f"(SELECT * FROM compositions WHERE nature = 'SA' AND {HAS_NO_KEYWORD})"

ACTIVE_SUBSTANCES = """(SELECT DISTINCT cis, substance_code FROM compositions
    WHERE nature = 'SA' AND cis IS NOT NULL AND substance_code IS NOT NULL)"""

SUBSTANCE_SETS = f"""(
    SELECT cis, string_agg(substance_code::VARCHAR, ',' ORDER BY substance_code) AS substances
    FROM {ACTIVE_SUBSTANCES} GROUP BY cis)"""

CLASS_MEMBERS = f"""(
    SELECT {json_member("cip")} AS cip, {json_member("idclass")} AS idclass,
        {json_member("libclass")} AS libclass
    FROM {json_objects("class_lines")})"""

LABELS = f"""(
    SELECT {integer("cip")} AS cip7, {integer("idclass")} AS class_id FROM {CLASS_MEMBERS}
    WHERE cip7 IS NOT NULL AND class_id IS NOT NULL)"""

IN_WORKING_COHORT = "class_id IN (117, 372, 394, 204) AND substance_code IN (94037, 2202, 2092, 1014, 24245)"

PAIRS = """(SELECT substance_code, class_id, count(*) AS n FROM labelled_packs
    WHERE substance_code IS NOT NULL GROUP BY ALL)"""

MAJORITY_CLASSES = f"""(
    SELECT substance_code, first(class_id ORDER BY n DESC, class_id) AS majority_class,
        max(n) AS majority_rows
    FROM {PAIRS} GROUP BY ALL)"""

# A sufficiently deep tree trained on the substance alone predicts each substance's majority class.
COHORT_PREDICTIONS = f"""(
    SELECT substance_code,
        first(class_id ORDER BY n DESC, n_class DESC, class_id) AS predicted_class
    FROM (SELECT *, sum(n) OVER (PARTITION BY class_id) AS n_class
        FROM {PAIRS} WHERE {IN_WORKING_COHORT})
    GROUP BY ALL)"""

PRODUCT_TABLE = f"""
    SELECT id AS cip13, n.obj AS name, h.obj AS holder, c.obj AS market_class,
        {term_id("u.obj")} AS ucd13
    FROM {triples_with_predicate("label")} n JOIN {triples_with_predicate("titulaire")} h USING (id)
        JOIN {triples_with_predicate("ephMRA")} c USING (id) JOIN {triples_with_predicate("notation")} u USING (id)"""
