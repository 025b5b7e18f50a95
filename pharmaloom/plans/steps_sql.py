"""DuckDB SQL equivalents of the deterministic jobs in :mod:`pharmaloom.plans.steps`."""

from pharmaloom.catalogue import definitions_sql as sql

_DECLARATIONS = f"SELECT {sql.FIELDS} FROM presentations"
_REPAIRED_DECLARATIONS = (
    f"(SELECT * REPLACE ({sql.REPAIRED_AMOUNTS}) FROM {sql.VALIDATED_PRESENTATIONS})"
)
_AMOUNT_COLUMNS = (
    "cis, cip7, cip13, base AS base_price, stated AS final_price, levy AS tax"
)

SCAN_DROP_MALFORMED = (
    f"SELECT {sql.FIELDS} FROM {sql.PARSED_LINES} WHERE reason IS NULL"
)

SCAN_PARQUET = "SELECT * FROM compositions"

SINK_PARQUET = f"SELECT {sql.FIELDS} FROM {_REPAIRED_DECLARATIONS} WHERE fault IS NULL"

PROJECT_ALIAS = (
    "SELECT class_id AS label, substance_code AS feature FROM labelled_packs"
)

RENAME_POSITIONAL = "SELECT * FROM products named (cis, product)"

RENAME_COLUMN = f"SELECT * FROM {sql.CLASS_MEMBERS} named (cip7, class_id, class_name)"

DROP_COLUMNS = f"SELECT * EXCLUDE (base_price, tax) FROM ({SINK_PARQUET})"

DERIVE_COLUMN = f"SELECT {sql.FIELDS} FROM {_REPAIRED_DECLARATIONS}"

FILTER_EQUALS = f"""{_DECLARATIONS}
    WHERE admin_status = 'Présentation active'
        AND market_status = 'Déclaration de commercialisation'"""

FILTER_NOT_NULL = f"{_DECLARATIONS} WHERE COLUMNS(['cis', 'cip7', 'cip13']) IS NOT NULL"

DROP_INCOMPLETE = f"{_DECLARATIONS} WHERE COLUMNS(*) IS NOT NULL"

FILTER_NON_NEGATIVE = f"""{_DECLARATIONS}
    WHERE least({sql.amount("base_price")}, {sql.amount("final_price")}, {sql.amount("tax")}, 0) = 0
    """

FILTER_EXCLUDE_KEYWORDS = f"SELECT * FROM compositions WHERE {sql.HAS_NO_KEYWORD}"

FILTER_COHORT = f"SELECT * FROM labelled_packs WHERE {sql.IN_WORKING_COHORT}"

JOIN_LOOKUP = "SELECT * FROM compositions JOIN products USING (cis)"

JOIN_MANY_TO_MANY = f"""
    SELECT cis, cip7, price AS final_price, form, substance_code
    FROM {sql.ON_SALE} JOIN {sql.ELIGIBLE} USING (cis)"""

JOIN_LABELS = f"""
    SELECT cip7, class_id, cis, price AS final_price
    FROM {sql.ON_SALE} JOIN {sql.LABELS} USING (cip7)"""

EXTRACT_ID = f"SELECT DISTINCT subj, {sql.term_id('subj')} AS subject_id FROM triples"

CAST_LENIENT = f"""
    SELECT {sql.double("cip")} AS cip7_as_double, {sql.double("idclass")} AS class_id_as_double,
        {sql.integer("cip")} AS cip7, {sql.integer("idclass")} AS class_id
    FROM {sql.CLASS_MEMBERS}"""

PARSE_DATE = f"""
    SELECT declared_on, count(*) AS n_rows, {sql.day("declared_on")} AS day
    FROM presentations GROUP BY declared_on"""

PARSE_DECIMAL_COMMA = f"SELECT {_AMOUNT_COLUMNS} FROM {sql.VALIDATED_PRESENTATIONS}"

PARSE_DECIMAL_DEFAULT = f"""
    SELECT cis, cip7, cip13, {sql.amount("coalesce(base_price, '0')")} AS base_price,
        {sql.amount("coalesce(final_price, '0')")} AS final_price,
        {sql.amount("coalesce(tax, '0')")} AS tax
    FROM presentations"""

NULL_IF_NEGATIVE = f"""
    SELECT cis, cip7, cip13, if(base < 0, NULL, base) AS base_price,
        if(stated < 0, NULL, stated) AS final_price, if(levy < 0, NULL, levy) AS tax
    FROM {sql.VALIDATED_PRESENTATIONS}"""

TOTAL_IF_PRESENT = f"""
    SELECT {_AMOUNT_COLUMNS}, (base + levy)::DECIMAL(18, 2) AS total FROM {sql.VALIDATED_PRESENTATIONS}"""

TOTAL_IF_POSITIVE = (
    f"SELECT {_AMOUNT_COLUMNS}, price AS total FROM {sql.VALIDATED_PRESENTATIONS}"
)

STRIP_PERCENT = """
    SELECT cis, cip7, cip13, replace(refund_rate, '%', '') AS refund_rate FROM presentations"""

FIT_CLASSIFIER = f"""
    SELECT substance_code, count(*) AS n_rows, predicted_class
    FROM labelled_packs JOIN {sql.COHORT_PREDICTIONS} USING (substance_code)
    WHERE {sql.IN_WORKING_COHORT} GROUP BY ALL"""

PREDICT = f"""
    SELECT cip7, cis, substance_code, class_id, predicted_class
    FROM labelled_packs LEFT JOIN {sql.COHORT_PREDICTIONS} USING (substance_code)"""
