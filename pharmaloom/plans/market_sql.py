"""DuckDB SQL equivalents of the exact jobs in :mod:`pharmaloom.plans.market`."""

from pharmaloom.catalogue import definitions_sql as sql

ACTIVE_PRESENTATIONS = f"""
    SELECT cis, cip7, pack_label, admin_status, market_status, declared_on, cip13, institutional,
        replace(refund_rate, '%', '') AS refund_rate, price AS final_price, info
    FROM {sql.ON_SALE}"""

CLASS_PRICE_SUMMARY = f"""
    SELECT class_id, count(*) AS n_rows, count(DISTINCT cip7) AS n_packs, count(price) AS n_priced,
        min(price) AS min_price, quantile_disc(price, 0.5) AS median_price, max(price) AS max_price
    FROM {sql.ON_SALE} JOIN (SELECT DISTINCT * FROM {sql.LABELS}) USING (cip7)
    GROUP BY class_id"""

HOLDER_PRICE_SUMMARY = f"""
    SELECT obj AS holder, count(DISTINCT cip13) AS n_packs, count(DISTINCT cis) AS n_products,
        min(price) AS min_price, max(price) AS max_price
    FROM {sql.ON_SALE} JOIN {sql.triples_with_predicate("titulaire")} ON id = cip13
    GROUP BY obj"""

CHEAPEST_EQUIVALENT = f"""
    SELECT cis, own_price, first_value(cis) OVER equivalents AS cheapest_cis,
        first_value(own_price) OVER equivalents AS cheapest_price,
        (own_price - cheapest_price)::DECIMAL(18, 2) AS saving
    FROM (SELECT cis, min(price) AS own_price FROM {sql.ON_SALE} WHERE price > 0 GROUP BY cis)
        JOIN {sql.SUBSTANCE_SETS} USING (cis)
    WINDOW equivalents AS (PARTITION BY substances ORDER BY own_price, cis)"""

PRICE_CHANGES = f"""
    SELECT cip7, declared_on, final_price, lag(final_price) OVER history AS previous_price,
        (declared_on - lag(declared_on) OVER history)::INT AS days_since,
        (final_price - previous_price)::DECIMAL(18, 2) AS difference
    FROM (SELECT cip7, declared_on, last(price ORDER BY received_at, price) AS final_price
        FROM {sql.ALL_VALID_DECLARATIONS}
        WHERE price IS NOT NULL AND declared_on IS NOT NULL GROUP BY ALL)
    WINDOW history AS (PARTITION BY cip7 ORDER BY declared_on)
    QUALIFY difference <> 0"""

MARKET_CLASS_AGREEMENT = f"""
    SELECT market_class, sum(n)::BIGINT AS n_rows, count(*) AS n_classes,
        first(class_id ORDER BY n DESC, class_id) AS majority_class, max(n) AS majority_rows,
        max(n) / sum(n) AS agreement
    FROM (SELECT obj AS market_class, class_id, count(DISTINCT cip7) AS n
        FROM presentations JOIN {sql.triples_with_predicate("ephMRA")} ON id = cip13
            JOIN {sql.LABELS} USING (cip7)
        GROUP BY ALL)
    GROUP BY market_class"""
