"""Tests that estimates stay within their error bounds, even when the sketches must compress."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from pharmaloom.catalogue import definitions_sql as sql
from pharmaloom.operators import sketches
from pharmaloom.plans import graph_audits, join_audits, market


def assert_near(estimate: int, exact: int, base: int | None = None) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * (exact if base is None else base))


def test_graph_profile(spark, catalogue):
    rows = sorted(graph_audits.approx_graph_profile(spark, catalogue.folder).collect())
    exact = catalogue.rows(
        """SELECT pred, count(*), count(lang), count(DISTINCT subj), count(DISTINCT obj)
        FROM triples GROUP BY pred ORDER BY pred"""
    )
    for row, expected in zip(rows, exact, strict=True):
        assert row[:3] == expected[:3]
        assert_near(row.approx_subjects, expected[3])
        assert_near(row.approx_objects, expected[4])


def test_key_overlap(spark, catalogue):
    rows = sorted(graph_audits.approx_key_overlap(spark, catalogue.folder).collect())
    price_ids = {
        code for (code,) in catalogue.rows("SELECT cip13 FROM presentations")
    } - {None}
    exact = catalogue.rows(
        f"SELECT pred, list({sql.term_id('subj')}) FROM triples GROUP BY pred"
    )
    for row, (predicate, ids) in zip(rows, sorted(exact), strict=True):
        ids = set(ids) - {None}
        assert row.pred == predicate
        assert_near(row.approx_graph_ids, len(ids))
        assert_near(row.approx_price_ids, len(price_ids))
        assert_near(row.approx_shared, len(ids & price_ids), len(ids | price_ids))


def test_price_quantiles(spark, catalogue):
    rows = market.approx_price_quantiles(spark, catalogue.folder).collect()
    groups = dict(
        catalogue.rows(
            f"""SELECT trim(replace(refund_rate, '%', ''), ' '), list(price ORDER BY price)
            FROM {sql.VALID_PRESENTATIONS} WHERE price IS NOT NULL GROUP BY ALL"""
        )
    )
    assert {row[0]: row.n_rows for row in rows} == {
        k: len(v) for k, v in groups.items()
    }
    for row in rows:
        prices = groups[row.refund_rate]
        for name, q in market.PRICE_QUANTILES.items():
            first = bisect_left(prices, row[name]) + 1
            last = bisect_right(prices, row[name])
            tolerance = 0.01 * len(prices) + 1
            assert (
                first <= last
                and first - tolerance <= q * len(prices) <= last + tolerance
            )


def test_hot_keys(spark, catalogue):
    rows = join_audits.approx_hot_keys(spark, catalogue.folder).collect()
    for source, column in join_audits.SHUFFLE_KEYS.items():
        keys = catalogue.rows(
            f"SELECT {column}::VARCHAR FROM {source} WHERE {column} IS NOT NULL"
        )
        exact, n = Counter(key for (key,) in keys), len(keys)
        estimates = {
            row[1]: row[2] for row in rows if row.column_name == f"{source}.{column}"
        }
        assert set(estimates) >= {
            key for key, count in exact.items() if count >= 0.01 * n
        }
        for key, estimate in estimates.items():
            assert (
                exact[key] >= 0.005 * n and abs(estimate - exact[key]) <= 0.005 * n + 1
            )


def test_sketch_accuracy_on_one_million_values(spark):
    df = spark.range(1_000_000).withColumn("all", lit(0))
    assert_near(df.agg(sketches.approx_distinct("id")).first()[0], 1_000_000)

    overlap = sketches.approx_overlap(
        df, "all", "id", spark.range(700_000, 1_200_000)
    ).first()
    assert overlap[1:] == pytest.approx((1_000_000, 500_000, 300_000), rel=0.05)

    prices = df.withColumn("price", expr("CAST(id + 1e15BD + 0.01 AS DECIMAL(18, 2))"))
    (row,) = sketches.approx_amount_quantiles(
        prices, "all", "price", {"p90": 0.9}
    ).collect()
    assert str(row.p90).endswith(".01") and abs(row.p90 - 10**15 - 900_000) <= 10_000

    keys = df.selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 ELSE id END k"
    )
    (row,) = sketches.approx_heavy_hitters(keys, "k", 0.01).collect()
    assert row.key_text == "-1" and abs(row.approx_rows - 10_000) <= 5000
