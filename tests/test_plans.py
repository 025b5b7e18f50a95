"""Physical plan checks for performance regressions that small inputs would not reveal."""

import re

import pytest
from pyspark.sql.functions import col, udf

from pharmaloom.catalogue import prices
from pharmaloom.catalogue.inputs import load
from pharmaloom.catalogue.training import training_rows
from pharmaloom.plans import (
    graph_audits,
    graph_files,
    json_files,
    labels,
    market,
    price_audits,
)
from tests.support import get_physical_plan

# The JVM never JIT-compiles methods above this bytecode size, so they stay interpreted.
JIT_HUGE_METHOD_LIMIT = 8000


@pytest.fixture(autouse=True)
def whole_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "job",
    [
        price_audits.audit_rejections,
        price_audits.filter_funnel,
        price_audits.except_keys,
        price_audits.null_profile,
        graph_audits.star_join_fanout,
    ],
)
def test_audits_scan_once(spark, generated, job):
    assert get_physical_plan(job(spark, generated.folder)).count("FileScan") == 1


def test_predicate_pushdown_and_column_pruning(spark, generated):
    plan = get_physical_plan(labels.distinct_pairs(spark, generated.folder))
    assert re.search(r"PushedFilters: \[In\(class_id.*In\(substance_code", plan)
    assert "ReadSchema: struct<class_id:bigint,substance_code:bigint>" in plan
    plan = get_physical_plan(market.active_presentations(spark, generated.folder))
    assert re.search(
        r"PushedFilters: .*EqualTo\(admin_status.*EqualTo\(market_status", plan
    )


def test_each_line_is_parsed_once(spark, generated):
    validated = prices.validate_price_lines(
        load(spark, generated.folder, "price_lines")
    )
    assert (
        get_physical_plan(
            prices.filter_packs_on_sale(validated.filter(prices.is_clean()))
        ).count("split(")
        == 1
    )
    assert (
        get_physical_plan(json_files.scan_json(spark, generated.folder)).count(
            "from_json("
        )
        == 1
    )
    assert (
        get_physical_plan(graph_files.scan_ntriples(spark, generated.folder)).count(
            "regexp_replace("
        )
        == 1
    )


def test_price_parser_codegen_stays_below_jit_limit(spark, generated, capsys):
    prices.validate_price_lines(load(spark, generated.folder, "price_lines")).explain(
        "codegen"
    )
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, sizes)) < JIT_HUGE_METHOD_LIMIT


def test_log_row_limit_is_applied_before_shuffle(spark, generated):
    plan = get_physical_plan(json_files.limit_rows(spark, generated.folder))
    assert re.search(
        r"Exchange hashpartitioning\(log_path.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_labels_and_packs_are_joined_once(spark, at_scale):
    n_calls = spark.sparkContext.accumulator(0)

    @udf("long")
    def count_calls(value):
        n_calls.add(1)
        return value

    # Counting the packs' join keys doesn't need the product ID (cis), so only the join runs the UDF.
    packs = spark.range(50).select(
        col("id").alias("cip7"), count_calls("id").alias("cis")
    )
    labels = spark.range(50).selectExpr("id AS cip7", "7 AS class_id")
    ingredients = spark.range(100).selectExpr("id DIV 2 AS cis", "id AS substance_code")
    assert len(training_rows(packs, labels, ingredients).collect()) == 100
    assert n_calls.value == 50
