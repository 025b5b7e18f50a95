"""Contract tests for all operators: nulls, duplicate rows, empty input and extra columns."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, size

from pharmaloom.llm import (
    fingerprints,
    language_id,
    license_scan,
    mixing,
    near_duplicates,
    piece_tokenizer,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
)
from pharmaloom.llm.__main__ import main
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, make_edge_case_documents
from tests.support import assert_rows_equal, get_physical_plan


def classify(docs: DataFrame) -> DataFrame:
    labels = docs.select("doc_id", nullif(col("doc_id") % 3, lit(2)).alias("quality"))
    spec = quality_classifier.QualityModelSpec(metadata=("source",), n_steps=5)
    model = quality_classifier.fit_quality_model(docs, labels, spec)
    return quality_classifier.score_quality(docs, model)


def identify(docs: DataFrame) -> DataFrame:
    network = language_id.fit_language_model(docs, language_id.NetworkSpec(n_steps=5))
    return language_id.identify_language(docs, network)


def judge(docs: DataFrame) -> DataFrame:
    ratios = quality_rules.fit_ngram_ratios(docs, col("lang") == "en")
    return quality_rules.apply_quality_rules(docs, ratios)


def scan_licenses(docs: DataFrame) -> DataFrame:
    return license_scan.scan_licenses(docs, repository="source", path="lang")


def schedule(docs: DataFrame) -> DataFrame:
    return mixing.schedule_blocks(
        docs, mixing.Mixture(*mixing.temperature_weights(docs))
    )


def shard(docs: DataFrame) -> DataFrame:
    return sharding.assign_shards(docs, 4)


# Each operator, paired with the conflicting input columns that its output overwrites.
OPERATORS = [
    (secret_scan.find_secrets, ["secrets"]),
    (secret_scan.redact_secrets, []),
    (fingerprints.fingerprint_documents, ["fingerprint"]),
    (piece_tokenizer.encode_documents, ["token_ids"]),
    (classify, ["Score"]),
    (shard, ["shard", "slot"]),
    (identify, ["Score"]),
    (near_duplicates.simhash, ["fingerprint"]),
    (judge, ["kept"]),
    (scan_licenses, ["license"]),
    (schedule, ["slot"]),
]


@pytest.mark.parametrize(("operator", "replaced"), OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(spark, operator, replaced):
    docs = make_edge_case_documents(spark)
    rows = [row.asDict() for row in operator(docs).collect()]
    preserved_cols = [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "a.b",
        *set(CONFLICTING_COLUMN_NAMES) - set(replaced),
    ]
    expected = (
        [row[name] for name in preserved_cols] for row in docs.drop("text").collect()
    )
    assert_rows_equal(
        ([row[name] for name in preserved_cols] for row in rows), expected
    )
    assert all(row["tags"] == {"k": 1} for row in rows)
    assert all(row[name.lower()] != "theirs" for row in rows for name in replaced)


@pytest.mark.parametrize("operator", [operator for operator, _ in OPERATORS])
def test_empty_input_returns_empty_output(spark, operator):
    assert operator(make_edge_case_documents(spark).limit(0)).collect() == []


@pytest.mark.parametrize("operator", [shard, schedule])
def test_sharding_and_mixing_avoid_python_udfs_and_cross_joins(spark, operator):
    plan = get_physical_plan(
        operator(make_edge_case_documents(spark).select("doc_id", "source"))
    )
    assert not any(
        keyword in plan
        for keyword in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )


def test_filter_on_output_does_not_reevaluate_udf(spark):
    filtered_df = secret_scan.find_secrets(make_edge_case_documents(spark)).where(
        size("secrets") > 0
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_shuffle_free_operator_supports_streaming(spark, tmp_path):
    # This is a dummy password.
    spark.sql("SELECT 'password: hunter2' AS text").write.parquet(f"{tmp_path}/in")
    stream_df = spark.readStream.schema("text string").parquet(f"{tmp_path}/in")
    writer = secret_scan.redact_secrets(stream_df).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"), [("password: [SECRET]", 1)]
    )


def test_cli_saves_output(spark, data_dir, tmp_path):
    main(
        [
            "shard_manifest",
            "--data",
            str(data_dir / "sf0.001"),
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out").select("shard").distinct().count() == 24
    )


def test_invalid_utf8_is_read_as_replacement_character(spark):
    docs = spark.sql("SELECT explode(array(CAST(X'61FF62' AS STRING), 'a�b')) AS text")
    invalid_row, replacement_row = (
        piece_tokenizer.encode_documents(docs).select("token_ids").collect()
    )
    assert invalid_row == replacement_row
