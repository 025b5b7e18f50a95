from collections import Counter
from math import sqrt

import pytest
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.sql.functions import desc, lit

from pharmaloom.ml.encoding import encode_one_hot
from pharmaloom.ml.splits import fold_weights, count_by_split, split_rows
from pharmaloom.plans import features
from tests.support import assert_rows_equal, to_multiset


def test_split_preserves_rows_and_train_ratio_across_subgroups(spark, catalogue):
    rows = features.split_train_test(spark, catalogue.folder).collect()
    original = catalogue.rows(
        "SELECT cip7, cis, substance_code, class_id FROM labelled_packs"
    )
    assert_rows_equal((row[:4] for row in rows), original)
    rows.sort(key=lambda row: row.cip7)
    groups = [rows, rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    for code in {row.substance_code for row in rows}:
        groups.append([row for row in rows if row.substance_code == code])
    for group in groups:
        split_counts = Counter(row.side for row in group)
        assert set(split_counts) <= {"train", "test"}
        assert abs(split_counts["train"] - 0.7 * len(group)) <= 3 * sqrt(len(group))


def test_split_depends_on_seed_but_not_row_order(spark):
    df = spark.range(3000).selectExpr("id % 1000 AS a", "nullif(id % 2, 0) AS b")
    shuffled_df = df.repartition(7).sortWithinPartitions(desc("a"))
    assert_rows_equal(split_rows(shuffled_df), split_rows(df))
    assert to_multiset(split_rows(df, seed=1)) != to_multiset(split_rows(df))


def test_duplicate_rows_are_distributed_evenly_across_folds(spark):
    duplicates_df = spark.range(100_001).select(lit("same").alias("a"))
    sizes = sorted(
        row.n_rows
        for row in count_by_split(duplicates_df, shares=fold_weights(5)).collect()
    )
    assert sizes == [20_000] * 4 + [20_001]


def test_split_rejects_zero_weight(spark):
    with pytest.raises(ValueError, match="share above zero"):
        split_rows(spark.range(1), {"train": 1, "test": 0})


def test_compact_and_raw_one_hot_encodings_match_mllib(spark):
    df = spark.createDataFrame(zip([9, 10, 0, 31, 31, 31, 9, 10]), "code long")
    indexed_df = StringIndexer(inputCol="code", outputCol="index").fit(df).transform(df)
    compact_encoder = OneHotEncoder(
        inputCol="index", outputCol="features", dropLast=False
    ).fit(indexed_df)
    raw_encoder = OneHotEncoder(inputCol="code", outputCol="features").fit(df)
    assert_rows_equal(
        encode_one_hot(df, "code"), compact_encoder.transform(indexed_df).drop("index")
    )
    assert_rows_equal(
        encode_one_hot(df, "code", compact=False), raw_encoder.transform(df)
    )


@pytest.mark.parametrize("code", [-1, 2**31])
def test_raw_encoding_rejects_invalid_vector_indices(spark, code):
    with pytest.raises(ValueError, match="vector"):
        encode_one_hot(
            spark.createDataFrame([(code,)], "code long"), "code", compact=False
        )


def test_libsvm_export_round_trips_through_spark_reader(spark, generated, tmp_path):
    features.export_libsvm(spark, generated.folder, str(tmp_path))
    feature_map = spark.read.parquet(f"{tmp_path}/feature_map").collect()
    codes = {row["index"]: row.substance_code for row in feature_map}
    points_df = spark.read.format("libsvm").load(
        f"{tmp_path}/points", numFeatures=len(codes)
    )
    assert_rows_equal(
        (
            (codes[point.features.indices[0] + 1], point.label)
            for point in points_df.collect()
        ),
        generated.rows(
            "SELECT substance_code, class_id FROM labelled_packs WHERE substance_code IS NOT NULL"
        ),
    )
