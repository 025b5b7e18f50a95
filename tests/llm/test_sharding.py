import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from pharmaloom.llm import queries
from pharmaloom.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, make_texts_df
from tests.support import assert_rows_equal, get_partition_sizes


@pytest.mark.parametrize("size", [1, 2, 3, 5, 13, 64, 1001])
def test_cycle_walking_produces_invertible_permutation(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.forward(col("id"))
    )
    rows = permuted_df.withColumn(
        "back", permutation.backward(col("position"))
    ).collect()
    assert sorted(row.position for row in rows) == list(range(size))
    assert all(row.id == row.back for row in rows)


def test_permutation_handles_trillion_rows_without_materializing_them(spark):
    permutation = FeistelPermutation(10**12 + 1)
    tail_df = spark.range(10**12 - 99, 10**12 + 1).withColumn(
        "position", permutation.forward(col("id"))
    )
    rows = tail_df.withColumn("back", permutation.backward(col("position"))).collect()
    assert all(0 <= row.position <= 10**12 and row.id == row.back for row in rows)


def test_shard_assignment_is_balanced_uncorrelated_and_deterministic(spark, at_scale):
    docs_df = spark.range(5003).selectExpr("id * id AS doc_id")
    sharded_df = assign_shards(docs_df, 24)
    rows = sorted(sharded_df.collect())
    assert [row.row_number for row in rows] == list(range(5003))
    positions = [row.slot * 24 + row.shard for row in rows]
    assert sorted(positions) == list(range(5003))
    assert abs(np.corrcoef(positions, range(5003))[0, 1]) < 0.05
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.05
    assert max(get_partition_sizes(sharded_df)) < 2000
    assert_rows_equal(assign_shards(docs_df.repartition(5), 24), rows)
    assert len(set(assign_shards(docs_df, 24, seed=1).collect()) & set(rows)) < 10


def test_shard_files_are_sorted_by_slot(spark, at_scale, tmp_path):
    sharded_df = assign_shards(spark.range(600).toDF("doc_id"), 2)
    write_shards(sharded_df, f"{tmp_path}/shards")
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(300))
    with pytest.raises(FileExistsError):
        write_shards(sharded_df, f"{tmp_path}/shards")


def test_manifest_contains_sizes_and_checksums(spark, tmp_path):
    texts = EDGE_CASE_TEXTS * 2
    make_texts_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(queries.shard_manifest(spark, str(tmp_path)).collect())
    records = [(text or "").encode() for text in texts]
    assert [row[1:4] for row in rows] == [
        (len(r) + 8, zlib.crc32(r), "rows") for r in records
    ]
    assert Counter(Counter(row.shard for row in rows).values()) == {1: 20, 2: 4}


def test_skewed_duplicates_are_numbered_across_partitions(spark, at_scale):
    docs_df = spark.range(6000, numPartitions=16).selectExpr(
        "if(id % 4 = 0, id, 7) AS doc_id"
    )
    sharded_df = assign_shards(docs_df, 24)
    assert max(get_partition_sizes(sharded_df)) < 2400
    assert_rows_equal(sharded_df, assign_shards(docs_df.repartition(1), 24))
