from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.types import StructType

from pharmaloom.storage import scratch
from pharmaloom.storage.files import publish, list_visible_children
from pharmaloom.storage.incremental import AppendTable, KeyedTable
from tests.support import assert_rows_equal


def test_partial_write_is_never_visible(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/table", spark.range(0).schema)
    assert table.read().count() == 0

    def write_then_crash(path: str) -> None:
        spark.range(5).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        publish(spark, f"{table.path}/batch=0", write_then_crash)
    assert table.read().count() == 0
    for size in (2, 9):
        table.append(spark.range(size), batch=0)
    assert_rows_equal(spark.read.parquet(table.path), [(0, 0), (1, 0)])


def test_slower_concurrent_writer_fails_without_overwriting(spark, tmp_path):
    target = f"{tmp_path}/table"

    def write_with_concurrent_publish(path: str) -> None:
        spark.range(5).write.parquet(path)
        publish(spark, target, spark.range(1).write.parquet)

    with pytest.raises(FileExistsError):
        publish(spark, target, write_with_concurrent_publish)
    assert spark.read.parquet(target).count() == 1


def test_keyed_table_applies_upserts_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL("k int, v int"), ["k"], 2
    )
    assert table.version() == -1 and table.read().count() == 0
    expected = {}
    for version in range(6):
        changes = [
            (key, version, (key + version) % 4 == 0)
            for key in range(version, version + 3)
        ]
        changes_df = spark.createDataFrame(changes, "k int, v int, is_deleted boolean")
        assert table.upsert(changes_df, version)
        assert not table.upsert(changes_df.withColumn("v", -changes_df.v), version)
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        assert_rows_equal(
            table.read(), [item for item in expected.items() if item[1] is not None]
        )
    suffixes = [name.split(".")[1] for name in list_visible_children(spark, table.path)]
    assert suffixes == ["snapshot", "changes", "changes"] * 2


def test_temporary_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.temporary_scratch(spark):
        inner_path = Path(urlparse(scratch.materialize(outer_df).inputFiles()[0]).path)
        assert inner_path.exists() and inner_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not inner_path.exists() and outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(session)
