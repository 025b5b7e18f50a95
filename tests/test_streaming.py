"""Streaming results match batch results regardless of row arrival order or point of failure."""

import codecs
import random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pharmaloom.catalogue.inputs import resolve_source_paths
from pharmaloom.catalogue.prices import FIELDS
from pharmaloom.operators import joins
from pharmaloom.plans.price_files_sql import CLEAN_TOLERANT, SCAN_QUARANTINE
from pharmaloom.sources.rejects import read_rejects
from pharmaloom.storage import incremental
from pharmaloom.streaming import (
    classes,
    classes_sql,
    declarations,
    declarations_sql,
    statements,
    statements_sql,
)
from pharmaloom.streaming.runner import Pace
from tests import catalogues
from tests.support import assert_rows_equal, crash_before_publish, settings

ONE_FILE_PER_TRIGGER = Pace(max_files=1)


class SourceFeeder:
    """Shuffles a source's edge-case rows and writes them incrementally as four Parquet files."""

    def __init__(self, folder, source: str, others: str):
        rows = catalogues.generate_edge_case_rows()[source]
        random.Random(8).shuffle(rows)
        self.pending = [
            catalogues.to_arrow_table(source, rows[part::4]) for part in range(4)
        ]
        self.inbox = folder / f"{source}.parquet"
        self.inbox.mkdir()
        self.data = resolve_source_paths(others, **{source: str(self.inbox)})

    def deliver(self, n_files: int) -> dict[str, str]:
        for _ in range(n_files):
            pq.write_table(
                self.pending.pop(), self.inbox / f"{len(self.pending)}.parquet"
            )
        return self.data


def crash_before_checkpoint():
    """Fail a stream after a micro-batch is written but before it is committed to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError

        return original_foreach_batch(writer, write_and_crash)

    return patch.object(DataStreamWriter, "foreachBatch", patched_foreach_batch)


@pytest.mark.parametrize(
    ("job", "beside", "source", "last_table"),
    [
        (
            declarations.stream_price_ingest,
            declarations_sql,
            "price_lines",
            "file_counts/batch=1",
        ),
        (
            declarations.stream_current_prices,
            declarations_sql,
            "presentations",
            "1.changes",
        ),
        (
            declarations.stream_training_rows,
            declarations_sql,
            "presentations",
            "batch=1",
        ),
        (
            statements.stream_product_table,
            statements_sql,
            "triples",
            "product_table/batch=1",
        ),
        (
            classes.stream_ambiguity_alerts,
            classes_sql,
            "labelled_packs",
            f"alerts/{1:012}.changes",
        ),
    ],
)
def test_stream_recovers_from_crashes(
    spark, awkward, at_scale, tmp_path, job, beside, source, last_table
):
    feeder = SourceFeeder(tmp_path, source, awkward.folder)
    out_dir = f"{tmp_path}/out"
    job(spark, feeder.deliver(1), out_dir, ONE_FILE_PER_TRIGGER)
    feeder.deliver(1)
    for crash in (
        crash_before_publish(incremental, last_table),
        crash_before_checkpoint(),
    ):
        with crash, pytest.raises(StreamingQueryException, match="InterruptedError"):
            job(spark, feeder.data, out_dir, ONE_FILE_PER_TRIGGER)
    job(spark, feeder.deliver(2), out_dir, ONE_FILE_PER_TRIGGER)
    result_df = job(spark, feeder.data, out_dir, ONE_FILE_PER_TRIGGER)
    awkward.assert_equal(result_df, getattr(beside, job.__name__.upper()))


def test_ingest_stores_clean_rows_and_rejects(spark, awkward, tmp_path):
    feeder = SourceFeeder(tmp_path, "price_lines", awkward.folder)
    out_dir = f"{tmp_path}/out"
    declarations.stream_price_ingest(
        spark, feeder.deliver(4), out_dir, Pace(max_files=2)
    )
    awkward.assert_equal(
        spark.read.parquet(f"{out_dir}/clean").select(*FIELDS), CLEAN_TOLERANT
    )
    awkward.assert_equal(read_rejects(spark, f"{out_dir}/rejects"), SCAN_QUARANTINE)


def test_ingest_picks_up_new_price_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # The negative-tax line and the corrupt line are synthetic.
    lines = [
        catalogues.make_price_line(),
        catalogues.make_price_line(tax="-1"),
        b"cut off",
    ]
    for file_name, bom in (("week 1.txt", b""), ("week [2].txt", codecs.BOM_UTF8)):
        (input_dir / file_name).write_bytes(bom + b"\r\n".join(lines))
        source_paths = {"price_lines": str(input_dir)}
        counts_df = declarations.stream_price_ingest(
            spark, source_paths, f"{tmp_path}/out"
        )
    expected = [("week 1.txt", 3, 1, 1, 1), ("week [2].txt", 3, 2, 1, 0)]
    assert_rows_equal(counts_df.drop("price_sum"), expected)


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by a query's file scans, before any downstream filter."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        node.metrics().apply("numOutputRows").value()
        for node in nodes
        if "Scan" in node.nodeName()
    )


def statements_of(keys: range) -> list[tuple]:
    names = ("label", "titulaire", "ephMRA", "notation")
    return [
        (f"x:{10**7 + key}", catalogues.NS + name, "value")
        for key in keys
        for name in names
    ]


def labels_of(keys: range) -> list[tuple]:
    return [(key, class_id, key, key, "gel") for key in keys for class_id in range(4)]


def declarations_of(keys: range) -> list[tuple]:
    rows = (catalogues.make_declaration(cis=key, cip7=key).values() for key in keys)
    return [(*row, catalogues.make_arrival_time(1)) for row in rows]


@pytest.mark.parametrize(
    ("job", "source", "rows_of", "n_results"),
    [
        (statements.stream_product_table, "triples", statements_of, 4000 + 15),
        (classes.stream_ambiguity_alerts, "labelled_packs", labels_of, 3 * 4000),
        (declarations.stream_training_rows, "presentations", declarations_of, 4000 + 1),
    ],
)
def test_single_key_batch_skips_most_stored_rows(
    spark, tmp_path, monkeypatch, job, source, rows_of, n_results
):
    keys = range(4000)
    static_catalogue = catalogues.write(
        tmp_path / "standing",
        compositions=[(key, "gel", 1, None, None, "1 g", "SA") for key in keys],
        products=[(key, "name") for key in keys],
        class_lines=[(key, f'{{"cip": {key}, "idclass": 1}}') for key in keys],
    )
    input_dir = tmp_path / f"{source}.parquet"
    input_dir.mkdir()
    source_paths = resolve_source_paths(
        static_catalogue.folder, **{source: str(input_dir)}
    )
    for part in range(4):
        pq.write_table(
            catalogues.to_arrow_table(source, rows_of(keys[part::4])),
            input_dir / f"{part}.parquet",
        )
    # Use small Parquet pages so page skipping works on this dataset as it would on a large table.
    with settings(spark, {"parquet.page.row.count.limit": "200"}):
        job(spark, source_paths, f"{tmp_path}/out", ONE_FILE_PER_TRIGGER)

    scanned_row_counts = []
    original_lookup = joins.lookup

    def lookup_spy(stored_df: DataFrame, *args) -> DataFrame:
        scanned_row_counts.append(count_scanned_rows(stored_df))
        return original_lookup(stored_df, *args)

    monkeypatch.setattr(joins, "lookup", lookup_spy)
    pq.write_table(
        catalogues.to_arrow_table(source, rows_of(keys[:1])), input_dir / "last.parquet"
    )
    assert (
        job(spark, source_paths, f"{tmp_path}/out", ONE_FILE_PER_TRIGGER).count()
        == n_results
    )
    assert 0 < max(scanned_row_counts) <= 0.1 * len(rows_of(keys))


def test_scoring_reuses_model_across_restarts(spark, awkward, empty, tmp_path):
    feeder = SourceFeeder(tmp_path, "compositions", awkward.folder)
    out_dir = f"{tmp_path}/out"
    classes.stream_predictions(spark, feeder.deliver(2), out_dir, ONE_FILE_PER_TRIGGER)
    unlabelled_paths = resolve_source_paths(
        feeder.deliver(2), labelled_packs=f"{empty.folder}/labelled_packs.parquet"
    )
    result_df = classes.stream_predictions(
        spark, unlabelled_paths, out_dir, ONE_FILE_PER_TRIGGER
    )
    awkward.assert_equal(result_df, classes_sql.STREAM_SCORING)
