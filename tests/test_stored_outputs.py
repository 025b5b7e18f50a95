"""Tests for the batch jobs' stored outputs and their behaviour when interrupted or rerun."""

from math import sqrt
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from pharmaloom.catalogue import definitions_sql as sql
from pharmaloom.catalogue.prices import FIELDS
from pharmaloom.operators import entities
from pharmaloom.plans import graph_tables, ingredients, integration, price_files
from pharmaloom.plans.graph_tables_sql import PACK_STATEMENTS
from pharmaloom.plans.ingredients_sql import ELIGIBLE_COMPOSITIONS, WIDE_COMPOSITIONS
from pharmaloom.plans.integration_sql import TRAINING_TABLE
from pharmaloom.plans.price_files_sql import (
    CLEAN_TOLERANT,
    PRICE_UPSERT,
    SCAN_QUARANTINE,
)
from pharmaloom.plans.steps_sql import SCAN_DROP_MALFORMED
from pharmaloom.sources.rejects import read_rejects
from pharmaloom.storage import incremental
from pharmaloom.storage.files import read_report
from tests import catalogues
from tests.brute_force import count_labels_by_feature, count_max_correct
from tests.support import assert_rows_equal, crash_before_publish


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_tolerant_cleaning_accounts_for_every_line(spark, awkward, tmp_path):
    clean = price_files.clean_tolerant(spark, awkward.folder, str(tmp_path))
    rejects = read_rejects(spark, f"{tmp_path}/rejects")
    removed = spark.read.parquet(f"{tmp_path}/removed")
    awkward.assert_equal(rejects, SCAN_QUARANTINE)
    awkward.assert_equal(
        removed,
        f"""SELECT fault AS rule_name, cis, cip7, cip13, file_name FROM {sql.VALIDATED_LINES}
        WHERE reason IS NULL AND fault IS NOT NULL""",
    )
    n_lines = awkward.value("SELECT count(*) FROM price_lines")
    assert clean.count() + rejects.count() + removed.count() == n_lines


def test_strict_cleaning_reports_kept_and_removed_counts(spark, catalogue, tmp_path):
    n_kept = price_files.clean_strict(spark, catalogue.folder, str(tmp_path)).count()
    n_removed = catalogue.value("SELECT count(*) FROM price_lines") - n_kept
    assert read_report(spark, f"{tmp_path}/clean") == {
        "n_kept": n_kept,
        "n_removed": n_removed,
    }


def test_quarantine_stores_accepted_lines(spark, awkward, tmp_path):
    price_files.scan_quarantine(spark, awkward.folder, str(tmp_path))
    accepted = spark.read.parquet(f"{tmp_path}/lines/outcome=accepted")
    awkward.assert_equal(accepted.select(*FIELDS), SCAN_DROP_MALFORMED)


def test_properties_are_partitioned_by_name(spark, awkward, tmp_path):
    graph_tables.filter_triple_pattern(spark, awkward.folder, str(tmp_path))
    awkward.assert_equal(
        spark.read.parquet(f"{tmp_path}/properties/property_name=ucd13"),
        f"SELECT cip13, obj, obj_id FROM {PACK_STATEMENTS} WHERE property_name = 'ucd13'",
    )


def test_existing_training_table_is_not_overwritten(
    spark, awkward, generated, tmp_path
):
    integration.training_table(spark, awkward.folder, str(tmp_path))
    awkward.assert_equal(read_rejects(spark, f"{tmp_path}/rejects"), SCAN_QUARANTINE)
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        integration.training_table(spark, generated.folder, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_catalogue_to_model_reports_row_counts_per_stage(spark, catalogue):
    (row,) = integration.catalogue_to_model(spark, catalogue.folder).collect()
    cohort = f"FROM ({TRAINING_TABLE}) WHERE {sql.IN_WORKING_COHORT}"
    stages = [
        "FROM price_lines",
        CLEAN_TOLERANT,
        ELIGIBLE_COMPOSITIONS,
        TRAINING_TABLE,
        cohort,
    ]
    assert list(row[:5]) == [
        catalogue.value(f"SELECT count(*) FROM ({query})") for query in stages
    ]
    n = row.cohort_rows
    assert row.train_rows + row.test_rows == n and abs(
        row.train_rows - 0.7 * n
    ) <= 3 * sqrt(n)
    if n == 0:
        assert row.train_accuracy is None and row.test_accuracy is None
        return
    max_correct = count_max_correct(
        count_labels_by_feature(
            catalogue.rows(f"SELECT substance_code, class_id, 1 {cohort}")
        )
    )
    n_correct = round(
        row.train_rows * row.train_accuracy + row.test_rows * row.test_accuracy
    )
    assert max_correct - 2 * sqrt(n) <= n_correct <= max_correct


def test_catalogue_to_model_resumes_after_crash_at_each_stage(spark, awkward, tmp_path):
    mtimes_before = {}
    for stage in ("prices", "training_table", "summary"):
        with crash_before_publish(integration, stage), pytest.raises(InterruptedError):
            integration.catalogue_to_model(spark, awkward.folder, str(tmp_path))
        assert not (tmp_path / stage).exists()
        assert get_file_mtimes(tmp_path).items() > mtimes_before.items()
        mtimes_before = get_file_mtimes(tmp_path)
    resumed = integration.catalogue_to_model(spark, f"{tmp_path}/gone", str(tmp_path))
    assert get_file_mtimes(tmp_path).items() > mtimes_before.items()
    assert_rows_equal(resumed, integration.catalogue_to_model(spark, awkward.folder))


def test_price_upsert_handles_out_of_order_files_crashes_and_replays(
    spark, awkward, tmp_path
):
    rows = catalogues.generate_edge_case_rows()
    out_dir = f"{tmp_path}/out"
    batch_dirs = [
        catalogues.write(
            tmp_path / f"day{day}",
            presentations=rows["presentations"],
            price_lines=[line for line in rows["price_lines"] if line[2].day == day],
        ).folder
        for day in (3, 1, 2)
    ]
    initial_rows = price_files.price_upsert(spark, batch_dirs[0], out_dir).collect()
    with crash_before_publish(incremental, ".changes"), pytest.raises(InterruptedError):
        price_files.price_upsert(spark, batch_dirs[1], out_dir)
    stored = incremental.KeyedTable.existing(
        spark, f"{out_dir}/current_prices", ["cip7"]
    )
    assert_rows_equal(stored.read().select(*initial_rows[0].asDict()), initial_rows)
    for batch_dir in (batch_dirs[1], batch_dirs[2], batch_dirs[1]):
        result = price_files.price_upsert(spark, batch_dir, out_dir)
    awkward.assert_equal(result, PRICE_UPSERT)


@pytest.mark.parametrize(
    "id_bits", [entities.ID_BITS, 4], ids=["wide hash", "colliding hash"]
)
def test_entities_have_unique_surrogate_keys(
    spark, catalogue, tmp_path, monkeypatch, id_bits
):
    monkeypatch.setattr(entities, "ID_BITS", id_bits)
    result = ingredients.normalize_entities(spark, catalogue.folder, str(tmp_path))
    rows = result.collect()
    assert result.columns[:3] == ["drug_id", "ingredient_id", "form_id"]
    catalogue.assert_equal(result.select(result.columns[3:]), WIDE_COMPOSITIONS)
    for name, columns in ingredients.ENTITIES.items():
        entity_rows = {
            tuple(row[column] for column in (f"{name}_id", *columns)) for row in rows
        }
        ids = {entity[0] for entity in entity_rows} - {None}
        assert (
            len(ids) == len({entity[1:] for entity in entity_rows}) == len(entity_rows)
        )
        assert_rows_equal(spark.read.parquet(f"{tmp_path}/{name}"), entity_rows)


def test_normalize_raises_when_bridge_table_loses_rows(spark, tmp_path, monkeypatch):
    original_write = entities.write_table

    def write_with_row_loss(df, path):
        return original_write(df.distinct() if path.endswith("bridge") else df, path)

    monkeypatch.setattr(entities, "write_table", write_with_row_loss)
    wide_df = spark.range(3).select((col("id") % 2).alias("code"))
    with pytest.raises(ValueError, match="don't give back"):
        entities.normalize(wide_df, {"thing": ["code"]}, str(tmp_path))
