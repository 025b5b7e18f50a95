import re

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from pharmaloom.llm import queries
from tests.llm.corpora import make_edge_case_documents


def stage_folders(out_dir) -> list[str]:
    return [
        f"{out_dir}/{n}-{name}" for n, (name, _) in enumerate(corpus_pipeline.STAGES, 1)
    ]


@pytest.mark.parametrize("n_rows", [0, 100])
def test_all_stages_handle_edge_cases_and_empty_input(spark, tmp_path, n_rows):
    make_edge_case_documents(spark).limit(n_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    docs = queries.read_documents(spark, str(tmp_path))
    docs.select("doc_id", lit(1).alias("quality")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        assert bool(result.collect()) == bool(n_rows)
        assert result.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]


def test_resume_rejects_output_from_different_corpus(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, folder: docs)]
    )
    n_rows = corpus_pipeline.run(spark, f"{data_dir}/sf0.001", str(tmp_path)).count()
    assert (
        corpus_pipeline.run(spark, f"{data_dir}/sf0.001/", str(tmp_path)).count()
        == n_rows
    )
    with pytest.raises(ValueError, match="holds results for"):
        corpus_pipeline.run(spark, f"{data_dir}/sf0.01", str(tmp_path))
