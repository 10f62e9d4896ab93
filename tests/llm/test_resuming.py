"""Tests that an interrupted pipeline resumes from its last checkpointed stage."""

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from patchloom.sources import files
from patchloom.sources.scratch import materialize


def test_resume_reruns_only_incomplete_stages(spark, tmp_path, monkeypatch):
    spark.range(6).selectExpr("id AS doc_id", "'word' AS text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    calls, scratch_files = [], []

    def filter_even_ids(spark, docs, data_dir):
        calls.append("even")
        materialized_df = materialize(docs)
        scratch_files.extend(materialized_df.inputFiles())
        return materialized_df.filter("doc_id % 2 = 0")

    def fail_once(spark, docs, data_dir):
        calls.append("positive")
        return docs.filter(
            f"assert_true(doc_id < 4 OR {calls.count('positive') > 1}, 'stopped') IS NULL AND doc_id > 0"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", filter_even_ids), ("positive", fail_once)]
    )
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    for _ in range(2):
        result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        assert sorted(row.doc_id for row in result_df.collect()) == [2, 4]
    assert calls == ["even", "positive", "positive"]
    assert scratch_files and not any(
        files.exists(spark, path) for path in scratch_files
    )
