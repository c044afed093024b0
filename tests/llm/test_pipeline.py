"""Test that each corpus pipeline stage is applied to the output of the previous stage."""

import shutil

import pytest

import corpus_pipeline
from tests.llm import test_exact_dedup, test_jaccard
from tests.llm.corpora import EDGE_CASE_ROWS, texts_by_id, documents, sample_dir
from tests.llm.test_packing import validated_sequence_lengths, reference_chunks
from windrow.llm import queries
from windrow.sources.workspace import stage_to_parquet


def test_each_stage_processes_previous_stage_output(spark):
    docs = source_df = spark.read.parquet(f"{sample_dir()}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage_to_parquet(stage(spark, docs, sample_dir()))
        assert docs.dtypes == source_df.dtypes and docs.exceptAll(source_df).isEmpty()
        stage_outputs.append(texts_by_id(docs.select("doc_id", "text").collect()))
    filtered, exact_deduped, near_deduped, resampled = stage_outputs
    packed_rows = corpus_pipeline.run(spark, sample_dir()).collect()

    assert set(filtered) == {
        row.doc_id
        for row in queries.quality_verdicts(spark, sample_dir())
        .filter("kept")
        .collect()
    }
    assert set(exact_deduped) == {
        keep_id for keep_id, *_ in test_exact_dedup.brute_force(filtered).values()
    }
    assert set(near_deduped) == {
        root for _, root in test_jaccard.brute_force(exact_deduped, 5, 80).values()
    }
    assert set(resampled) < set(near_deduped) < set(exact_deduped) < set(filtered)
    assert len(resampled) == pytest.approx(0.6 * len(near_deduped), rel=0.15)
    assert sorted(row[:4] for row in packed_rows) == [
        chunk[:4] for chunk in reference_chunks(resampled.items(), 4096)
    ]
    validated_sequence_lengths(packed_rows, 4096)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "awkward"])
def test_empty_or_fully_filtered_corpus_returns_no_rows(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    shutil.copy(f"{sample_dir()}/labels.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
