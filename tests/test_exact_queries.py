"""Test every query that can be expressed in SQL against its reference SQL."""

import pytest

from tests.comparison import assert_same_table, run_sql
from windrow.queries import (
    embeddings,
    embeddings_sql,
    inputs,
    inputs_sql,
    runs,
    runs_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    windows,
    windows_sql,
)

EXACT_MATCH_QUERIES = {
    inputs.scan_input_folders: inputs_sql.NUMBERED_LINES,
    inputs.parse_embeddings: inputs_sql.PARSED_EMBEDDINGS,
    inputs.token_positions: inputs_sql.TOKEN_POSITIONS,
    inputs.parse_training_rows: inputs_sql.NUMERIC_ROWS,
    inputs.ordered_split: inputs_sql.ORDERED_SPLIT,
    inputs.strict_input_check: inputs_sql.INPUT_CHECK,
    inputs.rejected_lines: inputs_sql.REJECTED_LINES,
    inputs.training_file_report: inputs_sql.TRAINING_FILE_REPORT,
    inputs.token_coverage: inputs_sql.TOKEN_COVERAGE,
    embeddings.latest_embeddings: embeddings_sql.LATEST_EMBEDDINGS,
    embeddings.embedding_upsert: embeddings_sql.UPSERTED_EMBEDDINGS,
    embeddings.embedding_lookup: embeddings_sql.EMBEDDED_TOKENS,
    embeddings.pack_embeddings: embeddings_sql.PACKED_EMBEDDINGS,
    windows.sliding_job: windows_sql.PACKED_BATCHES,
    windows.sliding_job_wide_vectors: windows_sql.WIDE_BATCH_DIGESTS,
    windows.sliding_rerun: windows_sql.LONGER_PACKED_BATCHES,
    windows.sliding_resume: windows_sql.PACKED_BATCHES,
    windows.sliding_stats: windows_sql.RUN_STATISTICS,
    windows.id_windows: windows_sql.ID_WINDOWS,
    windows.window_features: windows_sql.WINDOW_FEATURES,
    windows.batch_manifest: windows_sql.BATCH_MANIFEST,
    windows.window_slice: windows_sql.WINDOW_SLICE,
    windows.refresh_changed_windows: windows_sql.CHANGED_WINDOWS,
    windows.append_token_files: windows_sql.APPENDED_WINDOWS,
    windows.sequence_windows: windows_sql.DOCUMENT_WINDOWS,
    windows.sequence_sliding_job: windows_sql.DOCUMENT_BATCHES,
    windows.sequence_window_counts: windows_sql.DOCUMENT_WINDOW_COUNTS,
    windows.event_window_features: windows_sql.EVENT_WINDOWS,
    runs.unpack_pairs: runs_sql.UNPACKED_PAIRS,
    runs.read_run_stats: runs_sql.STATISTICS_BY_RUN,
    runs.audit_runs: runs_sql.RUN_AUDIT,
    runs.missing_batches: runs_sql.MISSING_BATCHES,
    runs.merge_runs: runs_sql.MERGED_RUNS,
    runs.rewindow_runs: runs_sql.REWINDOWED_RUNS,
    runs.log_epochs: runs_sql.LOGGED_EPOCHS,
    runs.log_run_summary: runs_sql.RUN_OUTCOMES,
    streams.stream_sliding_job: streams_sql.WINDOWS_BY_ARRIVAL,
    streams.stream_sequence_windows: windows_sql.DOCUMENT_WINDOWS,
    streams.stream_embedding_upsert: streams_sql.LIVE_EMBEDDINGS,
    streams.stream_training_ingest: streams_sql.INGESTED_EXAMPLES,
    streams.stream_unknown_rate: streams_sql.HOURLY_UNKNOWN_RATE,
    streams.stream_log_progress: streams_sql.RUN_PROGRESS,
}

# These queries need a tolerance because the two engines sum doubles in different orders.
APPROX_MATCH_QUERIES = {
    runs.log_score_curve: runs_sql.SCORE_CURVE,
    scoring.score_rows: scoring_sql.SCORED_ROWS,
    scoring.split_loss: scoring_sql.LOSS_BY_SPLIT,
    scoring.compare_models: scoring_sql.RANKED_MODELS,
    scoring.loss_by_file: scoring_sql.LOSS_BY_FILE,
    scoring.worst_rows: scoring_sql.WORST_ROWS,
    scoring.score_windows: scoring_sql.SCORED_WINDOWS,
    scoring.loss_by_target_token: scoring_sql.LOSS_BY_TARGET,
    scoring.loss_by_zero_fill: scoring_sql.LOSS_BY_ZERO_FILL,
    scoring.loss_by_run: scoring_sql.LOSS_BY_RUN,
    streams.stream_hourly_loss: streams_sql.HOURLY_LOSS,
}

TABLES = ["sample", "odd", "cramped", "empty"]


@pytest.mark.parametrize("tables", TABLES)
@pytest.mark.parametrize("query", EXACT_MATCH_QUERIES)
def test_result_matches_reference_sql_exactly(query, result, data_dir):
    assert_same_table(result, run_sql(EXACT_MATCH_QUERIES[query], data_dir))


@pytest.mark.parametrize("tables", [*TABLES, "scant"])
@pytest.mark.parametrize("query", APPROX_MATCH_QUERIES)
def test_result_matches_reference_sql_within_tolerance(query, result, data_dir):
    assert_same_table(
        result, run_sql(APPROX_MATCH_QUERIES[query], data_dir), tolerance=1e-9
    )
