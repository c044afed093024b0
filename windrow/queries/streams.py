"""Streaming jobs that each replay a stored table in increments, restarting between increments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.plans.append import AppendOnlyWindows
from windrow.queries import data
from windrow.queries.data import TRAINING, WINDOWS
from windrow.settings import TrainingSettings
from windrow.sources.tables import read_table
from windrow.sources.workspace import new_work_dir
from windrow.streaming import ingest, monitors, windows
from windrow.streaming.online import OnlineTraining
from windrow.streaming.runtime import replay

# Online training sees each example only once, so it updates weights more often than the ten-epoch training job.
ONLINE_SETTINGS = TrainingSettings(rows_per_update=16, shard_rows=2048)


def stream_sliding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build embedded windows from the token files in arrival order."""
    table = AppendOnlyWindows(
        spark,
        new_work_dir(spark, "stream"),
        WINDOWS,
        read_table(spark, data_dir, "embedding_lines"),
    )
    replay(
        read_table(spark, data_dir, "token_lines"),
        lambda lines: windows.extend_windows(lines, table),
    )
    return table.read().select("window_idx", "batch_no", "features", "target_vec")


def stream_sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-document windows from a stream with late, out-of-order or duplicate rows."""
    path = new_work_dir(spark, "stream")
    tokens = read_table(spark, data_dir, "sequence_tokens")
    replay(
        tokens,
        lambda token_stream: windows.write_document_windows(
            token_stream, path, WINDOWS.window_size
        ),
    )
    return windows.read_document_windows(spark, path)


def stream_embedding_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all update files into the embedding table and return each vector with its source update."""
    path = new_work_dir(spark, "stream")
    initial_lines = read_table(spark, data_dir, "embedding_lines")
    updates = read_table(spark, data_dir, "embedding_updates")
    replay(
        updates,
        lambda lines: ingest.upsert_embedding_updates(
            lines, initial_lines, path, WINDOWS.embedding_dim
        ),
    )
    return ingest.live_embeddings_table(spark, path).read()


def stream_training_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming training files and ingest them into a typed table of examples."""
    path = new_work_dir(spark, "stream")
    training_lines = read_table(spark, data_dir, "training_lines")
    replay(
        training_lines,
        lambda lines: ingest.ingest_examples(lines, path, TRAINING.input_size),
    )
    return ingest.read_examples(spark, path)


def stream_hourly_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the main row network's hourly MSE on incoming examples."""
    path = new_work_dir(spark, "stream")
    network = data.load_network(spark, data_dir, "rows_main")
    training_lines = read_table(spark, data_dir, "training_lines")
    replay(
        training_lines, lambda lines: monitors.track_hourly_loss(lines, network, path)
    )
    return monitors.hourly_loss_table(spark, path).read()


def stream_unknown_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the rate of out-of-vocabulary tokens, which would be zero-filled, per hour of event time."""
    path = new_work_dir(spark, "stream")
    vocabulary = data.load_vocabulary(spark, data_dir)
    tokens = read_table(spark, data_dir, "sequence_tokens")
    replay(
        tokens,
        lambda token_stream: monitors.track_unknown_rate(
            token_stream, vocabulary, path
        ),
    )
    return monitors.unknown_rate_table(spark, path).read()


def stream_log_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each training run's latest iteration and score from its incoming log lines."""
    path = new_work_dir(spark, "stream")
    replay(
        read_table(spark, data_dir, "training_log_lines"),
        lambda lines: monitors.track_run_progress(lines, path),
    )
    return monitors.run_progress_table(spark, path).read().drop("last_line_no")


def stream_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each example with the main row network trained online on all previous days."""
    initial_network = data.load_network(spark, data_dir, "rows_main")
    training = OnlineTraining(
        spark, new_work_dir(spark, "stream"), initial_network, ONLINE_SETTINGS
    )
    replay(read_table(spark, data_dir, "training_lines"), training.follow)
    training.finish()
    return training.predictions()
