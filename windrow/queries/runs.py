"""Queries over the outputs of earlier runs: packed batches, statistics files and training logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import logs, runs
from windrow.plans import merge, rewindow
from windrow.queries.data import TRAINING
from windrow.settings import WindowSettings
from windrow.sources.tables import read_table
from windrow.sources.workspace import new_work_dir

EARLIER_WINDOW_SIZES = (3, 4)


def _pairs_and_statistics(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "packed_pairs"), read_table(
        spark, data_dir, "run_stats_lines"
    )


def unpack_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the packed records into vectors and flag corrupt records."""
    return runs.unpack_records(
        runs.distinct_records(read_table(spark, data_dir, "packed_pairs"))
    )


def read_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the statistics files of all runs into one typed table."""
    return runs.read_run_statistics(read_table(spark, data_dir, "run_stats_lines"))


def audit_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's batches against its statistics file."""
    return runs.audit_runs(*_pairs_and_statistics(spark, data_dir))


def missing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing batch ranges in each run, so that a restart can reprocess only those."""
    return runs.missing_batches(*_pairs_and_statistics(spark, data_dir))


def merge_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the records with a valid shape from all runs into one ordered set of full batches."""
    return merge.merge_runs(
        read_table(spark, data_dir, "packed_pairs"), new_work_dir(spark, "merged")
    )


def rewindow_runs(
    spark: SparkSession, data_dir: str, window_size: int = 8
) -> DataFrame:
    """Rewindow the batches of earlier runs to a single larger window size, using only their packed vectors."""
    pairs = read_table(spark, data_dir, "packed_pairs")
    output_path = new_work_dir(spark, "rewindowed")
    return rewindow.rewindow_runs(
        pairs, output_path, WindowSettings(window_size), EARLIER_WINDOW_SIZES
    )


def log_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the start time, duration and score of each epoch from the training logs."""
    return logs.epoch_metrics(read_table(spark, data_dir, "training_log_lines"))


def log_score_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each run's iteration scores to one point per ten iterations."""
    return logs.score_curve(
        read_table(spark, data_dir, "training_log_lines"), TRAINING.score_every
    )


def log_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each training run finished, stopped or diverged, and the epoch after which it could resume."""
    return logs.run_summary(read_table(spark, data_dir, "training_log_lines"))
