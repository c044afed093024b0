"""Network training: the training job, its variants and baseline models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from windrow.functions.network import TrainingState
from windrow.operators.runs import RECORD_ORDER, distinct_records, packed_examples
from windrow.operators.scoring import predict, score_examples
from windrow.operators.split import OrderedSplit
from windrow.operators.windows import (
    DOCUMENT_ORDER,
    document_windows,
    filter_finite_windows,
)
from windrow.plans.baselines import write_file_models, write_linear_model
from windrow.plans.export import export_training_lines
from windrow.plans.search import search_settings, search_window_sizes
from windrow.plans.training import (
    TrainingRun,
    init_network,
    read_metrics,
    read_window_split,
    train_on_lines,
)
from windrow.queries import data
from windrow.queries.data import TRAINING, WINDOWS
from windrow.sources.models import ModelOutput
from windrow.sources.tables import read_table
from windrow.sources.workspace import stage_to_parquet, new_work_dir

EPOCHS_BEFORE_STOP = 5
PATIENCE = 2
HIDDEN_SIZES = (8, 128)
LEARNING_RATES = (0.001, 0.01)
WINDOW_SIZES = (2, 4, 8)
EPOCHS_PER_FILE = 2
ROW_BY_ROW_SETTINGS = replace(TRAINING, rows_per_update=1, shard_rows=1000)
WINDOW_TRAINING_SETTINGS = replace(
    TRAINING, input_size=WINDOWS.window_size * WINDOWS.embedding_dim
)


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a network, and return the losses measured before each epoch.

    Non-numeric lines are dropped, and rows with the wrong number of values are quarantined alongside the model.
    """
    model_path = new_work_dir(spark, "model")
    data.run_training_job(spark, data_dir, model_path)
    return read_metrics(spark, model_path).select(
        "epoch", "n_train", "n_valid", "train_mse", "valid_mse"
    )


def train_save_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a network, then score the validation rows."""
    model_path = new_work_dir(spark, "model")
    split = data.load_example_split(spark, data_dir)
    network = TrainingRun(split, model_path).complete()
    return score_examples(
        split.validation_rows(),
        ModelOutput(spark, model_path).load(expected=network.shape),
    )


def training_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a training run halfway, resume it, and return the per-epoch metrics.

    The second attempt relies only on the checkpoint and reaches the same losses as an uninterrupted run.
    """
    model_path = new_work_dir(spark, "model")
    first_attempt = TrainingRun(data.load_example_split(spark, data_dir), model_path)
    for _ in range(EPOCHS_BEFORE_STOP):
        first_attempt.run_epoch()
    data.run_training_job(spark, data_dir, model_path, "--resume")
    return read_metrics(spark, model_path).select(
        "epoch", "attempt", "n_train", "train_mse", "valid_mse"
    )


def training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network and return each epoch's start time, duration and final training loss, as logged with the model."""
    model_path = new_work_dir(spark, "model")
    TrainingRun(data.load_example_split(spark, data_dir), model_path).complete()
    metrics = read_metrics(spark, model_path)
    return metrics.selectExpr(
        "epoch",
        "n_train",
        "started_at",
        "epoch_ms",
        "total_ms",
        "train_mse_after AS score",
    )


def train_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with early stopping (a patience of two epochs) and return the validation loss after each epoch."""
    model_path = new_work_dir(spark, "model")
    TrainingRun(
        data.load_example_split(spark, data_dir),
        model_path,
        replace(TRAINING, patience=PATIENCE),
    ).complete()
    metrics = read_metrics(spark, model_path)
    return metrics.selectExpr(
        "epoch", "n_train", "valid_mse_after AS valid_mse", "is_kept AS is_best"
    )


def train_settings_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search two hidden sizes and two learning rates, save the best network, and return the final losses."""
    split = data.load_example_split(spark, data_dir)
    return search_settings(
        split, new_work_dir(spark, "model"), HIDDEN_SIZES, LEARNING_RATES
    )


def window_size_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation loss for three window sizes on the same targets; save the best network and its window size."""
    sequence = data.load_token_sequence(spark, data_dir)
    vocabulary = data.load_vocabulary(spark, data_dir)
    return search_window_sizes(
        sequence,
        vocabulary,
        new_work_dir(spark, "model"),
        WINDOW_SIZES,
        WINDOWS.embedding_dim,
    )


def fit_averaged_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the main row network with per-row updates in 1,000-row shards and return the per-epoch losses."""
    model_path = new_work_dir(spark, "model")
    initial_network = data.load_network(spark, data_dir, "rows_main")
    TrainingRun(
        data.load_example_split(spark, data_dir),
        model_path,
        ROW_BY_ROW_SETTINGS,
        initial_network,
    ).complete()
    return read_metrics(spark, model_path).select("epoch", "train_mse", "valid_mse")


def fit_full_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main row network's weights after ten full-batch gradient steps.

    Each step uses all training rows, so the weights do not depend on how the rows are sharded.
    """
    model_path = new_work_dir(spark, "model")
    initial_network = data.load_network(spark, data_dir, "rows_main")
    TrainingRun(
        data.load_example_split(spark, data_dir),
        model_path,
        replace(TRAINING, full_batch=True),
        initial_network,
    ).complete()
    return ModelOutput(spark, model_path).weights()


def fit_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the small row network separately on each input file and return the final losses."""
    initial_state = TrainingState.starting_from(
        data.load_network(spark, data_dir, "rows_small"), TRAINING.learning_rate
    )
    return write_file_models(
        data.load_examples(spark, data_dir),
        initial_state,
        EPOCHS_PER_FILE,
        new_work_dir(spark, "models"),
    )


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression baseline to the training rows and return its coefficients."""
    return write_linear_model(
        data.load_example_split(spark, data_dir),
        TRAINING.input_size,
        new_work_dir(spark, "model"),
    )


def sliding_then_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the window job, train a network on its output batches, and score the validation windows."""
    windows_path = new_work_dir(spark, "sliding")
    data.run_sliding_job(spark, data_dir, windows_path)
    split, input_size = read_window_split(spark, windows_path)
    network = TrainingRun(
        split, new_work_dir(spark, "model"), replace(TRAINING, input_size=input_size)
    ).complete()
    return score_examples(split.validation_rows(), network)


def export_then_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the windows as plain text, train on the export, and return the losses measured before each epoch."""
    sequence = data.load_token_sequence(spark, data_dir)
    vocabulary = data.load_vocabulary(spark, data_dir)
    lines_path = export_training_lines(
        sequence, vocabulary, new_work_dir(spark, "export")
    )
    model_path = new_work_dir(spark, "model")
    train_on_lines(spark, lines_path, model_path, WINDOW_TRAINING_SETTINGS)
    return read_metrics(spark, model_path).select(
        "epoch", "n_train", "n_valid", "train_mse", "valid_mse"
    )


def train_from_packed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network on the packed batches of previous runs and score the validation records."""
    records = distinct_records(read_table(spark, data_dir, "packed_pairs"))
    split = OrderedSplit(
        stage_to_parquet(packed_examples(records, WINDOWS)), RECORD_ORDER
    )
    network = TrainingRun(
        split, new_work_dir(spark, "model"), WINDOW_TRAINING_SETTINGS
    ).complete()
    return score_examples(split.validation_rows(), network)


def train_next_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network on document windows and predict the full target vector for each validation window."""
    tokens = read_table(spark, data_dir, "sequence_tokens")
    windows = filter_finite_windows(
        document_windows(
            tokens, WINDOWS.window_size, data.load_vocabulary(spark, data_dir)
        )
    )
    split = OrderedSplit(
        stage_to_parquet(windows.select(*DOCUMENT_ORDER, "features", "target_vec")),
        DOCUMENT_ORDER,
    )
    initial_network = init_network(
        WINDOW_TRAINING_SETTINGS, n_outputs=WINDOWS.embedding_dim
    )
    network = TrainingRun(
        split, new_work_dir(spark, "model"), WINDOW_TRAINING_SETTINGS, initial_network
    ).complete()
    return split.validation_rows().select(
        *DOCUMENT_ORDER, "target_vec", predict(network).alias("prediction")
    )
