"""Inference with saved networks: predictions, error reports and token generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, element_at, size

from windrow.functions.network import Network
from windrow.operators import generation, scoring
from windrow.operators.ordering import FILE_ORDER
from windrow.operators.runs import (
    count_records,
    distinct_records,
    has_shape,
    unpack_records,
)
from windrow.operators.windows import document_windows, sliding_windows
from windrow.queries import data
from windrow.queries.data import ROW_NETWORKS, TRAINING, WINDOWS
from windrow.sources.models import read_networks, find_stored_model_names
from windrow.sources.tables import read_table
from windrow.sources.versions import overwrite_table
from windrow.sources.workspace import new_work_dir

N_WORST_ROWS = 100
ERROR_PERCENTS = (50, 90, 99)
SAMPLE_SIZE = 10_000
N_GENERATED_TOKENS = 5


def _examples_and_network(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Network]:
    return data.load_examples(spark, data_dir), data.load_network(
        spark, data_dir, "rows_main"
    )


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every example with the main row network and write the predictions to a table."""
    scored = scoring.score_examples(*_examples_and_network(spark, data_dir))
    return overwrite_table(scored, new_work_dir(spark, "predictions"))


def split_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main row network's mean squared error (MSE) on the training and validation splits."""
    return scoring.split_loss(*_examples_and_network(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved row networks by validation MSE."""
    model_weights = read_table(spark, data_dir, "model_weights")
    shapes = {
        name: ROW_NETWORKS[name]
        for name in find_stored_model_names(model_weights, ROW_NETWORKS)
    }
    return scoring.rank_networks(
        data.load_examples(spark, data_dir), read_networks(model_weights, shapes)
    )


def loss_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main row network's loss per input file to identify the files it fits poorly."""
    return scoring.loss_by_file(*_examples_and_network(spark, data_dir))


def worst_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 examples per split on which the main row network has the highest squared error."""
    worst = scoring.worst_examples(
        *_examples_and_network(spark, data_dir), N_WORST_ROWS
    )
    return worst.select(
        *FILE_ORDER, "split_name", "target_value", "prediction", "squared_error"
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the main row network's absolute error per split."""
    return scoring.error_quantiles(
        *_examples_and_network(spark, data_dir), ERROR_PERCENTS
    )


def approx_split_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the MSE per split from a deterministic sample of 10,000 examples."""
    split = data.load_example_split(spark, data_dir)
    network = data.load_network(spark, data_dir, "rows_main")
    return scoring.sampled_loss(split, network, SAMPLE_SIZE, TRAINING.seed)


def score_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted target vector and MSE for every token window whose values are all finite."""
    windows = sliding_windows(
        data.load_token_sequence(spark, data_dir),
        WINDOWS,
        data.load_vocabulary(spark, data_dir),
    )
    scored = scoring.score_windows(
        windows, data.load_network(spark, data_dir, "windows_main")
    )
    return scored.select("window_idx", "target_id", "prediction", "mse")


def loss_by_target_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the window network's MSE on document windows, grouped by target token."""
    tokens = read_table(spark, data_dir, "sequence_tokens")
    windows = document_windows(
        tokens, WINDOWS.window_size, data.load_vocabulary(spark, data_dir)
    )
    targets = windows.withColumn("is_known", element_at("is_known", -1))
    network = data.load_network(spark, data_dir, "windows_main")
    return scoring.window_loss_by(targets, network, "target_id", "is_known")


def loss_by_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the window network's MSE by amount of zero-filling to measure the impact of missing embeddings."""
    windows = sliding_windows(
        data.load_token_sequence(spark, data_dir),
        WINDOWS,
        data.load_vocabulary(spark, data_dir),
    )
    zero_fill_columns = {
        "n_unknown_context": size(
            array_remove(F.slice("is_known", 1, WINDOWS.window_size), True)
        ),
        "is_target_known": element_at("is_known", -1),
    }
    network = data.load_network(spark, data_dir, "windows_main")
    return scoring.window_loss_by(
        windows.withColumns(zero_fill_columns), network, *zero_fill_columns
    )


def loss_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the window network's MSE on each previous run's batches to identify the runs it fits poorly.

    Records with a mismatched shape or non-finite values are skipped. A run with no valid records has a null MSE.
    """
    pairs = read_table(spark, data_dir, "packed_pairs")
    network = data.load_network(spark, data_dir, "windows_main")
    records = unpack_records(distinct_records(pairs.filter(has_shape(WINDOWS))))
    runs = count_records(pairs).join(
        scoring.window_loss_by(records, network, "run_id"), "run_id", "left"
    )
    return runs.fillna(0, "n_windows").selectExpr(
        "run_id", "n_windows", "n_records - n_windows AS n_skipped", "mse"
    )


def approx_next_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document window's next token as the nearest neighbour of the predicted vector."""
    tokens = read_table(spark, data_dir, "sequence_tokens")
    network = data.load_network(spark, data_dir, "windows_main")
    return generation.predict_next_tokens(
        tokens, data.load_vocabulary(spark, data_dir).computed(), network
    )


def generate_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autoregressively generate the next five tokens of each document."""
    tokens = read_table(spark, data_dir, "sequence_tokens")
    network = data.load_network(spark, data_dir, "windows_main")
    return generation.generate_tokens(
        tokens,
        data.load_vocabulary(spark, data_dir).computed(),
        network,
        N_GENERATED_TOKENS,
    )
