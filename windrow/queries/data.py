"""Data loaders and job runners shared by the queries, using the default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.cli import run_job
from windrow.functions.network import Network, NetworkShape
from windrow.operators.embeddings import Vocabulary
from windrow.operators.ordering import FILE_ORDER
from windrow.operators.parsing import parse_examples, parse_tokens
from windrow.operators.split import OrderedSplit
from windrow.operators.windows import TokenSequence
from windrow.settings import TrainingSettings, WindowSettings
from windrow.sources.models import read_networks
from windrow.sources.tables import read_table, table_path

WINDOWS = WindowSettings()
TRAINING = TrainingSettings()

# Shapes of the networks in model_weights. They cannot be inferred from the table because it may omit zero weights.
ROW_NETWORKS = {
    "rows_main": NetworkShape(50, 128, 1),
    "rows_pruned": NetworkShape(50, 128, 1),
    "rows_medium": NetworkShape(50, 32, 1),
    "rows_small": NetworkShape(50, 8, 1),
}
STORED_NETWORKS = {**ROW_NETWORKS, "windows_main": NetworkShape(16, 128, 4)}


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the well-formed token lines."""
    return parse_tokens(read_table(spark, data_dir, "token_lines"))


def load_token_sequence(spark: SparkSession, data_dir: str) -> TokenSequence:
    """Load all token files as a single sequence."""
    return TokenSequence.from_lines(read_table(spark, data_dir, "token_lines"))


def load_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Load the mapping from token id to embedding vector."""
    return Vocabulary.from_lines(
        read_table(spark, data_dir, "embedding_lines"), WINDOWS.embedding_dim
    )


def load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training lines that are valid input for the models in ``ROW_NETWORKS``."""
    return parse_examples(
        read_table(spark, data_dir, "training_lines").drop("arrived_at"),
        TRAINING.input_size,
    )


def load_example_split(spark: SparkSession, data_dir: str) -> OrderedSplit:
    """Load the examples and split them into training and validation sets in file order."""
    return OrderedSplit(load_examples(spark, data_dir), FILE_ORDER)


def load_network(spark: SparkSession, data_dir: str, name: str) -> Network:
    """Load one of ``STORED_NETWORKS`` by name."""
    return read_networks(
        read_table(spark, data_dir, "model_weights"), {name: STORED_NETWORKS[name]}
    )[name]


def run_sliding_job(
    spark: SparkSession,
    data_dir: str,
    output_path: str,
    *options: str,
    embeddings: str = "embedding_lines",
) -> None:
    """Run the window job on the token and embedding tables, as the command line would."""
    inputs = {"tokens": "token_lines", "embeddings": embeddings}
    input_args = (
        f"--{option}={table_path(data_dir, table)}" for option, table in inputs.items()
    )
    run_job(
        spark,
        [
            "sliding",
            "--format=parquet",
            *input_args,
            f"--output={output_path}",
            *options,
        ],
    )


def run_training_job(
    spark: SparkSession, data_dir: str, output_path: str, *options: str
) -> None:
    """Run the training job on the table of training lines, as the command line would."""
    lines_path = table_path(data_dir, "training_lines")
    run_job(
        spark,
        [
            "training",
            "--format=parquet",
            f"--input={lines_path}",
            f"--output={output_path}",
            *options,
        ],
    )
