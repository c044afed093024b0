"""Queries that read, parse and validate the text inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import inspection, parsing
from windrow.operators.ordering import FILE_ORDER, RowOrder
from windrow.queries import data
from windrow.queries.data import TRAINING, WINDOWS
from windrow.sources.tables import read_table
from windrow.sources.text import read_text_folder, write_text_folder
from windrow.sources.versions import overwrite_table
from windrow.sources.workspace import new_work_dir

FREQUENT_SHARE = 0.01


def _checked_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    embedding_lines = read_table(spark, data_dir, "embedding_lines")
    return {
        "token_lines": parsing.check_token_lines(
            read_table(spark, data_dir, "token_lines")
        ),
        "embedding_lines": parsing.check_embedding_lines(
            embedding_lines, WINDOWS.embedding_dim
        ),
    }


def scan_input_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training lines to nested text files, read back the non-hidden files, and number the lines."""
    folder = new_work_dir(spark, "text")
    write_text_folder(read_table(spark, data_dir, "training_lines"), folder)
    lines = read_text_folder(spark, folder)
    return (
        RowOrder(lines, FILE_ORDER)
        .number(lines, "line_idx")
        .select("line_idx", "file_path", "line_text")
    )


def parse_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed embedding line into a token id and a vector."""
    embeddings = parsing.parse_embeddings(
        read_table(spark, data_dir, "embedding_lines"), WINDOWS.embedding_dim
    )
    return embeddings.select(*FILE_ORDER, "token_id", "vec")


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well-formed token line with its global position across all files."""
    return data.load_token_sequence(spark, data_dir).tokens.select(
        "pos", "token_id", *FILE_ORDER
    )


def parse_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each all-numeric training line into features and a target, regardless of field count."""
    rows = parsing.parse_numeric_rows(read_table(spark, data_dir, "training_lines"))
    return rows.select(*FILE_ORDER, "features", "target_value")


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the examples in file order: the first 80 percent for training, the rest for validation."""
    rows = data.load_example_split(spark, data_dir).numbered()
    return rows.select("row_idx", *FILE_ORDER, "split_name", "features", "target_value")


def strict_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each window job input passes strict validation, and locate its first malformed line."""
    return inspection.summarize_inputs(_checked_inputs(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a quarantine table of malformed token and embedding lines, with rejection reasons."""
    return overwrite_table(
        inspection.rejected_lines(_checked_inputs(spark, data_dir)),
        new_work_dir(spark, "quarantine"),
    )


def training_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each training file that are valid, have the wrong field count, or are non-numeric."""
    return inspection.training_file_report(
        read_table(spark, data_dir, "training_lines"), TRAINING.input_size
    )


def token_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each token id as known, unknown (no embedding) or unused (embedding never looked up)."""
    return inspection.token_coverage(
        data.tokens(spark, data_dir), parse_embeddings(spark, data_dir)
    )


def approx_input_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of the used, embedded and unknown token ids."""
    return inspection.estimate_distinct_ids(
        data.tokens(spark, data_dir), data.load_vocabulary(spark, data_dir)
    )


def approx_frequent_unknown_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the token ids that each cause at least one percent of zero-filled lookups, to prioritize backfilling."""
    tokens = data.tokens(spark, data_dir)
    vocabulary = data.load_vocabulary(spark, data_dir)
    return inspection.frequent_unknown_tokens(tokens, vocabulary, FREQUENT_SHARE)
