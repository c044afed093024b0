"""Context/target window queries and the jobs that write the windows."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from windrow.functions.clock import utc_date
from windrow.operators import inspection
from windrow.operators.embeddings import Vocabulary
from windrow.operators.ordering import FILE_ORDER, RowOrder
from windrow.operators.parsing import parse_numeric_rows
from windrow.operators.windows import (
    TokenSequence,
    count_document_windows,
    document_windows,
    sliding_windows,
)
from windrow.plans import export
from windrow.plans.append import AppendOnlyWindows
from windrow.plans.documents import write_document_batches
from windrow.plans.refresh import RefreshableWindows
from windrow.plans.sliding import SlidingRun, read_batches, write_statistics
from windrow.queries import data
from windrow.queries.data import WINDOWS
from windrow.settings import WindowSettings
from windrow.sources.batches import find_batch_folders
from windrow.sources.statistics import WindowOutput
from windrow.sources.tables import read_table, table_path
from windrow.sources.text import read_text_folder
from windrow.sources.workspace import new_work_dir

SLICE_START, SLICE_END = 1500, 2500
EVENT_VECTOR_DIM = 64
WIDE_VECTOR_DIM = 300
RERUN_SETTINGS = WindowSettings(window_size=8, batch_size=2000)


def sliding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the window job, converting token and embedding lines into batches of packed context and target vectors.

    Malformed lines are quarantined and the statistics file is written last. The result is read back from the batches.
    """
    output_path = new_work_dir(spark, "sliding")
    data.run_sliding_job(spark, data_dir, output_path)
    return read_batches(spark, output_path)


def sliding_job_wide_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the window job with 300-dimensional embeddings and return SHA-256 digests of the packed vectors.

    An embedding table that is too large to broadcast falls back to a shuffle join, with frequent ids salted.
    """
    output_path = new_work_dir(spark, "sliding")
    dim_option = f"--embedding-dim={WIDE_VECTOR_DIM}"
    data.run_sliding_job(
        spark, data_dir, output_path, dim_option, embeddings="wide_embedding_lines"
    )
    digests = (
        f"sha2({prefix}_bytes, 256) AS {prefix}_sha256"
        for prefix in ("feature", "target")
    )
    return read_batches(spark, output_path).selectExpr(
        "window_idx", "batch_name", *digests
    )


def sliding_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the window job, rerun it with a larger window size, and return all windows under the output directory.

    Both runs share one output object, which deletes the first version once the second is complete. The second run
    reuses the parsed inputs unless they have changed.
    """
    output = WindowOutput(spark, new_work_dir(spark, "sliding"))
    inputs = table_path(data_dir, "token_lines"), table_path(
        data_dir, "embedding_lines"
    )
    first_run = SlidingRun(spark, *inputs, output, WINDOWS, line_format="parquet")
    first_run.complete()
    SlidingRun(
        spark, *inputs, output, RERUN_SETTINGS, line_format="parquet", earlier=first_run
    ).complete()
    return find_batch_folders(spark, output.root)


def sliding_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the window job partway through its middle batch, resume it, and return the output.

    The second attempt keeps the completed batches, overwrites the partial one and writes the rest, so the result
    matches ``sliding_job``.
    """
    output_path = new_work_dir(spark, "sliding")
    inputs = table_path(data_dir, "token_lines"), table_path(
        data_dir, "embedding_lines"
    )
    first_attempt = SlidingRun(spark, *inputs, output_path, line_format="parquet")
    n_finished = first_attempt.n_batches // 2 * WINDOWS.batch_size
    first_attempt.write_batches(
        end=n_finished
        + min(WINDOWS.batch_size, first_attempt.n_windows - n_finished) // 2
    )
    data.run_sliding_job(spark, data_dir, output_path, "--resume")
    return read_batches(spark, output_path)


def sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six values in the window job's statistics file, for sizing a run or validating its output."""
    inputs = read_table(spark, data_dir, "token_lines"), read_table(
        spark, data_dir, "embedding_lines"
    )
    statistics = write_statistics(
        *inputs, new_work_dir(spark, "statistics"), WINDOWS
    ).statistics()
    return spark.createDataFrame(
        pa.table(
            {"stat_name": list(statistics), "stat_value": list(statistics.values())}
        )
    )


def id_windows(
    spark: SparkSession, data_dir: str, settings: WindowSettings = WINDOWS
) -> DataFrame:
    """Return the context ids and target id for every window of the token sequence."""
    windows = sliding_windows(data.load_token_sequence(spark, data_dir), settings)
    return windows.select("window_idx", "context_ids", "target_id")


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's feature vector, target vector and number of zero-filled tokens."""
    windows = sliding_windows(
        data.load_token_sequence(spark, data_dir),
        WINDOWS,
        data.load_vocabulary(spark, data_dir),
    )
    return windows.selectExpr(
        "window_idx",
        "features",
        "target_vec",
        "size(array_remove(is_known, true)) AS n_unknown",
    )


def batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's window range, first source line in the token files, and zero-fill counts."""
    return inspection.batch_manifest(
        data.load_token_sequence(spark, data_dir),
        data.load_vocabulary(spark, data_dir),
        WINDOWS,
    )


def window_slice(
    spark: SparkSession, data_dir: str, start: int = SLICE_START, end: int = SLICE_END
) -> DataFrame:
    """Return the windows in the range ``[start, end)``, for inspecting or rebuilding a subset of batches.

    Only the tokens in those windows are shuffled.
    """
    tokens = data.tokens(spark, data_dir)
    subsequence = TokenSequence.from_order(
        tokens, RowOrder(tokens, FILE_ORDER), start, end + WINDOWS.window_size
    )
    return sliding_windows(subsequence, WINDOWS).select(
        "window_idx", "batch_no", "context_ids", "target_id"
    )


def export_training_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the finite-valued windows as gzipped numeric text and read them back as the training job would."""
    sequence = data.load_token_sequence(spark, data_dir)
    vocabulary = data.load_vocabulary(spark, data_dir)
    export_dir = export.export_training_lines(
        sequence, vocabulary, new_work_dir(spark, "export"), compression="gzip"
    )
    lines = read_text_folder(spark, export_dir)
    rows = parse_numeric_rows(lines.withColumn("written_text", col("line_text")))
    numbered = RowOrder(lines, FILE_ORDER).number(rows, "row_idx")
    return numbered.selectExpr(
        "row_idx", "written_text AS line_text", "features", "target_value"
    )


def refresh_changed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply embedding updates to the stored windows and return the windows that changed.

    All windows are first written with the old embeddings. ``n_changed`` counts the positions whose embedding changed.
    """
    table = RefreshableWindows(spark, new_work_dir(spark, "windows"))
    table.build(
        data.load_token_sequence(spark, data_dir), data.load_vocabulary(spark, data_dir)
    )
    return table.refresh(read_table(spark, data_dir, "embedding_updates"))


def append_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest day's token files to those of previous days and return all stored windows.

    Windows span the boundary between the two loads, and ``is_new`` flags those added by the append.
    """
    lines = read_table(spark, data_dir, "token_lines")
    arrival_day = unix_date(utc_date("arrived_at"))
    is_new = arrival_day.eqNullSafe(
        data.tokens(spark, data_dir).agg(F.max(arrival_day)).first()[0]
    )
    table = AppendOnlyWindows(spark, new_work_dir(spark, "windows"))
    table.append_files(lines.filter(~is_new))
    n_old_windows = table.statistics()["numWindows"]
    table.append_files(lines.filter(is_new))
    return table.read().withColumn("is_new", col("window_idx") >= n_old_windows)


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build token id windows within each document. Windows never span position gaps or null tokens."""
    return document_windows(
        read_table(spark, data_dir, "sequence_tokens"), WINDOWS.window_size
    )


def sequence_sliding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the embedded windows of all documents in consecutive batches and return them."""
    inputs = read_table(spark, data_dir, "sequence_tokens"), read_table(
        spark, data_dir, "embedding_lines"
    )
    return write_document_batches(*inputs, new_work_dir(spark, "documents"))


def sequence_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens, missing positions and windows per document to find those too short or fragmented for a window."""
    return count_document_windows(
        read_table(spark, data_dir, "sequence_tokens"), WINDOWS.window_size
    )


def event_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build windows over user ids in event-time order, using wide embeddings from a typed table."""
    events = read_table(spark, data_dir, "events").filter(
        "ts IS NOT NULL AND user_id IS NOT NULL"
    )
    # Duplicate rows are interchangeable; the file row index is a tiebreaker that lets the sort spread them over tasks.
    indexed_events = events.selectExpr(
        "ts", "event_id", "user_id", "_metadata.row_index"
    )
    sequence = TokenSequence.from_table(
        indexed_events, "user_id", indexed_events.columns
    )
    vocabulary = Vocabulary.from_table(
        read_table(spark, data_dir, "embeddings"),
        "vec_id",
        "embedding",
        EVENT_VECTOR_DIM,
    )
    return sliding_windows(sequence, WINDOWS, vocabulary).select(
        "window_idx", "target_id", "features", "target_vec"
    )
