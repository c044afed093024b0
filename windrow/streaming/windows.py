"""Build sliding windows from streaming token sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from windrow.operators.ordering import FILE_ORDER
from windrow.operators.windows import document_tokens
from windrow.plans.append import AppendOnlyWindows
from windrow.sources.versions import VersionedOutput
from windrow.streaming.runtime import write_micro_batches
from windrow.streaming.state import (
    DOCUMENT_WINDOWS_SCHEMA,
    WINDOW_STATE_VERSION,
    emit_completed_windows,
)


def extend_windows(
    token_lines: DataFrame, windows: AppendOnlyWindows
) -> DataStreamWriter:
    """Build windows from incoming token files, treated as one sequence ordered by arrival time and then file order.

    Only a token count and the last few tokens are carried between micro-batches, so a micro-batch of any size
    is indexed and windowed in parallel.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows.extend(
            batch_df, ["arrived_at", *FILE_ORDER], windows.draft(), increment=batch_id
        )

    return write_micro_batches(token_lines, windows, process_batch)


def write_document_windows(
    feed: DataFrame, output_path: str, size: int
) -> DataStreamWriter:
    """Append each document window once all its tokens have arrived, handling late, out-of-order and duplicate tokens."""
    output = VersionedOutput(feed.sparkSession, output_path, appended=["windows"])
    if (metadata := output.latest_note()) and metadata.get(
        "layout"
    ) != WINDOW_STATE_VERSION:
        raise ValueError(
            f"{output_path} keeps its state in another layout; replay the feed into a new folder"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft_dir = output.draft()
        batch_df.write.parquet(f"{draft_dir}/windows")
        output.publish_with_note(
            draft_dir, {"increment": batch_id, "layout": WINDOW_STATE_VERSION}
        )

    return write_micro_batches(
        emit_completed_windows(document_tokens(feed), size), output, process_batch
    )


def read_document_windows(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the windows published by ``write_document_windows``."""
    return VersionedOutput(spark, output_path).read_all(
        "windows", DOCUMENT_WINDOWS_SCHEMA
    )
