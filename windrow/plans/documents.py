"""Windowing job for documents. Windows never cross document boundaries, but batches can."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count

from windrow.functions import masks
from windrow.operators.embeddings import build_vocabulary_with_count
from windrow.operators.inspection import rejected_lines, require_well_formed
from windrow.operators.ordering import RowOrder
from windrow.operators.parsing import check_embedding_lines
from windrow.operators.windows import DOCUMENT_ORDER, document_tokens, document_windows
from windrow.settings import WindowSettings
from windrow.sources.batches import write_batch_ranges
from windrow.sources.statistics import WindowOutput, run_statistics


def write_document_batches(
    feed: DataFrame,
    embedding_lines: DataFrame,
    output_path: str,
    settings: WindowSettings = WindowSettings(),
) -> DataFrame:
    """Publish ``windows/`` (as batch ranges), ``quarantine/`` and ``stats.txt``, and return the stored windows."""
    size = settings.window_size
    dim = settings.embedding_dim
    inputs = {"embedding_lines": check_embedding_lines(embedding_lines, dim)}
    if settings.strict:
        require_well_formed(inputs)
    vocabulary, n_embeddings = build_vocabulary_with_count(embedding_lines, dim)
    order = RowOrder(document_windows(feed, size), DOCUMENT_ORDER)
    windows = document_windows(feed, size, vocabulary).select(
        *DOCUMENT_ORDER, "features", "target_vec"
    )

    output = WindowOutput(feed.sparkSession, output_path)
    draft_dir = output.draft()
    rejected_lines(inputs).write.parquet(f"{draft_dir}/quarantine")
    stored = write_batch_ranges(
        windows, order, f"{draft_dir}/windows", settings.batch_size, "window_idx"
    )
    output.publish_statistics(
        draft_dir,
        run_statistics(settings, n_embeddings, _count_tokens(feed), order.total),
    )
    return stored


def _count_tokens(feed: DataFrame) -> int:
    """Count tokens, deduplicated by ``seq_id`` and ``pos``."""
    bitmasks = (
        document_tokens(feed)
        .groupBy("seq_id", masks.bitmask_bucket("pos"))
        .agg(masks.bitmask_agg("pos").alias("mask"))
    )
    return bitmasks.agg(F.sum(bit_count("mask"))).first()[0] or 0
