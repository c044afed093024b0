"""Export windows as comma-separated text for the training job."""

from __future__ import annotations

from pyspark.sql.functions import array_join, concat, lit, transform, when

from windrow.functions.vectors import is_finite, plain_decimal
from windrow.operators.embeddings import Vocabulary
from windrow.operators.joins import estimate_table_bytes
from windrow.operators.windows import TokenSequence, sliding_windows
from windrow.settings import WindowSettings
from windrow.sources.versions import VersionedOutput
from windrow.sources.workspace import checkpointed

# Placeholder for a non-finite vector, which has no decimal representation. Windows containing it are dropped.
_NON_FINITE_MARKER = "?"


def export_training_lines(
    sequence: TokenSequence,
    vocabulary: Vocabulary,
    output_path: str,
    settings: WindowSettings = WindowSettings(),
    compression: str | None = None,
) -> str:
    """Publish one line per window whose values are all finite, and return the directory of text files.

    Each line holds the context values followed by the target's last value, in lossless decimal notation without an
    exponent. Sorting by file path and then line number gives window order. Reading ``output_path`` as text returns
    only these lines. Consecutive lines mostly overlap, so a ``compression`` codec such as gzip, which readers
    decompress transparently, greatly reduces the output size.
    """
    windows = sliding_windows(
        sequence, settings, _format_vectors(vocabulary, settings.embedding_dim)
    )
    last_value = "substring_index(substring_index(target_vec, ',', -2), ',', 1)"
    lines = (
        windows.filter(~concat("features", "target_vec").contains(_NON_FINITE_MARKER))
        .selectExpr(
            "window_idx",
            "lpad(part_no, 10, '0') AS part",
            f"concat(features, {last_value}) AS value",
        )
        .sortWithinPartitions("part", "window_idx")
        .drop("window_idx")
    )
    output = VersionedOutput(lines.sparkSession, output_path)
    output.mark_root()
    draft_dir = output.draft()
    lines.write.partitionBy("part").option("maxRecordsPerFile", 0).text(
        f"{draft_dir}/lines", compression=compression
    )
    output.publish(draft_dir)
    return f"{draft_dir}/lines"


def _format_vectors(vocabulary: Vocabulary, dim: int) -> Vocabulary:
    """Format each vector once per id as comma-separated text with a trailing comma."""
    text = concat(array_join(transform("vec", plain_decimal), ","), lit(","))
    vectors = checkpointed(
        vocabulary.vectors.withColumn(
            "vec", when(is_finite("vec"), text).otherwise(_NON_FINITE_MARKER)
        )
    )
    return Vocabulary(vectors, estimate_table_bytes(vectors), lit("0.0," * dim))
