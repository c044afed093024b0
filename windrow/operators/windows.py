"""Sliding context/target windows over one long sequence or within individual documents.

All window tables have ``context_ids`` and ``target_id``. With a vocabulary they also have ``features`` (the
concatenated context vectors), ``target_vec`` and ``is_known`` (one flag per position, with the target last).
Embeddings are joined before windowing, so each token is looked up once rather than once per window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from windrow.functions.vectors import is_finite
from windrow.operators.chunks import (
    Chunking,
    chunk_length,
    position_bucket_sql,
    with_overlap,
)
from windrow.operators.embeddings import Vocabulary
from windrow.operators.ordering import FILE_ORDER, RowOrder, number_by_sorting
from windrow.operators.parcels import MAX_BUFFER_BYTES
from windrow.operators.parsing import parse_tokens
from windrow.settings import (
    WindowSettings,
    ceil_div,
    task_count_for_rows,
    fits_broadcast,
    clamp_task_count,
)
from windrow.sources.workspace import checkpointed, stage_to_parquet

DOCUMENT_ORDER = ("seq_id", "start_pos")

# Vectors of this size or larger are too expensive to shuffle with every token.
_WIDE_VECTOR_BYTES = 1024


@dataclass(frozen=True, eq=False)
class TokenSequence:
    """Tokens at distinct positions from ``start`` (inclusive) to ``end`` (exclusive).

    ``rows`` has a ``token_id`` column and either ``pos`` or the sort keys from which ``order`` derives it, offset
    by ``origin``.
    """

    rows: DataFrame
    start: int
    end: int
    order: RowOrder | None = None
    origin: int = 0

    @classmethod
    def from_lines(cls, lines: DataFrame) -> TokenSequence:
        """Build one sequence from all well-formed token lines, in file order. The lines are parsed only once."""
        tokens = checkpointed(parse_tokens(lines).select(*FILE_ORDER, "token_id"))
        return cls.from_order(tokens, RowOrder(tokens, FILE_ORDER))

    @classmethod
    def from_order(
        cls, tokens: DataFrame, order: RowOrder, start: int = 0, end: int | None = None
    ) -> TokenSequence:
        """Build a sequence from a range of the ordered tokens. The range filter is pushed down to the scan."""
        end = order.total if end is None else min(end, order.total)
        start = min(max(start, 0), end)
        return cls(
            tokens.filter(~order.before(start) & order.before(end)), start, end, order
        )

    @classmethod
    def from_table(
        cls, df: DataFrame, token_col: str, order_by: Sequence[str]
    ) -> TokenSequence:
        """Build a sequence from a column of any DataFrame, sorted by ``order_by`` (for example, a timestamp)."""
        tokens = df.selectExpr(*order_by, f"bigint({token_col}) AS _token")
        numbered, total = number_by_sorting(tokens, order_by, "_pos")
        return cls(numbered.selectExpr("_pos AS pos", "_token AS token_id"), 0, total)

    @property
    def tokens(self) -> DataFrame:
        """The token rows, including the ``pos`` column."""
        return (
            self._from_origin(self.order.number(self.rows, "pos"))
            if self.order
            else self.rows
        )

    def _from_origin(self, numbered: DataFrame) -> DataFrame:
        return numbered.withColumn("pos", col("pos") + self.origin)

    def in_parts(self, partition_size: int, overlap: int) -> DataFrame:
        """Range-partition ``tokens`` at multiples of ``partition_size`` in one shuffle, adding ``part_no``.

        If the order's spans can be broadcast, rows are numbered first to avoid shuffling and sorting their keys.
        """
        first_part = self.start // partition_size
        last_part = max(self.start, self.end - 1) // partition_size
        if self.order and not fits_broadcast(
            self.rows.sparkSession, self.order.size_bytes
        ):
            range_starts = [
                self.start,
                *range((first_part + 1) * partition_size, self.end, partition_size),
            ]
            partitioned = self.order.deal(
                self.rows,
                "pos",
                [start - self.origin for start in range_starts],
                overlap,
            )
            return self._from_origin(partitioned)
        overlapped = with_overlap(
            self.tokens, overlap, partition_size, "part_no"
        ).filter(f"part_no >= {first_part}")
        renumbered = overlapped.withColumn(
            "part_no", expr(f"int(part_no - {first_part})")
        )
        return renumbered.repartitionById(last_part - first_part + 1, "part_no")


def sliding_windows(
    sequence: TokenSequence,
    settings: WindowSettings,
    vocabulary: Vocabulary | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per window of the sequence, with ``window_idx`` and ``batch_no``.

    Token columns listed in ``keep`` are included as arrays with one element per window position.

    Requires one shuffle, after which each partition (``part_no``) holds consecutive whole batches in order. A
    broadcast vocabulary is joined after that shuffle, so no vectors are shuffled. For a larger vocabulary with wide
    vectors, additional shuffles send each partition only the vectors it needs. Wider vectors mean fewer tokens per
    partition.
    """
    size = settings.window_size
    batch_size = settings.batch_size
    spark = sequence.rows.sparkSession
    n_tokens = sequence.end - sequence.start
    vector_bytes = vocabulary.vector_bytes if vocabulary else 0
    n_partitions = max(
        task_count_for_rows(spark, n_tokens),
        clamp_task_count(spark, ceil_div(n_tokens * vector_bytes, MAX_BUFFER_BYTES)),
    )
    tokens_per_task = max(ceil_div(n_tokens, n_partitions), chunk_length(size))
    partition_size = batch_size * ceil_div(tokens_per_task, batch_size)
    unused_cols = set(sequence.rows.columns) - {"pos", "token_id", *keep}
    use_chunk_lookup = vector_bytes >= _WIDE_VECTOR_BYTES and not vocabulary.is_small
    if vocabulary is None or use_chunk_lookup:
        tokens = sequence.in_parts(partition_size, size)
    elif vocabulary.is_small:
        tokens = vocabulary.attach(sequence.in_parts(partition_size, size))
    else:
        tokens = replace(sequence, rows=vocabulary.attach(sequence.rows)).in_parts(
            partition_size, size
        )
    chunking = Chunking(size, "part_no")
    chunks = chunking.close(chunking.deal(tokens.drop(*unused_cols)))
    # A sequence that does not start on a partition boundary can span one extra partition.
    ordered = (
        vocabulary.attach_to_chunks(chunks, n_partitions + 1)
        if use_chunk_lookup
        else chunks.sortWithinPartitions("_chunk")
    )
    windows = chunking.windows(ordered)
    return windows.selectExpr(
        "pos AS window_idx", f"pos div {batch_size} AS batch_no", "* EXCEPT (pos)"
    )


def document_tokens(feed: DataFrame) -> DataFrame:
    """Select ``seq_id``, ``pos`` and ``token_id`` from rows with a non-null token, keeping duplicates."""
    return feed.filter("token_id IS NOT NULL").select("seq_id", "pos", "token_id")


def document_windows(
    feed: DataFrame, size: int, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Return one row per ``seq_id`` and ``start_pos`` at which ``size`` + 1 consecutive positions have a token."""
    chunking = Chunking(size, "seq_id")
    chunks = chunking.close(chunking.deal(document_tokens(feed)), drop_repeats=True)
    if vocabulary is not None:
        tokens = chunking.open(chunks)
        chunks = chunking.close(
            vocabulary.attach(
                tokens if vocabulary.is_small else stage_to_parquet(tokens)
            )
        )
    return chunking.windows(chunks).withColumnRenamed("pos", "start_pos")


def count_document_windows(feed: DataFrame, size: int) -> DataFrame:
    """Count each document's tokens, missing tokens within its position range, and windows."""
    chunking = Chunking(size, "seq_id")
    chunked = chunking.deal(
        feed.selectExpr("seq_id", "pos", "token_id IS NOT NULL AS has_token")
    )
    positions = chunking.open(chunking.close(chunked, drop_repeats=True))
    target_pos = (
        f"lead(pos, {size}) OVER (PARTITION BY seq_id, _chunk, has_token ORDER BY pos)"
    )
    return (
        positions.selectExpr("*", f"{target_pos} - pos = {size} AS is_start")
        .filter(f"_chunk = {position_bucket_sql(chunk_length(size))}")
        .groupBy("seq_id")
        .agg(
            expr("count_if(has_token) AS n_tokens"),
            expr("max(pos) - min(pos) - count_if(has_token) + 1 AS n_missing"),
            expr("count_if(has_token AND is_start) AS n_windows"),
        )
    )


def filter_finite_windows(windows: DataFrame) -> DataFrame:
    """Drop windows that contain NaN or infinity in any vector."""
    return windows.filter(is_finite("features") & is_finite("target_vec"))
