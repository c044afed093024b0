"""Hierarchical best-fit packing of tokenised documents into training sequences.

Every chunk starts in its own bin. In each round, every group of bins is packed with best-fit decreasing. Nearly full
bins are finalised. The rest move on as single items to a round with fewer groups, where they are packed with other
groups' underfilled bins. Group size does not grow with the corpus. When the remainder stops shrinking, the rounds
continue with one row per bin, restricted to bins that can still be merged, until they all fit in a single group.

Every row is packed, even if its id is null or duplicated, so a document that was sampled twice is packed twice.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from windrow.llm.arrays import binary_column, segment_positions, slice_batches_by_size
from windrow.llm.corpus import join_by_id, select_texts
from windrow.llm.tokens import ENCODE_BATCH_BYTES, Encoder, make_worker_loader
from windrow.settings import ceil_div, require_positive
from windrow.sources.workspace import checkpointed

_CHUNKS_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# If the remaining rows need nearly as many groups as before, most are too large to share bins and not worth shuffling.
_MAX_PARENT_SHARE = 0.9


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split into chunks of ``capacity``; only the last may be shorter.

    ``start`` is the chunk's token offset in the document, and ``ids`` holds little-endian 32-bit integers. An empty
    text produces one chunk containing only ``end_id``.
    """
    require_positive(capacity=capacity)
    get_encoder = make_worker_loader(docs.sparkSession, Encoder, tokenizer_file)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, "text", ENCODE_BATCH_BYTES):
            token_ids, offsets = get_encoder().encode(batch["text"], end_id)
            n_chunks = ceil_div(np.diff(offsets), capacity)
            row_indices = np.repeat(np.arange(batch.num_rows), n_chunks)
            chunk_indices = segment_positions(n_chunks)
            chunk_offsets = np.append(
                offsets[row_indices] + chunk_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(chunk_offsets),
                    "ids": binary_column(token_ids, chunk_offsets),
                }
            )

    return select_texts(docs).mapInArrow(tokenize_partition, _CHUNKS_SCHEMA)


def pack_chunks(
    chunks: DataFrame, capacity: int, min_fill: float = 0.995, group_rows: int = 16_384
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, replacing any existing columns with those names.

    A chunk is a row with a ``length`` from 1 to ``capacity``. A bin is final once its fill ratio reaches ``min_fill``.
    Each round uses groups of about ``group_rows`` rows. In the result, no two non-final bins fit into one.
    """
    require_positive(capacity=capacity, group_rows=group_rows)

    def pack_group(group: pa.Table) -> pa.Table:
        return _merge_bins(group, capacity, min_fill)

    pending = checkpointed(
        chunks.drop("sequence_id", "offset").select(
            struct("*").alias("piece"),
            col("length").cast("bigint"),
            monotonically_increasing_id().alias("sequence_id"),
            lit(0).cast("bigint").alias("offset"),
            lit(False).alias("is_final"),
        )
    ).withColumn("node", xxhash64("sequence_id"))
    completed = []
    n_groups = max(1, ceil_div(pending.count(), group_rows))
    while True:
        groups = pending.withColumn("node", pmod("node", lit(n_groups))).groupBy("node")
        packed = checkpointed(groups.applyInArrow(pack_group, pending.schema))
        completed.append(packed.filter("is_final"))
        pending = packed.filter("NOT is_final")
        n_parent_groups = ceil_div(pending.count(), group_rows)
        if not 0 < n_parent_groups <= _MAX_PARENT_SHARE * n_groups:
            break
        n_groups = n_parent_groups
    if n_parent_groups and n_groups > 1:
        pending = _merge_underfilled_bins(pending, capacity, group_rows)
    return reduce(DataFrame.union, completed, pending).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_into_chunks`` rows into one per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks)
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "aggregate(parts.ids, X'', (head, part) -> concat(head, part)) AS ids",
        )
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin that can hold it.

    Return each item's bin, identified by the index of the bin's first item, and its offset in that bin.
    """
    if len(sizes) and not 1 <= sizes.min() <= sizes.max() <= capacity:
        raise ValueError(f"Every length must be from 1 to {capacity}")
    assignments = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    open_bins: list[tuple[int, int]] = []
    for item_index, size in zip(order.tolist(), sizes[order].tolist()):
        position = bisect_left(open_bins, (size, 0))
        free_space, bin_index = (
            open_bins.pop(position)
            if position < len(open_bins)
            else (capacity, item_index)
        )
        assignments[item_index], offsets[item_index] = bin_index, capacity - free_space
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return assignments, offsets


def _merge_bins(group: pa.Table, capacity: int, min_fill: float) -> pa.Table:
    """Pack a group's bins as items. A merged bin keeps the id of the first bin assigned to it."""
    bin_ids, item_indices = np.unique(
        group["sequence_id"].to_numpy(), return_inverse=True
    )
    sizes = np.bincount(item_indices, group["length"].to_numpy()).astype(np.int64)
    assignments, offsets = best_fit_decreasing(sizes, capacity)
    is_final = np.bincount(assignments, sizes) >= min_fill * capacity
    row_bins = assignments[item_indices]
    row_offsets = group["offset"].to_numpy() + offsets[item_indices]
    columns = [
        group["piece"],
        group["length"],
        bin_ids[row_bins],
        row_offsets,
        is_final[row_bins],
        group["node"],
    ]
    return pa.table(columns, schema=group.schema)


def _merge_underfilled_bins(
    packed_chunks: DataFrame, capacity: int, group_rows: int
) -> DataFrame:
    """Merge the chunks' bins, using one row per bin, until no two fit into one.

    Every merge involves a small bin (at most half full), and best fit leaves at most one of those per group. The last
    group also includes as many of the emptiest other bins as it has small bins, which is the most those could use.
    """

    def reassign_bins(group: pa.Table) -> pa.Table:
        group = group.sort_by("sequence_id")
        assignments, offsets = best_fit_decreasing(group["load"].to_numpy(), capacity)
        bin_ids = group["sequence_id"].to_numpy()
        return pa.table(
            {"sequence_id": bin_ids, "opener": bin_ids[assignments], "shift": offsets}
        )

    column_updates = {
        "sequence_id": coalesce("opener", "sequence_id"),
        "offset": expr("offset + coalesce(shift, 0)"),
    }
    while True:
        bins = checkpointed(
            packed_chunks.groupBy("sequence_id").agg(F.sum("length").alias("load"))
        )
        small_bins = bins.filter(2 * col("load") <= capacity)
        n_small_bins = small_bins.count()
        if not n_small_bins:
            return packed_chunks
        n_groups = ceil_div(n_small_bins, max(2, group_rows // 2))
        candidates = (
            small_bins
            if n_groups > 1
            else bins.orderBy("load", "sequence_id").limit(2 * n_small_bins)
        )
        groups = candidates.withColumn(
            "node", pmod(xxhash64("sequence_id"), lit(n_groups))
        ).groupBy("node")
        reassignments = checkpointed(
            groups.applyInArrow(
                reassign_bins, "sequence_id bigint, opener bigint, shift bigint"
            )
        )
        packed_chunks = (
            join_by_id(packed_chunks, reassignments, key="sequence_id")
            .withColumns(column_updates)
            .select(packed_chunks.columns)
        )
        if n_groups == 1:
            return packed_chunks
