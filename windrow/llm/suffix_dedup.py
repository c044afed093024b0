"""Exact substring deduplication across documents, using suffix arrays over shards of the corpus.

Texts are UTF-8 bytes. A byte is removed if it is in a ``min_length``-byte window that also occurs in a document with
a smaller id. Windows are matched on the original input and never cross documents; repeats within a document are kept.

``anchors`` partitions candidate windows into shards. In each shard, ``induced_sort`` sorts the suffixes and computes
their longest common prefixes (LCP), making equal windows adjacent. A passage too frequent for one shard is salted
across several. That resolves all but the first occurrence of each window per shard; those are compared in a second
pass, partitioned by content.

Texts shorter than a window are unchanged. For rows with null or duplicate ids, see
``corpus.deduplicate_by_id``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from windrow.llm.anchors import find_shared_excerpts
from windrow.llm.arrays import (
    binary_column,
    flat_bytes,
    lengths_to_offsets,
    segment_positions,
    slice_batches_by_size,
    run_start_mask,
)
from windrow.llm.corpus import deduplicate_by_id, join_by_id, join_by_key, select_texts
from windrow.llm.induced_sort import MAX_LCP, descending_suffixes
from windrow.llm.spill import SpillConfig, AppendOnlyArray
from windrow.settings import ceil_div, clamp_task_count, require_positive
from windrow.sources.workspace import checkpointed, get_shared_dir

_BATCH_BYTES = 1 << 20

# In a shard's text, 0 is the end sentinel, 1 terminates each excerpt, and byte values are offset by 2.
_SEPARATOR, _FIRST_BYTE = 1, 2

_EXCERPT = np.dtype(
    [(name, np.int64) for name in ("doc_id", "start", "length", "is_spread")]
)

# Document spans. Null text marks a confirmed duplicate; spans with text still need a cross-shard comparison.
_SPANS_SCHEMA = "doc_id bigint, start bigint, end bigint, text binary"


def remove_duplicate_spans(
    docs: DataFrame,
    min_length: int = 50,
    shard_bytes: int = 4 << 20,
    spill: SpillConfig | None = None,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, maximal ``removed`` spans (start, end), and ``kept`` bytes.

    A span boundary may split a multi-byte character. ``shard_bytes`` can far exceed task memory because large arrays
    and queues spill to disk as configured by ``spill``. The default is the shared directory, if it is mounted locally.
    """
    require_positive(shard_bytes=shard_bytes)
    if not 1 <= min_length <= MAX_LCP:
        raise ValueError(f"min_length must be from 1 to {MAX_LCP}, not {min_length}")
    spill = spill or SpillConfig(_local_mount_dir(docs.sparkSession))
    texts = select_texts(deduplicate_by_id(docs)).withColumn(
        "text", col("text").cast("binary")
    )

    def extract_excerpts(candidates: DataFrame) -> DataFrame:
        excerpts = join_by_id(texts, candidates, "inner").select(
            "doc_id", "text", inline("excerpts")
        )
        return excerpts.withColumn("text", expr("substring(text, start + 1, length)"))

    def run_dedup_pass(
        candidates: DataFrame, excerpts: DataFrame, shard_key: Column
    ) -> DataFrame:
        n_bytes = (
            candidates.select(inline("excerpts")).agg(F.sum("length")).first()[0] or 0
        )
        return checkpointed(
            _sort_shards(
                excerpts, shard_key, ceil_div(n_bytes, shard_bytes), min_length, spill
            )
        )

    full_texts = texts.withColumn("start", lit(0).cast("bigint"))
    candidates = checkpointed(
        find_shared_excerpts(
            full_texts, min_length, anchor=max(1, (min_length - 1) // 2)
        )
    )
    key_sizes = (
        candidates.select(inline("excerpts"))
        .groupBy("owner")
        .agg(F.sum("length").alias("load"))
    )
    hot_keys = checkpointed(key_sizes.filter(col("load") > shard_bytes // 2))
    salt = pmod(xxhash64("doc_id", "start"), ceil(8 * col("load") / shard_bytes))
    excerpts = join_by_key(extract_excerpts(candidates), hot_keys, "owner").withColumn(
        "is_spread", col("load").isNotNull()
    )
    spans = run_dedup_pass(candidates, excerpts, xxhash64("owner", salt))
    if not hot_keys.isEmpty():
        candidates = checkpointed(
            find_shared_excerpts(
                spans.filter("text IS NOT NULL"), min_length, anchor=min_length
            )
        )
        excerpts = extract_excerpts(candidates).withColumn("is_spread", lit(False))
        spans = spans.union(
            run_dedup_pass(
                candidates, excerpts, xxhash64(substring("text", 1, min_length))
            )
        )

    sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    duplicate_spans = checkpointed(
        spans.filter("text IS NULL").groupBy("doc_id").agg(sorted_spans)
    )
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return join_by_id(texts, duplicate_spans).mapInArrow(_remove_spans, schema)


def _local_mount_dir(spark: SparkSession) -> str | None:
    get_shared_dir(spark)
    checkpoint_uri = urlparse(spark.sparkContext.getCheckpointDir())
    return checkpoint_uri.path if checkpoint_uri.scheme == "file" else None


def _sort_shards(
    excerpts: DataFrame,
    shard_key: Column,
    n_shards: int,
    window: int,
    spill: SpillConfig,
) -> DataFrame:
    n_tasks = clamp_task_count(excerpts.sparkSession, n_shards)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def split_by_shard() -> Iterator[pa.RecordBatch]:
            for batch in slice_batches_by_size(batches, "text", _BATCH_BYTES):
                boundaries = [
                    *np.flatnonzero(run_start_mask(batch["shard"].to_numpy())),
                    batch.num_rows,
                ]
                yield from (
                    batch.slice(start, end - start)
                    for start, end in zip(boundaries, boundaries[1:])
                )

        for _, shard_batches in groupby(
            split_by_shard(), lambda batch: batch["shard"][0].as_py()
        ):
            yield from _find_shard_duplicate_spans(shard_batches, window, spill)

    shard_id = pmod(shard_key, lit(max(n_shards, n_tasks))).cast("int").alias("shard")
    partitioned = excerpts.select(shard_id, *_EXCERPT.names, "text").repartitionById(
        n_tasks, "shard"
    )
    return partitioned.sortWithinPartitions("shard", "doc_id").mapInArrow(
        process_partition, _SPANS_SCHEMA
    )


def _find_shard_duplicate_spans(
    batches: Iterable[pa.RecordBatch], window: int, spill: SpillConfig
) -> Iterator[pa.RecordBatch]:
    """Concatenate and suffix-sort a shard's excerpts. Known exact duplicates are emitted without being sorted."""
    text = AppendOnlyArray(spill, np.uint16)
    excerpts = AppendOnlyArray(spill, _EXCERPT)
    batch_ends = []
    first_doc_by_text: dict[bytes, int] = {}
    for batch in batches:
        get_first_doc = (
            first_doc_by_text.setdefault
            if 4 * text.items.nbytes < spill.array_bytes
            else first_doc_by_text.get
        )
        doc_ids = batch["doc_id"].to_numpy()
        is_duplicate = (
            np.fromiter(
                map(get_first_doc, batch["text"].to_pylist(), doc_ids.tolist()),
                np.int64,
            )
            < doc_ids
        )
        metadata = np.rec.fromarrays(
            [batch[name].to_numpy(False) for name in _EXCERPT.names], dtype=_EXCERPT
        )
        yield _build_span_batch(
            *(metadata[name][is_duplicate] for name in ("doc_id", "start", "length"))
        )
        if not is_duplicate.all():
            data, offsets = flat_bytes(batch["text"].filter(~is_duplicate))
            text.append(
                np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
            )
            excerpts.append(metadata[~is_duplicate])
            batch_ends.append(len(excerpts.items))
    first_doc_by_text.clear()
    text.append(np.zeros(1, np.uint16))
    yield from _find_duplicate_spans(
        text.items, np.split(excerpts.items, batch_ends[:-1]), window, spill
    )


def _build_span_batch(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    texts: pa.Array | None = None,
) -> pa.RecordBatch:
    texts = pa.nulls(len(doc_ids), pa.binary()) if texts is None else texts
    return pa.record_batch(
        {"doc_id": doc_ids, "start": starts, "end": starts + lengths, "text": texts}
    )


def _find_first_occurrences(
    text: np.ndarray, window: int, spill: SpillConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Assign an id to each distinct window. Return the id at each position and the first position of each id."""
    position_dtype = np.min_scalar_type(len(text))
    window_ids = spill.zeros(len(text), position_dtype)
    first_positions = AppendOnlyArray(spill, position_dtype, len(text))
    for positions, lcp in descending_suffixes(text, window, spill):
        is_new = lcp < window
        window_ids[positions] = np.cumsum(is_new) + (len(first_positions.items) - 1)
        min_positions = np.minimum.reduceat(
            positions, np.flatnonzero(np.append(True, is_new[1:]))
        )
        if not is_new[0]:
            first_positions.items[-1] = min(first_positions.items[-1], min_positions[0])
        first_positions.append(min_positions[int(not is_new[0]) :])
    return window_ids, first_positions.items


def _find_duplicate_spans(
    text: np.ndarray, batches: list[np.ndarray], window: int, spill: SpillConfig
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans, and unresolved spans that need a cross-shard comparison.

    Excerpts are ordered by document, so a window is a duplicate if it first occurs before its document starts.
    """
    window_ids, first_positions = _find_first_occurrences(text, window, spill)
    batch_start = 0
    last_doc_id = None
    last_doc_start = 0
    for excerpts in batches:
        sizes = excerpts["length"] + 1
        doc_ids = excerpts["doc_id"]
        offsets = lengths_to_offsets(sizes)
        is_doc_start = run_start_mask(doc_ids) & (doc_ids != last_doc_id)
        doc_starts = np.maximum.accumulate(
            np.where(is_doc_start, batch_start + offsets[:-1], last_doc_start)
        )
        is_duplicate = first_positions[
            window_ids[batch_start : batch_start + offsets[-1]]
        ] < np.repeat(doc_starts, sizes)
        is_full_window = segment_positions(sizes) < np.repeat(sizes - window, sizes)
        is_unresolved = ~is_duplicate & np.repeat(excerpts["is_spread"] > 0, sizes)
        for mask in (is_duplicate, is_unresolved):
            run_starts, run_ends = (
                np.flatnonzero(np.diff(mask & is_full_window, prepend=False))
                .reshape(-1, 2)
                .T
            )
            excerpt_idx = offsets.searchsorted(run_starts, side="right") - 1
            lengths = run_ends - run_starts + window - 1
            starts = excerpts["start"][excerpt_idx] + run_starts - offsets[excerpt_idx]
            span_texts = None
            if mask is is_unresolved:
                symbols = text[
                    batch_start
                    + np.repeat(run_starts, lengths)
                    + segment_positions(lengths)
                ]
                span_texts = binary_column(
                    (symbols - _FIRST_BYTE).astype(np.uint8),
                    lengths_to_offsets(lengths),
                )
            yield _build_span_batch(doc_ids[excerpt_idx], starts, lengths, span_texts)
        batch_start = batch_start + offsets[-1]
        last_doc_id = doc_ids[-1]
        last_doc_start = doc_starts[-1]


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_size(batches, "text", 4 * _BATCH_BYTES):
        texts = batch["text"].to_pylist()
        removed = [_merge_spans(spans or ()) for spans in batch["spans"].to_pylist()]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": list(map(len, texts)),
                "removed": pa.array(
                    removed,
                    pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
                ),
                "kept": pa.array(
                    map(_bytes_outside_spans, texts, removed), pa.binary()
                ),
            }
        )


def _merge_spans(spans: Iterable[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for span in spans:
        start, end = (
            merged.pop()
            if merged and span["start"] <= merged[-1][1]
            else (span["start"], 0)
        )
        merged.append((start, max(end, span["end"])))
    return merged


def _bytes_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
