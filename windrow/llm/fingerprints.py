"""Find fingerprints shared between documents, in corpora that produce a fingerprint every few bytes.

Fingerprints are first bucketed by value and counted, then the recurring ones are bucketed by document. The number of
buckets scales with the corpus, so bucket size stays bounded.

Each recurring fingerprint gets a count and an owner, the first document that contains it. There are only two
guarantees: no recurring fingerprint is missed, and equal fingerprints get equal results. Fingerprints are truncated
for the shuffle, so a few collide. Heavy hitters that would overflow a bucket are detected by sampling, and their
counts and owners are taken from the sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, octet_length

from windrow.llm.arrays import splitmix64, slice_batches_by_size, run_start_mask
from windrow.llm.exchange import BLOCKS_SCHEMA, Columns, Exchange
from windrow.settings import ceil_div, task_count_for_rows, rows_per_task

_EXTRACT_BATCH_BYTES = 4 << 20
_MIN_BUCKETS = 128
_BUCKETS_PER_TASK = 4
_FINGERPRINTS_PER_ROW = 2
_MAX_HEAVY_HITTERS = 1 << 20
_SAMPLES_PER_HEAVY_HITTER = 20


@dataclass(frozen=True)
class Fingerprinter:
    """Defines how fingerprints are extracted and summarised.

    ``extract`` converts a batch of texts to columns: 64-bit fingerprints, their doc ids, and any integer details.
    ``summarise`` takes the doc ids, counts, owners and details of all recurring fingerprints in a group of documents,
    and returns rows matching ``schema``. ``owner`` maps doc ids and details to candidate owners; a fingerprint's owner
    is its smallest candidate. ``bytes_each`` is the approximate number of text bytes per fingerprint.
    """

    extract: Callable[[pa.RecordBatch], Columns]
    summarise: Callable[..., pa.Table]
    schema: str
    bytes_each: int
    owner: Callable[..., np.ndarray] = lambda doc_ids, *details: doc_ids


def summarise_recurring(texts: DataFrame, fingerprinter: Fingerprinter) -> DataFrame:
    """Summarise the documents that have recurring fingerprints. ``texts`` must have a binary ``text`` column."""
    spark = texts.sparkSession
    n_fingerprints = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // fingerprinter.bytes_each
    bucket_size = _FINGERPRINTS_PER_ROW * rows_per_task(spark)
    n_tasks = task_count_for_rows(
        spark, n_fingerprints // (_BUCKETS_PER_TASK * _FINGERPRINTS_PER_ROW)
    )
    exchange = Exchange.of(
        max(_MIN_BUCKETS, n_tasks, ceil_div(n_fingerprints, bucket_size)), n_tasks
    )
    heavy_hitters = spark.sparkContext.broadcast(
        _estimate_heavy_hitters(texts, fingerprinter, bucket_size // 4)
    )

    def partition_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hot_keys = heavy_hitters.value[0]
        partition_id = TaskContext.get().partitionId()
        for batch in slice_batches_by_size(batches, "text", _EXTRACT_BATCH_BYTES):
            fingerprints, doc_ids, *details = fingerprinter.extract(batch)
            slots = np.zeros(len(doc_ids), np.uint32)
            if len(hot_keys):
                positions = np.searchsorted(hot_keys[:-1], fingerprints)
                slots[:] = np.where(
                    hot_keys[positions] == fingerprints, positions + 1, 0
                )
                fingerprints = np.where(
                    slots,
                    splitmix64(fingerprints + doc_ids.view(np.uint64)),
                    fingerprints,
                )
            records = [doc_ids, fingerprints.astype(np.uint32), slots, *details]
            yield from exchange.send(
                fingerprints >> 32, records, partition_id
            ).to_batches()

    def count_bucket(
        bucket: int,
        doc_ids: np.ndarray,
        keys: np.ndarray,
        slots: np.ndarray,
        *details: np.ndarray,
    ) -> pa.Table:
        counts, owners = _count_keys(
            keys, doc_ids, fingerprinter.owner(doc_ids, *details)
        )
        hot_rows = np.flatnonzero(slots)
        counts[hot_rows], owners[hot_rows] = (
            estimates[slots[hot_rows] - 1] for estimates in heavy_hitters.value[1:]
        )
        recurring_rows = np.flatnonzero(counts)
        results = [
            column[recurring_rows] for column in (doc_ids, counts, owners, *details)
        ]
        return exchange.send(splitmix64(results[0].view(np.uint64)), results, bucket)

    def summarise_bucket(_: int, *columns: np.ndarray) -> pa.Table:
        return fingerprinter.summarise(*columns)

    counted_blocks = exchange.receive(
        texts.mapInArrow(partition_fingerprints, BLOCKS_SCHEMA),
        count_bucket,
        BLOCKS_SCHEMA,
    )
    return exchange.receive(counted_blocks, summarise_bucket, fingerprinter.schema)


def _estimate_heavy_hitters(
    texts: DataFrame, fingerprinter: Fingerprinter, min_count: int
) -> Columns:
    """Return the fingerprints estimated to occur at least ``min_count`` times, with their counts and owners.

    The result is sorted by fingerprint and capped at ``_MAX_HEAVY_HITTERS`` entries.
    """

    def extract_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, "text", _EXTRACT_BATCH_BYTES):
            fingerprints, *columns = fingerprinter.extract(batch)
            yield pa.record_batch(
                {
                    "fingerprint": fingerprints.view(np.int64),
                    "owner": fingerprinter.owner(*columns),
                }
            )

    fraction = min(1.0, _SAMPLES_PER_HEAVY_HITTER / max(1, min_count))
    sampled = texts.sample(fraction, seed=0).mapInArrow(
        extract_fingerprints, "fingerprint bigint, owner bigint"
    )
    counted = sampled.groupBy("fingerprint").agg(
        count("*").alias("n"), F.min("owner").alias("owner")
    )
    top = (
        counted.filter(col("n") >= _SAMPLES_PER_HEAVY_HITTER)
        .orderBy(desc("n"))
        .limit(_MAX_HEAVY_HITTERS)
        .toArrow()
    )
    fingerprints, counts, owners = (column.to_numpy() for column in top.columns)
    order = np.argsort(fingerprints.view(np.uint64))
    return (
        fingerprints.view(np.uint64)[order],
        (counts[order] / fraction).astype(np.int64),
        owners[order],
    )


def _count_keys(
    keys: np.ndarray, doc_ids: np.ndarray, candidate_owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's key count and smallest candidate owner. The count is zero if only one document has the key."""
    packed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    is_group_start = run_start_mask(packed_keys >> 32)
    is_duplicate = ~(is_group_start & np.append(is_group_start[1:], True))
    indices = packed_keys[is_duplicate].astype(np.uint32)
    group_starts = np.flatnonzero(is_group_start[is_duplicate])
    group_sizes = np.diff(group_starts, append=len(indices))
    group_doc_ids = doc_ids[indices]
    is_shared = np.minimum.reduceat(group_doc_ids, group_starts) < np.maximum.reduceat(
        group_doc_ids, group_starts
    )
    counts, owners = np.zeros((2, len(keys)), np.int64)
    counts[indices] = np.repeat(group_sizes * is_shared, group_sizes)
    owners[indices] = np.repeat(
        np.minimum.reduceat(candidate_owners[indices], group_starts), group_sizes
    )
    return counts, owners
