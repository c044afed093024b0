"""Store a tokenized corpus as compressed shard files that can be queried without decompression.

The corpus is a single sequence of token ids, with documents in ascending ``doc_id`` order and each followed by an end
token. A shard stores consecutive, complete documents as a wavelet matrix. Each shard is a single-row Parquet file, so
Spark's commit protocol handles task failures and any file system is supported.

Empty text is stored as just the end token. For rows with null or duplicate ids, see ``corpus.deduplicate_by_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from windrow.functions.bounds import bisect_right, long_array
from windrow.llm.arrays import binary_column, lengths_to_offsets, slice_batches_by_size
from windrow.llm.corpus import deduplicate_by_id, select_texts
from windrow.llm.tokens import ENCODE_BATCH_BYTES, TOKEN_ID, Encoder, make_worker_loader
from windrow.llm.wavelet import BitPlane, WaveletMatrix
from windrow.settings import task_count_for_rows, require_positive

# Cost of processing one document, in the ordinary table rows that ``task_count_for_rows`` is tuned for.
_ROWS_PER_DOCUMENT = 25
_SAMPLED_IDS_PER_PART = 50

# part is the range partition written by one task; part_offset is the shard's token offset within that partition.
_SHARD_SCHEMA = (
    "part bigint, part_offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "symbols array<bigint>, code_lengths array<bigint>, planes array<binary>"
)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 21,
) -> TokenStore:
    """Tokenize and write the documents to a new directory, flushing each shard once it has ``shard_tokens`` tokens."""
    require_positive(shard_tokens=shard_tokens)
    get_encoder = make_worker_loader(docs.sparkSession, Encoder, tokenizer_file)

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered, n_written = [], 0, 0
        for batch in slice_batches_by_size(
            batches, "text", min(ENCODE_BATCH_BYTES, 2 * shard_tokens)
        ):
            token_ids, offsets = get_encoder().encode(batch["text"], end_id)
            buffer.append((batch["doc_id"].to_numpy(), np.diff(offsets), token_ids))
            n_buffered += len(token_ids)
            if n_buffered >= shard_tokens:
                yield _shard_row(n_written, *map(np.concatenate, zip(*buffer)))
                buffer, n_buffered, n_written = [], 0, n_written + n_buffered
        if buffer:
            yield _shard_row(n_written, *map(np.concatenate, zip(*buffer)))

    sorted_texts = _sort_by_doc_id(select_texts(deduplicate_by_id(docs)))
    sorted_texts.mapInArrow(build_shards, _SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    ).parquet(path)
    return TokenStore(docs.sparkSession, path)


def _sort_by_doc_id(texts: DataFrame) -> DataFrame:
    """Sort by ``doc_id`` into range partitions of bounded size.

    Boundaries are sampled from the ids alone because Spark's range partitioning would read the texts twice.
    """
    n_docs = texts.count()
    n_partitions = task_count_for_rows(texts.sparkSession, _ROWS_PER_DOCUMENT * n_docs)
    sampled_ids = texts.select("doc_id").sample(
        min(1.0, _SAMPLED_IDS_PER_PART * n_partitions / max(1, n_docs)), seed=0
    )
    id_ranges = np.array_split(
        np.sort(sampled_ids.toArrow()["doc_id"].to_numpy()), n_partitions
    )
    boundaries = [int(ids[0]) for ids in id_ranges[1:] if len(ids)]
    partition_id = bisect_right(long_array(boundaries), len(boundaries), col("doc_id"))
    return (
        texts.withColumn("part", partition_id)
        .repartitionById(n_partitions, "part")
        .sortWithinPartitions("doc_id")
    )


def _shard_row(
    part_offset: int,
    doc_ids: np.ndarray,
    doc_lengths: np.ndarray,
    token_ids: np.ndarray,
) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(token_ids)
    row = {
        "part": TaskContext.get().partitionId(),
        "part_offset": part_offset,
        "n_tokens": len(token_ids),
        "doc_ids": doc_ids,
        "doc_lengths": doc_lengths,
        "symbols": matrix.symbols,
        "code_lengths": matrix.code_lengths,
        "planes": [plane.to_bytes() for plane in matrix.planes],
    }
    return pa.RecordBatch.from_pylist([row])


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: np.ndarray
    doc_offsets: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def of(cls, batch: pa.RecordBatch, row: int) -> _Shard:
        doc_ids, doc_lengths, symbols, code_lengths = (
            batch[name][row].values.to_numpy()
            for name in ("doc_ids", "doc_lengths", "symbols", "code_lengths")
        )
        matrix = WaveletMatrix(
            symbols,
            code_lengths,
            list(map(BitPlane.from_bytes, batch["planes"][row].as_py())),
        )
        return cls(
            batch["start"][row].as_py(),
            doc_ids,
            lengths_to_offsets(doc_lengths),
            matrix,
        )

    def describe(self, positions: np.ndarray, token_ids: np.ndarray) -> dict:
        doc_idx = np.searchsorted(self.doc_offsets, positions, side="right") - 1
        offset = positions - self.doc_offsets[doc_idx]
        return {
            "position": self.start + positions,
            "token_id": token_ids,
            "doc_id": self.doc_ids[doc_idx],
            "offset": offset,
        }


class TokenStore:
    """Reader for the output of ``write_token_store``. Positions are zero-based token offsets in the whole corpus."""

    _TOKENS = "position bigint, token_id bigint, doc_id bigint, offset bigint"

    def __init__(self, spark: SparkSession, path: str) -> None:
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
        # One row per write task, which keeps the unpartitioned window and the broadcast small.
        part_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        part_starts = part_sizes.select(
            "part",
            (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("start"),
        )
        self.shards = shards.join(broadcast(part_starts), "part").withColumn(
            "start", expr("start + part_offset")
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens``, and ``ids`` as little-endian 32-bit integers."""

        def decode_documents(shard: _Shard) -> Iterator[dict]:
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_offsets[:-1],
                "n_tokens": np.diff(shard.doc_offsets),
                "ids": binary_column(
                    shard.matrix.decode().astype(TOKEN_ID), shard.doc_offsets
                ),
            }

        return _map_shards(
            self.shards,
            decode_documents,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return ``position``, ``token_id``, ``doc_id`` and in-document ``offset`` for tokens in ``[start, end)``."""

        def read_tokens(shard: _Shard) -> Iterator[dict]:
            positions = np.arange(
                max(start - shard.start, 0), min(end - shard.start, len(shard.matrix))
            )
            for chunk in np.array_split(positions, len(positions) // (1 << 16) + 1):
                yield shard.describe(chunk, shard.matrix.access(chunk))

        overlapping = self.shards.filter(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        # start is not stored in the files, so push down a filter on part and part_offset to skip unrelated shards.
        first, last = overlapping.selectExpr(
            "min((part, part_offset))", "max((part, part_offset))"
        ).first()
        if first is not None:
            overlapping = overlapping.filter(
                f"(part > {first.part} OR part = {first.part} AND part_offset >= {first.part_offset}) AND "
                f"(part < {last.part} OR part = {last.part} AND part_offset <= {last.part_offset})"
            )
        return _map_shards(overlapping, read_tokens, self._TOKENS)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``token_id`` and ``n_occurrences`` for each given id, using two rank queries per bit plane."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: _Shard) -> Iterator[dict]:
            yield {
                "token_id": unique_ids,
                "n": np.fromiter(map(shard.matrix.count, unique_ids), np.int64),
            }

        shard_counts = _map_shards(
            self.shards, count_tokens, "token_id bigint, n bigint"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Return every occurrence of the given token ids, with the same schema as ``tokens_between``."""
        unique_ids = sorted(set(token_ids))

        def locate_tokens(shard: _Shard) -> Iterator[dict]:
            for token_id in unique_ids:
                positions = shard.matrix.locate(token_id)
                yield shard.describe(positions, np.full(len(positions), token_id))

        return _map_shards(self.shards, locate_tokens, self._TOKENS)


def _map_shards(
    shards: DataFrame, shard_fn: Callable[[_Shard], Iterator[dict]], schema: str
) -> DataFrame:
    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from map(pa.record_batch, shard_fn(_Shard.of(batch, row)))

    return shards.mapInArrow(process_partition, schema)
