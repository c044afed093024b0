"""Join wide lookup values to token chunks without shuffling or sorting a copy of each value per token."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, collect_set, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

# Limit on the lookup values a task buffers, both when packing payloads and when joining a partition's chunks.
MAX_BUFFER_BYTES = 64 << 20

_PAYLOAD_ROWS = 1024
_CHUNKS_PER_BATCH = 8


def lookup_in_chunks(
    chunks: DataFrame, lookup_table: DataFrame, join_key: str, n_partitions: int
) -> DataFrame:
    """Left-join each chunk's ``_tokens`` to a lookup table with one row per ``join_key``.

    The result is partitioned by ``part_no``, which must be below ``n_partitions``, with each partition's chunks in
    order. A partition receives each lookup row it needs once, regardless of key frequency, and must be small enough
    to hold those rows in memory. They are sent as compressed payloads because shuffle compression uses blocks that
    are too small for wide values.
    """
    keys = chunks.select("part_no", explode(f"_tokens.{join_key}").alias(join_key))
    required_entries = lookup_table.join(
        keys.groupBy(join_key)
        .agg(collect_set("part_no").alias("_parts"))
        .hint("merge"),
        join_key,
    )
    payloads = required_entries.mapInArrow(
        _pack_payloads, "part_no int, _parcel binary"
    )
    partitioned = chunks.unionByName(
        payloads, allowMissingColumns=True
    ).repartitionById(n_partitions, "part_no")
    entry_schema = to_arrow_schema(required_entries.drop("_parts").schema.toNullable())

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, first_chunks = _unpack_payloads(batches, entry_schema)
        for batch in chain(first_chunks, batches):
            for start in range(0, len(batch), _CHUNKS_PER_BATCH):
                yield _join_lookup_entries(
                    batch.slice(start, _CHUNKS_PER_BATCH), entries, join_key
                )

    token_type = StructType(
        [
            *chunks.schema["_tokens"].dataType.elementType,
            *lookup_table.drop(join_key).schema,
        ]
    )
    schema = (
        chunks.drop("_tokens").schema.add("_tokens", ArrayType(token_type)).toNullable()
    )
    return partitioned.sortWithinPartitions(asc_nulls_first("_chunk")).mapInArrow(
        join_partition, schema
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in batches:
        if buffer and n_bytes + batch.nbytes > MAX_BUFFER_BYTES:
            merged = pa.concat_batches(buffer)
            buffer = []
            n_bytes = 0
            yield merged
        buffer.append(batch)
        n_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for batch in _coalesce_batches(batches):
        entries = batch.drop_columns("_parts")
        partition_ids = np.asarray(batch["_parts"].flatten())
        sort_order = np.argsort(partition_ids, kind="stable")
        parent_indices = np.asarray(batch["_parts"].value_parent_indices())[sort_order]
        unique_ids, offsets = np.unique(partition_ids[sort_order], return_index=True)
        for part_no, row_indices in zip(
            unique_ids, np.split(parent_indices, offsets[1:])
        ):
            for start in range(0, len(row_indices), _PAYLOAD_ROWS):
                with pa.ipc.new_stream(
                    sink := pa.BufferOutputStream(), entries.schema, options=options
                ) as writer:
                    writer.write(
                        entries.take(row_indices[start : start + _PAYLOAD_ROWS])
                    )
                payload = sink.getvalue().to_pybytes()
                yield pa.record_batch(
                    {"part_no": pa.array([part_no], pa.int32()), "_parcel": [payload]}
                )


def _unpack_payloads(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> tuple[pa.RecordBatch, list[pa.RecordBatch]]:
    """Deserialize a partition's leading payloads; return the lookup entries and any chunks already consumed."""
    entry_batches = [pa.RecordBatch.from_pylist([], schema)]
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        payloads = batch["_parcel"].drop_null().to_pylist()
        entry_batches += (
            pa.ipc.open_stream(payload, options=options).read_next_batch().cast(schema)
            for payload in payloads
        )
        if len(payloads) < len(batch):
            return pa.concat_batches(entry_batches), [batch.slice(len(payloads))]
    return pa.concat_batches(entry_batches), []


def _join_lookup_entries(
    chunks: pa.RecordBatch, entries: pa.RecordBatch, join_key: str
) -> pa.RecordBatch:
    tokens = pa.RecordBatch.from_struct_array(chunks["_tokens"].flatten())
    matches = entries.drop_columns(join_key).take(
        pc.index_in(tokens[join_key], entries[join_key])
    )
    joined = pa.StructArray.from_arrays(
        tokens.columns + matches.columns, tokens.column_names + matches.column_names
    )
    offsets = np.cumsum(
        [0, *chunks["_tokens"].value_lengths().to_pylist()], dtype=np.int32
    )
    other_columns = chunks.drop_columns(["_tokens", "_parcel"])
    return other_columns.append_column(
        "_tokens", pa.ListArray.from_arrays(offsets, joined)
    )
