"""Shuffle small integer records, one per few bytes of corpus, into numbered buckets.

One row per record would be several times the size of the corpus, so each task packs its records for a bucket into one
compressed columnar block. With very many buckets these blocks would be tiny, so the records instead go through
multiple shuffle passes, each of which resolves one digit of the bucket id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from windrow.llm.arrays import lengths_to_offsets, run_start_mask

Columns = Sequence[np.ndarray]

BLOCKS_SCHEMA = "bucket int, block binary"
MAX_FAN_OUT = 1024


@dataclass(frozen=True)
class Exchange:
    """A shuffle in ``n_passes`` passes over ``n_tasks`` tasks. A sender writes at most ``fan_out`` blocks per pass."""

    fan_out: int
    n_passes: int
    n_tasks: int

    @classmethod
    def of(cls, min_buckets: int, n_tasks: int) -> Exchange:
        n_passes = max(1, math.ceil(math.log(min_buckets, MAX_FAN_OUT)))
        return cls(math.ceil(min_buckets ** (1 / n_passes)), n_passes, n_tasks)

    def send(self, hashes: np.ndarray, columns: Columns, sender_id: int) -> pa.Table:
        """Hash-partition records into blocks for the first shuffle pass. The first column must hold 64-bit ids.

        ``sender_id`` identifies the source partition or bucket, and spreads the blocks across buckets until the final
        pass. It must not depend on row order, because a retried task has to route every record the same way.
        """
        n_buckets = self.fan_out**self.n_passes
        return self._forward(
            0,
            sender_id * self.fan_out % n_buckets,
            (hashes % n_buckets).astype(np.uint32),
            columns,
        )

    def receive(
        self, blocks: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle the blocks and call ``func`` with each bucket's id and columns."""

        def apply_shuffle_pass(df: DataFrame, pass_no: int) -> DataFrame:
            def process_bucket(group: pa.Table) -> pa.Table:
                bucket, (*columns, digits) = group["bucket"][
                    0
                ].as_py(), _deserialize_blocks(group["block"].to_pylist())
                return (
                    func(bucket, *columns)
                    if is_last_pass
                    else self._forward(pass_no, bucket, digits, columns)
                )

            is_last_pass = pass_no == self.n_passes
            groups = df.repartitionById(self.n_tasks, "bucket").groupBy("bucket")
            return groups.applyInArrow(
                process_bucket, schema if is_last_pass else BLOCKS_SCHEMA
            )

        for pass_no in range(1, self.n_passes + 1):
            blocks = apply_shuffle_pass(blocks, pass_no)
        return blocks

    def _forward(
        self, pass_no: int, bucket: int, digits: np.ndarray, columns: Columns
    ) -> pa.Table:
        """Route each record by replacing one digit of ``bucket`` with the least significant of its ``digits``."""
        digits, digit = np.divmod(digits, self.fan_out)
        order = np.argsort(
            digit.astype(np.min_scalar_type(self.fan_out)), kind="stable"
        )
        block_starts = np.flatnonzero(run_start_mask(digit[order]))
        stride = self.fan_out**pass_no
        buckets = (
            bucket
            + (
                digit[order[block_starts]].astype(np.int32)
                - bucket // stride % self.fan_out
            )
            * stride
        )
        blocks = _serialize_blocks(
            [column[order] for column in (*columns, digits)], block_starts
        )
        return pa.table({"bucket": buckets, "block": pa.array(blocks, pa.binary())})


def _serialize_blocks(columns: Columns, block_starts: np.ndarray) -> list[bytes]:
    """Encode each block as a dtype header followed by the columns' compressed byte planes. Ids are delta-encoded."""
    ids, *other_columns = columns
    deltas = np.diff(ids, prepend=0)
    deltas[block_starts] = ids[block_starts]
    planes = [
        column.view(np.uint8).reshape(-1, column.itemsize)
        for column in (deltas, *other_columns)
    ]
    header = "".join(column.dtype.char for column in columns).encode() + b":"
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        header + compress(b"".join(plane[start:end].T.tobytes() for plane in planes))
        for start, end in zip(block_starts, [*block_starts[1:], len(ids)])
    ]


def _deserialize_blocks(blocks: list[bytes]) -> Columns:
    headers, bodies = zip(*(block.split(b":", 1) for block in blocks))
    dtypes = [np.dtype(char) for char in headers[0].decode()]
    plane_offsets = lengths_to_offsets([dtype.itemsize for dtype in dtypes])
    row_offsets = lengths_to_offsets(
        [zstandard.frame_content_size(body) // plane_offsets[-1] for body in bodies]
    )
    columns = [np.empty(row_offsets[-1], dtype) for dtype in dtypes]
    decompress = zstandard.ZstdDecompressor().decompress
    for body, start, end in zip(bodies, row_offsets, row_offsets[1:]):
        planes = np.frombuffer(decompress(body), np.uint8).reshape(-1, end - start)
        for column, plane_start, plane_end in zip(
            columns, plane_offsets, plane_offsets[1:]
        ):
            column[start:end].view(np.uint8).reshape(end - start, -1).T[:] = planes[
                plane_start:plane_end
            ]
        np.cumsum(columns[0][start:end], out=columns[0][start:end])
    return columns
