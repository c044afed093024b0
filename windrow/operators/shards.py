"""Pack examples into matrices of bounded size for training passes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from windrow.functions.matrices import to_matrix
from windrow.functions.network import NetworkShape
from windrow.operators.reduction import Vectors, reduce_to_vectors
from windrow.operators.split import OrderedSplit
from windrow.settings import ceil_div, task_count_for_rows
from windrow.sources.workspace import checkpointed

_SHARD_KEYS = ["shard_no", "is_train", "part_no"]

# Limits on the number of shards and rows that a task processes together as one stack.
_STACK_SHARDS = 8
_STACK_ROWS = 1 << 15


class Shard(NamedTuple):
    """A block of either training or validation examples, with one matrix row per example."""

    is_train: bool
    features: np.ndarray
    targets: np.ndarray

    def seen_by(self, shape: NetworkShape) -> tuple[np.ndarray, np.ndarray]:
        """Return the last ``shape.inputs`` features (those closest to the target) and the targets."""
        return self.features[:, -shape.inputs :], self.targets


def pack_blocks(
    examples: DataFrame, group_cols: Sequence[str], shape: NetworkShape
) -> DataFrame:
    """Serialize each group's examples into one binary ``block``, sorted by ``row_idx``. Group size must be bounded.

    ``examples`` must have ``features`` and either ``target_value`` or, for multiple outputs, ``target_vec``.
    """
    targets_expr = (
        "array(target_value)" if "target_value" in examples.columns else "target_vec"
    )
    rows = examples.selectExpr(
        *group_cols, "row_idx", f"concat(features, {targets_expr}) AS row_values"
    )

    def pack_group(group: pa.Table) -> pa.Table:
        matrix = to_matrix(
            group.sort_by("row_idx")["row_values"], shape.inputs + shape.outputs
        )
        return (
            group.select(group_cols)
            .slice(0, 1)
            .append_column("block", pa.array([matrix.tobytes()]))
        )

    return rows.groupBy(*group_cols).applyInArrow(
        pack_group, rows.select(*group_cols).schema.add("block", "binary")
    )


def unpack_block(
    block: pa.BinaryScalar, shape: NetworkShape
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a packed block into feature and target matrices."""
    matrix = np.frombuffer(block.as_buffer()).reshape(-1, shape.inputs + shape.outputs)
    return matrix[:, : shape.inputs], matrix[:, shape.inputs :]


@dataclass(frozen=True, eq=False)
class Shards:
    """A DataFrame of packed shards in ``n_tasks`` partitions, with its training and validation example counts."""

    blocks: DataFrame
    shape: NetworkShape
    n_tasks: int
    n_train: int
    n_valid: int

    @classmethod
    def of_split(
        cls, split: OrderedSplit, shape: NetworkShape, shard_rows: int
    ) -> Shards:
        """Divide each split into shards of ``shard_rows`` consecutive rows, regardless of cluster size.

        The rows are shuffled once and checkpointed, so each later pass is a plain scan. Every task gets a
        contiguous range of training shards and one of validation shards, which balances the load.
        """
        split.require_training_rows()
        n_train = split.n_train
        n_rows = split.n_train + split.n_valid
        n_train_shards = ceil_div(n_train, shard_rows)
        n_shards = n_train_shards + ceil_div(split.n_valid, shard_rows)
        n_tasks = min(n_shards, task_count_for_rows(split.rows.sparkSession, n_rows))
        range_starts = [
            start
            for split_start, split_end in ((0, n_train), (n_train, n_rows))
            for start in range(
                split_start,
                split_end,
                shard_rows * ceil_div(split_end - split_start, shard_rows * n_tasks),
            )
        ]
        valid_shard_no = f"{n_train_shards} + (row_idx - {n_train}) div {shard_rows}"
        examples = split.dealt(range_starts, n_tasks).selectExpr(
            "*",
            f"row_idx < {n_train} AS is_train",
            f"if(is_train, row_idx div {shard_rows}, {valid_shard_no}) AS shard_no",
        )
        return cls(
            checkpointed(pack_blocks(examples, _SHARD_KEYS, shape)),
            shape,
            n_tasks,
            n_train,
            split.n_valid,
        )

    @classmethod
    def shuffled(
        cls,
        examples: DataFrame,
        keys: Sequence[str],
        n_rows: int,
        shape: NetworkShape,
        shard_rows: int,
    ) -> Shards:
        """Build training shards for a single pass, assigning and ordering the examples by a hash of ``keys``."""
        n_shards = ceil_div(n_rows, shard_rows)
        n_tasks = min(n_shards, task_count_for_rows(examples.sparkSession, n_rows))
        sharded = examples.withColumn("row_idx", xxhash64(*keys)).selectExpr(
            "*",
            "true AS is_train",
            f"pmod(row_idx, {n_shards}) AS shard_no",
            f"int(shard_no % {n_tasks}) AS part_no",
        )
        blocks = pack_blocks(
            sharded.repartitionById(n_tasks, "part_no"), _SHARD_KEYS, shape
        )
        return cls(blocks, shape, n_tasks, n_rows, 0)

    def checksum(self) -> int:
        """Return a checksum that covers both the values and the order of the examples."""
        return self.blocks.selectExpr(
            "bit_xor(xxhash64(shard_no, is_train, block))"
        ).first()[0]

    def sum(self, map_fn: Callable[[Shard], Vectors]) -> Vectors:
        """Apply ``map_fn`` to each shard and sum the resulting vectors across shards."""
        return self.sum_by_stack(lambda stack: map(map_fn, stack))

    def sum_by_stack(
        self, map_fn: Callable[[Sequence[Shard]], Iterable[Vectors]]
    ) -> Vectors:
        """Like ``sum``, but ``map_fn`` takes a stack of equal-sized shards from one split and yields vectors for each."""
        shape = self.shape

        def map_batch(batch: pa.RecordBatch) -> Iterator[Vectors]:
            train_flags = batch["is_train"].to_pylist()
            shards = (
                Shard(is_train, *unpack_block(block, shape))
                for is_train, block in zip(train_flags, batch["block"])
            )
            for (_, n_rows), group in groupby(
                shards, lambda shard: (shard.is_train, len(shard.features))
            ):
                for stack in batched(
                    group, max(1, min(_STACK_SHARDS, _STACK_ROWS // n_rows))
                ):
                    yield from map_fn(stack)

        return reduce_to_vectors(self.blocks, self.n_tasks, map_batch)
