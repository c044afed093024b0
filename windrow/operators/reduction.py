"""Aggregate a DataFrame into a few vectors of bounded length, such as a gradient."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from windrow.settings import ceil_div

Vectors = Sequence[np.ndarray]

# Maximum number of partial results merged by a single task or by the driver.
FAN_IN = 64

_PARTS_SCHEMA = "part_no bigint, vectors array<array<double>>"


def add_vectors(left: Vectors, right: Vectors) -> Vectors:
    """Add vectors pairwise, zero-padding the shorter vector of each pair."""
    sums = []
    for pair in zip(left, right, strict=True):
        shorter, longer = sorted(pair, key=len)
        sums.append(
            np.concatenate([shorter + longer[: len(shorter)], longer[len(shorter) :]])
        )
    return sums


def reduce_to_vectors(
    df: DataFrame,
    n_partitions: int,
    map_fn: Callable[[pa.RecordBatch], Iterable[Vectors]],
    combine_fn: Callable[[Vectors, Vectors], Vectors] = add_vectors,
) -> Vectors:
    """Apply ``map_fn`` to each Arrow batch and reduce the results with ``combine_fn``.

    ``df`` must be non-empty and have at most ``n_partitions`` partitions. Each partition is reduced locally, then
    the partial results are tree-reduced in a fixed order, so no process receives more than ``FAN_IN`` of them and
    reruns are bitwise identical.
    """

    def combine_in_order(partials: pa.Table) -> Vectors:
        ordered = partials.sort_by("part_no")["vectors"]
        return reduce(
            combine_fn,
            ([np.asarray(vector.values) for vector in vectors] for vectors in ordered),
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = chain.from_iterable(map(map_fn, batches))
        first = next(results, None)
        if first is not None:
            yield _partial_result_batch(
                TaskContext.get().partitionId(), reduce(combine_fn, results, first)
            )

    def reduce_group(partials: pa.Table) -> pa.Table:
        return pa.table(
            _partial_result_batch(
                partials["parent_no"][0].as_py(), combine_in_order(partials)
            )
        )

    partials, n_partials = df.mapInArrow(reduce_partition, _PARTS_SCHEMA), n_partitions
    while n_partials > FAN_IN:
        grouped = partials.selectExpr(
            "*", f"part_no div {FAN_IN} AS parent_no"
        ).groupBy("parent_no")
        partials, n_partials = grouped.applyInArrow(
            reduce_group, _PARTS_SCHEMA
        ), ceil_div(n_partials, FAN_IN)
    return combine_in_order(partials.toArrow())


def _partial_result_batch(part_no: int, vectors: Vectors) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "part_no": [part_no],
            "vectors": pa.array([vectors], pa.list_(pa.list_(pa.float64()))),
        }
    )
