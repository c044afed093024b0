"""Rewindow the packed batches of earlier runs to a new window size, without their token and embedding files.

A record is contiguous with the previous record in its run if its context equals the previous context shifted by one
vector, with the previous target appended. Each chain of contiguous records reconstructs a segment of the original
sequence, and the new windows are built from these segments. Vectors are compared and copied as bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame

from windrow.functions.packing import VALUE_BYTES
from windrow.operators.ordering import RowOrder
from windrow.operators.runs import RECORD_ORDER, distinct_records, has_shape
from windrow.settings import WindowSettings, ceil_div, task_count_for_rows
from windrow.sources.versions import VersionedOutput
from windrow.sources.workspace import stage_to_parquet


def rewindow_runs(
    pairs: DataFrame,
    output_path: str,
    settings: WindowSettings,
    old_sizes: Sequence[int],
) -> DataFrame:
    """Publish the new windows to ``windows/``, partitioned by run, and return them.

    ``window_idx`` starts at 0 in each run. Records whose window size is not in ``old_sizes`` go to ``quarantine/``.
    """
    spark = pairs.sparkSession
    has_valid_shape = reduce(
        or_, (has_shape(replace(settings, window_size=size)) for size in old_sizes)
    )
    windows = stage_to_parquet(
        _rebuild_windows(pairs.filter(has_valid_shape), settings, old_sizes)
    )
    order = RowOrder(windows, ["run_id", "serial"])
    numbered = order.number_in_groups(windows, "window_idx").selectExpr(
        "run_id",
        "window_idx",
        f"window_idx div {settings.batch_size} AS new_batch_no",
        "feature_bytes",
        "target_bytes",
    )
    output = VersionedOutput(spark, output_path)
    folder = output.draft()
    distinct_records(pairs.filter(~has_valid_shape)).write.parquet(
        f"{folder}/quarantine"
    )
    partitioned = numbered.repartitionByRange(
        task_count_for_rows(spark, order.total), "run_id", "new_batch_no"
    )
    partitioned.sortWithinPartitions("run_id", "window_idx").write.partitionBy(
        "run_id"
    ).parquet(f"{folder}/windows")
    output.publish(folder)
    return (
        spark.read.schema(numbered.schema)
        .parquet(f"{folder}/windows")
        .select(*numbered.columns)
    )


def _rebuild_windows(
    records: DataFrame, settings: WindowSettings, old_sizes: Sequence[int]
) -> DataFrame:
    """Build the new windows, with a ``serial`` sort key. Long runs are split into overlapping partitions.

    A record starts a window if it and the contiguous records after it hold enough vectors. If the new window size is
    smaller than the old one, the last record of a chain starts several windows.
    """
    size = settings.window_size
    vector_bytes = VALUE_BYTES * settings.embedding_dim
    lookahead = max(1, size - min(old_sizes))
    order = RowOrder(records, RECORD_ORDER)
    partition_size = max(
        lookahead,
        ceil_div(order.total, task_count_for_rows(records.sparkSession, order.total)),
    )
    partitioned = order.deal(
        distinct_records(records),
        "pos",
        range(0, max(1, order.total), partition_size),
        lookahead,
    )

    window_spec = f"PARTITION BY part_no ORDER BY {', '.join(RECORD_ORDER)}"
    shifted = f"struct(run_id, concat(substr(feature_bytes, {vector_bytes + 1}), target_bytes) AS feature_bytes)"
    lookahead_spec = f"{window_spec} ROWS BETWEEN 1 FOLLOWING AND {lookahead} FOLLOWING"
    return (
        partitioned.selectExpr(
            "*",
            f"lag({shifted}) OVER ({window_spec}) <=> struct(run_id, feature_bytes) AS continues",
        )
        .selectExpr(
            "*",
            f"collect_list(struct(continues, target_bytes)) OVER ({lookahead_spec}) AS ahead",
        )
        .filter(f"pos div {partition_size} = part_no")
        .selectExpr(
            "run_id",
            "pos",
            "int(array_position(array_append(ahead.continues, false), false)) - 1 AS n_chained",
            "aggregate(slice(ahead.target_bytes, 1, n_chained), concat(feature_bytes, target_bytes),"
            " (head, vector) -> concat(head, vector)) AS vectors",
            f"least(octet_length(vectors) div {vector_bytes} - {size}, if(n_chained > 0, 1, NULL)) AS n_windows",
        )
        .selectExpr(
            "*", "posexplode(array_repeat(0, int(n_windows))) AS (skipped, unused)"
        )
        .selectExpr(
            "run_id",
            f"pos * {max(old_sizes)} + skipped AS serial",
            f"substr(vectors, skipped * {vector_bytes} + 1, {size * vector_bytes}) AS feature_bytes",
            f"substr(vectors, (skipped + {size}) * {vector_bytes} + 1, {vector_bytes}) AS target_bytes",
        )
    )
