"""Train one network per input file, row by row, processing all files in parallel.

Training steps within a file must run sequentially. Each file is split into segments of bounded size, which stream
through a task in order. Training state is checkpointed to the shared directory after each round of segments, so
no task processes all of a very large file, and losing an executor costs each file at most one round of progress.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, inline

from windrow.functions.network import TrainingState, Network, NetworkShape
from windrow.operators.joins import broadcast_if_small, lookup, estimate_table_bytes
from windrow.operators.ordering import FILE_ORDER, RowOrder
from windrow.operators.shards import unpack_block, pack_blocks
from windrow.operators.split import TRAIN_PERCENT
from windrow.settings import ceil_div, require_positive
from windrow.sources.models import WEIGHTS_SCHEMA, weight_columns
from windrow.sources.tables import read_parquet
from windrow.sources.workspace import (
    checkpointed,
    create_scratch_dir,
    write_and_read_back,
)

SEGMENT_ROWS = 8192
SEGMENTS_PER_ROUND = 2048

_STATES_SCHEMA = (
    "file_path string, n_train bigint, n_valid bigint, is_last boolean, state binary"
)

# A segment is megabytes in size. By default Parquet buffers 100 rows before checking the page size.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True, eq=False)
class FileModels:
    """Per-file network ``weights``, and ``losses`` with each file's row counts and final mean squared errors."""

    weights: DataFrame
    losses: DataFrame


def fit_per_file(
    examples: DataFrame,
    initial_state: TrainingState,
    epochs: int,
    segment_rows: int = SEGMENT_ROWS,
    segments_per_round: int = SEGMENTS_PER_ROUND,
) -> FileModels:
    """Train from ``initial_state`` on the first 80 percent of each file, with one Adam step per row.

    The remaining rows are used for validation. Files too short to have a training row are skipped.
    """
    require_positive(
        epochs=epochs, segment_rows=segment_rows, leg_segments=segments_per_round
    )
    spark = examples.sparkSession
    segments, n_rounds = _split_into_segments(
        examples, initial_state.shape, segment_rows, segments_per_round
    )
    states = read_parquet(spark, [], _STATES_SCHEMA)
    for epoch in range(epochs):
        checkpoint_dir = create_scratch_dir(spark)
        paths = [f"{checkpoint_dir}/{round_no}" for round_no in range(n_rounds)]
        for round_no, path in enumerate(paths):
            round_segments = segments.filter(f"is_train AND leg_no = {round_no}")
            states = write_and_read_back(
                _train_round(
                    round_segments, states, initial_state, epoch, segment_rows
                ),
                path,
            )
        states = read_parquet(spark, paths, _STATES_SCHEMA).filter("is_last")
    return FileModels(
        _weights(states, initial_state.shape),
        _compute_losses(segments, states, initial_state.shape, segment_rows),
    )


def _split_into_segments(
    examples: DataFrame, shape: NetworkShape, segment_rows: int, segments_per_round: int
) -> tuple[DataFrame, int]:
    """Write packed segments partitioned by round; return them and the maximum number of training rounds per file."""
    order = RowOrder(examples, FILE_ORDER)
    file_counts = order.groups().selectExpr(
        "*", f"n_rows * {TRAIN_PERCENT} div 100 AS n_train"
    )
    files = checkpointed(file_counts.filter("n_train > 0"))
    n_rounds = ceil_div(
        files.agg(F.max("n_train")).first()[0] or 0, segment_rows * segments_per_round
    )

    numbered = lookup(
        order.number(examples, "row_idx"),
        files,
        "file_path",
        estimate_table_bytes(files),
        "inner",
    )
    rows = numbered.selectExpr(
        "*",
        "n_rows - n_train AS n_valid",
        "row_idx - first_position < n_train AS is_train",
        f"(row_idx - first_position - if(is_train, 0, n_train)) div {segment_rows} AS segment_no",
    )
    segments = pack_blocks(
        rows, ["file_path", "is_train", "segment_no", "n_train", "n_valid"], shape
    )
    segments = segments.withColumn(
        "leg_no", expr(f"segment_no div {segments_per_round}")
    )
    path = f"{create_scratch_dir(examples.sparkSession)}/segments"
    segments.write.options(**_LARGE_ROW_PARQUET_OPTIONS).partitionBy("leg_no").parquet(
        path
    )
    return examples.sparkSession.read.schema(segments.schema).parquet(path), n_rounds


def _train_round(
    segments: DataFrame,
    states: DataFrame,
    initial_state: TrainingState,
    epoch: int,
    segment_rows: int,
) -> DataFrame:
    """Return each file's training state after this round. Files with no saved state start from ``initial_state``."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for file_path, file_rows in groupby(rows, lambda row: row["file_path"].as_py()):
            state, n_processed = initial_state.state, 0
            for row in file_rows:
                if row["state"].is_valid:
                    state = np.frombuffer(row["state"].as_py())
                    continue
                n_train, n_valid, segment_no = (
                    row[name].as_py() for name in ("n_train", "n_valid", "segment_no")
                )
                training_state = initial_state.at(
                    state,
                    initial_state.step + epoch * n_train + segment_no * segment_rows,
                )
                state = training_state.learn(
                    *unpack_block(row["block"], initial_state.shape), rows_per_update=1
                )[0].state
                n_processed = (segment_no + 1) * segment_rows
            if n_processed:
                metadata = {
                    "file_path": file_path,
                    "n_train": n_train,
                    "n_valid": n_valid,
                }
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            **metadata,
                            "is_last": n_processed >= n_train,
                            "state": state.tobytes(),
                        }
                    ]
                )

    # A saved state has a null segment number, so it sorts before its file's segments.
    rows = segments.unionByName(
        states.select("file_path", "state"), allowMissingColumns=True
    )
    by_file = rows.repartition("file_path").sortWithinPartitions(
        "file_path", "segment_no"
    )
    return by_file.mapInArrow(train_partition, _STATES_SCHEMA)


def _network_from_state(state: pa.BinaryScalar, shape: NetworkShape) -> Network:
    return Network(shape, np.frombuffer(state.as_buffer(), count=shape.n_weights))


def _weights(states: DataFrame, shape: NetworkShape) -> DataFrame:
    def extract_weights(saved_states: pa.Array) -> pa.Array:
        rows = pa.concat_tables(
            weight_columns(_network_from_state(state, shape)) for state in saved_states
        )
        offsets = np.arange(len(saved_states) + 1, dtype=np.int32) * shape.n_weights
        return pa.ListArray.from_arrays(
            offsets, rows.to_struct_array().combine_chunks()
        )

    return states.select(
        "file_path",
        inline(arrow_udf(extract_weights, f"array<struct<{WEIGHTS_SCHEMA}>>")("state")),
    )


def _compute_losses(
    segments: DataFrame, states: DataFrame, shape: NetworkShape, segment_rows: int
) -> DataFrame:
    """Compute each file's losses. Evaluation is order-independent, so its network is replicated to every segment."""

    def compute_segment_losses(blocks: pa.Array, saved_states: pa.Array) -> pa.Array:
        pairs = zip(blocks, saved_states)
        return pa.array(
            [
                _network_from_state(state, shape).summed_loss(
                    *unpack_block(block, shape)
                )
                for block, state in pairs
            ]
        )

    last_segment = f"(greatest(n_train, n_valid) - 1) div {segment_rows}"
    replicas = states.selectExpr(
        "file_path", f"explode(sequence(0L, {last_segment})) AS segment_no", "state"
    )
    return (
        segments.join(
            broadcast_if_small(replicas, estimate_table_bytes(replicas)),
            ["file_path", "segment_no"],
        )
        .withColumn(
            "loss", arrow_udf(compute_segment_losses, "double")("block", "state")
        )
        .groupBy("file_path", "n_train", "n_valid")
        .agg(
            expr("sum(loss) FILTER (WHERE is_train) / n_train AS train_mse"),
            expr("sum(loss) FILTER (WHERE NOT is_train) / n_valid AS valid_mse"),
        )
    )
