"""Stateful streaming operators that track late and duplicate rows with a bitmask, one bit per sequence number.

Each state key covers 64 consecutive IDs, such as document IDs, and one segment of their sequence numbers. Long
documents span many keys, while short ones share a Python UDF call. No watermark is needed, and no row is dropped
for arriving late.

The per-call overhead far exceeds the per-row cost. For windows, the *head segment*, where documents begin, therefore
ends after a quarter of the usual segment length and is shared by four times as many IDs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from windrow.operators.chunks import chunk_length, position_bucket_sql, with_overlap

_ID_BITS = 6
_IDS_PER_KEY = 1 << _ID_BITS
_SEGMENT_BITS = 10

# Token segments are keyed by their first quarter's index. The head segment spans one quarter on each side of position 0.
_HEAD_SEGMENT = -1
_HEAD_ID_BITS = _ID_BITS + 2

# Bump this when the state keys of ``emit_completed_windows`` change meaning; Spark only validates their types.
WINDOW_STATE_VERSION = 2

_RUNS_SCHEMA = "seq_id bigint, first_pos bigint, token_ids array<bigint>"
DOCUMENT_WINDOWS_SCHEMA = (
    "seq_id bigint, start_pos bigint, context_ids array<bigint>, target_id bigint"
)


def deduplicate_stream(stream: DataFrame, id_col: str, seq_num_col: str) -> DataFrame:
    """Deduplicate a stream on ``id_col`` and ``seq_num_col``. No column may be null, and NaN is converted to null."""
    segment_length = 1 << _SEGMENT_BITS
    columns = stream.columns

    def deduplicate_group(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        seen = _load_mask(state, segment_length).ravel()
        for pdf in batches:
            offsets = (
                pdf[id_col].to_numpy() % _IDS_PER_KEY * segment_length
                + pdf[seq_num_col].to_numpy() % segment_length
            )
            offsets, first_indices = np.unique(offsets, return_index=True)
            yield pdf.iloc[first_indices[~seen[offsets]]][columns]
            seen[offsets] = True
        state.update((_serialize_mask(seen),))

    keyed = stream.withColumns(
        {
            "_ids": shiftright(id_col, _ID_BITS),
            "_stretch": shiftright(seq_num_col, _SEGMENT_BITS),
        }
    )
    return keyed.groupBy("_ids", "_stretch").applyInPandasWithState(
        deduplicate_group,
        stream.schema.toNullable(),
        "mask binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def emit_completed_windows(tokens: DataFrame, size: int) -> DataFrame:
    """Emit each window over ``seq_id``, ``pos`` and ``token_id`` rows once, when its last missing token arrives.

    Besides the bitmask, the state stores only the tokens of incomplete windows: those near a gap or a boundary.
    The UDF returns the tokens for each run of completed windows once, and Spark slices them into individual windows.
    """
    quarter_length = max(1 << _SEGMENT_BITS, chunk_length(size)) // 4

    def any_in_window(mask: np.ndarray) -> np.ndarray:
        covered = 1
        while covered <= size:
            stride = min(covered, size + 1 - covered)
            mask = mask[:, :-stride] | mask[:, stride:]
            covered = covered + stride
        return mask

    def get_retention_mask(seen: np.ndarray, is_incomplete: np.ndarray) -> np.ndarray:
        return seen & any_in_window(np.pad(is_incomplete, [(0, 0), (size, size)]))

    def update_window_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        n_ids, n_quarters = (
            (1 << _HEAD_ID_BITS, 2) if key[1] == _HEAD_SEGMENT else (_IDS_PER_KEY, 4)
        )
        seen = _load_mask(state, n_quarters * quarter_length + size, n_ids)
        token_ids = np.zeros(seen.shape, np.int64)
        was_incomplete = any_in_window(~seen)
        if state.exists:
            token_ids[get_retention_mask(seen, was_incomplete)] = np.frombuffer(
                state.get[1], np.int64
            )
        # A segment start below the minimum int64 value wraps around, and so do the offsets computed from it.
        first_pos = np.array([key[1]]) * quarter_length
        for pdf in batches:
            indices = (
                pdf["seq_id"].to_numpy() % n_ids,
                pdf["pos"].to_numpy() - first_pos,
            )
            seen[indices], token_ids[indices] = True, pdf["token_id"].to_numpy()
        is_incomplete = any_in_window(~seen)
        state.update(
            (
                _serialize_mask(seen),
                token_ids[get_retention_mask(seen, is_incomplete)].tobytes(),
            )
        )
        rows, starts, ends = _runs(was_incomplete & ~is_incomplete)
        if runs := [
            token_ids[row, start : end + size].tolist()
            for row, start, end in zip(rows, starts, ends)
        ]:
            yield pd.DataFrame(
                {
                    "seq_id": key[0] * n_ids + rows,
                    "first_pos": first_pos + starts,
                    "token_ids": runs,
                }
            )

    keyed = _with_state_keys(tokens, size, quarter_length)
    runs = keyed.groupBy("_ids", "_stretch").applyInPandasWithState(
        update_window_state,
        _RUNS_SCHEMA,
        "mask binary, edge_tokens binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    targets = runs.selectExpr(
        "*",
        f"posexplode(slice(token_ids, {size + 1}, size(token_ids))) AS (_first, target_id)",
    )
    return targets.selectExpr(
        "seq_id",
        "first_pos + _first AS start_pos",
        f"slice(token_ids, _first + 1, {size}) AS context_ids",
        "target_id",
    )


def _with_state_keys(tokens: DataFrame, size: int, quarter_length: int) -> DataFrame:
    """Add the ``_ids`` and ``_stretch`` keys, emitting each token once per segment where a window containing it starts."""

    def segment_sql(quarter_expr: str) -> str:
        return f"{quarter_expr} - pmod({quarter_expr} - if({quarter_expr} > 0, 1, {_HEAD_SEGMENT}), 4)"

    token_quarter = position_bucket_sql(quarter_length)
    replicated = with_overlap(tokens, size, quarter_length, "_quarter").withColumn(
        "_stretch", expr(segment_sql("_quarter"))
    )
    deduplicated = replicated.where(
        f"_quarter <=> {token_quarter} OR _stretch != {segment_sql(token_quarter)}"
    )
    id_bits = f"if(_stretch = {_HEAD_SEGMENT}, {_HEAD_ID_BITS}, {_ID_BITS})"
    return deduplicated.selectExpr(
        "* EXCEPT (_quarter)", f"shiftright(seq_id, {id_bits}) AS _ids"
    )


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start column and exclusive end column of each run of True values."""
    changes = np.diff(mask, prepend=False, append=False)
    rows, columns = np.unravel_index(np.flatnonzero(changes), changes.shape)
    return rows[::2], columns[::2], columns[1::2]


def _load_mask(state: GroupState, width: int, n_ids: int = _IDS_PER_KEY) -> np.ndarray:
    if not state.exists:
        return np.zeros((n_ids, width), bool)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), np.uint8))
    return bits.view(bool).reshape(n_ids, width)


def _serialize_mask(mask: np.ndarray) -> bytes:
    return zlib.compress(np.packbits(mask), 1)
