"""Shard a corpus for suffix sorting so that identical strings of a given length always land in the same shard.

A window's anchor is the minimum hash of its shorter substrings (winnowing). Identical windows have identical anchors,
so a window whose anchor occurs in no other document has no duplicate there and needs no sorting. The remaining windows
are sharded by their anchor's owner. The owner is constant across a copied passage, so the passage stays contiguous.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windrow.llm.arrays import flat_bytes, segment_positions, splitmix64, run_start_mask
from windrow.llm.exchange import Columns
from windrow.llm.fingerprints import Fingerprinter, summarise_recurring
from windrow.settings import ceil_div

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BLOCK_SIZE = 1 << 15

# Each segment of 2**_OWNER_BITS bytes in a long document counts as a separate owner.
_OWNER_BITS = 16

# Maximum windows per excerpt. This bounds the runs of a repeated byte that induced sorting has to scan.
_EXCERPT_WINDOWS = 2048

_EXCERPTS_SCHEMA = "doc_id bigint, excerpts array<struct<start: bigint, length: bigint, owner: bigint>>"


def find_shared_excerpts(chunks: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return per-document ``excerpts`` covering the windows whose ``anchor``-byte anchor occurs in another document.

    ``chunks`` has ``doc_id``, a binary ``text`` and its ``start`` offset in the document. Each matching window is in
    exactly one excerpt. If the anchor spans the whole window, distinct windows are kept in separate excerpts.
    """
    fingerprinter = Fingerprinter(
        extract=partial(_extract_anchors, window=window, anchor=anchor),
        summarise=partial(_build_excerpts, window=window, joined=anchor < window),
        schema=_EXCERPTS_SCHEMA,
        bytes_each=(window - anchor + 2) // 2,
        owner=lambda doc_ids, starts, _: doc_ids
        + (starts.astype(np.int64) >> _OWNER_BITS << 48),
    )
    return summarise_recurring(chunks, fingerprinter)


def _extract_anchors(batch: pa.RecordBatch, window: int, anchor: int) -> Columns:
    """Return the anchor, doc id, start and length of each run of consecutive windows with the same anchor."""
    data, offsets = flat_bytes(batch["text"])
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.union1d(offsets, start_limits)
    padded = np.append(data, np.zeros(window + 8, np.uint8))
    run_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, len(data), _HASH_BLOCK_SIZE):
        end = min(start + _HASH_BLOCK_SIZE, len(data))
        minima = _sliding_minima(
            _window_hashes(padded[start : end + window + 7], anchor),
            window - anchor + 1,
        )[: end - start]
        is_run_start = run_start_mask(minima)
        is_run_start[
            boundaries[slice(*boundaries.searchsorted([start, end]))] - start
        ] = True
        run_starts.append(start + np.flatnonzero(is_run_start))
        anchors.append(minima.compress(is_run_start))
    run_starts = np.concatenate(run_starts)
    rows = np.repeat(
        np.arange(batch.num_rows), np.diff(run_starts.searchsorted(offsets))
    )
    starts = run_starts - offsets[rows] + batch["start"].to_numpy()[rows]
    lengths = np.diff(run_starts, append=len(data))
    columns = splitmix64(np.concatenate(anchors)), batch["doc_id"].to_numpy()[rows]
    in_bounds = run_starts < start_limits[rows]
    return [
        column[in_bounds]
        for column in (*columns, starts.astype(np.uint32), lengths.astype(np.uint16))
    ]


def _window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each offset, reading eight at a time. The last seven input bytes are padding."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    hashes = np.zeros(len(words) - length + 1, np.uint64)
    for offset in range(0, length, 8):
        word = words[offset : offset + len(hashes)]
        hashes += word if length - offset >= 8 else word % (1 << 8 * (length - offset))
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _build_excerpts(
    doc_ids: np.ndarray,
    _: np.ndarray,
    owners: np.ndarray,
    *runs: np.ndarray,
    window: int,
    joined: bool,
) -> pa.Table:
    order = np.lexsort((runs[0], doc_ids))
    owners, doc_ids, starts, lengths = (
        column[order].astype(np.int64) for column in (owners, doc_ids, *runs)
    )
    is_excerpt_start = (
        run_start_mask(doc_ids, owners)
        | (starts != np.roll(starts + lengths, 1))
        | (not joined)
    )
    first_runs = np.flatnonzero(is_excerpt_start)
    n_windows = np.add.reduceat(lengths, first_runs)
    n_parts = ceil_div(n_windows, _EXCERPT_WINDOWS)
    first_runs = np.repeat(first_runs, n_parts)
    part_offsets = segment_positions(n_parts) * _EXCERPT_WINDOWS
    n_bytes = (
        np.minimum(np.repeat(n_windows, n_parts) - part_offsets, _EXCERPT_WINDOWS)
        + window
        - 1
    )
    fields = [starts[first_runs] + part_offsets, n_bytes, owners[first_runs]]
    excerpts = pa.StructArray.from_arrays(fields, ["start", "length", "owner"])
    offsets = np.append(
        np.flatnonzero(run_start_mask(doc_ids[first_runs])), len(first_runs)
    ).astype(np.int32)
    return pa.table(
        {
            "doc_id": doc_ids[first_runs[offsets[:-1]]],
            "excerpts": pa.ListArray.from_arrays(offsets, excerpts),
        }
    )
