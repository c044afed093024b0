"""Task-local arrays and a priority queue that spill to disk above a size limit."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class SpillConfig:
    """Arrays larger than ``array_bytes`` are memory-mapped in ``folder``. Data is processed ``block`` items at a time.

    Spill files are anonymous, so they are cleaned up even if the task fails. Without a folder, nothing is spilled.
    """

    folder: str | None = None
    array_bytes: int = 64 << 20
    block: int = 1 << 16

    def zeros(self, length: int, dtype: DTypeLike) -> np.ndarray:
        if self.folder is None or length * np.dtype(dtype).itemsize <= self.array_bytes:
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def blocks(self, length: int) -> Iterator[tuple[int, int]]:
        return (
            (start, min(start + self.block, length))
            for start in range(0, length, self.block)
        )


class AppendOnlyArray:
    """A dynamic array that grows on append and can spill to disk."""

    def __init__(self, spill: SpillConfig, dtype: DTypeLike, capacity: int = 0) -> None:
        self._spill = spill
        self._room = spill.zeros(capacity, dtype)
        self.items = self._room[:0]

    def append(self, items: np.ndarray) -> None:
        start = len(self.items)
        end = len(self.items) + len(items)
        if end > len(self._room):
            self._room = self._spill.zeros(2 * end, self._room.dtype)
            self._room[:start] = self.items
        self._room[start:end] = items
        self.items = self._room[:end]


class PriorityQueue:
    """A min-priority queue of key-value pairs, with ties broken by insertion order.

    Pushed pairs are buffered and sorted into runs, one block at a time. Each run is written and read sequentially once.
    """

    def __init__(self, spill: SpillConfig, key_dtype: DTypeLike, capacity: int) -> None:
        self._block = spill.block
        self._keys = AppendOnlyArray(spill, key_dtype, capacity)
        self._values = AppendOnlyArray(spill, np.int64, capacity)
        self._runs: list[tuple[int, int]] = []
        self._arrivals: list[tuple[np.ndarray, np.ndarray]] = []

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add key-value pairs. The keys must be in ascending order."""
        if len(keys):
            self._arrivals.append((keys, values))
        if sum(len(keys) for keys, _ in self._arrivals) >= self._block:
            self._write_arrivals()

    def take(self, count: int) -> tuple[np.ndarray, np.ndarray] | None:
        """Pop all pairs below a pivot key of approximate rank ``count``, plus up to ``count`` pairs equal to it."""
        self._write_arrivals()
        if not self._runs:
            return None
        keys = self._keys.items
        values = self._values.items
        stride = max(1, count // (2 * len(self._runs)))
        samples = np.concatenate(
            [
                keys[start : min(end, start + count) : stride]
                for start, end in self._runs
            ]
        )
        pivot = np.sort(samples)[: count // stride][-1]
        chunks, remaining_runs, tie_budget = [], [], count
        for start, end in self._runs:
            split = start
            if keys[start] < pivot or (tie_budget and keys[start] == pivot):
                lower, upper = (
                    start + int(keys[start:end].searchsorted(pivot, side))
                    for side in ("left", "right")
                )
                split = min(upper, lower + tie_budget)
                tie_budget -= split - lower
                chunks.append((keys[start:split], values[start:split]))
            if split < end:
                remaining_runs.append((split, end))
        self._runs = remaining_runs
        return _merged(chunks)

    def put_back(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Requeue the most recently popped pairs, or a suffix of them, at the front of the queue."""
        if len(keys):
            self._runs.insert(0, self._write_run(keys, values))

    def _write_arrivals(self) -> None:
        if self._arrivals:
            start, end = self._write_run(*_merged(self._arrivals))
            if (
                self._runs
                and self._runs[-1][1] == start
                and self._keys.items[start - 1] <= self._keys.items[start]
            ):
                start = self._runs.pop()[0]
            self._runs.append((start, end))
            self._arrivals = []

    def _write_run(self, keys: np.ndarray, values: np.ndarray) -> tuple[int, int]:
        self._keys.append(keys)
        self._values.append(values)
        return len(self._keys.items) - len(keys), len(self._keys.items)


def _merged(
    chunks: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, values = map(np.concatenate, zip(*chunks))
    if len(chunks) == 1:
        return keys, values
    order = np.argsort(keys, kind="stable")
    return keys.take(order), values.take(order)
