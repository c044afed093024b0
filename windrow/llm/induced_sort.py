"""Suffix and LCP array construction by external induced sorting, based on Bingmann, Fischer and Osipov (2013).

A suffix is L-type if it is greater than the next suffix in the text, and S-type otherwise. A leftmost S-type (LMS)
suffix is smaller than both its neighbours. Once the LMS suffixes are sorted, an ascending pass induces the L-type
suffixes and a descending pass the S-type ones. The LMS suffixes are sorted by assigning lexicographic names to the
LMS substrings and recursively sorting the reduced text of names.

Each pass loops over a disk-backed priority queue. An entry packs a suffix's position and the length of its longest
common prefix (LCP) with the previous suffix into one integer. Entries are dequeued in blocks; the few that a block
induces within its own key range are merged into it immediately. Every array that grows with the text is allocated
through ``SpillConfig``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from windrow.llm.arrays import run_start_mask
from windrow.llm.spill import PriorityQueue, SpillConfig, AppendOnlyArray

_LCP_BITS = 8
MAX_LCP = (1 << _LCP_BITS) - 1


def descending_suffixes(
    text: np.ndarray, cap: int, spill: SpillConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of (positions, LCPs with the previous suffix) in descending suffix order, capping LCPs at ``cap``.

    The text must end with a zero sentinel and contain no other zero. The sentinel suffix is omitted.
    """
    if not 1 <= cap <= MAX_LCP:
        raise ValueError(
            f"Common prefixes can be followed for 1 to {MAX_LCP} symbols, not {cap}"
        )
    level = _RecursionLevel(text, cap, spill)
    for entries, _ in level.induce(level.ordered_valleys(), with_prefixes=True):
        yield entries >> _LCP_BITS, entries & MAX_LCP


class _RecursionLevel:
    """The text and its LMS positions (``valleys``) at one recursion level."""

    def __init__(self, text: np.ndarray, cap: int, spill: SpillConfig) -> None:
        self.text, self.cap, self.spill = text, cap, spill
        self.top = int(text.max())
        self.key_type = np.min_scalar_type(2 * self.top + 2)
        self.repeats = spill.zeros(len(text), np.uint8)
        lms_positions = AppendOnlyArray(spill, np.int64, len(text) // 2 + 1)
        run_starts = np.empty(0, np.int64)
        for start, end in spill.blocks(len(text)):
            boundaries = start + np.flatnonzero(
                np.append(run_start_mask(text[start : end + cap]), True)
            )
            run_ends = np.repeat(boundaries[1:], np.diff(boundaries))[: end - start]
            self.repeats[start:end] = np.minimum(run_ends - np.arange(start, end), cap)
            continues_run = start > 0 and text[start - 1] == text[start]
            run_starts = np.append(
                run_starts[-2:],
                boundaries[int(continues_run) : np.searchsorted(boundaries, end)],
            )
            symbols = text[run_starts]
            lms_positions.append(
                run_starts[1:-1][
                    (symbols[:-2] > symbols[1:-1]) & (symbols[1:-1] < symbols[2:])
                ]
            )
        lms_positions.append(np.array([len(text) - 1]))
        self.valleys = lms_positions.items

    def ordered_valleys(self) -> Iterator[np.ndarray]:
        """Yield the LMS entries in ascending order, converting LCPs in the reduced text to LCPs in this text."""
        previous = self.valleys[-1:]
        yield previous << _LCP_BITS
        for entries in _reverse_blocks(
            self._descending_names(), self.spill, len(self.valleys)
        ):
            lms_indices = entries >> _LCP_BITS
            positions = self.valleys[lms_indices]
            known_lcps = np.minimum(
                self.valleys[lms_indices + (entries & MAX_LCP)] - positions, self.cap
            )
            limits = np.full(len(positions), self.cap)
            yield positions << _LCP_BITS | self.extend(
                positions, np.append(previous, positions[:-1]), known_lcps, limits
            )
            previous = positions[-1:]

    def _descending_names(self) -> Iterator[np.ndarray]:
        """Return the entries of the reduced text in descending suffix order."""
        names, sorted_indices, n_names = self._name_stretches()
        if n_names == len(sorted_indices):
            return (
                sorted_indices[start:end] << _LCP_BITS
                for start, end in self.spill.blocks(len(sorted_indices))
            )
        # Each name covers at least two symbols, so the LCP cap can be halved.
        next_level = _RecursionLevel(names, (self.cap + 1) // 2, self.spill)
        return (
            entries
            for entries, _ in next_level.induce(
                next_level.ordered_valleys(), with_prefixes=True
            )
        )

    def _name_stretches(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Name the LMS substrings and return (names, LMS indices by descending name, distinct name count).

        Inducing from the LMS suffixes in any order is enough to sort the LMS substrings.
        """
        text = self.text
        lms_positions = self.valleys
        spill = self.spill
        index_dtype = np.min_scalar_type(len(lms_positions))
        index_lookup = spill.zeros(len(text) // 2 + 1, index_dtype)
        names = spill.zeros(len(lms_positions), index_dtype)

        def generate_seeds() -> Iterator[np.ndarray]:
            for start, end in spill.blocks(len(lms_positions)):
                positions = lms_positions[start:end]
                index_lookup[positions >> 1] = np.arange(start, end)
                yield positions.take(_stable_argsort(text.take(positions))) << _LCP_BITS

        sorted_indices = AppendOnlyArray(spill, np.int64, len(lms_positions))
        n_names = 0
        last_position, last_length = 0, 0
        for entries, is_induced in self.induce(generate_seeds(), with_prefixes=False):
            positions = entries.compress(is_induced) >> _LCP_BITS
            positions = positions.compress(text[positions - 1] > text[positions])
            if not len(positions):
                continue
            lms_indices = index_lookup[positions >> 1].astype(np.int64)
            lengths = lms_positions[lms_indices + 1] - positions + 1
            limits = lengths * (lengths == np.append(last_length, lengths[:-1]))
            lcps = self.extend(
                positions,
                np.append(last_position, positions[:-1]),
                np.zeros_like(positions),
                limits,
            )
            dense_ranks = n_names + np.cumsum(lcps < lengths)
            names[lms_indices] = len(lms_positions) - dense_ranks
            sorted_indices.append(lms_indices)
            last_position = positions[-1]
            last_length = lengths[-1]
            n_names = int(dense_ranks[-1])
        for start, end in spill.blocks(len(lms_positions) - 1):
            names[start:end] -= len(lms_positions) - n_names - 1
        return names, sorted_indices.items, n_names

    def extend(
        self,
        positions: np.ndarray,
        other_positions: np.ndarray,
        lcps: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Extend the known LCP of each suffix pair in place by direct comparison, up to ``limits``."""
        active = np.flatnonzero(lcps < limits)
        while len(active):
            lengths = lcps.take(active)
            matches = self.text.take(
                positions.take(active) + lengths
            ) == self.text.take(other_positions.take(active) + lengths)
            lcps[active] = lengths = lengths + matches
            active = active.compress(matches & (lengths < limits.take(active)))
        return lcps

    def induce(
        self, lms_entries: Iterable[np.ndarray], with_prefixes: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run both induction passes and return blocks of (entries, S-type mask) in descending order."""
        ascending = _InductionPass(self, descending=False).run(
            lms_entries, with_prefixes
        )
        l_type = _reverse_blocks(
            (entries.compress(induced) for entries, induced in ascending),
            self.spill,
            len(self.text),
        )
        return _InductionPass(self, descending=True).run(l_type, with_prefixes)


@dataclass(frozen=True)
class _InductionPass:
    """One ascending or descending pass of induced sorting.

    A suffix's key is twice its first symbol, counted in the direction of the pass, plus one for a seed. A suffix
    induces its predecessor in the text (its child) if the child's key is not smaller than its own.
    """

    level: _RecursionLevel
    descending: bool

    def run(
        self, seeds: Iterable[np.ndarray], with_prefixes: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge the seeds with the suffixes they induce, yielding blocks of (entries, induced mask)."""
        level = self.level
        queue = PriorityQueue(level.spill, level.key_type, len(level.text))
        for entries in seeds:
            queue.push(self._keys_at(entries >> _LCP_BITS) + 1, entries)
        lcp_tracker = _LcpTracker(level) if with_prefixes else None
        block_size = level.spill.block
        while block := queue.take(block_size):
            keys, entries = block
            in_block_positions = self._overtakers(
                keys, entries >> _LCP_BITS, limit=2 * block_size
            )
            if in_block_positions is None:
                queue.put_back(keys, entries)
                block_size = max(1, block_size // 4)
                continue
            block_size = min(2 * block_size, level.spill.block)
            in_block_keys = self._keys_at(in_block_positions)
            insert_at = keys.searchsorted(in_block_keys, side="right")
            if len(insert_at):
                keys = np.insert(keys, insert_at, in_block_keys)
                entries = np.insert(entries, insert_at, in_block_positions << _LCP_BITS)

            positions = entries >> _LCP_BITS
            parents, child_keys = self._children(keys, positions)
            order = _stable_argsort(child_keys)
            parents = parents.take(order)
            child_keys = child_keys.take(order)
            children = (positions.take(parents) - 1) << _LCP_BITS
            if lcp_tracker:
                lcps = lcp_tracker.of_taken(
                    keys,
                    positions,
                    entries.astype(np.uint8),
                    insert_at + np.arange(len(insert_at)),
                )
                entries = positions << _LCP_BITS | lcps
                children |= lcp_tracker.of_children(lcps, parents, child_keys)
            queue.push(
                child_keys[len(in_block_positions) :],
                children[len(in_block_positions) :],
            )
            yield entries, (keys & 1) == 0

    def _keys_at(self, positions: np.ndarray) -> np.ndarray:
        symbols = self.level.text.take(positions).astype(
            self.level.key_type, copy=False
        )
        return 2 * (self.level.top - symbols if self.descending else symbols)

    def _children(
        self, keys: np.ndarray, positions: np.ndarray, key_limit: int | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the indices of suffixes that induce a child, and the child keys (below ``key_limit`` if given)."""
        child_keys = self._keys_at(positions - 1)
        induces = (child_keys >= keys) & (positions > 0)
        parents = np.flatnonzero(
            induces if key_limit is None else induces & (child_keys < key_limit)
        )
        return parents, child_keys.take(parents)

    def _overtakers(
        self, keys: np.ndarray, positions: np.ndarray, limit: int
    ) -> np.ndarray | None:
        """Return the positions of descendants that sort within this block, in order, or None if more than ``limit``.

        Ties on the key are broken by parent order, which is resolved by pointer doubling over the ancestor chains.
        """
        last_key, block_size = keys[-1], len(keys)
        n_lower = keys.searchsorted(last_key)
        roots, child_keys = self._children(
            keys[:n_lower], positions[:n_lower], last_key
        )
        labels = [keys.take(roots).astype(np.int64) * (block_size + 1) + roots]
        ancestors = [np.arange(len(roots))]
        generations = [positions.take(roots)]
        parents = ancestors[0]
        n_nodes = len(roots)
        while len(parents):
            ancestors.append(n_nodes - len(generations[-1]) + parents)
            generations.append(generations[-1].take(parents) - 1)
            labels.append(child_keys.astype(np.int64) * (block_size + 1) + block_size)
            n_nodes += len(parents)
            if n_nodes - len(roots) > limit:
                return None
            parents, child_keys = self._children(child_keys, generations[-1], last_key)

        ancestor = np.concatenate(ancestors)
        distinct, ranks = np.unique(np.concatenate(labels), return_inverse=True)
        while len(distinct) < n_nodes:
            distinct, ranks = np.unique(
                ranks * n_nodes + ranks.take(ancestor), return_inverse=True
            )
            ancestor = ancestor.take(ancestor)
        by_rank = np.empty_like(ranks)
        by_rank[ranks] = np.arange(n_nodes)
        return np.concatenate(generations).take(by_rank.compress(by_rank >= len(roots)))


class _LcpTracker:
    """Tracks LCP values during an induction pass.

    The LCP of two suffixes induced consecutively under the same key is one more than that of their parents, which is
    the range minimum of the LCPs between them. Only the minima still needed from earlier blocks are kept, at most
    ``cap`` of them.
    """

    def __init__(self, level: _RecursionLevel) -> None:
        self._level = level
        self._last_parent = level.spill.zeros(level.top + 1, np.int64)
        self._minima = np.empty(0, np.uint8)
        self._minimum_ranks = np.empty(0, np.int64)
        self._n_taken = 0
        self._last_key = np.array([2 * level.top + 2], level.key_type)
        self._last_place = np.zeros(1, np.int64)

    def of_taken(
        self,
        keys: np.ndarray,
        positions: np.ndarray,
        lcps: np.ndarray,
        unqueued: np.ndarray,
    ) -> np.ndarray:
        """Return the LCPs of a dequeued block, corrected at key boundaries.

        Across the L/S boundary of a symbol's bucket, only the leading run of that symbol matches. Entries that
        bypassed the queue have no stored LCP and are compared directly with their predecessors.
        """
        pairs = (positions.take(unqueued), positions.take(unqueued - 1))
        limits = np.full(len(unqueued), self._level.cap)
        lcps[unqueued] = self._level.extend(*pairs, np.zeros_like(limits), limits)
        previous_keys = np.concatenate([self._last_key, keys[:-1]])
        lcps *= keys == previous_keys
        boundaries = ((keys ^ previous_keys) == 1).nonzero()[0]
        if len(boundaries):
            run_lengths = self._level.repeats
            predecessors = np.concatenate([self._last_place, positions]).take(
                boundaries
            )
            lcps[boundaries] = np.minimum(
                run_lengths.take(positions.take(boundaries)),
                run_lengths.take(predecessors),
            )
        self._last_key, self._last_place = keys[-1:], positions[-1:]
        return lcps

    def of_children(
        self, lcps: np.ndarray, parents: np.ndarray, child_keys: np.ndarray
    ) -> np.ndarray:
        history = np.concatenate([self._minima, lcps])
        n_previous = len(self._minima)
        ends = parents + (n_previous + 1)
        starts = np.concatenate([ends[:1], ends[:-1]])
        bucket_starts = run_start_mask(child_keys).nonzero()[0]
        symbols = child_keys.take(bucket_starts) >> 1
        starts[bucket_starts] = self._minimum_ranks.searchsorted(
            self._last_parent.take(symbols), side="right"
        )
        self._last_parent[symbols] = (
            parents.take(np.concatenate([bucket_starts[1:], bucket_starts[:1]]) - 1)
            + self._n_taken
        )
        child_lcps = (
            np.minimum(_range_minima(history, starts, ends), self._level.cap - 1) + 1
        )

        reverse_minima = np.minimum.accumulate(history[::-1])
        retained = len(history) - 1 - run_start_mask(reverse_minima).nonzero()[0][::-1]
        n_old = retained.searchsorted(n_previous)
        ranks = [
            self._minimum_ranks.take(retained[:n_old]),
            retained[n_old:] + (self._n_taken - n_previous),
        ]
        self._minima, self._minimum_ranks = history.take(retained), np.concatenate(
            ranks
        )
        self._n_taken += len(lcps)
        return child_lcps


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:end]`` for each range, using a sparse table."""
    table = np.empty((len(values).bit_length(), len(values)), values.dtype)
    table[0] = values
    for row in range(1, len(table)):
        half = 1 << (row - 1)
        np.minimum(
            table[row - 1, :-half], table[row - 1, half:], out=table[row, :-half]
        )
    rows = np.frexp(ends - starts)[1].astype(np.int64) - 1
    row_starts = rows * len(values)
    return np.minimum(
        table.take(row_starts + starts), table.take(row_starts + ends - (1 << rows))
    )


def _reverse_blocks(
    blocks: Iterable[np.ndarray], spill: SpillConfig, capacity: int
) -> Iterator[np.ndarray]:
    """Yield the entries in reverse order, shifting the LCPs so that each refers to the entry's new predecessor."""
    buffer = AppendOnlyArray(spill, np.int64, capacity + 1)
    for block in blocks:
        buffer.append(block)
    buffer.append(np.zeros(1, np.int64))
    reversed_entries = buffer.items[::-1]
    for start, end in spill.blocks(len(reversed_entries) - 1):
        yield reversed_entries[start + 1 : end + 1] & ~MAX_LCP | reversed_entries[
            start:end
        ] & MAX_LCP


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``keys``.

    For 32-bit keys, sorting packed (key, index) pairs is several times faster than NumPy's stable argsort.
    """
    if keys.itemsize != 4:
        return keys.argsort(kind="stable")
    return (
        np.sort(
            keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
        ).view(np.int64)
        & 0xFFFFFFFF
    )
