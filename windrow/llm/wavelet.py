"""A Huffman-shaped wavelet matrix over the token ids of one shard.

Plane ``l`` holds bit ``l`` of every token's code. Between planes, tokens are stably partitioned with zero bits
first. Codes are assigned so that tokens whose code has ended sort last and are dropped. The total size of the
planes is close to the entropy of the tokens, and rank and select queries run without decompression.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from windrow.llm.arrays import lengths_to_offsets

_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8
_COUNT_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class BitPlane:
    """A bit vector stored in 512-bit blocks, with the cumulative popcount before each block."""

    n_bits: int
    ones_before: np.ndarray
    blocks: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        blocks = np.zeros((len(bits) // _BLOCK_BITS + 1, _BLOCK_BYTES), np.uint8)
        packed = np.packbits(bits, bitorder="little")
        blocks.ravel()[: len(packed)] = packed
        popcounts = np.bitwise_count(blocks.view(np.uint64)).sum(axis=1, dtype=np.int64)
        return cls(len(bits), lengths_to_offsets(popcounts), blocks)

    def to_bytes(self) -> bytes:
        """Serialize ``n_bits`` and ``ones_before`` as little-endian 32-bit integers, followed by the blocks."""
        return (
            np.append(self.n_bits, self.ones_before).astype(_COUNT_DTYPE).tobytes()
            + self.blocks.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> BitPlane:
        n_bits = int(np.frombuffer(data, _COUNT_DTYPE, 1)[0])
        header = np.frombuffer(data, _COUNT_DTYPE, n_bits // _BLOCK_BITS + 3)
        blocks = np.frombuffer(data, np.uint8, offset=header.nbytes).reshape(
            -1, _BLOCK_BYTES
        )
        return cls(n_bits, header[1:].astype(np.int64), blocks)

    @property
    def n_zeros(self) -> int:
        return self.n_bits - int(self.ones_before[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            self.blocks.ravel(), count=self.n_bits, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (self.blocks.ravel()[positions >> 3] >> (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        mask_widths = np.clip(
            bit_offset[:, None] - np.arange(0, _BLOCK_BITS, 64), 0, 64
        ).astype(np.uint64)
        words = self.blocks[block].view("<u8") & (
            (np.uint64(1) << mask_widths) - np.uint64(1)
        )
        return self.ones_before[block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ``ranks``."""
        block_ranks = (
            self.ones_before
            if bit
            else np.arange(len(self.ones_before)) * _BLOCK_BITS - self.ones_before
        )
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        unique_blocks, inverse = np.unique(block, return_inverse=True)
        matches = np.flatnonzero(
            np.unpackbits(self.blocks[unique_blocks].ravel(), bitorder="little") == bit
        )
        match_offsets = lengths_to_offsets(
            block_ranks[unique_blocks + 1] - block_ranks[unique_blocks]
        )
        return (
            block * _BLOCK_BITS
            + matches[match_offsets[inverse] + ranks - block_ranks[block]] % _BLOCK_BITS
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map token positions to the next plane, given their bits in this one."""
        ones = self.rank(positions)
        return np.where(bits, self.n_zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """A compressed id sequence. ``symbols`` holds the distinct ids in ascending order, aligned with ``code_lengths``."""

    symbols: np.ndarray
    code_lengths: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        if not 0 < len(ids) <= np.iinfo(_COUNT_DTYPE).max:
            raise ValueError(f"A wavelet matrix cannot hold {len(ids)} ids")
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        matrix = cls(symbols, _huffman_lengths(counts[symbols]), [])
        depth = int(matrix.code_lengths.max())
        code_by_id = np.zeros(len(counts), np.min_scalar_type((1 << depth) - 1))
        code_by_id[symbols] = matrix._codes
        codes = code_by_id.take(ids)
        for level in range(depth):
            bits = (codes & (1 << level)) != 0
            matrix.planes.append(BitPlane.of(bits))
            n_remaining = counts[symbols[matrix.code_lengths > level + 1]].sum()
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])[
                :n_remaining
            ]
        return matrix

    def __len__(self) -> int:
        return self.planes[0].n_bits

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code of each symbol. At each level, symbols of that code length get the nodes that sort last."""
        codes = np.zeros(len(self.symbols), np.int64)
        nodes = np.zeros(1, np.int64)
        for level in range(self.code_lengths.max()):
            leaves = np.flatnonzero(self.code_lengths == level + 1)
            nodes, codes[leaves] = np.split(
                np.append(nodes, nodes | (1 << level)), [2 * len(nodes) - len(leaves)]
            )
        return codes

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        ids = np.empty(len(positions), np.int64)
        pending = np.arange(len(positions))
        codes = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = plane.at(positions)
            positions = plane.descend(positions, bits)
            codes = codes | (bits << level)
            is_leaf = positions >= (
                self.planes[level + 1].n_bits if level + 1 < len(self.planes) else 0
            )
            leaves = np.flatnonzero(self.code_lengths == level + 1)
            ids[pending[is_leaf]] = self.symbols[
                leaves[np.searchsorted(self._codes[leaves], codes[is_leaf])]
            ]
            pending = pending[~is_leaf]
            positions = positions[~is_leaf]
            codes = codes[~is_leaf]
        return ids

    def count(self, token_id: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token_id`` in the range ``[start, end)``."""
        low, high = self._leaf_range(
            self._path(token_id), start, len(self) if end is None else end
        )
        return high - low

    def locate(self, token_id: int) -> np.ndarray:
        """Return all positions of ``token_id`` in ascending order."""
        path = self._path(token_id)
        positions = np.arange(*self._leaf_range(path, 0, len(self)))
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence by undoing each plane's partitioning, from last to first."""
        symbols = self.symbols.astype(np.min_scalar_type(self.symbols[-1]))
        counts = self._counts()
        ids = symbols[:0]
        for level, plane in reversed(list(enumerate(self.planes))):
            leaves = self.code_lengths == level + 1
            reordered = np.append(ids, np.repeat(symbols[leaves], counts[leaves]))
            ids, bits = np.empty_like(reordered), plane.bits()
            ids[np.flatnonzero(~bits)] = reordered[: plane.n_zeros]
            ids[np.flatnonzero(bits)] = reordered[plane.n_zeros :]
        return ids

    def _counts(self) -> np.ndarray:
        bounds = np.array([[0], [len(self)]]).repeat(len(self.symbols), axis=1)
        for level, plane in enumerate(self.planes):
            active = np.flatnonzero(self.code_lengths > level)
            for bound in bounds:
                bound[active] = plane.descend(
                    bound[active], (self._codes[active] >> level) & 1
                )
        return bounds[1] - bounds[0]

    def _path(self, token_id: int) -> list[tuple[BitPlane, int]]:
        """Return the (plane, bit) pairs of the id's code, or an empty list if the id does not occur."""
        index = np.searchsorted(self.symbols, token_id)
        if index == len(self.symbols) or self.symbols[index] != token_id:
            return []
        code = int(self._codes[index])
        return [
            (self.planes[level], (code >> level) & 1)
            for level in range(self.code_lengths[index])
        ]

    @staticmethod
    def _leaf_range(
        path: list[tuple[BitPlane, int]], start: int, end: int
    ) -> list[int]:
        bounds = np.array([start, end if path else start])
        for plane, bit in path:
            bounds = plane.descend(bounds, bit)
        return bounds.tolist()


def _huffman_lengths(counts: np.ndarray) -> np.ndarray:
    """Compute the code lengths of an optimal prefix code. A single symbol gets one bit."""
    heap = [(count, node) for node, count in enumerate(counts.tolist())]
    heapq.heapify(heap)
    parents = [0] * (2 * len(counts) - 1)
    for parent in range(len(counts), len(parents)):
        (left_count, left), (right_count, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        parents[left] = parents[right] = parent
        heapq.heappush(heap, (left_count + right_count, parent))
    depths = [0] * len(parents)
    for node in reversed(range(len(parents) - 1)):
        depths[node] = depths[parents[node]] + 1
    return np.maximum(depths[: len(counts)], 1)
