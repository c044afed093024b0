"""Word shingle sets stored as sorted 64-bit hashes, and parity bitmaps that bound the overlap between two sets."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from windrow.llm.arrays import splitmix64, run_start_mask

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIN_BITMAP_BITS = 64
_MAX_BITMAP_BITS = 1 << 14


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``words``-word shingle sets is at least ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError("words must be at least 1, and percent from 1 to 100")

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes after lowercasing A-Z and splitting on ASCII whitespace.

        If there are too few words for a full shingle, they form a single shorter one.
        """
        words = text.lower().split()
        sorted_hashes = np.sort(
            splitmix64(shingle_hashes(words, min(self.words, len(words))))
        )
        return sorted_hashes[run_start_mask(sorted_hashes)]

    def is_met(
        self, size_sum: np.ndarray | int, n_different: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check the threshold for two sets with total size ``size_sum`` and symmetric difference ``n_different``."""
        return 100 * (size_sum - n_different) >= self.percent * (size_sum + n_different)

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check the exact Jaccard similarity against the threshold. The stable sort merges the two sorted inputs."""
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        return self.is_met(
            len(merged), len(merged) - 2 * np.count_nonzero(merged[1:] == merged[:-1])
        )

    def connect(
        self,
        labels: Sequence[int],
        sizes: Sequence[int],
        bitmaps: Sequence[bytes],
        verify_pair: Callable[[int, int], bool] | None = None,
    ) -> np.ndarray:
        """Merge the components of candidate pairs accepted by ``verify_pair`` (if given), keeping the smallest label.

        Each differing bit implies an element found in only one set, so the Hamming distance between two bitmaps gives
        an upper bound on the overlap. Pairs that already share a label are skipped, which keeps large clusters cheap.
        """
        labels, sizes = np.array(labels), np.array(sizes)
        n_words = min(map(len, bitmaps)) // 8
        folded = np.array(
            [
                np.bitwise_xor.reduce(np.frombuffer(b, np.uint64).reshape(-1, n_words))
                for b in bitmaps
            ]
        )
        for i in range(len(labels) - 1):
            candidates = i + np.flatnonzero(labels[i:] != labels[i])
            hamming_distances = np.bitwise_count(folded[candidates] ^ folded[i]).sum(
                axis=1, dtype=np.int64
            )
            n_different = np.maximum(
                hamming_distances, np.abs(sizes[candidates] - sizes[i])
            )
            for j in candidates[
                self.is_met(sizes[candidates] + sizes[i], n_different)
            ].tolist():
                low, high = sorted((labels[i], labels[j]))
                if low != high and (verify_pair is None or verify_pair(i, j)):
                    labels[labels == high] = low
        return labels


def shingle_hashes(words: Sequence[bytes], width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive words."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    combined = word_hashes[: max(0, len(words) - width + 1)]
    for offset in range(1, width):
        combined = (
            combined * _ODD_MULTIPLIER + word_hashes[offset : offset + len(combined)]
        )
    return combined


def build_parity_bitmap(shingles: np.ndarray) -> bytes:
    """Hash shingles into about twice as many buckets and pack each count's parity. Halves can be folded with XOR."""
    n_bits = min(
        max(_MIN_BITMAP_BITS, 2 << len(shingles).bit_length()), _MAX_BITMAP_BITS
    )
    return np.packbits(
        np.bincount((shingles % n_bits).astype(np.int64), minlength=n_bits) & 1
    ).tobytes()
