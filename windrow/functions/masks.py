"""Bitmask encoding for sets of integers, such as line numbers, with one mask per *bucket* of 64 consecutive integers.

Grouping by bucket reduces the row count up to 64-fold before the shuffle, deduplicates rows, and splits a very
large file or run into many small groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def bitmask_bucket(value: str) -> Column:
    """Return the bucket index, ``floor(value / 64)``."""
    return expr(f"shiftright({value}, 6)")


def bitmask_agg(value: str) -> Column:
    """Aggregate the non-null values of one bucket into a bitmask."""
    return expr(f"coalesce(bit_or(shiftleft(1L, int({value} & 63))), 0L)")


def has_bit(mask: str, value: str) -> Column:
    """Check whether the bit for a value in the mask's bucket is set. A null mask is treated as empty."""
    return expr(f"getbit({mask}, int({value} & 63)) <=> 1")


def count_below(mask: str, value: str) -> Column:
    """Count the integers in the mask that are less than ``value``, which must be in the same bucket."""
    return expr(f"bit_count({mask} & ~shiftleft(-1L, int({value} & 63)))")


def members(bucket: int, mask: int) -> list[int]:
    """Decode a bucket's mask into its integers, in ascending order."""
    return [64 * bucket + bit for bit in range(64) if mask >> bit & 1]
