"""Column expressions for bucketing a value by constant range boundaries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when


def long_array(values: Iterable[int]) -> Column:
    """Build a constant ``array<bigint>`` from a single JSON literal, avoiding a JVM call per element."""
    return from_json(lit(str(list(values))), "array<bigint>")


def bisect_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of an ascending array that are less than or equal to ``value``, using binary search."""
    strides = lit([1 << bit for bit in reversed(range(max(1, length).bit_length()))])
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(sorted_array, acc + stride - 1) <= value, acc + stride
        ).otherwise(acc),
    )
