"""Expressions over ``array<double>`` columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    expr,
    format_string,
    regexp_replace,
    when,
)

# Enough decimal places for the 17 significant digits of the smallest double.
_FULL_PRECISION_FORMAT = "%.341f"


def zeros(length: int) -> Column:
    """Return the zero vector used for out-of-vocabulary tokens."""
    return expr(f"array_repeat(0D, {length})")


def is_finite(vector: Column | str) -> Column:
    """Check that a non-empty vector has no NaN or infinite values. Spark orders NaN above infinity."""
    return (array_max(vector) < math.inf) & (array_min(vector) > -math.inf)


def mean_squared_difference(left: str, right: str, length: int) -> Column:
    """Compute the mean squared difference of two vector columns. The expression is unrolled to enable codegen."""
    sum_of_squares = " + ".join(
        f"pow({left}[{i}] - {right}[{i}], 2)" for i in range(length)
    )
    return expr(f"({sum_of_squares}) / {length}")


def plain_decimal(value: Column) -> Column:
    """Format a finite double as a string that round-trips exactly, without scientific notation."""
    shortest = value.cast("string")
    fixed_point = regexp_replace(
        format_string(_FULL_PRECISION_FORMAT, value), r"(\.[0-9]*[1-9]|\.0)0*\z", "$1"
    )
    return when(shortest.contains("E"), fixed_point).otherwise(shortest)
