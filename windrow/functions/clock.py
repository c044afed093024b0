"""Truncate timestamp columns in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _floored_seconds(timestamp_col: str, interval_seconds: int) -> str:
    return f"(unix_seconds({timestamp_col}) - pmod(unix_seconds({timestamp_col}), {interval_seconds}))"


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return expr(f"timestamp_seconds({_floored_seconds(timestamp_col, 3600)})")


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(cast({_floored_seconds(timestamp_col, 86400)} div 86400 AS int))"
    )
