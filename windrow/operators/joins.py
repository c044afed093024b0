"""Join a large table to a lookup table with unique keys, handling any table size and key skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from windrow.settings import fits_broadcast, rows_per_task
from windrow.sources.workspace import checkpointed

# Per-row overhead in a broadcast hash table, excluding variable-length values.
ROW_OVERHEAD_BYTES = 64

_MAX_HOT_KEYS = 100_000
_SAMPLES_PER_TASK = 100


def broadcast_if_small(table: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if the upper bound ``size_bytes`` is within the limit, otherwise a sort-merge join.

    The hint is always explicit because Spark's size estimates ignore compression and exploded rows.
    """
    return table.hint(
        "broadcast" if fits_broadcast(table.sparkSession, size_bytes) else "merge"
    )


def estimate_row_bytes(table: DataFrame) -> Column:
    """Return an upper bound on the broadcast size of a row.

    Non-array values count twice, since a hash table stores the key separately from the row.
    """
    size = lit(ROW_OVERHEAD_BYTES).cast("bigint")
    for field in table.schema:
        copies = 1 if isinstance(field.dataType, ArrayType) else 2
        size += copies * _estimate_value_bytes(col(field.name), field.dataType)
    return size


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = lit(8).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        return slot_bytes + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            2 * slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        total = aggregate(
            value,
            3 * slot_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType) + 1,
        )
        return coalesce(total, slot_bytes)
    return slot_bytes


def estimate_table_bytes(table: DataFrame) -> int:
    """Sum ``estimate_row_bytes`` over the table in a single pass."""
    return table.agg(F.sum(estimate_row_bytes(table))).first()[0] or 0


def lookup(
    rows: DataFrame, table: DataFrame, key: str, size_bytes: int, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per ``key`` and a size of at most ``size_bytes``.

    A small table is broadcast to avoid shuffling ``rows``. A large one uses a sort-merge join, with hot keys
    salted by a hash of the columns of ``rows``, so the non-key columns should distinguish the rows.
    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.
    """
    if fits_broadcast(rows.sparkSession, size_bytes):
        return rows.join(broadcast(table), key, how)
    hot_keys = broadcast(_find_hot_keys(rows, key))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(hot_keys, key, "left").fillna(1, "_n_salts")
        return with_salt_counts.withColumn("_salt", salt).drop("_n_salts")

    salted_rows = with_salt(rows, pmod(xxhash64(*rows.columns), "_n_salts"))
    replicated_table = with_salt(table, expr("explode(sequence(0L, _n_salts - 1))"))
    return salted_rows.join(replicated_table.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Find the keys that would overload a task, and the number of salts each needs.

    The estimate comes from a sample and only affects load balancing, never the join result.
    """
    sample_fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task(rows.sparkSession))
    n_salts = ceil(count("*") / (sample_fraction * rows_per_task(rows.sparkSession)))
    salt_counts = (
        rows.select(key)
        .sample(sample_fraction, seed=0)
        .groupBy(key)
        .agg(n_salts.alias("_n_salts"))
    )
    return checkpointed(
        salt_counts.filter("_n_salts > 1")
        .orderBy(desc("_n_salts"))
        .limit(_MAX_HOT_KEYS)
    )
