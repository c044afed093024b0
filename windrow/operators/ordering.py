"""Assign consecutive global row positions without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    count,
    dense_rank,
    explode,
    expr,
    from_json,
    get,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from windrow.functions import masks
from windrow.functions.bounds import bisect_right, long_array
from windrow.operators.joins import (
    broadcast_if_small,
    estimate_table_bytes,
    estimate_row_bytes,
)
from windrow.settings import fits_broadcast
from windrow.sources.workspace import checkpointed

FILE_ORDER = ("file_path", "line_no")

_EXACT_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"}


class RowOrder:
    """Zero-based row positions in the order of non-null ``keys``, the last of which must be an integer.

    A single aggregation buckets the last key into spans, each with a bitmask of the values present, so only the
    spans need a sort and a running total. A row's position is its span's offset plus the number of set bits below
    its own. As with a dense rank, gaps in the last key are skipped and rows with equal keys share a position.

    ``total`` is the number of positions, and ``size_bytes`` is an upper bound on the size of the span table.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        *self._groups, self._place = keys
        self._span_keys = [*self._groups, "_span"]

        spans = (
            self._with_span(rows)
            .groupBy(*self._span_keys)
            .agg(masks.bitmask_agg(self._place).alias("_mask"))
        )
        partitioned = checkpointed(
            spans.repartitionByRange(*self._span_keys).withColumn(
                "_range", spark_partition_id()
            )
        )
        span_size = bit_count("_mask")
        size_aggs = F.sum(span_size).alias("size"), F.sum(
            estimate_row_bytes(spans)
        ).alias("bytes")
        partition_stats = partitioned.groupBy("_range").agg(*size_aggs).collect()

        self.total: int = sum(row.size for row in partition_stats)
        self.size_bytes: int = sum(row.bytes for row in partition_stats)
        running_window = (
            Window.partitionBy("_range")
            .orderBy(*self._span_keys)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        self._spans = partitioned.withColumn(
            "_start",
            _partition_offset(partition_stats)
            + F.sum(span_size).over(running_window)
            - span_size,
        )

    def _with_span(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_span", masks.bitmask_bucket(self._place))

    def number(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Prepend a zero-based position column to the original rows or any subset of them.

        Rows are joined to the span table or, if it is too large to broadcast and there are no gaps, to one row per
        group of leading keys. Prefer ``deal`` when the rows need to be shuffled by position anyway.
        """
        spark = rows.sparkSession
        if self._groups and not fits_broadcast(spark, self.size_bytes):
            group_offsets = checkpointed(self._runs())
            if (
                fits_broadcast(spark, estimate_table_bytes(group_offsets))
                and group_offsets.filter("_has_gap").isEmpty()
            ):
                position = col("_start") + (col(self._place) - col("_first"))
                return rows.join(broadcast(group_offsets), self._groups).select(
                    position.alias(output_col), *rows.columns
                )
        return self._number(rows, output_col, self._spans)

    def _runs(self) -> DataFrame:
        """Return each group's first position, the minimum of its last key, and whether that key has gaps."""
        lowest_bit = "bit_count(~_mask & coalesce(try_subtract(_mask, 1L), -1L))"
        highest_bit = "length(bin(_mask)) - 1"
        group_stats = self._spans.groupBy(*self._groups).agg(
            F.min("_start").alias("_start"),
            expr(f"min(shiftleft(_span, 6) + {lowest_bit}) AS _first"),
            expr(f"max(shiftleft(_span, 6) + ({highest_bit})) AS _last"),
            expr("if(every(_span IS NOT NULL), sum(bit_count(_mask)), -1) AS _size"),
        )
        has_gap = "try_subtract(_last, _first) IS DISTINCT FROM _size - 1"
        return group_stats.selectExpr(
            *self._groups, "_start", "_first", f"{has_gap} AS _has_gap"
        )

    def number_in_groups(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Like ``number``, but restart at 0 for each group of leading keys."""
        group_offsets = broadcast_if_small(
            self.groups().drop("n_rows"), self.size_bytes
        )
        spans = self._spans.join(group_offsets, self._groups).withColumn(
            "_start", expr("_start - first_position")
        )
        return self._number(rows, output_col, spans.drop("first_position"))

    def _number(self, rows: DataFrame, output_col: str, spans: DataFrame) -> DataFrame:
        joined = self._with_span(rows).join(
            broadcast_if_small(spans, self.size_bytes), self._span_keys
        )
        position = col("_start") + masks.count_below("_mask", self._place)
        return joined.select(position.alias(output_col), *rows.columns)

    def number_in_parts(
        self, rows: DataFrame, output_col: str, partition_size: int
    ) -> DataFrame:
        """Number all rows, with ``partition_size`` positions per partition, in one shuffle at any input size."""
        starts = range(0, max(1, self.total), partition_size)
        if fits_broadcast(rows.sparkSession, self.size_bytes):
            return self.number(rows, output_col).repartitionById(
                len(starts), expr(f"int({output_col} div {partition_size})")
            )
        return self.deal(rows, output_col, starts).drop("part_no")

    def deal(
        self,
        rows: DataFrame,
        output_col: str,
        starts: Sequence[int],
        overlap: int = 0,
        n_tasks: int | None = None,
    ) -> DataFrame:
        """Range-partition consecutive rows at the positions in ``starts`` and number them from ``starts[0]``.

        ``part_no`` is found by comparing a row's key with each partition's first key, so one shuffle suffices at
        any input size. Each partition also includes the first ``overlap`` rows of the next. Partitions are assigned
        round-robin to ``n_tasks`` tasks.
        """
        key = struct(*self._groups, self._place)
        overlap_ends = (
            [min(start + overlap, self.total) - 1 for start in starts[1:]]
            if overlap
            else []
        )
        first_keys, overlap_end_keys = self._keys_at(starts[1:], overlap_ends)
        assigned_rows = rows.withColumn(
            "part_no", bisect_right(first_keys, len(starts) - 1, key)
        )
        if overlap:
            current = col("part_no")
            previous = col("part_no") - 1
            partition_ids = when(
                key <= get(overlap_end_keys, previous), array(previous, current)
            ).otherwise(array(current))
            assigned_rows = assigned_rows.withColumn("part_no", explode(partition_ids))
        rank = dense_rank().over(
            Window.partitionBy("part_no").orderBy(*self._groups, self._place)
        )
        position = get(long_array(starts), "part_no") + rank - 1
        return assigned_rows.repartitionById(n_tasks or len(starts), "part_no").select(
            position.alias(output_col), "*"
        )

    def _keys_at(self, *position_lists: Sequence[int]) -> list[Column]:
        """Return a literal array of keys for each list of positions. Each list has at most one position per task."""
        unique_positions = sorted(
            {position for positions in position_lists for position in positions}
        )
        position_array = long_array(unique_positions)
        n_before, n_through = (
            bisect_right(
                position_array, len(unique_positions), expr(f"_start + {size} - 1")
            )
            for size in ("0", "bit_count(_mask)")
        )
        bit = "filter(sequence(0, 63), bit -> getbit(_mask, bit) = 1)[int(_position - _start)]"
        key = struct(
            *self._groups, expr(f"shiftleft(_span, 6) + {bit}").alias(self._place)
        )
        matching_spans = self._spans.withColumn(
            "_position",
            explode(F.slice(position_array, n_before + 1, n_through - n_before)),
        )
        keys = matching_spans.select("_position", key.alias("key"))
        keys_by_position = (
            dict(keys.select("_position", to_json("key", _EXACT_JSON)).collect())
            if unique_positions
            else {}
        )
        json_arrays = (
            f"[{','.join(keys_by_position[position] for position in positions)}]"
            for positions in position_lists
        )
        return [
            from_json(lit(text), ArrayType(keys.schema["key"].dataType), _EXACT_JSON)
            for text in json_arrays
        ]

    def before(self, position: int) -> Column:
        """Build a filter for the first ``position`` rows. It uses only the keys, to allow predicate pushdown."""
        if not 0 < position < self.total:
            return lit(position > 0)
        (span,) = self._spans.filter(
            f"{position} - _start BETWEEN 0 AND bit_count(_mask) - 1"
        ).collect()
        condition = (
            col(self._place)
            < masks.members(span["_span"], span["_mask"])[position - span["_start"]]
        )
        for group in reversed(self._groups):
            condition = (col(group) < span[group]) | (
                (col(group) == span[group]) & condition
            )
        return condition

    def groups(self) -> DataFrame:
        """Return ``first_position`` and ``n_rows`` per group of leading keys. The result is at most ``size_bytes``."""
        return self._spans.groupBy(*self._groups).agg(
            F.min("_start").alias("first_position"),
            F.sum(bit_count("_mask")).alias("n_rows"),
        )


def number_by_sorting(
    rows: DataFrame, keys: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Assign zero-based positions by sort keys of any type; return the numbered rows and the row count.

    This takes one range shuffle, whose result is checkpointed so that positions survive the loss of an executor.
    Rows with equal keys go to the same partition, so the keys should be unique.
    """
    partitioned = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rank = "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
    ranked = checkpointed(
        partitioned.selectExpr(
            "*", "spark_partition_id() AS _range", f"{rank} AS _rank"
        )
    )
    partition_stats = ranked.groupBy("_range").agg(count("*").alias("size")).collect()
    position = _partition_offset(partition_stats) + col("_rank")
    return ranked.select(position.alias(output_col), *rows.columns), sum(
        row.size for row in partition_stats
    )


def _partition_offset(partition_stats: list[Row]) -> Column:
    """Compute the number of rows before a row's ``_range`` from the row count of each shuffle partition."""
    sizes = {row["_range"]: row.size for row in partition_stats}
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    return long_array(offsets)[col("_range")]
