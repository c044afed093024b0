"""Deterministic train/validation split based on row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from windrow.operators.ordering import RowOrder

TRAIN = "train"
VALID = "valid"

# Percentage of rows used for training. An integer, so the split boundary is exact for any row count.
TRAIN_PERCENT = 80


class EmptyTrainingSetError(ValueError):
    """Raised when the training set has no rows."""


class OrderedSplit:
    """Split rows ordered by ``keys``: the first 80 percent (rounded down) for training, the rest for validation.

    No randomness is involved, so the split is the same on every run. ``keys`` must uniquely identify a row.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self.rows = rows
        self._order = RowOrder(rows, keys)
        self.n_train = self._order.total * TRAIN_PERCENT // 100
        self.n_valid = self._order.total - self.n_train

    @property
    def sizes(self) -> dict[str, int]:
        return {TRAIN: self.n_train, VALID: self.n_valid}

    def require_training_rows(self) -> None:
        """Raise ``EmptyTrainingSetError`` if the training set is empty."""
        if self.n_train == 0:
            raise EmptyTrainingSetError(
                f"The training set is empty: the input has {self.n_valid} usable row(s)"
            )

    def numbered(self) -> DataFrame:
        """Return the rows with a zero-based ``row_idx`` and ``split_name``."""
        return _with_split_name(
            self._order.number(self.rows, "row_idx"), col("row_idx") < self.n_train
        )

    def dealt(self, range_starts: Sequence[int], n_tasks: int) -> DataFrame:
        """Range-partition the rows at ``range_starts`` in one shuffle, adding ``row_idx`` and ``part_no``."""
        return self._order.deal(self.rows, "row_idx", range_starts, n_tasks=n_tasks)

    def labelled(self) -> DataFrame:
        """Add only ``split_name``, comparing each key with the boundary key to avoid a join."""
        return _with_split_name(self.rows, self._order.before(self.n_train))

    def validation_rows(self) -> DataFrame:
        """Return only the validation rows, pushing the filter down to the scan where possible."""
        return self.rows.filter(~self._order.before(self.n_train))


def _with_split_name(rows: DataFrame, is_train: Column) -> DataFrame:
    return rows.withColumn("split_name", when(is_train, TRAIN).otherwise(VALID))
