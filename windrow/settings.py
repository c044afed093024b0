"""Window and training job settings, and Spark session options for broadcast and task sizing."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession

BROADCAST_BYTES_OPTION = "spark.windrow.broadcastBytes"
ROWS_PER_TASK_OPTION = "spark.windrow.rowsPerTask"
DEFAULT_BROADCAST_BYTES = 128 << 20
DEFAULT_ROWS_PER_TASK = 500_000

# Shuffle overhead dominates above this many partitions, so cap the count and let tasks grow instead.
_MAX_TASKS = 100_000


def require_positive(**sizes: int | None) -> None:
    """Raise a ValueError naming the first size below 1. None means unset and is skipped."""
    for name, size in sizes.items():
        if size is not None and size < 1:
            raise ValueError(f"{name} must be at least 1, not {size}")


@dataclass(frozen=True)
class WindowSettings:
    """Settings for windowing and batching tokens. ``strict`` fails on a malformed line instead of quarantining it."""

    window_size: int = 4
    embedding_dim: int = 4
    batch_size: int = 1000
    strict: bool = False

    def __post_init__(self) -> None:
        require_positive(
            window_size=self.window_size,
            embedding_dim=self.embedding_dim,
            batch_size=self.batch_size,
        )

    def count_windows(self, n_tokens: int) -> int:
        return max(0, n_tokens - self.window_size)

    def count_batches(self, n_windows: int) -> int:
        return ceil_div(n_windows, self.batch_size)


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training a network.

    In every epoch, each shard of ``shard_rows`` consecutive examples takes one Adam step per ``rows_per_update``
    examples, and the results are averaged across shards. With ``full_batch``, an epoch is instead a single full-batch
    gradient step. The loss is logged every ``score_every`` steps. With ``patience``, training stops early after
    that many consecutive epochs without improvement in validation loss, and the best epoch's network is kept.
    """

    epochs: int = 10
    learning_rate: float = 0.001
    seed: int = 12345
    input_size: int = 50
    hidden_size: int = 128
    score_every: int = 10
    rows_per_update: int = 32
    shard_rows: int = 4096
    full_batch: bool = False
    patience: int | None = None

    def __post_init__(self) -> None:
        require_positive(
            epochs=self.epochs,
            input_size=self.input_size,
            hidden_size=self.hidden_size,
            score_every=self.score_every,
            rows_per_update=self.rows_per_update,
            shard_rows=self.shard_rows,
            patience=self.patience,
        )
        if not 0 < self.learning_rate < math.inf:
            raise ValueError(
                f"learning_rate must be a positive number, not {self.learning_rate}"
            )


def ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a table's measured size is within the broadcast threshold."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_OPTION, str(DEFAULT_BROADCAST_BYTES))
    )


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task, used when the library chooses the partitioning."""
    return int(spark.conf.get(ROWS_PER_TASK_OPTION, str(DEFAULT_ROWS_PER_TASK)))


def clamp_task_count(spark: SparkSession, n_requested: int) -> int:
    """Cap the requested task count at ``_MAX_TASKS``, but never go below the default parallelism."""
    return max(spark.sparkContext.defaultParallelism, min(n_requested, _MAX_TASKS))


def task_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the task count needed to stay within ``rows_per_task``, bounded by ``clamp_task_count``."""
    return clamp_task_count(spark, ceil_div(n_rows, rows_per_task(spark)))
