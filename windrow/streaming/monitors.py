"""Streaming jobs that maintain small metrics tables. Late data always updates its metric, regardless of delay.

Each micro-batch upserts only the metrics it changed. Deduplication keeps one bit of state per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, lit, max_by, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from windrow.functions.clock import utc_hour
from windrow.functions.network import Network
from windrow.operators.embeddings import Vocabulary
from windrow.operators.logs import FINITE_SCORE, parse_iteration_lines
from windrow.operators.parsing import parse_examples
from windrow.operators.scoring import SQUARED_ERROR, score_examples
from windrow.sources.keyed import KeyedTable
from windrow.streaming.runtime import write_micro_batches
from windrow.streaming.state import deduplicate_stream

_LAST_LINE_COLUMNS = ("line_no", "iteration", "epoch", "score")


def hourly_loss_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table maintained by ``track_hourly_loss``."""
    return KeyedTable(
        spark,
        output_path,
        "hour_start timestamp, n_examples bigint, mse double",
        "hour_start",
    )


def track_hourly_loss(
    lines: DataFrame, network: Network, output_path: str
) -> DataStreamWriter:
    """Track a network's mean squared error per UTC arrival hour. The state is one sum and count per hour."""
    hourly_loss = (
        score_examples(parse_examples(lines, network.shape.inputs), network)
        .groupBy(utc_hour("arrived_at").alias("hour_start"))
        .agg(count("*").alias("n_examples"), expr(f"avg({SQUARED_ERROR}) AS mse"))
    )
    table = hourly_loss_table(lines.sparkSession, output_path)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, increment=batch_id)

    return write_micro_batches(hourly_loss, table, upsert_batch, mode="update")


def unknown_rate_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table maintained by ``track_unknown_rate``."""
    schema = (
        "hour_start timestamp, n_tokens bigint, n_unknown bigint, unknown_share double"
    )
    return KeyedTable(spark, output_path, schema, "hour_start")


def track_unknown_rate(
    stream: DataFrame, vocabulary: Vocabulary, output_path: str
) -> DataStreamWriter:
    """Track the out-of-vocabulary token rate per UTC hour of event time. Duplicate rows are counted once.

    Tokens are pre-aggregated by id and hour to avoid skew in the vocabulary join.
    """
    table = unknown_rate_table(stream.sparkSession, output_path)
    known_ids = vocabulary.computed().known_ids()
    valid_df = stream.filter("token_id IS NOT NULL AND emitted_at IS NOT NULL")
    tokens = valid_df.select(
        "seq_id", "pos", "token_id", unix_seconds(utc_hour("emitted_at")).alias("hour")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            batch_df.groupBy("token_id", "hour")
            .count()
            .join(known_ids, "token_id", "left")
        )
        delta_df = counts.selectExpr(
            "timestamp_seconds(hour) AS hour_start",
            "count AS n_tokens",
            "if(is_known, 0, count) AS n_unknown",
        )
        totals = _merge_aggregates(
            table,
            delta_df,
            *(F.sum(name).alias(name) for name in ("n_tokens", "n_unknown")),
        )
        table.upsert(
            totals.withColumn("unknown_share", expr("n_unknown / n_tokens")),
            increment=batch_id,
        )

    return write_micro_batches(
        deduplicate_stream(tokens, "seq_id", "pos"), table, upsert_batch
    )


def run_progress_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table maintained by ``track_run_progress``."""
    schema = (
        "run_id bigint, n_iterations bigint, last_line_no bigint, last_iteration bigint, last_epoch bigint, "
        "last_score double, min_score double"
    )
    return KeyedTable(spark, output_path, schema, "run_id")


def track_run_progress(log_lines: DataFrame, output_path: str) -> DataStreamWriter:
    """Track each training run's iteration count, latest iteration by line number, and minimum finite score."""
    table = run_progress_table(log_lines.sparkSession, output_path)
    iterations = parse_iteration_lines(log_lines).select("run_id", *_LAST_LINE_COLUMNS)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        delta_df = batch_df.fillna(float("nan"), "score").selectExpr(
            "run_id",
            "1L AS n_iterations",
            *(f"{name} AS last_{name}" for name in _LAST_LINE_COLUMNS),
            f"{FINITE_SCORE} AS min_score",
        )
        run_progress = _merge_aggregates(
            table,
            delta_df,
            F.sum("n_iterations").alias("n_iterations"),
            *(
                max_by(f"last_{name}", "last_line_no").alias(f"last_{name}")
                for name in _LAST_LINE_COLUMNS
            ),
            F.min("min_score").alias("min_score"),
        )
        table.upsert(run_progress, increment=batch_id)

    return write_micro_batches(
        deduplicate_stream(iterations, "run_id", "line_no"), table, upsert_batch
    )


def _merge_aggregates(
    table: KeyedTable, delta_df: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Aggregate the stored and new rows for the keys in ``delta_df``, whose first column is the grouping key."""
    stored_df = table.read().select(*delta_df.columns, lit(False).alias("is_added"))
    grouped = stored_df.union(delta_df.withColumn("is_added", lit(True))).groupBy(
        delta_df.columns[0]
    )
    return (
        grouped.agg(*agg_exprs, bool_or("is_added").alias("is_changed"))
        .filter("is_changed")
        .drop("is_changed")
    )
