"""Streaming ingestion of text files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from windrow.operators.embeddings import latest_embeddings
from windrow.operators.ordering import FILE_ORDER
from windrow.operators.parsing import (
    check_embedding_lines,
    select_rejected,
    parse_and_check_training_lines,
)
from windrow.sources.keyed import KeyedTable
from windrow.streaming.runtime import create_checkpointed_writer, write_micro_batches

_INGESTED_SCHEMA = (
    "file_path string, line_no bigint, arrived_at timestamp, features array<double>, target_value double, "
    "reason string, rejected_text string, part string"
)
_EMBEDDINGS_SCHEMA = (
    "token_id bigint, vec array<double>, update_path string, update_line bigint"
)


def ingest_examples(
    lines: DataFrame, output_path: str, input_size: int
) -> DataStreamWriter:
    """Append training lines from non-hidden files, routing valid ones to examples and the rest to quarantine.

    Both are partitions of one file sink, so they are written in a single pass and committed together.
    """
    partition = expr("if(reason IS NULL, 'examples', 'quarantine')")
    writer = create_checkpointed_writer(
        parse_and_check_training_lines(lines, input_size).withColumn("part", partition),
        output_path,
    )
    return (
        writer.format("parquet")
        .partitionBy("part")
        .option("path", f"{output_path}/lines")
    )


def _read_partition(spark: SparkSession, output_path: str, partition: str) -> DataFrame:
    return (
        spark.read.schema(_INGESTED_SCHEMA)
        .parquet(f"{output_path}/lines")
        .filter(col("part") == partition)
    )


def read_examples(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the examples committed by ``ingest_examples``."""
    return _read_partition(spark, output_path, "examples").select(
        *FILE_ORDER, "arrived_at", "features", "target_value"
    )


def read_rejected_lines(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the lines quarantined by ``ingest_examples``, with their rejection ``reason``."""
    return _read_partition(spark, output_path, "quarantine").selectExpr(
        *FILE_ORDER, "reason", "rejected_text AS line_text"
    )


def live_embeddings_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table of current vectors with the source file and line of each update (null for initial vectors)."""
    return KeyedTable(
        spark,
        output_path,
        _EMBEDDINGS_SCHEMA,
        "token_id",
        precedence=["update_path", "update_line"],
    )


def upsert_embedding_updates(
    update_lines: DataFrame, initial_lines: DataFrame, output_path: str, dim: int
) -> DataStreamWriter:
    """Upsert incoming vectors into ``live_embeddings_table``, seeding it from ``initial_lines`` if it is new.

    Updates are ranked by file order rather than arrival time, so a late file cannot overwrite a newer vector.
    """
    table = live_embeddings_table(initial_lines.sparkSession, output_path)
    if table.latest() is None:
        null_source_cols = "string(NULL) AS update_path", "bigint(NULL) AS update_line"
        table.replace(
            latest_embeddings(initial_lines, dim).selectExpr(
                "token_id", "vec", *null_source_cols
            )
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft_dir = table.draft()
        select_rejected(check_embedding_lines(batch_df, dim)).write.parquet(
            f"{draft_dir}/quarantine"
        )
        source_cols = "file_path AS update_path", "line_no AS update_line"
        table.upsert(
            latest_embeddings(batch_df, dim).selectExpr(
                "token_id", "vec", *source_cols
            ),
            draft_dir,
            increment=batch_id,
        )

    return write_micro_batches(update_lines, table, upsert_batch)
