"""Schemas and readers for the Parquet tables in a data directory. Batch and streaming reads share the schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = (
    "file_path string, line_no bigint, line_text string, arrived_at timestamp"
)

SCHEMAS = {
    "token_lines": LINES_SCHEMA,
    "embedding_lines": LINES_SCHEMA,
    "embedding_updates": LINES_SCHEMA,
    "wide_embedding_lines": LINES_SCHEMA,
    "training_lines": LINES_SCHEMA,
    "sequence_tokens": "seq_id bigint, pos bigint, token_id bigint, emitted_at timestamp, arrived_at timestamp",
    "packed_pairs": "run_id bigint, batch_no bigint, record_no bigint, feature_bytes binary, target_bytes binary",
    "run_stats_lines": "run_id bigint, line_no bigint, line_text string",
    "training_log_lines": "run_id bigint, line_no bigint, line_text string, arrived_at timestamp",
    "model_weights": "model_name string, layer int, from_unit int, to_unit int, weight double",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table by name; one without a declared schema is read with the schema that it was written with."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Read Parquet directories into one DataFrame, which is empty if there are no paths."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema).limit(0)
    )
