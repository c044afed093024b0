"""Queries that build the embedding table, upsert updates, look up tokens and export vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.functions.packing import pack
from windrow.operators import embeddings
from windrow.plans.embedding_table import EmbeddingTable
from windrow.queries import data
from windrow.queries.data import WINDOWS
from windrow.sources.tables import read_table
from windrow.sources.versions import overwrite_table
from windrow.sources.workspace import new_work_dir


def latest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate embeddings by token id, keeping the last well-formed line in file order."""
    return embeddings.latest_embeddings(
        read_table(spark, data_dir, "embedding_lines"), WINDOWS.embedding_dim
    )


def embedding_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the embedding updates into the stored table and return the result.

    ``outcome`` indicates whether each token's vector was ``inserted``, ``updated`` or ``kept`` unchanged.
    """
    table = EmbeddingTable(
        spark, new_work_dir(spark, "embeddings"), WINDOWS.embedding_dim
    )
    table.create(read_table(spark, data_dir, "embedding_lines"))
    table.deliver(read_table(spark, data_dir, "embedding_updates"))
    return table.read()


def embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the embedding of each token in the sequence, using a zero vector for unknown tokens."""
    tokens = data.load_token_sequence(spark, data_dir).tokens.select("pos", "token_id")
    return (
        data.load_vocabulary(spark, data_dir)
        .attach(tokens)
        .select("pos", "token_id", "vec", "is_known")
    )


def pack_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of embeddings in the binary format used by the batches."""
    packed = latest_embeddings(spark, data_dir).select(
        "token_id", pack("vec").alias("vec_bytes")
    )
    return overwrite_table(packed, new_work_dir(spark, "packed"))
