"""Production defaults shared by the built-in queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, when

from windrow.llm.mixing import Mixture
from windrow.llm.packing import pack_chunks, tokenize_into_chunks
from windrow.llm.tokens import vocabulary_file
from windrow.sources.tables import read_table

SEQUENCE_TOKENS = 4096

# Sample 60% of the tokens without repeating a document: almost all clean, with large sources downweighted.
TRAINING_MIX = Mixture(
    {"clean": 0.96, "low_quality": 0.02, "toxic": 0.02}, budget=0.6, max_rate=1.0
)


def quality_vocabularies() -> tuple[str, str]:
    """Return the SentencePiece model and byte-level vocabulary files used for quality scoring."""
    return vocabulary_file("piece_bpe_32k.model"), vocabulary_file("byte_bpe_50k.json")


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each document's domain from the labels table. The domain is null if the labels are inconclusive."""
    toxic, quality = col("toxic"), col("quality")
    domain = (
        when(toxic == 1, "toxic")
        .when(quality == 0, "low_quality")
        .when((quality == 1) & (toxic == 0), "clean")
    )
    return read_table(spark, data_dir, "labels").select(
        "doc_id", domain.alias("domain")
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize documents and pack the chunks into sequences, replacing their token ids with a checksum."""
    chunks = tokenize_into_chunks(
        docs, vocabulary_file("word_bpe_49k.json"), SEQUENCE_TOKENS, end_id=1
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
