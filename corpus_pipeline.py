"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the retained documents with the input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.llm.defaults import (
    TRAINING_MIX,
    labelled_domains,
    packing_plan,
    quality_vocabularies,
)
from windrow.llm.exact_dedup import drop_exact_duplicates
from windrow.llm.jaccard import drop_near_duplicates
from windrow.llm.mixing import resample_corpus
from windrow.llm.quality import drop_low_quality
from windrow.llm.shingles import Similarity
from windrow.sources.tables import read_table
from windrow.sources.workspace import stage_to_parquet


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language under public tokenizers."""
    return drop_low_quality(docs, *quality_vocabularies())


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of near duplicates (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target token share of each source and domain."""
    return resample_corpus(docs, labelled_domains(spark, sf_dir), TRAINING_MIX)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into as few sequences as possible."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory to avoid recomputation."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir))
    return docs
