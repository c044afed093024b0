"""Predefined queries that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from windrow.llm.defaults import (
    TRAINING_MIX,
    labelled_domains,
    packing_plan,
    quality_vocabularies,
)
from windrow.llm.exact_dedup import mark_exact_duplicates
from windrow.llm.html_extraction import extract_main_text
from windrow.llm.jaccard import jaccard_components
from windrow.llm.licenses import scan_licenses
from windrow.llm.mixing import mixing_rates
from windrow.llm.pii import detect_pii
from windrow.llm.quality import evaluate_quality
from windrow.llm.shingles import Similarity
from windrow.llm.suffix_dedup import remove_duplicate_spans
from windrow.llm.token_store import write_token_store
from windrow.llm.tokens import vocabulary_file
from windrow.sources.tables import read_table
from windrow.sources.workspace import new_work_dir

# PII types that are detected by pattern alone, without a context keyword.
_BASE_PII_KINDS = ("email", "ip", "card", "phone")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's spans of 50+ bytes duplicated from an earlier document, and hash the remainder."""
    return remove_duplicate_spans(
        read_table(spark, data_dir, "documents"), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses found in each document. The score is the highest containment; a phrase match scores 1."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    best_score = when(size("phrases") > 0, 1.0).otherwise(
        array_max("matches.containment")
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("bigint").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "matches.label")).alias("labels"),
        coalesce(best_score, lit(0.0)).alias("score"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of near-duplicates, linked at 85% Jaccard similarity or more on 4-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), Similarity(words=4, percent=85)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing document chunks into 4096-token training sequences."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base PII types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _BASE_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*_BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids as wavelet matrices, then read back each document's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    store = write_token_store(
        docs,
        new_work_dir(spark, "tokens"),
        vocabulary_file("byte_bpe_50k.json"),
        end_id=0,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, tokenizer metrics, and whether it passes the quality filters."""
    results = evaluate_quality(
        read_table(spark, data_dir, "documents"), *quality_vocabularies()
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    formatted = results.withColumn("out_of_band", array_join("out_of_band", ","))
    return formatted.select(*leading_cols, *formatted.drop(*leading_cols).columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate in the training mix, and number of sampled copies."""
    rates = mixing_rates(
        read_table(spark, data_dir, "documents"),
        labelled_domains(spark, data_dir),
        TRAINING_MIX,
    )
    posteriors = (
        col("posterior")[i].alias(f"p_{domain}")
        for i, domain in enumerate(TRAINING_MIX.domain_weights)
    )
    return rates.select("doc_id", "source", "n_tokens", *posteriors, "rate", "n_copies")
