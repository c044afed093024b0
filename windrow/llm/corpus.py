"""Shared helpers for corpus operators: selecting valid documents, and joining, filtering and replicating them by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from windrow.functions import masks
from windrow.operators.joins import lookup, estimate_table_bytes
from windrow.settings import ceil_div, fits_broadcast, clamp_task_count
from windrow.sources.workspace import checkpointed

# Target partition size for an id table, and the largest partition that a task may build a hash table from.
_TASK_TABLE_BYTES = 8 << 20
_MAX_TASK_TABLE_BYTES = 64 << 20


def text_or_empty(name: str = "text") -> Column:
    """Cast the column to a string, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty())


def join_by_key(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join to a materialised table with unique keys, using a broadcast if it is small and a salted shuffle if not."""
    return lookup(df, lookup_df, key, estimate_table_bytes(lookup_df), how)


def join_by_id(
    df: DataFrame, lookup_df: DataFrame, how: str = "left", key: str = "doc_id"
) -> DataFrame:
    """Join like ``join_by_key``, for input whose join key is not skewed.

    A lookup table that is too large to broadcast is repartitioned in proportion to its size. As long as each partition
    fits in a hash table, a shuffle hash join streams ``df``, so its texts are neither sorted nor spilled.
    """
    spark = df.sparkSession
    table_bytes = estimate_table_bytes(lookup_df)
    if fits_broadcast(spark, table_bytes):
        return df.join(broadcast(lookup_df), key, how)
    target_tasks = max(
        ceil_div(table_bytes, _TASK_TABLE_BYTES),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    n_tasks = clamp_task_count(spark, target_tasks)
    strategy = (
        "shuffle_hash" if table_bytes <= n_tasks * _MAX_TASK_TABLE_BYTES else "merge"
    )
    return df.join(lookup_df.repartition(n_tasks, key).hint(strategy), key, how)


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``, preserving all columns."""
    return _anti_join_id_masks(docs, _build_id_masks(ids))


def replicate_docs(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Repeat each document ``n_copies`` times, preserving all columns. Drop any whose ``doc_id`` has no count."""
    copies = counts.filter("n_copies > 0").selectExpr(
        "doc_id", "explode(sequence(1, n_copies)) AS copy"
    )
    return _match_id_masks(docs, _build_id_masks(copies, "copy"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose results reference documents by id.

    Rows with a null id are dropped. Among rows that share an id, the one whose text sorts last is kept.
    Detecting duplicates reads only the id column, and only duplicate rows are shuffled in full.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = checkpointed(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = _build_id_masks(duplicate_ids)
    sort_key = struct(col("text"), to_json(struct("*")))
    deduped = (
        _match_id_masks(docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(max_by(struct("*"), sort_key).alias("row"))
    )
    return _anti_join_id_masks(docs, duplicate_ids).union(deduped.select("row.*"))


def _build_id_masks(ids: DataFrame, *group_cols: str) -> DataFrame:
    """Encode ids as a checkpointed bitmask table, with one ``mask`` per 64-id ``span`` and ``group_cols`` value.

    For dense ids this has up to 64 times fewer rows, so it can be broadcast for a correspondingly larger corpus,
    which avoids shuffling the texts.
    """
    numeric_ids = ids.select(col("doc_id").cast("bigint"), *group_cols)
    spans = numeric_ids.groupBy(
        masks.bitmask_bucket("doc_id").alias("span"), *group_cols
    )
    return checkpointed(
        spans.agg(masks.bitmask_agg("doc_id").alias("mask")).select("span", "mask")
    )


def _match_id_masks(docs: DataFrame, id_masks: DataFrame) -> DataFrame:
    """Return each document once per bitmask that contains its id."""
    return (
        _join_id_masks(docs, id_masks, "inner")
        .filter(masks.has_bit("mask", "doc_id"))
        .select("row.*")
    )


def _anti_join_id_masks(docs: DataFrame, id_masks: DataFrame) -> DataFrame:
    return (
        _join_id_masks(docs, id_masks, "left")
        .filter(~masks.has_bit("mask", "doc_id"))
        .select("row.*")
    )


def _join_id_masks(docs: DataFrame, id_masks: DataFrame, how: str) -> DataFrame:
    """Join documents to their bitmasks, nesting the original columns in a ``row`` struct to avoid name collisions."""
    nested = docs.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    return join_by_id(
        nested.withColumn("span", masks.bitmask_bucket("doc_id")),
        id_masks,
        how,
        key="span",
    )
