"""Exact deduplication that avoids skew by keeping heavy hitters out of the shuffle.

Texts are duplicates if their SHA-256 digests match after removing ASCII whitespace. Each group keeps the text with
the most code points, breaking ties by smallest id. Misra-Gries summaries find candidate heavy hitters, an exact count
verifies them, and the ids to keep are broadcast, so their duplicates are resolved map-side. Every other digest
accounts for at most ``1 / (counters + 1)`` of the rows and is shuffled.

Null, empty and blank texts are all treated as equal. For null or duplicate ids, see ``corpus.deduplicate_by_id``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    length,
    min_by,
    regexp_replace,
    sha2,
    struct,
)

from windrow.llm.corpus import deduplicate_by_id, text_or_empty, exclude_ids
from windrow.settings import require_positive
from windrow.sources.workspace import checkpointed

DEFAULT_COUNTERS = 20_000


def mark_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document."""
    return _mark_duplicates(deduplicate_by_id(docs), counters)


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Drop exact duplicates, preserving all columns. Each text is hashed once, and only the digests are grouped."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, _mark_duplicates(docs, counters).filter("NOT kept"))


def _mark_duplicates(docs: DataFrame, counters: int) -> DataFrame:
    digests = checkpointed(docs.select(*_digest_columns()))
    heavy_hitters = broadcast(find_heavy_hitters(digests, counters))
    window = Window.partitionBy("text_sha256")
    frequent = digests.join(heavy_hitters, "text_sha256")
    infrequent = digests.join(heavy_hitters, "text_sha256", "anti").withColumns(
        {
            "keep_id": F.min(_dedup_sort_key()).over(window)["doc_id"],
            "group_size": count("*").over(window),
        }
    )
    is_kept = (col("doc_id") == col("keep_id")).alias("kept")
    return frequent.unionByName(infrequent).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for duplicate digests in more than ``1 / (counters + 1)`` of the rows.

    There are at most ``counters`` such digests, which bounds the broadcast size. Per-partition summaries are merged
    by summing their weights and keeping the largest.
    """
    require_positive(counters=counters)
    summarise = partial(misra_gries, counters=counters)
    summaries = digests.select("text_sha256").mapInArrow(
        summarise, "text_sha256 string, weight bigint"
    )
    merged = summaries.groupBy("text_sha256").agg(F.sum("weight").alias("weight"))
    candidates = merged.orderBy(desc("weight"), "text_sha256").limit(counters)
    exact_counts = (
        digests.join(broadcast(candidates), "text_sha256", "semi")
        .groupBy("text_sha256")
        .agg(
            min_by("doc_id", _dedup_sort_key()).alias("keep_id"),
            count("*").alias("group_size"),
        )
    )
    return checkpointed(
        exact_counts.filter(
            col("group_size") > max(1, digests.count() // (counters + 1))
        )
    )


def misra_gries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a summary of up to ``counters`` digests, each undercounted by at most ``n_rows / (counters + 1)``."""
    summary = pa.table(
        {"text_sha256": pa.array([], pa.string()), "weight": pa.array([], pa.int64())}
    )
    for batch in batches:
        incoming = pa.table(
            [batch["text_sha256"], np.ones(batch.num_rows, np.int64)],
            schema=summary.schema,
        )
        merged = (
            pa.concat_tables([summary, incoming])
            .group_by("text_sha256", False)
            .aggregate([("weight", "sum")])
        )
        weights = merged["weight_sum"].to_numpy()
        decrement = (
            np.partition(weights, -counters - 1)[-counters - 1]
            if len(weights) > counters
            else 0
        )
        summary = pa.table(
            [merged["text_sha256"], weights - decrement], schema=summary.schema
        )
        summary = summary.filter(pc.greater(summary["weight"], 0))
    yield from summary.to_batches()


def _digest_columns() -> list[Column]:
    digest = sha2(regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", ""), 256)
    return [
        col("doc_id").cast("bigint"),
        length(text_or_empty()).alias("n_chars"),
        digest.alias("text_sha256"),
    ]


def _dedup_sort_key() -> Column:
    return struct((-col("n_chars")).alias("shortness"), "doc_id")
