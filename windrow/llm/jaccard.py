"""An exact self-join on the Jaccard similarity of word shingles, reduced to connected components.

1. Prefix filtering: shingles are ordered by document frequency. Two similar documents share a shingle among the
   rarest few of each, so that shingle's owner is the blocking key. Most prefixes hold only unique shingles, and those
   documents are pruned.
2. Length and bitmap filtering: each block is split into bands by set size, since similar sets have similar sizes, and
   each band into tiles of bounded size. Tiles hold only bitmaps, whose bit counts identify the candidates.
3. Verification: only candidates are joined to their sorted shingles and intersected. The output is one edge per
   document rather than one per pair.

A skewed band that exceeds one tile is first hash-partitioned twice with different salts, which connects a large
cluster at linear cost. Additional tiles then cover every pair not entirely within the band's largest component, so
no match is missed.

Shingles are compared by 64-bit hashes. A text without words has no shingles and matches nothing. For rows with a
missing or duplicate id, see ``corpus.deduplicate_by_id``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from windrow.llm.arrays import slice_batches_by_size, run_start_mask
from windrow.llm.components import connected_components
from windrow.llm.corpus import (
    deduplicate_by_id,
    join_by_id,
    join_by_key,
    select_texts,
    exclude_ids,
)
from windrow.llm.exchange import Columns
from windrow.llm.fingerprints import Fingerprinter, summarise_recurring
from windrow.llm.shingles import Similarity, build_parity_bitmap
from windrow.settings import require_positive
from windrow.sources.workspace import checkpointed

_BYTES_PER_WORD = 6
_SHINGLE_BATCH_BYTES = 4 << 20

# A document uses one unit of tile capacity, plus one more per this many shingles.
_SHINGLES_PER_PLACE = 4096


def jaccard_components(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_size: int = 512
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component)."""
    require_positive(tile_size=tile_size)
    shingle_sets = checkpointed(
        _build_shingle_sets(select_texts(deduplicate_by_id(docs)), similarity)
    )
    members = _assign_size_bands(shingle_sets, similarity)
    tile_counts = members.groupBy("band").agg(
        ceil(F.sum("places") / tile_size).alias("n_tiles")
    )
    skewed_bands = checkpointed(tile_counts.filter("n_tiles > 1"))

    with_tile_counts = join_by_key(members, skewed_bands, "band").withColumn(
        "label", col("doc_id")
    )
    tile_ids = [
        salt + 2 * pmod(xxhash64("doc_id", lit(salt)), "n_tiles") for salt in (0, 1)
    ]
    tiles = with_tile_counts.withColumn(
        "tile", explode(array_distinct(array(*tile_ids)))
    )
    roots = connected_components(
        _find_similarity_edges(tiles, shingle_sets, similarity)
    )
    if not skewed_bands.isEmpty():
        labelled = checkpointed(
            _with_component_labels(
                join_by_key(members, skewed_bands, "band", "semi"), roots
            )
        )
        new_edges = checkpointed(
            _find_similarity_edges(
                _remaining_tiles(labelled, tile_size), shingle_sets, similarity
            )
        )
        if new_edges.count():
            roots = connected_components(roots.union(new_edges))
    return _with_component_labels(
        shingle_sets.select("doc_id", "n_shingles"), roots
    ).withColumnRenamed("label", "component_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns."""
    return exclude_ids(
        deduplicate_by_id(docs),
        jaccard_components(docs, similarity).filter("doc_id != component_id"),
    )


def _build_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each document's ``n_shingles`` and prefix ``owners``, plus ``bitmap`` and ``shingles`` if it has owners."""

    def extract_shingles(batch: pa.RecordBatch) -> Columns:
        shingle_sets = [similarity.shingles(text) for text in batch["text"].to_pylist()]
        return np.concatenate(shingle_sets), np.repeat(
            batch["doc_id"].to_numpy(), list(map(len, shingle_sets))
        )

    def build_row(
        text: bytes, owners: list[int] | None, n_remaining: list[int] | None
    ) -> tuple:
        shingles = similarity.shingles(text)
        threshold = similarity.percent * len(shingles)
        prefix = [
            owner
            for owner, n in zip(owners or (), n_remaining or ())
            if 100 * n >= threshold
        ]
        return (
            len(shingles),
            prefix,
            *(
                (build_parity_bitmap(shingles), shingles.tobytes())
                if prefix
                else (None, None)
            ),
        )

    def build_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, "text", _SHINGLE_BATCH_BYTES):
            rows = map(
                build_row,
                *(batch[name].to_pylist() for name in ("text", "owners", "n_onwards")),
            )
            columns = map(
                pa.array,
                zip(*rows),
                (pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary()),
            )
            yield pa.record_batch(
                [batch["doc_id"], *columns],
                ["doc_id", "n_shingles", "owners", "bitmap", "shingles"],
            )

    texts = texts.withColumn("text", col("text").cast("binary"))
    schema = "doc_id bigint, owners array<bigint>, n_onwards array<bigint>"
    ranked_owners = checkpointed(
        summarise_recurring(
            texts,
            Fingerprinter(extract_shingles, _rank_owners, schema, _BYTES_PER_WORD),
        )
    )
    return join_by_id(texts, ranked_owners).mapInArrow(
        build_batches,
        "doc_id bigint, n_shingles bigint, owners array<bigint>, bitmap binary, shingles binary",
    )


def _rank_owners(
    doc_ids: np.ndarray, counts: np.ndarray, owners: np.ndarray
) -> pa.Table:
    """Return the owners of each document's shared shingles, rarest first, with the shingle count from each onwards.

    If a shingle is the rarest one that two sets share, that count is an upper bound on their overlap.
    """
    order = np.lexsort((owners, counts, doc_ids))
    counts = counts[order]
    owners = owners[order]
    doc_ids = doc_ids[order]
    run_starts = np.flatnonzero(run_start_mask(doc_ids, owners))
    n_remaining = (
        np.searchsorted(doc_ids, doc_ids[run_starts], side="right") - run_starts
    )
    offsets = np.append(
        np.flatnonzero(run_start_mask(doc_ids[run_starts])), len(run_starts)
    ).astype(np.int32)
    return pa.table(
        {
            "doc_id": doc_ids[run_starts[offsets[:-1]]],
            "owners": pa.ListArray.from_arrays(offsets, owners[run_starts]),
            "n_onwards": pa.ListArray.from_arrays(offsets, n_remaining),
        }
    )


def _assign_size_bands(shingle_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each document to two size bands per prefix owner.

    Bands overlap by half, and half a band is wider than the maximum size ratio of two similar sets.
    """
    half_band = floor(log("n_shingles") / math.log(101 / similarity.percent))
    return (
        shingle_sets.withColumn("owner", explode(array_distinct("owners")))
        .withColumn("size_class", explode(array(half_band, half_band + 1)))
        .select(
            struct("owner", "size_class").alias("band"),
            "doc_id",
            "n_shingles",
            "bitmap",
            (1 + floor(col("n_shingles") / _SHINGLES_PER_PLACE)).alias("places"),
        )
    )


def _with_component_labels(df: DataFrame, roots: DataFrame) -> DataFrame:
    return join_by_id(df, roots.toDF("doc_id", "label")).withColumn(
        "label", coalesce("label", "doc_id")
    )


def _remaining_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles covering every pair that is not entirely within its band's largest component.

    The largest component and the remaining documents are bucketed separately. Each tile pairs a bucket of remaining
    documents with any bucket in the band.
    """
    bucket_counts = (
        members.groupBy("band", "label")
        .agg(F.sum("places").alias("places"))
        .groupBy("band")
        .agg(
            F.max(struct("places", "label"))["label"].alias("largest"),
            ceil(F.max("places") / tile_size).alias("n_inner"),
            ceil((F.sum("places") - F.max("places")) / tile_size).alias("n_outer"),
        )
    )
    in_largest = col("label") == col("largest")
    doc_hash = xxhash64("doc_id")
    n_buckets = col("n_outer") + col("n_inner")
    bucket = when(in_largest, col("n_outer") + pmod(doc_hash, "n_inner")).otherwise(
        pmod(doc_hash, "n_outer")
    )
    n_partners = when(in_largest, col("n_outer")).otherwise(n_buckets)
    return (
        join_by_key(
            members, checkpointed(bucket_counts.filter("n_outer > 0")), "band", "inner"
        )
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumn(
            "tile", least(bucket, "partner") * n_buckets + greatest(bucket, "partner")
        )
    )


def _find_similarity_edges(
    tiles: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges from ``high`` to ``low`` label that connect the similar documents within each tile."""

    def find_candidate_groups(
        doc_ids: tuple, labels: tuple, sizes: tuple, bitmaps: tuple
    ) -> Iterator[dict]:
        merged = similarity.connect(labels, sizes, bitmaps).tolist()
        for _, group in groupby(sorted(zip(merged, doc_ids, labels)), itemgetter(0)):
            _, group_ids, group_labels = zip(*group)
            if min(group_labels) < max(group_labels):
                yield {"doc_ids": group_ids, "labels": group_labels}

    def verify_candidates(
        labels: tuple, sizes: tuple, bitmaps: tuple, shingles: tuple
    ) -> Iterator[dict]:
        arrays = [np.frombuffer(packed, np.uint64) for packed in shingles]
        merged = similarity.connect(
            labels, sizes, bitmaps, lambda a, b: similarity.links(arrays[a], arrays[b])
        )
        return (
            {"high": high, "low": low}
            for high, low in set(zip(labels, merged.tolist()))
            if high > low
        )

    tile_bitmaps = tiles.select(
        to_json(struct("band", "tile")), "doc_id", "label", "n_shingles", "bitmap"
    )
    groups = _apply_per_group(
        tile_bitmaps,
        find_candidate_groups,
        "doc_ids array<bigint>, labels array<bigint>",
    ).distinct()
    candidates = groups.select(
        sha2(to_json("doc_ids"), 256).alias("group"),
        arrays_zip("doc_ids", "labels").alias("members"),
    ).select("group", inline("members").alias("doc_id", "label"))
    with_shingles = candidates.join(
        shingle_sets.filter("shingles IS NOT NULL").hint("merge"), "doc_id"
    )
    return _apply_per_group(
        with_shingles.select("group", "label", "n_shingles", "bitmap", "shingles"),
        verify_candidates,
        "high bigint, low bigint",
    )


def _apply_per_group(
    df: DataFrame, func: Callable[..., Iterator[dict]], schema: str
) -> DataFrame:
    """Group by the first column and call ``func`` with the remaining columns of each group, skipping single rows.

    Most groups are tiny, so they share Arrow batches instead of getting one each.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*(column.to_pylist() for column in batch.columns))
        )
        groups = (list(zip(*group))[1:] for _, group in groupby(records, itemgetter(0)))
        results = (
            result
            for columns in groups
            if len(columns[0]) > 1
            for result in func(*columns)
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk)) for chunk in batched(results, 1024)
        )

    keyed = df.toDF("key", *df.columns[1:])
    return (
        keyed.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(process_partition, schema)
    )
