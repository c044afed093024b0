"""Test that packing places every token exactly once, without gaps, in a near-minimal number of sequences."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, sample_dir, sample_texts
from tests.llm.test_tokens import pack_ids, reference_token_ids
from windrow.llm import defaults, queries
from windrow.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_chunks,
    tokenize_into_chunks,
)
from windrow.llm.tokens import vocabulary_file

TOKENIZER_FILE = "word_bpe_49k.json"


def reference_chunks(rows, capacity: int) -> list[tuple]:
    encoded = [
        (doc_id, reference_token_ids(text or "", TOKENIZER_FILE, 1))
        for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            start // capacity,
            start,
            len(ids[start : start + capacity]),
            pack_ids(ids[start : start + capacity]),
        )
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    ]


def validated_sequence_lengths(packed_rows, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous and within capacity, then return the sequence lengths."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_best_fit_picks_fullest_bin_with_enough_capacity():
    bin_ids, offsets = best_fit_decreasing(np.array([2, 6, 8, 3, 10]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([2, 1, 2, 1, 4], [8, 0, 0, 6, 0])
    with pytest.raises(ValueError, match="from 1 to 10"):
        best_fit_decreasing(np.array([11]), 10)


def test_every_chunk_is_packed_at_its_assigned_offset(cramped_spark):
    rng = random.Random(9)
    texts = [prose(rng, rng.randint(0, 60)) for _ in range(300)] + [
        "a " * 63,
        "a " * 64,
        prose(rng, 10_000),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    chunks_df = tokenize_into_chunks(
        documents(cramped_spark, rows), vocabulary_file(TOKENIZER_FILE), 64, end_id=1
    )
    packed_df = pack_chunks(chunks_df, 64, group_rows=50)
    packed_rows = packed_df.collect()
    validated_sequence_lengths(packed_rows, 64)
    assert Counter(row[:5] for row in packed_rows) == Counter(
        reference_chunks(rows, 64)
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_repacking_reclaims_capacity_wasted_by_small_groups(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id AS node", "1 + pmod(hash(id), 300) AS length", "7 AS offset"
    )

    def count_sequences(min_fill: float) -> int:
        return len(
            validated_sequence_lengths(
                pack_chunks(chunks_df, 1000, min_fill, group_rows=100).collect(), 1000
            )
        )

    lower_bound = chunks_df.selectExpr("sum(length) / 1000").first()[0]
    assert count_sequences(0.98) < 1.01 * lower_bound < count_sequences(0.0)


def test_packing_terminates_when_chunks_cannot_be_merged(spark):
    packed_df = pack_chunks(
        spark.range(500).selectExpr("6 AS length"), 10, group_rows=20
    )
    assert validated_sequence_lengths(packed_df.collect(), 10) == [6] * 500


@pytest.mark.parametrize(
    "session, length, group_rows", [("spark", 100, 130), ("cramped_spark", 1000, 12)]
)
def test_merges_partial_bins_when_no_bin_reaches_min_fill(
    request, session, length, group_rows
):
    chunks_df = (
        request.getfixturevalue(session)
        .range(2000)
        .selectExpr("id", f"{length} AS length")
    )
    packed_rows = pack_chunks(chunks_df, 4096, group_rows=group_rows).collect()
    assert sorted(row.id for row in packed_rows) == list(range(2000))
    assert sum(sorted(validated_sequence_lengths(packed_rows, 4096))[:2]) > 4096


def test_empty_input_returns_no_rows(spark):
    assert defaults.packing_plan(documents(spark, [])).count() == 0


def test_query_matches_reference_on_sample_data(spark):
    packed_rows = queries.packed_sequences(spark, sample_dir()).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(sample_texts(spark).items(), 4096)
    ]
    lengths = validated_sequence_lengths(packed_rows, 4096)
    assert sorted(row[:5] for row in packed_rows) == expected
    assert len(lengths) <= 1.01 * sum(lengths) / 4096 + 1
