"""Test sliding windows of various sizes across chunk and partition boundaries."""

import random
import re

import pytest

from tests.frames import (
    format_embedding_lines,
    create_df,
    create_lines_df,
    collect_sorted_rows,
    format_token_lines,
)
from windrow.operators.embeddings import Vocabulary
from windrow.operators.ordering import FILE_ORDER, RowOrder
from windrow.operators.parsing import parse_tokens
from windrow.operators.windows import (
    TokenSequence,
    count_document_windows,
    document_windows,
    sliding_windows,
)
from windrow.settings import WindowSettings

IDS = random.Random(0).choices(range(6), k=3100)


def make_token_sequence(spark, token_ids):
    return TokenSequence(
        create_df(spark, enumerate(token_ids), "pos bigint, token_id bigint"),
        0,
        len(token_ids),
    )


@pytest.mark.parametrize(("n_tokens", "n_windows"), [(2, 0), (3, 0), (4, 1), (5, 2)])
def test_window_requires_full_context_and_target(spark, n_tokens, n_windows):
    assert (
        sliding_windows(
            make_token_sequence(spark, IDS[:n_tokens]), WindowSettings(window_size=3)
        ).count()
        == n_windows
    )


@pytest.mark.parametrize(
    ("size", "batch_size"), [(1, 1), (3, 2), (7, 1500), (300, 333)]
)
def test_windows_match_sequence_slices(spark, size, batch_size):
    embeddings = {1: [0.5, 1.0], 2: [-2.0, 0.25], 4: [3.0, 0.0]}
    vocabulary = Vocabulary.from_lines(
        create_lines_df(spark, {"a": format_embedding_lines(embeddings)}), dim=2
    )
    values = [
        value for token_id in IDS for value in embeddings.get(token_id, [0.0, 0.0])
    ]
    windows_df = sliding_windows(
        make_token_sequence(spark, IDS), WindowSettings(size, 2, batch_size), vocabulary
    )

    rows = sorted(windows_df.collect())
    assert [row.window_idx for row in rows] == list(range(len(IDS) - size))
    for start, row in enumerate(rows):
        end = start + size
        assert (row.batch_no, row.context_ids, row.target_id) == (
            start // batch_size,
            IDS[start:end],
            IDS[end],
        )
        assert (row.features, row.target_vec) == (
            values[2 * start : 2 * end],
            values[2 * end : 2 * end + 2],
        )
        assert row.is_known == [
            token_id in embeddings for token_id in IDS[start : end + 1]
        ]
    assert len({(row.batch_no, row.part_no) for row in rows}) == rows[-1].batch_no + 1


def test_adjacent_ranges_have_no_overlaps_or_gaps(spark):
    tokens_df = parse_tokens(
        create_lines_df(
            spark,
            {"a": format_token_lines(IDS[:1001]), "b": format_token_lines(IDS[1001:])},
        )
    )
    order = RowOrder(tokens_df, FILE_ORDER)
    actual = []
    for start, end in [(0, 999), (999, 2000), (2000, 9000), (9000, 9500)]:
        subsequence = TokenSequence.from_order(tokens_df, order, start, end + 4)
        actual += collect_sorted_rows(
            sliding_windows(subsequence, WindowSettings()), "window_idx", "target_id"
        )
    assert actual == list(enumerate(IDS[4:]))


def test_windows_do_not_span_gaps_nulls_or_document_boundaries(spark):
    documents = {
        1: {998: 1, 999: 2, 1000: 3, 1001: None, 1002: 5, 1003: 6},
        2: {1004: 7, 1005: 8, 1007: 9},
    }
    rows = [
        (seq_id, pos, token_id)
        for seq_id, tokens in documents.items()
        for pos, token_id in tokens.items()
    ]
    tokens_df = create_df(spark, rows * 2, "seq_id bigint, pos bigint, token_id bigint")
    assert collect_sorted_rows(document_windows(tokens_df, size=2)) == [
        (1, 998, [1, 2], 3)
    ]
    assert collect_sorted_rows(count_document_windows(tokens_df, size=2)) == [
        (1, 5, 1, 1),
        (2, 3, 1, 0),
    ]
    with pytest.raises(ValueError, match="window_size"):
        document_windows(tokens_df, size=0)
