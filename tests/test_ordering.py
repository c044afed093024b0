"""Tests for row numbering, the ordered train/validation split, and skewed lookup joins."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.frames import create_df, explain_plan, collect_sorted_rows
from windrow.operators.joins import lookup
from windrow.operators.ordering import FILE_ORDER, RowOrder, number_by_sorting
from windrow.operators.split import OrderedSplit
from windrow.settings import BROADCAST_BYTES_OPTION

LINE_KEYS = sorted(
    (path, line_no)
    for path, line_numbers in {
        "a": range(-70, 900, 3),
        "B": [-(2**63), 63, 64, 2**63 - 1],
        "a/b": [5],
    }.items()
    for line_no in line_numbers
)


@pytest.fixture(scope="module")
def places(cramped_spark):
    return create_df(
        cramped_spark,
        random.Random(0).sample(LINE_KEYS, len(LINE_KEYS)),
        "file_path string, line_no bigint",
    )


def test_positions_follow_key_order_and_ignore_duplicates(places):
    order = RowOrder(places.union(places), FILE_ORDER)
    assert order.total == len(LINE_KEYS)
    assert collect_sorted_rows(order.number(places, "pos")) == [
        (pos, *key) for pos, key in enumerate(LINE_KEYS)
    ]


def test_key_predicate_selects_rows_before_position(places):
    order = RowOrder(places, FILE_ORDER)
    for position in (0, 1, 3, 4, 200, len(LINE_KEYS) - 1, len(LINE_KEYS)):
        assert (
            collect_sorted_rows(places.filter(order.before(position)))
            == LINE_KEYS[:position]
        )


@pytest.mark.parametrize(
    ("starts", "overlap"), [([0], 0), ([0, 2, 4, 70, 328], 2), ([3, 100, 101], 0)]
)
def test_range_partitioning_numbers_rows_in_overlapping_partitions(
    places, starts, overlap
):
    order = RowOrder(places, FILE_ORDER)
    partitioned_df = order.deal(
        places.filter(~order.before(starts[0])), "pos", starts, overlap, n_tasks=2
    )
    bounds = enumerate(zip(starts, [*starts[1:], len(LINE_KEYS)]))
    ranges = [
        (part_no, range(start, min(end + overlap, len(LINE_KEYS))))
        for part_no, (start, end) in bounds
    ]
    assert collect_sorted_rows(partitioned_df) == sorted(
        (pos, *LINE_KEYS[pos], part_no)
        for part_no, positions in ranges
        for pos in positions
    )


def test_number_by_sorting_accepts_any_key_type(places):
    numbered_df, total = number_by_sorting(places, ["line_no", "file_path"], "pos")
    expected = sorted(LINE_KEYS, key=lambda key: key[::-1])
    assert total == len(LINE_KEYS)
    assert collect_sorted_rows(numbered_df) == [
        (pos, *key) for pos, key in enumerate(expected)
    ]


@pytest.mark.parametrize(
    ("n_rows", "n_train"), [(0, 0), (1, 0), (4, 3), (5, 4), (10, 8)]
)
def test_split_assigns_first_80_percent_to_training(spark, n_rows, n_train):
    split = OrderedSplit(spark.range(n_rows), ["id"])
    expected = [
        (index, "train" if index < n_train else "valid") for index in range(n_rows)
    ]
    assert collect_sorted_rows(split.labelled()) == expected
    assert collect_sorted_rows(split.numbered(), "row_idx", "split_name") == expected


def test_lookup_spreads_hot_key_across_partitions_without_changing_result(
    cramped_spark,
):
    skewed_df = cramped_spark.range(12_000).selectExpr(
        "if(id % 4 = 0, id % 50, 7) AS key", "id"
    )
    lookup_df = cramped_spark.range(30).selectExpr("id AS key", "-id AS value")
    joined_df = lookup(skewed_df, lookup_df, "key", size_bytes=1000)
    hot_rows_per_task = (
        joined_df.withColumn("task", spark_partition_id())
        .filter("key = 7")
        .groupBy("task")
        .count()
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert max(count for _, count in hot_rows_per_task.collect()) < 6000


@pytest.mark.parametrize("beyond_a_gap", [[], [("b", 2001)]])
def test_numbering_gapless_files_avoids_sort_merge_join_above_broadcast_limit(
    spark, beyond_a_gap
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_OPTION, "2000")
    files = {
        "a": range(-70, 900),
        "b": range(63, 2000),
        "c": [2**63 - 1],
        "d": [-(2**63)],
    }
    keys = sorted(
        [
            (path, line_no)
            for path, line_numbers in files.items()
            for line_no in line_numbers
        ]
        + beyond_a_gap
    )
    lines_df = create_df(session, keys[::-1], "file_path string, line_no bigint")
    order = RowOrder(lines_df, FILE_ORDER)
    numbered_df = order.number(lines_df, "pos")
    assert order.size_bytes > 2000
    assert ("SortMergeJoin" in explain_plan(numbered_df)) == bool(beyond_a_gap)
    assert collect_sorted_rows(numbered_df) == [
        (pos, *key) for pos, key in enumerate(keys)
    ]
