"""Tests for overwriting, upserting, appending to and refreshing stored tables."""

from unittest.mock import Mock

import pytest

from tests.frames import (
    format_embedding_lines,
    parquet_mtimes,
    create_df,
    create_lines_df,
    explain_plan,
    collect_sorted_rows,
    format_token_lines,
)
from tests.odd_tables import day, pack_doubles
from windrow.operators.embeddings import Vocabulary
from windrow.operators.joins import lookup
from windrow.operators.windows import TokenSequence
from windrow.plans.append import AppendOnlyWindows
from windrow.plans.embedding_table import EmbeddingTable
from windrow.plans.export import export_training_lines
from windrow.plans.merge import merge_runs
from windrow.plans.refresh import RefreshableWindows
from windrow.plans.rewindow import rewindow_runs
from windrow.settings import WindowSettings
from windrow.sources.keyed import KeyedTable
from windrow.sources.tables import SCHEMAS
from windrow.sources.versions import (
    VersionedOutput,
    read_current_table,
    overwrite_table,
)

SETTINGS = WindowSettings(window_size=2, embedding_dim=1, batch_size=2)


def test_overwrite_preserves_unrelated_files_in_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    overwrite_table(spark.range(5), str(tmp_path))
    overwrite_table(spark.range(7, 9), str(tmp_path))
    assert collect_sorted_rows(read_current_table(spark, str(tmp_path))) == [(7,), (8,)]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_upserts_respect_precedence_and_trigger_compaction(spark, tmp_path):
    schema = "key int, rank int, value int"
    table = KeyedTable(spark, str(tmp_path), schema, "key", precedence=["rank"])
    rows = [(value % 4, value * 7 % 3, value) for value in range(19)]
    for row in rows:
        table.upsert(create_df(spark, [row], schema))
    assert collect_sorted_rows(table.read()) == [max(rows[key::4]) for key in range(4)]
    assert len(table.latest_note()["parts"]) == 3


def test_embedding_upsert_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    table = EmbeddingTable(spark, str(tmp_path), dim=1)
    table.create(
        create_lines_df(spark, {"a": format_embedding_lines({1: [1.0], 2: [2.0]})})
    )
    updates_df = create_lines_df(
        spark, {"a": [*format_embedding_lines({2: [5.0], 3: [3.0]}), "1\t[]"]}
    )

    def failing_publish(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "publish", failing_publish)
        table.deliver(updates_df)
    assert collect_sorted_rows(table.read()) == [(1, [1.0], "kept"), (2, [2.0], "kept")]

    table.deliver(updates_df)
    assert collect_sorted_rows(table.read()) == [
        (1, [1.0], "kept"),
        (2, [5.0], "updated"),
        (3, [3.0], "inserted"),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{table.current()}/quarantine")) == [
        ("a", 3, "number", "1\t[]")
    ]
    table.deliver(updates_df)
    assert collect_sorted_rows(table.read(), "token_id", "vec") == [
        (1, [1.0]),
        (2, [5.0]),
        (3, [3.0]),
    ]


def test_append_builds_windows_across_file_boundaries_and_skips_processed_files(
    spark, tmp_path
):
    table = AppendOnlyWindows(spark, str(tmp_path), SETTINGS)
    too_short_df = create_lines_df(spark, {"c": format_token_lines([1])})
    second_df = create_lines_df(spark, {"b": format_token_lines([2, 3])}, day(1))
    third_df = create_lines_df(spark, {"a": format_token_lines([4, 5])}, day(2))
    table.append_files(too_short_df)
    table.append_files(second_df)
    mtimes_before = parquet_mtimes(tmp_path)
    table.append_files(second_df.union(third_df))
    assert mtimes_before.items() <= parquet_mtimes(tmp_path).items()

    mtimes_before = parquet_mtimes(tmp_path)
    table.append_files(third_df)
    table.append_files(
        create_lines_df(spark, {"b": format_token_lines([2, 3])}, day(3))
    )
    assert parquet_mtimes(tmp_path) == mtimes_before
    assert collect_sorted_rows(table.read()) == [
        (0, 0, [1, 2], 3),
        (1, 0, [2, 3], 4),
        (2, 1, [3, 4], 5),
    ]
    assert (
        table.statistics().items()
        >= {"numTokens": 5, "numWindows": 3, "numBatches": 2}.items()
    )
    with pytest.raises(ValueError, match="was written with"):
        AppendOnlyWindows(spark, str(tmp_path), WindowSettings()).append_files(
            create_lines_df(spark, {"d": format_token_lines([6])})
        )


def test_redelivered_file_with_changed_content_is_appended(spark, tmp_path):
    table = AppendOnlyWindows(spark, str(tmp_path), SETTINGS)
    for ids in ([1, 2], [2, 1]):
        table.append_files(create_lines_df(spark, {"a": format_token_lines(ids)}))
    assert collect_sorted_rows(table.read()) == [(0, 0, [1, 2], 2), (1, 0, [2, 2], 1)]


@pytest.mark.parametrize("size", [1, 2, 3, 5])
def test_rewindows_contiguous_segments_of_previous_runs_to_any_size(
    cramped_spark, tmp_path, size
):
    def make_packed_windows(
        values: range, window_size: int
    ) -> list[tuple[bytes, bytes]]:
        return [
            (
                pack_doubles(values[start : start + window_size]),
                pack_doubles([values[start + window_size]]),
            )
            for start in range(len(values) - window_size)
        ]

    segments = [(range(9), 3), (range(20, 24), 3), (range(30, 37), 2)]
    old_pairs = [
        pair
        for values, old_size in segments
        for pair in make_packed_windows(values, old_size)
    ]
    records = [
        (run_id, 0, 2 * idx, *pair)
        for run_id in (1, 2)
        for idx, pair in enumerate(old_pairs)
    ]
    malformed_record = (1, 0, 3, None, pack_doubles([1]))
    pairs_df = create_df(
        cramped_spark, [*records, malformed_record] * 2, SCHEMAS["packed_pairs"]
    )
    result_df = rewindow_runs(
        pairs_df, str(tmp_path), WindowSettings(size, 1, batch_size=4), old_sizes=(2, 3)
    )
    expected_pairs = [
        pair for values, _ in segments for pair in make_packed_windows(values, size)
    ]
    version_dir = VersionedOutput(cramped_spark, str(tmp_path)).current()
    assert collect_sorted_rows(result_df) == [
        (run_id, idx, idx // 4, *pair)
        for run_id in (1, 2)
        for idx, pair in enumerate(expected_pairs)
    ]
    assert cramped_spark.read.parquet(f"{version_dir}/windows/run_id=2").count() == len(
        expected_pairs
    )
    assert collect_sorted_rows(
        cramped_spark.read.parquet(f"{version_dir}/quarantine")
    ) == [malformed_record]


def test_refresh_rewrites_only_changed_windows(spark, tmp_path):
    ids = [1] * 4500
    ids[2000] = 2
    table = RefreshableWindows(spark, str(tmp_path), SETTINGS)
    vocabulary = Vocabulary.from_lines(
        create_lines_df(spark, {"a": format_embedding_lines({1: [1.0]})}), dim=1
    )
    table.build(
        TokenSequence.from_lines(
            create_lines_df(spark, {"a": format_token_lines(ids)})
        ),
        vocabulary,
    )
    updates_df = create_lines_df(
        spark, {"a": format_embedding_lines({1: [1.0], 2: [7.0]})}
    )

    changed = [
        (1998, 1, [1.0, 1.0], [7.0]),
        (1999, 1, [1.0, 7.0], [1.0]),
        (2000, 1, [7.0, 1.0], [1.0]),
    ]
    unchanged = [
        (index, 0, [1.0, 1.0], [1.0])
        for index in range(4498)
        if not 1998 <= index <= 2000
    ]
    assert collect_sorted_rows(table.refresh(updates_df)) == changed
    assert collect_sorted_rows(table.refresh(updates_df)) == []
    assert collect_sorted_rows(table.read()) == sorted(changed + unchanged)


def make_refreshable_windows(spark, table_dir, tokens) -> RefreshableWindows:
    """Build a window table from (position, token ID) pairs. Only ID 1 has an embedding."""
    table = RefreshableWindows(spark, str(table_dir), SETTINGS)
    sequence = TokenSequence(
        create_df(spark, tokens, "pos bigint, token_id bigint"),
        tokens[0][0],
        tokens[-1][0] + 1,
    )
    table.build(
        sequence,
        Vocabulary.from_lines(
            create_lines_df(spark, {"a": format_embedding_lines({1: [1.0]})}), dim=1
        ),
    )
    return table


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
@pytest.mark.parametrize(
    ("last_use", "n_searches"),
    [(20_000, 0), (10_000, 1)],
    ids=["throughout", "in one half"],
)
def test_refresh_looks_up_tokens_at_most_once_and_only_if_it_prunes_rows(
    request, tmp_path, monkeypatch, session, last_use, n_searches
):
    spark = request.getfixturevalue(session)
    changed_positions = range(50, last_use, 100)
    table = make_refreshable_windows(
        spark,
        tmp_path,
        [(pos, 2 if pos in changed_positions else 1) for pos in range(20_000)],
    )
    monkeypatch.setattr(
        "windrow.plans.refresh.lookup", lookup_spy := Mock(wraps=lookup)
    )
    monkeypatch.setattr(table, "upsert", upsert_spy := Mock(wraps=table.upsert))
    changed_df = table.refresh(
        create_lines_df(spark, {"a": format_embedding_lines({2: [7.0]})})
    )
    assert collect_sorted_rows(changed_df, "window_idx") == [
        (pos - offset,) for pos in changed_positions for offset in (2, 1, 0)
    ]
    assert lookup_spy.call_count == n_searches
    assert (
        explain_plan(upsert_spy.call_args.args[0]).count(
            "ReadSchema: struct<pos:bigint,token_id:bigint>"
        )
        == 1
    )
    assert len(table.latest_note()["probes"]) <= 32


@pytest.mark.parametrize("changed_id", [2, 3], ids=["frequent", "rare"])
def test_refresh_handles_gaps_duplicates_and_null_ids(spark, tmp_path, changed_id):
    ids = {
        pos: [1, 2, None, 1, 1][pos % 5] for pos in range(300, 2000) if pos != 900
    } | {902: 3}
    table = make_refreshable_windows(
        spark, tmp_path, [(300, ids[300]), (1400, ids[1400]), *ids.items()]
    )
    stored_windows = {
        start: [ids[start + offset] for offset in range(3)]
        for (start,) in collect_sorted_rows(table.read(), "window_idx")
    }
    expected = []
    for start, window in stored_windows.items():
        values = [{1: 1.0, changed_id: 7.0}.get(token_id, 0.0) for token_id in window]
        expected += [(start, window.count(changed_id), values[:2], values[2:])] * (
            changed_id in window
        )

    # The null and empty lines are synthetic edge cases.
    updates_df = create_lines_df(
        spark, {"a": [None, "", f"{changed_id}\t[5]", f"{changed_id}\t[7]"]}
    )
    assert collect_sorted_rows(table.refresh(updates_df)) == expected
    assert collect_sorted_rows(table.refresh(updates_df)) == []
