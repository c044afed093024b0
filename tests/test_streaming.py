"""Tests for streaming jobs with late data, failures and restarts."""

import random
from array import array
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.frames import (
    format_embedding_lines,
    create_lines_df,
    collect_sorted_rows,
    format_token_lines,
)
from tests.odd_tables import arrow_table, day, example_line, make_line_rows
from windrow.functions.network import Network, NetworkShape
from windrow.operators.embeddings import Vocabulary
from windrow.plans.append import AppendOnlyWindows
from windrow.settings import TrainingSettings, WindowSettings
from windrow.sources.tables import LINES_SCHEMA, SCHEMAS
from windrow.sources.versions import VersionedOutput
from windrow.sources.workspace import checkpointed
from windrow.streaming import ingest, monitors, windows
from windrow.streaming.online import OnlineTraining
from windrow.streaming.runtime import (
    run_available_now,
    read_parquet_stream,
    create_streaming_session,
    write_micro_batches,
)

parametrize_before_and_after_publish = pytest.mark.parametrize(
    "after_publishing", [False, True]
)


class StreamFeeder:
    """Feeds test rows to a Parquet streaming source, one micro-batch at a time."""

    def __init__(self, spark, base_dir: Path, schema: str) -> None:
        self.output = str(base_dir / "output")
        self._inbox = base_dir / "inbox"
        self._columns = schema
        self._inbox.mkdir(parents=True)
        self.stream = read_parquet_stream(
            create_streaming_session(spark, expected_rows=100), str(self._inbox), schema
        )

    def send(self, rows, job) -> None:
        pq.write_table(
            arrow_table(rows, self._columns),
            self._inbox / f"{len(list(self._inbox.iterdir()))}.parquet",
        )
        run_available_now(job)

    def send_with_failure(self, rows, job, after_publishing: bool) -> None:
        """Send rows, inject a failure before Spark commits the micro-batch, then restart the job."""
        original_publish = VersionedOutput.publish

        def failing_publish(output: VersionedOutput, *args) -> None:
            if output.root != self.output or after_publishing:
                original_publish(output, *args)
            if output.root == self.output:
                raise InterruptedError

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(VersionedOutput, "publish", failing_publish)
            self.send(rows, job)
        run_available_now(job)


@parametrize_before_and_after_publish
def test_token_stream_writes_windows_exactly_once(spark, tmp_path, after_publishing):
    feeder = StreamFeeder(spark, tmp_path, LINES_SCHEMA)
    table = AppendOnlyWindows(
        spark, feeder.output, WindowSettings(window_size=2, batch_size=2)
    )
    job = windows.extend_windows(feeder.stream, table)
    feeder.send(make_line_rows({"b": format_token_lines([1, 2, 3])}), job)
    assert table.statistics()["numWindows"] == 1
    feeder.send_with_failure(
        make_line_rows({"a": ["header", *format_token_lines([4, 5])]}, day(1)),
        job,
        after_publishing,
    )
    assert collect_sorted_rows(table.read()) == [
        (0, 0, [1, 2], 3),
        (1, 0, [2, 3], 4),
        (2, 1, [3, 4], 5),
    ]
    assert collect_sorted_rows(table.read_all("quarantine", "line_text string")) == [
        ("header",)
    ]
    assert table.statistics()["numWindows"] == 3


@parametrize_before_and_after_publish
def test_late_token_emits_each_completed_window_once(spark, tmp_path, after_publishing):
    def make_tokens(*positions):
        return [(1, pos, pos, None, day(0)) for pos in positions]

    def read_window_starts():
        return [
            start
            for (start,) in collect_sorted_rows(
                windows.read_document_windows(spark, feeder.output), "start_pos"
            )
        ]

    feeder = StreamFeeder(spark, tmp_path, SCHEMAS["sequence_tokens"])
    job = windows.write_document_windows(feeder.stream, feeder.output, size=2)
    feeder.send(make_tokens(1002, 997, 998, 999, 1001), job)
    assert read_window_starts() == [997]
    feeder.send_with_failure(make_tokens(1000, 1000, 998), job, after_publishing)
    assert read_window_starts() == [997, 998, 999, 1000]
    feeder.send(make_tokens(1000, 1003), job)
    assert read_window_starts() == [997, 998, 999, 1000, 1001]


def make_iteration_logs(*iterations: int) -> list[tuple]:
    """Return log rows for a single run, where iteration n arrives on day n."""
    return [
        (1, n, f"Iteration {n} completed in epoch 0 with score: {n}.5", day(n))
        for n in iterations
    ]


@parametrize_before_and_after_publish
def test_run_progress_deduplicates_and_does_not_regress_on_late_lines(
    spark, tmp_path, after_publishing
):
    feeder = StreamFeeder(spark, tmp_path, SCHEMAS["training_log_lines"])
    job = monitors.track_run_progress(feeder.stream, feeder.output)
    feeder.send_with_failure(make_iteration_logs(2, 3, 3), job, after_publishing)
    feeder.send(make_iteration_logs(1, 2), job)
    assert collect_sorted_rows(
        monitors.run_progress_table(spark, feeder.output).read()
    ) == [(1, 3, 3, 3, 0, 3.5, 1.5)]


def test_long_document_state_holds_only_masks_and_edge_tokens_after_replay(
    spark, tmp_path
):
    def read_state() -> list[tuple]:
        state_df = feeder.stream.sparkSession.read.format("statestore").load(
            f"{feeder.output}/_stream"
        )
        return collect_sorted_rows(
            state_df,
            "key._stretch",
            "value.groupState.mask",
            "value.groupState.edge_tokens",
        )

    feeder = StreamFeeder(spark, tmp_path, SCHEMAS["sequence_tokens"])
    job = windows.write_document_windows(feeder.stream, feeder.output, size=4)
    document = [(1, pos, pos, None, day(0)) for pos in range(100, 20_100)]
    feeder.send(document, job)
    state_before_replay = read_state()
    feeder.send(document, job)
    _, masks, edge_tokens = zip(*state_before_replay)
    assert read_state() == state_before_replay
    assert sum(map(len, masks)) < len(document) / 8
    assert array("q", b"".join(edge_tokens)).tolist() == [
        *range(100, 104),
        *range(20_096, 20_100),
    ]
    assert windows.read_document_windows(spark, feeder.output).count() == 19_996


def test_short_documents_share_state_key_and_long_document_uses_one_per_segment(
    spark, tmp_path
):
    def count_state_keys() -> int:
        return (
            feeder.stream.sparkSession.read.format("statestore")
            .load(f"{feeder.output}/_stream")
            .count()
        )

    feeder = StreamFeeder(spark, tmp_path, SCHEMAS["sequence_tokens"])
    job = windows.write_document_windows(feeder.stream, feeder.output, size=4)
    feeder.send(
        [
            (seq_id, pos, pos, None, day(0))
            for seq_id in range(256)
            for pos in range(10)
        ],
        job,
    )
    assert count_state_keys() == 1
    feeder.send([(7, pos, pos, None, day(0)) for pos in range(5 * 1024)], job)
    assert count_state_keys() == 1 + 5


@pytest.mark.parametrize("size", [1, 4, 300])
def test_document_windows_handle_gaps_nulls_duplicates_and_int64_limits(
    cramped_spark, tmp_path, size
):
    rng = random.Random(size)
    int64_min = -(2**63)
    int64_max = 2**63 - 1
    documents = {
        0: range(2500),
        1: range(size),
        255: range(-1500, 400),
        256: range(1, size + 2),
        int64_min: range(int64_max - 1100, int64_max + 1),
        int64_max: range(int64_min, int64_min + 1100),
    }
    keys = [
        (seq_id, pos) for seq_id, positions in documents.items() for pos in positions
    ]
    tokens = {
        key: rng.randint(int64_min, int64_max) for key in keys if key != (0, 1700)
    } | {(255, -700): None}
    rows = [(*key, token_id, None, day(0)) for key, token_id in tokens.items()]
    rows += rng.sample(rows, 500)
    rng.shuffle(rows)

    feeder = StreamFeeder(cramped_spark, tmp_path, SCHEMAS["sequence_tokens"])
    for batch in (rows[:4000], [], rows[4000:-20], rows[-20:]):
        feeder.send(
            batch, windows.write_document_windows(feeder.stream, feeder.output, size)
        )
    candidate_windows = {
        (seq_id, pos): [
            tokens.get((seq_id, pos + offset)) for offset in range(size + 1)
        ]
        for seq_id, pos in keys
    }
    expected = [
        (*key, ids[:-1], ids[-1])
        for key, ids in candidate_windows.items()
        if None not in ids
    ]
    assert collect_sorted_rows(
        windows.read_document_windows(cramped_spark, feeder.output)
    ) == sorted(expected)


@pytest.mark.parametrize("place", [(None, 0), (1, None)])
def test_stream_fails_on_null_document_id_or_position(spark, tmp_path, place):
    feeder = StreamFeeder(spark, tmp_path, SCHEMAS["sequence_tokens"])
    with pytest.raises(StreamingQueryException):
        feeder.send(
            [(*place, 5, None, day(0))],
            windows.write_document_windows(feeder.stream, feeder.output, size=4),
        )


def test_document_windows_reject_incompatible_state_layout(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, SCHEMAS["sequence_tokens"])
    output = VersionedOutput(spark, feeder.output)
    output.publish_with_note(output.draft(), {"increment": 0})
    with pytest.raises(ValueError, match="another layout"):
        windows.write_document_windows(feeder.stream, feeder.output, size=4)


@parametrize_before_and_after_publish
def test_unknown_rate_recovers_from_failure_and_deduplicates(
    cramped_spark, tmp_path, after_publishing
):
    feeder = StreamFeeder(cramped_spark, tmp_path, SCHEMAS["sequence_tokens"])
    vocabulary = Vocabulary.from_lines(
        create_lines_df(cramped_spark, {"a": format_embedding_lines({1: [0.5]})}), dim=1
    )
    job = monitors.track_unknown_rate(feeder.stream, vocabulary, feeder.output)
    feeder.send([(1, 0, 1, day(0), day(0)), (1, 1, 9, day(1), day(1))], job)
    feeder.send_with_failure(
        [(1, 1, 9, day(1), day(1)), (65, 0, 9, day(0), day(5))], job, after_publishing
    )
    feeder.send([(65, 0, 9, day(0), day(5))], job)
    hourly_df = monitors.unknown_rate_table(cramped_spark, feeder.output).read()
    assert [row[1:] for row in collect_sorted_rows(hourly_df)] == [
        (2, 1, 0.5),
        (1, 1, 1.0),
    ]


@parametrize_before_and_after_publish
def test_hourly_loss_recovers_from_failure(spark, tmp_path, after_publishing):
    feeder = StreamFeeder(spark, tmp_path, LINES_SCHEMA)
    job = monitors.track_hourly_loss(
        feeder.stream, Network(NetworkShape(1, 1, 1), np.zeros(4)), feeder.output
    )
    feeder.send(make_line_rows({"a": ["0,1"]}), job)
    feeder.send_with_failure(
        make_line_rows({"b": ["0,3"]}) + make_line_rows({"c": ["0,2"]}, day(1)),
        job,
        after_publishing,
    )
    feeder.send(make_line_rows({"d": ["0,4"]}, day(1)), job)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            monitors.hourly_loss_table(spark, feeder.output).read()
        )
    ] == [(2, 5.0), (2, 10.0)]


def test_ingest_ignores_partial_output_of_failed_micro_batch(spark, tmp_path):
    failure_marker = tmp_path / "fault"

    def fail_once(batches):
        for batch in batches:
            yield batch
            if "b" in batch["file_path"].to_pylist() and not failure_marker.exists():
                failure_marker.touch()
                raise InterruptedError

    feeder = StreamFeeder(spark, tmp_path, LINES_SCHEMA)
    job = ingest.ingest_examples(
        feeder.stream.mapInArrow(fail_once, LINES_SCHEMA), feeder.output, input_size=1
    )
    feeder.send(make_line_rows({"a": ["1,2"]}), job)
    with pytest.raises(StreamingQueryException):
        feeder.send(make_line_rows({"b": ["3,4", "x"]}), job)
    run_available_now(job)
    assert collect_sorted_rows(
        ingest.read_examples(spark, feeder.output), "target_value"
    ) == [(2,), (4,)]
    assert ingest.read_rejected_lines(spark, feeder.output).count() == 1


def test_checkpoint_files_are_deleted_after_each_micro_batch(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, LINES_SCHEMA)
    checkpoint_files = []

    def process_batch(batch_df, batch_id: int) -> None:
        checkpoint_files.extend(
            Path(urlparse(uri).path) for uri in checkpointed(batch_df).inputFiles()
        )
        assert [file.exists() for file in checkpoint_files] == [False] * batch_id + [
            True
        ]

    job = write_micro_batches(
        feeder.stream, VersionedOutput(spark, feeder.output), process_batch
    )
    for _ in range(10):
        feeder.send(make_line_rows({"a": ["x"]}), job)
    assert [file.exists() for file in checkpoint_files] == [False] * 10


def test_streaming_session_inherits_parent_conf_without_modifying_it(cramped_spark):
    parent_conf = cramped_spark.conf.getAll
    streaming_conf = create_streaming_session(
        cramped_spark, expected_rows=4000
    ).conf.getAll
    assert cramped_spark.conf.getAll == parent_conf
    assert (
        streaming_conf.items()
        >= (parent_conf | {"spark.sql.shuffle.partitions": "10"}).items()
    )
    assert (
        streaming_conf[
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
        ]
        == "true"
    )


def test_late_update_file_does_not_overwrite_newer_vector(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, LINES_SCHEMA)
    initial_lines_df = create_lines_df(
        spark, {"z": format_embedding_lines({1: [0.5], 2: [0.5], 3: [0.5]})}
    )
    job = ingest.upsert_embedding_updates(
        feeder.stream, initial_lines_df, feeder.output, dim=1
    )
    feeder.send(make_line_rows({"day2": format_embedding_lines({1: [2.0]})}), job)
    restarted_job = ingest.upsert_embedding_updates(
        feeder.stream, initial_lines_df, feeder.output, dim=1
    )
    late_rows = make_line_rows(
        {"day1": [*format_embedding_lines({1: [1.0], 2: [1.0]}), "3\t[]"]}, day(1)
    )
    feeder.send_with_failure(late_rows, restarted_job, after_publishing=False)
    table = ingest.live_embeddings_table(spark, feeder.output)
    assert collect_sorted_rows(table.read()) == [
        (1, [2.0], "day2", 1),
        (2, [1.0], "day1", 2),
        (3, [0.5], None, None),
    ]
    assert collect_sorted_rows(table.read_all("quarantine", "line_text string")) == [
        ("3\t[]",)
    ]


def test_every_visible_training_line_is_ingested_or_quarantined(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, LINES_SCHEMA)
    job = ingest.ingest_examples(feeder.stream, feeder.output, input_size=1)
    feeder.send(make_line_rows({"a": ["x,y", "1,2"], "_b": ["3,4"]}), job)
    feeder.send(make_line_rows({"c": ["5,6", "7,8,9"]}), job)
    assert collect_sorted_rows(
        ingest.read_examples(spark, feeder.output), "features", "target_value"
    ) == [([1], 2), ([5], 6)]
    rejected_df = ingest.read_rejected_lines(spark, feeder.output)
    assert collect_sorted_rows(rejected_df) == [
        ("a", 1, "not_numeric", "x,y"),
        ("c", 2, "unfit", "7,8,9"),
    ]


def test_online_training_uses_each_row_once_without_same_day_leakage(spark, tmp_path):
    def make_examples(name: str, day_no: int, changed_day: int | None):
        lines = [
            example_line(random.Random(f"{name}{idx}"), n_features=2)
            for idx in range(5)
        ]
        relabelled_lines = [f"{line.rsplit(',', 1)[0]},99" for line in lines]
        return make_line_rows(
            {name: relabelled_lines if day_no == changed_day else lines}, day(day_no)
        )

    def train_and_predict(changed_day: int | None) -> dict[str, list]:
        feeder = StreamFeeder(spark, tmp_path / str(changed_day), LINES_SCHEMA)
        initial_network = Network.random(NetworkShape(2, 4, 1), seed=0)
        training = OnlineTraining(
            spark, feeder.output, initial_network, TrainingSettings(rows_per_update=1)
        )
        job = training.follow(feeder.stream)
        feeder.send(
            make_examples("first", 0, changed_day)
            + make_examples("morning", 2, changed_day),
            job,
        )
        second_batch = make_examples("evening", 2, changed_day) + make_examples(
            "next", 3, changed_day
        )
        feeder.send_with_failure(
            second_batch, job, after_publishing=changed_day is None
        )
        feeder.send(make_examples("late", 1, changed_day), job)
        training.finish()
        assert training.learner().step == 25
        return {
            (name, line_no): value
            for name, line_no, _, _, value in collect_sorted_rows(
                training.predictions()
            )
        }

    original = train_and_predict(None)
    changed = train_and_predict(2)
    assert len(original) == 25
    assert {
        name
        for name, line_no in original
        if original[name, line_no] != changed[name, line_no]
    } == {"next"}
