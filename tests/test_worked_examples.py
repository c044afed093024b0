"""Test report queries against hand-computed results on small tables. All rows, even malformed ones, are synthetic."""

import math
from datetime import datetime

import pytest

from tests.comparison import is_close
from tests.frames import format_embedding_lines, format_token_lines
from tests.odd_tables import day, make_line_rows, pack_doubles, write_tables
from windrow.queries import inputs, runs, scoring, streams, windows


def make_example_line(first_feature: float, target: float) -> str:
    return f"{first_feature},{'0,' * 49}{target}"


def vectors(*first_values: float) -> bytes:
    return pack_doubles(value for first in first_values for value in (first, 0, 0, 0))


def statistics(
    run_id: int, n_tokens: int, n_windows: int, n_batches: int
) -> list[tuple]:
    lines = [
        "numWindows: 99",
        "numEmbeddings: 3",
        f"numTokens: {n_tokens}",
        f"numWindows: {n_windows}",
    ]
    lines += [
        "windowSize: 4",
        "embeddingDim: 4",
        f"numBatches: {n_batches}",
        "numTokens: x",
    ]
    return [(run_id, line_no, line) for line_no, line in enumerate(lines)]


def make_iteration_log(line_no: int, iteration: int, score: str) -> tuple:
    return (
        1,
        line_no,
        f"Iteration {iteration} completed in epoch 0 with score: {score}",
        day(0),
    )


# The embeddings of tokens 1, 2 and 3 are the token ID followed by zeros. Token 4 is unused and token 9 has no
# embedding. Each network's first output is a multiple of max(0, first input); any other outputs are zero.
TABLES = {
    "token_lines": make_line_rows(
        {
            "a": ["header", *format_token_lines([1, 2, 3])],
            "b": format_token_lines([1, 3, 9, 1]),
        }
    ),
    "embedding_lines": make_line_rows(
        {
            "e": [
                "1\t[7, 7, 7, 7]",
                *format_embedding_lines({n: [n, 0, 0, 0] for n in (1, 2, 3, 4)}),
            ]
        }
    ),
    "training_lines": [
        *make_line_rows(
            {
                "a": [
                    make_example_line(1, 2),
                    "x,y",
                    make_example_line(2, 0),
                    make_example_line(-1, 3),
                ]
            },
            day(0.01),
        ),
        *make_line_rows(
            {
                "b": [make_example_line(3, 3), "1,2,3", make_example_line(4, 8)],
                "c": [""],
            },
            day(1),
        ),
    ],
    "sequence_tokens": [
        (5, pos, token_id, emitted_at, day(3 - pos / 4))
        for pos, token_id, emitted_at in [
            *[
                (0, 3, day(0)),
                (1, 1, day(0.01)),
                (2, 9, day(0.02)),
                (2, 9, day(0.02)),
                (3, 1, day(0.03)),
            ],
            *[(4, 2, None), (5, 9, day(1)), (6, 2, day(1)), (7, None, day(1))],
        ]
    ],
    "packed_pairs": [
        *[(1, 0, 0, vectors(1, 0, 0, 0), vectors(3))] * 2,
        (1, 0, 1, vectors(2, 0, 0, 0), vectors(2)),
        (2, 2, 0, vectors(1, 0, 0), vectors(1)),
        (3, 1, 0, vectors(0, 0, 0, 0), vectors(4)),
        (3, 1, 1, vectors(math.nan, 0, 0, 0), vectors(1)),
        (5, 0, 0, None, vectors(1)),
    ],
    "run_stats_lines": [
        line
        for run in [(1, 6, 2, 1), (3, 9, 5, 4), (4, 9, 1, 0), (5, 5, 1, 1)]
        for line in statistics(*run)
    ],
    "training_log_lines": [
        make_iteration_log(*line)
        for line in [
            (1, 0, "1"),
            (2, 9, "3"),
            (2, 9, "3"),
            (3, 9, "NaN"),
            (4, 10, "NaN"),
        ]
    ],
    "model_weights": [
        (name, layer, 0, 0, weight)
        for name, factor in (
            ("rows_main", 1.0),
            ("rows_small", 2.0),
            ("windows_main", 1.0),
        )
        for layer, weight in ((1, 1.0), (2, factor))
    ],
    "events": [
        (9 - n, datetime(2024, 1, 1 + n // 2), user_id)
        for n, user_id in enumerate([1, 2, None, 7, 1, 2])
    ],
    "embeddings": [(1, [0.5] * 64), (2, [2.0] * 64), (7, [1.0])],
}

EXPECTED = {
    scoring.loss_by_run: [
        (1, 2, 0, 0.5),
        (2, 0, 1, None),
        (3, 1, 1, 4.0),
        (5, 0, 1, None),
    ],
    scoring.loss_by_zero_fill: [
        (0, False, 1, 1.0),
        (0, True, 1, 1.0),
        (1, True, 1, 1.0),
    ],
    scoring.loss_by_target_token: [(2, True, 2, 0.625), (9, False, 1, 0.25)],
    scoring.loss_by_file: [("a", 3, 14 / 3, 2 / 3, 3.0), ("b", 2, 8.0, 2.0, 4.0)],
    scoring.score_windows: [
        (0, 3, [1, 0, 0, 0], 1.0),
        (1, 9, [2, 0, 0, 0], 1.0),
        (2, 1, [3, 0, 0, 0], 1.0),
    ],
    scoring.compare_models: [("rows_main", 3.5, 16.0, 2), ("rows_small", 8.5, 0.0, 1)],
    scoring.worst_rows: [
        ("a", 1, "train", 2, 1, 1),
        ("a", 3, "train", 0, 2, 4),
        ("a", 4, "train", 3, 0, 9),
        ("b", 1, "train", 3, 3, 0),
        ("b", 3, "valid", 8, 4, 16),
    ],
    windows.batch_manifest: [(0, 0, 3, "a", 2, 1, 1)],
    windows.event_window_features: [
        (0, 1, [2.0] * 64 + [0.5] * 64 + [0.0] * 64 + [2.0] * 64, [0.5] * 64)
    ],
    runs.audit_runs: [
        (1, 2, 1, 0, "ok"),
        (2, 1, 1, None, "no_stats"),
        (3, 2, 1, 0, "wrong_count"),
        (4, 0, 0, 0, "bad_stats"),
        (5, 1, 1, 1, "wrong_shape"),
    ],
    runs.missing_batches: [(2, 0, 1), (3, 0, 0), (3, 2, 3)],
    runs.read_run_stats: [
        (1, 3, 6, 2, 4, 4, 1),
        (3, 3, 9, 5, 4, 4, 4),
        (4, 3, 9, 1, 4, 4, 0),
        (5, 3, 5, 1, 4, 4, 1),
    ],
    inputs.training_file_report: [
        ("a", 4, 3, 0, 1, 50, 50),
        ("b", 3, 2, 1, 0, 2, 50),
        ("c", 1, 0, 0, 1, None, None),
    ],
    inputs.token_coverage: [
        *[(1, 3, 2, "known"), (2, 1, 1, "known"), (3, 2, 1, "known")],
        *[(4, 0, 1, "unused"), (9, 1, 0, "unknown")],
    ],
    runs.log_score_curve: [(1, 0, 3, 1, 2.0, 3.0), (1, 10, 1, 1, None, None)],
    streams.stream_hourly_loss: [(day(0), 3, 14 / 3), (day(1), 2, 8.0)],
    streams.stream_unknown_rate: [(day(0), 4, 1, 0.25), (day(1), 2, 1, 0.5)],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_rows(spark, worked_dir, query):
    rows = sorted(
        list(row.values()) for row in query(spark, worked_dir).toArrow().to_pylist()
    )
    assert is_close(rows, list(map(list, EXPECTED[query])), tolerance=1e-12), rows
