"""Small test tables of edge-case rows. All content, including the corrupted text, is synthetic."""

from __future__ import annotations

import math
import random
import struct
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from windrow.queries.data import STORED_NETWORKS
from windrow.sources.tables import SCHEMAS

_ALL_SCHEMAS = {
    **SCHEMAS,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}

# The last two paths sort in opposite orders by code point and by UTF-16 code unit.
VISIBLE_PATHS = [
    "B/x.txt",
    "a b/c+d%20.txt",
    "a-b/k=v/[1].txt",
    "a/b_/c.d/e.txt",
    "a0.txt",
    "\uff5e.txt",
    "\U0001f600.txt",
]
HIDDEN_PATHS = ["_top.txt", ".top.txt", "a/_k=v/x.txt", "a/.git/x.txt", "a/_metadata"]

EDGE_CASE_TOKEN_LINES = [
    "",
    "\t\t",
    "word 5 1",
    "word\t5",
    "word\t5\t",
    "word\t5\t1\tx",
    "word\t5\t\t1",
    "word\t\t1",
    "term\tid\tcount",
    "w\t5.0\t1",
    "w\t2147483648\t1",
    "w\t\xa05\t1",
    "w\t\x7f5\t1",
    "w\t\uff15\t1",
    "w\t5\u2028\t1",
    "w\t+-5\t1",
    "\t5\t1",
    "w\t+5\tn/a",
    "w\t005\t ",
    "w\t\x0b7\x1f\t1\t\t",
    "w\t-2147483648\t1",
    "w\t-0\t1",
    "w" * 5000 + "\t3\t1",
]
EDGE_CASE_EMBEDDING_LINES = [
    "",
    "7",
    "7\t",
    "7\t ",
    "7\t[]",
    "7\t[,]",
    "7\t[1, 2, 3, 4]\tx",
    "\t[1, 2, 3, 4]",
    "7.0\t[1, 2, 3, 4]",
    "7\t[",
    "7\t[1, 2, 3]",
    "7\t[1, 2, 3, 4, 5]",
    "7\t[1, , 3, 4]",
    "7\t[1, 2, 3, 4, ]",
    "7\t[[1, 2, 3, 4]]",
    "x\t[y]",
    "7\t[nan, 2, 3, 4]",
    "7\t[inf, 2, 3, 4]",
    "7\t[0x1, 2, 3, 4]",
    "7\t[NaNd, 2, 3, 4]",
    "7\t[1e, 2, 3, .]",
    "7\t[" + "0.5, " * 3000 + "1]",
    "7\t[1, 2, 3, 4]\x85",
    "+5\t[-0.0, .25, 0., 0x1p-3]\t",
    " 006 \t 1,2,3,4, ",
    "8\t[1d, 0.5F, -0x.8P1f, 7.5E-4,,]",
    "9\t[0, 0, 0, 0",
    "41\t[NaN, -NaN, 1, 1]",
    "42\t[-Infinity, 1e999, 1, 1]",
    "10\t[1e-320, 1.0E-10, -1.2345678901234567e-5, 0.1]",
    "11\t[.1, .1, .1, .1]",
    "12\t[.1, .1, .1, .1]",
]
EDGE_CASE_WIDE_LINES = [
    *(f"7\t[{'1, ' * n}1]" for n in (3, 298, 300)),
    f"8\t[NaN, -0.0, -Infinity{', 1' * 297}]",
]
EDGE_CASE_UPDATE_LINES = [
    "5\t[0.0, .25, 0, 0.125]",
    "41\t[NaN, NaN, 1, 1]",
    "44\t[0, -0.0, 0, 0]",
    "45\t[1, 0, 0, 0]",
    "6\t[]",
]
EDGE_CASE_LOG_LINES = [
    "",
    "=== Epoch 1 Start === ",
    "=== Epoch -1 End ===",
    "Duration: 5",
    "Score: nan",
    "Time: 2025-03-01T10:00",
    "Iteration 1 completed in epoch 0 with score: ",
    f"Iteration {'1' * 19} completed in epoch 0 with score: 1",
]


def day(offset: float) -> datetime:
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(days=offset)


def arrow_table(rows: Iterable[Sequence], schema_ddl: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema string."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, schema_ddl.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every table to Parquet in shuffled row order. Tables missing from ``tables`` are written empty."""
    for name, schema_ddl in _ALL_SCHEMAS.items():
        rows = list(tables.get(name, []))
        random.Random(0).shuffle(rows)
        pq.write_table(
            arrow_table(rows, schema_ddl),
            output_dir / f"{name}.parquet",
            row_group_size=1000,
        )
    return str(output_dir)


def make_line_rows(
    files: Mapping[str, Iterable[str]], arrived_at: datetime = day(0)
) -> list[tuple]:
    return [
        (path, line_no, line, arrived_at)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _distribute_lines(lines: list[str], hidden_file_line: str) -> list[tuple]:
    """Distribute lines across files with skewed sizes and negative, sparse or very large line numbers."""
    bounds = [
        0,
        1,
        3,
        len(lines) // 8,
        len(lines) * 5 // 8,
        len(lines) * 6 // 8,
        len(lines) * 7 // 8,
        len(lines),
    ]
    numbering = [
        (1, 1),
        (0, 10**15),
        (-100, 1),
        (1, 1),
        (2**63 - 5000, 1),
        (-(2**63), 7),
        (500, 300),
    ]
    arrival_times = [day(4.99), day(0), day(2.5), day(1), day(4), day(2.2), day(2.5)]
    rows = [(path, 1, hidden_file_line, day(9)) for path in HIDDEN_PATHS]
    for path, start, end, (first, step), arrived_at in zip(
        VISIBLE_PATHS, bounds, bounds[1:], numbering, arrival_times
    ):
        rows += [
            (path, first + step * i, line, arrived_at)
            for i, line in enumerate(lines[start:end])
        ]
    return rows


def _token_lines(rng: random.Random) -> list[tuple]:
    lines = [
        f"word\t{3 if rng.random() < 0.4 else rng.randrange(-1, 50)}\t1"
        for _ in range(2600)
    ]
    for line in EDGE_CASE_TOKEN_LINES:
        lines.insert(rng.randrange(len(lines)), line)
    return [
        *_distribute_lines(lines, "word\t1\t1"),
        ("only bad.txt", 1, "header", day(8)),
    ]


def _embedding_lines(
    rng: random.Random, ids: Iterable[int], edge_case_lines: list[str], dim: int = 4
) -> list[tuple]:
    lines = [
        f"{token_id}\t{[round(rng.uniform(-0.5, 0.5), 4) for _ in range(dim)]}"
        for token_id in ids
    ]
    return _distribute_lines(lines + edge_case_lines, "3\t[9, 9, 9, 9]")


def example_line(rng: random.Random, n_features: int = 50) -> str:
    features = [rng.gauss(0, 0.6) for _ in range(n_features)]
    target = features[0] - abs(features[1]) + rng.gauss(0, 0.1)
    return ",".join(f"{value:.3f}" for value in (*features, target))


def _training_lines(rng: random.Random) -> list[tuple]:
    lines = [example_line(rng) for _ in range(160)]
    rest = example_line(rng, 49)
    first_fields = [
        "+3",
        ".5",
        " 2 ",
        "\t-0",
        "001",
        "1.",
        "1e5",
        "NaN",
        "",
        "\uff11",
        "1\x85",
    ]
    first_fields += ["9" * 400, "0." + "3" * 400]
    edge_case_lines = [
        "",
        ",",
        " ",
        "5",
        "1,2,,",
        f"1,{rest},,",
        f"1,{rest}, ",
        f"1,1,{rest}",
    ]
    edge_case_lines += [",".join("1" * 6000), "a\x00\u2028b"]
    for line in [
        *edge_case_lines,
        *(f"{field},{rest}" for field in first_fields),
        lines[20],
        lines[20],
    ]:
        lines.insert(rng.randrange(4, len(lines)), line)
    return [
        *_distribute_lines(lines, lines[0]),
        *make_line_rows({"marked.txt": ["\ufeff1,2", "\ufeff"], "blank.txt": [""]}),
    ]


def _sequence_tokens(rng: random.Random) -> list[tuple]:
    spans = {
        1: range(-1010, 1200),
        2: range(4),
        3: range(5),
        4: range(2**63 - 7, 2**63),
        -5: range(996, 1003),
        6: [0],
    }
    spans |= {7: [0, 1, 2, 3, 5, 6, 7, 8, 9, 10**12], 8: range(-(2**63), -(2**63) + 6)}
    spans |= {seq_id: range(rng.randrange(1, 15)) for seq_id in range(100, 140)}
    rows = [(9, pos, None, day(1), day(1)) for pos in range(6)]
    for seq_id, positions in spans.items():
        for pos in positions:
            token_id = (
                None if seq_id == 1 and rng.random() < 0.01 else rng.randrange(-1, 50)
            )
            emitted_at = None if rng.random() < 0.05 else day(rng.uniform(0, 0.5))
            rows += [
                (seq_id, pos, token_id, emitted_at, day(rng.uniform(0, 3)))
            ] * rng.choice([1] * 9 + [3])
    pre_1970_row = (10, 0, 1, day(-30_000.01), day(0))
    return [*rows, pre_1970_row] + [rows[100]] * 1000


def pack_doubles(values: Iterable[float]) -> bytes:
    return b"".join(struct.pack(">d", value) for value in values)


def _packed_pairs(rng: random.Random) -> list[tuple]:
    def make_vector(length: int) -> bytes:
        return pack_doubles(rng.uniform(-1, 1) for _ in range(length))

    batches = {
        1: [0, 1],
        2: [1, 2, 5],
        3: [-2, 0, 2**21 - 1, 2**21, 2**21 + 2, 2**50, 2**63 - 1],
        4: [0, 7],
        6: [0],
    }
    rows = [
        (run_id, batch_no, record_no, make_vector(16), make_vector(4))
        for run_id, batch_numbers in (batches | {7: [0], 11: [-1]}).items()
        for batch_no in batch_numbers
        for record_no in range(-2, 600 if run_id == 1 else 1)
    ]
    malformed = [
        (None, make_vector(4)),
        (make_vector(16), None),
        (b"", b""),
        (make_vector(16)[:-3], make_vector(4)),
        (make_vector(12), make_vector(4)),
    ]
    non_finite = [
        (pack_doubles([math.nan] * 16), make_vector(4)),
        (make_vector(16), pack_doubles([-math.inf, -0.0, 5e-324, 1])),
    ]
    rows += [
        (5, 0, record_no, *pair)
        for record_no, pair in enumerate(malformed + non_finite)
    ]
    return rows + rows[-7:] + [rows[3]] * 500 + _chained_pairs(random.Random(3))


def _chained_pairs(rng: random.Random) -> list[tuple]:
    """Build runs of consecutive sliding-window records, with a few records missing."""
    vectors = [
        pack_doubles([-0.0, *(rng.uniform(-1, 1) for _ in range(3))])
        for _ in range(1500)
    ]
    return [
        (
            run_id,
            start // 100,
            start % 100,
            b"".join(vectors[start : start + size]),
            vectors[start + size],
        )
        for run_id, size, starts in (
            (20, 4, range(1400)),
            (21, 4, range(1400, 1410)),
            (22, 3, range(30)),
        )
        for start in starts
        if start not in (5, 700, 704)
    ]


def _run_stats_lines() -> list[tuple]:
    def make_stats_lines(
        n_windows: int, n_batches: int, n_tokens: int | None = None
    ) -> list[str]:
        counts = [
            f"numTokens: {n_tokens or n_windows + 4}",
            f"numWindows: {n_windows}",
            f"numBatches: {n_batches}",
        ]
        return ["numEmbeddings: 9", "windowSize: 4", "embeddingDim: 4", *counts]

    malformed = [
        "numWindows: 1 ",
        "numwindows: 2",
        "numWindows:3",
        "numWindows: -4",
        "numWindows: " + "1" * 19,
        "",
    ]
    files = {
        1: ["numWindows: 1", *make_stats_lines(1204, 2), *malformed],
        2: make_stats_lines(9, 10**17),
        4: make_stats_lines(6, 3, n_tokens=2),
        5: make_stats_lines(7, 1),
        6: [
            *make_stats_lines(3, 1),
            f"windowSize: {'9' * 18}",
            f"embeddingDim: {'9' * 18}",
        ],
        7: ["windowSize: 04", "embeddingDim: 4"],
        8: make_stats_lines(0, 0, n_tokens=3),
        9: make_stats_lines(5, 1),
        10: malformed,
    }
    return [
        (run_id, line_no, line)
        for run_id, lines in files.items()
        for line_no, line in enumerate(lines)
    ]


def _training_log_lines(rng: random.Random) -> list[tuple]:
    def make_epoch_log(
        epoch: int,
        time: str = "2025-03-01T10:00:01.5",
        scores: Sequence[str] = (),
        score: str = "0.5",
    ) -> list:
        scores = scores or [repr(rng.random()) for _ in range(45)]
        steps = enumerate(scores, 45 * (epoch - 1))
        iterations = [
            f"Iteration {step} completed in epoch {epoch - 1} with score: {text}"
            for step, text in steps
        ]
        footer = [
            f"=== Epoch {epoch} End ===",
            f"Duration: {epoch * 100 + rng.randrange(50)}ms",
            f"Score: {score}",
        ]
        return [f"=== Epoch {epoch} Start ===", f"Time: {time}", *iterations, *footer]

    invalid_times = [
        "2025-02-30T10:00",
        *(
            f"2025-03-01{time}"
            for time in ("T24:00", "T10:00:60", " 10:00", "T10:00.5")
        ),
    ]
    rerun_epoch = make_epoch_log(2, "2024-02-29T23:59:59.123456")
    diverging_epoch = make_epoch_log(
        1, scores=["1e-3", "0x1p-2", "Infinity", "2.d", "NaN"], score="NaN"
    )
    logs = {
        1: [
            *make_epoch_log(1, "2025-03-01T10:00"),
            *make_epoch_log(2),
            *make_epoch_log(3),
            *rerun_epoch,
            *EDGE_CASE_LOG_LINES,
        ],
        2: [*make_epoch_log(1), *make_epoch_log(2)[:9]],
        3: [*diverging_epoch, *make_epoch_log(2, scores=["NaN"] * 12)],
        4: EDGE_CASE_LOG_LINES,
        5: [
            line
            for epoch, time in enumerate(invalid_times, 2)
            for line in make_epoch_log(epoch, time, ["1"], "-Infinity")
        ],
        6: [
            *make_epoch_log(1)[2:-2],
            "Score: 1",
            *make_epoch_log(2)[:-1],
            *make_epoch_log(4),
            *make_epoch_log(4)[:-2],
            "=== Epoch 5 Start ===",
        ],
    }
    rows = [
        (run_id, line_no, line, day(rng.uniform(0, 3)))
        for run_id, lines in logs.items()
        for line_no, line in enumerate(lines, -5)
    ]
    return rows + rng.sample(rows, 60) + [rows[5]] * 300


def _model_weights(rng: random.Random) -> list[tuple]:
    """Generate sparse network weights that include out-of-bounds entries and omit the ``rows_medium`` network."""
    return [
        (name, layer, from_unit, to_unit, rng.gauss(0, 0.2))
        for name, (inputs, hidden, outputs) in STORED_NETWORKS.items()
        for layer, n_from, n_to in (
            (1, inputs, hidden),
            (2, hidden, outputs),
            (3, 1, 1),
        )
        for from_unit in range(-2, n_from + 1)
        for to_unit in range(-1, n_to + 1)
        if name != "rows_medium" and rng.random() < 0.8
    ]


def _events(rng: random.Random) -> list[tuple]:
    times = [None, *(datetime(2024, 1, 1, hour) for hour in range(9))]
    rows = [
        (rng.randrange(20), rng.choice(times), rng.choice([None, *range(9)]))
        for _ in range(80)
    ]
    return rows + [(5, times[3], 1)] * 40


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    wide_vectors = [[rng.random() for _ in range(64)] for _ in range(3)]
    return {
        "token_lines": _token_lines(rng),
        "embedding_lines": _embedding_lines(
            rng, [*range(-1, 40), *range(20), *[3] * 40, 99], EDGE_CASE_EMBEDDING_LINES
        ),
        "embedding_updates": _embedding_lines(
            rng, [*[20] * 12, 21, 22, 100, 21], EDGE_CASE_UPDATE_LINES
        ),
        "training_lines": _training_lines(rng),
        "sequence_tokens": _sequence_tokens(rng),
        "packed_pairs": _packed_pairs(rng),
        "run_stats_lines": _run_stats_lines(),
        "training_log_lines": _training_log_lines(rng),
        "model_weights": _model_weights(rng),
        "events": _events(rng),
        "embeddings": list(
            enumerate(
                [*wide_vectors, None, [1.0] * 63, [1.0] * 63 + [None], [math.nan] * 64]
            )
        ),
        "wide_embedding_lines": _embedding_lines(
            rng, [*range(30), 3], EDGE_CASE_WIDE_LINES, dim=300
        ),
    }


def make_minimal_tables() -> dict[str, list[tuple]]:
    """Build tables with one example (so the training split is empty) and a document with no finite token embeddings."""
    rng = random.Random(2)
    return {
        "training_lines": make_line_rows({"a.txt": ["header", example_line(rng)]}),
        "embedding_lines": make_line_rows({"a.txt": ["9\t[NaN, 1, 1, 1]"]}),
        "sequence_tokens": [(1, pos, 1, None, day(0)) for pos in range(6)],
        "model_weights": _model_weights(rng),
    }
