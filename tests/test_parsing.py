"""Tests for line parsing and binary vector encoding. All malformed lines are synthetic."""

import math
import random
import struct

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.comparison import assert_same_table, run_sql
from tests.frames import create_df, create_lines_df, collect_sorted_rows
from tests.odd_tables import make_line_rows, write_tables
from windrow.functions.packing import pack, unpack
from windrow.functions.vectors import plain_decimal
from windrow.operators import parsing
from windrow.operators.embeddings import build_vocabulary_with_count
from windrow.queries import inputs, inputs_sql


def test_token_lines_yield_id_or_rejection_reason(spark):
    expected = {
        "word\t9\t3": (9, None),
        "\t+5\tmany\t\t": (5, None),
        "word\t 005 \t1": (5, None),
        "word\t5.7\t1": (None, "id"),
        "word\t99999999999\t1": (None, "id"),
        "word\t5\t": (None, "fields"),
        "word\t5\t1\tx": (None, "fields"),
        "": (None, "fields"),
    }
    checked_df = parsing.check_token_lines(create_lines_df(spark, {"a": expected}))
    assert {
        row.line_text: (row.token_id, row.reason) for row in checked_df.collect()
    } == expected


def test_embedding_lines_yield_vector_or_first_rejection_reason(spark):
    accepted = {
        "7\t[1.0, 2]\t": (7, [1, 2]),
        " +8 \t .5,1e1,": (8, [0.5, 10]),
        "9\t[0x1p-3, 2d]": (9, [0.125, 2]),
    }
    rejected = {
        "7": "fields",
        "7\t[1, 2]\tx": "fields",
        "5.7\t[x]": "id",
        "7\t[]": "number",
        "7\t[1, 2, 3]": "length",
    }
    lines_df = create_lines_df(spark, {"a": [*accepted, *rejected]})
    assert collect_sorted_rows(
        parsing.parse_embeddings(lines_df, dim=2), "token_id", "vec"
    ) == list(accepted.values())
    assert (
        dict(
            collect_sorted_rows(
                parsing.select_rejected(parsing.check_embedding_lines(lines_df, 2)),
                "line_text",
                "reason",
            )
        )
        == rejected
    )


def test_vocabulary_keeps_last_valid_line_per_id_and_zero_fills_unknown_ids(spark):
    lines_df = create_lines_df(
        spark,
        {"a": ["1\t[2.0]", "1\tbroken"], "B": ["1\t[1.0]"], "c/_old/x": ["1\t[3.0]"]},
    )
    vocabulary, n_embeddings = build_vocabulary_with_count(lines_df, dim=1)
    assert n_embeddings == 2
    assert collect_sorted_rows(
        vocabulary.attach(spark.range(1, 3).toDF("token_id"))
    ) == [(1, [2.0], True), (2, [0.0], False)]


def test_parses_only_fully_numeric_lines(spark):
    accepted = {
        ".5,+3, 2 ,-1.25": ([0.5, 3, 2], -1.25),
        "1,2,,": ([1], 2),
        "5": ([], 5),
    }
    rejected = ["1.,2", "1e5,2", "NaN,2", "x1.5,2", "1,,2", ",", ""]
    parsed_df = parsing.parse_numeric_rows(
        create_lines_df(spark, {"a": [*accepted, *rejected]})
    )
    assert collect_sorted_rows(parsed_df, "features", "target_value") == sorted(
        accepted.values()
    )


def mutations(text: str, count: int) -> list[str]:
    """Return copies of a line with up to three characters inserted, replaced or deleted."""
    rng, variants = random.Random(text), []
    for _ in range(count):
        chars = list(text)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(
                ["", *"\t\t,,  []+-.09edx\x00\x1f\xa0"]
            )
        variants.append("".join(chars))
    return variants


@pytest.mark.parametrize(
    ("parse", "statement"),
    [
        pytest.param(inputs.token_positions, inputs_sql.TOKEN_POSITIONS, id="tokens"),
        pytest.param(
            inputs.parse_embeddings, inputs_sql.PARSED_EMBEDDINGS, id="embeddings"
        ),
        pytest.param(inputs.parse_training_rows, inputs_sql.NUMERIC_ROWS, id="numbers"),
        pytest.param(inputs.rejected_lines, inputs_sql.REJECTED_LINES, id="reasons"),
    ],
)
def test_regex_parsing_matches_split_and_trim_sql(spark, tmp_path, parse, statement):
    seed_lines = {
        "token_lines": "w\t12\t3",
        "embedding_lines": "7\t[1,.5, 2e1,4]",
        "training_lines": "1,.5,-2.0",
    }
    data_dir = write_tables(
        tmp_path,
        {
            name: make_line_rows({"a": mutations(text, 5000)})
            for name, text in seed_lines.items()
        },
    )
    assert_same_table(parse(spark, data_dir).toArrow(), run_sql(statement, data_dir))


def test_vectors_pack_as_big_endian_doubles_and_round_trip(spark):
    vectors = [[1.0, 2.0, 3.0], [], None, [-0.0, math.inf, 5e-324]]
    packed_df = create_df(
        spark, enumerate(vectors), "id int, vec array<double>"
    ).withColumn("packed", pack("vec"))
    expected = [
        None if vector is None else struct.pack(f">{len(vector)}d", *vector)
        for vector in vectors
    ]
    assert collect_sorted_rows(packed_df, "id", "packed") == list(enumerate(expected))
    assert collect_sorted_rows(packed_df.select("id", unpack("packed"))) == list(
        enumerate(vectors)
    )


def test_pack_canonicalizes_nan_and_unpack_returns_null_for_truncated_bytes(spark):
    noncanonical_nan = unpack(lit(bytes.fromhex("FFF0000000000001")))
    assert collect_sorted_rows(
        spark.range(1).select(F.hex(pack(noncanonical_nan)), unpack(lit(bytes(9))))
    ) == [("7FF8000000000000", None)]


def test_plain_decimal_round_trips_exactly_at_any_magnitude(spark):
    rng = random.Random(0)
    values = [-0.0, 5e-324, 1e-3, 1e7, 2e23, 1.7976931348623157e308]
    values += [
        math.ldexp(rng.uniform(-1, 1), exponent) for exponent in range(-1074, 1024)
    ]
    values_df = create_df(spark, zip(values), "value double")
    for value, text in values_df.select("value", plain_decimal(col("value"))).collect():
        assert set(text) <= set("-.0123456789")
        assert float(text).hex() == value.hex()
