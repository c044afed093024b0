"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# The trailing column names deliberately collide with the operators' internal columns.
_SCHEMA = "doc_id bigint, text string, lang string, source string, `row` int, `count` int, label int, `a.b` int"
_SYLLABLES = "an ble er ha in le ly nd on ou re sh st th ti".split()

Row = tuple[int | None, str | None]

# Covers null and duplicate ids, duplicate rows, and null, empty or whitespace-only text.
EDGE_CASE_ROWS: list[Row] = [
    (None, "a text without an id"),
    (None, None),
    (-7, "a negative id"),
    (2**62, "a huge id"),
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r"),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9005, "one id"),
    (9005, "one id, two texts"),
    (9006, "naïve 日本語 \U0001f600 \u00a0 İK\u212a \x00"),
]


def prose(rng: random.Random, n_words: int) -> str:
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :], 1, 2, 3, 4) for row in rows]
    return spark.createDataFrame(padded_rows, _SCHEMA)


def texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null id to its text, in id order. For duplicate ids, keep the text that sorts last."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None)
    )


def sample_dir(scale_factor: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def sample_texts(spark: SparkSession) -> dict[int, str]:
    return texts_by_id(
        spark.read.parquet(f"{sample_dir()}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id
