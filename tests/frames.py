"""Helpers for building small test inputs and inspecting Spark results, plans and output files."""

from __future__ import annotations

import contextlib
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.odd_tables import arrow_table, day, make_line_rows
from windrow.sources.tables import LINES_SCHEMA


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def create_lines_df(
    spark: SparkSession,
    files: Mapping[str, Iterable[str]],
    arrived_at: datetime = day(0),
) -> DataFrame:
    return create_df(spark, make_line_rows(files, arrived_at), LINES_SCHEMA)


def format_token_lines(token_ids: Iterable[int]) -> list[str]:
    return [f"word\t{token_id}\t1" for token_id in token_ids]


def format_embedding_lines(vectors: Mapping[int, list[float]]) -> list[str]:
    return [f"{token_id}\t{vector}" for token_id, vector in vectors.items()]


def write_files(directory: Path, files: Mapping[str, Iterable[str]]) -> str:
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()))


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def parquet_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``directory``, searching recursively."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }
