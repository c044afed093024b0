"""Shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from windrow.sources.folders import exists, make_temporary_folder, temporary_folder

_step_dir: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``, or else one of its own in the warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or checkpoint_dir
        or _get_default_shared_dir(spark)
    )
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def _get_default_shared_dir(spark: SparkSession) -> str:
    """Create a temporary directory in the warehouse, or under the ``SparkFiles`` root if the warehouse is read-only.

    Local mode only. Other sessions must set ``spark.checkpoint.dir``.
    """
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = make_temporary_folder(
        spark, spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    )
    return (
        temp_dir
        if exists(spark, temp_dir)
        else make_temporary_folder(spark, SparkFiles.getRootDirectory())
    )


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for output that should live as long as that directory."""
    return f"{get_shared_dir(spark)}/windrow-{purpose}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Return a new scratch path in the shared directory, scoped to the current ``step`` or else the application."""
    if step_dir := _step_dir.get():
        return f"{step_dir}/{uuid.uuid4().hex}"
    return make_temporary_folder(spark, get_shared_dir(spark))


@contextmanager
def step(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit so they do not accumulate in long-running jobs."""
    with temporary_folder(spark, get_shared_dir(spark)) as temp_dir:
        token = _step_dir.set(temp_dir)
        try:
            yield
        finally:
            _step_dir.reset(token)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory and return the result."""
    if _step_dir.get():
        return stage_to_parquet(rows)
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_and_read_back(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write the rows as a new Parquet table and return that table."""
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_to_parquet(rows: DataFrame) -> DataFrame:
    """Like ``checkpointed``, but always write Parquet. Use for large results that are only partly read downstream."""
    return write_and_read_back(
        rows, f"{create_scratch_dir(rows.sparkSession)}/rows", compression="zstd"
    )
