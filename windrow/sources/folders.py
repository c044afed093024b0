"""Helpers for small files and directories on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


class CorruptFileError(OSError):
    """Raised when a file is truncated or corrupt."""


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects. PySpark has no public API for either."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_inputs(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` listing any paths that do not exist."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"Missing input: {', '.join(missing)}")


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, which resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names, sorted, skipping checksums and other dotfiles. Empty if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


class ManagedFolder:
    """A directory owned by this instance. The path must be new, so ``remove`` never deletes pre-existing data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._location = _get_fs_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a uniquely named directory under ``parent`` and delete it when the block exits."""
    temp_dir = ManagedFolder(spark, f"{parent}/windrow-scratch-{uuid.uuid4().hex}")
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent``. Only that directory is deleted on JVM exit."""
    temp_dir = f"{parent}/windrow-scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    parent, name = path.rsplit("/", 1)
    temp_path = f"{parent}/_{name}.{uuid.uuid4().hex}.part"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            raise CorruptFileError(path) from error
        raise
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list ``path``, ``modificationTime`` and ``length`` of non-hidden files without reading them."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .drop("content")
    )


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when a file at or under any of the paths is added, removed or rewritten."""
    listings = (
        list_files(spark, path).selectExpr("*", f"{index} AS input_no")
        for index, path in enumerate(paths)
    )
    return "{}:{}".format(
        *reduce(DataFrame.union, listings)
        .selectExpr("count(*)", "bit_xor(xxhash64(*))")
        .first()
    )
