"""Versioned outputs with atomic commits.

A job writes to a new numbered directory under its output path and commits by creating a marker file there.
Readers ignore directories without a marker, so an interrupted job leaves the previous version current and a
successful rerun supersedes it. Only the instance that created a version can delete it, so output from earlier
applications is never deleted. Concurrent writers to the same output path are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from windrow.sources.folders import (
    ManagedFolder,
    exists,
    list_names,
    read_file,
    rename,
    write_file,
)
from windrow.sources.tables import read_parquet
from windrow.sources.workspace import write_and_read_back

_METADATA_FILE = "_note.json"
_PARTS_FILE = "_parts.json"
_ROOT_MARKER = "_VERSIONED"


class VersionedOutput:
    """Manages the versions under an output path. Versions append to the ``appended`` tables, not overwrite them."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        marker: str = "_PUBLISHED",
        appended: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.marker = marker
        self._appended = appended
        self._known_numbers: list[int] = []
        self._made: list[ManagedFolder] = []

    def _numbers(self) -> list[int]:
        """Return all version numbers in ascending order.

        The listing is cached and later calls only probe for newer versions, so long-running streams do not slow down.
        """
        versions = self._known_numbers
        if not versions:
            matches = (
                re.fullmatch(r"version-([0-9]{6,})", name)
                for name in list_names(self.spark, self.root)
            )
            versions += sorted(int(match[1]) for match in matches if match)
        while versions and exists(self.spark, self._folder(versions[-1] + 1)):
            versions.append(versions[-1] + 1)
        return versions

    def _folder(self, version: int) -> str:
        return f"{self.root}/version-{version:06d}"

    def _is_published(self, version_dir: str) -> bool:
        return exists(self.spark, f"{version_dir}/{self.marker}")

    @staticmethod
    def name_of(version_dir: str) -> str:
        """Return a version's directory name. Metadata uses these relative names so the output can be relocated."""
        return version_dir.rsplit("/", 1)[1]

    def latest(self) -> str | None:
        """Return the latest published version directory, or ``None`` if there is none."""
        return next(
            filter(self._is_published, map(self._folder, reversed(self._numbers()))),
            None,
        )

    def current(self) -> str:
        """Return the latest published version directory, or raise ``FileNotFoundError`` if there is none."""
        version_dir = self.latest()
        if version_dir is None:
            raise FileNotFoundError(f"No finished output in {self.root}")
        return version_dir

    def draft(self) -> str:
        """Create an empty version directory that readers ignore until it is published."""
        self._made.append(
            ManagedFolder(self.spark, self._folder(max(self._numbers(), default=0) + 1))
        )
        return self._made[-1].path

    def mark_root(self) -> None:
        """Mark the root so that ``resolve_input_path`` recognises it as a versioned output."""
        if not exists(self.spark, f"{self.root}/{_ROOT_MARKER}"):
            write_file(self.spark, f"{self.root}/{_ROOT_MARKER}", b"")

    def draft_for(self, run_metadata: dict[str, Any], resume: bool) -> str:
        """Return a draft for a run. With ``resume``, reuse the latest version if unpublished with matching metadata."""
        versions = self._numbers() if resume else []
        if versions:
            latest_dir = self._folder(versions[-1])
            if not self._is_published(latest_dir) and self._note(
                latest_dir
            ) == json.loads(json.dumps(run_metadata)):
                return latest_dir
        draft_dir = self.draft()
        self.write_note(draft_dir, run_metadata)
        return draft_dir

    def set_aside(self, draft_dir: str, subpath: str) -> None:
        """Move an interrupted attempt's output to ``_incomplete`` for inspection, freeing its path for the retry."""
        if exists(self.spark, f"{draft_dir}/{subpath}"):
            rename(
                self.spark,
                f"{draft_dir}/{subpath}",
                f"{draft_dir}/_incomplete/{uuid.uuid4().hex}/{subpath}",
            )

    def publish(self, draft_dir: str, marker_text: str = "") -> None:
        """Commit a draft as the current version."""
        if self._appended:
            self._record_parts(draft_dir)
        write_file(self.spark, f"{draft_dir}/{self.marker}", marker_text.encode())

    def remove_superseded(self) -> None:
        """Delete the versions this instance created, except the current one, which must not depend on them."""
        current_dir = self.current()
        for version_dir in self._made:
            if version_dir.path != current_dir:
                version_dir.remove()
        self._made = [
            version_dir for version_dir in self._made if version_dir.path == current_dir
        ]

    def _parts(self) -> dict[str, list[list[int]]]:
        """Return the manifest mapping each appended table to the inclusive version ranges that hold its data."""
        latest_dir = self.latest()
        return (
            json.loads(read_file(self.spark, f"{latest_dir}/{_PARTS_FILE}"))
            if latest_dir
            else {}
        )

    def _record_parts(self, draft_dir: str) -> None:
        manifest = self._parts()
        version = int(draft_dir.rsplit("-", 1)[1])
        for table in set(self._appended).intersection(
            list_names(self.spark, draft_dir)
        ):
            ranges = manifest.setdefault(table, [])
            ranges.append(
                [
                    (
                        ranges.pop()[0]
                        if ranges and ranges[-1][1] == version - 1
                        else version
                    ),
                    version,
                ]
            )
        write_file(
            self.spark, f"{draft_dir}/{_PARTS_FILE}", json.dumps(manifest).encode()
        )
        self._made.clear()

    def write_note(self, draft_dir: str, metadata: dict[str, Any]) -> None:
        """Write a version's metadata, a small set of values needed by the next version."""
        write_file(
            self.spark, f"{draft_dir}/{_METADATA_FILE}", json.dumps(metadata).encode()
        )

    def publish_with_note(self, draft_dir: str, metadata: dict[str, Any]) -> None:
        self.write_note(draft_dir, metadata)
        self.publish(draft_dir)

    def _note(self, version_dir: str | None) -> dict[str, Any]:
        if version_dir is None or not exists(
            self.spark, f"{version_dir}/{_METADATA_FILE}"
        ):
            return {}
        return json.loads(read_file(self.spark, f"{version_dir}/{_METADATA_FILE}"))

    def latest_note(self) -> dict[str, Any]:
        """Return the latest published version's metadata, or an empty dict if there is none."""
        return self._note(self.latest())

    def read_all(self, table: str, schema: str) -> DataFrame:
        """Read an appended table, locating its parts from the latest manifest instead of listing older versions."""
        versions = (
            version
            for first, last in self._parts().get(table, [])
            for version in range(first, last + 1)
        )
        return read_parquet(
            self.spark,
            [f"{self._folder(version)}/{table}" for version in versions],
            schema,
        )


def resolve_input_path(spark: SparkSession, path: str) -> str:
    """Return the current version directory if ``mark_root`` marked the path, otherwise the path itself."""
    return (
        VersionedOutput(spark, path).current()
        if exists(spark, f"{path}/{_ROOT_MARKER}")
        else path
    )


def overwrite_table(df: DataFrame, root: str) -> DataFrame:
    """Overwrite a table by publishing ``df`` as a new version, and return the stored rows."""
    output = VersionedOutput(df.sparkSession, root)
    draft_dir = output.draft()
    stored_df = write_and_read_back(df, f"{draft_dir}/rows")
    output.publish(draft_dir)
    return stored_df


def read_current_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest version published by ``overwrite_table``."""
    return spark.read.parquet(f"{VersionedOutput(spark, root).current()}/rows")
