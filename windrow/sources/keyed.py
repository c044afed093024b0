"""A persisted table with one row per key, updated by upserts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from windrow.sources.tables import read_parquet
from windrow.sources.versions import VersionedOutput

_MAX_PARTS = 16


class KeyedTable(VersionedOutput):
    """A merge-on-read table in which each upsert writes only its own rows as a new version.

    For duplicate keys, the row with the highest ``precedence`` values is kept (nulls rank lowest), with ties going
    to the latest upsert. Once the table has 16 parts, the next upsert also compacts it. The key must be the
    schema's first column.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: str,
        precedence: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, root, appended=["quarantine"])
        self._stored_schema = f"{schema}, _upsert_no bigint"
        self._key = key
        self._precedence = precedence

    def _read_parts(self, parts: list[str]) -> DataFrame:
        return read_parquet(
            self.spark,
            [f"{self.root}/{part}/rows" for part in parts],
            self._stored_schema,
        )

    def _merged(self, parts: list[str]) -> DataFrame:
        """Merge the deltas into the base (first) part. Unchanged rows are not shuffled while the deltas are small."""
        if len(parts) < 2:
            return self._read_parts(parts)
        base_df = self._read_parts(parts[:1])
        delta_df = self._read_parts(parts[1:])
        changed_keys = delta_df.select(self._key)
        candidates = (
            delta_df.union(base_df.join(changed_keys, self._key, "semi"))
            if self._precedence
            else delta_df
        )
        order_cols = [*self._precedence, "_upsert_no"]
        value_cols = [
            name for name in base_df.columns if name not in (self._key, *order_cols)
        ]
        deduped_df = candidates.groupBy(self._key).agg(
            F.max(struct(*order_cols, *value_cols)).alias("winner")
        )
        return base_df.join(changed_keys, self._key, "anti").unionByName(
            deduped_df.select(self._key, "winner.*")
        )

    def read(self) -> DataFrame:
        """Return the latest snapshot of the table, which is empty before the first upsert."""
        return self._merged(self.latest_note().get("parts", [])).drop("_upsert_no")

    def upsert(
        self, rows: DataFrame, draft_dir: str | None = None, **metadata: Any
    ) -> DataFrame:
        """Atomically insert or update ``rows``, which must have unique keys, and return them as written.

        Pass a ``draft_dir`` created by ``draft`` to publish its other files in the same commit.
        """
        return self._publish_rows(
            rows, draft_dir or self.draft(), {**self.latest_note(), **metadata}
        )

    def replace(
        self, rows: DataFrame, draft_dir: str | None = None, **metadata: Any
    ) -> DataFrame:
        """Like ``upsert``, but overwrite the whole table with ``rows``."""
        return self._publish_rows(rows, draft_dir or self.draft(), metadata)

    def _publish_rows(
        self, rows: DataFrame, draft_dir: str, metadata: dict[str, Any]
    ) -> DataFrame:
        upsert_no = metadata.get("upsert_no", 0) + 1
        rows.withColumn("_upsert_no", lit(upsert_no).cast("bigint")).write.parquet(
            f"{draft_dir}/rows"
        )
        part = self.name_of(draft_dir)
        parts = [*metadata.get("parts", []), part]
        if len(parts) > _MAX_PARTS:
            self._merged(parts).write.parquet(f"{draft_dir}/merged/rows")
            parts = [f"{part}/merged"]
        self.publish_with_note(
            draft_dir, {**metadata, "upsert_no": upsert_no, "parts": parts}
        )
        return self._read_parts([part]).drop("_upsert_no")
