"""An append-only window table, loaded incrementally as new token files arrive."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, concat_ws, count, lit, xxhash64

from windrow.operators.embeddings import build_vocabulary_with_count
from windrow.operators.inspection import rejected_lines, require_well_formed
from windrow.operators.joins import lookup, estimate_table_bytes
from windrow.operators.ordering import FILE_ORDER, RowOrder
from windrow.operators.parsing import (
    accepted_tokens,
    check_embedding_lines,
    check_token_lines,
    exclude_hidden_files,
    without_accepted_text,
)
from windrow.operators.windows import TokenSequence, sliding_windows
from windrow.settings import WindowSettings
from windrow.sources.statistics import WindowOutput, run_statistics
from windrow.sources.workspace import checkpointed, write_and_read_back

_ID_COLUMNS = {
    "window_idx": "bigint",
    "batch_no": "bigint",
    "context_ids": "array<bigint>",
    "target_id": "bigint",
}
_VECTOR_COLUMNS = {"features": "array<double>", "target_vec": "array<double>"}


class AppendOnlyWindows(WindowOutput):
    """A window table in which each append is a new version holding only the added windows.

    Existing windows are never rewritten. Each version's metadata records the running token count and the trailing
    tokens. The next append prepends those tokens to its own, so windows span the version boundary and fill the last
    partial batch. If ``embedding_lines`` is given, the windows include vectors as well as ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: WindowSettings = WindowSettings(),
        embedding_lines: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, root, appended=["windows", "deliveries", "quarantine"])
        self._settings = settings
        self._embedding_lines = embedding_lines
        if embedding_lines is None:
            self._columns = _ID_COLUMNS
            self._vocabulary = None
            self._n_embeddings = 0
        else:
            self._columns = _ID_COLUMNS | _VECTOR_COLUMNS
            self._vocabulary, self._n_embeddings = build_vocabulary_with_count(
                embedding_lines, settings.embedding_dim
            )

    def read(self) -> DataFrame:
        """Read all windows appended so far."""
        return self.read_all(
            "windows",
            ", ".join(f"{name} {dtype}" for name, dtype in self._columns.items()),
        )

    def append_files(self, token_lines: DataFrame) -> None:
        """Append files in file order, skipping any already ingested with the same path and content."""
        lines = exclude_hidden_files(token_lines)
        fingerprint = concat_ws(
            " ", count("*"), bit_xor(xxhash64("line_no", "line_text"))
        )
        files = lines.groupBy("file_path").agg(fingerprint.alias("content"))
        ingested_files = self.read_all("deliveries", "file_path string, content string")
        new_files = checkpointed(
            files.join(ingested_files, ["file_path", "content"], "anti")
        )
        if self.latest() is None or not new_files.isEmpty():
            draft_dir = self.draft()
            paths = write_and_read_back(new_files, f"{draft_dir}/deliveries").select(
                "file_path"
            )
            self.extend(
                lookup(lines, paths, "file_path", estimate_table_bytes(paths), "semi"),
                FILE_ORDER,
                draft_dir,
            )

    def extend(
        self,
        token_lines: DataFrame,
        order_by: Sequence[str],
        draft_dir: str,
        **metadata: Any,
    ) -> None:
        """Write the windows whose target is in ``token_lines`` to ``draft_dir`` and publish with updated statistics."""
        settings = self._settings
        prev_metadata = self.latest_note()
        layout = [
            settings.window_size,
            settings.embedding_dim,
            settings.batch_size,
            list(self._columns),
        ]
        if prev_metadata.get("layout", layout) != layout:
            raise ValueError(
                f"{self.root} was written with the sizes and columns {prev_metadata['layout']}, not {layout}"
            )
        checked = write_and_read_back(
            without_accepted_text(check_token_lines(token_lines)), f"{draft_dir}/lines"
        )
        self._quarantine(checked, draft_dir, is_first=not prev_metadata)

        sequence = self._continued(accepted_tokens(checked), order_by, prev_metadata)
        windows = sliding_windows(sequence, settings, self._vocabulary).select(
            *self._columns
        )
        tail = self._last_tokens(
            sequence, write_and_read_back(windows, f"{draft_dir}/windows")
        )
        self.write_note(
            draft_dir,
            {
                **prev_metadata,
                **metadata,
                "layout": layout,
                "n_tokens": sequence.end,
                "tail": tail,
            },
        )
        n_windows = settings.count_windows(sequence.end)
        self.publish_statistics(
            draft_dir,
            run_statistics(settings, self._n_embeddings, sequence.end, n_windows),
        )

    def _quarantine(
        self, checked_tokens: DataFrame, draft_dir: str, is_first: bool
    ) -> None:
        """Quarantine malformed lines, or raise in strict mode.

        The embedding lines never change, so only the first version reports on them.
        """
        inputs = {"token_lines": checked_tokens}
        if is_first and self._embedding_lines is not None:
            inputs["embedding_lines"] = check_embedding_lines(
                self._embedding_lines, self._settings.embedding_dim
            )
        if self._settings.strict:
            require_well_formed(inputs)
        rejected_lines(inputs).write.parquet(f"{draft_dir}/quarantine")

    def _continued(
        self, tokens: DataFrame, order_by: Sequence[str], prev_metadata: dict[str, Any]
    ) -> TokenSequence:
        """Prepend the previous version's trailing tokens, giving them synthetic sort keys that preserve their order."""
        n_stored = prev_metadata.get("n_tokens", 0)
        tail = prev_metadata.get("tail", [])
        start = n_stored - len(tail)
        new_tokens = tokens.select(lit(True).alias("is_new"), *order_by, "token_id")
        tail_tokens = self.spark.range(len(tail), numPartitions=1).select(
            lit(False),
            *(lit(0).cast(tokens.schema[key].dataType) for key in order_by[:-1]),
            "id",
            lit(tail).cast("array<bigint>")[col("id")],
        )
        rows = new_tokens.union(tail_tokens)
        order = RowOrder(rows, ["is_new", *order_by])
        return TokenSequence(rows, start, start + order.total, order, origin=start)

    def _last_tokens(self, sequence: TokenSequence, windows: DataFrame) -> list[int]:
        """Return the next window's context ids from the last written window, or all tokens if there is no window."""
        size = self._settings.window_size
        if sequence.end - sequence.start <= size:
            return [
                token_id
                for _, token_id in sorted(
                    sequence.tokens.select("pos", "token_id").collect()
                )
            ]
        (last,) = (
            windows.filter(f"window_idx = {sequence.end - size - 1}")
            .select("context_ids", "target_id")
            .collect()
        )
        return [*last.context_ids[1:], last.target_id]
