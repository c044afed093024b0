"""Compact unevenly sized batches from multiple runs into one ordered set of full batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from windrow.operators.ordering import RowOrder
from windrow.operators.runs import RECORD_ORDER, distinct_records, has_shape
from windrow.settings import WindowSettings
from windrow.sources.batches import write_batch_ranges
from windrow.sources.versions import VersionedOutput


def merge_runs(
    pairs: DataFrame, output_path: str, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Deduplicate the records, publish them to ``pairs/`` (as batch ranges) and return the stored pairs.

    Records with an unexpected shape go to ``quarantine/``. ``pair_idx`` numbers the rest in order of run, batch and
    record number, and ``new_batch_no`` is their new batch.
    """
    valid_pairs = pairs.filter(has_shape(settings))
    order = RowOrder(valid_pairs, RECORD_ORDER)
    output = VersionedOutput(pairs.sparkSession, output_path)
    draft_dir = output.draft()
    distinct_records(pairs.filter(~has_shape(settings))).write.parquet(
        f"{draft_dir}/quarantine"
    )
    stored = write_batch_ranges(
        distinct_records(valid_pairs),
        order,
        f"{draft_dir}/pairs",
        settings.batch_size,
        "pair_idx",
        "new_batch_no",
    )
    output.publish(draft_dir)
    return stored
