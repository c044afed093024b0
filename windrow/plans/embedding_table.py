"""A persistent embedding table that supports upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.operators.embeddings import latest_embeddings
from windrow.operators.parsing import check_embedding_lines, select_rejected
from windrow.sources.keyed import KeyedTable


class EmbeddingTable(KeyedTable):
    """Embeddings keyed by ``token_id``. ``outcome`` is ``kept`` until an upsert sets ``inserted`` or ``updated``."""

    def __init__(self, spark: SparkSession, root: str, dim: int) -> None:
        super().__init__(
            spark,
            root,
            "token_id bigint, vec array<double>, outcome string",
            key="token_id",
        )
        self._dim = dim

    def create(self, embedding_lines: DataFrame) -> None:
        """Overwrite the table with the latest well-formed embedding for each id."""
        self.replace(
            latest_embeddings(embedding_lines, self._dim).selectExpr(
                "token_id", "vec", "'kept' AS outcome"
            )
        )

    def deliver(self, update_lines: DataFrame) -> None:
        """Upsert each id's latest well-formed embedding. Malformed lines go to the new version's ``quarantine/``."""
        existing_ids = self.read().selectExpr("token_id", "true AS is_stored")
        updates = latest_embeddings(update_lines, self._dim).join(
            existing_ids, "token_id", "left"
        )
        draft_dir = self.draft()
        select_rejected(check_embedding_lines(update_lines, self._dim)).write.parquet(
            f"{draft_dir}/quarantine"
        )
        self.upsert(
            updates.selectExpr(
                "token_id", "vec", "if(is_stored, 'updated', 'inserted') AS outcome"
            ),
            draft_dir,
        )
