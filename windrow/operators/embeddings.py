"""Build an embedding table with one vector per token id and join tokens to it."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, transform, when

from windrow.functions.packing import VALUE_BYTES, pack
from windrow.functions.vectors import zeros
from windrow.operators.joins import ROW_OVERHEAD_BYTES, broadcast_if_small, lookup
from windrow.operators.ordering import FILE_ORDER
from windrow.operators.parcels import lookup_in_chunks
from windrow.operators.parsing import parse_embeddings
from windrow.settings import fits_broadcast
from windrow.sources.workspace import checkpointed, stage_to_parquet


def latest_embeddings(lines: DataFrame, dim: int) -> DataFrame:
    """Return each id's last well-formed line in file order, with its count of well-formed lines."""
    latest = F.max(struct(*FILE_ORDER, "vec"))
    per_id = (
        parse_embeddings(lines, dim)
        .groupBy("token_id")
        .agg(latest.alias("last"), count("*").alias("n_lines"))
    )
    return per_id.select(
        "token_id", "last.vec", "last.file_path", "last.line_no", "n_lines"
    )


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A table with one ``vec`` per ``token_id``, an upper bound on its size, and a fallback for unknown tokens.

    ``vector_bytes`` is the size of one vector's values, if known.
    """

    vectors: DataFrame
    size_bytes: int
    fallback: Column
    vector_bytes: int = 0

    @classmethod
    def from_vectors(cls, vectors: DataFrame, dim: int, max_rows: int) -> Vocabulary:
        """Build a vocabulary from vectors, given any cheap upper bound ``max_rows`` on the row count.

        The table is materialized and counted only if that bound is too large to broadcast.
        """
        row_bytes = ROW_OVERHEAD_BYTES + VALUE_BYTES * dim
        if not fits_broadcast(vectors.sparkSession, max_rows * row_bytes):
            vectors = stage_to_parquet(vectors)
            max_rows = vectors.count()
        return cls(vectors, max_rows * row_bytes, zeros(dim), VALUE_BYTES * dim)

    @classmethod
    def from_lines(cls, lines: DataFrame, dim: int) -> Vocabulary:
        """Build a vocabulary from embedding lines, keeping the last well-formed line per id."""
        return cls.from_vectors(
            latest_embeddings(lines, dim).select("token_id", "vec"), dim, lines.count()
        )

    @classmethod
    def from_table(
        cls, table: DataFrame, key_col: str, vector_col: str, dim: int
    ) -> Vocabulary:
        """Build a vocabulary from a typed table with unique keys, dropping vectors with nulls or the wrong length."""
        valid_rows = table.filter(
            f"size({vector_col}) = {dim} AND size(array_compact({vector_col})) = {dim}"
        )
        vectors = valid_rows.selectExpr(
            f"bigint({key_col}) AS token_id",
            f"cast({vector_col} AS array<double>) AS vec",
        )
        return cls.from_vectors(vectors, dim, table.count())

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return fits_broadcast(self.vectors.sparkSession, self.size_bytes)

    def computed(self) -> Vocabulary:
        """Return a copy with the table checkpointed, for jobs that do repeated lookups."""
        return replace(self, vectors=checkpointed(self.vectors))

    def packed(self, dim: int) -> Vocabulary:
        """Return a copy with vectors packed as bytes. Packing once per id means windows only need to concatenate."""
        vectors = self.vectors.withColumn("vec", pack("vec"))
        return replace(self, vectors=vectors, fallback=lit(bytes(VALUE_BYTES * dim)))

    def known_ids(self) -> DataFrame:
        """Return ``token_id`` and ``is_known`` (always true), with a broadcast hint if the vocabulary is small."""
        return broadcast_if_small(
            self.vectors.selectExpr("token_id", "true AS is_known"), self.size_bytes
        )

    def attach(self, tokens: DataFrame) -> DataFrame:
        """Join ``vec``, ``is_known`` and any other table columns onto the tokens, keeping exactly one row per token."""
        joined = lookup(
            tokens,
            self.vectors.withColumn("is_known", lit(True)),
            "token_id",
            self.size_bytes,
        )
        is_known = isnotnull("is_known")
        return joined.withColumns(
            {
                "vec": when(is_known, col("vec")).otherwise(self.fallback),
                "is_known": is_known,
            }
        )

    def attach_to_chunks(self, chunks: DataFrame, n_parts: int) -> DataFrame:
        """Like ``attach``, but for each chunk's ``_tokens``. Output is partitioned by part and sorted within partitions."""

        def apply_fallback(token: Column) -> Column:
            is_known = isnotnull(token["is_known"])
            vec = when(is_known, token["vec"]).otherwise(self.fallback)
            return token.withField("vec", vec).withField("is_known", is_known)

        joined = lookup_in_chunks(
            chunks, self.vectors.withColumn("is_known", lit(True)), "token_id", n_parts
        )
        return joined.withColumn("_tokens", transform("_tokens", apply_fallback))


def build_vocabulary_with_count(lines: DataFrame, dim: int) -> tuple[Vocabulary, int]:
    """Build a materialized vocabulary and count the well-formed lines in a single pass."""
    latest = checkpointed(
        latest_embeddings(lines, dim).select("token_id", "vec", "n_lines")
    )
    n_ids, n_lines = latest.selectExpr("count(*)", "coalesce(sum(n_lines), 0)").first()
    return Vocabulary.from_vectors(latest.drop("n_lines"), dim, n_ids), n_lines
