"""A window table that is refreshed incrementally when embeddings are updated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, expr

from windrow.functions.vectors import zeros
from windrow.operators.chunks import chunk_length
from windrow.operators.embeddings import Vocabulary, latest_embeddings
from windrow.operators.joins import ROW_OVERHEAD_BYTES, broadcast_if_small, lookup
from windrow.operators.parsing import check_embedding_lines, select_rejected
from windrow.operators.windows import TokenSequence, sliding_windows
from windrow.settings import WindowSettings, ceil_div
from windrow.sources.keyed import KeyedTable
from windrow.sources.workspace import checkpointed, write_and_read_back

_WINDOWS_SCHEMA = (
    "window_idx bigint, n_changed int, features array<double>, target_vec array<double>"
)

# Maximum number of chunks whose token ids a build records, regardless of sequence length.
_MAX_PROBES = 32


class RefreshableWindows(KeyedTable):
    """Windows keyed by ``window_idx``, stored with the token sequence and vectors they were built from.

    A refresh recomputes from those two narrow tables and never reads the wide window table. ``n_changed`` is the
    number of positions in a window that changed when it was last rewritten.

    The token ids of a few evenly spaced sample chunks (*probes*) let a refresh estimate whether pruning the sequence
    by the changed ids is worthwhile. They affect only the query plan, never the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: WindowSettings = WindowSettings(),
    ) -> None:
        super().__init__(spark, root, _WINDOWS_SCHEMA, key="window_idx")
        self._settings = settings

    def build(self, sequence: TokenSequence, vocabulary: Vocabulary) -> None:
        """Compute all windows and overwrite the table."""
        draft_dir = self.draft()
        tokens, probes = self._store_tokens(sequence, f"{draft_dir}/tokens")
        vectors = write_and_read_back(vocabulary.vectors, f"{draft_dir}/vectors")
        windows = sliding_windows(
            TokenSequence(tokens, sequence.start, sequence.end),
            self._settings,
            Vocabulary(vectors, vocabulary.size_bytes, vocabulary.fallback),
        )
        rows = windows.selectExpr(
            "window_idx", "0 AS n_changed", "features", "target_vec"
        )
        self.replace(
            rows,
            draft_dir,
            sequence=[self.name_of(draft_dir), sequence.start, sequence.end],
            probes=probes,
        )

    def _store_tokens(
        self, sequence: TokenSequence, path: str
    ) -> tuple[DataFrame, list[list[int]]]:
        """Write the tokens and return them along with each probe's token ids, collected in the same pass."""
        chunk_size = chunk_length(self._settings.window_size)
        full_chunks = range(
            ceil_div(sequence.start, chunk_size), sequence.end // chunk_size
        )
        stride = max(1, ceil_div(len(full_chunks), _MAX_PROBES))
        is_probed = f"(pos div {chunk_size} - {full_chunks.start}) % {stride} = 0 AND token_id IS NOT NULL"
        probe_agg = expr(
            f"collect_set(if({is_probed}, struct(pos div {chunk_size}, token_id), NULL)) AS probed"
        )
        observation = Observation()
        tokens = write_and_read_back(
            sequence.tokens.select("pos", "token_id").observe(observation, probe_agg),
            path,
        )
        samples = sorted(observation.get["probed"])
        return tokens, [
            [token_id for chunk, token_id in samples if chunk == probe]
            for probe in full_chunks[::stride]
        ]

    def refresh(self, update_lines: DataFrame) -> DataFrame:
        """Upsert only the windows whose values the embedding updates change, and return them as stored."""
        dim = self._settings.embedding_dim
        vectors = checkpointed(self._updated_vectors(update_lines))
        n_ids, n_changed_ids = vectors.selectExpr(
            "count(*)", "count_if(is_changed)"
        ).first()
        if n_changed_ids == 0:
            return self.read().limit(0)

        sequence = self._tokens_near(
            vectors.filter("is_changed").select("token_id"), n_changed_ids
        )
        windows = sliding_windows(
            sequence, self._settings, Vocabulary.from_vectors(vectors, dim, n_ids)
        )
        n_changed = "size(array_remove(array_compact(is_changed), false))"
        rows = windows.selectExpr(
            "window_idx", f"{n_changed} AS n_changed", "features", "target_vec"
        )
        draft_dir = self.draft()
        vectors.drop("is_changed").write.parquet(f"{draft_dir}/vectors")
        select_rejected(check_embedding_lines(update_lines, dim)).write.parquet(
            f"{draft_dir}/quarantine"
        )
        return self.upsert(rows.filter("n_changed > 0"), draft_dir)

    def _updated_vectors(self, update_lines: DataFrame) -> DataFrame:
        """Merge the updates into the stored vectors and add an ``is_changed`` flag.

        The comparison intentionally uses Spark's equality semantics: NaN equals NaN, and -0.0 equals 0.
        """
        dim = self._settings.embedding_dim
        stored = self.spark.read.schema("token_id bigint, vec array<double>").parquet(
            f"{self.current()}/vectors"
        )
        updates = latest_embeddings(update_lines, dim).selectExpr(
            "token_id", "vec AS new_vec"
        )
        vec = coalesce("new_vec", "vec")
        is_changed = vec != coalesce("vec", zeros(dim))
        joined = stored.join(updates, "token_id", "full")
        return joined.select(
            "token_id", vec.alias("vec"), is_changed.alias("is_changed")
        )

    def _tokens_near(self, token_ids: DataFrame, n_ids: int) -> TokenSequence:
        """Prune the sequence to the chunks covering every window with one of these ids, to avoid shuffling the rest."""
        version, start, end = self.latest_note()["sequence"]
        tokens = self.spark.read.schema("pos bigint, token_id bigint").parquet(
            f"{self.root}/{version}/tokens"
        )
        if self._occur_throughout(token_ids):
            return TokenSequence(tokens, start, end)
        size = self._settings.window_size
        chunk_size = chunk_length(size)
        matches = lookup(
            tokens, token_ids, "token_id", n_ids * ROW_OVERHEAD_BYTES, "semi"
        )
        chunks_expr = f"explode(array((pos - {size}) div {chunk_size}, (pos + {size}) div {chunk_size})) AS stretch"
        # Checkpoint so the lookup runs only once: joining a non-broadcast vocabulary scans the result twice.
        affected_chunks = checkpointed(matches.selectExpr(chunks_expr).distinct())
        chunk_ids = broadcast_if_small(
            affected_chunks, (end // chunk_size + 2) * ROW_OVERHEAD_BYTES
        )
        pruned = tokens.selectExpr("*", f"pos div {chunk_size} AS stretch").join(
            chunk_ids, "stretch", "semi"
        )
        return TokenSequence(pruned.drop("stretch"), start, end)

    def _occur_throughout(self, token_ids: DataFrame) -> bool:
        """Return whether every probe contains one of these ids, meaning pruning would keep nearly the whole sequence."""
        probes = self.latest_note().get("probes")
        if not probes or not all(probes):
            return False
        probe_ids_sql = ", ".join(map(str, set().union(*probes)))
        matched_ids = {
            row.token_id
            for row in token_ids.filter(f"token_id IN ({probe_ids_sql})").collect()
        }
        return all(matched_ids.intersection(ids) for ids in probes)
