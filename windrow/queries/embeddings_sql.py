"""The results of ``windrow.queries.embeddings`` in DuckDB's SQL."""

from windrow.queries.data_sql import BASE_CTES, pack_vector

LATEST_EMBEDDINGS = (
    f"{BASE_CTES} SELECT token_id, vec, file_path, line_no, n_lines FROM vectors"
)

UPSERTED_EMBEDDINGS = f"""{BASE_CTES}
SELECT token_id, coalesce(updates.vec, vectors.vec) AS vec,
       CASE WHEN vectors.vec IS NULL THEN 'inserted' WHEN updates.vec IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM vectors FULL JOIN updates USING (token_id)"""

EMBEDDED_TOKENS = f"{BASE_CTES} SELECT pos, token_id, vec, is_known FROM token_sequence"

PACKED_EMBEDDINGS = (
    f"{BASE_CTES} SELECT token_id, {pack_vector('vec')} AS vec_bytes FROM vectors"
)
