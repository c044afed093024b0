"""The results of ``windrow.queries.windows`` in DuckDB's SQL."""

from windrow.queries.data_sql import (
    BASE_CTES,
    all_finite,
    pack_vector,
    packed_windows,
    ordered_token_sequence,
    sliding_windows,
)

PACKED_BATCHES = f"""{BASE_CTES}
SELECT window_idx, printf('batch_%04d', batch_no) AS batch_name,
       {pack_vector("features")} AS feature_bytes, {pack_vector("target_vec")} AS target_bytes
FROM token_windows"""

WIDE_BATCH_DIGESTS = f"""{BASE_CTES}
SELECT window_idx, batch_name, sha256(feature_bytes) AS feature_sha256, sha256(target_bytes) AS target_sha256
FROM ({packed_windows("wide_embedding_lines", dim=300, size=4, batch_size=1000)})"""

LONGER_PACKED_BATCHES = BASE_CTES + packed_windows(
    "embedding_lines", dim=4, size=8, batch_size=2000
)

RUN_STATISTICS = f"""{BASE_CTES}
SELECT 'numEmbeddings' AS stat_name, count(*) AS stat_value FROM checked_embeddings WHERE reason IS NULL
UNION ALL SELECT 'numTokens', count(*) FROM tokens
UNION ALL SELECT 'numWindows', count(*) FROM token_windows
UNION ALL SELECT 'windowSize', 4
UNION ALL SELECT 'embeddingDim', 4
UNION ALL SELECT 'numBatches', count(DISTINCT batch_no) FROM token_windows"""

ID_WINDOWS = f"{BASE_CTES} SELECT window_idx, context_ids, target_id FROM token_windows"

WINDOW_FEATURES = f"""{BASE_CTES}
SELECT window_idx, features, target_vec, len([flag FOR flag IN known IF NOT flag])::INTEGER AS n_unknown
FROM token_windows"""

BATCH_MANIFEST = f"""{BASE_CTES}
SELECT batch_no, min(window_idx) AS first_window, count(*) AS n_windows,
       arg_min(file_path, window_idx) AS first_path, arg_min(line_no, window_idx) AS first_line,
       count(*) FILTER (NOT list_bool_and(known[1:4])) AS n_unknown_contexts,
       count(*) FILTER (NOT known[5]) AS n_unknown_targets
FROM token_windows GROUP BY batch_no"""

WINDOW_SLICE = f"""{BASE_CTES}
SELECT window_idx, batch_no, context_ids, target_id FROM token_windows WHERE window_idx >= 1500 AND window_idx < 2500"""

FINITE_WINDOW_EXAMPLES = f"""{BASE_CTES}
SELECT row_number() OVER (ORDER BY window_idx) - 1 AS row_idx, window_idx, features, target_vec[4] AS target_value
FROM token_windows WHERE {all_finite("features || target_vec")}"""

_REFRESHED_TOKENS = """(
    SELECT pos, token_id, coalesce(updates.vec, old.vec) AS vec, coalesce(updates.vec = old.vec, true) AS is_known
    FROM token_sequence AS old LEFT JOIN updates USING (token_id))"""

CHANGED_WINDOWS = f"""{BASE_CTES}
SELECT pos AS window_idx, len([same FOR same IN known IF NOT same])::INTEGER AS n_changed, features, target_vec
FROM ({sliding_windows(_REFRESHED_TOKENS)}) WHERE n_changed > 0"""

_DAY = "make_timestamp(epoch_us(arrived_at))::DATE"
_IS_NEW = f"{_DAY} = (SELECT max({_DAY}) FROM tokens)"

APPENDED_WINDOWS = f"""{BASE_CTES}
SELECT pos AS window_idx, pos // 1000 AS batch_no, context_ids, target_id,
       pos + 4 >= (SELECT count(*) FROM tokens WHERE NOT {_IS_NEW}) AS is_new
FROM ({sliding_windows(ordered_token_sequence(f"{_IS_NEW}, file_path, line_no"))})"""

DOCUMENT_WINDOWS = f"{BASE_CTES} SELECT seq_id, start_pos, context_ids, target_id FROM document_windows"

DOCUMENT_BATCHES = f"""{BASE_CTES}
SELECT row_number() OVER (ORDER BY seq_id, start_pos) - 1 AS window_idx, window_idx // 1000 AS batch_no,
       seq_id, start_pos, features, target_vec
FROM document_windows"""

DOCUMENT_WINDOW_COUNTS = f"""{BASE_CTES}
SELECT seq_id, count(token_id) AS n_tokens, max(pos) - min(pos) + 1 - count(token_id) AS n_missing,
       (SELECT count(*) FROM document_windows WHERE seq_id = feed.seq_id) AS n_windows
FROM (SELECT DISTINCT * FROM sequence_tokens) AS feed GROUP BY seq_id"""

_EVENT_TOKENS = """(
    SELECT row_number() OVER (ORDER BY ts, event_id, user_id) - 1 AS pos, user_id AS token_id,
           coalesce(embedding::DOUBLE[], [0::DOUBLE FOR place IN range(64)]) AS vec, embedding IS NOT NULL AS is_known
    FROM events LEFT JOIN (FROM embeddings WHERE len(embedding) = 64 AND list_count(embedding) = 64) ON vec_id = user_id
    WHERE ts IS NOT NULL AND user_id IS NOT NULL)"""

EVENT_WINDOWS = f"SELECT pos AS window_idx, target_id, features, target_vec FROM ({sliding_windows(_EVENT_TOKENS)})"
