"""What the jobs in ``windrow.queries.streams`` hold once all rows have arrived, in DuckDB's SQL."""

from windrow.queries.data_sql import BASE_CTES, ordered_token_sequence, sliding_windows
from windrow.queries.runs_sql import LOG_LINES


def _utc_hour(timestamp: str) -> str:
    return f"date_trunc('hour', make_timestamp(epoch_us({timestamp})))"


WINDOWS_BY_ARRIVAL = f"""{BASE_CTES}
SELECT pos AS window_idx, pos // 1000 AS batch_no, features, target_vec
FROM ({sliding_windows(ordered_token_sequence("arrived_at, file_path, line_no"))})"""

LIVE_EMBEDDINGS = f"""{BASE_CTES}
SELECT token_id, coalesce(updates.vec, vectors.vec) AS vec,
       updates.file_path AS update_path, updates.line_no AS update_line
FROM vectors FULL JOIN updates USING (token_id)"""

INGESTED_EXAMPLES = f"""{BASE_CTES}
SELECT file_path, line_no, make_timestamp(epoch_us(arrived_at)) AS arrived_at, features, target_value FROM examples"""

HOURLY_LOSS = f"""{BASE_CTES}
SELECT {_utc_hour("arrived_at")} AS hour_start, count(*) AS n_examples, avg(error * error) AS mse
FROM scored_examples GROUP BY hour_start"""

HOURLY_UNKNOWN_RATE = f"""{BASE_CTES}
SELECT {_utc_hour("emitted_at")} AS hour_start, count(*) AS n_tokens, count(*) FILTER (NOT is_known) AS n_unknown,
       n_unknown / n_tokens AS unknown_share
FROM document_tokens WHERE emitted_at IS NOT NULL GROUP BY hour_start"""

RUN_PROGRESS = f"""{LOG_LINES}
SELECT run_id, count(*) AS n_iterations, arg_max(iteration, line_no) AS last_iteration,
       arg_max(iteration_epoch, line_no) AS last_epoch, arg_max(iteration_score, line_no) AS last_score,
       min(iteration_score) FILTER (isfinite(iteration_score)) AS min_score
FROM log_lines WHERE iteration IS NOT NULL GROUP BY run_id"""
