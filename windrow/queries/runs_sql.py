"""The results of ``windrow.queries.runs`` in DuckDB's SQL."""

from windrow.queries.data_sql import DOUBLE, to_double
from windrow.sources.statistics import STATISTIC_COLUMNS


def _extract_group(pattern: str, group: int = 1) -> str:
    return f"nullif(regexp_extract(line_text, '^{pattern}$', {group}), '')"


def _unpack_vector(packed: str) -> str:
    """Build a SQL expression that arithmetically decodes big-endian IEEE 754 bytes into a list of doubles."""
    words = f"[('0x' || substr(hex({packed}), 16 * n + 1, 16))::UBIGINT FOR n IN range(octet_length({packed}) // 8)]"
    exponent = "((bits >> 52) & 2047)::INTEGER"
    fraction = "(bits & ((1::UBIGINT << 52) - 1))::DOUBLE / pow(2, 52)"
    magnitude = f"""CASE {exponent}
        WHEN 2047 THEN if({fraction} = 0, 'Infinity', 'NaN')::DOUBLE
        WHEN 0 THEN {fraction} * pow(2, -1022)
        ELSE (1 + {fraction}) * pow(2, {exponent} - 1023) END"""
    return f"if(octet_length({packed}) % 8 = 0, [if(bits >> 63 = 1, -1, 1) * {magnitude} FOR bits IN {words}], NULL)"


_COUNT = "([0-9]{1,18})"
_RECORDS = "(SELECT DISTINCT * FROM packed_pairs)"

UNPACKED_PAIRS = f"""
SELECT *, features IS NULL OR target_vec IS NULL AS is_damaged
FROM (SELECT run_id, batch_no, record_no,
             {_unpack_vector("feature_bytes")} AS features, {_unpack_vector("target_bytes")} AS target_vec
      FROM {_RECORDS})"""

_LAST_VALUES = ", ".join(
    f"arg_max({_extract_group(f'{name}: {_COUNT}')}::BIGINT, line_no) AS {column}"
    for name, column in STATISTIC_COLUMNS.items()
)

STATISTICS_BY_RUN = (
    f"SELECT run_id, {_LAST_VALUES} FROM run_stats_lines GROUP BY run_id"
)

RUN_AUDIT = f"""
SELECT run_id, n_records, n_batches, n_misshapen,
       CASE WHEN num_embeddings + num_tokens + num_windows + window_size + embedding_dim + num_batches IS NULL
                THEN 'no_stats'
            WHEN num_windows != greatest(0, num_tokens - window_size) THEN 'bad_stats'
            WHEN n_records != num_windows OR n_batches != num_batches THEN 'wrong_count'
            WHEN n_misshapen > 0 THEN 'wrong_shape'
            ELSE 'ok' END AS verdict
FROM (
    SELECT run_id, {", ".join(STATISTIC_COLUMNS.values())},
           count(record_no) AS n_records, count(DISTINCT batch_no) AS n_batches,
           if(window_size + embedding_dim IS NULL, NULL, count(record_no) FILTER (
               octet_length(feature_bytes) IS DISTINCT FROM 8::HUGEINT * window_size * embedding_dim
               OR octet_length(target_bytes) IS DISTINCT FROM 8::HUGEINT * embedding_dim)) AS n_misshapen
    FROM {_RECORDS} FULL JOIN ({STATISTICS_BY_RUN}) USING (run_id)
    GROUP BY run_id, {", ".join(STATISTIC_COLUMNS.values())})"""

MISSING_BATCHES = f"""
WITH expected AS (
    SELECT run_id, coalesce(max(num_batches), max(batch_no)::HUGEINT + 1, 0) AS n
    FROM packed_pairs FULL JOIN ({STATISTICS_BY_RUN}) USING (run_id) GROUP BY run_id
), posts AS (
    SELECT run_id, batch_no FROM packed_pairs JOIN expected USING (run_id) WHERE batch_no >= 0 AND batch_no < n
    UNION SELECT run_id, n FROM expected WHERE n >= 0
)
SELECT run_id, try_cast(lag(batch_no, 1, -1) OVER (PARTITION BY run_id ORDER BY batch_no) + 1 AS BIGINT) AS first_batch,
       (batch_no - 1)::BIGINT AS last_batch
FROM posts QUALIFY first_batch <= last_batch"""

REWINDOWED_RUNS = f"""
WITH kept AS (
    SELECT run_id, row_number() OVER in_order AS place, hex(feature_bytes) AS context, hex(target_bytes) AS target,
           context IS DISTINCT FROM lag(context[65:] || target) OVER in_order AS starts_stretch
    FROM {_RECORDS} WHERE octet_length(feature_bytes) IN (96, 128) AND octet_length(target_bytes) = 32
    WINDOW in_order AS (PARTITION BY run_id ORDER BY batch_no, record_no)
), stretches AS (
    SELECT run_id, stretch_no, string_agg(if(starts_stretch, context, '') || target, '' ORDER BY place) AS vectors
    FROM (SELECT *, sum(starts_stretch::INTEGER) OVER (PARTITION BY run_id ORDER BY place) AS stretch_no FROM kept)
    GROUP BY ALL
), windows AS (
    SELECT run_id, stretch_no, unnest(range(length(vectors) // 64 - 8)) AS skipped,
           unnest([vectors[64 * n + 1 : 64 * n + 576] FOR n IN range(length(vectors) // 64 - 8)]) AS nine
    FROM stretches
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY stretch_no, skipped) - 1 AS window_idx,
       window_idx // 1000 AS new_batch_no, unhex(nine[:512]) AS feature_bytes, unhex(nine[513:]) AS target_bytes
FROM windows"""

MERGED_RUNS = f"""
SELECT row_number() OVER (ORDER BY run_id, batch_no, record_no) - 1 AS pair_idx, pair_idx // 1000 AS new_batch_no, *
FROM {_RECORDS} WHERE octet_length(feature_bytes) = 128 AND octet_length(target_bytes) = 32"""

_ITERATION = f"Iteration {_COUNT} completed in epoch {_COUNT} with score: ({DOUBLE})"
_TIME = r"Time: (\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?)"

LOG_LINES = f"""
WITH log_lines AS (
    SELECT *, {to_double("iteration_text")} AS iteration_score, {to_double("score_text")} AS score
    FROM (SELECT DISTINCT run_id, line_no,
                 {_extract_group(f"=== Epoch {_COUNT} Start ===")}::BIGINT AS started,
                 try_cast({_extract_group(_TIME)} AS TIMESTAMP) AS started_at,
                 {_extract_group(_ITERATION, 1)}::BIGINT AS iteration,
                 {_extract_group(_ITERATION, 2)}::BIGINT AS iteration_epoch,
                 {_extract_group(_ITERATION, 3)} AS iteration_text,
                 {_extract_group(f"=== Epoch {_COUNT} End ===")}::BIGINT AS ended,
                 {_extract_group(f"Duration: {_COUNT}ms")}::BIGINT AS total_ms,
                 {_extract_group(f"Score: ({DOUBLE})")} AS score_text
          FROM training_log_lines)
)"""

LOGGED_EPOCHS = f"""{LOG_LINES}, marks AS (
    SELECT run_id, coalesce(started, ended) AS epoch,
           max(line_no) FILTER (started IS NOT NULL) AS start_line, max(line_no) FILTER (ended IS NOT NULL) AS end_line
    FROM log_lines WHERE epoch IS NOT NULL GROUP BY ALL
), epochs AS (
    SELECT marks.run_id, epoch, times.started_at, durations.total_ms, scores.score
    FROM marks
    LEFT JOIN log_lines AS times ON times.run_id = marks.run_id AND times.line_no = start_line + 1
    LEFT JOIN log_lines AS durations ON durations.run_id = marks.run_id AND durations.line_no = end_line + 1
    LEFT JOIN log_lines AS scores ON scores.run_id = marks.run_id AND scores.line_no = end_line + 2
)
SELECT own.run_id, own.epoch, own.started_at, own.total_ms,
       own.total_ms - if(own.epoch = 1, 0, previous.total_ms) AS epoch_ms, own.score
FROM epochs AS own LEFT JOIN epochs AS previous ON previous.run_id = own.run_id AND previous.epoch = own.epoch - 1"""

SCORE_CURVE = f"""{LOG_LINES}
SELECT run_id, iteration // 10 * 10 AS first_iteration, count(*) AS n_scores,
       count(*) FILTER (NOT isfinite(iteration_score)) AS n_not_finite,
       avg(iteration_score) FILTER (isfinite(iteration_score)) AS mean_score,
       max(iteration_score) FILTER (isfinite(iteration_score)) AS max_score
FROM log_lines WHERE iteration IS NOT NULL GROUP BY ALL"""

RUN_OUTCOMES = f"""{LOG_LINES}
SELECT run_id, count(iteration) AS n_iterations, arg_max(ended, line_no) AS last_ended_epoch,
       arg_min(iteration, line_no) FILTER (NOT isfinite(iteration_score)) AS diverged_iteration,
       CASE WHEN diverged_iteration IS NOT NULL THEN 'diverged'
            WHEN arg_max(ended IS NOT NULL, line_no) FILTER (coalesce(started, iteration, ended) IS NOT NULL)
                THEN 'finished'
            ELSE 'stopped' END AS outcome
FROM log_lines GROUP BY run_id"""
