"""The results of ``windrow.queries.scoring`` in DuckDB's SQL."""

from windrow.queries.data_sql import BASE_CTES, all_finite, with_outputs
from windrow.queries.runs_sql import UNPACKED_PAIRS

SCORED_ROWS = f"{BASE_CTES} SELECT file_path, line_no, target_value, prediction FROM scored_examples"

LOSS_BY_SPLIT = f"""{BASE_CTES}
SELECT split_name, count(*) AS n_examples, avg(error * error) AS mse FROM scored_examples GROUP BY split_name"""

_ERRORS_BY_MODEL = " UNION ALL ".join(
    f"""SELECT '{name}' AS model_name, split_name, pow(target_value - outputs[1], 2) AS loss
        FROM {with_outputs("examples", name, 50, hidden_size, 1)}"""
    for name, hidden_size in {
        "rows_main": 128,
        "rows_pruned": 128,
        "rows_medium": 32,
        "rows_small": 8,
    }.items()
)

RANKED_MODELS = f"""{BASE_CTES}
SELECT model_name, avg(loss) FILTER (split_name = 'train') AS train_mse,
       avg(loss) FILTER (split_name = 'valid') AS valid_mse,
       (row_number() OVER (ORDER BY valid_mse, model_name))::INTEGER AS model_rank
FROM ({_ERRORS_BY_MODEL}) WHERE model_name IN (SELECT model_name FROM model_weights) GROUP BY model_name"""

LOSS_BY_FILE = f"""{BASE_CTES}
SELECT file_path, count(*) AS n_examples, avg(error * error) AS mse, avg(error) AS mean_error,
       max(abs(error)) AS max_abs_error
FROM scored_examples GROUP BY file_path"""

WORST_ROWS = f"""{BASE_CTES}
SELECT file_path, line_no, split_name, target_value, prediction, error * error AS squared_error
FROM scored_examples QUALIFY row_number() OVER (PARTITION BY split_name ORDER BY squared_error DESC, row_idx) <= 100"""


def _score_windows(windows: str) -> str:
    finite_windows = (
        f"(SELECT * FROM {windows} WHERE {all_finite('features || target_vec')})"
    )
    return f"""(
        SELECT *, list_avg([pow(outputs[place] - target_vec[place], 2) FOR place IN range(1, 5)]) AS loss
        FROM {with_outputs(finite_windows, "windows_main", 16, 128, 4)})"""


SCORED_WINDOWS = f"""{BASE_CTES}
SELECT window_idx, target_id, outputs AS prediction, loss AS mse FROM {_score_windows("token_windows")}"""

LOSS_BY_TARGET = f"""{BASE_CTES}
SELECT target_id, known[5] AS is_known, count(*) AS n_windows, avg(loss) AS mse
FROM {_score_windows("document_windows")} GROUP BY target_id, known[5]"""

LOSS_BY_ZERO_FILL = f"""{BASE_CTES}
SELECT len([flag FOR flag IN known[1:4] IF NOT flag])::INTEGER AS n_unknown_context, known[5] AS is_target_known,
       count(*) AS n_windows, avg(loss) AS mse
FROM {_score_windows("token_windows")} GROUP BY ALL"""

_WINDOW_RECORDS = (
    f"(FROM ({UNPACKED_PAIRS}) WHERE len(features) = 16 AND len(target_vec) = 4)"
)

LOSS_BY_RUN = f"""
SELECT run_id, count(loss) AS n_windows, count(*) - count(loss) AS n_skipped, avg(loss) AS mse
FROM (SELECT DISTINCT run_id, batch_no, record_no FROM packed_pairs)
LEFT JOIN {_score_windows(_WINDOW_RECORDS)} USING (run_id, batch_no, record_no)
GROUP BY run_id"""
