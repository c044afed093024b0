"""The results of ``windrow.queries.inputs`` in DuckDB's SQL."""

from windrow.queries.data_sql import BASE_CTES, exclude_hidden_files

NUMBERED_LINES = f"""
SELECT row_number() OVER (ORDER BY file_path, line_no) - 1 AS line_idx, file_path, line_text
FROM {exclude_hidden_files("training_lines")}"""

PARSED_EMBEDDINGS = f"""{BASE_CTES}
SELECT file_path, line_no, token_id, vec FROM checked_embeddings WHERE reason IS NULL"""

TOKEN_POSITIONS = (
    f"{BASE_CTES} SELECT pos, token_id, file_path, line_no FROM token_sequence"
)

NUMERIC_ROWS = f"""{BASE_CTES}
SELECT file_path, line_no, features, target_value FROM checked_rows WHERE numbers IS NOT NULL"""

ORDERED_SPLIT = f"""{BASE_CTES}
SELECT row_idx, file_path, line_no, split_name, features, target_value FROM examples"""

_INPUTS = {"token_lines": "checked_tokens", "embedding_lines": "checked_embeddings"}

INPUT_CHECK = BASE_CTES + " UNION ALL ".join(f"""
    SELECT '{name}' AS input_name, count(DISTINCT file_path) AS n_files, count(*) AS n_lines, count(reason) AS n_bad,
           first(file_path ORDER BY file_path, line_no) FILTER (reason IS NOT NULL) AS first_bad_path,
           first(line_no ORDER BY file_path, line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
           count(reason) = 0 AS passed
    FROM {cte}""" for name, cte in _INPUTS.items())

REJECTED_LINES = BASE_CTES + " UNION ALL ".join(
    f" SELECT '{name}' AS input_name, file_path, line_no, reason, line_text FROM {cte} WHERE reason IS NOT NULL"
    for name, cte in _INPUTS.items()
)

TRAINING_FILE_REPORT = f"""{BASE_CTES}
SELECT file_path, count(*) AS n_lines, count(*) FILTER (is_example) AS n_examples,
       count(numbers) FILTER (NOT is_example) AS n_unfit, count(*) - count(numbers) AS n_not_numeric,
       min(len(numbers) - 1)::INTEGER AS min_features, max(len(numbers) - 1)::INTEGER AS max_features
FROM checked_rows GROUP BY file_path"""

TOKEN_COVERAGE = f"""{BASE_CTES}
SELECT token_id, coalesce(used.n, 0) AS n_tokens, coalesce(stored.n, 0) AS n_vector_lines,
       CASE WHEN stored.n IS NULL THEN 'unknown' WHEN used.n IS NULL THEN 'unused' ELSE 'known' END AS coverage
FROM (SELECT token_id, count(*) AS n FROM tokens GROUP BY token_id) AS used
FULL JOIN (SELECT token_id, count(*) AS n FROM checked_embeddings WHERE reason IS NULL GROUP BY token_id) AS stored
USING (token_id)"""
