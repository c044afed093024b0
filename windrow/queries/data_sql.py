"""Single-node reference implementation of the parsing rules and shared datasets in DuckDB SQL.

The other ``*_sql`` modules build on these common table expressions; DuckDB skips any that a statement does not
reference.
"""

from __future__ import annotations

DOUBLE = (
    r"[-+]?(?:NaN|Infinity|(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][-+]?[0-9]+)[fFdD]?)"
)
ZEROS = "[0, 0, 0, 0]::DOUBLE[]"


def split_fields(text: str, separator: str) -> str:
    """Return SQL that splits a string into trimmed fields, dropping trailing empty fields."""
    body = f"rtrim({text}, {separator})"
    trimmed = r"regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    return f"if({body} = '', []::VARCHAR[], [{trimmed} FOR field IN string_split({body}, {separator})])"


def to_id(text: str) -> str:
    return f"if(regexp_full_match({text}, '[-+]?[0-9]+'), try_cast({text} AS INTEGER), NULL)::BIGINT"


def to_double(text: str) -> str:
    """Return SQL that parses a decimal or hexadecimal double, yielding null for invalid input."""
    hex_pattern = r"'0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([-+]?[0-9]+)'"
    integer_part, fraction, exponent = (
        f"regexp_extract({text}, {hex_pattern}, {group})" for group in (1, 2, 3)
    )
    return f"""CASE
        WHEN NOT regexp_full_match({text}, '{DOUBLE}') THEN NULL
        WHEN {text} LIKE '%NaN' THEN 'NaN'::DOUBLE
        WHEN {text} ILIKE '%x%' THEN if({text} LIKE '-%', -1, 1)
            * try_cast('0x' || {integer_part} || {fraction} AS UBIGINT)::DOUBLE
            * pow(2, try_cast({exponent} AS DOUBLE) - 4 * length({fraction}))
        ELSE try_cast(rtrim({text}, 'fFdD') AS DOUBLE) END"""


def all_finite(vector: str) -> str:
    return f"list_bool_and([isfinite(value) FOR value IN {vector}])"


def pack_vector(vector: str) -> str:
    """Return SQL that encodes a vector as big-endian IEEE 754 bytes, computing the bits arithmetically."""
    estimate = "floor(log2(abs(value)))"
    exponent = (
        f"greatest({estimate} - (pow(2, {estimate}) > abs(value))::INTEGER, -1022)"
    )
    magnitude = f"""CASE
        WHEN isnan(value) THEN 4095::UBIGINT << 51
        WHEN isinf(value) THEN 2047::UBIGINT << 52
        WHEN value = 0 THEN 0
        ELSE (({exponent} + 1022)::UBIGINT << 52) + (abs(value) / pow(2, {exponent}) * pow(2, 52))::UBIGINT END"""
    bits = f"({magnitude})::UBIGINT + if(signbit(value), 9223372036854775808::UBIGINT, 0::UBIGINT)"
    return f"unhex(array_to_string([lpad(hex({bits}), 16, '0') FOR value IN {vector}], ''))"


def exclude_hidden_files(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE NOT regexp_matches(file_path, '(^|/)[_.]'))"


def _checked_vectors(table: str, dim: int = 4) -> str:
    vector_text = r"regexp_replace(regexp_replace(parts[2], '^\[', ''), '\]$', '')"
    return f"""
        SELECT *, CASE WHEN len(parts) != 2 THEN 'fields'
                       WHEN token_id IS NULL THEN 'id'
                       WHEN len(vec) = 0 OR list_count(vec) < len(vec) THEN 'number'
                       WHEN len(vec) != {dim} THEN 'length' END AS reason
        FROM (SELECT *, {to_id("parts[1]")} AS token_id, [{to_double("item")} FOR item IN {split_fields(vector_text, "','")}] AS vec
              FROM (SELECT *, {split_fields("line_text", "chr(9)")} AS parts FROM {exclude_hidden_files(table)}))"""


def _latest_vectors(checked: str) -> str:
    return f"""
        SELECT token_id, vec, file_path, line_no, count(*) OVER (PARTITION BY token_id) AS n_lines
        FROM {checked} WHERE reason IS NULL
        QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY file_path DESC, line_no DESC) = 1"""


def packed_windows(table: str, dim: int, size: int, batch_size: int) -> str:
    """Return SQL for packed token windows of the given size and their batch names, using the embeddings in ``table``."""
    context = " || ".join(
        f"lead(bytes, {offset}) OVER in_order" for offset in range(size)
    )
    return f"""
        SELECT row_number() OVER in_order - 1 AS window_idx,
               printf('batch_%04d', window_idx // {batch_size}) AS batch_name,
               {context} AS feature_bytes, lead(bytes, {size}) OVER in_order AS target_bytes
        FROM (SELECT file_path, line_no, coalesce(known, unhex(repeat('00', {8 * dim}))) AS bytes
              FROM tokens LEFT JOIN (SELECT token_id, {pack_vector("vec")} AS known
                                     FROM ({_latest_vectors(f"({_checked_vectors(table, dim)})")})) USING (token_id))
        WINDOW in_order AS (ORDER BY file_path, line_no)
        QUALIFY target_bytes IS NOT NULL"""


def sliding_windows(tokens: str, partition_clause: str = "") -> str:
    """Return SQL for sliding windows over five consecutive positions.

    ``tokens`` must have the columns ``pos``, ``token_id``, ``vec`` and ``is_known``.
    """
    return f"""
        SELECT *, ids[1:4] AS context_ids, ids[5] AS target_id, flatten(vecs[1:4]) AS features, vecs[5] AS target_vec
        FROM (SELECT *, list(token_id) OVER five AS ids, list(vec) OVER five AS vecs, list(is_known) OVER five AS known
              FROM {tokens}
              WINDOW five AS ({partition_clause} ORDER BY pos::HUGEINT RANGE BETWEEN CURRENT ROW AND 4 FOLLOWING))
        WHERE len(ids) = 5"""


def with_embeddings(tokens: str) -> str:
    return f"""(
        SELECT t.*, coalesce(v.vec, {ZEROS}) AS vec, v.vec IS NOT NULL AS is_known
        FROM {tokens} AS t LEFT JOIN vectors AS v ON t.token_id = v.token_id)"""


def ordered_token_sequence(order_by: str) -> str:
    """Return SQL that numbers the tokens in the given order and joins their embeddings."""
    return with_embeddings(
        f"(SELECT row_number() OVER (ORDER BY {order_by}) - 1 AS pos, * FROM tokens)"
    )


def with_outputs(
    relation: str, model_name: str, n_inputs: int, n_hidden: int, n_outputs: int
) -> str:
    """Return SQL that applies a stored network to ``features`` and adds its predictions as the list ``outputs``."""

    def layer_weights(layer: int, n_from: int, n_to: int) -> str:
        return f"""(
            SELECT list(weights ORDER BY to_unit) FROM (
                SELECT to_unit, list(coalesce(weight, 0) ORDER BY from_unit) AS weights
                FROM (SELECT range AS to_unit, unnest(range(-1, {n_from})) AS from_unit FROM range({n_to}))
                LEFT JOIN (FROM model_weights WHERE model_name = '{model_name}' AND layer = {layer})
                USING (from_unit, to_unit)
                GROUP BY to_unit))"""

    def weighted_sum(values: str) -> str:
        return f"list_dot_product(unit, list_prepend(1::DOUBLE, {values}))"

    return f"""(
        SELECT * EXCLUDE (hidden, hidden_units, output_units), [{weighted_sum("hidden")} FOR unit IN output_units] AS outputs
        FROM (SELECT *, [greatest({weighted_sum("features")}, 0) FOR unit IN hidden_units] AS hidden
              FROM (SELECT *, {layer_weights(1, n_inputs, n_hidden)} AS hidden_units, {layer_weights(2, n_hidden, n_outputs)} AS output_units
                    FROM {relation})))"""


BASE_CTES = rf"""
WITH checked_tokens AS (
    SELECT *, CASE WHEN len(parts) != 3 THEN 'fields' WHEN token_id IS NULL THEN 'id' END AS reason
    FROM (SELECT *, {to_id("parts[2]")} AS token_id
          FROM (SELECT *, {split_fields("line_text", "chr(9)")} AS parts FROM {exclude_hidden_files("token_lines")}))
), tokens AS (SELECT file_path, line_no, arrived_at, token_id FROM checked_tokens WHERE reason IS NULL),
checked_embeddings AS ({_checked_vectors("embedding_lines")}),
checked_updates AS ({_checked_vectors("embedding_updates")}),
vectors AS ({_latest_vectors("checked_embeddings")}),
updates AS ({_latest_vectors("checked_updates")}),
token_sequence AS {ordered_token_sequence("file_path, line_no")},
token_windows AS (SELECT pos AS window_idx, pos // 1000 AS batch_no, * FROM ({sliding_windows("token_sequence")})),
document_tokens AS {with_embeddings("(SELECT DISTINCT * FROM sequence_tokens WHERE token_id IS NOT NULL)")},
document_windows AS (SELECT pos AS start_pos, * FROM ({sliding_windows("document_tokens", "PARTITION BY seq_id")})),
checked_rows AS (
    SELECT *, numbers[1:-2] AS features, numbers[-1] AS target_value,
           coalesce(len(numbers) = 51 AND {all_finite("numbers")}, false) AS is_example
    FROM (SELECT *, if(list_bool_and([regexp_full_match(part, '[-+]?[0-9]*\.?[0-9]+') FOR part IN parts]),
                       [try_cast(part AS DOUBLE) FOR part IN parts], NULL) AS numbers
          FROM (SELECT *, {split_fields("line_text", "','")} AS parts FROM {exclude_hidden_files("training_lines")}))
), examples AS (
    SELECT row_number() OVER (ORDER BY file_path, line_no) - 1 AS row_idx, file_path, line_no, arrived_at,
           if(row_idx < count(*) OVER () * 4 // 5, 'train', 'valid') AS split_name, features, target_value
    FROM checked_rows WHERE is_example
), scored_examples AS (
    SELECT *, outputs[1] AS prediction, target_value - prediction AS error
    FROM {with_outputs("examples", "rows_main", 50, 128, 1)}
)"""
