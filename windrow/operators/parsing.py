"""Parse raw lines into typed rows.

The parsers take a batch or streaming DataFrame of lines (``file_path``, ``line_no``, ``line_text``), ignore
hidden files and preserve any other columns. None of them triggers a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    isnull,
    lit,
    rlike,
    size,
    substring_index,
    when,
)

from windrow.functions import fields
from windrow.functions.vectors import is_finite

_IS_HIDDEN_PATH = " OR ".join(
    f"startswith(file_path, '{prefix}') OR contains(file_path, '/{prefix}')"
    for prefix in "_."
)

_ANY_FIELD = r"[^\t]*+"
_ID_FIELD = f"{fields.NON_TAB_PADDING_PATTERN}({fields.ID_PATTERN}){fields.NON_TAB_PADDING_PATTERN}"

# The largest finite double has 309 digits, so only a line with at least that many consecutive digits can overflow.
_HUGE_NUMBER = "[0-9]{309}"


def exclude_hidden_files(lines: DataFrame) -> DataFrame:
    """Drop lines from files with a path component that starts with ``_`` or ``.``."""
    return lines.filter(f"NOT ({_IS_HIDDEN_PATH})")


def with_parsed(rows: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated once, after all filters on other columns.

    Spark inlines a regular column's expression into every filter on it, but does not inline generators.
    """
    return rows.withColumn(output_col, explode(array(expr)))


def _token_line_pattern(id_pattern: str) -> str:
    return rf"{_ANY_FIELD}\t{id_pattern}\t[^\t]++\t*+"


def check_token_lines(lines: DataFrame) -> DataFrame:
    """Validate ``word TAB id TAB frequency`` lines, setting either ``token_id`` or a rejection ``reason``.

    The reason is ``fields`` (not three fields) or ``id`` (not a 32-bit integer). Word and frequency are not validated.
    """
    token_id = fields.to_token_id(
        fields.extract("line_text", _token_line_pattern(_ID_FIELD))
    )
    reason = when(
        fields.matches("line_text", _token_line_pattern(_ANY_FIELD)), "id"
    ).otherwise("fields")
    return with_parsed(exclude_hidden_files(lines), "token_id", token_id).withColumn(
        "reason", when(isnull("token_id"), reason)
    )


def accepted_tokens(checked_lines: DataFrame) -> DataFrame:
    """Keep the token lines that passed validation and drop their raw text."""
    return checked_lines.filter("token_id IS NOT NULL").drop("line_text", "reason")


def parse_tokens(lines: DataFrame) -> DataFrame:
    """Return the valid token lines, with ``token_id`` in place of the text."""
    return accepted_tokens(check_token_lines(lines))


def _embedding_line_pattern(dim: int | None = None) -> str:
    padding = fields.NON_TAB_PADDING_PATTERN
    return rf"{_ID_FIELD}\t{padding}\[?+{fields.number_list_pattern(fields.DOUBLE_PATTERN, dim, padding)}\]?+{padding}\t*+"


def check_embedding_lines(lines: DataFrame, dim: int) -> DataFrame:
    """Validate ``id TAB [v, v, ...]`` lines, setting either ``token_id`` or a rejection ``reason``.

    The reason is the first that applies: ``fields`` (not two fields), ``id`` (not a 32-bit integer), ``number`` (no
    values, or one that is not a double), ``length`` (not ``dim`` values). The brackets are optional.
    """
    token_id = fields.to_token_id(
        fields.extract("line_text", _embedding_line_pattern(dim))
    )
    first_field = substring_index("line_text", "\t", 1)
    reason = (
        when(size(fields.split_fields("line_text", "\t")) != 2, "fields")
        .when(isnull(fields.to_token_id(fields.extract(first_field, _ID_FIELD))), "id")
        .when(~fields.matches("line_text", _embedding_line_pattern()), "number")
        .otherwise("length")
    )
    return with_parsed(exclude_hidden_files(lines), "token_id", token_id).withColumn(
        "reason", when(isnull("token_id"), reason)
    )


def parse_embeddings(lines: DataFrame, dim: int) -> DataFrame:
    """Return the valid embedding lines, with ``token_id`` and ``vec`` in place of the text."""
    values_sql = "replace(replace(split_part(line_text, char(9), 2), '['), ']')"
    valid_lines = check_embedding_lines(lines, dim).filter("token_id IS NOT NULL")
    return valid_lines.withColumn(
        "vec", F.slice(fields.to_doubles(values_sql), 1, dim)
    ).drop("line_text", "reason")


def without_accepted_text(checked_lines: DataFrame) -> DataFrame:
    """Null out the text of valid lines so that the result is cheap to materialize and rescan."""
    return checked_lines.withColumn(
        "line_text", F.expr("if(reason IS NULL, NULL, line_text)")
    )


def select_rejected(checked_lines: DataFrame) -> DataFrame:
    """Return the location, reason and text of the lines rejected by a ``check_*`` function."""
    return checked_lines.filter("reason IS NOT NULL").select(
        "file_path", "line_no", "reason", "line_text"
    )


def _is_numeric(n_fields: int | None = None) -> Column:
    return fields.matches(
        "line_text", fields.number_list_pattern(fields.PLAIN_NUMBER_PATTERN, n_fields)
    )


def _is_example(input_size: int) -> Column:
    return (
        when(~_is_numeric(input_size + 1), False)
        .when(
            rlike("line_text", lit(_HUGE_NUMBER)),
            is_finite(fields.to_doubles("line_text")),
        )
        .otherwise(True)
    )


def with_features_and_target(numeric_lines: DataFrame) -> DataFrame:
    """Replace the text of numeric lines with ``features`` and ``target_value`` (the last field)."""
    parsed = numeric_lines.withColumn("_values", fields.to_doubles("line_text"))
    examples = parsed.selectExpr(
        "*",
        "slice(_values, 1, size(_values) - 1) AS features",
        "element_at(_values, -1) AS target_value",
    )
    return examples.drop("_values", "line_text")


def parse_numeric_rows(lines: DataFrame) -> DataFrame:
    """Parse the comma-separated lines that contain only plain decimal numbers, with any number of fields."""
    return with_features_and_target(exclude_hidden_files(lines).filter(_is_numeric()))


def parse_examples(lines: DataFrame, input_size: int) -> DataFrame:
    """Parse the valid training examples: lines with ``input_size`` features and a target, all finite."""
    checked_lines = with_parsed(
        exclude_hidden_files(lines), "_is_example", _is_example(input_size)
    )
    return with_features_and_target(
        checked_lines.filter("_is_example").drop("_is_example")
    )


def check_training_lines(lines: DataFrame, input_size: int) -> DataFrame:
    """Set ``reason`` on invalid training lines: ``not_numeric``, or ``unfit`` (wrong field count or overflow)."""
    reason = (
        when(_is_example(input_size), None)
        .when(_is_numeric(), "unfit")
        .otherwise("not_numeric")
    )
    return with_parsed(exclude_hidden_files(lines), "reason", reason)


def parse_and_check_training_lines(lines: DataFrame, input_size: int) -> DataFrame:
    """Parse valid lines into ``features`` and ``target_value``; set ``reason`` and ``rejected_text`` on the rest."""
    checked_lines = check_training_lines(lines, input_size).selectExpr(
        "* EXCEPT (line_text)",
        "if(reason IS NULL, line_text, NULL) AS line_text",
        "if(reason IS NULL, NULL, line_text) AS rejected_text",
    )
    return with_features_and_target(checked_lines)
