"""Field parsing rules shared by all text inputs.

A line is split on its delimiter, trailing empty fields are dropped, and each remaining field is trimmed of
characters up to U+0020. Regex quantifiers are possessive so that validating a line takes linear time and constant
stack space, regardless of its length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nullif, regexp_extract, rlike

# Number formats accepted for IDs, counts, training values and vector values.
ID_PATTERN = r"[-+]?[0-9]++"
COUNT_PATTERN = r"[0-9]{1,18}"
PLAIN_NUMBER_PATTERN = r"[-+]?[0-9]*\.?[0-9]+"
_DECIMAL_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?"
_HEXADECIMAL_PATTERN = (
    r"0[xX](?:[0-9a-fA-F]++\.?+[0-9a-fA-F]*+|\.[0-9a-fA-F]++)[pP][-+]?[0-9]++"
)
DOUBLE_PATTERN = (
    rf"[-+]?(?:NaN|Infinity|(?:{_HEXADECIMAL_PATTERN}|{_DECIMAL_PATTERN})[fFdD]?)"
)

PADDING_PATTERN = r"[\x00-\x20]*+"
NON_TAB_PADDING_PATTERN = r"[\x00-\x08\x0a-\x20]*+"


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``."""
    return rlike(text, lit(rf"\A{pattern}\z"))


def extract(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from a full match, or return null if there is no match or the group is empty."""
    return nullif(regexp_extract(text, rf"\A{pattern}\z", group), lit(""))


def split_fields(text: str, delimiter: str) -> Column:
    """Split a line with at least one field into untrimmed fields. ``text`` is a column name or SQL expression."""
    return expr(f"split(trim(TRAILING '{delimiter}' FROM {text}), '{delimiter}')")


def to_token_id(digits: Column) -> Column:
    """Cast a string matching ``ID_PATTERN`` to a token ID, or null if it overflows a 32-bit integer."""
    return digits.try_cast("int").cast("bigint")


def number_list_pattern(
    number_pattern: str, length: int | None = None, padding: str = PADDING_PATTERN
) -> str:
    """Build a regex for one or more comma-separated ``number_pattern`` fields (exactly ``length``, if given)."""
    field = f"{padding}(?>{number_pattern}){padding}"
    quantifier = "*" if length is None else f"{{{length - 1}}}"
    return f"{field}(?:,{field}){quantifier}+,*+"


def to_doubles(text: str) -> Column:
    """Parse a string matching ``number_list_pattern`` into an array of doubles."""
    return split_fields(text, ",").try_cast("array<double>")
