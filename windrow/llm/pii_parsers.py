"""Parsers that expand an anchor match into a PII span.

Each parser takes the text with A-Z lowercased, the ``start`` and ``end`` of its anchor, and ``floor``, the end of its
previous match, which the new span must not overlap. It returns (start, end, is_valid) for the parsed span, or None if
nothing matches at the anchor. Regexes are only matched at a given position, never used to search the text.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable

ParseResult = tuple[int, int, bool] | None
Parser = Callable[[str, int, int, int], ParseResult]

_MAILBOX_CHARS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_HEX_CHARS = frozenset("0123456789abcdef")

_DOMAIN_PATTERN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
_OBFUSCATED_DOMAIN_PATTERN = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
)
_IPV4_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PHONE_PATTERN = re.compile(r"\(?[0-9][ ().0-9-]{5,22}[0-9](?![0-9])")
_IPV6_PATTERN = re.compile(r"(?<![\w:])[0-9a-f:]{2,38}[0-9a-f](?![\w:])")
_URL_USERINFO_PATTERN = re.compile(r"[^\s/@:]++:[^\s/@]++(?=@[a-z0-9\[])")
_KEYWORD_SEPARATOR_PATTERN = re.compile(
    r"(?![a-z])(?:[ _](?:number|no|nr|id|is)\b)*[ \t.:=#\"']{0,6}"
)
_ASSIGNMENT_PATTERN = re.compile(r"[\"']?[ \t]{0,3}[:=][ \t]{0,3}[\"']?")
_IBAN_PATTERN = re.compile(r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30}")
_SSN_PATTERN = re.compile(r"([0-9]{3})[ -]?([0-9]{2})[ -]?([0-9]{4})(?![0-9])")
_SECRET_PATTERN = re.compile(r"[^\s\"',;]{6,}+")
_HOUSE_NUMBER_AND_STREET_PATTERN = re.compile(r"[0-9]{1,5}[a-z]?(?: [^\W_]+\.?){1,3} ")
_TRAILING_HOUSE_NUMBER_PATTERN = re.compile(r" [0-9]{1,4}[a-z]?\b")
_MAX_STREET_NAME_LENGTH = 60

# Words indicating that a number before "street" or "road" is not a house number.
_STREET_NAME_STOPWORDS = frozenset(
    "a across along an and at by down for from in of on or the to up with".split()
)


def email(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _scan_backward(text, start, floor, _MAILBOX_CHARS.__contains__)
    domain = _DOMAIN_PATTERN.match(text, end)
    return (span_start, domain.end(), True) if domain and span_start < start else None


def spelt_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an obfuscated email address such as ``name [at] host [dot] org``."""
    start -= text[start - 1 : start] == " "
    span_start = _scan_backward(text, start, floor, _MAILBOX_CHARS.__contains__)
    domain = _OBFUSCATED_DOMAIN_PATTERN.match(text, end)
    return (span_start, domain.end(), True) if domain and span_start < start else None


def ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _IPV4_PATTERN.match(text, start)
    return match and (
        *match.span(),
        all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")),
    )


def ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv6 address. Require at least three explicit groups, since ``a::b`` is usually source code."""
    match = _IPV6_PATTERN.match(
        text,
        _scan_backward(text, start, max(floor, start - 4), _HEX_CHARS.__contains__),
    )
    if not match:
        return None
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return *match.span(), False
    return *match.span(), sum(map(bool, match[0].split(":"))) >= 3


def card(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _DIGIT_GROUPS_PATTERN.match(text, start)
    return match and (
        *match.span(),
        16 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(digits),
    )


def phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _INTERNATIONAL_PHONE_PATTERN.match(text, start)
    return match and (*match.span(), 8 <= len(_extract_digits(match[0])) <= 15)


def local_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _match_after_keyword(
        text, start, end, _KEYWORD_SEPARATOR_PATTERN, _PHONE_PATTERN
    )
    return match and (*match.span(), 7 <= len(_extract_digits(match[0])) <= 15)


def login(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the ``user:password`` credentials between a URL's scheme and host."""
    match = _URL_USERINFO_PATTERN.match(text, end)
    return match and (*match.span(), text[start - 1 : start].isalnum())


def iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the longest prefix of whole groups with a valid IBAN checksum, since a word may follow the number."""
    match = _match_after_keyword(
        text, start, end, _KEYWORD_SEPARATOR_PATTERN, _IBAN_PATTERN
    )
    groups = match[0].split(" ") if match else []
    while len(candidate := "".join(groups)) >= 15:
        if (
            int("".join(str(int(char, 36)) for char in candidate[4:] + candidate[:4]))
            % 97
            == 1
        ):
            return match.start(), match.start() + len(" ".join(groups)), True
        groups.pop()
    return None


def social_security(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _match_after_keyword(
        text, start, end, _KEYWORD_SEPARATOR_PATTERN, _SSN_PATTERN
    )
    if not match:
        return None
    area, group, serial = map(int, match.groups())
    return *match.span(), 0 < area < 900 and area != 666 and group > 0 and serial > 0


def account(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _match_after_keyword(
        text, start, end, _KEYWORD_SEPARATOR_PATTERN, _DIGIT_GROUPS_PATTERN
    )
    return match and (*match.span(), 6 <= len(_extract_digits(match[0])) <= 20)


def secret(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the value assigned to a password or key. Purely alphabetic values are rejected as prose."""
    match = _match_after_keyword(text, start, end, _ASSIGNMENT_PATTERN, _SECRET_PATTERN)
    return match and (*match.span(), not match[0].rstrip(".!?").isalpha())


def street(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a street address: a house number, name and street type, or a compound name followed by the number."""
    if text[end : end + 1].isalnum():
        return None
    if text[start - 1 : start].isalpha():
        house_number = (
            _TRAILING_HOUSE_NUMBER_PATTERN.match(text, end)
            if text.startswith(("stra", "gasse"), start)
            else None
        )
        return house_number and (
            _scan_backward(text, start, floor, str.isalpha),
            house_number.end(),
            True,
        )
    for span_start in range(max(floor, start - _MAX_STREET_NAME_LENGTH), start):
        if not text[span_start - 1 : span_start].isalnum() and (
            match := _HOUSE_NUMBER_AND_STREET_PATTERN.fullmatch(text, span_start, start)
        ):
            return span_start, end, _STREET_NAME_STOPWORDS.isdisjoint(match[0].split())
    return None


def _scan_backward(
    text: str, position: int, floor: int, predicate: Callable[[str], bool]
) -> int:
    while position > floor and predicate(text[position - 1]):
        position -= 1
    return position


def _match_after_keyword(
    text: str,
    start: int,
    end: int,
    separator_pattern: re.Pattern,
    value_pattern: re.Pattern,
) -> re.Match | None:
    """Match the value after a keyword, provided the keyword is not part of a longer word."""
    separator = (
        None
        if text[start - 1 : start].isalpha()
        else separator_pattern.match(text, end)
    )
    return separator and value_pattern.match(text, separator.end())


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0
