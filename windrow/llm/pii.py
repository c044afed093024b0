"""PII detection and masking without a shuffle.

A single Aho-Corasick pass over each text finds the anchors for all PII kinds: at-signs, URL schemes, digits and
keywords. The parsers in ``pii_parsers`` run only at those anchors. Matches of one kind are leftmost and
non-overlapping, and a match that fails validation is dropped without rescanning its span. Different kinds may overlap.

Each input row is scanned independently and produces one output row, even if its id is null or duplicated.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from windrow.llm import pii_parsers as parsers
from windrow.llm.arrays import slice_batches_by_size
from windrow.llm.corpus import select_texts

# Maps each PII kind to its parser and anchors. Spans are reported in this order.
PII_KINDS: dict[str, tuple[parsers.Parser, Iterable[str]]] = {
    "email": (parsers.email, ["@"]),
    "ip": (parsers.ipv4, string.digits),
    "card": (parsers.card, string.digits),
    "phone": (parsers.phone, ["+"]),
    "spelt_email": (parsers.spelt_email, ["[at]", "(at)"]),
    "ipv6": (parsers.ipv6, [f"{digit}:" for digit in "0123456789abcdef"]),
    "local_phone": (
        parsers.local_phone,
        ["tel", "telephone", "phone", "mobile", "fax", "sms", "callto"],
    ),
    "login": (parsers.login, ["://"]),
    "iban": (parsers.iban, ["iban"]),
    "ssn": (parsers.social_security, ["ssn", "social security"]),
    "account": (parsers.account, ["account", "acct", "konto", "compte", "cuenta"]),
    "secret": (
        parsers.secret,
        ["password", "passwd", "secret", "token", "api_key", "apikey", "access_key"],
    ),
    "street": (
        parsers.street,
        ["street", "avenue", "road", "boulevard", "lane", "straße", "strasse", "gasse"],
    ),
}

Span = tuple[str, int, int]

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_SCAN_BATCH_BYTES = 4 << 20


def detect_pii(docs: DataFrame, mask: bool = False) -> DataFrame:
    """Return ``doc_id`` and its ``spans`` of (kind, start, end), ordered by kind and then start.

    Offsets are in code points and the end is exclusive. With ``mask``, also return a ``text`` column in which each
    span, or group of overlapping spans, is replaced by ``[KIND]``.
    """

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_anchor_automaton()
        for batch in slice_batches_by_size(batches, "text", _SCAN_BATCH_BYTES):
            texts = batch["text"].to_pylist()
            spans = [find_spans(text, automaton) for text in texts]
            masked_columns = (
                {"text": pa.array(map(_mask_spans, texts, spans), pa.string())}
                if mask
                else {}
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans, _SPANS_TYPE),
                    **masked_columns,
                }
            )

    schema = (
        "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return select_texts(docs).mapInArrow(
        scan_partition, f"{schema}, text string" if mask else schema
    )


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and the (kind, parser) pairs it triggers."""
    parsers_by_anchor = defaultdict(list)
    for kind, (parser, anchors) in PII_KINDS.items():
        for anchor in anchors:
            parsers_by_anchor[anchor].append((kind, parser))
    automaton = ahocorasick.Automaton()
    for anchor, anchor_parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), anchor_parsers))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    # Lowercasing the bytes changes only A-Z, so code point offsets are preserved.
    lowercased = text.encode().lower().decode()
    last_match_end = dict.fromkeys(PII_KINDS, 0)
    spans_by_kind = defaultdict(list)
    for last_index, (length, anchor_parsers) in automaton.iter(lowercased):
        start = last_index + 1 - length
        for kind, parser in anchor_parsers:
            if start >= last_match_end[kind] and (
                result := parser(
                    lowercased, start, last_index + 1, last_match_end[kind]
                )
            ):
                span_start, last_match_end[kind], is_valid = result
                if is_valid:
                    spans_by_kind[kind].append((kind, span_start, last_match_end[kind]))
    return [span for kind in PII_KINDS for span in spans_by_kind.get(kind, ())]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
