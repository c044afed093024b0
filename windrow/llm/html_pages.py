"""Fault-tolerant HTML parsing into block elements, text blocks and a token sequence.

A token identifies a start tag, an end tag or a text block together with its role: the DOM path of tags, classes and
ids leading to it. Digits in classes and ids are ignored because they are usually page-specific.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# The two lowest bits of a token encode its kind.
START, END, TEXT = 0, 1, 2
KIND_MASK = 3

# HTML tags by category. Any other tag is treated as inline and produces no token.
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_BLOCK_TAGS = frozenset("aside dialog footer form menu nav".split())
_BLOCK_TAGS = (CONTAINER_TAGS | _HEADING_TAGS | _BOILERPLATE_BLOCK_TAGS).union(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup legend li ol p pre summary".split(),
    "header tfoot th thead ul".split(),
)
_BOILERPLATE_INLINE_TAGS = frozenset(
    "audio button canvas datalist label object select svg video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)

# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe widget""".split()
)

# Tags and keywords that mark an article. A header inside an article is its title, not boilerplate.
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#0*+([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning ``Page.blocks[first_block:end_block]``."""

    tag: str
    role: int
    parent: Element | None
    is_furniture: bool
    in_article: bool
    first_block: int
    end_block: int = 0
    children: list[Element] = field(default_factory=list)


class Block(NamedTuple):
    """Text between two block-level tags; ``prose`` is its number of non-link characters."""

    element: Element
    token: int
    text: str
    prose: int


class Page:
    """A parsed HTML page with ``elements`` (root first), ``blocks`` and ``tokens``, each in document order."""

    def __init__(self, source: str) -> None:
        self._open = Element(
            "", 0, None, is_furniture=False, in_article=False, first_block=0
        )
        self.elements = [self._open]
        self.blocks = []
        self.tokens = []
        self._n_open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_texts: list[str] = []
        self._in_link = False
        self._muting_tag, self._muting_depth, self._muted_in = "", 0, self._open
        pos = 0
        while match := _MARKUP_PATTERN.search(source, pos):
            if match.start() > pos:
                self._add_text(source[pos : match.start()])
            pos = match.end()
            slash, tag, attributes = match.groups("")
            tag = tag.lower()
            if slash:
                self._end_tag(tag)
            elif tag in _NON_RENDERED_END_PATTERNS:
                pos = (
                    pos
                    if attributes.endswith("/")
                    else _NON_RENDERED_END_PATTERNS[tag].search(source, pos).end()
                )
            else:
                self._start_tag(tag, attributes)
        self._add_text(source[pos:])
        self._close_through(self.elements[0])
        self.tokens.pop()

    def _add_text(self, text: str) -> None:
        if not self._muting_depth:
            text = (
                html.unescape(_OVERSIZED_CHARREF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._texts.append(text)
            if self._in_link:
                self._link_texts.append(text)

    def _start_tag(self, tag: str, attributes: str) -> None:
        names, is_boilerplate = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close_implied(tag)
            words = {tag, *names.split()}
            in_article = self._open.in_article or not _ARTICLE_KEYWORDS.isdisjoint(
                words
            )
            is_boilerplate |= tag in _BOILERPLATE_BLOCK_TAGS or (
                "header" in words and not in_article
            )
            role = xxh3_64_intdigest(f"{tag} {names}", self._open.role) >> 3 << 2
            self._open = Element(
                tag, role, self._open, is_boilerplate, in_article, len(self.blocks)
            )
            self._open.parent.children.append(self._open)
            self._n_open[tag] += 1
            self.elements.append(self._open)
            self.tokens.append(role | START)
        elif tag == "hr":
            self._end_block()
        elif tag == "br":
            self._add_text(" ")
        elif self._muting_depth:
            self._muting_depth += tag == self._muting_tag
        elif (
            (is_boilerplate or tag in _BOILERPLATE_INLINE_TAGS)
            and tag not in _VOID_TAGS
            and tag not in ("html", "body")
        ):
            self._muting_tag, self._muting_depth, self._muted_in = (
                tag,
                int(not attributes.endswith("/")),
                self._open,
            )
        elif tag == "a":
            self._in_link = True

    def _end_tag(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._open.tag in _HEADING_TAGS:
            self._close_through(self._open)
        elif tag in _BLOCK_TAGS and self._n_open[tag]:
            element = self._open
            while element.tag != tag:
                element = element.parent
            self._close_through(element)
        elif tag in _BLOCK_TAGS:
            self._end_block()
        elif self._muting_depth:
            self._muting_depth -= tag == self._muting_tag
        elif tag == "a":
            self._in_link = False

    def _close_implied(self, tag: str) -> None:
        if self._open.tag == "p" or (
            self._open.tag in _HEADING_TAGS and (tag == "p" or tag in _HEADING_TAGS)
        ):
            self._close_through(self._open)
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, boundary_tags = _IMPLIED_END_TAGS[tag]
            element = (
                self._open
                if any(self._n_open[name] for name in tags_to_close)
                else None
            )
            while element and element.tag not in tags_to_close:
                element = None if element.tag in boundary_tags else element.parent
            if element:
                self._close_through(element)

    def _close_through(self, element: Element) -> None:
        """Close the element and its open descendants. Links and hidden inline elements close with their block."""
        self._end_block()
        self._in_link = False
        while self._open is not element.parent:
            closed, self._open = self._open, self._open.parent
            closed.end_block = len(self.blocks)
            self._n_open[closed.tag] -= 1
            self.tokens.append(closed.role | END)
            if closed is self._muted_in:
                self._muting_depth = 0

    def _end_block(self) -> None:
        if self._texts:
            text = " ".join("".join(self._texts).split())
            if text:
                token = xxh3_64_intdigest(text, self._open.role) >> 3 << 2 | TEXT
                self.blocks.append(
                    Block(
                        self._open,
                        token,
                        text,
                        max(0, len(text) - sum(map(len, self._link_texts))),
                    )
                )
                self.tokens.append(token)
            self._texts, self._link_texts = [], []


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return the words in an element's id, class and role, and whether the element is hidden or boilerplate."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    words = [
        word.lower()
        for name in ("id", "class", "role")
        for word in _NAME_WORD_PATTERN.findall(values.get(name, ""))
    ]
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    is_hidden |= "style" in values and bool(
        _HIDDEN_STYLE_PATTERN.search(values["style"])
    )
    return " ".join(words), is_hidden or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
