"""Extract the main text of web pages by locating the article slot in each page's layout template.

The template identifies fixed text, repeated records such as comments and teasers, and how much variable prose each
slot holds across all pages with that layout. The article is found by descending into the container with the most
prose, so even a page with a very short article gets the right slot. Elements marked up as boilerplate, such as menus
and adverts, are ignored, and elements marked up as the article take precedence.

A page with no template, because it is the only page on its host or has no URL, is scored on its own prose. Each input
row produces one output row regardless of its id, and null or empty HTML produces an empty text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, regexp_extract, when, xxhash64

from windrow.llm.arrays import slice_batches_by_size
from windrow.llm.corpus import text_or_empty
from windrow.llm.html_pages import (
    CONTAINER_TAGS,
    KIND_MASK,
    START,
    Block,
    Element,
    Page,
)
from windrow.llm.html_templates import PARSE_BATCH_BYTES, with_templates

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"

# Text among variable paragraphs is treated as fixed only if at least this many pages have it in the same position.
_MIN_PAGES_FOR_LOOSE_TEXT = 8
_MIN_MENU_LINKS = 3


def extract_main_text(pages: DataFrame, min_support: float = 0.1) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text``, with one line per block and HTML entities decoded."""
    hostname = regexp_extract(lower("url"), _HOST_PATTERN, 1)
    host = when(hostname != "", xxhash64(hostname)).alias("host")
    pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        host,
        text_or_empty("html"),
    )
    return with_templates(pages, min_support).mapInArrow(
        _extract_batches, "page_id bigint, url string, text string"
    )


def _extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_size(batches, "html", PARSE_BATCH_BYTES):
        layouts = batch["layout"].to_pylist()
        row_by_layout = {layout: row for row, layout in enumerate(layouts)}
        layers = {
            layout: _build_layers(batch["template"][row].as_py() or [])
            for layout, row in row_by_layout.items()
        }
        pages = map(Page, batch["html"].to_pylist())
        texts = [
            _PageSlots(page, _Template(page, layers[layout])).article()
            for layout, page in zip(layouts, pages)
        ]
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )


def _build_layers(members: list[dict]) -> list[_TemplateLayer]:
    return [
        _TemplateLayer(list(layer))
        for _, layer in groupby(members, itemgetter("depth"))
    ]


class _TemplateLayer:
    """The template members inferred at a single depth."""

    def __init__(self, members: list[dict]) -> None:
        self.members = {member["token"]: member for member in members}
        elements = [
            m
            for m in members
            if m["token"] & KIND_MASK == START and m["class_id"] is not None
        ]
        self._classes_with_tags = {element["class_id"] for element in elements}
        n_fields = Counter(
            e["class_id"]
            for e in elements
            if e["prose"] and e["occurrences"] > e["pages"]
        )
        self.record_roles = {
            element["token"]
            for element in elements
            if n_fields[element["class_id"]] > 1
        }

    def goes_with_tags(self, block: Block) -> bool:
        return (
            block.token in self.members
            and self.members[block.token]["class_id"] in self._classes_with_tags
        )

    def writes(self, block: Block) -> bool:
        """Return whether the block is fixed template text. Content that pages merely share has no tag in its class."""
        if not self.goes_with_tags(block):
            return False
        member = self.members[block.token]
        fills_element = member["class_id"] == self.members.get(
            block.element.role, {}
        ).get("class_id")
        return (fills_element and block.element.tag != "h1") or member[
            "pages"
        ] >= _MIN_PAGES_FOR_LOOSE_TEXT


class _Template:
    """The merged layers that apply to a page. Inner layers have lower support, so they only extend the outer ones."""

    def __init__(self, page: Page, layers: list[_TemplateLayer]) -> None:
        self.members: dict[int, dict] = {}
        self.record_roles: set[int] = set()
        self._fixed: set[int] = set()
        for layer in layers:
            if self.members and self._is_of_copies(page, layer):
                break
            self._fixed |= {
                block.token for block in page.blocks if self._adds(layer, block)
            }
            self.record_roles |= {
                role for role in layer.record_roles if role not in self.members
            }
            self.members = (
                layer.members | self.members if self.members else layer.members
            )

    def writes(self, block: Block) -> bool:
        return block.token in self._fixed

    def _adds(self, layer: _TemplateLayer, block: Block) -> bool:
        """Return whether the layer adds the block to the fixed text.

        Text in a variable slot of the outer layout needs more support, since a few pages can match by chance.
        """
        return layer.writes(block) and (
            block.element.role not in self.members
            or layer.members[block.token]["pages"] >= _MIN_PAGES_FOR_LOOSE_TEXT
        )

    def _is_of_copies(self, page: Page, layer: _TemplateLayer) -> bool:
        """Return whether the layer comes from duplicates of one article rather than a shared layout.

        Pages count as duplicates if they share the headline or most of the prose in the outer layout's slots.
        """
        if not all(
            layer.goes_with_tags(block)
            for block in page.blocks
            if block.element.tag == "h1"
        ):
            return False
        variable = [
            block
            for block in page.blocks
            if block.element.role in self.members and not self.writes(block)
        ]
        has_headline = any(
            block.element.tag == "h1" and block.token not in self.members
            for block in variable
        )
        shared_prose = sum(
            block.prose for block in variable if layer.goes_with_tags(block)
        )
        return has_headline or 2 * shared_prose > sum(block.prose for block in variable)


class _PageSlots:
    """Matches a page against its template to locate the article."""

    def __init__(self, page: Page, template: _Template) -> None:
        self._page, self._template = page, template
        self._is_fixed = [template.writes(block) for block in page.blocks]
        self._prose_before = [0, *accumulate(block.prose for block in page.blocks)]
        self._furniture, self._records = set(), set()
        wrappers = self._wrappers()
        for element in page.elements[1:]:
            if element.parent in self._furniture or (
                self._is_furniture(element) and element not in wrappers
            ):
                self._furniture.add(element)
            is_record = element.role in template.record_roles and element.tag in (
                "article",
                "div",
                "li",
            )
            if element.parent in self._records or (is_record and element.children):
                self._records.add(element)

    def article(self) -> str:
        slot = self._article_slot()
        blocks = self._page.blocks
        content = [
            i
            for i in range(slot.first_block, slot.end_block)
            if blocks[i].element not in self._furniture
        ]
        variable = [i for i in content if not self._is_fixed[i]]
        # A mostly fixed slot indicates duplicates of one article, so none of its text belongs to the template.
        if (
            2 * sum(blocks[i].prose for i in variable)
            < sum(blocks[i].prose for i in content)
            and self._is_copied()
        ):
            variable = content
        last = max(
            (i for i in variable if blocks[i].element not in self._records),
            default=None,
        )
        if last is not None and blocks[last].element.tag != "h1":
            variable = variable[: variable.index(last) + 1]
        return "\n".join(
            blocks[i].text for i in [*self._headline_before(slot), *variable]
        )

    def _headline_before(self, slot: Element) -> list[int]:
        """Find the nearest preceding variable headline, if the article slot does not contain one."""
        blocks = self._page.blocks
        preceding = () if self._holds_headline(slot) else range(slot.first_block)
        headlines = (
            i for i in preceding if blocks[i].element.tag == "h1" and blocks[i].prose
        )
        return [
            i
            for i in headlines
            if not self._is_fixed[i] and blocks[i].element not in self._furniture
        ][-1:]

    def _is_copied(self) -> bool:
        """Return whether every headline is in the template. Distinct articles would have distinct headlines."""
        return all(
            block.token in self._template.members
            for block in self._page.blocks
            if block.element.tag == "h1"
        )

    def _article_slot(self) -> Element:
        """Descend into the highest-weight container until reaching the headline, the paragraphs or similar siblings."""
        weights = self._weights()
        semantic_path = self._declared_path()
        slot = self._page.elements[0]
        while not (slot.tag == "article" and slot in semantic_path):
            children = [
                child for child in slot.children if child not in self._furniture
            ]
            containers = [
                child
                for child in children
                if child.tag in CONTAINER_TAGS or child in semantic_path
            ]
            best = max(
                containers,
                key=lambda child: (child in semantic_path, weights[child]),
                default=None,
            )
            if best is None:
                break
            if best not in semantic_path:
                direct_prose = weights[slot] - sum(
                    weights[child] for child in containers
                )
                has_headline = slot.parent and any(
                    self._is_headline(child) for child in children if child is not best
                )
                n_similar = sum(
                    child.role == best.role and 4 * weights[child] > weights[best]
                    for child in containers
                )
                if weights[best] <= direct_prose or has_headline or n_similar > 1:
                    break
            slot = best
        return slot

    def _weights(self) -> dict[Element, float]:
        """Weight each element by its variable prose, averaging the amount on this page with the layout's mean."""
        weights = dict.fromkeys(self._page.elements, 0.0)
        for block, is_fixed in zip(self._page.blocks, self._is_fixed):
            if not is_fixed:
                weights[block.element] += block.prose
        for element, page_weight in weights.items():
            if element in self._furniture or element in self._records:
                weights[element] = 0.0
            elif page_weight and element.role in self._template.members:
                weights[element] = (
                    page_weight + self._template.members[element.role]["prose"]
                ) / 2
        for element in reversed(self._page.elements[1:]):
            weights[element.parent] += weights[element]
        return weights

    def _declared_path(self) -> set[Element]:
        """Return the path to the page's only ``article``, falling back to the one with the headline, then ``main``."""
        content = [
            element for element in self._page.elements if element not in self._furniture
        ]
        articles = [
            element
            for element in content
            if element.tag == "article" and element not in self._records
        ]
        if len(articles) > 1:
            articles = [
                article for article in articles if self._holds_headline(article)
            ]
        targets = (
            articles
            if len(articles) == 1
            else [element for element in content if element.tag == "main"][:1]
        )
        return {
            element for target in targets for element in _self_and_ancestors(target)
        }

    def _wrappers(self) -> set[Element]:
        """Return the containers that hold a headline or ``main`` and most of the page's prose.

        These are not treated as boilerplate, even in the case of a form that wraps the whole page.
        """
        enclosing: set[Element] = set()
        for element in reversed(self._page.elements[1:]):
            if element.tag in ("h1", "main") or element in enclosing:
                enclosing.update((element, element.parent))
        half = self._prose_before[-1] / 2
        return {
            element
            for element in enclosing
            if element.tag in CONTAINER_TAGS and self._prose_in(element) > half
        }

    def _is_furniture(self, element: Element) -> bool:
        is_menu = (
            element.end_block - element.first_block >= _MIN_MENU_LINKS
            and not self._prose_in(element)
        )
        return element.is_furniture or is_menu

    def _is_headline(self, element: Element) -> bool:
        """Return whether the element holds a variable ``h1`` and at most two other blocks, such as a byline."""
        return element.end_block - element.first_block <= 3 and self._holds_headline(
            element
        )

    def _holds_headline(self, element: Element) -> bool:
        span = range(element.first_block, element.end_block)
        return any(
            self._page.blocks[i].element.tag == "h1" and not self._is_fixed[i]
            for i in span
        )

    def _prose_in(self, element: Element) -> int:
        return (
            self._prose_before[element.end_block]
            - self._prose_before[element.first_block]
        )


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
