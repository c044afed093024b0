"""Per-host page template inference from token equivalence classes, based on Arasu and Garcia-Molina (2003).

A token's occurrence vector holds its count in each page of its host. Tokens generated by the same part of a template
have the same vector and form an equivalence class. A class is valid if its tokens appear in the same order on every
page and nest with the higher-priority classes. Valid classes form the template; gaps between their tokens are slots.

A host may have many layouts. Pages sharing an element that is too rare for the host's template form a nested layout,
and inference is repeated on each nested layout until no rare shared elements remain.

Vectors are compared by a hash aggregated page by page, so no task has to hold an entire host in memory.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from windrow.llm.arrays import slice_batches_by_size
from windrow.llm.corpus import join_by_key
from windrow.llm.html_pages import END, KIND_MASK, START, Page
from windrow.sources.workspace import checkpointed

PARSE_BATCH_BYTES = 2 << 20

_INVALID_CLASS = 0
_LONG_LIST_TYPE = pa.list_(pa.int64())


def infer_templates(pages: DataFrame, min_support: float = 0.1) -> DataFrame:
    """Infer the ``template`` tokens of each ``layout`` from pages with ``host`` and ``html`` columns.

    Each token has a ``class_id``, the ``parent_class`` whose slot contains that class, ``pages`` and ``occurrences``
    counts and, for an element, the mean non-link text length directly inside it (``prose``). Tokens without a valid
    class only fill slots and have a null ``class_id``. Identical pages are deduplicated.

    The host itself is the layout at ``depth`` 0, and each template includes those of its ancestor layouts. A token
    must appear in at least two pages and in a ``min_support`` fraction of its layout's pages, so each depth has at most
    1 / ``min_support`` times the tokens of an average page. Rarer elements define the layouts at the next depth.
    """
    return _infer_layouts(pages, min_support)[0]


def with_templates(pages: DataFrame, min_support: float = 0.1) -> DataFrame:
    """Add each page's innermost ``layout`` and that layout's ``template`` as columns."""
    templates, page_layouts = map(checkpointed, _infer_layouts(pages, min_support))
    keyed = pages.withColumn("page_key", _page_key(xxhash64("html")))
    with_layout = join_by_key(keyed, page_layouts, "page_key").withColumn(
        "layout", coalesce("layout", "host")
    )
    return join_by_key(with_layout.drop("page_key"), templates, "layout")


def _infer_layouts(pages: DataFrame, min_support: float) -> tuple[DataFrame, DataFrame]:
    """Return the templates and, for pages in a nested layout, the innermost ``layout`` per ``page_key``."""
    if not 0 < min_support <= 1:
        raise ValueError(
            f"min_support must be above 0 and at most 1, not {min_support}"
        )
    sources = pages.filter(col("host").isNotNull()).select(
        "host", xxhash64("html").alias("page"), "html"
    )
    schema = "host bigint, page bigint, tokens array<bigint>, counts array<bigint>, prose array<bigint>"
    sequences = checkpointed(
        sources.mapInArrow(_tokenise, schema).distinct()
    ).withColumn("layout", col("host"))

    templates, assignments = [], []
    while True:
        depth = lit(len(templates)).alias("depth")
        shared = _shared_tokens(sequences, min_support)
        current = _build_templates(sequences, shared.filter("is_frequent"), depth)
        templates.append(
            checkpointed(
                _prepend_outer_templates(current, sequences, templates[-1])
                if templates
                else current
            )
        )
        assignments.append(
            sequences.select(_page_key(col("page")).alias("page_key"), "layout", depth)
        )
        rare = shared.filter("NOT is_frequent")
        if rare.isEmpty():
            break
        sequences = _inner_layouts(sequences, rare)
    nested_pages = (
        reduce(DataFrame.union, assignments).filter("depth > 0").groupBy("page_key")
    )
    return reduce(DataFrame.union, templates), nested_pages.agg(
        max_by("layout", "depth").alias("layout")
    )


def _page_key(page_hash: Column) -> Column:
    return xxhash64(col("host").cast("bigint"), page_hash)


def _shared_tokens(sequences: DataFrame, min_support: float) -> DataFrame:
    """Return each layout's frequent tokens, plus the rare elements shared by at least two of its pages."""
    vectors = (
        sequences.select(
            "layout", "page", inline(arrays_zip("tokens", "counts", "prose"))
        )
        .filter("counts > 0")
        .groupBy("layout", col("tokens").alias("token"))
        .agg(
            bit_xor(xxhash64("page", "counts")).alias("class_id"),
            count("*").alias("pages"),
            F.sum("counts").alias("occurrences"),
            (F.sum("prose") / F.sum("counts")).alias("prose"),
        )
        .filter("pages > 1")
    )
    with_counts = join_by_key(
        vectors, checkpointed(sequences.groupBy("layout").count()), "layout"
    )
    flagged = with_counts.withColumn(
        "is_frequent", col("pages") >= min_support * col("count")
    ).drop("count")
    return checkpointed(
        flagged.filter(col("is_frequent") | _is_start_tag(col("token")))
    )


def _is_start_tag(token: Column) -> Column:
    return token.bitwiseAND(KIND_MASK) == START


def _inner_layouts(sequences: DataFrame, rare: DataFrame) -> DataFrame:
    """Assign each page with rare elements to a nested ``layout`` keyed by the most frequent of those elements.

    The parent layout is kept as ``outer``. A nested layout has less than a ``min_support`` fraction of its parent's
    pages, so the iteration terminates quickly.
    """
    inner_id = xxhash64("layout", "token").alias("inner")
    roles = sequences.withColumn(
        "token", explode(array_distinct(F.filter("tokens", _is_start_tag)))
    )
    candidates = join_by_key(
        roles.select("layout", "page", inner_id),
        rare.select(inner_id, "pages"),
        "inner",
        "inner",
    )
    selected = candidates.groupBy("layout", "page").agg(
        F.max(struct("pages", "inner"))["inner"].alias("inner")
    )
    reassigned = sequences.drop("outer").join(selected, ["layout", "page"])
    return checkpointed(
        reassigned.withColumnRenamed("layout", "outer").withColumnRenamed(
            "inner", "layout"
        )
    )


def _prepend_outer_templates(
    templates: DataFrame, sequences: DataFrame, outer_templates: DataFrame
) -> DataFrame:
    """Prepend the parent layout's template to each layout's template. Either may be missing."""
    layouts = (
        sequences.select("layout", "outer").distinct().join(templates, "layout", "left")
    )
    joined = join_by_key(layouts, outer_templates.toDF("outer", "inherited"), "outer")
    return joined.select(
        "layout",
        flatten(array_compact(array("inherited", "template"))).alias("template"),
    )


def _build_templates(
    sequences: DataFrame, frequent: DataFrame, depth: Column
) -> DataFrame:
    priority_key = struct(
        (-col("pages")).alias("rarity"), "occurrences", "class_id", "token"
    )
    classes = frequent.groupBy("layout").agg(
        sort_array(collect_list(priority_key)).alias("classes")
    )
    with_classes = join_by_key(
        sequences.select("layout", "page", "tokens"),
        checkpointed(classes),
        "layout",
        "inner",
    )
    valid_classes = (
        with_classes.mapInArrow(
            _validate_classes,
            "layout bigint, class_id bigint, ordering bigint, parent_class bigint",
        )
        .groupBy("layout", "class_id")
        .agg(
            F.min("ordering").alias("least"),
            F.max("ordering").alias("most"),
            F.min("parent_class").alias("parent"),
        )
        .filter((col("least") == col("most")) & (col("least") != _INVALID_CLASS))
    )
    class_id = when(col("least").isNotNull(), col("class_id")).alias("class_id")
    member = struct(
        "token",
        class_id,
        col("parent").alias("parent_class"),
        "pages",
        "occurrences",
        "prose",
        depth,
    )
    members = frequent.join(valid_classes, ["layout", "class_id"], "left")
    return members.groupBy("layout").agg(
        sort_array(collect_list(member)).alias("template")
    )


def _tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_size(batches, "html", PARSE_BATCH_BYTES):
        columns = (
            pa.array(column, _LONG_LIST_TYPE)
            for column in zip(*map(_tokenise_page, batch["html"].to_pylist()))
        )
        yield pa.record_batch(
            [batch["host"], batch["page"], *columns],
            ["host", "page", "tokens", "counts", "prose"],
        )


def _tokenise_page(source: str) -> tuple[list[int], list[int], list[int]]:
    """Return a page's tokens, token counts and non-link text lengths as parallel lists.

    Totals are recorded only at a token's first occurrence. End tags are not counted separately from their start tags.
    """
    page = Page(source)
    counts = Counter(token for token in page.tokens if token & KIND_MASK != END)
    prose = defaultdict(int)
    for block in page.blocks:
        prose[block.element.role] += block.prose
        prose[block.token] += block.prose
    return (
        page.tokens,
        [counts.pop(token, 0) for token in page.tokens],
        [prose.pop(token, 0) for token in page.tokens],
    )


def _validate_classes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        index_cache: dict[int, tuple[list[int], dict[int, int]]] = {}
        results = set()
        for row, layout in enumerate(batch["layout"].to_pylist()):
            if layout not in index_cache:
                index_cache[layout] = _index_classes(batch["classes"][row].as_py())
            class_ids, rank_by_token = index_cache[layout]
            for rank, ordering, parent in _infer_class_nesting(
                batch["tokens"][row].values.to_numpy().tolist(), rank_by_token
            ):
                results.add(
                    (
                        layout,
                        class_ids[rank],
                        ordering,
                        None if parent is None else class_ids[parent],
                    )
                )
        if results:
            columns = [pa.array(column, pa.int64()) for column in zip(*results)]
            yield pa.record_batch(
                columns, ["layout", "class_id", "ordering", "parent_class"]
            )


def _index_classes(members: list[dict]) -> tuple[list[int], dict[int, int]]:
    """Return the class ids in priority order and a mapping from each token to its class's rank in that list."""
    class_ranks: dict[int, int] = {}
    rank_by_token = {
        member["token"]: class_ranks.setdefault(member["class_id"], len(class_ranks))
        for member in members
    }
    rank_by_token |= {
        token | END: rank
        for token, rank in rank_by_token.items()
        if token & KIND_MASK == START
    }
    return list(class_ranks), rank_by_token


def _infer_class_nesting(
    tokens: list[int], rank_by_token: dict[int, int]
) -> Iterator[tuple[int, int, int | None]]:
    """Yield (class rank, token order hash or ``_INVALID_CLASS``, parent class rank) for each class on a page.

    A valid class repeats one sequence of at least two tokens, with each repetition inside a single slot of the
    higher-priority classes.
    """
    positions_by_rank = defaultdict(list)
    for pos, token in enumerate(tokens):
        if token in rank_by_token:
            positions_by_rank[rank_by_token[token]].append(pos)
    # For each position, the index of the template token that opens its innermost enclosing slot.
    slot_starts = [-1] * len(tokens)
    for rank, positions in sorted(positions_by_rank.items()):
        sequence = [tokens[pos] for pos in positions]
        pattern = sequence[: len(set(sequence))]
        repeats = [
            positions[start : start + len(pattern)]
            for start in range(0, len(positions), len(pattern))
        ]
        is_ordered = len(pattern) > 1 and sequence == pattern * len(repeats)
        if not is_ordered or any(
            slot_starts[pos] != slot_starts[repeat[0]]
            for repeat in repeats
            for pos in repeat
        ):
            yield rank, _INVALID_CLASS, None
            continue
        parent_pos = slot_starts[positions[0]]
        yield rank, hash(tuple(pattern)) | 1, (
            rank_by_token[tokens[parent_pos]] if parent_pos >= 0 else None
        )
        for repeat in repeats:
            outer_slot = slot_starts[repeat[0]]
            for left, right in zip(repeat, repeat[1:]):
                slot_starts[left + 1 : right] = [
                    left if slot == outer_slot else slot
                    for slot in slot_starts[left + 1 : right]
                ]
