"""Licence notice detection using only built-in Spark functions.

Phrases require an exact word-sequence match. Templates are matched by an exact set-similarity join: a text block
matches if it contains at least a given percentage of a template's distinct words. Words are ordered by corpus
frequency, rarest first, so that the prefix, length and positional filters leave few candidates to verify.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. A block ends at a blank
line or with a line that ends a sentence, so a line-wrapped notice stays in one block. Each input row is scanned
independently and produces one output row, even if its id is null or duplicated.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from windrow.llm.corpus import join_by_key, select_texts
from windrow.settings import ceil_div
from windrow.sources.workspace import checkpointed, stage_to_parquet

# Maps each exact-match phrase to its label.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# (label, text) pairs for common public licence notices.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("bsd", "SPDX-License-Identifier: BSD Clause"),
    ("cc-by", "licensed under a Creative Commons Attribution License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 Public Domain Dedication"),
    ("gpl", "licensed under the GNU General Public License"),
    (
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "reserved",
        "No part of this publication may be reproduced without the prior written permission",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*+\n)"


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_percent: int = 90,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and each document's phrase and template matches, in text order.

    ``phrases`` lists (word, label) for every phrase occurrence, with zero-based word indices. ``matches`` lists (block,
    template, label, containment) for every block that contains at least ``min_percent`` of a template's words.
    """
    if not 0 < min_percent <= 100:
        raise ValueError(f"min_percent must be from 1 to 100, not {min_percent}")
    if not (
        phrases
        and templates
        and all(map(_split_words, [*phrases, *(text for _, text in templates)]))
    ):
        raise ValueError("There must be phrases and templates, and each needs a word")
    scanned = stage_to_parquet(
        _scan_texts(
            docs,
            phrases,
            sorted({word for _, text in templates for word in _split_words(text)}),
        )
    )
    blocks = scanned.select("row_id", posexplode("blocks").alias("block", "words"))
    matches_agg = sort_array(
        collect_list(struct("block", "template", "label", "containment"))
    ).alias("matches")
    matches = checkpointed(
        _containment_join(blocks, templates, min_percent)
        .groupBy("row_id")
        .agg(matches_agg)
    )
    joined = join_by_key(scanned.drop("blocks"), matches, "row_id")
    return joined.select(
        "doc_id", "n_words", "phrases", coalesce("matches", array()).alias("matches")
    )


def _scan_texts(
    docs: DataFrame, phrases: Mapping[str, str], vocabulary: list[str]
) -> DataFrame:
    """Extract phrase matches and blocks in one pass. Blocks keep only template words, since no others can match."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    blocks = transform(
        split(lowercased, _BLOCK_END_PATTERN),
        lambda block: regexp_extract_all(block, lit(_WORD_PATTERN), 0),
    )
    phrase_positions = [
        _find_phrase_positions(_split_words(phrase), label)
        for phrase, label in phrases.items()
    ]

    def filter_to_vocabulary(block: Column) -> Column:
        return array_distinct(F.filter(block, lambda word: word.isin(vocabulary)))

    return (
        select_texts(docs)
        .select("doc_id", blocks.alias("blocks"))
        .withColumn("words", flatten("blocks"))
        .select(
            monotonically_increasing_id().alias("row_id"),
            "doc_id",
            size("words").cast("bigint").alias("n_words"),
            sort_array(concat(*phrase_positions)).alias("phrases"),
            transform("blocks", filter_to_vocabulary).alias("blocks"),
        )
    )


def _find_phrase_positions(phrase: list[str], label: str) -> Column:
    def match_at(_: Column, index: Column) -> Column:
        is_match = F.slice("words", index + 1, len(phrase)) == lit(phrase)
        return when(
            is_match,
            struct(index.cast("bigint").alias("word"), lit(label).alias("label")),
        )

    has_longest_word = array_contains("words", max(phrase, key=len))
    return when(
        has_longest_word, array_compact(transform("words", match_at))
    ).otherwise(array())


def _containment_join(
    blocks: DataFrame, templates: Sequence[tuple[str, str]], min_percent: int
) -> DataFrame:
    """Return one row per (block, template) pair that shares at least ``needed`` words.

    The rarest shared word of such a pair must come early enough on both sides to leave room for ``needed`` words.
    Only those prefixes are joined, and each pair is emitted only at that word to avoid duplicates.
    """
    vocabulary = _words_by_frequency(blocks, templates)
    rank_by_word = {word: -position for position, word in enumerate(vocabulary, 1)}
    template_ranks = [
        sorted({rank_by_word[word] for word in _split_words(text)})
        for _, text in templates
    ]
    min_overlaps = [ceil_div(min_percent * len(ranks), 100) for ranks in template_ranks]
    template_structs = [
        struct(*map(lit, (template_id, label, ranks, min_overlap)))
        for template_id, ((label, _), ranks, min_overlap) in enumerate(
            zip(templates, template_ranks, min_overlaps)
        )
    ]
    template_prefixes = (
        blocks.sparkSession.range(1)
        .select(
            inline(array(*template_structs)).alias(
                "template", "label", "template_ranks", "needed"
            )
        )
        .withColumn(
            "rank",
            expr(
                "explode(slice(template_ranks, 1, size(template_ranks) - needed + 1))"
            ),
        )
    )
    ranks = transform(
        "words", lambda word: -array_position(lit(vocabulary), word).cast("int")
    )
    block_prefixes = (
        blocks.filter(size("words") >= min(min_overlaps))
        .select("row_id", "block", sort_array(ranks).alias("ranks"))
        .select(
            "*",
            posexplode(
                F.slice("ranks", 1, size("ranks") - min(min_overlaps) + 1)
            ).alias("position", "rank"),
        )
    )
    length_filter = size("ranks") >= col("needed")
    positional_filter = size("ranks") - col("position") >= col("needed")
    return (
        block_prefixes.join(broadcast(template_prefixes), "rank")
        .filter(length_filter & positional_filter)
        .withColumn("common", array_intersect("ranks", "template_ranks"))
        .filter("size(common) >= needed AND array_min(common) = rank")
        .withColumn("containment", size("common") / size("template_ranks"))
    )


def _words_by_frequency(
    blocks: DataFrame, templates: Sequence[tuple[str, str]]
) -> list[str]:
    """Return the template words by descending block frequency. The vocabulary size bounds the collected rows."""
    counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    words = {word for _, text in templates for word in _split_words(text)}
    return sorted(words, key=lambda word: (-counts.get(word, 0), word))


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())
