"""Test the license scan against a brute-force comparison of every text block with every template."""

import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    collect_by_doc_id,
    prose,
    sample_dir,
    sample_texts,
)
from windrow.llm import queries
from windrow.llm.licenses import PHRASES, TEMPLATES, scan_licenses


def split_words(text: str) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.encode().lower().decode())


def brute_force(text: str, min_percent: int = 90) -> tuple:
    words = split_words(text)
    phrases = sorted(
        (position, label)
        for phrase, label in PHRASES.items()
        for position, word in enumerate(words)
        if phrase.startswith(word)
        and words[position : position + phrase.count(" ") + 1] == phrase.split()
    )
    tokenized_templates = [
        (label, set(split_words(template_text))) for label, template_text in TEMPLATES
    ]
    matches = [
        (
            block_idx,
            template_idx,
            label,
            len(block_words & template_words) / len(template_words),
        )
        for block_idx, block_words in enumerate(
            set(split_words(block))
            for block in re.split(r"(?<=[.!?])\r?\n|\n[ \t\r]*\n", text)
        )
        for template_idx, (label, template_words) in enumerate(tokenized_templates)
        if 100 * len(block_words & template_words) >= min_percent * len(template_words)
    ]
    return len(words), phrases, matches


@pytest.mark.parametrize(("session", "percent"), [("spark", 90), ("cramped_spark", 60)])
def test_finds_all_blocks_meeting_template_containment_threshold(
    request, session, percent
):
    rng = random.Random(6)

    def make_partial_template() -> str:
        words = rng.choice(TEMPLATES)[1].split()
        return rng.choice([" ", "\n"]).join(
            word for word in words if rng.random() < 0.9
        )

    texts = [
        rng.choice([".\n", "\n\n", " "]).join(
            [make_partial_template(), prose(rng, 9), make_partial_template()]
        )
        for _ in range(150)
    ]
    texts += [
        "CC cc BY by cc-by",
        "All\nrights.\nRESERVED",
        "ccé by, acc by",
        f"{prose(rng, 50_000)} cc by",
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (9004, "under the MIT license"),
        (None, "under the MIT license"),
    ]
    scanned_rows = scan_licenses(
        documents(request.getfixturevalue(session), rows), min_percent=percent
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            [*map(tuple, row.phrases)],
            [*map(tuple, row.matches)],
        )
        for row in scanned_rows
    ]
    expected = [(doc_id, *brute_force(text or "", percent)) for doc_id, text in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_handles_empty_input_and_rejects_templates_without_words(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="each needs a word"):
        scan_licenses(documents(spark, []), templates=[("none", "...")])


def test_query_matches_reference_on_sample_data(spark):
    def build_expected_summary(text: str) -> tuple:
        n_words, phrases, matches = brute_force(text)
        positions = [position for position, _ in phrases]
        labels = {label for _, label in phrases}
        joined_labels = (
            ",".join(sorted(names))
            for names in (labels, labels | {match[2] for match in matches})
        )
        score = 1.0 if phrases else max((match[3] for match in matches), default=0.0)
        return (
            n_words,
            len(positions),
            min(positions, default=None),
            max(positions, default=None),
            *joined_labels,
            score,
        )

    result = queries.license_notices(spark, sample_dir())
    actual = collect_by_doc_id(
        result,
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )
    assert actual == {
        doc_id: build_expected_summary(text)
        for doc_id, text in sample_texts(spark).items()
    }
