"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    texts_by_id,
    documents,
    collect_by_doc_id,
    prose,
    sample_dir,
    sample_texts,
)
from windrow.llm import queries
from windrow.llm.components import connected_components
from windrow.llm.jaccard import drop_near_duplicates, jaccard_components
from windrow.llm.shingles import Similarity, build_parity_bitmap


def component_labels(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low < high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force(texts: dict[int, str], width: int, percent: int) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        shingles[doc_id] = {
            b" ".join(words[i : i + width])
            for i in range(max(bool(words), len(words) - width + 1))
        }

    def is_similar(left: set, right: set) -> bool:
        if not left or 100 * min(len(left), len(right)) < percent * max(
            len(left), len(right)
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= percent * (len(left) + len(right) - overlap)

    labels = component_labels(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ),
    )
    return {doc_id: (len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles}


def rows_near_threshold() -> list[tuple]:
    rng = random.Random(4)

    def make_variant(words: list[str], n_edits: int) -> str:
        words = list(words)
        for index in rng.sample(range(0, len(words), 7), n_edits):
            words[index] = "changed"
        return " ".join(words[rng.randint(0, 6) :])

    cluster_words, chain_words, long_doc_words = (
        prose(rng, n_words).split() for n_words in (100, 500, 20_000)
    )
    texts = [make_variant(cluster_words, rng.randint(0, 6)) for _ in range(160)]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 350, 9)]
    texts += [
        " ".join(long_doc_words[:length])
        for length in (20_000, 17_100, 14_000, 103, 88, 74)
    ]
    texts += [prose(rng, 40) for _ in range(20)]
    texts += [
        "Two words",
        "two  WORDS",
        "two words more",
        "É",
        "é",
        "la " * 900,
        "la " * 5,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (2, 100)])
def test_components_match_all_pairs_reference(spark, width, percent):
    rows = rows_near_threshold()
    result = jaccard_components(documents(spark, rows), Similarity(width, percent))
    assert collect_by_doc_id(result, "n_shingles", "component_id") == brute_force(
        texts_by_id(rows), width, percent
    )


def test_skewed_bands_do_not_lose_edges(cramped_spark):
    rows = rows_near_threshold()
    result = jaccard_components(
        documents(cramped_spark, rows), Similarity(4, 85), tile_size=4
    )
    assert collect_by_doc_id(result, "n_shingles", "component_id") == brute_force(
        texts_by_id(rows), 4, 85
    )


def test_dedup_keeps_one_document_per_component(spark):
    rows = rows_near_threshold()
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert deduped_df.dtypes == documents(spark, []).dtypes
    assert set(collect_by_doc_id(deduped_df)) == {
        root for _, root in brute_force(texts_by_id(rows), 5, 80).values()
    }


@settings(deadline=None)
@given(
    common=st.sets(st.integers(0, 2**64 - 1), min_size=1),
    extra=st.sets(st.integers(0, 2**64 - 1), max_size=4),
    percent=st.integers(1, 100),
)
def test_bitmap_filter_has_no_false_negatives(common, extra, percent):
    left, right = (
        np.array(sorted(hashes), np.uint64) for hashes in (common, common | extra)
    )
    similarity = Similarity(percent=percent)
    labels = similarity.connect(
        [1, 2],
        [len(left), len(right)],
        [build_parity_bitmap(left), build_parity_bitmap(right)],
    )
    assert similarity.links(left, right) == (100 * len(left) >= percent * len(right))
    assert labels[1] == 1 or not similarity.links(left, right)


def test_connected_components_on_long_paths_and_star_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((900, leaf) for leaf in range(400, 500))]
    edges += [tuple(rng.sample(range(500, 800), 2)) for _ in range(200)]
    roots_df = connected_components(
        spark.createDataFrame(
            [(max(x), min(x)) for x in edges], "high bigint, low bigint"
        )
    )
    expected = component_labels(range(901), edges)
    assert sorted(roots_df.collect()) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def test_handles_input_without_shingles(spark):
    assert jaccard_components(documents(spark, [])).count() == 0
    assert sorted(
        jaccard_components(documents(spark, [(1, None), (2, " ")])).collect()
    ) == [(1, 0, 1), (2, 0, 2)]


def test_query_matches_reference_on_sample_data(spark):
    result = queries.near_copies(spark, sample_dir())
    assert collect_by_doc_id(result, "n_shingles", "component_id") == brute_force(
        sample_texts(spark), 4, 85
    )
