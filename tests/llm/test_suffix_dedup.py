"""Test suffix sorting against ``sorted``, and span deduplication against a brute-force reference."""

import hashlib
import heapq
import os
import random
import tracemalloc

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
from windrow.llm.induced_sort import descending_suffixes
from windrow.llm.spill import PriorityQueue, SpillConfig
from windrow.llm.suffix_dedup import remove_duplicate_spans


def brute_force(texts: dict[int, str], window: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in texts.items():
        raw = text.encode()
        windows = [
            raw[start : start + window] for start in range(len(raw) - window + 1)
        ]
        is_duplicate = np.zeros(len(raw), bool)
        for start in (
            start for start, content in enumerate(windows) if content in seen
        ):
            is_duplicate[start : start + window] = True
        seen.update(windows)
        spans = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).reshape(-1, 2)
        results[doc_id] = (
            len(raw),
            list(map(tuple, spans.tolist())),
            np.frombuffer(raw, np.uint8)[~is_duplicate].tobytes(),
        )
    return results


def repetitive_rows() -> list[tuple]:
    rng = random.Random(1)
    boilerplate = prose(rng, 40)
    original = prose(rng, 300)
    long_text = prose(rng, 30_000)
    texts = [
        f"{prose(rng, rng.randint(0, 30))} {boilerplate} {prose(rng, rng.randint(0, 9))}"
        for _ in range(150)
    ]
    texts += [
        original[:pos] + "é" + original[pos + 1 :] for pos in range(0, 900, 60)
    ] + [original] * 3
    texts += [
        long_text,
        long_text[70_000:75_000],
        "x" * 5000,
        "y" + "x" * 70,
        "ab" * 3000,
        "ba" * 40,
    ]
    passage = prose(rng, 40)
    texts += [passage * 3, passage[:49], passage[:50], passage[10:40], passage[40:70]]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@settings(max_examples=150, deadline=None)
@given(
    runs=st.lists(st.tuples(st.integers(1, 4), st.integers(1, 5)), max_size=25),
    n_copies=st.integers(1, 4),
    max_lcp=st.integers(1, 40),
    block_size=st.integers(1, 50),
)
def test_suffix_order_and_lcp_lengths_match_naive_sort(
    runs, n_copies, max_lcp, block_size
):
    text = [symbol for symbol, length in runs for _ in range(length)] * n_copies + [0]
    blocks = list(
        descending_suffixes(
            np.array(text, np.uint8), max_lcp, SpillConfig(block=block_size)
        )
    )
    order = sorted(range(len(text) - 1), key=lambda pos: text[pos:], reverse=True)
    lcp = [
        min(max_lcp, len(os.path.commonprefix([text[a:], text[b:]])))
        for a, b in zip([-1, *order], order)
    ]
    assert [pos for positions, _ in blocks for pos in positions] == order
    assert [length for _, lengths in blocks for length in lengths] == lcp


def test_priority_queue_returns_smallest_keys_first_with_fifo_ties(tmp_path):
    rng = np.random.default_rng(0)
    queue = PriorityQueue(SpillConfig(str(tmp_path), 64, 8), np.int64, 0)
    reference_heap = []
    n_pushed = 0
    for step in range(900):
        keys = np.sort(rng.integers(0, 30, rng.integers(0, 9) * (step < 300)))
        queue.push(keys, n_pushed + np.arange(len(keys)))
        for n_pushed, key in enumerate(keys.tolist(), n_pushed + 1):
            heapq.heappush(reference_heap, (key, n_pushed - 1))
        keys, values = queue.take(1 + step % 8) or ([], [])
        queue.put_back(keys[3:], values[3:])
        popped = list(zip(keys[:3], values[:3]))
        assert bool(popped) == bool(reference_heap)
        assert popped == [heapq.heappop(reference_heap) for _ in popped]
    assert not reference_heap


def test_suffix_sort_peak_memory_is_below_input_size(tmp_path):
    spill = SpillConfig(str(tmp_path), array_bytes=4096, block=1024)
    text = spill.zeros(150_001, np.uint32)
    text[:-1] = np.tile(np.random.default_rng(0).integers(1, 20, 50_000), 3)
    tracemalloc.start()
    n_repeats = sum(
        np.count_nonzero(lcp == 50) for _, lcp in descending_suffixes(text, 50, spill)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_repeats == 100_000 - 49
    assert peak < text.nbytes
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("window", [50, 9, 1])
def test_span_deduplication_matches_reference(spark, window):
    rows = repetitive_rows()
    result = remove_duplicate_spans(documents(spark, rows), window)
    assert collect_by_doc_id(result, "n_bytes", "removed", "kept") == brute_force(
        texts_by_id(rows), window
    )


def test_span_deduplication_matches_reference_with_sharding_and_spilling(
    cramped_spark, tmp_path
):
    rows = repetitive_rows()
    result = remove_duplicate_spans(
        documents(cramped_spark, rows),
        50,
        shard_bytes=4000,
        spill=SpillConfig(str(tmp_path), 2000, 500),
    )
    assert collect_by_doc_id(result, "n_bytes", "removed", "kept") == brute_force(
        texts_by_id(rows), 50
    )


def test_span_deduplication_handles_empty_and_null_input(spark):
    assert remove_duplicate_spans(documents(spark, [])).count() == 0
    assert collect_by_doc_id(
        remove_duplicate_spans(documents(spark, [(1, None), (2, "")])), "kept"
    ) == {1: (b"",), 2: (b"",)}


def test_repeated_passages_query_hashes_deduplicated_text(spark):
    expected = {
        doc_id: (
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (n_bytes, spans, deduplicated) in brute_force(
            sample_texts(spark), 50
        ).items()
    }
    result = queries.repeated_passages(spark, sample_dir())
    assert (
        collect_by_doc_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
