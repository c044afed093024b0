"""Test cached encoding against the reference tokenizer, and exact round trips through the token store."""

import functools
import json
import random
import re
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.frames import explain_plan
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
from windrow.llm.token_store import TokenStore, write_token_store
from windrow.llm.tokens import Encoder, vocabulary_file
from windrow.llm.wavelet import BitPlane, WaveletMatrix

TEXT_FRAGMENTS = [
    *"    \n\n\t\r.,!?'<1ΣςİßÄÿ×µЖё\u0301\u0085\u00a0\u2003\u3000\x1c\x00日"
]
TEXT_FRAGMENTS += [*'#$%&*()"/', "The", "it", "'s", "'ll", "é", "<|endoftext|>"]


@functools.cache
def both_encoders(name: str, adds_space: bool = False) -> tuple[Encoder, Tokenizer]:
    config = json.loads(Path(vocabulary_file(name)).read_bytes())
    if adds_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    return Encoder(json.dumps(config).encode()), Tokenizer.from_str(json.dumps(config))


def reference_token_ids(
    text: str, name: str = "byte_bpe_50k.json", end_id: int = 0
) -> list[int]:
    return [*both_encoders(name)[1].encode(text, add_special_tokens=False).ids, end_id]


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "variant",
    [("byte_bpe_50k.json",), ("word_bpe_49k.json",), ("byte_bpe_50k.json", True)],
)
@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=20
        ).map("".join),
        max_size=6,
    )
)
def test_per_word_encoding_matches_tokenizer(variant, texts):
    encoder, tokenizer = both_encoders(*variant)
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string()).slice(1))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_short_texts_in_a_batch_are_encoded_independently(name):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(" \n\ta.'é#", repeat=length)
    ]
    ids, offsets = both_encoders(name)[0].encode(pa.array(texts), end_id=0)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text, name) for text in texts
    ]


@settings(max_examples=60, deadline=None)
@given(
    length=st.sampled_from([1, 2, 63, 64, 511, 512, 513, 3000]),
    skew=st.floats(1.05, 30),
    seed=st.integers(0, 99),
)
def test_wavelet_matrix_queries_match_source_array(length, skew, seed):
    ids = np.random.default_rng(seed).zipf(skew, length) % 70_000
    original = WaveletMatrix.of(ids)
    matrix = WaveletMatrix(
        original.symbols,
        original.code_lengths,
        [BitPlane.from_bytes(p.to_bytes()) for p in original.planes],
    )
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token_id in (1, ids[-1], ids.max(), 70_001):
        assert (
            matrix.locate(token_id).tolist() == np.flatnonzero(ids == token_id).tolist()
        )
        assert matrix.count(token_id, length // 3, length // 2) == np.sum(
            ids[length // 3 : length // 2] == token_id
        )


def test_sharded_token_store_round_trips_and_supports_lookups(cramped_spark, tmp_path):
    rng = random.Random(7)
    rows = [
        *(
            (doc_id, prose(rng, rng.randint(0, 200)))
            for doc_id in rng.sample(range(999), 120)
        ),
        *EDGE_CASE_ROWS,
    ]
    rows.append((5000, prose(rng, 20_000)))
    path = str(tmp_path / "store")
    write_token_store(
        documents(cramped_spark, rows),
        path,
        vocabulary_file("byte_bpe_50k.json"),
        0,
        shard_tokens=3000,
    )
    store = TokenStore(cramped_spark, path)
    ids = {
        doc_id: reference_token_ids(text) for doc_id, text in texts_by_id(rows).items()
    }
    starts = dict(zip(ids, accumulate(map(len, ids.values()), initial=0)))
    tokens = [
        (starts[doc_id] + pos, token, doc_id, pos)
        for doc_id in ids
        for pos, token in enumerate(ids[doc_id])
    ]

    assert len(list(tmp_path.glob("store/*.parquet"))) == store.shards.count() > 5
    stored = collect_by_doc_id(store.documents(), "start", "n_tokens", "ids")
    assert stored == {
        doc_id: (starts[doc_id], len(ids[doc_id]), pack_ids(ids[doc_id]))
        for doc_id in ids
    }
    assert sorted(store.tokens_between(2500, 9000).collect()) == tokens[2500:9000]
    assert re.search(
        "PushedFilters: .*part_offset",
        explain_plan(store.tokens_between(2500, 9000), "formatted"),
    )
    assert store.tokens_between(len(tokens), len(tokens) + 5).count() == 0
    assert sorted(store.occurrences([0, 13, 50_000]).collect()) == [
        token for token in tokens if token[1] in (0, 13)
    ]
    assert dict(store.counts([13, 50_000]).collect()) == {
        13: sum(token[1] == 13 for token in tokens),
        50_000: 0,
    }


def test_empty_token_store_has_no_documents(spark, tmp_path):
    store = write_token_store(
        documents(spark, []),
        str(tmp_path / "store"),
        vocabulary_file("byte_bpe_50k.json"),
        0,
    )
    assert store.documents().count() == 0


def test_bit_plane_size_is_close_to_entropy_bound():
    ids = np.array(reference_token_ids(prose(random.Random(8), 50_000)))
    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
    n_bits = 8 * sum(len(plane.to_bytes()) for plane in WaveletMatrix.of(ids).planes)
    assert n_bits < 1.15 * len(ids) * -(probabilities @ np.log2(probabilities))


def test_token_shards_query_matches_reference_on_sample(spark):
    ids = {
        doc_id: reference_token_ids(text)
        for doc_id, text in sample_texts(spark).items()
    }
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = {
        doc_id: (start, len(ids[doc_id]), zlib.crc32(pack_ids(ids[doc_id])))
        for doc_id, start in zip(ids, starts)
    }
    assert (
        collect_by_doc_id(
            queries.token_shards(spark, sample_dir()), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )
