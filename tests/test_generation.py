"""Test prompt construction and autoregressive token generation."""

import numpy as np
import pytest

from tests.frames import create_df, explain_plan, collect_sorted_rows
from windrow.functions.network import Network, NetworkShape
from windrow.operators.embeddings import Vocabulary
from windrow.operators.generation import generate_tokens, build_prompts


@pytest.fixture(scope="module")
def feed(spark):
    rows = [(1, pos, pos % 5) for pos in range(0, 40, 3)] + [(2, 0, 1)]
    return create_df(spark, rows * 3, "seq_id bigint, pos bigint, token_id bigint")


@pytest.fixture(scope="module")
def vocabulary(spark):
    embeddings_df = create_df(
        spark,
        [(token_id, [float(token_id)]) for token_id in range(9)],
        "token_id bigint, vec array<double>",
    )
    return Vocabulary.from_vectors(embeddings_df, 1, 9)


def test_build_prompts_shuffles_only_last_positions_per_document(feed, vocabulary):
    prompts_df = build_prompts(feed, vocabulary, size=2)
    assert (
        "WindowGroupLimit"
        in explain_plan(prompts_df).rsplit("Exchange hashpartitioning", 1)[1]
    )
    assert collect_sorted_rows(prompts_df) == [(1, [1.0, 4.0])]


def test_generation_steps_do_not_chain_search_udfs_in_one_task(feed, vocabulary):
    increment_network = Network(
        NetworkShape(2, 1, 1), np.array([0.0, 1.0, 0.0, 1.0, 1.0])
    )
    generated_df = generate_tokens(feed, vocabulary, increment_network, n_steps=3)
    assert explain_plan(generated_df).count("ArrowEvalPython") <= 1
    assert collect_sorted_rows(generated_df) == [
        (1, 1, 5, 0.0),
        (1, 2, 6, 0.0),
        (1, 3, 7, 0.0),
    ]
