"""Tests for nearest-neighbour search, checked against brute-force pairwise distances."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.frames import create_df, explain_plan, collect_sorted_rows
from windrow.functions.boxtree import BoxTree, nearest_items
from windrow.operators.embeddings import Vocabulary
from windrow.operators.nearest import BroadcastIndex, CellIndex, build_index
from windrow.settings import BROADCAST_BYTES_OPTION

# Small integer coordinates produce many distance ties.
grid_points = st.lists(
    st.tuples(*[st.integers(-4, 4)] * 3), min_size=1, max_size=60
).map(np.float64)


def pairwise_distances(points: np.ndarray, items: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - items, axis=2)


@settings(database=None, deadline=None, derandomize=True)
@given(items=grid_points, points=grid_points, leaf_size=st.integers(1, 8))
def test_box_tree_finds_nearest_item_and_breaks_ties_by_index(items, points, leaf_size):
    indices, distances = nearest_items(
        BoxTree.build(items, items, leaf_size), items, points
    )
    assert indices.tolist() == pairwise_distances(points, items).argmin(axis=1).tolist()
    assert distances.tolist() == pairwise_distances(points, items).min(axis=1).tolist()


def test_non_finite_prediction_matches_first_item_at_infinite_distance():
    items = np.arange(40.0).reshape(20, 2)
    points = np.array([[np.nan, 1], [0, -np.inf]])
    indices, distances = nearest_items(BoxTree.build(items, items, 2), items, points)
    assert (indices.tolist(), distances.tolist()) == ([0, 0], [np.inf, np.inf])


def test_uses_cell_index_when_candidates_exceed_broadcast_limit(cramped_spark):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-9, 9, (3000, 3)) * 2.0
    points = rng.integers(-25, 25, (1500, 3)) * 1.0
    points[:600] = points[0]
    vectors_df = create_df(
        cramped_spark, enumerate(vectors.tolist()), "token_id bigint, vec array<double>"
    )
    index = build_index(Vocabulary.from_vectors(vectors_df, 3, len(vectors)), dim=3)
    assert isinstance(index, CellIndex)

    points_df = create_df(
        cramped_spark, enumerate(points.tolist()), "id bigint, point array<double>"
    )
    matches = collect_sorted_rows(
        index.nearest(points_df, col("point"), ["id"]),
        "id",
        "match.token_id",
        "match.distance",
    )
    ids, token_ids, distances = map(np.array, zip(*matches))
    exact_distances = pairwise_distances(points, vectors)
    assert ids.tolist() == list(range(len(points)))
    assert distances.tolist() == exact_distances[ids, token_ids].tolist()
    assert token_ids.tolist() == exact_distances.argmin(axis=1).tolist()


def make_vocabulary(spark, vectors: np.ndarray) -> Vocabulary:
    vectors_df = create_df(
        spark, enumerate(vectors.tolist()), "token_id bigint, vec array<double>"
    )
    return Vocabulary.from_vectors(vectors_df, vectors.shape[1], len(vectors))


def test_broadcasts_tree_within_limit_even_if_vector_table_exceeds_it(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_OPTION, "80000")
    vocabulary = make_vocabulary(
        session, np.random.default_rng(0).normal(size=(1025, 4))
    )
    index = build_index(vocabulary, dim=4)
    assert not vocabulary.is_small and isinstance(index, BroadcastIndex)
    assert sum(array.nbytes for array in index._shared.value) <= 80_000


def test_cell_index_does_not_shuffle_matched_vectors_unless_requested(cramped_spark):
    vectors, points = np.random.default_rng(0).normal(size=(2, 1000, 3))
    points_df = create_df(
        cramped_spark, enumerate(points.tolist()), "id bigint, point array<double>"
    )
    index = build_index(make_vocabulary(cramped_spark, vectors), dim=3)
    matches_df = index.nearest(points_df, col("point"), ["id"], with_vec=False)
    assert matches_df.schema["match"].dataType.names == ["distance", "token_id"]
    assert not re.search("ReadSchema: .*vec:", explain_plan(matches_df, "formatted"))
    assert collect_sorted_rows(matches_df, "id", "match.token_id") == list(
        enumerate(pairwise_distances(points, vectors).argmin(axis=1))
    )
