"""Test training epochs and aggregation over shards."""

import math

import numpy as np
import pytest

from windrow.functions.network import TrainingState, Network, NetworkShape
from windrow.operators.epochs import run_epoch
from windrow.operators.shards import Shards
from windrow.operators.split import OrderedSplit
from windrow.settings import TrainingSettings

SHAPE = NetworkShape(2, 4, 1)


@pytest.fixture(scope="module")
def shards(spark):
    df = spark.range(1010).selectExpr(
        "id", "array(sin(id), cos(id)) AS features", "sin(2 * id) AS target_value"
    )
    return Shards.of_split(OrderedSplit(df, ["id"]), SHAPE, shard_rows=20)


def test_skipping_initial_evaluation_does_not_change_trained_state(shards):
    initial_state = TrainingState.starting_from(Network.random(SHAPE, seed=0), 0.001)
    (with_eval,), (without_eval,) = (
        run_epoch(shards, [initial_state], TrainingSettings(), evaluate)
        for evaluate in (True, False)
    )
    assert without_eval.learner.state.tolist() == with_eval.learner.state.tolist()
    assert all(map(math.isfinite, with_eval.before)) and all(
        map(math.isnan, without_eval.before)
    )


def test_shards_are_processed_once_in_bounded_stacks_grouped_by_split_and_size(shards):
    def compute_counts(stack):
        assert (
            len(stack) <= 8
            and len({(shard.is_train, len(shard.features)) for shard in stack}) == 1
        )
        return ([np.array([len(shard.features), 1, 1 / len(stack)])] for shard in stack)

    ((n_rows, n_shards, n_stacks),) = shards.sum_by_stack(compute_counts)
    assert (n_rows, n_shards) == (1010, 52)
    assert n_stacks < n_shards / 3
