"""Numerical tests for training steps and predictions."""

import numpy as np
import pytest

from windrow.functions.network import TrainingState, Network, NetworkShape


@pytest.mark.parametrize("n_outputs", [1, 3])
def test_gradient_matches_finite_differences(n_outputs):
    rng = np.random.default_rng(0)
    shape = NetworkShape(3, 5, n_outputs)
    weights = rng.normal(size=shape.n_weights)
    batch = rng.normal(size=(9, 3)), rng.normal(size=(9, n_outputs))
    loss_plus, loss_minus = (
        np.array(
            [
                Network(shape, weights + delta).summed_loss(*batch) / 9
                for delta in epsilon * np.eye(len(weights))
            ]
        )
        for epsilon in (1e-6, -1e-6)
    )
    assert Network(shape, weights).gradient(*batch)[1] == pytest.approx(
        (loss_plus - loss_minus) / 2e-6, abs=1e-6
    )


@pytest.mark.parametrize(("n_outputs", "rows_per_update"), [(1, 32), (1, 1), (3, 32)])
def test_batched_training_exactly_matches_training_each_block_separately(
    n_outputs, rows_per_update
):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(3, 100, 4))
    targets = rng.normal(size=(3, 100, n_outputs))
    initial_state = TrainingState.starting_from(
        Network.random(NetworkShape(4, 16, n_outputs), seed=0), 0.001
    )
    for (trained, losses), *block in zip(
        initial_state.learn_each(features, targets, rows_per_update), features, targets
    ):
        expected, expected_losses = initial_state.learn(*block, rows_per_update)
        assert (trained.step, trained.state.tolist()) == (
            expected.step,
            expected.state.tolist(),
        )
        assert losses.tolist() == expected_losses.tolist()
