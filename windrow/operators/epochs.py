"""Run training epochs over the shards. Each pass is one Spark job that also computes the initial loss."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from typing import NamedTuple

import numpy as np

from windrow.functions.network import TrainingState, Network
from windrow.operators.shards import Shard, Shards
from windrow.settings import TrainingSettings

_EMPTY_ARRAY = np.empty(0)


class Losses(NamedTuple):
    """A network's mean squared errors; NaN for a split with no examples."""

    train_mse: float
    valid_mse: float


@dataclass(frozen=True, eq=False)
class Epoch:
    """The training state after an epoch, the losses before it, and each step's loss averaged over the shards."""

    learner: TrainingState
    before: Losses
    step_losses: np.ndarray


class _ShardUpdate(NamedTuple):
    """A shard's contribution to one model's averaged epoch. ``n_shards`` counts the shards that ran each step."""

    loss_sums: np.ndarray
    state: np.ndarray = _EMPTY_ARRAY
    step_losses: np.ndarray = _EMPTY_ARRAY
    n_shards: np.ndarray = _EMPTY_ARRAY


def _loss_sums(network: Network, shard: Shard) -> np.ndarray:
    loss = network.summed_loss(*shard.seen_by(network.shape))
    return np.array([loss, 0.0] if shard.is_train else [0.0, loss])


def _mean_losses(sums: np.ndarray, shards: Shards) -> Losses:
    sizes = shards.n_train, shards.n_valid
    return Losses(
        *(float(total) / size if size else math.nan for total, size in zip(sums, sizes))
    )


def best_index(losses: Sequence[Losses]) -> int:
    """Return the index of the lowest validation loss, taking the first on ties. NaN sorts last."""
    return int(np.argsort([loss.valid_mse for loss in losses], kind="stable")[0])


def evaluate(shards: Shards, networks: Sequence[Network]) -> list[Losses]:
    """Compute the losses of all networks in a single pass."""
    sums = shards.sum(
        lambda shard: [_loss_sums(network, shard) for network in networks]
    )
    return [_mean_losses(totals, shards) for totals in sums]


def run_epoch(
    shards: Shards,
    learners: Sequence[TrainingState],
    settings: TrainingSettings,
    measured: bool = True,
) -> list[Epoch]:
    """Run one epoch per learner, using full-batch descent or parameter averaging according to ``settings``.

    Set ``measured`` to False if the pre-epoch losses are not needed; they may then be NaN.
    """
    if settings.full_batch:
        return [_run_full_batch_epoch(shards, learner) for learner in learners]
    return _run_averaged_epoch(shards, learners, settings.rows_per_update, measured)


def _run_averaged_epoch(
    shards: Shards,
    learners: Sequence[TrainingState],
    rows_per_update: int,
    measured: bool,
) -> list[Epoch]:
    """Train on each shard independently from the same state, then average (McDonald, Hall and Mann, 2010).

    Weights and moments are weighted by shard size, and the step count continues from that of the longest shard.
    Validation shards are only evaluated. All learners share a single pass over the data.
    """
    n_train = shards.n_train
    input_shards = (
        shards if measured else replace(shards, blocks=shards.blocks.filter("is_train"))
    )

    def compute_updates(
        learner: TrainingState, stack: Sequence[Shard]
    ) -> list[_ShardUpdate]:
        loss_sums = [
            _loss_sums(learner.network, shard) if measured else np.full(2, np.nan)
            for shard in stack
        ]
        if not stack[0].is_train:
            return list(map(_ShardUpdate, loss_sums))
        features, targets = map(
            np.stack, zip(*(shard.seen_by(learner.shape) for shard in stack))
        )
        shard_weight = features.shape[1] / n_train
        return [
            _ShardUpdate(
                sums,
                trained.state * shard_weight,
                step_losses,
                np.ones_like(step_losses),
            )
            for sums, (trained, step_losses) in zip(
                loss_sums, learner.learn_each(features, targets, rows_per_update)
            )
        ]

    def process_stack(stack: Sequence[Shard]) -> Iterator[list[np.ndarray]]:
        for shard_updates in zip(
            *(compute_updates(learner, stack) for learner in learners)
        ):
            yield [vector for update in shard_updates for vector in update]

    def build_epoch(learner: TrainingState, total: _ShardUpdate) -> Epoch:
        averaged = learner.at(total.state, learner.step + len(total.step_losses))
        return Epoch(
            averaged,
            _mean_losses(total.loss_sums, shards),
            total.step_losses / total.n_shards,
        )

    sums = input_shards.sum_by_stack(process_stack)
    totals = map(_ShardUpdate._make, batched(sums, len(_ShardUpdate._fields)))
    return [
        build_epoch(learner, total)
        for learner, total in zip(learners, totals, strict=True)
    ]


def _run_full_batch_epoch(shards: Shards, learner: TrainingState) -> Epoch:
    """Take one step using the exact gradient over all training rows. The result is independent of the sharding."""
    network, n_train = learner.network, shards.n_train

    def compute_loss_and_gradient(shard: Shard) -> list[np.ndarray]:
        if not shard.is_train:
            return [_loss_sums(network, shard), _EMPTY_ARRAY]
        n_rows = len(shard.features)
        loss, gradient = network.gradient(*shard.seen_by(network.shape))
        return [np.array([loss * n_rows, 0.0]), gradient * (n_rows / n_train)]

    loss_sums, gradient = shards.sum(compute_loss_and_gradient)
    initial_losses = _mean_losses(loss_sums, shards)
    return Epoch(
        learner.descend(gradient), initial_losses, np.array([initial_losses.train_mse])
    )
