"""Hyperparameter search: train several configurations together and keep the one with the lowest validation loss.

All trials train on a shard while it is in memory, so a search needs no more passes over the data than a single run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace

import pyarrow as pa
from pyspark.sql import DataFrame

from windrow.functions.network import TrainingState
from windrow.operators.embeddings import Vocabulary
from windrow.operators.epochs import best_index, evaluate, run_epoch
from windrow.operators.shards import Shards
from windrow.operators.split import OrderedSplit
from windrow.operators.windows import (
    TokenSequence,
    filter_finite_windows,
    sliding_windows,
)
from windrow.plans.training import init_network
from windrow.settings import TrainingSettings, WindowSettings
from windrow.sources.models import ModelOutput
from windrow.sources.workspace import checkpointed, write_and_read_back


def search_settings(
    split: OrderedSplit,
    output_path: str,
    hidden_sizes: Sequence[int],
    learning_rates: Sequence[float],
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Run a grid search, save the model with the lowest validation loss, and return one row of final losses per trial.

    Ties are broken by the smaller hidden size, then the lower learning rate.
    """
    param_grid = [
        {"hidden_size": size, "learning_rate": rate}
        for size in sorted(hidden_sizes)
        for rate in sorted(learning_rates)
    ]
    results = _search(
        split,
        output_path,
        [replace(settings, **params) for params in param_grid],
        param_grid,
    )
    return results.selectExpr(
        "int(hidden_size)",
        "learning_rate",
        "n_train",
        "train_mse",
        "valid_mse",
        "is_best",
    )


def search_window_sizes(
    sequence: TokenSequence,
    vocabulary: Vocabulary,
    output_path: str,
    window_sizes: Sequence[int],
    embedding_dim: int,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Search over window sizes like ``search_settings``, using the same targets in every trial.

    The examples are the windows of the largest size that contain only finite values, and the target is the last
    element of the target vector. Ties are broken by the smaller window size.
    """
    shapes = [WindowSettings(size, embedding_dim) for size in sorted(window_sizes)]
    windows = filter_finite_windows(sliding_windows(sequence, shapes[-1], vocabulary))
    examples = checkpointed(
        windows.selectExpr(
            "window_idx", "features", "element_at(target_vec, -1) AS target_value"
        )
    )
    trials = [
        replace(settings, input_size=shape.window_size * embedding_dim)
        for shape in shapes
    ]
    param_grid = [{"window_size": shape.window_size} for shape in shapes]
    results = _search(
        OrderedSplit(examples, ["window_idx"]), output_path, trials, param_grid
    )
    return results.selectExpr(
        "int(window_size)", "n_train", "n_valid", "valid_mse", "is_best"
    )


def _search(
    split: OrderedSplit,
    output_path: str,
    trials: list[TrainingSettings],
    param_grid: list[dict],
) -> DataFrame:
    """Train every trial for all epochs and publish the best network with its hyperparameters.

    The last trial must have the widest network.
    """
    states = [
        TrainingState.starting_from(init_network(trial), trial.learning_rate)
        for trial in trials
    ]
    shards = Shards.of_split(split, states[-1].shape, trials[-1].shard_rows)
    for _ in range(trials[-1].epochs):
        states = [
            epoch.learner
            for epoch in run_epoch(shards, states, trials[-1], measured=False)
        ]
    losses = evaluate(shards, [state.network for state in states])
    best = best_index(losses)

    results = [
        {
            **params,
            "n_train": split.n_train,
            "n_valid": split.n_valid,
            **loss._asdict(),
            "is_best": index == best,
        }
        for index, (params, loss) in enumerate(zip(param_grid, losses))
    ]
    output = ModelOutput(split.rows.sparkSession, output_path)
    folder = output.draft()
    trials_df = write_and_read_back(
        output.spark.createDataFrame(pa.Table.from_pylist(results)).coalesce(1),
        f"{folder}/trials",
    )
    output.save(
        folder,
        states[best].network,
        **param_grid[best],
        settings=asdict(trials[best]),
        **losses[best]._asdict(),
    )
    return trials_df
