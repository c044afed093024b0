"""Single-machine reference implementations of networks, Adam and least squares, independent of the library's math."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparison import sort_table, run_sql
from windrow.queries.data import STORED_NETWORKS
from windrow.queries.inputs_sql import ORDERED_SPLIT

# A network is a list of two weight matrices, each indexed [from_unit, to_unit] with the biases in row -1.
Layers = list[np.ndarray]


class Dataset(NamedTuple):
    features: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, target_column: str = "target_value") -> Dataset:
        return cls(matrix(table, "features"), matrix(table, target_column))

    def part(self, selection) -> Dataset:
        return Dataset(self.features[selection], self.targets[selection])

    def split(self) -> tuple[Dataset, Dataset]:
        n_train = len(self.features) * 4 // 5
        return self.part(slice(n_train)), self.part(slice(n_train, None))


def matrix(table: pa.Table, column: str) -> np.ndarray:
    return np.array(table[column].to_pylist()).reshape(len(table), -1)


def load_ordered_examples(data_dir: str) -> pa.Table:
    return sort_table(run_sql(ORDERED_SPLIT, data_dir), "row_idx")


def build_layers(
    weights: pa.Table, n_inputs: int, n_hidden: int, n_outputs: int
) -> Layers:
    layers = {
        1: np.zeros((n_inputs + 1, n_hidden)),
        2: np.zeros((n_hidden + 1, n_outputs)),
    }
    for row in weights.to_pylist():
        layer = layers.get(row["layer"])
        from_unit = row["from_unit"]
        to_unit = row["to_unit"]
        if (
            layer is not None
            and -1 <= from_unit < len(layer) - 1
            and 0 <= to_unit < layer.shape[1]
        ):
            layer[from_unit, to_unit] = row["weight"]
    return list(layers.values())


def load_stored_layers(data_dir: str, model_name: str) -> Layers:
    weights = pq.read_table(
        f"{data_dir}/model_weights.parquet", filters=[("model_name", "=", model_name)]
    )
    return build_layers(weights, *STORED_NETWORKS[model_name])


def _add_bias_column(values: np.ndarray) -> np.ndarray:
    return np.column_stack([values, np.ones(len(values))])


def outputs(layers: Layers, features: np.ndarray) -> np.ndarray:
    return (
        _add_bias_column(np.maximum(0, _add_bias_column(features) @ layers[0]))
        @ layers[1]
    )


def mse(layers: Layers, dataset: Dataset) -> float:
    return float(np.mean((outputs(layers, dataset.features) - dataset.targets) ** 2))


def gradients(layers: Layers, batch: Dataset) -> Layers:
    inputs = _add_bias_column(batch.features)
    hidden = _add_bias_column(np.maximum(0, inputs @ layers[0]))
    output_grads = 2 * (hidden @ layers[1] - batch.targets) / batch.targets.size
    return [
        inputs.T @ (output_grads @ layers[1].T * (hidden > 0))[:, :-1],
        hidden.T @ output_grads,
    ]


@dataclass(frozen=True)
class Adam:
    layers: Layers
    m: Layers
    v: Layers
    t: int = 0

    @classmethod
    def of(cls, layers: Layers) -> Adam:
        return cls(
            layers, [0 * layer for layer in layers], [0 * layer for layer in layers]
        )

    def step(self, batch: Dataset) -> Adam:
        grads = gradients(self.layers, batch)
        t = self.t + 1
        m = [0.9 * moment + 0.1 * grad for moment, grad in zip(self.m, grads)]
        v = [0.999 * moment + 0.001 * grad**2 for moment, grad in zip(self.v, grads)]
        step_size = 0.001 * math.sqrt(1 - 0.999**t) / (1 - 0.9**t)
        return Adam(
            [
                self.layers[i] - step_size * m[i] / (np.sqrt(v[i]) + 1e-8)
                for i in (0, 1)
            ],
            m,
            v,
            t,
        )

    def row_by_row(self, dataset: Dataset) -> Adam:
        state = self
        for index in range(len(dataset.features)):
            state = state.step(dataset.part([index]))
        return state

    def averaged_over_shards(self, dataset: Dataset, shard_rows: int) -> Adam:
        shards = [
            dataset.part(slice(start, start + shard_rows))
            for start in range(0, len(dataset.features), shard_rows)
        ]
        states = [self.row_by_row(shard) for shard in shards]
        sizes = [len(shard.features) for shard in shards]

        def weighted_mean(attr: str) -> Layers:
            return [
                np.average(
                    [getattr(state, attr)[i] for state in states], axis=0, weights=sizes
                )
                for i in (0, 1)
            ]

        return Adam(
            weighted_mean("layers"),
            weighted_mean("m"),
            weighted_mean("v"),
            max(state.t for state in states),
        )


def linear_baseline_errors(train: Dataset, valid: Dataset) -> np.ndarray:
    """Fit least squares with an intercept on ``train`` and return the prediction errors on ``valid``."""
    coefficients = np.linalg.lstsq(_add_bias_column(train.features), train.targets)[0]
    return _add_bias_column(valid.features) @ coefficients - valid.targets


def linear_baseline_mse(dataset: Dataset) -> float:
    """Return the validation MSE of the linear baseline that networks are compared against."""
    return float(np.mean(linear_baseline_errors(*dataset.split()) ** 2))
