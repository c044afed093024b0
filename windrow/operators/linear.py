"""Single-pass, shuffle-free ridge regression, used as a baseline for the neural network."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from windrow.functions.matrices import to_matrix
from windrow.operators.epochs import Losses
from windrow.operators.reduction import Vectors, reduce_to_vectors
from windrow.operators.split import TRAIN, OrderedSplit
from windrow.settings import task_count_for_rows


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A fitted linear model with one coefficient per feature, and its training and validation losses."""

    intercept: float
    coefficients: np.ndarray
    losses: Losses


def fit_linear(split: OrderedSplit, input_size: int, penalty: float) -> LinearModel:
    """Minimise the training mean squared error plus ``penalty`` times the sum of squared coefficients.

    The ``[1, features, target]`` rows of each split are reduced to the R factor of their QR decomposition
    (Demmel et al., 2012). The factor preserves the rows' sums of squares and, unlike the normal equations, stays
    accurate when features are badly scaled.
    """
    split.require_training_rows()
    width = input_size + 2

    def compute_r_factor(matrix: np.ndarray) -> np.ndarray:
        return np.linalg.qr(
            np.vstack([matrix.reshape(-1, width), np.zeros((width, width))]), mode="r"
        ).ravel()

    def factorize_batch(batch: pa.RecordBatch) -> Iterator[Vectors]:
        matrix = to_matrix(batch["row_values"], width)
        is_train = np.asarray(batch["is_train"])
        yield [compute_r_factor(matrix[is_train]), compute_r_factor(matrix[~is_train])]

    def merge_factors(left: Vectors, right: Vectors) -> Vectors:
        return [compute_r_factor(np.concatenate(pair)) for pair in zip(left, right)]

    rows = split.labelled().selectExpr(
        "concat(array(1D), features, array(target_value)) AS row_values",
        f"split_name = '{TRAIN}' AS is_train",
    )
    n_tasks = task_count_for_rows(rows.sparkSession, split.n_train + split.n_valid)
    factors = reduce_to_vectors(
        rows.coalesce(n_tasks), n_tasks, factorize_batch, merge_factors
    )
    train_r, valid_r = (
        factor.reshape(width, width) / math.sqrt(n)
        for factor, n in zip(factors, split.sizes.values())
    )

    penalty_rows = math.sqrt(penalty) * np.eye(width)[1:-1]
    system = compute_r_factor(np.vstack([train_r, penalty_rows])).reshape(width, width)[
        :-1
    ]
    solution = np.linalg.solve(system[:, :-1], system[:, -1])
    losses = Losses(
        *(
            float(np.square(r[:, :-1] @ solution - r[:, -1]).sum())
            for r in (train_r, valid_r)
        )
    )
    return LinearModel(float(solution[0]), solution[1:], losses)
