"""Baseline models to compare with the main network: a linear regression and one small network per input file."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windrow.functions.network import TrainingState
from windrow.operators.linear import fit_linear
from windrow.operators.per_file import fit_per_file
from windrow.operators.split import OrderedSplit
from windrow.sources.models import ModelOutput
from windrow.sources.workspace import write_and_read_back


def write_linear_model(
    split: OrderedSplit, input_size: int, output_path: str, penalty: float = 1e-6
) -> DataFrame:
    """Fit a linear model, then publish and return its coefficients (``feature_idx`` -1 is the intercept).

    The training and validation losses are written to ``model.json``.
    """
    model = fit_linear(split, input_size, penalty)
    coefficients = pa.table(
        {
            "feature_idx": np.arange(-1, input_size, dtype=np.int32),
            "coefficient": np.concatenate([[model.intercept], model.coefficients]),
        }
    )
    output = ModelOutput(split.rows.sparkSession, output_path)
    draft_dir = output.draft()
    stored = write_and_read_back(
        output.spark.createDataFrame(coefficients).coalesce(1),
        f"{draft_dir}/coefficients",
    )
    output.publish_description(draft_dir, penalty=penalty, **model.losses._asdict())
    return stored


def write_file_models(
    examples: DataFrame, initial_state: TrainingState, epochs: int, output_path: str
) -> DataFrame:
    """Train one model per file, publish ``weights/`` and the final ``losses/``, and return the losses."""
    models = fit_per_file(examples, initial_state, epochs)
    output = ModelOutput(examples.sparkSession, output_path)
    draft_dir = output.draft()
    models.weights.write.parquet(f"{draft_dir}/weights")
    stored = write_and_read_back(models.losses, f"{draft_dir}/losses")
    output.publish_description(
        draft_dir,
        shape=initial_state.shape._asdict(),
        epochs=epochs,
        learning_rate=initial_state.learning_rate,
    )
    return stored
