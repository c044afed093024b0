"""Read and write networks as weight tables (``layer``, ``from_unit``, ``to_unit``, ``weight``) and saved models.

Layer 1 connects the inputs to the hidden units, and layer 2 connects the hidden units to the outputs. A row with
``from_unit`` -1 holds the bias of ``to_unit``. Missing entries default to 0, and entries outside the network's
shape are ignored.
"""

from __future__ import annotations

import io
import json
import logging
import zipfile
from collections.abc import Iterable, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from windrow.functions.network import TrainingState, Network, NetworkShape
from windrow.sources.folders import CorruptFileError, read_file, write_file
from windrow.sources.versions import VersionedOutput

logger = logging.getLogger(__name__)

MODEL_FILE = "model.json"
WEIGHTS_SCHEMA = "layer int, from_unit int, to_unit int, weight double"


def weight_columns(network: Network) -> pa.Table:
    """Convert a network to an Arrow table with one row per weight or bias."""
    tables = []
    for layer_no, layer in enumerate(network.shape.layers(network.weights), start=1):
        from_unit, to_unit = (
            units.ravel() for units in np.indices(layer.shape, dtype=np.int32)
        )
        from_unit[from_unit == len(layer) - 1] = -1
        index_cols = {
            "layer": np.full(layer.size, layer_no, np.int32),
            "from_unit": from_unit,
            "to_unit": to_unit,
        }
        tables.append(pa.table({**index_cols, "weight": layer.ravel()}))
    return pa.concat_tables(tables)


def _is_within_shape(shape: NetworkShape) -> Column:
    return expr(
        f"""from_unit >= -1 AND to_unit >= 0 AND (
                layer = 1 AND from_unit < {shape.inputs} AND to_unit < {shape.hidden}
                OR layer = 2 AND from_unit < {shape.hidden} AND to_unit < {shape.outputs})"""
    )


def _build_network(entries: pa.Table, shape: NetworkShape) -> Network:
    weights = np.zeros(shape.n_weights)
    for layer_no, layer in enumerate(shape.layers(weights), start=1):
        layer_rows = entries.filter(pc.field("layer") == layer_no)
        layer[layer_rows["from_unit"].to_numpy(), layer_rows["to_unit"].to_numpy()] = (
            layer_rows["weight"].to_numpy()
        )
    return Network(shape, weights)


def find_stored_model_names(weights_df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the sorted subset of ``names`` found in the ``model_name`` column of a weight table."""
    names_df = (
        weights_df.filter(col("model_name").isin(*names))
        .select("model_name")
        .distinct()
    )
    return sorted(row.model_name for row in names_df.collect())


def read_networks(
    weights_df: DataFrame, shapes: Mapping[str, NetworkShape]
) -> dict[str, Network]:
    """Load networks keyed by ``model_name``. Only entries within ``shapes`` are collected, bounding driver memory."""
    predicate = lit(False)
    for name, shape in shapes.items():
        predicate |= (col("model_name") == name) & _is_within_shape(shape)
    entries = weights_df.filter(predicate).toArrow()
    for name in shapes.keys() - set(entries["model_name"].unique().to_pylist()):
        logger.warning("No weights are stored for %s, so all of them are 0", name)
    return {
        name: _build_network(entries.filter(pc.field("model_name") == name), shape)
        for name, shape in shapes.items()
    }


class ModelOutput(VersionedOutput):
    """A versioned model output. ``model.json`` holds the metadata and is written last as the commit marker."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, MODEL_FILE)

    def publish_description(self, draft_dir: str, **description: Any) -> None:
        """Publish a draft by writing its ``model.json``."""
        self.publish(draft_dir, json.dumps(description, indent=2))

    def save(self, draft_dir: str, network: Network, **metadata: Any) -> None:
        """Write the network's weights and shape to a draft and publish it as the current model."""
        self.spark.createDataFrame(weight_columns(network)).coalesce(1).write.parquet(
            f"{draft_dir}/weights"
        )
        self.publish_description(draft_dir, shape=network.shape._asdict(), **metadata)

    def description(self) -> dict[str, Any]:
        """Return the current model's shape, settings and error metrics."""
        return json.loads(read_file(self.spark, f"{self.current()}/{MODEL_FILE}"))

    def weights(self) -> DataFrame:
        """Return the current model's weight table."""
        return self.spark.read.schema(WEIGHTS_SCHEMA).parquet(
            f"{self.current()}/weights"
        )

    def load(self, expected: NetworkShape | None = None) -> Network:
        """Load the current network. Raise ``ValueError`` on a shape mismatch or missing weights."""
        shape = NetworkShape(**self.description()["shape"])
        if expected is not None and shape != expected:
            raise ValueError(f"The model in {self.root} has {shape}, not {expected}")
        entries = self.weights().filter(_is_within_shape(shape)).toArrow()
        if len(entries) != shape.n_weights:
            raise ValueError(
                f"The model in {self.root} has {len(entries)} of its {shape.n_weights} weights"
            )
        return _build_network(entries, shape)


def save_learner(
    spark: SparkSession, path: str, learner: TrainingState, metadata: Any = None
) -> None:
    """Atomically write weights, optimiser state and optional JSON-serialisable ``metadata`` to a single file."""
    header = {
        "shape": learner.shape,
        "learning_rate": learner.learning_rate,
        "step": learner.step,
        "notes": metadata,
    }
    buffer = io.BytesIO()
    np.savez(buffer, state=learner.state, header=json.dumps(header).encode())
    write_file(spark, path, buffer.getvalue())


def load_learner(spark: SparkSession, path: str) -> tuple[TrainingState, Any]:
    """Load a training state and its metadata.

    Raises ``CorruptFileError`` for a truncated file, which can occur on storage without atomic renames.
    """
    try:
        with np.load(io.BytesIO(read_file(spark, path))) as archive:
            header = json.loads(archive["header"].item())
            state = archive["state"]
    except (EOFError, ValueError, zipfile.BadZipFile) as error:
        raise CorruptFileError(path) from error
    return (
        TrainingState(
            NetworkShape(*header["shape"]),
            header["learning_rate"],
            state,
            header["step"],
        ),
        header["notes"],
    )
