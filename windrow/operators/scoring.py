"""Batch inference and error metrics for a network with fixed weights."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from windrow.functions.matrices import to_lists, to_matrix
from windrow.functions.network import Network
from windrow.functions.vectors import mean_squared_difference
from windrow.operators.ordering import FILE_ORDER
from windrow.operators.split import TRAIN, VALID, OrderedSplit
from windrow.operators.windows import filter_finite_windows
from windrow.sources.workspace import stage_to_parquet

ERROR = "(target_value - prediction)"
SQUARED_ERROR = f"pow({ERROR}, 2)"

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def predict(network: Network, features: Column | str = "features") -> Column:
    """Return the network's outputs as an array column. Only the features are sent to Python, in Arrow batches."""

    def predict_batch(batch: pa.Array) -> pa.Array:
        return to_lists(network.predict(to_matrix(batch, network.shape.inputs)))

    return arrow_udf(predict_batch, "array<double>")(features)


def score_examples(examples: DataFrame, network: Network) -> DataFrame:
    """Add the network's single output as ``prediction`` and drop ``features``."""
    return examples.withColumn("prediction", predict(network)[0]).drop("features")


def score_windows(windows: DataFrame, network: Network) -> DataFrame:
    """Drop windows with non-finite values, then add the predicted target vector and its mean squared error."""
    predictions = filter_finite_windows(windows).withColumn(
        "prediction", predict(network)
    )
    return predictions.withColumn(
        "mse",
        mean_squared_difference("prediction", "target_vec", network.shape.outputs),
    )


def _score_with_split_name(examples: DataFrame, network: Network) -> DataFrame:
    """Score the examples and add ``split_name``. Predictions are staged first so the wide input is read only once."""
    return OrderedSplit(
        stage_to_parquet(score_examples(examples, network)), FILE_ORDER
    ).labelled()


def split_loss(examples: DataFrame, network: Network) -> DataFrame:
    """Return the example count and mean squared error of each non-empty split (training and validation)."""
    scored = _score_with_split_name(examples, network)
    return scored.groupBy("split_name").agg(
        count("*").alias("n_examples"), expr(f"avg({SQUARED_ERROR}) AS mse")
    )


def loss_by_file(examples: DataFrame, network: Network) -> DataFrame:
    """Return the example count, mean squared error, mean signed error and maximum absolute error per file."""
    return (
        score_examples(examples, network)
        .groupBy("file_path")
        .agg(
            count("*").alias("n_examples"),
            expr(f"avg({SQUARED_ERROR}) AS mse"),
            expr(f"avg({ERROR}) AS mean_error"),
            expr(f"max(abs({ERROR})) AS max_abs_error"),
        )
    )


def window_loss_by(windows: DataFrame, network: Network, *group_cols: str) -> DataFrame:
    """Return the count and mean squared error of the finite windows, grouped by ``group_cols``."""
    scored = score_windows(
        windows.select(*group_cols, "features", "target_vec"), network
    )
    return scored.groupBy(*group_cols).agg(
        count("*").alias("n_windows"), avg("mse").alias("mse")
    )


def rank_networks(examples: DataFrame, networks: Mapping[str, Network]) -> DataFrame:
    """Rank networks by ascending validation MSE, breaking ties by name. All are scored in a single pass."""
    errors = [
        F.pow(col("target_value") - predict(network)[0], 2)
        for network in networks.values()
    ]
    scored = stage_to_parquet(
        examples.select(
            *FILE_ORDER, array(*errors).cast("array<double>").alias("error")
        )
    )
    model_names = lit(list(networks)).cast("array<string>").alias("model_name")
    losses = (
        OrderedSplit(scored, FILE_ORDER)
        .labelled()
        .select("split_name", inline(arrays_zip(model_names, "error")))
        .groupBy("model_name")
        .agg(
            *(
                expr(f"avg(error) FILTER (WHERE split_name = '{split}') AS {split}_mse")
                for split in (TRAIN, VALID)
            )
        )
    )
    ranking = losses.selectExpr(
        "sort_array(collect_list(struct(valid_mse, model_name, train_mse))) AS models"
    )
    ranked = ranking.selectExpr("posexplode(models) AS (place, model)")
    return ranked.selectExpr(
        "model.model_name",
        "model.train_mse",
        "model.valid_mse",
        "place + 1 AS model_rank",
    )


def worst_examples(examples: DataFrame, network: Network, top_k: int) -> DataFrame:
    """Return the ``top_k`` examples with the highest squared error per split, breaking ties by file order.

    Each split is scanned with its own key filter, and each task emits only its local top-k rows.
    """
    scored = _score_with_split_name(examples, network).withColumn(
        "squared_error", expr(SQUARED_ERROR)
    )
    train, valid = (
        scored.filter(col("split_name") == split)
        .orderBy(desc("squared_error"), *FILE_ORDER)
        .limit(top_k)
        for split in (TRAIN, VALID)
    )
    return train.unionByName(valid)


def error_quantiles(
    examples: DataFrame, network: Network, percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate percentiles of the absolute error per split, using a mergeable sketch to avoid a sort."""
    quantiles = percentile_approx(
        expr(f"abs({ERROR})"), [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    scored = _score_with_split_name(examples, network)
    per_split = scored.groupBy("split_name").agg(
        count("*").alias("n_examples"), quantiles.alias("abs_error")
    )
    pairs = inline(arrays_zip(lit(list(percentiles)).alias("pct"), "abs_error"))
    return per_split.select("split_name", "n_examples", pairs).select(
        "split_name", "pct", "n_examples", "abs_error"
    )


def sampled_loss(
    split: OrderedSplit, network: Network, sample_size: int, seed: int
) -> DataFrame:
    """Estimate each split's MSE from a uniform sample without replacement, scoring only the sampled rows.

    The sample consists of the rows with the smallest seeded key hashes, so it is independent of partitioning. A
    hash threshold first prefilters the rows to slightly more than ``sample_size``; its margin of ten standard
    deviations keeps the probability of getting too few rows below 1e-20.
    """
    examples = split.labelled().withColumn("draw", xxhash64(lit(seed), *FILE_ORDER))
    oversample_size = sample_size + 10 * math.sqrt(sample_size) + 100

    def sample_split(name: str, size: int) -> DataFrame:
        split_rows = examples.filter(col("split_name") == name).withColumn(
            "n_examples", lit(size).cast("bigint")
        )
        if size <= sample_size:
            return split_rows
        candidates = split_rows.filter(
            col("draw") / 2.0**64 + 0.5 <= oversample_size / size
        )
        return candidates.orderBy("draw", *FILE_ORDER).limit(sample_size)

    sampled = reduce(
        DataFrame.unionByName,
        (sample_split(name, size) for name, size in split.sizes.items()),
    )
    return (
        score_examples(sampled, network)
        .groupBy("split_name", "n_examples")
        .agg(count("*").alias("n_sampled"), expr(f"avg({SQUARED_ERROR}) AS est_mse"))
    )
