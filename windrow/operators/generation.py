"""Decode a network's predicted vectors into tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from windrow.functions.network import Network
from windrow.functions.vectors import is_finite
from windrow.operators.embeddings import Vocabulary
from windrow.operators.nearest import build_index
from windrow.operators.scoring import predict
from windrow.operators.windows import DOCUMENT_ORDER, document_tokens, document_windows
from windrow.settings import task_count_for_rows, require_positive
from windrow.sources.workspace import checkpointed


def predict_next_tokens(
    feed: DataFrame, vocabulary: Vocabulary, network: Network
) -> DataFrame:
    """Return the token nearest to the predicted vector, and its distance, for each document window with a finite context."""
    n_inputs, _, dim = network.shape
    keep_cols = [*DOCUMENT_ORDER, "target_id"]
    contexts = document_windows(feed, n_inputs // dim, vocabulary).filter(
        is_finite("features")
    )
    matched = build_index(vocabulary, dim).nearest(
        contexts, predict(network), keep_cols, with_vec=False
    )
    return matched.selectExpr(
        *keep_cols, "match.token_id AS predicted_id", "match.distance"
    )


def build_prompts(feed: DataFrame, vocabulary: Vocabulary, size: int) -> DataFrame:
    """Return ``seq_id`` and ``features`` for the last ``size`` tokens of each document.

    Documents with too few tokens or non-finite features are dropped. Spark also applies the rank filter before the
    shuffle, so each task emits at most ``size`` positions per document. Only those rows are deduplicated.
    """

    def take_last(tokens: DataFrame, rank_function: str) -> DataFrame:
        rank_sql = f"{rank_function}() OVER (PARTITION BY seq_id ORDER BY pos DESC)"
        return (
            tokens.selectExpr("*", f"{rank_sql} AS rank")
            .filter(f"rank <= {size}")
            .drop("rank")
        )

    last_tokens = take_last(
        take_last(document_tokens(feed), "dense_rank").distinct(), "row_number"
    )
    prompts = (
        vocabulary.attach(
            last_tokens if vocabulary.is_small else checkpointed(last_tokens)
        )
        .groupBy("seq_id")
        .agg(
            count("*").alias("n"),
            expr("flatten(sort_array(collect_list(struct(pos, vec))).vec) AS features"),
        )
    )
    return prompts.filter((col("n") == size) & is_finite("features")).drop("n")


def generate_tokens(
    feed: DataFrame, vocabulary: Vocabulary, network: Network, n_steps: int
) -> DataFrame:
    """Extend all documents autoregressively: predict a vector, append the nearest token, slide the window, repeat.

    Every step is checkpointed, so a task holds one copy of the index regardless of the number of steps.
    """
    require_positive(n_steps=n_steps)
    n_inputs, _, dim = network.shape
    index = build_index(vocabulary, dim)
    empty_steps = expr(
        "cast(array() AS array<struct<token_id: bigint, distance: double>>)"
    )
    prompts = checkpointed(build_prompts(feed, vocabulary, n_inputs // dim))
    documents = prompts.repartition(
        task_count_for_rows(feed.sparkSession, prompts.count())
    ).withColumn("steps", empty_steps)
    for _ in range(n_steps):
        extended = index.nearest(
            documents, predict(network), documents.columns
        ).selectExpr(
            "seq_id",
            f"concat(slice(features, {dim + 1}, {n_inputs - dim}), match.vec) AS features",
            "array_append(steps, struct(match.token_id, match.distance)) AS steps",
        )
        documents = checkpointed(extended)
    steps = documents.selectExpr("seq_id", "posexplode_outer(steps) AS (place, step)")
    return steps.selectExpr(
        "seq_id", "place + 1 AS step_no", "step.token_id", "step.distance"
    )
