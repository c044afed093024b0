"""Corpus resampling to target mixture weights, with soft domain membership.

Each document gets a sampling rate: its expected number of copies. A domain's expected token count is the sum of
rate x tokens x posterior, and a source's is the sum of rate x tokens. Projected gradient descent with momentum finds
rates between 0 and a maximum that minimise the squared errors of these totals, each divided by its available tokens.
If the targets cannot all be met, the result is the closest feasible mixture.

Each step is one pass over a narrow table and returns only the totals. Tasks recompute their documents' rates from the
short step history, so no rates are persisted or shuffled per step and losing an executor loses no state.

The number of sources is unbounded. When they are weighted by size, each small source is first colocated in one task,
which computes its target and errors locally. Only the totals of the large sources, a few per task, are collected.

A null source is treated as "". A text without words does not affect any total. For null or duplicate ids, see
``corpus.deduplicate_by_id``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from windrow.llm.corpus import deduplicate_by_id, text_or_empty, replicate_docs
from windrow.llm.domains import domain_posteriors
from windrow.settings import ceil_div, task_count_for_rows
from windrow.sources.workspace import checkpointed

# Every document counts once among the domains and once among the sources, so the gradient is 2-Lipschitz.
_STEP_SIZE = 0.5

# Large sources are salted into parts that are a fraction of a task's rows, to balance the load across tasks.
_PARTS_PER_TASK = 4


@dataclass(frozen=True)
class Mixture:
    """Target mixture of ``budget`` times the corpus's tokens, with each document's rate capped at ``max_rate``.

    Weights are relative and are renormalised over the domains or sources that have tokens. Without
    ``source_weights``, each source is weighted by its token count raised to ``source_exponent``. With them, unlisted
    sources are pooled and keep their share of the corpus. Fitting stops when neither any domain's error nor the sum
    of the source errors exceeds ``tolerance`` of the token budget, when the totals stop changing, or after
    ``max_steps``.
    """

    domain_weights: Mapping[str, float]
    source_weights: Mapping[str, float] | None = None
    source_exponent: float = 0.5
    budget: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 5e-4
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [*self.domain_weights.values(), *(self.source_weights or {}).values()]
        if not (
            all(0 <= weight < math.inf for weight in weights)
            and any(self.domain_weights.values())
        ):
            raise ValueError(
                "Weights must be finite and not negative, and some domain needs a positive one"
            )
        if not 0 < self.budget <= self.max_rate < math.inf:
            raise ValueError("budget must be positive and at most max_rate")


def mixing_rates(
    docs: DataFrame, labelled_docs: DataFrame, mixture: Mixture
) -> DataFrame:
    """Return the ``domain_posteriors`` columns plus each document's ``rate`` and sampled ``n_copies``."""
    return fit_rates(
        domain_posteriors(
            deduplicate_by_id(docs), labelled_docs, list(mixture.domain_weights)
        ),
        mixture,
    )


def resample_corpus(
    docs: DataFrame, labelled_docs: DataFrame, mixture: Mixture
) -> DataFrame:
    """Return one row per sampled copy of each document, keeping all its columns."""
    docs = deduplicate_by_id(docs)
    return replicate_docs(
        docs,
        fit_rates(
            domain_posteriors(docs, labelled_docs, list(mixture.domain_weights)),
            mixture,
        ),
    )


def fit_rates(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``rate`` and ``n_copies`` to ``doc_id``, ``source``, ``n_tokens`` and ``posterior``.

    The posterior must follow the order of ``domain_weights``. The random draw depends only on the id and the seed.
    """
    docs = checkpointed(
        docs.select("doc_id", text_or_empty("source"), "n_tokens", "posterior")
    )
    n_docs = docs.count()
    if mixture.source_weights:
        sources = list(mixture.source_weights)
        scaling = None
    else:
        source_sizes = checkpointed(
            docs.groupBy("source").agg(
                count("*").alias("docs"), F.sum("n_tokens").alias("size")
            )
        )
        scaling = _TemperatureScaling.of(source_sizes, mixture)
        docs, sources = _colocate_sources(docs, source_sizes, n_docs)
    docs = docs.coalesce(task_count_for_rows(docs.sparkSession, n_docs))
    history = _DescentHistory(
        sources, scaling, len(mixture.domain_weights), mixture.budget, mixture.max_rate
    )
    totals, colocated_stats = history.totals(docs)
    previous_totals = totals
    available_tokens = totals / mixture.budget
    targets = _target_token_counts(totals, mixture, scaling)
    abs_tolerance = mixture.tolerance * totals[: history.n_domains].sum()

    def distance_to(reference: np.ndarray, colocated_distance: float) -> float:
        """Return the largest error, summing over sources since with many of them each alone is within tolerance."""
        domain_errors, source_errors = np.split(
            np.abs(totals - reference), [history.n_domains]
        )
        return max(domain_errors.max(), source_errors.sum() + colocated_distance)

    def compute_loss() -> float:
        return (
            _relative_error(totals, targets, available_tokens) @ (totals - targets)
            + colocated_stats.loss
        )

    steps_since_restart = 0
    while (
        len(history.steps) < mixture.max_steps
        and distance_to(targets, colocated_stats.from_targets) > abs_tolerance
    ):
        momentum = steps_since_restart / (steps_since_restart + 3)
        lookahead = totals + momentum * (totals - previous_totals)
        history = replace(
            history,
            steps=(
                *history.steps,
                (momentum, _relative_error(lookahead, targets, available_tokens)),
            ),
        )
        previous_totals = totals
        previous_loss = compute_loss()
        totals, colocated_stats = history.totals(docs)
        if (
            max(
                distance_to(previous_totals, colocated_stats.from_previous),
                distance_to(lookahead, colocated_stats.from_ahead),
            )
            < abs_tolerance / 20
        ):
            break
        steps_since_restart = (
            0 if compute_loss() > previous_loss else steps_since_restart + 1
        )

    def add_rates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in history.whole_sources(batches):
            rates, _ = history.replay(batch)
            yield batch.append_column("rate", pa.array(rates))

    docs_with_rates = docs.mapInArrow(
        add_rates, docs.withColumn("rate", lit(None).cast("double")).schema
    )
    uniform = shiftrightunsigned(xxhash64("doc_id", lit(mixture.seed)), 11) / float(
        1 << 53
    )
    return docs_with_rates.withColumn("n_copies", floor(col("rate") + uniform))


def _colocate_sources(
    docs: DataFrame, source_sizes: DataFrame, n_docs: int
) -> tuple[DataFrame, list[str]]:
    """Repartition and sort by source, salting large sources. Return the rows and the names of the salted sources."""
    n_tasks = task_count_for_rows(docs.sparkSession, n_docs)
    rows_per_part = max(1, ceil_div(n_docs, _PARTS_PER_TASK * n_tasks))
    large_sources = source_sizes.select(
        "source", ceil(col("docs") / rows_per_part).alias("n_parts")
    ).filter("n_parts > 1")
    salt = pmod(xxhash64("doc_id"), coalesce("n_parts", lit(1)))
    partitioned_docs = docs.join(
        broadcast(large_sources), "source", "left"
    ).repartition(n_tasks, "source", salt)
    sorted_docs = partitioned_docs.select(docs.columns).sortWithinPartitions(
        "source", "doc_id"
    )
    return checkpointed(sorted_docs), sorted(
        row.source for row in large_sources.collect()
    )


def _target_token_counts(
    baseline_totals: np.ndarray, mixture: Mixture, scaling: _TemperatureScaling | None
) -> np.ndarray:
    """Return token targets for each domain, each listed source and the pool, given their totals at a uniform rate."""

    def allocate_by_weight(
        tokens: np.ndarray, weights: Mapping[str, float]
    ) -> np.ndarray:
        shares = np.array(list(weights.values())) * (tokens > 0)
        return (
            shares / shares.sum() * tokens.sum()
            if shares.any()
            else np.zeros_like(tokens)
        )

    domain_totals, source_totals, pool_total = np.split(
        baseline_totals, [len(mixture.domain_weights), -1]
    )
    if scaling:
        source_targets = scaling.targets(source_totals / mixture.budget)
    else:
        source_targets = allocate_by_weight(source_totals, mixture.source_weights)
    return np.concatenate(
        [
            allocate_by_weight(domain_totals, mixture.domain_weights),
            source_targets,
            pool_total,
        ]
    )


def _relative_error(
    totals: np.ndarray, targets: np.ndarray, available_tokens: np.ndarray
) -> np.ndarray:
    return np.divide(
        totals - targets,
        available_tokens,
        out=np.zeros_like(targets),
        where=available_tokens > 0,
    )


@dataclass(frozen=True)
class _TemperatureScaling:
    """Size-based weighting: a source's target is ``scale`` times its token count raised to ``exponent``."""

    exponent: float
    scale: float

    @classmethod
    def of(cls, source_sizes: DataFrame, mixture: Mixture) -> _TemperatureScaling:
        weight = F.pow("size", lit(mixture.source_exponent))
        n_tokens, total_weight = (
            source_sizes.filter("size > 0").agg(F.sum("size"), F.sum(weight)).first()
        )
        return cls(
            mixture.source_exponent,
            mixture.budget * n_tokens / total_weight if total_weight else 0.0,
        )

    def targets(self, available_tokens: np.ndarray) -> np.ndarray:
        return self.scale * np.power(
            available_tokens,
            self.exponent,
            out=np.zeros_like(available_tokens),
            where=available_tokens > 0,
        )


class _ColocatedSourceStats(NamedTuple):
    """The colocated sources' loss and their L1 distances from the target, previous and lookahead totals."""

    loss: float
    from_targets: float
    from_previous: float
    from_ahead: float


@dataclass(frozen=True)
class _DescentHistory:
    """Gradient descent history: each step's momentum and relative errors for the domains, ``sources`` and the pool.

    When ``tempering`` is set, the pool is empty: every unlisted source is colocated and has its own target.
    """

    sources: list[str]
    tempering: _TemperatureScaling | None
    n_domains: int
    first_rate: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def whole_sources(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Rebatch the rows so that no colocated source is split across batches."""
        listed_sources, buffered = set(self.sources), []
        for batch in filter(len, batches):
            last_source = batch["source"][-1]
            may_span_batches = (
                self.tempering and last_source.as_py() not in listed_sources
            )
            split_index = (
                pc.index(batch["source"], last_source).as_py()
                if may_span_batches
                else batch.num_rows
            )
            if split_index or (buffered and buffered[0]["source"][0] != last_source):
                yield from pa.Table.from_batches(
                    [*buffered, batch[:split_index]]
                ).combine_chunks().to_batches()
                buffered = []
            if may_span_batches:
                buffered.append(batch[split_index:])
        if buffered:
            yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()

    def replay(self, batch: pa.RecordBatch) -> tuple[np.ndarray, _ColocatedSourceStats]:
        """Replay all steps on a batch from ``whole_sources`` and return its rates and colocated source stats."""
        posteriors, source_indices, is_colocated = self._memberships(batch)
        local_indices = batch["source"].dictionary_encode().indices.to_numpy()
        tokens = batch["n_tokens"].to_numpy() * is_colocated
        available_tokens = np.bincount(local_indices, tokens)
        targets = (
            self.tempering.targets(available_tokens)
            if self.tempering
            else np.zeros_like(available_tokens)
        )
        rates = previous_rates = np.full(batch.num_rows, float(self.first_rate))
        totals = previous_totals = lookahead = self.first_rate * available_tokens
        for momentum, errors in self.steps:
            lookahead = totals + momentum * (totals - previous_totals)
            source_errors = (
                errors[self.n_domains + source_indices]
                + _relative_error(lookahead, targets, available_tokens)[local_indices]
            )
            gradient = posteriors @ errors[: self.n_domains] + source_errors
            unclipped_rates = (
                rates + momentum * (rates - previous_rates) - _STEP_SIZE * gradient
            )
            previous_rates = rates
            rates = unclipped_rates.clip(0, self.max_rate)
            previous_totals, totals = totals, np.bincount(local_indices, rates * tokens)
        loss = _relative_error(totals, targets, available_tokens) @ (totals - targets)
        return rates, _ColocatedSourceStats(
            loss,
            *(
                np.abs(totals - reference).sum()
                for reference in (targets, previous_totals, lookahead)
            ),
        )

    def totals(self, docs: DataFrame) -> tuple[np.ndarray, _ColocatedSourceStats]:
        """Return expected token counts for each domain, listed source and the pool, plus colocated source stats."""
        n_totals = self.n_domains + len(self.sources) + 1
        n_sums = n_totals + len(_ColocatedSourceStats._fields)

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(n_sums)
            for batch in self.whole_sources(batches):
                posteriors, source_indices, is_colocated = self._memberships(batch)
                rates, colocated_stats = self.replay(batch)
                expected_tokens = rates * batch["n_tokens"].to_numpy()
                source_totals = np.bincount(
                    source_indices,
                    expected_tokens * ~is_colocated,
                    len(self.sources) + 1,
                )
                sums += np.concatenate(
                    [expected_tokens @ posteriors, source_totals, colocated_stats]
                )
            yield pa.record_batch(
                {"place": np.flatnonzero(sums), "value": sums[sums != 0]}
            )

        partial_sums = docs.mapInArrow(
            aggregate_partition, "place bigint, value double"
        )
        sums_by_index = dict(partial_sums.groupBy("place").sum("value").collect())
        sums = np.array([sums_by_index.get(index, 0.0) for index in range(n_sums)])
        return sums[:n_totals], _ColocatedSourceStats(*sums[n_totals:])

    def _memberships(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each document's posteriors, its index in ``sources``, and whether its source is colocated instead."""
        listed_indices = pc.index_in(
            batch["source"], pa.array(self.sources, pa.string())
        )
        source_indices = listed_indices.fill_null(len(self.sources)).to_numpy()
        is_colocated = (source_indices == len(self.sources)) & (
            self.tempering is not None
        )
        return (
            batch["posterior"].flatten().to_numpy().reshape(-1, self.n_domains),
            source_indices,
            is_colocated,
        )
