"""Test that sampling rates meet feasible targets and that the domain classifier is accurate on held-out documents."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    texts_by_id,
    documents,
    collect_by_doc_id,
    prose,
    sample_dir,
)
from windrow.llm import defaults, queries
from windrow.llm.domains import domain_posteriors
from windrow.llm.mixing import Mixture, fit_rates, resample_corpus, mixing_rates

MEMBERS_SCHEMA = (
    "doc_id bigint, source string, n_tokens bigint, posterior array<double>"
)
LABELS_SCHEMA = "doc_id bigint, domain string"


def create_soft_membership_df(spark):
    rng = np.random.default_rng(11)
    sources = rng.choice(["big", "small", "tiny", None], 4000, p=[0.6, 0.25, 0.1, 0.05])
    columns = (
        sources,
        rng.integers(0, 200, 4000).tolist(),
        rng.dirichlet([0.6, 0.2, 0.1], 4000).tolist(),
    )
    return spark.createDataFrame(list(zip(range(4000), *columns)), MEMBERS_SCHEMA)


def test_expected_and_sampled_token_totals_meet_targets(spark):
    mixture = Mixture(
        {"a": 2, "b": 1, "c": 1},
        {"big": 1, "small": 1, "absent": 5},
        budget=1.5,
        max_rate=6,
    )
    rates = fit_rates(create_soft_membership_df(spark), mixture).toPandas()
    budget = 1.5 * rates.n_tokens.sum()
    posteriors = np.stack(rates.posterior)
    source_shares = (rates.rate * rates.n_tokens).groupby(rates.source).sum() / budget
    unweighted_share = (
        rates.n_tokens[rates.source.isin(["tiny", ""])].sum() / rates.n_tokens.sum()
    )
    assert (
        rates.rate.between(0, 6).all() and (rates.n_copies - rates.rate).abs().max() < 1
    )
    assert (rates.rate * rates.n_tokens) @ posteriors / budget == pytest.approx(
        [0.5, 0.25, 0.25], abs=1e-3
    )
    assert (rates.n_copies * rates.n_tokens) @ posteriors / budget == pytest.approx(
        [0.5, 0.25, 0.25], abs=0.02
    )
    assert source_shares[["big", "small"]].tolist() == pytest.approx(
        [(1 - unweighted_share) / 2] * 2, abs=1e-3
    )


@pytest.mark.parametrize("session, n_hot", [("spark", 0), ("cramped_spark", 3000)])
def test_meets_per_source_targets_at_high_cardinality(request, session, n_hot):
    sources = (
        [f"s{n}" for n in range(3000) for _ in range(1 + n % 3)]
        + ["hot"] * n_hot
        + ["warm"] * (n_hot // 35)
    )
    random.Random(13).shuffle(sources)
    rows = [(n, source, 50 + n % 7, [1.0]) for n, source in enumerate(sources)]
    membership_df = request.getfixturevalue(session).createDataFrame(
        [*rows, (-1, "wordless", 0, [1.0])], MEMBERS_SCHEMA
    )
    rates = (
        fit_rates(membership_df, Mixture({"a": 1}, budget=0.6))
        .where("n_tokens > 0")
        .toPandas()
    )
    weights = rates.groupby("source").n_tokens.sum() ** 0.5
    source_shares = (rates.rate * rates.n_tokens).groupby(rates.source).sum() / (
        0.6 * rates.n_tokens.sum()
    )
    assert len(rates) == len(rows)
    np.testing.assert_allclose(source_shares, weights / weights.sum(), rtol=0.02)


def test_default_and_equivalent_explicit_source_weights_give_same_rates(spark):
    membership_df = create_soft_membership_df(spark).selectExpr(
        "doc_id",
        "if(source = 'big', source, string(int(sqrt(doc_id)))) AS source",
        "n_tokens",
        "posterior",
    )
    weights = {
        source: n_tokens**0.5
        for source, n_tokens in membership_df.groupBy("source")
        .sum("n_tokens")
        .collect()
    }
    mixtures = (
        Mixture({"a": 2, "b": 1, "c": 1}, source_weights, max_rate=2, max_steps=12)
        for source_weights in (None, weights)
    )
    default_rates, explicit_rates = (
        fit_rates(membership_df, mixture).toPandas().sort_values("doc_id").rate
        for mixture in mixtures
    )
    np.testing.assert_allclose(default_rates, explicit_rates, atol=1e-9)


def test_infeasible_targets_give_least_squares_solution(spark):
    membership_df = spark.createDataFrame(
        [(1, "s", 900, [1.0, 0.0]), (2, "s", 100, [0.2, 0.8])], MEMBERS_SCHEMA
    )
    rates = collect_by_doc_id(
        fit_rates(membership_df, Mixture({"a": 1, "b": 1}, max_rate=2)), "rate"
    )
    rate1_grid, rate2_grid = np.meshgrid(
        np.linspace(0, 2, 1001), np.linspace(0, 2, 1001)
    )
    domain_loss = (900 * rate1_grid + 20 * rate2_grid - 500) ** 2 / 920 + (
        80 * rate2_grid - 500
    ) ** 2 / 80
    best_idx = (
        domain_loss + (900 * rate1_grid + 100 * rate2_grid - 1000) ** 2 / 1000
    ).argmin()
    assert [*rates[1], *rates[2]] == pytest.approx(
        [rate1_grid.flat[best_idx], rate2_grid.flat[best_idx]], abs=0.005
    )


def test_classifier_predicts_held_out_labels(spark):
    domains = list(defaults.TRAINING_MIX.domain_weights)
    labels_df = defaults.labelled_domains(spark, sample_dir())
    docs = spark.read.parquet(f"{sample_dir()}/documents.parquet")
    posteriors_df = domain_posteriors(
        docs, labels_df.where("doc_id % 3 > 0"), [*domains, "unseen"]
    )
    held_out = posteriors_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id").collect()
    assert all(
        sum(row.posterior) == pytest.approx(1) and row.posterior[-1] == 0
        for row in held_out
    )
    for domain in domains:
        is_correct = [
            domains[np.argmax(row.posterior)] == domain
            for row in held_out
            if row.domain == domain
        ]
        assert np.mean(is_correct) > (0.95 if domain == "clean" else 0.6)


def test_resampling_emits_n_copies_of_each_document(cramped_spark):
    rng = random.Random(12)
    rows = [
        (
            n,
            f"{prose(rng, 20)} {'sport' if n % 4 else 'music'}",
            None,
            None if n % 3 else "s",
        )
        for n in range(200)
    ]
    labels = [(n, "sport" if n % 4 else "music") for n in range(80)] + [
        (1, None),
        (2, "other"),
        (None, "sport"),
    ]
    docs = documents(cramped_spark, rows + EDGE_CASE_ROWS)
    labels_df = cramped_spark.createDataFrame(labels, LABELS_SCHEMA)
    mixture = Mixture({"sport": 1, "music": 1}, tolerance=0.01)
    resampled_df = resample_corpus(docs, labels_df, mixture)
    copy_counts = collect_by_doc_id(mixing_rates(docs, labels_df, mixture), "n_copies")
    assert (
        resampled_df.dtypes == docs.dtypes
        and copy_counts.keys() == texts_by_id(rows + EDGE_CASE_ROWS).keys()
    )
    assert collect_by_doc_id(resampled_df.groupBy("doc_id").count(), "count") == {
        doc_id: n for doc_id, n in copy_counts.items() if n != (0,)
    }
    assert resampled_df.where("text LIKE '%music'").count() == pytest.approx(
        100, abs=12
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a b"), (2, "c d")]])
@pytest.mark.parametrize("labels", [[], [(1, "a")]])
def test_rates_equal_budget_when_domains_are_indistinguishable(spark, rows, labels):
    mixture = Mixture({"a": 3, "b": 1}, budget=0.5)
    rates_df = mixing_rates(
        documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA), mixture
    )
    assert [row.rate for row in rates_df.collect()] == pytest.approx([0.5] * len(rows))


def test_query_meets_training_mix_targets(spark):
    rates = queries.source_mix(spark, sample_dir()).toPandas()
    token_shares = rates.rate * rates.n_tokens / (0.6 * rates.n_tokens.sum())
    domain_shares = {
        domain: token_shares @ rates[f"p_{domain}"]
        for domain in defaults.TRAINING_MIX.domain_weights
    }
    assert domain_shares == pytest.approx(
        defaults.TRAINING_MIX.domain_weights, abs=2e-3
    )
    assert set(rates.n_copies) == {0, 1}
