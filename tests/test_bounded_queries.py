"""Test that estimate, search and export queries, whose results may vary, stay within their guaranteed bounds."""

import math
import re
from collections import defaultdict

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.brute_force import matrix, load_ordered_examples, outputs, load_stored_layers
from tests.comparison import assert_same_table, schema_string, sort_table, run_sql
from windrow.queries import inputs, scoring, streams, training, windows
from windrow.queries.embeddings_sql import LATEST_EMBEDDINGS
from windrow.queries.inputs_sql import TOKEN_COVERAGE
from windrow.queries.windows_sql import (
    DOCUMENT_BATCHES,
    DOCUMENT_WINDOWS,
    FINITE_WINDOW_EXAMPLES,
)

parametrize_all_tables = pytest.mark.parametrize(
    "tables", ["sample", "odd", "cramped", "empty"]
)
parametrize_tables_with_examples = pytest.mark.parametrize(
    "tables", ["sample", "odd", "cramped", "scant"]
)
parametrize_nonempty_tables = pytest.mark.parametrize(
    "tables", ["sample", "odd", "cramped"]
)


@parametrize_all_tables
@pytest.mark.parametrize("query", [inputs.approx_input_stats])
def test_approx_distinct_counts_are_within_five_percent(result, data_dir):
    coverage_rows = run_sql(TOKEN_COVERAGE, data_dir).to_pylist()
    exact = {
        "distinct_tokens": sum(row["coverage"] != "unused" for row in coverage_rows),
        "distinct_embedded": sum(row["coverage"] != "unknown" for row in coverage_rows),
        "distinct_unknown": sum(row["coverage"] == "unknown" for row in coverage_rows),
    }
    (estimates,) = result.to_pylist()
    assert estimates.pop("n_tokens") == sum(row["n_tokens"] for row in coverage_rows)
    assert estimates == pytest.approx(exact, rel=0.05)


@parametrize_all_tables
@pytest.mark.parametrize("query", [inputs.approx_frequent_unknown_tokens])
def test_finds_all_frequent_unknown_tokens_and_excludes_rare_ones(result, data_dir):
    coverage_rows = run_sql(TOKEN_COVERAGE, data_dir).to_pylist()
    counts = {
        row["token_id"]: row["n_tokens"]
        for row in coverage_rows
        if row["coverage"] == "unknown"
    }
    total = sum(counts.values())
    frequent_ids = {
        token_id for token_id, count in counts.items() if count >= total / 100
    }
    assert schema_string(result) == "token_id int64, est_count int64, n_unknown int64"
    assert frequent_ids <= set(result["token_id"].to_pylist())
    for row in result.to_pylist():
        assert row["n_unknown"] == total
        assert counts[row["token_id"]] >= total / 200
        assert abs(row["est_count"] - counts[row["token_id"]]) <= total / 200


@parametrize_all_tables
@pytest.mark.parametrize("query", [windows.export_training_lines])
def test_exported_lines_use_plain_decimals_and_round_trip_exactly(result, data_dir):
    expected = run_sql(FINITE_WINDOW_EXAMPLES, data_dir)
    assert_same_table(
        result.drop_columns("line_text"), expected.drop_columns("window_idx")
    )
    for row in result.to_pylist():
        fields = row["line_text"].split(",")
        assert all(re.fullmatch(r"[-+]?[0-9]*\.?[0-9]+", field) for field in fields)
        assert list(map(float, fields)) == [*row["features"], row["target_value"]]


def errors_by_split(data_dir: str) -> dict[str, np.ndarray]:
    examples = load_ordered_examples(data_dir)
    predictions = outputs(
        load_stored_layers(data_dir, "rows_main"), matrix(examples, "features")
    )
    errors = matrix(examples, "target_value") - predictions
    split_names = matrix(examples, "split_name")
    return {
        name: errors[split_names == name] for name in np.unique(split_names).tolist()
    }


@parametrize_tables_with_examples
@pytest.mark.parametrize("query", [scoring.approx_error_quantiles])
def test_quantile_rank_error_is_within_half_a_percent(result, data_dir):
    errors = {
        name: np.sort(np.abs(values))
        for name, values in errors_by_split(data_dir).items()
    }
    rows = sort_table(result, "split_name", "pct").to_pylist()
    assert (
        schema_string(result)
        == "split_name string, pct int32, n_examples int64, abs_error double"
    )
    assert [(row["split_name"], row["pct"]) for row in rows] == [
        (name, pct) for name in errors for pct in (50, 90, 99)
    ]
    for row in rows:
        values = errors[row["split_name"]]
        low, high = (
            values[math.ceil((row["pct"] + margin) * len(values) / 100) - 1]
            for margin in (-0.5, 0.5)
        )
        assert row["n_examples"] == len(values)
        assert low - 1e-12 <= row["abs_error"] <= high + 1e-12


@parametrize_tables_with_examples
@pytest.mark.parametrize("query", [scoring.approx_split_loss])
def test_sampled_loss_is_within_five_standard_errors(result, data_dir):
    errors = errors_by_split(data_dir)
    assert (
        schema_string(result)
        == "split_name string, n_examples int64, n_sampled int64, est_mse double"
    )
    assert sorted(result["split_name"].to_pylist()) == list(errors)
    for row in result.to_pylist():
        squared_errors = errors[row["split_name"]] ** 2
        margin = (
            5 * squared_errors.std() / 100 if len(squared_errors) > 10_000 else 1e-9
        )
        assert (row["n_examples"], row["n_sampled"]) == (
            len(squared_errors),
            min(len(squared_errors), 10_000),
        )
        assert row["est_mse"] == pytest.approx(squared_errors.mean(), abs=margin)


def load_finite_embeddings(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the token IDs and vectors of all finite embeddings, sorted by ascending token ID."""
    table = sort_table(run_sql(LATEST_EMBEDDINGS, data_dir), "token_id")
    vectors = matrix(table, "vec")
    is_finite = np.isfinite(vectors).all(axis=1)
    return table["token_id"].to_numpy()[is_finite], vectors[is_finite]


@parametrize_nonempty_tables
@pytest.mark.parametrize("query", [scoring.approx_next_token])
def test_predicted_tokens_are_nearest_neighbours(result, data_dir):
    keys = ["seq_id", "start_pos"]
    features = matrix(
        sort_table(run_sql(DOCUMENT_BATCHES, data_dir), *keys), "features"
    )
    is_finite = np.isfinite(features).all(axis=1)
    expected = (
        sort_table(run_sql(DOCUMENT_WINDOWS, data_dir), *keys)
        .filter(is_finite)
        .drop_columns("context_ids")
    )
    assert_same_table(result.drop_columns(["predicted_id", "distance"]), expected)

    ids, vectors = load_finite_embeddings(data_dir)
    predictions = outputs(
        load_stored_layers(data_dir, "windows_main"), features[is_finite]
    )
    for row, prediction in zip(sort_table(result, *keys).to_pylist(), predictions):
        distances = np.linalg.norm(vectors - prediction, axis=1)
        assert math.isclose(
            row["distance"], distances[ids == row["predicted_id"]].item()
        )
        assert row["distance"] <= distances.min() + 1e-12


@parametrize_nonempty_tables
@pytest.mark.parametrize("query", [scoring.generate_tokens])
def test_generated_tokens_match_brute_force_search(result, data_dir):
    sequence_tokens = pq.read_table(
        f"{data_dir}/sequence_tokens.parquet", filters=pc.field("token_id").is_valid()
    )
    documents = defaultdict(dict)
    for row in sort_table(sequence_tokens, "seq_id", "pos").to_pylist():
        documents[row["seq_id"]][row["pos"]] = row["token_id"]
    vectors_by_id = {
        row["token_id"]: row["vec"]
        for row in run_sql(LATEST_EMBEDDINGS, data_dir).to_pylist()
    }
    ids, vectors = load_finite_embeddings(data_dir)
    layers = load_stored_layers(data_dir, "windows_main")

    expected = []
    for seq_id, tokens in documents.items():
        context = [
            vectors_by_id.get(token_id, [0.0] * 4)
            for token_id in list(tokens.values())[-4:]
        ]
        if len(context) == 4 and np.isfinite(context).all():
            for step_no in range(1, 6):
                distances = np.linalg.norm(
                    vectors - outputs(layers, np.concatenate(context[-4:])[None]),
                    axis=1,
                )
                expected.append(
                    (
                        seq_id,
                        step_no,
                        ids[distances.argmin()],
                        pytest.approx(distances.min()),
                    )
                )
                context.append(vectors[distances.argmin()])
    assert (
        schema_string(result)
        == "seq_id int64, step_no int32, token_id int64, distance double"
    )
    assert [
        tuple(row.values())
        for row in sort_table(result, "seq_id", "step_no").to_pylist()
    ] == expected


@pytest.mark.parametrize("tables", ["scant"])
@pytest.mark.parametrize(
    "query", [scoring.approx_next_token, scoring.generate_tokens, training.fit_per_file]
)
def test_returns_no_rows_without_candidates_or_training_data(result):
    assert len(result) == 0


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "query",
    [
        scoring.approx_error_quantiles,
        scoring.approx_split_loss,
        scoring.approx_next_token,
        scoring.generate_tokens,
        training.fit_per_file,
        streams.stream_online_training,
    ],
)
def test_returns_no_rows_for_empty_tables(result):
    assert len(result) == 0


@pytest.mark.parametrize("tables", ["cramped"])
@pytest.mark.parametrize(
    "query", [scoring.approx_next_token, inputs.approx_frequent_unknown_tokens]
)
def test_results_match_with_and_without_vocabulary_broadcast(
    query, result, spark, data_dir
):
    assert_same_table(result, query(spark, data_dir).toArrow())
