"""Test training queries against a reference Adam implementation if their steps are fixed, else by validation error."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import (
    Adam,
    Dataset,
    build_layers,
    linear_baseline_errors,
    linear_baseline_mse,
    matrix,
    mse,
    load_ordered_examples,
    outputs,
    load_stored_layers,
)
from tests.comparison import assert_same_table, schema_string, sort_table, run_sql
from windrow.operators.split import EmptyTrainingSetError
from windrow.plans.training import init_network
from windrow.queries import streams, training
from windrow.queries.runs_sql import UNPACKED_PAIRS
from windrow.queries.streams_sql import INGESTED_EXAMPLES
from windrow.queries.windows_sql import (
    DOCUMENT_BATCHES,
    FINITE_WINDOW_EXAMPLES,
    LONGER_PACKED_BATCHES,
)

parametrize_nonempty_tables = pytest.mark.parametrize("tables", ["sample", "cramped"])

# Skip the baseline comparison below this many training rows, as the network's error has no guaranteed bound.
MIN_TRAIN_ROWS = 1000


def assert_comparable_to_linear_baseline(valid_mse: float, rows: Dataset) -> None:
    train, _ = rows.split()
    assert np.isfinite(valid_mse)
    assert len(
        train.features
    ) < MIN_TRAIN_ROWS or valid_mse <= 1.2 * linear_baseline_mse(rows)


def assert_predicts_validation_rows(
    result: pa.Table, examples: pa.Table, key_cols: list[str], target_col: str
) -> None:
    examples = sort_table(examples, *key_cols)
    result = sort_table(result, *key_cols)
    valid = examples.slice(len(examples) * 4 // 5)
    assert_same_table(
        result.drop_columns("prediction"), valid.select([*key_cols, target_col])
    )
    errors = matrix(result, "prediction") - matrix(result, target_col)
    assert_comparable_to_linear_baseline(
        np.mean(errors**2), Dataset.of(examples, target_col)
    )


def collect_by_epoch(result: pa.Table) -> dict[str, list]:
    history = sort_table(result, "epoch").to_pydict()
    assert history["epoch"] == list(range(1, len(result) + 1))
    return history


@pytest.fixture
def rows(data_dir) -> Dataset:
    return Dataset.of(load_ordered_examples(data_dir))


@pytest.fixture
def n_train(rows) -> int:
    return len(rows.features) * 4 // 5


@parametrize_nonempty_tables
@pytest.mark.parametrize("query", [training.training_job])
def test_training_job_reduces_loss_over_ten_epochs(result, rows, n_train):
    history = collect_by_epoch(result)
    assert (
        schema_string(result)
        == "epoch int32, n_train int64, n_valid int64, train_mse double, valid_mse double"
    )
    assert history["n_train"] == [n_train] * 10
    assert history["n_valid"] == [len(rows.features) - n_train] * 10
    assert history["train_mse"][-1] < history["train_mse"][0]
    assert_comparable_to_linear_baseline(history["valid_mse"][-1], rows)


@parametrize_nonempty_tables
@pytest.mark.parametrize("query", [training.training_resume])
def test_resumed_training_matches_uninterrupted_run(result, spark, data_dir):
    uninterrupted = training.training_job(spark, data_dir).drop("n_valid").toArrow()
    assert collect_by_epoch(result)["attempt"] == [1] * 5 + [2] * 5
    assert_same_table(result.drop_columns("attempt"), uninterrupted, tolerance=1e-12)


@parametrize_nonempty_tables
@pytest.mark.parametrize("query", [training.training_log])
def test_training_log_has_consistent_timings_and_decreasing_score(result, n_train):
    history = collect_by_epoch(result)
    assert list(history) == [
        "epoch",
        "n_train",
        "started_at",
        "epoch_ms",
        "total_ms",
        "score",
    ]
    assert history["n_train"] == [n_train] * 10
    assert history["started_at"] == sorted(history["started_at"])
    assert all(
        0 <= cumulative_ms <= total_ms
        for cumulative_ms, total_ms in zip(
            accumulate(history["epoch_ms"]), history["total_ms"]
        )
    )
    assert 0 < history["score"][-1] < history["score"][0] < np.inf


@parametrize_nonempty_tables
@pytest.mark.parametrize("query", [training.train_early_stopping])
def test_early_stopping_triggers_two_epochs_after_best_epoch(result, rows, n_train):
    history = collect_by_epoch(result)
    valid_losses = history["valid_mse"]
    epochs_since_best = [
        i - np.argmin(valid_losses[: i + 1]) for i in range(len(valid_losses))
    ]
    assert max(epochs_since_best[:-1]) < 2
    assert epochs_since_best[-1] == 2 or len(valid_losses) == 10
    assert history["is_best"] == [
        i == np.argmin(valid_losses) for i in range(len(valid_losses))
    ]
    assert set(history["n_train"]) == {n_train}
    assert_comparable_to_linear_baseline(min(valid_losses), rows)


@parametrize_nonempty_tables
@pytest.mark.parametrize("query", [training.train_settings_search])
def test_hyperparameter_search_flags_lowest_validation_error(result, rows, n_train):
    trials = sort_table(result, "hidden_size", "learning_rate").to_pydict()
    assert schema_string(result).startswith(
        "hidden_size int32, learning_rate double, n_train int64, train_mse double"
    )
    assert (trials["hidden_size"], trials["learning_rate"]) == (
        [8, 8, 128, 128],
        [0.001, 0.01, 0.001, 0.01],
    )
    assert trials["n_train"] == [n_train] * 4
    assert trials["is_best"] == [i == np.argmin(trials["valid_mse"]) for i in range(4)]
    assert_comparable_to_linear_baseline(min(trials["valid_mse"]), rows)


@parametrize_nonempty_tables
@pytest.mark.parametrize("query", [training.train_save_predict])
def test_reloaded_network_predicts_validation_lines(result, data_dir):
    assert_predicts_validation_rows(
        result,
        load_ordered_examples(data_dir),
        ["file_path", "line_no"],
        "target_value",
    )


@parametrize_nonempty_tables
@pytest.mark.parametrize("query", [training.sliding_then_training])
def test_network_trained_on_written_batches_predicts_validation_windows(
    result, data_dir
):
    assert_predicts_validation_rows(
        result,
        run_sql(FINITE_WINDOW_EXAMPLES, data_dir),
        ["window_idx"],
        "target_value",
    )


@parametrize_nonempty_tables
@pytest.mark.parametrize("query", [training.export_then_training])
def test_training_on_exported_text_uses_exactly_the_finite_windows(result, data_dir):
    windows = Dataset.of(
        sort_table(run_sql(FINITE_WINDOW_EXAMPLES, data_dir), "row_idx")
    )
    history = collect_by_epoch(result)
    initial_network = init_network(training.WINDOW_TRAINING_SETTINGS)
    for name, split in zip(("train", "valid"), windows.split()):
        assert history[f"n_{name}"] == [len(split.features)] * 10
        assert history[f"{name}_mse"][0] == pytest.approx(
            mse(initial_network.shape.layers(initial_network.weights), split), rel=1e-12
        )
    assert_comparable_to_linear_baseline(history["valid_mse"][-1], windows)


@parametrize_nonempty_tables
@pytest.mark.parametrize("query", [training.train_from_packed_pairs])
def test_network_trained_on_previous_runs_predicts_validation_records(result, data_dir):
    usable_records = [
        {**record, "target_value": record["target_vec"][-1]}
        for record in run_sql(UNPACKED_PAIRS, data_dir).to_pylist()
        if not record["is_damaged"]
        and (len(record["features"]), len(record["target_vec"])) == (16, 4)
        and np.isfinite(record["features"] + record["target_vec"]).all()
    ]
    key_cols = ["run_id", "batch_no", "record_no"]
    assert_predicts_validation_rows(
        result, pa.Table.from_pylist(usable_records), key_cols, "target_value"
    )


@parametrize_nonempty_tables
@pytest.mark.parametrize("query", [training.train_next_vector])
def test_network_with_four_outputs_predicts_validation_vectors(result, data_dir):
    windows = run_sql(DOCUMENT_BATCHES, data_dir)
    finite_windows = windows.filter(
        np.isfinite(np.hstack(Dataset.of(windows, "target_vec"))).all(axis=1)
    )
    assert_predicts_validation_rows(
        result, finite_windows, ["seq_id", "start_pos"], "target_vec"
    )


@parametrize_nonempty_tables
@pytest.mark.parametrize("query", [training.window_size_search])
def test_each_window_size_is_comparable_to_linear_baseline_on_same_targets(
    result, data_dir
):
    pairs = sort_table(
        run_sql(LONGER_PACKED_BATCHES, data_dir), "window_idx"
    ).to_pylist()
    values = np.array(
        [
            np.frombuffer(pair["feature_bytes"] + pair["target_bytes"], ">f8")
            for pair in pairs
        ],
        float,
    )
    values = values[np.isfinite(values).all(axis=1)]
    trials = sort_table(result, "window_size").to_pylist()
    assert (
        schema_string(result)
        == "window_size int32, n_train int64, n_valid int64, valid_mse double, is_best bool"
    )
    assert [trial["window_size"] for trial in trials] == [2, 4, 8]
    for trial in trials:
        assert (trial["n_train"], trial["n_train"] + trial["n_valid"]) == (
            len(values) * 4 // 5,
            len(values),
        )
        assert trial["is_best"] == (trial is min(trials, key=lambda t: t["valid_mse"]))
        context = values[:, 32 - 4 * trial["window_size"] : 32]
        assert_comparable_to_linear_baseline(
            trial["valid_mse"], Dataset(context, values[:, -1:])
        )


@parametrize_nonempty_tables
@pytest.mark.parametrize("query", [training.fit_averaged_shards])
def test_shard_averaging_matches_reference_adam(result, rows, data_dir):
    (train, valid), state = rows.split(), Adam.of(
        load_stored_layers(data_dir, "rows_main")
    )
    expected = []
    for epoch in np.arange(1, 11, dtype=np.int32):
        expected.append(
            {
                "epoch": epoch,
                "train_mse": mse(state.layers, train),
                "valid_mse": mse(state.layers, valid),
            }
        )
        state = state.averaged_over_shards(train, shard_rows=1000)
    assert_same_table(result, pa.Table.from_pylist(expected), tolerance=1e-8)


@parametrize_nonempty_tables
@pytest.mark.parametrize("query", [training.fit_full_batch])
def test_full_batch_weights_match_reference_adam(result, rows, data_dir):
    (train, _), state = rows.split(), Adam.of(load_stored_layers(data_dir, "rows_main"))
    for _ in range(10):
        state = state.step(train)
    assert (
        schema_string(result)
        == "layer int32, from_unit int32, to_unit int32, weight double"
    )
    assert len(result) == 6657
    for actual, expected in zip(build_layers(result, 50, 128, 1), state.layers):
        np.testing.assert_allclose(actual, expected, rtol=1e-8, atol=1e-11)


@parametrize_nonempty_tables
@pytest.mark.parametrize("query", [training.fit_per_file])
def test_per_file_networks_match_reference_adam(result, rows, data_dir):
    paths = load_ordered_examples(data_dir)["file_path"].to_numpy()
    initial_state = Adam.of(load_stored_layers(data_dir, "rows_small"))
    expected = []
    for path in set(paths):
        train, valid = rows.part(paths == path).split()
        if len(train.features):
            layers = initial_state.row_by_row(train).row_by_row(train).layers
            counts = {
                "file_path": path,
                "n_train": len(train.features),
                "n_valid": len(valid.features),
            }
            expected.append(
                {
                    **counts,
                    "train_mse": mse(layers, train),
                    "valid_mse": mse(layers, valid),
                }
            )
    assert_same_table(result, pa.Table.from_pylist(expected), tolerance=1e-8)


@parametrize_nonempty_tables
@pytest.mark.parametrize("query", [training.linear_baseline])
def test_linear_baseline_solves_normal_equations(result, rows, n_train):
    train, _ = rows.split()
    design = np.column_stack([np.ones(n_train), train.features])
    solution = np.linalg.solve(
        design.T @ design + n_train * np.diag([0] + [1e-6] * 50),
        design.T @ train.targets,
    )
    expected = pa.table(
        {
            "feature_idx": np.arange(-1, 50, dtype=np.int32),
            "coefficient": solution[:, 0],
        }
    )
    assert_same_table(result, expected, tolerance=1e-7)


@parametrize_nonempty_tables
@pytest.mark.parametrize("query", [streams.stream_online_training])
def test_online_training_is_comparable_to_linear_baseline_fit_on_previous_days(
    result, data_dir
):
    examples = sort_table(run_sql(INGESTED_EXAMPLES, data_dir), "file_path", "line_no")
    dates = examples["arrived_at"].cast(pa.date32())
    expected = examples.select(["file_path", "line_no", "target_value"]).add_column(
        2, "arrival_date", dates
    )
    assert_same_table(result.drop_columns("prediction"), expected)

    rows = Dataset.of(examples)
    days = dates.to_numpy()
    predictions = matrix(sort_table(result, "file_path", "line_no"), "prediction")
    initial_predictions = outputs(
        load_stored_layers(data_dir, "rows_main"), rows.features
    )
    np.testing.assert_allclose(
        predictions[days == days.min()],
        initial_predictions[days == days.min()],
        atol=1e-12,
    )
    eval_days = [day for day in np.unique(days) if (days < day).sum() >= MIN_TRAIN_ROWS]
    baseline_sse = sum(
        np.sum(
            linear_baseline_errors(rows.part(days < day), rows.part(days == day)) ** 2
        )
        for day in eval_days
    )
    assert (
        np.sum((predictions - rows.targets)[np.isin(days, eval_days)] ** 2)
        <= 1.5 * baseline_sse
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "query",
    [
        training.training_job,
        training.train_save_predict,
        training.training_resume,
        training.training_log,
        training.train_early_stopping,
        training.train_settings_search,
        training.window_size_search,
        training.fit_averaged_shards,
        training.fit_full_batch,
        training.linear_baseline,
        training.sliding_then_training,
        training.export_then_training,
        training.train_from_packed_pairs,
        training.train_next_vector,
    ],
)
def test_empty_training_set_raises(query, spark, data_dir):
    with pytest.raises(EmptyTrainingSetError):
        query(spark, data_dir)
