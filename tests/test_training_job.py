"""Tests for training job output, restarts and distributed computation. Corrupt files are synthetic."""

import random
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest

from tests.brute_force import Adam, Dataset, build_layers, mse
from tests.frames import create_df, create_lines_df, collect_sorted_rows, write_files
from tests.odd_tables import example_line
from windrow.functions.network import TrainingState, Network, NetworkShape
from windrow.operators import logs
from windrow.operators.epochs import run_epoch
from windrow.operators.ordering import FILE_ORDER
from windrow.operators.parsing import parse_examples
from windrow.operators.per_file import fit_per_file
from windrow.operators.reduction import FAN_IN, reduce_to_vectors
from windrow.operators.scoring import sampled_loss
from windrow.operators.split import EmptyTrainingSetError, OrderedSplit
from windrow.plans.search import search_settings
from windrow.plans.training import (
    TrainingRun,
    init_network,
    read_metrics,
    train_on_lines,
)
from windrow.settings import TrainingSettings
from windrow.sources.models import ModelOutput

SETTINGS = TrainingSettings(
    epochs=3, input_size=4, hidden_size=8, rows_per_update=1, shard_rows=30
)
TEXTS = [example_line(random.Random(seed), n_features=4) for seed in range(130)]
VALUES = np.loadtxt(TEXTS, delimiter=",")
DATASET = Dataset(VALUES[:, :4], VALUES[:, 4:])
TRAIN, VALID = DATASET.split()


@pytest.fixture(scope="module")
def split(spark):
    return OrderedSplit(
        parse_examples(create_lines_df(spark, {"a": TEXTS[:20], "b": TEXTS[20:]}), 4),
        FILE_ORDER,
    )


def layers(network: Network) -> list[np.ndarray]:
    return list(network.shape.layers(network.weights))


def test_empty_training_set_raises_and_saves_nothing(spark, tmp_path):
    input_path = write_files(tmp_path / "lines", {"a.csv": ["header", TEXTS[0]]})
    with pytest.raises(EmptyTrainingSetError):
        train_on_lines(spark, input_path, str(tmp_path / "model"), SETTINGS)
    assert not (tmp_path / "model").exists()


def test_save_overwrites_previous_model_and_load_validates_shape(spark, tmp_path):
    output = ModelOutput(spark, str(tmp_path))
    old_network = Network.random(NetworkShape(4, 8, 1), seed=1)
    new_network = Network.random(NetworkShape(3, 5, 2), seed=2)
    output.save(output.draft(), old_network)
    output.save(output.draft(), new_network)
    assert (
        output.load(expected=new_network.shape).weights.tobytes()
        == new_network.weights.tobytes()
    )
    with pytest.raises(ValueError, match="inputs=3"):
        output.load(expected=old_network.shape)


def test_resume_skips_truncated_checkpoint_and_matches_uninterrupted_run(
    spark, split, tmp_path
):
    expected_network = TrainingRun(split, f"{tmp_path}/unbroken", SETTINGS).complete()
    interrupted_run = TrainingRun(split, f"{tmp_path}/model", SETTINGS)
    interrupted_run.run_epoch()
    interrupted_run.run_epoch()
    last_checkpoint = max(Path(interrupted_run.folder).glob("states/epoch-*"))
    last_checkpoint.write_bytes(last_checkpoint.read_bytes()[:700])

    resumed_network = TrainingRun(
        split, f"{tmp_path}/model", SETTINGS, resume=True
    ).complete()
    assert resumed_network.weights.tobytes() == expected_network.weights.tobytes()
    assert collect_sorted_rows(
        read_metrics(spark, f"{tmp_path}/model"), "epoch", "attempt"
    ) == [(1, 1), (2, 2), (3, 2)]


def test_resume_starts_new_run_when_examples_change(spark, split, tmp_path):
    interrupted_run = TrainingRun(split, str(tmp_path), SETTINGS)
    reversed_split = OrderedSplit(
        parse_examples(create_lines_df(spark, {"a": TEXTS[::-1]}), 4), FILE_ORDER
    )
    assert (
        TrainingRun(reversed_split, str(tmp_path), SETTINGS, resume=True).folder
        != interrupted_run.folder
    )


def test_early_stopping_saves_best_epoch_not_last(spark, tmp_path, monkeypatch):
    """Predictions overshoot the validation target (1) as they converge to the training target (3)."""
    lines_df = create_lines_df(spark, {"a": ["1,1,1,1,3"] * 40 + ["1,1,1,1,1"] * 10})
    split = OrderedSplit(parse_examples(lines_df, 4), FILE_ORDER)
    monkeypatch.setattr(
        "windrow.plans.training.run_epoch", run_epoch_spy := Mock(wraps=run_epoch)
    )
    TrainingRun(
        split, str(tmp_path), replace(SETTINGS, epochs=30, patience=2)
    ).complete()
    _, valid_losses, is_kept = zip(
        *collect_sorted_rows(
            read_metrics(spark, str(tmp_path)), "epoch", "valid_mse_after", "is_kept"
        )
    )
    assert is_kept.index(True) == np.argmin(valid_losses) == len(valid_losses) - 3
    assert run_epoch_spy.call_count == len(valid_losses)
    saved_layers = layers(ModelOutput(spark, str(tmp_path)).load())
    assert mse(
        saved_layers, Dataset(np.ones((1, 4)), np.ones((1, 1)))
    ) == pytest.approx(min(valid_losses))


def test_grid_search_saves_best_network_and_its_settings(spark, split, tmp_path):
    (best,) = (
        search_settings(split, str(tmp_path), [2, 8], [0.001, 0.02], SETTINGS)
        .filter("is_best")
        .collect()
    )
    model = ModelOutput(spark, str(tmp_path))
    saved_settings = model.description()["settings"]
    assert (saved_settings["hidden_size"], saved_settings["learning_rate"]) == (
        best.hidden_size,
        best.learning_rate,
    )
    assert mse(layers(model.load()), VALID) == pytest.approx(best.valid_mse)


def test_log_reports_parse_written_training_log(spark, split, tmp_path):
    run = TrainingRun(split, str(tmp_path), SETTINGS)
    run.complete()
    log_lines = Path(run.folder, "training.log").read_text().splitlines()
    lines_df = create_df(
        spark,
        ((1, *line) for line in enumerate(log_lines)),
        "run_id bigint, line_no bigint, line_text string",
    )
    expected = collect_sorted_rows(
        read_metrics(spark, str(tmp_path)), "epoch", "total_ms", "train_mse_after"
    )
    assert (
        collect_sorted_rows(logs.epoch_metrics(lines_df), "epoch", "total_ms", "score")
        == expected
    )
    assert collect_sorted_rows(logs.parse_iteration_lines(lines_df), "iteration") == [
        (step,) for step in range(0, 90, 10)
    ]
    assert collect_sorted_rows(
        logs.run_summary(lines_df), "last_ended_epoch", "outcome"
    ) == [(3, "finished")]


@pytest.mark.parametrize("leg_segments", [2, 100])
def test_multi_segment_file_training_matches_unsegmented_reference(split, leg_segments):
    initial_network = init_network(SETTINGS)
    models = fit_per_file(
        split.rows,
        TrainingState.starting_from(initial_network, 0.001),
        2,
        20,
        leg_segments,
    )
    train, valid = DATASET.part(slice(20, None)).split()
    expected_layers = (
        Adam.of(layers(initial_network)).row_by_row(train).row_by_row(train).layers
    )
    for actual, expected in zip(
        build_layers(
            models.weights.filter("file_path = 'b'").toArrow(), *initial_network.shape
        ),
        expected_layers,
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-12)
    assert collect_sorted_rows(models.losses)[1] == pytest.approx(
        ("b", 88, 22, mse(expected_layers, train), mse(expected_layers, valid))
    )


def test_tree_reduction_combines_more_partitions_than_fan_in(spark):
    df = spark.range(1000, numPartitions=FAN_IN + 6)
    (sums,) = reduce_to_vectors(
        df,
        FAN_IN + 6,
        lambda batch: [[np.array([np.sum(batch["id"].to_numpy()), 1.0])]],
    )
    assert sums.tolist() == [499_500, FAN_IN + 6]


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    features_df = spark.range(20_000).selectExpr(
        "'a' AS file_path", "id AS line_no", "array(0D) AS features"
    )
    examples_df = features_df.selectExpr("*", "sqrt(line_no) AS target_value")
    zero_network = Network(NetworkShape(1, 1, 1), np.zeros(4))
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(
            sampled_loss(
                OrderedSplit(examples_df.repartition(n), FILE_ORDER),
                zero_network,
                400,
                seed=1,
            )
        )
        for n in (1, 5)
    )
    # The squared errors equal the line numbers, so each split's mean and standard deviation are known.
    assert single_partition_rows == [
        ("train", 16_000, 400, pytest.approx(8_000, abs=5 * 4619 / 20)),
        ("valid", 4_000, 400, pytest.approx(18_000, abs=5 * 1155 / 20)),
    ]
    assert multi_partition_rows == [pytest.approx(row) for row in single_partition_rows]


def test_batch_predictions_exactly_match_single_row_predictions():
    network = Network.random(NetworkShape(50, 128, 1), seed=0)
    features = np.random.default_rng(0).normal(size=(500, 50))
    single_row_predictions = np.vstack([network.predict(row[None]) for row in features])
    assert network.predict(features).tobytes() == single_row_predictions.tobytes()


def test_subnormal_moments_of_dead_units_are_flushed_to_zero():
    shape = NetworkShape(2, 3, 1)
    state = np.concatenate(
        [np.full(shape.n_weights, -1.0), np.full(2 * shape.n_weights, 0.5)]
    )
    trained, _ = TrainingState(shape, 0.001, state).learn(
        np.ones((8000, 2)), np.ones((8000, 1)), rows_per_update=1
    )
    hidden_first_moments, _ = shape.layers(trained.state.reshape(3, -1)[1])
    assert not hidden_first_moments.any()
