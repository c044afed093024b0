"""The training job: fit a network with one hidden layer to the training split, and save it.

A published output version contains ``weights/`` and ``model.json`` (the model), ``metrics/`` (one row per
epoch), ``training.log``, and ``states/`` (a checkpoint per epoch, used to resume an interrupted run).
"""

from __future__ import annotations

import logging
import math
import re
import time
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from windrow.functions.network import TrainingState, Network, NetworkShape
from windrow.operators.epochs import Losses, best_index, evaluate, run_epoch
from windrow.operators.ordering import FILE_ORDER
from windrow.operators.parsing import parse_and_check_training_lines
from windrow.operators.runs import packed_examples
from windrow.operators.shards import Shards
from windrow.operators.split import OrderedSplit
from windrow.plans.sliding import read_batches
from windrow.plans.training_log import (
    METRICS_SCHEMA,
    EpochRecord,
    log_lines,
    metrics_table,
)
from windrow.settings import TrainingSettings, WindowSettings
from windrow.sources.folders import (
    CorruptFileError,
    list_names,
    require_inputs,
    write_file,
)
from windrow.sources.models import ModelOutput, load_learner, save_learner
from windrow.sources.statistics import WindowOutput
from windrow.sources.text import read_lines
from windrow.sources.workspace import stage_to_parquet

logger = logging.getLogger(__name__)

_STATE_FILE_TEMPLATE = "epoch-{:06d}-attempt-{:04d}.npz"
_STATE_FILE_PATTERN = re.compile(r"epoch-([0-9]+)-attempt-([0-9]+)\.npz")


def init_network(settings: TrainingSettings, n_outputs: int = 1) -> Network:
    """Initialize a network with random weights, using the configured layer sizes and seed."""
    return Network.random(
        NetworkShape(settings.input_size, settings.hidden_size, n_outputs),
        settings.seed,
    )


class TrainingRun:
    """A single attempt of the training job, initialized from ``start`` or a new single-output network.

    An empty training set is rejected before anything is written. With ``resume``, training continues from the last
    complete checkpoint of an interrupted attempt, unless the examples, settings or initial weights have changed.
    """

    def __init__(
        self,
        split: OrderedSplit,
        output_path: str,
        settings: TrainingSettings = TrainingSettings(),
        start: Network | None = None,
        resume: bool = False,
    ) -> None:
        start = start or init_network(settings)
        self._spark = split.rows.sparkSession
        self._settings = settings
        self._shards = Shards.of_split(split, start.shape, settings.shard_rows)
        self.output = ModelOutput(self._spark, output_path)
        fingerprint = {
            "settings": asdict(settings),
            "examples": self._shards.checksum(),
            "start": start.checksum(),
        }
        self.folder = self.output.draft_for(fingerprint, resume)

        self._learner = TrainingState.starting_from(start, settings.learning_rate)
        self._history: list[EpochRecord] = []
        self._final_losses: Losses | None = None
        self._attempt = 1
        self._restore()
        self._check_patience()
        # Offset a monotonic clock so that timestamps never decrease, even after a restart on another machine.
        last_ended_us = self._history[-1].ended_us if self._history else 0
        self._clock_offset_us = (
            max(time.time_ns() // 1000, last_ended_us) - time.monotonic_ns() // 1000
        )

    def _now_us(self) -> int:
        return time.monotonic_ns() // 1000 + self._clock_offset_us

    def _state_path(self, epoch: int, attempt: int) -> str:
        return f"{self.folder}/states/{_STATE_FILE_TEMPLATE.format(epoch, attempt)}"

    def _restore(self) -> None:
        matches = map(
            _STATE_FILE_PATTERN.fullmatch,
            list_names(self._spark, f"{self.folder}/states"),
        )
        checkpoints = sorted(
            ((int(match[1]), int(match[2])) for match in matches if match), reverse=True
        )
        self._attempt += max((attempt for _, attempt in checkpoints), default=0)
        for epoch, attempt in checkpoints:
            try:
                self._learner, records = load_learner(
                    self._spark, self._state_path(epoch, attempt)
                )
            except CorruptFileError as error:
                logger.warning("Ignoring a half-written state: %s", error)
                continue
            self._history = [EpochRecord(**record) for record in records]
            logger.info("Resuming %s after epoch %d", self.folder, epoch)
            return

    def _losses_after(self, latest_losses: Losses) -> list[Losses]:
        """Return the losses after each recorded epoch. All but ``latest_losses`` were measured by the next epoch."""
        return [
            *(
                Losses(record.train_mse, record.valid_mse)
                for record in self._history[1:]
            ),
            latest_losses,
        ]

    @property
    def is_done(self) -> bool:
        """Whether all epochs have run or early stopping has been triggered."""
        return (
            len(self._history) == self._settings.epochs
            or self._final_losses is not None
        )

    def _check_patience(self) -> None:
        """Check for early stopping. Evaluate the latest epoch only if it must be the best for training to continue."""

        def should_stop(latest_losses: Losses) -> bool:
            return (
                len(self._history) - 1 - best_index(self._losses_after(latest_losses))
                >= self._settings.patience
            )

        if self._settings.patience is not None and should_stop(
            Losses(math.nan, math.nan)
        ):
            (losses,) = evaluate(self._shards, [self._learner.network])
            self._final_losses = losses if should_stop(losses) else None

    def run_epoch(self) -> None:
        """Train for one epoch and save a checkpoint. The same pass evaluates the previous epoch's weights."""
        settings = self._settings
        started_us = self._now_us()
        (epoch,) = run_epoch(self._shards, [self._learner], settings)
        steps = enumerate(epoch.step_losses.tolist(), start=self._learner.step)
        record = EpochRecord(
            epoch=len(self._history) + 1,
            attempt=self._attempt,
            n_train=self._shards.n_train,
            n_valid=self._shards.n_valid,
            started_us=started_us,
            ended_us=self._now_us(),
            **epoch.before._asdict(),
            step_scores=[
                (step, loss) for step, loss in steps if step % settings.score_every == 0
            ],
        )
        self._learner = epoch.learner
        self._history.append(record)
        records = [asdict(record) for record in self._history]
        save_learner(
            self._spark,
            self._state_path(record.epoch, record.attempt),
            self._learner,
            records,
        )
        logger.info(
            "Epoch %d began with train_mse %g and valid_mse %g",
            record.epoch,
            *epoch.before,
        )
        self._check_patience()

    def complete(self) -> Network:
        """Run the remaining epochs, write the metrics and log, then publish and return the network."""
        while not self.is_done:
            self.run_epoch()
        network = self._learner.network
        selected = self._history[-1]
        losses = self._losses_after(
            self._final_losses or evaluate(self._shards, [network])[0]
        )
        if self._settings.patience is not None:
            selected = self._history[best_index(losses)]
            network = load_learner(
                self._spark, self._state_path(selected.epoch, selected.attempt)
            )[0].network

        for artifact in ("metrics", "training.log", "weights"):
            self.output.set_aside(self.folder, artifact)
        metrics = self._spark.createDataFrame(
            metrics_table(self._history, losses, selected.epoch), METRICS_SCHEMA
        )
        metrics.coalesce(1).write.parquet(f"{self.folder}/metrics")
        log = "".join(f"{line}\n" for line in log_lines(self._history, losses))
        write_file(self._spark, f"{self.folder}/training.log", log.encode())
        metadata = {
            "settings": asdict(self._settings),
            "epoch": selected.epoch,
            **losses[selected.epoch - 1]._asdict(),
        }
        self.output.save(self.folder, network, **metadata)
        return network


def read_metrics(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the per-epoch metrics of the latest completed run.

    ``train_mse`` and ``valid_mse`` are the losses at the start of each epoch.
    """
    return spark.read.schema(METRICS_SCHEMA).parquet(
        f"{ModelOutput(spark, output_path).current()}/metrics"
    )


def train_on_lines(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    settings: TrainingSettings = TrainingSettings(),
    line_format: str = "text",
    resume: bool = False,
) -> Network:
    """Train on comma-separated lines. Numeric rows that are not valid network input are written to ``quarantine/``."""
    require_inputs(spark, input_path)
    lines = read_lines(spark, input_path, line_format).drop("arrived_at")
    checked = stage_to_parquet(
        parse_and_check_training_lines(lines, settings.input_size)
    )
    split = OrderedSplit(
        checked.filter("reason IS NULL").drop("reason", "rejected_text"), FILE_ORDER
    )
    run = TrainingRun(split, output_path, settings, resume=resume)
    rejected = checked.filter("reason = 'unfit'").selectExpr(
        *FILE_ORDER, "reason", "rejected_text AS line_text"
    )
    run.output.set_aside(run.folder, "quarantine")
    rejected.write.parquet(f"{run.folder}/quarantine")
    return run.complete()


def read_window_split(
    spark: SparkSession, windows_path: str
) -> tuple[OrderedSplit, int]:
    """Return a train/validation split of the window job's finite windows, and the input size they require."""
    statistics = WindowOutput(spark, windows_path).statistics()
    shape = WindowSettings(
        window_size=statistics["windowSize"], embedding_dim=statistics["embeddingDim"]
    )
    examples = stage_to_parquet(
        packed_examples(read_batches(spark, windows_path).drop("batch_name"), shape)
    )
    return (
        OrderedSplit(examples, ["window_idx"]),
        shape.window_size * shape.embedding_dim,
    )
