"""Online test-then-train learning: each UTC day's examples are scored before the model is trained on them."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from windrow.functions.clock import utc_date
from windrow.functions.network import TrainingState, Network
from windrow.operators.epochs import run_epoch
from windrow.operators.ordering import FILE_ORDER
from windrow.operators.parsing import parse_examples
from windrow.operators.scoring import score_examples
from windrow.operators.shards import Shards
from windrow.settings import TrainingSettings
from windrow.sources.models import load_learner, save_learner
from windrow.sources.tables import read_parquet
from windrow.sources.versions import VersionedOutput
from windrow.streaming.runtime import write_micro_batches

_ROW_COLUMNS = (
    "file_path string, line_no bigint, arrival_date date, target_value double"
)


@dataclass
class _TrainingProgress:
    """Metadata carried between versions. Days are ISO dates, and paths are relative to the output directory.

    ``states`` maps each day to the path of the training state saved after it. ``waiting`` maps each day pending
    training to the paths of its stored examples and their row counts.
    """

    increment: int = -1
    states: dict[str, str] = field(default_factory=dict)
    waiting: dict[str, dict[str, int]] = field(default_factory=dict)


class OnlineTraining(VersionedOutput):
    """Publishes predictions and daily training states together, once per micro-batch.

    A day can span several micro-batches, so training on it is deferred until a later day arrives or ``finish`` is
    called. Every example is scored with the state from before its own day, even if it arrives late.
    """

    def __init__(
        self, spark: SparkSession, root: str, start: Network, settings: TrainingSettings
    ) -> None:
        super().__init__(spark, root, appended=["predictions"])
        self._start = TrainingState.starting_from(start, settings.learning_rate)
        self._settings = settings

    def follow(self, lines: DataFrame) -> DataStreamWriter:
        """Return a writer that scores and then trains on a stream of training lines."""
        examples = parse_examples(lines, self._start.shape.inputs)
        dated_examples = examples.withColumn(
            "arrival_date", utc_date("arrived_at")
        ).drop("arrived_at")
        return write_micro_batches(dated_examples, self, self._absorb)

    def predictions(self) -> DataFrame:
        """Return one prediction for each example processed so far."""
        return self.read_all("predictions", f"{_ROW_COLUMNS}, prediction double")

    def learner(self) -> TrainingState:
        """Return the latest training state."""
        return self._learner(_TrainingProgress(**self.latest_note()))

    def finish(self) -> None:
        """Train on the last pending day. Call this only while the stream is stopped."""
        progress = _TrainingProgress(**self.latest_note())
        if progress.waiting:
            draft_dir = self.draft()
            self._learn(max(progress.waiting), progress, draft_dir)
            self.publish_with_note(draft_dir, asdict(progress))

    def _absorb(self, examples: DataFrame, batch_id: int) -> None:
        progress = _TrainingProgress(**self.latest_note())
        draft_dir = self.draft()
        paths_by_day = {}
        for day, n_examples in _write_daily_partitions(
            examples, f"{draft_dir}/examples"
        ).items():
            paths_by_day[day] = f"{self.name_of(draft_dir)}/examples/day={day}"
            progress.waiting.setdefault(day, {})[paths_by_day[day]] = n_examples
        for day in sorted(progress.waiting)[:-1]:
            self._learn(day, progress, draft_dir)

        predictions = [
            score_examples(
                self._examples([path]), self._learner(progress, before=day).network
            )
            for day, path in paths_by_day.items()
        ]
        if predictions:
            reduce(DataFrame.union, predictions).write.parquet(
                f"{draft_dir}/predictions"
            )
        progress.increment = batch_id
        self.publish_with_note(draft_dir, asdict(progress))

    def _examples(self, paths: list[str]) -> DataFrame:
        schema = f"{_ROW_COLUMNS}, features array<double>"
        return read_parquet(
            self.spark, [f"{self.root}/{path}" for path in paths], schema
        )

    def _learner(
        self, progress: _TrainingProgress, before: str | None = None
    ) -> TrainingState:
        days = [day for day in progress.states if before is None or day < before]
        return (
            load_learner(self.spark, f"{self.root}/{progress.states[max(days)]}")[0]
            if days
            else self._start
        )

    def _learn(self, day: str, progress: _TrainingProgress, draft_dir: str) -> None:
        """Train for one epoch on a pending day's examples, save the state to ``draft_dir`` and update ``progress``."""
        counts_by_path = progress.waiting.pop(day)
        n_rows = sum(counts_by_path.values())
        shard_rows = self._settings.shard_rows
        shards = Shards.shuffled(
            self._examples(list(counts_by_path)),
            FILE_ORDER,
            n_rows,
            self._start.shape,
            shard_rows,
        )
        (epoch,) = run_epoch(shards, [self._learner(progress)], self._settings)
        state_path = f"{self.name_of(draft_dir)}/states/{day}.npz"
        save_learner(self.spark, f"{self.root}/{state_path}", epoch.learner)
        # Training on late data starts from a state that includes later days, so record it under the latest day.
        progress.states[max([day, *progress.states])] = state_path


def _write_daily_partitions(examples: DataFrame, path: str) -> dict[str, int]:
    """Write the examples partitioned by day and return the row count of each partition."""
    examples.selectExpr("*", "string(arrival_date) AS day").write.partitionBy(
        "day"
    ).parquet(path)
    stored_df = examples.sparkSession.read.schema("line_no bigint, day string").parquet(
        path
    )
    return dict(stored_df.groupBy("day").count().collect())
