"""Extract metrics from the text logs of training runs (``run_id``, ``line_no``, ``line_text``).

Logs may be very large and may have duplicate or missing lines. All metrics use partial aggregation before the
shuffle; no log is sorted or collected into a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    rlike,
    split,
    when,
)

from windrow.functions import masks
from windrow.functions.fields import COUNT_PATTERN, DOUBLE_PATTERN, extract, matches

# Training log line templates; each {} is a placeholder for a value.
START_LINE = "=== Epoch {} Start ==="
TIME_LINE = "Time: {}"
ITERATION_LINE = "Iteration {} completed in epoch {} with score: {}"
END_LINE = "=== Epoch {} End ==="
DURATION_LINE = "Duration: {}ms"
SCORE_LINE = "Score: {}"

_LOCAL_TIME = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?"
)
_ITERATION = ITERATION_LINE.format(COUNT_PATTERN, COUNT_PATTERN, DOUBLE_PATTERN)

FINITE_SCORE = "if(abs(score) < double('Infinity'), score, NULL)"


def _extract_value(template: str, pattern: str, data_type: str) -> Column:
    """Extract the single value from lines that match ``template``; return null for all other lines."""
    return extract("line_text", template.format(f"({pattern})")).try_cast(data_type)


def _with_iteration_values(lines: DataFrame) -> DataFrame:
    """Add ``iteration``, ``epoch`` and ``score``, which are null for non-iteration lines."""
    value_indices = [
        index for index, word in enumerate(ITERATION_LINE.split(" ")) if word == "{}"
    ]
    words = when(matches("line_text", _ITERATION), split("line_text", " "))
    return lines.withColumn("_words", explode(array(words))).selectExpr(
        "* EXCEPT (_words)",
        f"bigint(_words[{value_indices[0]}]) AS iteration",
        f"bigint(_words[{value_indices[1]}]) AS epoch",
        f"double(_words[{value_indices[2]}]) AS score",
    )


def parse_iteration_lines(lines: DataFrame) -> DataFrame:
    """Return the iteration lines, including duplicates, with parsed values in place of the text."""
    return (
        _with_iteration_values(lines).filter("iteration IS NOT NULL").drop("line_text")
    )


def epoch_metrics(lines: DataFrame) -> DataFrame:
    """Compute the start time, score, cumulative training time and epoch duration for each run and epoch.

    Time, duration and score lines are grouped with the preceding start or end line. If an epoch was rerun, its
    latest start and end entries are used.
    """
    parsed = lines.filter(
        rlike("line_text", lit(r"\A(?:===|Time|Duration|Score)"))
    ).select(
        "run_id",
        "line_no",
        _extract_value(START_LINE, COUNT_PATTERN, "bigint").alias("started_epoch"),
        _extract_value(TIME_LINE, _LOCAL_TIME, "timestamp_ntz").alias("started_at"),
        _extract_value(END_LINE, COUNT_PATTERN, "bigint").alias("ended_epoch"),
        _extract_value(DURATION_LINE, COUNT_PATTERN, "bigint").alias("total_ms"),
        _extract_value(SCORE_LINE, DOUBLE_PATTERN, "double").alias("score"),
    )
    line_offset = "if(score IS NOT NULL, 2, if(started_epoch IS NULL AND ended_epoch IS NULL, 1, 0))"
    entries = parsed.groupBy(
        "run_id", expr(f"try_subtract(line_no, {line_offset}) AS line_no")
    ).agg(*(F.max(name).alias(name) for name in parsed.columns[2:]))
    # An end entry also provides the cumulative time at which the next epoch started.
    entries_by_role = entries.selectExpr(
        "*",
        "stack(3, 'start', started_epoch, 'end', ended_epoch, 'previous', ended_epoch + 1) AS (role, epoch)",
    )

    def latest_value_sql(column: str, role: str) -> str:
        return f"max_by({column}, line_no) FILTER (WHERE role = '{role}')"

    epochs = (
        entries_by_role.filter("epoch IS NOT NULL")
        .groupBy("run_id", "epoch")
        .agg(
            expr("bool_or(role != 'previous') AS is_logged"),
            expr(f"{latest_value_sql('started_at', 'start')} AS started_at"),
            expr(f"{latest_value_sql('total_ms', 'end')} AS total_ms"),
            expr(f"{latest_value_sql('total_ms', 'previous')} AS previous_ms"),
            expr(f"{latest_value_sql('score', 'end')} AS score"),
        )
    )
    return epochs.filter("is_logged").selectExpr(
        "run_id",
        "epoch",
        "started_at",
        "total_ms",
        "total_ms - if(epoch = 1, 0, previous_ms) AS epoch_ms",
        "score",
    )


def score_curve(lines: DataFrame, iterations_per_point: int) -> DataFrame:
    """Compute the mean and maximum finite score per run and bucket of ``iterations_per_point`` iterations."""
    scores = parse_iteration_lines(lines).selectExpr(
        "run_id",
        "line_no",
        f"iteration - iteration % {iterations_per_point} AS first_iteration",
        f"{FINITE_SCORE} AS finite_score",
    )
    return (
        scores.distinct()
        .groupBy("run_id", "first_iteration")
        .agg(
            count("*").alias("n_scores"),
            expr("count_if(finite_score IS NULL) AS n_not_finite"),
            avg("finite_score").alias("mean_score"),
            F.max("finite_score").alias("max_score"),
        )
    )


def run_summary(lines: DataFrame) -> DataFrame:
    """Return the iteration count, last completed epoch and ``outcome`` of each run.

    The outcome is ``diverged`` if any iteration has a non-finite score. Otherwise it is ``finished`` if the run has
    an end line with no later start or iteration line, and ``stopped`` if not.

    Lines are pre-aggregated into line number buckets, using a bitmask to deduplicate them.
    """
    events = _with_iteration_values(lines).withColumns(
        {
            "ended_epoch": _extract_value(END_LINE, COUNT_PATTERN, "bigint"),
            "is_work": isnotnull("iteration")
            | matches("line_text", START_LINE.format(COUNT_PATTERN)),
        }
    )
    event_lines = events.selectExpr(
        "*",
        "if(ended_epoch IS NOT NULL, line_no, NULL) AS end_line",
        "if(is_work, line_no, NULL) AS work_line",
        "if(iteration IS NOT NULL, line_no, NULL) AS iteration_line",
        f"if(score IS NOT NULL AND {FINITE_SCORE} IS NULL, line_no, NULL) AS diverged_line",
    )
    summary_aggs = [
        F.max("end_line").alias("end_line"),
        max_by("ended_epoch", "end_line").alias("ended_epoch"),
        F.max("work_line").alias("work_line"),
        F.min("diverged_line").alias("diverged_line"),
        min_by("iteration", "diverged_line").alias("iteration"),
    ]
    n_iterations = bit_count(masks.bitmask_agg("iteration_line"))
    buckets = event_lines.groupBy("run_id", masks.bitmask_bucket("line_no")).agg(
        n_iterations.alias("n"), *summary_aggs
    )
    outcome = """CASE WHEN diverged_line IS NOT NULL THEN 'diverged'
                      WHEN end_line IS NULL OR work_line > end_line THEN 'stopped'
                      ELSE 'finished' END"""
    return (
        buckets.groupBy("run_id")
        .agg(F.sum("n").alias("n_iterations"), *summary_aggs)
        .selectExpr(
            "run_id",
            "n_iterations",
            "ended_epoch AS last_ended_epoch",
            "iteration AS diverged_iteration",
            f"{outcome} AS outcome",
        )
    )
