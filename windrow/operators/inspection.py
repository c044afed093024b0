"""Data quality reports on a run's inputs and batches, covering malformed lines and zero-filled vectors."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from windrow.functions.fields import split_fields
from windrow.operators.embeddings import Vocabulary
from windrow.operators.ordering import FILE_ORDER
from windrow.operators.parsing import check_training_lines, select_rejected
from windrow.operators.windows import TokenSequence, sliding_windows
from windrow.settings import WindowSettings
from windrow.sources.workspace import stage_to_parquet

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8 percent.
_SKETCH_BITS = 14


class MalformedInputError(ValueError):
    """Raised in strict mode for a line that would otherwise be quarantined."""


def rejected_lines(checked_inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the malformed lines of all checked inputs, tagged with their ``input_name``."""
    rejected = (
        select_rejected(lines).select(lit(name).alias("input_name"), "*")
        for name, lines in checked_inputs.items()
    )
    return reduce(DataFrame.unionByName, rejected)


def summarize_inputs(checked_inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per input with its file, line and malformed line counts, and first malformed line in file order."""

    def summarize(name: str, lines: DataFrame) -> DataFrame:
        file_stats = lines.groupBy("file_path").agg(
            count("*").alias("n_lines"),
            count("reason").alias("n_bad"),
            expr("min(line_no) FILTER (WHERE reason IS NOT NULL) AS line_no"),
        )
        totals = file_stats.selectExpr(
            "count(*) AS n_files",
            "coalesce(sum(n_lines), 0) AS n_lines",
            "coalesce(sum(n_bad), 0) AS n_bad",
            "min(if(n_bad > 0, struct(file_path, line_no), NULL)).file_path AS first_bad_path",
            "min(if(n_bad > 0, struct(file_path, line_no), NULL)).line_no AS first_bad_line",
        )
        return totals.select(
            lit(name).alias("input_name"), "*", expr("n_bad = 0 AS passed")
        )

    return reduce(
        DataFrame.unionByName,
        (summarize(name, lines) for name, lines in checked_inputs.items()),
    )


def require_well_formed(checked_inputs: Mapping[str, DataFrame]) -> None:
    """Raise ``MalformedInputError`` if any line is malformed, reporting the first one in each input."""
    errors = [
        f"{row.input_name} has {row.n_bad} malformed line(s), the first at {row.first_bad_path}:{row.first_bad_line}"
        for row in summarize_inputs(checked_inputs).filter("NOT passed").collect()
    ]
    if errors:
        raise MalformedInputError("; ".join(errors))


def training_file_report(lines: DataFrame, input_size: int) -> DataFrame:
    """Report each file's line counts (valid, numeric but unfit for the network, non-numeric) and feature count range."""
    n_features = (
        when(isnull("reason"), input_size)
        .when(col("reason") == "unfit", F.size(split_fields("line_text", ",")) - 1)
        .alias("n_features")
    )
    return (
        check_training_lines(lines, input_size)
        .select("file_path", "reason", n_features)
        .groupBy("file_path")
        .agg(
            count("*").alias("n_lines"),
            expr("count_if(reason IS NULL) AS n_examples"),
            expr("count_if(reason = 'unfit') AS n_unfit"),
            expr("count_if(reason = 'not_numeric') AS n_not_numeric"),
            F.min("n_features").alias("min_features"),
            F.max("n_features").alias("max_features"),
        )
    )


def token_coverage(tokens: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Count tokens and embedding lines per id, using a union and one aggregation instead of an outer join."""
    lines = tokens.selectExpr("token_id", "true AS is_token").union(
        embeddings.selectExpr("token_id", "false")
    )
    counts = lines.groupBy("token_id").agg(
        expr("count_if(is_token) AS n_tokens"),
        expr("count_if(NOT is_token) AS n_vector_lines"),
    )
    coverage = "CASE WHEN n_vector_lines = 0 THEN 'unknown' WHEN n_tokens = 0 THEN 'unused' ELSE 'known' END"
    return counts.selectExpr("*", f"{coverage} AS coverage")


def batch_manifest(
    sequence: TokenSequence, vocabulary: Vocabulary, settings: WindowSettings
) -> DataFrame:
    """Return each batch's window range, first source line and zero-filled window counts.

    Batches do not cross partitions, so grouping them adds no shuffle.
    """
    size = settings.window_size
    first_window_filter = f"FILTER (WHERE window_idx % {settings.batch_size} = 0)"
    return (
        sliding_windows(sequence, settings, vocabulary, keep=FILE_ORDER)
        .groupBy("batch_no", "part_no")
        .agg(
            F.min("window_idx").alias("first_window"),
            count("*").alias("n_windows"),
            expr(f"min(file_path[0]) {first_window_filter} AS first_path"),
            expr(f"min(line_no[0]) {first_window_filter} AS first_line"),
            expr(
                f"count_if(array_contains(slice(is_known, 1, {size}), false)) AS n_unknown_contexts"
            ),
            expr(f"count_if(NOT is_known[{size}]) AS n_unknown_targets"),
        )
        .drop("part_no")
    )


def estimate_distinct_ids(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row with the exact token count and approximate distinct counts of used, embedded and unknown ids.

    With a broadcast vocabulary, only sketches are shuffled. A larger vocabulary is joined to the per-id counts.
    """
    ids = tokens.select("token_id")
    counts = (
        ids.withColumn("count", lit(1))
        if vocabulary.is_small
        else ids.groupBy("token_id").count()
    )
    used_ids = counts.join(vocabulary.known_ids(), "token_id", "left").select(
        "token_id", "count", "is_known"
    )
    embedded_ids = vocabulary.vectors.selectExpr("token_id", "0L", "true")

    def approx_distinct_sql(condition: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg(if({condition}, token_id, NULL), {_SKETCH_BITS}))"

    return used_ids.union(embedded_ids).selectExpr(
        "coalesce(sum(count), 0) AS n_tokens",
        f"{approx_distinct_sql('count > 0')} AS distinct_tokens",
        f"{approx_distinct_sql('count = 0')} AS distinct_embedded",
        f"{approx_distinct_sql('is_known IS NULL')} AS distinct_unknown",
    )


def frequent_unknown_tokens(
    tokens: DataFrame, vocabulary: Vocabulary, min_fraction: float
) -> DataFrame:
    """Return the ids that make up at least ``min_fraction`` of the unknown tokens, aggregating before the join."""
    counts = tokens.groupBy("token_id").agg(count("*").alias("est_count"))
    unknown_counts = stage_to_parquet(
        counts.join(vocabulary.known_ids(), "token_id", "anti")
    )
    with_total = unknown_counts.withColumn(
        "n_unknown", unknown_counts.agg(F.sum("est_count")).scalar()
    )
    return with_total.filter(col("est_count") / col("n_unknown") >= min_fraction)
