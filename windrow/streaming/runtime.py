"""Shared streaming utilities: session setup, file source, exactly-once output and backfills."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, percentile_approx, unix_micros
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from windrow.settings import task_count_for_rows, require_positive
from windrow.sources.folders import exists, make_folder, rename
from windrow.sources.versions import VersionedOutput
from windrow.sources.workspace import create_scratch_dir, step

# State grows without bound when there is no watermark, so keep it off the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_streaming_session(spark: SparkSession, expected_rows: int) -> SparkSession:
    """Copy the session, defaulting to the RocksDB state store and sizing shuffle partitions for ``expected_rows``.

    The number of state partitions cannot change after a query first starts.
    """
    session = spark.newSession()
    for key, value in (_ROCKSDB_STATE_CONF | spark.conf.getAll).items():
        # Static configs cannot be set at runtime, and the new session already inherits them.
        with suppress(AnalysisException):
            if session.conf.get(key, None) != value:
                session.conf.set(key, value)
    session.conf.set(
        "spark.sql.shuffle.partitions", task_count_for_rows(spark, expected_rows)
    )
    return session


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def create_checkpointed_writer(stream: DataFrame, output_path: str) -> DataStreamWriter:
    """Create a writer that checkpoints inside its output directory, keeping the checkpoint and data together."""
    return stream.writeStream.option("checkpointLocation", f"{output_path}/_stream")


def write_micro_batches(
    stream: DataFrame,
    output: VersionedOutput,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that applies ``process_batch`` to each micro-batch with exactly-once semantics.

    ``process_batch`` must finish by publishing a version of ``output`` with the batch ID in the ``increment``
    metadata key. When Spark replays the last batch after a restart, a partially written draft is ignored and an
    already published batch is skipped based on that ID. Intermediate results are deleted after each batch.
    """

    def process_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > output.latest_note().get("increment", -1):
            with step(output.spark):
                process_batch(batch_df, batch_id)
        else:
            # Spark commits aggregation state only if the micro-batch is fully consumed.
            batch_df.write.format("noop").save(mode="append")

    return (
        create_checkpointed_writer(stream, output.root)
        .outputMode(mode)
        .foreachBatch(process_if_new)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Start the query, process all available data and wait for it to terminate."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    n_increments: int = 3,
) -> None:
    """Backfill a streaming job from a stored table in ``arrived_at`` order.

    The table is split into ``n_increments`` batches of roughly equal size, keeping rows with the same arrival time
    together. Each batch is moved into the source directory in turn, and the query is restarted from its checkpoint.
    """
    require_positive(n_increments=n_increments)
    spark = df.sparkSession
    arrival_micros = unix_micros("arrived_at")
    quantiles = [i / n_increments for i in range(1, n_increments + 1)]
    n_rows, upper_bounds = df.agg(
        count("*"), percentile_approx(arrival_micros, quantiles, accuracy=100)
    ).first()
    batch_index = sum(
        ((arrival_micros > bound).cast("int") for bound in (upper_bounds or [])[:-1]),
        lit(0),
    )
    scratch_dir = create_scratch_dir(spark)
    df.withColumn("_part", batch_index).write.partitionBy("_part").parquet(
        f"{scratch_dir}/waiting"
    )

    make_folder(spark, f"{scratch_dir}/inbox")
    writer = build_writer(
        read_parquet_stream(
            create_streaming_session(spark, n_rows), f"{scratch_dir}/inbox", df.schema
        )
    )
    for i in range(n_increments):
        if exists(spark, f"{scratch_dir}/waiting/_part={i}"):
            rename(
                spark, f"{scratch_dir}/waiting/_part={i}", f"{scratch_dir}/inbox/{i}"
            )
        run_available_now(writer)
