"""Fixtures for Spark sessions, test data directories and query results computed in the background."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import make_edge_case_tables, make_minimal_tables, write_tables
from windrow.settings import BROADCAST_BYTES_OPTION, ROWS_PER_TASK_OPTION

_CONCURRENT_QUERIES = 4
_SHORT_LIVED_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the sample tables: a folder, relative to TEST_DATA_DIR",
    )


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run one ``result`` test first to submit all queries, and the rest last so the queries have time to finish."""
    query_tests = [item for item in items if "result" in item.fixturenames]
    items[:] = [
        *query_tests[:1],
        *(item for item in items if "result" not in item.fixturenames),
        *query_tests[1:],
    ]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session with a fractional-hour UTC offset, since results must not depend on the time zone."""
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _SHORT_LIVED_JVM_OPTIONS)
        .config("spark.default.parallelism", "3")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    with builder.getOrCreate() as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def cramped_spark(spark: SparkSession) -> SparkSession:
    """Create a session with broadcasts disabled and tiny tasks, so small tables exercise the large-scale code paths."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_OPTION, "-1")
    session.conf.set(ROWS_PER_TASK_OPTION, "400")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    return session


@pytest.fixture(scope="session")
def data_dirs(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Map each value of the ``tables`` test parameter to its data directory."""
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("odd"), make_edge_case_tables()
    )
    return {
        "sample": os.path.join(
            os.environ["TEST_DATA_DIR"], request.config.getoption("--sample")
        ),
        "odd": edge_case_dir,
        "cramped": edge_case_dir,
        "scant": write_tables(tmp_path_factory.mktemp("scant"), make_minimal_tables()),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def data_dir(data_dirs: dict[str, str], tables: str) -> str:
    return data_dirs[tables]


@pytest.fixture(scope="session")
def pending_results(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    cramped_spark: SparkSession,
    data_dirs: dict[str, str],
) -> Iterator[dict[tuple, Future]]:
    """Run all selected tests' queries concurrently. A single query over small tables would leave most cores idle."""

    def run_query(query, tables: str) -> pa.Table:
        return query(
            cramped_spark if tables == "cramped" else spark, data_dirs[tables]
        ).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    )
    cases = dict.fromkeys(
        (params["query"], params["tables"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(_CONCURRENT_QUERIES)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(pending_results: dict[tuple, Future], query, tables: str) -> pa.Table:
    """Wait for and return the result of the test's ``query`` on its ``tables``."""
    return pending_results[query, tables].result()
