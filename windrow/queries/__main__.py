"""Run a ready-made query: ``python -m windrow.queries NAME DATA_DIR [--output PATH]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from windrow.cli import own_session
from windrow.queries import (
    embeddings,
    inputs,
    runs,
    scoring,
    streams,
    training,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    return discover_queries(
        inputs, embeddings, windows, runs, scoring, training, streams
    )


def run_query(command_name: str, queries: dict[str, Query]) -> None:
    """Run the query named on the command line in a dedicated Spark session."""
    parser = argparse.ArgumentParser(
        prog=command_name, description="Run one of these queries."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in queries.items():
        command = subparsers.add_parser(
            name, help=query.__doc__.splitlines()[0], description=query.__doc__
        )
        command.add_argument(
            "data_dir", help="the folder that holds the Parquet tables"
        )
        command.add_argument(
            "--output",
            help="a new folder for the whole result; without it the first rows are shown",
        )
        command.set_defaults(query=query)
    options = parser.parse_args()

    with own_session(options.name) as spark:
        result = options.query(spark, options.data_dir)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(truncate=60)


if __name__ == "__main__":
    run_query("python -m windrow.queries", all_queries())
