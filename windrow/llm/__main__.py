"""Run a corpus query: ``python -m windrow.llm NAME DATA_DIR [--output PATH]``."""

from windrow.llm import queries
from windrow.queries.__main__ import discover_queries, run_query

if __name__ == "__main__":
    run_query("python -m windrow.llm", discover_queries(queries))
