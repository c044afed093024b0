"""Test the corpus queries that can be expressed in SQL against their reference SQL."""

import pytest

from tests.comparison import assert_same_table, run_sql
from tests.llm.corpora import sample_dir
from windrow.llm import queries, queries_sql

REFERENCE_SQL = {
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.exact_copies: queries_sql.EXACT_COPIES,
    queries.near_copies: queries_sql.NEAR_COPY_COMPONENTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query):
    data_dir = sample_dir("sf0.001")
    assert_same_table(
        query(spark, data_dir).toArrow(), run_sql(REFERENCE_SQL[query], data_dir)
    )
