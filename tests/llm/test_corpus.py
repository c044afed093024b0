"""Test that filtering and replicating documents by id shuffles text only when there are too many ids to broadcast."""

import re
from collections import Counter

import pytest

from tests.frames import explain_plan
from tests.llm.corpora import documents, collect_by_doc_id
from windrow.llm.corpus import replicate_docs, exclude_ids
from windrow.llm.exact_dedup import drop_exact_duplicates
from windrow.settings import BROADCAST_BYTES_OPTION

# Boundaries of 64-id ranges, on either side of zero and at the bigint limits.
BOUNDARY_IDS = [
    -(2**63),
    -(2**63) + 63,
    -65,
    -64,
    -1,
    0,
    1,
    62,
    63,
    64,
    127,
    2**63 - 64,
    2**63 - 1,
]


def find_text_shuffles_and_sorts(df) -> list[str]:
    return re.findall(
        r"\) (Exchange|Sort)\nInput .*(?:row|text)#", explain_plan(df, "formatted")
    )


@pytest.mark.parametrize(
    ("session", "n_shuffles"), [("spark", 0), ("cramped_spark", 1)]
)
def test_text_is_never_sorted_and_only_shuffled_above_broadcast_limit(
    request, session, n_shuffles
):
    docs = documents(request.getfixturevalue(session), [(1, "a"), (2, "b"), (3, None)])
    filtered_df = exclude_ids(docs, docs.filter("doc_id = 2"))
    assert find_text_shuffles_and_sorts(filtered_df) == ["Exchange"] * n_shuffles
    assert collect_by_doc_id(filtered_df, "text") == {1: ("a",), 3: (None,)}


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_adjacent_and_extreme_ids_do_not_collide(request, session):
    spark = request.getfixturevalue(session)
    docs = documents(spark, [(doc_id, str(doc_id)) for doc_id in [*BOUNDARY_IDS, None]])
    counts = {doc_id: index % 4 for index, doc_id in enumerate(BOUNDARY_IDS[1:])}
    counts_df = spark.createDataFrame(
        [*counts.items(), (None, 2), (5, 1)], "doc_id bigint, n_copies bigint"
    )

    filtered_df = exclude_ids(docs, counts_df.filter("n_copies > 1"))
    replicated_df = replicate_docs(docs, counts_df)

    assert filtered_df.dtypes == replicated_df.dtypes == docs.dtypes
    assert collect_by_doc_id(filtered_df, "text") == {
        doc_id: (str(doc_id),)
        for doc_id in [*BOUNDARY_IDS, None]
        if counts.get(doc_id, 0) < 2
    }
    assert Counter(int(row.text) for row in replicated_df.collect()) == Counter(counts)


def test_dense_ids_are_broadcast_within_two_bytes_per_id(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_OPTION, str(2 * 6400))
    docs = session.range(6400).selectExpr("id AS doc_id", "string(id) AS text")
    filtered_df = exclude_ids(docs, docs.filter("doc_id % 10 > 0"))
    assert find_text_shuffles_and_sorts(filtered_df) == [] and collect_by_doc_id(
        filtered_df
    ).keys() == set(range(0, 6400, 10))


def test_exact_dedup_does_not_shuffle_text(spark):
    deduped_df = drop_exact_duplicates(
        documents(spark, [(1, "a b"), (2, "a  b"), (3, "c")])
    )
    assert find_text_shuffles_and_sorts(deduped_df) == [] and collect_by_doc_id(
        deduped_df
    ).keys() == {2, 3}
