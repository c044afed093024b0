"""Test exact deduplication against a dict-based reference, with and without heavy hitters."""

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    texts_by_id,
    documents,
    collect_by_doc_id,
    prose,
    sample_dir,
    sample_texts,
)
from windrow.llm import queries
from windrow.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
    misra_gries,
)

COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def brute_force(texts: dict[int, str]) -> dict[int, tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[hashlib.sha256(b"".join(text.encode().split())).hexdigest()].append(
            (-len(text), doc_id)
        )
    return {
        doc_id: (min(group)[1], len(group), doc_id == min(group)[1], digest)
        for digest, group in groups.items()
        for _, doc_id in group
    }


def rows_with_duplicates() -> list[tuple]:
    rng = random.Random(2)
    long_text = prose(rng, 100_000)
    texts = [f"a frequent{' ' * rng.randint(0, 3)}text" for _ in range(100)] + [
        prose(rng, 2) for _ in range(200)
    ]
    texts += [
        "é é",
        "é\t\té",
        "É é",
        "é\u00a0é",
        long_text,
        long_text + "\n",
        long_text + "!",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("counters", [1, 5, 1000])
def test_result_is_independent_of_number_of_counters(spark, counters):
    rows = rows_with_duplicates()
    assert collect_by_doc_id(
        mark_exact_duplicates(documents(spark, rows), counters), *COLUMNS
    ) == brute_force(texts_by_id(rows))


def test_dedup_keeps_canonical_documents_and_preserves_schema(cramped_spark):
    rows = rows_with_duplicates()
    docs = documents(cramped_spark, rows)
    texts = texts_by_id(rows)
    deduped_df = drop_exact_duplicates(docs, counters=5)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_by_doc_id(deduped_df, "text") == {
        keep_id: (texts[keep_id],) for keep_id, *_ in brute_force(texts).values()
    }


def test_misra_gries_summary_has_bounded_size_and_error():
    rng = random.Random(3)
    values = [str(int(rng.paretovariate(0.7))) for _ in range(5000)]
    summary = pa.Table.from_batches(
        misra_gries(pa.table({"text_sha256": values}).to_batches(100), counters=9)
    )
    estimated_counts = dict(zip(*summary.to_pydict().values()))
    assert len(estimated_counts) <= 9
    assert all(
        0 <= count - estimated_counts.get(value, 0) <= 500
        for value, count in Counter(values).items()
    )


def test_find_heavy_hitters_returns_only_frequent_digests(spark):
    digest_expr = "if(id % 3 = 1, 'hot', string(id)) AS text_sha256"
    digests_df = spark.range(300).selectExpr(
        "id AS doc_id", "1 AS n_chars", digest_expr
    )
    assert find_heavy_hitters(digests_df, counters=4).collect() == [("hot", 1, 100)]


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_exact_duplicates(documents(spark, [])).count()
        == drop_exact_duplicates(documents(spark, [])).count()
        == 0
    )


def test_query_matches_reference_on_sample_data(spark):
    assert collect_by_doc_id(
        queries.exact_copies(spark, sample_dir()), *COLUMNS
    ) == brute_force(sample_texts(spark))
