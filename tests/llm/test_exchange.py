"""Test that single-pass and multi-pass shuffles route records intact to their hash buckets."""

import numpy as np
import pyarrow as pa
import pytest

from windrow.llm.arrays import splitmix64
from windrow.llm.exchange import (
    BLOCKS_SCHEMA,
    MAX_FAN_OUT,
    Exchange,
    _deserialize_blocks,
)
from windrow.llm.fingerprints import Fingerprinter, summarise_recurring


@pytest.mark.parametrize(("fan_out", "n_passes"), [(27, 1), (3, 3)])
def test_routes_every_record_to_its_hash_bucket(spark, fan_out, n_passes):
    exchange = Exchange(fan_out, n_passes, n_tasks=3)
    ids = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 2000)
    batches = enumerate(np.split(ids, 40))
    sent = [
        exchange.send(batch.view(np.uint64), [batch, batch.astype(np.uint8)], sender)
        for sender, batch in batches
    ]

    def bucket_to_table(bucket, values, low_bytes):
        return pa.table(
            {
                "a": np.full(len(values), bucket),
                "b": values,
                "c": low_bytes.astype(np.int64),
            }
        )

    blocks_df = spark.createDataFrame(pa.concat_tables(sent), BLOCKS_SCHEMA)
    received = exchange.receive(
        blocks_df, bucket_to_table, "a bigint, b bigint, c bigint"
    ).collect()
    assert max(map(len, sent)) <= fan_out
    assert sorted(received) == sorted(
        (value % 2**64 % 27, value, value % 256) for value in ids.tolist()
    )


@pytest.mark.parametrize(
    ("n_buckets", "n_passes"),
    [(1, 1), (MAX_FAN_OUT, 1), (MAX_FAN_OUT + 1, 2), (20_000_000, 3)],
)
def test_adds_shuffle_passes_instead_of_exceeding_max_fan_out(n_buckets, n_passes):
    exchange = Exchange.of(n_buckets, n_tasks=1)
    assert exchange.n_passes == n_passes and exchange.fan_out <= MAX_FAN_OUT
    assert n_buckets <= exchange.fan_out**n_passes <= 1.1 * n_buckets


def test_consecutive_senders_cover_all_first_pass_buckets():
    ids = np.arange(27)
    sent = pa.concat_tables(
        Exchange(3, 3, n_tasks=1).send(ids.view(np.uint64), [ids], sender)
        for sender in range(9)
    )
    assert sorted(sent["bucket"].to_pylist()) == list(range(27))


def test_routing_is_independent_of_input_row_order(cramped_spark, monkeypatch):
    """Routing must be deterministic: after executor loss, receivers may read different attempts of the same task."""
    monkeypatch.setattr("windrow.llm.exchange.MAX_FAN_OUT", 6)
    monkeypatch.setattr(
        Exchange, "receive", lambda self, blocks, function, schema: blocks
    )

    def extract_fingerprints(batch):
        return (
            splitmix64(batch["doc_id"].to_numpy().view(np.uint64)),
            batch["doc_id"].to_numpy(),
        )

    def get_first_pass_buckets(ascending: bool) -> dict[int, int]:
        texts_df = cramped_spark.range(600).selectExpr(
            "id AS doc_id", "binary('text') AS text"
        )
        texts_df = texts_df.sortWithinPartitions("doc_id", ascending=ascending)
        blocks = summarise_recurring(
            texts_df, Fingerprinter(extract_fingerprints, None, "", bytes_each=4)
        ).collect()
        return {
            doc_id: bucket
            for bucket, block in blocks
            for doc_id in _deserialize_blocks([bytes(block)])[0].tolist()
        }

    ascending_buckets = get_first_pass_buckets(True)
    descending_buckets = get_first_pass_buckets(False)
    assert len(ascending_buckets) == 600 and ascending_buckets == descending_buckets
