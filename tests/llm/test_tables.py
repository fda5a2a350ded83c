from __future__ import annotations

import weakref

import numpy as np
import pyarrow as pa

from ledgerflow.llm.tables import bit_filter, passes, returning_memory


def test_a_bit_filter_reaches_the_driver_once(spark, monkeypatch):
    """However many tasks build it; each of them has hashes all over the table."""
    hashes = spark.range(0, 20000, numPartitions=8).selectExpr("xxhash64(id) AS hash")
    received, frame = [], type(hashes)
    rows = frame.toLocalIterator

    def recorded(*args, **kwargs):
        for row in rows(*args, **kwargs):
            received.append(sum(len(value) for value in row if isinstance(value, (bytes, bytearray))))
            yield row

    monkeypatch.setattr(frame, "toLocalIterator", recorded)
    table = bit_filter(hashes, 24)
    assert 0 < sum(received) <= len(table) == 1 << 21
    values = np.array([r.hash for r in hashes.collect()])
    assert passes(table, values).all() and np.unpackbits(table).sum() == len(set((values.view(np.uint64) >> np.uint64(40)).tolist()))


def test_a_bit_filter_of_nothing_lets_nothing_through(spark):
    table = bit_filter(spark.range(0).selectExpr("xxhash64(id) AS hash"), 24)
    assert len(table) == 1 << 21 and not table.any()


def test_jobs_of_a_bit_filter_do_not_grow_with_the_partitions_of_a_shuffle(spark):
    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    context = spark.sparkContext
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        context.setJobGroup("bit filter", "one filter")
        assert bit_filter(spark.range(1000).selectExpr("xxhash64(id) AS hash"), 24).any()
        assert 0 < len(context.statusTracker().getJobIdsForGroup("bit filter")) <= 12
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for key, value in before.items():
            spark.conf.set(key, value)


def test_memory_is_returned_when_no_batch_is_left(monkeypatch):
    left, seen = [], []

    class Pool:
        def release_unused(self):
            left.append(sum(batch() is not None for batch in seen))

    def batches():
        for k in range(3):
            batch = pa.array(range(k, 10))
            seen.append(weakref.ref(batch))
            yield batch

    def count(rows):
        for batch in rows:
            yield len(batch)

    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    assert list(returning_memory(count)(batches())) == [10, 9, 8]
    assert len(seen) == 3 and left == [0]
