"""Distributed order-dependent operators checked against brute force in Python."""

import random

from pyspark.sql import functions as F

from ledgerflow.operators.ranking import rank_within_groups
from ledgerflow.plans.monitoring import block_gaps, exact_percentiles
from ledgerflow.schemas import RAW_SCHEMA


def test_rank_within_skewed_groups(spark):
    rng = random.Random(1)
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randint(0, 5)}", rng.randint(0, 50), i) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = {(r.g, r.id): r.rank for r in
           rank_within_groups(df, ["g"], [F.col("v").desc(), F.col("id").asc()], ["v", "id"]).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        expected.update({(g, r[2]): i + 1 for i, r in enumerate(ordered)})
    assert got == expected


def test_block_gaps_across_buckets(spark):
    numbers = {"base": [1, 2, 5, 6, 7, 20, 21, 64, 1000], "ethereum": [3, 4, 100, 100, 101]}
    rows = [(c, "0x1", n) + (None,) * 9 for c, ns in numbers.items() for n in ns] + \
           [("base", "0x2", None) + (None,) * 9, ("base", "0x3", 0) + (None,) * 9]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    got = sorted(tuple(r) for r in block_gaps(df, bucket_blocks=8).collect())
    expected = []
    for c, ns in numbers.items():
        s = sorted(set(ns))
        expected += [(c, a + 1, b - 1, b - a - 1) for a, b in zip(s, s[1:]) if b > a + 1]
    assert got == sorted(expected)


def test_exact_percentiles_definition(spark):
    rng = random.Random(5)
    rows = [(g, float(rng.randint(0, 30))) for g in range(6) for _ in range(rng.randint(1, 300))]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.n, r.p50, r.p90, r.p99) for r in
           exact_percentiles(df, ["g"], "v", {"p50": 50, "p90": 90, "p99": 99}).collect()}
    for g in range(6):
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        pick = lambda p: min(v for v in vals if sum(1 for x in vals if x <= v) * 100 >= p * n)
        assert got[g] == (n, pick(50), pick(90), pick(99))


def test_offset_batches_with_copies_and_sparse_offsets(spark):
    from ledgerflow.sinks.batches import offset_batches
    rng = random.Random(11)
    rows = []
    for topic, part in [("a", 0), ("a", 1), ("b", 0)]:
        offsets = sorted(rng.sample(range(0, 5000), rng.randint(50, 400)))
        for o in offsets:
            for _ in range(3 if rng.random() < 0.1 else 1):
                rows.append((topic, part, o, bytes([o % 256])))
    rows.extend([("a", 0, 4999, b"x")] * 25)
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    got = sorted((r.topic, r.partition, r.offset, r.batch_id) for r in
                 offset_batches(df, batch_size=7, bucket_offsets=64).collect())
    expected = []
    for topic, part in {(r[0], r[1]) for r in rows}:
        ordered = sorted(r[2] for r in rows if (r[0], r[1]) == (topic, part))
        expected += [(topic, part, o, i // 7) for i, o in enumerate(ordered)]
    assert got == sorted(expected)
