"""Tracing funds against a search over all paths, on made-up transfers with circles and equal times."""

import datetime as dt
import random

import pytest

from ledgerflow import jobs
from ledgerflow.plans.tracing import trace_funds
from ledgerflow.schemas import RAW_SCHEMA

T0 = dt.datetime(2026, 3, 1)


def row(n, chain, at, sender, to, value=1.0):
    return (chain, f"0x{n}", 1, at is not None and T0 + dt.timedelta(minutes=at) or None, sender, to, value, 1, 1.0, 1.0, "0x", T0)


def brute_force(rows, chain, source):
    """States (address, time) reached breadth first: each needs no more transfers than any later one."""
    edges = [(r[4], r[5], r[3]) for r in rows if r[0] == chain and r[3] and (r[6] or 0) > 0 and r[4] and r[5]]
    level, seen, hops, found = {(source, dt.datetime.min)}, set(), 0, {}
    while level:
        seen |= level
        for address, at in level:
            time, fewest = found.get(address, (at, hops))
            found[address] = (min(time, at), fewest)
        level = {(b, t) for address, at in level for a, b, t in edges if a == address and t >= at} - seen
        hops += 1
    return sorted((chain, a, t, h) for a, (t, h) in found.items() if a != source)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_search_over_all_paths(spark, seed):
    rng = random.Random(seed)
    names = [f"0x{k:x}" for k in range(14)] + ["", None]
    rows = [row(n, rng.choice(["base", "base", "ethereum"]), rng.choice([None, *range(12)]), rng.choice(names), rng.choice(names),
                rng.choice([None, 0.0, 1.0, 2.0])) for n in range(70)]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    found = sorted(map(tuple, trace_funds(df, "base", "0x1").collect()))
    assert found == brute_force(rows, "base", "0x1") and found


def test_fewest_transfers_and_earliest_time_can_be_of_different_paths(spark):
    rows = [row(1, "base", 9, "a", "c", 5.0), row(2, "base", 1, "a", "b"), row(3, "base", 1, "b", "c"), row(4, "base", 0, "c", "d"),
            row(5, "base", 4, "c", "a"), row(6, "base", 4, "c", "e")]
    found = {r.address: (int((r.reached_at - T0).total_seconds() // 60), r.hops) for r in trace_funds(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert found == {"b": (1, 1), "c": (1, 1), "e": (4, 3)}


def test_no_transfers(spark):
    assert trace_funds(spark.createDataFrame([], RAW_SCHEMA)).collect() == []


def test_job_reaches_addresses(spark, odd):
    assert jobs.trace_funds(spark, odd).count() > 0
