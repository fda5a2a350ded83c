"""Approximate reports against exact answers computed by brute force, within the error
each report promises."""

import bisect
import datetime as dt
from collections import Counter, defaultdict

import pytest

from ledgerflow.functions.records import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS
from ledgerflow.operators.staging import dedup_transactions
from ledgerflow.plans import approx
from ledgerflow.sources.tables import scan_raw_transactions


def staged_rows(spark, folder):
    return dedup_transactions(scan_raw_transactions(spark, folder)).collect()


def within_rank(values, estimate, p, n):
    """True when ``estimate`` is a data value whose rank lies within 1% of n of p*n."""
    lo, hi = bisect.bisect_left(values, estimate), bisect.bisect_right(values, estimate)
    if lo == hi:
        return False
    target, slack = p * n, 0.01 * n
    return lo + 1 - slack <= target <= hi + slack or lo <= target <= hi


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_active_addresses_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact = defaultdict(set)
    counts = Counter()
    for r in staged_rows(spark, folder):
        if r.block_timestamp is None:
            continue
        key = (r.chain, r.block_timestamp.date())
        counts[key] += 1
        exact[key].update(a for a in (r.from_address, r.to_address) if a)
    got = approx.active_addresses_approx(dedup_transactions(scan_raw_transactions(spark, folder))).collect()
    assert len(got) == len(counts)
    for r in got:
        key = (r.chain, r.day)
        assert r.tx_count == counts[key]
        assert abs(r.active_addresses_est - len(exact[key])) <= 0.05 * len(exact[key])


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_gas_price_quantiles_within_rank_error(spark, request, tables):
    folder = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for r in staged_rows(spark, folder):
        if r.block_timestamp is not None and r.gas_price_gwei is not None:
            groups[(r.chain, r.block_timestamp.replace(minute=0, second=0, microsecond=0))].append(r.gas_price_gwei)
    got = approx.gas_price_quantiles_approx(dedup_transactions(scan_raw_transactions(spark, folder))).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.chain, r.hour)])
        assert r.n == len(values)
        for p, est in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert within_rank(values, est, p, len(values))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_latency_quantiles_within_rank_error(spark, request, tables):
    folder = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for r in scan_raw_transactions(spark, folder).collect():
        if r.block_timestamp is None or r.ingested_at is None or r.block_timestamp.timestamp() <= 0:
            continue
        groups[(r.chain, r.block_timestamp.date())].append((r.ingested_at - r.block_timestamp).total_seconds())
    got = approx.ingest_latency_quantiles_approx(scan_raw_transactions(spark, folder)).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.chain, r.day)])
        assert r.n == len(values)
        for p, est in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            assert within_rank(values, est, p, len(values))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_heavy_receivers_bounds(spark, request, tables):
    folder = request.getfixturevalue(tables)
    counts, totals = Counter(), Counter()
    for r in staged_rows(spark, folder):
        if r.to_address not in ("", None):
            counts[(r.chain, r.to_address)] += 1
            totals[r.chain] += 1
    got = {(r.chain, r.to_address): r.tx_count_est for r in
           approx.heavy_receivers_approx(dedup_transactions(scan_raw_transactions(spark, folder))).collect()}
    for (chain, address), c in counts.items():
        n = totals[chain]
        if c > 0.01 * n:
            assert (chain, address) in got
        if (chain, address) in got:
            assert c >= 0.005 * n and abs(got[(chain, address)] - c) <= 0.001 * n
    assert got


def test_timestamp_range_is_years_1_to_9999():
    first, last = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s) for s in (MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS))
    assert (first, last) == (dt.datetime(1, 1, 1), dt.datetime(9999, 12, 31, 23, 59, 59))
