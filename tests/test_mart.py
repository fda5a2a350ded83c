"""The daily mart against a full rebuild, on rows that the tests make up."""

import datetime as dt

from ledgerflow import jobs
from ledgerflow.operators import merge
from ledgerflow.operators.merge import create_staging_table, merge_into_staging, read_staging_table
from ledgerflow.plans.mart import create_daily_mart, daily_figures, refresh_daily_mart
from ledgerflow.schemas import RAW_SCHEMA
from tests.helpers import record_joins


def row(chain, tx_hash, day, hour=1, value=1.0, sender="0xa", to="0xb"):
    at = day and dt.datetime(2026, 3, day, hour)
    return (chain, tx_hash, 1, at, sender, to, value, 21000, 1.0, 0.5, "0x", dt.datetime(2026, 3, 9))


def files(spark, path):
    return {r[0]: r[1] for r in spark.read.parquet(path).selectExpr("cast(day as string)", "_metadata.file_name").distinct().collect()}


def test_refresh_rewrites_changed_days_only(spark, scratch):
    raw = [row("base", "0x1", 1), row("base", "0x2", 2), row("base", "0x3", 3), row("ethereum", "0x4", 3, to=""),
           row("base", "0x5", None), row("base", "0x6", 4, value=None), row("base", "0x8", 5)]
    new = [row("ethereum", "0x1", 1, hour=0),           # an earlier copy on another chain of the same day
           row("base", "0x3", 2),                       # moves to an earlier day; day 3 keeps another chain
           row("base", "0x6", 4, hour=5),               # a later copy changes nothing
           row("base", "0x8", 2), row("base", "0x7", 6), row("base", "0x7", 6, hour=2)]
    staging, path = f"{scratch}/staging", f"{scratch}/mart"
    create_staging_table(spark.createDataFrame(raw, RAW_SCHEMA), staging)
    before = {(r.chain, r.day.day): r.tx_count for r in create_daily_mart(spark, staging, path, "mart_test").collect()}
    stored = files(spark, path)

    changes = merge_into_staging(spark, staging, spark.createDataFrame(new, RAW_SCHEMA))
    assert {r.tx_hash for r in changes.collect()} == {"0x1", "0x3", "0x7", "0x8"}
    refresh_daily_mart(spark, staging, path, "mart_test", changes)
    after = files(spark, path)
    assert {d for d in after if after[d] != stored.get(d)} == {f"2026-03-0{d}" for d in (1, 2, 3, 5, 6)}

    def check(previous):
        found = spark.newSession().table("mart_test").collect()
        rebuilt = daily_figures(read_staging_table(spark, staging)).collect()
        assert sorted(tuple(r)[:-1] for r in found) == sorted(map(tuple, rebuilt))
        assert {(r.chain, r.day.day): r.previous_tx_count for r in found} == \
            {(r.chain, r.day.day): previous.get((r.chain, r.day.day)) for r in found}
        return {(r.chain, r.day.day): r.tx_count for r in found}

    now = check(before)
    assert now == {("ethereum", 1): 1, ("base", 2): 3, ("ethereum", 3): 1, ("base", 4): 1, ("base", 6): 1}
    again = merge_into_staging(spark, staging, spark.createDataFrame(new, RAW_SCHEMA))
    refresh_daily_mart(spark, staging, path, "mart_test", again)
    assert again.count() == 0 and check(now) == now and files(spark, path) == after


def test_empty_tables(spark, scratch):
    staging, path = f"{scratch}/staging", f"{scratch}/mart"
    empty = spark.createDataFrame([], RAW_SCHEMA)
    create_staging_table(empty, staging)
    assert create_daily_mart(spark, staging, path, "mart_empty").collect() == []
    assert refresh_daily_mart(spark, staging, path, "mart_empty", merge_into_staging(spark, staging, empty)).collect() == []
    changes = merge_into_staging(spark, staging, spark.createDataFrame([row("base", "0x1", 1)], RAW_SCHEMA))
    assert [r.previous_tx_count for r in refresh_daily_mart(spark, staging, path, "mart_empty", changes).collect()] == [None]


def test_job_equals_a_full_rebuild(spark, odd):
    merged = jobs.incremental_staging_merge(spark, odd)
    found = {(r.chain, r.day): (r.tx_count, r.active_addresses) for r in jobs.refresh_daily_mart(spark, odd).collect()}
    assert found == {(r.chain, r.day): (r.tx_count, r.active_addresses) for r in daily_figures(merged).collect()}


def test_refresh_after_a_large_merge_sends_no_hashes_to_every_task(spark, scratch, monkeypatch):
    monkeypatch.setattr(merge, "BROADCAST_KEYS", 1, raising=False)
    staging, path = f"{scratch}/staging", f"{scratch}/mart"
    create_staging_table(spark.createDataFrame([row("base", "0x1", 1), row("base", "0x2", 2)], RAW_SCHEMA), staging)
    create_daily_mart(spark, staging, path, "mart_large")
    joins = record_joins(monkeypatch, spark)
    changes = merge_into_staging(spark, staging, spark.createDataFrame([row("base", "0x2", 1), row("base", "0x3", 2)], RAW_SCHEMA))
    found = refresh_daily_mart(spark, staging, path, "mart_large", changes).collect()
    with_hashes = [plan for plan in joins if "_hash#" in plan]
    assert len(with_hashes) == 3 and not any("Broadcast" in plan for plan in with_hashes)
    assert sorted((r.day.day, r.tx_count, r.previous_tx_count) for r in found) == [(1, 2, 1), (2, 1, 1)]
