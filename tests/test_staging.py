"""The staging model, its laws, the merge store and compaction."""

import datetime as dt
import json

import pytest

from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.operators import merge
from ledgerflow.operators.merge import create_staging_table, merge_into_staging, read_staging_table
from ledgerflow.operators.messages import accepted_records
from ledgerflow.operators.staging import compact_rows, dedup_transactions
from ledgerflow.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA, RAW_SCHEMA
from ledgerflow.sources.tables import read_table, scan_raw_transactions
from tests.helpers import record_joins

D = dt.datetime


def row(chain, h, block, ts, ingested=None, sender="0xa"):
    return (chain, h, block, ts, sender, "0xb", 1.0, 21000, 1.0, 0.1, "0x", ingested)


def test_earliest_copy_and_ties(spark):
    rows = [
        row("base", "0xAA", 2, D(2026, 2, 2, 0, 0, 2), D(2026, 2, 2, 0, 0, 9)),
        row("base", "0xAA", 1, D(2026, 2, 2, 0, 0, 1), D(2026, 2, 2, 0, 1, 0)),
        row("ethereum", "0xAA", 1, D(2026, 2, 2, 0, 0, 1), D(2026, 2, 2, 0, 0, 30)),
        row("base", "0xaa", 3, D(2026, 2, 2, 0, 0, 3)),
        row("base", "", 4, None, None),
        row("base", "", 4, D(2026, 2, 2), None),
        row("base", "0xbb", 5, D(2026, 2, 2), D(2026, 2, 2), sender="0xz"),
        row("base", "0xbb", 5, D(2026, 2, 2), D(2026, 2, 2), sender="0xc"),
        row("base", "0xbb", 5, D(2026, 2, 2), D(2026, 2, 2), sender="0xc"),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    got = {r.tx_hash: r for r in dedup_transactions(df).collect()}
    assert set(got) == {"0xAA", "0xaa", "", "0xbb"}
    assert got["0xAA"].chain == "ethereum"
    assert got[""].block_timestamp is None
    assert got["0xbb"].from_address == "0xc"


def test_laws_on_odd_rows(spark, odd):
    raw = scan_raw_transactions(spark, odd)
    once = dedup_transactions(raw)
    assert once.groupBy("tx_hash").count().filter("count > 1").count() == 0
    twice = dedup_transactions(once)
    shuffled = dedup_transactions(raw.repartition(7, F.rand(3)).union(raw.limit(0)))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0
    assert raw.select("tx_hash").distinct().count() == once.count()


def test_brute_force_dedup(spark, odd):
    raw = scan_raw_transactions(spark, odd)
    expected = {}
    key = lambda r: tuple((0, None) if r[c] is None else (1, r[c]) for c in
                          ["block_timestamp", "ingested_at", "chain", "block_number", "from_address",
                           "to_address", "value_eth", "gas_limit", "gas_price_gwei", "tx_fee_eth", "input_data"])
    for r in raw.collect():
        best = expected.get(r.tx_hash)
        if best is None or key(r) < key(best):
            expected[r.tx_hash] = r
    got = {r.tx_hash: r for r in dedup_transactions(raw).collect()}
    assert got == expected


def test_compaction_keeps_distinct_rows(spark, odd):
    raw = scan_raw_transactions(spark, odd)
    compact = compact_rows(raw)
    assert compact.count() == raw.distinct().count()
    assert dedup_transactions(compact).exceptAll(dedup_transactions(raw)).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_merge_store_equals_staging_of_union(spark, request, tables, scratch):
    folder = request.getfixturevalue(tables)
    raw = scan_raw_transactions(spark, folder)
    new = accepted_records(read_table(spark, folder, "topic_messages").select(*MESSAGE_COLUMNS))
    create_staging_table(raw, scratch)
    halves = new.randomSplit([0.5, 0.5], seed=1)
    merge_into_staging(spark, scratch, halves[0])
    merge_into_staging(spark, scratch, halves[1])
    stored = read_staging_table(spark, scratch)
    expected = dedup_transactions(raw.unionByName(new))
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
    merge_into_staging(spark, scratch, new)
    again = read_staging_table(spark, scratch)
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def test_merge_that_empties_a_date_leaves_one_row(spark, scratch):
    """The only row of 3 February gives way to an earlier copy of 2 February."""
    row = lambda day: spark.createDataFrame([("base", "0x1")], "chain string, tx_hash string").selectExpr(
        "chain", "tx_hash", "1L AS block_number", f"timestamp '2026-02-0{day} 12:00:00' AS block_timestamp", "'' AS from_address",
        "'' AS to_address", "0D AS value_eth", "1L AS gas_limit", "0D AS gas_price_gwei", "0D AS tx_fee_eth", "'0x' AS input_data",
        "timestamp '2026-02-05 00:00:00' AS ingested_at")
    create_staging_table(row(3), scratch)
    for _ in range(2):
        merge_into_staging(spark, scratch, row(2))
        assert [r["block_timestamp"].day for r in read_staging_table(spark, scratch).collect()] == [2]


def test_merge_keeps_a_row_without_chain_and_hash(spark, scratch):
    """The staging model holds one such row, whichever date it is on."""
    make = lambda *rows: spark.createDataFrame(list(rows), RAW_SCHEMA)
    late, early = row(None, None, 2, D(2026, 2, 3)), row(None, None, 1, D(2026, 2, 2))
    create_staging_table(make(late, row("base", "0x1", 1, D(2026, 2, 3))), scratch)
    for new in (row("base", "0x2", 3, D(2026, 2, 3)), early, late):
        merge_into_staging(spark, scratch, make(new))
    stored = [(r["tx_hash"], r["block_number"]) for r in read_staging_table(spark, scratch).collect()]
    assert sorted(stored, key=str) == [("0x1", 1), ("0x2", 3), (None, 1)]


def test_merge_of_many_rows_sends_no_hashes_to_every_task(spark, scratch, monkeypatch):
    monkeypatch.setattr(merge, "BROADCAST_KEYS", 1, raising=False)
    make = lambda *rows: spark.createDataFrame(list(rows), RAW_SCHEMA)
    create_staging_table(make(row("base", "0x1", 2, D(2026, 2, 3)), row("base", "0x2", 2, D(2026, 2, 3))), scratch)
    joins = record_joins(monkeypatch, spark)
    merge_into_staging(spark, scratch, make(row("base", "0x1", 1, D(2026, 2, 2)), row("base", "0x3", 1, D(2026, 2, 2))))
    assert len(joins) == 3 and not any("Broadcast" in plan for plan in joins)
    assert sorted((r.tx_hash, r.block_number) for r in read_staging_table(spark, scratch).collect()) == [("0x1", 1), ("0x2", 2), ("0x3", 1)]


def test_merge_of_a_landed_log_shuffles_many_hashes(spark, scratch, monkeypatch):
    monkeypatch.setattr(merge, "BROADCAST_KEYS", 1, raising=False)
    spark.createDataFrame([row("base", "0x1", 2, D(2026, 2, 3))], RAW_SCHEMA).write.parquet(f"{scratch}/raw_transactions.parquet")
    # Made-up payloads.
    bodies = [json.dumps({"chain": "base", "tx_hash": f"0x{n}", "block_number": 1, "block_timestamp": 1769990400}).encode() for n in (1, 2)]
    spark.createDataFrame([(None, body, "t", 0, n, D(2026, 3, 1), 0) for n, body in enumerate(bodies)],
                          MESSAGE_SCHEMA).write.parquet(f"{scratch}/topic_messages.parquet")
    joins = record_joins(monkeypatch, spark)
    merged = jobs.incremental_staging_merge(spark, scratch).collect()
    assert joins and not any("Broadcast" in plan for plan in joins)
    assert sorted((r.tx_hash, r.block_number) for r in merged) == [("0x1", 1), ("0x2", 1)]
