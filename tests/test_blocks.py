"""Block fetches, heads and normalisation on small responses built here.

All bodies, hashes and addresses below are made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.normalize import normalize_transactions
from ledgerflow.plans.producer import backfill_raw_from_blocks, produce_chain_messages, seen_transactions
from ledgerflow.sources import blocks

T0 = dt.datetime(2026, 2, 8, 12, 0, 0, 500000, tzinfo=dt.timezone.utc)


def body(number, txs, timestamp="0x65920080", **extra):
    result = {"number": number, "hash": "0xb" + number[2:]}
    if timestamp is not None:
        result["timestamp"] = timestamp
    if txs is not ...:
        result["transactions"] = txs
    result.update(extra)
    return json.dumps({"jsonrpc": "2.0", "id": 1, "result": result})


TX_FULL = {"hash": "0xAB", "blockNumber": "0x121eac0", "from": "0xAbCd", "to": "0xEF01",
           "value": "0x56bc75e2d63100000", "gas": "0X5208", "gasPrice": "0x4a817c800",
           "input": "0xa9059cbb00", "nonce": "0x1", "accessList": [{"address": "0x1"}]}
TX_CREATE = {"hash": "0xcd", "blockNumber": "0x121eac0", "from": "0x11", "to": None,
             "value": "0x", "gas": "5208", "gasPrice": "0x1c6bf52634000"}
TX_ODD = {"blockNumber": "0xzz", "to": "0x22", "value": "0x1z", "gas": "0x8000000000000000",
          "gasPrice": "0xc34f", "input": None}


@pytest.fixture()
def responses(spark):
    rows = [
        ("ethereum", "0x121eac0", T0, 200, body("0x121eac0", [TX_FULL, TX_CREATE, TX_ODD])),
        ("ethereum", "0x121eac0", T0 + dt.timedelta(seconds=3), 200, body("0x121eac0", [TX_FULL, TX_CREATE, TX_ODD])),
        ("ethereum", "0x121eac1", T0, 200, body("0x121eac1", [], timestamp=None)),
        ("ethereum", "0x121eac2", T0, 200, body("0x121eac2", ...)),
        ("ethereum", "0x121eac3", T0, None, None),
        ("ethereum", "0x121eac4", T0, 429, "Too Many Requests"),
        ("ethereum", "0x121eac5", T0, 200, '{"jsonrpc":"2.0","id":1,"error":{"code":-32000,"message":"x"}}'),
        ("ethereum", "0x121eac6", T0, 200, '{"jsonrpc":"2.0","id":1,"result":null}'),
        ("ethereum", "0x121eac7", T0, 200, '{"jsonrpc":"2.0","id":1,"result":{"number":"0x1"'),
        ("base", "0x10", T0, 200, body("0x10", [dict(TX_FULL, hash="0xAB")], timestamp="0x65920090")),
        ("base", "0x11", T0, 200, '{"jsonrpc":"2.0","id":1,"result":{"number":"0x11","transactions":null}}'),
    ]
    return spark.createDataFrame(rows, "chain string, requested string, fetched_at timestamp, "
                                       "http_status int, body string")


@pytest.fixture()
def head_rows(spark):
    def head(number, h="0xaa"):
        return json.dumps({"jsonrpc": "2.0", "method": "eth_subscription",
                           "params": {"subscription": "0x9", "result": {"number": number, "hash": h}}})
    rows = [
        ("ethereum", T0, '{"jsonrpc":"2.0","id":1,"result":"0x9"}'),
        ("ethereum", T0, head("0x121eac0")),
        ("ethereum", T0 + dt.timedelta(seconds=1), head("0x121eac0", "0xAA")),
        ("ethereum", T0, head("0X121EAC3", "0xbb")),
        ("ethereum", T0, head("121eac9")),
        ("ethereum", T0, head("0xzz")),
        ("ethereum", T0, '{"jsonrpc":"2.0","method":"eth_subscription","params":{"result":{}}}'),
        ("ethereum", T0, '{"jsonrpc":"2.0","params":{"result":{"number":"0x1'),
        ("ethereum", T0, head("0x121eac5") + "] junk"),
        ("ethereum", T0, head("0x1" + "0" * 16)),
        ("base", T0, head("0x10", "0x01")),
        ("base", T0 + dt.timedelta(seconds=2), head("0x10", "0x02")),
    ]
    return spark.createDataFrame(rows, "chain string, received_at timestamp, message string")


def test_usable_and_errors(spark, responses):
    rows = blocks.attempts(responses).orderBy("requested", "fetched_at").collect()
    got = [(r.requested, r.usable, r.error) for r in rows]
    assert got == [
        ("0x10", True, None), ("0x11", True, None),
        ("0x121eac0", True, None), ("0x121eac0", True, None), ("0x121eac1", True, None),
        ("0x121eac2", True, None), ("0x121eac3", False, "timeout"), ("0x121eac4", False, "http"),
        ("0x121eac5", False, "rpc_error"), ("0x121eac6", False, "null_result"),
        ("0x121eac7", False, "bad_body")]


def test_explode_and_tx_counts(spark, responses):
    txs = blocks.explode_transactions(responses)
    assert txs.count() == 7
    counts = {(r.requested if hasattr(r, "requested") else r.block_number, r.fetched_at): r.tx_found
              for r in blocks.block_tx_counts(responses).collect()}
    assert sorted(counts.values()) == [0, 0, 0, 1, 3, 3]
    odd = txs.filter(F.col("hash").isNull()).first()
    assert odd.has_input is True and odd.input is None and odd.tx_index == 2
    empty = blocks.block_tx_counts(responses).filter(F.col("block_number") == 0x121eac1).first()
    assert (empty.tx_found, empty.sent) == (0, 0)


def test_normalize_edge_cases(spark, responses):
    recs = {(r.tx_hash, r.chain): r for r in
            normalize_transactions(blocks.explode_transactions(responses.filter("requested <> '0x121eac0' OR fetched_at = "
                                                                                "timestamp'2026-02-08 12:00:00.5'"))).collect()}
    full = recs[("0xAB", "ethereum")]
    assert full.from_address == "0xabcd" and full.to_address == "0xef01"
    assert full.value_eth == 100.0 and full.gas_limit == 21000 and full.block_number == 19000000
    assert full.gas_price_gwei == 20.0 and full.tx_fee_eth == 0.00042
    assert full.block_timestamp == dt.datetime(2024, 1, 1)
    assert full.ingested_at == dt.datetime(2026, 2, 8, 12, 0, 0)
    assert full.input_data == "0xa9059cbb00"
    create = recs[("0xcd", "ethereum")]
    assert create.to_address == "" and create.value_eth == 0.0 and create.gas_limit == 21000
    assert create.input_data == "0x" and create.tx_fee_eth == 10.5
    odd = recs[(None, "ethereum")]
    assert odd.from_address == "" and odd.block_number == 0 and odd.gas_limit is None
    assert odd.value_eth == 0.0 and odd.gas_price_gwei == 0.0 and odd.tx_fee_eth == 1e-9
    assert odd.input_data is None


def test_seen_transactions_dedups_and_drops_hashless(spark, responses):
    rows = seen_transactions(responses).collect()
    assert sorted(r.tx_hash for r in rows) == ["0xAB", "0xcd"]
    ab = [r for r in rows if r.tx_hash == "0xAB"][0]
    assert ab.chain == "ethereum"  # earlier block time wins across chains


def test_backfill_round_trips_through_messages(spark, responses):
    normalized = normalize_transactions(blocks.explode_transactions(responses)) \
        .filter(F.col("tx_hash").isNotNull())
    back = backfill_raw_from_blocks(responses)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, normalized.collect()), key=str)


def test_fetch_and_refetch(spark, head_rows, responses):
    fetched = blocks.fetch_blocks(head_rows, responses).collect()
    by_block = {}
    for r in fetched:
        by_block.setdefault(r.block_number, []).append(r.error)
    assert by_block[0x121eac3] == ["timeout"]
    assert by_block[0x121eac9] == ["not_fetched"]
    assert sorted(by_block[0x121eac0], key=str) == [None] * 4
    refetch = {r.block_number: (r.attempts, r.last_error) for r in
               blocks.refetch_failed_blocks(head_rows, responses).collect()}
    assert refetch == {0x121eac3: (1, "timeout"), 0x121eac9: (0, "not_fetched")}


def test_produce_messages_once_per_response(spark, head_rows, responses):
    topics = spark.createDataFrame([("ethereum", "eth_raw_transactions"), ("base", "base_raw_transactions")],
                                   "chain string, topic string")
    out = produce_chain_messages(head_rows, responses, topics).collect()
    # two fetches of the announced ethereum block (3 txs each) and the base block (1 tx)
    assert len(out) == 7
    assert {r.topic for r in out if r.chain == "base"} == {"base_raw_transactions"}
    assert all((r.message_key is None) == (r.tx_hash in (None, "")) for r in out)


def test_fetch_splits_match_sql_on_failures(spark, responses, scratch):
    import duckdb

    from tests.helpers import norm
    path = f"{scratch}/block_responses.parquet"
    responses.write.parquet(path)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW block_responses AS SELECT * FROM read_parquet('{path}/*.parquet')")
    stored = spark.read.parquet(path)
    for plan, sql in [(blocks.drop_missing_blocks(stored), blocks.DROP_MISSING_BLOCKS_SQL),
                      (blocks.block_tx_counts(stored), blocks.BLOCK_TX_COUNTS_SQL)]:
        got = sorted((tuple(norm(v) for v in r) for r in plan.collect()), key=str)
        expected = sorted((tuple(norm(v) for v in r) for r in con.sql(sql).fetchall()), key=str)
        assert got == expected


def test_head_and_fetch_reports_match_sql(spark, head_rows, responses, scratch):
    import duckdb

    from tests.helpers import norm
    heads_path, responses_path = f"{scratch}/chain_heads.parquet", f"{scratch}/block_responses.parquet"
    head_rows.write.parquet(heads_path)
    responses.write.parquet(responses_path)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW chain_heads AS SELECT * FROM read_parquet('{heads_path}/*.parquet')")
    con.execute(f"CREATE VIEW block_responses AS SELECT * FROM read_parquet('{responses_path}/*.parquet')")
    h, r = spark.read.parquet(heads_path), spark.read.parquet(responses_path)
    for plan, sql in [(blocks.fetch_blocks(h, r), blocks.FETCH_BLOCKS_SQL),
                      (blocks.refetch_failed_blocks(h, r), blocks.REFETCH_FAILED_BLOCKS_SQL),
                      (blocks.head_fetch_coverage(h, r), blocks.HEAD_FETCH_COVERAGE_SQL)]:
        got = sorted((tuple(norm(v) for v in row) for row in plan.collect()), key=str)
        expected = sorted((tuple(norm(v) for v in row) for row in con.sql(sql).fetchall()), key=str)
        assert got == expected and got


def test_exploded_transactions_match_sql(spark, responses, scratch):
    import duckdb

    from ledgerflow.operators import normalize as norm_ops
    from tests.helpers import norm
    path = f"{scratch}/block_responses.parquet"
    responses.write.parquet(path)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW block_responses AS SELECT * FROM read_parquet('{path}/*.parquet')")
    txs = blocks.explode_transactions(spark.read.parquet(path))
    for plan, sql in [(txs, blocks.EXPLODED_TRANSACTIONS_SQL),
                      (norm_ops.normalize_addresses_of(txs), blocks.NORMALIZED_ADDRESSES_SQL),
                      (norm_ops.default_input_data_of(txs), blocks.DEFAULT_INPUT_DATA_SQL),
                      (norm_ops.stamp_provenance_of(txs, F.col("fetched_at")), blocks.PROVENANCE_SQL),
                      (norm_ops.decode_hex_quantities(txs), norm_ops.DECODED_QUANTITIES_SQL),
                      (norm_ops.normalize_transactions(txs), norm_ops.NORMALIZED_TRANSACTIONS_SQL)]:
        got = sorted((tuple(norm(v) for v in row) for row in plan.collect()), key=str)
        expected = sorted((tuple(norm(v) for v in row) for row in con.sql(sql).fetchall()), key=str)
        assert got == expected and len(got) == 7
