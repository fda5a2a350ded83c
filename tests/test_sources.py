"""Source and sink option building, and live fetching through an injected transport.

Bodies, hashes and endpoints below are made up for the test; no server is started.
"""

import datetime as dt
import json

from ledgerflow.plans.producer import kafka_sink_options, normalized_from_responses
from ledgerflow.sources.blocks import attempts
from ledgerflow.sources.rpc import block_request, fetch_live_blocks
from ledgerflow.sources.topics import kafka_source_options


def fake_transport(chain, block_hex):
    if block_hex.endswith("f"):
        return None, None
    if block_hex.endswith("e"):
        return 503, "unavailable"
    tx = {"hash": f"0x{chain[:1]}{block_hex[2:]}", "blockNumber": block_hex, "from": "0xA",
          "to": "0xB", "value": "0x1", "gas": "0x5208", "gasPrice": "0x1", "input": "0x"}
    return 200, json.dumps({"jsonrpc": "2.0", "id": 1,
                            "result": {"number": block_hex, "timestamp": "0x65920080", "transactions": [tx]}})


def test_live_fetch_feeds_the_normal_path(spark):
    heads = spark.createDataFrame([("base", "0x10"), ("base", "0x1f"), ("ethereum", "0x2e"), ("ethereum", "0x10")],
                                  "chain string, block_hex string")
    responses = fetch_live_blocks(heads, fake_transport, partitions=3).collect()
    assert len(responses) == 4
    df = spark.createDataFrame(responses, "chain string, requested string, fetched_at timestamp, "
                                          "http_status int, body string")
    errors = {(r.chain, r.requested): r.error for r in attempts(df).collect()}
    assert errors == {("base", "0x10"): None, ("base", "0x1f"): "timeout",
                      ("ethereum", "0x2e"): "http", ("ethereum", "0x10"): None}
    records = normalized_from_responses(df).collect()
    assert sorted(r.tx_hash for r in records) == ["0xb10", "0xe10"]
    assert all(r.block_timestamp == dt.datetime(2024, 1, 1) for r in records)


def test_block_request_asks_for_full_transactions():
    assert json.loads(block_request("0x10"))["params"] == ["0x10", True]


def test_kafka_options():
    options = kafka_source_options(["eth_raw_transactions", "base_raw_transactions"], "broker:9092")
    assert options["subscribe"] == "base_raw_transactions,eth_raw_transactions"
    assert options["startingOffsets"] == "latest" and options["failOnDataLoss"] == "false"
    assert kafka_source_options(["t"], "b", starting_offsets="earliest")["startingOffsets"] == "earliest"
    assert kafka_sink_options("broker:9092")["kafka.acks"] == "all"


def test_publish_report_counts_unsent_chains(spark):
    from ledgerflow.plans.producer import publish_messages, publish_report
    from ledgerflow.schemas import RAW_SCHEMA
    rows = [("base", "0x1") + (None,) * 10, ("base", "0x2") + (None,) * 10, ("solana", "0x3") + (None,) * 10]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    registry = spark.createDataFrame([("base", "base_raw_transactions")], "chain string, topic string")
    report = sorted(tuple(r) for r in publish_report(raw, registry).collect())
    assert report == [("base", "base_raw_transactions", 2, True), ("solana", None, 1, False)]
    sent, unsent = publish_messages(raw, registry)
    assert sent.count() == 2 and unsent.count() == 1


def test_published_messages_read_back_to_raw_rows(spark, odd):
    from pyspark.sql import functions as F

    from ledgerflow import jobs
    from ledgerflow.operators.messages import parse_payloads
    from ledgerflow.schemas import RAW_COLUMN_NAMES
    from ledgerflow.sources.tables import read_table, scan_raw_transactions
    published = jobs.publish_messages(spark, odd)
    raw = scan_raw_transactions(spark, odd)
    registry = read_table(spark, odd, "chain_topics").select("chain", F.col("topic").alias("expected_topic"))
    back = parse_payloads(published, keep=["topic"])
    assert back.select(*RAW_COLUMN_NAMES).exceptAll(raw).count() == 0
    assert raw.join(registry, "chain", "left_semi").exceptAll(back.select(*RAW_COLUMN_NAMES)).count() == 0
    wrong = back.join(registry, "chain").filter(F.col("topic") != F.col("expected_topic"))
    assert wrong.count() == 0
