"""Message parsing and encoding.  Payloads below are made up for the test, some of
them deliberately broken."""

import json

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.messages import drop_malformed, encode_messages, parse_messages, parse_payloads, parse_with_reasons
from ledgerflow.operators.quarantine import route_messages
from ledgerflow.schemas import RAW_COLUMN_NAMES
from ledgerflow.sources.tables import scan_raw_transactions

GOOD = {"chain": "base", "tx_hash": "0xab", "block_number": 5, "block_timestamp": 1704067200,
        "from_address": "0x1", "to_address": "", "value_eth": 1.5, "gas_limit": 21000,
        "gas_price_gwei": 0.1, "tx_fee_eth": 0.000002, "input_data": "0x", "ingested_at": 1704067205}


def messages(spark, values):
    rows = [(None if v is None else (v if isinstance(v, bytes) else v.encode("utf-8")), "t", 0, i)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint") \
        .withColumn("key", F.lit(None).cast("binary")) \
        .withColumn("timestamp", F.current_timestamp()).withColumn("timestampType", F.lit(0))


def test_accept_and_reasons(spark):
    values = [
        json.dumps(GOOD),
        None,
        "not json",
        json.dumps(GOOD)[:40],
        "[1, 2]",
        json.dumps({k: v for k, v in GOOD.items() if k != "tx_hash"}),
        json.dumps(dict(GOOD, tx_hash=None)),
        json.dumps({("TX_HASH" if k == "tx_hash" else k): v for k, v in GOOD.items()}),
        json.dumps(dict(GOOD, chain=None)),
        json.dumps(dict(GOOD, tx_hash="")),
        json.dumps(dict(GOOD, gas_limit="1", extra="ünïcödé")),
        json.dumps(dict(GOOD, gas_limit=1.5, value_eth=2)),
        json.dumps(GOOD).replace("21000", "99999999999999999999"),
        json.dumps(dict(GOOD, block_number=None, block_timestamp=99999999999999)),
        b'{"chain":"base","tx_hash":"\xff\xfe"}',
        "",
        json.dumps(dict(GOOD, tx_hash=123)),
        json.dumps(dict(GOOD, from_address=7, input_data={"x": 1})),
        json.dumps(GOOD) + "] junk",
        json.dumps(GOOD) + "," + json.dumps(GOOD),
        json.dumps(GOOD) + '],[{"a":1}',
        json.dumps(GOOD)[:-1] + ',"_end":"x"}',
        json.dumps(GOOD) + ',{"_end":"x"}]',
        "[1]] junk",
    ]
    parsed = {r.offset: r for r in parse_messages(messages(spark, values)).collect()}
    accepted = [o for o, r in sorted(parsed.items()) if r.accepted]
    assert accepted == [0, 9, 10, 11, 12, 13, 17, 21]
    assert parsed[17].from_address is None and parsed[17].input_data is None and parsed[17].to_address == ""
    assert parsed[10].gas_limit is None and parsed[11].gas_limit is None and parsed[11].value_eth == 2.0
    assert parsed[12].gas_limit is None and parsed[12].block_number == 5
    assert parsed[13].block_timestamp is None and parsed[13].block_number is None
    assert parsed[14].chain is None and parsed[14].tx_hash is None
    reasons = {r.offset: r.reason for r in drop_malformed(messages(spark, values)).collect()}
    assert reasons == {1: "null_value", 2: "not_json", 3: "not_json", 4: "not_object",
                       5: "missing_tx_hash", 6: "missing_tx_hash", 7: "missing_tx_hash",
                       8: "missing_chain", 14: "not_json", 15: "not_json", 16: "missing_tx_hash",
                       18: "not_json", 19: "not_json", 20: "not_json", 22: "not_json", 23: "not_json"}


def test_quarantine_routes_every_message_once(spark):
    values = [json.dumps(GOOD), None, json.dumps(dict(GOOD, block_number=None)),
              json.dumps(dict(GOOD, block_timestamp=None)), json.dumps(dict(GOOD, block_number=None, block_timestamp=None))]
    valid, bad = route_messages(messages(spark, values))
    assert valid.count() == 1
    assert {r.offset: r.reason for r in bad.collect()} == {
        1: "null_value", 2: "null_block_number", 3: "null_block_timestamp", 4: "null_block_number"}


def test_encode_parse_round_trip(spark, odd):
    raw = scan_raw_transactions(spark, odd)
    encoded = encode_messages(raw, keep=RAW_COLUMN_NAMES)
    parsed = parse_payloads(encoded, keep=[f"{c}" for c in []])
    back = parsed.select(*RAW_COLUMN_NAMES)
    # keys: the hash, or null for null and empty hashes
    keys = encoded.select((F.col("key").isNull() == (F.col("tx_hash").isNull() | (F.col("tx_hash") == ""))).alias("ok"))
    assert keys.filter(~F.col("ok")).count() == 0
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_nulls_are_written_out(spark):
    raw = spark.createDataFrame([("base", "0x1") + (None,) * 10], ",".join(
        f"{c} {t}" for c, t in [("chain", "string"), ("tx_hash", "string"), ("block_number", "bigint"),
                                ("block_timestamp", "timestamp"), ("from_address", "string"),
                                ("to_address", "string"), ("value_eth", "double"), ("gas_limit", "bigint"),
                                ("gas_price_gwei", "double"), ("tx_fee_eth", "double"),
                                ("input_data", "string"), ("ingested_at", "timestamp")]))
    value = encode_messages(raw).first().value.decode("utf-8")
    assert set(json.loads(value)) == set(RAW_COLUMN_NAMES) and json.loads(value)["input_data"] is None


def test_payload_epochs_match_sql(spark, scratch):
    import duckdb

    from ledgerflow.operators.messages import PAYLOAD_EPOCHS_SQL, payload_epochs
    from tests.helpers import norm
    values = [json.dumps(GOOD), None, "not json", "[1]", json.dumps(dict(GOOD, block_timestamp=99999999999999)),
              json.dumps(dict(GOOD, block_timestamp="1704067200", ingested_at=1.5)),
              json.dumps(dict(GOOD, block_timestamp=-62135596801, ingested_at=-62135510400)),
              json.dumps(GOOD).replace("1704067205", "99999999999999999999"),
              b'{"block_timestamp": 5, "x": "\xff"}']
    path = f"{scratch}/topic_messages.parquet"
    messages(spark, values).write.parquet(path)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW topic_messages AS SELECT * FROM read_parquet('{path}/*.parquet')")
    got = sorted((tuple(norm(v) for v in r) for r in payload_epochs(spark.read.parquet(path)).collect()), key=str)
    expected = sorted((tuple(norm(v) for v in r) for r in con.sql(PAYLOAD_EPOCHS_SQL).fetchall()), key=str)
    assert got == expected and len(got) == 5


def test_parse_matches_sql_on_edge_cases(spark, scratch):
    import duckdb

    from ledgerflow.operators.messages import PARSED_MESSAGES_SQL
    from tests.helpers import norm
    values = [json.dumps(GOOD), None, "not json", json.dumps(GOOD)[:40], "[1, 2]", "",
              json.dumps({("TX_HASH" if k == "tx_hash" else k): v for k, v in GOOD.items()}),
              json.dumps(dict(GOOD, chain=None)), json.dumps(dict(GOOD, tx_hash="")),
              json.dumps(dict(GOOD, gas_limit="1", extra="ünïcödé")),
              json.dumps(dict(GOOD, gas_limit=1.5, value_eth=2, gas_price_gwei=10 ** 30)),
              json.dumps(GOOD).replace("21000", "99999999999999999999"),
              json.dumps(dict(GOOD, block_number=None, block_timestamp=99999999999999)),
              json.dumps(dict(GOOD, input_data=None, from_address="")),
              b'{"chain":"base","tx_hash":"\xff\xfe"}']
    path = f"{scratch}/topic_messages.parquet"
    messages(spark, values).write.parquet(path)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW topic_messages AS SELECT * FROM read_parquet('{path}/*.parquet')")
    got = sorted((tuple(norm(v) for v in r) for r in parse_messages(spark.read.parquet(path)).collect()), key=str)
    expected = sorted((tuple(norm(v) for v in r) for r in con.sql(PARSED_MESSAGES_SQL).fetchall()), key=str)
    assert got == expected
    from ledgerflow.operators.quarantine import QUARANTINED_MESSAGES_SQL
    routed = route_messages(spark.read.parquet(path))[1].select("topic", "partition", "offset", "reason")
    got = sorted(tuple(r) for r in routed.collect())
    expected = sorted(tuple(r) for r in con.sql(QUARANTINED_MESSAGES_SQL).fetchall())
    assert got == expected and len(got) == 9


def test_topic_mismatch_is_exact_text(spark):
    from ledgerflow.plans.monitoring import message_topic_mismatch
    values = [json.dumps(GOOD), json.dumps(dict(GOOD, chain="Base")), json.dumps(dict(GOOD, chain="ethereum")),
              json.dumps(GOOD), None]
    rows = [(v.encode("utf-8") if v else None, t, 0, i)
            for i, (v, t) in enumerate(zip(values, ["base_raw_transactions"] * 3 + ["other", "base_raw_transactions"]))]
    log = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")
    registry = spark.createDataFrame([("base", "base_raw_transactions"), ("ethereum", "eth_raw_transactions")],
                                     "chain string, topic string")
    got = sorted((r.offset, r.topic_chain, r.payload_chain) for r in message_topic_mismatch(log, registry).collect())
    assert got == [(1, "base", "Base"), (2, "base", "ethereum"), (3, None, "base")]


@pytest.mark.parametrize("text,reason", [
    ('{"tx_hash": "a", "chain": "b"} trailing', "not_json"), ('{"tx_hash": "a", "chain": "b"}{"c": 1}', "not_json"),
    ("{'tx_hash': 'a', 'chain': 'b'}", "not_json"), ('{"tx_hash": "a", "chain": "b"}, {"tx_hash": "a", "chain": "b"}', "not_json"),
    ('{"tx_hash": "a", "chain": "b", "value_eth": NaN}', "not_json"), (' {"tx_hash": "a", "chain": "b"} ', None),
    ('{"tx_hash": "a", "chain": "b", "value_eth": "NaN"}', None)])
def test_only_one_strict_json_object_is_accepted(spark, text, reason):
    df = spark.createDataFrame([(text,)], "v string").selectExpr(
        "cast(null AS binary) AS key", "cast(v AS binary) AS value", "'t' AS topic", "0 AS partition", "0L AS offset")
    row = parse_with_reasons(df).first()
    assert row["reason"] == reason and row["value_eth"] is None
