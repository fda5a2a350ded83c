"""Cohort reports, token transfers and the delivery audit, on made-up rows and against plain Python."""

import datetime as dt
import json
import random
from collections import defaultdict

from ledgerflow.plans import cohorts, delivery, tokens
from ledgerflow.schemas import MESSAGE_SCHEMA, RAW_SCHEMA

T0 = dt.datetime(2026, 3, 1)


def row(n, chain="base", at=T0, sender="0xa", to="0xb", data="0x"):
    return (chain, f"0x{n}", 1, at, sender, to, 1.0, 1, 1.0, 1.0, data, T0)


def invented_use(seed):
    rng = random.Random(seed)
    times = [None, dt.datetime(1970, 1, 1), *(T0 + dt.timedelta(hours=9 * k) for k in range(12))]
    return [row(n, rng.choice(["base", "ethereum", "third"]), rng.choice(times), rng.choice(["", None, *"abcdefgh"])) for n in range(90)]


def times_by_sender(rows):
    found = defaultdict(lambda: defaultdict(list))
    for chain, _, _, at, sender, *_ in rows:
        if sender and at and at > dt.datetime(1970, 1, 1):
            found[sender][chain].append(at)
    return found


def test_migration_equals_brute_force(spark):
    rows, expected = invented_use(1), defaultdict(lambda: [0, 0])
    for chains in times_by_sender(rows).values():
        for a, first in chains.items():
            for b, second in chains.items():
                if min(first) < min(second):
                    entry = expected[a, b, min(second).date()]
                    entry[0] += 1
                    entry[1] += max(first) > min(second)
    found = cohorts.chain_migration(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert {(r[0], r[1], r[2]): [r[3], r[4]] for r in found} == expected and len(found) == len(expected) > 0


def test_retention_equals_brute_force(spark):
    rows, size, active = invented_use(2), defaultdict(int), defaultdict(int)
    for chains in times_by_sender(rows).values():
        for chain, times in chains.items():
            first = min(times).date()
            size[chain, first] += 1
            for day in {t.date() for t in times}:
                active[chain, first, (day - first).days] += 1
    found = cohorts.sender_retention(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert {tuple(r) for r in found} == {(c, f, d, size[c, f], n, n / size[c, f]) for (c, f, d), n in active.items()} and found


def test_token_transfers(spark):
    def word(value):
        return f"{value:064x}"

    a, b, most = 0xAB << 152, 0x12, (1 << 256) - 1
    address = [f"0x{x:040x}" for x in (a, b)]
    given = {
        "0xa9059cbb" + word(a) + word(0): ("0xa", address[0], "0"),
        "0xA9059CBB" + word(a).upper() + word(most).upper(): ("0xa", address[0], str(most)),
        "0xa9059cbb" + word(b) + word(10 ** 30) + "ffzz": ("0xa", address[1], str(10 ** 30)),
        "0x23b872dd" + word(a) + word(b) + word(7): (address[0], address[1], "7"),
        "0xa9059cbb" + word(a) + word(1)[:-1]: None,
        "0xa9059cbb" + word(1 << 160) + word(1): None,
        "0x23b872dd" + word(a) + word(b): None,
        "0X23b872dd" + word(a) + word(b) + word(1): None,
        "\n0xa9059cbb" + word(a) + word(1): None,
        "0x12345678" + word(a) + word(1): None,
        "0x": None,
    }
    rows = [row(n, data=data) for n, data in enumerate(given)]
    rows += [row(50, data=None), row(51, to="", data=next(iter(given))), row(52, to=None, data=next(iter(given)))]
    found = tokens.token_transfers(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert {r.tx_hash: (r.sender, r.recipient, r.amount) for r in found} == {f"0x{n}": v for n, v in enumerate(given.values()) if v}
    assert {r.token for r in found} == {"0xb"}


def test_delivery_audit(spark):
    def response(number, *hashes):
        # A made-up block body.
        txs = [{"hash": h} if h is not None else {"from": "0x1"} for h in hashes]
        return ("base", hex(number), T0, 200, json.dumps({"result": {"number": hex(number), "transactions": txs}}))

    def message(n, chain, tx_hash, block):
        # A made-up payload.
        return (None, json.dumps({"chain": chain, "tx_hash": tx_hash, "block_number": block}).encode(), "t", 0, n, T0, 0)

    responses = [response(1, "0xa", "0xb", "0xB", "", None), response(1, "0xc", "0xa"), response(2), response(3, "0xd"),
                 ("base", "0x4", T0, None, None), ("base", "zz", *response(5, "0xe")[2:]), ("other", *response(1, "0xa")[1:])]
    messages = [message(0, "base", "0xa", 1), message(1, "base", "0xa", 1), message(2, "base", "0xb", 9), message(3, "base", "", None),
                message(4, "base", "0xx", 1), message(5, "base", "0xx", 1), message(6, "base", "0xy", 2), message(7, "base", None, 2)]
    found = delivery.audit_block_delivery(
        spark.createDataFrame(responses, "chain string, requested string, fetched_at timestamp, http_status int, body string"),
        spark.createDataFrame(messages, MESSAGE_SCHEMA))
    assert sorted(map(tuple, found.collect())) == [
        ("base", 1, 5, 3, ["0xB", "0xc"], 1), ("base", 2, 0, 0, [], 1), ("base", 3, 1, 0, ["0xd"], 0), ("other", 1, 1, 0, ["0xa"], 0)]
