"""Normalised amounts of every landed block transaction against a brute-force Python
version of the rule: exact integer, the double nearest the exact quotient, rounded
half away from zero.  Only decimal ties (which may round either way) may differ."""

import datetime as dt
import json
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from ledgerflow.plans.producer import normalized_from_responses
from ledgerflow.sources.tables import read_table

VALID = re.compile(r"\A(?:0[xX])?[0-9a-fA-F]+\Z")


def decode(text):
    return int(re.sub(r"^0[xX]", "", text), 16) if isinstance(text, str) and VALID.match(text) else 0


def rounded(numerator, denominator, places):
    nearest = float(Fraction(numerator, denominator))
    return float(Decimal(nearest).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def near_tie(numerator, denominator, places):
    scaled = Fraction(numerator, denominator) * 10 ** places
    return abs(scaled - int(scaled) - Fraction(1, 2)) < Fraction(1, 10 ** 6)


def brute_force(folder):
    rows, ties = Counter(), set()
    for row in pq.read_table(f"{folder}/block_responses.parquet").to_pylist():
        try:
            result = json.loads(row["body"])["result"] if row["body"] else None
        except (ValueError, TypeError, KeyError):
            result = None
        if not isinstance(result, dict):
            continue
        second = row["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        for tx in result.get("transactions") or []:
            value, price = decode(tx.get("value")), decode(tx.get("gasPrice"))
            key = (row["chain"], tx.get("hash"), second)
            rows[key + (rounded(value, 10 ** 18, 10), rounded(price, 10 ** 9, 4),
                        rounded(price * 21000, 10 ** 18, 10))] += 1
            if near_tie(value, 10 ** 18, 10) or near_tie(price, 10 ** 9, 4) or near_tie(price * 21000, 10 ** 18, 10):
                ties.add(key)
    return rows, ties


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_amounts_match_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected, ties = brute_force(folder)
    got = Counter((r.chain, r.tx_hash, r.ingested_at, r.value_eth, r.gas_price_gwei, r.tx_fee_eth)
                  for r in normalized_from_responses(read_table(spark, folder, "block_responses")).collect())
    assert sum(got.values()) == sum(expected.values())
    differing = (got - expected) + (expected - got)
    assert all(k[:3] in ties for k in differing)
