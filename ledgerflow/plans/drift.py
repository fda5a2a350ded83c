"""Payload fields that the fixed schema loses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.jsontext import is_json_object
from ledgerflow.operators.messages import parse_payloads
from ledgerflow.schemas import RAW_COLUMN_NAMES

# JSON types by the name that a variant reports; every other one is a number.
KINDS = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def _kind(value: Column) -> Column:
    kinds = F.create_map(*[F.lit(x) for item in KINDS.items() for x in item])
    name = F.regexp_extract(F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "^[A-Z]+", 0)
    return F.coalesce(F.try_element_at(kinds, name), F.lit("number"))


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Per topic, top-level field and JSON type: messages that have it, how many lose its value on the way to
    the raw table, and when it was first and last seen.

    Of a key repeated within a message the last value counts.
    """
    text = F.col("value").cast("string")
    readable = messages.filter(F.coalesce(F.is_valid_utf8(text), F.lit(False)) & is_json_object(text))
    parsed = parse_payloads(readable, keep=["topic", "timestamp", "value"])
    reached = F.filter(F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in RAW_COLUMN_NAMES]), lambda c: c.isNotNull())
    entries = F.map_entries(F.from_json(text, "map<string, variant>"))
    # The one-element ``inline`` keeps the optimizer from copying the parse into each use of its entries.
    fields = (parsed.select(F.inline(F.array(F.struct("topic", "timestamp", reached.alias("reached"), entries.alias("entries")))))
              .select("topic", "timestamp", "reached", F.filter("entries", lambda e, i: ~F.exists(
                  F.slice("entries", i + 2, F.size("entries")), lambda later: later["key"] == e["key"])).alias("entries"))
              .select("topic", "timestamp", "reached", F.inline("entries").alias("field", "found")))
    kind = _kind(F.col("found"))
    return (fields.select("topic", "timestamp", "field", kind.alias("kind"), F.array_contains("reached", F.col("field")).alias("kept"))
            .groupBy("topic", "field", "kind").agg(
                F.count("*").alias("messages"), F.count_if((F.col("kind") != "null") & ~F.col("kept")).alias("lost"),
                F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
