"""Schemas shared by the producer, the message log and the raw table."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the raw table, in table order, with their Spark types.
RAW_COLUMNS = [
    ("chain", T.StringType()),
    ("tx_hash", T.StringType()),
    ("block_number", T.LongType()),
    ("block_timestamp", T.TimestampType()),
    ("from_address", T.StringType()),
    ("to_address", T.StringType()),
    ("value_eth", T.DoubleType()),
    ("gas_limit", T.LongType()),
    ("gas_price_gwei", T.DoubleType()),
    ("tx_fee_eth", T.DoubleType()),
    ("input_data", T.StringType()),
    ("ingested_at", T.TimestampType()),
]
RAW_COLUMN_NAMES = [name for name, _ in RAW_COLUMNS]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])

# Columns the raw table requires to be present.
REQUIRED_COLUMNS = ["block_number", "block_timestamp"]

# The JSON payload of one message: the raw record with both times as epoch seconds.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField(n, T.LongType() if n in ("block_timestamp", "ingested_at") else t, True)
    for n, t in RAW_COLUMNS
])

# The payload as parsed: text fields are read as variants so that a JSON number or
# object in a text field can be told from a JSON string (and then read as null).
PAYLOAD_TEXT_FIELDS = [f.name for f in PAYLOAD_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
PAYLOAD_PARSE_SCHEMA = T.StructType([
    T.StructField(f.name, T.VariantType() if f.name in PAYLOAD_TEXT_FIELDS else f.dataType, True)
    for f in PAYLOAD_SCHEMA.fields
])

# Columns of the message log, as a Kafka source delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

# The part of a block-fetch response body the jobs read.  Each transaction is a map so
# that a missing key differs from a key holding JSON null.
BLOCK_BODY_SCHEMA = T.StructType([
    T.StructField("result", T.StructType([
        T.StructField("number", T.StringType(), True),
        T.StructField("hash", T.StringType(), True),
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("transactions", T.ArrayType(T.MapType(T.StringType(), T.StringType(), True)), True),
    ]), True),
    T.StructField("error", T.StringType(), True),
])

# The part of a head notification the jobs read.
HEAD_SCHEMA = T.StructType([
    T.StructField("params", T.StructType([
        T.StructField("result", T.StructType([
            T.StructField("number", T.StringType(), True),
            T.StructField("hash", T.StringType(), True),
        ]), True),
    ]), True),
])

# Raw transaction fields read from each block transaction, by JSON key.
RAW_TX_FIELDS = ["hash", "blockNumber", "from", "to", "value", "gas", "gasPrice", "input"]


def raw_schema_with(*extra: tuple[str, str]) -> T.StructType:
    """A copy of the raw table schema with extra (name, DDL type) columns appended."""
    fields = list(RAW_SCHEMA.fields)
    for name, ddl in extra:
        fields.append(T.StructField(name, T._parse_datatype_string(ddl), True))
    return T.StructType(fields)
