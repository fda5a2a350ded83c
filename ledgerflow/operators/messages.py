"""Keyed JSON messages: encoding records and parsing payloads back.

A message's key is the UTF-8 transaction hash (null when the hash is null or empty)
and its value the record as a UTF-8 JSON object with nulls written out.  Parsing reads
the 12 fields by exact name under a fixed schema: a missing, null or mistyped field
nulls only itself.  A message is accepted when its value is valid UTF-8 JSON with
``chain`` and ``tx_hash`` that are JSON strings; everything else is rejected with a
reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.jsontext import is_json_object, is_json_value, parse_object
from ledgerflow.functions.records import epoch_to_timestamp, timestamp_to_epoch
from ledgerflow.schemas import PAYLOAD_PARSE_SCHEMA, PAYLOAD_TEXT_FIELDS, RAW_COLUMN_NAMES

TRACE_COLUMNS = ["topic", "partition", "offset"]

# Reasons a message is not accepted, in the order they are tested.
DROP_REASONS = ["null_value", "not_json", "not_object", "missing_tx_hash", "missing_chain"]


def payload_columns(records: DataFrame) -> list:
    """The record's columns with both times turned back into epoch seconds."""
    return [timestamp_to_epoch(F.col(c)).alias(c) if c in ("block_timestamp", "ingested_at")
            else F.col(c) for c in RAW_COLUMN_NAMES]


def encode_messages(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records as ``key``/``value`` byte columns, plus any ``keep`` columns."""
    value = F.to_json(F.struct(*payload_columns(records)), {"ignoreNullFields": "false"})
    key = F.nullif(F.col("tx_hash"), F.lit(""))
    return records.select(
        key.cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        *(keep or []))


def parse_payloads(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse each message value under the fixed schema.

    Output: ``keep`` columns, the 12 record columns (times as timestamps) and
    ``accepted``.  The JSON is parsed once: wrapping the parsed struct in a one-element
    ``inline`` stops the optimizer from copying the parse into each later filter.
    """
    keep = keep or []
    text = F.col("value").cast("string")
    parsed = messages.select(F.inline(F.array(F.struct(
        *[F.col(c) for c in keep],
        parse_object(text, PAYLOAD_PARSE_SCHEMA).alias("_p"),
        F.coalesce(F.is_valid_utf8(text), F.lit(False)).alias("_utf8")))))
    fields = {}
    for name in RAW_COLUMN_NAMES:
        c = F.col(f"_p.{name}")
        if name in PAYLOAD_TEXT_FIELDS:
            # Only a JSON string is text; null, a number, an object or an array is not.
            c = F.when(F.schema_of_variant(c) == "STRING", F.variant_get(c, "$", "string"))
        # A value that is not valid UTF-8 is unparseable: all of its fields are null.
        c = F.when(F.col("_utf8"), c)
        fields[name] = epoch_to_timestamp(c) if name in ("block_timestamp", "ingested_at") else c
    accepted = fields["chain"].isNotNull() & fields["tx_hash"].isNotNull()
    return parsed.select(*keep, *[c.alias(n) for n, c in fields.items()], accepted.alias("accepted"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Every message, repeats kept, as typed columns with its trace and ``accepted``."""
    return parse_payloads(messages, keep=TRACE_COLUMNS)


def accepted_records(messages: DataFrame) -> DataFrame:
    """The rows the raw table receives: accepted messages, 12 columns."""
    return parse_payloads(messages).filter("accepted").select(*RAW_COLUMN_NAMES)


def drop_reason():
    """Reason a parsed message is rejected (null when accepted); needs ``value``."""
    text = F.col("value").cast("string")
    return (F.when(F.col("accepted"), F.lit(None).cast("string"))
            .when(F.col("value").isNull(), F.lit("null_value"))
            .when(~F.coalesce(F.is_valid_utf8(text), F.lit(False)) | ~is_json_value(text), F.lit("not_json"))
            .when(~is_json_object(text), F.lit("not_object"))
            .when(F.col("tx_hash").isNull(), F.lit("missing_tx_hash"))
            .otherwise(F.lit("missing_chain")))


def parse_with_reasons(messages: DataFrame) -> DataFrame:
    """Parsed messages keeping ``value`` and the drop reason.  The extra validity checks
    run only for rejected rows (CASE WHEN evaluates lazily)."""
    parsed = parse_payloads(messages, keep=TRACE_COLUMNS + ["value"])
    return parsed.withColumn("reason", drop_reason())


def rejected_text():
    """The payload of a message with a ``reason``, as valid UTF-8; null for others.  Needs ``value``."""
    return F.when(F.col("reason").isNotNull(), F.make_valid_utf8(F.col("value").cast("string")))


def drop_malformed(messages: DataFrame) -> DataFrame:
    """Messages parsing rejects, each with its reason and the value as UTF-8 text."""
    return parse_with_reasons(messages).filter(~F.col("accepted")).select(
        *TRACE_COLUMNS, "reason",
        F.make_valid_utf8(F.col("value").cast("string")).alias("raw_value"))


def payload_epochs(messages: DataFrame) -> DataFrame:
    """For each message whose value is a JSON object: the payload's epoch-second block
    and ingestion times and the timestamps they become (null when missing, mistyped
    or out of range)."""
    text = F.col("value").cast("string")
    parseable = F.coalesce(F.is_valid_utf8(text), F.lit(False)) & is_json_object(text)
    parsed = messages.filter(parseable).select(
        *TRACE_COLUMNS, F.from_json(text, "block_timestamp bigint, ingested_at bigint").alias("_p"))
    return parsed.select(
        *TRACE_COLUMNS,
        F.col("_p.block_timestamp").alias("block_timestamp_s"),
        F.col("_p.ingested_at").alias("ingested_at_s"),
        epoch_to_timestamp(F.col("_p.block_timestamp")).alias("block_timestamp"),
        epoch_to_timestamp(F.col("_p.ingested_at")).alias("ingested_at"))


# The same in SQL (DuckDB dialect), used to test ``payload_epochs``: integral JSON
# numbers within bigint, turned into timestamps of the years 1 to 9999.
PAYLOAD_EPOCHS_SQL = """
WITH text AS (
  SELECT topic, partition, "offset", TRY(decode(value)) AS v FROM topic_messages),
objects AS (
  SELECT topic, partition, "offset", CAST(v AS JSON) AS j
  FROM text WHERE json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT'),
fields AS (
  SELECT topic, partition, "offset",
         CASE WHEN json_type(j, '$.block_timestamp') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.block_timestamp') AS BIGINT) END AS block_timestamp_s,
         CASE WHEN json_type(j, '$.ingested_at') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.ingested_at') AS BIGINT) END AS ingested_at_s
  FROM objects)
SELECT topic, partition, "offset", block_timestamp_s, ingested_at_s,
       CASE WHEN block_timestamp_s BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(block_timestamp_s * 1000000) END AS block_timestamp,
       CASE WHEN ingested_at_s BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(ingested_at_s * 1000000) END AS ingested_at
FROM fields
"""

# Every message parsed under the fixed schema, in SQL (DuckDB dialect), used to test
# ``parse_messages``: text fields are JSON strings, bigint fields integral numbers within
# range, double fields any number, times epoch seconds within the timestamp range; a
# message is accepted when it is a UTF-8 JSON object with string chain and tx_hash.
PARSED_MESSAGES_CTE = """
WITH text AS (
  SELECT topic, partition, "offset", TRY(decode(value)) AS v FROM topic_messages),
objects AS (
  SELECT topic, partition, "offset",
         CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT'
              THEN CAST(v AS JSON) END AS j
  FROM text),
typed AS (
  SELECT topic, partition, "offset",
         CASE WHEN json_type(j, '$.chain') = 'VARCHAR' THEN json_extract_string(j, '$.chain') END AS chain,
         CASE WHEN json_type(j, '$.tx_hash') = 'VARCHAR' THEN json_extract_string(j, '$.tx_hash') END AS tx_hash,
         CASE WHEN json_type(j, '$.block_number') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.block_number') AS BIGINT) END AS block_number,
         CASE WHEN json_type(j, '$.block_timestamp') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.block_timestamp') AS BIGINT) END AS block_s,
         CASE WHEN json_type(j, '$.from_address') = 'VARCHAR' THEN json_extract_string(j, '$.from_address') END AS from_address,
         CASE WHEN json_type(j, '$.to_address') = 'VARCHAR' THEN json_extract_string(j, '$.to_address') END AS to_address,
         CASE WHEN json_type(j, '$.value_eth') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
              THEN CAST(json_extract_string(j, '$.value_eth') AS DOUBLE) END AS value_eth,
         CASE WHEN json_type(j, '$.gas_limit') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.gas_limit') AS BIGINT) END AS gas_limit,
         CASE WHEN json_type(j, '$.gas_price_gwei') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
              THEN CAST(json_extract_string(j, '$.gas_price_gwei') AS DOUBLE) END AS gas_price_gwei,
         CASE WHEN json_type(j, '$.tx_fee_eth') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
              THEN CAST(json_extract_string(j, '$.tx_fee_eth') AS DOUBLE) END AS tx_fee_eth,
         CASE WHEN json_type(j, '$.input_data') = 'VARCHAR' THEN json_extract_string(j, '$.input_data') END AS input_data,
         CASE WHEN json_type(j, '$.ingested_at') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.ingested_at') AS BIGINT) END AS ingested_s
  FROM objects),
parsed AS (
  SELECT topic, partition, "offset", chain, tx_hash, block_number,
         CASE WHEN block_s BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(block_s * 1000000) END
           AS block_timestamp,
         from_address, to_address, value_eth, gas_limit, gas_price_gwei, tx_fee_eth, input_data,
         CASE WHEN ingested_s BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(ingested_s * 1000000) END
           AS ingested_at,
         chain IS NOT NULL AND tx_hash IS NOT NULL AS accepted
  FROM typed)
"""

PARSED_MESSAGES_SQL = PARSED_MESSAGES_CTE + """
SELECT * FROM parsed
"""

ACCEPTED_RECORDS_SQL = PARSED_MESSAGES_CTE + """
SELECT chain, tx_hash, block_number, block_timestamp, from_address, to_address, value_eth,
       gas_limit, gas_price_gwei, tx_fee_eth, input_data, ingested_at
FROM parsed WHERE accepted
"""
