"""Routing messages to the raw table or to a quarantine, each message to exactly one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.messages import PARSED_MESSAGES_CTE, TRACE_COLUMNS, parse_with_reasons
from ledgerflow.schemas import RAW_COLUMN_NAMES

# Reasons an accepted message still cannot become a raw-table row.
CONTRACT_REASONS = [("block_number", "null_block_number"), ("block_timestamp", "null_block_timestamp")]


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message with its 12 parsed columns, ``value`` and a quarantine ``reason``
    (null when the row is valid for the raw table)."""
    parsed = parse_with_reasons(messages)
    # Built from the last reason backwards so that the first one that applies wins.
    contract = F.lit(None).cast("string")
    for column, why in reversed(CONTRACT_REASONS):
        contract = F.when(F.col(column).isNull(), F.lit(why)).otherwise(contract)
    final = F.when(F.col("accepted"), contract).otherwise(F.col("reason"))
    return parsed.withColumn("reason", final)


def route_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows for the raw table, quarantined messages with reason and raw payload)."""
    classified = classify_messages(messages)
    valid = classified.filter(F.col("reason").isNull()).select(*RAW_COLUMN_NAMES)
    quarantined = classified.filter(F.col("reason").isNotNull()).select(
        *TRACE_COLUMNS, "reason", F.make_valid_utf8(F.col("value").cast("string")).alias("raw_value"))
    return valid, quarantined


# Quarantined messages in SQL (DuckDB dialect), used to test ``route_messages``: the
# first reason that applies, from the message bytes up to the table's required columns.
QUARANTINED_MESSAGES_SQL = PARSED_MESSAGES_CTE + """
SELECT p.topic, p.partition, p."offset",
       CASE WHEN m.value IS NULL THEN 'null_value'
            WHEN t.v IS NULL OR NOT json_valid(t.v) THEN 'not_json'
            WHEN o.j IS NULL THEN 'not_object'
            WHEN p.tx_hash IS NULL THEN 'missing_tx_hash'
            WHEN p.chain IS NULL THEN 'missing_chain'
            WHEN p.block_number IS NULL THEN 'null_block_number'
            ELSE 'null_block_timestamp' END AS reason
FROM parsed p
JOIN topic_messages m USING (topic, partition, "offset")
JOIN text t USING (topic, partition, "offset")
JOIN objects o USING (topic, partition, "offset")
WHERE NOT p.accepted OR p.block_number IS NULL OR p.block_timestamp IS NULL
"""
