"""The producer as batch jobs: heads and archived block fetches become messages.

Heads select which fetched blocks are used; every transaction of a used block is
normalised, keyed by its hash and routed to its chain's topic.  The same normalised
records feed the flagship staging query and the raw-table backfill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.hexcodec import hex_to_long
from ledgerflow.operators.messages import accepted_records, encode_messages, parse_payloads
from ledgerflow.operators.normalize import NORMALIZED_CTE, RECORD_SELECT_LIST, normalize_transactions
from ledgerflow.operators.staging import dedup_transactions
from ledgerflow.schemas import RAW_COLUMN_NAMES
from ledgerflow.sources.blocks import HEAD_CLASSIFICATION_SQL, explode_transactions
from ledgerflow.sources.heads import block_heads


def normalized_from_responses(responses: DataFrame) -> DataFrame:
    """Normalised records of every transaction in every usable response, with the
    response's ``fetched_at`` (whole seconds) as the clock."""
    return normalize_transactions(explode_transactions(responses))


def seen_transactions(responses: DataFrame) -> DataFrame:
    """Distinct transactions seen in archived fetches, each at its earliest block."""
    records = normalized_from_responses(responses).filter(F.col("tx_hash").isNotNull())
    return dedup_transactions(records)


def responses_for_heads(heads: DataFrame, responses: DataFrame) -> DataFrame:
    """Responses whose (chain, requested number) some valid head announced.

    A left-semi join on the narrow head keys: a response matched by several heads is
    still used once, and response bodies never travel through the join's shuffle
    unless adaptive execution broadcasts the (small) distinct head keys instead.
    """
    keys = block_heads(heads).select("chain", "block_number").distinct()
    keyed = responses.withColumn("_requested", hex_to_long(F.col("requested"), invalid_as_zero=False))
    return keyed.join(keys.withColumnRenamed("block_number", "_requested"),
                      ["chain", "_requested"], "left_semi").drop("_requested")


def produce_chain_messages(heads: DataFrame, responses: DataFrame, chain_topics: DataFrame) -> DataFrame:
    """One message per transaction of each used response: topic, key and record."""
    records = normalized_from_responses(responses_for_heads(heads, responses))
    registry = chain_topics.select("chain", "topic")
    routed = records.join(registry, "chain")
    return routed.select(
        "topic", F.nullif(F.col("tx_hash"), F.lit("")).alias("message_key"), *RAW_COLUMN_NAMES)


def produced_messages(heads: DataFrame, responses: DataFrame, chain_topics: DataFrame) -> DataFrame:
    """The same as encoded messages: topic, key and value."""
    records = normalized_from_responses(responses_for_heads(heads, responses))
    return encode_messages(records.join(chain_topics.select("chain", "topic"), "chain"), keep=["topic"])


def records_of(messages: DataFrame) -> DataFrame:
    """Encoded messages read back as topic, key and record."""
    return parse_payloads(messages, keep=["topic", "key"]).select("topic", F.col("key").cast("string").alias("message_key"), *RAW_COLUMN_NAMES)


def block_report(attempts: DataFrame, chain_topics: DataFrame) -> DataFrame:
    """Per usable fetch: transactions found, and messages sent (none when the chain has no topic)."""
    return attempts.filter("usable").join(chain_topics.select("chain", "topic"), "chain", "left").select(
        "chain", "block_number", "fetched_at", "topic", "tx_found", F.when(F.col("topic").isNull(), 0).otherwise(F.col("tx_found")).alias("sent"))


def publish_messages(records: DataFrame, chain_topics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Encoded messages routed to their chain's topic, and the records left unsent
    (their chain has no topic)."""
    registry = chain_topics.select("chain", "topic")
    routed = records.select(*RAW_COLUMN_NAMES).join(registry, "chain", "left")
    sent = encode_messages(routed.filter(F.col("topic").isNotNull()), keep=["topic"]) \
        .select("topic", "key", "value")
    unsent = routed.filter(F.col("topic").isNull()).select(*RAW_COLUMN_NAMES)
    return sent, unsent


def publish_report(records: DataFrame, chain_topics: DataFrame) -> DataFrame:
    """Per chain: messages, and whether they were sent (the chain has a topic) or not.

    Reads only the ``chain`` column, so it costs a narrow scan, and the per-chain
    counts combine map-side.
    """
    registry = chain_topics.select("chain", "topic")
    counts = records.groupBy("chain").agg(F.count(F.lit(1)).alias("messages"))
    return counts.join(registry, "chain", "left").select(
        "chain", "topic", "messages", F.col("topic").isNotNull().alias("sent"))


def kafka_sink_options(bootstrap_servers: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for writing messages to Kafka: every replica must acknowledge."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "kafka.acks": "all"}
    options.update(extra or {})
    return options


def write_messages_by_topic(messages: DataFrame, path: str) -> None:
    """Offline sink: one folder per topic (``topic=<name>``) of key/value rows."""
    messages.hint("rebalance", F.col("topic")).write.mode("append").partitionBy("topic").parquet(path)


def backfill_raw_from_blocks(responses: DataFrame) -> DataFrame:
    """Raw-table rows from archived fetches through the live path's encode and parse:
    normalise, encode as messages, parse back, keep accepted rows.  No dedup."""
    records = normalized_from_responses(responses)
    return accepted_records(encode_messages(records))


def producer_message_parity(responses: DataFrame) -> DataFrame:
    """Per chain: normalised records from fetched blocks, how many parse back accepted,
    how many come back equal in all 12 fields (nulls equal), and how many differ.

    Each record is encoded and parsed inside one projection with the original columns
    carried alongside, so the check needs no join and no shuffle until the final count.
    """
    records = normalized_from_responses(responses)
    originals = [F.col(c).alias(f"_orig_{c}") for c in RAW_COLUMN_NAMES]
    encoded = encode_messages(records, keep=originals)
    parsed = parse_payloads(encoded, keep=[f"_orig_{c}" for c in RAW_COLUMN_NAMES])
    equal = F.lit(True)
    for c in RAW_COLUMN_NAMES:
        equal = equal & F.col(c).eqNullSafe(F.col(f"_orig_{c}"))
    return parsed.groupBy(F.col("_orig_chain").alias("chain")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(F.col("accepted") & equal).alias("round_trip_equal"),
        F.count_if(F.col("accepted") & ~equal).alias("mismatched"),
        F.count_if(~F.col("accepted")).alias("dropped"))


# The producer's outputs in SQL (DuckDB dialect), used to test the plans above.
_ORDER = """tx_hash ORDER BY block_timestamp ASC NULLS FIRST, ingested_at ASC NULLS FIRST,
    chain ASC NULLS FIRST, block_number ASC NULLS FIRST, from_address ASC NULLS FIRST,
    to_address ASC NULLS FIRST, value_eth ASC NULLS FIRST, gas_limit ASC NULLS FIRST,
    gas_price_gwei ASC NULLS FIRST, tx_fee_eth ASC NULLS FIRST, input_data ASC NULLS FIRST"""

SEEN_TRANSACTIONS_SQL = NORMALIZED_CTE + f"""
SELECT {RECORD_SELECT_LIST} FROM normalized WHERE tx_hash IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_ORDER}) = 1
"""

BACKFILLED_ROWS_SQL = NORMALIZED_CTE + f"SELECT {RECORD_SELECT_LIST} FROM normalized WHERE tx_hash IS NOT NULL"

_PRODUCED_CTE = NORMALIZED_CTE + HEAD_CLASSIFICATION_SQL + """,
announced AS (SELECT DISTINCT chain, block_number FROM classified WHERE kind = 'head'),
used AS (
  SELECT n.* FROM normalized n
  WHERE regexp_full_match(n.requested, '(0[xX])?[0-9a-fA-F]+')
    AND EXISTS (SELECT 1 FROM announced a WHERE a.chain = n.chain
                AND a.block_number = TRY_CAST('0x' || regexp_replace(n.requested, '^0[xX]', '') AS BIGINT)))
"""

PRODUCED_MESSAGES_SQL = _PRODUCED_CTE + f"""
SELECT topic, nullif(tx_hash, '') AS message_key, {RECORD_SELECT_LIST}
FROM used JOIN chain_topics USING (chain)
"""

# The staged table that the live path ends with.
LIVE_STAGED_SQL = _PRODUCED_CTE + f"""
SELECT {RECORD_SELECT_LIST} FROM used JOIN chain_topics USING (chain) WHERE tx_hash IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_ORDER}) = 1
"""

# What the round-trip report must show, in SQL: every record with a hash comes back
# accepted and equal; records without a hash are dropped.
PRODUCER_PARITY_SQL = NORMALIZED_CTE + """
SELECT chain, count(*) AS records, count(tx_hash) AS accepted, count(tx_hash) AS round_trip_equal,
       CAST(0 AS BIGINT) AS mismatched, count(*) - count(tx_hash) AS dropped
FROM normalized GROUP BY 1
"""
