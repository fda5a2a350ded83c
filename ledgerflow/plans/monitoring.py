"""Freshness, delivery and consistency reports over the raw table, the staging model
and the message log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.records import utc_hour
from ledgerflow.operators.messages import PARSED_MESSAGES_CTE, parse_messages
from ledgerflow.operators.ranking import prefix_sums_within_groups
from ledgerflow.operators.staging import dedup_transactions
from ledgerflow.operators.staging import STAGED_TRANSACTIONS_CTE as _STAGED

# Blocks per bucket when ordering block numbers: each bucket is sorted on its own, so
# no task ever holds more than this many block numbers of one chain.
GAP_BUCKET_BLOCKS = 1 << 20


def delay_seconds(ingested: Column, block: Column) -> Column:
    """ingested minus block time in seconds, as a double (may be negative)."""
    return (F.unix_micros(ingested) - F.unix_micros(block)) / 1e6


def _fresh(df: DataFrame) -> DataFrame:
    """Rows with an ingestion time and a block time after 1970-01-01."""
    return df.filter(F.col("ingested_at").isNotNull() & (F.unix_micros(F.col("block_timestamp")) > 0))


def ingest_latency_stats(staged: DataFrame, late_after_s: float = 300.0) -> DataFrame:
    """Per chain and UTC hour of block time: exact delay statistics and late rows."""
    rows = _fresh(staged).select(
        "chain", utc_hour(F.col("block_timestamp")).alias("hour"),
        delay_seconds(F.col("ingested_at"), F.col("block_timestamp")).alias("delay"))
    return rows.groupBy("chain", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
        F.avg("delay").alias("avg_delay"),
        F.count_if(F.col("delay") > late_after_s).alias("late"))


def late_arrivals(staged: DataFrame, threshold_s: int = 600) -> DataFrame:
    """Staged transactions ingested more than ``threshold_s`` seconds after their block."""
    micros = F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("block_timestamp"))
    return _fresh(staged).filter(micros > threshold_s * 1_000_000).select(
        "chain", "tx_hash", "block_number", "block_timestamp", "ingested_at",
        (F.unix_seconds(F.col("ingested_at")) - F.unix_seconds(F.col("block_timestamp")))
        .cast("bigint").alias("delay_s"))


def reorg_conflicts(raw: DataFrame) -> DataFrame:
    """(chain, hash) pairs recorded in at least two distinct blocks."""
    return (raw.filter(F.col("block_number").isNotNull())
            .groupBy("chain", "tx_hash")
            .agg(F.count_distinct("block_number").alias("blocks"),
                 F.min("block_number").alias("first_block"),
                 F.max("block_number").alias("last_block"),
                 F.count(F.lit(1)).alias("copies"))
            .filter(F.col("blocks") >= 2))


def cross_chain_hash_collisions(raw: DataFrame) -> DataFrame:
    """Hashes seen on more than one chain, with the chain the staging model keeps.

    Colliding hashes are found on the narrow (hash, chain) columns; only their rows go
    through the staging rule, via a semi-join that adaptive execution broadcasts when
    the colliding set is small.
    """
    stats = (raw.groupBy("tx_hash")
             .agg(F.array_sort(F.collect_set("chain")).alias("chains"), F.count(F.lit(1)).alias("rows"))
             .filter(F.size("chains") >= 2))
    kept = dedup_transactions(raw.join(stats.select("tx_hash"), "tx_hash", "left_semi")) \
        .select("tx_hash", F.col("chain").alias("kept_chain"))
    return stats.join(kept, "tx_hash").select("tx_hash", "chains", "kept_chain", "rows")


def block_gaps(raw: DataFrame, bucket_blocks: int = GAP_BUCKET_BLOCKS) -> DataFrame:
    """Runs of missing block numbers per chain among the recorded blocks (> 0).

    Consecutive numbers are paired inside fixed-size buckets of the number line, and
    bucket edges are paired through a small per-bucket summary, so ordering never
    needs a whole chain in one task.
    """
    blocks = (raw.filter(F.col("block_number") > 0).select("chain", "block_number").distinct()
              .withColumn("bucket", F.floor(F.col("block_number") / bucket_blocks)))
    inner = blocks.select(
        "chain",
        F.lag("block_number").over(Window.partitionBy("chain", "bucket").orderBy("block_number")).alias("a"),
        F.col("block_number").alias("b"))
    edges = blocks.groupBy("chain", "bucket").agg(F.min("block_number").alias("lo"),
                                                  F.max("block_number").alias("hi"))
    across = edges.select(
        "chain",
        F.lag("hi").over(Window.partitionBy("chain").orderBy("bucket")).alias("a"),
        F.col("lo").alias("b"))
    pairs = inner.unionByName(across).filter(F.col("a").isNotNull() & (F.col("b") > F.col("a") + 1))
    return pairs.select("chain", (F.col("a") + 1).alias("gap_start"), (F.col("b") - 1).alias("gap_end"),
                        (F.col("b") - F.col("a") - 1).alias("missing"))


def exact_percentiles(df: DataFrame, keys: list[str], value: str,
                      percents: dict[str, int]) -> DataFrame:
    """Exact discrete percentiles per group: for percent P, the smallest value v such
    that at least P% of the group's values are <= v.

    Values are first counted per (group, value), so the work is the number of distinct
    values, not rows; running counts are range-partitioned prefix sums, so a group with
    most of the distinct values still spreads over many tasks; the rank threshold
    ceil(n * P / 100) is exact.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    running = prefix_sums_within_groups(counted, keys, [F.col(value).asc()], "_c", "_cum")
    totals = counted.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    ranked = running.join(totals, keys)
    aggs = [F.first("_n").cast("bigint").alias("n")]
    for name, pct in percents.items():
        threshold = F.ceil(F.col("_n") * pct / 100)
        aggs.append(F.min(F.when(F.col("_cum") >= threshold, F.col(value))).alias(name))
    return ranked.groupBy(*keys).agg(*aggs)


def gas_price_percentiles(staged: DataFrame) -> DataFrame:
    """Exact p50/p90/p99 gas price per chain and UTC hour of block time."""
    rows = staged.filter(F.col("block_timestamp").isNotNull() & F.col("gas_price_gwei").isNotNull()) \
        .select("chain", utc_hour(F.col("block_timestamp")).alias("hour"), "gas_price_gwei")
    return exact_percentiles(rows, ["chain", "hour"], "gas_price_gwei", {"p50": 50, "p90": 90, "p99": 99})


def duplicate_delivery_report(messages: DataFrame) -> DataFrame:
    """Per topic and UTC hour of append time: messages, copies of an earlier message
    (same topic, key and value) and first appearances.

    First appearances come from one grouping by payload (keyed by a SHA-256 digest of
    the value, so the shuffle carries 32 bytes instead of the payload); copies are the
    hour's messages minus its first appearances.  No window or join ever holds a whole
    group of copies.
    """
    live = messages.filter(F.col("value").isNotNull())
    per_hour = live.groupBy("topic", utc_hour(F.col("timestamp")).alias("hour")) \
        .agg(F.count(F.lit(1)).alias("messages"))
    # Only the hour of a payload's first appearance matters, so the earliest append time
    # suffices (a plain minimum, which keeps the aggregation hash-based).
    firsts = (live.groupBy("topic", "key", F.sha2(F.col("value"), 256).alias("_digest"))
              .agg(F.min("timestamp").alias("_first"))
              .groupBy("topic", utc_hour(F.col("_first")).alias("hour"))
              .agg(F.count(F.lit(1)).alias("distinct_payloads")))
    joined = per_hour.join(firsts, ["topic", "hour"], "left")
    distinct = F.coalesce(F.col("distinct_payloads"), F.lit(0)).cast("bigint")
    return joined.select("topic", "hour", "messages", (F.col("messages") - distinct).alias("copies"),
                         distinct.alias("distinct_payloads"))


def message_topic_mismatch(messages: DataFrame, chain_topics: DataFrame) -> DataFrame:
    """Accepted messages whose payload chain differs (exact text) from the chain owning
    their topic, or whose topic the registry does not list."""
    accepted = parse_messages(messages).filter("accepted") \
        .select("topic", "partition", "offset", F.col("chain").alias("payload_chain"))
    registry = chain_topics.select("topic", F.col("chain").alias("topic_chain"))
    joined = accepted.join(registry, "topic", "left")
    return joined.filter(~F.col("topic_chain").eqNullSafe(F.col("payload_chain"))).select(
        "topic", "partition", "offset", "topic_chain", "payload_chain")


# ---------------------------------------------------------------- the same reports in SQL
# DuckDB SQL over the landed tables, used to test the plans above.

INGEST_LATENCY_STATS_SQL = _STAGED + """
SELECT chain, to_timestamp(floor(epoch(block_timestamp) / 3600) * 3600) AS hour, count(*) AS n,
       min(delay) AS min_delay, max(delay) AS max_delay, avg(delay) AS avg_delay,
       count(*) FILTER (WHERE delay > 300) AS late
FROM (SELECT *, (epoch_us(ingested_at) - epoch_us(block_timestamp)) / 1e6 AS delay FROM staged
      WHERE ingested_at IS NOT NULL AND epoch_us(block_timestamp) > 0)
GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = _STAGED + """
SELECT chain, tx_hash, block_number, block_timestamp, ingested_at,
       CAST(floor(epoch_us(ingested_at) / 1e6) - floor(epoch_us(block_timestamp) / 1e6) AS BIGINT) AS delay_s
FROM staged
WHERE ingested_at IS NOT NULL AND epoch_us(block_timestamp) > 0
  AND epoch_us(ingested_at) - epoch_us(block_timestamp) > 600 * 1000000
"""

REORG_CONFLICTS_SQL = """
SELECT chain, tx_hash, count(DISTINCT block_number) AS blocks, min(block_number) AS first_block,
       max(block_number) AS last_block, count(*) AS copies
FROM raw_transactions WHERE block_number IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT block_number) >= 2
"""

CROSS_CHAIN_HASH_COLLISIONS_SQL = _STAGED + """,
hashes AS (
  SELECT tx_hash, list_sort(list(DISTINCT chain)) AS chains, count(*) AS rows
  FROM raw_transactions GROUP BY 1 HAVING count(DISTINCT chain) >= 2)
SELECT h.tx_hash, h.chains, s.chain AS kept_chain, h.rows
FROM hashes h JOIN staged s ON s.tx_hash = h.tx_hash
"""

BLOCK_GAPS_SQL = """
WITH blocks AS (
  SELECT DISTINCT chain, block_number FROM raw_transactions WHERE block_number > 0),
pairs AS (
  SELECT chain, lag(block_number) OVER (PARTITION BY chain ORDER BY block_number) AS a, block_number AS b
  FROM blocks)
SELECT chain, a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS missing
FROM pairs WHERE a IS NOT NULL AND b > a + 1
"""

GAS_PRICE_PERCENTILES_SQL = _STAGED + """,
v AS (
  SELECT chain, to_timestamp(floor(epoch(block_timestamp) / 3600) * 3600) AS hour, gas_price_gwei AS g
  FROM staged WHERE block_timestamp IS NOT NULL AND gas_price_gwei IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY chain, hour ORDER BY g) AS rn,
         count(*) OVER (PARTITION BY chain, hour) AS n
  FROM v)
SELECT chain, hour, max(n) AS n,
       min(g) FILTER (WHERE rn >= (n * 50 + 99) // 100) AS p50,
       min(g) FILTER (WHERE rn >= (n * 90 + 99) // 100) AS p90,
       min(g) FILTER (WHERE rn >= (n * 99 + 99) // 100) AS p99
FROM r GROUP BY 1, 2
"""

DUPLICATE_DELIVERY_SQL = """
WITH m AS (
  SELECT topic, to_timestamp(floor(epoch(timestamp) / 3600) * 3600) AS hour,
         row_number() OVER (PARTITION BY topic, key, value ORDER BY timestamp, partition, "offset") AS rn
  FROM topic_messages WHERE value IS NOT NULL)
SELECT topic, hour, count(*) AS messages, count(*) FILTER (WHERE rn > 1) AS copies,
       count(*) FILTER (WHERE rn = 1) AS distinct_payloads
FROM m GROUP BY 1, 2
"""

MESSAGE_TOPIC_MISMATCH_SQL = PARSED_MESSAGES_CTE + """
SELECT p.topic, p.partition, p."offset", t.chain AS topic_chain, p.chain AS payload_chain
FROM parsed p LEFT JOIN chain_topics t ON t.topic = p.topic
WHERE p.accepted AND (t.chain IS NULL OR t.chain <> p.chain)
"""
