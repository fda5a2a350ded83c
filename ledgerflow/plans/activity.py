"""Activity reports over the staging model.

Every report takes the staged DataFrame (``dedup_transactions`` of the raw table) and
aggregates with built-in functions.  Groupings combine map-side before their shuffle,
so a hot address or a chain holding most rows costs one partial row per task.
Hours and days are UTC, whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.records import utc_date, utc_hour
from ledgerflow.operators.ranking import rank_within_groups
from ledgerflow.operators.staging import STAGED_TRANSACTIONS_CTE as _STAGED


def _sum0(c: str) -> Column:
    """Sum skipping nulls, 0.0 when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def _timed(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("block_timestamp").isNotNull())


def hourly_chain_activity(staged: DataFrame) -> DataFrame:
    """Per chain and UTC hour of block time: volume, value, fees, senders, creations."""
    return (_timed(staged).withColumn("hour", utc_hour(F.col("block_timestamp")))
            .groupBy("chain", "hour")
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 _sum0("value_eth").alias("total_value_eth"),
                 _sum0("tx_fee_eth").alias("total_fee_eth"),
                 F.avg("gas_price_gwei").alias("avg_gas_price_gwei"),
                 F.count_distinct(F.nullif(F.col("from_address"), F.lit(""))).alias("distinct_senders"),
                 F.count_if(F.col("to_address") == "").alias("creations")))


def address_roles(staged: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (transaction, non-empty address it touches): ``address`` and ``role``
    ('from' or 'to'); a transaction to oneself gives both roles."""
    extra = extra or []
    roles = staged.select(*extra, "chain", F.explode(F.array(
        F.struct(F.lit("from").alias("role"), F.col("from_address").alias("address")),
        F.struct(F.lit("to").alias("role"), F.col("to_address").alias("address")))).alias("r"))
    return roles.select(*extra, "chain", "r.role", "r.address") \
        .filter(F.col("address").isNotNull() & (F.col("address") != ""))


def daily_chain_summary(staged: DataFrame) -> DataFrame:
    """Per chain and UTC day: transactions, blocks, active addresses, value, fees and
    gas-price extremes."""
    daily = _timed(staged).withColumn("day", utc_date(F.col("block_timestamp")))
    totals = daily.groupBy("chain", "day").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count_distinct("block_number").alias("blocks"),
        _sum0("value_eth").alias("total_value_eth"),
        _sum0("tx_fee_eth").alias("total_fee_eth"),
        F.min("gas_price_gwei").alias("min_gas_price_gwei"),
        F.max("gas_price_gwei").alias("max_gas_price_gwei"))
    active = (address_roles(daily, extra=["day"]).select("chain", "day", "address").distinct()
              .groupBy("chain", "day").agg(F.count(F.lit(1)).alias("active_addresses")))
    return totals.join(active, ["chain", "day"], "left").select(
        "chain", "day", "tx_count", "blocks",
        F.coalesce(F.col("active_addresses"), F.lit(0)).cast("bigint").alias("active_addresses"),
        "total_value_eth", "total_fee_eth", "min_gas_price_gwei", "max_gas_price_gwei")


def _top_by_count(staged: DataFrame, address_col: str, out_sum: str, sum_col: str, k: int) -> DataFrame:
    daily = (_timed(staged).filter(F.col(address_col) != "")
             .withColumn("day", utc_date(F.col("block_timestamp"))))
    counts = daily.groupBy("chain", "day", address_col).agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum(sum_col).alias(out_sum))
    # rank <= k over the window compiles to a partial WindowGroupLimit ahead of the
    # shuffle, so each task forwards at most k rows per chain and day.
    w = Window.partitionBy("chain", "day").orderBy(F.col("tx_count").desc(), F.col(address_col).asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("chain", "day", F.col("rank").cast("int").alias("rank"), address_col,
                    "tx_count", out_sum))


def top_receivers(staged: DataFrame, k: int = 10) -> DataFrame:
    """Per chain and UTC day, the ``k`` recipients with the most transactions."""
    return _top_by_count(staged, "to_address", "total_value_eth", "value_eth", k)


def top_senders(staged: DataFrame, k: int = 10) -> DataFrame:
    """Per chain and UTC day, the ``k`` senders with the most transactions, with fees paid."""
    return _top_by_count(staged, "from_address", "total_fee_eth", "tx_fee_eth", k)


def address_activity(staged: DataFrame) -> DataFrame:
    """Per chain and address: lifetime sent/received counts, value out/in, first and
    last block time over both roles."""
    roles = address_roles(staged, extra=["value_eth", "block_timestamp"])
    is_from = F.col("role") == "from"
    is_to = F.col("role") == "to"
    return roles.groupBy("chain", "address").agg(
        F.count_if(is_from).alias("sent"),
        F.count_if(is_to).alias("received"),
        F.coalesce(F.sum(F.when(is_from, F.col("value_eth"))), F.lit(0.0)).alias("value_out_eth"),
        F.coalesce(F.sum(F.when(is_to, F.col("value_eth"))), F.lit(0.0)).alias("value_in_eth"),
        F.min("block_timestamp").alias("first_seen"),
        F.max("block_timestamp").alias("last_seen"))


def call_selector(input_data: Column) -> Column:
    """The 4-byte selector of calldata (lower-cased '0x' + 8 hex digits), '0x' for empty
    calldata, 'other' for anything else."""
    return (F.when(input_data.rlike(r"^0[xX][0-9a-fA-F]{8}"), F.lower(F.substring(input_data, 1, 10)))
            .when(input_data == "0x", F.lit("0x"))
            .otherwise(F.lit("other")))


def method_selector_counts(staged: DataFrame) -> DataFrame:
    """Per chain, UTC day and call selector: calls and distinct callers."""
    calls = (_timed(staged).filter(F.col("to_address") != "")
             .withColumn("day", utc_date(F.col("block_timestamp")))
             .withColumn("selector", F.coalesce(call_selector(F.col("input_data")), F.lit("other"))))
    return calls.groupBy("chain", "day", "selector").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count_distinct(F.nullif(F.col("from_address"), F.lit(""))).alias("distinct_callers"))


def large_transfers(staged: DataFrame, min_eth: float = 100.0) -> DataFrame:
    """Transactions moving at least ``min_eth``, ranked within their chain by value
    (descending, then hash).  Ranking range-partitions the rows, so one chain holding
    most of them still spreads over many tasks."""
    big = staged.filter(F.col("value_eth") >= min_eth).select(
        "chain", "tx_hash", "block_number", "block_timestamp", "from_address", "to_address", "value_eth")
    order = [F.col("value_eth").desc(), F.col("tx_hash").asc()]
    return rank_within_groups(big, ["chain"], order, ["value_eth", "tx_hash"]).select(
        "chain", "tx_hash", "block_number", "block_timestamp", "from_address", "to_address",
        "value_eth", "rank")


def log10_bucket(value: Column) -> Column:
    """floor(log10(value)) read from the value's shortest decimal form; -99 for 0.

    Reading the exponent from text avoids floating error just below powers of ten.
    """
    text = F.abs(value).cast("string")
    plain_exponent = F.when(F.abs(value) >= 1, F.length(F.substring_index(text, ".", 1)) - 1) \
        .otherwise(-(F.length(F.regexp_extract(text, r"^0\.(0*)", 1)) + 1))
    return (F.when(value == 0, F.lit(-99))
            .when(F.instr(text, "E") > 0, F.substring_index(text, "E", -1).cast("int"))
            .otherwise(plain_exponent)).cast("int")


def value_histogram(staged: DataFrame) -> DataFrame:
    """Per chain, a base-10 logarithmic histogram of transfer values in ether."""
    return (staged.filter(F.col("value_eth").isNotNull())
            .withColumn("bucket", log10_bucket(F.col("value_eth")))
            .groupBy("chain", "bucket")
            .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("value_eth").alias("total_value_eth")))


def fee_by_receiver(staged: DataFrame) -> DataFrame:
    """Per chain and recipient: calls, fees spent, and the share of the chain's fees.

    The chain totals are a separate aggregate (one row per chain) joined back, rather
    than a window over the chain, which would send a whole chain to one task.  Adaptive
    execution sees the totals' measured size and broadcasts them.
    """
    calls = staged.filter(F.col("tx_fee_eth").isNotNull() & (F.col("to_address") != ""))
    per_receiver = calls.groupBy("chain", "to_address").agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum("tx_fee_eth").alias("total_fee_eth"))
    per_chain = per_receiver.groupBy("chain").agg(F.sum("total_fee_eth").alias("_chain_total"))
    return per_receiver.join(per_chain, "chain").select(
        "chain", "to_address", "tx_count", "total_fee_eth",
        F.when(F.col("_chain_total") != 0, F.col("total_fee_eth") / F.col("_chain_total")).alias("fee_share"))


def block_activity(staged: DataFrame) -> DataFrame:
    """Per staged block: earliest block time, volume, value, fees, creations, senders."""
    return (staged.filter(F.col("block_number").isNotNull())
            .groupBy("chain", "block_number")
            .agg(F.min("block_timestamp").alias("block_timestamp"),
                 F.count(F.lit(1)).alias("tx_count"),
                 _sum0("value_eth").alias("total_value_eth"),
                 _sum0("tx_fee_eth").alias("total_fee_eth"),
                 F.count_if(F.col("to_address") == "").alias("creations"),
                 F.count_distinct(F.nullif(F.col("from_address"), F.lit(""))).alias("distinct_senders")))


def contract_creations(staged: DataFrame) -> DataFrame:
    """Contract-creation transactions (empty recipient) with deployer and code size."""
    code_bytes = F.when(F.col("input_data").startswith("0x"),
                        F.floor((F.length("input_data") - 2) / 2)).cast("bigint")
    return staged.filter(F.col("to_address") == "").select(
        "chain", "tx_hash", "block_number", "block_timestamp",
        F.col("from_address").alias("deployer"), code_bytes.alias("code_bytes"), "gas_limit")


def dust_transfers(staged: DataFrame) -> DataFrame:
    """Per chain and UTC day: plain transfers (no calldata, a recipient) and how many
    of them move a value that rounds to zero ether."""
    plain = (_timed(staged).filter((F.col("input_data") == "0x") & (F.col("to_address") != ""))
             .withColumn("day", utc_date(F.col("block_timestamp"))))
    return plain.groupBy("chain", "day").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_if(F.col("value_eth") == 0.0).alias("zero_value"))


def address_first_seen_daily(staged: DataFrame) -> DataFrame:
    """Per chain and UTC day: addresses (sender or recipient, not '') whose earliest
    staged transaction falls on that day, and how many of them first appear as senders.

    One grouping per (chain, address) finds the first appearance (combined map-side, so
    a hot address costs one partial row per task); the daily counts group its output.
    """
    roles = address_roles(_timed(staged), extra=["block_timestamp"])
    # (block time, sender first) packed into one bigint, so the minimum stays a
    # hash aggregate: microseconds * 2 + 0 for a sender, + 1 for a recipient.
    packed = F.unix_micros("block_timestamp") * 2 + F.when(F.col("role") == "from", 0).otherwise(1)
    first = roles.groupBy("chain", "address").agg(F.min(packed).alias("_first"))
    first_micros = F.expr("_first div 2")
    return (first.select("chain", utc_date(F.timestamp_micros(first_micros)).alias("day"),
                         (F.pmod(F.col("_first"), F.lit(2)) == 0).alias("_as_sender"))
            .groupBy("chain", "day")
            .agg(F.count(F.lit(1)).alias("new_addresses"), F.count_if("_as_sender").alias("new_senders")))


# ---------------------------------------------------------------- the same reports in SQL
# DuckDB SQL over the landed tables, used to test the plans above.  UTC hours and days
# come from epoch arithmetic so that no session time zone takes part.

_DAILY = _STAGED + """,
daily AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(epoch(block_timestamp) / 86400) AS INTEGER) AS day
  FROM staged WHERE block_timestamp IS NOT NULL)
"""

HOURLY_CHAIN_ACTIVITY_SQL = _STAGED + """
SELECT chain, to_timestamp(floor(epoch(block_timestamp) / 3600) * 3600) AS hour,
       count(*) AS tx_count,
       coalesce(sum(value_eth), 0.0) AS total_value_eth,
       coalesce(sum(tx_fee_eth), 0.0) AS total_fee_eth,
       avg(gas_price_gwei) AS avg_gas_price_gwei,
       count(DISTINCT nullif(from_address, '')) AS distinct_senders,
       count(*) FILTER (WHERE to_address = '') AS creations
FROM staged WHERE block_timestamp IS NOT NULL
GROUP BY 1, 2
"""

DAILY_CHAIN_SUMMARY_SQL = _DAILY + """,
addresses AS (
  SELECT chain, day, from_address AS address FROM daily
  UNION ALL SELECT chain, day, to_address FROM daily),
active AS (
  SELECT chain, day, count(DISTINCT address) AS active_addresses
  FROM addresses WHERE address <> '' GROUP BY 1, 2),
totals AS (
  SELECT chain, day, count(*) AS tx_count, count(DISTINCT block_number) AS blocks,
         coalesce(sum(value_eth), 0.0) AS total_value_eth,
         coalesce(sum(tx_fee_eth), 0.0) AS total_fee_eth,
         min(gas_price_gwei) AS min_gas_price_gwei, max(gas_price_gwei) AS max_gas_price_gwei
  FROM daily GROUP BY 1, 2)
SELECT t.chain, t.day, t.tx_count, t.blocks, coalesce(a.active_addresses, 0) AS active_addresses,
       t.total_value_eth, t.total_fee_eth, t.min_gas_price_gwei, t.max_gas_price_gwei
FROM totals t LEFT JOIN active a ON a.chain = t.chain AND a.day = t.day
"""

TOP_RECEIVERS_SQL = _DAILY + """,
counts AS (
  SELECT chain, day, to_address, count(*) AS tx_count, sum(value_eth) AS total_value_eth
  FROM daily WHERE to_address <> '' GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY chain, day ORDER BY tx_count DESC, to_address ASC) AS rnk
  FROM counts)
SELECT chain, day, CAST(rnk AS INTEGER) AS rank, to_address, tx_count, total_value_eth
FROM ranked WHERE rnk <= 10
"""

TOP_SENDERS_SQL = _DAILY + """,
counts AS (
  SELECT chain, day, from_address, count(*) AS tx_count, sum(tx_fee_eth) AS total_fee_eth
  FROM daily WHERE from_address <> '' GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY chain, day ORDER BY tx_count DESC, from_address ASC) AS rnk
  FROM counts)
SELECT chain, day, CAST(rnk AS INTEGER) AS rank, from_address, tx_count, total_fee_eth
FROM ranked WHERE rnk <= 10
"""

ADDRESS_ACTIVITY_SQL = _STAGED + """,
roles AS (
  SELECT chain, from_address AS address, 1 AS s, 0 AS r, value_eth, block_timestamp
  FROM staged WHERE from_address <> ''
  UNION ALL
  SELECT chain, to_address, 0, 1, value_eth, block_timestamp FROM staged WHERE to_address <> '')
SELECT chain, address, CAST(sum(s) AS BIGINT) AS sent, CAST(sum(r) AS BIGINT) AS received,
       coalesce(sum(value_eth) FILTER (WHERE s = 1), 0.0) AS value_out_eth,
       coalesce(sum(value_eth) FILTER (WHERE r = 1), 0.0) AS value_in_eth,
       min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen
FROM roles GROUP BY 1, 2
"""

METHOD_SELECTOR_COUNTS_SQL = _DAILY + """
SELECT chain, day,
       CASE WHEN regexp_matches(input_data, '^0[xX][0-9a-fA-F]{8}') THEN lower(substr(input_data, 1, 10))
            WHEN input_data = '0x' THEN '0x' ELSE 'other' END AS selector,
       count(*) AS tx_count, count(DISTINCT nullif(from_address, '')) AS distinct_callers
FROM daily WHERE to_address <> ''
GROUP BY 1, 2, 3
"""

LARGE_TRANSFERS_SQL = _STAGED + """
SELECT chain, tx_hash, block_number, block_timestamp, from_address, to_address, value_eth,
       CAST(row_number() OVER (PARTITION BY chain ORDER BY value_eth DESC, tx_hash ASC) AS INTEGER) AS rank
FROM staged WHERE value_eth >= 100.0
"""

VALUE_HISTOGRAM_SQL = _STAGED + """
SELECT chain,
       CASE WHEN value_eth = 0 THEN -99
            ELSE CAST(split_part(printf('%.16e', abs(value_eth)), 'e', 2) AS INTEGER) END AS bucket,
       count(*) AS tx_count, sum(value_eth) AS total_value_eth
FROM staged WHERE value_eth IS NOT NULL
GROUP BY 1, 2
"""

FEE_BY_RECEIVER_SQL = _STAGED + """,
per_receiver AS (
  SELECT chain, to_address, count(*) AS tx_count, sum(tx_fee_eth) AS total_fee_eth
  FROM staged WHERE tx_fee_eth IS NOT NULL AND to_address <> '' GROUP BY 1, 2)
SELECT chain, to_address, tx_count, total_fee_eth,
       CASE WHEN sum(total_fee_eth) OVER (PARTITION BY chain) <> 0
            THEN total_fee_eth / sum(total_fee_eth) OVER (PARTITION BY chain) END AS fee_share
FROM per_receiver
"""

BLOCK_ACTIVITY_SQL = _STAGED + """
SELECT chain, block_number, min(block_timestamp) AS block_timestamp, count(*) AS tx_count,
       coalesce(sum(value_eth), 0.0) AS total_value_eth, coalesce(sum(tx_fee_eth), 0.0) AS total_fee_eth,
       count(*) FILTER (WHERE to_address = '') AS creations,
       count(DISTINCT nullif(from_address, '')) AS distinct_senders
FROM staged WHERE block_number IS NOT NULL
GROUP BY 1, 2
"""

CONTRACT_CREATIONS_SQL = _STAGED + """
SELECT chain, tx_hash, block_number, block_timestamp, from_address AS deployer,
       CASE WHEN starts_with(input_data, '0x') THEN CAST((length(input_data) - 2) // 2 AS BIGINT) END AS code_bytes,
       gas_limit
FROM staged WHERE to_address = ''
"""

DUST_TRANSFERS_SQL = _DAILY + """
SELECT chain, day, count(*) AS transfers, count(*) FILTER (WHERE value_eth = 0.0) AS zero_value
FROM daily WHERE input_data = '0x' AND to_address <> ''
GROUP BY 1, 2
"""

ADDRESS_FIRST_SEEN_DAILY_SQL = _DAILY + """,
roles AS (
  SELECT chain, from_address AS address, block_timestamp, 0 AS role FROM daily WHERE from_address <> ''
  UNION ALL SELECT chain, to_address, block_timestamp, 1 FROM daily WHERE to_address <> ''),
firsts AS (
  SELECT chain, address, min(block_timestamp) AS first_ts,
         arg_min(role, (block_timestamp, role)) AS first_role
  FROM roles GROUP BY 1, 2)
SELECT chain, DATE '1970-01-01' + CAST(floor(epoch(first_ts) / 86400) AS INTEGER) AS day,
       count(*) AS new_addresses, count(*) FILTER (WHERE first_role = 0) AS new_senders
FROM firsts GROUP BY 1, 2
"""
