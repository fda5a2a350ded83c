"""When addresses begin to use a chain, and whether they stay.

Rows at the epoch carry no real time (undecodable input), so only later ones count.  Each address is first
reduced to a few values by map-side aggregation, whatever its number of transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.records import utc_date
from ledgerflow.operators.staging import STAGED_TRANSACTIONS_CTE


def _sent(staged: DataFrame) -> DataFrame:
    return staged.filter((F.col("from_address") != "") & (F.unix_micros("block_timestamp") > 0))


def chain_migration(staged: DataFrame) -> DataFrame:
    """Per pair of chains and UTC day: senders that began to use the second chain on that day after they had
    begun on the first, and how many of them were active on the first later still.

    An address holds one entry for each chain it uses; only these are paired.
    """
    used = _sent(staged).groupBy("from_address", "chain").agg(F.min("block_timestamp").alias("first"), F.max("block_timestamp").alias("last"))
    chains = used.groupBy("from_address").agg(F.collect_list(F.struct("chain", "first", "last")).alias("chains")).filter("size(chains) > 1")
    pairs = (chains.select("chains", F.inline("chains").alias("to_chain", "began", "_")).select("to_chain", "began", F.inline("chains"))
             .filter("first < began"))
    return (pairs.groupBy(F.col("chain").alias("from_chain"), "to_chain", utc_date(F.col("began")).alias("day"))
            .agg(F.count("*").alias("addresses"), F.count_if(F.col("last") > F.col("began")).alias("stayed_active")))


def sender_retention(staged: DataFrame) -> DataFrame:
    """Per chain, first day of use and days since then: how many of that day's new senders were active."""
    days = (_sent(staged).select("chain", "from_address", utc_date(F.col("block_timestamp")).alias("day")).distinct()
            .groupBy("chain", "from_address").agg(F.min("day").alias("first_day"), F.collect_list("day").alias("days")))
    senders = (days.select("chain", "first_day", F.explode("days").alias("day"))
               .groupBy("chain", "first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count("*").alias("senders")))
    # All senders of a cohort are active on its first day.
    cohort = F.max("senders").over(Window.partitionBy("chain", "first_day"))
    return (senders.withColumn("cohort_size", cohort)
            .select("chain", "first_day", "days_later", "cohort_size", "senders", (F.col("senders") / F.col("cohort_size")).alias("share")))


# The same in SQL (DuckDB dialect), used to test the plans above.
_SENT = STAGED_TRANSACTIONS_CTE + """,
sent AS (SELECT * FROM staged WHERE from_address <> '' AND epoch_us(block_timestamp) > 0)"""

CHAIN_MIGRATION_SQL = _SENT + """,
used AS (
  SELECT from_address, chain, min(block_timestamp) AS first, max(block_timestamp) AS last FROM sent GROUP BY 1, 2)
SELECT a.chain AS from_chain, b.chain AS to_chain, CAST(b.first AS DATE) AS day, count(*) AS addresses,
       count(*) FILTER (WHERE a.last > b.first) AS stayed_active
FROM used a JOIN used b ON a.from_address = b.from_address AND a.first < b.first
GROUP BY 1, 2, 3
"""

SENDER_RETENTION_SQL = _SENT + """,
days AS (SELECT DISTINCT chain, from_address, CAST(block_timestamp AS DATE) AS day FROM sent),
firsts AS (SELECT chain, from_address, min(day) AS first_day FROM days GROUP BY 1, 2),
cohorts AS (SELECT chain, first_day, count(*) AS cohort_size FROM firsts GROUP BY 1, 2)
SELECT chain, first_day, date_diff('day', first_day, day) AS days_later, any_value(cohort_size) AS cohort_size,
       count(*) AS senders, count(*) / any_value(cohort_size) AS share
FROM days JOIN firsts USING (chain, from_address) JOIN cohorts USING (chain, first_day)
GROUP BY 1, 2, 3
"""
