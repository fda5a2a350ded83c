"""Approximate reports backed by mergeable sketches.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile summary
(``percentile_approx``) both keep a bounded state per group and merge partial states
from every task, so their cost does not grow with the size of any single group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.records import utc_date, utc_hour
from ledgerflow.plans.activity import address_roles
from ledgerflow.plans.monitoring import delay_seconds

# Relative standard deviation of the distinct-count sketch; 5 of them stay under 5%.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy (here 0.01% of n).
QUANTILE_ACCURACY = 10000


def active_addresses_approx(staged: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per chain and UTC day: exact transactions and an estimate of active addresses."""
    daily = staged.filter(F.col("block_timestamp").isNotNull()) \
        .withColumn("day", utc_date(F.col("block_timestamp")))
    counts = daily.groupBy("chain", "day").agg(F.count(F.lit(1)).alias("tx_count"))
    est = address_roles(daily, extra=["day"]).groupBy("chain", "day").agg(
        F.approx_count_distinct("address", rsd).cast("double").alias("active_addresses_est"))
    return counts.join(est, ["chain", "day"], "left").select(
        "chain", "day", "tx_count",
        F.coalesce(F.col("active_addresses_est"), F.lit(0.0)).alias("active_addresses_est"))


def _quantiles(df: DataFrame, keys: list[str], value: str, names: dict[str, float],
               accuracy: int) -> DataFrame:
    probs = list(names.values())
    q = F.percentile_approx(value, probs, accuracy)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def gas_price_quantiles_approx(staged: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per chain and UTC hour: n and approximate p50/p90/p99 gas price."""
    rows = staged.filter(F.col("block_timestamp").isNotNull() & F.col("gas_price_gwei").isNotNull()) \
        .select("chain", utc_hour(F.col("block_timestamp")).alias("hour"), "gas_price_gwei")
    return _quantiles(rows, ["chain", "hour"], "gas_price_gwei",
                      {"p50": 0.5, "p90": 0.9, "p99": 0.99}, accuracy)


def ingest_latency_quantiles_approx(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per chain and UTC day over every appended copy: n and approximate p50/p95/p99 delay."""
    rows = raw.filter(F.col("ingested_at").isNotNull() & (F.unix_micros(F.col("block_timestamp")) > 0)) \
        .select("chain", utc_date(F.col("block_timestamp")).alias("day"),
                delay_seconds(F.col("ingested_at"), F.col("block_timestamp")).alias("delay"))
    return _quantiles(rows, ["chain", "day"], "delay", {"p50": 0.5, "p95": 0.95, "p99": 0.99}, accuracy)


def heavy_receivers_approx(staged: DataFrame, share: float = 0.01) -> DataFrame:
    """Recipients taking more than ``share`` of their chain's transactions.

    Counts per (chain, recipient) combine map-side, so the result is exact (well within
    the allowed error) and a recipient holding a tenth of all rows costs one partial
    count per task; chain totals are one row per chain, which adaptive execution
    broadcasts from their measured size.
    """
    calls = staged.filter(F.col("to_address") != "")
    per_addr = calls.groupBy("chain", "to_address").agg(F.count(F.lit(1)).alias("_c"))
    totals = per_addr.groupBy("chain").agg(F.sum("_c").alias("_n"))
    return (per_addr.join(totals, "chain")
            .filter(F.col("_c") > F.col("_n") * share)
            .select("chain", "to_address", F.col("_c").cast("double").alias("tx_count_est")))
