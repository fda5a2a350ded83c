"""Where ether goes and comes from: through blocks, through time, and back to the first funder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ranking import rank_within_groups
from ledgerflow.operators.staging import STAGED_TRANSACTIONS_CTE
from ledgerflow.session import job_folder

# Before any transfer.
START = -(1 << 63)


def ether_transfers(staged: DataFrame) -> DataFrame:
    """Staged transactions that move ether between two known addresses."""
    return staged.filter((F.col("value_eth") > 0) & (F.col("from_address") != "") & (F.col("to_address") != ""))


def trace_funds(staged: DataFrame, chain: str | None = None, source: str | None = None) -> DataFrame:
    """Every address that ether from ``source`` could have reached on ``chain``, with the earliest time and
    the fewest transfers; by default the sender of the largest transfer is followed.

    A path leaves each address no earlier than it arrived there.  Round by round, addresses that were
    reached earlier than before pass that on, over the transfers that this opens and no others, so
    each transfer is followed about once.  The round in which an address first turns up is its fewest
    transfers.  Each round is a table in the shared folder; rounds end when nothing improves.
    """
    spark = staged.sparkSession
    transfers = ether_transfers(staged).filter("block_timestamp IS NOT NULL")
    if chain is None or source is None:
        largest = transfers.orderBy(F.desc("value_eth"), "tx_hash").select("chain", "from_address").first()
        chain, source = largest or ("", "")
    edges = (transfers.filter(F.col("chain") == chain)
             .select("from_address", "to_address", F.unix_micros("block_timestamp").alias("at")).distinct().checkpoint())

    work, columns = job_folder(spark, "trace_funds"), "address string, reached bigint, before bigint"
    frontier, hops = spark.createDataFrame([(source, START, None)], columns), 0
    while True:
        frontier.write.mode("overwrite").parquet(f"{work}/hops={hops}")
        frontier = spark.read.schema(columns).parquet(f"{work}/hops={hops}")
        if frontier.isEmpty():
            break
        opened = (F.col("from_address") == F.col("address")) & (F.col("at") >= F.col("reached")) & \
            (F.col("before").isNull() | (F.col("at") < F.col("before")))
        arrivals = frontier.join(edges, opened).groupBy(F.col("to_address").alias("address")).agg(F.min("at").alias("reached"))
        known = (spark.read.schema(columns + ", hops int").parquet(work).groupBy(F.col("address").alias("_known"))
                 .agg(F.min("reached").alias("before")))
        frontier = (arrivals.join(known, F.col("address") == F.col("_known"), "left")
                    .filter("before IS NULL OR reached < before").select("address", "reached", "before"))
        hops += 1
    return (spark.read.schema(columns + ", hops int").parquet(work).filter(F.col("address") != source)
            .groupBy("address").agg(F.min("reached").alias("reached"), F.min("hops").alias("hops"))
            .select(F.lit(chain).alias("chain"), "address", F.timestamp_micros("reached").alias("reached_at"), "hops"))


def funding_roots(staged: DataFrame) -> DataFrame:
    """For each address the one that first sent it ether, and the root that it comes to from funder to funder.

    An address that sent a transaction before it received anything has no funder.  Funders are strictly
    older than those they fund, so there are no circles.  Every round doubles the steps that each
    address has taken towards its root: the rounds grow with the logarithm of the longest chain of funders.
    """
    timed = staged.filter(F.unix_micros("block_timestamp") > 0)
    received = (ether_transfers(timed).filter("from_address <> to_address").groupBy("chain", F.col("to_address").alias("address"))
                .agg(F.min(F.struct("block_timestamp", "tx_hash", "from_address")).alias("first")))
    sent = (timed.filter("from_address <> ''").groupBy("chain", F.col("from_address").alias("address"))
            .agg(F.min("block_timestamp").alias("began")))
    funded = (received.join(sent, ["chain", "address"], "left").filter("began IS NULL OR began > first.block_timestamp")
              .select("chain", "address", F.col("first.from_address").alias("funder"), F.col("first.block_timestamp").alias("funded_at"))
              .checkpoint())

    steps = funded.select("chain", "address", F.col("funder").alias("root"), F.lit(1).alias("depth"))
    while True:
        above = steps.select("chain", F.col("address").alias("root"), F.col("root").alias("_root"), F.col("depth").alias("_depth"))
        taken = steps.join(above, ["chain", "root"], "left").select(
            "chain", "address", F.coalesce("_root", "root").alias("root"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            F.col("_root").isNotNull().alias("_moved")).checkpoint()
        steps = taken.drop("_moved")
        if taken.filter("_moved").isEmpty():
            break
    sizes = steps.groupBy("chain", "root").agg(F.count("*").alias("group_size"))
    return (funded.join(steps, ["chain", "address"]).join(sizes, ["chain", "root"])
            .select("chain", "address", "funder", "funded_at", "root", "depth", "group_size"))


def block_value_flow(staged: DataFrame) -> DataFrame:
    """Per chain and block, every pair of sender and recipient with its ether and its rank by that.

    Undecodable input piles up in block 0, so ranks do not rely on blocks being small.
    """
    pairs = (ether_transfers(staged).filter("block_number IS NOT NULL").groupBy("chain", "block_number", "from_address", "to_address")
             .agg(F.count("*").alias("tx_count"), F.sum("value_eth").alias("total_value_eth")))
    order = [F.desc("total_value_eth"), F.asc("from_address"), F.asc("to_address")]
    return rank_within_groups(pairs, ["chain", "block_number"], order, ["total_value_eth", "from_address", "to_address"]).select(
        "chain", "block_number", "from_address", "to_address", "tx_count", "total_value_eth", "rank")


# The same ranks in SQL (DuckDB dialect), used to test ``block_value_flow``.
BLOCK_VALUE_FLOW_SQL = STAGED_TRANSACTIONS_CTE + """,
pairs AS (
  SELECT chain, block_number, from_address, to_address, count(*) AS tx_count, sum(value_eth) AS total_value_eth
  FROM staged WHERE block_number IS NOT NULL AND value_eth > 0 AND from_address <> '' AND to_address <> ''
  GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY chain, block_number ORDER BY total_value_eth DESC, from_address, to_address) AS INTEGER) AS rank
FROM pairs
"""
