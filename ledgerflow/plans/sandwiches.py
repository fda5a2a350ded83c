"""Calls that one sender placed around other people's calls to the same contract within a block."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.records import normalize_address
from ledgerflow.sources.blocks import usable_blocks


def block_calls(responses: DataFrame) -> DataFrame:
    """Contract calls of each block, in order, from its latest fetch that has transactions; of several at
    the same time, the one with the smallest body."""
    txs = F.col("_b.result.transactions")
    calls = F.filter(F.transform(txs, lambda tx, i: F.struct(
        i.alias("tx_index"), tx["hash"].alias("hash"), normalize_address(tx["from"]).alias("sender"),
        normalize_address(tx["to"]).alias("contract"), F.length(tx["input"]).alias("size"))),
        lambda c: (c["sender"] != "") & (c["contract"] != "") & (c["size"] > 2))
    latest = Window.partitionBy("chain", "block_number").orderBy(F.desc("fetched_at"), "body")
    return (usable_blocks(responses).filter(F.col("block_number").isNotNull() & (F.size(txs) > 0))
            .select("chain", "block_number", "fetched_at", "body", calls.alias("calls"))
            .withColumn("_n", F.row_number().over(latest)).filter("_n = 1").select("chain", "block_number", F.inline("calls")))


def sandwich_candidates(responses: DataFrame) -> DataFrame:
    """Two calls of one sender to one contract, the second being the next, with calls of others between."""
    to_contract = Window.partitionBy("chain", "block_number", "contract").orderBy("tx_index")
    by_sender = Window.partitionBy("chain", "block_number", "contract", "sender").orderBy("tx_index")
    return (block_calls(responses).withColumn("_place", F.row_number().over(to_contract))
            .withColumn("_next", F.lead(F.struct("tx_index", "hash", "_place")).over(by_sender))
            # All calls between belong to others, since the sender's next one ends the stretch.
            .withColumn("victims", (F.col("_next._place") - F.col("_place") - 1).cast("long")).filter("victims > 0")
            .select("chain", "block_number", F.col("tx_index").alias("front_index"), F.col("_next.tx_index").alias("back_index"),
                    F.col("hash").alias("front_hash"), F.col("_next.hash").alias("back_hash"), F.col("sender").alias("attacker"),
                    "contract", "victims"))
