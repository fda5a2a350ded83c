"""Whether fetched blocks and the message log hold the same transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.messages import parse_payloads
from ledgerflow.sources.blocks import usable_blocks


def audit_block_delivery(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """For every block with a usable fetch: its transactions, how many of them the log holds, the hashes of
    the others, which have to be sent again, and how many transactions the log has for the block that the
    block lacks, as a reorganisation leaves them.

    Hashes compare as exact text, wherever in the log they are.  Repeated fetches and messages change
    nothing.  Only hashes are shuffled, never bodies or payloads.
    """
    fetched = usable_blocks(responses).filter("block_number IS NOT NULL").select(
        "chain", "block_number",
        F.explode_outer(F.transform("_b.result.transactions", lambda tx: tx["hash"])).alias("tx_hash")).distinct()
    logged = parse_payloads(messages).filter("accepted").select("chain", "block_number", "tx_hash").distinct().checkpoint()
    held = logged.select("chain", "tx_hash", F.lit(True).alias("held")).distinct()
    blocks = (fetched.join(held, ["chain", "tx_hash"], "left").groupBy("chain", "block_number").agg(
        F.count("tx_hash").alias("tx_found"), F.count("held").alias("delivered"),
        F.array_sort(F.collect_list(F.when(F.col("held").isNull(), F.col("tx_hash")))).alias("missing_hashes")))
    unexpected = (logged.filter("block_number IS NOT NULL").join(fetched, ["chain", "block_number", "tx_hash"], "left_anti")
                  .groupBy("chain", "block_number").agg(F.count("*").alias("unexpected")))
    return blocks.join(unexpected, ["chain", "block_number"], "left").select(
        "chain", "block_number", "tx_found", "delivered", "missing_hashes",
        F.coalesce("unexpected", F.lit(0).cast("long")).alias("unexpected"))
