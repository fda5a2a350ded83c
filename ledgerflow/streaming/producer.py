"""The producer as a stream: landed heads, read as a stream, resolved against archived
block fetches and published as messages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.plans.producer import normalized_from_responses
from ledgerflow.schemas import RAW_COLUMN_NAMES
from ledgerflow.sinks.writers import run_id_for
from ledgerflow.functions.hexcodec import hex_to_long
from ledgerflow.sources.blocks import attempts
from ledgerflow.sources.heads import block_heads

MESSAGE_OUTPUT = ["topic", "message_key", *RAW_COLUMN_NAMES]


def start_producer(heads: DataFrame, responses: DataFrame, chain_topics: DataFrame,
                   send: Callable[[DataFrame, int], None], checkpoint: str, refetch: str | None = None,
                   available_now: bool = False, trigger: str = "30 seconds") -> StreamingQuery:
    """Valid heads of the stream select archived responses; ``send(records, batch_id)`` gets their
    transactions, each with its chain's ``topic``.  Transactions of a chain without a topic are not sent.

    Each micro-batch stores the blocks it resolves next to the checkpoint and skips those
    of earlier batches, so a block is published once however late its head comes or is
    repeated, and a replayed batch makes the same choice again.  Each micro-batch joins
    only its own head keys against the responses and parses only the matched bodies.
    Blocks for which no response is usable are listed in the folder ``refetch``.
    """
    keys = block_heads(heads).select("chain", "block_number")
    handled = f"{checkpoint.rstrip('/')}-resolved"
    keyed = responses.withColumn("_requested", hex_to_long(F.col("requested"), invalid_as_zero=False))
    registry = chain_topics.select("chain", "topic")

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.distinct()
        if batch_id:
            earlier = (batch.sparkSession.read.schema("chain string, block_number bigint, batch_id bigint")
                       .parquet(handled).filter(F.col("batch_id") < batch_id))
            fresh = fresh.join(earlier, ["chain", "block_number"], "left_anti")
        own = f"{handled}/batch_id={batch_id}"
        fresh.write.mode("overwrite").parquet(own)
        batch_keys = batch.sparkSession.read.schema(fresh.schema).parquet(own)
        matched = keyed.join(batch_keys.withColumnRenamed("block_number", "_requested"), ["chain", "_requested"], "left_semi")
        if refetch:
            usable = attempts(matched).filter("usable").select("chain", "block_number")
            missing = batch_keys.join(usable, ["chain", "block_number"], "left_anti")
            missing.write.mode("overwrite").parquet(f"{refetch}/batch_id={batch_id}")
        send(normalized_from_responses(matched.drop("_requested")).join(registry, "chain"), batch_id)

    writer = (keys.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def start_heads_to_messages(heads: DataFrame, responses: DataFrame, chain_topics: DataFrame,
                            out_path: str, checkpoint: str,
                            available_now: bool = False, trigger: str = "30 seconds") -> StreamingQuery:
    """The producer with its records written to one folder per topic; a replayed batch replaces
    its first write."""
    run_id = run_id_for(checkpoint)

    def send(records: DataFrame, batch_id: int) -> None:
        out = records.select("topic", F.nullif(F.col("tx_hash"), F.lit("")).alias("message_key"),
                             *RAW_COLUMN_NAMES)
        (out.withColumn("run_id", F.lit(run_id)).withColumn("batch_id", F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("topic", "run_id", "batch_id").parquet(out_path))

    return start_producer(heads, responses, chain_topics, send, checkpoint, available_now=available_now, trigger=trigger)
