"""Streaming ingest: the message log to the raw table in micro-batches.

Every job here is a ``readStream`` plan whose transforms are the batch ones (parsing,
routing, staging), written through ``foreachBatch``.  Each micro-batch is written to
its own (run_id, batch_id) partition with dynamic overwrite, so a batch replayed after
a failure replaces its first write instead of adding to it; the run id is derived
from the checkpoint folder, so restarts continue the same run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.merge import merge_into_staging
from ledgerflow.operators.messages import PARSED_MESSAGES_CTE, TRACE_COLUMNS, parse_payloads
from ledgerflow.operators.quarantine import classify_messages
from ledgerflow.schemas import RAW_COLUMN_NAMES
from ledgerflow.sinks.writers import read_written, run_id_for, write_batch_replay_safe

log = logging.getLogger("ledgerflow")

DEFAULT_TRIGGER = "30 seconds"


def accepted_stream(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted messages of a (streaming or batch) log: ``keep`` plus the 12 columns."""
    keep = keep or []
    return parse_payloads(messages, keep=keep).filter("accepted").select(*keep, *RAW_COLUMN_NAMES)


def start_batches(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool, trigger: str, output_mode: str = "append") -> StreamingQuery:
    """Start a stream that hands each micro-batch to ``handler(batch, batch_id)``: once over all landed data,
    or on every trigger."""
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def start_ingest(messages: DataFrame, table_path: str, checkpoint: str,
                 available_now: bool = False, trigger: str = DEFAULT_TRIGGER,
                 on_batch: Callable[[int, int], None] | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Parse the log stream, drop keyless rows and append each non-empty micro-batch.

    The batch is persisted, counted, reported (``on_batch(batch_id, rows)``) and
    written; an empty batch writes nothing.  Progress is saved in ``checkpoint``.
    """
    run_id = run_id_for(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        n = write_batch_replay_safe(batch, table_path, run_id, batch_id, fmt=fmt)
        if on_batch:
            on_batch(batch_id, n)

    return start_batches(accepted_stream(messages), write, checkpoint, available_now, trigger)


def start_quarantine(messages: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                     available_now: bool = False, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Valid rows to the raw table, the rest (with reason and payload) to the quarantine
    table, both from the same micro-batch under the same batch id, so one checkpoint
    commits both sinks together."""
    run_id = run_id_for(checkpoint)
    quarantine_columns = [*TRACE_COLUMNS, "reason", "raw_value"]

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_messages(batch).persist()
        try:
            valid = classified.filter(F.col("reason").isNull()).select(*RAW_COLUMN_NAMES)
            bad = classified.filter(F.col("reason").isNotNull()).select(
                *TRACE_COLUMNS, "reason", F.make_valid_utf8(F.col("value").cast("string")).alias("raw_value"))
            write_batch_replay_safe(valid, table_path, run_id, batch_id)
            write_batch_replay_safe(bad, quarantine_path, run_id, batch_id, columns=quarantine_columns)
        finally:
            classified.unpersist()

    return start_batches(messages, write, checkpoint, available_now, trigger)


def start_late_side_output(messages: DataFrame, table_path: str, late_path: str, checkpoint: str,
                           threshold_s: int = 600, available_now: bool = False,
                           trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Append accepted rows to the raw table and, from the same batch, write the rows
    ingested more than ``threshold_s`` after their block to a separate late table."""
    run_id = run_id_for(checkpoint)
    late_columns = [*TRACE_COLUMNS, "chain", "tx_hash", "block_number", "delay_s"]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            write_batch_replay_safe(rows, table_path, run_id, batch_id)
            micros = F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("block_timestamp"))
            late = rows.filter(micros > threshold_s * 1_000_000).withColumn(
                "delay_s", (F.unix_seconds(F.col("ingested_at")) - F.unix_seconds(F.col("block_timestamp"))).cast("bigint"))
            write_batch_replay_safe(late, late_path, run_id, batch_id, columns=late_columns)
        finally:
            rows.unpersist()

    return start_batches(accepted_stream(messages, keep=TRACE_COLUMNS), write, checkpoint, available_now, trigger)


def start_block_counts(messages: DataFrame, path: str, checkpoint: str,
                       available_now: bool = False, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Running per-block counts in complete mode: messages, distinct hashes (exact; the
    state per block is its set of hashes, bounded by the block's size) and the first
    arrival.  Each batch rewrites the whole result, so a replay is harmless."""
    counts = (accepted_stream(messages, keep=["timestamp"])
              .filter(F.col("block_number").isNotNull())
              .groupBy("chain", "block_number")
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.collect_set("tx_hash").alias("_hashes"),
                   F.min("timestamp").alias("first_arrival")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("chain", "block_number", "messages",
                     F.size("_hashes").cast("bigint").alias("distinct_hashes"), "first_arrival") \
            .write.mode("overwrite").parquet(path)

    return start_batches(counts, write, checkpoint, available_now, trigger, output_mode="complete")


def start_windowed_activity(messages: DataFrame, path: str, checkpoint: str,
                            window: str = "1 minute", watermark: str = "168 hours",
                            available_now: bool = False, trigger: str = DEFAULT_TRIGGER,
                            final_only: bool = False, end: str | None = None) -> StreamingQuery:
    """Per chain, tumbling windows of block time: transactions and value.

    The watermark trails the largest block time by ``watermark``; state for a window
    is dropped once the watermark passes its end.  With ``final_only`` (append mode,
    for live streams) each window is written once, final, when the watermark passes
    its end; the windows still open at the end of a finite log close in a last run after
    ``close_windows`` was called on the folder ``end``.  Otherwise (update mode)
    each batch writes the windows it updated.  Either way every write goes to its own
    batch partition and the latest version of each window is its value
    (``read_windowed_activity``), which does not depend on batch boundaries.
    """
    run_id = run_id_for(checkpoint)
    rows = accepted_stream(messages).select("chain", "block_timestamp", "value_eth")
    if end:
        spark = messages.sparkSession
        # A stream can start before the end of the log only if the folder exists.
        spark.createDataFrame([], END_SCHEMA).write.mode("ignore").parquet(end)
        rows = rows.unionByName(spark.readStream.schema(END_SCHEMA).parquet(end))
    windows = (rows.filter(F.col("block_timestamp").isNotNull())
               .withWatermark("block_timestamp", watermark)
               .groupBy("chain", F.window("block_timestamp", window).alias("w"))
               .agg(F.count(F.lit(1)).alias("tx_count"),
                    F.coalesce(F.sum("value_eth"), F.lit(0.0)).alias("total_value_eth")))
    columns = ["chain", "window_start", "tx_count", "total_value_eth"]

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_replay_safe(batch.select("chain", F.col("w.start").alias("window_start"),
                                             "tx_count", "total_value_eth"),
                                path, run_id, batch_id, columns=columns)

    return start_batches(windows, write, checkpoint, available_now, trigger,
                  output_mode="append" if final_only else "update")


END_SCHEMA = "chain string, block_timestamp timestamp, value_eth double"


def close_windows(spark: SparkSession, end: str) -> None:
    """Say that a log is complete: the next run of ``start_windowed_activity`` with this folder closes every
    window.  The row that does it lies beyond all block times, in a window that never closes."""
    last = spark.sql("SELECT CAST(NULL AS STRING) AS chain, TIMESTAMP '9999-01-01 00:00:00' AS block_timestamp, CAST(NULL AS DOUBLE) AS value_eth")
    last.write.mode("append").parquet(end)


def read_windowed_activity(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of every window written by ``start_windowed_activity``."""
    rows = read_written(spark, path, "chain string, window_start timestamp, tx_count bigint, "
                                     "total_value_eth double, run_id string, batch_id bigint")
    w = Window.partitionBy("chain", "window_start").orderBy(F.col("batch_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1") \
        .select("chain", "window_start", "tx_count", "total_value_eth")


def start_dedup_within_watermark(messages: DataFrame, table_path: str, checkpoint: str,
                                 delay_s: int = 3600, available_now: bool = False,
                                 trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Append accepted rows, dropping a message when another one of its hash was appended
    to the log at most ``delay_s`` before it, or was read by an earlier micro-batch and lies at
    most ``delay_s`` away.  A hash not seen before is kept however late it comes.

    Each micro-batch stores its hashes and append times next to the checkpoint.  Later batches
    read only those within ``delay_s`` of their own times, so the work stays bounded.
    """
    run_id = run_id_for(checkpoint)
    seen = f"{checkpoint.rstrip('/')}-seen"
    near = delay_s * 1_000_000

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_at", F.unix_micros("timestamp")).persist()
        try:
            times = rows.agg(F.min("_at").alias("lo"), F.max("_at").alias("hi")).first()
            rows.select("tx_hash", "_at").write.mode("overwrite").parquet(f"{seen}/batch_id={batch_id}")
            order = Window.partitionBy("tx_hash").orderBy("_at", *TRACE_COLUMNS)
            before = F.lag("_at").over(order)
            fresh = rows.withColumn("_before", before).filter(F.col("_before").isNull() | (F.col("_at") - F.col("_before") > near))
            if batch_id and times.lo is not None:
                earlier = (batch.sparkSession.read.schema("tx_hash string, _at bigint, batch_id bigint").parquet(seen)
                           .filter((F.col("batch_id") < batch_id) & F.col("_at").between(times.lo - near, times.hi + near))
                           .select(F.col("tx_hash").alias("_hash"), F.col("_at").alias("_seen")))
                repeated = (F.col("tx_hash") == F.col("_hash")) & (F.abs(F.col("_at") - F.col("_seen")) <= near)
                fresh = fresh.join(earlier, repeated, "left_anti")
            write_batch_replay_safe(fresh, table_path, run_id, batch_id)
        finally:
            rows.unpersist()

    return start_batches(accepted_stream(messages, keep=["timestamp", *TRACE_COLUMNS]), write, checkpoint, available_now, trigger)


def start_merge_into_staging(messages: DataFrame, staging_path: str, checkpoint: str,
                             available_now: bool = False, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Merge each micro-batch's accepted rows into the stored staging table.  A merge
    repeated after a failure changes nothing, so replays are harmless."""
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_into_staging(batch.sparkSession, staging_path, batch)

    return start_batches(accepted_stream(messages), write, checkpoint, available_now, trigger)


# ---------------------------------------------------------------- final results in SQL
# DuckDB SQL over the whole log, used to test the streams above: each states the final
# result a stream reaches once every message has been read.

STREAM_LATE_MESSAGES_SQL = PARSED_MESSAGES_CTE + """
SELECT topic, partition, "offset", chain, tx_hash, block_number,
       CAST(epoch(ingested_at) - epoch(block_timestamp) AS BIGINT) AS delay_s
FROM parsed
WHERE accepted AND ingested_at IS NOT NULL AND block_timestamp IS NOT NULL
  AND epoch(ingested_at) - epoch(block_timestamp) > 600
"""

STREAM_BLOCK_COUNTS_SQL = PARSED_MESSAGES_CTE + """
SELECT p.chain, p.block_number, count(*) AS messages, count(DISTINCT p.tx_hash) AS distinct_hashes,
       min(m.timestamp) AS first_arrival
FROM parsed p JOIN topic_messages m USING (topic, partition, "offset")
WHERE p.accepted AND p.block_number IS NOT NULL
GROUP BY 1, 2
"""

STREAM_WINDOWED_ACTIVITY_SQL = PARSED_MESSAGES_CTE + """
SELECT chain, to_timestamp(floor(epoch(block_timestamp) / 60) * 60) AS window_start,
       count(*) AS tx_count, coalesce(sum(value_eth), 0.0) AS total_value_eth
FROM parsed WHERE accepted AND block_timestamp IS NOT NULL
GROUP BY 1, 2
"""

STREAM_BATCH_PARITY_SQL = PARSED_MESSAGES_CTE + """
SELECT chain, tx_hash, block_number, block_timestamp, from_address, to_address, value_eth,
       gas_limit, gas_price_gwei, tx_fee_eth, input_data, ingested_at,
       count(*) AS stream_count, count(*) AS batch_count
FROM parsed WHERE accepted
GROUP BY ALL
"""
