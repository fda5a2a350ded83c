"""Runnable streaming jobs over a folder of landed tables.

The log (``topic_messages``) and the head feed (``chain_heads``) are read as file
streams with the Kafka source's columns; with ``available_now`` a job processes all
landed data in micro-batches and stops, which is how backfills and tests run it.
Outputs go under the session's shared checkpoint folder and are returned read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.merge import create_staging_table, read_staging_table
from ledgerflow.operators.messages import accepted_records
from ledgerflow.schemas import RAW_COLUMN_NAMES, RAW_SCHEMA
from ledgerflow.session import job_folder
from ledgerflow.sinks.writers import read_batched_table, read_written
from ledgerflow.sources.tables import read_table, scan_raw_transactions
from ledgerflow.sources.topics import read_message_stream
from ledgerflow.streaming import alerts, ingest
from ledgerflow.streaming.live import run_live_path
from ledgerflow.streaming.logs import FileLog
from ledgerflow.streaming.producer import MESSAGE_OUTPUT, start_heads_to_messages


def _stream_path(folder: str, name: str) -> str:
    """A landed table as a streaming source: a pattern matches one file as well as a folder of files."""
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def _log_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_message_stream(spark, _stream_path(folder, "topic_messages"))


def _head_stream(spark: SparkSession, folder: str) -> DataFrame:
    schema = read_table(spark, folder, "chain_heads").schema
    return spark.readStream.schema(schema).parquet(_stream_path(folder, "chain_heads"))


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table appended by the ingest stream over the whole log."""
    work = job_folder(spark, "stream_ingest")
    ingest.start_ingest(_log_stream(spark, folder), f"{work}/raw", f"{work}/checkpoint",
                        available_now=True).awaitTermination()
    return read_batched_table(spark, f"{work}/raw")


def stream_batch_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw row with its count in the streamed table and in a batch run
    of the same parse.  One grouping over both, tagged by source: no join."""
    streamed = stream_ingest(spark, folder).withColumn("_s", F.lit(1)).withColumn("_b", F.lit(0))
    batch = accepted_records(read_table(spark, folder, "topic_messages")) \
        .withColumn("_s", F.lit(0)).withColumn("_b", F.lit(1))
    both = streamed.unionByName(batch)
    return both.groupBy(*RAW_COLUMN_NAMES).agg(
        F.sum("_s").cast("bigint").alias("stream_count"), F.sum("_b").cast("bigint").alias("batch_count"))


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table written next to the raw table by one stream."""
    work = job_folder(spark, "stream_quarantine")
    ingest.start_quarantine(_log_stream(spark, folder), f"{work}/raw", f"{work}/quarantine",
                            f"{work}/checkpoint", available_now=True).awaitTermination()
    return read_written(spark, f"{work}/quarantine", "topic string, partition int, offset bigint, reason string, "
                                                     "raw_value string, run_id string, batch_id bigint") \
        .select("topic", "partition", "offset", "reason")


def stream_late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Late rows written to their own table while every accepted row is appended."""
    work = job_folder(spark, "stream_late_messages")
    ingest.start_late_side_output(_log_stream(spark, folder), f"{work}/raw", f"{work}/late",
                                  f"{work}/checkpoint", available_now=True).awaitTermination()
    return read_written(spark, f"{work}/late", "topic string, partition int, offset bigint, chain string, tx_hash string, "
                                               "block_number bigint, delay_s bigint, run_id string, batch_id bigint") \
        .select("topic", "partition", "offset", "chain", "tx_hash",
                                        "block_number", "delay_s")


def stream_block_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-block message and distinct-hash counts after the whole log."""
    work = job_folder(spark, "stream_block_counts")
    ingest.start_block_counts(_log_stream(spark, folder), f"{work}/counts", f"{work}/checkpoint",
                              available_now=True).awaitTermination()
    return read_written(spark, f"{work}/counts", "chain string, block_number bigint, messages bigint, "
                                                 "distinct_hashes bigint, first_arrival timestamp")


def stream_windowed_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per-chain one-minute windows of block time after the whole log, each written once, when it closes."""
    work = job_folder(spark, "stream_windowed_activity")

    def run() -> None:
        ingest.start_windowed_activity(_log_stream(spark, folder), f"{work}/windows", f"{work}/checkpoint", available_now=True,
                                       final_only=True, end=f"{work}/end").awaitTermination()

    run()
    ingest.close_windows(spark, f"{work}/end")
    run()
    return ingest.read_windowed_activity(spark, f"{work}/windows")


def stream_dedup_within_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows with repeats of a hash within an hour of its first arrival removed."""
    work = job_folder(spark, "stream_dedup_within_watermark")
    ingest.start_dedup_within_watermark(_log_stream(spark, folder), f"{work}/raw", f"{work}/checkpoint",
                                        available_now=True).awaitTermination()
    return read_batched_table(spark, f"{work}/raw")


def stream_outflow_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts on addresses that sent 100 ether or more within ten minutes, after the whole log."""
    work = job_folder(spark, "stream_outflow_alerts")
    alerts.start_outflow_alerts(_log_stream(spark, folder), work, available_now=True).awaitTermination()
    return alerts.read_alerts(spark, work)


def stream_merge_into_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The stored staging table (built from the raw table) after merging the log stream."""
    work = job_folder(spark, "stream_merge_into_staging")
    create_staging_table(scan_raw_transactions(spark, folder), f"{work}/staging")
    ingest.start_merge_into_staging(_log_stream(spark, folder), f"{work}/staging", f"{work}/checkpoint",
                                    available_now=True).awaitTermination()
    return read_staging_table(spark, f"{work}/staging")


def stream_heads_to_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages published by the streaming producer over the whole head feed."""
    work = job_folder(spark, "stream_heads_to_messages")
    start_heads_to_messages(_head_stream(spark, folder), read_table(spark, folder, "block_responses"),
                            read_table(spark, folder, "chain_topics"),
                            f"{work}/messages", f"{work}/checkpoint", available_now=True).awaitTermination()
    schema = T.StructType([T.StructField("message_key", T.StringType()), *RAW_SCHEMA.fields,
                           T.StructField("topic", T.StringType()), T.StructField("run_id", T.StringType()),
                           T.StructField("batch_id", T.LongType())])
    return read_written(spark, f"{work}/messages", schema).select(*MESSAGE_OUTPUT)


def heads_to_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The staged table after the whole live path, from landed heads over a log of files."""
    work = job_folder(spark, "heads_to_staging")
    return run_live_path(_head_stream(spark, folder), read_table(spark, folder, "block_responses"),
                         read_table(spark, folder, "chain_topics"), FileLog(f"{work}/log"), work)
