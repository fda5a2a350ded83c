"""Runnable jobs: each takes a session and the folder holding the landed tables and
returns the job's result as a DataFrame.

The tables are ``chain_topics``, ``chain_heads``, ``block_responses``,
``topic_messages`` and ``raw_transactions`` (one Parquet dataset each, see
``ledgerflow.sources.tables``).  Jobs that write (tables, exports, streams) write under
the session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import messages as msg
from ledgerflow.operators import normalize as norm
from ledgerflow.operators import quality
from ledgerflow.operators.merge import create_staging_table, merge_into_staging, read_staging_table
from ledgerflow.operators import staging
from ledgerflow.plans import (activity, approx, cohorts, delivery, drift, mart, models, monitoring, producer, repair,
                              sandwiches, tokens, tracing)
from ledgerflow.operators.quarantine import classify_messages
from ledgerflow.schemas import MESSAGE_COLUMNS, RAW_COLUMN_NAMES
from ledgerflow.session import job_folder
from ledgerflow.sinks import batches, writers
from ledgerflow.sources import blocks, heads, topics
from ledgerflow.sources.tables import read_table, scan_raw_transactions, table_path


log = logging.getLogger("ledgerflow")


# ---------------------------------------------------------------- inputs

def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return scan_raw_transactions(spark, folder)


def _staged(spark: SparkSession, folder: str, calldata: bool = False) -> DataFrame:
    return staging.dedup_transactions(_raw(spark, folder), calldata=calldata)


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "block_responses")


def _heads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chain_heads")


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages").select(*MESSAGE_COLUMNS)


def _written(df: DataFrame, path: str, *by: str) -> DataFrame:
    """``df`` stored at ``path``, one folder for each value of the columns ``by``, and read back."""
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _chain_topics(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chain_topics")


# ---------------------------------------------------------------- flagship and staging

def scan_source(spark: SparkSession, folder: str) -> DataFrame:
    """The declared raw table, registered as ``raw_transactions``, all 12 columns."""
    models.register_table_path(spark, "raw_transactions", table_path(folder, "raw_transactions"))
    return spark.table("raw_transactions").select(*RAW_COLUMN_NAMES)


def seen_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transactions seen in archived block fetches, each at its earliest block."""
    return producer.seen_transactions(_responses(spark, folder))


def dedup_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The staging view over the raw table, registered as ``staged_transactions``."""
    models.register_table_path(spark, "raw_transactions", table_path(folder, "raw_transactions"))
    return models.staged_transactions_view(spark, "raw_transactions")


def compact_raw_table(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table without whole-row repeats, stored as a catalog table that a rerun replaces."""
    return writers.publish_version(staging.compact_rows(_raw(spark, folder)), "raw_transactions_compacted")


def materialize_table(spark: SparkSession, folder: str) -> DataFrame:
    """The staging model stored as a catalog table that a rerun replaces."""
    return writers.publish_version(_staged(spark, folder, calldata=True), "staged_transactions_table")


def incremental_staging_merge(spark: SparkSession, folder: str) -> DataFrame:
    """A stored staging table built from the raw table, then merged with the accepted
    messages of the log."""
    path = job_folder(spark, "incremental_staging_merge")
    create_staging_table(_raw(spark, folder), path)
    merge_into_staging(spark, path, msg.accepted_records(_messages(spark, folder)))
    return read_staging_table(spark, path)


def refresh_daily_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The stored daily mart after the accepted messages of the log were merged into the staged table."""
    work = job_folder(spark, "refresh_daily_mart")
    create_staging_table(_raw(spark, folder), f"{work}/staging")
    mart.create_daily_mart(spark, f"{work}/staging", f"{work}/mart", "daily_chain_mart")
    changes = merge_into_staging(spark, f"{work}/staging", msg.accepted_records(_messages(spark, folder)))
    return mart.refresh_daily_mart(spark, f"{work}/staging", f"{work}/mart", "daily_chain_mart", changes)


def partitioned_raw_export(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table written by chain and block date, read back."""
    path = job_folder(spark, "partitioned_raw_export")
    writers.export_partitioned(_raw(spark, folder), path)
    return writers.read_partitioned(spark, path)


def build_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build the starter models and the staging view; report each model's row count."""
    models.register_table_path(spark, "raw_transactions", table_path(folder, "raw_transactions"))
    return models.build_models(spark, models.starter_models("raw_transactions"))


# ---------------------------------------------------------------- transforms of block fetches

def explode_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction of each usable archived block, raw fields as text."""
    return blocks.explode_transactions(_responses(spark, folder))


def decode_hex_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Exact decoded amounts (decimal text) and counters of every block transaction."""
    return norm.decode_hex_quantities(blocks.explode_transactions(_responses(spark, folder)))


def value_in_eth(spark: SparkSession, folder: str) -> DataFrame:
    """Each block transaction's value in ether, 10 places."""
    return norm.value_in_eth_of(decode_hex_quantities(spark, folder))


def gas_price_in_gwei(spark: SparkSession, folder: str) -> DataFrame:
    """Each block transaction's gas price in gwei, 4 places."""
    return norm.gas_price_in_gwei_of(decode_hex_quantities(spark, folder))


def estimate_fee(spark: SparkSession, folder: str) -> DataFrame:
    """Each block transaction's fee estimate (price times 21,000 gas) in ether."""
    return norm.estimate_fee_of(decode_hex_quantities(spark, folder))


def normalize_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased sender and recipient of each block transaction ('' when absent)."""
    return norm.normalize_addresses_of(blocks.explode_transactions(_responses(spark, folder)))


def default_input_data(spark: SparkSession, folder: str) -> DataFrame:
    """Calldata of each block transaction, '0x' when the field is missing."""
    return norm.default_input_data_of(blocks.explode_transactions(_responses(spark, folder)))


def stamp_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Chain and ingestion time (the fetch time in whole seconds) of each block transaction."""
    return norm.stamp_provenance_of(blocks.explode_transactions(_responses(spark, folder)),
                                    clock=F.col("fetched_at"))


def normalize_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The 12-column record of every transaction in every usable archived block."""
    return producer.normalized_from_responses(_responses(spark, folder))


def drop_missing_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Every fetch attempt marked usable or not, stored apart: ``usable=false`` is the list to fetch again."""
    return _written(blocks.drop_missing_blocks(_responses(spark, folder)),
                    job_folder(spark, "drop_missing_blocks"), "usable")


def block_tx_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per usable fetch: transactions found and messages queued."""
    return blocks.block_tx_counts(_responses(spark, folder))


def block_heads(spark: SparkSession, folder: str) -> DataFrame:
    """Block numbers announced by the head feed; confirmations and malformed heads skipped."""
    return heads.block_heads(_heads(spark, folder))


def head_reorgs(spark: SparkSession, folder: str) -> DataFrame:
    """Block numbers the head feed announced with more than one block hash."""
    return heads.head_reorgs(_heads(spark, folder))


def fetch_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Each announced block against each fetch attempt, with the failure reason."""
    return blocks.fetch_blocks(_heads(spark, folder), _responses(spark, folder))


def refetch_failed_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Announced blocks with no usable fetch, to be fetched again."""
    return blocks.refetch_failed_blocks(_heads(spark, folder), _responses(spark, folder))


def head_fetch_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and hour of arrival: heads, confirmations, malformed, blocks and fetched blocks."""
    return blocks.head_fetch_coverage(_heads(spark, folder), _responses(spark, folder))


def produce_chain_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One keyed message per transaction of each announced, usable block, written to its chain's topic and
    read back as a record.

    Beside the messages, ``blocks`` reports the transactions found in each fetch and sent, and ``refetch``
    lists the announced blocks without a usable fetch.
    """
    path = job_folder(spark, "produce_chain_messages")
    landed, responses, registry = _heads(spark, folder), _responses(spark, folder), _chain_topics(spark, folder)
    producer.write_messages_by_topic(producer.produced_messages(landed, responses, registry), f"{path}/messages")
    tried = _written(blocks.attempts(producer.responses_for_heads(landed, responses)), f"{path}/attempts")
    blocks.failed_blocks(landed, tried).write.parquet(f"{path}/refetch")
    producer.block_report(tried, registry).write.parquet(f"{path}/blocks")
    sent = writers.read_written(spark, f"{path}/messages", "key binary, value binary, topic string")
    return producer.records_of(sent)


def producer_message_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain: records from fetched blocks that survive encoding and parsing unchanged."""
    return producer.producer_message_parity(_responses(spark, folder))


def backfill_raw_from_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Rows from archived fetches, through the live encode and parse path, appended to a raw table."""
    path = job_folder(spark, "backfill_raw_from_blocks")
    rows = producer.backfill_raw_from_blocks(_responses(spark, folder))
    return spark.read.schema(rows.schema).parquet(path) if writers.append_batch(rows, path) else rows


def audit_block_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetched block: transactions that reached the message log, those that did not, and unexpected ones."""
    return delivery.audit_block_delivery(_responses(spark, folder), _messages(spark, folder))


def sandwich_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of calls that one sender placed around other people's calls to the same contract."""
    return sandwiches.sandwich_candidates(_responses(spark, folder))


def repair_raw_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rows appended to a stored copy of the raw table because the log or the archived blocks hold them and
    the table lacks them."""
    path = job_folder(spark, "repair_raw_table")
    _raw(spark, folder).write.parquet(path)
    return repair.repair_raw_table(spark, path, msg.accepted_records(_messages(spark, folder)),
                                   producer.backfill_raw_from_blocks(_responses(spark, folder)))


# ---------------------------------------------------------------- the message log

def read_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of the registered topics, the log's seven columns unchanged."""
    return topics.read_topics(spark, folder)


def union_chains(spark: SparkSession, folder: str) -> DataFrame:
    """The per-chain feeds merged into one, every row kept."""
    return topics.union_chains(_messages(spark, folder), _chain_topics(spark, folder))


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message parsed under the fixed 12-field schema, with ``accepted``."""
    return msg.parse_messages(_messages(spark, folder))


def drop_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Messages parsing rejects, with the reason and the payload as text.  One pass stores them in
    ``accepted=false`` and the rows for the raw table beside them; the count of each reason is logged."""
    parsed = msg.parse_with_reasons(_messages(spark, folder)).withColumn("raw_value", msg.rejected_text()).drop("value")
    stored = _written(parsed, job_folder(spark, "drop_malformed"), "accepted")
    dropped = stored.filter("NOT accepted").select(*msg.TRACE_COLUMNS, "reason", "raw_value")
    for row in dropped.groupBy("reason").count().collect():
        log.info("dropped %d messages: %s", row["count"], row.reason)
    return dropped


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, payload field and type: how many messages have it and how many lose it."""
    return drift.payload_schema_drift(_messages(spark, folder))


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Payload epoch seconds and the timestamps they become, per parseable object."""
    return msg.payload_epochs(_messages(spark, folder))


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-table rows encoded as keyed UTF-8 JSON messages (nulls written out)."""
    return msg.encode_messages(_raw(spark, folder), keep=["tx_hash"])


def publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages routed to their chain's topic, written one folder per topic, read back."""
    raw, registry = _raw(spark, folder), _chain_topics(spark, folder)
    sent, _unsent = producer.publish_messages(raw, registry)
    path = job_folder(spark, "publish_messages")
    producer.write_messages_by_topic(sent, path)
    for row in producer.publish_report(raw, registry).collect():
        log.info("chain %s: %d messages %s", row.chain, row.messages,
                 f"sent to {row.topic}" if row.sent else "not sent (no topic)")
    return writers.read_written(spark, path, "key binary, value binary, topic string").select("topic", "key", "value")


def message_topic_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages whose payload chain differs from the chain owning their topic."""
    return monitoring.message_topic_mismatch(_messages(spark, folder), _chain_topics(spark, folder))


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and hour: messages, repeated deliveries and first deliveries."""
    return monitoring.duplicate_delivery_report(_messages(spark, folder))


def quarantine_invalid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot become raw-table rows, with the reason.  One pass stores them with their
    payload in ``valid=false``, the quarantine, and all others as raw-table rows in ``valid=true``."""
    classified = classify_messages(_messages(spark, folder)).withColumn("valid", F.col("reason").isNull())
    stored = _written(classified.withColumn("raw_value", msg.rejected_text()).drop("value", "accepted"),
                      job_folder(spark, "quarantine_invalid_records"), "valid")
    return stored.filter("NOT valid").select("topic", "partition", "offset", "reason")


def append_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows cut into 30-second windows of append time and written one
    partition per window; reports (batch_id, rows, written) for every window, empty
    ones included.  The rows are read once for both the write and the count."""
    with_id, n_batches = batches.time_batches(_messages(spark, folder), 30)
    rows = batches.parsed_with_trace(with_id).filter("accepted").persist()
    try:
        batches.write_batches_replay_safe(rows, job_folder(spark, "append_batches"),
                                          writers.run_id_for(folder))
        counts = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
        report = batches.batch_report(spark, counts, n_batches).select(
            "batch_id", F.col("rows").cast("bigint").alias("rows"), (F.col("rows") > 0).alias("written"))
        # The report is one row per batch; storing it cuts its lineage to the cached rows.
        return report.checkpoint(eager=True)
    finally:
        rows.unpersist()


def batch_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages cut into offset batches of 1000 per topic partition; per batch: messages,
    accepted rows and whether the write was skipped.  Accepted rows are written one
    partition per batch from the same cached parse that is counted."""
    parsed = batches.parsed_with_trace(batches.offset_batches(_messages(spark, folder))).persist()
    try:
        batches.write_batches_replay_safe(parsed.filter("accepted"), job_folder(spark, "batch_row_counts"),
                                          writers.run_id_for(folder))
        report = parsed.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("messages"), F.count_if("accepted").alias("rows"))
        return report.select("batch_id", "messages", "rows", (F.col("rows") == 0).alias("skipped")) \
            .checkpoint(eager=True)
    finally:
        parsed.unpersist()


# ---------------------------------------------------------------- raw table checks

def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Data test: transaction hashes occurring in more than one raw row."""
    return quality.check_unique(_raw(spark, folder), "tx_hash")


def check_not_null(spark: SparkSession, folder: str, failing_rows: bool = False) -> DataFrame:
    """Data test: null counts of all 12 raw columns, pass or fail, in one scan; with ``failing_rows`` the
    rows that hold a null instead."""
    check = quality.not_null_failures if failing_rows else quality.check_not_null
    return check(_raw(spark, folder), RAW_COLUMN_NAMES)


def enforce_table_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows held to the table schema and stored: ``accepted=true`` is the table, and rows missing
    required columns are set aside in ``accepted=false``."""
    return _written(quality.enforce_table_schema(_raw(spark, folder)), job_folder(spark, "enforce_table_schema"),
                    "accepted")


def raw_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain: rows, distinct hashes, repeats, nulls, defaults and contract breaks."""
    return quality.raw_quality_report(_raw(spark, folder))


def reorg_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """(chain, hash) pairs recorded in more than one block."""
    return monitoring.reorg_conflicts(_raw(spark, folder))


def cross_chain_hash_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Hashes seen on more than one chain, with the chain the staging model keeps."""
    return monitoring.cross_chain_hash_collisions(_raw(spark, folder))


def block_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of block numbers missing from the raw table, per chain."""
    return monitoring.block_gaps(_raw(spark, folder))


def ingest_latency_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and day: approximate delay quantiles over every appended row."""
    return approx.ingest_latency_quantiles_approx(_raw(spark, folder))


# ---------------------------------------------------------------- reports on the staging model

def hourly_chain_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and hour: transactions, value, fees, senders and creations."""
    return activity.hourly_chain_activity(_staged(spark, folder))


def daily_chain_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and day: transactions, blocks, active addresses, value, fees, gas extremes."""
    return activity.daily_chain_summary(_staged(spark, folder))


def top_receivers(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and day: the ten recipients with the most transactions."""
    return activity.top_receivers(_staged(spark, folder))


def top_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and day: the ten senders with the most transactions, with fees paid."""
    return activity.top_senders(_staged(spark, folder))


def address_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and address: lifetime sent and received counts, value and activity span."""
    return activity.address_activity(_staged(spark, folder))


def address_first_seen_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and day: addresses seen for the first time, and how many as senders."""
    return activity.address_first_seen_daily(_staged(spark, folder))


def method_selector_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain, day and 4-byte selector: calls and distinct callers."""
    return activity.method_selector_counts(_staged(spark, folder, calldata=True))


def large_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions of at least 100 ether, ranked by value within their chain."""
    return activity.large_transfers(_staged(spark, folder))


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain: a base-10 logarithmic histogram of transfer values."""
    return activity.value_histogram(_staged(spark, folder))


def fee_by_receiver(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and recipient: fees spent calling it and its share of the chain's fees."""
    return activity.fee_by_receiver(_staged(spark, folder))


def block_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per block: transactions, value, fees, creations and senders."""
    return activity.block_activity(_staged(spark, folder))


def contract_creations(spark: SparkSession, folder: str) -> DataFrame:
    """Contract-creation transactions with deployer and code size."""
    return activity.contract_creations(_staged(spark, folder, calldata=True))


def dust_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and day: plain transfers and those moving a value that rounds to zero."""
    return activity.dust_transfers(_staged(spark, folder, calldata=True))


def gas_price_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and hour: exact p50, p90 and p99 gas prices."""
    return monitoring.gas_price_percentiles(_staged(spark, folder))


def ingest_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and hour: exact delay statistics between block time and ingestion."""
    return monitoring.ingest_latency_stats(_staged(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions ingested more than ten minutes after their block."""
    return monitoring.late_arrivals(_staged(spark, folder))


def active_addresses_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and day: transactions and an estimate of active addresses."""
    return approx.active_addresses_approx(_staged(spark, folder))


def gas_price_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and hour: approximate p50, p90 and p99 gas prices."""
    return approx.gas_price_quantiles_approx(_staged(spark, folder))


def heavy_receivers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Recipients taking more than 1% of their chain's transactions."""
    return approx.heavy_receivers_approx(_staged(spark, folder))


def trace_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses that ether of the largest transfer's sender could have reached, in time order."""
    return tracing.trace_funds(_staged(spark, folder))


def token_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Token transfers decoded from staged calldata, with exact amounts."""
    return tokens.token_transfers(_staged(spark, folder, calldata=True))


def chain_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of chains and day: senders that began to use another chain, and those that stayed on the first."""
    return cohorts.chain_migration(_staged(spark, folder))


def sender_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain, first day of use and later day: how many senders came back."""
    return cohorts.sender_retention(_staged(spark, folder))


def funding_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses with their first funder, the root of their funders, and the size of the root's group."""
    return tracing.funding_roots(_staged(spark, folder))


def block_value_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Per block: ether moved between each sender and recipient, ranked."""
    return tracing.block_value_flow(_staged(spark, folder))
