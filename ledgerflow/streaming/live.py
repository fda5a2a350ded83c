"""The live path as one job: block heads become messages on a log, the log fills the raw table, and the
staged table is stored in the catalog.

Each stage keeps its own progress in the folder ``work``, so a run that stops anywhere is continued by
the next call with the same arguments.  Stages may deliver rows again after a failure; the staged table
holds one row for each transaction hash, so its rows do not depend on that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.messages import encode_messages
from ledgerflow.operators.staging import dedup_transactions
from ledgerflow.sinks.writers import publish_version, read_batched_table
from ledgerflow.streaming.ingest import DEFAULT_TRIGGER, start_ingest
from ledgerflow.streaming.logs import MessageLog
from ledgerflow.streaming.producer import start_producer


def start_live_path(heads: DataFrame, responses: DataFrame, chain_topics: DataFrame, log: MessageLog, work: str,
                    fmt: str = "parquet", trigger: str = DEFAULT_TRIGGER) -> list[StreamingQuery]:
    """Start the producer and the ingest side by side, for as long as heads land.  ``store_staged`` can
    run at any time beside them."""
    return [_producer(heads, responses, chain_topics, log, work, trigger=trigger),
            start_ingest(log.stream(heads.sparkSession), f"{work}/raw", f"{work}/ingest", trigger=trigger, fmt=fmt)]


def run_live_path(heads: DataFrame, responses: DataFrame, chain_topics: DataFrame, log: MessageLog, work: str,
                  table: str = "staged_transactions_live", fmt: str = "parquet") -> DataFrame:
    """Handle every head that has landed since the last call and return the stored table.

    ``heads`` is a stream.  Blocks without a usable fetch are listed in ``<work>/refetch``, for a new
    fetch.  The raw table is written to ``<work>/raw`` in the format ``fmt``.
    """
    spark = heads.sparkSession
    _producer(heads, responses, chain_topics, log, work, available_now=True).awaitTermination()
    start_ingest(log.stream(spark), f"{work}/raw", f"{work}/ingest", available_now=True, fmt=fmt).awaitTermination()
    return store_staged(spark, work, table, fmt)


def store_staged(spark: SparkSession, work: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Store the staging model of the raw table under ``work`` as the catalog table ``table``."""
    return publish_version(dedup_transactions(read_batched_table(spark, f"{work}/raw", fmt)), table)


def _producer(heads: DataFrame, responses: DataFrame, chain_topics: DataFrame, log: MessageLog, work: str,
              **when: bool | str) -> StreamingQuery:
    def send(records: DataFrame, batch_id: int) -> None:
        log.append(encode_messages(records, keep=["topic"]), batch_id)

    return start_producer(heads, responses, chain_topics, send, f"{work}/producer", refetch=f"{work}/refetch", **when)
