"""Jobs on valid but unusual tables: empty ones, logs of rejected messages, letters beyond ASCII."""

import json

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.schemas import MESSAGE_COLUMNS, RAW_COLUMN_NAMES
from ledgerflow.sources.tables import read_table, scan_raw_transactions
from ledgerflow.streaming import jobs as stream_jobs

TABLES = ["chain_topics", "chain_heads", "block_responses", "topic_messages", "raw_transactions"]


@pytest.fixture()
def folder(spark, odd, scratch):
    """A copy of the tables in which ``change`` can alter some of them."""
    def build(**change):
        for name in TABLES:
            change.get(name, lambda df: df)(read_table(spark, odd, name)).write.parquet(f"{scratch}/{name}.parquet")
        return scratch
    return build


@pytest.mark.parametrize("job", [stream_jobs.stream_ingest, stream_jobs.stream_batch_parity, stream_jobs.stream_dedup_within_watermark,
                                 stream_jobs.stream_windowed_activity, stream_jobs.stream_late_messages])
def test_log_of_rejected_messages(spark, folder, job):
    made_up = F.lit("not a payload").cast("binary")
    assert job(spark, folder(topic_messages=lambda df: df.withColumn("value", made_up).select(*MESSAGE_COLUMNS))).collect() == []


def test_empty_topic_registry(spark, folder):
    path = folder(chain_topics=lambda df: df.limit(0))
    for job in (jobs.publish_messages, jobs.union_chains, jobs.read_topics, jobs.produce_chain_messages, stream_jobs.heads_to_staging):
        assert job(spark, path).collect() == []


def test_every_letter_of_an_address_is_lower_case(spark, folder):
    # A made-up block body.
    body = json.dumps({"result": {"number": "0x1", "transactions": [{"hash": "0xA", "from": "0xÉß", "to": "0xΣ"}]}})
    path = folder(block_responses=lambda df: df.limit(1).withColumns({"body": F.lit(body), "http_status": F.lit(200)}))
    for job in (jobs.normalize_addresses, jobs.normalize_transactions, jobs.seen_transactions):
        assert [(r.from_address, r.to_address) for r in job(spark, path).collect()] == [("0xéß", "0xΣ".lower())]


def test_rows_with_nulls_on_request(spark, odd):
    failures = {r.column: r.failures for r in jobs.check_not_null(spark, odd).collect()}
    rows = jobs.check_not_null(spark, odd, failing_rows=True)
    raw = scan_raw_transactions(spark, odd)
    assert rows.columns == RAW_COLUMN_NAMES and 0 < rows.count() < raw.count()
    assert {c: rows.filter(F.col(c).isNull()).count() for c in RAW_COLUMN_NAMES} == failures
    assert rows.dropna().count() == 0


def test_producer_lists_failed_fetches_and_reports_blocks(spark, folder, monkeypatch, scratch):
    monkeypatch.setattr(jobs, "job_folder", lambda session, name: f"{scratch}/{name}")
    path = folder(block_responses=lambda df: df.withColumn(
        "body", F.when(F.col("requested") != df.agg(F.min("requested")).first()[0], F.col("body"))))
    sent = jobs.produce_chain_messages(spark, path).count()
    work = f"{scratch}/produce_chain_messages"
    report = spark.read.parquet(f"{work}/blocks").agg(F.sum("tx_found"), F.sum("sent")).first()
    assert sent > 0 and tuple(report) == (sent, sent)
    assert [r.last_error for r in spark.read.parquet(f"{work}/refetch").collect()] == ["bad_body"]


def test_each_window_is_written_once(spark, odd, monkeypatch, scratch):
    monkeypatch.setattr(stream_jobs, "job_folder", lambda session, name: f"{scratch}/{name}")
    windows = stream_jobs.stream_windowed_activity(spark, odd).count()
    assert windows > 0 and spark.read.parquet(f"{scratch}/stream_windowed_activity/windows").count() == windows
