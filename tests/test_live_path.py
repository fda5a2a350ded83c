"""The live path from landed heads to the stored table, with stops between its stages."""

import pytest

from ledgerflow.operators.messages import encode_messages
from ledgerflow.plans.producer import produce_chain_messages
from ledgerflow.operators.staging import dedup_transactions
from ledgerflow.schemas import RAW_COLUMN_NAMES
from ledgerflow.sinks.writers import publish_version
from ledgerflow.sources.blocks import refetch_failed_blocks
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import jobs, live
from ledgerflow.streaming.ingest import start_ingest
from ledgerflow.streaming.logs import FileLog, KafkaLog


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def tables(spark, data_dir):
    """Landed tables of which one block was never fetched."""
    heads, responses, topics = (read_table(spark, f"{data_dir}/sf0.1", t) for t in ("chain_heads", "block_responses", "chain_topics"))
    fetched = responses.filter("http_status = 200").agg({"requested": "min"}).first()[0]
    return [heads, responses.filter(responses["requested"] != fetched), topics]


@pytest.fixture()
def expected(spark, tables, scratch):
    records = produce_chain_messages(*tables).select(*RAW_COLUMN_NAMES).filter("tx_hash IS NOT NULL")
    return publish_version(dedup_transactions(records), "expected_live")


def heads_in(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)


def test_equals_the_batch_jobs_and_serves_other_sessions(spark, odd):
    records = produce_chain_messages(*(read_table(spark, odd, t) for t in ("chain_heads", "block_responses", "chain_topics")))
    staged = dedup_transactions(records.select(*RAW_COLUMN_NAMES).filter("tx_hash IS NOT NULL"))
    assert staged.count() > 0 and same(jobs.heads_to_staging(spark, odd), staged)
    assert same(spark.newSession().table("staged_transactions_live"), staged)


def test_stops_and_repeats_change_nothing(spark, tables, expected, scratch):
    heads, responses, topics = tables
    landed, log = f"{scratch}/heads", FileLog(f"{scratch}/log")

    def run():
        return live.run_live_path(heads_in(spark, landed, heads.schema), responses, topics, log, scratch, "live_again", fmt="orc")

    early = heads.filter("hash(message) % 2 = 0")
    early.write.parquet(landed)
    # Stop after the producer, then after the ingest.
    live._producer(heads_in(spark, landed, heads.schema), responses, topics, log, scratch, available_now=True).awaitTermination()
    start_ingest(log.stream(spark), f"{scratch}/raw", f"{scratch}/ingest", available_now=True, fmt="orc").awaitTermination()
    part = run().count()
    # The rest lands together with heads seen before, and the log delivers messages again.
    heads.write.mode("append").parquet(landed)
    log.append(encode_messages(expected.limit(20).selectExpr("*", "'t' AS topic"), keep=["topic"]), 99)
    assert same(run(), expected) and same(run(), expected) and 0 < part < expected.count()
    listed = spark.read.parquet(f"{scratch}/refetch").select("chain", "block_number")
    failed = refetch_failed_blocks(heads, responses).select("chain", "block_number")
    assert failed.count() > 0 and same(listed, failed)


def test_no_topics_and_no_heads(spark, tables, scratch):
    heads, responses, topics = tables
    heads.write.parquet(f"{scratch}/heads")
    run = live.run_live_path(heads_in(spark, f"{scratch}/heads", heads.schema), responses, topics.limit(0), FileLog(f"{scratch}/log"),
                             scratch, "live_empty")
    assert run.columns == RAW_COLUMN_NAMES and run.count() == 0


def test_kafka_log_names_its_connector(spark):
    messages = spark.createDataFrame([], "topic string, key binary, value binary")
    log = KafkaLog("localhost:9092", ("a", "b"))
    for use in (lambda: log.append(messages, 0), lambda: log.stream(spark)):
        with pytest.raises(Exception, match="(?i)kafka"):
            use()
