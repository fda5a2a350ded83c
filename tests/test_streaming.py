"""Streaming jobs on file streams built here from the landed log."""

from pyspark.sql import functions as F

from ledgerflow.operators.messages import accepted_records, parse_payloads
from ledgerflow.plans.activity import hourly_chain_activity
from ledgerflow.schemas import MESSAGE_COLUMNS, RAW_COLUMN_NAMES
from ledgerflow.sinks.writers import read_batched_table, write_batch_replay_safe
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.topics import read_message_stream
from ledgerflow.streaming import ingest, jobs


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def log_of(spark, folder):
    return read_table(spark, folder, "topic_messages").select(*MESSAGE_COLUMNS)


def test_stream_equals_batch_and_restart_reads_only_new_files(spark, odd, scratch):
    messages = log_of(spark, odd)
    early, late = messages.filter("offset % 2 = 0"), messages.filter("offset % 2 = 1")
    log_dir = f"{scratch}/log"
    early.write.parquet(log_dir)
    counts = []

    def run():
        stream = read_message_stream(spark, log_dir, max_files_per_trigger=2)
        ingest.start_ingest(stream, f"{scratch}/raw", f"{scratch}/cp", available_now=True,
                            on_batch=lambda b, n: counts.append((b, n))).awaitTermination()

    run()
    first = len(counts)
    late.write.mode("append").parquet(log_dir)
    run()
    assert len(counts) > first and min(b for b, _ in counts[first:]) > max(b for b, _ in counts[:first])
    assert same(read_batched_table(spark, f"{scratch}/raw"), accepted_records(messages))


def test_replayed_and_empty_batches(spark, odd, scratch):
    rows = accepted_records(log_of(spark, odd))
    extra = spark.createDataFrame(rows.take(5), rows.schema)
    write_batch_replay_safe(rows, scratch, "run-a", 0)
    write_batch_replay_safe(rows, scratch, "run-a", 0)
    assert write_batch_replay_safe(rows.limit(0), scratch, "run-a", 1) == 0
    write_batch_replay_safe(extra, scratch, "run-b", 0)
    # the replay of batch 0 replaced its first write, the empty batch wrote nothing,
    # and a second run's batch 0 did not overwrite the first run's
    assert same(read_batched_table(spark, scratch), rows.unionByName(extra))


def test_windowed_activity_matches_batch(spark, odd, scratch):
    stream = read_message_stream(spark, f"{odd}/{{topic_messages}}.parquet")
    ingest.start_windowed_activity(stream, f"{scratch}/w", f"{scratch}/cp", available_now=True).awaitTermination()
    got = ingest.read_windowed_activity(spark, f"{scratch}/w")
    rows = accepted_records(log_of(spark, odd)).filter(F.col("block_timestamp").isNotNull())
    expected = rows.groupBy("chain", F.window("block_timestamp", "1 minute").start.alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("tx_count"), F.coalesce(F.sum("value_eth"), F.lit(0.0)).alias("total_value_eth"))
    assert same(got, expected)


def test_quarantine_stream_splits_every_message_once(spark, odd, scratch):
    stream = read_message_stream(spark, f"{odd}/{{topic_messages}}.parquet")
    ingest.start_quarantine(stream, f"{scratch}/raw", f"{scratch}/q", f"{scratch}/cp",
                            available_now=True).awaitTermination()
    raw = read_batched_table(spark, f"{scratch}/raw")
    quarantined = spark.read.parquet(f"{scratch}/q")
    assert raw.count() + quarantined.count() == log_of(spark, odd).count()
    assert raw.filter(F.col("block_number").isNull() | F.col("block_timestamp").isNull()).count() == 0


def test_block_counts_complete_mode(spark, odd, scratch):
    stream = read_message_stream(spark, f"{odd}/{{topic_messages}}.parquet")
    ingest.start_block_counts(stream, f"{scratch}/c", f"{scratch}/cp", available_now=True).awaitTermination()
    got = spark.read.parquet(f"{scratch}/c")
    rows = parse_payloads(log_of(spark, odd), keep=["timestamp"]).filter("accepted AND block_number IS NOT NULL")
    expected = rows.groupBy("chain", "block_number").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("tx_hash").alias("distinct_hashes"),
        F.min("timestamp").alias("first_arrival"))
    assert same(got.select(*expected.columns), expected)


def test_reports_run_on_streamed_table(spark, odd, scratch):
    stream = read_message_stream(spark, f"{odd}/{{topic_messages}}.parquet")
    ingest.start_ingest(stream, f"{scratch}/raw", f"{scratch}/cp", available_now=True).awaitTermination()
    assert hourly_chain_activity(read_batched_table(spark, f"{scratch}/raw").select(*RAW_COLUMN_NAMES)).count() > 0


def test_stream_producer_equals_batch_producer(spark, odd, data_dir):
    from ledgerflow.plans.producer import produce_chain_messages
    from ledgerflow.streaming.jobs import stream_heads_to_messages
    for folder in (odd, f"{data_dir}/sf0.1"):
        streamed = stream_heads_to_messages(spark, folder)
        batch = produce_chain_messages(read_table(spark, folder, "chain_heads"),
                                       read_table(spark, folder, "block_responses"),
                                       read_table(spark, folder, "chain_topics"))
        assert same(streamed, batch.select(*streamed.columns))


def test_dedup_within_watermark_keeps_first_arrival(spark, scratch):
    import datetime as dt
    import json
    t0 = dt.datetime(2026, 2, 8, 12, 0, 0)

    def payload(h, ingested):
        # made-up payload for the test
        return json.dumps({"chain": "base", "tx_hash": h, "block_number": 1, "block_timestamp": 1770552000,
                           "ingested_at": ingested}).encode("utf-8")

    rows = [(None, payload("0x1", 1), "t", 0, 0, t0, 0), (None, payload("0x1", 2), "t", 0, 1, t0 + dt.timedelta(minutes=5), 0),
            (None, payload("0x2", 3), "t", 0, 2, t0 + dt.timedelta(minutes=6), 0)]
    log = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in [
        ("key", "binary"), ("value", "binary"), ("topic", "string"), ("partition", "int"), ("offset", "bigint"),
        ("timestamp", "timestamp"), ("timestampType", "int")]))
    # The first arrival lands in an earlier file, so it is read by an earlier micro-batch.
    log.filter("offset = 0").coalesce(1).write.parquet(f"{scratch}/log")
    log.filter("offset > 0").coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    stream = read_message_stream(spark, f"{scratch}/log", max_files_per_trigger=1)
    ingest.start_dedup_within_watermark(stream, f"{scratch}/raw", f"{scratch}/cp",
                                        available_now=True).awaitTermination()
    got = sorted((r.tx_hash, r.ingested_at.timestamp() if r.ingested_at else None)
                 for r in read_batched_table(spark, f"{scratch}/raw").collect())
    assert [h for h, _ in got] == ["0x1", "0x2"]
    assert dict(got)["0x1"] == 1.0


def test_late_first_message_is_kept(spark, scratch):
    import datetime as dt
    import json
    noon = dt.datetime(2026, 2, 8, 12)
    schema = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
              "timestampType int")
    # made-up messages for the test: hash and hours after noon
    for i, (h, hours) in enumerate([("0x1", 0), ("0x2", -9), ("0x1", -0.5), ("0x1", 5), ("0x2", -9)]):
        value = json.dumps({"chain": "base", "tx_hash": h, "block_number": i}).encode("utf-8")
        row = (None, value, "t", 0, i, noon + dt.timedelta(hours=hours), 0)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    stream = read_message_stream(spark, f"{scratch}/log", max_files_per_trigger=1)
    ingest.start_dedup_within_watermark(stream, f"{scratch}/raw", f"{scratch}/cp", available_now=True).awaitTermination()
    kept = sorted((r.tx_hash, r.block_number) for r in read_batched_table(spark, f"{scratch}/raw").collect())
    assert kept == [("0x1", 0), ("0x1", 3), ("0x2", 1)]


def test_final_only_windows_are_written_once_closed(spark, scratch):
    import datetime as dt
    import json

    def payload(ts):
        # made-up payload for the test
        return json.dumps({"chain": "base", "tx_hash": f"0x{ts}", "block_number": 1, "block_timestamp": ts,
                           "value_eth": 1.0}).encode("utf-8")

    t0 = 1770552000
    schema = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
              "timestampType int")
    first = [(None, payload(t0 + s), "t", 0, i, dt.datetime(2026, 2, 8), 0) for i, s in enumerate([0, 10, 70])]
    second = [(None, payload(t0 + 3 * 3600), "t", 0, 10, dt.datetime(2026, 2, 8), 0)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{scratch}/log")
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    stream = read_message_stream(spark, f"{scratch}/log", max_files_per_trigger=1)
    ingest.start_windowed_activity(stream, f"{scratch}/w", f"{scratch}/cp", watermark="1 hour",
                                   available_now=True, final_only=True).awaitTermination()
    rows = spark.read.parquet(f"{scratch}/w").collect()
    got = sorted((int(r.window_start.timestamp()) - t0, r.tx_count) for r in rows)
    # the two windows of the first file close once the later row moves the watermark;
    # the last window is still open when the log ends, so it is not written
    assert got == [(0, 2), (60, 1)]


def test_tables_of_several_files(spark, odd, scratch):
    for name in ("topic_messages", "chain_heads", "block_responses", "chain_topics", "raw_transactions"):
        read_table(spark, odd, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.stream_ingest, jobs.stream_heads_to_messages, jobs.stream_block_counts, jobs.stream_quarantine):
        assert same(job(spark, scratch), job(spark, odd))


def test_log_with_nothing_to_set_aside(spark, odd, scratch):
    log_of(spark, odd).limit(0).write.parquet(f"{scratch}/topic_messages.parquet")
    assert jobs.stream_quarantine(spark, scratch).count() == 0
    assert jobs.stream_late_messages(spark, scratch).count() == 0
