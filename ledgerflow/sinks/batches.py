"""Cutting the log into micro-batches and writing them, as a batch job.

Backfills and audits replay the stream's batching without a running stream: batches
are computed as a column, every batch is written in one job (one partition per batch,
so an empty batch writes nothing), and the per-batch counts come from the same
persisted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import Window

from ledgerflow.operators.messages import PARSED_MESSAGES_CTE, TRACE_COLUMNS, parse_payloads
from ledgerflow.schemas import RAW_COLUMN_NAMES

# Offsets per bucket when numbering a topic partition: each bucket is ordered on its
# own, so no task orders more than this many distinct offsets.
OFFSET_BUCKET = 1 << 20


def offset_batches(messages: DataFrame, batch_size: int = 1000,
                   bucket_offsets: int = OFFSET_BUCKET) -> DataFrame:
    """``batch_id`` by position: the messages of each (topic, partition) are numbered
    0, 1, 2... in offset order, and batch b takes positions b*size to b*size+size-1
    from every partition.  Copies of a message (same topic, partition and offset) take
    consecutive positions.

    No step needs a whole topic partition or a whole group of copies in one task:
    copies are counted per offset (combined map-side); positions are prefix sums inside
    fixed-width offset buckets (at most ``bucket_offsets`` distinct offsets each) plus
    the sizes of earlier buckets; and the copies are regenerated per batch from their
    count, at most ``batch_size`` rows per (offset, batch).
    """
    key = ["topic", "partition", "offset"]
    others = [c for c in messages.columns if c not in key]
    per_offset = (messages.groupBy(*key)
                  .agg(F.count(F.lit(1)).alias("_m"), *[F.first(c).alias(c) for c in others])
                  .withColumn("_bucket", F.floor(F.col("offset") / bucket_offsets)))
    bucket_sizes = per_offset.groupBy("topic", "partition", "_bucket").agg(F.sum("_m").alias("_n"))
    bucket_starts = bucket_sizes.withColumn("_before", F.coalesce(F.sum("_n").over(
        Window.partitionBy("topic", "partition").orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    within = per_offset.withColumn("_within", F.coalesce(F.sum("_m").over(
        Window.partitionBy("topic", "partition", "_bucket").orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    started = within.join(bucket_starts, ["topic", "partition", "_bucket"]) \
        .withColumn("_start", F.col("_before") + F.col("_within"))
    first_batch = F.floor(F.col("_start") / batch_size).cast("bigint")
    last_batch = F.floor((F.col("_start") + F.col("_m") - 1) / batch_size).cast("bigint")
    spans = started.withColumn("batch_id", F.explode(F.sequence(first_batch, last_batch)))
    copies = (F.least(F.col("_start") + F.col("_m"), (F.col("batch_id") + 1) * batch_size)
              - F.greatest(F.col("_start"), F.col("batch_id") * batch_size))
    return (spans.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies.cast("long"))))
            .select(*messages.columns, "batch_id"))


def time_batches(messages: DataFrame, seconds: int = 30) -> tuple[DataFrame, int]:
    """``batch_id`` by append time: windows of ``seconds`` from the earliest timestamp.

    Returns the messages with ``batch_id`` and the number of windows (last id + 1).
    The earliest and latest timestamps are one aggregate row read on the driver.
    """
    bounds = messages.agg(F.min(F.unix_micros("timestamp")).alias("lo"),
                          F.max(F.unix_micros("timestamp")).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return messages.withColumn("batch_id", F.lit(None).cast("bigint")), 0
    width = seconds * 1_000_000
    with_id = messages.withColumn(
        "batch_id", F.floor((F.unix_micros("timestamp") - F.lit(bounds["lo"])) / width).cast("bigint"))
    return with_id, (bounds["hi"] - bounds["lo"]) // width + 1


def write_batches_replay_safe(rows: DataFrame, path: str, run_id: str,
                              columns: list[str] | None = None) -> None:
    """Write every batch of ``rows`` (with ``batch_id``) to its (run_id, batch_id)
    partition, replacing earlier writes of the same batches, in a single job.  Adaptive
    execution sizes the writer tasks, so a small batch gets one file and a busy one many tasks."""
    columns = columns or RAW_COLUMN_NAMES
    (rows.select(*columns, "batch_id").withColumn("run_id", F.lit(run_id))
     .hint("rebalance", F.col("batch_id"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id", "batch_id").parquet(path))


def batch_report(spark: SparkSession, counts: DataFrame, n_batches: int) -> DataFrame:
    """One row per batch id 0..n_batches-1 (empty batches included) with its counts."""
    ids = spark.range(0, n_batches).withColumnRenamed("id", "batch_id")
    return ids.join(counts, "batch_id", "left").na.fill(0, subset=[c for c in counts.columns if c != "batch_id"])


def parsed_with_trace(messages: DataFrame) -> DataFrame:
    """Parsed messages keeping their trace, append time and batch id."""
    return parse_payloads(messages, keep=[*TRACE_COLUMNS, "timestamp", "batch_id"])


# The batch reports in SQL (DuckDB dialect), used to test the jobs built on this module.
OFFSET_BATCH_COUNTS_SQL = PARSED_MESSAGES_CTE + """
SELECT CAST((row_number() OVER (PARTITION BY topic, partition ORDER BY "offset") - 1) // 1000 AS BIGINT)
         AS batch_id, accepted
FROM parsed
"""

BATCH_ROW_COUNTS_SQL = "WITH batches AS (" + OFFSET_BATCH_COUNTS_SQL + """)
SELECT batch_id, count(*) AS messages, count(*) FILTER (WHERE accepted) AS rows,
       count(*) FILTER (WHERE accepted) = 0 AS skipped
FROM batches GROUP BY 1
"""

APPEND_BATCHES_SQL = PARSED_MESSAGES_CTE + """,
bounds AS (SELECT min(epoch_us(timestamp)) AS lo, max(epoch_us(timestamp)) AS hi FROM topic_messages),
ids AS (SELECT UNNEST(generate_series(0, (hi - lo) // 30000000)) AS batch_id FROM bounds),
rows AS (
  SELECT (epoch_us(m.timestamp) - b.lo) // 30000000 AS batch_id
  FROM parsed p JOIN topic_messages m USING (topic, partition, "offset"), bounds b
  WHERE p.accepted),
counts AS (SELECT batch_id, count(*) AS n FROM rows GROUP BY 1)
SELECT CAST(i.batch_id AS BIGINT) AS batch_id, coalesce(c.n, 0) AS rows, coalesce(c.n, 0) > 0 AS written
FROM ids i LEFT JOIN counts c USING (batch_id)
"""
