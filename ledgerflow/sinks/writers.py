"""Writing the raw table and derived tables.

Plain appends are at-least-once.  Replay-safe appends tie every written batch to a
(run_id, batch_id) partition and overwrite that partition dynamically, so writing a
batch again replaces it instead of adding to it.  Stored models are written as a new
version and then published by swapping the name, so readers never see a half-written
table.
"""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.records import utc_date
from ledgerflow.schemas import RAW_COLUMN_NAMES, raw_schema_with

log = logging.getLogger("ledgerflow")

BATCH_COLUMNS = ["run_id", "batch_id"]


def append_batch(rows: DataFrame, path: str, batch_id: int | None = None,
                 fmt: str = "parquet", options: dict[str, str] | None = None) -> int:
    """Append ``rows`` (12 raw columns, in order) to the table at ``path``.

    The batch is persisted so that counting and writing read the input once; an empty
    batch writes nothing.  Returns the number of rows.
    """
    batch = rows.select(*RAW_COLUMN_NAMES).persist()
    try:
        n = batch.count()
        log.info("batch %s: %d rows", batch_id, n)
        if n > 0:
            batch.write.format(fmt).options(**(options or {})).mode("append").save(path)
        return n
    finally:
        batch.unpersist()


def run_id_for(checkpoint: str) -> str:
    """A stable run id for a checkpoint folder: restarts on the same checkpoint share it,
    a fresh checkpoint gets a new one, so it never overwrites an older run's batches."""
    return hashlib.sha256(checkpoint.encode("utf-8")).hexdigest()[:16]


def write_batch_replay_safe(rows: DataFrame, path: str, run_id: str, batch_id: int,
                            columns: list[str] | None = None, fmt: str = "parquet") -> int:
    """Write one batch to its own (run_id, batch_id) partition, replacing any earlier
    write of the same batch.  Empty batches write nothing.  Returns the row count."""
    columns = columns or RAW_COLUMN_NAMES
    batch = rows.select(*columns).persist()
    try:
        n = batch.count()
        log.info("batch %s/%s: %d rows", run_id, batch_id, n)
        if n > 0:
            (batch.withColumn("run_id", F.lit(run_id)).withColumn("batch_id", F.lit(int(batch_id)))
             .write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*BATCH_COLUMNS).save(path))
        return n
    finally:
        batch.unpersist()


def read_written(spark: SparkSession, path: str, schema: str | T.StructType, fmt: str = "parquet") -> DataFrame:
    """What a job wrote to ``path``; no rows when it had nothing to write and so made no folder."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_batched_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A raw table written by ``write_batch_replay_safe``, without its batch columns."""
    schema = raw_schema_with(("run_id", "string"), ("batch_id", "bigint"))
    return read_written(spark, path, schema, fmt).select(*RAW_COLUMN_NAMES)


def export_partitioned(raw: DataFrame, path: str) -> None:
    """Write the raw table partitioned by chain and UTC block date.

    Rows are gathered by chain and date, and adaptive execution splits or merges the
    partitions by their measured size: a small day gets one file, and a chain-day holding
    most rows is written by many tasks.
    """
    (raw.select(*RAW_COLUMN_NAMES).withColumn("block_date", utc_date(F.col("block_timestamp")))
     .hint("rebalance", F.col("chain"), F.col("block_date"))
     .write.mode("overwrite").partitionBy("chain", "block_date").parquet(path))


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with its partition columns typed (``block_date`` a date)."""
    schema = raw_schema_with(("block_date", "date"))
    return spark.read.schema(schema).parquet(path).select(*RAW_COLUMN_NAMES, "block_date")


def publish_version(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` as the catalog table ``name``, replacing what an earlier call stored under it.

    Each call writes a table of its own, ``<name>__<version>``, in the warehouse, and then points the
    catalog entry ``name`` at it.  That last step is a single catalog operation, so readers in any
    session see the old or the new rows, never a mix, and a failed run leaves the old ones in place.
    Queries that still read an earlier version go on undisturbed; its table can be dropped later.
    """
    spark = df.sparkSession
    version = f"{name}__{uuid.uuid4().hex}"
    df.write.format(fmt).saveAsTable(version)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {version}")
    return spark.table(name)


# The export's rows in SQL (DuckDB dialect), used to test ``export_partitioned``: every
# raw row with its UTC block date.
RAW_WITH_BLOCK_DATE_SQL = """
SELECT chain, tx_hash, block_number, block_timestamp, from_address, to_address, value_eth,
       gas_limit, gas_price_gwei, tx_fee_eth, input_data, ingested_at,
       CASE WHEN block_timestamp IS NOT NULL
            THEN DATE '1970-01-01' + CAST(floor(epoch(block_timestamp) / 86400) AS INTEGER) END AS block_date
FROM raw_transactions
"""
