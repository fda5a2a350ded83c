"""Filling holes in the raw table from the message log and the archived blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.staging import DEDUP_ORDER
from ledgerflow.schemas import RAW_COLUMN_NAMES

KEY = ["chain", "tx_hash", "block_number"]


def missing_rows(raw: DataFrame, logged: DataFrame, archived: DataFrame) -> DataFrame:
    """One row for each chain, hash and block that ``logged`` or ``archived`` holds and ``raw`` lacks.

    Rows without a real block number and time could not be decoded and do not count.  Logged rows go
    before archived ones, then the staging order decides.
    """
    candidates = (logged.select(*RAW_COLUMN_NAMES).withColumn("source", F.lit("log"))
                  .unionByName(archived.select(*RAW_COLUMN_NAMES).withColumn("source", F.lit("blocks")))
                  .filter((F.col("block_number") > 0) & (F.unix_micros("block_timestamp") > 0)))
    first = Window.partitionBy(*KEY).orderBy(F.desc("source"), *[F.col(c).asc_nulls_first() for c in DEDUP_ORDER if c not in KEY])
    return (candidates.join(raw.select(*KEY), KEY, "left_anti")
            .withColumn("_n", F.row_number().over(first)).filter("_n = 1").drop("_n"))


def repair_raw_table(spark: SparkSession, path: str, logged: DataFrame, archived: DataFrame) -> DataFrame:
    """Append what the raw table at ``path`` lacks and return it, with its ``source``.

    The rows are fixed before they are written, so the result is what was appended.
    """
    rows = missing_rows(spark.read.parquet(path), logged, archived).checkpoint()
    if not rows.isEmpty():
        rows.select(*RAW_COLUMN_NAMES).write.mode("append").parquet(path)
    return rows
