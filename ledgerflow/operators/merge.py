"""A stored staging table kept up to date by merges.

The table holds one row per hash (the staging order's first copy), partitioned by the
UTC date of its block time (rows without a block time share one partition).  A merge
finds the stored copies of the incoming hashes on two narrow columns, decides which
incoming rows come first, and rewrites only the dates that gain or lose one of them;
every other partition is left alone.  New rows mostly carry recent block times, so a
micro-batch usually rewrites the latest day.  Merging the same rows again writes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.records import utc_date
from ledgerflow.operators.messages import PARSED_MESSAGES_CTE
from ledgerflow.operators.staging import DEDUP_ORDER, dedup_transactions
from ledgerflow.schemas import RAW_COLUMN_NAMES, RAW_SCHEMA
from ledgerflow.sinks.writers import read_written

PARTITION = "block_date"
# True in the row that marks a date whose last row has moved away.
EMPTIED = "emptied"
# A join may hand this many keys to every task, by way of the driver.  More are shuffled.
BROADCAST_KEYS = 100_000
TABLE_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField(PARTITION, T.DateType()), T.StructField(EMPTIED, T.BooleanType())])


def _with_partition(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION, utc_date(F.col("block_timestamp"))).withColumn(EMPTIED, F.lit(False))


def _write(df: DataFrame, path: str, mode: str) -> None:
    writer = df.hint("rebalance", F.col(PARTITION)).write.mode(mode).partitionBy(PARTITION)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    rows = read_written(spark, path, TABLE_SCHEMA)
    return rows.filter(~F.coalesce(EMPTIED, F.lit(False)))


def create_staging_table(raw: DataFrame, path: str) -> None:
    """Write the staging model of ``raw`` as the initial stored table."""
    _write(_with_partition(dedup_transactions(raw)), path, "overwrite")


def read_staging_table(spark: SparkSession, path: str, dates: list[dt.date] | None = None) -> DataFrame:
    """The stored rows, or only those of the given block dates."""
    rows = _stored(spark, path)
    return (rows if dates is None else rows.filter(on_dates(dates))).select(*RAW_COLUMN_NAMES)


def on_dates(dates: Iterable[dt.date | None], column: str = PARTITION) -> Column:
    """True for rows on one of ``dates``, of which one can be null."""
    dates = set(dates)
    known = F.col(column).isin([d for d in dates if d is not None])
    return F.coalesce(known, F.lit(False)) | (F.col(column).isNull() if None in dates else F.lit(False))


def shuffled_if_many(keys: DataFrame) -> DataFrame:
    """``keys`` for the right side of a join.  Their stored size says little about the memory that they take
    once sent to every task, so large numbers of them are never sent there."""
    return keys.hint("merge") if keys.count() > BROADCAST_KEYS else keys


def merge_into_staging(spark: SparkSession, path: str, new_rows: DataFrame) -> DataFrame:
    """Upsert ``new_rows`` (12 raw columns) into the stored staging table at ``path``.

    A new hash is inserted; a stored row is replaced only when a new row comes first in the staging
    order.  Returns the rows put in, with their ``block_date`` and, in ``replaced``, the chain and date of
    the row that each one replaced.  Only lists of dates, at most one entry per day of data, reach the driver.
    """
    incoming = dedup_transactions(new_rows).checkpoint()
    stored = _stored(spark, path)
    hashes = shuffled_if_many(incoming.select(F.col("tx_hash").alias("_hash")))
    same_hash = F.col("tx_hash").eqNullSafe(F.col("_hash"))
    holding = stored.select("tx_hash", PARTITION).join(hashes, same_hash, "left_semi").select(PARTITION).distinct().collect()
    known = stored.filter(on_dates(r[0] for r in holding)).join(hashes, same_hash, "left_semi")

    both = (_with_partition(known.select(*RAW_COLUMN_NAMES)).withColumn("_new", F.lit(False))
            .unionByName(_with_partition(incoming).withColumn("_new", F.lit(True))))
    copies = Window.partitionBy("tx_hash")
    first = F.row_number().over(copies.orderBy(*[F.col(c).asc_nulls_first() for c in DEDUP_ORDER], "_new"))
    replaced = F.max(F.when(~F.col("_new"), F.struct("chain", PARTITION))).over(copies)
    changes = (both.withColumns({"_first": first, "replaced": replaced}).filter("_first = 1 AND _new")
               .drop("_first", "_new").checkpoint())

    gained = {r[0] for r in changes.select(PARTITION).distinct().collect()}
    lost = {r[0] for r in changes.filter("replaced IS NOT NULL").select(f"replaced.{PARTITION}").distinct().collect()}
    if gained:
        moved = shuffled_if_many(changes.select(F.col("tx_hash").alias("_hash")))
        rows = stored.filter(on_dates(gained | lost)).join(moved, same_hash, "left_anti").unionByName(changes.drop("replaced"))
        # Only dates that get a row are overwritten, so a date that may have lost its last one gets a marker.
        markers = [(*[None] * len(RAW_COLUMN_NAMES), d, True) for d in lost - gained]
        if markers:
            rows = rows.unionByName(spark.createDataFrame(markers, TABLE_SCHEMA))
        _write(rows, path, "overwrite")
    return changes.drop(EMPTIED)


# The merge's result in SQL (DuckDB dialect), used to test it: the staging model over
# the raw table plus the accepted rows of the log, whatever the batching.
MERGED_STAGING_SQL = PARSED_MESSAGES_CTE + """,
combined AS (
  SELECT chain, tx_hash, block_number, CAST(block_timestamp AS TIMESTAMP) AS block_timestamp,
         from_address, to_address, value_eth, gas_limit, gas_price_gwei, tx_fee_eth, input_data,
         CAST(ingested_at AS TIMESTAMP) AS ingested_at
  FROM raw_transactions
  UNION ALL
  SELECT chain, tx_hash, block_number, block_timestamp, from_address, to_address, value_eth,
         gas_limit, gas_price_gwei, tx_fee_eth, input_data, ingested_at
  FROM parsed WHERE accepted)
SELECT * FROM combined
QUALIFY row_number() OVER (
  PARTITION BY tx_hash
  ORDER BY block_timestamp ASC NULLS FIRST, ingested_at ASC NULLS FIRST, chain ASC NULLS FIRST,
           block_number ASC NULLS FIRST, from_address ASC NULLS FIRST, to_address ASC NULLS FIRST,
           value_eth ASC NULLS FIRST, gas_limit ASC NULLS FIRST, gas_price_gwei ASC NULLS FIRST,
           tx_fee_eth ASC NULLS FIRST, input_data ASC NULLS FIRST) = 1
"""
