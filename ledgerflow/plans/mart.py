"""The daily mart: figures of each chain and day, stored for dashboards and kept current.

The mart is a folder with one partition for each day, named by a catalog view that every session can
read.  A refresh computes and rewrites only the days on which a merge into the staged table changed
rows.  The view knows the latest refresh, so days that it left alone need no rewriting either to show
what they held before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.records import utc_date
from ledgerflow.operators.merge import MERGED_STAGING_SQL, PARTITION, on_dates, read_staging_table
from ledgerflow.operators.staging import STAGED_TRANSACTIONS_SQL
from ledgerflow.plans.activity import address_roles

FIGURES = ["tx_count", "active_addresses", "total_value_eth", "total_fee_eth"]
MART_SCHEMA = ("chain string, tx_count bigint, active_addresses bigint, total_value_eth double, total_fee_eth double, "
               "previous_tx_count bigint, refresh string, day date")


def daily_figures(staged: DataFrame) -> DataFrame:
    """Per chain and UTC day of block time: transactions, active addresses, value and fees."""
    daily = staged.withColumn("day", utc_date(F.col("block_timestamp"))).filter("day IS NOT NULL")
    totals = daily.groupBy("chain", "day").agg(
        F.count("*").alias("tx_count"), F.coalesce(F.sum("value_eth"), F.lit(0.0)).alias("total_value_eth"),
        F.coalesce(F.sum("tx_fee_eth"), F.lit(0.0)).alias("total_fee_eth"))
    active = (address_roles(daily, extra=["day"]).select("chain", "day", "address").distinct()
              .groupBy("chain", "day").agg(F.count("*").alias("active_addresses")))
    return (totals.join(active, ["chain", "day"], "left")
            .select("chain", "day", "tx_count", F.coalesce("active_addresses", F.lit(0).cast("long")).alias("active_addresses"),
                    "total_value_eth", "total_fee_eth"))


def _publish(spark: SparkSession, path: str, name: str, refresh: str) -> DataFrame:
    spark.sql(f"""
        CREATE OR REPLACE VIEW {name} AS
        SELECT chain, CAST(day AS DATE) AS day, {', '.join(FIGURES)},
               CASE WHEN refresh = '{refresh}' THEN previous_tx_count ELSE tx_count END AS previous_tx_count
        FROM parquet.`{path}` WHERE tx_count > 0""")
    return spark.table(name)


def _write(figures: DataFrame, path: str) -> None:
    (figures.select("chain", *FIGURES, "previous_tx_count", "refresh", "day").coalesce(1)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def create_daily_mart(spark: SparkSession, staging_path: str, path: str, name: str) -> DataFrame:
    """Store the figures of the whole staged table at ``path`` and name them ``name`` in the catalog."""
    figures = daily_figures(read_staging_table(spark, staging_path))
    # A day without transactions, so that the folder has a schema even for an empty table.
    empty = spark.createDataFrame([(None, 0, 0, 0.0, 0.0)], "chain string, tx_count long, active_addresses long, "
                                                            "total_value_eth double, total_fee_eth double")
    figures = figures.unionByName(empty.withColumn("day", F.lit("0001-01-01").cast("date")))
    refresh = uuid.uuid4().hex
    _write(figures.withColumns({"previous_tx_count": F.lit(None).cast("long"), "refresh": F.lit(refresh)}), path)
    return _publish(spark, path, name, refresh)


def refresh_daily_mart(spark: SparkSession, staging_path: str, path: str, name: str, changes: DataFrame) -> DataFrame:
    """Bring the mart up to date after a merge into the staged table; ``changes`` is what the merge returned.

    ``previous_tx_count`` shows each row's count before this refresh.  Rows left without transactions
    stay in their partition with a count of 0, which the view leaves out.
    """
    touched = changes.select(PARTITION).union(changes.filter("replaced IS NOT NULL").select(f"replaced.{PARTITION}"))
    days = [r[0] for r in touched.distinct().collect() if r[0] is not None]
    refresh = uuid.uuid4().hex
    if days:
        before = (spark.read.schema(MART_SCHEMA).parquet(path).filter(on_dates(days, "day") & (F.col("tx_count") > 0))
                  .select("chain", "day", F.col("tx_count").alias("previous_tx_count")))
        now = daily_figures(read_staging_table(spark, staging_path, days))
        figures = now.join(before, ["chain", "day"], "full").fillna(0, FIGURES).withColumn("refresh", F.lit(refresh))
        _write(figures.checkpoint(), path)
    return _publish(spark, path, name, refresh)


# The refreshed mart in SQL (DuckDB dialect), used to test it: a full rebuild over the merged table,
# next to the counts before.
_DAYS = """
SELECT chain, CAST(block_timestamp AS DATE) AS day, count(*) AS tx_count, coalesce(sum(value_eth), 0) AS total_value_eth,
       coalesce(sum(tx_fee_eth), 0) AS total_fee_eth
FROM {} WHERE block_timestamp IS NOT NULL GROUP BY 1, 2
"""

REFRESHED_MART_SQL = f"""
WITH before AS ({STAGED_TRANSACTIONS_SQL}), after AS ({MERGED_STAGING_SQL}),
days_before AS ({_DAYS.format("before")}), days_after AS ({_DAYS.format("after")}),
active AS (
  SELECT chain, day, count(DISTINCT address) AS n FROM (
    SELECT chain, CAST(block_timestamp AS DATE) AS day, unnest([from_address, to_address]) AS address
    FROM after WHERE block_timestamp IS NOT NULL)
  WHERE address <> '' GROUP BY 1, 2)
SELECT a.chain, a.day, a.tx_count, coalesce(active.n, 0) AS active_addresses, a.total_value_eth, a.total_fee_eth,
       b.tx_count AS previous_tx_count
FROM days_after a LEFT JOIN active USING (chain, day) LEFT JOIN days_before b USING (chain, day)
"""
