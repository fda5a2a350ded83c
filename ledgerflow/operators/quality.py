"""Data tests and contract checks on tables.

Each check reads its table once and aggregates; results are small reports (one row
per value, column or chain), never the table itself on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.schemas import RAW_COLUMN_NAMES, REQUIRED_COLUMNS


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring in more than one row, with their counts.

    No rows means the test passes.  Counting aggregates map-side first, so a value
    repeated in a third of all rows costs one partial count per task.
    """
    return (df.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1))


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per tested column: rows where it is null, and 'pass' or 'fail'.  One scan for
    all columns."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("failures"))
        for c in columns])).alias("r")).select("r.*")
    return stacked.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def not_null_failures(df: DataFrame, columns: list[str]) -> DataFrame:
    """The failing rows themselves: rows where any tested column is null."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)


def schema_violation(required: list[str] = REQUIRED_COLUMNS) -> Column:
    """Reason a row breaks the raw table's contract (first required column that is
    null), or null when it holds."""
    reason = F.lit(None).cast("string")
    for c in reversed(required):
        reason = F.when(F.col(c).isNull(), F.lit(f"null {c}")).otherwise(reason)
    return reason


def enforce_table_schema(rows: DataFrame) -> DataFrame:
    """Rows held to the table's 12 typed columns, with ``accepted`` and ``reason``."""
    typed = rows.select(*RAW_COLUMN_NAMES)
    return typed.withColumn("reason", schema_violation()) \
        .withColumn("accepted", F.col("reason").isNull()) \
        .select(*RAW_COLUMN_NAMES, "accepted", "reason")


def raw_quality_report(raw: DataFrame) -> DataFrame:
    """One row per chain: volumes, nulls, defaults, repeats and contract breaks.

    One scan and three shrinking aggregations: whole rows with their multiplicity,
    then per (chain, hash), then per chain.  Each grouping combines map-side first, so
    repeated rows and hot hashes stay cheap.  Whole rows are identified within their
    (chain, hash) by two independent 64- and 32-bit hashes of all columns plus a mask of
    the null columns, so the first shuffle carries a few dozen bytes per row instead of
    the calldata; two distinct rows of one hash would have to collide on 96 bits.
    """
    flags = {
        "null_block": F.col("block_number").isNull() | F.col("block_timestamp").isNull(),
        "epoch_zero": F.coalesce(F.unix_micros(F.col("block_timestamp")) == 0, F.lit(False)),
        "empty_hash": F.col("tx_hash") == "",
        "empty_sender": F.coalesce(F.col("from_address") == "", F.lit(False)),
        "contract_creations": F.coalesce(F.col("to_address") == "", F.lit(False)),
        "null_amounts": F.col("value_eth").isNull() | F.col("gas_price_gwei").isNull()
        | F.col("tx_fee_eth").isNull(),
        "null_ingested": F.col("ingested_at").isNull(),
    }
    null_mask = sum(F.when(F.col(c).isNull(), 1 << i).otherwise(0) for i, c in enumerate(RAW_COLUMN_NAMES))
    identity = [F.col("chain"), F.col("tx_hash"), F.xxhash64(*RAW_COLUMN_NAMES).alias("_h64"),
                F.hash(*RAW_COLUMN_NAMES).alias("_h32"), null_mask.alias("_nulls")]
    whole = raw.groupBy(*identity).agg(
        F.count(F.lit(1)).alias("n"), *[F.max(cond).alias(name) for name, cond in flags.items()])
    per_hash = whole.groupBy("chain", "tx_hash").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.sum(F.when(F.col(name), F.col("n")).otherwise(0)).alias(name) for name in flags])
    per_chain = per_hash.groupBy("chain").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_hashes"),
        F.sum("distinct_rows").alias("distinct_rows"),
        *[F.sum(name).alias(name) for name in flags])
    return per_chain.select(
        "chain", F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_hashes").cast("bigint").alias("distinct_hashes"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        *[F.col(name).cast("bigint").alias(name) for name in flags])


# ---------------------------------------------------------------- the same checks in SQL
# DuckDB SQL over the landed tables, used to test the checks above.

DUPLICATE_HASHES_SQL = """
SELECT tx_hash AS value, count(*) AS n_records
FROM raw_transactions WHERE tx_hash IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS failures, "
    f"CASE WHEN count(*) FILTER (WHERE {c} IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status "
    f"FROM raw_transactions"
    for c in RAW_COLUMN_NAMES)

SCHEMA_ENFORCEMENT_SQL = """
SELECT chain, tx_hash, block_number, block_timestamp, from_address, to_address, value_eth,
       gas_limit, gas_price_gwei, tx_fee_eth, input_data, ingested_at,
       block_number IS NOT NULL AND block_timestamp IS NOT NULL AS accepted,
       CASE WHEN block_number IS NULL THEN 'null block_number'
            WHEN block_timestamp IS NULL THEN 'null block_timestamp' END AS reason
FROM raw_transactions
"""

RAW_QUALITY_REPORT_SQL = """
WITH per_chain AS (
  SELECT chain, count(*) AS rows, count(DISTINCT tx_hash) AS distinct_hashes,
         count(*) FILTER (WHERE block_number IS NULL OR block_timestamp IS NULL) AS null_block,
         count(*) FILTER (WHERE epoch_us(block_timestamp) = 0) AS epoch_zero,
         count(*) FILTER (WHERE tx_hash = '') AS empty_hash,
         count(*) FILTER (WHERE from_address = '') AS empty_sender,
         count(*) FILTER (WHERE to_address = '') AS contract_creations,
         count(*) FILTER (WHERE value_eth IS NULL OR gas_price_gwei IS NULL OR tx_fee_eth IS NULL) AS null_amounts,
         count(*) FILTER (WHERE ingested_at IS NULL) AS null_ingested
  FROM raw_transactions GROUP BY 1),
whole AS (
  SELECT chain, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM raw_transactions) GROUP BY 1)
SELECT p.chain, p.rows, p.distinct_hashes, p.rows - w.distinct_rows AS repeated_rows, p.null_block,
       p.epoch_zero, p.empty_hash, p.empty_sender, p.contract_creations, p.null_amounts, p.null_ingested
FROM per_chain p JOIN whole w ON w.chain = p.chain
"""
