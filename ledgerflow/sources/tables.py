"""Reading the landed tables.

Each table is a Parquet dataset named ``<folder>/<name>.parquet``.  Reads are lazy and
declare nothing beyond the path, so Catalyst prunes columns and pushes filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import RAW_COLUMN_NAMES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table as a batch DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def scan_raw_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The declared raw table, all 12 columns in table order."""
    return read_table(spark, folder, "raw_transactions").select(*RAW_COLUMN_NAMES)


# The declared raw table in SQL (DuckDB dialect), used to test ``scan_raw_transactions``.
RAW_TABLE_SQL = """
SELECT chain, tx_hash, block_number, block_timestamp, from_address, to_address, value_eth,
       gas_limit, gas_price_gwei, tx_fee_eth, input_data, ingested_at
FROM raw_transactions
"""
