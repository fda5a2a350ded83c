"""The staging model: one row per transaction hash, the copy at the earliest block.

Hashes compare as exact text and the chain is not part of the key.  The winning row
is the first under (block_timestamp, ingested_at, then every other column), nulls
first, so the result is fully determined whatever the input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.schemas import RAW_COLUMN_NAMES

# Columns that order the copies of one hash, most significant first.
DEDUP_ORDER = [
    "block_timestamp", "ingested_at", "chain", "block_number", "from_address", "to_address",
    "value_eth", "gas_limit", "gas_price_gwei", "tx_fee_eth", "input_data",
]


def dedup_transactions(raw: DataFrame, key: str = "tx_hash", calldata: bool = True) -> DataFrame:
    """Keep the earliest copy of each hash, the row itself unchanged.

    Without ``calldata`` the result lacks ``input_data``, by far the widest column, which is
    then neither read nor shuffled.  It is the last column of the order, so copies that only it
    tells apart are equal in all others and the remaining columns stay the same.

    ``row_number() = 1`` over a window compiles to a partial ``WindowGroupLimit`` before
    the shuffle and a final one after it: each map task forwards at most one row per
    hash, so a hash repeated across a third of the table cannot swamp one reducer.
    """
    dropped = [] if calldata else ["input_data"]
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in DEDUP_ORDER if c not in dropped])
    return (raw.select(*[c for c in RAW_COLUMN_NAMES if c not in dropped])
            .withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1)
            .drop("_rn"))


def staging_sql(source: str, key: str = "tx_hash") -> str:
    """The staging model as Spark SQL over the table or view ``source``: the same
    first-copy rule as ``dedup_transactions``, for views that must be re-planned on
    every read."""
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in DEDUP_ORDER)
    columns = ", ".join(RAW_COLUMN_NAMES)
    return (f"SELECT {columns} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) "
            f"AS _rn FROM {source}) WHERE _rn = 1")


def compact_rows(raw: DataFrame) -> DataFrame:
    """Distinct whole rows (nulls equal to nulls); rows differing anywhere all stay.

    A hash aggregate over all 12 columns: repeats collapse map-side before the shuffle.
    """
    return raw.select(*RAW_COLUMN_NAMES).dropDuplicates(RAW_COLUMN_NAMES)


# The staging model in SQL (DuckDB dialect), used to test the plan above: the first
# copy per hash under the same order, nulls first.
STAGED_TRANSACTIONS_CTE = """
WITH staged AS (
  SELECT * FROM raw_transactions
  QUALIFY row_number() OVER (
    PARTITION BY tx_hash
    ORDER BY block_timestamp ASC NULLS FIRST, ingested_at ASC NULLS FIRST, chain ASC NULLS FIRST,
             block_number ASC NULLS FIRST, from_address ASC NULLS FIRST, to_address ASC NULLS FIRST,
             value_eth ASC NULLS FIRST, gas_limit ASC NULLS FIRST, gas_price_gwei ASC NULLS FIRST,
             tx_fee_eth ASC NULLS FIRST, input_data ASC NULLS FIRST) = 1)
"""

STAGED_TRANSACTIONS_SQL = STAGED_TRANSACTIONS_CTE + """
SELECT chain, tx_hash, block_number, block_timestamp, from_address, to_address, value_eth,
       gas_limit, gas_price_gwei, tx_fee_eth, input_data, ingested_at
FROM staged
"""

DISTINCT_RAW_ROWS_SQL = """
SELECT DISTINCT chain, tx_hash, block_number, block_timestamp, from_address, to_address, value_eth,
       gas_limit, gas_price_gwei, tx_fee_eth, input_data, ingested_at
FROM raw_transactions
"""
