"""Raw block transactions to the 12-column transaction record.

Every step is a built-in expression over the whole table, so one projection does the
decoding, unit conversion, fee estimate, address normalisation and provenance stamp
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.hexcodec import hex_to_decimal_text, hex_to_double, hex_to_long
from ledgerflow.functions.records import epoch_to_timestamp, normalize_address, truncate_to_second
from ledgerflow.functions.units import DEFAULT_GAS_UNITS, estimate_fee, gas_price_in_gwei, value_in_eth
from ledgerflow.schemas import RAW_COLUMN_NAMES
from ledgerflow.sources.blocks import EXPLODED_TRANSACTIONS_CTE

_KEYS = ["chain", "hash", "tx_index"]


def decode_hex_quantities(txs: DataFrame) -> DataFrame:
    """Decoded quantities of exploded transactions: exact decimal text for the amounts,
    bigint (null beyond range) for counters, 0 for anything malformed."""
    return txs.select(
        *_KEYS,
        hex_to_decimal_text(F.col("value")).alias("value_wei"),
        hex_to_decimal_text(F.col("gasPrice")).alias("gas_price_wei"),
        hex_to_long(F.col("gas")).alias("gas"),
        hex_to_long(F.col("blockNumber")).alias("block_number"),
        hex_to_long(F.col("block_timestamp_hex")).alias("block_time"),
    )


def _decimal_text_to_double(c: Column) -> Column:
    return c.try_cast("double")


def value_in_eth_of(decoded: DataFrame) -> DataFrame:
    return decoded.select(*_KEYS, value_in_eth(_decimal_text_to_double(F.col("value_wei"))).alias("value_eth"))


def gas_price_in_gwei_of(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        *_KEYS, gas_price_in_gwei(_decimal_text_to_double(F.col("gas_price_wei"))).alias("gas_price_gwei"))


def estimate_fee_of(decoded: DataFrame, gas_units: int = DEFAULT_GAS_UNITS) -> DataFrame:
    return decoded.select(
        *_KEYS, estimate_fee(_decimal_text_to_double(F.col("gas_price_wei")), gas_units).alias("tx_fee_eth"))


def normalize_addresses_of(txs: DataFrame) -> DataFrame:
    return txs.select(*_KEYS, normalize_address(F.col("from")).alias("from_address"),
                      normalize_address(F.col("to")).alias("to_address"))


def default_input_data_of(txs: DataFrame) -> DataFrame:
    return txs.select(*_KEYS, F.when(F.col("has_input"), F.col("input"))
                      .otherwise(F.lit("0x")).alias("input_data"))


def stamp_provenance_of(txs: DataFrame, clock: Column | None = None) -> DataFrame:
    """Chain label and ingestion time in whole seconds.  Without a clock column the
    job's own current time is used, read once per query."""
    ingested = truncate_to_second(clock if clock is not None else F.current_timestamp())
    return txs.select(*_KEYS, ingested.alias("ingested_at"))


def normalize_transactions(txs: DataFrame, clock: Column | None = None,
                           gas_units: int = DEFAULT_GAS_UNITS) -> DataFrame:
    """The 12-column record from exploded raw transactions.

    ``clock`` defaults to the response's ``fetched_at``; amounts are decoded to the
    nearest double directly from hex, so widths beyond 64 bits never overflow.
    """
    clock = clock if clock is not None else F.col("fetched_at")
    price = hex_to_double(F.col("gasPrice"))
    return txs.select(
        F.col("chain"),
        F.col("hash").alias("tx_hash"),
        hex_to_long(F.col("blockNumber")).alias("block_number"),
        epoch_to_timestamp(hex_to_long(F.col("block_timestamp_hex"))).alias("block_timestamp"),
        normalize_address(F.col("from")).alias("from_address"),
        normalize_address(F.col("to")).alias("to_address"),
        value_in_eth(hex_to_double(F.col("value"))).alias("value_eth"),
        hex_to_long(F.col("gas")).alias("gas_limit"),
        gas_price_in_gwei(price).alias("gas_price_gwei"),
        estimate_fee(price, gas_units).alias("tx_fee_eth"),
        F.when(F.col("has_input"), F.col("input")).otherwise(F.lit("0x")).alias("input_data"),
        truncate_to_second(clock).alias("ingested_at"),
    ).select(*RAW_COLUMN_NAMES)


# Decoded quantities in SQL (DuckDB dialect), used to test ``decode_hex_quantities``:
# amounts as exact decimal text (exact up to 128 bits in this dialect), counters as
# bigint, anything malformed as zero.
_VALID_HEX = "regexp_full_match({c}, '(0[xX])?[0-9a-fA-F]+')"


def _sql_amount(c: str) -> str:
    digits = f"regexp_replace({c}, '^0[xX]', '')"
    return (f"CASE WHEN {_VALID_HEX.format(c=c)} THEN CAST(TRY_CAST('0x' || {digits} AS UHUGEINT) AS VARCHAR) "
            f"ELSE '0' END")


def _sql_counter(c: str) -> str:
    digits = f"regexp_replace({c}, '^0[xX]', '')"
    return f"CASE WHEN {_VALID_HEX.format(c=c)} THEN TRY_CAST('0x' || {digits} AS BIGINT) ELSE 0 END"


DECODED_QUANTITIES_SQL = EXPLODED_TRANSACTIONS_CTE + f"""
SELECT chain, hash, tx_index,
       {_sql_amount("value")} AS value_wei, {_sql_amount('"gasPrice"')} AS gas_price_wei,
       {_sql_counter("gas")} AS gas, {_sql_counter('"blockNumber"')} AS block_number,
       {_sql_counter("block_timestamp_hex")} AS block_time
FROM (SELECT chain, tx_index, block_timestamp_hex,
             json_extract_string(tx, '$.hash') AS hash, json_extract_string(tx, '$.value') AS value,
             json_extract_string(tx, '$.gasPrice') AS "gasPrice", json_extract_string(tx, '$.gas') AS gas,
             json_extract_string(tx, '$.blockNumber') AS "blockNumber"
      FROM exploded)
"""


def _sql_wide(c: str) -> str:
    digits = f"regexp_replace({c}, '^0[xX]', '')"
    return (f"CASE WHEN {_VALID_HEX.format(c=c)} THEN TRY_CAST('0x' || {digits} AS UHUGEINT) "
            f"ELSE CAST(0 AS UHUGEINT) END")


# Normalised records in SQL (DuckDB dialect), used to test the normalisation: amounts
# are rounded half up on the exact integer quotient in 128-bit arithmetic, which can
# differ from the double-based rule only at exact decimal ties.
NORMALIZED_CTE = EXPLODED_TRANSACTIONS_CTE + f""",
fields AS (
  SELECT chain, fetched_at, requested, tx_index, block_timestamp_hex,
         json_extract_string(tx, '$.hash') AS hash, json_extract_string(tx, '$.blockNumber') AS block_hex,
         json_extract_string(tx, '$.from') AS sender, json_extract_string(tx, '$.to') AS recipient,
         json_extract_string(tx, '$.value') AS value, json_extract_string(tx, '$.gas') AS gas,
         json_extract_string(tx, '$.gasPrice') AS price, json_extract_string(tx, '$.input') AS input,
         json_exists(tx, '$.input') AS has_input
  FROM exploded),
amounts AS (
  SELECT *, {_sql_wide("value")} AS wei, {_sql_wide("price")} AS price_wei,
         {_sql_counter("block_timestamp_hex")} AS block_s
  FROM fields),
normalized AS (
  SELECT chain, fetched_at, requested, tx_index,
         hash AS tx_hash,
         {_sql_counter("block_hex")} AS block_number,
         CASE WHEN block_s BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(block_s * 1000000) END
           AS block_timestamp,
         lower(coalesce(sender, '')) AS from_address,
         lower(coalesce(recipient, '')) AS to_address,
         CAST((wei + 50000000) // 100000000 AS DOUBLE) / 1e10 AS value_eth,
         {_sql_counter("gas")} AS gas_limit,
         CAST((price_wei + 50000) // 100000 AS DOUBLE) / 1e4 AS gas_price_gwei,
         CAST((price_wei * 21000 + 50000000) // 100000000 AS DOUBLE) / 1e10 AS tx_fee_eth,
         CASE WHEN has_input THEN input ELSE '0x' END AS input_data,
         date_trunc('second', fetched_at) AS ingested_at
  FROM amounts)
"""

RECORD_SELECT_LIST = """chain, tx_hash, block_number, block_timestamp, from_address, to_address, value_eth,
       gas_limit, gas_price_gwei, tx_fee_eth, input_data, ingested_at"""

NORMALIZED_TRANSACTIONS_SQL = NORMALIZED_CTE + f"SELECT {RECORD_SELECT_LIST} FROM normalized"

VALUES_IN_ETH_SQL = NORMALIZED_CTE + "SELECT chain, tx_hash AS hash, tx_index, value_eth FROM normalized"

GAS_PRICES_IN_GWEI_SQL = NORMALIZED_CTE + "SELECT chain, tx_hash AS hash, tx_index, gas_price_gwei FROM normalized"

ESTIMATED_FEES_SQL = NORMALIZED_CTE + "SELECT chain, tx_hash AS hash, tx_index, tx_fee_eth FROM normalized"
