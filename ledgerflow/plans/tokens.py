"""Token transfers read from calldata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.hexcodec import hex_to_decimal_text

# Selectors of the standard calls transfer(recipient, amount) and transferFrom(sender, recipient, amount).
TRANSFER, TRANSFER_FROM = "a9059cbb", "23b872dd"
ADDRESS_WORD, AMOUNT_WORD = "0{24}[0-9a-f]{40}", "[0-9a-f]{64}"
CALL = f"^0x(?i)({TRANSFER}{ADDRESS_WORD}|{TRANSFER_FROM}{ADDRESS_WORD}{ADDRESS_WORD}){AMOUNT_WORD}"


def _word(n: Column | int) -> Column:
    """The calldata's ``n``-th word of 64 digits, behind '0x' and the selector."""
    return F.substr("input_data", F.lit(11) + n * 64, F.lit(64))


def token_transfers(staged: DataFrame) -> DataFrame:
    """Which token moved from whom to whom, and how much, for each staged call of a token's transfer.

    Words must be complete and addresses well-formed; anything behind them is ignored.  ``amount`` is exact
    decimal text in the token's smallest unit.  Whether a call succeeded cannot be seen in calldata.
    """
    calls = staged.filter((F.col("to_address") != "") & F.col("input_data").rlike(CALL))
    on_behalf = F.lower(F.substr("input_data", F.lit(3), F.lit(8))) == TRANSFER_FROM
    address = lambda n: F.concat(F.lit("0x"), F.lower(F.right(_word(n), F.lit(40))))
    return calls.withColumn("_at", F.when(on_behalf, 1).otherwise(0)).select(
        "chain", "tx_hash", "block_number", "block_timestamp", F.col("to_address").alias("token"),
        F.when(on_behalf, address(0)).otherwise(F.col("from_address")).alias("sender"),
        address(F.col("_at")).alias("recipient"), hex_to_decimal_text(_word(F.col("_at") + 1)).alias("amount"))
