"""Unit conversions for amounts held as doubles of wei.

Rounding is half away from zero on the double nearest the quotient; a tie at the last
kept place may round either way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEI_PER_ETH = 1e18
WEI_PER_GWEI = 1e9
# Gas assumed for the fee estimate: the cost of a plain transfer.
DEFAULT_GAS_UNITS = 21000


def value_in_eth(wei: Column) -> Column:
    """Wei to ether, rounded to 10 places."""
    return F.round(wei / WEI_PER_ETH, 10)


def gas_price_in_gwei(price_wei: Column) -> Column:
    """Wei to gwei, rounded to 4 places."""
    return F.round(price_wei / WEI_PER_GWEI, 4)


def estimate_fee(price_wei: Column, gas_units: int = DEFAULT_GAS_UNITS) -> Column:
    """Fee estimate in ether: the unrounded price times a fixed gas amount, 10 places.

    The product is taken in doubles, so a large price cannot overflow.
    """
    return F.round(price_wei * float(gas_units) / WEI_PER_ETH, 10)
