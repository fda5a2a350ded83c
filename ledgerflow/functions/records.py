"""Column transforms that shape one transaction record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# The timestamp range: the years 1 to 9999 in UTC.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only; every other character is kept as it is."""
    return F.translate(c, _UPPER, _LOWER)


def normalize_address(c: Column) -> Column:
    """Lower-cased address, or '' when missing or null (a contract creation's recipient)."""
    return F.lower(F.coalesce(c, F.lit("")))


def default_input_data(tx: Column, key: str = "input") -> Column:
    """Calldata unchanged when the key exists (JSON null stays null), else '0x'."""
    return F.when(F.map_contains_key(tx, key), tx[key]).otherwise(F.lit("0x"))


def truncate_to_second(ts: Column) -> Column:
    """A timestamp cut to whole seconds (time-zone independent)."""
    return F.timestamp_seconds(F.unix_seconds(ts))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a timestamp; null stays null and out-of-range values give null."""
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
                  F.timestamp_micros(seconds * 1000000))


def timestamp_to_epoch(ts: Column) -> Column:
    """A timestamp to whole epoch seconds."""
    return F.unix_seconds(ts)


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
