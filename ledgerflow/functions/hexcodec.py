"""Hex quantity decoding as built-in column expressions.

A JSON-RPC quantity is an optional ``0x``/``0X`` prefix followed by one or more hex
digits.  The producer's rule is that anything else (missing, null, empty, ``0x`` alone,
signs, spaces, underscores, other characters) decodes to 0.  Amounts can be wider than
64 bits, so three decoders are offered: exact decimal text, the nearest double, and a
bigint that is null beyond the bigint range.  All stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid quantity: optional prefix, then hex digits, and nothing else.
HEX_QUANTITY_PATTERN = r"\A(?:0[xX])?[0-9a-fA-F]+\z"

# Hex digits per chunk and decimal base per limb of the exact decoder: a limb below
# 10^9 times 2^28 plus a carry stays far inside a bigint.
_CHUNK_DIGITS = 7
_CHUNK_FACTOR = 1 << (4 * _CHUNK_DIGITS)
_LIMB_BASE = 10 ** 9
_LIMB_DIGITS = 9


def is_hex_quantity(c: Column) -> Column:
    """True when ``c`` is a well-formed quantity; false for null and bad text."""
    return F.coalesce(c.rlike(HEX_QUANTITY_PATTERN), F.lit(False))


def hex_digits(c: Column) -> Column:
    """Significant hex digits of a valid quantity ('0' for zero); null when invalid."""
    stripped = F.regexp_replace(F.regexp_replace(c, r"^0[xX]", ""), r"^0+", "")
    return F.when(is_hex_quantity(c), F.when(stripped == "", F.lit("0")).otherwise(stripped))


def hex_to_long(c: Column, invalid_as_zero: bool = True) -> Column:
    """Decode to bigint; null beyond the bigint range.

    Invalid text gives 0 (the producer's rule) or, with ``invalid_as_zero=False``, null.
    """
    digits = hex_digits(c)
    decoded = F.when(F.length(digits) <= 16,
                     F.conv(digits, 16, 10).try_cast("bigint"))
    if invalid_as_zero:
        return F.when(digits.isNull(), F.lit(0).cast("bigint")).otherwise(decoded)
    return decoded


def hex_to_double(c: Column) -> Column:
    """Decode to the double nearest the exact integer; invalid text gives 0.0.

    The digits are read as a hexadecimal floating literal (``0x<digits>p0``), which the
    JVM rounds correctly at any width, so values beyond 64 bits do not overflow.
    """
    digits = hex_digits(c)
    return F.coalesce(F.concat(F.lit("0x"), digits, F.lit("p0")).try_cast("double"), F.lit(0.0))


def hex_to_decimal_text(c: Column) -> Column:
    """Decode to exact decimal text without leading zeros, at any width; invalid gives '0'.

    Up to 30 significant digits (120 bits) the value is two 60-bit halves combined in
    ``decimal(38,0)``, which stays in generated code.  Wider values take
    ``_wide_decimal_text``; CASE WHEN evaluates it only for them.
    """
    digits = F.coalesce(hex_digits(c), F.lit("0"))
    padded = F.lpad(digits, 30, "0")
    high = F.conv(F.substring(padded, 1, 15), 16, 10).cast("decimal(38,0)")
    low = F.conv(F.substring(padded, 16, 15), 16, 10).cast("decimal(38,0)")
    narrow = (high * F.lit(1 << 60).cast("decimal(38,0)") + low).cast("decimal(38,0)").cast("string")
    return F.when(F.length(digits) <= 30, narrow).otherwise(_wide_decimal_text(digits))


def _wide_decimal_text(digits: Column) -> Column:
    """Exact decimal text of hex ``digits`` of any length.

    The digits are cut into 7-digit chunks and folded into base-10^9 limbs
    (Horner's rule), with the carry propagated by a nested ``aggregate``.
    """
    n_chunks = F.ceil(F.length(digits) / _CHUNK_DIGITS).cast("int")
    padded = F.lpad(digits, n_chunks * _CHUNK_DIGITS, "0")
    chunks = F.transform(
        F.sequence(F.lit(0), n_chunks - 1),
        lambda i: F.conv(F.substring(padded, i * _CHUNK_DIGITS + 1, _CHUNK_DIGITS), 16, 10)
        .cast("bigint"))

    def fold_chunk(limbs: Column, chunk: Column) -> Column:
        start = F.struct(F.array().cast("array<bigint>").alias("out"), chunk.alias("carry"))

        def step(acc: Column, limb: Column) -> Column:
            v = limb * _CHUNK_FACTOR + acc["carry"]
            low = v % _LIMB_BASE
            # (v - low) is 10^9 times a 28-bit number, which a double holds exactly,
            # so this division is exact.
            carry = ((v - low) / _LIMB_BASE).cast("bigint")
            return F.struct(F.concat(acc["out"], F.array(low)).alias("out"), carry.alias("carry"))

        def finish(acc: Column) -> Column:
            return F.when(acc["carry"] > 0, F.concat(acc["out"], F.array(acc["carry"]))) \
                .otherwise(acc["out"])

        return F.aggregate(limbs, start, step, finish)

    limbs = F.aggregate(chunks, F.array(F.lit(0).cast("bigint")), fold_chunk)
    most_first = F.reverse(limbs)
    rest = F.transform(F.slice(most_first, 2, F.size(most_first)),
                       lambda x: F.lpad(x.cast("string"), _LIMB_DIGITS, "0"))
    return F.concat(F.element_at(most_first, 1).cast("string"), F.array_join(rest, ""))
