"""Strict reading of JSON text.

``from_json`` stops after the first value and accepts single quotes and NaN.  Here the text is read as the
first element of an array whose second and last one is a mark that no text can know, since every plan draws
a new one.  Anything before, between or after keeps the mark from its place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
MARK = "_end"


def parse_object(text: Column, schema: T.StructType) -> Column:
    """``text`` as a struct when it is exactly one JSON object, else null; parsed once."""
    mark = uuid.uuid4().hex
    marked = T.StructType([*schema.fields, T.StructField(MARK, T.StringType())])
    values = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{MARK}":"{mark}"}}]')), T.ArrayType(marked), STRICT)
    start = F.struct(F.lit(0).alias("n"), F.lit(None).cast(marked).alias("value"), F.lit(None).cast("string").alias("last"))
    return F.aggregate(
        values, start,
        lambda s, x: F.struct((s["n"] + 1).alias("n"), F.when(s["n"] == 0, x).otherwise(s["value"]).alias("value"), x[MARK].alias("last")),
        lambda s: F.when((s["n"] == 2) & (s["last"] == mark), s["value"]))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one complete JSON object."""
    return is_json_value(text) & text.rlike(r"^[ \t\r\n]*\{")


def is_json_value(text: Column) -> Column:
    """True when ``text`` is one complete JSON value of any kind (object, array, scalar)."""
    mark = uuid.uuid4().hex
    values = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{mark}"]')), "array<string>", STRICT)
    return F.coalesce((F.size(values) == 2) & (F.get(values, F.lit(1)) == mark), F.lit(False))
