"""Personal data: fixed patterns, and identifiers found through the labels that stand before them.

Emails, network addresses, payment cards and phone numbers are matched by their form.  These seed a
bootstrapped extraction.  The label before a match ("phone:", "card no=") is a lexical pattern; other
identifier-like strings behind the same labels are candidates.  Labels and instances form a graph
whose scores are passed back and forth a few times.  Candidates behind labels that score high are
personal data of the kind the label mostly announces, even where their own form says nothing.

Everything is a DataFrame expression.  Offsets count code points; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored
from ledgerflow.sources.tables import read_table

# Kinds in the order in which spans with equal start are listed.
KINDS = ["email", "ip", "card", "phone"]

# Every pattern begins where no shorter match could have begun, so no text is scanned twice.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Identifiers may go on in groups of digits, as in "(030) 123 4567", "030/1234567" or "DE00 1234 5678".
IDENTIFIER = (r"(?<![A-Za-z0-9_.+-])(?:\([0-9]++\)[\x20/-]?+(?=[0-9]))?+(?=[A-Za-z_.+-]*+[0-9])[A-Za-z0-9_.+-]++"
              r"(?:(?<=[0-9-])(?:[\x20/]|[\x20/-]?+\([0-9]++\)[\x20/-]?+)[0-9]++(?:[.-][0-9]++)*+(?![A-Za-z_@]|:[0-9]))*+")

OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# A label is the last word before an identifier, up to its colon, equals or number sign.
LABEL = r"""([^\s:=#]{1,30}\x20?[:=#])\s{0,3}["'(]?$"""
LABEL_WINDOW = 40

ROUNDS = 3
# Distinct known instances that a label needs, and the share of all its instances.
LABEL_SUPPORT, LABEL_CONFIDENCE = 3, 0.6

SPAN = "array<struct<start: long, end: long, value: string>>"


def matches(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches as structs ``start, end, value``."""
    each = rf"(?s)\G(.*?)({pattern})"
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(each), 1).alias("gap"), F.regexp_extract_all(text, F.lit(each), 2).alias("value"))
    return F.aggregate(
        found, F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("spans")),
        lambda s, m: F.struct(
            (s["at"] + F.length(m["gap"]) + F.length(m["value"])).cast("long").alias("at"),
            F.concat(s["spans"], F.array(F.struct(
                (s["at"] + F.length(m["gap"])).cast("long").alias("start"),
                (s["at"] + F.length(m["gap"]) + F.length(m["value"])).cast("long").alias("end"),
                m["value"].alias("value")))).alias("spans")),
        lambda s: s["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check sum of a digit string: every second digit from the right counts double, less nine if over nine."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d > "4", 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda s, d: s + d) % 10 == 0


def _found(text: Column, kind: str) -> Column:
    none = F.array().cast(SPAN)
    if kind == "email":
        return F.when(F.contains(text, F.lit("@")), matches(text, EMAIL)).otherwise(none)
    if kind == "ip":
        kept = F.filter(matches(text, ADDRESS), lambda m: m["value"].rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
        return F.when(text.rlike(r"[0-9]\.[0-9]"), kept).otherwise(none)
    if kind == "card":
        long_enough = lambda m: F.length(_digits(m["value"])).between(14, 19)
        return F.when(text.rlike("[0-9]"), F.filter(F.filter(matches(text, CARD), long_enough),
                                                    lambda m: passes_luhn(_digits(m["value"])))).otherwise(none)
    kept = F.filter(matches(text, PHONE), lambda m: F.length(_digits(m["value"])).between(10, 15))
    return F.when(F.contains(text, F.lit("+")), kept).otherwise(none)


def _spans(documents: DataFrame, keep_columns: bool) -> DataFrame:
    """One stored row per document: its fixed-pattern spans, and all labelled mentions."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in (documents.columns if keep_columns else ["doc_id"])]).alias("d"),
                            text.alias("text"))
    for kind in KINDS:
        rows = rows.withColumn(kind, _found(F.col("text"), kind))
    rows = rows.withColumn("other", F.when(F.col("text").rlike("[0-9]") & F.col("text").rlike("[:=#]"),
                                           F.filter(matches(F.col("text"), IDENTIFIER), lambda m: F.length(_digits(m["value"])) >= 4)))
    named = lambda column, rank: F.transform(column, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("kind"), m["end"].alias("end"), m["value"].alias("value")))
    base = F.array_sort(F.concat(*[named(kind, rank) for rank, kind in enumerate(KINDS)]))
    rows = rows.select("d", "text", base.alias("base"), F.coalesce("other", F.array().cast(SPAN)).alias("other"))
    # Candidates are the identifiers that no fixed pattern touches.
    new = F.filter("other", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    every = F.concat("base", F.transform(new, lambda m: F.struct(
        m["start"].alias("start"), F.lit(-1).alias("kind"), m["end"].alias("end"), m["value"].alias("value"))))
    start = lambda m: F.greatest(m["start"] - LABEL_WINDOW, F.lit(0)).cast("int")
    label = lambda m: F.lower(F.regexp_extract(F.substring("text", start(m) + 1, m["start"].cast("int") - start(m)), LABEL, 1))
    labelled = F.filter(F.transform(every, lambda m: F.struct(m.alias("span"), label(m).alias("label"))), lambda m: m["label"] != "")
    return stored(rows.select("d", F.transform("base", lambda b: b.dropFields("value")).alias("base"), labelled.alias("mentions"))
                  .withColumn("row", F.monotonically_increasing_id()), "personal_data")


def label_confidence(mentions: DataFrame) -> DataFrame:
    """``label, kind``: labels that announce personal data, from ``label, value, kind`` (-1: not known).

    An instance is a distinct value.  Known ones score 1.  A label scores the mean of its instances'
    scores, counting one more that scores 0; another instance scores the chance that at least one of
    its labels is right.
    """
    edges = stored(mentions.groupBy("label", F.lower("value").alias("value"))
                   .agg(F.max("kind").alias("kind")), "label_graph")
    known = edges.groupBy("value").agg((F.max("kind") >= 0).alias("seed"))
    scores = known.select("value", F.col("seed").cast("double").alias("score"))
    for _ in range(ROUNDS):
        labels = stored(edges.join(scores, "value").groupBy("label").agg(
            (F.sum("score") / (F.count("*") + 1)).alias("confidence"),
            F.count_if(F.col("kind") >= 0).alias("support"), F.mode(F.when(F.col("kind") >= 0, F.col("kind")), True).alias("kind"))
            .filter(F.col("support") >= LABEL_SUPPORT), "label_graph")
        reached = edges.join(labels.select("label", "confidence"), "label").groupBy("value").agg(
            (1 - F.exp(F.sum(F.log1p(-F.col("confidence"))))).alias("score"))
        scores = known.join(reached, "value", "left").select(
            "value", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"))
    return labels.filter(F.col("confidence") >= LABEL_CONFIDENCE).select("label", "kind")


def find_personal_data(documents: DataFrame, keep_columns: bool = False) -> DataFrame:
    """``d`` (struct of ``doc_id``, or of all columns), ``base`` and ``spans`` for every row of ``documents``.

    Both are arrays of ``start, kind, end`` in that order, ``kind`` being a place in ``KINDS``; ``spans``
    adds what labels reveal.  A null text is empty.  Repeated rows are each returned.
    """
    rows = _spans(documents, keep_columns)
    mentions = rows.select("row", F.explode("mentions").alias("m")).select("row", "m.label", "m.span.*")
    good = label_confidence(mentions.select("label", "value", "kind"))
    revealed = (mentions.filter("kind = -1").drop("kind").join(good, "label")
                .groupBy("row").agg(F.collect_set(F.struct("start", "kind", "end")).alias("revealed")))
    return rows.join(revealed, "row", "left").select("d", "base", F.array_sort(
        F.concat("base", F.coalesce("revealed", F.array().cast("array<struct<start: long, kind: int, end: long>>")))).alias("spans"))


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: matches of each fixed pattern, and all spans of personal data."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select("d.doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
                        F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with every span of personal data replaced by its kind, as in ``[EMAIL]``.

    ``n_chars``, where present, is counted anew for the texts that change.  Of overlapping spans the
    first one's kind is shown.
    """
    found = find_personal_data(documents, keep_columns=True)
    marks = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    text = F.col("d.text")
    piece = lambda start, end: F.substring(text, (start + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))
    masked = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")),
        lambda s, x: F.struct(F.greatest(s["at"], x["end"]).alias("at"), F.when(
            x["start"] >= s["at"], F.concat(s["out"], piece(s["at"], x["start"]), F.get(marks, x["kind"]))).otherwise(s["out"]).alias("out")),
        lambda s: F.concat(s["out"], piece(s["at"], F.length(text).cast("long"))))
    changed = F.size("spans") > 0
    columns = []
    for c in documents.columns:
        old = F.col("d").getField(c)
        columns.append((F.when(changed, masked).otherwise(old) if c == "text" else old).alias(c))
    masked_rows = max(["masked", *documents.columns], key=len) + "_"
    result = found.select(*columns, changed.alias(masked_rows))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        result = result.withColumn("n_chars", F.when(F.col(masked_rows), F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return result.drop(masked_rows)
