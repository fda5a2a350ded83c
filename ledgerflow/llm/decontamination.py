"""Benchmark decontamination: a prefix-filtered set join of item windows with documents.

Every run of ``window`` consecutive words of a benchmark item is a window (a shorter item is one
window).  A window is the ordered set of its word shingles, and an occurrence contains all of
them.  For full containment the necessary prefix of a set is its first token in any fixed order,
so with shingles ordered by rarity only a window's rarest shingle takes part in the join.

1. Count, over all documents, the shingles that the benchmark holds.
2. Join documents and windows on each window's rarest shingle.
3. The shingle's place in the window fixes where the occurrence must begin; candidates that would
   begin before the text or end after it fall out.
4. The words from there on, as many as the window has, must equal the window's exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import bit_filter, list_array, passes, portions, returning_memory, stored
from ledgerflow.llm.words import ALPHANUMERIC_WORDS, distinct, hash_words, windows
from ledgerflow.sources.tables import read_table

SHINGLE_WORDS = 3
# 2 MB; a larger benchmark only lets more shingles through to the exact join.
FILTER_BITS = 24


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``item_id, window_hash, length, size, place, token``: every window with each of its shingles.

    ``size`` is the number of words in a shingle, ``place`` its first word's place in the window.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, at, _ = hash_words((t.as_py() for t in batch.column(1)), ALPHANUMERIC_WORDS)
            for i, item in enumerate(batch.column(0).to_pylist()):
                words = hashes[at[i]:at[i + 1]]
                if not len(words):
                    continue
                length = min(window, len(words))
                size = min(SHINGLE_WORDS, length)
                per = length - size + 1
                whole, tokens = windows(words, length), windows(words, size)
                place = np.tile(np.arange(per), len(whole))
                n = len(place)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * n, pa.string()), pa.array(np.repeat(whole, per).view(np.int64)),
                     pa.array(np.full(n, length, np.int32)), pa.array(np.full(n, size, np.int32)),
                     pa.array(place.astype(np.int32)),
                     pa.array(tokens[np.repeat(np.arange(len(whole)), per) + place].view(np.int64))],
                    ["item_id", "window_hash", "length", "size", "place", "token"])

    return (benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
            .mapInArrow(read, "item_id string, window_hash long, length int, size int, place int, token long"))


def _token_counts(documents: DataFrame, table, sizes: list[int]) -> DataFrame:
    """How often each shingle of the benchmark (and a few others) occurs in the documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            hashes, at, _ = hash_words((t.as_py() for t in batch.column(0)), ALPHANUMERIC_WORDS)
            found = []
            for size in sizes:
                tokens = windows(hashes, size)
                # A shingle that runs into the next text only makes a count a little larger.
                found.append(tokens[passes(table.value, tokens)])
            tokens, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)], ["token", "n"])

    return (documents.select(F.col("text").cast("binary")).mapInArrow(returning_memory(count), "token long, n long")
            .groupBy("token").agg(F.sum("n").alias("n")))


def _candidates(documents: DataFrame, table, shapes: list[tuple[int, int, int]]) -> DataFrame:
    """Per row: ``doc_id``, a hash of its text, its words, and the places of prefix tokens with the
    hash of the words that a window of each shape would cover there.

    ``shapes`` are the (length, size, place) that prefix tokens have; at most ``window`` of full length.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            ids, keys, texts = batch.columns
            hashes, at, _ = hash_words((t.as_py() for t in texts), ALPHANUMERIC_WORDS)
            starts, lengths, covered = [], [], []
            for length, size in sorted({s[:2] for s in shapes}):
                tokens = windows(hashes, size)
                hits = np.flatnonzero(passes(table.value, tokens))
                begins = distinct(np.concatenate([hits - place for n, s, place in shapes if (n, s) == (length, size)]))
                # Positional and length bounds: the whole window must lie inside one text.
                begins = begins[(begins >= 0) & (begins + length <= len(hashes))]
                text = np.searchsorted(at, begins, "right") - 1
                begins = begins[begins + length <= at[text + 1]]
                starts.append(begins)
                lengths.append(np.full(len(begins), length))
                covered.append(windows(hashes, length, begins))
            starts, lengths, covered = map(np.concatenate, (starts, lengths, covered))
            order = np.argsort(starts, kind="stable")
            starts, lengths, covered = starts[order], lengths[order], covered[order]
            text = np.searchsorted(at, starts, "right") - 1
            per_text = np.bincount(text, minlength=len(ids))
            yield pa.RecordBatch.from_arrays(
                [ids, keys, pa.array(np.diff(at)), list_array(starts - at[text], per_text),
                 list_array(lengths, per_text), list_array(covered.view(np.int64), per_text)],
                ["doc_id", "text_key", "n_words", "starts", "lengths", "covered"])

    return (documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                             F.col("text").cast("binary"))
            .mapInArrow(returning_memory(read), "doc_id long, text_key long, n_words long, starts array<long>, lengths array<long>, "
                              "covered array<long>"))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Which documents hold windows of which benchmark items.

    Returns ``doc_id, text_key`` (a hash of the text), ``n_words, n_hit`` (words inside any occurrence) and
    ``item_ids`` (strings, sorted)
    for every row of ``documents`` (``doc_id``, ``text``); repeated rows are each returned.  Words are
    runs of ASCII letters, digits and all non-ASCII characters, A-Z as a-z.  Null or empty texts have
    no words, and items without words or without ``item_id`` match nothing.  Other columns are ignored.
    """
    spark = documents.sparkSession
    shingles = stored(item_windows(benchmark.filter("item_id IS NOT NULL"), window), "item_windows")
    sizes = [r[0] for r in shingles.select("size").distinct().collect()]
    if not sizes:
        return _candidates(documents, spark.sparkContext.broadcast(np.zeros(1, np.uint8)), [(1, 1, 0)]).select(
            "doc_id", "text_key", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("item_ids"))
    tokens = spark.sparkContext.broadcast(bit_filter(shingles.select("token"), FILTER_BITS))
    rarity = _token_counts(documents, tokens, sizes)
    rarest = (shingles.select("window_hash", "length", "size", "place", "token").distinct().join(rarity, "token", "left")
              .groupBy("window_hash", "length", "size")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "place")).alias("first")))
    prefixes = stored(rarest.select("window_hash", "length", "size", "first.*").filter("n > 0"), "item_windows")
    shapes = [tuple(r) for r in prefixes.select("length", "size", "place").distinct().collect()] or [(1, 1, 0)]
    heads = spark.sparkContext.broadcast(bit_filter(prefixes.select("token"), FILTER_BITS))

    rows = stored(_candidates(documents, heads, shapes), "window_candidates")
    candidates = (rows.filter(F.size("starts") > 0).select("doc_id", "text_key", F.explode(
        F.arrays_zip("starts", "lengths", "covered")).alias("c"))
        .select("doc_id", "text_key", F.col("c.starts").alias("start"), F.col("c.lengths").alias("length"),
                F.col("c.covered").alias("window_hash")).distinct())
    found = stored(candidates.join(prefixes.select("window_hash", F.col("length").cast("long").alias("length")),
                                   ["window_hash", "length"]), "window_hits")
    # Occurrences in order of their start; each adds the words that earlier ones have not covered.
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
        lambda s, x: F.struct((s["n"] + F.greatest(x["end"] - F.greatest(x["start"], s["to"]), F.lit(0))).alias("n"),
                              F.greatest(x["end"], s["to"]).alias("to")), lambda s: s["n"])
    hits = found.groupBy("doc_id", "text_key").agg(covered.alias("n_hit"))
    items = (found.select("doc_id", "text_key", "window_hash").distinct()
             .join(shingles.select("window_hash", "item_id").distinct(), "window_hash")
             .groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    per_document = hits.join(items, (hits.doc_id.eqNullSafe(items.doc_id)) & (hits.text_key == items.text_key)).select(
        hits.doc_id.alias("id"), hits.text_key.alias("key"), "n_hit", "item_ids")
    return (rows.join(per_document, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
            .select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a window of any item; all columns and other rows stay as they are."""
    hit = benchmark_overlap(documents, benchmark).filter("n_hit > 0").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    rows = documents.select(F.struct("*").alias("row"))
    return rows.join(hit, F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("row.text") == F.col("_key")), "left_anti").select("row.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words inside windows of ten words of any benchmark item, and those items."""
    found = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "item_ids")
