"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over each text's bytes, and a chunk ends wherever the hash is lower than everywhere
nearby.  Such places depend on the text around them alone, so an insertion moves no chunk beyond its
own surroundings, and a copied passage is cut alike in every document.  Chunks are compared by digest
over all documents.  The first document with a chunk keeps it; in others it can be removed.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import bit_filter, list_array, passes, stored
from ledgerflow.llm.words import mix
from ledgerflow.sources.tables import read_table

# One 16-bit value for each byte; a 16-bit gear hash covers the last 16 bytes.
GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)
# A cut is the lowest place among this many before and after it (a power of two), so chunks are longer.
REACH = 32
# Repeated chunks in a row must cover this many bytes to count as a passage.
LEAST_BYTES = 64
FILTER_BITS = 26


def gear_hash(data: np.ndarray) -> np.ndarray:
    """h[i] = 2 h[i - 1] + GEAR[data[i]] in 16 bits, for all places at once by doubling the span covered."""
    h = GEAR[data]
    for span in (1, 2, 4, 8):
        h[span:] += h[:-span] << np.uint16(span)
    return h


def chunk_ends(text: bytes) -> np.ndarray:
    """Where the chunks of a text end; the last one ends with the text."""
    h = gear_hash(np.frombuffer(text, np.uint8)) if text else np.zeros(0, np.uint16)
    if len(h) <= 2 * REACH:
        return np.array([len(text)] if text else [], np.int64)
    low, span = h.copy(), 1
    while span < REACH:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    # low[i] is now the least of h[i : i + REACH]; a cut is below all before and not above any after it.
    at = np.arange(REACH, len(h) - REACH)
    at = at[(h[at] <= low[at - REACH]) & (h[at] <= low[at + 1])]
    cuts = at[h[at] < low[at - REACH]]
    if len(cuts) < len(at):
        # Where a short phrase repeats, equally low places follow each other and none is below all before it.
        # Those further than REACH from the last cut are cuts too: they lie alike in the phrase in every copy.
        places, cuts, k = at.tolist(), [], 0
        while k < len(places):
            cuts.append(places[k])
            k = bisect_right(places, places[k] + REACH, k)
    return np.append(np.array(cuts, np.int64) + 1, len(text))


def _chunks(documents: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, digests = [], []
            for t in batch.column(1):
                text = t.as_py() or b""
                e = chunk_ends(text)
                ends.append(e)
                digests += [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip([0, *e[:-1].tolist()], e.tolist())]
            sizes = [len(e) for e in ends]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), list_array(np.concatenate([*ends, np.zeros(0, np.int64)]), sizes),
                 list_array(np.array(digests, np.uint64).view(np.int64), sizes)], ["doc_id", "ends", "digests"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(cut, "doc_id long, ends array<long>, digests array<long>"))


def repeated_passages(documents: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """The documents that share passages with others: ``doc_id, n_bytes, shared_bytes, repeated_bytes, passages``.

    ``passages`` are runs of shared chunks of at least ``least_bytes`` as ``start, end`` (byte offsets into
    the UTF-8 text), ``first_doc_id`` (of the first document with the run's first chunk) and ``repeated``
    (false where this document is that first one).  Documents come in order of ``doc_id``, rows without
    one last.  Null and empty texts share nothing, and repeats inside one document do not count.
    """
    spark = documents.sparkSession
    rows = stored(_chunks(documents).withColumn("row", F.monotonically_increasing_id()), "chunks")
    owner = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    shared = stored(rows.select(owner.alias("owner"), F.explode("digests").alias("digest"))
                    .groupBy("digest").agg(F.min("owner").alias("first"), F.max("owner").alias("last"))
                    .filter("first.row != last.row")
                    .select("digest", F.col("first.doc_id").alias("first_doc_id"), F.col("first.row").alias("first_row")), "chunks")
    table = spark.sparkContext.broadcast(bit_filter(shared.select("digest"), FILTER_BITS))

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            ends, digests = (batch.column(k).flatten().to_numpy(zero_copy_only=False) for k in (1, 2))
            first = np.cumsum(sizes) - sizes
            starts = np.r_[np.int64(0), ends[:-1]]
            starts[first[sizes > 0]] = 0
            keep = passes(table.value, digests)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), sizes)[keep]), pa.array(starts[keep]),
                 pa.array(ends[keep]), pa.array(digests[keep])], ["row", "start", "end", "digest"])

    chunks = (rows.select("row", "ends", "digests").mapInArrow(thin, "row long, start long, end long, digest long")
              .join(shared, "digest"))
    # Join chunks that touch: a document's own chunks, in order, so at most as many as its text has.
    chunk = F.struct("start", "end", "first_doc_id", (F.col("first_row") != F.col("row")).alias("repeated"))
    kind = "array<struct<start: long, end: long, first_doc_id: long, repeated: boolean>>"
    ordered = chunks.groupBy("row").agg(F.array_sort(F.collect_list(chunk)).alias("c"))
    begins = F.filter("c", lambda x, i: (i == 0) | (F.get("c", i - 1)["end"] != x["start"]) | (F.get("c", i - 1)["repeated"] != x["repeated"]))
    ends = F.filter("c", lambda x, i: (i == F.size("c") - 1) | (F.get("c", i + 1)["start"] != x["end"]) | (F.get("c", i + 1)["repeated"] != x["repeated"]))
    runs = F.zip_with(begins, ends, lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end"),
                                                          a["first_doc_id"].alias("first_doc_id"), a["repeated"].alias("repeated")))
    passages = F.filter(runs.cast(kind), lambda r: r["end"] - r["start"] >= least_bytes)
    found = ordered.select("row", passages.alias("passages")).filter(F.size("passages") > 0)
    length = lambda column: F.aggregate(column, F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.join(rows.select("row", "doc_id", F.try_element_at("ends", F.lit(-1)).alias("n_bytes")), "row").select(
        "doc_id", "n_bytes", length("passages").alias("shared_bytes"),
        length(F.filter("passages", lambda r: r["repeated"])).alias("repeated_bytes"), "passages")


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share passages with others, and where."""
    return repeated_passages(read_table(spark, folder, "documents"))
