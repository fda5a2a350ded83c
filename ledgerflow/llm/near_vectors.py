"""Near-duplicate embeddings: links between vectors of one label whose cosine reaches a threshold.

Random hyperplanes give each vector a string of signs in each of several tables.  Vectors that share a
string meet in a bucket, where their exact cosines decide.  The number of planes grows with the logarithm
of the largest label, so that buckets keep their size; the number of tables follows from the chance that
a pair right at the threshold meets in none of them.

Equal vectors take part once, with their number.  Tasks compare blocks of vectors as matrices and give
out one row for each vector that has links, never one for each pair, so a group of near copies of any
size costs no more rows than it has members.  Large buckets are dealt out by pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.tables import arrow_batch_rows, list_array, portions, stored
from ledgerflow.sources.tables import read_table

# Vectors that a bucket holds on average, and in one block at most.
BUCKET = 512
BLOCK = 2048
# Chance that a pair right at the threshold is in no common bucket.
MISSED = 0.001

BUCKET_COLUMNS = ["label", "length", "place", "signs", "block_a", "block_b"]


def planes_and_tables(largest: int, threshold: float, missed: float = MISSED) -> tuple[int, int]:
    """Planes of each table, and tables, for labels of up to ``largest`` vectors."""
    planes = max(4, ceil(log2(max(largest, 1) / BUCKET)))
    together = (1 - acos(threshold) / pi) ** planes
    return planes, max(2, ceil(log(missed) / log(1 - together)))


def _with_signs(vectors: DataFrame, planes: int, tables: int, seed: int = 7) -> DataFrame:
    """Adds ``signs``: the string of signs in each table, as a number.  It is stored with the vector, since
    rounding could make it come out differently elsewhere."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            signs = np.zeros((len(batch), tables), np.int64)
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                normals = np.random.default_rng([seed, int(length)]).standard_normal((int(length), tables * planes))
                vectors = batch["vector"].take(pa.array(own)).flatten().to_numpy().reshape(len(own), -1)
                above = (vectors @ normals > 0).reshape(len(own), tables, planes)
                signs[own] = above @ (1 << np.arange(planes))
            yield batch.append_column("signs", list_array(signs.ravel(), [tables] * len(batch), pa.int64()))

    return vectors.mapInArrow(run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema) + ", signs array<long>")


def _dealt(signed: DataFrame, block: int) -> DataFrame:
    """One row for each vector and table, or for each pair of blocks where a bucket has several blocks."""
    bucket = ["label", "length", "place", "signs"]
    large = (signed.select("label", "length", F.posexplode("signs").alias("place", "signs")).groupBy(*bucket).count()
             .filter(F.col("count") > block).withColumn("blocks", F.ceil(F.col("count") / block)).drop("count"))
    rows = signed.select("id", "number", "vector", "signs", "label", "length").select(
        "id", "number", "vector", F.col("signs").alias("all_signs"), "label", "length", F.posexplode("signs").alias("place", "signs"))
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    own = F.pmod(F.xxhash64("id"), blocks)
    return (rows.join(large, bucket, "left").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumns({"block_a": F.least("own", "other"), "block_b": F.greatest("own", "other")}).drop("blocks", "other"))


def _roots(linked: np.ndarray) -> np.ndarray:
    """The smallest member that each row of a symmetric matrix of links can reach."""
    root = np.arange(len(linked))
    while True:
        lowest = np.where(linked, root, len(root)).min(1, initial=len(root))
        new = np.minimum(root, lowest)
        new = np.minimum(new, new[new])
        if (new == root).all():
            return root
        root = new


def _bucket_links(batch: pa.RecordBatch, threshold: float) -> tuple[np.ndarray, ...] | None:
    """For each vector of one bucket that has links here: id, vectors linked, and a vector that it reaches.

    A pair counts in the first table where both share a bucket, and in no later one.
    """
    if len(batch) < 2:
        return None
    table, crossing = batch["place"][0].as_py(), batch["block_a"][0].as_py() != batch["block_b"][0].as_py()
    vectors = batch["vector"].flatten().to_numpy().astype(float).reshape(len(batch), -1)
    size = np.sqrt((vectors * vectors).sum(1))
    linked = vectors @ vectors.T >= threshold * size[:, None] * size
    np.fill_diagonal(linked, False)
    if crossing:
        own = batch["own"].to_numpy()
        linked &= own[:, None] != own
    # Links need both directions alike, whatever the rounding of the product.
    linked |= linked.T
    rows = np.flatnonzero(linked.any(1))
    if not len(rows):
        return None
    linked = linked[np.ix_(rows, rows)]
    ids, number = batch["id"].to_numpy()[rows], batch["number"].to_numpy()[rows]
    order = ids.argsort()
    linked, ids, number = linked[np.ix_(order, order)], ids[order], number[order]
    signs = batch["all_signs"].flatten().to_numpy().reshape(len(batch), -1)[rows][order]
    reached = ids[_roots(linked)]
    for earlier in range(table):
        linked &= signs[:, None, earlier] != signs[:, earlier]
    return ids, linked @ number, reached


def _links(dealt: DataFrame, threshold: float) -> DataFrame:
    """``(id, links, reached)`` from every bucket; the rows of a bucket come one behind the other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def buckets() -> Iterator[pa.RecordBatch]:
            held: list[pa.RecordBatch] = []
            for batch in batches:
                table = pa.Table.from_batches([*held, batch]).combine_chunks()
                whole = table.to_batches()[0] if len(table) else batch
                changes = np.zeros(max(len(whole) - 1, 0), bool)
                for name in BUCKET_COLUMNS:
                    changes |= pc.not_equal(whole[name][1:], whole[name][:-1]).to_numpy(zero_copy_only=False)
                cuts = [0, *(np.flatnonzero(changes) + 1).tolist()]
                for a, b in zip(cuts, cuts[1:]):
                    yield whole.slice(a, b - a)
                held = [whole.slice(cuts[-1])]
            yield from held

        for bucket in buckets():
            if found := _bucket_links(bucket, threshold):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["id", "links", "reached"])

    return dealt.repartition(*BUCKET_COLUMNS).sortWithinPartitions(*BUCKET_COLUMNS).mapInArrow(run, "id long, links long, reached long")


def near_vectors(embeddings: DataFrame, threshold: float = 0.93, missed: float = MISSED, block: int = BLOCK) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for each row of ``embeddings`` (``vec_id``, ``embedding``, ``label``).

    Two rows link when their labels are equal and not null and the cosine of their vectors, in double
    precision, reaches ``threshold``.  ``n_links`` counts the other rows linked directly, copies included;
    ``component_id`` is the smallest id reachable by links.  Vectors that are null, empty or zero, or that
    hold null or non-finite entries, link with nothing, and so do vectors of different lengths.  Rows
    with the same id count as different vectors.
    """
    spark = embeddings.sparkSession
    vector = F.col("embedding")
    usable = F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
                        & F.exists(vector, lambda c: c != 0), F.lit(False)) & F.col("label").isNotNull()
    rows = embeddings.select("vec_id", "label", F.when(usable, vector).alias("vector"))
    classes = rows.filter("vector IS NOT NULL").groupBy("label", "vector").agg(
        F.min("vec_id").alias("lowest"), F.count("*").alias("number"))
    classes = stored(classes.select(F.monotonically_increasing_id().alias("id"), "*", F.size("vector").alias("length")), "distinct_vectors")
    largest = classes.groupBy("label", "length").count().agg(F.max("count")).first()[0] or 0
    with arrow_batch_rows(spark, BLOCK):
        signed = stored(_with_signs(classes.select("id", "number", "label", "length", "vector"),
                                    *planes_and_tables(largest, threshold, missed)), "signed_vectors")
        found = stored(_links(_dealt(signed, block), threshold).groupBy("id", "reached").agg(F.sum("links").alias("links")), "vector_links")
    components = connected_components(found.select("id", "reached"))
    lowest = (components.join(classes.select(F.col("id").alias("node"), "lowest"), "node")
              .groupBy("component").agg(F.min("lowest").alias("component_id")))
    linked = (found.groupBy("id").agg(F.sum("links").alias("links")).join(components.withColumnRenamed("node", "id"), "id", "left")
              .join(lowest, "component", "left").select("id", "links", "component_id"))
    known = classes.join(linked, "id", "left").select(
        "label", "vector", (F.col("number") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "lowest").alias("component_id"))
    return rows.join(known, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near duplicates, the class they form, and whether it stands for it."""
    return near_vectors(read_table(spark, folder, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
