"""Near-duplicate documents: an exact Jaccard join on word shingles through a token-group matrix.

1. Each document becomes the set of its distinct word shingles (64-bit hashes).  Documents
   with equal sets are one *node* from here on, however many copies there are.
2. A set is cut by hash value into blocks, one more than the number of shingles in which two
   similar sets of its size can differ.  So two similar sets have an equal block.  Where the wanted
   similarity is low, blocks would be too short to tell sets apart.  There each block is a single
   shingle, from as many as are needed for two similar sets to have several in common, rare ones
   first.  Unrelated texts share one or two now and then, so sets with fewer are left out from here on.
3. Nodes that share blocks with the same smallest node form a family; a family with many
   shingles is dealt over groups of bounded size.  Its smallest node then joins each of them, so
   near copies of it are connected, however many groups they fill, once the groups are opened.
4. The matrix of the groups' block unions says which pairs of groups can hold a similar pair that is
   not connected yet.  Only those pairs are opened.
5. Inside, the overlap of a set with a group's token union bounds its overlap with every member;
   sets that pass are counted exactly.  Links keep similar members connected, never all pairs, and
   connected components over them give each document its class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.tables import arrow_batch_rows, bit_filter, list_array, passes, portions, returning_memory, stored
from ledgerflow.llm.words import LOWER_WORDS, distinct, hash_words, mix, windows
from ledgerflow.sources.tables import read_table

# Shingles in one group of the matrix: 2 MB of hashes, and of text.
GROUP_SHINGLES = 1 << 18
# Documents, and pairs of groups, that a task is handed at once.
DOCUMENT_ROWS, GROUP_PAIRS = 2000, 2
# The bit filters that thin out what is shuffled: 2 MB each, and 16 MB for shared blocks, of which there are many more.
FILTER_BITS, BLOCK_FILTER_BITS = 24, 27
# Below this similarity blocks hold fewer than about eight shingles.
LEAST_BLOCK_PERCENT = 90
# Shingles that the blocks of two similar sets have in common below it (all that similarity asks for, if fewer).
COMMON_BLOCKS = 8
# Texts of a slice of this many bytes that must share a shingle for it to count as frequent.
FREQUENT_TEXTS, FREQUENT_BYTES = 2, 1 << 24


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles; a text of fewer words than ``size`` is one shingle."""
    return distinct(windows(hashes, min(size, max(len(hashes), 1))))


@cache
def size_levels(percent: int) -> np.ndarray:
    """Set sizes at which levels begin: sets of similar size lie in one level or two adjacent ones."""
    levels = [1, 2]
    while levels[-1] < 1 << 40:
        levels.append(max((levels[-1] - 1) * 100 // percent, levels[-1]) + 1)
    return np.array(levels)


def block_hashes(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the blocks of a sorted shingle set, for partners in its own level and the ones beside it."""
    levels = size_levels(percent)
    level = int(np.searchsorted(levels, len(tokens), "right")) - 1
    sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(mix(tokens), out=sums[1:])
    out = []
    for lower in (level - 1, level):
        if lower < 0:
            continue
        differing = int(levels[lower + 1] + levels[lower + 2] - 2) * (100 - percent) // (100 + percent)
        if differing:
            cuts = np.arange(1, differing + 1, dtype=np.float64) / (differing + 1) * 2.0**64
            at = np.r_[0, np.searchsorted(tokens, cuts.astype(np.uint64)), len(tokens)]
            place = np.arange(differing + 1, dtype=np.uint64) + np.uint64(lower << 40)
            out.append(mix(sums[at[1:]] - sums[at[:-1]] + mix(place + np.uint64(1))))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def prefix_tokens(tokens: np.ndarray, percent: int, frequent: np.ndarray) -> np.ndarray:
    """Hashes of the first shingles of a set, those in the bit filter ``frequent`` last.

    Similar sets share at least ``percent`` of either one.  The first ``COMMON_BLOCKS`` of what they share are among
    these in both, since all the others that they share come later.
    """
    often = passes(frequent, tokens)
    first = np.concatenate([tokens[~often], tokens[often]])[:len(tokens) - -(-len(tokens) * percent // 100) + COMMON_BLOCKS]
    return mix(first)  # The first ones are small numbers, which would crowd a bit filter.


def _common_blocks(percent: int) -> Column:
    """How many blocks a set of ``n_shingles`` has in common with any similar one, at least."""
    return F.expr(f"least({COMMON_BLOCKS}L, (n_shingles * {percent} + 99) div 100)") if percent < LEAST_BLOCK_PERCENT else F.lit(1).cast("long")


def _frequent_shingles(documents: DataFrame, size: int) -> DataFrame:
    """Shingles that several texts read together have.  They only set an order, so any choice gives exact results."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, FREQUENT_BYTES):
            hashes, at, _ = hash_words((t.as_py() for t in batch.column(0)), LOWER_WORDS)
            every = np.sort(np.concatenate([shingle_set(hashes[a:b], size) for a, b in zip(at, at[1:])] + [hashes[:0]]))
            k = FREQUENT_TEXTS - 1
            yield pa.RecordBatch.from_arrays([pa.array(distinct(every[k:][every[k:] == every[:-k]]).view(np.int64))], ["token"])

    return documents.select(F.col("text").cast("binary")).mapInArrow(returning_memory(read), "token long")


def _fingerprints(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row: ``doc_id``, a hash of its text, the size of its set and of its text, the set's node and its blocks."""
    frequent = None
    if percent < LEAST_BLOCK_PERCENT:
        # Stored first: the few tasks that build a filter would otherwise read all texts, with two Python processes each.
        shingles = stored(_frequent_shingles(documents, size), "frequent_shingles")
        frequent = documents.sparkSession.sparkContext.broadcast(bit_filter(shingles, FILTER_BITS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            ids, keys, texts = batch.columns
            hashes, at, _ = hash_words((t.as_py() for t in texts), LOWER_WORDS)
            counts, nodes, blocks = [], [], []
            for i in range(len(at) - 1):
                tokens = shingle_set(hashes[at[i]:at[i + 1]], size)
                counts.append(len(tokens))
                nodes.append(np.add.reduce(mix(tokens ^ np.uint64(size))))
                blocks.append(tokens if not len(tokens) else block_hashes(tokens, percent) if frequent is None
                              else prefix_tokens(tokens, percent, frequent.value))
            yield pa.RecordBatch.from_arrays(
                [ids, keys, pa.array(counts, pa.int64()), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                 pa.array(np.array(nodes, np.uint64).view(np.int64)),
                 list_array(np.concatenate([*blocks, np.zeros(0, np.uint64)]).view(np.int64), [len(b) for b in blocks])],
                ["doc_id", "text_key", "n_shingles", "n_bytes", "node", "blocks"])

    return (documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                             F.col("text").cast("binary"))
            .mapInArrow(returning_memory(read), "doc_id long, text_key long, n_shingles long, n_bytes long, node long, blocks array<long>"))


def similar_sets(a: list[np.ndarray], b: list[np.ndarray] | None, percent: int) -> list[int]:
    """For each set, one that stands for all sets it is connected with by similar pairs of group ``a``
    and group ``b`` (within ``a`` when ``b`` is None).  Positions in ``b`` follow those in ``a``."""
    members = a if b is None else b
    shift = 0 if b is None else len(a)
    sizes = np.array([len(m) for m in members])
    tokens = np.concatenate(members)
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], np.repeat(np.arange(len(members)), sizes)[order]
    root = list(range(shift + len(members)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for i, query in enumerate(a):
        low, high = np.searchsorted(tokens, query), np.searchsorted(tokens, query, "right")
        width = high - low
        # A member's overlap with the query is at most that of the whole group's union.
        if 100 * np.count_nonzero(width) < percent * len(query):
            continue
        at = np.repeat(low - np.r_[0, np.cumsum(width)[:-1]], width) + np.arange(width.sum())
        common = np.bincount(owners[at], minlength=len(members))
        for j in np.flatnonzero(100 * common >= percent * (len(query) + sizes - common)).tolist():
            x, y = find(i), find(shift + j)
            root[x] = y
    return [find(x) for x in range(len(root))]


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents`` (``doc_id``, ``text``).

    Two documents are linked when their shingle sets' Jaccard similarity is at least
    ``percent`` / 100; ``component_id`` is the smallest ``doc_id`` that links reach.  Words are
    separated by ASCII white space and A-Z count as a-z.  A text without words (or null) has an
    empty set and is linked with nothing.  A row without ``doc_id`` links nothing, but belongs to
    the component of its text if other documents have one.  Repeated rows are each returned.
    Other columns are ignored.
    """
    with arrow_batch_rows(documents.sparkSession, DOCUMENT_ROWS):
        return _classes(documents, shingle_words, percent).drop("text_key")


def _classes(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The same with ``text_key``, which tells apart the texts of rows that share an id."""
    prints = stored(_fingerprints(documents, shingle_words, percent), "shingle_sets")
    named = prints.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first = named.groupBy("node").agg(F.min(F.struct("doc_id", "text_key", "n_shingles", "n_bytes")).alias("f"))
    nodes = stored(first.select("node", "f.*"), "shingle_sets")

    # Blocks that two nodes or more share, with the smallest of them.
    shared = stored(named.select("node", F.explode("blocks").alias("block"))
                    .groupBy("block").agg(F.min("node").alias("pivot"), F.max("node").alias("other"))
                    .filter("pivot < other").select("block", "pivot"), "shared_blocks")
    table = documents.sparkSession.sparkContext.broadcast(bit_filter(shared.select("block"), BLOCK_FILTER_BITS))

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, lists, common = batch.columns
            blocks = lists.flatten().to_numpy(zero_copy_only=False)
            rows = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy(zero_copy_only=False))
            keep = passes(table.value, blocks)
            keep &= (np.bincount(rows[keep], minlength=len(batch)) >= common.to_numpy(zero_copy_only=False))[rows]
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(rows[keep])), pa.array(blocks[keep])], ["node", "block"])

    postings = stored(named.select("node", "blocks", _common_blocks(percent).alias("common")).mapInArrow(returning_memory(thin), "node long, block long")
                      .distinct().join(shared, "block"), "shared_blocks")
    families = (postings.groupBy("node").agg(F.min("pivot").alias("family"), F.count("*").alias("n_shared")).join(nodes, "node")
                .withColumn("common", _common_blocks(percent)).filter("n_shared >= common"))
    weight = F.greatest(F.col("n_shingles").cast("double"), F.col("n_bytes") / 8)
    weights = families.groupBy("family").agg(F.ceil(F.sum(weight) / F.lit(GROUP_SHINGLES)).alias("parts"))
    # Similar sets have the same size level or adjacent ones; a group holds one level of a family.
    level = F.floor(F.log("n_shingles") / F.lit(1.0001 * math.log(100 / percent)))
    members = stored(families.join(weights, "family").select(
        "node", "doc_id", "text_key", "family", "parts", "common", level.alias("level"),
        F.xxhash64("family", level, F.pmod(F.xxhash64("node"), "parts")).alias("bucket")), "token_groups")
    heads = (members.filter("parts > 1").select("bucket", F.col("family").alias("node")).distinct()
             .join(nodes, "node").select("bucket", "node", "doc_id", "text_key"))
    groups = stored(_group_texts(documents, members.select(*heads.columns).union(heads).distinct()), "token_groups")

    def opened(pairs: DataFrame) -> DataFrame:
        with arrow_batch_rows(documents.sparkSession, GROUP_PAIRS):
            return stored(pairs.mapInArrow(_open_groups(percent, shingle_words), "a long, b long"), "links")

    inside = opened(groups.select("nodes", "texts", F.lit(None).cast("array<long>").alias("other_nodes"),
                                  F.lit(None).cast("array<binary>").alias("other_texts")))
    connected = members.join(connected_components(inside), "node", "left").withColumn("component", F.coalesce("component", "node"))

    # The matrix: which groups hold which blocks, where these belong to more than one component.
    matrix = (postings.select("node", "block").join(connected, "node")
              .groupBy("block", "bucket", "level", "component").agg(F.min("common").alias("common")))
    apart = matrix.groupBy("block").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a < b").select("block")
    matrix = stored(matrix.join(apart, "block"), "token_groups")
    others = matrix.select("block", F.col("bucket").alias("other"), F.col("level").alias("other_level"), F.col("component").alias("other_component"))
    crossing = (matrix.join(others, "block")
                .filter("bucket < other AND component != other_component AND abs(level - other_level) <= 1")
                .groupBy("bucket", "other", "component", "other_component").agg(F.count("*").alias("n_shared"), F.min("common").alias("common"))
                .filter("n_shared >= common").select("bucket", "other").distinct())
    crossing = stored(crossing, "token_groups")
    # Texts of groups that no pair needs are not shuffled.
    is_needed = _in_filter(crossing.select(F.explode(F.array("bucket", "other")).alias("bucket")))
    groups = groups.filter(is_needed("bucket"))
    across = opened(crossing.join(groups, "bucket")
                    .join(groups.select(F.col("bucket").alias("other"), F.col("nodes").alias("other_nodes"),
                                        F.col("texts").alias("other_texts")), "other")
                    .select("nodes", "texts", "other_nodes", "other_texts"))

    classes = (nodes.join(connected_components(inside.unionByName(across)), "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    lowest = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = classes.join(lowest, "component").select("node", "component_id")
    linked = (prints.filter("n_shingles > 0").select("doc_id", "text_key", "n_shingles", "node").join(classes, "node", "left")
              .drop("node"))
    return linked.unionByName(prints.filter("n_shingles = 0")
                              .select("doc_id", "text_key", "n_shingles", F.col("doc_id").alias("component_id")))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each class: the one with the smallest ``doc_id``.

    All columns stay as they are.  Of rows that share a ``doc_id`` only those go whose text has a smaller
    document in its class; rows without ``doc_id`` stay.
    """
    with arrow_batch_rows(documents.sparkSession, DOCUMENT_ROWS):
        classes = _classes(documents, 5, 80)
    others = stored(classes.filter("doc_id != component_id").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct(), "other_copies")
    may_go = _in_filter(others.select(F.xxhash64("_id", "_key")))
    rows = documents.select(F.struct("*").alias("row"))
    row_key = F.xxhash64(F.col("row.doc_id").cast("long"), F.xxhash64("row.text"))
    # Most rows stay for certain and need not be shuffled.
    checked = rows.filter(may_go(row_key)).join(
        others, (F.col("row.doc_id") == F.col("_id")) & (F.xxhash64("row.text") == F.col("_key")), "left_anti")
    return rows.filter(~may_go(row_key)).union(checked).select("row.*")


def _in_filter(hashes: DataFrame):
    """A function of a column of hashes: whether each may be in the only column of ``hashes``."""
    table = hashes.sparkSession.sparkContext.broadcast(bit_filter(hashes, FILTER_BITS))

    @F.arrow_udf("boolean")
    def may_be_in(values: pa.Array) -> pa.Array:
        return pa.array(passes(table.value, values.to_numpy(zero_copy_only=False)))

    return may_be_in


def _group_texts(documents: DataFrame, members: DataFrame) -> DataFrame:
    """One row for each group: its nodes and their texts.

    Other documents are left out before anything is shuffled.  Texts travel instead of their sets, because
    they compress and hashes do not.
    """
    members = stored(members, "token_groups")
    wanted = documents.sparkSession.sparkContext.broadcast(
        bit_filter(members.select(F.xxhash64("doc_id", "text_key")), FILTER_BITS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = passes(wanted.value, batch.column(0).to_numpy(zero_copy_only=False))
            yield batch.filter(pa.array(keep)).select(["doc_id", "text_key", "text"])

    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary"))
    return (rows.select(F.xxhash64("doc_id", "text_key").alias("row_key"), "*")
            .mapInArrow(returning_memory(read), "doc_id long, text_key long, text binary")
            .dropDuplicates(["doc_id", "text_key"]).join(members, ["doc_id", "text_key"])
            .groupBy("bucket").agg(F.collect_list(F.struct("node", "text")).alias("m"))
            .select("bucket", F.col("m.node").alias("nodes"), F.col("m.text").alias("texts")))


def _open_groups(percent: int, size: int):
    def sets(texts) -> list[np.ndarray]:
        hashes, at, _ = hash_words(texts.as_py(), LOWER_WORDS)
        return [shingle_set(hashes[a:b], size) for a, b in zip(at, at[1:])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            for ids, mine, other_ids, others in zip(*batch.columns):
                both = ids.as_py() + (other_ids.as_py() or [])
                found += [(both[i], both[j]) for i, j in
                          enumerate(similar_sets(sets(mine), sets(others) if others.is_valid else None, percent)) if i != j]
            links = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return returning_memory(run)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of nearly equal documents: three-word shingles, similarity of 0.9 or more."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=90)
