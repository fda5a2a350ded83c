"""Language-model scores from a probabilistic suffix tree.

The tree's symbols are the frequent words, one class of rarer words for each last byte, and the end of
a text.  A context of one or two symbols becomes a state when it is frequent enough and what follows
it diverges from what follows its shorter suffix.  A state's next-symbol distribution is smoothed with
that of the suffix.  Each symbol of a text is scored in the longest state that matches what precedes
it; a rare word then takes its own share of its class.

Counts cover all training texts and are made by Spark.  The tree holds only what exceeds fixed shares
of all tokens, so its size is bounded however large the corpus is.  Counts of rare words are not
bounded: texts meet them in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import list_array, portions, stored
from ledgerflow.llm.words import LOWER_WORDS, hash_words
from ledgerflow.sources.tables import read_table

# Shares of all training tokens that a word needs to be a symbol, a context to be a state, and a
# continuation to be listed with its state: at most 4,000, 100,000 and 2,000,000 of each.
WORD_SHARE, CONTEXT_SHARE, NEXT_SHARE = 2.5e-4, 1e-5, 5e-7
# Mean log ratio (nats per symbol) by which a state must differ from its suffix.
DIVERGENCE = 0.02
# Weight of the suffix's distribution, in tokens.
SMOOTHING = 4.0
# The most frequent words' counts are sent to every task (3 MB); those of the rest are joined.
SENT_WORDS = 200_000
SYMBOL_BITS = 13


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value in sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Symbols:
    """Frequent words (sorted hashes) are 0, 1, ...; then the end of a text; then rare words by last byte."""

    words: np.ndarray

    @property
    def end(self) -> int:
        return len(self.words)

    def read(self, hashes: np.ndarray, at: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all texts, each followed by its end, and each symbol's place in its text."""
        rank, frequent = find(self.words, hashes)
        n = np.diff(at)
        text = np.repeat(np.arange(len(n)), n)
        symbols = np.full(len(hashes) + len(n), self.end, np.int64)
        symbols[np.arange(len(hashes)) + text] = np.where(frequent, rank, self.end + 1 + last.astype(np.int64))
        return symbols, np.arange(len(symbols)) - np.repeat(at[:-1] + np.arange(len(n)), n + 1)


@dataclass
class SuffixTree:
    symbols: Symbols
    root: np.ndarray                    # log10 probability of each symbol without context
    states: list[np.ndarray]            # by length of context: sorted contexts,
    kept: list[np.ndarray]              # log10 weight of the suffix's distribution in each,
    nexts: list[np.ndarray]             # sorted (context, symbol) pairs
    scores: list[np.ndarray]            # and their log10 probabilities

    def score(self, symbols: np.ndarray, place: np.ndarray) -> np.ndarray:
        """log10 probability of each symbol in the longest state before it."""
        out = self.root[symbols]
        context = np.zeros(len(symbols), np.int64)
        for k, (states, kept, nexts, scores) in enumerate(zip(self.states, self.kept, self.nexts, self.scores)):
            before = np.concatenate([np.zeros(min(k + 1, len(symbols)), np.int64), symbols[:-k - 1]])
            context = context + (before << (SYMBOL_BITS * k))
            inside = np.flatnonzero(place > k)
            state, there = find(states, context[inside])
            inside, state = inside[there], state[there]
            pair, listed = find(nexts, (context[inside] << SYMBOL_BITS) + symbols[inside])
            out[inside] = np.where(listed, scores[pair] if len(scores) else 0.0, out[inside] + kept[state] if len(kept) else 0.0)
        return out


def grow(symbols: Symbols, root: np.ndarray, levels: list[tuple[np.ndarray, ...]]) -> SuffixTree:
    """Build the tree from each level's ``contexts, totals, pairs, counts`` (sorted by context and pair)."""
    tree = SuffixTree(symbols, root, [], [], [], [])
    for k, (contexts, totals, pairs, counts) in enumerate(levels):
        owner, _ = find(contexts, pairs >> SYMBOL_BITS)
        # What the suffix says about each pair: score the symbol after the context's later symbols.
        symbol, context = pairs & ((1 << SYMBOL_BITS) - 1), pairs >> SYMBOL_BITS
        steps = [(context >> (SYMBOL_BITS * j)) & ((1 << SYMBOL_BITS) - 1) for j in range(k - 1, -1, -1)]
        rows = np.stack([*steps, symbol], 1)
        place = np.tile(np.arange(k + 1), len(rows))
        suffix = 10 ** tree.score(rows.ravel(), place).reshape(rows.shape)[:, -1] if len(rows) else np.zeros(0)
        total = totals.astype(float)
        listed, expected = np.bincount(owner, counts, len(contexts)), np.bincount(owner, suffix, len(contexts))
        share = counts / total[owner]
        rest, rest_expected = np.maximum(1 - listed / total, 1e-12), np.maximum(1 - expected, 1e-12)
        gain = np.bincount(owner, share * np.log(share / suffix), len(contexts)) + rest * np.log(rest / rest_expected)
        stays = gain >= DIVERGENCE
        weight = (total - listed + SMOOTHING) / (total + SMOOTHING)
        mine = stays[owner]
        tree.states.append(contexts[stays])
        tree.kept.append(np.log10(weight[stays]))
        tree.nexts.append(pairs[mine])
        tree.scores.append(np.log10(counts / (total[owner] + SMOOTHING) + weight[owner] * suffix)[mine])
    return tree


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``last`` byte and count ``n`` of every word of ``text`` (binary)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            hashes, _, last = hash_words((t.as_py() for t in batch.column(0)), LOWER_WORDS)
            words, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(last[first].astype(np.int32)), pa.array(n)],
                                             ["word", "last", "n"])

    return (texts.mapInArrow(count, "word long, last int, n long").groupBy("word")
            .agg(F.min("last").alias("last"), F.sum("n").alias("n")))


def count_runs(texts: DataFrame, symbols: Symbols, depth: int) -> DataFrame:
    """``k, run, n``: how often each symbol follows each context of ``k + 1`` symbols.

    Contexts of more than one symbol consist of frequent words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found, place = symbols.read(*hash_words((t.as_py() for t in batch.column(0)), LOWER_WORDS))
            run, frequent = found.copy(), np.ones(len(found), bool)
            for k in range(depth):
                before = np.concatenate([np.zeros(min(k + 1, len(found)), np.int64), found[:-k - 1]])
                run = run + (before << (SYMBOL_BITS * (k + 1)))
                frequent &= before < symbols.end
                runs, n = np.unique(run[(place > k) & (frequent | (k == 0))], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(runs), k, np.int32)), pa.array(runs), pa.array(n)], ["k", "run", "n"])

    return texts.mapInArrow(count, "k int, run long, n long").groupBy("k", "run").agg(F.sum("n").alias("n"))


def _arrays(df: DataFrame) -> list[np.ndarray]:
    """The columns of a bounded result, sorted by the first."""
    table = df.toArrow()
    columns = [c.to_numpy() for c in table.columns]
    order = np.argsort(columns[0], kind="stable")
    return [c[order] for c in columns]


def score_texts(documents: DataFrame, held_out: Column, depth: int = 2) -> DataFrame:
    """Learn from the rows where ``held_out`` is false and score every row of ``documents``.

    Returns ``doc_id, held_out, n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens, base_score`` (log10 probability by smoothed word frequencies) and ``score`` (by the
    suffix tree).  Null texts are empty; where ``held_out`` is null the row is learned from.  Repeated
    rows count and are returned each; other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                            F.col("text").cast("binary"))
    training = rows.filter(~F.col("held_out")).select("text")
    counts = stored(count_words(training), "word_counts")
    ends = training.count()
    n_words, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct_tokens = n_words + ends, n_distinct + (ends > 0)

    sent = counts.orderBy(F.desc("n"), "word").limit(SENT_WORDS)
    words, last, n = _arrays(sent.select("word", "last", "n"))
    order = np.argsort(words.view(np.uint64))
    words, last, n = words.view(np.uint64)[order], last[order], n[order]
    frequent = n >= max(WORD_SHARE * tokens, 1)
    symbols = Symbols(words[frequent])

    # A class holds its words and one that was never seen.
    size, kinds = np.zeros(256), np.ones(256)
    for byte, total, count in counts.groupBy("last").agg(F.sum("n"), F.count("*")).collect():
        mine = frequent & (last == byte)
        size[byte] += total - n[mine].sum()
        kinds[byte] += count - mine.sum()
    classes = size + 0.5 * kinds
    weights = np.concatenate([n[frequent] + 0.5, [ends + 0.5], classes])
    root = np.log10(weights / weights.sum())

    runs = stored(count_runs(training, symbols, depth).withColumn("context", F.shiftright("run", SYMBOL_BITS)), "symbol_runs")
    contexts = runs.groupBy("k", "context").agg(F.sum("n").alias("total")).filter(F.col("total") >= CONTEXT_SHARE * tokens)
    contexts = stored(contexts, "symbol_runs")
    listed = runs.filter(F.col("n") >= NEXT_SHARE * tokens).join(contexts, ["k", "context"], "left_semi")
    levels = [(*_arrays(contexts.filter(F.col("k") == k).select("context", "total")),
               *_arrays(listed.filter(F.col("k") == k).select("run", "n"))) for k in range(depth)]
    model = spark.sparkContext.broadcast((grow(symbols, root, levels), words, np.log10(n + 0.5), np.log10(classes)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, words, logs, classes = model.value
        for batch in portions(batches):
            hashes, at, last = hash_words((t.as_py() for t in batch.column(2)), LOWER_WORDS)
            owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
            found, place = tree.symbols.read(hashes, at, last)
            owner_of_symbol = np.repeat(np.arange(len(at) - 1), np.diff(at) + 1)
            by_tree = np.bincount(owner_of_symbol, tree.score(found, place), len(at) - 1)
            rank, known = find(words, hashes)
            log = np.where(known, logs[rank] if len(logs) else 0.0, 0.0)
            rare = ~find(tree.symbols.words, hashes)[1]
            own = np.bincount(owner[rare], log[rare] - classes[last[rare]], len(at) - 1)
            unsent = hashes[~known].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(at) + 1), pa.array(np.bincount(owner[known], minlength=len(at) - 1)),
                 pa.array(np.bincount(owner, log, len(at) - 1)), pa.array(by_tree + own),
                 list_array(unsent, np.bincount(owner[~known], minlength=len(at) - 1))],
                ["doc_id", "held_out", "n_tokens", "n_known", "word_logs", "score", "unsent"])

    scored = stored(rows.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, word_logs double, "
                                           "score double, unsent array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), "text_scores")
    rest = (scored.select("row", F.explode("unsent").alias("word")).join(counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"), F.count("n").alias("known")))
    scale = np.log10(tokens + 0.5 * (distinct_tokens + 1))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("word_logs") + logs + F.lit(float(np.log10(ends + 0.5))) - F.col("n_tokens") * F.lit(float(scale))).alias("base_score"),
        (F.col("score") + logs).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learned from four in five of them."""
    documents = read_table(spark, folder, "documents")
    return score_texts(documents, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
