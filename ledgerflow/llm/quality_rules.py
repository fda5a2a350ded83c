"""Document quality from line labels.

A linear-chain conditional random field reads a text's lines as a sequence and marks each line as
content or boilerplate: a line's own look counts, and so do the lines around it.  Viterbi decoding
finds the most probable labelling as a whole.  A document stays when enough of it is content.

The field is fitted on a bounded sample of labelled documents, whose lines take their document's
label.  Counts on words, symbols and repeated lines decide the plainest cases beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from ledgerflow.llm.tables import portions, returning_memory
from ledgerflow.llm.words import CASED_WORDS, WHITE_SPACE, distinct, hash_words, windows
from ledgerflow.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
SMALL = bytes(range(97, 123))
DIGITS = b"0123456789"

# What a line can show, one bit each, in the order of ``line_features``.
FEATURES = ["always", "some symbols", "many symbols", "many capitals", "exclamations", "cells", "many digits",
            "few words", "many words", "repeats words", "ends a sentence", "repeats a line", "long words"]

# Bounds of the training sample: documents of each label, and lines of each document.
SAMPLE_DOCUMENTS = 1000
SAMPLE_LINES = 50


def _count(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def line_features(line: bytes, words: list[bytes], repeated: bool) -> int:
    symbols, capitals, small = _count(line, SYMBOLS), _count(line, CAPITALS), _count(line, SMALL)
    shown = (True, symbols > 0, 20 * symbols >= len(line), capitals > small, 3 * line.count(b"!") >= len(words),
             3 * line.count(b"|") >= len(words), 5 * _count(line, DIGITS) >= len(line), len(words) < 4, len(words) >= 20,
             len(words) >= 8 and 2 * len(set(words)) < len(words), words[-1][-1:] in (b".", b"?", b":"), repeated,
             len(line) > 16 * len(words))
    return sum(1 << i for i, x in enumerate(shown) if x)


def read_lines(text: bytes) -> tuple[list[int], list[int], int]:
    """Features and length of every line with a word, and the number of repeated lines among them."""
    seen: set[bytes] = set()
    features, lengths = [], []
    for line in text.split(b"\n"):
        if words := line.split():
            features.append(line_features(line, words, line in seen))
            lengths.append(len(line))
            seen.add(line)
    return features, lengths, len(features) - len(seen)


@dataclass
class LineLabeller:
    """Weights of the field: ``emission`` speaks for content, ``transition[a][b]`` for b after a
    (0 boilerplate, 1 content).  Without training every line counts as content."""

    emission: np.ndarray = field(default_factory=lambda: np.zeros(len(FEATURES)))
    transition: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def scores(self, features: np.ndarray) -> np.ndarray:
        return ((features[..., None] >> np.arange(len(FEATURES))) & 1) @ self.emission

    def label(self, features: list[int]) -> list[bool]:
        """Most probable labelling (Viterbi); ties go to content."""
        if not features:
            return []
        scores = self.scores(np.array(features)).tolist()
        (t00, t01), (t10, t11) = self.transition.tolist()
        bad, good, back = 0.0, scores[0], []
        for s in scores[1:]:
            from_good = (good + t10 >= bad + t00, good + t11 >= bad + t01)
            back.append(from_good)
            bad, good = max(good + t10, bad + t00), max(good + t11, bad + t01) + s
        labels = [good >= bad]
        for from_good in reversed(back):
            labels.append(from_good[labels[-1]])
        return labels[::-1]


def fit_labeller(sequences: list[list[int]], labels: list[int], steps: int = 200, rate: float = 0.1,
                 decay: float = 1e-3) -> LineLabeller:
    """Maximise the labelled lines' conditional likelihood by gradient ascent.

    All sequences advance together, one line at a time, through the forward and backward sums.
    """
    model = LineLabeller()
    pairs = [(s[:SAMPLE_LINES], y) for s, y in zip(sequences, labels) if s]
    if len({y for _, y in pairs}) < 2:
        return model
    n, length = len(pairs), max(len(s) for s, _ in pairs)
    x, there, y = np.zeros((n, length), np.int64), np.zeros((n, length), bool), np.array([y for _, y in pairs])
    for i, (s, _) in enumerate(pairs):
        x[i, :len(s)], there[i, :len(s)] = s, True
    shown = ((x[..., None] >> np.arange(len(FEATURES))) & 1).astype(float) * there[..., None]
    # Both labels weigh the same, however many documents of each there are.
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    weight = weight / there.sum(1)
    size = [np.zeros(len(FEATURES)), np.zeros((2, 2))]
    for _ in range(steps):
        emit = np.stack([np.zeros((n, length)), shown @ model.emission], -1) * there[..., None]
        forward, backward = np.zeros((n, length, 2)), np.zeros((n, length, 2))
        forward[:, 0] = emit[:, 0]
        for t in range(1, length):
            step = np.logaddexp.reduce(forward[:, t - 1, :, None] + model.transition, 1) + emit[:, t]
            forward[:, t] = np.where(there[:, t, None], step, forward[:, t - 1])
        for t in range(length - 2, -1, -1):
            step = np.logaddexp.reduce(model.transition + (emit[:, t + 1] + backward[:, t + 1])[:, None], 2)
            backward[:, t] = np.where(there[:, t + 1, None], step, backward[:, t])
        total = np.logaddexp.reduce(forward[:, -1], 1)
        content = np.exp(forward[..., 1] + backward[..., 1] - total[:, None]) * there
        up_emission = np.einsum("n,nt,ntf->f", weight, (y[:, None] - content) * there, shown)
        both = np.exp(forward[:, :-1, :, None] + model.transition + (emit + backward)[:, 1:, None] - total[:, None, None, None])
        up_transition = -np.einsum("n,nt,ntab->ab", weight, there[:, 1:].astype(float), both)
        for label in (0, 1):
            up_transition[label, label] += (weight * (y == label) * there[:, 1:].sum(1)).sum()
        for k, (w, up) in enumerate(((model.emission, up_emission), (model.transition, up_transition))):
            up = up - decay * w
            size[k] = 0.9 * size[k] + 0.1 * up**2
            w += rate * up / (np.sqrt(size[k]) + 1e-6)
        rate *= 0.99
    return model


@F.arrow_udf(ArrayType(IntegerType()))
def _sampled_lines(text: pa.Array) -> pa.Array:
    return pa.array([read_lines(t.as_py() or b"")[0][:SAMPLE_LINES] for t in text], pa.list_(pa.int32()))


def train_labeller(documents: DataFrame, labels: DataFrame) -> LineLabeller:
    """Fit on at most ``SAMPLE_DOCUMENTS`` documents of each label, chosen by a hash of ``doc_id``."""
    wanted = labels.filter("doc_id IS NOT NULL").select("doc_id", "quality").distinct()
    sample = None
    for quality in (0, 1):
        some = wanted.filter(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
        sample = some if sample is None else sample.unionByName(some)
    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("doc_id", "quality", _sampled_lines(F.col("text").cast("binary")).alias("lines")).collect())
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["lines"]))
    return fit_labeller([r["lines"] for r in rows], [r["quality"] for r in rows])


VERDICT = pa.struct([(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
                    + [("base_failed", pa.bool_()), ("content_share", pa.float64()), ("kept", pa.bool_())])
VERDICT_SQL = ("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
               "base_failed: boolean, content_share: double, kept: boolean>")


def repeated_words(words: np.ndarray, size: int = 3) -> int:
    """Words inside runs of ``size`` words that occur more than once."""
    runs = windows(words, size)
    ordered = np.sort(runs)
    twice = distinct(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return 0
    at = np.minimum(np.searchsorted(twice, runs), len(twice) - 1)
    hit = np.zeros(len(words) + 1, np.int64)
    begins = np.flatnonzero(twice[at] == runs)
    np.add.at(hit, begins, 1)
    np.add.at(hit, begins + size, -1)
    return int(np.count_nonzero(np.cumsum(hit)))


def quality_verdict(text: Column, model: LineLabeller, min_words: int = 50, max_repeated_percent: int = 50,
                    min_content: float = 0.5) -> Column:
    """Struct of counts and the verdict on each whole text.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated_percent`` of them in
    repeated runs of three.  ``kept``: not failed, and lines marked as content make up at least
    ``min_content`` of the text.  A null or empty text has no words and fails.
    """
    def judged(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in portions(columns):
            rows = []
            part = [t.as_py() or b"" for t in column]
            hashes, at, _ = hash_words(part, CASED_WORDS)
            for i, t in enumerate(part):
                words = hashes[at[i]:at[i + 1]]
                features, lengths, repeated_lines = read_lines(t)
                repeated = repeated_words(words)
                failed = len(words) < min_words or 100 * repeated > max_repeated_percent * len(words)
                content = sum(n for n, good in zip(lengths, model.label(features)) if good) / max(sum(lengths), 1)
                rows.append((len(words), len(t.translate(None, WHITE_SPACE).decode(errors="replace")), _count(t, SYMBOLS),
                             repeated_lines, repeated, failed, content, not failed and content >= min_content))
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), VERDICT)], fields=list(VERDICT))

    @F.arrow_udf(VERDICT_SQL)
    def judge(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from returning_memory(judged)(columns)

    return judge(text.cast("binary"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, line-based content share and verdict for every document."""
    documents = read_table(spark, folder, "documents")
    model = train_labeller(documents, read_table(spark, folder, "labels"))
    return documents.select("doc_id", quality_verdict(F.col("text"), model).alias("v")).select("doc_id", "v.*")


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents that pass, unchanged, all columns and repeated rows included."""
    model = train_labeller(documents, read_table(spark, folder, "labels"))
    return documents.filter(quality_verdict(F.col("text"), model)["kept"])
