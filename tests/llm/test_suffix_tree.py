from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import suffix_tree
from ledgerflow.sources.tables import read_table


def brute_force(rows, held_out):
    words = lambda t: [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").replace("\n", " ").split(" ") if w] + [None]
    counts = Counter(w for i, t in rows if not held_out(i) for w in words(t))
    total, scale = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    return {i: (held_out(i), len(words(t)), sum(w in counts for w in words(t)), total,
                sum(math.log10((counts[w] + 0.5) / scale) for w in words(t))) for i, t in rows}


@pytest.mark.parametrize("sent", [5, 200_000])
def test_word_frequencies_equal_brute_force(documents, monkeypatch, sent):
    monkeypatch.setattr(suffix_tree, "SENT_WORDS", sent)
    monkeypatch.setattr(suffix_tree, "WORD_SHARE", 0.05)
    rng = random.Random(9)
    rows = [(k, rng.choice([" ", "\n"]).join(rng.choices(["a", "A", "é", "the", *[f"w{j}" for j in range(60)]], k=rng.randint(0, 30)))) for k in range(100)]
    rows += [(200, None), (201, "unseen Unseen")]
    df = documents(rows).selectExpr("*", "1 AS row", "2 AS n")
    got = suffix_tree.score_texts(df, F.col("doc_id") % 3 == 0).collect()
    want = brute_force(rows, lambda i: i % 3 == 0)
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r[1:5]) == want[r["doc_id"]][:4]
        assert r["base_score"] == pytest.approx(want[r["doc_id"]][4])


def test_states_are_distributions():
    """In every context the probabilities of all symbols sum to one."""
    rng = np.random.default_rng(2)
    symbols = suffix_tree.Symbols(np.sort(rng.integers(0, 1 << 60, 5).astype(np.uint64)))
    size = symbols.end + 257
    weights = rng.random(size)
    levels = []
    for k in (0, 1):
        contexts = np.sort(rng.choice(5 if k == 0 else 25, 4, replace=False))
        contexts = contexts if k == 0 else (contexts // 5 << suffix_tree.SYMBOL_BITS) + contexts % 5
        pairs = np.sort(np.concatenate([(c << suffix_tree.SYMBOL_BITS) + rng.choice(size, 6, replace=False) for c in contexts]))
        counts = rng.integers(1, 50, len(pairs))
        totals = np.bincount(np.searchsorted(contexts, pairs >> suffix_tree.SYMBOL_BITS), counts) + rng.integers(0, 9, 4)
        levels.append((np.sort(contexts), totals, pairs, counts))
    tree = suffix_tree.grow(symbols, np.log10(weights / weights.sum()), levels)
    assert len(tree.states[0]) and len(tree.states[1])
    for a in range(5):
        for b in range(5):
            rows = np.array([[a, b, s] for s in range(size)])
            scores = tree.score(rows.ravel(), np.tile(np.arange(3), size)).reshape(-1, 3)
            assert np.sum(10 ** scores[:, 2]) == pytest.approx(1)
            assert np.sum(10 ** tree.score(rows[:, 1:].ravel(), np.tile(np.arange(2), size)).reshape(-1, 2)[:, 1]) == pytest.approx(1)


def test_contexts_help_on_held_out_documents(spark, sf001):
    rows = suffix_tree.document_scores(spark, sf001).filter("held_out").agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    print(rows)
    assert rows[1] > rows[0]


def test_empty_tables(documents):
    assert suffix_tree.score_texts(documents([]), F.lit(False)).collect() == []
    row = suffix_tree.score_texts(documents([(1, "a b")]), F.lit(True)).first()
    assert tuple(row)[:5] == (1, True, 3, 0, 0) and row["score"] <= 0
