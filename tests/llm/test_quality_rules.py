from __future__ import annotations

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm import quality_rules as q
from ledgerflow.sources.tables import read_table


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    hit = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(hit), len(words) < 50 or 100 * len(hit) > 50 * len(words))


def test_counts_equal_brute_force(documents):
    rng = random.Random(1)
    texts = [None, "", " \n\x0b", "a", "a b c a b c", "x y é#ß | <b>\n\nx\r\n"]
    for _ in range(60):
        line = [" ".join(rng.choices(["a", "b", "ü", "c#", "dd"] + [f"w{k}" for k in range(40)], k=rng.randint(0, 30))) for _ in range(5)]
        texts.append("\n".join(rng.choices(line, k=rng.randint(0, 9))))
    df = documents(list(enumerate(texts))).selectExpr("*", "1 AS kept", "2 AS v")
    got = df.select("doc_id", q.quality_verdict(F.col("text"), q.LineLabeller()).alias("r")).select("doc_id", "r.*").collect()
    assert {r[0]: tuple(r[1:7]) for r in got} == {i: brute_force(t) for i, t in enumerate(texts)}
    assert all(r["kept"] == (not r["base_failed"]) for r in got)


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(3)
    for _ in range(30):
        model = q.LineLabeller(rng.normal(size=len(q.FEATURES)), rng.normal(size=(2, 2)))
        features = rng.integers(0, 1 << len(q.FEATURES), 7).tolist()
        scores = model.scores(np.array(features))
        value = lambda ys: sum(s for s, y in zip(scores, ys) if y) + sum(model.transition[int(a), int(b)] for a, b in itertools.pairwise(ys))
        assert np.isclose(value(model.label(features)), max(map(value, itertools.product([False, True], repeat=7))))


def test_held_out_labels(spark, sf001):
    """Fitted on the smaller tables' labels, right on most labels of the larger ones."""
    documents, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    fitted = q.train_labeller(documents.filter("doc_id % 2 = 0"), labels)
    rows = (documents.filter("doc_id % 2 = 1").join(labels, "doc_id")
            .select("quality", q.quality_verdict(F.col("text"), fitted)["kept"].alias("kept")).collect())
    good = [r["kept"] for r in rows if r["quality"] == 1]
    bad = [r["kept"] for r in rows if r["quality"] == 0]
    print(len(good), sum(good), len(bad), sum(bad))
    assert sum(good) >= 0.95 * len(good)
    assert sum(bad) <= 0.2 * len(bad)


def test_no_labels_keeps_what_passes_the_counts(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert q.train_labeller(documents([(1, "a b")]), labels).label([1, 3]) == [True, True]


def test_empty_table(documents):
    assert documents([]).select(q.quality_verdict(F.col("text"), q.LineLabeller())).collect() == []
