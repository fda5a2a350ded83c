from __future__ import annotations

import random

import corpus_pipeline as c
from ledgerflow.sources.tables import read_table


def test_each_stage_takes_effect(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    counts = []
    for _, stage in c.STAGES[:-1]:
        after = c.stored(stage(spark, docs, sf001), "tests")
        assert after.columns == docs.columns
        counts.append((docs.count(), after.count()))
        docs = after
    assert all(a > b > 0.8 * a for a, b in counts[:3]) and counts[3][0] == counts[3][1]
    assert docs.filter("text LIKE '%[EMAIL]%'").count() > 0
    last = c.STAGES[-1][1](spark, docs, sf001)
    assert last.filter("size(token_ids) > 0").count() == docs.count()


def test_missing_values_and_repeated_rows(spark, documents, sf001):
    """Made-up sentences long enough to pass the counts."""
    text = lambda seed: "\n".join(" ".join(random.Random(seed + k).choices([f"word{j}" for j in range(900)], k=15)) + "." for k in range(8))
    docs = documents([(1, text(1)), (1, text(1)), (2, text(1)), (None, text(50)), (3, None), (4, ""), (5, text(90))]).selectExpr("*", "1 AS kept", "2 AS row")
    for _, stage in c.STAGES:
        docs = c.stored(stage(spark, docs, sf001), "tests")
    assert sorted((r["doc_id"] or 0) for r in docs.collect()) == [0, 1, 1, 5]
