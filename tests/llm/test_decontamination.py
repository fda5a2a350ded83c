from __future__ import annotations

import random
import re

from ledgerflow.llm.decontamination import benchmark_overlap, without_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(documents, benchmark, window=10):
    out = []
    for doc, text in documents:
        have, hit, items = words(text), set(), set()
        for item, item_text in benchmark:
            w = words(item_text)
            n = min(window, len(w))
            wanted = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w and item is not None else set()
            for i in range(len(have) - n + 1):
                if tuple(have[i:i + n]) in wanted:
                    hit |= set(range(i, i + n))
                    items.add(str(item))
        out.append((doc, len(have), len(hit), sorted(items)))
    return sorted(out, key=str)


def run(spark, documents, rows, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS doc_id", "2 AS token")
    return sorted(((r[0], r[2], r[3], list(r[4])) for r in benchmark_overlap(documents(rows), benchmark).collect()), key=str)


def test_equals_brute_force(spark, documents):
    rng = random.Random(4)
    vocabulary = ["the", "of", "and", "ß", "x1", "çà", *[f"v{k}" for k in range(30)]]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 5, 9, 10, 11, 30])))) for k in range(12)]
    items += [(20, items[5][1]), (21, ""), (22, None), (None, "the of and"), (23, "!!")]
    rows = [(0, None), (1, ""), (2, "The")]
    for k in range(80):
        text = rng.choices(vocabulary, k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 2)):
            copied = (rng.choice(items)[1] or "").upper().split()
            at = rng.randint(0, len(text))
            text[at:at] = copied[rng.randint(0, 3):]
        rows.append((k + 3, rng.choice([" ", "-", ", "]).join(text)))
    rows += [rows[10], (None, rows[11][1]), (rows[12][0], rows[13][1])]
    assert run(spark, documents, rows, items) == brute_force(rows, items)


def test_long_items_only(spark, documents):
    rng = random.Random(5)
    items = [(k, " ".join(f"q{rng.randrange(50)}" for _ in range(40))) for k in range(8)]
    rows = [(k, " ".join(["pre"] * k + items[k % 8][1].split()[k:k + 9 + k % 3] + ["post"])) for k in range(24)]
    assert run(spark, documents, rows, items) == brute_force(rows, items)


def test_empty_tables(spark, documents):
    assert run(spark, documents, [(1, "a b")], []) == [(1, 2, 0, [])]
    assert run(spark, documents, [], [(1, "a b")]) == []


def test_removal_keeps_columns_and_other_texts_of_an_id(spark, documents):
    item = "one two three four five six seven eight nine ten"
    df = documents([(1, "so " + item), (1, "clean"), (None, item), (2, None)]).selectExpr("*", "1 AS _id", "2 AS _key", "3 AS row")
    kept = without_benchmark(df, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == df.columns and sorted((r["doc_id"], r["text"] or "", r["_id"]) for r in kept.collect()) == [(1, "clean", 1), (2, "", 1)]
