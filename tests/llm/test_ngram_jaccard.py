from __future__ import annotations

import random

import pytest

from ledgerflow.llm import ngram_jaccard
from ledgerflow.llm.ngram_jaccard import near_duplicates, without_near_duplicates


def brute_force(rows, size, percent):
    def shingles(text):
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    changed = True
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return sorted((i, len(sets[i]), label[i]) for i in sets)


def invented(seed, families, copies, length=(3, 120)):
    """Invented word sequences: families of copies with a few words replaced, on a common passage."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    passage = rng.choices(vocabulary, k=30)
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "One"), (5, "one two"), (6, "two one")]
    for _ in range(families):
        base = rng.choices(vocabulary, k=rng.randint(*length)) + (passage if rng.random() < 0.5 else [])
        for _ in range(rng.randint(1, copies)):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows), rng.choice([" ", "\n", "  "]).join(words)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_equals_brute_force(documents, size, percent):
    rows = invented(size, 25, 12)
    assert sorted(map(tuple, near_duplicates(documents(rows), size, percent).collect())) == brute_force(rows, size, percent)


def test_family_dealt_over_many_groups(documents, monkeypatch):
    monkeypatch.setattr(ngram_jaccard, "GROUP_SHINGLES", 300)
    rows = invented(7, 3, 60, (60, 90))
    assert sorted(map(tuple, near_duplicates(documents(rows), 3, 90).collect())) == brute_force(rows, 3, 90)


def test_repeated_rows_missing_ids_and_other_columns(documents):
    text = "a b c d e f g"
    df = documents([(5, text), (5, text), (None, text), (9, text), (None, None)]).selectExpr("*", "1 AS node", "2 AS block")
    assert sorted(map(tuple, near_duplicates(df).collect()), key=str) == [(5, 3, 5), (5, 3, 5), (9, 3, 5), (None, 0, None), (None, 3, 5)]


def test_empty_table(documents):
    assert near_duplicates(documents([])).collect() == []


def test_pairs_of_groups_do_not_grow_with_the_square_of_a_family(documents, monkeypatch):
    monkeypatch.setattr(ngram_jaccard, "GROUP_SHINGLES", 600)
    opened = []
    open_groups = ngram_jaccard._open_groups
    counted = documents([]).sparkSession.sparkContext.accumulator(0)

    def counting(*given):
        run = open_groups(*given)

        def wrapped(batches):
            def seen():
                for batch in batches:
                    counted.add(len(batch))
                    yield batch
            return run(seen())
        return wrapped

    monkeypatch.setattr(ngram_jaccard, "_open_groups", counting)
    base = [f"w{k}" for k in range(90)]
    for copies in (60, 120):
        rows = [(i, " ".join([*base[:40], f"x{i}", *base[41:]])) for i in range(copies)]
        before = counted.value
        assert {r.component_id for r in near_duplicates(documents(rows)).collect()} == {0}
        opened.append(counted.value - before)
    assert 5 < opened[0] and opened[1] <= 2.5 * opened[0]


def test_unique_text_of_a_repeated_id_stays(documents):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(3, text), (7, text), (7, "a unique text under the same id"), (7, text + " end"), (9, text + " end"), (8, None), (None, text)]
    df = documents(rows).selectExpr("*", "1 AS _id", "2 AS row")
    kept = without_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(map(str, (tuple(r)[:2] for r in kept.collect()))) == sorted(map(str, (rows[0], rows[2], rows[5], rows[6])))


def test_texts_with_a_few_shingles_in_common_are_not_compared(documents, monkeypatch):
    handed = []
    group_texts = ngram_jaccard._group_texts

    def counting(rows, members):
        handed.append(members.select("node").distinct().count())
        return group_texts(rows, members)

    monkeypatch.setattr(ngram_jaccard, "_group_texts", counting)
    monkeypatch.setattr(ngram_jaccard, "FREQUENT_BYTES", 1)  # No two texts are read together, so none of their shingles counts as frequent.
    # Invented words: all texts quote one sentence, and only the last two are similar.
    quote = [f"q{k}" for k in range(11)]
    rows = [(i, " ".join(quote + [f"w{i}x{k}" for k in range(40)])) for i in range(30)]
    rows.append((30, rows[29][1] + " end"))
    assert sorted(map(tuple, near_duplicates(documents(rows), 5, 80).collect())) == brute_force(rows, 5, 80)
    assert handed == [2]
