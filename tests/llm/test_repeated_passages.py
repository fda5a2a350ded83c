from __future__ import annotations

import random

import numpy as np

from ledgerflow.llm import repeated_passages as r


def invented(rng, n):
    """Made-up words, all different enough not to repeat by chance."""
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


def test_gear_hash_rolls():
    data = np.random.default_rng(1).integers(0, 256, 300).astype(np.uint8)
    h, want = 0, []
    for b in data.tolist():
        h = (2 * h + int(r.GEAR[b])) % 65536
        want.append(h)
    assert r.gear_hash(data).tolist() == want


def test_cuts_are_local_minima_and_resist_insertions():
    rng = random.Random(2)
    text = invented(rng, 2000).encode()
    ends = r.chunk_ends(text)
    h = r.gear_hash(np.frombuffer(text, np.uint8)).astype(int)
    want = [i + 1 for i in range(32, len(h) - 32) if h[i] < h[i - 32:i].min() and h[i] <= h[i + 1:i + 33].min()]
    assert ends.tolist() == [*want, len(text)]
    cut = lambda t: {t[a:b] for a, b in zip([0, *r.chunk_ends(t)[:-1]], r.chunk_ends(t))}
    assert len(cut(text) - cut(text[:5000] + b"inserted" + text[5000:])) <= 3


def test_finds_copied_passages_only(documents):
    rng = random.Random(5)
    passages = [invented(rng, 52) for _ in range(60)]
    rows, shared = [], set()
    for k in range(400):
        words = invented(rng, rng.randint(20, 200)).split(" ")
        if k % 4 == 0:
            at = rng.randint(0, len(words))
            words[at:at] = [passages[k // 4 % 60]]
            shared |= {k} if k // 4 % 60 < 40 else set()
        rows.append((k, " ".join(words)))
    text = dict(rows)
    rows += [(1000, ""), (1001, None), (1002, "aaaa" * 50_000), (1003, "short")]
    found = {row["doc_id"]: row for row in r.repeated_passages(documents(rows).selectExpr("*", "1 AS row", "2 AS ends")).collect()}
    assert set(found) == shared
    for doc, row in found.items():
        (one,) = row["passages"]
        assert text[doc][one["start"]:one["end"]] in passages[doc // 4 % 60]
        assert one["first_doc_id"] == min(d for d in shared if d // 4 % 60 == doc // 4 % 60) and one["repeated"] == (doc != one["first_doc_id"])
        assert row["repeated_bytes"] == (row["shared_bytes"] if one["repeated"] else 0)


def test_finds_copied_passages_that_repeat_a_phrase(documents):
    """Made-up phrases of up to 32 bytes and single letters, repeated between different surroundings."""
    rng = random.Random(9)
    phrases = ["buy cheap pills online now ", "=", "ab ", *(invented(rng, 40)[:n] for n in range(5, 33))]
    passages = [(p * 324)[:324] for p in phrases]
    rows = [(2 * k + copy, f"{invented(rng, rng.randint(20, 60))} {p} {invented(rng, rng.randint(20, 60))}")
            for k, p in enumerate(passages) for copy in (0, 1)]
    found = {row["doc_id"]: row["shared_bytes"] for row in r.repeated_passages(documents(rows)).collect()}
    assert set(found) == {doc for doc, _ in rows}
    assert min(found.values()) >= 324 / 2 and max(found.values()) <= 324 + 32


def test_copies_missing_ids_and_empty_table(documents):
    text = invented(random.Random(7), 80)
    rows = r.repeated_passages(documents([(4, text), (4, text), (None, text), (9, text + text)])).collect()
    assert sorted((row["doc_id"] or 99, row["repeated_bytes"] > 0) for row in rows) == [(4, False), (4, True), (9, True), (99, True)]
    assert r.repeated_passages(documents([])).collect() == []
