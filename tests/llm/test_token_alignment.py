from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerflow.llm import token_alignment as align
from ledgerflow.llm.tables import stored


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def data(files):
    return [open(f, "rb").read() for f in files]


def odd_texts():
    """Invented texts with control strings, odd spaces and characters outside the vocabularies."""
    rng = random.Random(4)
    parts = [" ", "  ", "   ", "\n", "\n  ", "\t ", "\u3000", "\x1c", "a", "the ", "Straße ", "▁", "é", "漢字", "\U0001f600", "<s>", "<|endoftext|>", "\x00", "123", "ing ", "don't "]
    return [None, "", " ", "x" * 30_000, "the " * 5_000, *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(300))]


def brute_force(texts, files):
    """Links and groups from the tokens' byte ranges, with the tokenizers' own libraries."""
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    spelled = {c: b for c, b in align._byte_characters().items()}
    found = []
    for text in texts:
        whole = b" " + (text or "").encode()
        a = first.encode(whole.decode(), add_special_tokens=False) if text else None
        ids = [a.ids, second.encode(text)] if text else [[], []]
        spell = [[bytes(map(spelled.__getitem__, t)) for t in a.tokens] if text else [],
                 [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in ((i, second.id_to_piece(i)) for i in ids[1])]]
        if any(b"".join(s) != whole for s in spell):
            ids, spell = [[], []], [[], []]
        ends = [np.cumsum([len(t) for t in s], dtype=int).tolist() for s in spell]
        links, j0 = [], 0
        for i, end in enumerate(ends[0]):
            start = ends[0][i - 1] if i else 0
            while ends[1][j0] <= start:
                j0 += 1
            j = j0
            while j < len(ends[1]) and (ends[1][j - 1] if j else 0) < end:
                links.append((ids[0][i], ids[1][j]))
                j += 1
        cuts, groups, at = sorted(set(ends[0]) & set(ends[1])), [], [0, 0]
        for cut in cuts:
            to = [e.index(cut) + 1 for e in ends]
            groups.append("|".join(",".join(map(str, x[s:t])) for x, s, t in zip(ids, at, to)))
            at = to
        found.append((ids, links, groups))
    counts = Counter(x for _, links, _ in found for x in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(i, len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for i, ((a, b), links, groups) in enumerate(found)]


def test_report_equals_brute_force(spark, documents, files, scratch, monkeypatch):
    texts = odd_texts()
    documents(list(enumerate(texts))).selectExpr("*", "1 AS row", "2 AS a").write.parquet(f"{scratch}/documents.parquet")
    expected = brute_force(texts, files)
    assert any(r[1] == 0 and texts[r[0]] for r in expected)
    assert sorted(map(tuple, align.alignment_report(spark, scratch).collect())) == expected


@pytest.mark.parametrize("looked_up", [0, 50, 1 << 30])
def test_scores_do_not_depend_on_what_is_looked_up(documents, data, looked_up):
    encoded = stored(align.encode_both(documents(list(enumerate(odd_texts()))), *data), "encoded")
    counts = stored(align.link_counts(encoded, *data), "counts")
    one, other = (align.with_rest(stored(align.align(encoded, counts, *data, n), "aligned"), counts) for n in (looked_up, 1000))
    assert sorted(one.collect()) == sorted(other.collect())


def test_search_equals_binary_search():
    rng = np.random.default_rng(0)
    ends = np.cumsum(rng.integers(1, 5, 500))
    wanted = np.sort(rng.integers(0, ends[-1] + 1, 300))
    for guess in (rng.integers(0, 500, 300), np.zeros(300, int), np.full(300, 499)):
        assert (align.first_at_least(ends, wanted, guess) == np.searchsorted(ends, wanted)).all()


def test_repeated_and_missing_ids_and_empty_table(documents, data):
    rows = align.encode_both(documents([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)]), *data).collect()
    assert [(r["doc_id"], len(r["a"])) for r in rows] == [(1, 2), (1, 2), (None, 2), (None, 0)]
    encoded = stored(align.encode_both(documents([]), *data), "encoded")
    counts = align.link_counts(encoded, *data)
    assert align.with_rest(align.align(encoded, counts, *data), counts).collect() == []
