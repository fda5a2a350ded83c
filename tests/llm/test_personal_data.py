from __future__ import annotations

import hashlib
import random
import re

from ledgerflow.llm import personal_data as p
from ledgerflow.sources.tables import read_table

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    if kind == "card":
        total = sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def brute_force(text):
    spans = sorted((m.start(), k, m.end()) for k, kind in enumerate(PATTERNS) for m in re.finditer(PATTERNS[kind], text or "") if valid(kind, m[0]))
    return [sum(s[1] == k for s in spans) for k in range(4)], ",".join(f"{p.KINDS[k]}:{a}:{b}" for a, k, b in spans)


def found(df):
    return {r["doc_id"]: r for r in p.find_personal_data(df).select("d.doc_id", "base", "spans").collect()}


def test_fixed_patterns_equal_brute_force(documents):
    """Made-up texts of digits, separators and address parts."""
    rng = random.Random(3)
    bits = ["1", "25", "255", "256", ".", ".", "-", " ", " ", "+1", "+", "(", ")", "@", "a", "b.c", "_", "%", "é", "\U0001f600", "\n",
            "4539578763621486", "4539 5787 6362 1486", "1.2.3.4", "x@y.z-w", "+1 (555) 010-9999", "0000000"]
    texts = [None, "", *("".join(rng.choices(bits, k=rng.randint(1, 30))) for _ in range(1500))]
    texts += ["7" * 60_000, "a" * 60_000 + "@", "1 " * 40_000, "a@b.c " * 2000, "." * 50_000, "+1" * 20_000]
    got = found(documents(list(enumerate(texts))).selectExpr("*", "1 AS base", "2 AS row"))
    for i, text in enumerate(texts):
        spans = ",".join(f"{p.KINDS[s['kind']]}:{s['start']}:{s['end']}" for s in got[i]["base"])
        assert spans == brute_force(text)[1], text and text[:200]


def test_labels_reveal_unseen_identifiers(documents):
    """Made-up contacts: three full numbers teach the label, short ones follow it."""
    rows = [(k, f"call phone: +1 555 010 99{k:02}.") for k in range(9)]
    rows += [(20, "My Phone: 555-0199 or"), (21, "order: 555-0177 items"), (22, "phone 555-0166")]
    got = {k: [tuple(s) for s in r["spans"]] for k, r in found(documents(rows)).items()}
    assert got[20] == [(10, 3, 18)] and got[21] == [] and got[22] == []
    assert all(len(got[k]) == 1 for k in range(9))


def test_labels_reveal_identifiers_written_in_groups(documents):
    """Made-up contacts: full numbers teach the label, national ones in groups follow it."""
    rows = [(k, f"call phone: +1 555 010 99{k:02}.") for k in range(40)]
    numbers = ["030 1234567", "(030) 1234567", "0171 2345678", "(030)1234567", "030/123 45 67", "030-123-4567", "0049 (0)30 1234567",
               "01 23 45 67 89", "0 3 0 1", "555-0199"]
    rows += [(100 + k, f"my phone: {n} or 5th") for k, n in enumerate(numbers)]
    rows += [(200, "phone: 0171 2345678 10:30 or"), (201, "phone: 0171 2345678 3rd floor"), (202, "phone: 12 or 13"), (203, "order: 030 1234567")]
    got = {r["doc_id"]: r["text"] for r in p.mask_personal_data(documents(rows)).collect() if r["doc_id"] >= 100}
    assert got == {**{100 + k: "my phone: [PHONE] or 5th" for k in range(len(numbers))}, 200: "phone: [PHONE] 10:30 or",
                   201: "phone: [PHONE] 3rd floor", 202: "phone: 12 or 13", 203: "order: 030 1234567"}


def test_masks_and_keeps_columns(documents):
    df = documents([(1, "a é@b.cd x@y.zz, 1.2.3.4!"), (1, None), (None, "no"), (3, "card 4539578763621486")]).selectExpr("*", "7 AS row", "8 AS spans", "9 AS masked", "9 AS _masked")
    rows = p.mask_personal_data(df)
    assert rows.columns == df.columns
    assert sorted(((r["doc_id"], r["text"], r["n_chars"], r["row"]) for r in rows.collect()), key=str) == sorted([
        (1, "a é@b.cd [EMAIL], [IP]!", 23, 7), (1, None, 0, 7), (None, "no", 2, 7), (3, "card [CARD]", 11, 7)], key=str)


def test_given_documents(spark, sf001):
    want = {r["doc_id"]: brute_force(r["text"]) for r in read_table(spark, sf001, "documents").select("doc_id", "text").collect()}
    rows = p.personal_data_report(spark, sf001).collect()
    assert len(rows) == len(want)
    for r in rows:
        counts, spans = want[r["doc_id"]]
        assert list(r[1:5]) == counts and r["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        assert set(spans.split(",")) <= set(r["spans"].split(","))


def test_empty_table(documents):
    assert p.mask_personal_data(documents([])).collect() == []
