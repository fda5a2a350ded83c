from __future__ import annotations

import re
import textwrap

from ledgerflow.llm import licenses
from ledgerflow.sources.tables import read_table

MIT = """Copyright (c) 2020 Somebody

%s

%s

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
""" % tuple(licenses.SENTENCES[k][0].replace(", to ", ",\nto ") for k in ("mit-grant", "mit-condition"))
BSD = "%s\n\n1. %s\n\n2. %s\n" % tuple(licenses.SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
ENDORSEMENT = "\n3. " + licenses.SENTENCES["bsd-endorsement"][0].replace(" its ", "\n its ")


def test_rules(documents):
    cases = [
        (None, []), ("", []), ("A license to drive.", []), (MIT, ["MIT"]), (BSD, ["BSD-2-Clause"]), (BSD + ENDORSEMENT, ["BSD-3-Clause"]),
        (BSD + ENDORSEMENT + "\n\n" + BSD, ["BSD-2-Clause", "BSD-3-Clause"]),
        ("Some line without an end\nReleased under the MIT License.\nMore text", ["MIT"]),
        ("Text. licensed under the  APACHE license, version 2.0. More.", ["Apache-2.0"]),
        ("Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.", ["CC-BY-4.0", "CC-BY-NC-4.0"]),
        (licenses.SENTENCES["mit-condition"][0] + " " + licenses.SENTENCES["mit-grant"][0], []),
        ("x " * 200_000 + "\nReleased under the MIT License.", ["MIT"]), ("license" * 60_000, []),
    ]
    df = documents([(i, t) for i, (t, _) in enumerate(cases)]).selectExpr("*", "1 AS licenses", "2 AS sentence_ids")
    assert {r["doc_id"]: r["licenses"] for r in licenses.recognise(df).collect()} == {i: want for i, (_, want) in enumerate(cases)}


def test_every_wording_is_recognised_when_wrapped(documents):
    """Each known sentence once, in comment blocks of several widths between other lines."""
    cases = [(name, f"/*\n * Copyright 2020 Somebody\n *\n * {lines}\n *\n * More text\n */")
             for name, wordings in licenses.SENTENCES.items() for w in wordings for width in (30, 55, 72, 1000)
             for lines in ["\n * ".join(textwrap.wrap(w, width))]]
    rows = licenses.recognise(documents([(i, t) for i, (_, t) in enumerate(cases)])).collect()
    assert {r["doc_id"]: r["sentence_ids"] for r in rows} == {i: [name] for i, (name, _) in enumerate(cases)}
    named = {cases[r["doc_id"]][0]: r["licenses"] for r in rows}
    assert (named["gpl-2-notice"], named["gpl-3-notice"], named["mpl-2-notice"]) == (["GPL-2.0"], ["GPL-3.0"], ["MPL-2.0"])


def test_every_notice_in_given_documents(spark, sf001):
    """Every line that speaks of a licence in the given texts is a known notice."""
    found = {r["doc_id"]: len(r["sentence_ids"]) for r in licenses.license_report(spark, sf001).collect()}
    texts = read_table(spark, sf001, "documents").select("doc_id", "text").collect()
    assert len(found) == len(texts)
    assert found == {r["doc_id"]: len(re.findall("(?im)^.*licensed? .*$|^.*mit license.*$", r["text"])) for r in texts}


def test_empty_table(documents):
    assert licenses.recognise(documents([])).collect() == []
