"""Licence recognition by sentences.

A text is cut into sentences, each is normalised and looked up among known licence sentences, and
the sequence of identifiers found is matched against ordered rules.  A single reference such as
"Released under the MIT License." is a rule of one sentence; a full licence text is a longer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_table

# Sentences of public licences and licence notices, by identifier.
SENTENCES = {
    "apache-2-notice": ["Licensed under the Apache License, Version 2.0.",
                        'Licensed under the Apache License, Version 2.0 (the "License")',
                        "This project is licensed under the Apache License, Version 2.0."],
    "apache-2-compliance": ["you may not use this file except in compliance with the License."],
    "mit-notice": ["Released under the MIT License.", "Licensed under the MIT License.",
                   "This project is licensed under the MIT License.", "The MIT License (MIT)", "MIT License"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  'associated documentation files (the "Software"), to deal in the Software without restriction, '
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                  "furnished to do so, subject to the following conditions:"],
    "mit-condition": ["The above copyright notice and this permission notice shall be included in all copies or "
                      "substantial portions of the Software."],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                  "in all copies."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the "
                   "distribution."],
    "bsd-endorsement": ["Neither the name of the copyright holder nor the names of its contributors may be used to "
                        "endorse or promote products derived from this software without specific prior written "
                        "permission."],
    "gpl-3-notice": ["This work is licensed under the GNU General Public License, version 3.",
                     "Licensed under the GNU General Public License, version 3.",
                     "This program is free software: you can redistribute it and/or modify it under the terms of the "
                     "GNU General Public License as published by the Free Software Foundation, either version 3 of "
                     "the License, or (at your option) any later version."],
    "gpl-2-notice": ["This work is licensed under the GNU General Public License, version 2.",
                     "Licensed under the GNU General Public License, version 2.",
                     "This program is free software; you can redistribute it and/or modify it under the terms of the "
                     "GNU General Public License as published by the Free Software Foundation; either version 2 of "
                     "the License, or (at your option) any later version."],
    "mpl-2-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by-nc-4-notice": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "cc-by-4-notice": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "cc-by-sa-4-notice": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0."],
}

# Licence and the sentences that state it, in this order and next to each other among the known ones.
RULES = [
    ("Apache-2.0", ["apache-2-notice"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"]),
    ("GPL-3.0", ["gpl-3-notice"]),
    ("GPL-2.0", ["gpl-2-notice"]),
    ("MPL-2.0", ["mpl-2-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-notice"]),
    ("CC-BY-4.0", ["cc-by-4-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-notice"]),
]

# One of these words is in every known sentence.
ANCHORS = "(?i)licen[sc]e|permi(?:t|ssion)|redistribution"

# Where a text is cut: punctuation before white space, a line without words, a bracket that ends a line.
CUT = r"(?<=[.:;!?])\s+|\n[^\p{L}\p{N}\n]*\n|(?<=\))\s*\n"
# Known sentences hold such places too ("v. 2.0", "free software; you can") and are in up to this many pieces.
MOST_PIECES = 4


def normalise(sentence: Column) -> Column:
    """Lower-case words with single spaces: punctuation, quotes, list marks and line breaks do not count."""
    words = F.trim(F.regexp_replace(F.lower(sentence), "[^\\p{L}\\p{N}]+", " "))
    return F.regexp_replace(words, "^[0-9]{1,2} (?=redistribution)", "")


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order.

    A text is cut at punctuation before white space and at lines without words.  A known sentence is one
    such piece or several in a row.  Where none begins with a piece, its lines are tried, for notices that
    stand on a line of their own.
    """
    known = F.create_map(*[x for name, wordings in SENTENCES.items() for w in wordings for x in (normalise(F.lit(w)), F.lit(name))])
    identify = lambda words: F.try_element_at(known, words)

    def find(pieces: Column) -> Column:
        begins = lambda i: F.coalesce(*[identify(F.concat_ws(" ", *[F.get(pieces, i + k)["words"] for k in range(n)]))
                                        for n in range(1, MOST_PIECES + 1)])
        return F.flatten(F.transform(pieces, lambda piece, i: F.when(begins(i).isNotNull(), F.array(begins(i))).otherwise(
            F.transform(F.split(piece["text"], "\n"), lambda line: identify(normalise(line))))))

    pieces = F.filter(F.transform(F.split(text, CUT), lambda s: F.struct(s.alias("text"), normalise(s).alias("words"))),
                      lambda piece: piece["words"] != "")
    # As the one element of an array, the pieces are made once and not for each of them.
    found = F.get(F.transform(F.array(pieces), find), F.lit(0))
    return F.when(text.rlike(ANCHORS), F.array_compact(found)).otherwise(F.array().cast("array<string>"))


def match_rules(ids: Column) -> Column:
    """Licences whose rule is part of the sequence, sorted.  Of two rules where one holds the other, the longer counts."""
    sequence = F.concat(F.lit(","), F.array_join(ids, ","), F.lit(","))
    key = lambda rule: "," + ",".join(rule) + ","
    found = []
    for name, rule in RULES:
        longer = [key(r) for n, r in RULES if n != name and key(rule) in key(r)]
        rest = sequence
        for other in longer:
            rest = F.replace(rest, F.lit(other), F.lit(",,"))
        found.append(F.when(F.contains(rest, F.lit(key(rule))), F.lit(name)))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*found))))


def recognise(documents: DataFrame) -> DataFrame:
    """``doc_id, licenses, sentence_ids`` for every row of ``documents`` (``doc_id``, ``text``).

    Both lists are empty for texts that state no known licence, and for null texts.  Repeated rows are
    each returned; other columns are ignored.
    """
    rows = documents.select("doc_id", sentence_ids(F.coalesce("text", F.lit(""))).alias("sentence_ids"))
    return rows.select("doc_id", match_rules(F.col("sentence_ids")).alias("licenses"), "sentence_ids")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return recognise(read_table(spark, folder, "documents"))
