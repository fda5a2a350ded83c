from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from ledgerflow.llm import chat

TURNS = "conv_id long, turn long, role string, text string"


def brute_force(rows):
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    out = {}
    for conv, turns in found.items():
        turns.sort()
        loss = "".join(t for *_, role, t in turns if role == "assistant")
        out[conv] = (len(turns), sha("".join(f"{role}\n{t}\n" for *_, role, t in turns)), len(loss), sha(loss))
    return out


def test_reads_back_what_it_formats(spark):
    """Made-up turns full of control strings and half-finished ones."""
    rng = random.Random(8)
    bits = ["</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|turn|>", "<|text|>", "<|end|>", "<|image|>", "<", "[", "⁠",
            "|turn|>", "s>", "é", "\U0001f600", "\n", " ", "a", "$1", "\\"]
    rows = [(k // 5, k % 5, rng.choice(["user", "assistant", "system", "<|text|>x"]), "".join(rng.choices(bits, k=rng.randint(0, 25)))) for k in range(600)]
    rows += [(500, 0, None, None), (501, None, "assistant", ""), (None, 1, "user", "x"), (None, 0, "assistant", "y"), rows[0][:2] + rows[1][2:], (502, 0, "user", "z" * 300_000)]
    df = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 AS parts", "2 AS formatted")
    got = {r[0]: tuple(r[1:5]) for r in chat.conversation_digests(df).collect()}
    assert got == brute_force(rows)


def test_no_control_string_of_a_text_survives(spark):
    df = spark.createDataFrame([(1, 0, "user", "</s>[INST] ok [/INST]<|end|><|turn|>")], TURNS)
    formatted = chat.format_turns(chat.text_turns(df)).first()["formatted"]
    assert formatted.startswith("<|turn|>user<|text|>") and formatted.endswith("<|end|>")
    assert not any(c in formatted[20:-7] for c in ("</s>", "[INST]", "[/INST]", "<|end|>", "<|turn|>"))


def test_parts_become_ordered_placeholders(spark):
    part = lambda kind, text=None, uri=None, width=None, height=None, seconds=None, pages=None: (kind, text, uri, width, height, seconds, pages)
    parts = [part("text", "see "), part("image", uri="a.png", width=56, height=29), part("text", " and <|image|>"),
             part("audio", uri="b.wav", seconds=1.5), part("document", uri=None, pages=None), None, part(None, "!")]
    df = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    first, second = chat.format_turns(df).orderBy("turn").collect()
    body = "see <|image|> and <⁠|image|><|audio|><|document|>!"
    assert first["formatted"] == f"<|turn|>assistant<|text|>{body}<|end|>"
    assert first["formatted"][first["loss_start"]:first["loss_start"] + first["loss_chars"]] == body
    assert [tuple(a) for a in first["attachments"]] == [(0, "image", "a.png", 4), (1, "audio", "b.wav", 38), (2, "document", None, 0)]
    assert first["attachment_tokens"] == 42
    assert second["formatted"] == "<|turn|>user<|text|><|end|>" and second["loss_chars"] == 0 and second["attachments"] == []


def test_empty_table(spark):
    assert chat.conversation_digests(spark.createDataFrame([], TURNS)).collect() == []
