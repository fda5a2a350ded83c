from __future__ import annotations

import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ledgerflow.llm import pieces
from ledgerflow.sources.tables import read_table


@pytest.fixture(scope="module")
def model():
    return pieces.read_model()


def odd_texts():
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "a", "the", "The", "▁", "é", "漢字", "\U0001f600", "<s>", "</s>", "<0x0A>", "\x00", "123", "-", "ing"]
    return [None, "", " ", "  ", "a ", " a", "x" * 50_000, *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400))]


def test_equals_reference_library(documents, model):
    texts = odd_texts()
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    df = documents(list(enumerate(texts))).selectExpr("*", "1 AS ids", "2 AS e")
    rows = df.select("doc_id", pieces.encode_text(F.col("text"), model).alias("r")).select("doc_id", "r.*").collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == reference.encode(text)
        assert row["same_as_reference"]
        assert row["round_trip"] == ("▁" not in text)


def test_decodes_a_column(documents, model):
    texts = [t for t in odd_texts() if t is not None and "▁" not in t]
    df = pieces.add_ids(documents(list(enumerate(texts))), model)
    rows = df.select("text", pieces.decode_ids(F.col("token_ids"), model).alias("back")).collect()
    assert len(rows) == len(texts) and all(r["text"] == r["back"] for r in rows)


def test_forgets_words_without_changing_results(monkeypatch, model):
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 5)
    texts = [f"word{k % 700} and more" for k in range(1500)]
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert [i.tolist() for i in pieces.PieceCodec(model).encode(texts)[0]] == reference.encode(texts)


def test_given_documents(spark, sf001):
    rows = pieces.encoded_documents(spark, sf001)
    assert rows.count() == read_table(spark, sf001, "documents").count() == rows.filter("round_trip AND same_as_reference").count()


def test_empty_table(documents, model):
    assert pieces.add_ids(documents([]), model).collect() == []


def test_memory_does_not_grow_with_a_batch(model):
    """Texts are encoded a few megabytes at a time, and new words a few thousand at a time."""
    codec = pieces.PieceCodec(model)
    handed, learnt, encode, tokenizer = [], [], codec.encode, codec.tokenizer

    class Recorded:
        def encode_batch_fast(self, words, **options):
            learnt.append(len(words))
            return tokenizer.encode_batch_fast(words, **options)

    def recorded(texts):
        handed.append(sum(map(len, texts)))
        return encode(texts)

    codec.tokenizer, codec.encode = Recorded(), recorded
    texts = [" ".join(f"w{i}x{k}" for k in range(60)) + " the" * 5000 for i in range(600)]
    rows = pa.concat_arrays(pieces.encoded(iter([pa.array([t.encode() for t in texts])]), codec)).to_pylist()
    assert sum(handed) == sum(map(len, texts)) > 12e6 and max(handed) < 5e6
    assert sum(learnt) == 600 * 60 + 1 and max(learnt) <= 5000
    assert len(rows) == 600 and all(r["round_trip"] and r["same_as_reference"] for r in rows)
