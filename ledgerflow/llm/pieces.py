"""SentencePiece encoding and decoding with the ``tokenizers`` library as the backend.

The model file is a protobuf message; the few fields that matter are read here, and from them the
normaliser, the space marker, the scored pieces or merges and the byte fallback are built anew.
No piece continues past the beginning of a new word, so a text's ids are those of its words.
Words repeat far more often than texts do: each is encoded once, in batches, checked
against the ``sentencepiece`` library, and looked up from then on.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers

from ledgerflow.llm.tables import list_array, portions, returning_memory
from ledgerflow.sources.tables import read_table

SPACE = "▁"
# Kinds of pieces and of models, as numbered in the message.
UNKNOWN, CONTROL, UNUSED, BYTE = 2, 3, 5, 6
UNIGRAM, BPE = 1, 2

# Words that one Python process remembers, about 40 MB; beyond that it starts anew.
REMEMBERED_WORDS = 100_000
# New words that are encoded at once: the tokenizer returns much more about each than its ids.
LEARNT_WORDS = 4096


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, data[at:at + size]
        at += size


@dataclass
class PieceModel:
    pieces: list[str] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    model_type: int = UNIGRAM
    byte_fallback: bool = False
    character_map: bytes = b""
    add_dummy_prefix: bool = True
    remove_extra_whitespaces: bool = True


def parse_model(data: bytes) -> PieceModel:
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            model.pieces.append(piece.get(1, b"").decode())
            model.scores.append(float(np.frombuffer(piece.get(2, b"\0\0\0\0"), "<f4")[0]))
            model.kinds.append(piece.get(3, 1))
        elif number == 2:
            trainer = dict(_fields(value))
            model.model_type = trainer.get(3, UNIGRAM)
            model.byte_fallback = bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(_fields(value))
            model.character_map = rules.get(2, b"")
            model.add_dummy_prefix = bool(rules.get(3, 1))
            model.remove_extra_whitespaces = bool(rules.get(4, 1))
    return model


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """The same segmentation in the ``tokenizers`` library, for text whose spaces are already marked."""
    if model.model_type == UNIGRAM:
        return Tokenizer(models.Unigram(list(zip(model.pieces, model.scores)), model.kinds.index(UNKNOWN), model.byte_fallback))
    if model.model_type != BPE:
        raise ValueError("only unigram and BPE models are supported")
    ids = {p: i for i, p in enumerate(model.pieces)}
    merges = []
    for piece, i in ids.items():
        if model.kinds[i] not in (UNKNOWN, CONTROL, UNUSED, BYTE):
            halves = [(piece[:k], piece[k:]) for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids]
            merges += [(-model.scores[i], ids[a], ids[b], (a, b)) for a, b in halves]
    return Tokenizer(models.BPE(ids, [m[-1] for m in sorted(merges)], unk_token=model.pieces[model.kinds.index(UNKNOWN)],
                                fuse_unk=True, byte_fallback=model.byte_fallback))


class PieceCodec:
    """Encodes and decodes texts; remembers the ids of words."""

    def __init__(self, data: bytes):
        self.model = parse_model(data)
        if not self.model.add_dummy_prefix or any(SPACE in p.lstrip(SPACE) for p in self.model.pieces):
            raise ValueError("words must begin with the space marker and pieces must not reach into the next word")
        self.tokenizer = build_tokenizer(self.model)
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=data)
        steps = [normalizers.Precompiled(self.model.character_map)] if self.model.character_map else []
        if self.model.remove_extra_whitespaces:
            steps += [normalizers.Replace(Regex(" +"), " "), normalizers.Strip()]
        self.normalizer = normalizers.Sequence(steps) if steps else None
        self.known: dict[str, bytes] = {}
        self.differing: set[str] = set()
        self.bytes = [bytes([int(p[3:5], 16)]) if k == BYTE else b"" if k == CONTROL
                      else " ⁇ ".encode() if k == UNKNOWN else p.replace(SPACE, " ").encode()
                      for p, k in zip(self.model.pieces, self.model.kinds)]

    def words(self, text: str) -> list[str]:
        """What follows each word's first space marker; further spaces stay in front of the word."""
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        if not text:
            return []
        text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            return [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
        return text.split(" ")

    def _learn(self, words: set[str]) -> None:
        new = sorted(words - self.known.keys())
        for start in range(0, len(new), LEARNT_WORDS):
            self._learn_new(new[start:start + LEARNT_WORDS])

    def _learn_new(self, new: list[str]) -> None:
        found = self.tokenizer.encode_batch_fast([SPACE + w.replace(" ", SPACE) for w in new], add_special_tokens=False)
        # The reference library reads an empty text as no word at all.
        expected = self.reference.encode([w for w in new if w], num_threads=1)
        if not new[0]:
            expected.insert(0, found[0].ids)
        for word, got, ids in zip(new, found, expected):
            self.known[word] = np.array(got.ids, np.int32).tobytes()
            if got.ids != ids:
                self.differing.add(word)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """Ids of each text, and whether the reference library gives the same for all its words."""
        ids, same = [], []
        for start in range(0, len(texts), 256):
            split = [self.words(t) for t in texts[start:start + 256]]
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
                self.differing.clear()
            self._learn(set().union(*split))
            for words in split:
                ids.append(np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32))
                same.append(not self.differing or self.differing.isdisjoint(words))
        return ids, same

    def decode(self, ids: np.ndarray) -> str:
        """The text behind ``ids``, without the space that encoding puts in front."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if text[:1] == " " else text


@cache
def codec(data: bytes) -> PieceCodec:
    return PieceCodec(data)


ENCODED = pa.struct([("ids", pa.list_(pa.int32())), ("round_trip", pa.bool_()), ("same_as_reference", pa.bool_())])


def encoded(columns: Iterator[pa.Array], codec: PieceCodec) -> Iterator[pa.Array]:
    """``ENCODED`` for every text, a few megabytes of text at a time."""
    for column in portions(columns):
        texts = [(t.as_py() or b"").decode(errors="replace") for t in column]
        ids, same = codec.encode(texts)
        back = [codec.decode(i) == t for i, t in zip(ids, texts)]
        lists = list_array(np.concatenate([*ids, np.zeros(0, np.int32)]), [len(i) for i in ids], pa.int32())
        yield pa.StructArray.from_arrays([lists, pa.array(back, pa.bool_()), pa.array(same, pa.bool_())], fields=list(ENCODED))


def encode_text(text: Column, model: bytes) -> Column:
    """Struct of a text's ``ids``, whether they decode to the very text, and whether the reference
    library agrees.  A null text is encoded as an empty one, to no ids."""
    @F.arrow_udf("struct<ids: array<int>, round_trip: boolean, same_as_reference: boolean>")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A task has one core, and each further thread would keep memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        yield from returning_memory(lambda rest: encoded(rest, codec(model)))(columns)

    return run(text.cast("binary"))


def decode_ids(ids: Column, model: bytes) -> Column:
    """The text of an ``array<int>`` column; null for null."""
    @F.arrow_udf("string")
    def run(column: pa.Array) -> pa.Array:
        return pa.array([codec(model).decode(i.values.to_numpy()) if i.is_valid else None for i in column], pa.string())

    return run(ids)


def read_model(path: str | None = None) -> bytes:
    """The model file's content; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids, with the checks of the round trip and of the reference library."""
    rows = read_table(spark, folder, "documents").select("doc_id", encode_text(F.col("text"), read_model()).alias("e"))
    return rows.select("doc_id", F.size("e.ids").cast("long").alias("n_tokens"), "e.*")


def add_ids(documents: DataFrame, model: bytes) -> DataFrame:
    """``documents`` with a column ``token_ids``, which replaces one of that name."""
    return documents.withColumn("token_ids", encode_text(F.col("text"), model)["ids"])
