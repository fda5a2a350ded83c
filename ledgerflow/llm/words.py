"""Words of whole batches of texts as 64-bit hashes, computed with array operations.

A text arrives as UTF-8 bytes.  A 256-entry byte table says which bytes separate words and
lower-cases the letters A to Z where asked.  Texts are hashed together in small blocks, so
the cost per word does not depend on how long or how short the texts are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Every ASCII character that is neither a digit nor a letter.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def byte_table(separators: bytes, lower: bool = True) -> bytes:
    """Translation table that turns separators into spaces and, with ``lower``, A-Z into a-z."""
    table = bytearray(range(256))
    if lower:
        table[65:91] = range(97, 123)
    for b in separators:
        if not (lower and 65 <= b <= 90):
            table[b] = 32
    return bytes(table)


LOWER_WORDS = byte_table(WHITE_SPACE)
CASED_WORDS = byte_table(WHITE_SPACE, lower=False)
ALPHANUMERIC_WORDS = byte_table(PUNCTUATION)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + 2)
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE, np.uint64)])
        _inverses = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, pow(_BASE, -1, 1 << 64), np.uint64)])
    return _powers[:n], _inverses


def _hash_block(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and last byte of every space-separated word of ``data``."""
    a = np.frombuffer(b" " + data + b" ", np.uint8)
    inside = a != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _weights(len(a))
    sums = np.zeros(len(a) + 1, np.uint64)
    np.cumsum((a.astype(np.uint64) + np.uint64(1)) * powers, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), starts, a[ends - 1]


def _slices(text: bytes) -> Iterator[bytes]:
    """Pieces of about one block that end between words."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + BLOCK_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def hash_words(texts: Iterable[bytes | None], table: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, the offset of each text's first word (one more at the
    end), and each word's last byte.  A null text has no words."""
    hashes, last, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint8)], [np.zeros(1, np.int64)]
    block: list[bytes] = []
    size = 0

    def flush() -> None:
        nonlocal size
        if block:
            h, starts, ends = _hash_block(b" ".join(block))
            begins = np.cumsum([1] + [len(t) + 1 for t in block])
            hashes.append(h)
            last.append(ends)
            counts.append(np.diff(np.searchsorted(starts, begins)))
            block.clear()
            size = 0

    for text in texts:
        text = (text or b"").translate(table)
        if len(text) > BLOCK_BYTES:
            flush()
            parts = [_hash_block(part) for part in _slices(text)]
            hashes += [p[0] for p in parts]
            last += [p[2] for p in parts]
            counts.append(np.array([sum(len(p[0]) for p in parts)]))
        else:
            block.append(text)
            size += len(text) + 1
            if size > BLOCK_BYTES:
                flush()
    flush()
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts)), np.concatenate(last)


def windows(hashes: np.ndarray, size: int, begins: np.ndarray | None = None) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words, or only for those that begin at ``begins``."""
    n = max(len(hashes) - size + 1, 0) if begins is None else len(begins)
    h = np.full(n, size, np.uint64)
    for k in range(size if n else 0):
        h = h * np.uint64(_BASE) + (hashes[k:k + n] if begins is None else hashes[begins + k])
    return mix(h)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values
