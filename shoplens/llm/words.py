"""Splitting whole Arrow batches of text into words and hashing words and word runs.

Everything works on the UTF-8 bytes of a batch at once, so that the cost of a
word is a few numpy operations and not a Python call. Words are told apart by
64-bit codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The ASCII white space that separates words: space and the bytes 9 to 13.
WHITE_SPACE = b" \t\n\v\f\r"
#: Text bytes that operators handle at once; larger batches are cut up between rows.
PIECE_BYTES = 4 << 20
_BLOCK = 1 << 18

_random = np.random.Generator(np.random.PCG64(20150501))
_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of the codes over all 64 bits (in place)."""
    codes ^= codes >> np.uint64(30)
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(27)
    codes *= np.uint64(0x94D049BB133111EB)
    codes ^= codes >> np.uint64(31)
    return codes


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(int(_BASE), _BLOCK)
_DOWN = _powers(pow(int(_BASE), -1, 1 << 64), _BLOCK)


class Words(NamedTuple):
    """The words of a batch of texts, in order: byte range, row and code of each."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    code: np.ndarray


def pieces(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut between rows where ``column`` holds more than ``limit`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(), dtype=np.int64)
        begin = 0
        while begin < len(size):
            done = size[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(size, done + limit, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each text begins (null: empty)."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, fold_case: bool = False, separators: bytes = WHITE_SPACE) -> Words:
    """Words are the longest runs of bytes that hold no separator; ``fold_case`` codes A-Z as a-z."""
    data, offsets = text_bytes(texts)
    letter = np.ones(256, bool)
    letter[list(separators)] = False
    codes = _CODES.copy()
    if fold_case:
        codes[65:91] = codes[97:123]
    inside = letter[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begin, finish = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1] | edge[1:-1]
    finish[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(begin), np.flatnonzero(finish) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    code = np.zeros(len(start), np.uint64)
    first = 0
    while first < len(start):
        # As many whole words as fit the tables of powers; a longer word is hashed alone.
        at = start[first]
        last = int(np.searchsorted(end, at + _BLOCK - 1, side="right"))
        if last <= first:
            code[first] = _long_word(codes[data[at:end[first]]])
            first += 1
            continue
        part = codes[data[at:end[last - 1]]]
        part *= _UP[:len(part)]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=total[1:])
        from_, to = start[first:last] - at, end[first:last] - at
        code[first:last] = (total[to] - total[from_]) * _DOWN[from_]
        first = last
    return Words(data, start, end, row, mix(code))


def _long_word(codes: np.ndarray) -> np.uint64:
    total = 0
    for at in range(0, len(codes), _BLOCK):
        part = codes[at:at + _BLOCK]
        total = (total * int(_STEP) + int(np.sum(part * _UP[:len(part)], dtype=np.uint64))) % (1 << 64)
    return np.uint64(total)


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``length`` words within a row, and the word each begins at."""
    count = len(words.code) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    code = words.code[:count].copy()
    for k in range(1, length):
        code *= _STEP
        code += words.code[k:k + count]
    at = np.flatnonzero(words.row[:count] == words.row[length - 1:])
    return mix(code[at]), at
