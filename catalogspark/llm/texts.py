"""Whole-batch hashing of UTF-8 texts: every byte, word and substring of a batch without a Python loop.

All operators that compare texts work on the bytes of an Arrow string column.
Polynomial prefix hashes modulo 2**64 give the hash of any substring in
constant time, so words, shingles and long windows cost a few array passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructField, StructType

BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 18
_tables: dict[str, np.ndarray] = {}

WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
WORD_BYTES[0x80:] = True
#: First and last code points of scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters.
UNSPACED = [(0x0E00, 0x0F0C), (0x0F0F, 0x0FFF), (0x1000, 0x1049), (0x104C, 0x109F), (0x1780, 0x17D3), (0x17D6, 0x17FF), (0x3005, 0x3007),
            (0x3041, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)]
#: Punctuation of these scripts and the full-width forms of ASCII punctuation.
MARKS = [(0x0F0D, 0x0F0E), (0x104A, 0x104B), (0x17D4, 0x17D5), (0x3000, 0x3004), (0x3008, 0x3040), (0xFF00, 0xFF0F), (0xFF1A, 0xFF20),
         (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)]
FULL_STOPS = [0x0F0D, 0x0F0E, 0x104B, 0x17D4, 0x17D5, 0x3002, 0xFF01, 0xFF0E, 0xFF1F, 0xFF61]
CLOSING = [*FULL_STOPS, 0x300D, 0x300F, 0x3011, 0xFF09, 0xFF63]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n, kept for the life of the worker."""
    if "up" not in _tables or len(_tables["up"]) < n:
        size = max(n, SLICE_BYTES + 4096)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _tables[name] = np.cumprod(table)
    return _tables["up"][:n], _tables["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the input reaches every bit of the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column laid end to end, and the offset of each row (NULL is empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def lowered(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`utf8`, in lower case; every code point stays one code point."""
    return utf8(pc.utf8_lower(column.cast(pa.large_string())))


def code_points(data: np.ndarray) -> np.ndarray:
    """For each byte offset, how many code points begin before it."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows of at most ``limit`` bytes each; a longer row stands alone."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = max(first + 1, last)
        yield first, last
        first = last


class PrefixHash:
    """Prefix polynomial hashes of one byte array; ``of`` hashes any substrings in constant time each."""

    def __init__(self, data: np.ndarray):
        self._up, down = _powers(len(data) + 1)
        self._sum = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * down[:-1], out=self._sum[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sum[end] - self._sum[start]) * self._up[start]

    def windows(self, width: int) -> np.ndarray:
        """The hash of every substring of ``width`` bytes, by its start."""
        n = len(self._sum) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return (self._sum[width:] - self._sum[:n]) * self._up[:n]


def wide_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and code point of every character of three or four bytes."""
    at = np.flatnonzero(data >= 0xE0)
    lead, *more = (data[np.minimum(at + k, len(data) - 1)].astype(np.int64) & 0x3F for k in range(4)) if len(at) else [at] * 4
    three = (lead & 0x0F) << 12 | more[0] << 6 | more[1]
    return at, np.where(data[at] >= 0xF0, (lead & 0x07) << 18 | more[0] << 12 | more[1] << 6 | more[2], three)


def _among(point: np.ndarray, ranges: list[tuple[int, int]]) -> np.ndarray:
    edges = np.array([x for low, high in ranges for x in (low, high + 1)])
    return np.searchsorted(edges, point, "right") % 2 == 1


def full_stops(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of every full stop that needs no space after it; closing quotes and brackets belong to it."""
    at, point = wide_characters(data)
    stop = np.flatnonzero(np.isin(point, FULL_STOPS))
    closing = np.append(np.isin(point, CLOSING), False)
    at_or_end = np.append(at, -1)
    last = stop.copy()
    while len(more := np.flatnonzero(closing[last + 1] & (at_or_end[last + 1] == at[last] + 3))):
        last[more] += 1
    return at[stop], at[last] + 3


def sentence_starts(data: np.ndarray, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which words begin a sentence or line, for words as :func:`words` gives them."""
    if not len(row):
        return np.zeros(0, np.int64)
    stop = np.isin(data, np.frombuffer(b".!?", np.uint8))
    stop[:-1] &= (data[1:] == 32) | ((data[1:] >= 9) & (data[1:] <= 13))
    stop |= data == 10
    stop[full_stops(data)[0]] = True
    upto = np.concatenate([[0], np.cumsum(stop)])
    return np.concatenate([[0], np.flatnonzero((row[1:] != row[:-1]) | (upto[start[1:]] > upto[end[:-1]])) + 1])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end, hash) of every word: a run of ASCII letters, digits and non-ASCII characters.

    In scripts without spaces between words each character is a word.  A word never crosses from one row into the next.
    """
    inside = WORD_BYTES[data]
    at, point = wide_characters(data)
    for k in range(3):
        inside[at[_among(point, MARKS)] + k] = False
    alone = at[_among(point, UNSPACED)]
    after = alone + 3 + (data[alone] >= 0xF0)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    seams = np.concatenate([offsets[1:-1], alone, after])
    seams = seams[(seams > 0) & (seams < len(data))]
    first[seams] = inside[seams]
    last[seams - 1] = inside[seams - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return row, start, end, mix(PrefixHash(data).of(start, end))


def shingles(row: np.ndarray, word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``size`` words; a row with fewer words gives one shingle of them all."""
    if not len(row):
        return row, word
    edge = np.flatnonzero(np.diff(row)) + 1
    starts, ends = np.concatenate([[0], edge]), np.concatenate([edge, [len(row)]])
    count = ends - starts
    upto = np.repeat(ends, count)
    index = np.arange(len(row))
    keep = (index + size <= upto) | ((np.repeat(count, count) < size) & (index == np.repeat(starts, count)))
    at, upto = index[keep], upto[keep]
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        there = at + k < upto
        part = mix(word[np.minimum(at + k, len(word) - 1)] + np.uint64((k + 1) * BASE % (1 << 64)))
        total += np.where(there, part, np.uint64(0))
    return row[at], mix(total)


def row_and(row: StructType, others: str) -> StructType:
    """The schema of a column ``row`` with fields of any names, followed by other columns."""
    return StructType([StructField("row", row), *StructType.fromDDL(others)])


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows which agree in ``keys`` are never parted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(k)[batch.num_rows - 1] for k in keys]
        begins = batch.num_rows
        while begins and all(batch.column(k)[begins - 1] == v for k, v in zip(keys, last)):
            begins -= 1
        if begins:
            yield pa.Table.from_batches([*held, batch.slice(0, begins)])
            held = []
        elif held and any(held[-1].column(k)[held[-1].num_rows - 1] != v for k, v in zip(keys, last)):
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(begins))
    if held:
        yield pa.Table.from_batches(held)
