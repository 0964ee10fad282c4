"""Vectorised words of text columns: where each word lies, which row it belongs to, and a 64-bit hash.

A word is a run of bytes other than space and the five ASCII control characters that separate
words (0x09-0x0D). Everything works on whole Arrow columns, so a batch costs a few numpy passes
instead of a Python loop over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b"\t\n\x0b\x0c\r "
BLOCK_BYTES = 1 << 18
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SEPARATORS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IS_LETTER = np.isin(_LOWER, list(b"abcdefghijklmnopqrstuvwxyz"))
_IS_STOP = np.isin(np.arange(256), list(b",.;:!?%*#$"))
_LETTERS = np.where((_LOWER >= 128) | np.isin(_LOWER, list(b"abcdefghijklmnopqrstuvwxyz0123456789")), _LOWER, 32).astype(np.uint8)


@dataclass
class Words:
    """Words of a text column in order: byte ranges into data, row numbers and hashes."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    code: np.ndarray

    @property
    def per_row(self) -> np.ndarray:
        """Number of words of each row."""
        return np.bincount(self.row, minlength=len(self.offsets) - 1)


def mix(code: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit codes over all their bits (a bijection)."""
    code = (code ^ (code >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    code = (code ^ (code >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return code ^ (code >> np.uint64(31))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; a null row is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if data is None or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int) -> Iterator[tuple[int, pa.Array]]:
    """The rows in pieces of about size bytes of text, each with the number of its first row.

    Spark hands over rows by number, and their texts may be long; this bounds what a step holds.
    """
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield start, texts[start:stop]
        start = stop


def plain_letters(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with Latin capitals lower-cased and ASCII punctuation turned into spaces."""
    data = _LETTERS[data]
    capital = np.flatnonzero(data[:-1] == 0xC3) + 1  # À-Þ are C3 80 to C3 9E, but for the sign at C3 97
    data[capital[(data[capital] <= 0x9E) & (data[capital] != 0x97)]] += 0x20
    return data


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False, letters: bool = False, stops: bool = False) -> Words:
    """The words of every row, if asked with A-Z lower-cased, or of plain letters and digits alone.

    With stops, a punctuation mark after one of the letters A-Z and a-z starts a word of its own.
    """
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    if letters:
        data = plain_letters(data)
    inside = ~_IS_SPACE[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    if stops:
        first[1:-1] |= _IS_LETTER[data[:-1]] & _IS_STOP[data[1:]]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | first[1:-1]
    closes[:-1] &= ~inside[1:] | first[1:-1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets)))
    return Words(data, offsets, start, end, row, _hash_ranges(data, start, end))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash modulo 2^64 of each byte range, from running sums over blocks of the data."""
    out = np.empty(len(start), dtype=np.uint64)
    power = inverse = np.empty(0, np.uint64)
    low = 0
    while low < len(start):
        high = max(low + 1, int(np.searchsorted(end, start[low] + BLOCK_BYTES, side="right")))
        begin, stop = int(start[low]), int(end[high - 1])
        if len(power) <= stop - begin:
            power = _powers(BYTE_BASE, max(BLOCK_BYTES, stop - begin) + 1)
            inverse = _powers(pow(BYTE_BASE, -1, 1 << 64), len(power))
        sums = np.zeros(stop - begin + 1, dtype=np.uint64)
        np.cumsum((data[begin:stop].astype(np.uint64) + np.uint64(1)) * power[:stop - begin], out=sums[1:])
        s, e = start[low:high] - begin, end[low:high] - begin
        out[low:high] = (sums[e] - sums[s]) * inverse[s]
        low = high
    return mix(out)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hash of each run of size words within one row, and the number of its first word."""
    n = len(words.code) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    code = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        code *= np.uint64(WORD_BASE)
        code += words.code[k:k + n]
    at = np.flatnonzero(words.row[:n] == words.row[size - 1:])
    return mix(code[at]), at
