"""Vectorised word spans and 64-bit hashes over the raw bytes of an Arrow text column.

A polynomial prefix hash gives the hash of any range of codes in constant time,
so words, word prefixes, shingles and substrings are all hashed without making
a Python string for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

#: Bytes that are not white space: everything but the blank and tab to carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Letters, digits and every byte of a non-ASCII character.
WORD_BYTES = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])

#: ASCII capitals to small letters.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHash:
    """Hashes of ranges of ``codes``; equal ranges have equal hashes wherever they lie."""

    def __init__(self, codes: np.ndarray):
        global _powers, _inverses
        n = len(codes)
        if n >= len(_powers):
            size = 1 << (n + 1).bit_length()
            _powers = np.full(size, _BASE, np.uint64)
            _inverses = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
            _powers[0] = _inverses[0] = 1
            np.cumprod(_powers, out=_powers)
            np.cumprod(_inverses, out=_inverses)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _powers[:n], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * _inverses[start])


def text_blocks(column: pa.Array, most_bytes: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a text column into runs of whole texts of about ``most_bytes``.

    Gives the first and last row (exclusive), the UTF-8 bytes, and the offsets of
    the texts in them. A null text is an empty one. A longer text is a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most_bytes, "right")) - 1)
        yield first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``member`` bytes, and each text's offsets among them."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = member[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[offsets] = inside[offsets]
    last = inside[:-1] & (~inside[1:] | first[1:])
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` lower-cased words.

    A text with fewer words has its whole sequence as the only one; one without words has none.
    """
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    ranges = RangeHash(RangeHash(LOWER[data]).of(starts, ends))
    out = []
    counts = np.diff(first)
    full = ranges.of(np.arange(0, max(0, len(starts) - words + 1)), np.arange(words, max(words, len(starts) + 1)))
    for at, n in zip(first[:-1], counts):
        if n >= words:
            out.append(np.unique(full[at : at + n - words + 1]))
        else:
            out.append(ranges.of(np.array([at]), np.array([at + n])) if n else np.zeros(0, np.uint64))
    return out
