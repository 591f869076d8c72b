"""Words of a whole Arrow text column as numpy arrays, a small chunk at a time.

Operators on word n-grams need every word of every text. Splitting each text
in Python would make one object a word; here the UTF-8 buffer of a record batch
is cut into words with array operations. A word is a run of bytes other than
the ASCII blanks (space, tab to carriage return). Each word gets a 64-bit code
that depends on its bytes alone, so equal words have equal codes in every task
and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 256 << 10
STEP = 0x9E3779B97F4A7C15
STEP_INVERSE = pow(STEP, -1, 1 << 64)

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit codes that spreads every bit over all others."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(STEP))


_POWERS = {STEP: np.ones(1, np.uint64), STEP_INVERSE: np.ones(1, np.uint64)}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), kept for the next chunk of the process."""
    if len(_POWERS[base]) < n:
        grown = np.full(max(n, CHUNK_BYTES + 2), base, np.uint64)
        grown[0] = 1
        np.cumprod(grown, out=grown)
        if n > len(grown) // 2 and n > 2 * CHUNK_BYTES:
            return grown[:n]
        _POWERS[base] = grown
    return _POWERS[base][:n]


@dataclass
class WordBatch:
    """Words of the rows ``first_row`` up to ``first_row + len(bounds) - 1``.

    Row ``i`` of the batch holds the words ``bounds[i]`` to ``bounds[i + 1]``;
    ``starts`` and ``ends`` are their byte positions in ``data``, where the
    row's text lies between ``offsets[i]`` and ``offsets[i + 1]``.
    """

    first_row: int
    bounds: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def text(self, first: int, last: int) -> bytes:
        """The words ``first`` to ``last`` (exclusive) with the blanks between."""
        return self.data[self.starts[first] : self.ends[last - 1]].tobytes() if last > first else b""


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a string column; a null counts as an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return ends, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def word_batches(texts: pa.Array, lower: bool = False, blank: np.ndarray = _BLANK) -> Iterator[WordBatch]:
    """All words of ``texts`` in order, in chunks of whole rows. ``blank`` tells
    for each byte whether it separates words."""
    offsets, data = text_buffer(texts)
    row, rows = 0, len(texts)
    while row < rows:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        last = min(last, rows)
        yield _cut(row, offsets[row : last + 1] - offsets[row], data[offsets[row] : offsets[last]], lower, blank)
        row = last


def _cut(first_row: int, offsets: np.ndarray, data: np.ndarray, lower: bool, blank: np.ndarray) -> WordBatch:
    n = len(data)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(n + 2, bool)
    np.logical_not(blank[data], out=inside[1:-1])
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(STEP, n), out=sums[1:])
    codes = mix((sums[ends] - sums[starts]) * _powers(STEP_INVERSE, n + 1)[starts])
    return WordBatch(first_row, np.searchsorted(starts, offsets), codes, starts, ends, data, offsets)


def ngram_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """Codes of the n consecutive words that start at each word; the last
    n - 1 words start none. Rows are not looked at: callers mask the ends."""
    count = max(0, len(codes) - n + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(STEP, len(codes)), out=sums[1:])
    return mix((sums[n:] - sums[:-n] if count else sums[:0]) * _powers(STEP_INVERSE, count))
