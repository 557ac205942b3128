"""Vectorised word hashing of Arrow text columns.

Words are maximal runs of word bytes.  Because every separator is an ASCII
byte, UTF-8 text can be split byte by byte without decoding it.  A word's hash
is a polynomial over its bytes modulo 2**64, taken from one running sum for the
whole slice, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; bounds the temporary arrays of a task.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACES = [0x20, *range(0x09, 0x0E)]


def _table(separators: list[int]) -> np.ndarray:
    is_word = np.ones(256, dtype=bool)
    is_word[separators] = False
    return is_word


#: Everything between white space.
SPACED = _table(_SPACES)
#: Letters, digits and all non-ASCII characters.
ALPHANUMERIC = _table([b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        values[65:91] = values[97:123]
    return values


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class Words:
    """The words of a slice of documents.

    ``hashes`` holds one value per word, ``first`` the index of each document's
    first word (and the total at its end), ``starts`` and ``ends`` the words'
    byte positions in ``data``, and ``rows`` the slice of the input rows.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, rows: slice, is_word: np.ndarray, lower: bool):
        self.data, self.bounds, self.rows = data, bounds, rows
        inside = is_word[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        joints = bounds[1:-1]
        joints = joints[(joints > 0) & (joints < len(data))]
        begins[joints] = inside[joints]
        self.starts = np.flatnonzero(begins)
        stops = np.zeros(len(data) + 1, dtype=bool)
        stops[1:] = inside
        stops[1:-1] &= ~inside[1:] | begins[1:]
        self.ends = np.flatnonzero(stops)
        up, down = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_byte_values(lower)[data] * up[: len(data)], out=sums[1:])
        self._sums, self._down = sums, down
        self.hashes = self.pieces(self.starts, self.ends)
        self.first = np.searchsorted(self.starts, bounds)

    def __len__(self) -> int:
        return len(self.first) - 1

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes between two positions."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    @property
    def counts(self) -> np.ndarray:
        """Words of each document."""
        return np.diff(self.first)

    def runs(self, length: int, base: int = _BASE) -> tuple[np.ndarray, np.ndarray]:
        """Rolling hashes of every ``length`` consecutive words of one document, and their first words.

        Hashes with different odd ``base`` are independent of each other.
        """
        n = len(self.hashes)
        if n < length:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        rolling = np.zeros(n - length + 1, dtype=np.uint64)
        for k in range(length):
            rolling *= np.uint64(base)
            rolling += self.hashes[k : n - length + 1 + k]
        last = np.repeat(self.first[1:], self.counts)[: n - length + 1]
        at = np.flatnonzero(np.arange(n - length + 1) + length <= last)
        return mix(rolling[at]), at


def text_slices(texts: pa.Array, most_rows: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, slice]]:
    """UTF-8 bytes, document bounds and rows of a text column, a few megabytes at a time.  NULL counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(bounds, bounds[begin] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, begin + 1), len(texts), begin + (most_rows or len(texts)))
        yield data[bounds[begin] : bounds[end]], bounds[begin : end + 1] - bounds[begin], slice(begin, end)
        begin = end


def slices(texts: pa.Array, is_word: np.ndarray, lower: bool = False, most_rows: int | None = None) -> Iterator[Words]:
    """Words of a text column, a few megabytes of text at a time.  NULL counts as empty."""
    for data, bounds, rows in text_slices(texts, most_rows):
        yield Words(data, bounds, rows, is_word, lower)
