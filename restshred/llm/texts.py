"""Words, lines and shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

Hashes are 64-bit: a polynomial over the bytes, read from prefix sums, then mixed. Two
different words or lines of one text get the same hash about once in 10**17 pairs.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; a longer text is worked on alone.
CHUNK_BYTES = 500_000
#: A word is a longest run of other characters than these: space, tab, line feed, vertical tab, form feed, return.
SPACES = b" \t\n\x0b\x0c\r"
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), list(SPACES))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """Powers of ``base`` from 0 to n - 1; kept only for texts of usual length."""
    return _usual_powers(base)[:n] if n <= CHUNK_BYTES + 1 else _new_powers(base, n)


@lru_cache(maxsize=2)
def _usual_powers(base: int) -> np.ndarray:
    return _new_powers(base, CHUNK_BYTES + 1)


def _new_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def running(values: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Prefix sums with a leading zero, so that the sum over [a, b) is out[b] - out[a]."""
    out = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, out=out[1:], dtype=dtype)
    return out


@dataclass
class Texts:
    """Bytes of some texts, end to end. Text i is data[bounds[i]:bounds[i + 1]]; null counts as empty."""

    data: np.ndarray
    bounds: np.ndarray

    def __post_init__(self):
        size = len(self.data) + 1
        self._unshift = _powers(int(_BASE_INVERSE), size)
        self._sums = running(_BYTE_VALUES[self.data] * _powers(int(_BASE), size)[:-1], np.uint64)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each byte range, the same wherever the bytes stand."""
        return mix((self._sums[ends] - self._sums[starts]) * self._unshift[starts] + (ends - starts).astype(np.uint64))

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the words' bounds: text i has words [bounds[i], bounds[i + 1])."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~_IS_SPACE[self.data]
        begins = inside[1:] & ~inside[:-1]
        stops = ~inside[1:] & inside[:-1]
        edge = self.bounds[(self.bounds > 0) & (self.bounds < len(self.data))]
        joined = edge[inside[edge] & inside[edge + 1]]  # one text ends and the next begins without a space
        begins[joined] = stops[joined] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        return starts, ends, np.searchsorted(starts, self.bounds)

    def shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text number of every run of five words; a text of one to four words has one run, all of it."""
        starts, ends, bounds = self.words()
        word = self.hashes(starts, ends)
        text = np.repeat(np.arange(len(self)), np.diff(bounds))
        position = np.arange(len(word))
        last = bounds[text + 1]
        first = np.flatnonzero((position + SHINGLE_WORDS <= last) | (position == bounds[text]))
        out = np.zeros(len(first), np.uint64)
        padded = np.concatenate([word, np.zeros(SHINGLE_WORDS, np.uint64)])
        for k in range(SHINGLE_WORDS):
            out = out * _BASE + np.where(first + k < last[first], padded[first + k], np.uint64(0))
        return mix(out), text[first]


def release_memory() -> None:
    """Give freed memory back to the system; glibc else keeps what the arrays of earlier texts took."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def chunks(column: pa.Array) -> Iterator[tuple[int, Texts]]:
    """Cut an Arrow string column into runs of whole texts of about CHUNK_BYTES, each with its first row's number."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1)
        end = min(end, len(column))
        yield row, Texts(data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end
    release_memory()


def counted(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that puts equal (text, key) together, the start of each run in it, and the runs' lengths."""
    order = np.argsort(mix(keys ^ mix(text.astype(np.uint64))))
    k, t = keys[order], text[order]
    starts = np.flatnonzero(np.concatenate([[True], (k[1:] != k[:-1]) | (t[1:] != t[:-1])])) if len(k) else np.zeros(0, np.int64)
    return order, starts, np.diff(np.append(starts, len(k)))
