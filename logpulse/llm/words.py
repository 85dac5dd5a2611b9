"""Words of UTF-8 text as 64-bit hashes, computed on whole Arrow columns.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D.  The functions work on the bytes of a text column at once, so a task
makes no Python object for a word.  Two different words share a hash with a
chance of about 2**-60.
"""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_random = np.random.default_rng(20250303)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 2**64)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0 ... base**(count-1) modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_codes(text: np.ndarray, lower: bool = False) -> np.ndarray:
    """A random odd 64-bit code for each byte; with ``lower``, A-Z get those of a-z."""
    return (_LOWER_CODES if lower else _BYTE_CODES)[text]


def rolling(codes: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` gets the hash of any span of codes."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(_STEP, len(codes)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end) of the codes behind ``sums``."""
    return mix((sums[ends] - sums[starts]) * powers(_STEP_INVERSE, len(sums))[starts])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offset of each row; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    text = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return text, at - at[0]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES,
           rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most ``rows`` whole rows with about ``most`` bytes of text."""
    if not batch.num_rows:
        return
    _, at = utf8(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(at, at[start] + most, side="right")) - 1)
        end = min(end, start + rows)
        yield batch.slice(start, end - start)
        start = end


def free_unused_memory() -> None:
    """Give memory that is free back to the system; Python workers live on after a task and would keep it."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(AttributeError, OSError):  # only the GNU C library has it
        ctypes.CDLL(None).malloc_trim(0)


class Words:
    """The words of a text column.

    ``starts`` and ``ends`` are byte positions in ``text``; the words of row i
    are those numbered ``rows[i]`` to ``rows[i + 1]``; ``hashes`` has one value
    a word.  With ``lower``, A-Z count as a-z.  ``cut`` may say, from the bytes
    of the text, where a word falls into more than one.
    """

    def __init__(self, column: pa.Array, lower: bool = False,
                 cut: Callable[[np.ndarray], np.ndarray] | None = None):
        self.text, self.offsets = utf8(column)
        inside = np.zeros(len(self.text) + 1, dtype=bool)
        inside[:-1] = _IS_WORD[self.text]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        rows = self.offsets[:-1][np.diff(self.offsets) > 0]
        first[rows] = inside[rows]
        after = ~inside
        after[rows] = True
        if cut is not None:
            more = inside[:-1] & cut(self.text)
            first[:-1] |= more
            after[:-1] |= more
        self.starts, stops = np.flatnonzero(first), np.flatnonzero(after)
        self.ends = stops[np.searchsorted(stops, self.starts, side="right")]
        self.rows = np.searchsorted(self.starts, self.offsets)
        self.sums = rolling(byte_codes(self.text, lower))
        self.hashes = span_hash(self.sums, self.starts, self.ends)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each run of ``size`` words inside one row, and the run's hash."""
    count = len(words.hashes)
    left = np.repeat(words.rows[1:], np.diff(words.rows)) - np.arange(count)
    starts = np.flatnonzero(left >= size)
    return starts, span_hash(rolling(words.hashes), starts, starts + size)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every (start, count), one after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))
