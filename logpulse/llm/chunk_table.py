"""A table of distinct text chunks and their token ids.

Where a tokenizer's ids of a chunk do not depend on the text around it, each
distinct chunk is encoded once per task and the ids of a text are joined back
by position.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from logpulse.llm.words import ranges

# Distinct chunks a task remembers; beyond it the table starts anew, which
# costs time only.
MOST_CHUNKS = 1_000_000


class ChunkTable:
    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int = MOST_CHUNKS):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = self.counts = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.int32)

    def _add(self, keys: np.ndarray, chunks: list[str]) -> None:
        if len(self.keys) + len(keys) > self.most:
            self._clear()
        encoded = self.encode(chunks)
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter((i for one in encoded for i in one), np.int32, int(counts.sum()))
        starts = len(self.ids) + np.cumsum(counts) - counts
        # Both lists of keys are in order, so new ones are inserted at their places.
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.starts = np.insert(self.starts, at, starts)
        self.counts = np.insert(self.counts, at, counts)
        self.ids = np.concatenate([self.ids, ids])

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        return at, self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)

    def look_up(self, hashes: np.ndarray, text: np.ndarray, starts: np.ndarray,
                ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the chunks one after the other, and their number per chunk."""
        keys, first, where = np.unique(hashes, return_index=True, return_inverse=True)
        at, known = self._find(keys)
        if not known.all():
            new = first[~known]
            chunks = [text[a:b].tobytes().decode("utf-8", "replace")
                      for a, b in zip(starts[new], ends[new])]
            if len(self.keys) + len(new) > self.most:  # all keys of this call must be in the table
                self._clear()
                chunks = [text[a:b].tobytes().decode("utf-8", "replace")
                          for a, b in zip(starts[first], ends[first])]
                self._add(keys, chunks)
            else:
                self._add(keys[~known], chunks)
            at, _ = self._find(keys)
        begin, counts = self.starts[at][where].astype(np.int64), self.counts[at][where].astype(np.int64)
        return self.ids[ranges(begin, counts)], counts
