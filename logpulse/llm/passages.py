"""Removal of passages that an earlier document holds already.

Documents are parsed against all others in the manner of relative Lempel-Ziv:
the reference index knows, for every run of ``size`` words, the least document
id in which it starts.  A document's factors are the longest stretches all of
whose runs start in an earlier document; factors shorter than ``size`` words
cannot be found and stay.  Since every run is looked up, also those that begin
inside one factor and end in the next, factor boundaries hide nothing.

To keep the index small, a first round exchanges only one representative per
neighbourhood: the least hash among the short word groups inside each run.
Equal runs have equal representatives, so runs whose representative occurs in
one document only are unique, and the second round looks up the others in full.

Documents travel in chunks (by a hash of the id), hashes in packed arrays
(chunk by bucket), so a passage that a third of all documents share costs one
array element a chunk.  Null text has no words.  Rows without an id count as
the latest documents.  Repeated ids are never earlier than each other.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from logpulse.llm.exchange import LAST_ID, answers_of, chunked, exchange, join_answers
from logpulse.llm.words import Words, ranges, rolling, slices, span_hash, windows

GROUP = 5


def _parsed(table: pa.Table, size: int, each: Callable) -> None:
    """Call ``each(rows, ids, words, starts, hashes, representatives)`` for slices of a chunk."""
    for batch in table.combine_chunks().to_batches():
        for rows in slices(batch, "text"):
            words = Words(rows.column("text"))
            starts, hashes = windows(words, size)
            group_sums = rolling(words.hashes)
            groups = np.full(len(words.hashes), np.uint64(2**64 - 1))
            last = len(words.hashes) - GROUP + 1
            if last > 0:
                at = np.arange(last)
                groups[:last] = span_hash(group_sums, at, at + GROUP)
            least = groups[starts]
            for step in range(1, size - GROUP + 1):
                least = np.minimum(least, groups[starts + step])
            ids = np.asarray(rows.column("doc_id").fill_null(LAST_ID))
            each(rows, ids, words, starts, hashes, least)


def _least_id(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with their least and greatest id."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], ids[first], ids[np.append(first[1:], len(keys)) - 1] if len(keys) else ids


def remove_repeated(df: DataFrame, size: int = 13, *more: str) -> DataFrame:
    """Drop every word inside a run of ``size`` words that also starts in an earlier document.

    ``df`` has doc_id and text.  Returns doc_id, n_words, n_removed, kept (the
    remaining words, joined by one space) and the columns named in ``more``.
    """
    docs = chunked(df, "doc_id", "text", *(c for c in more if c not in ("doc_id", "text")))
    schema = T.StructType([*(T.StructField(c, T.LongType()) for c in ("doc_id", "n_words", "n_removed")),
                           T.StructField("kept", T.StringType()), *(docs.schema[c] for c in more)])

    def representatives(table: pa.Table) -> tuple[np.ndarray, ...]:
        found: list = []
        _parsed(table, size, lambda rows, ids, words, starts, hashes, least: found.append(
            _least_id(least, ids[words.row_of_word()[starts]])))
        return _merged(found)

    def shared(keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        unique, where = np.unique(keys, return_inverse=True)
        least = np.full(len(unique), LAST_ID)
        most = np.full(len(unique), np.iinfo(np.int64).min)
        np.minimum.at(least, where, low)
        np.maximum.at(most, where, high)
        return (least < most)[where], ()

    first = exchange(docs, representatives, shared, ("i8", "i8"), ())

    def candidates(table: pa.Table, answers: pa.Table) -> tuple[np.ndarray, ...]:
        keys = np.sort(answers_of(answers, ())[0])
        found: list = []

        def each(rows, ids, words, starts, hashes, least):
            hit = _member(keys, least)
            found.append(_least_id(hashes[hit], ids[words.row_of_word()[starts[hit]]]))

        _parsed(table, size, each)
        return _merged(found)

    def earliest(keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        unique, where = np.unique(keys, return_inverse=True)
        least = np.full(len(unique), LAST_ID)
        np.minimum.at(least, where, low)
        return least[where] < high, least[where], ()

    second = exchange(docs, candidates, earliest, ("i8", "i8"), ("i8",), answers=first)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, (least_id,) = answers_of(answers, ("i8",))
        order = np.argsort(keys)
        keys, least_id = keys[order], least_id[order]
        out: list[pa.RecordBatch] = []

        def each(rows, ids, words, starts, hashes, least):
            at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
            owner = ids[words.row_of_word()[starts]]
            gone = ((keys[at] == hashes) & (least_id[at] < owner)) if len(keys) else np.zeros(len(hashes), bool)
            marks = np.zeros(len(words.hashes) + 1, np.int64)
            marks[starts[gone]] += 1
            np.subtract.at(marks, starts[gone] + size, 1)
            keep = np.cumsum(marks)[:-1] == 0
            before = np.concatenate([[0], np.cumsum(keep)])
            n_kept = np.diff(before[words.rows])
            out.append(pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "n_words": pa.array(np.diff(words.rows), pa.int64()),
                "n_removed": pa.array(np.diff(words.rows) - n_kept, pa.int64()),
                "kept": _joined(words, keep, n_kept), **{c: rows.column(c) for c in more}}))

        _parsed(table, size, each)
        return pa.Table.from_batches(out)

    return join_answers(docs, second, cut, schema)


def _merged(found: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys, low, high = (np.concatenate(part) for part in zip(*found))
    order = np.argsort(keys)
    keys, low, high = keys[order], low[order], high[order]
    if not len(keys):
        return keys, low, high
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)


def _member(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)] == keys


def _joined(words: Words, keep: np.ndarray, n_kept: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by one space, as a text column."""
    starts, lengths = words.starts[keep], (words.ends - words.starts)[keep]
    spaced = np.full(int(lengths.sum()) + len(lengths), 0x20, np.uint8)
    at = np.cumsum(lengths + 1) - lengths - 1
    spaced[ranges(at, lengths)] = words.text[ranges(starts, lengths)]
    row_ends = np.concatenate([[0], np.cumsum(lengths + 1)])[np.concatenate([[0], np.cumsum(n_kept)])]
    last = np.zeros(len(spaced), bool)
    last[row_ends[1:][n_kept > 0] - 1] = True  # no space after a row's last word
    offsets = row_ends - np.concatenate([[0], np.cumsum(n_kept > 0)])
    return pa.StringArray.from_buffers(len(n_kept), pa.py_buffer(offsets.astype(np.int32).tobytes()),
                                       pa.py_buffer(spaced[~last].tobytes()))
