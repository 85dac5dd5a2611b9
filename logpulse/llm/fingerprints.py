"""Order MinHash fingerprints, which follow edit distance rather than word sets.

A text's k-mers are runs of ``KMER`` code points; the second occurrence of a
k-mer counts as another item than the first, and so on.  Items fall into
``BINS`` bins by hash.  Each bin keeps its two least items, puts them in text
order and hashes the pair, so a fingerprint changes both when items change and
when they move past each other.  The least items come from all k-mers of a text,
whatever its length.

Null text counts as empty.  A text shorter than a k-mer is one item.  Equal
texts have equal fingerprints, and two empty texts are alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.config import run_dir
from logpulse.llm.words import mix, powers, ranges, slices, span_hash

KMER = 8
BINS = 64
_ROWS = 512  # rows handled at once; a row number must fit ten bits
_LIKELY = 8  # items a bin that are looked at first
_HASH = np.uint64(2**54 - 1)  # the part of a sort key below the row number
_SCALE = np.uint64(0xD1B54A32D192ED03)


def sketch(texts: list[str]) -> np.ndarray:
    """One row of ``BINS`` 16-bit values per text; 0 marks an empty bin."""
    return np.concatenate([_sketch(texts[i:i + _ROWS]) for i in range(0, len(texts), _ROWS)]
                          or [np.zeros((0, BINS), np.uint16)])


def _sketch(texts: list[str]) -> np.ndarray:
    out = np.zeros((len(texts), BINS), np.uint16)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.where(lengths > 0, np.maximum(lengths - KMER + 1, 1), 0)
    if not counts.sum():
        return out
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points.astype(np.uint64) + np.uint64(1)) * _SCALE * powers(0x9E3779B97F4A7C15, len(points)),
              out=sums[1:])
    begins = np.cumsum(lengths) - lengths
    starts = ranges(begins, counts)
    rows = np.repeat(np.arange(len(texts)), counts)
    hashes = span_hash(sums, starts, np.minimum(starts + KMER, np.repeat(begins + lengths, counts)))
    rows = rows.astype(np.uint64) << np.uint64(54)
    items = _numbered(rows | (hashes >> np.uint64(10)))
    keys = rows | items  # the top bits of an item are its bin
    order = _least(keys, counts)
    keys = keys[order]
    group = keys >> np.uint64(48)
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    second = np.minimum(first + 1, len(keys) - 1)
    pair = (second > first) & (group[second] == group[first])
    second = np.where(pair, second, first)
    a, b = np.minimum(order[first], order[second]), np.maximum(order[first], order[second])
    value = mix(items[a] * np.uint64(3) + mix(items[b]))
    out[(group[first] >> np.uint64(6)).astype(int), (group[first] & np.uint64(63)).astype(int)] = \
        value % np.uint64(65535) + np.uint64(1)
    return out


def _numbered(keys: np.ndarray) -> np.ndarray:
    """An item for each k-mer; equal k-mers of a text are numbered in text order."""
    number = np.zeros(len(keys), np.uint64)
    ordered = np.sort(keys)
    several = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(several):
        # Most k-mers occur once, and a table of hash bits rules them out without a search.
        table = np.zeros(1 << 20, bool)
        table[_slot(several)] = True
        again = np.flatnonzero(table[_slot(keys)])
        again = again[np.argsort(keys[again], kind="stable")]
        same = keys[again]
        number[again] = np.arange(len(again)) - np.searchsorted(same, same)
    return mix((keys & _HASH) + number * _SCALE) >> np.uint64(10)


def _slot(keys: np.ndarray) -> np.ndarray:
    return ((keys ^ (keys >> np.uint64(34))) & np.uint64(2**20 - 1)).astype(np.int64)


def _least(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions in ascending order of keys, with at least the two least of every bin.

    Long texts have many items a bin.  Those below a bound that about ``_LIKELY``
    of them pass are enough, except in bins where fewer than two pass: these
    give all their items.
    """
    bound = np.minimum(_LIKELY * BINS / np.maximum(counts, 1), 1.0) * 2.0**48
    low = (keys & np.uint64(2**48 - 1)) < np.repeat(bound.astype(np.uint64), counts)
    bins = (keys >> np.uint64(48)).astype(np.int64)
    low |= (np.bincount(bins[low], minlength=len(counts) * BINS) < 2)[bins]
    at = np.flatnonzero(low)
    return at[np.argsort(keys[at], kind="stable")]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bins among those that either text fills; 1 for two empty texts."""
    used = (a > 0) | (b > 0)
    return np.where(used.any(axis=1), ((a == b) & used).sum(axis=1) / np.maximum(used.sum(axis=1), 1), 1.0)


def edited_text(text: str, following: str) -> str:
    """The text with its last quarter replaced by the start of another text."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


_COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
             "edited_fingerprint string, near_edited double, near_next double")
_NAMES = [part.split()[0] for part in _COMPARED.split(", ")]


def _compare(ids: list, texts: list[str], following: list[str]) -> dict[str, pa.Array]:
    edited = [edited_text(t, n) for t, n in zip(texts, following)]
    own, other, after = sketch(texts), sketch(edited), sketch(following)
    columns = [
        pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited], pa.string()),
        *(pa.array([row.tobytes().hex() for row in s.astype(">u2")], pa.string()) for s in (own, other)),
        pa.array(likeness(own, other), pa.float64()), pa.array(likeness(own, after), pa.float64())]
    return dict(zip(_NAMES, columns))


def compare_with_next(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, its edited form and the next document's text.

    The next document follows by ascending id; the first follows the last, and
    a single document follows itself.  The edited form is ``edited_text`` with
    the next document.  Texts are shuffled once, by id range.  Each range leaves
    its first and last text for a second, small step that joins the ranges up.
    """
    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), None

        def end_row(place: str, row: tuple) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {**{n: pa.array([row[0]] if n == "doc_id" else [None], t) for n, t in types.items()},
                 "part": pa.array([part], pa.int32()), "place": pa.array([place]), "text": pa.array([row[1]])})

        types = {n: a.type for n, a in _compare([], [], []).items()}
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, texts = rows.column("doc_id").to_pylist(), rows.column("text").fill_null("").to_pylist()
                if held is None:
                    yield end_row("first", (ids[0], texts[0]))
                else:
                    ids, texts = [held[0], *ids], [held[1], *texts]
                held = ids[-1], texts[-1]
                n = len(ids) - 1
                if n:
                    done = _compare(ids[:-1], texts[:-1], texts[1:])
                    yield pa.RecordBatch.from_pydict(
                        {**done, "part": pa.array([part] * n, pa.int32()), "place": pa.nulls(n, pa.string()),
                         "text": pa.nulls(n, pa.string())})
        if held is not None:
            yield end_row("last", held)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(_compare(*(batch.column(c).to_pylist()
                                                        for c in ("doc_id", "text", "following"))))

    spark, schema = df.sparkSession, f"{_COMPARED}, part int, place string, text string"
    path = run_dir(spark, "fingerprints")
    (df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(within, schema).write.parquet(path))
    rows = spark.read.schema(schema).parquet(path)
    # Two rows per id range from here on.
    firsts = rows.where("place = 'first'").select(
        F.coalesce(F.lag("part").over(Window.orderBy("part")), F.max("part").over(Window.partitionBy())).alias("part"),
        F.col("text").alias("following"))
    ends = rows.where("place = 'last'").select("part", "doc_id", "text").join(firsts, "part")
    return (rows.where("place IS NULL").select(_NAMES)
            .unionByName(ends.select("doc_id", "text", "following").mapInArrow(across, _COMPARED)))
