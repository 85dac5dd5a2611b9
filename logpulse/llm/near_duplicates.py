"""Groups of documents whose word shingles overlap: an exact Jaccard join.

1. A shingle that only one document has cannot be shared.  One exchange of
   short keys tells every document how common its shingles are, and documents
   with too few shared ones are done.
2. Equal sets count once.  The others meet under their rarest shared shingles:
   two sets that are similar enough must have one of those in common.
3. Sets that reach each other through such shingles form a group, which a task
   searches with an R-tree over count vectors (``CountTree``).
4. Every remaining pair that would join two parts is verified on the full sets.

No component is missed, and pairs inside a part that is already joined are never
made; links are therefore not counted.  Documents without words
have an empty set and link with nothing; with fewer words than a shingle, the
whole sequence is the one shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.config import run_dir
from logpulse.llm.exchange import answers_of, chunked, exchange, join_answers, key_range
from logpulse.llm.meeting import Blocks, joining_links, links_in_groups, meeting_groups, set_digest, with_components
from logpulse.llm.words import Words, mix, rolling, slices, span_hash, windows

LEAST_GROUPS = 256
_ID_BITS = np.uint64(54)
_ID_MASK = np.uint64(2**54 - 1)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row in ascending order, and where each row's begin (at most 1024 rows)."""
    words = Words(column, lower=True)
    starts, hashes = windows(words, size)
    counts = np.diff(words.rows)
    few = np.flatnonzero((counts > 0) & (counts < size))
    if len(few):
        whole = span_hash(rolling(words.hashes), words.rows[few], words.rows[few + 1])
        hashes = np.concatenate([hashes, whole])
    rows = np.concatenate([words.row_of_word()[starts], few]).astype(np.uint64)
    keys = np.unique((rows << _ID_BITS) | (hashes >> np.uint64(10)))
    return keys & _ID_MASK, np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << _ID_BITS)


class CountTree:
    """Sets as points in leaves with bounding boxes: an R-tree over the counts of hashed shingles.

    Shingles are hashed into groups, and a set's counts are its coordinates.  Two
    sets share at most the sum of their coordinates' minima, and so do two boxes.
    The number of groups follows the size of a leaf's sets, so that the bound
    tells long texts apart as well as short ones; it is a power of two, and the
    counts of two neighbouring groups add up to those of a coarser leaf.
    """

    def __init__(self, blocks: Blocks, percent: int):
        self.blocks, self.percent = blocks, percent
        self.points = []
        for leaf in range(len(blocks)):
            rows = blocks.rows(leaf)
            groups = max(LEAST_GROUPS, 1 << int(blocks.sizes[rows.stop - 1]).bit_length())
            own = blocks.elements[blocks.ends[rows.start]:blocks.ends[rows.stop]] % np.uint64(groups)
            row = np.repeat(np.arange(rows.stop - rows.start), blocks.sizes[rows])
            counts = np.bincount(row * groups + own.astype(np.int64), minlength=(rows.stop - rows.start) * groups)
            self.points.append(np.minimum(counts, 65535).astype(np.uint16).reshape(-1, groups))
        self.tops = [p.max(axis=0) for p in self.points]
        self.boxes = np.array([_folded(t[None], LEAST_GROUPS)[0] for t in self.tops]).reshape(-1, LEAST_GROUPS)

    def within_reach(self, i: int, j: int) -> np.ndarray:
        """Which sets of leaf i and leaf j (as rows and columns) may reach the threshold."""
        # inter >= p/100 * union  <=>  (100 + p) * inter >= p * (size + size)
        own, other = self.blocks.sizes[self.blocks.rows(i)], self.blocks.sizes[self.blocks.rows(j)]
        need = self.percent * (own[:, None] + other)
        if (100 + self.percent) * int(np.minimum(self.boxes[i], self.boxes[j]).sum()) < need.min():
            return np.zeros(need.shape, bool)
        groups = min(self.points[i].shape[1], self.points[j].shape[1])
        a, b = _folded(self.points[i], groups), _folded(self.points[j], groups)
        top = b.max(axis=0)
        out = np.zeros(need.shape, bool)
        for row in np.flatnonzero((100 + self.percent) * np.minimum(a, top).sum(axis=1, dtype=np.int64) >= need.min(axis=1)):
            out[row] = (100 + self.percent) * np.minimum(a[row], b).sum(axis=1, dtype=np.int64) >= need[row]
        return out


def _folded(points: np.ndarray, groups: int) -> np.ndarray:
    if points.shape[1] == groups:
        return points
    return points.reshape(len(points), -1, groups).sum(axis=1, dtype=np.uint32)


_SETS = "doc_id long, n_shingles long, digest binary, rarest array<long>, shingles binary"


def _described(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Every document's set size; for those that may have links, also what finding them takes."""
    short = key_range(docs)

    def keys_of(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shingles, begins = shingle_sets(rows.column("text"), size)
        return shingles, mix(shingles) % np.uint64(short), begins

    def ask(table: pa.Table) -> tuple[np.ndarray, ...]:
        found = [keys_of(rows)[1] for batch in table.combine_chunks().to_batches()
                 for rows in slices(batch, "text", rows=1000)]
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        return keys, counts

    def common(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        _, where = np.unique(keys, return_inverse=True)
        total = np.bincount(where, counts)[where]
        return total > 1, total, ()

    def describe(table: pa.Table, answers: pa.Table) -> pa.Table:
        known, (totals,) = answers_of(answers, ("u4",), short)
        order = np.argsort(known)
        known, totals = known[order], totals[order]
        out = []
        for batch in table.combine_chunks().to_batches():
            for rows in slices(batch, "text", rows=1000):
                shingles, keys, begins = keys_of(rows)
                at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
                often = np.where(known[at] == keys, totals[at], 1) if len(known) else np.ones(len(keys), int)
                for doc_id, i, j in zip(rows.column("doc_id").to_pylist(), begins[:-1], begins[1:]):
                    n = int(j - i)
                    spare = int((often[i:j] > 1).sum()) - -(-percent * n // 100)
                    if not n or spare < 0 or doc_id is None:
                        out.append((doc_id, n, None, None, None))
                        continue
                    own, own_often, own_keys = shingles[i:j], often[i:j], keys[i:j]
                    shared = np.flatnonzero(own_often > 1)
                    first = shared[np.lexsort((own_keys[shared], own_often[shared]))[:spare + 1]]
                    out.append((doc_id, n, set_digest(own), np.unique(own_keys[first]).astype(np.int64), own.tobytes()))
        names = [part.split()[0] for part in _SETS.split(", ")]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
        columns = list(zip(*out)) if out else [[]] * len(names)
        return pa.table({n: pa.array(list(c), t) for n, c, t in zip(names, columns, types)})

    return join_answers(docs, exchange(docs, ask, common, ("u4",), ("u4",), short=True), describe, _SETS)


def near_duplicate_groups(df: DataFrame, size: int = 5, percent: int = 75, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the least id reachable by links.

    Rows that share an id count as linked; rows without one link with nothing
    and have no component.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "near-duplicates")
    _described(chunked(df, doc_id, text), size, percent).write.parquet(f"{folder}/sets")
    described = spark.read.parquet(f"{folder}/sets")
    candidates = described.where("digest IS NOT NULL")
    classes = candidates.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    sets = candidates.join(classes.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")

    def search(table: pa.Table) -> pa.Table:
        blocks = Blocks(table)
        return joining_links(blocks, percent, CountTree(blocks, percent).within_reach)

    groups = meeting_groups(sets.select("doc_id", F.explode("rarest").alias("key")))
    links = links_in_groups(groups, sets.select("doc_id", "n_shingles", "shingles"), search)
    return with_components(described, classes, links)
