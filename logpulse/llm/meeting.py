"""Join similar sets that meet under common keys, without listing their pairs.

Sets that share a key may be similar.  Everything reachable through keys forms a
group; a group is searched by one task, or in cells if it is large.  A task gets
each of its sets once, compares them block by block, verifies every plausible
pair on the full sets, and returns only links that join two parts, so its output
has fewer rows than its input however many pairs are similar.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.config import run_dir
from logpulse.llm.components import connected_components
from logpulse.llm.words import mix

BLOCK = 64
CELL = 4_000_000  # elements of all sets that a task gets at once
_COLUMNS = 1 << 15


def set_digest(elements: np.ndarray) -> bytes:
    """Equal for equal sets, different for others but for a chance of about 2**-100."""
    return np.array([len(elements), mix(elements).sum(), np.bitwise_xor.reduce(mix(elements + np.uint64(7)))],
                    np.uint64).tobytes()


def meeting_groups(met: DataFrame) -> DataFrame:
    """Groups of sets that reach each other through keys: ``met`` (key, doc_id) to doc_id, meeting.

    ``meeting`` is the least doc_id of the group.  Sets that meet no other are left out.
    """
    first = met.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    edges = met.join(first, "key").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
    return connected_components(edges).select(F.col("node").alias("doc_id"), F.col("component").alias("meeting"))


def links_in_groups(groups: DataFrame, sets: DataFrame, search: Callable[[pa.Table], pa.Table],
                    cell: int = CELL) -> DataFrame:
    """Links (a, b) that join all similar sets of each group.

    ``sets`` has doc_id, n_shingles and what ``search`` needs; ``search`` also
    gets ``label`` and need not join sets that have the same one.  A group of more
    than ``cell`` elements is first searched cell by cell, its first set in each;
    pairs of cells follow only where that leaves the group in several parts.
    """
    spark = sets.sparkSession
    folder = run_dir(spark, "meeting")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    members = kept(groups.join(sets, "doc_id"), "members")
    cells = kept(members.groupBy("meeting").agg(F.ceil(F.sum("n_shingles") / cell).cast("int").alias("cells")), "cells")
    own = F.pmod(F.xxhash64("doc_id"), F.col("cells")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("cells") - 1)
    schema = "a long, b long"

    alone = (members.join(cells, "meeting").withColumn("label", F.col("doc_id"))
             .withColumn("cell", F.explode(F.when(F.col("doc_id") == F.col("meeting"), everywhere)
                                           .otherwise(F.array(own)))))
    links = kept(alone.groupBy("meeting", "cell").applyInArrow(lambda t: search(t), schema), "links")
    large = cells.where("cells > 1")
    if large.isEmpty():
        return links

    parts = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("label"))
    labelled = kept(members.select("doc_id", "meeting").join(large, "meeting").join(parts, "doc_id", "left")
                    .withColumn("label", F.coalesce("label", "doc_id")), "labels")
    several = labelled.groupBy("meeting").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x < y")
    pairs = (labelled.join(several.select("meeting"), "meeting").withColumn("own", own)
             .withColumn("other", F.explode(everywhere)).where("own <> other")
             .select("doc_id", "meeting", "label", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
             .join(members.drop("meeting"), "doc_id"))
    more = kept(pairs.groupBy("meeting", "i", "j").applyInArrow(lambda t: search(t), schema), "more-links")
    return links.unionByName(more)


def with_components(described: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    ``described`` has doc_id, n_shingles and digest, which is null where a
    document links with nothing; ``classes`` has the first_id of each digest.
    """
    groups = connected_components(links).withColumnRenamed("node", "first_id")
    of_class = (classes.join(groups, "first_id", "left")
                .select("digest", F.coalesce("component", "first_id").alias("component_id")))
    linked = described.where("digest IS NOT NULL").join(of_class, "digest")
    alone = described.where("digest IS NULL").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return linked.select(columns).unionByName(alone.select(columns))


class Blocks:
    """The sets of one task in ascending order of size, cut into blocks, with exact overlaps on request."""

    def __init__(self, table: pa.Table):
        sizes = np.asarray(table["n_shingles"], np.int64)
        self.order = np.argsort(sizes, kind="stable")
        self.sizes = sizes[self.order]
        self.ids = np.asarray(table["doc_id"], np.int64)[self.order]
        self.labels = np.asarray(table["label"], np.int64)[self.order]
        packed = table["shingles"].to_pylist()
        self.elements = np.frombuffer(b"".join(packed[i] for i in self.order), np.uint64)
        self.ends = np.concatenate([[0], np.cumsum(self.sizes)])
        names, self.numbers = np.unique(self.elements, return_inverse=True)
        self._column = np.full(len(names), -1, np.int32)
        self._open = -1

    def __len__(self) -> int:
        return -(-len(self.sizes) // BLOCK)

    def rows(self, block: int) -> slice:
        return slice(block * BLOCK, min((block + 1) * BLOCK, len(self.sizes)))

    def _held(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        rows = self.rows(block)
        numbers = self.numbers[self.ends[rows.start]:self.ends[rows.stop]]
        return numbers, np.repeat(np.arange(rows.stop - rows.start), self.sizes[rows])

    def overlaps(self, i: int, j: int) -> np.ndarray:
        """Sizes of the intersections of every set of block i with every one of block j."""
        if self._open != i:
            self._column[:] = -1
            self._own, self._row = self._held(i)
            seen = np.unique(self._own)
            self._column[seen] = np.arange(len(seen))
            self._width, self._open = len(seen), i
        other, row = self._held(j)
        left, right = self._column[self._own], self._column[other]
        total = np.zeros((self._row[-1] + 1, row[-1] + 1), np.int64)
        for start in range(0, self._width, _COLUMNS):
            width = min(_COLUMNS, self._width - start)
            a, b = np.zeros((total.shape[0], width), np.float32), np.zeros((total.shape[1], width), np.float32)
            x, y = (left >= start) & (left < start + width), (right >= start) & (right < start + width)
            a[self._row[x], left[x] - start] = 1
            b[row[y], right[y] - start] = 1
            total += (a @ b.T).astype(np.int64)
        return total


def joining_links(blocks: Blocks, percent: int, plausible: Callable[[int, int], np.ndarray]) -> pa.Table:
    """Links that join all sets with 100 * intersection >= percent * union; ``plausible`` may rule pairs out."""
    sizes, labels = blocks.sizes, blocks.labels
    found = []
    for i in range(len(blocks)):
        own = blocks.rows(i)
        for j in range(i, len(blocks)):
            other = blocks.rows(j)
            if 100 * sizes[own.stop - 1] < percent * sizes[other.start]:
                break  # all later sets are too large as well
            apart = labels[own][:, None] != labels[other]
            if not apart.any():
                continue
            apart &= plausible(i, j)
            if not apart.any():
                continue
            shared = blocks.overlaps(i, j)
            union = sizes[own][:, None] + sizes[other] - shared
            for x, y in zip(*np.nonzero(apart & (100 * shared >= percent * union))):
                x, y = own.start + x, other.start + y
                if labels[x] != labels[y]:
                    found.append((blocks.ids[x], blocks.ids[y]))
                    labels[labels == labels[y]] = labels[x]
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
