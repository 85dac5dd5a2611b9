"""Near-duplicate groups by SetSketch registers.

A register holds the least of one exponentially distributed hash over all
shingles of a document, on a logarithmic scale cut off at both ends.  Registers
of a union are the greater ones of its parts, so sketches can be merged, and two
sets agree in a register about as often as their similarity says.

1. Every document gets its registers in one pass; equal sets count once.
2. Sets that agree in a whole band of registers meet.  Two sets at the default
   threshold of 85 % share none of the bands with a chance of 2 in 10**9.
3. Registers and set sizes together give the most likely similarity of two sets
   that meet; those likely below the threshold by far are left out.
4. All others are verified on the full sets, which are made again only for
   documents that meet others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.config import run_dir
from logpulse.llm.meeting import Blocks, joining_links, links_in_groups, meeting_groups, set_digest, with_components
from logpulse.llm.near_duplicates import shingle_sets
from logpulse.llm.words import slices

BANDS, BAND = 42, 6
REGISTERS = BANDS * BAND
BASE, RATE, TOP = 1.001, 20.0, 2**16 - 1  # scale of the registers; 0 and TOP hold all values beyond
MARGIN = 0.15  # about six standard errors of the estimate

_steps = np.random.default_rng(13).integers(2**61, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def registers(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One row of registers for each set; ``begins`` says where each set's shingles begin and the last ends."""
    out = np.zeros((len(begins) - 1, REGISTERS), np.uint16)
    full = np.flatnonzero(np.diff(begins))
    if len(full):
        starts = begins[:-1][full]
        for register, step in enumerate(_steps):
            least = np.minimum.reduceat(shingles * step, starts)
            exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
            level = np.floor(1 - np.log(np.maximum(exponential, 1e-300)) / np.log(BASE))
            out[full, register] = np.clip(level, 0, TOP)
    return out


def _share(x: np.ndarray) -> np.ndarray:
    """Chance that a register is greater by elements with a share ``x`` of the union's rate."""
    return -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)


def _slope(jaccard: np.ndarray, greater: np.ndarray, less: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Derivative of the log likelihood of ``jaccard``; ``a`` and ``b`` are the sets' shares of both sizes."""
    x, y = np.maximum(a - b * jaccard, 1e-12), np.maximum(b - a * jaccard, 1e-12)
    scale = (BASE - 1) / BASE
    dx, dy = (scale / np.log(BASE) / (1 - scale * v) for v in (x, y))
    equal = np.maximum(1 - _share(x) - _share(y), 1e-12)
    return (REGISTERS - greater - less) * (b * dx + a * dy) / equal - greater * b * dx / _share(x) - less * a * dy / _share(y)


def likely_jaccard(greater: np.ndarray, less: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely similarity of two sets of known sizes, given how many registers of the first are greater or less."""
    a, b = size_a / (size_a + size_b), size_b / (size_a + size_b)
    low, high = np.zeros(np.broadcast(greater, a).shape), np.minimum(a / b, b / a) + np.zeros_like(greater, float)
    for _ in range(20):
        middle = (low + high) / 2
        rising = _slope(middle, greater, less, a, b) > 0
        low, high = np.where(rising, middle, low), np.where(rising, high, middle)
    return (low + high) / 2


def likely_reaches(jaccard: float, greater: np.ndarray, less: np.ndarray, size_a: np.ndarray,
                   size_b: np.ndarray) -> np.ndarray:
    """Whether ``likely_jaccard`` is at least ``jaccard``, from the likelihood's slope there."""
    a, b = size_a / (size_a + size_b), size_b / (size_a + size_b)
    return (np.minimum(a / b, b / a) >= jaccard) & (_slope(jaccard, greater, less, a, b) >= 0)


def _sketched(docs: DataFrame, size: int, shingles: bool = False) -> DataFrame:
    """doc_id, n_shingles, registers, and shingles or else their digest; a digest is null where nothing can be linked."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", rows=1000):
                found, begins = shingle_sets(rows.column("text"), size)
                linked = (np.diff(begins) > 0) & ~np.asarray(rows.column("doc_id").is_null())
                sets = [found[i:j] if ok else None for ok, i, j in zip(linked, begins[:-1], begins[1:])]
                packed = [s if s is None else s.tobytes() if shingles else set_digest(s) for s in sets]
                levels = [r.tobytes() for r in registers(found, begins)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(begins), pa.int64()), pa.array(levels, pa.binary()),
                     pa.array(packed, pa.binary())], names)

    names = ["doc_id", "n_shingles", "registers", "shingles" if shingles else "digest"]
    return docs.mapInArrow(sketch, f"doc_id long, n_shingles long, registers binary, {names[-1]} binary")


def sketch_groups(df: DataFrame, size: int = 5, percent: int = 85, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the least id reachable by links.

    Two documents link when the distinct runs of ``size`` words that both have
    are at least ``percent`` % of those that either has; A-Z count as a-z, and a
    text with fewer words has all of them as its only run.  Texts without words,
    null included, link with nothing.  Rows that share an id count as linked;
    rows without one link with nothing and have no component.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "set-sketch")
    docs = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    _sketched(docs, size).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    linked = sketches.where("digest IS NOT NULL")
    classes = linked.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    first = linked.join(classes.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")

    width = 2 * BAND
    bands = F.posexplode(F.array(*(F.substring("registers", 1 + width * i, width) for i in range(BANDS))))
    met = first.select("doc_id", bands.alias("band", "part")).select("doc_id", F.xxhash64("band", "part").alias("key"))
    groups = meeting_groups(met)
    sets = _sketched(docs.join(groups.select("doc_id"), "doc_id", "left_semi"), size, shingles=True)

    def search(table: pa.Table) -> pa.Table:
        blocks = Blocks(table)
        packed = table["registers"].to_pylist()
        levels = np.frombuffer(b"".join(packed[i] for i in blocks.order), np.uint16).reshape(-1, REGISTERS)

        def likely(i: int, j: int) -> np.ndarray:
            own, other = blocks.rows(i), blocks.rows(j)
            a, b = levels[own][:, None], levels[other][None]
            return likely_reaches(percent / 100 - MARGIN, (a > b).sum(axis=2), (a < b).sum(axis=2),
                                  blocks.sizes[own][:, None], blocks.sizes[other][None])

        return joining_links(blocks, percent, likely)

    return with_components(sketches, classes, links_in_groups(groups, sets, search))
