"""Reorder texts so that a model learns to fill in a missing middle.

A text is cut at two line ends, and its parts are written suffix first or with
the middle last, each behind a marker.  A learned rank index finds the cuts: the
offsets of all line ends of a batch are fitted by straight segments whose error
is bounded, so an offset is a prediction from its rank plus a stored residual of
one byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.words import slices, utf8

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ERROR = 127


class RankIndex:
    """Ascending offsets, kept as segments of a line with residuals of at most ``ERROR``.

    Offsets come in groups; group i is numbered from ``begins[i]`` on, and no
    group is empty.  A segment runs from its first to its last offset and is
    halved until the line misses none of its offsets by more than ``ERROR``.
    """

    def __init__(self, offsets: np.ndarray, begins: np.ndarray):
        self._residuals = np.zeros(len(offsets), np.int8)
        done = []
        starts, ends = begins, np.append(begins[1:], len(offsets))
        while len(starts):
            sizes = ends - starts
            slopes = (offsets[ends - 1] - offsets[starts]) / np.maximum(sizes - 1, 1)
            segment = np.repeat(np.arange(len(starts)), sizes)
            ranks = np.arange(len(segment)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            missed = offsets[starts[segment] + ranks] - offsets[starts][segment] - np.rint(slopes[segment] * ranks).astype(np.int64)
            good = np.maximum.reduceat(np.abs(missed), np.cumsum(sizes) - sizes) <= ERROR
            kept = good[segment]
            self._residuals[(starts[segment] + ranks)[kept]] = missed[kept]
            done.append((starts[good], offsets[starts[good]], slopes[good]))
            half = (starts + ends)[~good] // 2
            starts, ends = np.concatenate([starts[~good], half]), np.concatenate([half, ends[~good]])
        columns = [np.concatenate(c) for c in zip(*done)] if done else [np.zeros(0, np.int64)] * 3
        order = np.argsort(columns[0])
        self._starts, self._bases, self._slopes = (c[order] for c in columns)

    def __len__(self) -> int:
        return len(self._starts)

    def offsets(self, numbers: np.ndarray) -> np.ndarray:
        """The offsets with the given numbers."""
        at = np.searchsorted(self._starts, numbers, side="right") - 1
        predicted = self._bases[at] + np.rint(self._slopes[at] * (numbers - self._starts[at])).astype(np.int64)
        return predicted + self._residuals[numbers]


def _line_ends(text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of all line ends, each row's start first, and the number of each row's first one."""
    last = np.zeros(len(text), bool)
    last[text == 10] = True
    last[at[1:][np.diff(at) > 0] - 1] = True
    ends = np.flatnonzero(last) + 1
    lines = np.searchsorted(ends, at, side="right")
    begins = lines[:-1] + np.arange(len(at) - 1)
    offsets = np.insert(ends, lines[:-1], at[:-1])
    return offsets.astype(np.int64), begins


def fill_in_middle(df: DataFrame, percent: int = 100, suffix_first: int = 50, seed: int = 7,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n (lines), form, prefix_chars, middle_chars and output.

    ``percent`` of the documents are reordered, ``suffix_first`` % of those with
    the suffix first (form ``spm``), the others with the prefix first (``psm``).
    Cuts and forms depend on ``seed`` and the id alone; rows without an id are
    treated alike.  Empty or null texts and those that contain a marker stay as
    they are (``plain``), with null lengths.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    form = (F.when(draws[2] % 100 >= percent, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm"))
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def reorder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                data, at = utf8(rows.column("text"))
                ends, begins = _line_ends(data, at)
                index = RankIndex(ends, begins)
                lines = np.diff(np.append(begins, len(ends))) - 1
                ranks = np.sort([np.asarray(rows.column(c)) % (lines + 1) for c in ("first", "second")], axis=0)
                cuts = [index.offsets(begins + r) for r in ranks]
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                lengths = np.diff(chars[[at[:-1], *cuts]], axis=0)
                forms, outputs, whole = [], [], data.tobytes()
                for form, i, j, k, end in zip(rows.column("form").to_pylist(), at[:-1], *cuts, at[1:]):
                    own = whole[i:end]
                    if form == "plain" or not own or any(m in own for m in markers):
                        forms.append("plain")
                        outputs.append(own)
                        continue
                    prefix, suffix = markers[0] + whole[i:j], markers[1] + whole[k:end]
                    forms.append(form)
                    outputs.append((suffix + prefix if form == "spm" else prefix + suffix) + markers[2] + whole[j:k])
                plain = np.array([f == "plain" for f in forms])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "n": pa.array(lines, pa.int64()), "form": forms,
                    "prefix_chars": pa.array(lengths[0], pa.int64(), mask=plain),
                    "middle_chars": pa.array(lengths[1], pa.int64(), mask=plain),
                    "output": pa.array(outputs, pa.binary()).cast(pa.string())})

    return (df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), form.alias("form"),
                      draws[0].alias("first"), draws[1].alias("second"))
            .mapInArrow(reorder, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"))


def restored(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The original text, rebuilt from an output and its form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
