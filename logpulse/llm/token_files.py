"""Token-id files: whole documents as ids in ascending document order.

``write_token_files`` encodes each text once, appends an end id and writes the
ids as directly addressable codes (``direct_codes``).  The codes lie in the
``codes`` column of Parquet files, one row for about a megabyte of text, so
Spark's commit protocol keeps a lost executor from leaving half a file, and any
storage that Spark reaches will do.  ``read_token_files`` gives each document's
ids and its position in the whole sequence.

Null text counts as empty: such a document has only its end id.  Documents
with a null id come first.  An empty table gives an empty folder of files.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.llm.chunk_table import ChunkTable
from logpulse.llm.direct_codes import Codes, pack
from logpulse.llm.words import Words, ranges, slices

_SEGMENTS = ("part int, segment int, first_token long, doc_ids array<long>, "
             "counts array<long>, codes binary")


@lru_cache(maxsize=2)
def _table(tokenizer_file: str) -> ChunkTable:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)

    def encode(chunks: list[str]) -> list[list[int]]:
        ids: list[list[int]] = []
        others = [c for c in chunks if not (c.isascii() and c.isalpha())]
        rest = iter(tokenizer.encode_batch_fast(others, add_special_tokens=False))
        for c in chunks:  # plain letters need no normalising or splitting
            ids.append([t.id for t in tokenizer.model.tokenize(c.lower())]
                       if c.isascii() and c.isalpha() else next(rest).ids)
        return ids

    return ChunkTable(encode)


def between_letters_and_signs(text: np.ndarray) -> np.ndarray:
    """Where an ASCII sign or digit meets a letter (ASCII or Latin-1) in UTF-8 text.

    An apostrophe stays with the letters after it, and nothing is cut in text
    that may hold the name of a special token.
    """
    cuts = np.zeros(len(text), bool)
    if len(text) < 2 or b"<|" in text.tobytes():
        return cuts
    letter = ((text | 0x20) >= 97) & ((text | 0x20) <= 122) & (text < 0x80)
    pair = (text[:-1] == 0xC3) & (text[1:] != 0x97) & (text[1:] != 0xB7)
    letter[:-1] |= pair
    letter[1:] |= pair
    sign = ~letter & (text < 0x80)
    cuts[1:] = (letter[:-1] & sign[1:]) | (sign[:-1] & (text[:-1] != 0x27) & letter[1:])
    return cuts


def write_token_files(df: DataFrame, tokenizer_file: str, path: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every document to the new folder ``path``.

    The tokenizer must ignore case and white space and never join letters with
    other characters (but for an apostrophe before letters), so that each
    distinct run of either can be encoded once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, segment, written = _table(tokenizer_file), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for rows in slices(batch, "text"):
                words = Words(rows.column("text"), lower=True, cut=between_letters_and_signs)
                flat, per_word = table.look_up(words.hashes, words.text, words.starts, words.ends)
                before = np.concatenate([[0], np.cumsum(per_word)])[words.rows]
                counts = np.diff(before)
                ids = np.full(len(flat) + len(counts), end_id, np.int32)
                ids[ranges(before[:-1] + np.arange(len(counts)), counts)] = flat
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "segment": pa.array([segment], pa.int32()),
                    "first_token": pa.array([written], pa.int64()),
                    "doc_ids": pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "counts": pa.array([counts + 1], pa.list_(pa.int64())),
                    "codes": pa.array([pack(ids)], pa.binary())})
                segment, written = segment + 1, written + len(ids)

    (df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, _SEGMENTS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start, n_tokens and tokens.

    ``start`` counts the ids of all documents before it; ``tokens`` holds the
    ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(_SEGMENTS).parquet(path)
    totals = segments.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"),
                                                            lambda a, x: a + x)).alias("total"))
    # One row per file part, however many documents there are.
    offsets = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total"))
                            .alias("part_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = Codes(row["codes"]).all().astype("<u4")
                counts = np.array(row["counts"], np.int64)
                ends = np.cumsum(counts)
                data = ids.tobytes()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(row["start"] + ends - counts, pa.int64()),
                    "n_tokens": pa.array(counts, pa.int64()),
                    "tokens": pa.array([data[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), counts.tolist())],
                                       pa.binary())})

    return (segments.join(offsets, "part")
            .select((F.col("first_token") + F.col("part_start")).alias("start"), "doc_ids", "counts", "codes")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, tokens binary"))
