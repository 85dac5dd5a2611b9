"""SentencePiece encoding and decoding of whole text columns.

A BPE model whose pieces hold white-space markers only at their start can
never join two words, so a text falls apart into marked words (a run of spaces
and the characters up to the next one).  Each distinct marked word is segmented
once per task and the ids are joined back by position; the result equals the
library's ``encode`` of the whole text.  Where a model or a text breaks the
assumption, the library encodes that text as a whole.

Null text counts as empty and gives no ids; null ids decode to an empty text.
Other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from logpulse.llm.chunk_table import ChunkTable
from logpulse.llm.words import byte_codes, free_unused_memory, rolling, slices, span_hash, utf8

MARK = "▁"
_MARK_BYTES = MARK.encode()


class PieceEncoder:
    """Encodes Arrow text columns with one model; built once per Python worker."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.mark_id = self.model.piece_to_id(MARK)
        probe = " a  b \n c "
        self.splits = (not any(MARK in p.lstrip(MARK) for p in pieces)
                       and not any("\n" in p for p in pieces)
                       and self.model.encode("\n")[:1] == [self.mark_id]
                       and self.model.decode(self.model.encode(probe)) == probe)
        self.table = ChunkTable(self._marked_words)

    def _marked_words(self, chunks: list[str]) -> list[list[int]]:
        # The library puts one marker before a text, so a chunk's own first
        # space is left out, and the marker before a line feed is dropped.
        encoded = self.model.encode([c[1:] if c[0] == " " else c for c in chunks], num_threads=1)
        return [[self.mark_id] if c == " " else ids if c[0] == " " else ids[1:]
                for c, ids in zip(chunks, encoded)]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column one after the other, and their number per row."""
        text, offsets = utf8(column)
        if not self.splits or _MARK_BYTES in text.tobytes():
            encoded = self.model.encode(column.fill_null("").to_pylist(), num_threads=1)
            counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
            return np.fromiter((i for e in encoded for i in e), np.int32, int(counts.sum())), counts
        # One space before each text that is not empty stands for the library's own marker.
        filled = np.diff(offsets) > 0
        shift = np.cumsum(filled)
        marked = np.full(len(text) + int(shift[-1]) if len(shift) else 0, 0x20, np.uint8)
        marked[np.arange(len(text)) + np.repeat(shift, np.diff(offsets))] = text
        bounds = offsets + np.concatenate([[0], shift])
        starts_here = (marked == 0x20)
        starts_here[1:] &= marked[:-1] != 0x20
        starts_here |= marked == 0x0A
        starts_here[bounds[:-1][filled]] = True
        starts = np.flatnonzero(starts_here)
        ends = np.append(starts[1:], len(marked))
        ids, counts = self.table.look_up(span_hash(rolling(byte_codes(marked)), starts, ends),
                                         marked, starts, ends)
        before = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(before[np.searchsorted(starts, bounds)])


@lru_cache(maxsize=2)
def _encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encode_pieces(df: DataFrame, model_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``, the SentencePiece ids of ``text`` without begin or end ids.

    An existing column named ``ids`` is replaced.  ``model_file`` must be
    readable on every executor.
    """
    kept = [c for c in df.columns if c != ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        for batch in batches:
            free_unused_memory()
            for part in slices(batch, text):
                flat, counts = encoder.encode(part.column(text))
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.ListArray.from_arrays(offsets, flat)], [*kept, ids])

    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(ids, T.ArrayType(T.IntegerType(), True))])
    return df.select(kept).mapInArrow(run, schema)


def decode_pieces(df: DataFrame, model_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``, the text the library's ``decode`` gives for ``ids``."""
    kept = [c for c in df.columns if c != decoded]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _encoder(model_file).model
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [model.decode(one or []) for one in part.column(ids).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, decoded])

    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(decoded, T.StringType())])
    return df.select(kept).mapInArrow(run, schema)
