"""Look up many 64-bit keys across the whole corpus with few, packed rows.

Documents are dealt into chunks.  Each chunk sends its distinct keys, with some
values, to buckets chosen by the key; a bucket sees everything known about its
keys and answers each chunk.  A row holds all keys that one chunk sends to one
bucket, so a key found in a third of all documents costs a bucket one array
element per chunk.  Chunks and buckets follow ``spark.sql.shuffle.partitions``,
which should grow with the input as for any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAST_ID = np.iinfo(np.int64).max
_U8 = "u8"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def chunked(df: DataFrame, doc_id: str = "doc_id", text: str = "text", *more: str) -> DataFrame:
    """chunk, doc_id, text and ``more`` columns; texts move once, however often the result is used in a query."""
    chunks = _partitions(df)
    return df.select(F.pmod(F.xxhash64(doc_id, F.length(text)), F.lit(chunks)).cast("int").alias("chunk"),
                     F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), *more)


def _schema(kinds: Sequence[str]) -> str:
    return ", ".join(["chunk int", "bucket int", "totals binary", "keys binary",
                      *(f"v{i} binary" for i in range(len(kinds)))])


def _packed(rows: list[tuple], kinds: Sequence[str]) -> pa.Table:
    names = ["chunk", "bucket", "totals", "keys", *(f"v{i}" for i in range(len(kinds)))]
    types = [pa.int32(), pa.int32(), *[pa.binary()] * (2 + len(kinds))]
    columns = list(zip(*rows)) if rows else [[] for _ in names]
    return pa.table({n: pa.array(list(c), t) for n, c, t in zip(names, columns, types)})


def _unpacked(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def key_range(df: DataFrame) -> int:
    """Keys below this number can be sent as ``short`` keys of four bytes."""
    return _partitions(df) << 32


def answers_of(table: pa.Table, kinds: Sequence[str], short: int = 0) -> tuple[np.ndarray, list[np.ndarray]]:
    """Keys and values of all answers that a chunk got; ``short``: the key range, if keys are short."""
    keys = _unpacked(table, "keys", "u4" if short else _U8).astype(_U8)
    if short:
        sizes = [len(k) // 4 for k in table["keys"].to_pylist()]
        keys = keys * np.uint64(short >> 32) + np.repeat(np.asarray(table["bucket"], np.uint64), sizes)
    return keys, [_unpacked(table, f"v{i}", k) for i, k in enumerate(kinds)]


def totals_of(table: pa.Table) -> np.ndarray:
    """Sums over all buckets of the numbers that came with the answers."""
    return np.array([np.frombuffer(t, "f8") for t in table["totals"].to_pylist()]).sum(axis=0)


def exchange(docs: DataFrame, ask: Callable, answer: Callable, asked: Sequence[str],
             answered: Sequence[str], answers: DataFrame | None = None, short: bool = False) -> DataFrame:
    """Send keys from chunks to buckets and answers back.

    ``ask(texts)`` (or ``ask(texts, answers)`` with the result of an earlier
    exchange) returns distinct keys and one array per type in ``asked``.
    ``answer(keys, *values)`` sees a bucket's keys from all chunks and returns a
    mask of those to answer, one array per type in ``answered``, and a tuple of
    numbers; every chunk can add these up over all buckets (``totals_of``).  With
    ``short``, keys lie below ``key_range`` and travel in half the space;
    ``answer`` may use them only to tell keys apart.
    """
    buckets, width = _partitions(docs), 4 if short else 8
    kind = f"u{width}"

    def send(table: pa.Table, earlier: pa.Table | None = None) -> pa.Table:
        if not table.num_rows:
            return _packed([], asked)
        keys, *values = ask(table) if earlier is None else ask(table, earlier)
        chunk = table["chunk"][0].as_py()
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        if short:
            keys = keys // np.uint64(buckets)
        columns = [keys[order].astype(kind), *(v[order].astype(k) for v, k in zip(values, asked))]
        return _packed([(chunk, b, b"", *(c[i:j].tobytes() for c in columns))
                        for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:]))], asked)

    def reply(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sizes = np.array([len(k) // width for k in table["keys"].to_pylist()], np.int64)
        keys = _unpacked(table, "keys", kind)
        wanted, *values, totals = answer(keys, *(_unpacked(table, f"v{i}", k) for i, k in enumerate(asked)))
        ends = np.cumsum(sizes)
        rows = []
        for chunk, bucket, i, j in zip(table["chunk"].to_pylist(), table["bucket"].to_pylist(), ends - sizes, ends):
            mask = wanted[i:j]
            rows.append((chunk, bucket, np.array(totals, "f8").tobytes(), keys[i:j][mask].tobytes(),
                         *(v[i:j][mask].astype(k).tobytes() for v, k in zip(values, answered))))
        return _packed(rows, answered)

    if answers is None:
        sent = docs.groupBy("chunk").applyInArrow(lambda table: send(table), _schema(asked))
    else:
        sent = join_answers(docs, answers, send, _schema(asked))
    return sent.groupBy("bucket").applyInArrow(lambda table: reply(table), _schema(answered))


def join_answers(docs: DataFrame, answers: DataFrame, finish: Callable, schema: str | StructType) -> DataFrame:
    """Bring each chunk's texts and answers together: ``finish(texts, answers) -> table``."""
    return (docs.groupBy("chunk").cogroup(answers.groupBy("chunk"))
            .applyInArrow(lambda texts, found: finish(texts, found), schema))
