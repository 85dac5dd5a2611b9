"""Exact top-k search by inner product over an impact-ordered index.

Vector components become integers, ``floor(scale * x)``.  Seen as postings, a
candidate appears under each dimension with the component as its impact.  The
index of a block of candidates keeps the postings in segments by quantised
impact (the component's bit length), and a block of queries processes the
segments from the greatest impact down, adding scores as it goes.  What the
remaining segments can still add is at most the length of the remaining part
times the query's length.  Processing stops early only when that bound proves
which few candidates can be among the k best; those are then scored exactly.
Otherwise every segment is used and the scores are exact anyway.

Vectors that are null, or hold a null or non-finite component, take no part.
Shorter vectors count as filled up with zeros.  Ties go to the smaller id.  If
there are fewer than k candidates, all are returned.  Scores must fit a long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES_IN_BLOCK = 1024
VECTORS_IN_BLOCK = 8192
_HITS = "query_id long, vec_id long, score long"


def quantised(vectors: pa.Array, scale: float) -> np.ndarray:
    """Matrix of floor(scale * x), one row per vector, in exact doubles."""
    counts = np.asarray(vectors.value_lengths())
    values = np.floor(np.asarray(vectors.flatten(), np.float64) * scale)
    if len(counts) and (counts == counts[0]).all():
        return values.reshape(len(counts), -1)
    matrix = np.zeros((len(counts), int(counts.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < counts[:, None]] = values
    return matrix


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, vector number and score of each query's k best vectors; ``ids`` ascend."""
    width = max(queries.shape[1], vectors.shape[1])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(width, 1)
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    impact = np.frexp(np.abs(vectors))[1]  # bit length of each component
    rest = (vectors.astype(np.float64) ** 2)
    lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1)) * (1 + 1e-6)
    scores = np.zeros((len(queries), len(vectors)), kind)
    own = np.searchsorted(ids, query_ids)
    mine = np.flatnonzero(ids[np.minimum(own, len(ids) - 1)] == query_ids)
    possible = np.ones(scores.shape, bool)
    possible[mine, own[mine]] = False
    for level in sorted(set(np.unique(impact)) - {0}, reverse=True):
        segment = impact == level
        scores += queries @ np.where(segment, vectors, 0).T.astype(kind)
        rest[segment] = 0
        left = np.sqrt(rest.sum(axis=1)) * (1 + 1e-6)
        if not left.any() or len(vectors) <= k + 1:
            continue
        bound = np.outer(lengths, left).astype(np.float32) + np.float32(0.5)
        low = np.where(possible, scores - bound, -np.inf)
        kth = -np.partition(-low, k - 1, axis=1)[:, k - 1:k]
        members = possible & (scores + bound >= kth)
        if members.sum() <= 8 * k * len(queries):
            q, v = np.nonzero(members)
            return q, v, np.einsum("ij,ij->i", queries[q], vectors[v]).astype(np.int64)
    if len(vectors) > k + 1:
        kth = -np.partition(-np.where(possible, scores, -np.inf), k - 1, axis=1)[:, k - 1:k]
        possible &= scores >= kth
    q, v = np.nonzero(possible)
    return q, v, scores[q, v].astype(np.int64)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0,
          vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k best other rows for every row that ``is_query`` picks.

    Returns query_id, rank (from 1), vec_id and score.  Queries and candidates
    meet in blocks of bounded size, so the work spreads over the cluster.
    """
    usable = vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    rows = usable.select(F.col(vec_id).alias("id"), F.col(vector).alias("v"), is_query.alias("asks"))
    n, asks = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = max(1, -(-n // VECTORS_IN_BLOCK)), max(1, -(-asks // QUERIES_IN_BLOCK))
    dealt = rows.withColumn("h", F.xxhash64("id"))
    queries = (dealt.where("asks").select("id", "v", F.pmod("h", F.lit(query_blocks)).alias("q"),
                                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("b")))
    candidates = (dealt.select("id", "v", F.pmod("h", F.lit(blocks)).alias("b"),
                               F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q")))
    one_task = F.concat_ws("-", "q", "b").alias("pair")
    queries, candidates = queries.select(one_task, "id", "v"), candidates.select(one_task, "id", "v")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        if left.num_rows and right.num_rows:
            right = right.sort_by("id")
            query_ids, ids = np.asarray(left["id"]), np.asarray(right["id"])
            q, v, score = best_in_block(quantised(left["v"].combine_chunks(), scale), query_ids,
                                        quantised(right["v"].combine_chunks(), scale), ids, k)
            order = np.lexsort((ids[v], -score, q))
            q, v, score = q[order], v[order], score[order]
            first = np.searchsorted(q, q)
            keep = np.arange(len(q)) - first < k
            parts = [query_ids[q[keep]], ids[v[keep]], score[keep]]
        parts = parts or [np.zeros(0, np.int64)] * 3
        return pa.table({name: pa.array(x, pa.int64()) for name, x in zip(("query_id", "vec_id", "score"), parts)})

    hits = queries.groupBy("pair").cogroup(candidates.groupBy("pair")).applyInArrow(search, _HITS)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
