"""A quality score for texts: random-indexing word vectors and a small network.

Words are told apart by their last bytes, so rare words share what common ones
with the same ending have learned; a word that repeats the one before it counts
as a word of its own kind.  Every kind has a sparse random index vector.  A
kind's word vector is the sum of its neighbours' index vectors over the whole
corpus.  A document is the mean and spread of its word vectors, and a network
with one hidden layer turns it into a probability, whose temperature is fitted
on a part of the sample that training does not see.

The network learns from at most ``MOST_EXAMPLES`` labelled documents.  Null
text counts as empty; a text without words gets the score of a zero vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.tallies import tally
from logpulse.llm.words import Words, slices, span_hash

KINDS, WIDTH, NONZERO = 8192, 32, 4
ENDING = 3
MOST_EXAMPLES = 12_000
HIDDEN, EPOCHS = 32, 30

_random = np.random.default_rng(11)
_PLACES = _random.integers(0, WIDTH, (KINDS, NONZERO))
_SIGNS = _random.choice([-1.0, 1.0], (KINDS, NONZERO))


def _kinds(words: Words) -> np.ndarray:
    """Kind of each word: by its ending, or 0 if it repeats the word before it."""
    endings = span_hash(words.sums, np.maximum(words.starts, words.ends - ENDING), words.ends)
    kinds = (endings % np.uint64(KINDS - 1)).astype(np.int64) + 1
    kinds[1:][(words.hashes[1:] == words.hashes[:-1]) & (np.diff(words.row_of_word()) == 0)] = 0
    return kinds


def word_vectors(texts: DataFrame) -> np.ndarray:
    """One vector of unit length per kind of word, from all neighbours in column ``text``."""
    def add(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        for rows in slices(batch, "text"):
            words = Words(rows.column("text"))
            kinds = _kinds(words)
            near = np.flatnonzero(np.diff(words.row_of_word()) == 0)
            # A following word counts one place further than a preceding one.
            for word, neighbour, shift in ((near, near + 1, 1), (near + 1, near, 0)):
                cells = kinds[word][:, None] * WIDTH + (_PLACES[kinds[neighbour]] + shift) % WIDTH
                sums += np.bincount(cells.ravel(), _SIGNS[kinds[neighbour]].ravel(), minlength=len(sums))

    vectors = tally(texts, KINDS * WIDTH, add).reshape(KINDS, WIDTH)
    vectors -= vectors.sum(axis=0) / max(np.abs(vectors).sum(), 1) * np.abs(vectors).sum(axis=1, keepdims=True)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each text, and the share of repeated words."""
    words = Words(column)
    kinds = _kinds(words)
    counts = np.diff(words.rows)
    table = np.concatenate([vectors, vectors**2, np.eye(1, KINDS, dtype=np.float32).T], axis=1)
    out = np.zeros((len(counts), table.shape[1]))
    filled = np.flatnonzero(counts)
    if len(filled):
        out[filled] = np.add.reduceat(table[kinds], words.rows[filled], axis=0) / counts[filled, None]
    out[:, WIDTH:2 * WIDTH] = np.sqrt(np.maximum(out[:, WIDTH:2 * WIDTH] - out[:, :WIDTH] ** 2, 0))
    return out


class Network:
    """Two layers, trained by Adam on the cross-entropy, with a calibrated temperature."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, seed: int = 3):
        random = np.random.default_rng(seed)
        order = random.permutation(len(inputs))
        inputs, labels = inputs[order], labels[order].astype(np.float64)
        self.mean, self.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
        held = max(1, len(inputs) // 8)
        x, y = (inputs[held:] - self.mean) / self.scale, labels[held:]
        weights = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                   random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(EPOCHS):
            mixed = random.permutation(len(x))
            for i in range(0, len(x), 128):
                a, b = x[mixed[i:i + 128]], y[mixed[i:i + 128]]
                hidden = np.maximum(a @ weights[0] + weights[1], 0)
                error = (_chance(hidden @ weights[2] + weights[3]) - b) / len(a)
                back = np.outer(error, weights[2]) * (hidden > 0)
                step += 1
                for k, g in enumerate((a.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True))):
                    g = g + 1e-4 * weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    weights[k] -= 0.003 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        self.weights, self.temperature = weights, 1.0
        raw = self._raw(inputs[:held])

        def loss(temperature: float) -> float:
            p = np.clip(_chance(raw / temperature), 1e-9, 1 - 1e-9)
            return -np.mean(labels[:held] * np.log(p) + (1 - labels[:held]) * np.log(1 - p))

        self.temperature = min(np.geomspace(0.25, 8, 41), key=loss)

    def _raw(self, inputs: np.ndarray) -> np.ndarray:
        w = self.weights
        return np.maximum((inputs - self.mean) / self.scale @ w[0] + w[1], 0) @ w[2] + w[3]

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return _chance(self._raw(inputs) / self.temperature)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def score_quality(df: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """Add ``score``: how likely a text is of good quality (0 to 1).

    ``labels`` has doc_id and label (1 good, 0 bad) of the documents to learn
    from; null labels are left out.  Without any, all scores are 0.5.
    """
    kept = [c for c in df.columns if c != "score"]
    vectors = word_vectors(df.select(F.col(text).alias("text")))
    chosen = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        MOST_EXAMPLES)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({
                    "label": rows.column("label"),
                    "inputs": pa.array(list(pooled(rows.column("text"), vectors)), pa.list_(pa.float64()))})

    examples = (df.select("doc_id", F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")
                .select(F.col("label").cast("int").alias("label"), "text")
                .mapInArrow(features, "label int, inputs array<double>").toArrow())
    network = Network(np.array(examples["inputs"].to_pylist()), np.asarray(examples["label"])) \
        if examples.num_rows else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text):
                scores = network.score(pooled(rows.column(text), vectors)) if network else np.full(rows.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), pa.array(scores)],
                                                 [*kept, "score"])

    return df.select(kept).mapInArrow(score, df.select(*kept, F.lit(0.0).alias("score")).schema)
