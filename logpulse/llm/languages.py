"""Language of texts from a chain of labelled words.

A linear-chain conditional random field labels each word with a language.  Its
features are the word's prefixes and suffixes, the bytes in its middle, and a
lexicon: how often the word occurs in documents of each language, counted over
all of them.  Transition weights are learned with the rest, from sequences that
switch between documents of different languages.  Forward-backward gives every
word's probabilities, over stretches of ``STRETCH`` words; a text gets the
language with the greatest mean probability over all its words.

The weights are fitted on a sample of whole documents: at most ``MOST_EXAMPLES``
and at most ``MOST_BYTES`` of text, shared equally among the languages, so that a
rare one has its examples.  A document longer than its language's share is not
drawn; it still counts in the lexicon.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.tallies import tally
from logpulse.llm.words import Words, slices, span_hash, utf8

LEXICON = 1 << 16
FEATURES = 1 << 14
STRETCH = 64
MOST_EXAMPLES = 2000
MOST_BYTES = 4 << 20
EPOCHS = 12
UNKNOWN = "und"


def _features(words: Words) -> np.ndarray:
    """Hashed prefixes (2 and 3 bytes), suffixes (2 and 3) and middle (4) of each word."""
    a, b = words.starts, words.ends
    middle = (a + b) // 2
    spans = [(a, np.minimum(a + 2, b)), (a, np.minimum(a + 3, b)), (np.maximum(a, b - 2), b),
             (np.maximum(a, b - 3), b), (np.maximum(a, middle - 2), np.minimum(middle + 2, b))]
    return np.stack([(span_hash(words.sums, x, y) + np.uint64(k)) % np.uint64(FEATURES)
                     for k, (x, y) in enumerate(spans)], axis=1).astype(np.int64)


def _chain(emissions: np.ndarray, filled: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over (stretch, word, language) scores.

    Returns each word's probabilities and the expected number of moves between
    languages.  Words beyond a stretch's end are not ``filled``.
    """
    step = np.exp(moves - moves.max())
    weight = np.where(filled[..., None], np.exp(emissions - emissions.max(axis=2, keepdims=True)), 1.0)
    n, length, k = weight.shape
    forward, backward = np.empty_like(weight), np.ones_like(weight)
    forward[:, 0] = weight[:, 0] / weight[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        now = forward[:, t - 1] @ step * weight[:, t]
        forward[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        back = np.where(filled[:, t + 1, None], (weight[:, t + 1] * backward[:, t + 1]) @ step.T, 1.0)
        backward[:, t] = back / back.sum(axis=1, keepdims=True)
    chances = forward * backward
    chances /= chances.sum(axis=2, keepdims=True)
    ahead = (weight * backward)[:, 1:]
    both = np.einsum("nti,ntj->ntij", forward[:, :-1], ahead) * step
    both /= both.sum(axis=(2, 3), keepdims=True)
    return chances, (both * filled[:, 1:, None, None]).sum(axis=(0, 1))


class Tagger:
    def __init__(self, names: list[str], lexicon: np.ndarray):
        self.names, k = names, len(names)
        share = (lexicon + 0.1) / (lexicon.sum(axis=0) + 0.1 * LEXICON)
        self.lexicon = np.log(share / share.mean(axis=1, keepdims=True)).astype(np.float32)
        self.lexicon_weight, self.weights, self.moves = 0.5, np.zeros((FEATURES, k)), np.eye(k)

    def _scores(self, features: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return self.weights[features].sum(axis=1) + self.lexicon_weight * self.lexicon[entries]

    def fit(self, features: np.ndarray, entries: np.ndarray, labels: np.ndarray) -> None:
        """Learn from stretches that lie one after the other; labels are language numbers."""
        n, k = len(labels) // STRETCH, len(self.names)
        cut = slice(0, n * STRETCH)
        features = features[cut].reshape(n, STRETCH, -1)
        entries, labels = entries[cut].reshape(n, STRETCH), labels[cut].reshape(n, STRETCH)
        random, squares = np.random.default_rng(5), np.full_like(self.weights, 1e-3)
        for _ in range(EPOCHS):
            for some in np.array_split(random.permutation(n), max(1, n // 64)):
                if not len(some):
                    continue
                f, e, y = features[some].reshape(-1, features.shape[2]), entries[some].ravel(), labels[some]
                chances, moved = _chain(self._scores(f, e).reshape(len(some), STRETCH, k),
                                        np.ones(y.shape, bool), self.moves)
                error = (np.eye(k)[y] - chances).reshape(-1, k) / len(some)
                gradient = np.stack([np.bincount(f.ravel(), np.repeat(error[:, j], f.shape[1]), minlength=FEATURES)
                                     for j in range(k)], axis=1)
                squares += gradient**2
                self.weights += 0.2 * gradient / np.sqrt(squares)
                self.lexicon_weight += 0.01 * float((error * self.lexicon[e]).sum())
                seen = np.bincount(y[:, :-1].ravel() * k + y[:, 1:].ravel(), minlength=k * k).reshape(k, k)
                self.moves += 0.05 * (seen - moved) / len(some)

    def tag(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its mean probability for each text."""
        words = Words(column, lower=True)
        counts, k = np.diff(words.rows), len(self.names)
        sums = np.zeros((len(counts), k))
        if len(words.hashes):
            scores = self._scores(_features(words), (words.hashes % np.uint64(LEXICON)).astype(np.int64))
            inside = np.arange(len(scores)) - np.repeat(words.rows[:-1], counts)
            stretch = np.cumsum(inside % STRETCH == 0) - 1
            grid = np.zeros((stretch[-1] + 1, STRETCH, k))
            filled = np.zeros(grid.shape[:2], bool)
            grid[stretch, inside % STRETCH], filled[stretch, inside % STRETCH] = scores, True
            chances = _chain(grid, filled, self.moves)[0][filled]
            some = np.flatnonzero(counts)
            sums[some] = np.add.reduceat(chances, words.rows[some], axis=0) / counts[some, None]
        text, offsets = utf8(column)
        plain = np.concatenate([[0], np.cumsum(((text | 0x20) >= 97) & ((text | 0x20) <= 122) & (text < 0x80))])
        letters = np.diff(plain[offsets]) > 0
        for i in np.flatnonzero(~letters & (counts > 0)):
            letters[i] = any(map(str.isalpha, column[int(i)].as_py()))
        best = sums.argmax(axis=1)
        return ([self.names[b] if ok else UNKNOWN for b, ok in zip(best, letters)],
                np.where(letters, np.clip(sums.max(axis=1), 0, 1), 0.0))


def _sample(examples: DataFrame, languages: int) -> DataFrame:
    """Whole example documents, equally many at most from each language: key, text and lang.

    Documents are drawn by hash.  Only hashes and sizes are ordered, and each
    task keeps the least of them before they move; the drawn texts follow by key.
    """
    keyed = examples.select(F.xxhash64("doc_id", "text", "lang").alias("key"), "text", "lang")
    share = MOST_BYTES // languages
    order = Window.partitionBy("lang").orderBy("key")
    drawn = (keyed.select("key", "lang", F.octet_length("text").alias("size")).where(F.col("size") <= share)
             .withColumn("place", F.row_number().over(order))
             .where(F.col("place") <= max(1, MOST_EXAMPLES // max(2, languages)))
             .withColumn("so_far", F.sum("size").over(order)).where(F.col("so_far") <= share))
    return keyed.join(F.broadcast(drawn.select("key")), "key", "left_semi").dropDuplicates(["key"])


def tag_languages(df: DataFrame, examples: DataFrame, text: str = "text") -> DataFrame:
    """Add lang_pred and score to every row of ``df``.

    ``examples`` has doc_id, text and lang; a null language is left out.  Texts
    that are null or hold no letter get ``und`` and score 0, as do all texts if
    there are no examples.
    """
    examples = examples.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    names = sorted(row["lang"] for row in examples.select("lang").distinct().collect())
    number = {name: i for i, name in enumerate(names)}
    kept = [c for c in df.columns if c not in ("lang_pred", "score")]

    def add(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        for rows in slices(batch, "text"):
            words = Words(rows.column("text"), lower=True)
            lang = np.array([number[x] for x in rows.column("lang").to_pylist()], np.int64)
            cells = (words.hashes % np.uint64(LEXICON)).astype(np.int64) * len(names) + lang[words.row_of_word()]
            sums += np.bincount(cells, minlength=len(sums))

    tagger = None
    if names:
        tagger = Tagger(names, tally(examples.select("text", "lang"), LEXICON * len(names), add).reshape(LEXICON, -1))
        sample = _sample(examples, len(names)).toArrow().sort_by("key").combine_chunks()
        words = Words(sample["text"], lower=True)
        # Half a stretch of each document in turn, so that stretches switch languages.
        inside = np.arange(len(words.hashes)) - np.repeat(words.rows[:-1], np.diff(words.rows))
        order = np.lexsort((np.arange(len(inside)), words.row_of_word(), inside // (STRETCH // 2)))
        lang = np.array([number[x] for x in sample["lang"].to_pylist()], np.int64)[words.row_of_word()]
        tagger.fit(_features(words)[order], (words.hashes % np.uint64(LEXICON)).astype(np.int64)[order], lang[order])

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text):
                found, scores = tagger.tag(rows.column(text)) if tagger else ([UNKNOWN] * rows.num_rows,
                                                                              np.zeros(rows.num_rows))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in kept), pa.array(found, pa.string()), pa.array(scores)],
                    [*kept, "lang_pred", "score"])

    schema = df.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return df.select(kept).mapInArrow(tag, schema)
