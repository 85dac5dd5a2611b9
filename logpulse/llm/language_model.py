"""A hierarchical Pitman-Yor model of text, trained on the corpus it scores.

Tokens are words (A-Z lowered) and one end per document.  Each token is a
context: its restaurant seats the tokens that follow it.  These restaurants
have discount 0 and a strength that grows with their customers, and share one
parent, the word restaurant.  Its new tables are drawn from a
spelling model: restaurants of byte classes, one per context of up to
``ORDER`` classes, in which a longer context's new tables are customers of the
context without its first class.  So an unknown word still has a probability,
and the model is a proper distribution over texts.

Seating follows the Chinese-restaurant process and is sampled by Gibbs sweeps;
predictive probabilities are averaged over the sweeps after the first
``BURN_IN``.  The first customers of a dish are seated one by one, later ones
in blocks of a few per cent of those seated, for which the chance of a new
table hardly changes.

The spelling model has at most ``CLASSES ** (ORDER + 1)`` numbers whatever the
input, so it fits a broadcast.  Words and pairs of words grow with the corpus:
they are spread over buckets, and documents ask for those they hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.exchange import answers_of, chunked, exchange, join_answers, key_range, totals_of
from logpulse.llm.words import Words, mix, ranges, slices

ORDER = 3
CLASSES = 64
SWEEPS, BURN_IN = 6, 2
WORD_DISCOUNT, WORD_STRENGTH = 0.3, 20.0
BYTE_DISCOUNT, BYTE_STRENGTH = 0.5, 2.0
END_SHARE = 0.001  # what the spelling model leaves for the end of a document
END_KEY = np.uint64(0xE2D)
PAIR_STRENGTH, PAIR_STRENGTH_SHARE = 5.0, 1.0  # a context's strength: constant + share of its customers

_SIGNS = b".,!?-'#*%&$|:"


def _byte_classes() -> np.ndarray:
    """Letters and common signs have classes of their own; rarer bytes share them."""
    classes = np.full(256, 41, np.uint8)
    classes[97:123] = np.arange(1, 27)
    classes[65:91] = classes[97:123]
    classes[48:58] = 27
    classes[list(_SIGNS)] = 28 + np.arange(len(_SIGNS))
    classes[0x80:0xC0] = 42 + np.arange(64) % 16
    classes[0xC0:] = 58
    classes[0xC3] = 59
    return classes


CLASS = _byte_classes()  # class 0 is the end of a word, and what stands before its start


def _spelled(words: Words, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context-and-class cells of the picked words, their bytes (lowered; 0 at ends), and the words' lengths."""
    lengths = (words.ends - words.starts)[pick]
    text = words.text[ranges(words.starts[pick], lengths)]
    padded = np.zeros(int((lengths + ORDER + 1).sum()), np.int64)
    raw = np.zeros(len(padded), np.uint8)
    begins = np.cumsum(lengths + ORDER + 1) - lengths - 1
    at = ranges(begins, lengths)
    padded[at], raw[at] = CLASS[text], np.where((text >= 65) & (text <= 90), text + 32, text)
    cells = padded.copy()
    for back in range(1, ORDER + 1):
        cells[back:] += padded[:-back] * CLASSES**back
    where = ranges(begins, lengths + 1)
    return cells[where], raw[where], lengths + 1


def _spelling(words: Words, pick: np.ndarray, classes: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Log10 probability that the spelling model writes each picked word."""
    cells, raw, lengths = _spelled(words, pick)
    sums = np.concatenate([[0], np.cumsum(classes[cells] + shares[raw], dtype=np.float64)])
    ends = np.cumsum(lengths)
    return sums[ends] - sums[ends - lengths] + np.log10(1 - END_SHARE)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens with an end after each document, of the tokens before them, and the documents' starts."""
    starts = words.rows + np.arange(len(words.rows))
    tokens = np.full(starts[-1], END_KEY)
    tokens[np.arange(len(words.hashes)) + words.row_of_word()] = words.hashes
    return tokens, np.concatenate([[END_KEY], tokens[:-1]]), starts


def _pairs(before: np.ndarray, tokens: np.ndarray, key_range: int) -> np.ndarray:
    return mix(before + tokens * np.uint64(0x9E6C63D0876A9A35)) % np.uint64(key_range)


def seat(customers: np.ndarray, weight: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Sample how many tables serve each dish.

    ``weight`` is (strength + discount * tables of the restaurant) times the
    parent's probability of the dish.
    """
    tables = (customers > 0).astype(np.float64)
    active = np.flatnonzero(customers > 1)
    seated = 1
    while len(active):
        block = max(1, seated // 16)
        coming = np.minimum(customers[active] - seated, block).astype(np.int64)
        chance = weight[active] / (seated - discount * tables[active] + weight[active])
        tables[active] += random.binomial(coming, np.clip(chance, 0, 1))
        seated += block
        active = active[customers[active] > seated]
    return tables


def spelling_model(cells: np.ndarray, counts: np.ndarray, seed: int = 5) -> np.ndarray:
    """Log10 probability of each class after each context, averaged over Gibbs sweeps."""
    random = np.random.default_rng(seed)
    size = [CLASSES ** (k + 1) for k in range(ORDER + 1)]
    dishes, parents = [cells], []
    for k in range(ORDER, 0, -1):  # the parent's cell drops the first class of the context
        up, where = np.unique(dishes[0] % size[k - 1], return_inverse=True)
        dishes, parents = [up, *dishes], [where, *parents]
    prior = [np.full(len(d), 1 / CLASSES) for d in dishes]
    tables_of = [np.zeros(size[k] // CLASSES) for k in range(ORDER + 1)]
    mean = np.zeros(size[ORDER], np.float32)
    for sweep in range(SWEEPS):
        customers, tables = [None] * (ORDER + 1), [None] * (ORDER + 1)
        customers[ORDER] = counts
        for k in range(ORDER, -1, -1):
            context = dishes[k] // CLASSES
            weight = (BYTE_STRENGTH + BYTE_DISCOUNT * tables_of[k][context]) * prior[k]
            tables[k] = seat(customers[k], weight, BYTE_DISCOUNT, random)
            tables_of[k] = np.bincount(context, tables[k], minlength=size[k] // CLASSES)
            if k:
                customers[k - 1] = np.bincount(parents[k - 1], tables[k]).astype(np.int64)
        chance = np.full(CLASSES, 1 / CLASSES, np.float32)
        for k in range(ORDER + 1):
            context = dishes[k] // CLASSES
            guests = np.bincount(context, customers[k], minlength=size[k] // CLASSES)
            if k:
                prior[k] = chance[dishes[k] % size[k - 1]]
                chance = np.tile(chance, CLASSES)
            share = ((BYTE_STRENGTH + BYTE_DISCOUNT * tables_of[k]) / (BYTE_STRENGTH + guests)).astype(np.float32)
            chance = (chance.reshape(-1, CLASSES) * share[:, None]).ravel()
            chance[dishes[k]] += (customers[k] - BYTE_DISCOUNT * tables[k]) / (BYTE_STRENGTH + guests[context])
        if sweep >= BURN_IN:
            mean += chance / (SWEEPS - BURN_IN)
    return np.log10(mean)


def byte_shares(counts: np.ndarray) -> np.ndarray:
    """Log10 share of each byte in its class, from byte counts (index 0: ends)."""
    smooth = counts + 0.5
    smooth[65:91] = 0  # upper case does not occur
    totals = np.bincount(CLASS, smooth, minlength=CLASSES)
    with np.errstate(divide="ignore"):
        shares = np.log10(smooth / totals[CLASS])
    shares[0] = 0
    return shares.astype(np.float32)


def _spelling_counts(df: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each cell and each byte occurs in the distinct words of stretches of training text."""
    def count(batches):
        cells, raw = np.zeros(CLASSES ** (ORDER + 1), np.int32), np.zeros(256, np.int64)
        for batch in batches:
            for rows in slices(batch, "text"):
                words = Words(rows.column("text"), lower=True)
                found, bytes_, _ = _spelled(words, np.unique(words.hashes, return_index=True)[1])
                at, n = np.unique(found, return_counts=True)
                cells[at] += n.astype(np.int32)
                raw += np.bincount(bytes_, minlength=256)
        at = np.flatnonzero(cells)
        keys = np.concatenate([at, -1 - np.arange(256)])
        n = np.concatenate([cells[at], raw])
        for i in range(0, len(keys), 100_000):
            yield pa.RecordBatch.from_pydict({"cell": pa.array(keys[i:i + 100_000], pa.int64()),
                                              "n": pa.array(n[i:i + 100_000], pa.int64())})

    table = (df.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
             .toArrow())
    cell, n = np.asarray(table["cell"]), np.asarray(table["n"])
    order = np.argsort(cell)
    cell, n = cell[order], n[order]
    raw = np.zeros(256)
    raw[-1 - cell[cell < 0]] = n[cell < 0]
    return cell[cell >= 0], n[cell >= 0], raw


def score_texts(df: DataFrame, trains: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document with a model of those that ``trains`` picks.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score; both
    scores are log10 probabilities of the text, the base one from smoothed word
    frequencies alone.  Null text counts as empty and has only its end.
    """
    spark = df.sparkSession
    cells, counts, raw = _spelling_counts(df.where(trains).select(F.col(text).alias("text")))
    model = spark.sparkContext.broadcast((spelling_model(cells, counts), byte_shares(raw)))
    docs = chunked(df.withColumn("_trains", trains), doc_id, text, "_trains")

    def ask(table: pa.Table) -> tuple[np.ndarray, ...]:
        classes, shares = model.value
        found = []
        for batch in table.combine_chunks().to_batches():
            for rows in slices(batch, "text"):
                words = Words(rows.column("text"), lower=True)
                learned = np.asarray(rows.column("_trains").fill_null(False)).astype(bool)
                keys, first, where = np.unique(words.hashes, return_index=True, return_inverse=True)
                n = np.bincount(where, learned[words.row_of_word()], minlength=len(keys))
                found.append((np.append(keys, END_KEY), np.append(n, learned.sum()),
                              np.append(_spelling(words, first, classes, shares), np.log10(END_SHARE))))
        keys, n, spelled = (np.concatenate(c) for c in zip(*found))
        keys, first, where = np.unique(keys, return_index=True, return_inverse=True)
        return keys, np.bincount(where, n), spelled[first]

    def answer(keys: np.ndarray, n: np.ndarray, spelled: np.ndarray) -> tuple:
        _, first, where = np.unique(keys, return_index=True, return_inverse=True)
        count = np.bincount(where, n).astype(np.int64)
        chance = 10.0 ** spelled[first].astype(np.float64)
        random = np.random.default_rng(int(keys.min()) if len(keys) else 0)
        mean, tables = np.zeros(len(first)), (count > 0).astype(np.float64)
        for sweep in range(SWEEPS):
            # Buckets are random samples of all dishes, so a bucket's tables stand for its share of them.
            weight = (WORD_STRENGTH + WORD_DISCOUNT * tables.sum() * buckets) * chance
            tables = seat(count, weight, WORD_DISCOUNT, random)
            if sweep >= BURN_IN:
                mean += tables / (SWEEPS - BURN_IN)
        return np.ones(len(keys), bool), count[where], mean[where], (count.sum(), (count > 0).sum(), mean.sum())

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    answers = exchange(docs, ask, answer, ("u4", "f4"), ("u4", "f4"))

    short = key_range(docs)

    def ask_pairs(table: pa.Table) -> tuple[np.ndarray, ...]:
        learned, others = [], []
        for batch in table.combine_chunks().to_batches():
            for rows in slices(batch, "text"):
                tokens, before, starts = _tokens(Words(rows.column("text"), lower=True))
                mask = np.repeat(np.asarray(rows.column("_trains").fill_null(False)).astype(bool), np.diff(starts))
                pairs = _pairs(before, tokens, short)
                learned.append(pairs[mask])
                others.append(np.unique(pairs[~mask]))
        keys, n = np.unique(np.concatenate(learned), return_counts=True)
        others = np.unique(np.concatenate(others))
        parts = -(-n // 255)  # a count travels in one byte; greater ones in several
        last = np.cumsum(parts) - 1
        counts = np.full(int(parts.sum()), 255)
        counts[last] = n - 255 * (parts - 1)
        return np.concatenate([np.repeat(keys, parts), others]), np.concatenate([counts, np.zeros(len(others), int)])

    def answer_pairs(keys: np.ndarray, n: np.ndarray) -> tuple:
        _, where = np.unique(keys, return_inverse=True)
        total = np.bincount(where, n)[where]
        # Without an answer a pair is one that only the asking training document has, or that no training text has.
        return (total > 1) | ((n == 0) & (total > 0)), total, ()

    pair_answers = exchange(docs, ask_pairs, answer_pairs, ("u1",), ("u4",), short=True)

    def finish(table: pa.Table, found: pa.Table) -> pa.Table:
        classes, shares = model.value
        of_pairs = np.asarray(found["bucket"]) >= buckets
        pair_found = found.filter(pa.array(of_pairs))
        pair_found = pair_found.set_column(pair_found.schema.get_field_index("bucket"), "bucket",
                                           pa.array(np.asarray(pair_found["bucket"]) - buckets, pa.int32()))
        found = found.filter(pa.array(~of_pairs))
        known_pairs, (pair_count,) = answers_of(pair_found, ("u4",), short)
        order = np.argsort(known_pairs)
        known_pairs, pair_count = np.append(known_pairs[order], np.uint64(short)), np.append(pair_count[order], 0)
        known, (count, tables) = answers_of(found, ("u4", "f4"))
        order = np.argsort(known)
        known, count, tables = known[order], count[order].astype(np.float64), tables[order].astype(np.float64)
        total, distinct, all_tables = totals_of(found)
        base = np.log10((count + 0.1) / (total + 0.1 * (distinct + 1)))
        new = np.log10(WORD_STRENGTH + WORD_DISCOUNT * all_tables)
        out = []
        for batch in table.combine_chunks().to_batches():
            for rows in slices(batch, "text"):
                words = Words(rows.column("text"), lower=True)
                tokens, before, starts = _tokens(words)
                keys, where = np.unique(tokens, return_inverse=True)
                at = np.searchsorted(known, keys)
                fresh = np.full(len(keys), np.log10(END_SHARE))
                unique, first = np.unique(words.hashes, return_index=True)
                fresh[np.searchsorted(keys, unique)] = _spelling(words, first, classes, shares)
                fresh += new
                old = np.maximum(count[at] - WORD_DISCOUNT * tables[at], 0)
                parent = np.where(old > 0, np.log10(np.maximum(old + 10.0**fresh, 1e-300)), fresh)
                parent = (parent - np.log10(WORD_STRENGTH + total))[where]

                pairs = _pairs(before, tokens, short)
                place = np.searchsorted(known_pairs, pairs)
                trains = np.repeat(np.asarray(rows.column("_trains").fill_null(False)).astype(bool), np.diff(starts))
                followed = np.where(known_pairs[place] == pairs, pair_count[place], trains).astype(np.float64)
                customers = np.concatenate([[count[at[np.searchsorted(keys, END_KEY)]]], count[at][where][:-1]])
                strength = PAIR_STRENGTH + PAIR_STRENGTH_SHARE * customers
                score = np.where(followed > 0, np.log10(np.maximum(followed + strength * 10.0**parent, 1e-300)),
                                 np.log10(strength) + parent) - np.log10(customers + strength)
                known_tokens, base_score, score = (np.add.reduceat(v, starts[:-1]) for v in (
                    (count[at] > 0)[where].astype(np.int64), base[at][where], score))
                out.append(pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "n_tokens": pa.array(np.diff(starts), pa.int64()),
                    "n_known": pa.array(known_tokens, pa.int64()),
                    "train_tokens": pa.array(np.full(rows.num_rows, total).astype(np.int64)),
                    "base_score": pa.array(base_score), "score": pa.array(score)}))
        return pa.Table.from_batches(out)

    both = answers.unionByName(pair_answers.withColumn("bucket", F.col("bucket") + buckets), allowMissingColumns=True)
    return join_answers(docs, both, finish, "doc_id long, n_tokens long, n_known long, train_tokens long, "
                                            "base_score double, score double")
