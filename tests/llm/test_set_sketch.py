"""Sketches and their groups against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from logpulse.llm import set_sketch as S

WORD = re.compile("[^\x20\x09-\x0D]+")


def _sets(*sets):
    sizes = [len(s) for s in sets]
    return np.concatenate([np.array(sorted(s), np.uint64) for s in sets]), np.concatenate([[0], np.cumsum(sizes)])


def test_registers_merge_and_estimate_similarity():
    rng = np.random.default_rng(4)
    for size, share in ((50, 0.9), (2000, 0.85), (2000, 0.3), (400, 0.0)):
        pool = rng.integers(0, 2**54, 4 * size).tolist()
        common = round(size * share)
        errors = []
        for start in range(10):
            pool = pool[7 * start:] + pool[:7 * start]
            a, b = set(pool[:size]), set(pool[size - common:2 * size - common])
            x, y, both = S.registers(*_sets(a, b, a | b)).astype(int)
            assert (np.maximum(x, y) == both).all()
            args = (np.array([(x > y).sum()]), np.array([(x < y).sum()]), np.array([len(a)]), np.array([len(b)]))
            truth, estimate = len(a & b) / len(a | b), S.likely_jaccard(*args)[0]
            errors.append(estimate - truth)
            for least in (0.2, 0.7):
                assert abs(estimate - least) < 1e-4 or S.likely_reaches(least, *args)[0] == (estimate >= least)
        assert abs(np.mean(errors)) < 0.03 and np.abs(errors).max() < 0.13


def test_groups_reach_every_link(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdeé", k=5)) for _ in range(900)]
    texts = [None, "", " \n", "One two", "one  two", "one", *[" ".join(rng.choices(words, k=300)) for _ in range(6)]]
    for text in texts[6:10]:
        for cut in (6, 20, 30, 45, 60):
            texts.append(text[cut * 5:])
            texts.append(text[:-cut * 5].upper().replace("É", "é"))
    rows = [(None if i == 5 else i, t, "mine", b"x") for i, t in enumerate(texts)] + [(3, texts[7], "mine", b"x")]
    sets = []
    for _, text, *_ in rows:
        own = WORD.findall((text or "").lower())
        sets.append({tuple(own[j:j + 5]) for j in range(max(1, len(own) - 4))} if own else set())
    ids = [r[0] for r in rows]
    group = {i: i for i in ids}
    for a in range(len(sets)):
        for b in range(a):
            if None not in (ids[a], ids[b]) and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[ids[a]], group[ids[b]]))
                group = {i: low if g == high else g for i, g in group.items()}
    df = spark.createDataFrame(rows, "doc_id long, text string, digest string, registers binary").repartition(3)
    got = sorted(map(tuple, S.sketch_groups(df).collect()), key=str)
    assert got == sorted(((i, len(s), group[i]) for i, s in zip(ids, sets)), key=str)
    assert len(set(group.values())) < len(group) - 10
    assert S.sketch_groups(df.where("false")).count() == 0
