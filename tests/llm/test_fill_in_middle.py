"""Fill-in-middle texts against a plain version in Python, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from logpulse.llm import fill_in_middle as fim

LINE = re.compile("[^\n]*\n|[^\n]+")


def _expected(doc_id, text):
    text = text or ""
    lines = LINE.findall(text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    i, j = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:i], lines[i:j], lines[j:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_the_plain_version_and_restore(spark):
    rng = random.Random(5)
    texts = [None, "", "\n", "\n\n", "one", "a\r\nb", "é\n日本\n🙂", "x <P> y\nz", "<\nS>", "ends with <\n<S", "\n" * 3000,
             "".join("w" * rng.randint(0, 3000) + "\n" for _ in range(500)),
             *("".join(rng.choices("aé \n<S>", k=rng.randint(1, 60))) for _ in range(300))]
    rows = [(None if i == 4 else i, t, "mine", i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, form string, first int").repartition(3)
    got = fim.fill_in_middle(df).withColumn("restored", fim.restored()).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: r for r in got}
    for doc_id, text, *_ in rows:
        assert tuple(by_id[doc_id])[1:] == (*_expected(doc_id, text), text or ""), doc_id
    assert fim.fill_in_middle(df.where("false")).count() == 0
    assert {r["form"] for r in fim.fill_in_middle(df, percent=0).collect()} == {"plain"}


def test_rank_index_is_exact_and_small():
    rng = np.random.default_rng(2)
    smooth = np.cumsum(rng.integers(40, 60, 5000))
    rough = np.cumsum(rng.integers(0, 10**6, 300))
    offsets, begins = np.concatenate([smooth, [7], rough]), np.array([0, 5000, 5001])
    index = fim.RankIndex(offsets, begins)
    assert (index.offsets(np.arange(len(offsets))) == offsets).all()
    assert len(fim.RankIndex(smooth, np.array([0]))) < 100
