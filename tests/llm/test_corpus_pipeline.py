"""The pipeline's stages on rows made up for the tests."""

from __future__ import annotations

import collections
import random

import corpus_pipeline as pipeline
from logpulse.llm import source_mix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_random = random.Random(5)


def _text(n: int) -> str:
    return " ".join("".join(_random.choices("abcdefgh", k=6)) for _ in range(n))


def test_rows_without_or_with_repeated_ids_are_documents(spark):
    texts = [_text(40) for _ in range(6)]
    ids = [None, None, None, 1, 1, 1, 2, 3]
    rows = [(i, texts[k], "xx", "s", 1) for i, k in zip(ids, [0, 1, 1, 2, 2, 3, 4, 5])]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = pipeline.keep_one_of_each(spark, docs, "")
    want = {(None, texts[0]), (None, texts[1]), (1, min(texts[2:4])), (2, texts[4]), (3, texts[5])}
    assert sorted(map(str, want)) == sorted(str((r["doc_id"], r["text"])) for r in kept.collect())
    mixed = pipeline.mix_sources(spark, pipeline.cut_repeated_passages(spark, kept, ""), "").collect()
    drawn = collections.Counter((r["doc_id"], r["text"][:100]) for r in mixed)
    assert set(drawn) == {(i, t[:100]) for i, t in want} and max(drawn.values()) <= 2


def test_mixed_documents_stay_whole(spark):
    rows = [(i, _text(_random.randint(5, 60)), "xx", f"s{i % 3}", 1) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = pipeline.mix_sources(spark, docs, "").collect()
    assert {(r["doc_id"], r["text"]) for r in mixed} <= {r[:2] for r in rows}
    words = collections.Counter()
    for row in mixed:
        words[row["source"]] += len(row["text"].split())
    sizes = docs.select("doc_id", "source", source_mix.word_count(docs["text"]).alias("size"))
    for target in source_mix.source_targets(sizes).collect():
        assert abs(words[target["source"]] - target["target"]) <= 31
