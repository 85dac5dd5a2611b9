"""The splitting tree against exact chances and exact counts."""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import functions as F

from logpulse.llm import source_mix


def _inverse(luck: float, drawn: int, marked: int, others: int) -> int:
    below = 0
    for n in range(max(0, drawn - others), min(drawn, marked) + 1):
        below += math.comb(marked, n) * math.comb(others, drawn - n)
        if below > luck * math.comb(marked + others, drawn):
            return n


def test_hypergeometric_draws_equal_exact_chances(spark):
    cases = [((u + 0.5) / 37, *c) for u in range(37) for c in [
        (0, 5, 5), (5, 0, 5), (5, 5, 0), (0, 0, 0), (1, 1, 1), (7, 3, 5), (40, 60, 30), (300, 500, 700), (10, 900, 3), (990, 4, 996)]]
    rows = spark.createDataFrame(cases, "u double, drawn long, marked long, others long")
    got = rows.select("*", source_mix.hypergeometric(*map(F.col, rows.columns)).alias("n")).collect()
    assert len(got) == len(cases)
    for row in got:
        assert row["n"] == _inverse(*row[:4]), row


@pytest.mark.parametrize("shards", [1, 2, 7, 300])
def test_quotas_add_up_for_sources_and_shards(spark, shards):
    blocks = {None: 3, "a": 1000, "b": 400, "c": 1, "d": 96}
    totals = spark.createDataFrame(list(blocks.items()), "source string, blocks long")
    rows = source_mix.split_quotas(totals, shards, 3).collect()
    by_source, by_shard = collections.Counter(), collections.Counter()
    for row in sorted(rows, key=lambda r: r["shard"]):
        assert row["quota"] >= 0 and row["start"] == by_source[row["source"]]
        by_source[row["source"]] += row["quota"]
        by_shard[row["shard"]] += row["quota"]
    assert by_source == blocks and set(by_shard) == set(range(shards))
    assert max(by_shard.values()) - min(by_shard.values()) <= 1
    assert rows and source_mix.split_quotas(totals.limit(0), shards, 3).count() == 0


def test_each_block_has_one_shard_of_equal_size(spark):
    # One source holds most documents; some are null.
    sizes = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "hot").when(
        F.col("id") % 10 < 9, "b").alias("source"), (F.col("id") % 5).alias("size"))
    rows = source_mix.mix(sizes, shards=11).collect()
    assert len(rows) == 3000
    shards = collections.Counter(b["shard"] for r in rows for b in r["blocks"] or [])
    want = sum(-(-r["taken"] // r["size"]) for r in rows if r["taken"])
    assert sum(shards.values()) == want and max(shards.values()) - min(shards.values()) <= 1
    assert all(sum(b["words"] for b in r["blocks"] or []) == r["taken"] for r in rows)


def test_large_tables_have_more_leaves():
    assert source_mix.leaf_bits(0) == source_mix.leaf_bits(10**7) == source_mix.TREE_BITS
    assert 10**11 / 2 ** source_mix.leaf_bits(10**11) <= source_mix.LEAF_ROWS
