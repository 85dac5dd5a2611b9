"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.config import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The least reachable node of every node in ``links`` (a, b): node, component.

    Alternates the large-star and small-star steps of MapReduce component
    search until the links no longer change.  Minima are aggregated before they
    are joined back, so a node with very many links does not weigh on one task.
    Each round is written to the shared checkpoint folder, which cuts lineage.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")

    def kept(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    def star(edges: DataFrame, large: bool) -> DataFrame:
        # v's neighbours (large: all; small: the lesser ones) go to the least of them and v.
        around = edges.select(F.col("a").alias("v"), F.col("b").alias("u"))
        if large:
            around = around.unionByName(edges.select(F.col("b").alias("v"), F.col("a").alias("u")))
        least = around.groupBy("v").agg(F.least(F.min("u"), F.first("v")).alias("m"))
        joined = around.join(least, "v")
        moved = joined.where("u > v") if large else joined
        moved = moved.select(F.col("u").alias("a"), F.col("m").alias("b"))
        if not large:
            moved = moved.unionByName(least.select(F.col("v").alias("a"), F.col("m").alias("b")))
        return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = kept(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = state(edges)
    while before[0]:
        edges = kept(star(star(edges, large=True), large=False))
        after = state(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
