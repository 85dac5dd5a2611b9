"""Mix sources to target weights, with exact word quotas and a shuffled order.

Each source's quota comes from its weight, up to ``most_repeats`` times its
own size; what a capped source cannot give is shared again among the others.
Whole passes over a source are taken first.  The rest of its quota is a random
subset: documents are dealt into at least ``2**TREE_BITS`` leaves by a hash, the quota
runs down the leaves' totals, and only the leaf where it ends is looked into.
Beyond ``LEAF_ROWS`` documents a leaf there are more leaves, not larger ones.
The one document at the end is cut, so that the quota is met to the word, or
with ``whole`` it is taken or left as a whole, whichever comes nearer.

The drawn blocks (one per document and pass) are dealt to shards of equal size
by a splitting tree.  Its root holds every source's number of blocks; each node
splits them between its two halves by a multivariate hypergeometric draw, as a
full shuffle would, down to one quota per source and shard.  Each source's
blocks, in a random order, then fill its quotas one after the other, and every
shard is shuffled by itself.

Everything is DataFrame expressions.  A null or empty text has size 0 and is
never drawn; a null source is a source of its own and comes last.  An empty
table gives empty results.  The same rows always give the same mix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.config import run_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
TREE_BITS = 10
LEAF_ROWS = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """One row per source: source, source_size, target and quota in words.

    ``sizes`` has source and size.  Sources take the weights in turn, by code
    point.  Together they get ``share`` times all words.  The windows run over
    one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    weighted = (totals
                .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
                .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                   (F.col("place") % len(weights) + 1).cast("int")))
                .withColumn("cap", most_repeats * F.col("source_size"))
                .withColumn("wanted", share * F.sum("source_size").over(everything)))
    # Sources reach their cap in the order of cap / weight.  The level is what
    # one unit of weight gets once all that come before are held at their caps.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    held = order.rowsBetween(Window.unboundedPreceding, -1)
    levels = weighted.withColumn("level", (F.col("wanted") - F.coalesce(F.sum("cap").over(held), F.lit(0.0)))
                                 / (F.sum("weight").over(everything)
                                    - F.coalesce(F.sum("weight").over(held), F.lit(0.0))))
    free = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"),
                        F.struct(F.col("cap") / F.col("weight"), F.col("place"), F.col("level"))))
    target = F.least("cap", F.coalesce(F.col("free.level") * F.col("weight"), F.col("cap")))
    return (levels.withColumn("free", free.over(everything))
            .select("source", "source_size", target.alias("target"))
            .withColumn("quota", F.round("target").cast("long")))


def leaf_bits(rows: int) -> int:
    """Bits of the hash that tell leaves apart, for a table of that many rows."""
    return max(TREE_BITS, (rows // LEAF_ROWS).bit_length())


def _running_start(df: DataFrame, keys: list[str], order: Column, amount: str, bits: int) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the rows of the same keys that come earlier.

    ``order`` is a random 64-bit number.  Leaves of equal top bits are summed
    first, so each window sees one leaf, or one row per leaf.
    """
    placed = df.withColumn("_order", order).withColumn("_leaf", F.shiftrightunsigned("_order", 64 - bits))
    leaves = placed.groupBy(*keys, "_leaf").agg(F.sum(amount).alias("_leaf_sum"))
    leaves = leaves.withColumn("_leaf_start", F.sum("_leaf_sum").over(
        Window.partitionBy(*keys).orderBy("_leaf").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_leaf_sum"))
    same = F.lit(True)
    for key in [*keys, "_leaf"]:
        same = same & F.col(f"p.{key}").eqNullSafe(F.col(f"l.{key}"))
    inside = Window.partitionBy(*(F.col(k) for k in [*keys, "_leaf"])).orderBy("_order", "doc_id").rowsBetween(
        Window.unboundedPreceding, 0)
    return (placed.alias("p").join(leaves.alias("l"), same)
            .select("p.*", "l._leaf_start")
            .withColumn("before", F.col("_leaf_start") + F.sum(amount).over(inside) - F.col(amount))
            .drop("_order", "_leaf", "_leaf_start"))


def draw_plan(sizes: DataFrame, targets: DataFrame, seed: int = 17, whole: bool = False,
              bits: int = TREE_BITS) -> DataFrame:
    """Words taken from each document: doc_id, source, size, source_size, target, taken."""
    drawn = _running_start(sizes, ["source"], F.xxhash64("doc_id", F.lit(seed)), "size", bits)
    rest = F.col("quota") % F.greatest("source_size", F.lit(1))
    passes = F.floor(F.col("quota") / F.greatest("source_size", F.lit(1)))
    part = F.greatest(F.lit(0), F.least("size", rest - F.col("before")))
    if whole:
        part = F.when(part >= F.col("size") - part, F.col("size")).otherwise(0)
    return (drawn.alias("d").join(targets.alias("t"),
                                  F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("doc_id", "d.source", "size", "source_size", "target",
                    (passes * F.col("size") + part).cast("long").alias("taken")))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def hypergeometric(luck: Column, drawn: Column, marked: Column, others: Column) -> Column:
    """How many of ``drawn`` items are marked, if they come from ``marked`` and ``others``.

    ``luck`` is a uniform number from 0 to 1, which the distribution's inverse
    turns into a count.  Counts over 12 standard deviations from the mean, and
    20 more, have no chance that a double could hold beside the rest.
    """
    everything = F.greatest(marked + others, F.lit(1))
    mean = drawn * (marked / everything)
    spread = F.sqrt(mean * (others / everything) * ((everything - drawn) / F.greatest(everything - 1, F.lit(1))))
    reach = F.ceil(12 * spread) + 20
    fewest, most = F.greatest(F.lit(0), drawn - others), F.least(drawn, marked)
    counts = F.sequence(F.greatest(fewest, F.floor(mean) - reach).cast("long"),
                        F.least(most, F.floor(mean) + reach).cast("long"))

    def following(chance: Column, n: Column) -> Column:
        return chance * ((marked - n) / (n + 1)) * ((drawn - n) / F.greatest(others - drawn + n + 1, F.lit(1)))

    def pick(counts: Column) -> Column:
        start = F.struct(F.lit(1.0).alias("chance"), F.lit(0.0).alias("sum"))
        total = F.aggregate(counts, start, lambda s, n: F.struct(
            following(s["chance"], n).alias("chance"), (s["sum"] + s["chance"]).alias("sum")), lambda s: s["sum"])
        return _let(luck * total, lambda goal: F.aggregate(
            counts, F.struct(F.lit(1.0).alias("chance"), F.lit(0.0).alias("sum"), counts[0].alias("found")),
            lambda s, n: F.struct(following(s["chance"], n).alias("chance"), (s["sum"] + s["chance"]).alias("sum"),
                                  F.when(s["sum"] <= goal, n).otherwise(s["found"]).alias("found")),
            lambda s: s["found"]))

    return _let(counts, pick)


def split_quotas(totals: DataFrame, shards: int, seed: int) -> DataFrame:
    """Blocks of each source for each shard: source, shard, quota and start.

    ``totals`` has source and blocks.  Shards differ by one block at most.
    ``start`` counts the source's blocks in earlier shards.  A node of the tree
    holds one number per source; lower levels are spread over the tasks.
    """
    def bound(shard: Column) -> Column:
        return F.floor(shard * F.col("total") / shards).cast("long")

    def halves(low: Column, middle: Column, high: Column) -> Column:
        def draw(state: Column, blocks: Column) -> Column:
            luck = F.shiftrightunsigned(F.xxhash64(low, high, F.size(state["drawn"]), F.lit(seed)), 11) / float(1 << 53)
            return _let(hypergeometric(luck, state["room"], blocks, state["rest"] - blocks), lambda n: F.struct(
                (state["room"] - n).alias("room"), (state["rest"] - blocks).alias("rest"),
                F.concat(state["drawn"], F.array(n)).alias("drawn")))

        start = F.struct((bound(middle) - bound(low)).alias("room"), (bound(high) - bound(low)).alias("rest"),
                         F.array().cast("array<bigint>").alias("drawn"))
        return _let(F.aggregate("blocks", start, draw, lambda s: s["drawn"]), lambda left: F.array(
            F.struct(low.alias("low"), middle.alias("high"), left.alias("blocks")),
            F.struct(middle.alias("low"), high.alias("high"),
                     F.zip_with("blocks", left, lambda both, one: both - one).alias("blocks"))))

    ordered = F.sort_array(F.collect_list(F.struct("source", "blocks")))
    nodes = (totals.agg(ordered.alias("all"), F.sum("blocks").alias("total")).where("total > 0")
             .select("total", F.col("all.source").alias("sources"), F.struct(
                 F.lit(0).cast("long").alias("low"), F.lit(shards).cast("long").alias("high"),
                 F.col("all.blocks").alias("blocks")).alias("node")))
    for level in range((shards - 1).bit_length()):
        if level % 8 == 7:
            nodes = nodes.repartition("node.low")
        nodes = nodes.select("total", "sources", "node.*")
        low, high = F.col("low"), F.col("high")
        children = F.when(high - low == 1, F.array(F.struct("low", "high", "blocks"))).otherwise(
            halves(low, F.floor((low + high) / 2), high))
        nodes = nodes.select("total", "sources", F.explode(children).alias("node"))
    quotas = nodes.select(F.col("node.low").alias("shard"),
                          F.explode(F.arrays_zip(F.col("sources").alias("source"), F.col("node.blocks").alias("quota"))).alias("own"))
    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    return (quotas.select(F.col("shard").cast("int").alias("shard"), "own.source", "own.quota")
            .withColumn("start", F.sum("quota").over(earlier) - F.col("quota")))


def shuffled_blocks(plan: DataFrame, shards: int, seed: int = 18, bits: int = TREE_BITS) -> DataFrame:
    """One row per drawn block: doc_id, repeat, words, shard and place.

    ``words`` says how many of the document's first words the block holds.  A
    shard's blocks are in random order when sorted by ``place``.
    """
    size = F.greatest("size", F.lit(1))
    drawn = plan.where("taken > 0").withColumn("blocks", F.ceil(F.col("taken") / size))
    totals = drawn.groupBy("source").agg(F.sum("blocks").alias("blocks"))
    blocks = (drawn.select("doc_id", "source", "size", "taken",
                           F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))).alias("repeat"))
              .withColumn("words", F.least(F.col("size"), F.col("taken") - F.col("repeat") * F.col("size")))
              .withColumn("one", F.lit(1).cast("long")))
    placed = _running_start(blocks, ["source"], F.xxhash64("doc_id", "repeat", F.lit(seed)), "one", bits)
    # Cells as wide as a source's mean quota: a block meets the few quotas that reach into its cell.
    widths = totals.select("source", F.ceil(F.col("blocks") / shards).alias("width"))
    quotas = split_quotas(totals, shards, seed).where("quota > 0").alias("q").join(
        widths.alias("w"), F.col("q.source").eqNullSafe(F.col("w.source"))).select("q.*", "width")
    end = F.col("start") + F.col("quota")
    cells = quotas.select("source", "shard", "start", end.alias("end"), F.explode(F.sequence(
        F.floor(F.col("start") / F.col("width")), F.floor((end - 1) / F.col("width")))).alias("cell"))
    celled = placed.alias("p").join(widths.alias("w"), F.col("p.source").eqNullSafe(F.col("w.source"))).select(
        "p.*", F.floor(F.col("before") / F.col("width")).alias("cell"))
    inside = (F.col("b.source").eqNullSafe(F.col("c.source")) & (F.col("b.cell") == F.col("c.cell"))
              & (F.col("before") >= F.col("start")) & (F.col("before") < F.col("end")))
    return celled.alias("b").join(cells.alias("c"), inside).select(
        "doc_id", "repeat", "words", "shard", F.xxhash64("doc_id", "repeat", F.lit(seed + 1)).alias("place"))


def mixed_documents(df: DataFrame, seed: int = 17, doc_id: str = "doc_id",
                    whole: bool = False) -> DataFrame:
    """The drawn documents themselves, repeated as often as drawn, in shuffled order.

    ``df`` has source, text and a column ``doc_id`` that differs in every row and
    is never null.  A document that was drawn in part
    keeps its first words, joined by one space; with ``whole`` there is none.
    """
    sizes = df.select(F.col(doc_id).alias("doc_id"), "source", word_count(F.col("text")).alias("size"))
    shards = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = mix(sizes, shards, seed, whole).select(F.col("doc_id").alias(doc_id), "size", F.explode("blocks").alias("block"))
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1),
                                F.col("block.words").cast("int")), " ")
    text = F.when(F.col("block.words") < F.col("size"), part).otherwise(F.col("text")).alias("text")
    return (df.join(blocks, doc_id).repartition("block.shard").sortWithinPartitions("block.shard", "block.place")
            .select(*(text if c == "text" else F.col(c) for c in df.columns)))


def mix(sizes: DataFrame, shards: int = 16, seed: int = 17, whole: bool = False) -> DataFrame:
    """Draw the mix and place it: one row per document of ``sizes`` (doc_id, source, size).

    Adds source_size, target, taken, and ``blocks``: repeat, words, shard and
    place of each block drawn from the document.
    """
    path = run_dir(sizes.sparkSession, "mix-sizes")
    sizes.write.parquet(path)  # a few bytes per document; the texts are read once
    sizes = sizes.sparkSession.read.parquet(path)
    bits = leaf_bits(sizes.count())
    path = run_dir(sizes.sparkSession, "mix-plan")
    draw_plan(sizes, source_targets(sizes), seed, whole, bits).write.parquet(path)
    plan = sizes.sparkSession.read.parquet(path)
    blocks = (shuffled_blocks(plan, shards, seed + 1, bits).groupBy("doc_id")
              .agg(F.sort_array(F.collect_list(F.struct("repeat", "words", "shard", "place"))).alias("blocks")))
    return plan.join(blocks, "doc_id", "left")
