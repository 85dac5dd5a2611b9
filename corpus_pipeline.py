"""Turn raw documents into token ids for training, in five stages.

Low-quality documents go, one document of each group of near duplicates stays,
passages that an earlier document holds are cut, sources are mixed to their
target weights, and the texts become SentencePiece ids.  Each stage's result is
written as Parquet and read again, so a lost executor never costs more than
one stage.

A doc_id names one document: of rows that repeat it, one stays.  Rows without a
doc_id are documents of their own, which count as the latest; only exact copies
among them are one.  The stages tell documents apart by ``row_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.config import run_dir, table_path
from logpulse.llm.jobs import GOOD
from logpulse.llm.near_duplicates import near_duplicate_groups
from logpulse.llm.passages import remove_repeated
from logpulse.llm.pieces import encode_pieces
from logpulse.llm.quality import score_quality
from logpulse.llm.source_mix import mixed_documents

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_row_id(docs: DataFrame) -> DataFrame:
    """Add ``row_id``: the doc_id, or a large number made from the row's content where that is null."""
    if "row_id" in docs.columns:
        return docs
    content = F.xxhash64(*COLUMNS, *(F.isnull(c) for c in COLUMNS))
    made = content.bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    return docs.withColumn("row_id", F.coalesce(F.col("doc_id").cast("long"), made))


def one_per_row_id(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row of each ``row_id``; only the texts of repeated ones are compared."""
    path = run_dir(spark, "repeated-ids")
    docs.groupBy("row_id").count().where("count > 1").select("row_id").write.parquet(path)
    repeated = spark.read.schema("row_id long").parquet(path)
    least = (docs.join(repeated, "row_id", "left_semi").groupBy("row_id").agg(F.min(F.struct(COLUMNS)).alias("row"))
             .select("row.*", "row_id"))
    return docs.join(repeated, "row_id", "left_anti").select(*COLUMNS, "row_id").unionByName(least)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is high enough, learning from the table ``labels``."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    return with_row_id(score_quality(docs.select(COLUMNS), labels).where(F.col("score") >= GOOD).select(COLUMNS))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    docs = one_per_row_id(spark, with_row_id(docs))
    groups = near_duplicate_groups(docs, doc_id="row_id")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_id"))
    return docs.join(first, "row_id", "left_semi").select(*COLUMNS, "row_id")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that an earlier one holds; a text with nothing left goes."""
    by_row = with_row_id(docs).withColumnRenamed("doc_id", "given_id").withColumnRenamed("row_id", "doc_id")
    cut = (remove_repeated(by_row, 13, "text", "lang", "source", "n_chars", "given_id")
           .withColumnRenamed("doc_id", "row_id").withColumnRenamed("given_id", "doc_id"))
    changed = F.col("n_removed") > 0
    return (cut.where("n_removed < n_words OR n_words = 0")
            .withColumn("text", F.when(changed, F.col("kept")).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*COLUMNS, "row_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents drawn so that each source comes near its target share of words."""
    docs = with_row_id(docs).select(*COLUMNS, "row_id")
    return mixed_documents(docs, doc_id="row_id", whole=True).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs.select("doc_id", "source", "lang", "text"), model).select(
        "doc_id", "source", "lang", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
