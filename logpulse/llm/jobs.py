"""Jobs over the text and vector tables: ``(spark, tables_dir) -> DataFrame``.

Each applies one operator of this package to a whole table and derives the
digests by which its result can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.config import run_dir, table_path
from logpulse.llm import (
    fill_in_middle, fingerprints, language_model, languages, near_duplicates, passages, pieces, quality, set_sketch,
    source_mix, token_files, vector_search)

END_ID = 1


def _read(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A fixed random fold of each document."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best other vectors for each one whose id is divisible by 20."""
    vectors = _read(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return vector_search.top_k(vectors, F.col("vec_id") % 20 == 0)


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into SentencePiece ids and decode them again."""
    model = _tokenizer("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(_read(spark, tables_dir, "documents", "doc_id", "text"), model)
    decoded = pieces.decode_pieces(encoded.select("doc_id", "ids"), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to files and read them back."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(_read(spark, tables_dir, "documents", "doc_id", "text"),
                                  _tokenizer("word_bpe_49k.json"), path, END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a mix of all sources: words taken from each document, and its first shard."""
    sizes = _read(spark, tables_dir, "documents", "doc_id", "source", "text").select(
        "doc_id", "source", source_mix.word_count(F.col("text")).alias("size"))
    return source_mix.mix(sizes)


def order_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, an edited form of it and the next document."""
    return fingerprints.compare_with_next(_read(spark, tables_dir, "documents", "doc_id", "text"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every passage of 13 words or more that an earlier document holds."""
    kept = passages.remove_repeated(_read(spark, tables_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents by links of at least 75 % common five-word shingles."""
    return near_duplicates.near_duplicate_groups(_read(spark, tables_dir, "documents", "doc_id", "text"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of nine tenths of them."""
    held_out = _fold(10) == 0
    scores = language_model.score_texts(_read(spark, tables_dir, "documents", "doc_id", "text"), ~held_out)
    return scores.withColumn("held_out", held_out)


GOOD = 0.3  # documents scored at least this are kept


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality, learning from four fifths of the labels."""
    held_out = _fold(5) == 0
    labels = _read(spark, tables_dir, "labels", "doc_id", "quality").where(~held_out)
    scores = quality.score_quality(_read(spark, tables_dir, "documents", "doc_id", "text"),
                                   labels.select("doc_id", F.col("quality").alias("label")))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of them."""
    held_out = _fold(4) == 2
    documents = _read(spark, tables_dir, "documents", "doc_id", "text", "lang")
    return (languages.tag_languages(documents.select("doc_id", "text"), documents.where(~held_out))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def middles_to_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorder every document for training to fill in its middle, and rebuild the text."""
    made = fill_in_middle.fill_in_middle(_read(spark, tables_dir, "documents", "doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored().cast("binary"), 256).alias("restored_sha256"))


def sketched_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents by links of at least 85 % common five-word shingles; the first of each group is kept."""
    groups = set_sketch.sketch_groups(_read(spark, tables_dir, "documents", "doc_id", "text"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
