"""Corpus operations applied to whole tables: one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import (
    language, lines, mixing, packing, similar, substrings, suffixes, token_counts, token_files, vectors, warc, whitening,
)
from landfall.llm.storage import share_package
from landfall.llm.words import WORD

GAPS = r"[\x20\x09-\x0D]+"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return share_package(spark).read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    docs, pieces = mixing.mix(_table(spark, tables_dir, "documents"), F.regexp_count("text", F.lit(WORD)))
    taken = pieces.groupBy("source_no", "start").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return docs.join(taken, ["source_no", "start"], "left").select(
        "doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).alias("taken"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back."""
    return warc.archive_round_trip(_table(spark, tables_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document under a 32,000-piece unigram vocabulary."""
    vocabulary = token_counts.ranked_vocabulary(_tokenizer("piece_bpe_32k.model"))
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), vocabulary)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.learn(docs, ~held_out)
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents written as compressed files, read back and summed up."""
    ids = token_files.token_round_trip(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best inner products of every hundredth vector against all others."""
    return vectors.search(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents after removal of 35-word sequences that occur elsewhere."""
    left = substrings.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"), 35)
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), GAPS, " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2,048 tokens."""
    pieces = packing.packed(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and the verdict on each document after removal of its host's recurring lines."""
    return lines.judge(_table(spark, tables_dir, "documents")).select("doc_id", *lines.COUNTS, "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return similar.similar_groups(_table(spark, tables_dir, "documents"), 4, 85).select("doc_id", "n_shingles", "component_id")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors projected on their four leading principal components, each of variance one."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")).withColumn(
        "deviation", F.col("deviation").cast("long"))


def without_earlier_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents after removal of 100-byte strings that stand earlier in the corpus."""
    left = suffixes.remove_copies(_table(spark, tables_dir, "documents").select("doc_id", "text"), 100)
    return left.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
