"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; its result is written
and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import language, mixing, packing, similar, substrings
from landfall.llm.columns import beside
from landfall.llm.storage import share_package, stored
from landfall.llm.words import WORD

# Clean texts that were not learned from have up to 0.25 breaks per character, random letters 0.48 and more.
MOST_BREAKS = 0.4
SURE = 0.2


def _measured(docs: DataFrame) -> DataFrame:
    """Brings n_chars in line with a changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose text is in no known language; fills in missing labels and mends wrong ones.

    A text without letters has no language, nor has one that breaks into more than ``MOST_BREAKS``
    phrases per character even in the language that fits best. A label gives way to a prediction
    with a score of ``SURE`` or more. Where a document's language has too short a sample to judge
    by, the document stays as it is.
    """
    share_package(spark)
    return beside(docs, ("doc_id", "text", "lang"), _known)


def _known(docs: DataFrame) -> DataFrame:
    model = language.learn(docs, F.lit(True), most_breaks=MOST_BREAKS, sure=SURE)
    if not model:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model, tuple(docs.columns))
    known = model.well_known()
    judged = F.col("lang_pred").isin(known) & (F.col("lang").isNull() | F.col("lang").isin(known))
    long = F.char_length("text") >= language.SHORT
    kept = found.filter((F.col("lang_pred") != language.UNDETERMINED) & ~(judged & (F.col("breaks") > MOST_BREAKS)))
    label = F.when(F.col("lang").isNull() | (judged & long & (F.col("score") >= SURE)), F.col("lang_pred")).otherwise(F.col("lang"))
    return kept.withColumn("lang", label)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group whose 5-word shingles are at least 80 percent alike."""
    share_package(spark)
    return similar.one_of_each(docs, 5, 80)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of 50 or more words that occur elsewhere; drops documents left without words."""
    share_package(spark)
    def cut(own: DataFrame) -> DataFrame:
        return substrings.remove_repeats(own, 50).filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))

    return _measured(beside(docs, ("doc_id", "text"), cut))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their target weights."""
    share_package(spark)
    return _measured(mixing.mixed(docs, F.regexp_count("text", F.lit(WORD))))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of at most 2,048 ids, one row per piece of a document."""
    share_package(spark)
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", without_repeats),
    ("mixing", mixed_to_weights),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
