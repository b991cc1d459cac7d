"""From a raw document collection to packed training sequences.

Documents in a learned language stay, one of every group of exact and near
copies stays, personal data is replaced, and the rest is packed. Every stage
is a function of ``(spark, docs, folder)``; its result is stored before the
next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.exact_dedup import deduplicate
from lodestar.llm.languages import UNKNOWN, identify, learn_languages
from lodestar.llm.ngram_join import without_near_copies
from lodestar.llm.packing import packed
from lodestar.llm.personal_data import redact
from lodestar.llm.staging import staged
from lodestar.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without letters."""
    rows = docs.select("text", F.struct("*").alias("row"))
    known = identify(rows, learn_languages(docs)).filter(F.col("lang_pred") != UNKNOWN)
    return known.select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group that is equal but for white space."""
    return deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every class linked by similar word n-grams."""
    return without_near_copies(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of personal data and count the characters anew. A null text keeps its count."""
    count = F.coalesce(F.char_length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)
    return redact(docs).withColumn("n_chars", count)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and cut it into training sequences."""
    return packed(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
