"""Exact duplicate removal that takes frequent texts out before the shuffle.

A Misra-Gries pass over text digests names every digest that may hold more
than a set share of all rows; there are at most ``1 / share`` of them. Their
groups are counted exactly, and the winners are broadcast, so copies of a very
common text are settled where they are read. All other digests go through an
ordinary shuffle, in groups that the share bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.staging import address, kept_rows, staged, text_of
from lodestar.tables import read_table

FREQUENT_SHARE = 0.001


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row``, the id, ``doc`` (its address), ``digest`` and ``n_chars`` of every row.

    The digest is SHA-256 over the text without spaces, tabs and line breaks
    (``[\\x20\\x09-\\x0D]``); a null text counts as empty.
    """
    text = text_of(text_col)
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"), address(id_col, text_col).alias("doc"),
        F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256)).alias("digest"),
        F.char_length(text).cast("long").alias("n_chars"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """Every row with the row of its group that stays.

    Returns ``id, doc, keep_id, group_size, kept, digest``. The row with the most
    characters stays, then the smallest id (null ids last); of fully repeated
    rows one is kept. An empty table gives an empty result. Extra columns of
    ``docs`` are ignored.
    """
    rows = staged(text_digests(docs, id_col, text_col), "text-digests")

    # freqItems is the Misra-Gries summary: it never misses a digest above the share.
    candidates = (rows.select(F.hex("digest").alias("d")).freqItems(["d"], frequent_share)
                  .select(F.explode("d_freqItems").alias("d"))
                  .select(F.unhex("d").alias("digest")))
    best = F.max(F.struct("n_chars", F.col("id").isNotNull().alias("named"),
                          (-F.col("id")).alias("minus_id"), (-F.col("row")).alias("minus_row")))
    frequent = staged(rows.join(F.broadcast(candidates), "digest")
                      .groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
                      .select("digest", "group_size", (-F.col("best.minus_id")).alias("keep_id"),
                              (-F.col("best.minus_row")).alias("keep_row")), "frequent-texts")

    settled = (rows.join(F.broadcast(frequent), "digest")
               .select("id", "doc", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                       "digest"))
    group = Window.partitionBy("digest")
    ordered = group.orderBy(F.desc("n_chars"), F.asc_nulls_last("id"), "row")
    shuffled = (rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
                .select("id", "doc", F.first("id").over(ordered).alias("keep_id"),
                        F.count("*").over(group).alias("group_size"),
                        (F.row_number().over(ordered) == 1).alias("kept"), "digest"))
    return settled.unionByName(shuffled)


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one of each group.

    Rows may share their id or have none, and columns may have any names.
    """
    return kept_rows(docs, duplicate_groups(docs, id_col, text_col), id_col, text_col)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group, the row that stays and the text digest of every document."""
    groups = duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))
