"""Removal of lines that many documents share, such as menus and licence notes.

Lines are compared by a key: the line without white space at its ends, with
A-Z in lower case. Hashes of the keys are dealt to tasks by range and sorted by
document and place, so each task streams the first occurrence of a line in
every document and counts documents without holding them. What comes back for
a document is not text but a run-length compressed bitmap of the lines to keep.

The few lines that take a large share of all rows never meet in one task: a
Misra-Gries pass names them, their documents are counted by partial sums, and
the result is broadcast. Everything here is built-in Spark functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.staging import staged, text_of
from lodestar.tables import read_table

MIN_DOCUMENTS = 10
FREQUENT_SHARE = 0.0001  # at most 10,000 lines are broadcast
WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_keys(text: Column) -> Column:
    """The key of every line of a text, in order."""
    lower = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.transform(F.split(lower, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))


def _addressed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All columns as ``row``, the text, and an address that also tells rows with equal or no ids apart."""
    return docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       F.xxhash64(id_col, text_col).alias("doc"), text_of(text_col).alias("text"))


def line_occurrences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``a, b, id, doc, place`` of every line that is not blank; ``a, b`` are a 128-bit hash of its key."""
    return (_addressed(docs, id_col, text_col)
            .select("id", "doc", F.posexplode(line_keys(F.col("text"))).alias("place", "key"))
            .filter("key <> ''")
            .select(F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"), "id", "doc", "place"))


def repeated_lines(occurrences: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False,
                   frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """``id, doc, place`` of the lines to drop: those found in at least ``min_documents`` documents.

    ``occurrences`` is a stored result of ``line_occurrences``. With
    ``keep_first`` a line's first occurrence, by id and place, stays.
    """
    first = F.struct("id", "doc", "place")
    # freqItems is the Misra-Gries summary: it never misses a hash above the share.
    candidates = occurrences.freqItems(["a"], frequent_share).select(F.explode("a_freqItems").alias("a"))
    frequent = staged(occurrences.join(F.broadcast(candidates), "a")
                      .groupBy("a", "b", "id", "doc").agg(F.min("place").alias("place"))
                      .groupBy("a", "b").agg(F.count("*").alias("documents"), F.min(first).alias("first")),
                      "frequent-lines")
    settled = (occurrences.join(F.broadcast(frequent), ["a", "b"])
               .select("id", "doc", "place", "documents", (first == F.col("first")).alias("is_first")))

    line = Window.partitionBy("a", "b")
    ordered = line.orderBy("id", "doc", "place")
    new_document = F.coalesce(F.lag("doc").over(ordered) != F.col("doc"), F.lit(True)).cast("int")
    streamed = (occurrences.join(F.broadcast(frequent.select("a", "b")), ["a", "b"], "left_anti")
                .repartitionByRange("a", "b")
                .select("*", new_document.alias("new"), (F.row_number().over(ordered) == 1).alias("is_first"))
                .select("id", "doc", "place", F.sum("new").over(line).alias("documents"), "is_first"))
    repeated = settled.unionByName(streamed).filter(F.col("documents") >= min_documents)
    return repeated.filter(~F.col("is_first") | F.lit(not keep_first)).select("id", "doc", "place")


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """``id, doc, n_dropped, keep``: one compressed bitmap for every document that loses lines.

    ``keep`` lists the runs of kept lines as ``start, length``; the last run has
    no length and goes to the end of the document.
    """
    places = F.sort_array(F.collect_set("place"))
    runs = F.transform(F.arrays_zip(F.concat(F.array(F.lit(-1)), "places").alias("before"), F.col("places").alias("next")),
                       lambda gap: F.struct((gap["before"] + 1).alias("start"),
                                            (gap["next"] - gap["before"] - 1).alias("length")))
    return (dropped.groupBy("id", "doc").agg(places.alias("places"))
            .select("id", "doc", F.size("places").cast("long").alias("n_dropped"),
                    F.filter(runs, lambda run: run["length"].isNull() | (run["length"] > 0)).alias("keep")))


def _thinned(docs: DataFrame, id_col: str, text_col: str, **options) -> DataFrame:
    """``row, n_lines, n_dropped, kept`` for every row of ``docs``."""
    occurrences = staged(line_occurrences(docs, id_col, text_col), "lines")
    bitmaps = keep_bitmaps(repeated_lines(occurrences, **options)).withColumnsRenamed({"id": "_id", "doc": "_doc"})
    lines = F.split("text", "\n")
    kept = F.flatten(F.transform("keep", lambda run: F.slice(
        F.col("lines"), run["start"] + 1, F.coalesce(run["length"], F.size("lines")))))
    return (_addressed(docs, id_col, text_col)
            .join(bitmaps, (F.col("doc") == F.col("_doc")) & F.col("id").eqNullSafe(F.col("_id")), "left")
            .withColumn("lines", lines)
            .select("row", F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("kept")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_documents: int = MIN_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """``docs`` with the lines removed that at least ``min_documents`` documents share.

    Every row stays, with all its columns; a text may end up empty, and a null
    text becomes empty. Blank lines are never removed. Rows equal in id and
    text count as one document and are thinned alike, rows that share only the
    id (or have none) count on their own. An empty table gives an empty result.
    """
    thinned = _thinned(docs, id_col, text_col, min_documents=min_documents, keep_first=keep_first)
    return thinned.select(*(F.col("kept").alias(c) if c == text_col else F.col("row").getField(c).alias(c)
                            for c in docs.columns))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document has and loses, and the checksum of what is left."""
    thinned = _thinned(read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id", "text")
    return thinned.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
