"""Small helpers shared by the text operations."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.session import fresh_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that
    did it.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str) -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def sampled(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, picked by a hash of the id so that reruns agree."""
    return df.orderBy(F.xxhash64(id_col), id_col).limit(rows)


def held_out(id_col: str = "doc_id") -> Column:
    """Rows that no model may learn from: a fixed quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a task holds few texts and results at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def address(id_col: str, text_col: str) -> Column:
    """A hash that, with the id, tells rows apart that share their id or have none."""
    return F.xxhash64(id_col, text_col)


def kept_rows(docs: DataFrame, decisions: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` that ``decisions`` (``id, doc, kept`` per row) keep, with all columns.

    ``doc`` is the row's ``address``. Of rows equal in id and text at most one stays.
    """
    by_row = decisions.groupBy("id", "doc").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    special = staged(by_row.filter("NOT kept OR rows > 1").select(F.col("id").alias("_id"), F.col("doc").alias("_doc"),
                                                                 F.col("kept").alias("_kept")), "row-decisions")
    same = (address(id_col, text_col) == F.col("_doc")) & F.col(id_col).eqNullSafe(F.col("_id"))
    rest, repeated = docs.join(special, same, "left_anti"), special.filter("_kept")
    if repeated.isEmpty():
        return rest
    return rest.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates([id_col, text_col]))
