"""Key-tab-value text output, the relational jobs' file format.

Each line is the key, a tab, then the value (an empty value still leaves the
tab). Lines are globally ordered by the key's UTF-8 bytes: the sort range-
partitions the rows and each task writes one part file, so reading the part
files in name order gives the lines in order. No header, quoting or escaping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_value_line(key, value=None) -> Column:
    value_text = F.lit("") if value is None else F.coalesce(_col(value).cast("string"), F.lit(""))
    return F.concat(_col(key).cast("string"), F.lit("\t"), value_text)


def sink_key_value(df: DataFrame, path: str, key, value=None, order_by=None) -> None:
    """Write ``key<TAB>value`` lines ordered by ``order_by`` (default the key).

    The folder is replaced on every run.
    """
    order = [_col(c) for c in (order_by if isinstance(order_by, (list, tuple)) else
                               [order_by if order_by is not None else key])]
    lines = df.orderBy(*order).select(key_value_line(key, value).alias("value"))
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)


def read_key_value(spark: SparkSession, path: str) -> DataFrame:
    """Lines written by :func:`sink_key_value`, as ``line``, ``key`` and ``value``."""
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    return lines.select("line",
                        F.regexp_extract("line", r"^([^\t]*)\t", 1).alias("key"),
                        F.regexp_extract("line", r"(?s)^[^\t]*\t(.*)\z", 1).alias("value"))
