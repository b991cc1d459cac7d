"""Turns of conversations in order, however long a single conversation is."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = 4096


def totals_before(rows: DataFrame, key: str, place: str, order: list[str], totals: dict[str, Column],
                  summed: Callable = F.sum, plus: Callable = Column.__add__) -> DataFrame:
    """Add running totals over the earlier rows of the same ``key``.

    A key is cut into buckets of ``BUCKET`` values of ``place``, the first
    column of the order. Buckets are totalled on their own and start from the
    total of the buckets before them, so a key of any size spreads over tasks.
    Rows without a place come first.
    """
    bucket = F.floor(F.col(place) / BUCKET)
    buckets = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(F.col(key).alias("_key"), bucket.alias("_bucket"))
              .agg(*(summed(value).alias("_" + name) for name, value in totals.items()))
              .select("_key", "_bucket", *(summed("_" + name).over(buckets).alias("_" + name) for name in totals))
              .filter(" OR ".join(f"_{name} IS NOT NULL" for name in totals)))
    own = Window.partitionBy(key, "_own").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_own", bucket).withColumns({name: summed(value).over(own) for name, value in totals.items()})
    return (within.join(starts, (F.col(key) == F.col("_key")) & (F.col("_own") == F.col("_bucket")), "left")
            .withColumns({name: plus(F.coalesce(name, F.lit(0)), F.coalesce("_" + name, F.lit(0))) for name in totals})
            .drop("_own", "_key", "_bucket", *("_" + name for name in totals)))
