"""Several differently shaped inputs mapped onto one ``(source, key, value)`` table."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame


def scan_multi_input(sources: Iterable[tuple[str, DataFrame, Column, Column]]) -> DataFrame:
    """One row per input row: the source's name, its key and its value as text.

    Each source is ``(name, frame, key, value)``; rows are kept as they are,
    repeats included (a union of all inputs, no shuffle).
    """
    from pyspark.sql import functions as F
    frames = [df.select(F.lit(name).alias("source"), key.cast("string").alias("key"),
                        value.cast("string").alias("value"))
              for name, df, key, value in sources]
    return reduce(lambda a, b: a.unionByName(b), frames)
