"""Approximate aggregates for full-table summaries.

They run as ordinary partial/final aggregates, so a key holding a large share
of the rows is summarised on every map task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, keys: Sequence[str], value: str,
                       rsd: float = 0.01, name: str = "approx_distinct") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per key group."""
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias(name))


def approx_quantiles_by(df: DataFrame, keys: Sequence[str], value: str,
                        quantiles: Sequence[float], names: Sequence[str],
                        accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantile estimates per group, with exact group sizes.

    Each estimate is a value from the input whose rank is within ``n /
    accuracy`` of the requested rank.
    """
    est = F.percentile_approx(value, list(quantiles), accuracy)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), est.alias("_q"))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, support: float,
                  name: str = "approx_n") -> DataFrame:
    """Keys holding at least ``support`` of all rows, with their counts.

    Counting runs as a partial aggregate (one small hash table per task) and
    the threshold comes from the total of those counts, so the rows are read
    once and only per-key partial counts are shuffled.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c")).persist()
    total = counts.agg(F.sum("_c")).first()[0] or 0
    return (counts.filter(F.col("_c") >= F.lit(support * total))
            .select(key, F.col("_c").cast("double").alias(name)))
