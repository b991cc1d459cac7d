"""Relational operators: selection, projection, joins, grouped counts and order.

Each is a plain function from DataFrames to a DataFrame, so Catalyst sees one
lazy plan: filters and column choices reach the Parquet scan, grouped counts
aggregate partially before the shuffle, and joins pick broadcast, hash or
sort-merge strategies from statistics (with adaptive re-planning at run time).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows above which a derived side is not hinted for broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _names(cols) -> list:
    return [cols] if isinstance(cols, (str, Column)) else list(cols)


def filter_threshold(df: DataFrame, column, threshold) -> DataFrame:
    """Rows whose ``column`` is strictly greater than ``threshold``."""
    return df.filter(_col(column) > F.lit(threshold))


def filter_equals(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Rows equal to every ``column: value`` pair (exact, case-sensitive)."""
    if not conditions:
        return df
    predicate = reduce(lambda a, b: a & b,
                       [F.col(name) == F.lit(value) for name, value in conditions.items()])
    return df.filter(predicate)


def project_columns(df: DataFrame, cols: Sequence) -> DataFrame:
    """Lossless projection: chosen columns of every row, duplicates kept."""
    return df.select(*[_col(c) for c in cols])


def select_distinct(df: DataFrame, predicate: Column | None, cols: Sequence) -> DataFrame:
    """Distinct values of ``cols`` among rows meeting ``predicate``."""
    if predicate is not None:
        df = df.filter(predicate)
    return df.select(*[_col(c) for c in cols]).distinct()


def project_one_per_key(df: DataFrame, key, value, order_by) -> DataFrame:
    """One ``value`` per ``key``: the one from the row first in ``order_by``.

    The choice is deterministic (it does not depend on input order or
    partitioning) and is made by a partial-then-final aggregate, so a heavily
    repeated key never lands in one task whole.
    """
    key_name = key if isinstance(key, str) else None
    value_name = value if isinstance(value, str) else "value"
    picked = F.min(F.struct(_col(order_by).alias("o"), _col(value).alias("v")))
    out = df.groupBy(_col(key)).agg(picked.alias("_pick"))
    key_out = key_name or out.columns[0]
    return out.select(F.col(key_out), F.col("_pick.v").alias(value_name))


def join_natural(left: DataFrame, right: DataFrame, on=None) -> DataFrame:
    """Inner equi-join; ``on`` defaults to the column names both sides share."""
    if on is None:
        on = [c for c in left.columns if c in set(right.columns)]
    return left.join(right, on=on, how="inner")


def _key_condition(left: DataFrame, right: DataFrame, on):
    if isinstance(on, Mapping):
        return reduce(lambda a, b: a & b, [left[lk] == right[rk] for lk, rk in on.items()])
    return on


def join_semi(left: DataFrame, right: DataFrame, on, predicate: Column | None = None) -> DataFrame:
    """Left rows with at least one right row that matches and meets ``predicate``.

    ``on`` is a column name, a list of shared names, or a mapping from left to
    right column names. Right rows shrink to their key before the shuffle.
    """
    if predicate is not None:
        right = right.filter(predicate)
    return left.join(right, on=_key_condition(left, right, on), how="left_semi")


def join_exactly_one(left: DataFrame, right: DataFrame, on: Mapping[str, str] | str) -> DataFrame:
    """Left rows with exactly one matching right row (repeats each count)."""
    mapping = {on: on} if isinstance(on, str) else dict(on)
    counted = (right.groupBy(*[F.col(rk).alias(f"_k{i}") for i, rk in enumerate(mapping.values())])
               .count().filter(F.col("count") == 1))
    cond = reduce(lambda a, b: a & b,
                  [left[lk] == counted[f"_k{i}"] for i, lk in enumerate(mapping.keys())])
    return left.join(counted, on=cond, how="left_semi")


def match_counts(left: DataFrame, right: DataFrame, on: Mapping[str, str] | str,
                 name: str = "n_matches") -> DataFrame:
    """Every left row with the number of matching right rows (0 when none)."""
    mapping = {on: on} if isinstance(on, str) else dict(on)
    counted = (right.groupBy(*[F.col(rk).alias(f"_k{i}") for i, rk in enumerate(mapping.values())])
               .agg(F.count(F.lit(1)).alias(name)))
    cond = reduce(lambda a, b: a & b,
                  [left[lk] == counted[f"_k{i}"] for i, lk in enumerate(mapping.keys())])
    joined = left.join(counted, on=cond, how="left")
    return joined.select(*[left[c] for c in left.columns],
                         F.coalesce(counted[name], F.lit(0)).cast("bigint").alias(name))


def count_by_key(df: DataFrame, keys, name: str = "n") -> DataFrame:
    """Rows per key; partial counts are combined before the shuffle."""
    return df.groupBy(*[_col(k) for k in _names(keys)]).agg(F.count(F.lit(1)).alias(name))


def sort_by_key(df: DataFrame, keys, position: str | None = None,
                num_partitions: int | None = None) -> DataFrame:
    """Order by ``keys`` (strings by UTF-8 bytes); optionally number the rows.

    With ``position`` the rows get a dense 0-based position in that order
    without a single-partition window: rows are range-partitioned and sorted
    within partitions, checkpointed so the layout is fixed, counted per
    partition, and each partition's offset (one number per partition, a
    bounded table) is added to the local row number.
    """
    keys = [_col(k) for k in _names(keys)]
    if position is None:
        return df.orderBy(*keys)
    spark = df.sparkSession
    from lodestar.session import shared_root
    shared_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
              .withColumn("_rid", F.monotonically_increasing_id())
              .persist())
    # Cached first, so writing the checkpoint does not compute the rows again.
    laid_out = staged.checkpoint(eager=True)
    staged.unpersist()
    per_part = (laid_out.groupBy(F.shiftright("_rid", 33).alias("_pid"))
                .agg(F.count(F.lit(1)).alias("_n")).orderBy("_pid").collect())
    offsets, total = [], 0
    for row in per_part:
        offsets.append((row["_pid"], total))
        total += row["_n"]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid long, _offset long")
    numbered = (laid_out.withColumn("_pid", F.shiftright("_rid", 33))
                .join(F.broadcast(offset_df), "_pid")
                .withColumn(position, F.col("_offset") + (F.col("_rid") % F.lit(1 << 33)))
                .drop("_pid", "_rid", "_offset"))
    return numbered.select(position, *[c for c in df.columns])
