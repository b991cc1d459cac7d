"""Label statistics over categorical records, and the entropy split search.

Records are rows with ``label STRING`` and ``attributes ARRAY<STRING>``, and
optionally a ``weight`` (a row counting several times). Every statistic is a
grouped sum of weights, computed as a partial aggregate before any shuffle;
rows are never collected per group.

Entropies and gains come from integer counts through ``f(x) = x*log2(x)``:
for label counts ``s`` with total ``N`` the entropy is ``(f(N) - sum f(s))/N``,
and the gain of a test with left counts ``c`` inside node counts ``t`` is
``(f(n) - f(nL) - f(nR) + sum f(c) + sum [f(t - c) - f(t)]) / n``, where the
last sum only needs labels present on the left (the term is 0 otherwise).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Gains equal to this many decimal places count as ties.
TIE_PLACES = 12


def xlog2x(c) -> Column:
    """``x * log2(x)`` with ``f(0) = 0`` (Spark's ``log2(0)`` is NULL)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x > 0, x * F.log2(x)).otherwise(F.lit(0.0))


def _weight(records: DataFrame) -> Column:
    return F.col("weight") if "weight" in records.columns else F.lit(1).cast("bigint")


def label_counts(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Weighted rows per ``(by..., label)`` as column ``n``."""
    return records.groupBy(*by, "label").agg(F.sum(_weight(records)).alias("n"))


def class_distribution(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count and share of each label within each group."""
    counts = label_counts(records, by)
    total = F.sum("n").over(Window.partitionBy(*by)) if by else F.sum("n").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n") / total)


def label_entropy(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Shannon entropy of the label in bits per group, with the group size."""
    counts = label_counts(records, by)
    out = counts.groupBy(*by).agg(F.sum("n").alias("n"), F.sum(xlog2x("n")).alias("_fs"))
    entropy = (xlog2x("n") - F.col("_fs")) / F.col("n") + F.lit(0.0)
    return out.select(*by, "n", F.greatest(entropy, F.lit(0.0)).alias("entropy"))


def majority_label(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Most frequent label per group (ties to the lowest label by bytes)."""
    counts = label_counts(records, by)
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("label")))
    out = counts.groupBy(*by).agg(F.sum("n").alias("n"), best.alias("_b"))
    return out.select(*by, "n", F.col("_b.label").alias("label"), (-F.col("_b.neg")).alias("n_label"))


def attribute_domains(records: DataFrame) -> DataFrame:
    """Each ``(attr, val)`` present, attr 0-based, with its weighted row count."""
    exploded = records.select(_weight(records).alias("_w"),
                              F.posexplode("attributes").alias("attr", "val"))
    return exploded.groupBy("attr", "val").agg(F.sum("_w").alias("n"))


def group_purity(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: size, one label only, identical attribute arrays only."""
    return records.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        (F.min("label") == F.max("label")).alias("single_label"),
        (F.min("attributes") == F.max("attributes")).alias("same_attributes"))


def value_label_counts(records: DataFrame, by: Sequence[str] = (), allowed: str | None = None) -> DataFrame:
    """Weighted counts per ``(by..., attr, val, label)``.

    With ``allowed`` (an ``ARRAY<INT>`` column of attribute indices) only those
    attributes are tested for the row.
    """
    w = _weight(records)
    if allowed is None:
        tests = F.posexplode("attributes").alias("attr", "val")
        exploded = records.select(*by, "label", w.alias("_w"), tests)
    else:
        pairs = F.transform(F.col(allowed), lambda a: F.struct(
            a.alias("attr"), F.get("attributes", a).alias("val")))
        exploded = (records.select(*by, "label", w.alias("_w"), F.explode(pairs).alias("_t"))
                    .select(*by, "label", "_w", "_t.attr", "_t.val"))
    return exploded.groupBy(*by, "attr", "val", "label").agg(F.sum("_w").alias("c"))


def gains_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Information gain of every ``attr == val`` test from :func:`value_label_counts`."""
    per_label = Window.partitionBy(*by, "attr", "label")
    per_attr = Window.partitionBy(*by, "attr")
    c = (counts.withColumn("t", F.sum("c").over(per_label))
         .withColumn("_node_n", F.sum("c").over(per_attr)))
    per_test = c.groupBy(*by, "attr", "val").agg(
        F.first("_node_n").alias("_n"),
        F.sum("c").alias("_nl"),
        F.sum(xlog2x("c")).alias("_fc"),
        F.sum(xlog2x(F.col("t") - F.col("c")) - xlog2x("t")).alias("_dr"))
    n, nl = F.col("_n"), F.col("_nl")
    gain = (xlog2x(n) - xlog2x(nl) - xlog2x(n - nl) + F.col("_fc") + F.col("_dr")) / n
    return per_test.select(*by, F.col("attr").cast("int").alias("attr"), "val",
                           F.greatest(gain + F.lit(0.0), F.lit(0.0)).alias("gain"))


def split_gains(records: DataFrame, by: Sequence[str] = (), allowed: str | None = None) -> DataFrame:
    """Gain of every ``attribute i == v`` test within each group."""
    return gains_from_counts(value_label_counts(records, by, allowed), by)


def best_from_gains(gains: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The best positive test per group: ties at 12 places to lowest attr, then val."""
    rounded = F.round("gain", TIE_PLACES)
    best = F.min(F.struct((-rounded).alias("neg"), F.col("attr"), F.col("val"), F.col("gain")))
    out = gains.filter(rounded > 0).groupBy(*by).agg(best.alias("_b"))
    return out.select(*by, F.col("_b.attr").alias("attr"), F.col("_b.val").alias("val"),
                      F.col("_b.gain").alias("gain"))


def best_split(records: DataFrame, by: Sequence[str] = (), allowed: str | None = None) -> DataFrame:
    """The test with the greatest positive gain per group (no row when none)."""
    return best_from_gains(split_gains(records, by, allowed), by)


def split_side(attr, val) -> Column:
    """``'L'`` when the row's attribute ``attr`` equals ``val``, else ``'R'``."""
    a = F.lit(attr) if not isinstance(attr, Column) else attr
    v = F.lit(val) if not isinstance(val, Column) else val
    return F.when(F.get("attributes", a) == v, F.lit("L")).otherwise(F.lit("R"))


def split_rows(records: DataFrame, attr: int, val: str) -> DataFrame:
    """Records with a ``side`` column for the test ``attributes[attr] == val``."""
    return records.withColumn("side", split_side(attr, val))
