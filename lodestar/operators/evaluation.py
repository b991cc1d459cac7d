"""Scoring summaries: accuracy and confusion counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction",
             by: Sequence[str] = ()) -> DataFrame:
    """``n``, ``n_correct`` and ``accuracy = n_correct / n`` (NULL for no rows)."""
    out = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == F.col(prediction)).alias("n_correct"))
    return out.withColumn("accuracy", F.try_divide(F.col("n_correct"), F.col("n")).cast("double"))


def confusion_matrix(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per ``(label, prediction)`` pair that occurs."""
    return scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))
