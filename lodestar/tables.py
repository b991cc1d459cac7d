"""Loading the stored tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.session import fresh_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    What follows neither repeats the work nor depends on the executors that did it.
    """
    path = fresh_path(df.sparkSession, "stored", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
