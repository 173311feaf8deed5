"""Parquet sinks: partitioned writes that replace earlier output, and their read-back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write ``df`` as Parquet in ``key=value`` folders, replacing what ``path`` held.

    The rows are rebalanced on the partition columns first: with adaptive execution a
    large partition value is split over several writers and small ones are coalesced, so
    each folder gets a few right-sized files however many tasks produced the rows.  NULL
    values go to the default partition folder.
    """
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .partitionBy(*by)
        .parquet(path)
    )


def partition_counts(spark: SparkSession, path: str, column: str, dtype: str) -> DataFrame:
    """Rows stored per partition value of a written dataset (NULL for the default folder)."""
    df = spark.read.parquet(path)
    return df.groupBy(F.col(column).cast(dtype).alias(column)).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
