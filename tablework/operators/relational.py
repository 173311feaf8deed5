"""Generic relational operators: top-k, per-group top-n, keep-best, exclusion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """At most ``k`` rows in ``order`` (planned as a take-ordered, no full sort)."""
    return df.orderBy(*order).limit(k)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, name: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n in column ``name``.

    ``order`` must be total inside a group for a deterministic answer.  The filter sits
    right after ``row_number`` so Spark plans a group limit before and after the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)


def keep_best(df: DataFrame, keys: Sequence[str], best: Column, name: str) -> DataFrame:
    """One row per key holding the largest ``best`` value (NULL only if all are NULL).

    A grouped ``max`` combines map-side, so a hot key never gathers its rows in one task.
    """
    return df.groupBy(*keys).agg(F.max(best).alias(name))


def exclude_keys(df: DataFrame, col: str, keys: DataFrame, key_col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` equals no value of ``keys[key_col]``.

    An anti join, so a NULL in ``col`` is kept (``NOT IN`` would drop it) and repeated
    keys change nothing.  Adaptive execution broadcasts the keys when their measured size allows.
    """
    k = keys.select(F.col(key_col).alias("_key")).filter(F.col("_key").isNotNull()).distinct()
    return df.join(k, df[col] == F.col("_key"), "left_anti")
