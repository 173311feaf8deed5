"""Keyed tables that are replaced bucket by bucket and never half written.

A table is a folder with ``data`` and ``log``.  A change writes the new rows of the buckets it
touches into a version folder of its own; then one small file in the log says which version
each bucket now has.  Readers follow the latest entry, so a job that is stopped at any
moment leaves the table as it was before the change or as it is after it.  One writer at a
time is expected.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "step bigint, versions map<int, string>"


def bucket_of(keys: Sequence[str], buckets: int) -> F.Column:
    """Stable bucket number of a key, used to rewrite only the touched part of a table."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _latest(spark: SparkSession, target: str) -> tuple[int, dict[int, str]]:
    """The last step of a table and the version of each of its buckets."""
    try:
        entry = spark.read.schema(_LOG).parquet(f"{target}/log").orderBy(F.desc("step")).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        entry = None
    return (entry.step, entry.versions) if entry else (0, {})


def read_keyed(spark: SparkSession, target: str, schema: str, buckets: Iterable[int] | None = None) -> DataFrame:
    """The rows of a keyed table (or of some of its buckets), without its bucket column."""
    versions = _latest(spark, target)[1]
    wanted = versions if buckets is None else [b for b in buckets if b in versions]
    paths = [f"{target}/data/{versions[b]}/bucket={b}" for b in wanted]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def replace_buckets(rows: DataFrame, target: str, keys: Sequence[str], buckets: int) -> list[int]:
    """Replace every bucket that ``rows`` has rows of; returns these buckets."""
    spark = rows.sparkSession
    step, versions = _latest(spark, target)
    version = uuid.uuid4().hex
    path = f"{target}/data/{version}"
    rows.withColumn("bucket", bucket_of(keys, buckets)).repartition("bucket").write.partitionBy("bucket").parquet(path)
    written = spark.read.schema("bucket int").parquet(path) if not rows.isEmpty() else None
    touched = [r.bucket for r in written.distinct().collect()] if written else []
    if touched:
        switch(spark, target, step + 1, versions | dict.fromkeys(touched, version))
    return touched


def switch(spark: SparkSession, target: str, step: int, versions: dict[int, str]) -> None:
    """Make ``versions`` the state of the table: a single file, which is there whole or not at all."""
    spark.createDataFrame([(step, versions)], _LOG).coalesce(1).write.mode("append").parquet(f"{target}/log")


def merge_max(
    target: str, updates: DataFrame, keys: Sequence[str], value: str, schema: str,
    buckets: int = 64, bucket_keys: Sequence[str] | None = None,
) -> list[int]:
    """Merge ``updates`` into the keyed table at ``target``, keeping the larger ``value``.

    New keys are inserted; an existing key's value is replaced when the update is higher
    (any value beats NULL).  Only buckets that receive updates are read and written anew.
    Merging the same updates again changes nothing, so a merge that was stopped is simply
    repeated.  ``bucket_keys`` (default: the keys) decides which rows share a bucket.
    Returns the touched buckets.
    """
    spark, by = updates.sparkSession, bucket_keys or keys
    updates = updates.persist()
    touched = [r.bucket for r in updates.select(bucket_of(by, buckets).alias("bucket")).distinct().collect()]
    current = read_keyed(spark, target, schema, touched)
    merged = current.unionByName(updates.select(*current.columns)).groupBy(*keys).agg(F.max(value).alias(value))
    replaced = replace_buckets(merged.select(*current.columns), target, by, buckets)
    updates.unpersist()
    return replaced
