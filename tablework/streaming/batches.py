"""Idempotent micro-batch writes for the streaming jobs.

Structured Streaming may run a micro-batch again after a failure.  Appended rows are written
into a ``batch_id`` partition with dynamic partition overwrite, so running a batch twice leaves
the same files.  Keyed tables are in :mod:`tablework.streaming.keyed`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, by: Sequence[str] = ()) -> None:
    """Append the rows of one micro-batch; a replay of the batch replaces its own rows."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by, BATCH_COLUMN)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Everything appended by :func:`write_batch`, without the batch column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} bigint")
    return reader.parquet(path).drop(BATCH_COLUMN)


def run_stream(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handle`` on each micro-batch of ``stream`` with progress kept in ``checkpoint``.

    With ``available_now`` the query processes what has arrived and stops; started again
    with the same checkpoint it resumes after the last committed batch.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q
