"""Streaming jobs: restart from the checkpoint without double counting."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from tablework.plans import reviews as rv
from tablework.streaming import jobs
from tablework.streaming import keyed
from tablework.streaming.batches import read_batches, write_batch
from tablework.streaming.keyed import merge_max, read_keyed
from tablework.tables import SCHEMAS
from tests.conftest import same_rows

T0 = dt.datetime(2024, 2, 1)
HEADER = "year,month,day,origin,dest,dep_delay,arr_delay,cancelled"


def _land(spark, path, rows):
    spark.createDataFrame(rows, SCHEMAS["flight_lines"]).coalesce(1).write.mode("append").parquet(path)


def _stream(spark, path):
    return spark.readStream.schema(SCHEMAS["flight_lines"]).option("maxFilesPerTrigger", 1).parquet(path)


def test_flight_ingest_restarts(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    f1 = [("flights_2024_01_a.csv", 1, HEADER, T0), ("flights_2024_01_a.csv", 2, "2024,1,1,AAA,BBB,1,2,0", T0),
          ("flights_2024_01_a.csv", 3, "bad", T0)]
    f2 = [("flights_2024_02_a.csv", 1, HEADER, T0), ("flights_2024_02_a.csv", 2, "2024,1,9,AAA,BBB,1,2,0", T0),
          ("flights_2024_02_a.csv", 3, "2024,1,9,AAA,BBB,1,2,0", T0)]
    _land(spark, landing, f1)
    jobs.flight_ingest(_stream(spark, landing), out, ckpt)
    jobs.flight_ingest(_stream(spark, landing), out, ckpt)  # nothing new: no change
    _land(spark, landing, f2)
    jobs.flight_ingest(_stream(spark, landing), out, ckpt)
    valid, bad = jobs.read_flight_ingest(spark, out)
    assert valid.count() == 3
    assert [r.raw_line for r in bad.collect()] == ["bad"]


def test_batch_write_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_batch(df, path, 0)
    write_batch(df, path, 0)
    write_batch(df.limit(1), path, 1)
    assert read_batches(spark, path).count() == 3


def test_merge_max_keeps_highest(spark, tmp_path):
    path = str(tmp_path / "best")
    schema = "k int, score double"
    first = spark.createDataFrame([(1, 2.0), (2, None)], schema)
    second = spark.createDataFrame([(1, 1.0), (2, 3.0), (3, None)], schema)
    merge_max(path, first, ["k"], "score", schema, buckets=4)
    merge_max(path, second, ["k"], "score", schema, buckets=4)
    merge_max(path, second, ["k"], "score", schema, buckets=4)
    got = {r.k: r.score for r in read_keyed(spark, path, schema).collect()}
    assert got == {1: 2.0, 2: 3.0, 3: None}


def test_a_stop_while_writing_loses_nothing(spark, tmp_path, monkeypatch):
    landing, out, summary, ckpt = (str(tmp_path / d) for d in ("in", "best", "summary", "ckpt"))
    schema = SCHEMAS["film_reviews"]
    # made-up reviews: the first batch holds the best scores of most keys
    batches = [[(f, c, s - day, "2024-01-05", T0) for f in range(20) for c, s in (("ann", 4.0), ("bo", 2.0 + f / 10))] for day in (0, 1)]
    batches[1] += [(f, "cy", 5.0, "2024-01-06", T0) for f in range(20)]

    def start():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        jobs.review_upsert(stream, out, ckpt, buckets=4)
        jobs.review_summary(stream, summary, f"{ckpt}2", buckets=4)

    def land(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)

    land(batches[0])
    start()
    land(batches[1])
    switch = keyed.switch

    def stopped(*args):
        raise RuntimeError("stopped after the new version is written, before it counts")

    monkeypatch.setattr(keyed, "switch", stopped)
    with pytest.raises(StreamingQueryException):
        start()
    assert read_keyed(spark, out, jobs.BEST_ROWS).count() == 40
    monkeypatch.setattr(keyed, "switch", switch)
    start()
    whole = rv.best_per_key(rv.since(spark.createDataFrame(batches[0] + batches[1], schema)))
    same_rows(read_keyed(spark, out, jobs.BEST_ROWS).collect(), whole.collect())
    same_rows(read_keyed(spark, f"{summary}/summary", jobs.SUMMARY_ROWS).collect(), rv.rating_summary(whole).collect())
