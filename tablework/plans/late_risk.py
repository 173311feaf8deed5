"""How likely a scheduled flight is to arrive late, learnt from the flights of earlier months."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.plans.flights import DEPARTURE, classify_lines, departure_hour

LATE_FROM = 15
KNOWN_BEFORE = ["origin", "dest", "hour", "weekday"]


def _known_before_departure() -> list[Column]:
    """What a schedule tells of a flight, as categories; an unknown value is one of its own."""
    day = F.try_to_date(F.concat_ws("-", "year", "month", "day"), "y-M-d")
    values = [F.col("origin"), F.col("dest"), departure_hour(), F.dayofweek(day)]
    return [F.coalesce(v.cast("string"), F.lit("?")).alias(name) for v, name in zip(values, KNOWN_BEFORE)]


def late_risk(timed_lines: DataFrame, year: int = 2026, month: int = 7, slots: int = 1 << 14) -> DataFrame:
    """``source_file, line_no, late, risk`` of every flight of the given month or later.

    A flight is late when it arrives ``LATE_FROM`` minutes late or more; ``late`` is NULL
    without an arrival delay.  A logistic regression over airports, hour and weekday learns
    from the flights of earlier months alone, so later delays change no risk.  Its size is
    fixed by ``slots``, into which the categories are hashed.  Where the earlier months hold
    only late or only punctual flights, every risk is their share of late ones (0.5 if there
    are none).  Rows without year or month take no part.
    """
    rows = classify_lines(timed_lines, (DEPARTURE,)).filter(F.col("kind") == "valid")
    rows = rows.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
    late = F.col("arr_delay") >= LATE_FROM
    after = F.struct("year", "month") >= F.struct(F.lit(year), F.lit(month))
    flights = rows.select("source_file", "line_no", after.alias("after"), late.alias("late"), *_known_before_departure())

    # equal schedules are learnt from as one weighted row
    past = (
        flights.filter(~F.col("after") & F.col("late").isNotNull())
        .groupBy(*KNOWN_BEFORE, F.col("late").cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    ).persist()
    totals = {row.label: row.n for row in past.groupBy("label").agg(F.sum("weight").alias("n")).collect()}
    coming = flights.filter("after")
    if len(totals) < 2:
        share = 1.0 if 1.0 in totals else 0.0 if totals else 0.5
        return coming.select("source_file", "line_no", "late", F.lit(share).alias("risk"))
    hashed = FeatureHasher(inputCols=KNOWN_BEFORE, outputCol="features", numFeatures=slots)
    fit = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=25, standardization=False)
    model = Pipeline(stages=[hashed, fit]).fit(past)
    past.unpersist()
    return model.transform(coming).select(
        "source_file", "line_no", "late", F.get(vector_to_array("probability"), 1).alias("risk")
    )
