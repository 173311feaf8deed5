"""Flight job: validate raw CSV lines, quarantine malformed ones, report delays and routes.

Input is a table of raw lines, one row per physical line of a monthly flight file:
``source_file, line_no, line, arrived_at`` (see :func:`tablework.sources.lines.read_text_lines`
to build it from files).  Line 1 of every file is the header
``year,month,day,origin,dest,dep_delay,arr_delay,cancelled``.

Validity is decided on the whole line, in one pass, before any report selects columns, so
a report can never see a row that another report would have quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.functions.text import (
    csv_fields,
    drop_trailing_cr,
    int_or_null,
    is_int32_text,
    mean_rounded,
)
from tablework.operators.graph import reachable_within
from tablework.operators.relational import top_n_per_group, top_k
from tablework.sources.parquet import write_partitioned

# Field names of a flight line, in header order, and which of them are integers.
FLIGHT_FIELDS = ["year", "month", "day", "origin", "dest", "dep_delay", "arr_delay", "cancelled"]
INT_FIELDS = ["year", "month", "day", "dep_delay", "arr_delay", "cancelled"]
VALID_COLUMNS = ["source_file", "line_no"] + FLIGHT_FIELDS
# Lines of the newer layout end with the scheduled departure: hours * 100 + minutes.
DEPARTURE = "sched_dep_time"
REPORT_COLUMNS = ["report", "month", "position", "origin", "dest", "n_flights", "avg_arr_delay"]

# Month of a file, from its name: flights_YYYY_MM_...
_FILE_MONTH = r"^flights_([0-9]{4})_([0-9]{2})_"


def classify_lines(lines: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Every input line with its outcome and its parsed fields.

    ``more`` names integer fields that follow the usual eight.

    ``kind`` is 'header' (line 1), 'empty' (nothing left after dropping a trailing carriage
    return), 'valid' (exactly 8 fields, integer fields empty or a 32-bit integer) or
    'corrupt'.  ``text`` is the line without the trailing carriage return.  The typed
    flight fields are filled for valid lines only.
    """
    text = drop_trailing_cr(F.col("line"))
    # The split is produced by a generator, so it runs once per line: filters on the
    # outcome stay above it instead of being rewritten into repeated splits of the line.
    base = lines.select(
        "source_file",
        "line_no",
        "arrived_at",
        F.inline(F.array(F.struct(text.alias("text"), csv_fields(text).alias("fields")))),
    )
    f = F.col("fields")
    ints_ok = F.lit(True)
    names, integers = [*FLIGHT_FIELDS, *more], [*INT_FIELDS, *more]
    for i, name in enumerate(names):
        if name in integers:
            ints_ok = ints_ok & is_int32_text(F.get(f, i))
    valid = (F.size(f) == len(names)) & ints_ok
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("text") == "", F.lit("empty"))
        .when(valid, F.lit("valid"))
        .otherwise(F.lit("corrupt"))
    )
    typed = []
    for i, name in enumerate(names):
        v = F.get(f, i)
        v = int_or_null(v) if name in integers else F.nullif(v, F.lit(""))
        typed.append(F.when(F.col("kind") == "valid", v).alias(name))
    # The outcome also comes out of a generator: a filter on it then tests one short
    # string instead of carrying the whole validity test into its generated code.
    staged = base.select(
        "source_file", "line_no", "arrived_at", "text", "fields",
        F.inline(F.array(F.struct(kind.alias("kind")))),
    )
    return staged.select("source_file", "line_no", "arrived_at", "text", "kind", *typed)


def sorted_out(lines: DataFrame) -> DataFrame:
    """Valid and malformed lines with only what :func:`valid_rows` and :func:`corrupt_lines` read.

    Made to be kept while both are written: the text stays with malformed lines alone.
    """
    bad = F.col("kind") == "corrupt"
    return classify_lines(lines).filter(F.col("kind").isin("valid", "corrupt")).select(
        *VALID_COLUMNS, "kind", F.when(bad, F.col("text")).alias("text")
    )


def valid_rows(classified: DataFrame) -> DataFrame:
    """Rows of valid lines: ``source_file, line_no`` and the 8 typed flight fields."""
    return classified.filter(F.col("kind") == "valid").select(*VALID_COLUMNS)


def corrupt_lines(classified: DataFrame) -> DataFrame:
    """Quarantine: ``source_file, line_no, raw_line`` of every malformed line."""
    return classified.filter(F.col("kind") == "corrupt").select(
        "source_file", "line_no", F.col("text").alias("raw_line")
    )


def readable_fields(quarantine: DataFrame) -> DataFrame:
    """What can still be read of quarantined lines, field by field.

    Takes and keeps a row for each line (``source_file, line_no, raw_line``).  A field has the
    value that it would have in a valid line.  ``bad_fields`` names, in header order, the fields
    that the line lacks and the integer fields that hold anything else; these are NULL.
    ``n_fields`` above 8 tells of fields too many, whose values are not returned.
    """
    fields = csv_fields(F.col("raw_line"))
    split = quarantine.select("source_file", "line_no", F.inline(F.array(F.struct(fields.alias("fields")))))
    values, faults = [], []
    for i, name in enumerate(FLIGHT_FIELDS):
        text = F.get("fields", F.lit(i))
        is_int = name in INT_FIELDS
        readable = text.isNotNull() & (is_int32_text(text) if is_int else F.lit(True))
        values.append(F.when(readable, int_or_null(text) if is_int else F.nullif(text, F.lit(""))).alias(name))
        faults.append(F.when(~readable, F.lit(name)))
    return split.select(
        "source_file", "line_no", *values,
        F.size("fields").alias("n_fields"), F.array_compact(F.array(*faults)).alias("bad_fields"),
    )


def parse_flights(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (valid rows, quarantined lines); headers and empty lines drop."""
    c = classify_lines(lines)
    return valid_rows(c), corrupt_lines(c)


def file_report(lines: DataFrame) -> DataFrame:
    """Per file: arrival time, all lines, and how many were valid, malformed or empty.

    ``n_valid + n_corrupt + n_empty + 1 = n_lines`` holds for every file with a header.
    """
    c = classify_lines(lines)

    def n(kind: str) -> Column:
        return F.count(F.when(F.col("kind") == kind, 1)).alias(f"n_{kind}")

    return c.groupBy("source_file").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_lines"),
        n("valid"),
        n("corrupt"),
        n("empty"),
    )


def late_rows(valid: DataFrame) -> DataFrame:
    """Valid rows delivered in the file of a later month than their own (year, month)."""
    fy = F.regexp_extract("source_file", _FILE_MONTH, 1)
    fm = F.regexp_extract("source_file", _FILE_MONTH, 2)
    with_file = valid.select(
        "source_file",
        "line_no",
        "year",
        "month",
        (F.nullif(fy, F.lit(""))).try_cast("int").alias("file_year"),
        (F.nullif(fm, F.lit(""))).try_cast("int").alias("file_month"),
    )
    before = (F.col("year") < F.col("file_year")) | (
        (F.col("year") == F.col("file_year")) & (F.col("month") < F.col("file_month"))
    )
    return with_file.filter(
        F.col("year").isNotNull() & F.col("month").isNotNull() & before
    )


def repeat_deliveries(lines: DataFrame, rows_per_task: int = 250_000) -> DataFrame:
    """Valid rows that were delivered before: ``source_file, line_no, first_file, first_line_no``.

    Rows are the same flight when all eight fields are equal, NULL to NULL.  The first delivery
    arrived first; ties go by file name, then line.  The number of tasks follows the number of
    lines, so a task sorts about ``rows_per_task`` rows, and more only beyond 200 tasks.  The rows of
    one flight are dealt over the tasks in up to 1,024 shares, and only one row per share is
    compared with the others, so one row repeated very often is never gathered in a task.
    """
    # with more than 200 partitions, by default, Spark sorts a whole input split to write a shuffle
    tasks = min(lines.count() // rows_per_task + 1, 200)
    rows = classify_lines(lines).filter(F.col("kind") == "valid").select(
        F.struct(*FLIGHT_FIELDS).alias("flight"),
        F.hash("source_file", "line_no").bitwiseAND(1023).alias("share"),
        F.struct("arrived_at", "source_file", "line_no").alias("place"),
    ).repartition(tasks, "flight", "share")
    shares = rows.groupBy("flight", "share").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    flight = Window.partitionBy("flight")
    firsts = shares.repartition(tasks, "flight").select(
        "flight", "share", F.min("first").over(flight).alias("first"), F.sum("n").over(flight).alias("n")
    ).filter(F.col("n") > 1).drop("n")
    source_file, line_no = F.col("place.source_file"), F.col("place.line_no")
    later = (source_file != F.col("first.source_file")) | (line_no != F.col("first.line_no"))
    return rows.join(firsts, ["flight", "share"]).filter(later).select(
        source_file.alias("source_file"), line_no.alias("line_no"),
        F.col("first.source_file").alias("first_file"), F.col("first.line_no").alias("first_line_no"),
    )


# ---------------------------------------------------------------- reports


def average_delay(valid: DataFrame, dest: str | None = None) -> DataFrame:
    """Mean arrival delay per destination, rounded half away from zero to 2 places.

    With ``dest`` given, only that exact code (case and spaces matter) is reported, and no
    row comes back when it never occurs.  NULL delays are skipped; NULL dest is a group.
    """
    rows = valid if dest is None else valid.filter(F.col("dest") == F.lit(dest))
    return rows.groupBy("dest").agg(mean_rounded(F.col("arr_delay")).alias("avg_arr_delay"))


def route_stats(valid: DataFrame) -> DataFrame:
    """Flights and mean arrival delay per directed (origin, dest); NULL is a value."""
    return valid.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("n_flights"),
        mean_rounded(F.col("arr_delay")).alias("avg_arr_delay"),
    )


def _route_order() -> list[Column]:
    return [
        F.col("n_flights").desc(),
        F.col("origin").asc_nulls_first(),
        F.col("dest").asc_nulls_first(),
    ]


def top_routes(valid: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest routes; ties by origin then dest, binary order, NULL first."""
    return top_k(route_stats(valid), _route_order(), k)


def route_volume(valid: DataFrame, period: tuple[str, ...] = ("month",)) -> DataFrame:
    """Flights per period and directed route.

    The default period is the month alone, so months of different years merge; pass
    ``("year", "month")`` to keep years apart.
    """
    return valid.groupBy(*period, "origin", "dest").agg(F.count(F.lit(1)).alias("n_flights"))


def top_routes_per_period(
    valid: DataFrame, period: tuple[str, ...] = ("month",), n: int = 3
) -> DataFrame:
    """The ``n`` busiest routes of each period with their rank 1..n (ties by origin, dest)."""
    ranked = top_n_per_group(route_volume(valid, period), list(period), _route_order(), n)
    return ranked.select(*period, "rank", "origin", "dest", "n_flights")


def airport_scorecard(valid: DataFrame, late_from: int = 15) -> DataFrame:
    """Per airport, year and month: departures, cancellations, arrivals and on-time shares.

    Each flight counts for its origin and for its destination in one pass.  Shares cover the
    flights that took place and have the delay in question; a delay below ``late_from``
    minutes is on time.  A NULL code is no airport; a NULL year or month is a value of its own.
    """
    flown = ~F.col("cancelled").eqNullSafe(1)

    def role(airport: str, delay: str, departs: bool) -> Column:
        return F.struct(
            F.col(airport).alias("airport"), F.lit(departs).alias("departs"), flown.alias("flown"),
            F.when(flown, F.col(delay) < late_from).alias("on_time"),
        )

    roles = valid.select(
        "year", "month", F.inline(F.array(role("origin", "dep_delay", True), role("dest", "arr_delay", False)))
    ).filter(F.col("airport").isNotNull())
    leaves, comes = F.col("departs"), ~F.col("departs")

    def share(which: Column) -> Column:
        return F.avg(F.when(which, F.col("on_time").cast("int")))

    return roles.groupBy("airport", "year", "month").agg(
        F.count_if(leaves).alias("n_departures"),
        F.count_if(leaves & ~F.col("flown")).alias("n_cancelled"),
        F.count_if(comes & F.col("flown")).alias("n_arrivals"),
        share(leaves).alias("dep_on_time"),
        share(comes).alias("arr_on_time"),
    )


def departure_hour() -> Column:
    """Hour of the scheduled departure, NULL when it names no time of the day."""
    time = F.col(DEPARTURE)
    real = time.between(0, 2359) & (time % 100 < 60)
    return F.when(real, F.floor(time / 100).cast("int"))


def delay_by_hour(timed_lines: DataFrame) -> DataFrame:
    """Flights and mean delays per scheduled hour of departure, from lines of the newer layout."""
    rows = classify_lines(timed_lines, (DEPARTURE,)).filter(F.col("kind") == "valid")
    return rows.groupBy(departure_hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        mean_rounded(F.col("dep_delay")).alias("avg_dep_delay"),
        mean_rounded(F.col("arr_delay")).alias("avg_arr_delay"),
    )


def delay_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per destination.

    Each value is one of the destination's delays, with rank error at most ``1/accuracy``
    of the group size; ``n`` is exact.
    """
    rows = valid.filter(F.col("dest").isNotNull() & F.col("arr_delay").isNotNull())
    q = F.percentile_approx("arr_delay", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("dest").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "dest",
        "n",
        F.get("q", 0).alias("p50"),
        F.get("q", 1).alias("p90"),
        F.get("q", 2).alias("p99"),
    )


def distinct_dests(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct non-NULL destinations per origin (HyperLogLog++)."""
    rows = valid.filter(F.col("origin").isNotNull())
    return rows.groupBy("origin").agg(
        F.approx_count_distinct("dest", rsd).cast("bigint").alias("n_dests")
    )


def delay_fit(valid: DataFrame) -> DataFrame:
    """Per destination, the least-squares line ``arr_delay = intercept + slope * dep_delay``.

    NULL slope and intercept when fewer than two points or all departure delays are equal.
    """
    rows = valid.filter(
        F.col("dest").isNotNull() & F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull()
    )
    y = F.col("arr_delay").cast("double")
    x = F.col("dep_delay").cast("double")
    agg = rows.groupBy("dest").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.min("dep_delay").alias("_lo"),
        F.max("dep_delay").alias("_hi"),
    )
    degenerate = (F.col("n") < 2) | (F.col("_lo") == F.col("_hi"))
    return agg.select(
        "dest",
        "n",
        F.when(~degenerate, F.col("slope")).alias("slope"),
        F.when(~degenerate, F.col("intercept")).alias("intercept"),
    )


def route_edges(valid: DataFrame) -> DataFrame:
    """Distinct directed airport pairs with both codes present and different."""
    return (
        valid.filter(
            F.col("origin").isNotNull()
            & F.col("dest").isNotNull()
            & (F.col("origin") != F.col("dest"))
        )
        .select(F.col("origin").alias("src"), F.col("dest").alias("dst"))
        .distinct()
    )


def hub_reachability(valid: DataFrame, start: str = "QHB") -> DataFrame:
    """Fewest legs from ``start`` to every airport reachable over observed routes."""
    return reachable_within(route_edges(valid), start).select(
        F.col("node").alias("airport"), F.col("hops").alias("legs")
    )


def run_reports(valid: DataFrame, dest: str = "LAX") -> DataFrame:
    """The reports of a run in one table: ``report`` and ``position`` tell a row's place.

    'destination' is the mean delay into ``dest``, 'top_routes' the ten busiest routes,
    'monthly_routes' the three busiest of each month.  Columns that a report lacks are NULL.
    """
    # ten rows at most are ranked in one task
    busiest = top_routes(valid).withColumn("position", F.row_number().over(Window.orderBy(*_route_order())))
    parts = {
        "destination": average_delay(valid, dest).withColumn("position", F.lit(1)),
        "top_routes": busiest,
        "monthly_routes": top_routes_per_period(valid).withColumnRenamed("rank", "position"),
    }
    empty = valid.sparkSession.createDataFrame(
        [], "report string, month int, position int, origin string, dest string, n_flights bigint, avg_arr_delay double"
    )
    for name, part in parts.items():
        empty = empty.unionByName(part.withColumn("report", F.lit(name)), allowMissingColumns=True)
    return empty.select(*REPORT_COLUMNS)


# ---------------------------------------------------------------- whole job


def flight_job(lines: DataFrame, output: str, dest: str = "LAX") -> dict[str, DataFrame]:
    """The whole flight job, written below ``output`` in place of earlier output.

    The lines are parsed once.  ``valid`` holds the valid rows partitioned by month,
    ``quarantine`` the malformed lines with their text, ``reports`` the run's three reports
    with ``dest`` as destination.  Returns what was written, by these names.
    """
    spark = lines.sparkSession
    # Both outputs come from one parse: the classified lines are kept (memory, then
    # disk) for the two writes and released afterwards.
    classified = sorted_out(lines).persist()
    write_partitioned(valid_rows(classified), f"{output}/valid", ["month"])
    corrupt_lines(classified).write.mode("overwrite").parquet(f"{output}/quarantine")
    classified.unpersist()
    valid = read_flight_rows(spark, f"{output}/valid")
    run_reports(valid, dest).write.mode("overwrite").parquet(f"{output}/reports")
    return {
        "valid": valid,
        "quarantine": spark.read.parquet(f"{output}/quarantine"),
        "reports": spark.read.parquet(f"{output}/reports"),
    }


def read_flight_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read back a month-partitioned flight dataset with its declared column types."""
    schema = (
        "source_file string, line_no int, year int, day int, origin string, dest string, "
        "dep_delay int, arr_delay int, cancelled int, month int"
    )
    return spark.read.schema(schema).parquet(path).select(*VALID_COLUMNS)
