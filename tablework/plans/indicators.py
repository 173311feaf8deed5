"""Indicator job: wide country-by-year CSV downloads -> long panel -> statistics and rankings.

Input is a table of raw lines ``source_file, line_no, line`` of indicator downloads.  In
each file lines 1-4 are a preamble, line 5 is the header ``"Country Name","Country Code",
"Indicator Name","Indicator Code","1990",...`` and every later non-empty line is one entity.
Files may differ in their year columns, so each file's header is parsed on its own and
joined back to that file's data lines.

The panel is long: one row per data line and year column.  Every statistic is then a
grouped aggregate or a window over one series ``(indicator_code, country_code)``, so the
work is spread by series and no group is larger than one series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.functions.text import (
    csv_fields,
    drop_trailing_cr,
    normalize_column_name,
    percent_label,
    signed_percent_label,
)
from tablework.operators.relational import exclude_keys, top_n_per_group
from tablework.sources.lines import find_files, name_filter

HEADER_LINE = 5
SERIES = ["indicator_code", "country_code"]
PANEL_COLUMNS = [
    "source_file", "line_no", "country", "country_code", "indicator_code", "year", "value",
]
FILE_PREFIX = "API_"
# A file's layout takes about a kilobyte.
BROADCAST_FILES = 20_000


def discover(lines: DataFrame, prefix: str = FILE_PREFIX, suffix: str = ".csv") -> DataFrame:
    """Indicator files by name prefix: ``source_file, n_lines, position``; error when none."""
    return find_files(lines, prefix, suffix)


def _file_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    return lines.join(files.select("source_file"), "source_file", "left_semi")


def header_columns(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each file's header fields: ``source_file, position, raw_name, column_name``.

    A byte-order mark at the start of the line is not text; the empty field left by the
    trailing comma gives no row.
    """
    return _header_fields(_file_lines(lines, files).filter(F.col("line_no") == HEADER_LINE))


def _header_fields(header: DataFrame) -> DataFrame:
    text = F.regexp_replace(drop_trailing_cr(F.col("line")), "^\ufeff", "")
    return (
        header.select("source_file", F.posexplode(csv_fields(text)).alias("pos", "raw_name"))
        .filter(F.col("raw_name") != "")
        .select(
            "source_file",
            (F.col("pos") + 1).cast("int").alias("position"),
            "raw_name",
            normalize_column_name(F.col("raw_name")).alias("column_name"),
        )
    )


def _layout(headers: DataFrame) -> DataFrame:
    """One row per file: where its name, code and indicator columns are, and its years."""

    def first_pos(name: str) -> Column:
        return F.min(F.when(F.col("column_name") == name, F.col("position"))).alias(f"p_{name}")

    year = F.struct(F.col("position").alias("pos"), F.col("raw_name").try_cast("int").alias("year"))
    # digits beyond a 32-bit integer are no year, and their column gives no rows
    is_year = F.col("raw_name").rlike(r"^[0-9]+\z") & F.col("raw_name").try_cast("int").isNotNull()
    return headers.groupBy("source_file").agg(
        first_pos("country"),
        first_pos("country_code"),
        first_pos("indicator_code"),
        F.collect_list(F.when(is_year, year)).alias("years"),
    )


def load_panel(lines: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """The long panel of every matching file.

    ``source_file, line_no, country, country_code, indicator_code, year, value``: one row
    per data line and year column; ``value`` is NULL when the field is empty; text fields
    keep their exact content and an empty one is NULL.
    """
    own = name_filter(lines, prefix)
    headers = own.filter(F.col("line_no") == HEADER_LINE)
    n_files = headers.count()
    if not n_files and own.isEmpty():
        raise FileNotFoundError(f"no input file name starts with {prefix!r} and ends with '.csv'")
    layout = _layout(_header_fields(headers))
    # one small row per file; with few enough files the lines stay where they are read
    layout = F.broadcast(layout) if n_files <= BROADCAST_FILES else layout
    text = drop_trailing_cr(F.col("line"))
    data = (
        own.filter(F.col("line_no") > HEADER_LINE)
        .select("source_file", "line_no", text.alias("text"))
        .filter(F.col("text") != "")
        .select("source_file", "line_no", csv_fields(F.col("text")).alias("f"))
    )

    def field(pos: Column) -> Column:
        return F.nullif(F.get(F.col("f"), pos - 1), F.lit(""))

    joined = data.join(layout, "source_file")
    return joined.select(
        "source_file",
        "line_no",
        field(F.col("p_country")).alias("country"),
        field(F.col("p_country_code")).alias("country_code"),
        field(F.col("p_indicator_code")).alias("indicator_code"),
        "f",
        F.explode("years").alias("y"),
    ).select(
        "source_file",
        "line_no",
        "country",
        "country_code",
        "indicator_code",
        F.col("y.year").alias("year"),
        field(F.col("y.pos")).try_cast("double").alias("value"),
    )


def fill_gaps(panel: DataFrame) -> DataFrame:
    """Yearly series without inner gaps: ``indicator_code, country_code, year, value, filled``.

    Each series runs from its first to its last observed year, also over years that no file
    has.  A missing value lies on the straight line between the observed ones around it;
    observed values stay as they are, and nothing is added before the first or after the last.
    """
    next_ = Window.partitionBy(*SERIES).orderBy("year")
    observed = panel.filter(F.col("value").isNotNull()).select(
        *SERIES, F.col("year").alias("y0"), F.col("value").alias("v0"),
        F.lead("year").over(next_).alias("y1"), F.lead("value").over(next_).alias("v1"),
    )
    upto = F.greatest(F.coalesce(F.col("y1") - 1, F.col("y0")), F.col("y0"))
    years = observed.select("*", F.explode(F.sequence("y0", upto)).alias("year"))
    filled = F.col("year") > F.col("y0")
    part = (F.col("year") - F.col("y0")) / (F.col("y1") - F.col("y0"))
    value = F.when(filled, F.col("v0") + (F.col("v1") - F.col("v0")) * part).otherwise(F.col("v0"))
    return years.select(*SERIES, "year", value.alias("value"), filled.alias("filled"))


def exclude_aggregates(panel: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows whose country_code is no aggregate code (NULL codes are kept)."""
    return exclude_keys(panel, "country_code", codes, "code")


def last_observations(panel: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest non-NULL values of every series (fewer when the series is short)."""
    order = [F.col("year").desc(), F.col("source_file").desc(), F.col("line_no").desc()]
    obs = panel.filter(F.col("value").isNotNull())
    return top_n_per_group(obs, SERIES, order, n, name="_n").select(
        "indicator_code", "country_code", "year", "value"
    )


def series_summary(last: DataFrame) -> DataFrame:
    """Per series: first and last year, count, mean, exact median and CAGR.

    CAGR is ``(l / f) ** (1 / (n_obs - 1)) - 1`` with f, l the first and last values; 0
    when f <= 0; NULL when f > 0 and there is one observation.  The exponent counts
    observations, not elapsed years.
    """
    agg = last.groupBy(*SERIES).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_obs"),
        F.avg("value").alias("mean_value"),
        F.median("value").alias("median_value"),
        F.min_by("value", "year").alias("_f"),
        F.max_by("value", "year").alias("_l"),
    )
    f, l, n = F.col("_f"), F.col("_l"), F.col("n_obs")
    cagr = F.when(f <= 0, F.lit(0.0)).when(
        n >= 2, F.pow(l / f, F.lit(1.0) / (n - 1)) - 1
    )
    return agg.select(
        *SERIES, "first_year", "last_year", "n_obs", "mean_value", "median_value", cagr.alias("cagr")
    )


def cagr_elapsed_years(last: DataFrame) -> DataFrame:
    """CAGR over elapsed calendar years: ``(l / f) ** (1 / (last - first)) - 1``."""
    agg = last.groupBy(*SERIES).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("value", "year").alias("_f"),
        F.max_by("value", "year").alias("_l"),
    )
    f, l = F.col("_f"), F.col("_l")
    span = F.col("last_year") - F.col("first_year")
    cagr = F.when(f <= 0, F.lit(0.0)).when(span > 0, F.pow(l / f, F.lit(1.0) / span) - 1)
    return agg.select(*SERIES, "first_year", "last_year", cagr.alias("cagr_years"))


def _series_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the series key where a NULL country code is a value of its own."""
    r = right.withColumnRenamed("indicator_code", "_ic").withColumnRenamed("country_code", "_cc")
    cond = left["indicator_code"].eqNullSafe(r["_ic"]) & left["country_code"].eqNullSafe(r["_cc"])
    return left.join(r, cond, how).drop("_ic", "_cc")


def _named(panel: DataFrame, name: str) -> DataFrame:
    return panel.filter(F.lower(F.col("country")) == F.lit(name.lower()))


def named_entity_summary(panel: DataFrame, name: str = "veloria", n: int = 10) -> DataFrame:
    """The series summary of one country (names compared lower-cased), with its name."""
    entity = _named(panel, name).select(*SERIES, "country").distinct()
    # only this country's series reach the window
    own = _series_join(panel, entity.select(*SERIES).distinct(), "left_semi")
    summary = series_summary(last_observations(own, n))
    return _series_join(summary, entity).select(
        *SERIES, "first_year", "last_year", "n_obs", "mean_value", "median_value", "cagr", "country"
    )


def growth_between(panel: DataFrame, start: int = 2012, end: int = 2022) -> DataFrame:
    """Absolute and relative change of each series from ``start`` to ``end``.

    Relative growth from a zero start is +/- infinity by the sign of the change, and no row
    when there is no change; a series missing either value gives no row.
    """
    ends = panel.filter(F.col("year").isin(start, end))
    agg = ends.groupBy(*SERIES).agg(
        F.min("country").alias("country"),
        F.max(F.when(F.col("year") == start, F.col("value"))).alias("_v0"),
        F.max(F.when(F.col("year") == end, F.col("value"))).alias("_v1"),
    )
    v0, v1 = F.col("_v0"), F.col("_v1")
    d = v1 - v0
    rel = (
        F.when(v0 != 0, d / v0)
        .when(d > 0, F.lit(float("inf")))
        .when(d < 0, F.lit(float("-inf")))
    )
    return (
        agg.filter(v0.isNotNull() & v1.isNotNull())
        .select(*SERIES, "country", d.alias("abs_growth"), rel.alias("rel_growth"))
        .filter(F.col("rel_growth").isNotNull())
    )


def growth_rankings(growth: DataFrame) -> DataFrame:
    """Competition ranks by absolute and by relative growth within each indicator."""
    w_abs = Window.partitionBy("indicator_code").orderBy(F.col("abs_growth").desc())
    w_rel = Window.partitionBy("indicator_code").orderBy(F.col("rel_growth").desc())
    return growth.select(
        *SERIES,
        "country",
        "abs_growth",
        "rel_growth",
        F.rank().over(w_abs).alias("rank_abs"),
        F.rank().over(w_rel).alias("rank_rel"),
    )


def top_growth(growth: DataFrame, measure: str, k: int = 10) -> DataFrame:
    """Series ranked ``k`` or better by ``measure`` ('abs' or 'rel'); ties at the cut kept.

    Each measure is ranked in its own window, so the rank filter can be applied per
    indicator before the rows leave their task.
    """
    col = f"{measure}_growth"
    rank = f"rank_{measure}"
    w = Window.partitionBy("indicator_code").orderBy(F.col(col).desc())
    return (
        growth.withColumn(rank, F.rank().over(w))
        .filter(F.col(rank) <= k)
        .select(*SERIES, "country", col, rank)
    )


def chart_leaders(top_abs: DataFrame, k: int = 10) -> DataFrame:
    """At most ``k`` absolute-growth leaders per indicator with a signed percent label."""
    order = [F.col("abs_growth").desc(), F.col("country_code").asc()]
    return top_n_per_group(top_abs, ["indicator_code"], order, k, name="position").select(
        "indicator_code",
        "position",
        "country_code",
        "country",
        "abs_growth",
        signed_percent_label(F.col("abs_growth")).alias("label"),
    )


def benchmark_comparison(panel: DataFrame, code: str = "LAC", from_year: int = 2010) -> DataFrame:
    """Every series from ``from_year`` next to the benchmark entity's value for the same
    indicator and year (NULL when absent); rows with NULL own values are kept."""
    recent = panel.filter(F.col("year") >= from_year)
    bench = (
        recent.filter(F.col("country_code") == code)
        .groupBy(F.col("indicator_code").alias("_ic"), F.col("year").alias("_y"))
        .agg(F.max("value").alias("benchmark_value"))
    )
    cond = (F.col("indicator_code") == F.col("_ic")) & (F.col("year") == F.col("_y"))
    return recent.join(bench, cond, "left").select(
        "indicator_code", "country_code", "country", "year", "value", "benchmark_value"
    )


def named_vs_benchmark(
    panel: DataFrame, name: str = "veloria", code: str = "LAC", from_year: int = 2010
) -> DataFrame:
    """One country's series from ``from_year`` next to the benchmark series."""
    return _named(benchmark_comparison(panel, code, from_year), name)


def year_quantiles(excluded: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile across countries per indicator and year."""
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (
        excluded.filter(F.col("value").isNotNull())
        .groupBy("indicator_code", "year")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("indicator_code", "year", "n", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90"))
    )


def correlations(panel: DataFrame, code: str | None = None) -> DataFrame:
    """How closely each other indicator moves with indicator ``code``, by default the first one.

    Values of one country and year form a pair.  ``correlation`` is Pearson's coefficient over an
    indicator's ``n_pairs`` pairs from ``n_countries`` countries; it is NULL for fewer than two
    pairs or where all values of one side are equal.  An indicator without pairs keeps its row.
    """
    if code is None:
        code = panel.agg(F.min("indicator_code")).first()[0]
    chosen = panel.filter((F.col("indicator_code") == code) & F.col("value").isNotNull()).select(
        "country_code", "year", F.col("value").alias("x")
    )
    paired = F.col("x").isNotNull() & F.col("value").isNotNull()
    x, y = F.when(paired, F.col("x")), F.when(paired, F.col("value"))
    moves = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    # not corr(), which fails on equal values where errors are strict
    together = F.try_divide(F.try_divide(F.covar_pop(x, y), F.stddev_pop(x)), F.stddev_pop(y))
    return (
        panel.filter(F.col("indicator_code") != code)
        .join(chosen, ["country_code", "year"], "left")
        .groupBy("indicator_code")
        .agg(
            F.count(y).alias("n_pairs"),
            F.count_distinct(F.when(paired, F.col("country_code"))).alias("n_countries"),
            F.when(moves & together.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), together))).alias("correlation"),
        )
    )


def coverage(panel: DataFrame, meta: DataFrame) -> DataFrame:
    """Per indicator: metadata name and source, series count, values and year span."""
    has = F.col("value").isNotNull()
    agg = panel.groupBy("indicator_code").agg(
        (
            F.count_distinct("country_code")
            + F.max(F.when(F.col("country_code").isNull(), 1).otherwise(0))
        ).cast("bigint").alias("n_series"),
        F.count("value").alias("n_values"),
        F.min(F.when(has, F.col("year"))).alias("first_year"),
        F.max(F.when(has, F.col("year"))).alias("last_year"),
    )
    m = meta.select(
        F.col("indicator_code").alias("_ic"), "indicator_name", "source_organization"
    )
    return agg.join(m, F.col("indicator_code") == F.col("_ic"), "left").select(
        "indicator_code", "indicator_name", "source_organization",
        "n_series", "n_values", "first_year", "last_year",
    )


def printed_metrics(panel: DataFrame, country: str | None = None, n: int = 10) -> DataFrame:
    """The recent metrics of each series as text, optionally of one country (any case).

    ``indicator_code, country_code, country, period`` and the mean, median and growth rate as
    percentages with three places.
    """
    own = panel if country is None else _named(panel, country)
    names = own.groupBy(*SERIES).agg(F.min("country").alias("country"))
    cagr = F.when(~F.isnan("cagr"), F.col("cagr") * 100)
    return _series_join(series_summary(last_observations(own, n)), names).select(
        *SERIES, "country", F.concat_ws(" - ", "first_year", "last_year").alias("period"),
        percent_label(F.col("mean_value")).alias("mean_label"),
        percent_label(F.col("median_value")).alias("median_label"),
        percent_label(cagr).alias("cagr_label"),
    )


def country_report(panel: DataFrame, codes: DataFrame, n: int = 10,
                   start: int = 2012, end: int = 2022) -> DataFrame:
    """Per real-country series: recent statistics, growth and growth ranks (NULL if none)."""
    excluded = exclude_aggregates(panel, codes)
    series = excluded.groupBy(*SERIES).agg(F.min("country").alias("country"))
    summary = series_summary(last_observations(excluded, n))
    ranks = growth_rankings(growth_between(excluded, start, end)).drop("country")
    out = _series_join(_series_join(series, summary, "left"), ranks, "left")
    return out.select(
        *SERIES, "country", "first_year", "last_year", "n_obs", "mean_value", "median_value",
        "cagr", "abs_growth", "rel_growth", "rank_abs", "rank_rel",
    )


def indicator_job(lines: DataFrame, codes: DataFrame, output: str, prefix: str = FILE_PREFIX,
                  country: str | None = None, benchmark: str = "LAC") -> DataFrame:
    """The whole indicator job.

    Loads the downloads into ``output/panel``, writes the comparison with the ``benchmark``
    region, the printed metrics (of one ``country`` if given) and the top-10 growth lists
    under ``output``, and returns the per-country report (also written).
    """
    spark = lines.sparkSession
    # The panel is written once and read back, so the downloads are parsed a single time
    # for all the tables below and their plans start from stored columns.
    load_panel(lines, prefix).write.mode("overwrite").parquet(f"{output}/panel")
    panel = spark.read.parquet(f"{output}/panel")
    excluded = exclude_aggregates(panel, codes)
    growth = growth_between(excluded)
    printed_metrics(panel, country).write.mode("overwrite").parquet(f"{output}/printed_metrics")
    benchmark_comparison(panel, benchmark).write.mode("overwrite").parquet(f"{output}/benchmark_comparison")
    top_growth(growth, "abs").write.mode("overwrite").parquet(f"{output}/top_absolute_growth")
    top_growth(growth, "rel").write.mode("overwrite").parquet(f"{output}/top_relative_growth")
    report = country_report(panel, codes)
    report.write.mode("overwrite").parquet(f"{output}/country_report")
    return spark.read.parquet(f"{output}/country_report")
