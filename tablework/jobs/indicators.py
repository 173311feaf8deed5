"""Indicator reports over a folder holding ``indicator_lines`` (and metadata, aggregate codes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablework.plans import indicators as ind
from tablework.session import fresh_location
from tablework.tables import table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "indicator_lines")


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return ind.load_panel(_lines(spark, folder))


def _excluded(spark: SparkSession, folder: str) -> DataFrame:
    return ind.exclude_aggregates(_panel(spark, folder), table(spark, folder, "aggregate_codes"))


def indicator_file_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator download files by name prefix, in name order."""
    return ind.discover(_lines(spark, folder))


def indicator_header_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized header column names of each indicator file."""
    lines = _lines(spark, folder)
    return ind.header_columns(lines, ind.discover(lines))


def indicator_panel_load(spark: SparkSession, folder: str) -> DataFrame:
    """The long panel of yearly values."""
    return _panel(spark, folder)


def exclude_aggregate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The panel without aggregate entities."""
    return _excluded(spark, folder)


def last_n_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten latest non-missing values of every series."""
    return ind.last_observations(_panel(spark, folder), 10)


def entity_series_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Span, count, mean, median and CAGR of each series' last ten observations."""
    return ind.series_summary(ind.last_observations(_panel(spark, folder), 10))


def named_entity_summary(spark: SparkSession, folder: str, name: str = "veloria") -> DataFrame:
    """The series summary of one named country."""
    return ind.named_entity_summary(_panel(spark, folder), name)


def cagr_elapsed_years(spark: SparkSession, folder: str) -> DataFrame:
    """CAGR over elapsed calendar years."""
    return ind.cagr_elapsed_years(ind.last_observations(_panel(spark, folder), 10))


def growth_between_years(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute and relative growth from 2012 to 2022 of every country series."""
    return ind.growth_between(_excluded(spark, folder), 2012, 2022)


def growth_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Competition ranks by absolute and relative growth."""
    return ind.growth_rankings(ind.growth_between(_excluded(spark, folder), 2012, 2022))


def top_absolute_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Countries ranked tenth or better by absolute growth."""
    return ind.top_growth(ind.growth_between(_excluded(spark, folder)), "abs", 10)


def top_relative_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Countries ranked tenth or better by relative growth."""
    return ind.top_growth(ind.growth_between(_excluded(spark, folder)), "rel", 10)


def growth_chart_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """At most ten absolute-growth leaders per indicator with labels."""
    top = ind.top_growth(ind.growth_between(_excluded(spark, folder)), "abs", 10)
    return ind.chart_leaders(top, 10)


def benchmark_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Every series from 2010 next to the LAC benchmark."""
    return ind.benchmark_comparison(_panel(spark, folder), "LAC", 2010)


def named_entity_vs_benchmark(spark: SparkSession, folder: str, name: str = "veloria") -> DataFrame:
    """One named country's series from 2010 next to the LAC benchmark."""
    return ind.named_vs_benchmark(_panel(spark, folder), name, "LAC", 2010)


def indicator_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Whole indicator job; writes its tables and returns the per-country report."""
    out = fresh_location(spark, "indicators")
    return ind.indicator_job(_lines(spark, folder), table(spark, folder, "aggregate_codes"), out)


def indicator_year_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile per indicator and year."""
    return ind.year_quantiles(_excluded(spark, folder))


def indicator_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per indicator: metadata and panel completeness."""
    return ind.coverage(_panel(spark, folder), table(spark, folder, "indicator_meta"))


def indicator_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly series with their inner gaps filled along straight lines."""
    return ind.fill_gaps(_panel(spark, folder))


def indicator_correlations(spark: SparkSession, folder: str, code: str | None = None) -> DataFrame:
    """Correlation of every other indicator with a chosen one, by default the first."""
    return ind.correlations(_excluded(spark, folder), code)
