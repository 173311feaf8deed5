"""Flight reports over a folder holding the ``flight_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablework.plans import flights as fl
from tablework.plans.late_risk import late_risk
from tablework.session import fresh_location
from tablework.sources.parquet import partition_counts, write_partitioned
from tablework.tables import table


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return fl.parse_flights(table(spark, folder, "flight_lines"))[0]


def flight_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Whole flight job; returns the valid rows as stored in the month-partitioned output."""
    out = fresh_location(spark, "flights")
    return fl.flight_job(table(spark, folder, "flight_lines"), out)["valid"]


def flight_corrupt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed flight lines with their raw text."""
    return fl.parse_flights(table(spark, folder, "flight_lines"))[1]


def flight_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per input file: lines, valid, malformed and empty counts."""
    return fl.file_report(table(spark, folder, "flight_lines"))


def flight_month_partition_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid rows partitioned by month (twice, to show replacement) and count each folder."""
    out = fresh_location(spark, "flights_by_month")
    valid = _valid(spark, folder)
    write_partitioned(valid, out, ["month"])
    write_partitioned(valid, out, ["month"])
    return partition_counts(spark, out, "month", "int")


def late_flight_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows found in the file of a later month."""
    return fl.late_rows(_valid(spark, folder))


def dest_average_delay(spark: SparkSession, folder: str, dest: str = "LAX") -> DataFrame:
    """Average arrival delay into one destination."""
    return fl.average_delay(_valid(spark, folder), dest)


def average_delay_by_dest(spark: SparkSession, folder: str) -> DataFrame:
    """Average arrival delay for every destination."""
    return fl.average_delay(_valid(spark, folder))


def route_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Flight count and average arrival delay per directed route."""
    return fl.route_stats(_valid(spark, folder))


def top_routes_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest directed routes."""
    return fl.top_routes(_valid(spark, folder), 10)


def monthly_route_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per month and route, years merged."""
    return fl.route_volume(_valid(spark, folder), ("month",))


def monthly_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest routes of each month (years merged)."""
    return fl.top_routes_per_period(_valid(spark, folder), ("month",), 3)


def year_month_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest routes of each calendar month."""
    return fl.top_routes_per_period(_valid(spark, folder), ("year", "month"), 3)


def dest_delay_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate arrival-delay percentiles per destination."""
    return fl.delay_quantiles(_valid(spark, folder))


def origin_distinct_dests_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct destinations per origin."""
    return fl.distinct_dests(_valid(spark, folder))


def hub_reachability(spark: SparkSession, folder: str, start: str = "QHB") -> DataFrame:
    """Fewest legs from the hub to every reachable airport."""
    return fl.hub_reachability(_valid(spark, folder), start)


def arrival_delay_fit_by_dest(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares arrival-on-departure delay line per destination."""
    return fl.delay_fit(_valid(spark, folder))


def airport_on_time_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly scorecard of every airport: traffic, cancellations and on-time shares."""
    return fl.airport_scorecard(_valid(spark, folder))


def flight_repeat_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows that an earlier delivery already held, with the place of the first one."""
    return fl.repeat_deliveries(table(spark, folder, "flight_lines"))


def flight_delay_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delays by scheduled hour of departure."""
    return fl.delay_by_hour(table(spark, folder, "flight_timed_lines"))


def flight_late_risk(spark: SparkSession, folder: str, first_month: tuple[int, int] = (2026, 7)) -> DataFrame:
    """Each later flight's risk of arriving late, learnt from the months before ``first_month``."""
    return late_risk(table(spark, folder, "flight_timed_lines"), *first_month)


def flight_quarantine_rescue(spark: SparkSession, folder: str) -> DataFrame:
    """Readable fields of every malformed line, and the names of the fields at fault."""
    return fl.readable_fields(fl.parse_flights(table(spark, folder, "flight_lines"))[1])
