"""Price reports over a folder holding ``fetched_pages`` and ``robots_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablework.plans import prices as pr
from tablework.session import fresh_location
from tablework.tables import table


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "fetched_pages")


def _robots(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "robots_files")


def successful_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches whose HTTP status was not an error."""
    return pr.successful_fetches(_pages(spark, folder))


def price_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The texts each price strategy looks at, per page."""
    return pr.candidates_table(_pages(spark, folder))


def clean_price_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate text with its cleaned number."""
    return pr.cleaned_candidates(_pages(spark, folder))


def price_from_selector(spark: SparkSession, folder: str) -> DataFrame:
    """Strategy one: the main price element."""
    return pr.strategy_price(_pages(spark, folder), "selector")


def price_from_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Strategy two: the price meta tags."""
    return pr.strategy_price(_pages(spark, folder), "meta")


def price_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Strategy three: the first dollar-amount element."""
    return pr.strategy_price(_pages(spark, folder), "text")


def extract_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Price from the first strategy that succeeds, with its name."""
    return pr.extract_prices(_pages(spark, folder))


def robots_rule_table(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed robots.txt groups and rules per host."""
    return pr.robots_rules(_robots(spark, folder))


def robots_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether robots.txt allows the browser agent to fetch each page."""
    return pr.robots_verdicts(_pages(spark, folder), _robots(spark, folder)).select("page_id", "allowed")


def page_price_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Whole price job; writes prices and rejects and returns the prices."""
    out = fresh_location(spark, "prices")
    return pr.price_job(_pages(spark, folder), _robots(spark, folder), out)[0]


def page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Pages without a price, with the first failed check."""
    return pr.page_prices(_pages(spark, folder), _robots(spark, folder))[1]


def latest_price_per_url(spark: SparkSession, folder: str) -> DataFrame:
    """Most recent price of every page URL."""
    return pr.latest_price_per_url(pr.page_prices(_pages(spark, folder), _robots(spark, folder))[0])


def price_strategy_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Successful strategy counts per host."""
    return pr.strategy_counts(_pages(spark, folder))


def host_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected pages per host and reason."""
    return pr.reject_counts(pr.page_prices(_pages(spark, folder), _robots(spark, folder))[1])


def page_price_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Display labels of the extracted prices."""
    return pr.price_labels(pr.page_prices(_pages(spark, folder), _robots(spark, folder))[0])


def robots_verdicts_at_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the robots policy in force when a page was fetched allowed the fetch."""
    return pr.verdicts_at_fetch(_pages(spark, folder), table(spark, folder, "robots_history"))


def asset_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Daily prices of every asset over all sites, with the change since its previous day."""
    return pr.price_history(page_price_extraction(spark, folder))


def suspect_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Prices far from their asset's median price."""
    return pr.suspect_prices(page_price_extraction(spark, folder))
