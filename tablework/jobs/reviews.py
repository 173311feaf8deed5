"""Review reports over a folder holding ``film_reviews`` and ``film_catalog``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablework.plans import reviews as rv
from tablework.session import fresh_location
from tablework.sources.parquet import partition_counts, write_partitioned
from tablework.tables import table


def _reviews(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "film_reviews")


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "film_catalog")


def reviews_since_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews dated on or after 2019-01-01 with validated dates."""
    return rv.since(_reviews(spark, folder))


def review_date_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with a missing or invalid date."""
    return rv.date_quarantine(_reviews(spark, folder))


def best_review_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Highest score per film, critic and date."""
    return rv.best_per_key(rv.since(_reviews(spark, folder)))


def film_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-film mean score, scored reviews and latest date."""
    return rv.film_summary(_reviews(spark, folder))


def catalog_rating_join(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows enriched with their rating summary."""
    return rv.enrich(_catalog(spark, folder), rv.film_summary(_reviews(spark, folder)))


def review_integration(spark: SparkSession, folder: str) -> DataFrame:
    """Whole review job; writes by release year and returns the integrated rows."""
    out = fresh_location(spark, "reviews")
    rv.review_job(_catalog(spark, folder), _reviews(spark, folder), out)
    schema = (
        "title string, genre string, avg_score double, n_reviews bigint, "
        "last_review_date date, release_year bigint"
    )
    return spark.read.schema(schema).parquet(out).select(
        "title", "release_year", "genre", "avg_score", "n_reviews", "last_review_date"
    )


def films_without_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog films with no surviving review."""
    best = rv.best_per_key(rv.since(_reviews(spark, folder)))
    return rv.films_without_reviews(_catalog(spark, folder), best)


def reviews_of_unknown_films(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewed film ids missing from the catalog."""
    return rv.reviews_of_unknown_films(_reviews(spark, folder), _catalog(spark, folder))


def genre_top_films(spark: SparkSession, folder: str) -> DataFrame:
    """Three best-rated films per genre."""
    enriched = rv.enrich(_catalog(spark, folder), rv.film_summary(_reviews(spark, folder)))
    return rv.genre_top_films(enriched)


def film_distinct_critics_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct critics per film."""
    return rv.distinct_critics(_reviews(spark, folder))


def review_year_partition_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the integrated ratings by release year (twice) and count each folder."""
    out = fresh_location(spark, "reviews_by_year")
    result = rv.integrate(_catalog(spark, folder), _reviews(spark, folder))
    write_partitioned(result, out, ["release_year"])
    write_partitioned(result, out, ["release_year"])
    return partition_counts(spark, out, "release_year", "bigint")


def review_critic_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per film, how far its critics' best scores lie apart."""
    return rv.critic_agreement(rv.best_per_key(rv.since(_reviews(spark, folder))))
