"""Review job: validate dates, keep the best score per key, summarise, join the catalog.

Inputs are a review table ``film_id, critic, score, review_date (text), received_at`` and a
film catalog ``film_id, title, release_year, genre``.  Every step is a filter, a grouped
aggregate or a join, so the work spreads over the cluster and a film that draws a large
share of the reviews is combined map-side instead of landing on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.text import iso_date, mean_rounded
from tablework.operators.relational import keep_best, top_n_per_group
from tablework.sources.parquet import write_partitioned

REVIEW_KEY = ["film_id", "critic", "review_date"]
CUTOFF = "2019-01-01"
# Scores are summed as decimals with this many places, so the mean is exact.
SCORE_SCALE = 12


def with_valid_date(reviews: DataFrame) -> DataFrame:
    """Reviews with ``valid_date``: the ISO calendar date of ``review_date`` or NULL."""
    return reviews.withColumn("valid_date", iso_date(F.col("review_date")))


def since(reviews: DataFrame, start: str = CUTOFF) -> DataFrame:
    """Reviews with a valid date on or after ``start``; ``review_date`` becomes a date.

    Rows whose date is missing or invalid are dropped here (see :func:`date_quarantine`);
    exact repeats and NULL scores are kept.
    """
    start_date = dt.date.fromisoformat(start)
    return (
        with_valid_date(reviews)
        .filter(F.col("valid_date") >= F.lit(start_date))
        .select("film_id", "critic", "score", F.col("valid_date").alias("review_date"), "received_at")
    )


def date_quarantine(reviews: DataFrame) -> DataFrame:
    """Reviews whose date is NULL or not a valid ISO calendar date, columns as given."""
    return (
        with_valid_date(reviews)
        .filter(F.col("valid_date").isNull())
        .drop("valid_date")
    )


def best_per_key(reviews_since: DataFrame) -> DataFrame:
    """One row per (film_id, critic, review_date) with the highest score.

    Critic names compare exactly.  The score is NULL only when all the key's scores are.
    Running it again on its own output changes nothing.
    """
    return keep_best(reviews_since, REVIEW_KEY, F.col("score"), "score").select(
        *REVIEW_KEY, "score"
    )


def rating_summary(best: DataFrame) -> DataFrame:
    """Per film: rounded mean score, number of scored reviews, latest review date."""
    return best.groupBy("film_id").agg(
        mean_rounded(F.col("score"), scale=SCORE_SCALE).alias("avg_score"),
        F.count("score").alias("n_reviews"),
        F.max("review_date").alias("last_review_date"),
    )


def film_summary(reviews: DataFrame, start: str = CUTOFF) -> DataFrame:
    """Filter, de-duplicate and summarise in one chain."""
    return rating_summary(best_per_key(since(reviews, start)))


def critic_agreement(best: DataFrame) -> DataFrame:
    """Per film: ``n_critics`` and ``score_stddev``, how far their best scores lie apart.

    Each critic counts once, with their highest score for the film.  The sample standard
    deviation is NULL for a single critic and exactly 0 when all scores are equal.
    """
    critics = best.filter(F.col("score").isNotNull()).groupBy("film_id", "critic").agg(F.max("score").alias("score"))
    films = critics.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n_critics"), F.stddev_samp("score").alias("_spread"),
        (F.min("score") == F.max("score")).alias("_equal"),
    )
    spread = F.when(F.col("n_critics") > 1, F.when(F.col("_equal"), F.lit(0.0)).otherwise(F.col("_spread")))
    return films.select("film_id", "n_critics", spread.alias("score_stddev"))


def distinct_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog with identical repeated rows counted once."""
    return catalog.select("film_id", "title", "release_year", "genre").distinct()


def enrich(catalog: DataFrame, summary: DataFrame, broadcast_summary: bool = False) -> DataFrame:
    """Catalog films that have a summary, with it (inner join on film_id).

    ``broadcast_summary`` forces the summary to every executor; by default the planner
    decides from the sizes it measures, since the summary grows with the reviewed films.
    """
    s = F.broadcast(summary) if broadcast_summary else summary
    return distinct_catalog(catalog).join(s, "film_id", "inner").select(
        "film_id", "title", "release_year", "genre", "avg_score", "n_reviews", "last_review_date"
    )


def integrate(catalog: DataFrame, reviews: DataFrame, start: str = CUTOFF) -> DataFrame:
    """The integrated film ratings, without the film id."""
    return enrich(catalog, film_summary(reviews, start)).select(
        "title", "release_year", "genre", "avg_score", "n_reviews", "last_review_date"
    )


def films_without_reviews(catalog: DataFrame, best: DataFrame) -> DataFrame:
    """Catalog films with no surviving review."""
    reviewed = best.select("film_id").distinct()
    return distinct_catalog(catalog).join(reviewed, "film_id", "left_anti")


def reviews_of_unknown_films(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Film ids reviewed but absent from the catalog, with their review rows counted.

    Reviews are counted per film first, so only one row per film meets the catalog.
    """
    counts = reviews.groupBy("film_id").agg(F.count(F.lit(1)).alias("n_rows"))
    known = catalog.select("film_id").distinct()
    return counts.join(known, "film_id", "left_anti")


def genre_top_films(enriched: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best-rated films of each genre as written (NULL is a genre of its own)."""
    order = [F.col("avg_score").desc(), F.col("n_reviews").desc(), F.col("film_id").asc()]
    rated = enriched.filter(F.col("avg_score").isNotNull())
    return top_n_per_group(rated, ["genre"], order, n).select(
        "genre", "rank", "film_id", "title", "avg_score", "n_reviews"
    )


def distinct_critics(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct critics per film over all reviews (HyperLogLog++)."""
    return reviews.groupBy("film_id").agg(
        F.approx_count_distinct("critic", rsd).cast("bigint").alias("n_critics")
    )


def review_job(catalog: DataFrame, reviews: DataFrame, output: str, start: str = CUTOFF) -> DataFrame:
    """The whole review job: integrate and write by release year, replacing earlier output."""
    result = integrate(catalog, reviews, start)
    write_partitioned(result, output, ["release_year"])
    return result
