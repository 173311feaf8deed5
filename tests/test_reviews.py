"""Review job: date validation, keep-best, summary and catalog join."""

from __future__ import annotations

import datetime as dt

import pytest

from tablework.jobs import reviews as J
from tablework.plans import reviews as rv
from tablework.plans import reviews_sql as S
from tests.conftest import duck, same_rows

R0 = dt.datetime(2023, 1, 1)
REVIEW_SCHEMA = "film_id bigint, critic string, score double, review_date string, received_at timestamp_ntz"
CATALOG_SCHEMA = "film_id bigint, title string, release_year bigint, genre string"

# Made-up films and reviews.
CATALOG = [
    (31, "The Lantern Keeper", 2021, "Drama"),
    (32, "Salt Roads", 2017, "Western"),
    (33, "Orbit of Moths", 1988, "Animation"),
]
REVIEWS = [
    (31, "ines", 2.5, "2022-02-02", R0),
    (31, "ines", 1.0, "2022-02-02", R0),
    (31, "tomas", 3.0, "2023-09-14", R0),
    (32, "ines", 4.5, "2018-12-31", R0),   # before the cut-off
    (33, "tomas", 3.5, "2019-01-01", R0),
    (33, "tomas", 4.0, "2019-01-02", R0),
    (33, "ola", 1.4, "2020-06-30", R0),
]


def test_small_catalog(spark):
    cat = spark.createDataFrame(CATALOG, CATALOG_SCHEMA)
    rev = spark.createDataFrame(REVIEWS, REVIEW_SCHEMA)
    got = {r.title: (r.avg_score, r.n_reviews, r.last_review_date) for r in rv.integrate(cat, rev).collect()}
    assert got == {
        "The Lantern Keeper": (2.75, 2, dt.date(2023, 9, 14)),
        "Orbit of Moths": (2.97, 3, dt.date(2020, 6, 30)),
    }


# Made-up reviews covering the date and score edge cases.
ODD = [
    (7, "x", 3.0, "2019-01-01", R0),      # on the cut-off: kept
    (7, "x", None, "2019-01-01", R0),     # NULL never beats a score
    (7, "X", None, "2019-01-01", R0),     # other critic by case: own key, NULL score
    (7, "y", 2.0, " 2022-07-19", R0),     # leading space: valid
    (7, "y", 2.0, "2022-07-19", R0),      # same key as the row above
    (8, "z", 1.0, "2019-02-30", R0),      # impossible day
    (8, "z", 1.0, "junk", R0),
    (8, "z", 1.0, "2020-13-01", R0),
    (8, "z", 1.0, "2021/05/03", R0),
    (8, "z", 1.0, "", R0),
    (8, "z", 1.0, None, R0),
    (9, "w", 4.145, "2020-01-01", R0),    # means that sit on a half cent
    (9, "v", 4.145, "2020-01-02", R0),
]


def test_dates_best_and_summary(spark):
    rev = spark.createDataFrame(ODD, REVIEW_SCHEMA)
    assert rv.date_quarantine(rev).count() == 6
    best = {(r.film_id, r.critic): r.score for r in rv.best_per_key(rv.since(rev)).collect()}
    assert best == {(7, "x"): 3.0, (7, "X"): None, (7, "y"): 2.0, (9, "w"): 4.145, (9, "v"): 4.145}
    again = rv.best_per_key(rv.best_per_key(rv.since(rev)).withColumn("received_at", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None)))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, rv.best_per_key(rv.since(rev)).collect()), key=str)
    summary = {r.film_id: r for r in rv.film_summary(rev).collect()}
    assert summary[7].n_reviews == 2 and summary[7].avg_score == 2.5
    assert summary[7].last_review_date == dt.date(2022, 7, 19)
    assert summary[9].avg_score == 4.15
    assert 8 not in summary


@pytest.mark.parametrize(
    "query, sql",
    [
        (J.reviews_since_cutoff, S.REVIEWS_SINCE_CUTOFF_SQL),
        (J.review_date_quarantine, S.REVIEW_DATE_QUARANTINE_SQL),
        (J.best_review_per_key, S.BEST_REVIEW_PER_KEY_SQL),
        (J.film_rating_summary, S.FILM_RATING_SUMMARY_SQL),
        (J.catalog_rating_join, S.CATALOG_RATING_JOIN_SQL),
        (J.review_integration, S.REVIEW_INTEGRATION_SQL),
        (J.films_without_reviews, S.FILMS_WITHOUT_REVIEWS_SQL),
        (J.reviews_of_unknown_films, S.REVIEWS_OF_UNKNOWN_FILMS_SQL),
        (J.genre_top_films, S.GENRE_TOP_FILMS_SQL),
        (J.review_critic_agreement, S.CRITIC_AGREEMENT_SQL),
        (J.review_year_partition_write, S.RELEASE_YEAR_PARTITION_COUNTS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_against_sql(spark, sf001, query, sql):
    same_rows(query(spark, sf001).collect(), duck(sf001, sql))


def test_distinct_critics_within_tolerance(spark, sf001):
    got = {r.film_id: r.n_critics for r in J.film_distinct_critics_approx(spark, sf001).collect()}
    exact = dict(duck(sf001, "SELECT film_id, count(DISTINCT critic) FROM film_reviews GROUP BY film_id"))
    assert set(got) == set(exact)
    errs = [abs(got[k] - exact[k]) / max(exact[k], 1) for k in exact]
    assert all(e <= 0.15 for e in errs)
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
