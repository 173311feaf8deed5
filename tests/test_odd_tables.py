"""Reports on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from tablework.jobs import flights, indicators, reviews
from tablework.plans import flights_sql, indicators_sql, reviews_sql
from tests.conftest import duck, same_rows


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize(
    "query, sql",
    [
        (flights.flight_corrupt_lines, flights_sql.CORRUPT_FLIGHT_LINES_SQL),
        (flights.route_stats, flights_sql.ROUTE_STATS_SQL),
        (flights.monthly_top_routes, flights_sql.MONTHLY_TOP_ROUTES_SQL),
        (reviews.best_review_per_key, reviews_sql.BEST_REVIEW_PER_KEY_SQL),
        (reviews.film_rating_summary, reviews_sql.FILM_RATING_SUMMARY_SQL),
        (reviews.catalog_rating_join, reviews_sql.CATALOG_RATING_JOIN_SQL),
        (reviews.films_without_reviews, reviews_sql.FILMS_WITHOUT_REVIEWS_SQL),
        (indicators.indicator_panel_load, indicators_sql.INDICATOR_PANEL_SQL),
        (indicators.exclude_aggregate_rows, indicators_sql.EXCLUDED_PANEL_SQL),
        (indicators.growth_rankings, indicators_sql.GROWTH_RANKINGS_SQL),
        (indicators.indicator_reports, indicators_sql.INDICATOR_REPORTS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_odd_against_sql(spark, odd, query, sql):
    same_rows(query(spark, odd).collect(), duck(odd, sql), rel=1e-9)
