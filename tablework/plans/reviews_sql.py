"""SQL restatements (DuckDB dialect) for the review reports over ``film_reviews`` and ``film_catalog``."""

_VALID_DATE = r"""CASE WHEN regexp_full_match(regexp_replace(review_date, '^\s+|\s+$', '', 'g'),
      '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  THEN TRY_CAST(regexp_replace(review_date, '^\s+|\s+$', '', 'g') AS DATE) END"""

REVIEWS_SINCE_CUTOFF_SQL = f"""
SELECT film_id, critic, score, d AS review_date, received_at
FROM (SELECT *, {_VALID_DATE} AS d FROM film_reviews) WHERE d >= DATE '2019-01-01'
"""

REVIEW_DATE_QUARANTINE_SQL = f"""
SELECT film_id, critic, score, review_date, received_at
FROM (SELECT *, {_VALID_DATE} AS d FROM film_reviews) WHERE d IS NULL
"""

BEST_REVIEW_PER_KEY_SQL = f"""
SELECT film_id, critic, review_date, max(score) AS score
FROM ({REVIEWS_SINCE_CUTOFF_SQL}) GROUP BY film_id, critic, review_date
"""

FILM_RATING_SUMMARY_SQL = f"""
SELECT film_id,
  CASE WHEN count(score) > 0 THEN
    (sign(sum(score::DECIMAL(38,6))) * ((abs(sum(score::DECIMAL(38,6)) * 1000000)::HUGEINT * 200
      + count(score) * 1000000) // (2 * count(score) * 1000000)) / 100.0)::DOUBLE END AS avg_score,
  count(score)::BIGINT AS n_reviews, max(review_date) AS last_review_date
FROM ({BEST_REVIEW_PER_KEY_SQL}) GROUP BY film_id
"""

CATALOG_RATING_JOIN_SQL = f"""
SELECT c.film_id, c.title, c.release_year, c.genre, s.avg_score, s.n_reviews, s.last_review_date
FROM (SELECT DISTINCT film_id, title, release_year, genre FROM film_catalog) c
JOIN ({FILM_RATING_SUMMARY_SQL}) s USING (film_id)
"""

REVIEW_INTEGRATION_SQL = f"""
SELECT title, release_year, genre, avg_score, n_reviews, last_review_date
FROM ({CATALOG_RATING_JOIN_SQL})
"""

FILMS_WITHOUT_REVIEWS_SQL = f"""
SELECT DISTINCT film_id, title, release_year, genre FROM film_catalog
WHERE film_id NOT IN (SELECT film_id FROM ({BEST_REVIEW_PER_KEY_SQL}))
"""

REVIEWS_OF_UNKNOWN_FILMS_SQL = """
SELECT film_id, count(*)::BIGINT AS n_rows FROM film_reviews
WHERE film_id NOT IN (SELECT film_id FROM film_catalog) GROUP BY film_id
"""

GENRE_TOP_FILMS_SQL = f"""
SELECT genre, rank::INTEGER AS rank, film_id, title, avg_score, n_reviews FROM (
  SELECT *, row_number() OVER (PARTITION BY genre
      ORDER BY avg_score DESC, n_reviews DESC, film_id ASC) AS rank
  FROM ({CATALOG_RATING_JOIN_SQL}) WHERE avg_score IS NOT NULL) WHERE rank <= 3
"""

RELEASE_YEAR_PARTITION_COUNTS_SQL = f"""
SELECT release_year, count(*)::BIGINT AS n_rows FROM ({REVIEW_INTEGRATION_SQL}) GROUP BY release_year
"""

CRITIC_AGREEMENT_SQL = f"""
SELECT film_id, count(*) AS n_critics, stddev_samp(score) AS score_stddev FROM (
  SELECT film_id, critic, max(score) AS score FROM ({BEST_REVIEW_PER_KEY_SQL}) WHERE score IS NOT NULL GROUP BY film_id, critic)
GROUP BY film_id
"""
