"""SQL restatements (DuckDB dialect) for the flight reports, over a view named ``flight_lines``.

These statements restate each report independently of the Spark plans so tests can
compare the two on real tables.
"""

# Every line with its outcome ('header', 'empty', 'valid', 'corrupt') and typed fields.
CLASSIFIED_FLIGHT_LINES_SQL = r"""
WITH l AS (
  SELECT source_file, line_no, arrived_at,
         CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS text
  FROM flight_lines
), f AS (
  SELECT *, list_transform(
           regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"')
                     THEN replace(x[2:-2], '""', '"') ELSE x END) AS fld
  FROM l
), c AS (
  SELECT *,
    len(fld) = 8 AND list_bool_and(list_transform([fld[1], fld[2], fld[3], fld[6], fld[7], fld[8]],
        lambda x: x = '' OR (regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL))) AS ok
  FROM f
)
SELECT source_file, line_no, arrived_at, text,
  CASE WHEN line_no = 1 THEN 'header' WHEN text = '' THEN 'empty'
       WHEN ok THEN 'valid' ELSE 'corrupt' END AS kind,
  CASE WHEN ok THEN TRY_CAST(NULLIF(fld[1], '') AS INTEGER) END AS year,
  CASE WHEN ok THEN TRY_CAST(NULLIF(fld[2], '') AS INTEGER) END AS month,
  CASE WHEN ok THEN TRY_CAST(NULLIF(fld[3], '') AS INTEGER) END AS day,
  CASE WHEN ok THEN NULLIF(fld[4], '') END AS origin,
  CASE WHEN ok THEN NULLIF(fld[5], '') END AS dest,
  CASE WHEN ok THEN TRY_CAST(NULLIF(fld[6], '') AS INTEGER) END AS dep_delay,
  CASE WHEN ok THEN TRY_CAST(NULLIF(fld[7], '') AS INTEGER) END AS arr_delay,
  CASE WHEN ok THEN TRY_CAST(NULLIF(fld[8], '') AS INTEGER) END AS cancelled
FROM c
"""

VALID_FLIGHT_ROWS_SQL = f"""
SELECT source_file, line_no, year, month, day, origin, dest, dep_delay, arr_delay, cancelled
FROM ({CLASSIFIED_FLIGHT_LINES_SQL}) WHERE kind = 'valid'
"""

CORRUPT_FLIGHT_LINES_SQL = f"""
SELECT source_file, line_no, text AS raw_line
FROM ({CLASSIFIED_FLIGHT_LINES_SQL}) WHERE kind = 'corrupt'
"""

FLIGHT_FILE_REPORT_SQL = f"""
SELECT source_file, min(arrived_at) AS arrived_at, count(*)::BIGINT AS n_lines,
  count(*) FILTER (WHERE kind = 'valid')::BIGINT AS n_valid,
  count(*) FILTER (WHERE kind = 'corrupt')::BIGINT AS n_corrupt,
  count(*) FILTER (WHERE kind = 'empty')::BIGINT AS n_empty
FROM ({CLASSIFIED_FLIGHT_LINES_SQL}) GROUP BY source_file
"""

# Mean rounded half away from zero to 2 places, in exact integer arithmetic.
_ROUNDED_MEAN = """CASE WHEN count(arr_delay) > 0 THEN
  sign(sum(arr_delay)) * ((abs(sum(arr_delay)::HUGEINT) * 200 + count(arr_delay))
                          // (2 * count(arr_delay))) / 100.0 END::DOUBLE"""

AVERAGE_DELAY_BY_DEST_SQL = f"""
SELECT dest, {_ROUNDED_MEAN} AS avg_arr_delay
FROM ({VALID_FLIGHT_ROWS_SQL}) GROUP BY dest
"""

LAX_AVERAGE_DELAY_SQL = f"""
SELECT dest, {_ROUNDED_MEAN} AS avg_arr_delay
FROM ({VALID_FLIGHT_ROWS_SQL}) WHERE dest = 'LAX' GROUP BY dest
"""

ROUTE_STATS_SQL = f"""
SELECT origin, dest, count(*)::BIGINT AS n_flights, {_ROUNDED_MEAN} AS avg_arr_delay
FROM ({VALID_FLIGHT_ROWS_SQL}) GROUP BY origin, dest
"""

TOP_ROUTES_BY_VOLUME_SQL = f"""
SELECT * FROM ({ROUTE_STATS_SQL})
ORDER BY n_flights DESC, origin ASC NULLS FIRST, dest ASC NULLS FIRST LIMIT 10
"""

MONTHLY_ROUTE_VOLUME_SQL = f"""
SELECT month, origin, dest, count(*)::BIGINT AS n_flights
FROM ({VALID_FLIGHT_ROWS_SQL}) GROUP BY month, origin, dest
"""

MONTHLY_TOP_ROUTES_SQL = f"""
SELECT month, rank::INTEGER AS rank, origin, dest, n_flights FROM (
  SELECT *, row_number() OVER (PARTITION BY month
      ORDER BY n_flights DESC, origin ASC NULLS FIRST, dest ASC NULLS FIRST) AS rank
  FROM ({MONTHLY_ROUTE_VOLUME_SQL})) WHERE rank <= 3
"""

YEAR_MONTH_TOP_ROUTES_SQL = f"""
SELECT year, month, rank::INTEGER AS rank, origin, dest, n_flights FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month
      ORDER BY n_flights DESC, origin ASC NULLS FIRST, dest ASC NULLS FIRST) AS rank
  FROM (SELECT year, month, origin, dest, count(*)::BIGINT AS n_flights
        FROM ({VALID_FLIGHT_ROWS_SQL}) GROUP BY year, month, origin, dest)) WHERE rank <= 3
"""

MONTH_PARTITION_COUNTS_SQL = f"""
SELECT month, count(*)::BIGINT AS n_rows FROM ({VALID_FLIGHT_ROWS_SQL}) GROUP BY month
"""

LATE_FLIGHT_ROWS_SQL = f"""
SELECT * FROM (
  SELECT source_file, line_no, year, month,
    TRY_CAST(regexp_extract(source_file, '^flights_([0-9]{{4}})_([0-9]{{2}})_', 1) AS INTEGER) AS file_year,
    TRY_CAST(regexp_extract(source_file, '^flights_([0-9]{{4}})_([0-9]{{2}})_', 2) AS INTEGER) AS file_month
  FROM ({VALID_FLIGHT_ROWS_SQL}))
WHERE year IS NOT NULL AND month IS NOT NULL
  AND (year < file_year OR (year = file_year AND month < file_month))
"""

ARRIVAL_DELAY_FIT_SQL = f"""
SELECT dest, count(*)::BIGINT AS n,
  CASE WHEN count(*) >= 2 AND min(dep_delay) < max(dep_delay)
       THEN regr_slope(arr_delay, dep_delay) END AS slope,
  CASE WHEN count(*) >= 2 AND min(dep_delay) < max(dep_delay)
       THEN regr_intercept(arr_delay, dep_delay) END AS intercept
FROM ({VALID_FLIGHT_ROWS_SQL})
WHERE dest IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY dest
"""

HUB_REACHABILITY_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT origin AS src, dest AS dst FROM ({VALID_FLIGHT_ROWS_SQL})
  WHERE origin IS NOT NULL AND dest IS NOT NULL AND origin <> dest
), r(node, hops) AS (
  SELECT 'QHB', 0
  UNION
  SELECT e.dst, r.hops + 1 FROM r JOIN e ON e.src = r.node WHERE r.hops < 64
)
SELECT node AS airport, min(hops)::INTEGER AS legs FROM r
WHERE node <> 'QHB' GROUP BY node
"""

AIRPORT_SCORECARD_SQL = f"""
WITH v AS ({VALID_FLIGHT_ROWS_SQL}), r AS (
  SELECT origin AS airport, year, month, 1 AS leaves, coalesce(cancelled, 0) = 1 AS off, dep_delay AS delay FROM v
  UNION ALL
  SELECT dest, year, month, 0, coalesce(cancelled, 0) = 1, arr_delay FROM v
)
SELECT airport, year, month,
  count(*) FILTER (WHERE leaves = 1) AS n_departures,
  count(*) FILTER (WHERE leaves = 1 AND off) AS n_cancelled,
  count(*) FILTER (WHERE leaves = 0 AND NOT off) AS n_arrivals,
  avg((delay < 15)::INTEGER) FILTER (WHERE leaves = 1 AND NOT off) AS dep_on_time,
  avg((delay < 15)::INTEGER) FILTER (WHERE leaves = 0 AND NOT off) AS arr_on_time
FROM r WHERE airport IS NOT NULL GROUP BY airport, year, month
"""

REPEAT_DELIVERIES_SQL = f"""
WITH v AS (
  SELECT source_file, line_no,
    first_value(source_file) OVER w AS first_file, first_value(line_no) OVER w AS first_line_no,
    row_number() OVER w AS n
  FROM ({CLASSIFIED_FLIGHT_LINES_SQL}) WHERE kind = 'valid'
  WINDOW w AS (PARTITION BY year, month, day, origin, dest, dep_delay, arr_delay, cancelled
               ORDER BY arrived_at, source_file, line_no)
)
SELECT source_file, line_no, first_file, first_line_no FROM v WHERE n > 1
"""

RUN_REPORTS_SQL = f"""
SELECT 'destination' AS report, NULL::INTEGER AS month, 1 AS position, NULL AS origin, dest,
  NULL::BIGINT AS n_flights, avg_arr_delay FROM ({LAX_AVERAGE_DELAY_SQL})
UNION ALL
SELECT 'top_routes', NULL, row_number() OVER (ORDER BY n_flights DESC, origin NULLS FIRST, dest NULLS FIRST)::INTEGER,
  origin, dest, n_flights, avg_arr_delay FROM ({TOP_ROUTES_BY_VOLUME_SQL})
UNION ALL
SELECT 'monthly_routes', month, rank::INTEGER, origin, dest, n_flights, NULL FROM ({MONTHLY_TOP_ROUTES_SQL})
"""
