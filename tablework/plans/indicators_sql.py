"""SQL restatements (DuckDB dialect) for the indicator reports over ``indicator_lines``,
``aggregate_codes`` and ``indicator_meta``."""

_FIELDS = r"""list_transform(
    regexp_extract_all(',' || regexp_replace(text, '^\x{FEFF}', ''), ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda x: CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(x[2:-2], '""', '"') ELSE x END)"""

INDICATOR_FILES_SQL = """
SELECT source_file, count(*)::BIGINT AS n_lines,
  row_number() OVER (ORDER BY source_file)::INTEGER AS position
FROM indicator_lines WHERE starts_with(source_file, 'API_') AND suffix(source_file, '.csv')
GROUP BY source_file
"""

_LINES = f"""
SELECT source_file, line_no, {_FIELDS} AS fld FROM (
  SELECT source_file, line_no,
    CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS text
  FROM indicator_lines WHERE starts_with(source_file, 'API_') AND suffix(source_file, '.csv'))
WHERE line_no >= 5 AND text <> ''
"""

INDICATOR_HEADER_COLUMNS_SQL = f"""
SELECT source_file, i::INTEGER AS position, fld[i] AS raw_name,
  CASE WHEN translate(lower(regexp_replace(fld[i], '^\\s+|\\s+$', '', 'g')), ' /-', '___') = 'country_name'
       THEN 'country'
       ELSE translate(lower(regexp_replace(fld[i], '^\\s+|\\s+$', '', 'g')), ' /-', '___') END AS column_name
FROM ({_LINES}) l, range(1, len(fld) + 1) t(i)
WHERE line_no = 5 AND fld[i] <> ''
"""

INDICATOR_PANEL_SQL = f"""
WITH h AS ({INDICATOR_HEADER_COLUMNS_SQL}),
layout AS (
  SELECT source_file,
    min(position) FILTER (WHERE column_name = 'country') AS pc,
    min(position) FILTER (WHERE column_name = 'country_code') AS pk,
    min(position) FILTER (WHERE column_name = 'indicator_code') AS pi
  FROM h GROUP BY source_file
),
years AS (
  SELECT source_file, position, raw_name::INTEGER AS year FROM h
  WHERE regexp_full_match(raw_name, '[0-9]+')
)
SELECT d.source_file, d.line_no, NULLIF(d.fld[l.pc], '') AS country,
  NULLIF(d.fld[l.pk], '') AS country_code, NULLIF(d.fld[l.pi], '') AS indicator_code,
  y.year, TRY_CAST(NULLIF(d.fld[y.position], '') AS DOUBLE) AS value
FROM ({_LINES}) d JOIN layout l USING (source_file) JOIN years y USING (source_file)
WHERE d.line_no > 5
"""

EXCLUDED_PANEL_SQL = f"""
SELECT * FROM ({INDICATOR_PANEL_SQL}) p
WHERE p.country_code IS NULL OR p.country_code NOT IN (SELECT code FROM aggregate_codes)
"""

LAST_N_OBSERVATIONS_SQL = f"""
SELECT indicator_code, country_code, year, value FROM (
  SELECT *, row_number() OVER (PARTITION BY indicator_code, country_code
     ORDER BY year DESC, source_file DESC, line_no DESC) AS rn
  FROM ({INDICATOR_PANEL_SQL}) WHERE value IS NOT NULL) WHERE rn <= 10
"""

ENTITY_SERIES_SUMMARY_SQL = f"""
SELECT indicator_code, country_code, min(year) AS first_year, max(year) AS last_year,
  count(*)::BIGINT AS n_obs, avg(value) AS mean_value, median(value) AS median_value,
  CASE WHEN arg_min(value, year) <= 0 THEN 0.0
       WHEN count(*) >= 2 THEN pow(arg_max(value, year) / arg_min(value, year), 1.0 / (count(*) - 1)) - 1
  END AS cagr
FROM ({LAST_N_OBSERVATIONS_SQL}) GROUP BY indicator_code, country_code
"""

CAGR_ELAPSED_YEARS_SQL = f"""
SELECT indicator_code, country_code, min(year) AS first_year, max(year) AS last_year,
  CASE WHEN arg_min(value, year) <= 0 THEN 0.0
       WHEN max(year) > min(year)
       THEN pow(arg_max(value, year) / arg_min(value, year), 1.0 / (max(year) - min(year))) - 1
  END AS cagr_years
FROM ({LAST_N_OBSERVATIONS_SQL}) GROUP BY indicator_code, country_code
"""

NAMED_ENTITY_SUMMARY_SQL = f"""
SELECT s.*, e.country FROM ({ENTITY_SERIES_SUMMARY_SQL}) s
JOIN (SELECT DISTINCT indicator_code, country_code, country FROM ({INDICATOR_PANEL_SQL})
      WHERE lower(country) = 'veloria') e
  ON s.indicator_code IS NOT DISTINCT FROM e.indicator_code
 AND s.country_code IS NOT DISTINCT FROM e.country_code
"""

GROWTH_BETWEEN_YEARS_SQL = f"""
SELECT indicator_code, country_code, country, v1 - v0 AS abs_growth,
  CASE WHEN v0 <> 0 THEN (v1 - v0) / v0
       WHEN v1 - v0 > 0 THEN 'inf'::DOUBLE WHEN v1 - v0 < 0 THEN '-inf'::DOUBLE END AS rel_growth
FROM (
  SELECT indicator_code, country_code, min(country) AS country,
    max(value) FILTER (WHERE year = 2012) AS v0, max(value) FILTER (WHERE year = 2022) AS v1
  FROM ({EXCLUDED_PANEL_SQL}) WHERE year IN (2012, 2022) GROUP BY indicator_code, country_code)
WHERE v0 IS NOT NULL AND v1 IS NOT NULL AND NOT (v0 = 0 AND v1 - v0 = 0)
"""

GROWTH_RANKINGS_SQL = f"""
SELECT *, rank() OVER (PARTITION BY indicator_code ORDER BY abs_growth DESC)::INTEGER AS rank_abs,
  rank() OVER (PARTITION BY indicator_code ORDER BY rel_growth DESC)::INTEGER AS rank_rel
FROM ({GROWTH_BETWEEN_YEARS_SQL})
"""

TOP_ABSOLUTE_GROWTH_SQL = f"""
SELECT indicator_code, country_code, country, abs_growth, rank_abs
FROM ({GROWTH_RANKINGS_SQL}) WHERE rank_abs <= 10
"""

TOP_RELATIVE_GROWTH_SQL = f"""
SELECT indicator_code, country_code, country, rel_growth, rank_rel
FROM ({GROWTH_RANKINGS_SQL}) WHERE rank_rel <= 10
"""

BENCHMARK_COMPARISON_SQL = f"""
WITH p AS (SELECT * FROM ({INDICATOR_PANEL_SQL}) WHERE year >= 2010),
b AS (SELECT indicator_code, year, max(value) AS benchmark_value FROM p
      WHERE country_code = 'LAC' GROUP BY indicator_code, year)
SELECT p.indicator_code, p.country_code, p.country, p.year, p.value, b.benchmark_value
FROM p LEFT JOIN b ON p.indicator_code = b.indicator_code AND p.year = b.year
"""

NAMED_ENTITY_VS_BENCHMARK_SQL = f"""
SELECT * FROM ({BENCHMARK_COMPARISON_SQL}) WHERE lower(country) = 'veloria'
"""

INDICATOR_COVERAGE_SQL = f"""
SELECT p.indicator_code, m.indicator_name, m.source_organization,
  (count(DISTINCT p.country_code) + max(CASE WHEN p.country_code IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_series,
  count(p.value)::BIGINT AS n_values,
  min(p.year) FILTER (WHERE p.value IS NOT NULL) AS first_year,
  max(p.year) FILTER (WHERE p.value IS NOT NULL) AS last_year
FROM ({INDICATOR_PANEL_SQL}) p LEFT JOIN indicator_meta m ON p.indicator_code = m.indicator_code
GROUP BY p.indicator_code, m.indicator_name, m.source_organization
"""

INDICATOR_REPORTS_SQL = f"""
WITH s AS (SELECT indicator_code, country_code, min(country) AS country
           FROM ({EXCLUDED_PANEL_SQL}) GROUP BY indicator_code, country_code),
l AS (SELECT indicator_code, country_code, year, value FROM (
        SELECT *, row_number() OVER (PARTITION BY indicator_code, country_code
           ORDER BY year DESC, source_file DESC, line_no DESC) AS rn
        FROM ({EXCLUDED_PANEL_SQL}) WHERE value IS NOT NULL) WHERE rn <= 10),
m AS (SELECT indicator_code, country_code, min(year) AS first_year, max(year) AS last_year,
        count(*)::BIGINT AS n_obs, avg(value) AS mean_value, median(value) AS median_value,
        CASE WHEN arg_min(value, year) <= 0 THEN 0.0
             WHEN count(*) >= 2 THEN pow(arg_max(value, year) / arg_min(value, year), 1.0 / (count(*) - 1)) - 1
        END AS cagr
      FROM l GROUP BY indicator_code, country_code),
g AS ({GROWTH_RANKINGS_SQL})
SELECT s.indicator_code, s.country_code, s.country, m.first_year, m.last_year, m.n_obs,
  m.mean_value, m.median_value, m.cagr, g.abs_growth, g.rel_growth, g.rank_abs, g.rank_rel
FROM s
LEFT JOIN m ON s.indicator_code IS NOT DISTINCT FROM m.indicator_code
           AND s.country_code IS NOT DISTINCT FROM m.country_code
LEFT JOIN g ON s.indicator_code IS NOT DISTINCT FROM g.indicator_code
           AND s.country_code IS NOT DISTINCT FROM g.country_code
"""

FILLED_SERIES_SQL = f"""
WITH o AS (
  SELECT indicator_code, country_code, year, value,
    lead(year) OVER w AS next_year, lead(value) OVER w AS next_value
  FROM ({INDICATOR_PANEL_SQL}) WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY indicator_code, country_code ORDER BY year)
)
SELECT indicator_code, country_code, y::INTEGER AS year,
  CASE WHEN y = year THEN value ELSE value + (next_value - value) * (y - year) / (next_year - year) END AS value,
  y > year AS filled
FROM o, unnest(range(year, coalesce(next_year, year + 1))) t(y)
"""

INDICATOR_CORRELATIONS_SQL = f"""
WITH panel AS ({EXCLUDED_PANEL_SQL}),
chosen AS (SELECT country_code, year, value FROM panel
  WHERE value IS NOT NULL AND indicator_code = (SELECT min(indicator_code) FROM panel))
SELECT p.indicator_code, count(p.value) FILTER (c.value IS NOT NULL) AS n_pairs,
  count(DISTINCT p.country_code) FILTER (c.value IS NOT NULL AND p.value IS NOT NULL) AS n_countries,
  CASE WHEN count(DISTINCT p.value) FILTER (c.value IS NOT NULL) > 1 AND count(DISTINCT c.value) FILTER (p.value IS NOT NULL) > 1
    THEN corr(p.value, c.value) END AS correlation
FROM panel p LEFT JOIN chosen c ON p.country_code = c.country_code AND p.year = c.year
WHERE p.indicator_code > (SELECT min(indicator_code) FROM panel)
GROUP BY p.indicator_code
"""
