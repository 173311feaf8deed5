"""Indicator job: header parsing, panel, statistics and rankings."""

from __future__ import annotations

import decimal
import math
import random

import pytest
from pyspark.sql import functions as F

from tablework.functions.text import percent_label
from tablework.jobs import indicators as J
from tablework.plans import indicators as ind
from tablework.plans import indicators_sql as S
from tests.conftest import duck, same_rows

LINE_SCHEMA = "source_file string, line_no int, line string"


def file_rows(name, header_years, rows, bom=True):
    pre = ['﻿"Data Source","Made-up statistics",' if bom else '"Data Source","x",', "",
           '"Last Updated Date","2026-01-01",', ""]
    head = ",".join(['"Country Name"', '"Country Code"', '"Indicator Name"', '"Indicator Code"']
                    + [f'"{y}"' for y in header_years]) + ","
    out = pre + [head]
    for name_, code, values in rows:
        vals = ",".join("" if v is None else f'"{v}"' for v in values)
        quoted = name_.replace('"', '""')
        out.append(f'"{quoted}","{code}","Made-up indicator","IND.X",{vals},')
    return [(name, i, line) for i, line in enumerate(out, start=1)]


# A made-up panel with growth measured from 2020 to 2023.
PANEL = [
    ("Alpha", "AAA", [1, 2, 4, 8]),
    ("Gap", "GAP", [1, None, 2, 4]),
    ("Zero", "ZRO", [0, 1, 2, 3]),
    ("Flat", "FLT", [5, 5, 5, 5]),
    ("Nil", "NIL", [0, 0, 0, 0]),
    ("One", "ONE", [None, None, None, 6]),
    ('North "Q", Land', "LAC", [2, 2, 2, 2]),
]


@pytest.fixture()
def panel(spark):
    rows = file_rows("API_IND.X_DS2_en_csv_v2_1.csv", [2020, 2021, 2022, 2023], PANEL)
    rows += [("notes.txt", 1, "ignored")]
    return ind.load_panel(spark.createDataFrame(rows, LINE_SCHEMA))


def test_panel_and_summary(spark, panel):
    assert panel.count() == 7 * 4
    names = {r.country for r in panel.select("country").distinct().collect()}
    assert 'North "Q", Land' in names
    s = {r.country_code: r for r in ind.series_summary(ind.last_observations(panel, 10)).collect()}
    assert s["AAA"].mean_value == 3.75 and s["AAA"].median_value == 3.0 and s["AAA"].cagr == 1.0
    assert math.isclose(s["GAP"].mean_value, 7 / 3) and s["GAP"].median_value == 2.0
    assert s["GAP"].cagr == 1.0
    assert s["ZRO"].cagr == 0.0 and s["FLT"].cagr == 0.0 and s["NIL"].cagr == 0.0
    assert s["ONE"].cagr is None and s["ONE"].n_obs == 1
    e = {r.country_code: r for r in ind.cagr_elapsed_years(ind.last_observations(panel, 10)).collect()}
    assert math.isclose(e["GAP"].cagr_years, 4 ** (1 / 3) - 1)


def test_growth_and_ranks(spark, panel):
    codes = spark.createDataFrame([("LAC", "bench"), ("LAC", "bench")], "code string, label string")
    g = ind.growth_between(ind.exclude_aggregates(panel, codes), 2020, 2023)
    r = {x.country_code: x for x in ind.growth_rankings(g).collect()}
    assert set(r) == {"AAA", "GAP", "ZRO", "FLT"}
    assert (r["AAA"].rank_abs, r["GAP"].rank_abs, r["ZRO"].rank_abs, r["FLT"].rank_abs) == (1, 2, 2, 4)
    assert r["ZRO"].rel_growth == float("inf") and r["ZRO"].rank_rel == 1
    assert (r["AAA"].rank_rel, r["GAP"].rank_rel, r["FLT"].rank_rel) == (2, 3, 4)
    top2 = ind.top_growth(g, "abs", 2).collect()
    assert len(top2) == 3
    labels = {x.country_code: x.label for x in ind.chart_leaders(ind.top_growth(g, "abs", 10)).collect()}
    assert labels["AAA"] == "+7.00%" and labels["FLT"] == "+0.00%"


def test_benchmark_keeps_gaps(spark, panel):
    b = ind.benchmark_comparison(panel, "LAC", 2021).filter(F.col("country_code") == "GAP").collect()
    assert sorted((x.year, x.value, x.benchmark_value) for x in b) == [
        (2021, None, 2.0), (2022, 2.0, 2.0), (2023, 4.0, 2.0)]


def test_no_file_is_an_error(spark):
    lines = spark.createDataFrame([("other.csv", 1, "x")], LINE_SCHEMA)
    with pytest.raises(FileNotFoundError):
        ind.discover(lines)


@pytest.mark.parametrize(
    "query, sql",
    [
        (J.indicator_file_discovery, S.INDICATOR_FILES_SQL),
        (J.indicator_header_columns, S.INDICATOR_HEADER_COLUMNS_SQL),
        (J.indicator_panel_load, S.INDICATOR_PANEL_SQL),
        (J.exclude_aggregate_rows, S.EXCLUDED_PANEL_SQL),
        (J.last_n_observations, S.LAST_N_OBSERVATIONS_SQL),
        (J.entity_series_summary, S.ENTITY_SERIES_SUMMARY_SQL),
        (J.cagr_elapsed_years, S.CAGR_ELAPSED_YEARS_SQL),
        (J.named_entity_summary, S.NAMED_ENTITY_SUMMARY_SQL),
        (J.growth_between_years, S.GROWTH_BETWEEN_YEARS_SQL),
        (J.growth_rankings, S.GROWTH_RANKINGS_SQL),
        (J.top_absolute_growth, S.TOP_ABSOLUTE_GROWTH_SQL),
        (J.top_relative_growth, S.TOP_RELATIVE_GROWTH_SQL),
        (J.benchmark_comparison, S.BENCHMARK_COMPARISON_SQL),
        (J.named_entity_vs_benchmark, S.NAMED_ENTITY_VS_BENCHMARK_SQL),
        (J.indicator_coverage, S.INDICATOR_COVERAGE_SQL),
        (J.indicator_reports, S.INDICATOR_REPORTS_SQL),
        (J.indicator_gap_fill, S.FILLED_SERIES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_against_sql(spark, sf001, query, sql):
    same_rows(query(spark, sf001).collect(), duck(sf001, sql), rel=1e-9)


def test_year_quantiles_within_tolerance(spark, sf001):
    got = {(r.indicator_code, r.year): r for r in J.indicator_year_quantiles_approx(spark, sf001).collect()}
    vals = {}
    for ic, y, v in duck(sf001, f"SELECT indicator_code, year, value FROM ({S.EXCLUDED_PANEL_SQL}) "
                                "WHERE value IS NOT NULL"):
        vals.setdefault((ic, y), []).append(v)
    assert set(got) == set(vals)
    for k, vs in vals.items():
        n = len(vs)
        assert got[k].n == n
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90)):
            assert v in vs
            assert sum(x < v for x in vs) <= q * n + 0.01 * n + 1
            assert sum(x <= v for x in vs) >= q * n - 0.01 * n - 1


def test_gaps_are_filled_between_observed_years(spark):
    rows = [("A", "X", 2000, None), ("A", "X", 2001, 1.0), ("A", "X", 2002, None), ("A", "X", 2005, 5.0), ("A", "X", 2006, None),
            ("A", None, 2001, 3.0), ("A", None, 2002, 4.0), ("B", "X", 2001, None)]
    panel = spark.createDataFrame(rows, "indicator_code string, country_code string, year int, value double")
    got = {(r.country_code, r.year): (r.value, r.filled) for r in ind.fill_gaps(panel).collect()}
    assert got == {
        ("X", 2001): (1.0, False), ("X", 2002): (2.0, True), ("X", 2003): (3.0, True), ("X", 2004): (4.0, True), ("X", 2005): (5.0, False),
        (None, 2001): (3.0, False), (None, 2002): (4.0, False),
    }


def test_percentages_are_rounded_on_the_exact_value(spark):
    draw = random.Random(1)
    values = [0.0, -0.0001, 0.0005, 0.0625, 1.0005, 2.0015, -6.25, 4096.0005, 1e-300, 2.0**-22, 2.0**53 - 0.5]
    values += [draw.uniform(-1, 1) * 10 ** draw.randint(-5, 12) for _ in range(500)] + [draw.randint(-(10**7), 10**7) / 2000 for _ in range(500)]
    rows = spark.createDataFrame(list(enumerate(values + [None, math.nan, math.inf])), "i int, x double")
    got = dict(rows.select("i", percent_label(F.col("x"))).collect())
    with decimal.localcontext(prec=400):
        for i, x in enumerate(values):
            size = abs(decimal.Decimal(x)).quantize(decimal.Decimal("0.001"), decimal.ROUND_HALF_UP)
            assert got[i] == f"{'-' if x < 0 else ''}{size}%"
    assert [got[len(values) + i] for i in range(3)] == [None] * 3


def test_printed_metrics_of_one_country(spark):
    rows = file_rows("API_X.csv", [2001, 2002, 2004], [("Veloria", "VEL", [4, None, 9]), ("Other", "OTH", [1, 1, 1])])
    panel = ind.load_panel(spark.createDataFrame(rows, LINE_SCHEMA))
    assert [tuple(r) for r in ind.printed_metrics(panel, "VELORIA").collect()] == [
        ("IND.X", "VEL", "Veloria", "2001 - 2004", "6.500%", "6.500%", "125.000%")
    ]
    assert ind.printed_metrics(panel).count() == 2


def test_correlations_with_one_indicator(spark):
    panel = spark.createDataFrame(
        [("A", c, y, v) for c, y, v in [("P", 1, 1.0), ("P", 2, 2.0), ("Q", 1, 4.0), ("Q", 2, None), (None, 1, 9.0)]]
        + [("B", c, y, v) for c, y, v in [("P", 1, 10.0), ("P", 2, 8.0), ("Q", 1, 4.0), ("Q", 2, 5.0), (None, 1, 9.0)]]
        + [("C", "P", 1, 0.1), ("C", "P", 2, 0.1), ("D", "Z", 1, 1.0), ("E", "P", 1, 3.0), (None, "P", 1, 3.0)],
        "indicator_code string, country_code string, year int, value double",
    )
    got = {r.indicator_code: tuple(r)[1:] for r in ind.correlations(panel).collect()}
    assert got.pop("B") == (3, 2, pytest.approx(-1.0))
    assert got == {"C": (2, 1, None), "D": (0, 0, None), "E": (1, 1, None)}
    assert {r.indicator_code for r in ind.correlations(panel, "E").collect()} == {"A", "B", "C", "D"}


def test_correlations_match_sql(spark, sf001):
    same_rows(J.indicator_correlations(spark, sf001).collect(), duck(sf001, S.INDICATOR_CORRELATIONS_SQL))
