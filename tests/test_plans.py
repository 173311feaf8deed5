"""Physical plans: the operators Spark should pick for each report."""

from __future__ import annotations

from tablework.jobs import flights, indicators, prices, reviews


def plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_without_full_sort(spark, sf0001):
    p = plan(flights.top_routes_by_volume(spark, sf0001))
    assert "TakeOrderedAndProject" in p


def test_group_limit_after_window(spark, sf0001):
    p = flights.monthly_top_routes(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in p


def test_line_split_runs_once_and_scan_is_pruned(spark, sf0001):
    df = flights.route_stats(spark, sf0001)
    p = df._jdf.queryExecution().executedPlan().toString()
    assert p.count("regexp_extract_all") == 1
    scan = [line for line in p.splitlines() if "ReadSchema" in line][0]
    assert "struct<line_no:int,line:string>" in scan


def test_robots_policy_is_broadcast(spark, sf0001):
    p = plan(prices.robots_verdicts(spark, sf0001))
    assert "BroadcastHashJoin" in p


def test_keep_best_combines_map_side(spark, sf0001):
    p = plan(reviews.best_review_per_key(spark, sf0001))
    assert "partial_max" in p
    assert "Window" not in p


def test_aggregate_codes_broadcast(spark, sf0001):
    p = plan(indicators.exclude_aggregate_rows(spark, sf0001))
    assert "BroadcastHashJoin" in p and "LeftAnti" in p


def test_growth_ranks_share_one_shuffle(spark, sf0001):
    p = plan(indicators.growth_rankings(spark, sf0001))
    final = p.split("== Initial Plan ==")[0]
    window_inputs = [l for l in final.splitlines() if "Exchange hashpartitioning(indicator_code#" in l
                     and "country_code" not in l]
    assert len(window_inputs) == 1
