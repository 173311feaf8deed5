"""Price job: cleaning, candidate extraction, strategy order, robots verdicts, rejects."""

from __future__ import annotations

import datetime as dt
import random
import statistics
import urllib.robotparser

import pytest
from pyspark.sql import functions as F

from tablework.functions.html_candidates import page_candidates
from tablework.functions.text import clean_price, usd_label
from tablework.jobs import prices as J
from tablework.plans import prices as pr
from tests.tables_helpers import pages_df, robots_df


@pytest.mark.parametrize(
    "text, expected",
    [
        ("$67,542.30", 67542.30), ("  $1,234.56  ", 1234.56), ("500", 500.0), ("", None),
        ("n/a", None), ("1.2.3", None), ("-$5", 5.0), ("1.234,56", 1.23456), (".", None),
        ("٥٠٠", None), (None, None),
    ],
)
def test_clean_price(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(clean_price(F.col("t"))).first()[0]
    assert got == expected


# Made-up pages for the strategy order.
PAGES = [
    (1, '<div class="a priceValue"><i>$8</i>,<i>120.5</i></div><p>$3</p>', 8120.5, "selector"),
    (2, '<p>$17</p><meta content="0.25" property="og:price:amount">', 0.25, "meta"),
    (3, '<div class="priceValue">$1</div><meta name="twitter:data1" content="2"><p>$3</p>', 1.0, "selector"),
    (4, '<div class="priceValue">n/a</div><meta name="twitter:data1" content="$2">', 2.0, "meta"),
    (5, '<meta property="og:price:amount" content=""><meta name="twitter:data1" content="$2"><p>$3</p>', 3.0, "text"),
    (6, "<p>$1.2.3</p><p>$4</p>", 4.0, "text"),
    (7, "<div><span>$1</span> <span>2</span></div>", 12.0, "text"),
    (8, "<p>only $5 today</p>", None, None),
    (9, '<span class="sc-a-0/sc-b.sc-c-0 x">$10 <b>+2.5%</b></span><div class="priceValue">$7</div>', 102.5, "selector"),
    (10, '<span class="sc-abc-0">$9</span><p>$8</p>', 9.0, "text"),
    (11, '<!-- <p>$99</p> --><script>var p = "</p>$98";</script><p>$5<p>$6</p>', 6.0, "text"),
    (12, '<span class="sc-a-0/sc-b.sc-c-0">oops</span><div class="priceValue">$7</div><p>$1</p>', 7.0, "text"),
]


def test_candidates_by_hand():
    sel, meta, dollars = page_candidates(PAGES[10][1])
    assert (sel, meta) == (None, None)
    assert dollars == ["$6"]
    sel, meta, dollars = page_candidates(PAGES[6][1])
    assert dollars == ["$12", "$1"]
    assert page_candidates(None) is None
    # a '<' that opens no tag does not end a text
    assert page_candidates('<div class="priceValue">$5 < $6 now</div>')[0] == "$5 < $6 now"


def test_extract_prices(spark):
    pages = pages_df(spark, [(pid, html) for pid, html, _, _ in PAGES])
    got = {r.page_id: (r.price, r.strategy) for r in pr.extract_prices(pages).collect()}
    assert got == {pid: (price, strat) for pid, _, price, strat in PAGES}


def test_candidates_parse_once(spark):
    pages = pages_df(spark, [(pid, html) for pid, html, _, _ in PAGES])
    plan = pr.extract_prices(pages)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


# Made-up robots.txt bodies for the matching rules.
ROBOTS = [
    ("first.test", 200, "User-agent: *\nDisallow: /a\nAllow: /a/b\n"),
    ("empty.test", 200, "User-agent: *\nDisallow:\n"),
    ("named.test", 200, "User-agent: *\nDisallow: /\n\nUser-agent: Mozilla\nAllow: /\n"),
    ("forbid.test", 403, ""),
    ("gone.test", 404, ""),
    ("broken.test", 500, ""),
    ("crlf.test", 200, "# comment\r\nuser-AGENT: moz\r\nCrawl-delay: 3\r\nDisallow: /x?\r\n"),
    ("late.test", 200, "Disallow: /early\nUser-agent: *\nUser-agent: pricebot\nDisallow: /b\n"),
    ("slow.test", 200, "User-agent: Mozilla\nCrawl-delay: 9\n\nUser-agent: *\nDisallow: /\n"),
    ("escape.test", 200, "User-agent: *\nDisallow: /x y\n"),
    ("dropped.test", 200, "User-agent: Mozilla\n\nUser-agent: *\nDisallow: /c\n"),
]
URLS = [
    (1, "https://first.test/a/b/c", False),
    (2, "https://first.test/z", True),
    (3, "https://empty.test/anything", True),
    (4, "https://named.test/p", True),
    (5, "https://forbid.test/p", False),
    (6, "https://gone.test/p", True),
    (7, "https://broken.test/p", False),
    (8, "https://CRLF.test/x?q=1", False),
    (9, "https://crlf.test/y", True),
    (10, "https://late.test/early", True),
    (11, "https://late.test/b", False),
    (12, "https://dropped.test/c", False),
    (13, "https://nobody.test/p", True),
    (14, "https://slow.test/p", True),
    (15, "https://escape.test/x%20y%zz", False),
]


def test_robots_verdicts(spark):
    pages = pages_df(spark, [(pid, "<p>$1</p>") for pid, _, _ in URLS], urls={p: u for p, u, _ in URLS})
    got = {r.page_id: r.allowed for r in pr.robots_verdicts(pages, robots_df(spark, ROBOTS)).collect()}
    assert got == {pid: ok for pid, _, ok in URLS}


def _stdlib_verdict(status, body, url):
    if status in (401, 403) or 500 <= status <= 599:
        return False
    if 400 <= status <= 499:
        return True
    rp = urllib.robotparser.RobotFileParser()
    rp.parse(body.splitlines())
    return rp.can_fetch(pr.USER_AGENT, url)


def test_verdicts_match_standard_library(spark, sf001):
    got = {r.page_id: r.allowed for r in J.robots_verdicts(spark, sf001).collect()}
    robots = {r.host: (r.status, r.body) for r in spark.read.parquet(f"{sf001}/robots_files.parquet").collect()}
    pages = spark.read.parquet(f"{sf001}/fetched_pages.parquet").select("page_id", "url").collect()
    for p in pages:
        host = p.url.split("/")[2].lower()
        want = True if host not in robots else _stdlib_verdict(*robots[host], p.url)
        assert got[p.page_id] == want, (p.url, robots.get(host))


def test_every_page_once(spark, sf001):
    prices = J.page_price_extraction(spark, sf001)
    rejects = J.page_rejects(spark, sf001)
    ids = [r.page_id for r in prices.select("page_id").collect()] + [
        r.page_id for r in rejects.select("page_id").collect()]
    n = spark.read.parquet(f"{sf001}/fetched_pages.parquet").count()
    assert len(ids) == len(set(ids)) == n
    assert prices.filter(F.col("price").isNull()).count() == 0


def test_usd_label(spark):
    df = spark.createDataFrame([(67542.3,), (0.125,), (1234567.891,)], "p double")
    assert [r[0] for r in df.select(usd_label(F.col("p"))).collect()] == [
        "$67542.30 USD", "$0.13 USD", "$1234567.89 USD"]


def test_verdicts_at_fetch_follow_the_policy_in_force(spark):
    # made-up readings of one host: open, closed, failed, open again
    day = dt.datetime(2025, 6, 1)
    closed, opened = "User-agent: *\nDisallow: /\n", "User-agent: *\nAllow: /\n"
    readings = [(10, 200, opened), (20, 200, closed), (30, 404, ""), (40, 403, ""), (50, 200, opened)]
    history = spark.createDataFrame(
        [("shop.test", status, body, day + dt.timedelta(days=d)) for d, status, body in readings * 2],
        "host string, status int, body string, fetched_at timestamp_ntz",
    )
    pages = spark.createDataFrame(
        [(d, "https://SHOP.test/a", day + dt.timedelta(days=d)) for d in range(5, 60, 5)] + [(99, "https://other.test/", day)],
        "page_id bigint, url string, fetched_at timestamp_ntz",
    )
    got = {r.page_id: (r.policy_fetched_at and (r.policy_fetched_at - day).days, r.allowed) for r in pr.verdicts_at_fetch(pages, history).collect()}
    assert got == {
        5: (None, True), 10: (10, True), 15: (10, True), 20: (20, False), 25: (20, False), 30: (30, True), 35: (30, True),
        40: (40, False), 45: (40, False), 50: (50, True), 55: (50, True), 99: (None, True),
    }


def test_verdicts_at_fetch_match_standard_library(spark, sf001):
    got = {r.page_id: r for r in J.robots_verdicts_at_fetch(spark, sf001).collect()}
    history = {}
    for r in sorted(spark.read.parquet(f"{sf001}/robots_history.parquet").collect(), key=lambda r: r.fetched_at):
        history.setdefault(r.host, []).append(r)
    pages = spark.read.parquet(f"{sf001}/fetched_pages.parquet").select("page_id", "url", "fetched_at").collect()
    assert len(got) == len(pages)
    for p in pages:
        known = [r for r in history.get(p.url.split("/")[2].lower(), []) if r.fetched_at <= p.fetched_at]
        assert got[p.page_id].policy_fetched_at == (known[-1].fetched_at if known else None)
        assert got[p.page_id].allowed == (not known or _stdlib_verdict(known[-1].status, known[-1].body, p.url))


def test_policies_are_parsed_once(spark):
    plan = pr.host_policies(robots_df(spark, ROBOTS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("posexplode") == 1


def test_price_history_by_hand(spark):
    t = dt.datetime(2025, 6, 1, 12)
    rows = [
        (1, "https://a.test/en/currencies/coin/?x=currencies", t, 4.0), (2, "https://b.test/currencies/coin", t, 2.0),
        (3, "https://a.test/currencies/coin/", t.replace(hour=1), 9.0), (4, "https://a.test/currencies/coin/", t.replace(day=4), 0.0),
        (5, "https://a.test/currencies/coin/", t.replace(day=9), 5.0), (6, "https://a.test/currencies//", t, 1.0), (7, "https://a.test/coin/", t, 1.0),
    ]
    prices = spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp_ntz, price double")
    got = [tuple(r) for r in pr.price_history(prices).orderBy("day").collect()]
    assert got == [
        ("coin", dt.date(2025, 6, 1), 3, 2.0, 9.0, 2.0, None), ("coin", dt.date(2025, 6, 4), 1, 0.0, 0.0, 0.0, -100.0),
        ("coin", dt.date(2025, 6, 9), 1, 5.0, 5.0, 5.0, None),
    ]


def test_exact_medians_of_uneven_groups(spark):
    draw = random.Random(3)
    groups = {"most": [draw.lognormvariate(0, 2) for _ in range(40_001)], "ties": [1.0] * 500 + [2.0] * 500, "one": [7.0], "two": [1.0, 2.0]}
    groups |= {f"g{n}": [draw.randint(0, 9) / 4 for _ in range(n)] for n in range(3, 60)}
    groups["even"] = [float(i) for i in range(20_000)]
    rows = [(k, v) for k, values in groups.items() for v in values] + [("one", None), (None, 1.0)]
    got = dict(pr.exact_medians(spark.createDataFrame(rows, "k string, v double"), "k", "v").collect())
    assert got == {k: statistics.median(v) for k, v in groups.items()}


def test_suspect_prices(spark):
    t = dt.datetime(2025, 6, 1)
    values = [1.0, 2.0, 4.0, 4.1, 0.9]
    prices = spark.createDataFrame(
        [(i, "https://a.test/currencies/c/", t, v, "text") for i, v in enumerate(values)] + [(9, "https://a.test/currencies/d/", t, 5.0, "meta")],
        "page_id bigint, url string, fetched_at timestamp_ntz, price double, strategy string",
    )
    assert {tuple(r) for r in pr.suspect_prices(prices).collect()} == {(3, "c", "text", 4.1, 2.0), (4, "c", "text", 0.9, 2.0)}


def test_successful_fetches(spark):
    states = {1: 200, 2: 301, 3: 399, 4: 400, 5: 404, 6: 503, 7: 599, 8: 600, 9: None}
    pages = spark.createDataFrame(list(states.items()), "page_id int, status int")
    assert {r.page_id for r in pr.successful_fetches(pages).collect()} == {1, 2, 3, 8}
