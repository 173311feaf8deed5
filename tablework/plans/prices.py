"""Price job over stored fetches: robots check, status check, tiered price extraction.

Inputs are a page table ``page_id, url, fetched_at, status, html`` and a robots table
``host, status, body`` with one row per host.  Nothing is fetched: the job reads the
stored markup and policies.  The robots policy of each host is parsed once, with Spark
expressions and windows over its lines, into a small per-host table that is broadcast to
the page scan, so even a host that serves a large share of the pages adds no shuffle.
Markup is parsed once per page (see :mod:`tablework.functions.html_candidates`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.functions.html_candidates import price_candidates
from tablework.functions.text import clean_price, strip_space, usd_label

# The browser agent the job identifies as.
USER_AGENT = (
    "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 "
    "(KHTML, like Gecko) Chrome/120.0.0.0 Safari/537.36"
)
STRATEGIES = ("selector", "meta", "text")

_URL_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/?#]*@)?([^:/?#]*)"
_URL_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"
_URL_QUERY = r"^[^?#]*\?([^#]*)"


def agent_token(agent: str = USER_AGENT) -> str:
    """The product token robots.txt groups are matched against: text before '/', lower."""
    return agent.split("/")[0].lower()


def url_host(url: Column) -> Column:
    """Host of a URL, lower-cased (no user info, no port)."""
    return F.lower(F.regexp_extract(url, _URL_HOST, 1))


def _decoded(c: Column) -> Column:
    """Percent-escapes decoded ('+' stays '+'; malformed escapes are kept as written)."""
    whole = F.regexp_replace(c, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(F.replace(whole, F.lit("+"), F.lit("%2B"))), c)


def url_target(url: Column) -> Column:
    """What robots rules are matched against: the path, plus '?' and the query if any."""
    path = F.regexp_extract(url, _URL_PATH, 1)
    query = F.regexp_extract(url, _URL_QUERY, 1)
    path = F.when(path == "", F.lit("/")).otherwise(path)
    full = F.when(query != "", F.concat(path, F.lit("?"), query)).otherwise(path)
    return _decoded(full)


# ---------------------------------------------------------------- robots.txt


def _groups(robots: DataFrame, *by: str) -> DataFrame:
    """The groups of each robots.txt: ``by..., group_no, agents, lines``, in one pass over its text.

    Bodies of fetches with status 400 or above are not parsed.  Lines split at CR, LF or CRLF;
    an empty line ends the current group; text from '#' is a comment; field names are
    case-insensitive.  Consecutive User-agent lines open one group, a User-agent line after
    rules opens a new one; Allow, Disallow, Crawl-delay and Request-rate are rule lines
    (``lines`` has their pos, kind and value).  A group ended before any rule line is dropped,
    as are rule lines outside any group.
    """
    lines = robots.filter(F.col("status") < 400).select(
        *by, F.posexplode(F.split(F.col("body"), r"\r\n|\r|\n")).alias("pos", "raw")
    )
    content = strip_space(F.regexp_replace(F.col("raw"), "#.*", ""))
    parts = F.split(content, ":", 2)
    key = F.lower(strip_space(F.get(parts, 0)))
    value = strip_space(F.get(parts, 1))
    kind = (
        F.when(F.col("raw") == "", F.lit("blank"))
        .when((content == "") | (F.size(parts) < 2), F.lit(None))
        .when(key == "user-agent", F.lit("ua"))
        .when(key == "allow", F.lit("allow"))
        .when(key == "disallow", F.lit("disallow"))
        .when(key.isin("crawl-delay", "request-rate"), F.lit("delay"))
    )
    typed = lines.select(*by, "pos", kind.alias("kind"), value.alias("value"))
    before = Window.partitionBy(*by).orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*by).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    last_blank = F.max(F.when(F.col("kind") == "blank", F.col("pos"))).over(before)
    last_ua = F.max(F.when(F.col("kind") == "ua", F.col("pos"))).over(before)
    prev_kind = F.last("kind", ignorenulls=True).over(before)
    staged = typed.select(
        "*",
        (last_ua.isNotNull() & (last_blank.isNull() | (last_ua > last_blank))).alias("in_group"),
        ((F.col("kind") == "ua") & (prev_kind.isNull() | (prev_kind != "ua"))).alias("opens"),
    ).withColumn("group_seq", F.sum(F.col("opens").cast("int")).over(upto))

    line = F.struct("pos", "kind", "value")
    is_rule = F.col("kind").isin("allow", "disallow", "delay") & F.col("in_group")
    return (
        staged.groupBy(*by, "group_seq")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("kind") == "ua", line))).alias("agents"),
            F.sort_array(F.collect_list(F.when(is_rule, line))).alias("lines"),
        )
        .filter(F.size("lines") > 0)
        .select(
            *by,
            F.row_number().over(Window.partitionBy(*by).orderBy("group_seq")).cast("int").alias("group_no"),
            F.col("agents.value").alias("agents"),
            "lines",
        )
    )


def _path_rules(lines: Column) -> Column:
    """The allow and disallow lines of a group; an empty Disallow allows everything."""
    return F.transform(
        F.filter(lines, lambda r: r["kind"] != "delay"),
        lambda r: F.struct(((r["kind"] == "allow") | (r["value"] == "")).alias("allow"), r["value"].alias("path")),
    )


def robots_rules(robots: DataFrame) -> DataFrame:
    """Each host's robots.txt as ordered groups of rules.

    ``host, group_no, agents, rule_no, allow, path``, from the allow and disallow lines of
    :func:`_groups`.
    """
    return _groups(robots, "host").select(
        "host", "group_no", "agents", F.posexplode(_path_rules(F.col("lines"))).alias("pos", "rule")
    ).select(
        "host", "group_no", "agents", (F.col("pos") + 1).cast("int").alias("rule_no"), "rule.allow", "rule.path"
    )


def host_policies(robots: DataFrame, agent: str = USER_AGENT, by: tuple[str, ...] = ("host",)) -> DataFrame:
    """One row per host: its robots status and the ordered rules that apply to ``agent``.

    The chosen group is the first group without '*' naming an agent contained in the
    agent's token, else the first '*' group.  ``rules`` is NULL when no group applies.  ``by``
    names the columns that tell policies apart, for tables with several readings of a host.
    """
    token = agent_token(agent)
    star = F.array_contains("agents", "*")
    named = F.exists("agents", lambda a: F.instr(F.lit(token), F.lower(a)) > 0)
    rules = F.transform(
        _path_rules(F.col("lines")),
        lambda r: F.struct(r["allow"].alias("allow"), _decoded(F.regexp_replace(r["path"], r"^([^?]*)\?$", "$1")).alias("prefix")),
    )
    group = F.struct("group_no", rules.alias("rules"))
    chosen = _groups(robots, *by).groupBy(*by).agg(
        F.coalesce(F.min(F.when(~star & named, group)), F.min(F.when(star, group))).alias("chosen")
    )
    return robots.select(*by, "status").join(chosen, list(by), "left").select(*by, "status", F.col("chosen.rules").alias("rules"))


def _allows(url: Column, known: Column, status: Column, rules: Column) -> Column:
    """The verdict of a policy on a URL; without a known policy everything is allowed."""
    target = url_target(url)
    first_match = F.get(F.filter(rules, lambda r: F.startswith(target, r["prefix"])), 0)
    return (
        F.when(~known, F.lit(True))
        .when(status.isin(401, 403) | status.between(500, 599), F.lit(False))
        .when(status.between(400, 499), F.lit(True))
        .when(rules.isNull(), F.lit(True))
        .otherwise(F.coalesce(first_match["allow"], F.lit(True)))
    )


def with_verdicts(pages: DataFrame, policies: DataFrame) -> DataFrame:
    """``pages`` with ``allowed``, from the policies that :func:`host_policies` gives."""
    known = policies.select(F.col("host").alias("_host"), F.col("status").alias("_rstatus"), "rules")
    joined = pages.join(known, url_host(F.col("url")) == F.col("_host"), "left")
    allowed = _allows(F.col("url"), F.col("_host").isNotNull(), F.col("_rstatus"), F.col("rules"))
    return joined.withColumn("allowed", allowed).drop("_host", "_rstatus", "rules")


def robots_verdicts(pages: DataFrame, robots: DataFrame, agent: str = USER_AGENT) -> DataFrame:
    """``pages`` with ``allowed``: may ``agent`` fetch the page's URL under its host's policy.

    No robots row for the host: allowed.  Robots status 401, 403 or 5xx: denied; other 4xx:
    allowed.  Otherwise the first rule of the chosen group whose prefix starts the URL
    path (and query) decides; no group or no matching rule: allowed.
    """
    return with_verdicts(pages, host_policies(robots, agent))


def verdicts_at_fetch(pages: DataFrame, history: DataFrame, agent: str = USER_AGENT) -> DataFrame:
    """``page_id, policy_fetched_at, allowed``: each fetch under the policy then in force.

    ``history`` has every reading of each host's robots.txt.  A reading holds from its
    ``fetched_at`` until the next one of its host, so a page meets one reading at most and is
    joined to it by host and time; no page moves for its host's sake where the policies are
    small enough to broadcast, and a host with most of the pages is split up otherwise.
    Before a host's first reading everything is allowed.
    """
    readings = history.dropDuplicates(["host", "fetched_at"])
    until = F.lead("fetched_at").over(Window.partitionBy("host").orderBy("fetched_at"))
    policies = host_policies(readings, agent, ("host", "fetched_at")).select(
        F.col("host").alias("_host"), F.col("fetched_at").alias("policy_fetched_at"), until.alias("_until"),
        F.col("status").alias("_rstatus"), "rules",
    )
    at = F.col("fetched_at")
    in_force = (at >= F.col("policy_fetched_at")) & (F.col("_until").isNull() | (at < F.col("_until")))
    joined = pages.select("page_id", "url", "fetched_at").join(
        policies, (url_host(F.col("url")) == F.col("_host")) & in_force, "left"
    )
    allowed = _allows(F.col("url"), F.col("_host").isNotNull(), F.col("_rstatus"), F.col("rules"))
    return joined.select("page_id", "policy_fetched_at", allowed.alias("allowed"))


# ---------------------------------------------------------------- status and prices


def is_successful(status: Column) -> Column:
    """Recorded HTTP status that is not an error (NULL, 4xx and 5xx are failures)."""
    return status.isNotNull() & ~status.between(400, 599)


def successful_fetches(pages: DataFrame) -> DataFrame:
    """Page fetches whose status was not an error."""
    return pages.filter(is_successful(F.col("status")))


def with_candidates(pages: DataFrame, html: Column | None = None) -> DataFrame:
    """``pages`` with the ``cand`` struct of price candidates (one parse per page)."""
    return pages.withColumn("cand", price_candidates(F.col("html") if html is None else html))


def _text_price(cand: Column) -> Column:
    cleaned = F.transform(cand["dollar_texts"], clean_price)
    return F.get(F.filter(cleaned, lambda v: v.isNotNull()), 0)


def strategy_prices(cand: Column) -> tuple[Column, Column, Column]:
    """Price by strategy one (selector), two (meta tags) and three (dollar text)."""
    return (
        clean_price(cand["selector_text"]),
        clean_price(cand["meta_text"]),
        _text_price(cand),
    )


def chosen_price(cand: Column) -> tuple[Column, Column]:
    """The first strategy price that is not NULL, and the strategy's name."""
    sel, meta, text = strategy_prices(cand)
    price = F.coalesce(sel, meta, text)
    strategy = (
        F.when(sel.isNotNull(), F.lit("selector"))
        .when(meta.isNotNull(), F.lit("meta"))
        .when(text.isNotNull(), F.lit("text"))
    )
    return price, strategy


def candidates_table(pages: DataFrame) -> DataFrame:
    """``page_id, selector_text, meta_text, dollar_texts`` of every page with markup."""
    return with_candidates(pages.filter(F.col("html").isNotNull())).select(
        "page_id", "cand.selector_text", "cand.meta_text", "cand.dollar_texts"
    )


def cleaned_candidates(pages: DataFrame) -> DataFrame:
    """Every non-NULL candidate text with its cleaned value, by tier and position."""
    c = with_candidates(pages.filter(F.col("html").isNotNull())).select("page_id", "cand")
    one = F.lit(1)
    tiers = F.array(
        F.struct(one.alias("tier"), one.alias("position"), F.col("cand.selector_text").alias("text")),
        F.struct(F.lit(2).alias("tier"), one.alias("position"), F.col("cand.meta_text").alias("text")),
    )
    dollars = F.transform(
        F.col("cand.dollar_texts"),
        lambda t, i: F.struct(F.lit(3).alias("tier"), (i + 1).alias("position"), t.alias("text")),
    )
    return (
        c.select("page_id", F.inline(F.concat(tiers, dollars)))
        .filter(F.col("text").isNotNull())
        .select(
            "page_id",
            F.col("tier").cast("int").alias("tier"),
            F.col("position").cast("int").alias("position"),
            "text",
            clean_price(F.col("text")).alias("value"),
        )
    )


def strategy_price(pages: DataFrame, strategy: str) -> DataFrame:
    """``page_id, price`` of one strategy ('selector', 'meta' or 'text') per page with markup."""
    c = with_candidates(pages.filter(F.col("html").isNotNull()))
    prices = dict(zip(STRATEGIES, strategy_prices(F.col("cand"))))
    return c.select("page_id", prices[strategy].alias("price"))


def extract_prices(pages: DataFrame) -> DataFrame:
    """``page_id, price, strategy`` of every page with markup; NULL price when none works."""
    c = with_candidates(pages.filter(F.col("html").isNotNull()))
    price, strategy = chosen_price(F.col("cand"))
    return c.select("page_id", price.alias("price"), strategy.alias("strategy"))


def checked_pages(pages: DataFrame, policies: DataFrame) -> DataFrame:
    """Every page with its price, strategy and the first failed check (``reason``).

    ``policies`` come from :func:`host_policies`.  Markup is parsed only for pages that
    passed the robots and status checks.
    """
    v = with_verdicts(pages, policies)
    ok = F.col("allowed") & is_successful(F.col("status"))
    c = with_candidates(v, F.when(ok, F.col("html")))
    price, strategy = chosen_price(F.col("cand"))
    reason = (
        F.when(~F.col("allowed"), F.lit("disallowed"))
        .when(~is_successful(F.col("status")), F.lit("failed_fetch"))
        .when(price.isNull(), F.lit("no_price"))
    )
    return c.select(
        "page_id", "url", "fetched_at", price.alias("price"), strategy.alias("strategy"),
        reason.alias("reason"),
    )


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(prices, rejects) from :func:`checked_pages`: each page lands in exactly one."""
    prices = checked.filter(F.col("reason").isNull()).select(
        "page_id", "url", "fetched_at", "price", "strategy"
    )
    rejects = checked.filter(F.col("reason").isNotNull()).select("page_id", "url", "reason")
    return prices, rejects


def page_prices(pages: DataFrame, robots: DataFrame, agent: str = USER_AGENT) -> tuple[DataFrame, DataFrame]:
    """The whole price job as (prices, rejects)."""
    return split_checked(checked_pages(pages, host_policies(robots, agent)))


def latest_price_per_url(prices: DataFrame) -> DataFrame:
    """The most recent price of each URL (latest fetch, ties by larger page id).

    A grouped ``max_by`` combines map-side, so a URL fetched very often is no hot spot.
    """
    best = F.max_by(
        F.struct("page_id", "fetched_at", "price", "strategy"), F.struct("fetched_at", "page_id")
    )
    return prices.groupBy("url").agg(best.alias("b")).select(
        "url", "b.page_id", "b.fetched_at", "b.price", "b.strategy"
    )


def strategy_counts(pages: DataFrame) -> DataFrame:
    """Pages per host and successful strategy (NULL when none succeeded)."""
    c = with_candidates(pages.filter(F.col("html").isNotNull()))
    _, strategy = chosen_price(F.col("cand"))
    return (
        c.select(url_host(F.col("url")).alias("host"), strategy.alias("strategy"))
        .groupBy("host", "strategy")
        .agg(F.count(F.lit(1)).alias("n_pages"))
    )


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Rejected pages per host and reason."""
    return (
        rejects.select(url_host(F.col("url")).alias("host"), "reason")
        .groupBy("host", "reason")
        .agg(F.count(F.lit(1)).alias("n_pages"))
    )


def price_labels(prices: DataFrame) -> DataFrame:
    """Display label of each price: '$67542.30 USD'."""
    return prices.select("page_id", "price", usd_label(F.col("price")).alias("label"))


def asset_of(url: Column) -> Column:
    """The asset that a URL names: the path segment after the first 'currencies', else NULL."""
    segments = F.split(F.regexp_extract(url, _URL_PATH, 1), "/")
    place = F.array_position(segments, "currencies").cast("int")
    return F.when(place > 0, F.nullif(F.get(segments, place), F.lit("")))


def price_history(prices: DataFrame) -> DataFrame:
    """Per asset and day: ``n_prices, low, high, close`` and the change since the last priced day.

    The close is the price fetched last (ties: larger page id).  Days are aggregated first, so
    the window over an asset holds one row per day, however many pages it has.
    """
    days = (
        prices.select("page_id", "fetched_at", "price", asset_of(F.col("url")).alias("asset"))
        .filter(F.col("asset").isNotNull())
        .groupBy("asset", F.to_date("fetched_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_prices"), F.min("price").alias("low"), F.max("price").alias("high"),
            F.max_by("price", F.struct("fetched_at", "page_id")).alias("close"),
        )
    )
    last = F.lag("close").over(Window.partitionBy("asset").orderBy("day"))
    return days.withColumn("_last", last).select(
        "asset", "day", "n_prices", "low", "high", "close",
        F.when(F.col("_last") != 0, 100 * (F.col("close") - F.col("_last")) / F.col("_last")).alias("change_pct"),
    )


def exact_medians(values: DataFrame, key: str, value: str, accuracy: int = 1000) -> DataFrame:
    """``key, median``: the exact median of each key's values, for groups of any size.

    Approximate quantiles on either side of the middle, with their known error, enclose the
    median.  Values below them are only counted; those between them, a few thousandths of a
    group, are counted per distinct value and searched for the middle ranks.  All counting
    combines map-side, so no group is gathered anywhere.  NULL keys and values take no part.
    """
    rows = values.select(F.col(key).alias("_k"), F.col(value).alias("_v")).dropna()
    margin = 3 / accuracy
    bounds = F.percentile_approx("_v", [0.5 - margin, 0.5 + margin], accuracy)
    ends = rows.groupBy("_k").agg(bounds.alias("_ends"), F.count(F.lit(1)).alias("_n"))
    low, high = F.get("_ends", 0), F.get("_ends", 1)
    placed = (
        rows.join(ends, "_k").filter(F.col("_v") <= high)
        .groupBy("_k", "_n", F.when(F.col("_v") >= low, F.col("_v")).alias("_v")).agg(F.count(F.lit(1)).alias("_times"))
    )
    # NULL, the values below the bounds, comes first
    upto = F.sum("_times").over(Window.partitionBy("_k").orderBy(F.col("_v").asc_nulls_first()))
    first, second = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    ranked = placed.withColumn("_upto", upto)
    return ranked.groupBy("_k").agg(
        ((F.min(F.when(F.col("_upto") >= first, F.col("_v"))) + F.min(F.when(F.col("_upto") >= second, F.col("_v")))) / 2).alias("median")
    ).select(F.col("_k").alias(key), "median")


def suspect_prices(prices: DataFrame, factor: float = 2.0) -> DataFrame:
    """Prices more than ``factor`` times their asset's median price, or less than it over ``factor``."""
    priced = prices.select("page_id", asset_of(F.col("url")).alias("asset"), "strategy", "price").filter(F.col("asset").isNotNull())
    usual = exact_medians(priced, "asset", "price").withColumnRenamed("median", "usual_price")
    far = (F.col("price") > factor * F.col("usual_price")) | (F.col("price") < F.col("usual_price") / factor)
    return priced.join(usual, "asset").filter(far).select("page_id", "asset", "strategy", "price", "usual_price")


def stored_policies(robots: DataFrame, path: str, agent: str = USER_AGENT) -> DataFrame:
    """The hosts' policies, parsed once and kept at ``path``."""
    host_policies(robots, agent).write.mode("overwrite").parquet(path)
    return robots.sparkSession.read.parquet(path)


def price_job(pages: DataFrame, robots: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Run the price job and write ``policies``, ``prices`` and ``rejects`` under ``output``."""
    policies = stored_policies(robots, f"{output}/policies")
    checked = checked_pages(pages, policies)
    checked.write.mode("overwrite").parquet(f"{output}/checked")
    stored = pages.sparkSession.read.parquet(f"{output}/checked")
    prices, rejects = split_checked(stored)
    prices.write.mode("overwrite").parquet(f"{output}/prices")
    rejects.write.mode("overwrite").parquet(f"{output}/rejects")
    spark = pages.sparkSession
    return spark.read.parquet(f"{output}/prices"), spark.read.parquet(f"{output}/rejects")
