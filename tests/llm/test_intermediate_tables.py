"""Row filters, groups of linked rows and the tables that operations leave, on made-up rows."""

from __future__ import annotations

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tablework.llm.components import components
from tablework.llm.minhash import near_duplicates
from tablework.llm.packing import pack
from tablework.llm.passages import repeated_passages
from tablework.llm.queries import tokenizer_text
from tablework.llm.storage import leaves, likely_among, stored
from tablework.session import checkpoint_root


def stored_tables(spark) -> set[str]:
    root = Path(urlparse(checkpoint_root(spark)).path) / "tablework"
    return {str(p.relative_to(root)) for p in root.glob("*/*")}


def random_documents(spark):
    """Made-up texts: random words, and in every third text the same sixty."""
    some = random.Random(8)
    words = [f"w{some.randrange(3_000)}" for _ in range(60)]
    texts = [[f"w{some.randrange(3_000)}" for _ in range(90)] + words * (i % 3 == 0) for i in range(12)]
    return spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([*texts, texts[1]])], "doc_id bigint, text string")


@pytest.mark.parametrize("operation", [near_duplicates, repeated_passages])
def test_an_operation_leaves_only_its_result(spark, operation):
    before = stored_tables(spark)
    found = operation(random_documents(spark))
    left = stored_tables(spark) - before
    assert {name.split("/")[0] for name in left} == {operation.__name__} and len(left) == 1
    assert found.count() >= 4


def test_tables_of_an_operation_within_another_go_with_the_outer_one(spark):
    @leaves("inner")
    def inner():
        return stored(stored(spark.range(5), "one"), "two").where("id > 1")

    @leaves("outer")
    def outer(fails: bool):
        rows = inner()
        assert made() == ["inner"]
        return rows.selectExpr("assert_true(id < 0)" if fails else "id + 1 as id")

    def made() -> list[str]:
        names = [p.split("/")[0] for p in stored_tables(spark) - before]
        return [name for name in names if name != "outer"]

    before = stored_tables(spark)
    with pytest.raises(Exception, match="is not true"):
        outer(True)
    assert made() == []
    assert sorted(r.id for r in outer(False).collect()) == [3, 4, 5] and made() == []


def test_packing_moves_no_tokens_between_tasks(spark, capsys):
    packed = pack(random_documents(spark).repartition(3), tokenizer_text(), with_ids=True)
    packed.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert packed.count() == 13


def test_a_filter_keeps_all_matches_and_moves_no_other_rows(spark, capsys):
    rows = spark.range(-50_000, 50_000).selectExpr("id * 7 as number", "'text' as bits")
    wanted = spark.range(-3_000, 3_000).selectExpr("id * 77 as value")
    found = likely_among(rows, "number", wanted)
    assert found.columns == rows.columns
    kept = {r.number for r in found.collect()}
    assert {n * 77 for n in range(-3_000, 3_000)} <= kept and len(kept) < 25_000
    # the filter comes before the rows are dealt out for the join
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = found.join(wanted, found.number == wanted.value)
        assert joined.count() == 6_000
        joined.explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")


def test_groups_of_links_that_one_task_does_not_hold(spark):
    some = random.Random(4)
    links = [(i, i + 1) for i in range(0, 300) if i % 50] + [(some.randrange(400, 900), some.randrange(400, 900)) for _ in range(260)]
    links += [(1_000, 1_000), (2_000, -5)]
    low = {n: n for link in links for n in link}
    for _ in low:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    table = spark.createDataFrame([*links, (None, 3), (3, None)], "a bigint, b bigint").repartition(8)
    for at_once in (1_000_000, 100):
        assert {r.node: r.component for r in components(table, at_once).collect()} == low
