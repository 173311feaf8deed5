"""Personal data and revealing terms.  All addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

from tablework.llm.personal_data import personal_data, sanitised, with_entities

# The four kinds as plain patterns, and what else must hold of a match.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PIECES = [
    "a", "b", "@", ".", "1", "2", "4", "0", "5", "+", " ", "-", "(", ")", "%", "_", "é", "😀", "25", "255", "\n",
    "1.2.3.4", "4111 1111 1111 1111", "+1 (555) 555-1234", "x@y.co",
]


def right_check_digit(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_search(text: str | None) -> list[tuple]:
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match.group())
            if kind == "ip" and max(map(int, match.group().split("."))) > 255:
                continue
            if kind == "card" and not (14 <= len(digits) <= 19 and right_check_digit(digits)):
                continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            found.append((match.start(), rank, kind, match.end()))
    return sorted(found)


def test_entities_match_plain_search(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 40))) for _ in range(5000)]
    texts += [None, "", "+1" * 50_000, "4 " * 50_000, "x@y.co " * 2000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = with_entities(rows).select("doc_id", "entities").collect()
    assert len(got) == len(texts)
    for row in got:
        assert [(s.start, s.rank, s.kind, s.stop) for s in row.entities] == plain_search(texts[row.doc_id])


def test_runs_without_an_end_take_linear_time(spark):
    rows = spark.createDataFrame([("1" * 500_000,), ("a" * 500_000 + "@",)], "text string")
    assert [r.entities for r in with_entities(rows).collect()] == [[], []]


def test_terms_that_reveal(spark):
    # a name that stands beside one address in every context, and seldom elsewhere
    rows = [(i, f"{w} writes Zorblatt at z.one@mail.example about {w} here") for i, w in enumerate(["alpha", "beta", "gamma", "delta"])]
    rows += [(10, "Ask Zorblatt."), (11, None), (12, ""), (12, ""), (13, "Call +1 (555) 555-1234!")]
    rows += [(i, "writes at about here") for i in range(20, 60)]
    # copies of one text are one piece of evidence
    rows += [(i, "Copied Quuxley has q.two@mail.example") for i in range(70, 90)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, _key string")
    found = personal_data(docs)
    assert found.columns == ["doc_id", "text", "_key", "spans"] and found.count() == len(rows)
    spans = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in found.collect()}
    assert spans[0] == [("revealing", "Zorblatt"), ("email", "z.one@mail.example")]
    assert spans[10] == [("revealing", "Zorblatt")]
    assert spans[11] == spans[12] == spans[20] == []
    assert spans[70] == [("email", "q.two@mail.example")]
    clean = {r.doc_id: r.text for r in sanitised(docs).collect()}
    assert clean[10] == "Ask ." and clean[11] is None and clean[13] == "Call [phone]!"
    assert clean[1] == "beta writes  at [email] about beta here"
    assert sanitised(docs.limit(0)).count() == 0
