"""Groups of near-duplicate documents against all pairs, on made-up texts."""

from __future__ import annotations

import random

from tablework.llm.minhash import near_duplicates


def _groups(texts: dict[int, str], words: int) -> dict[int, int]:
    """The smallest document that each one reaches over pairs of similarity 0.8 or more."""
    sets = {}
    for i, text in texts.items():
        split = text.lower().split()
        sets[i] = {tuple(split[k : k + words]) for k in range(max(len(split) - words + 1, 1))} if split else set()
    reached = {i: i for i in texts}

    def root(i: int) -> int:
        while reached[i] != i:
            i = reached[i]
        return i

    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                reached[high] = low
    return {i: root(i) for i in texts}


def test_a_large_group_with_members_at_its_edge(spark):
    some = random.Random(5)
    original = [f"w{some.randrange(3000)}" for _ in range(160)]
    texts = {0: "", 1: " ".join(original), 2: "only three words", 3: "Only THREE words"}
    for i in range(4, 304):
        # most copies are like the original alone, some only like another copy, some like none
        copy = (texts[some.randrange(4, i)].split() if i > 60 and i % 3 == 0 else original)[:]
        for _ in range(some.randrange(2, 12)):
            copy[some.randrange(len(copy))] = f"x{some.randrange(10**6)}"
        texts[i] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()) + [(900, None)], "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, 0.8, 4).collect()}
    want = _groups(texts, 4) | {900: 900}
    assert 20 < len(set(want.values())) < 250
    assert got == want
