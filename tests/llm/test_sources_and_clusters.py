"""Differences of sources and clusters of vectors against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np

from tablework.llm.centroids import Centroids, clusters
from tablework.llm.sources import source_divergence

UPPER = {i: i + 32 for i in range(65, 91)}


def every_difference(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, documents = {}, {}
    for lang, source, text in ([x or "" for x in row] for row in rows):
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(UPPER)))
        counts.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        documents.setdefault(lang, Counter()).update(terms.keys())
    out = set()
    for lang, sources in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(count: Counter) -> list[int]:
            total = sum(count[t] for t in kept)
            return [1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept]

        own = {source: shares(count) for source, count in sources.items()}
        usual = shares(sum(sources.values(), Counter()))
        for source, p in own.items():
            pairs = [(-sum((a - b) ** 2 // (a + b) for a, b in zip(p, q)), other.encode()) for other, q in own.items() if other != source]
            terms = [(-((a - b) ** 2 // (a + b)), t.encode()) for t, a, b in zip(kept, p, usual) if sources[source][t] and a > b]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


def test_sources_match_brute_force(spark):
    draw = random.Random(8)
    words = [draw.choice(["Über", "it", "Is", "a", "zé", "x-y", "ÉÉ", "w1w"]) + c for c in "abcdefgh" for _ in range(3)]
    rows = [
        (draw.choice(["en", "de", None]), draw.choice(["s1", "s2", "s3", "", None]), " ".join(draw.choices(words, k=draw.randint(0, 30))))
        for _ in range(400)
    ]
    rows += [("en", "s1", "copied text of a word " * 5)] * 30 + [("en", "s4", "copied text of a word " * 5)] * 2
    rows += [("en", "empty", None), ("en", "empty", ""), ("fr", "alone", "rare"), ("it", "one", "1"), ("it", "two", "2")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, terms int")
    got = [tuple(r) for r in source_divergence(docs, 10, 5).collect()]
    assert len(got) == len(set(got)) and set(got) == every_difference(rows, 10, 5)
    assert source_divergence(docs.limit(0)).count() == 0


def test_search_finds_the_nearest_centroid():
    some = np.random.default_rng(2)
    places = some.integers(-4, 5, (40, 3))
    places[7] = places[3]
    vectors = some.integers(-6, 7, (3000, 3))
    squares = ((vectors[:, None] - places) ** 2).sum(axis=2)
    best, square = Centroids.of(places).nearest(vectors)
    assert (best == squares.argmin(axis=1)).all() and (square == squares.min(axis=1)).all()


def test_clusters_match_brute_force(spark):
    some = np.random.default_rng(4)
    rows = some.normal(size=(700, 8)) + some.integers(0, 3, (700, 1))
    rows[100:150] = rows[0]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 7), (1003, [None] * 8), (1004, [float("nan")] * 8), (1005, [float("inf")] * 8)]
    table = spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(rows)] + [(*o, 1) for o in odd], "vec_id bigint, embedding array<double>, cluster int")
    got = clusters(table, k=9, rounds=3, dimensions=8).toPandas().set_index("vec_id").sort_index()

    placed = np.floor(rows * 256).astype(np.int64)
    first = sorted(range(700), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:9]
    places = placed[first]
    for left in (3, 2, 1, 0):
        squares = ((placed[:, None] - places) ** 2).sum(axis=2)
        cluster = squares.argmin(axis=1)
        if left:
            places = np.array([placed[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else places[c] for c in range(9)])
    assert got.index.tolist() == list(range(700))
    assert got.cluster.tolist() == cluster.tolist() and got.distance.tolist() == squares.min(axis=1).tolist()
    assert (got.inertia == squares.min(axis=1).sum()).all()
    assert got.cluster_inertia[5] == squares.min(axis=1)[cluster == cluster[5]].sum()
    assert got.centroid_sha256[5] == hashlib.sha256(",".join(map(str, places[cluster[5]].tolist())).encode()).hexdigest()
    assert clusters(table.where("vec_id > 999"), dimensions=8).count() == 0
    assert clusters(table.limit(3), k=9, dimensions=8).count() == 3
