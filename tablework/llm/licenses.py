"""Licences in documents: whole licence texts, and notices that name a licence.

Of each text's three-word runs, winnowing keeps the smallest hash of any two neighbours; an
inverted index leads from these to the texts.  Where a document has enough of them, its words are
aligned with the whole text's, which tells how much of the licence is there and where.  A notice is
short, and one word or digit of it tells the licence: that part has to be there word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablework.llm.words import ALPHANUMERIC, Words, ngrams, slices, split_words

RUN, WINDOW, BAND, COVERAGE = 3, 2, 8, 0.8
#: Share of a text's fingerprints that a document must have: a missing word takes three runs with it,
#: so at the lowest coverage two fifths are left, of which inserted words may take some more.
FINGERPRINTS = 0.2

#: How notices name a licence, by SPDX identifier; braces hold what must be there word for word.
NAMES = [
    ("Apache-2.0", "the {Apache License, Version 2.0}"),
    ("Apache-2.0", "the {Apache License 2.0}"),
    ("BSD-2-Clause", "the {BSD 2-Clause License}"),
    ("BSD-3-Clause", "the {BSD 3-Clause License}"),
    *((f"CC-{kind}-{version}", f"{{CC {kind} {version}}}")
      for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("2.0", "2.5", "3.0", "4.0")),
    *((f"{short}-{version}.0", f"the {{GNU {name} Public License, version {version}}}")
      for short, name, versions in (("GPL", "General", "123"), ("LGPL", "Lesser General", "3"),
                                    ("LGPL", "Library General", "2"), ("AGPL", "Affero General", "3"))
      for version in versions),
    ("LGPL-2.1", "the {GNU Lesser General Public License, version 2.1}"),
    ("ISC", "the {ISC License}"),
    ("MIT", "the {MIT License}"),
    ("MPL-2.0", "the {Mozilla Public License, v. 2.0}"),
    ("MPL-2.0", "the {Mozilla Public License, version 2.0}"),
]
NOTICES = [
    *((name, f"{verb} under {text}") for name, text in NAMES for verb in ("Licensed", "Released", "Distributed")),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("MPL-2.0", "subject to the terms of the {Mozilla Public License, v. 2.0}"),
]


def license_texts() -> list[tuple[str, str]]:
    """Whole licence texts by SPDX identifier."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return [(file.stem, file.read_text(encoding="utf-8")) for file in files]


def winnow(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Places of the smallest hash of every ``window`` neighbours, or of all if there are fewer."""
    if len(hashes) <= window:
        return np.array([hashes.argmin()]) if len(hashes) else np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


def _common(template: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The length of the longest common subsequence of ``template`` and each beginning of ``text``."""
    best = np.zeros(len(text) + 1, np.int32)
    for word in template:
        at = np.flatnonzero(text == word)
        if len(at):
            row = best.copy()
            row[at + 1] = np.maximum(row[at + 1], best[at] + 1)
            best = np.maximum.accumulate(row)
    return best


def align(template: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """How many words of ``template`` are in ``text`` in order, and the shortest range that ends first."""
    best = _common(template, text)
    n = int(best[-1])
    stop = int(np.argmax(best == n))
    back = _common(template[::-1], text[:stop][::-1])
    return n, stop - int(np.argmax(back == n)), stop


@dataclass
class Template:
    """``fixed`` is the range of words that must be there word for word; it may be empty."""

    license: str
    words: np.ndarray
    fixed: tuple[int, int]
    fingerprints: dict[int, list[int]]

    @classmethod
    def of(cls, name: str, text: str) -> Template:
        marked = re.fullmatch(r"([^{}]*)\{([^{}]*)\}[^{}]*", text)
        before, fixed = marked.groups() if marked else ("", "")
        own, a, n = _words(text), len(_words(before)), len(_words(fixed))
        grams = ngrams(Words(own, own, own, np.array([0, len(own)])), RUN)[0]
        # of a notice, any run may be the one that is left; a long name is found by its beginning
        places = [a] if n >= RUN else range(len(grams)) if n else winnow(grams)
        prints: dict[int, list[int]] = {}
        for place in places:
            prints.setdefault(int(grams[place]), []).append(int(place))
        if not n:
            # a run that occurs twice does not tell where the text begins
            runs, times = np.unique(grams, return_counts=True)
            prints = {gram: prints[gram] for gram in runs[times == 1].tolist() if gram in prints}
        return cls(name, own, (a, a + n), prints)

    def find(self, text: np.ndarray, hits: list[tuple[int, int]], coverage: float) -> Iterator[tuple]:
        """(words found, first, stop, core) for each place where ``text`` holds this; ``hits`` are
        places of a fingerprint in the text and here, in the text's order."""
        a, b = self.fixed
        size = len(self.words)
        if a < b:
            near = {q for at, place in hits for q in range(at - place + a - BAND, at - place + a + BAND + 1)}
            for q in sorted(near):
                if q < 0 or not np.array_equal(text[q : q + b - a], self.words[a:b]):
                    continue
                start, end = max(q - a - BAND, 0), q + b - a
                n, first, _ = align(self.words[:a], text[start:q])
                m, _, stop = align(self.words[b:], text[end : end + size - b + BAND])
                if n + m >= coverage * (size - b + a):
                    yield n + m + b - a, start + first if n else q, end + stop, (q, end)
            return
        # runs of one copy agree on where it begins, but for what was put in or left out
        begins = np.sort(np.array([at - place for at, place in hits]))
        for copy in np.split(begins, np.flatnonzero(np.diff(begins) > size / 4 + BAND) + 1):
            if len(copy) < FINGERPRINTS * len(self.fingerprints):
                continue
            start = max(int(copy[0]) - BAND, 0)
            n, first, stop = align(self.words, text[start : max(int(copy[-1]) + size + BAND, 0)])
            if n >= coverage * size:
                yield n, start + first, start + stop, (start + first, start + stop)


def _words(text: str) -> np.ndarray:
    return split_words(next(slices(pa.array([text], pa.string()), 1 << 40)), ALPHANUMERIC).hashes


def license_notices(
    docs: DataFrame, notices: list[tuple[str, str]] | None = None, coverage: float = COVERAGE
) -> DataFrame:
    """Where ``docs`` (doc_id, text) hold a licence's text or a notice that names it.

    ``notices`` (licence, text) are by default the whole texts of ``license_texts`` and NOTICES; what
    stands in braces must be there word for word, and ``coverage`` holds for the other words.

    Returns doc_id, license, coverage (the share of the words of the text or notice found, in order),
    first_word and stop_word (the range of words; the last is excluded).  Words are runs of digits,
    letters and characters beyond ASCII, in lower case (A-Z).  Of those found at overlapping places
    the one with the most words found is reported, then the best covered.  Null and empty texts hold
    none; a row with a null doc_id is searched as any other.
    """
    templates = [Template.of(*x) for x in (license_texts() + NOTICES if notices is None else notices)]
    shared = docs.sparkSession.sparkContext.broadcast(templates)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, index = shared.value, {}
        for i, template in enumerate(known):
            for gram, places in template.fingerprints.items():
                index.setdefault(gram, []).extend((i, place) for place in places)
        grams_known = np.array(sorted(index), np.uint64)
        for batch in batches:
            rows = []
            for texts in slices(batch.column(1)):
                words = split_words(texts, ALPHANUMERIC)
                grams, places = ngrams(words, RUN)
                hits: dict[int, dict[int, list]] = {}
                for hit in np.flatnonzero(np.isin(grams, grams_known)):
                    at = int(places[hit])
                    row = int(np.searchsorted(words.first, at, side="right")) - 1
                    for i, place in index[int(grams[hit])]:
                        hits.setdefault(row, {}).setdefault(i, []).append((at - int(words.first[row]), place))
                for row, some in hits.items():
                    own = words.hashes[words.first[row] : words.first[row + 1]]
                    found = [
                        (-n, -n / len(known[i].words), i, first, stop, core)
                        for i, at in some.items() for n, first, stop, core in known[i].find(own, at, coverage)
                    ]
                    taken = []
                    for _, share, i, first, stop, core in sorted(found):
                        if all(core[1] <= a or core[0] >= b for a, b in taken):
                            taken.append(core)
                            rows.append((batch.column(0)[texts.row + row].as_py(), known[i].license, -share, first, stop))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)],
                ["doc_id", "license", "coverage", "first_word", "stop_word"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id bigint, license string, coverage double, first_word int, stop_word int"
    )
