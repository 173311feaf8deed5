"""Benchmark passages in documents: every run of ten words that a benchmark item has too.

The items' word runs form a set of hashes that every task holds; each document's words are run
past it, and what seems to match is compared word for word.  A benchmark with more runs than
``WINDOWS_AT_ONCE`` is used in parts, one after the other, within the same pass over the
documents, so memory stays bounded whatever the benchmark's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.storage import stored, unused
from tablework.llm.words import ALPHANUMERIC, LOWER, Texts, Words, mix, ngrams, slices, split_words

WINDOW = 10
WINDOWS_AT_ONCE = 1_000_000
LEAKS = "struct<n_words:bigint,spans:array<struct<first:int,stop:int>>,items:array<string>>"
_SPAN = pa.struct([("first", pa.int32()), ("stop", pa.int32())])
_LEAKS = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))])


def _spelled(texts: Texts, words: Words, at: int, n: int) -> bytes:
    lowered = LOWER[texts.data[words.starts[at] : words.ends[at + n - 1]]]
    begin = words.starts[at]
    return b" ".join(
        lowered[words.starts[i] - begin : words.ends[i] - begin].tobytes() for i in range(at, at + n)
    )


def _windows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                words = split_words(texts, ALPHANUMERIC)
                rows = [], [], [], []
                for i in range(len(texts)):
                    n = min(size, int(words.counts[i]))
                    for at in range(words.first[i], words.first[i + 1] - n + 1) if n else ():
                        one = Words(words.hashes[at : at + n], None, None, np.array([0, n]))
                        for column, value in zip(rows, (
                            int(ngrams(one, n)[0].view(np.int64)[0]), n,
                            _spelled(texts, words, at, n), batch.column(0)[texts.row + i].as_py(),
                        )):
                            column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(rows, (pa.int64(), pa.int32(), pa.binary(), pa.string()))],
                    ["hash", "n", "spelled", "item_id"],
                )
    return run


@dataclass
class Benchmark:
    """Runs of words of benchmark items: their hashes by length, and who has them."""

    hashes: dict[int, np.ndarray]
    owners: dict[bytes, list[str]]

    def leaks(self, texts: Texts, words: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words lie within a run of an item, and the items found in each text."""
        hit = np.zeros(len(words.hashes) + 1, np.int64)
        items: dict[int, set[str]] = {}
        for n, known in self.hashes.items():
            grams, places = ngrams(words, n)
            maybe = np.zeros(1 << 16, bool)
            maybe[known >> np.uint64(48)] = True
            some = np.flatnonzero(maybe[grams >> np.uint64(48)])
            some = some[np.isin(grams[some], known)]
            rows = np.searchsorted(words.first, places[some], side="right") - 1
            for at, row in zip(places[some], rows):
                owners = self.owners.get(_spelled(texts, words, at, n))
                if owners:
                    items.setdefault(int(row), set()).update(owners)
                    hit[at] += 1
                    hit[at + n] -= 1
        return np.cumsum(hit[:-1]) > 0, items


def _spans(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
    return [{"first": int(a), "stop": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def with_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, at_once: int = WINDOWS_AT_ONCE) -> DataFrame:
    """``docs`` with a column ``leaks``: what each text shares with ``benchmark`` (item_id, text).

    Words are runs of digits, letters and characters beyond ASCII, in lower case (A-Z).
    ``leaks.n_words`` counts a text's words; ``leaks.spans`` are the ranges of words (first, and
    the one after the last) inside any ``window`` successive words of an item; ``leaks.items`` are
    the ids, as text and sorted, of the items with such a run.  An item of fewer words is one run.
    Null and empty texts have no words, and items without words or without an id find nothing.
    All rows and columns of ``docs`` stay; a column already called leaks is replaced.
    """
    spark = docs.sparkSession
    runs = stored(
        benchmark.where("item_id is not null").select(F.col("item_id").cast("string"), "text")
        .mapInArrow(_windows(window), "hash bigint, n int, spelled binary, item_id string")
        .groupBy("spelled", "hash", "n").agg(F.sort_array(F.collect_set("item_id")).alias("items")),
        "benchmark",
    )
    parts = max(1, -(-runs.count() // at_once))
    docs = docs.drop("leaks").withColumn("leaks", F.lit(None).cast(LEAKS))
    for part in range(parts):
        known = runs.where(F.pmod(F.xxhash64("hash"), F.lit(parts)) == part).toArrow()
        lengths, hashes = known["n"].to_numpy(), known["hash"].to_numpy().view(np.uint64)
        shared = spark.sparkContext.broadcast(Benchmark(
            {int(n): np.unique(hashes[lengths == n]) for n in np.unique(lengths)},
            dict(zip(known["spelled"].to_pylist(), known["items"].to_pylist())),
        ))
        docs = docs.mapInArrow(_searched(shared, docs.columns.index("text")), docs.schema)
    return docs


def _searched(shared, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, out = batch.column(batch.num_columns - 1), []
            for texts in slices(batch.column(text_at)):
                words = split_words(texts, ALPHANUMERIC)
                hit, items = shared.value.leaks(texts, words)
                for i in range(len(texts)):
                    own = hit[words.first[i] : words.first[i + 1]]
                    found = {"n_words": len(own), "spans": [], "items": sorted(items.get(i, ()))}
                    earlier = before[texts.row + i].as_py()
                    if earlier and earlier["spans"]:
                        own = own.copy()
                        for span in earlier["spans"]:
                            own[span["first"] : span["stop"]] = True
                        found["items"] = sorted({*found["items"], *earlier["items"]})
                    if found["items"]:
                        found["spans"] = _spans(own)
                    out.append(found)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out, _LEAKS)], schema=pa.schema(
                [*list(batch.schema)[:-1], pa.field("leaks", _LEAKS)]
            ))
    return run


def without_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that share no run of words with ``benchmark``, with their own columns."""
    own = unused("own_leaks", docs)
    clean = with_leaks(docs.withColumnRenamed("leaks", own), benchmark, window).where("size(leaks.items) = 0").drop("leaks")
    return clean.withColumnRenamed(own, "leaks")
