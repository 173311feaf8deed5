"""Passages that documents share, found through compact windows of min-hashes.

Under each of a few hash functions, the Cartesian tree over a text's five-word shingles gives its
compact windows: a window (left, centre, right) stands for all passages that lie within it and
hold its centre, whose smallest shingle is the centre's.  Passages in two documents that are
alike have the same smallest shingle, so their windows have the same key.  Each window is set
against the first document with its key.  Where windows overlap by a passage's length under
enough of the functions, the texts are compared, which gives the exact extent.

The first document may hold only a part of a passage that later ones share.  So windows whose
centre lies in no passage found are set against all earlier documents with their key, by the
shingles around the centre alone, and the texts are compared with the best of these only.  For
this their keys are narrower, so that five common words do not make a group: a passage that holds
a window's centre also holds the shingles up to 22 places before it or after it.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablework.llm.storage import leaves, likely_among, stored, unused
from tablework.llm.words import SPACED, mix, ngrams, slices, split_words

SHINGLE_WORDS, PASSAGE_WORDS, SIMILARITY = 5, 50, 0.8
FUNCTIONS, AGREEING = 4, 2
SEEDS = np.random.default_rng(31).integers(1, 1 << 63, FUNCTIONS, dtype=np.uint64)
#: Shingles on each side of a centre that are told apart; any number above a passage's length.
REACH = 63
#: Half the shingles of the shortest passage, less one.
ASIDE = (PASSAGE_WORDS - SHINGLE_WORDS) // 2
#: Shingles on each side of a centre that tell whether a passage holds it: a longer passage has a
#: half that is one too.
AROUND = 2 * (PASSAGE_WORDS - SHINGLE_WORDS + 1)
#: Least share of common shingles in each of two passages of one length.
COMMON = 2 * SIMILARITY / (1 + SIMILARITY)
#: Windows of one key, and documents with one source, that a task takes at once.
BLOCK = 1024
WINDOW = "key bigint, id bigint, centre int, before int, after int, context_before int, context_after int"


def compact_windows(values: np.ndarray, first: np.ndarray, shortest: int) -> np.ndarray:
    """Rows (left, centre, right) of all nodes at least ``shortest`` wide of the Cartesian trees
    over the stretches of ``values`` that begin at first[i]; right is included."""
    out = [np.zeros((0, 3), np.int64)]
    if len(values):
        # distinct ranks: equal values are ordered at random, which keeps the trees shallow
        places = mix(np.arange(len(values), dtype=np.uint64) + np.uint64(1)) >> np.uint64(40)
        order = np.argsort((values & ~np.uint64(0xFFFFFF)) | places, kind="stable")
        rank = np.empty(len(values), np.int32)
        rank[order] = np.arange(len(values), dtype=np.int32)
        least = [rank]
        longest = int(np.diff(first).max())
        while 2 << len(least) - 1 <= longest:
            half = 1 << len(least) - 1
            least.append(np.minimum(least[-1][:-half], least[-1][half:]))
        left, right = first[:-1], first[1:] - 1
        while True:
            wide = right - left + 1 >= shortest
            left, right = left[wide], right[wide]
            if not len(left):
                break
            level = np.frexp((right - left + 1).astype(np.float64))[1] - 1
            low = np.empty(len(left), np.int32)
            for k in np.unique(level):
                own = level == k
                low[own] = np.minimum(least[k][left[own]], least[k][right[own] - (1 << int(k)) + 1])
            centre = order[low]
            out.append(np.stack([left, centre, right], axis=1))
            left, right = np.concatenate([left, centre + 1]), np.concatenate([centre - 1, right])
    return np.concatenate(out)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shortest = PASSAGE_WORDS - SHINGLE_WORDS + 1
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for texts in slices(batch.column(1)):
            words = split_words(texts, SPACED)
            grams, places = ngrams(words, SHINGLE_WORDS)
            first = np.searchsorted(places, words.first)
            # where a text repeats a shingle, centres do not tell how two passages lie
            row = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
            _, back, count = np.unique(mix(grams ^ row), return_inverse=True, return_counts=True)
            loose = (count > 1)[back]
            for function in range(FUNCTIONS):
                values = mix(grams + SEEDS[function])
                low, centre, high = compact_windows(values, first, shortest).T
                rows = np.searchsorted(first, centre, side="right") - 1
                before, after = (
                    np.where(loose[centre], REACH, np.minimum(x, REACH)) for x in (centre - low, high - centre)
                )
                # a window's own function is told by the two lowest bits of its key
                key = (values[centre] & ~np.uint64(3)) | np.uint64(function)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(ids[texts.row + rows])]
                    + [pa.array(x.astype(np.int32)) for x in (centre - first[rows], before, after)]
                    + [_context(grams, centre, -1, centre - low), _context(grams, centre, 1, high - centre)],
                    ["key", "id", "centre", "before", "after", "context_before", "context_after"],
                )


def _context(grams: np.ndarray, centre: np.ndarray, side: int, room: np.ndarray) -> pa.Array:
    """A hash of two shingles on one side of each centre; null where the window ends before them."""
    far = np.where(room >= ASIDE, centre + side * ASIDE, centre)
    near = np.where(room >= ASIDE, centre + side * (ASIDE // 2), centre)
    both = mix(grams[far] + mix(grams[near])) >> np.uint64(33)
    return pa.array(both.astype(np.int32), mask=room < ASIDE)


def alike_parts(run: np.ndarray, alike: Callable[[np.ndarray], bool]) -> list[np.ndarray]:
    """The longest parts of ``run`` (places of common shingles) that are passages, without overlap.

    A part begins and ends with a piece that is the same word for word, as more of such a piece
    makes it both longer and more alike.  A single piece needs no further test.
    """
    cuts = np.flatnonzero(np.diff(run) != 1) + 1
    begin, end = np.append(0, cuts), np.append(cuts, len(run))
    first, last = run[begin], run[end - 1]
    # pieces i to j hold enough common shingles for their length where has[j] >= needs[i]
    needs, has = begin - COMMON * first - 1e-6, end - COMMON * (last + 1)
    queue: list[tuple[int, int, int]] = []

    def propose(i: int, stop: int) -> None:
        enough = np.flatnonzero(has[i:stop] >= needs[i])
        if len(enough):
            j = i + int(enough[-1])
            if last[j] - first[i] + SHINGLE_WORDS >= PASSAGE_WORDS:
                heapq.heappush(queue, (int(first[i] - last[j]), i, j))

    for i in range(len(first)):
        propose(i, len(first))
    taken: list[tuple[int, int]] = []
    while queue:
        _, i, j = heapq.heappop(queue)
        if any(a <= i <= b for a, b in taken):
            continue
        free = min((a for a, _ in taken if a > i), default=len(first))
        if j < free and (i == j or alike(run[begin[i] : end[j]])):
            taken.append((i, j))
        else:
            propose(i, min(j, free))
    return [run[begin[i] : end[j]] for i, j in sorted(taken)]


def shared_spans(one: np.ndarray, other: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of words (first, after the last) of one text that are a passage of the other too.

    Both are given by their shingles' hashes in order.
    """
    order = np.argsort(other, kind="stable")
    at = np.minimum(np.searchsorted(other[order], one), len(other) - 1)
    place = order[at]
    common = np.flatnonzero(other[place] == one)
    if not len(common):
        return []
    # a changed word takes a shingle's length of shingles with it
    breaks = np.flatnonzero(np.diff(common) > 2 * SHINGLE_WORDS) + 1

    def alike(run: np.ndarray) -> bool:
        shift = int(np.median(place[run] - run))
        near = np.unique(other[max(run[0] + shift, 0) : max(run[-1] + shift + 1, 0)])
        here = np.unique(one[run[0] : run[-1] + 1])
        both = len(np.intersect1d(here, near, assume_unique=True))
        return both >= SIMILARITY * (len(here) + len(near) - both)

    spans = []
    for run in np.split(common, breaks):
        if run[-1] - run[0] + SHINGLE_WORDS >= PASSAGE_WORDS:
            parts = [run] if alike(run) else alike_parts(run, alike)
            spans += [(int(p[0]), int(p[-1]) + SHINGLE_WORDS) for p in parts]
    return spans


def _shingles(column: pa.Array) -> Iterator[np.ndarray]:
    for texts in slices(column):
        words = split_words(texts, SPACED)
        grams, places = ngrams(words, SHINGLE_WORDS)
        first = np.searchsorted(places, words.first)
        for i in range(len(texts)):
            yield grams[first[i] : first[i + 1]]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages of documents that follow their source, which may stand in an earlier batch."""
    source = np.zeros(0, np.uint64)
    for batch in batches:
        rows = []
        ids, hashes, sources, later = (batch.column(i).to_pylist() for i in range(4))
        for i, own in enumerate(_shingles(batch.column(4))):
            if not later[i]:
                source = own.copy()
            elif len(source):
                rows += [(ids[i], hashes[i], sources[i], *span) for span in shared_spans(own, source)]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.int32()] * 2)],
            ["doc_id", "text_hash", "source_id", "first_word", "stop_word"],
        )


def _texts_with(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the longest text of their doc_id."""
    some = likely_among(texts, "doc_id", rows.select("doc_id").distinct())
    longest = F.max(F.struct(F.length("text").alias("length"), "text"))["text"].alias("text")
    return some.groupBy("doc_id").agg(longest).join(rows, "doc_id")


def _compared(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The passages that the documents of ``pairs`` (id, source_id) share.

    Each source's text goes to the documents that are compared with it, once for a block of them.
    """
    blocks = F.ceil(F.count("*").over(Window.partitionBy("source_id")) / BLOCK)
    later = pairs.select(
        F.col("id").alias("doc_id"), "source_id", F.pmod(F.xxhash64("id"), blocks).alias("block"), F.lit(True).alias("later")
    )
    first = later.select(F.col("source_id").alias("doc_id"), "source_id", "block", F.lit(False).alias("later")).distinct()
    # dealt out by number, as texts that are small in bytes are long to compare
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = _texts_with(texts, stored(later.union(first), "compared")).repartition(parts, "source_id", "block")
    found = both.sortWithinPartitions("source_id", "block", "later").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "source_id", "later", "text"
    ).mapInArrow(_compare, "doc_id bigint, text_hash bigint, source_id bigint, first_word int, stop_word int")
    return stored(found, "passages")


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles around each centre of a text's windows, and the centre's place among them."""
    for batch in batches:
        ids, windows = batch.column(0).to_pylist(), batch.column(2).to_pylist()
        for i, grams in enumerate(_shingles(batch.column(1))):
            short = (grams >> np.uint64(32)).astype(np.uint32)
            # a set, as a line that a text repeats has the same surroundings many times
            rows = {
                (w["key"], w["n"], ids[i], min(w["centre"], AROUND), short[max(w["centre"] - AROUND, 0) : w["centre"] + AROUND + 1].tobytes())
                for w in windows[i]
                if w["centre"] < len(grams)
            }
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.int32(), pa.binary()])],
                    ["key", "n", "id", "centre", "around"],
                )


def hold_passage(common: np.ndarray, centre: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether each row of ``common`` (is a shingle common?) may have a passage, and one that holds ``centre``."""
    shortest = PASSAGE_WORDS - SHINGLE_WORDS + 1
    stop = np.arange(shortest, common.shape[1] + 1)
    excess = np.zeros((len(common), common.shape[1] + 1), np.float32)
    np.cumsum(common - np.float32(COMMON), axis=1, out=excess[:, 1:])
    # it begins and ends with common shingles
    least = np.minimum.accumulate(np.where(common, excess[:, :-1], np.inf), axis=1)
    last = np.where(common[:, stop - 1], excess[:, stop] + 1e-3, -np.inf)
    some = last >= least[:, stop - shortest]
    holding = (last >= least[:, np.minimum(centre, stop - shortest)]) & (stop > centre)
    return some.any(axis=1), holding.any(axis=1)


def _best_sources(windows: pd.DataFrame) -> pd.DataFrame:
    """For each window an earlier document that shares a passage there, best one that holds its centre.

    Of several it is the one that has most of the shingles around the centre.
    """
    windows = windows.sort_values("id")
    ids, centres = windows["id"].to_numpy(), windows["centre"].to_numpy()
    around = [np.frombuffer(x, np.uint32) for x in windows["around"]]
    grams, owner = np.concatenate(around), np.repeat(np.arange(len(ids)), [len(x) for x in around])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    earlier, out = np.searchsorted(ids, ids), []
    for i in np.flatnonzero(earlier):
        own, centre = around[i], centres[i]
        low = np.searchsorted(grams, own)
        count = np.searchsorted(grams, own, side="right") - low
        place = np.repeat(np.arange(len(own)), count)
        other = owner[np.arange(len(place)) + np.repeat(low - np.cumsum(count) + count, count)]
        common = np.zeros((earlier[i], len(own)), bool)
        common[other[other < earlier[i]], place[other < earlier[i]]] = True
        n_common = common.sum(axis=1)
        some, holding = hold_passage(common, centre)
        best, held = None, False
        for j in sorted(np.flatnonzero(some), key=lambda j: (not holding[j], -n_common[j])):
            if best is not None and not holding[j]:
                break
            spans = shared_spans(own, around[j])
            held = any(a <= centre and centre + SHINGLE_WORDS <= b for a, b in spans)
            if held or spans and best is None:
                best = j
            if held:
                break
        if best is not None:
            out.append((windows["key"].iat[i], ids[i], centre, ids[best], held, n_common[best]))
    return pd.DataFrame(out, columns=["key", "id", "centre", "source_id", "held", "n_common"])


def _later_sources(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Pairs (id, source_id) of documents that share a passage around one of ``windows`` (key, id, centre).

    The windows of a key are compared in blocks, each with each.
    """
    groups = windows.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first"), F.max("id").alias("last"))
    shared = windows.join(groups.where("first < last").select("key", "n"), "key")
    places = stored(
        shared.groupBy(F.col("id").alias("doc_id")).agg(F.collect_set(F.struct("key", "centre", "n")).alias("windows")), "left"
    )
    around = _texts_with(texts, places).select("doc_id", "text", "windows").mapInArrow(
        _surroundings, "key bigint, n bigint, id bigint, centre int, around binary"
    )
    blocks = F.ceil(F.col("n") / BLOCK)
    dealt = around.withColumn("own", F.pmod(F.xxhash64("id"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))
    )
    best = dealt.groupBy("key", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")).applyInPandas(
        _best_sources, "key bigint, id bigint, centre int, source_id bigint, held boolean, n_common bigint"
    )
    return best.groupBy("key", "id", "centre").agg(
        F.max_by("source_id", F.struct("held", "n_common", -F.col("source_id"))).alias("source_id")
    ).select("id", "source_id").distinct()


def _sources(windows: DataFrame) -> DataFrame:
    """The first document's window of each key that several documents have."""
    return windows.groupBy("key").agg(
        F.min(F.struct("id", "before", "after")).alias("source"), F.max("id").alias("last"), F.count("*").alias("n")
    ).where("source.id < last").select("key", "source", "n")


def _outside(windows: DataFrame, spans: DataFrame) -> DataFrame:
    """Windows whose centre lies in none of the passages found."""
    known = spans.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("first_word", "stop_word")).alias("known"))
    inside = F.expr(f"exists(known, s -> centre >= s.first_word and centre + {SHINGLE_WORDS} <= s.stop_word)")
    return windows.join(known, "id", "left").where(~F.coalesce(inside, F.lit(False))).drop("known")


@leaves("shared")
def _shared(texts: DataFrame) -> DataFrame:
    """All windows whose key an earlier document has too, with the first document's window and their number."""
    windows = stored(texts.mapInArrow(_windows, WINDOW), "windows")
    # keys of one document alone are dropped before anything else moves
    sources = stored(_sources(windows), "sources")
    return likely_among(windows, "key", sources.select("key")).join(sources, "key").where("id <> source.id")


@leaves("repeated_passages")
def _spans(docs: DataFrame) -> DataFrame:
    """As ``repeated_passages``, with the hash of the text that the words are counted in."""
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    overlap = F.least("before", "source.before") + F.least("after", "source.after") + 1
    enough = overlap >= int(SIMILARITY * (PASSAGE_WORDS - SHINGLE_WORDS + 1))
    shared = _shared(texts)
    pairs = stored(
        shared.where(enough)
        .groupBy("id", F.col("source.id").alias("source_id"))
        .agg(F.bit_or(F.expr("shiftleft(1, cast(key & 3 as int))")).alias("functions"))
        .where(F.bit_count("functions") >= AGREEING)
        .select("id", "source_id"),
        "pairs",
    )
    spans = _compared(texts, pairs)

    # where only two windows have a key, there is no other source
    rest = _outside(shared.where("n > 2").drop("source", "n"), spans)
    narrow = F.explode(F.array(
        F.when(F.col("context_before").isNotNull(), F.xxhash64("key", F.lit(0), "context_before")),
        F.when(F.col("context_after").isNotNull(), F.xxhash64("key", F.lit(1), "context_after")),
    ))
    left = rest.select(narrow.alias("key"), "id", "centre").where("key is not null")
    more = _later_sources(texts, stored(left, "left")).join(pairs, ["id", "source_id"], "left_anti")
    return spans.union(_compared(texts, stored(more, "pairs")))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of 50 words or more in ``docs`` (doc_id, text) that an earlier document has too.

    Returns doc_id, source_id (the earlier document, by doc_id), first_word and stop_word (the
    passage's range of words in doc_id, the last excluded).  Words are runs without white space,
    in lower case (A-Z).  Passages count as the same when their five-word shingles have a Jaccard
    similarity of 0.8 or more, or word for word.  A passage that repeats only within one
    document is not reported, nor are rows without a doc_id or text.  Where a doc_id has several
    texts, its longest is used.
    """
    return _spans(docs).drop("text_hash")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated passage cut from all documents but the first that has it.

    A document of which no word is left goes; all others stay, with all their columns.  Rows
    without a doc_id or text stay as they are, and so do further texts of a doc_id that has several.
    """
    cut = unused("cut", docs)
    spans = _spans(docs).groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first_word", "stop_word")).alias("spans"))
    spans = spans.select(F.struct("doc_id", "text_hash", "spans").alias(cut))
    found = docs.join(
        spans, (F.col("doc_id") == F.col(f"{cut}.doc_id")) & (F.xxhash64("text") == F.col(f"{cut}.text_hash")), "left"
    )
    rest = found.withColumn("text", _cut(F.col("text"), F.col(f"{cut}.spans")))
    return rest.where(F.col(cut).isNull() | (F.col("text") != "")).select(*docs.columns)


@F.pandas_udf(StringType())
def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without ranges of their words; empty where no word is left."""
    out = []
    for text, ranges in zip(texts, spans):
        if text is not None and ranges is not None:
            one = next(slices(pa.array([text], pa.string())))
            words = split_words(one, SPACED)
            kept = np.ones(len(one.data), bool)
            left = np.ones(len(words.hashes), bool)
            for span in ranges:
                left[span["first_word"] : span["stop_word"]] = False
                # the space after the passage goes with it
                stop = span["stop_word"]
                end = words.starts[stop] if stop < len(words.starts) else len(one.data)
                kept[words.starts[span["first_word"]] : end] = False
            text = one.data[kept].tobytes().decode() if left.any() else ""
        out.append(text)
    return pd.Series(out, dtype=object)
