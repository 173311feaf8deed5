"""A hashed maximum-entropy language model over words, factored by word classes.

The probability of a word is that of its class given the words before it, by a softmax over
hashed n-gram and skip features, times its smoothed share of the class's occurrences.  The most
frequent words are classes of their own; the others share classes by how they end.  Each
partition learns by gradient steps on its own texts; the weights are averaged after each
turn.  Counts cover every training text and are never gathered: frequent words are looked up in
a table of bounded size that each task holds, all others through a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.storage import stored
from tablework.llm.words import LOWER, SPACED, Texts, mix, slices, split_words

#: Classes by ending, and words that are classes of their own (the text's end among them).
ENDINGS, OWN = 32, 32
CLASSES = ENDINGS + OWN
SLOTS, FEATURES = 1 << 13, 3
STEP, BATCH, TURNS = 0.5, 8192, 2
#: Words whose counts each task holds.
HELD = 1 << 18
END, BEFORE = np.uint64(0x1234567), np.uint64(0x7654321)


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's word hashes, with END after the last; their endings' classes; where texts begin."""
    words = split_words(texts, SPACED)
    first = words.first + np.arange(len(words.first))
    hashes = np.full(first[-1], END)
    ending = np.zeros(first[-1], np.int64)
    at = np.arange(len(words.hashes)) + np.repeat(np.arange(len(texts)), words.counts)
    hashes[at] = words.hashes
    last = LOWER[texts.data[words.ends - 1]] if len(at) else np.zeros(0, np.uint8)
    other = LOWER[texts.data[np.maximum(words.ends - 2, words.starts)]] if len(at) else last
    ending[at] = mix(last.astype(np.uint64) * np.uint64(256) + other) % np.uint64(ENDINGS)
    return hashes, ending, first


@dataclass
class LanguageModel:
    """``own`` and ``held`` are sorted hashes; totals are by class: occurrences and distinct words."""

    own: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    held: np.ndarray
    held_counts: np.ndarray
    weights: np.ndarray

    def classes(self, hashes: np.ndarray, ending: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.own, hashes), max(len(self.own) - 1, 0))
        known = self.own[at] == hashes if len(self.own) else np.zeros(len(hashes), bool)
        return np.where(known, ENDINGS + at, ending)


def _features(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Slots of the word before, the one before that (a skip), and both."""
    place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    one, two = np.full(len(hashes), BEFORE), np.full(len(hashes), BEFORE)
    one[1:] = np.where(place[1:] >= 1, hashes[:-1], BEFORE)
    two[2:] = np.where(place[2:] >= 2, hashes[:-2], BEFORE)
    both = mix(one * np.uint64(3) + mix(two))
    return np.stack([mix(x + np.uint64(i)) % np.uint64(SLOTS) for i, x in enumerate((one, two, both))]).astype(np.int32)


def _log_shares(weights: np.ndarray, slots: np.ndarray) -> np.ndarray:
    value = weights[slots[0]]
    for other in slots[1:]:
        value = value + weights[other]
    value -= value.max(axis=1, keepdims=True)
    return value - np.log(np.exp(value).sum(axis=1, keepdims=True))


def learn(weights: np.ndarray, squares: np.ndarray, slots: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step on ``weights``, sized by each slot's earlier slopes."""
    slope = np.exp(_log_shares(weights, slots))
    slope[np.arange(len(classes)), classes] -= 1
    flat = slots.ravel()
    order = np.argsort(flat, kind="stable")
    used, begin = np.unique(flat[order], return_index=True)
    total = np.add.reduceat(slope[order % len(classes)], begin, axis=0)
    squares[used] += (total**2).mean(axis=1)
    weights[used] -= STEP * total / np.sqrt(squares[used] + 1)[:, None]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, size = [], 0

    def merged() -> pa.RecordBatch:
        hashes, ending, count = (np.concatenate(x) for x in zip(*parts))
        keys, one, back = np.unique(hashes, return_index=True, return_inverse=True)
        total = np.bincount(back, count, len(keys)).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(ending[one].astype(np.int32)), pa.array(total)],
            ["word", "ending", "n"],
        )

    for batch in batches:
        for texts in slices(batch.column(0)):
            hashes, ending, _ = tokens(texts)
            keys, one, count = np.unique(hashes, return_index=True, return_counts=True)
            parts.append((keys, ending[one], count))
            size += len(keys)
            if size > 2_000_000:
                yield merged()
                parts, size = [], 0
    if parts:
        yield merged()


def fit_language_model(docs: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """Learn from all texts of ``docs`` (text; null counts as empty).

    Returns the model and the counts of all words (word, ending, n), which scoring needs too.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select("text")
    counts = texts.mapInArrow(_counted, "word bigint, ending int, n bigint")
    counts = stored(counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "words")
    held = counts.orderBy(F.desc("n"), "word").limit(HELD).toArrow()
    hashes, numbers = held["word"].to_numpy().view(np.uint64), held["n"].to_numpy()
    end = np.array([END])
    own = np.sort(np.unique(np.concatenate([end, hashes[hashes != END][: OWN - 1]])))
    totals, distinct = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    by_ending = counts.where(~F.col("word").isin(own.view(np.int64).tolist())).groupBy("ending").agg(
        F.sum("n").alias("n"), F.count("*").alias("v")
    )
    for row in by_ending.collect():
        totals[row.ending], distinct[row.ending] = row.n, row.v
    order = np.argsort(hashes)
    held, held_counts = hashes[order], numbers[order]
    for i, word in enumerate(own):
        at = np.flatnonzero(held == word)
        totals[ENDINGS + i], distinct[ENDINGS + i] = (held_counts[at[0]], 1) if len(at) else (0, 0)
    weights = np.zeros((SLOTS, CLASSES), np.float32)
    model = LanguageModel(own, totals, distinct, held, held_counts, weights)
    for turn in range(TURNS):
        shared = context.broadcast(model)

        def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, seen = shared.value, 0
            own_weights, squares = known.weights.copy(), np.zeros(SLOTS, np.float32)
            for batch in batches:
                for texts in slices(batch.column(0)):
                    hashes, ending, first = tokens(texts)
                    slots, classes = _features(hashes, first), known.classes(hashes, ending)
                    for at in range(0, len(hashes), BATCH):
                        learn(own_weights, squares, slots[:, at : at + BATCH], classes[at : at + BATCH])
                    seen += len(hashes)
            if seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([(own_weights * seen).tobytes()], pa.binary()), pa.array([seen])], ["weights", "seen"]
                )

        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(TURNS)) == turn)
        learnt = share.mapInArrow(trained, "weights binary, seen bigint").rdd.map(
            lambda row: (np.frombuffer(row.weights, np.float32), row.seen)
        )
        total, seen = learnt.treeAggregate(
            (np.zeros(SLOTS * CLASSES, np.float32), 0),
            lambda a, b: (a[0] + b[0], a[1] + b[1]), lambda a, b: (a[0] + b[0], a[1] + b[1]), depth=3,
        )
        if seen:
            model.weights = (total / seen).reshape(SLOTS, CLASSES)
    return model, counts


def with_log_probability(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """Score the whole texts of ``docs`` (doc_id, text; a null text is empty).

    Returns for each row doc_id, n_tokens (words and one end), n_known (those that occur in the
    training texts), train_tokens, base_score (log10 probability by the words' smoothed shares of
    all training tokens) and score (the model's log10 probability).
    """
    n, v = int(model.totals.sum()), int(model.distinct.sum())
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scale = model.totals + 0.5 * (model.distinct + 1)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, row = shared.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            for texts in slices(batch.column(1)):
                hashes, ending, first = tokens(texts)
                slots, classes = _features(hashes, first), known.classes(hashes, ending)
                share = np.concatenate([
                    _log_shares(known.weights, slots[:, at : at + BATCH])[
                        np.arange(min(BATCH, len(hashes) - at)), classes[at : at + BATCH]
                    ] for at in range(0, len(hashes), BATCH)
                ]) / np.log(10) - np.log10(scale[classes])
                at = np.minimum(np.searchsorted(known.held, hashes), max(len(known.held) - 1, 0))
                held = known.held[at] == hashes if len(known.held) else np.zeros(len(hashes), bool)
                count = np.log10(np.where(held, known.held_counts[at] if len(known.held) else 0, 0) + 0.5)
                # the others' counts are joined in later
                of = np.repeat(np.arange(len(texts)), np.diff(first))
                sums = [np.bincount(of, x, len(texts)) for x in (share, np.where(held, count, 0), held)]
                ids = batch.column(0).slice(texts.row, len(texts))
                rare = np.flatnonzero(~held)
                empty = pa.nulls(len(texts), pa.int64())
                rows = row + np.arange(len(texts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows), ids, empty, pa.array(np.diff(first)), pa.array(sums[0]), pa.array(sums[1]),
                     pa.array(sums[2].astype(np.int64))],
                    names,
                )
                keys, one, times = np.unique(
                    mix(hashes[rare]) ^ of[rare].astype(np.uint64), return_index=True, return_counts=True
                )
                one = rare[one]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[of[one]]), pa.nulls(len(one), pa.int64()), pa.array(hashes[one].view(np.int64)),
                     pa.array(times), *(pa.nulls(len(one), t) for t in (pa.float64(), pa.float64(), pa.int64()))],
                    names,
                )
                row += len(texts)

    names = ["row", "doc_id", "word", "n", "share", "count", "known"]
    parts = stored(
        docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            scored, "row bigint, doc_id bigint, word bigint, n bigint, share double, count double, known bigint"
        ),
        "scores",
    )
    rare = parts.where("word is not null").select("row", "word", F.col("n").alias("times"))
    rare = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_count"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("rare_known"),
    )
    count = F.col("count") + F.coalesce("rare_count", F.lit(0.0))
    return parts.where("word is null").join(rare, "row", "left").select(
        "doc_id", F.col("n").alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"),
        (count - F.col("n") * float(np.log10(n + 0.5 * (v + 1)))).alias("base_score"),
        (count + F.col("share")).alias("score"),
    )
