"""Quality scores by naive Bayes support vectors over n-gram indicators.

A text's features are the word n-grams it holds, as words and as shapes (letter case, digits,
closing symbol, repetition of the words before), hashed to a fixed number of slots.  Each
indicator is scaled by the log ratio of its smoothed shares in the two classes; a linear model
with hinge loss is then fitted by dual coordinate descent.  A logistic curve, fitted on labelled
texts that the model has not seen, turns its value into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.labelled import labelled_sample, logistic, logistic_fit
from tablework.llm.words import SPACED, Texts, Words, mix, ngrams, slices, split_words

SLOTS = 1 << 17
SHAPE_NGRAMS, WORD_NGRAMS = 4, 2
#: Labelled documents that are used, at most (about); a fifth of them serves for calibration.
SAMPLE = 6_000
#: Cost of a text on the wrong side, and passes over the sample.
COST, PASSES = 0.1, 20

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _shapes(texts: Texts, words: Words) -> np.ndarray:
    """A small code for how each word looks and whether it repeats a word just before it."""
    data, starts, ends, h = texts.data, words.starts, words.ends, words.hashes

    def count(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags[data])])
        return total[ends] - total[starts]

    size, upper, digits, letters = ends - starts, count(_UPPER), count(_DIGIT), count(_LETTER)
    last = data[ends - 1].astype(np.int64)
    code = np.where(_LETTER[last] | _DIGIT[last], 0, last)
    case = np.where(_UPPER[data[starts]], 2, 3)
    case = np.where((upper == letters) & (letters > 1), 1, case)
    code = code * 4 + np.where(upper == 0, 0, case)
    code = code * 3 + np.where(digits == 0, 0, np.where(digits == size, 2, 1))
    code = code * 3 + np.where(letters == 0, 0, np.where(2 * letters < size, 1, 2))
    code = code * 4 + np.minimum(np.log2(size).astype(np.int64) // 2, 3)
    for back in (1, 2):
        same = np.zeros(len(h), bool)
        same[back:] = h[back:] == h[:-back]
        code = code * 2 + same
    return code


def features(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct slots of each text's n-grams, sorted."""
    for texts in slices(column):
        words = split_words(texts, SPACED)
        shapes = Words(mix(_shapes(texts, words).astype(np.uint64)), words.starts, words.ends, words.first)
        slots, places = [], []
        for kind, source, longest in ((0, words, WORD_NGRAMS), (9, shapes, SHAPE_NGRAMS)):
            for n in range(1, longest + 1):
                grams, at = ngrams(source, n)
                slots.append((mix(grams + np.uint64(kind + n)) % np.uint64(SLOTS)).astype(np.int32))
                places.append(np.searchsorted(at, words.first))
        for i in range(len(texts)):
            yield np.unique(np.concatenate([s[p[i] : p[i + 1]] for s, p in zip(slots, places)]))


def fit_support_vectors(rows: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A weight for each slot, and the offset last, from texts' slots and labels 0 and 1;
    and the ratio that each indicator is scaled by."""
    counts = np.ones((2, SLOTS))
    for slots, label in zip(rows, labels):
        counts[label, slots] += 1
    totals = np.bincount(labels, minlength=2)[:, None] + 2
    ratio = np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0])
    ratio = np.append(ratio, 1.0)
    sides = np.where(labels == 1, 1.0, -1.0)
    # both classes weigh the same, whatever their numbers
    most = COST * len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))[labels]
    rows = [np.append(slots, SLOTS) for slots in rows]
    scaled = [ratio[slots] / np.sqrt((ratio[slots] ** 2).sum()) for slots in rows]
    weights, share = np.zeros(SLOTS + 1), np.zeros(len(rows))
    order = np.random.default_rng(5)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            slots, x = rows[i], scaled[i]
            slope = sides[i] * (weights[slots] @ x) - 1
            new = min(max(share[i] - slope, 0.0), most[i])
            if new != share[i]:
                weights[slots] += (new - share[i]) * sides[i] * x
                share[i] = new
    return weights * ratio, ratio


@dataclass
class QualityModel:
    weights: np.ndarray
    ratio: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def values(self, column: pa.Array) -> np.ndarray:
        squares = self.ratio**2
        out = [
            (self.weights[slots].sum() + self.weights[-1]) / np.sqrt(squares[slots].sum() + 1)
            for slots in features(column)
        ]
        return np.array(out, np.float64)

    def scores(self, column: pa.Array) -> np.ndarray:
        return logistic(self.values(column), self.slope, self.intercept)


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> QualityModel:
    """Learn from documents (doc_id, text) with labels (doc_id, quality 0 or 1).

    About ``most`` labelled documents are used, drawn by a hash of their id; one task fits the
    model.  Without labels of both classes every text gets the same score, the share of label 1
    (a half if there are none).
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels, parts = [], [], []
        for batch in batches:
            rows += [np.frombuffer(x, np.int32) for x in batch.column(0).to_pylist()]
            labels.append(batch.column(1).to_numpy())
            parts.append(batch.column(2).to_numpy())
        label, part = (np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for x in (labels, parts))
        fitted = np.flatnonzero(part < 8)
        weights, ratio = np.zeros(SLOTS + 1), np.ones(SLOTS + 1)
        if len(np.unique(label[fitted])) == 2:
            weights, ratio = fit_support_vectors([rows[i] for i in fitted], label[fitted])
        model = QualityModel(weights, ratio)
        held = np.flatnonzero(part >= 8)
        values = [
            (weights[rows[i]].sum() + weights[-1]) / np.sqrt((ratio[rows[i]] ** 2).sum() + 1) for i in held
        ]
        model.slope, model.intercept = logistic_fit(np.array(values), label[held])
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.weights.tobytes()]), pa.array([model.ratio.tobytes()]),
             pa.array([model.slope]), pa.array([model.intercept])],
            ["weights", "ratio", "slope", "intercept"],
        )

    sample = labelled_sample(docs, labels, "quality", most).select("text", "label", "part")
    fitted = (
        sample.mapInArrow(_sparse, "slots binary, label int, part int")
        # an exchange, so that only the features of the sample come to the one task
        .repartition(1)
        .mapInArrow(fit, "weights binary, ratio binary, slope double, intercept double")
        .first()
    )
    return QualityModel(
        np.frombuffer(fitted.weights), np.frombuffer(fitted.ratio), fitted.slope, fitted.intercept
    )


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = [x.astype(np.int32).tobytes() for x in features(batch.column(0))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(slots, pa.binary()), batch.column(1), batch.column(2)], ["slots", "label", "part"]
        )


def with_quality(docs: DataFrame, model: QualityModel, score: str = "quality") -> DataFrame:
    """``docs`` with one more column, the probability that the whole ``text`` is of good quality.

    A null or empty text has no features and scores by the model's offset.  All rows and columns
    stay; a column that is called like the new one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(pa.array(texts, pa.string(), from_pandas=True)))

    return docs.withColumn(score, scored(F.col("text")))
