"""Toxicity scores from two Kneser-Ney models of how words are spelled, one for each class.

A word's likelihood is that of its bytes and its end, each given the bytes before it, by
interpolated Kneser-Ney smoothing: the highest order counts occurrences, lower orders the
distinct contexts of a run.  The lowest orders are counted over both classes together, and the
discount of one takes back everything seen once, so an expression that is rare in either class
has much the same likelihood in both and says nothing.  A text's value is the sum of its words'
log-likelihood ratios, where they are clear, over the square root of its number of words.  A
logistic curve, fitted on labelled texts that the models have not seen, gives the probability.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.labelled import labelled_sample, logistic, logistic_fit
from tablework.llm.words import ALPHANUMERIC, LOWER, Texts, Words, mix, slices, split_words

ORDER, SHARED_ORDERS, DISCOUNT = 8, 2, 1.0
#: Log-likelihood ratios of a word up to this say nothing about a text.
CLEAR = 3.0
#: Labelled documents that are used, at most (about); a fifth of them serves for calibration.
SAMPLE = 8_000
#: Words whose ratios a worker remembers.
REMEMBERED = 2_000_000
OPENING, CLOSING = 256, 257
#: Parts in which the runs of the labelled texts are counted.
SHARES = 8


def _symbols(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word as an opening mark, its bytes in lower case and a closing mark.

    Returns every symbol, its word and its place in the word.
    """
    sizes = ends - starts + 2
    first = np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(len(starts), dtype=np.int32), sizes)
    place = np.arange(int(sizes.sum()), dtype=np.int32) - first.astype(np.int32)[word]
    symbols = np.full(len(word), OPENING, np.uint16)
    inner = (place > 0) & (place < sizes[word] - 1)
    symbols[inner] = LOWER[data[(starts[word] + place - 1)[inner]]]
    symbols[first + sizes - 1] = CLOSING
    return symbols, word, place


def _runs(symbols: np.ndarray, place: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
    """For n = 0 to ORDER the hash of the n symbols that end at each of ``at``, with openings before the first."""
    key = np.zeros(len(at), np.uint64)
    yield key
    place = place[at]
    for back in range(ORDER):
        added = np.where(place >= back, symbols[np.maximum(at - back, 0)], np.uint16(OPENING)).astype(np.uint64)
        added += np.uint64(1)
        added *= np.uint64(0x9E3779B97F4A7C15)
        added += key
        key = mix(added)
        del added
        yield key


@dataclass
class SpellingModels:
    """For each order, what a run adds to the probability and what its context leaves to the
    order below, for ordinary and toxic texts; keys are sorted."""

    runs: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    known: np.ndarray = field(default_factory=lambda: np.zeros(1, np.uint64))
    known_ratios: np.ndarray = field(default_factory=lambda: np.zeros(1))

    @classmethod
    def fit(cls, words: pa.Array, counts: np.ndarray) -> SpellingModels:
        """From distinct words and their counts in ordinary and in toxic texts (two columns)."""
        part = next(slices(words, max_bytes=1 << 40))
        symbols, word, place = _symbols(part.data, part.offsets[:-1], part.offsets[1:])
        del part
        # symbols after one and the same are counted together, some at a time to save memory: all
        # contexts but the empty one are whole then
        at = np.flatnonzero(place > 0).astype(np.int32)
        share = (symbols[at - 1] % SHARES).astype(np.uint8)
        found: list[tuple[list, list]] = [([], []) for _ in range(ORDER)]
        for some in range(SHARES):
            own = at[share == some]
            weights = counts[word[own]].astype(np.float32)
            runs, contexts = _runs(symbols, place, own), _runs(symbols, place, own - 1)
            next(runs)
            run = next(runs)
            for n in range(1, ORDER + 1):
                longer, context = next(runs, None), next(contexts)
                both = weights.sum(axis=1) if n <= SHARED_ORDERS else None
                for label in (0, 1):
                    if label and both is not None:
                        found[n - 1][1].append(found[n - 1][0][-1])
                        continue
                    weight = weights[:, label] if both is None else both
                    chosen = np.flatnonzero(weight > 0).astype(np.int32)
                    if longer is None:
                        keys, one, back = np.unique(run[chosen], return_index=True, return_inverse=True)
                        seen = np.bincount(back, weight[chosen], len(keys))
                    else:
                        # distinct longer runs that end with this one
                        chosen = _distinct(longer, chosen)
                        keys, one, seen = np.unique(run[chosen], return_index=True, return_counts=True)
                    counted = keys, seen, context[chosen[one]]
                    found[n - 1][label].append(counted if n == 1 else _chances(*counted))
                run = longer
        del word, symbols, place, at, share
        tables = []
        for n, labels in enumerate(found, 1):
            values = [[np.concatenate(column) for column in zip(*parts)] for parts in labels]
            if n == 1:
                for i, (keys, seen, context) in enumerate(values):
                    keys, one, back = np.unique(keys, return_index=True, return_inverse=True)
                    values[i] = _chances(keys, np.bincount(back, seen, len(keys)), context[one])
            tables.append((_joined(values[0][:2], values[1][:2], 0.0), _joined(values[0][2:], values[1][2:], 1.0)))
        return cls([run for run, _ in tables], [context for _, context in tables])

    def ratios(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each word, its log-likelihood among toxic texts less that among ordinary ones."""
        if not len(starts):
            return np.zeros(0)
        symbols, word, place = _symbols(data, starts, ends)
        at = np.flatnonzero(place > 0)
        hashes = _runs(symbols, place, np.arange(len(symbols)))
        shorter = next(hashes)
        chance = np.full((len(at), 2), 1 / 258, np.float32)
        open_ = np.arange(len(at))
        for run, context, own in zip(self.runs, self.contexts, hashes):
            found, left = _looked_up(context, shorter[at[open_] - 1], 1.0)
            # where a context is unknown, so are all longer ones
            open_, left = open_[found], left[found]
            chance[open_] = _looked_up(run, own[at[open_]], 0.0)[1] + left * chance[open_]
            shorter = own
        ratio = np.log(chance[:, 1]) - np.log(chance[:, 0])
        return np.bincount(word[at], ratio, len(starts))

    def remembered(self, texts: Texts, words: Words) -> np.ndarray:
        """``ratios`` of all words of some texts; each word is worked out once, not each time."""
        keys, one, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, keys)
        new = np.flatnonzero(self.known[np.minimum(at, len(self.known) - 1)] != keys)
        if len(new):
            if len(self.known) > REMEMBERED:
                self.known, self.known_ratios = self.known[:1], self.known_ratios[:1]
                return self.remembered(texts, words)
            ratio = self.ratios(texts.data, words.starts[one[new]], words.ends[one[new]])
            self.known = np.insert(self.known, at[new], keys[new])
            self.known_ratios = np.insert(self.known_ratios, at[new], ratio)
        return self.known_ratios[np.searchsorted(self.known, keys)][back]


def _chances(keys: np.ndarray, seen: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, ...]:
    """From how often runs were seen: runs and their share in their context, contexts and what they leave."""
    context, back = np.unique(context, return_inverse=True)
    total = np.bincount(back, seen, len(context))
    left = DISCOUNT * np.bincount(back, np.minimum(seen, 1), len(context)) / np.maximum(total, 1)
    # a run that adds nothing is as good as absent
    more = seen > DISCOUNT
    return keys[more], ((seen - DISCOUNT) / total[back])[more], context, left


def _distinct(runs: np.ndarray, at: np.ndarray, at_once: int = 500_000) -> np.ndarray:
    """One of the places ``at`` for each run there; places are looked through some at a time."""
    kept = at[:0]
    for start in range(0, len(at), at_once):
        kept = np.concatenate([kept, at[start : start + at_once]])
        kept = kept[np.unique(runs[kept], return_index=True)[1]]
    return kept


def _joined(one: tuple, two: tuple, absent: float) -> tuple[np.ndarray, np.ndarray]:
    keys = np.union1d(one[0], two[0])
    values = np.full((len(keys), 2), absent, np.float32)
    values[np.searchsorted(keys, one[0]), 0] = one[1]
    values[np.searchsorted(keys, two[0]), 1] = two[1]
    return keys, values


def _looked_up(table: tuple, wanted: np.ndarray, absent: float) -> tuple[np.ndarray, np.ndarray]:
    keys, values = table
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return found, np.where(found[:, None], values[at], np.float32(absent))


def text_values(models: SpellingModels, column: pa.Array) -> np.ndarray:
    """The value of each text; without words it is 0."""
    out = []
    for texts in slices(column):
        words = split_words(texts, ALPHANUMERIC)
        ratio = models.remembered(texts, words)
        total = np.concatenate([[0.0], np.cumsum(np.where(ratio > CLEAR, ratio, 0))])
        out.append(np.diff(total[words.first]) / np.sqrt(np.maximum(words.counts, 1)))
    return np.concatenate(out) if out else np.zeros(0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column(1).to_numpy()
        for texts in slices(batch.column(0)):
            words = split_words(texts, ALPHANUMERIC)
            toxic = np.repeat(labels[texts.row : texts.row + len(texts)], words.counts)
            _, one, back = np.unique(words.hashes, return_index=True, return_inverse=True)
            lowered = LOWER[texts.data]
            spelled = [lowered[words.starts[i] : words.ends[i]].tobytes() for i in one]
            yield pa.RecordBatch.from_arrays(
                [pa.array(spelled, pa.binary()).cast(pa.string()),
                 pa.array(np.bincount(back, 1 - toxic, len(one)).astype(np.int64)),
                 pa.array(np.bincount(back, toxic, len(one)).astype(np.int64))],
                ["word", "ordinary", "toxic"],
            )


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both models from the counts of the sample's words, if there are words of both classes."""
    counted = pa.Table.from_batches(batches, pa.schema(
        [("word", pa.string()), ("ordinary", pa.int64()), ("toxic", pa.int64())]
    ))
    counts = np.stack([counted["ordinary"].to_numpy(), counted["toxic"].to_numpy()], axis=1)
    if len(counts) and (counts.sum(axis=0) > 0).all():
        models = SpellingModels.fit(counted["word"].combine_chunks(), counts)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(models)], pa.binary())], ["models"])


@dataclass
class ToxicityModel:
    models: SpellingModels | None
    slope: float
    intercept: float

    def scores(self, column: pa.Array) -> np.ndarray:
        values = np.zeros(len(column)) if self.models is None else text_values(self.models, column)
        return logistic(values, self.slope, self.intercept)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> ToxicityModel:
    """Learn from documents (doc_id, text) with labels (doc_id, toxic 0 or 1).

    About ``most`` labelled documents are used, drawn by a hash of their id.  Without labels of
    both classes every text gets the same score, the share of toxic labels (a half if none).
    """
    sample = labelled_sample(docs, labels, "toxic", most)
    counted = (
        sample.where("part < 8").select("text", "label")
        .mapInArrow(_count_words, "word string, ordinary bigint, toxic bigint")
        .groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    )
    fitted = counted.coalesce(1).mapInArrow(_fitted, "models binary").first()
    models = pickle.loads(fitted.models) if fitted else None
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = shared.value
            value = np.zeros(len(batch)) if known is None else text_values(known, batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(value), batch.column(1)], ["value", "label"])

    held = sample.where("part >= 8").select("text", "label").mapInArrow(values, "value double, label int").toArrow()
    shared.destroy()
    slope, intercept = logistic_fit(held["value"].to_numpy(), held["label"].to_numpy())
    return ToxicityModel(models, slope, intercept)


def with_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "toxicity") -> DataFrame:
    """``docs`` with one more column, the probability that the whole ``text`` is toxic.

    A null or empty text scores as a text without any sign.  All rows and columns stay; a column
    that is called like the new one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return docs.withColumn(score, scored(F.col("text")))
