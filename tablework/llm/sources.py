"""How far the sources of a language differ in their words.

A source's share of a term is smoothed, and two shares p and q lie (p - q)^2 / (p + q) apart: the
terms of a symmetric chi-square distance.  Identical texts of a language are brought together first
and split into terms once; each source then counts them as often as it holds the text.

Two sources are compared only over the terms that they share.  What any other term adds depends on
one source's share alone, so it follows from how many of its terms have each share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.llm.storage import stored
from tablework.llm.words import LOWER, slices, split_words

#: Terms are runs of letters and of all characters beyond ASCII.
LETTERS = (np.arange(256) >= 128) | ((LOWER >= 97) & (LOWER <= 122))
#: Shares are counted in parts of this.
WHOLE = 1_000_000_000
#: Added to every count.
SMOOTHING = 2

#: Rows that a task gathers before it adds them up and passes them on.
GATHERED = 1_500_000
#: Pairs of shares that are compared at once.
COMPARED = 2_000_000

_COUNTS = "lang string, source string, term string, count bigint, documents bigint"


def _spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Words as strings, in lower case."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - starts, sizes)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(LOWER[data[places]]))


def _summed(parts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    if parts:
        total = pa.concat_tables(parts).group_by(["lang", "source", "term"]).aggregate([("count", "sum"), ("documents", "sum")])
        total = total.select(["lang", "source", "term", "count_sum", "documents_sum"]).rename_columns(["lang", "source", "term", "count", "documents"])
        types = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.large_string()), ("count", pa.int64()), ("documents", pa.int64())])
        yield from total.cast(types).to_batches(max_chunksize=100_000)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (lang, text, sources: how often each holds the text) to counts per source and term."""
    parts, rows = [], 0
    for batch in batches:
        holders = batch.column("sources")
        first = holders.offsets.to_numpy().astype(np.int64) - holders.offsets[0].as_py()
        holder = holders.flatten()
        sources, copies = holder.field("source"), holder.field("copies").to_numpy()
        for texts in slices(batch.column("text")):
            words = split_words(texts, LETTERS)
            text = np.repeat(np.arange(texts.row, texts.row + len(texts)), words.counts)
            keys, one, word = np.unique(words.hashes, return_index=True, return_inverse=True)
            if not len(keys):
                continue
            pairs, count = np.unique(text * len(keys) + word, return_counts=True)
            text, word = pairs // len(keys), pairs % len(keys)
            # each text's counts go to every source that holds it
            times = np.diff(first)[text]
            at = np.repeat(first[text] - (np.cumsum(times) - times), times) + np.arange(times.sum())
            text, word, count = np.repeat(text, times), np.repeat(word, times), np.repeat(count, times)
            spelled = _spelled(texts.data, words.starts[one], words.ends[one])
            parts.append(pa.table({
                "lang": batch.column("lang").take(pa.array(text)), "source": sources.take(pa.array(at)), "term": spelled.take(pa.array(word)),
                "count": count * copies[at], "documents": copies[at],
            }))
            rows += len(at)
            if rows > GATHERED:
                yield from _summed(parts)
                parts, rows = [], 0
    yield from _summed(parts)


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, documents) of all whole texts; nulls in the three columns are ''."""
    lang, source, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text"))
    known = docs.select(lang, source, text, F.unhex(F.sha2(text, 256)).alias("key"))
    holders = (
        known.groupBy("lang", "key", "source").agg(F.count("*").alias("copies"))
        .groupBy("lang", "key").agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    )
    texts = known.groupBy("lang", "key").agg(F.any_value("text").alias("text"))
    counted = texts.join(holders, ["lang", "key"]).select("lang", "text", "sources").mapInArrow(_count_terms, _COUNTS)
    # tasks have added up their own rows; dealt out by term, all further grouping needs no exchange
    return counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in parts of WHOLE, rounded down, plus 1."""
    part = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    return F.call_function("div", part, (total + SMOOTHING * terms).cast("decimal(20,0)")) + 1


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the terms that two sources share add, beyond what each adds on its own.

    Takes one row per term with the numbers, shares and shares of an absent term of its sources,
    in order of their numbers.
    """
    def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    for batch in batches:
        held = batch.column("held")
        first, entries = held.offsets.to_numpy().astype(np.int64), held.values
        number, share, absent = (entries.field(c).to_numpy().astype(np.int64) for c in ("number", "share", "absent"))
        langs = batch.column("lang").dictionary_encode()
        lang, sizes, base = langs.indices.to_numpy().astype(np.int64), np.diff(first), int(number.max(initial=0)) + 1
        for size in np.unique(sizes[sizes > 1]):
            one, two = np.triu_indices(size, 1)
            rows = np.flatnonzero(sizes == size)
            step = max(COMPARED // len(one), 1)
            for some in (rows[i : i + step] for i in range(0, len(rows), step)):
                a, b = first[some][:, None] + one, first[some][:, None] + two
                more = apart(share[a], share[b]) - apart(share[a], absent[b]) - apart(absent[a], share[b]) + apart(absent[a], absent[b])
                keys, pair = np.unique((lang[some][:, None] * base + number[a]) * base + number[b], return_inverse=True)
                # a batch's sums stay far below 2^53, where doubles are exact
                total = np.bincount(pair.ravel(), more.ravel(), len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(keys // base**2)), pa.array((keys // base % base).astype(np.int32)),
                     pa.array((keys % base).astype(np.int32)), pa.array(total)],
                    ["lang", "number", "other", "more"],
                )


def source_divergence(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of a language stands out.

    Part 'pair' has a row for each other source of the language, the most different first; part
    'term' has the ``top`` terms that the source uses more than its language does.  Only terms in at
    least ``least_documents`` documents of the language count.  Nulls in lang, source and text are
    read as ''.  Repeated rows count each time; a source without terms has the smoothed shares
    alone; further columns are ignored; an empty table gives no rows.
    """
    kept = stored(
        term_counts(docs).groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("count").alias("everywhere"), F.collect_list(F.struct("source", "count")).alias("held"))
        .where(F.col("documents") >= least_documents).drop("documents"),
        "kept_terms",
    )
    entries = kept.select("lang", "term", "everywhere", F.inline("held"))
    every = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("everywhere").alias("lang_total"))
    groups = every.join(languages, "lang", "left").join(entries.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
    groups = groups.fillna(0, ["terms", "lang_total", "total"]).withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")))
    groups = stored(groups.withColumn("absent", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms")))), "sources")

    shares = entries.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("count"), F.col("total"), F.col("terms")))
    usual = _share(F.col("everywhere"), F.col("lang_total"), F.col("terms"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = (
        shares.where(F.col("share") > usual)
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _apart(F.col("share"), usual).alias("value"))
        .withColumn("rank", rank).where(F.col("rank") <= top)
    )

    one, other = groups.alias("one"), groups.select("lang", F.col("source").alias("item"), F.col("number").alias("other"), F.col("absent").alias("other_absent"))
    pairs = one.join(other, "lang").where("number != other")
    neither = _apart(F.col("absent"), F.col("other_absent"))
    # every term as if neither had it, then what each source's own terms add, then the shared ones
    base = pairs.select("lang", "number", "other", (F.col("terms") * neither).alias("more"))
    own = (
        shares.groupBy("lang", "number", "absent", "share").agg(F.count("*").alias("times"))
        .join(other, "lang").where("number != other")
        .select("lang", "number", "other", (F.col("times") * (_apart(F.col("share"), F.col("other_absent")) - neither)).alias("more"))
        .groupBy("lang", "number", "other").agg(F.sum("more").alias("more"))
    )
    held = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("number", "share", "absent"))).alias("held"))
    shared = held.select("lang", "held").mapInArrow(_shared_terms, "lang string, number int, other int, more bigint")
    shared = shared.groupBy("lang", "number", "other").agg(F.sum("more").alias("more"))
    turned = [F.col("lang"), F.col("other").alias("number"), F.col("number").alias("other"), F.col("more")]
    values = (
        base.union(own).union(own.select(*turned)).union(shared).union(shared.select(*turned))
        .groupBy("lang", "number", "other").agg(F.coalesce(F.sum("more"), F.lit(0)).cast("bigint").alias("value"))
    )
    pairs = pairs.join(values, ["lang", "number", "other"]).select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", rank)
    return pairs.union(terms)
