"""Near-duplicate documents by compressed MinHash registers, confirmed on full shingle sets.

A document's set holds the distinct runs of ``shingle_words`` words of its whole text.  Each
of 256 registers keeps, for the smallest hash that fell into its bucket, the count of leading
zeros and ten mantissa bits (HyperMinHash).  25 groups of five registers form band keys; two
documents whose sets overlap by 0.8 or more share a key with a probability above 0.9999.  For
comparisons a register keeps two of its mantissa bits, one byte in all; the estimate allows for
the matches that this brings by chance.

Documents that share keys are not paired with each other.  Equal sets are merged first.  Then
every document is compared with one pivot per shared key, which ties large groups of copies
together with about as many comparisons as documents.  What is left, documents of one key in
different groups, is compared in blocks of registers, and each document's likeliest partner in
each other group is confirmed on the texts.  Where that one is not linked but others of its group
may be, the document is looked up in an index of the whole group's shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablework.llm.components import components
from tablework.llm.storage import leaves, likely_among, stored
from tablework.llm.words import SPACED, mix, ngrams_or_whole, slices, split_words

BUCKET_BITS, MANTISSA_BITS = 8, 10
REGISTERS = 1 << BUCKET_BITS
#: Mantissa bits of the one-byte registers that documents are compared by.
SHORT_BITS = 2
BANDS, BAND_ROWS = 25, 5
EMPTY = np.uint16(0xFFFF)
#: How often one-byte registers of unrelated sets of one size match.
CHANCE = 0.169919487 * 2.0**-SHORT_BITS
#: Members of one key that are compared at once.
BLOCK = 512
#: Bytes of text of one group that are searched at once.
SEARCH_BYTES = 1 << 22
#: Standard deviations that an estimate may fall short of the threshold.
SLACK = 4.0
#: Rounds in which documents are compared with pivots before groups are compared in blocks.
PIVOT_ROUNDS = 2

_PROBES = np.argsort(np.random.default_rng(7).random((REGISTERS, REGISTERS)), axis=1)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 256 registers for each sorted array of distinct 64-bit hashes."""
    edges = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
    least = np.zeros((len(sets), REGISTERS), np.uint64)
    filled = np.zeros((len(sets), REGISTERS), bool)
    for i, hashes in enumerate(sets):
        if len(hashes):
            at = np.searchsorted(hashes, edges)
            filled[i] = np.diff(at, append=len(hashes)) > 0
            least[i] = hashes[np.minimum(at, len(hashes) - 1)]
    # the bits below the bucket number, as a float: its exponent gives the leading zeros
    rest = ((least << np.uint64(BUCKET_BITS)) >> np.uint64(11)).astype(np.float64) + 0.5
    fraction, exponent = np.frexp(rest)
    mantissa = ((fraction - 0.5) * 2 * (1 << MANTISSA_BITS)).astype(np.int64)
    out = np.where(filled, ((53 - exponent) << MANTISSA_BITS) | mantissa, EMPTY).astype(np.uint16)
    # an empty bucket takes the register of a bucket that its own fixed order leads to
    for step in range(REGISTERS):
        lacking = (out == EMPTY) & filled.any(axis=1)[:, None]
        if not lacking.any():
            break
        source = _PROBES[:, step]
        out = np.where(lacking & filled[:, source], out[:, source], out)
    return out


def band_keys(rows: np.ndarray) -> np.ndarray:
    """25 keys for each row of registers."""
    parts = rows[:, : BANDS * BAND_ROWS].reshape(len(rows), BANDS, BAND_ROWS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :].repeat(len(rows), axis=0)
    for j in range(BAND_ROWS):
        key = mix(key ^ (parts[:, :, j] * np.uint64(0x9E3779B97F4A7C15)))
    return key.view(np.int64)


def shortened(rows: np.ndarray) -> np.ndarray:
    """Registers of one byte: the leading zeros and the first two mantissa bits."""
    return (rows >> np.uint16(MANTISSA_BITS - SHORT_BITS)).astype(np.uint8)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers, less the matches that chance alone gives."""
    ratio = np.maximum(size_a, size_b) / np.maximum(np.minimum(size_a, size_b), 1)
    chance = CHANCE * 4 * ratio / (1 + ratio) ** 2
    return ((a == b).mean(axis=-1) - chance) / (1 - chance)


def similar_sizes(size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes can be as similar as ``percent``."""
    return 100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b)


def cutoff(threshold: float) -> float:
    """The lowest estimate that a pair at the threshold may have."""
    matching = threshold + CHANCE * (1 - threshold)
    return threshold - SLACK * (matching * (1 - matching) / REGISTERS) ** 0.5 / (1 - CHANCE)


def shingle_sets(column: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for texts in slices(column):
        grams, first = ngrams_or_whole(split_words(texts, SPACED), shingle_words)
        for i in range(len(texts)):
            yield np.unique(grams[first[i] : first[i + 1]])


def _signatures(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, done = [], [], []
            marks, bands = [], [np.zeros(0, np.int64)]

            def sign() -> None:
                rows = registers(done)
                marks.extend(r.tobytes() for r in shortened(rows))
                bands.append(band_keys(rows).ravel())
                done.clear()

            for hashes in shingle_sets(batch.column(1), shingle_words):
                done.append(hashes)
                sizes.append(len(hashes))
                with np.errstate(over="ignore"):
                    total = (hashes.sum(), mix(hashes ^ np.uint64(0x5851F42D4C957F2D)).sum(), len(hashes))
                keys.append(np.array(total, np.uint64).tobytes())
                if len(done) == 256:
                    sign()
            if done:
                sign()
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(marks, pa.binary()), pa.ListArray.from_arrays(offsets, np.concatenate(bands))],
                ["doc_id", "n_shingles", "set_key", "marks", "bands"],
            )
    return run


def _confirm(threshold: float, shingle_words: int):
    percent = round(threshold * 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets: dict[int, np.ndarray] = {}
            for side in (0, 1):
                ids, one = np.unique(batch.column(side).to_numpy(), return_index=True)
                one = one[[i not in sets for i in ids.tolist()]]
                some = batch.take(pa.array(one))
                sets |= zip(some.column(side).to_pylist(), shingle_sets(some.column(side + 2), shingle_words))
            linked = np.zeros(len(batch), bool)
            for i, (a, b) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                # two sorted sets without repeats: equal neighbours are the common elements
                merged = np.sort(np.concatenate([sets[a], sets[b]]))
                common = int((merged[1:] == merged[:-1]).sum())
                linked[i] = 100 * common >= percent * (len(merged) - common) and common > 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(linked)], ["a", "b", "linked"]
            )
    return run


def _estimated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            a, b = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, REGISTERS)
                for c in (2, 3)
            )
            found = estimate(a, b, batch.column(4).to_numpy(), batch.column(5).to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found)], ["a", "b", "similarity"]
            )


def _compare_blocks(threshold: float):
    cut, percent = cutoff(threshold), round(threshold * 100)

    def unpack(block: pa.StructScalar) -> tuple[np.ndarray, ...]:
        rows = block.values
        marks = np.frombuffer(b"".join(rows.field("marks").to_pylist()), np.uint8)
        return (rows.field("id").to_numpy(), rows.field("component").to_numpy(),
                rows.field("n_shingles").to_numpy(), marks.reshape(-1, REGISTERS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column(0), batch.column(1)):
                ids_a, groups_a, sizes_a, marks_a = unpack(left)
                ids_b, groups_b, sizes_b, marks_b = unpack(right)
                found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool),)]
                for i in range(len(ids_a)):
                    near = estimate(marks_a[i], marks_b, sizes_a[i], sizes_b)
                    alike = (near >= cut) & similar_sizes(sizes_a[i], sizes_b, percent)
                    at = np.flatnonzero(alike & (groups_b != groups_a[i]))
                    # the most alike of each group
                    at = at[np.lexsort((ids_b[at], -near[at], groups_b[at]))]
                    of, first, n = np.unique(groups_b[at], return_index=True, return_counts=True)
                    found.append((np.full(len(of), ids_a[i]), ids_b[at[first]], of, n > 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b", "component", "more"]
                )
    return run


def _between_groups(shared: DataFrame, marks: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Rows (a, b, component, more): b is a's likeliest partner in another group, ``component``.

    They share a key; more tells that a may be linked with others of that group too.  In each key
    the members of its largest group are never compared with each other.
    """
    parts = int(shared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = shared.join(groups, shared.id == groups.node, "left").select(
        "key", "id", F.coalesce("component", "id").alias("component")
    )
    per_group = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    per_key = per_group.groupBy("key").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"),
        F.max("n").alias("n_main"), F.sum("n").alias("n"), F.count("*").alias("n_groups"),
    ).where("n_groups > 1")
    blocks = (
        members.join(per_key, "key")
        .withColumn("in_main", F.col("component") == F.col("main"))
        .withColumn("n_blocks", F.ceil(F.when(F.col("in_main"), F.col("n_main")).otherwise(F.col("n") - F.col("n_main")) / BLOCK))
        .withColumn("block", F.expr("pmod(xxhash64(id), n_blocks)"))
        .join(marks.select("id", "marks", "n_shingles"), "id")
        # small in bytes but long to compare: as many parts as the session has for shuffles
        .repartition(parts, "key", "in_main", "block")
        .groupBy("key", "in_main", "block")
        .agg(F.collect_list(F.struct("id", "component", "n_shingles", "marks")).alias("rows"))
    )
    blocks = stored(blocks, "blocks")
    left = blocks.where("not in_main").select("key", F.col("block").alias("block_a"), F.col("rows").alias("a"))
    pairs = left.join(blocks, "key").where("in_main or block >= block_a").select("a", F.col("rows").alias("b"))
    found = pairs.mapInArrow(_compare_blocks(threshold), "a bigint, b bigint, component bigint, more boolean")
    return found.groupBy("a", "component", "b").agg(F.max("more").alias("more"))


def _search_blocks(threshold: float, shingle_words: int):
    percent = round(threshold * 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for wanted, members in zip(batch.column(0), batch.column(1)):
                ids = members.values.field("id").to_numpy()
                sets = list(shingle_sets(members.values.field("text"), shingle_words))
                sizes = np.array([len(x) for x in sets])
                # an index of the members by shingle gives the common shingles of all at once
                hashes, holder = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
                order = np.argsort(hashes, kind="stable")
                hashes, holder = hashes[order], holder[order]
                own = wanted.values.field("id").to_pylist()
                for i, one in zip(own, shingle_sets(wanted.values.field("text"), shingle_words)):
                    low, high = np.searchsorted(hashes, one), np.searchsorted(hashes, one, side="right")
                    n = high - low
                    at = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
                    common = np.bincount(holder[at], minlength=len(sets))
                    linked = (100 * common >= percent * (sizes + len(one) - common)) & (common > 0) & (ids != i)
                    if linked.any():
                        a.append(i)
                        b.append(int(ids[linked].min()))
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run


def _in_whole_groups(
    texts: DataFrame, wanted: DataFrame, groups: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Links (a, b) between documents and groups (``wanted``: id, component), from all texts of the groups."""
    members = groups.join(wanted.select("component").distinct(), "component", "left_semi")
    members = members.select(F.col("node").alias("id"), "component", F.lit(False).alias("asks"))
    both = members.union(wanted.select("id", "component", F.lit(True)))
    ends = both.select("id").distinct()
    some = likely_among(texts, "id", ends).join(ends, "id")
    # a repeated doc_id counts by its longest text
    some = some.groupBy("id").agg(F.max_by("text", F.length("text")).alias("text"))
    rows = stored(both.join(some, "id"), "searched")
    n_blocks = rows.groupBy("component", "asks").agg(
        F.ceil(F.sum(F.octet_length("text")) / SEARCH_BYTES).alias("n_blocks")
    )
    blocks = (
        rows.join(n_blocks, ["component", "asks"])
        .groupBy("component", "asks", F.expr("pmod(xxhash64(id), n_blocks)").alias("block"))
        .agg(F.collect_list(F.struct("id", "text")).alias("rows"))
    )
    blocks = stored(blocks, "blocks")
    pairs = blocks.where("asks").select("component", F.col("rows").alias("a")).join(
        blocks.where("not asks").select("component", F.col("rows").alias("b")), "component"
    )
    return stored(pairs.select("a", "b").mapInArrow(_search_blocks(threshold, shingle_words), "a bigint, b bigint"), "confirmed")


@leaves("near_duplicates")
def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Group near-duplicate documents of ``docs`` (doc_id bigint, text; more columns are ignored).

    Returns, for each distinct doc_id, doc_id, n_shingles (size of its set of shingles),
    component_id (smallest doc_id reachable over links, itself included) and kept (doc_id is
    component_id).  Documents are linked when their sets' Jaccard similarity is ``threshold``
    or more.  Words are runs without white space, in lower case (A-Z).  A text of fewer words
    than a shingle is one shingle; a null or empty text, or one of white space alone, has an
    empty set and is linked with nothing.  Rows without doc_id are left out; of several rows
    with one doc_id the one with the largest set counts.
    """
    signed = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        _signatures(shingle_words), "doc_id bigint, n_shingles bigint, set_key binary, marks binary, bands array<bigint>"
    )
    signed = stored(signed, "signatures")
    rows = signed.groupBy("doc_id").agg(
        F.max(F.struct("n_shingles", "set_key")).alias("s")
    ).select("doc_id", "s.*")
    # equal sets are one from here on: id is the smallest doc_id of those that have it
    marks = stored(
        signed.where("n_shingles > 0").groupBy("set_key").agg(
            F.min("doc_id").alias("id"), F.first("marks").alias("marks"), F.first("bands").alias("bands"),
            F.first("n_shingles").alias("n_shingles"),
        ),
        "sets",
    )
    banded = marks.select(F.explode("bands").alias("key"), "id", "n_shingles")
    several = banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # the original of many copies is more like each of them than they are like each other,
    # so it meets more of them under its keys and makes the best pivot
    company = F.sum("n").over(Window.partitionBy("id")).alias("company")
    shared = stored(banded.join(several, "key").select("id", "key", "n_shingles", company), "shared")
    cut, percent = cutoff(threshold), round(threshold * 100)

    # registers are needed only of sets that share a key
    m = stored(
        marks.select("id", "marks", "n_shingles").join(shared.select("id").distinct(), "id", "left_semi"), "compared"
    )
    texts = docs.select(F.col("doc_id").alias("id"), "text")

    def confirmed(pairs: DataFrame) -> DataFrame:
        wanted = stored(pairs.select("a", "b"), "pairs")
        ends = wanted.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        # a repeated doc_id counts by its longest text
        some = stored(
            likely_among(texts, "id", ends).join(ends, "id").groupBy("id").agg(F.max_by("text", F.length("text")).alias("text")),
            "texts",
        )
        both = wanted.join(some.toDF("b", "text_b"), "b").join(some.toDF("a", "text_a"), "a")
        checked = both.select("a", "b", "text_a", "text_b").mapInArrow(
            _confirm(threshold, shingle_words), "a bigint, b bigint, linked boolean"
        )
        return stored(checked.where("linked").select("a", "b"), "confirmed")

    # each document with the pivot most like it; then the same among those that no pivot has tied yet
    links = groups = None
    rest = shared
    for turn in range(PIVOT_ROUNDS):
        pivots = rest.groupBy("key").agg(
            F.max(F.struct("company", F.xxhash64("id").alias("order"), F.col("id").alias("pivot"), F.col("n_shingles").alias("pivot_size"))).alias("p")
        ).select("key", "p.pivot", "p.pivot_size")
        alike = 100 * F.least("n_shingles", "pivot_size") >= percent * F.greatest("n_shingles", "pivot_size")
        star = rest.join(pivots, "key").where("id <> pivot").where(alike).select("pivot", "id").distinct()
        near = (
            star.join(m, "id")
            .join(m.toDF("pivot", "pivot_marks", "pivot_size"), "pivot")
            .select("pivot", "id", "pivot_marks", "marks", "pivot_size", "n_shingles")
            .mapInArrow(_estimated, "a bigint, b bigint, similarity double")
            .where(F.col("similarity") >= cut)
        )
        found = confirmed(near.groupBy("b").agg(F.max_by("a", F.struct("similarity", "a")).alias("a")))
        links = found if links is None else links.union(found)
        groups = components(links)
        if turn + 1 < PIVOT_ROUNDS:
            of = groups.toDF("pivot", "pivot_of")
            tied = pivots.join(of, "pivot", "left").select("key", F.coalesce("pivot_of", "pivot").alias("pivot_of"))
            rest = rest.join(tied, "key").join(groups, rest.id == groups.node, "left")
            rest = stored(rest.where(F.coalesce("component", "id") != F.col("pivot_of")).select(*shared.columns), "rest")
    # then what may link the groups that are left: each document with its likeliest partners
    left = stored(_between_groups(shared.select("key", "id"), m, groups, threshold), "open")
    links = links.union(confirmed(left.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()))
    groups = components(links)
    # and where these are not linked but others may be, with the whole group
    of = F.coalesce("of.component", "left.component")
    wanted = (
        left.where("more").select(F.col("a").alias("id"), "component").distinct().alias("left")
        .join(groups.alias("of"), F.col("left.component") == F.col("of.node"), "left")
        .join(groups.alias("own"), F.col("left.id") == F.col("own.node"), "left")
        .where(F.coalesce("own.component", "left.id") != of)
        .select("left.id", of.alias("component")).distinct()
    )
    found = _in_whole_groups(texts, stored(wanted, "wanted"), groups, threshold, shingle_words)
    if not found.isEmpty():
        groups = components(links.union(found))
    # equal sets follow the document that stood for them
    of_set = marks.join(groups, marks.id == groups.node, "left").select(
        "set_key", F.coalesce("component", "id").alias("component_id")
    )
    return rows.join(of_set, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """The documents of ``docs`` that ``near_duplicates`` keeps, one of each group, with all columns.

    Rows without a doc_id stay, and all rows of one doc_id stay or go together.
    """
    gone = near_duplicates(docs, threshold, shingle_words).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
