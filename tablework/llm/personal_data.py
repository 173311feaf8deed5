"""Personal data in texts, and the terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their form; these are
the protected entities.  Other terms can reveal them as well: a name that the corpus shows next to
one address, time and again, tells the address to whoever can read the corpus.  How much a term t
tells of an entity e is measured in bits.  e alone carries -log2 P(e); t gives away the pointwise
mutual information of both, and -log2 P(e | t) bits stay hidden.  Terms that leave at most one bit
hidden are removed; those that leave at most two are generalised to what they look like.

Everything is made of Spark's own functions.  Patterns never try a run of characters twice, so that
their time grows with the text alone.  Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")

_LOCAL = r"[A-Za-z0-9._%+-]"
# A match begins where a run begins, or where the match before ended (\G): what fails at the
# beginning of a run fails in its middle.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    # at least 14 digits, and for phones 10: shorter runs are none, so they need not be collected
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9](?=(?:[ ().-]*+[0-9]){9})[ ().0-9-]+[0-9]",
}

#: Terms are runs of digits, letters and all characters beyond ASCII, as written.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
#: Code points of text on either side of an entity that count as its neighbourhood.
NEIGHBOURHOOD = 100
#: Different neighbourhoods in which a term must stand beside an entity before it says anything.
EVIDENCE = 3
#: Hidden bits up to which a term is removed, or generalised.
REMOVED_BITS, GENERALISED_BITS = 1.0, 2.0

_SPAN = "array<struct<start: bigint, rank: int, kind: string, stop: bigint, value: string>>"


def _luhn(digits: Column) -> Column:
    """Whether a number's check digit is right."""

    def step(state: Column, digit: Column) -> Column:
        value = digit.cast("int") * F.when(state["odd"], 1).otherwise(2)
        return F.struct((state["total"] + F.when(value > 9, value - 9).otherwise(value)).alias("total"), (~state["odd"]).alias("odd"))

    start = F.struct(F.lit(0).alias("total"), F.lit(True).alias("odd"))
    return F.aggregate(F.split(F.reverse(digits), "(?<=.)(?=.)"), start, step)["total"] % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """What the pattern of a kind cannot say."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return ~F.exists(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike("^(?:[0-9]{4,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])$"))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _holding(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: _holds(kind, span["value"]))


def _located(text: Column, pattern: Column, values: Column, kind: str, rank: int) -> Column:
    """The matches ``values`` of a pattern with their places, from the text between them."""

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        stop = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), stop.alias("stop"), pair["value"].alias("value"))
        return F.struct(stop.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
    pairs = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPAN).alias("spans"))
    return F.when(F.size(values) > 0, F.aggregate(pairs, start, step)["spans"]).otherwise(F.array().cast(_SPAN))


def with_entities(texts: DataFrame, name: str = "entities") -> DataFrame:
    """``texts`` (any columns, among them text) with an array of the personal data in each.

    Matches of a kind are taken from left to right and don't overlap; different kinds may.  They
    come in order of their start, then of ``KINDS``.  A null text holds none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = []
    for kind in KINDS:
        values = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
        if kind == "email":
            values = F.when(F.contains(text, F.lit("@")), values).otherwise(F.array().cast("array<string>"))
        found.append(values.alias(kind))
    # the generator keeps Spark from searching a text again for each use of the matches
    searched = texts.select("*", F.inline(F.array(F.struct(F.struct(*found).alias("_matches")))))
    spans = []
    for rank, kind in enumerate(KINDS):
        at = _located(text, F.lit(PATTERNS[kind]), F.col("_matches")[kind], kind, rank)
        spans.append(_holding(at, kind))
    return searched.select(*(F.col(f"`{c}`") for c in texts.columns if c != name), F.inline(F.array(F.struct(F.sort_array(F.concat(*spans)).alias(name)))))


def revealing_terms(docs: DataFrame) -> DataFrame:
    """(term, hidden): terms that give an entity away, with the bits that they leave hidden.

    Learnt from the whole ``text`` column.  A neighbourhood that is repeated word for word counts
    as one piece of evidence, however many copies there are.
    """
    spans = with_entities(docs.select("text")).select("text", F.explode("entities").alias("e"))
    start, stop = F.col("e.start").cast("int"), F.col("e.stop").cast("int")
    size = F.lit(NEIGHBOURHOOD)
    before = F.substring("text", F.greatest(start - size, F.lit(0)) + 1, F.least(start, size))
    after = F.substring("text", stop + 1, size)
    near = spans.select(
        F.concat_ws(":", "e.kind", F.lower("e.value")).alias("entity"),
        # a word that the edge of the neighbourhood may have cut does not count
        F.when(start > size, F.regexp_replace(before, f"^{_WORD}+", "")).otherwise(before).alias("before"),
        F.regexp_replace(after, f"{_WORD}+$", "").alias("after"),
    ).groupBy("entity", "before", "after").agg(F.count("*").alias("documents"))
    words = F.regexp_extract_all(F.concat_ws(" ", "before", "after"), F.lit(f"{_WORD}+"), F.lit(0))
    beside = (
        near.select("entity", "documents", F.explode(F.array_distinct(words)).alias("term"))
        .where(F.col("term").rlike(r"^(?=.*[^0-9]).{3,}$"))
        .groupBy("entity", "term").agg(F.count("*").alias("evidence"), F.sum("documents").alias("joint"))
        .where(F.col("evidence") >= EVIDENCE)
        .groupBy("term").agg(F.max("joint").alias("joint"))
    )
    everywhere = _terms(docs).groupBy("term").agg(F.count("*").alias("documents"))
    hidden = F.greatest(F.log2(F.col("documents") / F.col("joint")), F.lit(0.0))
    return beside.join(everywhere, "term").select("term", hidden.alias("hidden")).where(F.col("hidden") <= GENERALISED_BITS)


def _terms(docs: DataFrame, *more: Column) -> DataFrame:
    """Each term of each text once."""
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(f"{_WORD}+"), F.lit(0)))
    return docs.select(*more, F.explode(words).alias("term"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``spans``: personal data and revealing terms of each whole text.

    A span has start, rank, kind, stop and value.  Kinds are those of ``KINDS``, then 'revealing'
    and 'hinting' for terms that leave at most one or two bits hidden; a term within other personal
    data is no span of its own.  Spans come by start, then rank.  All rows stay, also repeated
    ones; null and empty texts have no spans; a column called ``spans`` is replaced, all others stay.
    """
    terms = stored(revealing_terms(docs), "revealing_terms")
    key = F.md5("text")
    # texts are known by their checksum, so copies need no id and are searched for once
    told = stored(
        _terms(docs, key.alias("_key")).join(terms, "term").groupBy("_key").agg(
            F.collect_set(F.when(F.col("hidden") <= REMOVED_BITS, F.col("term"))).alias("_revealing"),
            F.collect_set(F.when(F.col("hidden") > REMOVED_BITS, F.col("term"))).alias("_hinting"),
        ),
        "texts_with_terms",
    )
    found = with_entities(docs, "_entities").join(told.withColumnRenamed("_key", "_text_key"), key == F.col("_text_key"), "left")
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = [F.col("_entities")]
    for rank, kind in enumerate(("revealing", "hinting"), len(KINDS)):
        listed = F.col(f"_{kind}")
        pattern = F.concat(F.lit(f"(?<!{_WORD})(?:"), F.array_join(listed, "|"), F.lit(f")(?!{_WORD})"))
        at = _located(text, pattern, F.regexp_extract_all(text, pattern, F.lit(0)), kind, rank)
        free = F.filter(at, lambda t: ~F.exists("_entities", lambda e: (e["start"] < t["stop"]) & (t["start"] < e["stop"])))
        spans.append(F.when(F.size(listed) > 0, free).otherwise(F.array().cast(_SPAN)))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "spans"]
    return found.select(*kept, F.sort_array(F.concat(*spans)).alias("spans"))


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and revealing terms taken out of ``text``.

    Personal data becomes its kind in brackets; revealing terms are removed; hinting terms become
    what they look like: [code] with a digit, [name] with a capital at the beginning, else [word].
    Where spans overlap, the first one stands for what it covers.
    """
    def general(span: Column) -> Column:
        like = F.when(span["value"].rlike("[0-9]"), "[code]").when(span["value"].rlike(r"^\p{Lu}"), "[name]").otherwise("[word]")
        return F.when(span["kind"] == "revealing", "").when(span["kind"] == "hinting", like).otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring("text", (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        taken = F.struct(span["stop"].alias("at"), F.concat(state["text"], gap, general(span)).alias("text"))
        return F.when(span["start"] < state["at"], F.struct(F.greatest(state["at"], span["stop"]).alias("at"), state["text"].alias("text"))).otherwise(taken)

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))
    done = F.aggregate("spans", start, step, lambda s: F.concat(s["text"], F.substring("text", (s["at"] + 1).cast("int"), F.length("text"))))
    found = personal_data(docs)
    text = F.when(F.size("spans") > 0, done).otherwise(F.col("text"))
    return found.select(*(text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "spans"))
