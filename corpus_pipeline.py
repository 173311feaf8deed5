"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where folder holds the tables beside ``documents`` that it
needs, and returns what it keeps; the last returns the pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.decontamination import without_leaks
from tablework.llm.minhash import without_near_duplicates
from tablework.llm.packing import pack
from tablework.llm.passages import without_repeated_passages
from tablework.llm.queries import table, tokenizer_text
from tablework.llm.storage import stored, unused
from tablework.llm.toxicity import fit_toxicity, with_toxicity

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose probability of being toxic is below 0.7."""
    model = fit_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))
    score = unused("toxicity_score", docs)
    return with_toxicity(docs, model, score).where(F.col(score) < TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages that an earlier document has; n_chars follows."""
    rest = without_repeated_passages(docs)
    return rest.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else rest


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no ten successive words with a benchmark item."""
    return without_leaks(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, packed into sequences of 2048; each piece has its token ids."""
    return pack(docs, tokenizer_text(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``, each written as Parquet and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
