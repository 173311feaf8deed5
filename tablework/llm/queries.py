"""The corpus operators over a folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.centroids import clusters
from tablework.llm.decontamination import with_leaks
from tablework.llm.labelled import fold
from tablework.llm.language_model import fit_language_model, with_log_probability
from tablework.llm.licenses import license_notices
from tablework.llm.minhash import near_duplicates
from tablework.llm.packing import pack
from tablework.llm.passages import repeated_passages
from tablework.llm.personal_data import KINDS, personal_data
from tablework.llm.quality import fit_quality, with_quality
from tablework.llm.sources import source_divergence
from tablework.llm.toxicity import fit_toxicity, with_toxicity
from tablework.llm.vectors import linked_vectors

TOKENIZER_FILE = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_text(folder: str | None = None) -> str:
    """The content of the tokenizer file in ``folder`` (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates, by runs of four words, and whether it is kept."""
    return near_duplicates(table(spark, folder, "documents"), threshold=0.8, shingle_words=4)


def _held_out(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learnt from the labels outside the held-out third."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(fold("doc_id", 3) != 1)
    return _held_out(with_quality(docs, fit_quality(docs, labels), "score"), 0.5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels outside the held-out third."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(fold("doc_id", 3) != 1)
    return _held_out(with_toxicity(docs, fit_toxicity(docs, labels), "score"), 0.7)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    leaks = with_leaks(docs, table(spark, folder, "benchmark"))
    n_hit = F.aggregate("leaks.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["first"])
    return leaks.select(
        "doc_id", F.col("leaks.n_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size("leaks.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(table(spark, folder, "documents"), tokenizer_text())


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return repeated_passages(table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's number of near-duplicates and its group."""
    return linked_vectors(table(spark, folder, "embeddings"))


def document_log_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, learnt from the texts outside the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 5) == 1, F.lit(False))
    model, counts = fit_language_model(docs.where(~held_out))
    scored = with_log_probability(docs, model, counts)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices that documents hold, with their places."""
    return license_notices(table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's personal data: how much of each kind, and where it and revealing terms stand."""
    found = personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    known = F.filter("spans", lambda span: span["kind"].isin(*KINDS))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["stop"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(places(known), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark each of them."""
    return source_divergence(table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings in 40 clusters, with their distances from the centroids."""
    return clusters(table(spark, folder, "embeddings"))
