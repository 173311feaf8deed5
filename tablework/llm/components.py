"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.storage import stored


#: Links that one task joins into groups before nodes are matched across tasks.
LINKS_AT_ONCE = 1_000_000


def _smallest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of some links, and the smallest node that each reaches over these links."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    low = np.arange(len(nodes))
    while len(a):
        np.minimum.at(low, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(low, low[low]):
            low = low[low]
        a, b = low[a], low[b]
        a, b = a[a != b], b[a != b]
    return nodes, nodes[low]


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for batch in batches:
        a.append(batch.column(0).to_numpy())
        b.append(batch.column(1).to_numpy())
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in _smallest(np.concatenate(a), np.concatenate(b))], ["a", "b"])


def components(links: DataFrame, at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); component is its smallest node.

    Each task first joins about ``at_once`` links into groups, which settles a small graph.  For
    larger ones, large-star and small-star steps follow until every node points at its component's
    smallest node.  Minima are combined before the shuffle, so a node with very many links is
    never gathered in one task.  Links from a node to itself count as isolated nodes; rows with
    a null end are ignored.
    """
    edges = stored(links.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).dropna(), "links")
    parts = -(-edges.count() // at_once) or 1
    edges = stored(edges.coalesce(parts).mapInArrow(_grouped, "a bigint, b bigint"), "links")
    if parts == 1:
        return edges.toDF("node", "component")
    before = None
    while True:
        # every node's neighbours above it move to the smallest node next to it
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # the smallest node itself keeps a row, so that no component is lost
        roots = edges.where("a = b")
        large = large.union(roots).distinct()
        # then a node's neighbours below it, and itself, move to the smallest of them
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(
            F.explode(
                F.array(
                    F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                    F.struct(F.col("a").alias("a"), F.col("low").alias("b")),
                )
            ).alias("e")
        ).select("e.*")
        edges = stored(small.distinct(), "links")
        now = edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if now == before:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        before = now
