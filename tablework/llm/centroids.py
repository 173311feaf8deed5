"""Clusters of vectors around centroids, with exact integer arithmetic.

Each vector finds its nearest centroid by Orchard's search.  Every centroid lists the others by
their distance from it.  A search walks down the list of the best centroid so far; once it meets a
closer one, it goes on with that one's list, and it stops where the next centroid lies more than
twice as far from the best one as the vector does: by the triangle inequality, nothing beyond can
be closer.  Vectors never leave their tasks; a round sends only sums per cluster to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.storage import stored

#: Vectors that a search handles at once.
AT_ONCE = 4096


@dataclass
class Centroids:
    """Centroids (one row each) with their lists of neighbours, nearest first."""

    places: np.ndarray
    neighbours: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, places: np.ndarray) -> Centroids:
        squares = np.stack([((places - place) ** 2).sum(axis=1) for place in places])
        neighbours = np.argsort(squares, axis=1, kind="stable")
        return cls(places, neighbours, np.take_along_axis(squares, neighbours, axis=1))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the first one of equals, and its squared distance."""
        n, k = len(vectors), len(self.places)
        best = np.zeros(n, np.int64)
        square = ((vectors - self.places[0]) ** 2).sum(axis=1)
        visited = np.zeros((n, k), bool)
        visited[:, 0] = True
        next_ = np.zeros(n, np.int64)
        open_ = np.arange(n)
        while len(open_):
            at = best[open_], next_[open_]
            # squared: the centroids lie strictly more than twice the vector's distance apart
            open_ = open_[self.squares[at] <= 4 * square[open_]]
            candidate = self.neighbours[best[open_], next_[open_]]
            next_[open_] += 1
            new = ~visited[open_, candidate]
            asked, candidate = open_[new], candidate[new]
            visited[asked, candidate] = True
            found = ((vectors[asked] - self.places[candidate]) ** 2).sum(axis=1)
            closer = (found < square[asked]) | ((found == square[asked]) & (candidate < best[asked]))
            moved = asked[closer]
            best[moved], square[moved], next_[moved] = candidate[closer], found[closer], 0
            open_ = open_[next_[open_] < k]
        return best, square


def _searched(batches: Iterator[pa.RecordBatch], centroids: Centroids) -> Iterator[tuple]:
    """Slices of the batches with their vectors, nearest centroids and squared distances."""
    for batch in batches:
        for start in range(0, len(batch), AT_ONCE):
            part = batch.slice(start, AT_ONCE)
            vectors = part.column("place").flatten().to_numpy().reshape(len(part), -1)
            yield part, vectors, *centroids.nearest(vectors)


def _sums(centroids: Centroids) -> Callable:
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(centroids.places)
        count, total = np.zeros(k, np.int64), np.zeros(centroids.places.shape, np.int64)
        for _, vectors, cluster, _ in _searched(batches, centroids):
            order = np.argsort(cluster, kind="stable")
            used, first, n = np.unique(cluster[order], return_index=True, return_counts=True)
            count[used] += n
            total[used] += np.add.reduceat(vectors[order], first)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    return sums


def _assigned(centroids: Centroids) -> Callable:
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, square in _searched(batches, centroids):
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(square)], ["vec_id", "cluster", "distance"])

    return assigned


def clusters(vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of each vector.

    ``vectors`` has vec_id and embedding.  Vectors of another length, or with null or non-finite
    components, take no part.  A component x counts as floor(``scale`` * x); where that is beyond
    2^27 the job ends with an error, as squared distances would no longer fit into 64 bits.  The
    first centroids are the ``k`` vectors (or all, where there are fewer) that come first by the
    sha256 of '``seed``:vec_id'.  Equal vectors, ties and repeated ids are handled as any other
    row; a null vec_id comes last among the first centroids.  Distances and inertias are squared.
    The driver keeps k * ``dimensions`` numbers, whatever the number of vectors.
    """
    component = F.col("embedding")
    whole = F.transform(component, lambda x: F.floor(x.cast("double") * scale))
    sound = (F.size(component) == dimensions) & ~F.exists(component, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    small = ~F.exists(component, lambda x: F.abs(x.cast("double") * scale) > 2.0**27)
    placed = vectors.where(sound).select(
        "vec_id", F.when(small, whole).otherwise(F.raise_error(F.lit("a vector's component is too large")).cast("array<bigint>")).alias("place")
    )
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = placed.orderBy(F.asc_nulls_last(drawn), "place").limit(k).collect()
    schema = f"vec_id {dict(vectors.dtypes)['vec_id']}, cluster int, distance bigint"
    places = np.array([row.place for row in first], np.int64).reshape(len(first), dimensions)
    if not first:
        assigned = vectors.sparkSession.createDataFrame([], schema)
    else:
        for _ in range(rounds):
            sums = placed.select("place").mapInArrow(_sums(Centroids.of(places)), "cluster int, n bigint, total array<bigint>")
            # a task's sums are exact; those of all tasks are added as decimals
            added = (
                sums.select("cluster", "n", F.posexplode("total").alias("dimension", "total")).groupBy("cluster", "dimension")
                .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
            )
            places = places.copy()
            for row in added:
                places[row.cluster, row.dimension] = int(row.total) // row.n
        assigned = stored(placed.mapInArrow(_assigned(Centroids.of(places)), schema), "clusters")
    spread = {row.cluster: int(row.spread) for row in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("spread")).collect()}
    rows = [
        (c, s, sum(spread.values()), hashlib.sha256(",".join(map(str, places[c].tolist())).encode()).hexdigest())
        for c, s in spread.items()
    ]
    about = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # one row per centroid
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
