"""Near-duplicate vectors through inverted lists and product quantisation.

Unit vectors lie in the cell of their nearest coarse centroid, with the code of what is left over
in eight parts.  A vector is sent to every cell whose border is near enough to hold a partner and
looks up distances to all codes there; since each code's error is known, the lookup rules out
no partner.  What it lets through is decided by the exact cosine.  Cells are compared in blocks,
which give counts and a spanning forest of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.components import components
from tablework.llm.storage import stored

PARTS, CODES, BLOCK = 8, 64, 512
#: Vectors that the centroids are fitted on, at most (about), and vectors for each cell.
SAMPLE, PER_CELL, MOST_CELLS = 20_000, 400, 1024
#: How far beyond a cell's border, measured from the vector, partners are looked for.  The distance
#: of the farthest partner would miss none; half of it misses hardly any, as partners rarely
#: lie straight towards the border.
REACH = 0.5


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows @ centres.T - 0.5 * (centres**2).sum(axis=1)).argmax(axis=1)


def _centres(rows: np.ndarray, n: int, seed: int, steps: int = 8) -> np.ndarray:
    """At most n centres of ``rows`` by Lloyd's method."""
    rows = rows[np.random.default_rng(seed).permutation(len(rows))]
    centres = rows[:n].copy()
    for _ in range(steps if len(rows) > n else 0):
        own = _nearest(rows, centres)
        order, sizes = np.argsort(own, kind="stable"), np.bincount(own, minlength=len(centres))
        filled = np.flatnonzero(sizes)
        sums = np.add.reduceat(rows[order], (np.cumsum(sizes) - sizes)[filled])
        centres[filled] = sums / sizes[filled, None]
    return centres


@dataclass
class Index:
    """Coarse centroids of unit length, and the codebook of each part of the remainder."""

    cells: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def fit(cls, rows: np.ndarray, n_cells: int) -> Index:
        cells = _centres(rows, n_cells, 1)
        cells /= np.maximum(np.linalg.norm(cells, axis=1, keepdims=True), 1e-12)
        rest = rows - cells[(rows @ cells.T).argmax(axis=1)]
        return cls(cells, [_centres(part, CODES, 2) for part in np.array_split(rest, PARTS, axis=1)])

    def encode(self, rows: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes, and how far each lies from its vector."""
        parts = np.array_split(rows - self.cells[home], PARTS, axis=1)
        codes = np.stack([_nearest(p, b) for p, b in zip(parts, self.books)], axis=1)
        wrong = sum(((p - b[c]) ** 2).sum(axis=1) for p, b, c in zip(parts, self.books, codes.T))
        return codes.astype(np.uint8), np.sqrt(wrong)

    def distances(self, rows: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """From each row to each code of a cell, by table lookup."""
        out = np.zeros((len(rows), len(codes)))
        for part, book, own in zip(np.array_split(rows - self.cells[cell], PARTS, axis=1), self.books, codes.T):
            table = (part**2).sum(axis=1)[:, None] - 2 * part @ book.T + (book**2).sum(axis=1)
            out += table[:, own]
        return np.sqrt(np.maximum(out, 0))


def _unit(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and unit vectors of the rows that have a direction."""
    places, rows = [], []
    for i, vector in enumerate(column):
        if vector.is_valid and len(vector) == dimensions and not vector.values.null_count:
            places.append(i)
            rows.append(vector.values.to_numpy(zero_copy_only=False))
    rows = np.array(rows, np.float64).reshape(-1, dimensions)
    largest = np.abs(rows).max(axis=1, initial=0)
    usable = np.isfinite(largest) & (largest > 0)
    rows = rows[usable] / largest[usable, None]
    return np.array(places, np.int64)[usable], rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, its group's smallest node) that join what ``linked`` joins."""
    far = np.iinfo(np.int64).max
    of_left, of_right = left.copy(), right.copy()
    while True:
        new_right = np.minimum(of_right, np.where(linked, of_left[:, None], far).min(axis=0, initial=far))
        new_left = np.minimum(of_left, np.where(linked, new_right[None, :], far).min(axis=1, initial=far))
        if (new_left == of_left).all() and (new_right == of_right).all():
            break
        of_left, of_right = new_left, new_right
    return np.concatenate([left, right]), np.concatenate([of_left, of_right])


def linked_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Group near-duplicates among ``vectors`` (vec_id bigint, embedding array; others ignored).

    Returns for each row vec_id, n_links (other vectors with a cosine of ``cosine`` or more, found
    to about 0.999), component_id (smallest vec_id reachable over links, itself included) and kept
    (vec_id is component_id).  A vector that is null, empty, zero, of another length than most or
    with a null or non-finite component has no links.  Rows without vec_id are left out.
    """
    rows = vectors.where("vec_id is not null").select("vec_id", "embedding")
    sizes = rows.where("size(embedding) > 0").groupBy(F.size("embedding").alias("d")).count()
    common = sizes.orderBy(F.desc("count"), "d").first()
    if common is None:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    dimensions, n = common["d"], common["count"]
    share = int(1_000_000 * min(1.0, SAMPLE / n)) + 1
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share).select("embedding").toArrow()
    sample = _unit(sample["embedding"].combine_chunks(), dimensions)[1]
    if not len(sample):
        sample = np.eye(1, dimensions)
    index = Index.fit(sample, min(MOST_CELLS, max(1, n // PER_CELL)))
    shared = vectors.sparkSession.sparkContext.broadcast(index)
    farthest = np.sqrt(max(2 - 2 * cosine, 0.0)) + 1e-6
    between = np.linalg.norm(index.cells[:, None] - index.cells[None], axis=2)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 2048):
                batch = whole.slice(start, 2048)
                places, unit = _unit(batch.column(1), dimensions)
                if not len(places):
                    continue
                near = unit @ shared.value.cells.T
                home = near.argmax(axis=1)
                codes, wrong = shared.value.encode(unit, home)
                gap = near.max(axis=1)[:, None] - near
                row, cell = np.nonzero(gap <= REACH * farthest * between[home] + 1e-12)
                ids = batch.column(0).to_numpy()[places]
                packed = [v.tobytes() for v in unit]
                extra = [c.tobytes() + w.tobytes() for c, w in zip(codes, wrong)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell.astype(np.int32)), pa.array(home[row] == cell), pa.array(ids[row]),
                     pa.array([packed[i] for i in row]), pa.array([extra[i] for i in row])],
                    ["cell", "home", "id", "vector", "code"],
                )

    placed = stored(rows.mapInArrow(assign, "cell int, home boolean, id bigint, vector binary, code binary"), "cells")
    counts = placed.groupBy("cell").agg(F.count("*").alias("asking"), F.count_if("home").alias("members"))

    def blocks(some: DataFrame, size: str, name: str) -> DataFrame:
        return (
            some.join(counts, "cell")
            .withColumn("block", F.expr(f"pmod(xxhash64(id), ceil({size} / {BLOCK}))"))
            .groupBy("cell", "block").agg(F.collect_list(F.struct("id", "vector", "code")).alias(name))
            .drop("block")
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, asking, members in zip(*(batch.column(i) for i in range(3))):
                (ids_a, a, _), (ids_b, b, code) = (
                    (x.values.field("id").to_numpy(),
                     np.frombuffer(b"".join(x.values.field("vector").to_pylist())).reshape(-1, dimensions),
                     np.frombuffer(b"".join(x.values.field("code").to_pylist()), np.uint8).reshape(-1, PARTS + 8))
                    for x in (asking, members)
                )
                wrong = np.ascontiguousarray(code[:, PARTS:]).view(np.float64)[:, 0]
                linked = shared.value.distances(a, cell.as_py(), code[:, :PARTS]) <= farthest + wrong + 1e-6
                i, j = np.nonzero(linked & (ids_a[:, None] != ids_b[None]))
                linked[:] = False
                for at in range(0, len(i), 1 << 16):
                    x, y = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
                    linked[x, y] = np.einsum("nd,nd->n", a[x], b[y]) >= cosine
                number = linked.sum(axis=1)
                node, low = _forest(linked, ids_a, ids_b)
                joined = np.flatnonzero(node != low)
                links = np.concatenate([number, np.zeros(len(joined), np.int64)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([ids_a, node[joined]])),
                     pa.array(np.concatenate([ids_a, low[joined]])), pa.array(links)],
                    ["a", "b", "n"],
                )

    pairs = blocks(placed, "asking", "asking_rows").join(blocks(placed.where("home"), "members", "member_rows"), "cell")
    found = stored(pairs.mapInArrow(compare, "a bigint, b bigint, n bigint"), "links")
    totals = found.groupBy("a").agg(F.sum("n").alias("n"))
    groups = components(found.where("a <> b").select("a", "b"))
    component = F.coalesce("component", "vec_id")
    return (
        rows.select("vec_id").join(totals, F.col("vec_id") == totals.a, "left")
        .join(groups, F.col("vec_id") == groups.node, "left")
        .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"),
                (component == F.col("vec_id")).alias("kept"))
    )
