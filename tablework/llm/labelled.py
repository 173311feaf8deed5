"""Bounded samples of labelled documents, and the calibration of their classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, label, part) of about ``most`` labelled documents, or of all where there are fewer.

    Documents are drawn by a hash of their id, the same ones in every run; part (0 to 9) deals
    them out for fitting and calibration.  Labels other than 0 and 1 are ignored, and so are the
    labels of an id that has both.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where("label = other")
        .select(F.col("doc_id").alias("labelled_id"), "label")
    )
    n = known.count()
    draw = F.pmod(F.xxhash64("labelled_id", F.lit(11)), F.lit(1_000_000))
    known = known.where(draw < int(1_000_000 * min(1.0, most / max(n, 1))) + 1)
    docs = docs.select("doc_id", "text")
    return docs.join(known, docs.doc_id == known.labelled_id).select(
        F.coalesce(docs.text, F.lit("")).alias("text"),
        F.col("label").cast("int").alias("label"),
        F.pmod(F.xxhash64("labelled_id", F.lit(12)), F.lit(10)).cast("int").alias("part"),
    )


def logistic_fit(values: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept that turn values into probabilities, by Newton's method.

    Targets are drawn in slightly, so that separable values keep a finite slope.
    """
    n1, n0 = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    scale = float(values.std()) or 1.0
    x = np.stack([values / scale, np.ones(len(values))], axis=1)
    w = np.zeros(2)

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((np.logaddexp(0, z) - target * z).sum() + 1e-3 * w[0] ** 2)

    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        slope = x.T @ (p - target) + [2e-3 * w[0], 0]
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag([2e-3, 1e-9])
        step = np.linalg.solve(curve, slope)
        size = 1.0
        while size > 1e-6 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-9:
            break
    return float(w[0] / scale), float(w[1])


def logistic(values: np.ndarray, slope: float, intercept: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * values + intercept, -500, 500)))
