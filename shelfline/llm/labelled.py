"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAIN_PER_CLASS = 3000
TRAIN_MAX_CHARS = 20_000


def held_out(doc_id: str = "doc_id"):
    """Whether a document is set aside for evaluation: a fifth of all ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str,
                    per_class: int = TRAIN_PER_CLASS, max_chars: int = TRAIN_MAX_CHARS) -> list[tuple[str, int]]:
    """At most ``per_class`` training texts of each class, as (text, label) on the driver.

    Rows are drawn by a hash of their id, so the sample does not depend on
    partitioning.  Held-out ids, null labels and ids, and texts that are null,
    empty or longer than ``max_chars`` are not used for fitting.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("y")).where(
        "id IS NOT NULL AND y IN (0, 1)").where(~held_out("id"))
    drawn = reduce(DataFrame.unionByName, [
        known.where(F.col("y") == y).orderBy(F.xxhash64("id"), "id").limit(per_class) for y in (0, 1)])
    texts = documents.select(F.col("doc_id").alias("id"), "text").where(
        F.length("text").between(1, max_chars))
    # The drawn ids are at most 2 * per_class rows, so they are safe to broadcast.
    rows = texts.join(F.broadcast(drawn.dropDuplicates(["id"])), "id").select("id", "text", "y").collect()
    return [(r.text, r.y) for r in sorted(rows, key=lambda r: (r.id, r.text))[: 2 * per_class]]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, rounds: int = 50) -> np.ndarray:
    """Class-balanced ridge logistic regression by Newton steps; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    if len(np.unique(y)) < 2:
        return w
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    penalty = ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-9
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (p - y)) / len(y) + penalty @ w
        hessian = (x * (weight * p * (1 - p) / len(y))[:, None]).T @ x + penalty + 1e-9 * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w = w - step
        if np.abs(step).max() < 1e-8:
            break
    return w


def logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))
