"""Bounded training samples, character n-gram features and small linear models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Letters are kept (in lower case), every other ASCII byte counts as a space.
LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def labelled_sample(rows: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """At most ``per_label`` ids of each label, chosen by a hash of the id.

    Returns ``(sample_id, sample_label)``. The choice depends on the ids alone, not on how the
    rows are partitioned; an id that carries several labels keeps the smallest.
    """
    order = Window.partitionBy("sample_label").orderBy(F.xxhash64("sample_id"), "sample_id")
    picked = (
        rows.select(F.col(id_col).alias("sample_id"), F.col(label_col).alias("sample_label"))
        .where("sample_id is not null and sample_label is not null")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_label)
    )
    return picked.groupBy("sample_id").agg(F.min("sample_label").alias("sample_label"))


def gram_buckets(text: bytes, n: int, bits: int) -> np.ndarray:
    """The hash bucket of every run of ``n`` bytes of a text framed by spaces."""
    data = np.frombuffer(b"  " + text.translate(LETTERS) + b"  ", np.uint8).astype(np.uint32)
    size = max(0, len(data) - n + 1)
    code = data[:size].copy()
    for k in range(1, n):
        code *= np.uint32(257)
        code += data[k : k + size]
    code *= np.uint32(2654435761)
    return code >> np.uint32(32 - bits)


class SparseRows:
    """Rows of (feature, value) pairs with the two products that gradient descent needs."""

    def __init__(self, features: list[np.ndarray], values: list[np.ndarray], width: int):
        self.width = width
        self.count = len(features)
        self.row = np.repeat(np.arange(self.count), [len(f) for f in features])
        self.col = np.concatenate([*features, np.empty(0, np.int64)]).astype(np.int64)
        self.val = np.concatenate([*values, np.empty(0)]).astype(np.float64)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.val * weights[self.col], self.count)

    def transposed_dot(self, rows: np.ndarray) -> np.ndarray:
        return np.bincount(self.col, self.val * rows[self.row], self.width)


def hinge_slope(margin: np.ndarray) -> np.ndarray:
    """Derivative of the squared hinge loss, the smooth loss of a linear SVM."""
    return -2 * np.maximum(0, 1 - margin)


def logistic_slope(margin: np.ndarray) -> np.ndarray:
    return -1 / (1 + np.exp(np.clip(margin, -30, 30)))


def fit_linear(
    x: SparseRows, y: np.ndarray, weight: np.ndarray, slope, l2: float, steps: int = 150
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the weighted mean loss plus ``l2``/2 times their square.

    ``y`` holds -1 and 1. Accelerated gradient descent; the step comes from the largest
    eigenvalue of the data, found by power iteration.
    """
    weight = weight / weight.sum()
    probe = np.full(x.width + 1, (x.width + 1) ** -0.5)
    largest = 1.0
    for _ in range(15):
        seen = weight * (x.dot(probe[:-1]) + probe[-1])
        probe = np.append(x.transposed_dot(seen), seen.sum())
        largest = max(float(np.linalg.norm(probe)), 1e-12)
        probe /= largest
    rate = 1 / (2.2 * largest + l2)
    at = np.zeros(x.width + 1)
    ahead, momentum = at, 1.0
    for _ in range(steps):
        pull = weight * y * slope(y * (x.dot(ahead[:-1]) + ahead[-1]))
        gradient = np.append(x.transposed_dot(pull) + l2 * ahead[:-1], pull.sum())
        new = ahead - rate * gradient
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = new + (momentum - 1) / following * (new - at)
        at, momentum = new, following
    return at[:-1], float(at[-1])


def balanced(y: np.ndarray) -> np.ndarray:
    """Row weights under which both classes count alike."""
    positive = max(1, int((y > 0).sum()))
    return np.where(y > 0, 0.5 / positive, 0.5 / max(1, len(y) - positive))
