"""Text quality by regularised quadratic discriminant analysis.

Each class is a Gaussian over transformed statistics of a document. Its covariance is
shrunk towards the pooled one and towards the diagonal, which keeps it invertible and
steady for small classes. A score is the logistic of the difference of log densities,
whose Mahalanobis distances come from Cholesky factors inverted once when fitting."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: By byte: small letter, capital, digit, stop, symbol, continued character.
LETTERS = np.zeros((256, 6))
LETTERS[ord("a") : ord("z") + 1, 0] = 1
LETTERS[ord("A") : ord("Z") + 1, 1] = 1
LETTERS[ord("0") : ord("9") + 1, 2] = 1
LETTERS[[ord(c) for c in ".,;:'-"], 3] = 1
LETTERS[[ord(c) for c in "!#$%&*+/<=>@[]^_{|}~\\"], 4] = 1
LETTERS[0x80:0xC0, 5] = 1
FEATURES = 11


def statistics(text: bytes) -> np.ndarray:
    """Transformed statistics of a whole text; an empty text gives those of no words."""
    words = text.split()
    n, total = len(words), max(len(text), 1)
    small, large, digits, stops, symbols, wide = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ LETTERS / total
    runs = sum(map(bytes.__eq__, words, words[1:]))
    lines = text.split(b"\n")
    shares = (
        large / max(large + small + wide, 1e-9), digits, stops, symbols,
        runs / max(n, 1), 1 - len(set(words)) / max(n, 1), 1 - len(set(lines)) / len(lines),
        sum(map(bytes.isupper, words)) / max(n, 1), words.count(b"|") / max(n, 1),
    )
    return np.array([np.log1p(n), np.log1p(total / max(n, 1)), *np.sqrt(shares)])


@dataclass(frozen=True)
class Discriminant:
    """Means, inverted Cholesky factors and log determinants of two classes, 0 and 1."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        apart = x[None] - self.means[:, None]
        far = np.square(apart @ self.whiten.transpose(0, 2, 1)).sum(axis=2)
        low, high = self.offsets[:, None] - far / 2
        return 1 / (1 + np.exp(np.clip(low - high, -700, 700)))


def fit(documents: DataFrame, labels: DataFrame, shrink: float = 0.1, doc_id: str = "doc_id", text: str = "text") -> Discriminant:
    """Fit on every row of ``labels(doc_id, label)``. Ids whose labels disagree or are
    null are left out. Only sums over the rows reach the driver."""
    agreed = (
        labels.where("label in (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .where("label = other").select("doc_id", F.col("label").cast("int").alias("label"))
    )
    rows = documents.select(F.col(doc_id).alias("doc_id"), _features(text).alias("x")).join(agreed, "doc_id")

    def moments(batches):
        sums = np.zeros((2, 1 + FEATURES + FEATURES**2))
        for batch in batches:
            label = batch.column(1).to_numpy()
            x = batch.column(0).flatten().to_numpy().reshape(-1, FEATURES)
            for c in (0, 1):
                own = x[label == c]
                sums[c] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array(sums.tolist())], names=["label", "sums"])

    parts = rows.select("x", "label").mapInArrow(moments, "label int, sums array<double>")
    summed = parts.select("label", F.posexplode("sums")).groupBy("label", "pos").agg(F.sum("col").alias("s")).collect()
    sums = np.zeros((2, 1 + FEATURES + FEATURES**2))
    for r in summed:
        sums[r.label, r.pos] = r.s
    n = np.maximum(sums[:, 0], 1)
    means = sums[:, 1 : FEATURES + 1] / n[:, None]
    own = sums[:, FEATURES + 1 :].reshape(2, FEATURES, FEATURES) / n[:, None, None] - means[:, :, None] * means[:, None]
    pooled = (own * n[:, None, None]).sum(axis=0) / n.sum()
    spread = (1 - shrink) * own + shrink * (pooled + np.diag(np.diag(pooled))) / 2 + 1e-6 * np.eye(FEATURES)
    factors = np.linalg.cholesky(spread)
    logs = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    return Discriminant(means, np.linalg.inv(factors), np.log(n / n.sum()) - logs)


def _features(text: Column | str) -> Column:
    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t or b"").tolist() for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.float64()))

    return of(text)


def score(text: Column | str, model: Discriminant) -> Column:
    """Quality from 0 to 1 of a text column; null counts as empty."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        x = [statistics(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(model.score(np.array(x).reshape(-1, FEATURES)), pa.float64())

    return of(text)
