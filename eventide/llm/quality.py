"""Text quality classifier: a support vector machine over naive-Bayes scaled n-grams.

A text is the set of its byte trigrams, hashed to a fixed number of features, and one
feature for word pairs that repeat a word. Each feature is scaled by the log ratio of its
smoothed frequency in the two classes, vectors are brought to unit length, and a linear
hinge-loss model is fitted by dual coordinate descent. A logistic curve over margin and text size, fitted on rows left out of
that fit, turns margins into probabilities.

The fit reads a bounded sample of labelled rows (``max_rows``, the lowest hashes of their
ids) in one task and yields a model of fixed size; scoring reads every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm import staging

FEATURES = 1 << 18
#: Labelled rows used for fitting, at most.
MAX_ROWS = 12_000
EPOCHS = 12
#: The feature of word pairs that repeat a word; trigrams have the others.
REPEATED_WORD = np.int32(0)
COST = 10.0


class Trigrams:
    """Distinct hashed n-grams of texts. Distinct ones are found without sorting: each
    position writes itself into its feature's slot, and the last writer stands for it."""

    def __init__(self):
        self.slots = np.zeros(FEATURES, np.int32)

    def of(self, text: str | None) -> np.ndarray:
        raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
        if len(raw) < 3:
            return np.zeros(0, np.int32)
        code = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)
        ids = np.maximum(code >> np.uint32(14), np.uint32(1)).astype(np.int32)
        here = np.arange(len(ids), dtype=np.int32)
        self.slots[ids] = here
        ids = ids[self.slots[ids] == here]
        words = text.split()
        return np.append(ids, REPEATED_WORD) if any(map(eq, words, words[1:])) else ids


@dataclass
class Model:
    """Weights on trigram indicators, the scale each indicator has in a text's length,
    and the logistic curve from margin to probability."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    curve: np.ndarray

    def length(self, ids: np.ndarray) -> float:
        r = self.ratios[ids]
        return max(float(np.sqrt(float(r @ r))), 1e-6)

    def margin(self, ids: np.ndarray) -> float:
        return self.bias + float(self.weights[ids].sum(dtype=np.float64)) / self.length(ids)

    def evidence(self, ids: np.ndarray) -> np.ndarray:
        """What the logistic curve reads: in short texts the same margin says less."""
        margin = self.margin(ids)
        return np.array([margin, margin / np.sqrt(1 + len(ids)), 1 / np.sqrt(1 + len(ids)), 1.0])

    def score(self, ids: np.ndarray) -> float:
        return float(1.0 / (1.0 + np.exp(-np.clip(self.evidence(ids) @ self.curve, -30, 30))))


def _constant(share: float) -> Model:
    zero = np.zeros(FEATURES, np.float32)
    return Model(zero, zero, 0.0, np.array([0, 0, 0, np.log((share + 1e-6) / (1 - share + 1e-6))]))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients of a ridge logistic regression, by Newton steps."""
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(beta))
        beta -= np.clip(np.linalg.solve(hessian, x.T @ (p - (y > 0)) + 1e-2 * beta), -3, 3)
    return beta


def fit(rows: list[np.ndarray], labels: np.ndarray) -> Model:
    """Fit on feature sets and 0/1 labels. Without both classes the score is constant:
    the share of label 1, or one half without rows."""
    y = np.where(labels > 0, 1.0, -1.0)
    if len(set(y)) < 2:
        return _constant(float((y > 0).mean()) if len(y) else 0.5)
    order = np.random.default_rng(0).permutation(len(rows))
    cut = len(rows) // 5 if len(rows) >= 50 else 0
    held, used = order[:cut], order[cut:]
    if len(set(y[used])) < 2:
        held, used = order[:0], order

    counts = {c: np.ones(FEATURES) for c in (1.0, -1.0)}
    for i in used:
        counts[y[i]][rows[i]] += 1
    ratios = (np.log(counts[1.0] / counts[1.0].sum()) - np.log(counts[-1.0] / counts[-1.0].sum())).astype(np.float32)
    model = Model(np.zeros(0, np.float32), ratios, 0.0, np.zeros(4))
    norms = [model.length(r) for r in rows]

    weights, bias, alpha = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    shuffle = np.random.default_rng(1)
    for _ in range(EPOCHS):
        for i in shuffle.permutation(used):
            ids, scale = rows[i], ratios[rows[i]] / norms[i]
            gradient = y[i] * (weights[ids] @ scale + bias) - 1
            step = np.clip(alpha[i] - gradient / 2.0, 0.0, COST) - alpha[i]
            if step:
                alpha[i] += step
                weights[ids] += step * y[i] * scale
                bias += step * y[i]
    model.weights, model.bias = (weights * ratios).astype(np.float32), float(bias)
    check = held if len(set(y[held])) == 2 else used
    model.curve = _logistic(np.stack([model.evidence(rows[i]) for i in check]), y[check])
    return model


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Model:
    """Fit on ``docs`` (``doc_id``, ``text``) that have a row in ``labels`` (``doc_id``,
    ``label``; 1 is good). Rows with a null id or label teach nothing; a document with
    several labels counts once with each."""
    staging.prepare(docs.sparkSession)
    sample = (
        labels.select("doc_id", F.col("label").cast("int").alias("label"))
        .where("doc_id is not null and label is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        trigrams = Trigrams()
        return pd.Series([trigrams.of(t).tobytes() for t in texts])

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "label"], kind="stable")
        m = fit([np.frombuffer(b, np.int32) for b in rows["ids"]], rows["label"].to_numpy())
        return pd.DataFrame(
            {"weights": [m.weights.tobytes()], "ratios": [m.ratios.tobytes()], "numbers": [[m.bias, *m.curve]]}
        )

    # The sample has at most max_rows pairs of numbers, so it is small enough to broadcast.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = (
        chosen.select("doc_id", "label", features("text").alias("ids"))
        .groupBy()
        .applyInPandas(fitted, "weights binary, ratios binary, numbers array<double>")
        .collect()
    )
    if not rows:
        return _constant(0.5)
    weights, ratios = (np.frombuffer(rows[0][c], np.float32) for c in ("weights", "ratios"))
    bias, *curve = rows[0]["numbers"]
    return Model(weights, ratios, bias, np.array(curve))


def score_column(spark, model: Model):
    """A function from a text column to the probability of label 1. Null texts count as
    empty and get the probability of a text without features."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        trigrams, m = Trigrams(), shared.value
        return pd.Series([m.score(trigrams.of(t)) for t in texts], dtype="float64")

    return score
