"""Document quality by a Naive Bayes support vector machine.

Features are indicators of character trigrams and of word bigrams that repeat
one word.  Each indicator is scaled by the log ratio of its counts in the two
classes, and a linear hinge-loss model is fitted on the scaled indicators by
dual coordinate descent.  Margins become scores between 0 and 1 by a logistic
curve fitted on rows that the margins' model did not see.

The model is fitted on a bounded sample of the labelled rows and has a fixed
number of weights; scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import give_back_memory, map_rows

TRIGRAM_BITS = 17
# Shares of repeated word bigrams; each has an indicator of its own.
REPEAT_SHARES = (0.05, 0.1, 0.2, 0.4, 0.6, 0.8)
N_FEATURES = (1 << TRIGRAM_BITS) + len(REPEAT_SHARES)
_CHUNK = 1 << 20


class Indicators:
    """Which features a text has, as ascending feature numbers."""

    def __init__(self) -> None:
        self._seen = np.zeros(1 << TRIGRAM_BITS, np.bool_)

    def of(self, text: str) -> np.ndarray:
        data = text.encode("utf-8", "replace")
        self._seen[:] = False
        for at in range(0, max(len(data) - 2, 0), _CHUNK):
            codes = np.frombuffer(data, np.uint8, min(_CHUNK + 2, len(data) - at), at).astype(np.uint32)
            grams = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
            self._seen[grams * np.uint32(2654435761) >> np.uint32(32 - TRIGRAM_BITS)] = True
        found = np.flatnonzero(self._seen)
        words = data.split()
        if len(words) < 2:
            return found
        share = sum(map(bytes.__eq__, words, words[1:])) / (len(words) - 1)
        over = [(1 << TRIGRAM_BITS) + i for i, least in enumerate(REPEAT_SHARES) if share >= least]
        return np.append(found, over).astype(np.int64) if over else found


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log of each indicator's smoothed share in class 1 over its share in class 0."""
    counts = np.full((2, N_FEATURES), smoothing)
    for row, label in zip(rows, labels, strict=True):
        counts[int(label), row] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float, passes: int, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias of the L2-regularised hinge-loss model, by dual coordinate descent.

    One dual variable per row is moved to its optimum in turn, in random
    order; rows have unit length after scaling.  Rows of the rarer class cost
    more, so that both classes weigh the same.
    """
    rng = np.random.default_rng(seed)
    signs = np.where(labels > 0, 1.0, -1.0)
    share = max(labels.mean(), 1e-9), max(1 - labels.mean(), 1e-9)
    most = np.where(labels > 0, cost / (2 * share[0]), cost / (2 * share[1]))
    values = [scale[row] for row in rows]
    values = [v / max(np.sqrt(v @ v), 1e-12) for v in values]
    weights, bias, dual = np.zeros(len(scale)), 0.0, np.zeros(len(rows))
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            row, value, sign = rows[i], values[i], signs[i]
            slope = sign * (weights[row] @ value + bias) - 1
            new = min(max(dual[i] - slope / 2, 0.0), most[i])  # a row and its bias term have squared length 2
            if new != dual[i]:
                step = (new - dual[i]) * sign
                weights[row] += step * value
                bias += step
                dual[i] = new
    return weights, bias


@dataclass
class QualityModel:
    """Weights of the indicators, and the logistic curve from margins to scores."""

    scale: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, row: np.ndarray) -> float:
        value = self.scale[row]
        return float(self.weights[row] @ value / max(np.sqrt(value @ value), 1e-12) + self.bias)

    def score(self, row: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(row) + self.offset, -40, 40))))


def _logistic_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that fit labels to margins; targets are smoothed so that neither grows without bound."""
    ones, zeros = labels.sum(), (1 - labels).sum()
    target = np.where(labels > 0, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    x = np.column_stack([margins, np.ones_like(margins)])
    found = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -40, 40)))
        spread = np.maximum(p * (1 - p), 1e-6)
        step = np.linalg.solve(x.T @ (x * spread[:, None]) + 1e-6 * np.eye(2), x.T @ (target - p))
        found += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(found[0]), 1e-3), float(found[1])


def fit_quality(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 10) -> QualityModel:
    """Fit ratios, weights and the score curve; every fifth row is kept for the curve.

    With one class only (or no rows) the score is the smoothed share of label 1.
    """
    if len(set(labels.tolist())) < 2:
        odds = (labels.sum() + 1) / ((1 - labels).sum() + 1)
        return QualityModel(np.ones(N_FEATURES), np.zeros(N_FEATURES), 0.0, 1.0, float(np.log(odds)))
    kept = np.arange(len(rows)) % 5 == 4
    if len(set(labels[kept].tolist())) < 2 or len(set(labels[~kept].tolist())) < 2:
        kept[:] = False
    part = [r for r, k in zip(rows, kept, strict=True) if not k]
    scale = log_count_ratios(part, labels[~kept])
    model = QualityModel(scale, *fit_hinge(part, labels[~kept], scale, cost, passes))
    seen = kept if kept.any() else ~kept
    margins = np.array([model.margin(r) for r, k in zip(rows, seen, strict=True) if k])
    model.slope, model.offset = _logistic_curve(margins, labels[seen])
    return model


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts of at most ``most`` labelled ids, picked by a hash of the id: ``doc_id``, ``text``, ``label``.

    Ids whose rows disagree on the label are left out, as are null labels.
    The picked ids are few, so they are broadcast and the texts stay where
    they are.
    """
    picked = (
        labels.select(F.col("doc_id").cast("long").alias("picked_id"), F.col(label).cast("int").alias("label"))
        .dropna().groupBy("picked_id").agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter("label = other").select("picked_id", "label")
        .orderBy(F.xxhash64("picked_id"), "picked_id").limit(most)
    )
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.join(F.broadcast(picked), F.col("doc_id") == F.col("picked_id")).select("doc_id", "text", "label")


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 10_000) -> QualityModel:
    """Fit the model on at most ``most`` labelled documents.

    Tasks turn texts into feature numbers; only those reach the driver.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        indicators = Indicators()
        for batch in batches:
            rows = [indicators.of(x.as_py()).astype("<u4").tobytes() for x in batch.column(1)]
            yield {"doc_id": batch.column(0), "features": rows, "label": batch.column(2)}

    found = map_rows(labelled_rows(docs, labels, label, most), task, "doc_id long, features binary, label int").toArrow()
    # A repeated id may bring more rows; the same ones are kept whatever their order.
    keys = sorted(zip(found["doc_id"].to_pylist(), found["features"].to_pylist(), found["label"].to_pylist(), strict=True))
    keys = sorted(keys, key=lambda k: (k[0] * 2654435761) % (1 << 32))[:most]
    model = fit_quality([np.frombuffer(k[1], "<u4").astype(np.int64) for k in keys], np.array([k[2] for k in keys], float))
    del found, keys
    give_back_memory()
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 likelier) of every row.

    A null text counts as empty; an empty text has no features and gets the
    score of the bias alone.  Repeated rows are scored one by one.
    """
    return with_quality(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model, "score").select("doc_id", "score")


def with_quality(docs: DataFrame, model: QualityModel, name: str) -> DataFrame:
    """``docs`` with the score of each text in the column ``name``."""
    weights = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        indicators, fitted = Indicators(), weights.value
        for texts in batches:
            yield pd.Series([fitted.score(indicators.of(x or "")) for x in texts], dtype=float)

    return docs.withColumn(name, score(F.coalesce("text", F.lit(""))))
