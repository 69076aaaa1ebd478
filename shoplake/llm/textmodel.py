"""A text classifier: logistic regression on hashed word and character n-grams.

Features are computed where the rows are, in Arrow batches. Only those of a bounded
sample of labelled rows go to the driver, which fits the weights with NumPy; scoring
then runs in the tasks again. Every text counts whole, in training and in scoring.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shoplake.llm.rows import bounded_sample, with_text_column

#: Weights per class: n-grams are hashed into 2 ** BUCKET_BITS buckets.
BUCKET_BITS = 18
_ODD = np.uint32(2654435761)


def ngram_buckets(text: bytes) -> np.ndarray:
    """The distinct buckets of a UTF-8 text's words, word pairs and runs of four
    bytes. Words are lower-cased, runs keep their case."""
    words = text.lower().split()
    number = {w: zlib.crc32(w) for w in set(words)}
    single = np.fromiter(map(number.__getitem__, words), np.uint32, len(words))
    found = [single, single[:-1] * np.uint32(31) + single[1:]]
    if len(text) > 3:
        found.append(np.ndarray(len(text) - 3, "<u4", text, strides=(1,)) + np.uint32(1))
    return np.unique(np.concatenate(found) * _ODD >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)


@dataclass
class TextClassifier:
    """A row of weights, a bias and a calibration (slope, shift) for each class."""

    classes: list[str]
    weights: np.ndarray
    bias: np.ndarray
    slope: np.ndarray
    shift: np.ndarray

    def logits(self, buckets: np.ndarray) -> np.ndarray:
        return np.array([w.take(buckets).sum() for w in self.weights]) / np.sqrt(max(1, len(buckets))) + self.bias

    def probabilities(self, text: bytes) -> np.ndarray:
        """Calibrated probability of each class on its own."""
        return _sigmoid(self.slope * self.logits(ngram_buckets(text)) + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents. ``labels`` has
    ``doc_id`` and ``label``; the choice follows a hash of the id."""
    chosen = bounded_sample(labels.select("doc_id", "label").where("doc_id is not null and label is not null"), "doc_id", rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def _log_ratios(features: list[np.ndarray], inside: np.ndarray, prior: float = 100.0) -> np.ndarray:
    """Per bucket, the log ratio of its share of the class's texts to its share of the
    others, with ``prior`` texts of average kind added to both sides."""
    counts = [np.bincount(np.concatenate([np.empty(0, np.int32), *[f for f, x in zip(features, inside, strict=True) if x == side]]),
                          minlength=1 << BUCKET_BITS) for side in (True, False)]
    usual = prior * sum(counts) / max(1, len(features)) + 1e-9
    own, other = [np.log((c + usual) / (n + prior)) for c, n in zip(counts, (inside.sum(), (~inside).sum()), strict=True)]
    return (own - other).astype(np.float32)


def fit_classifier(sample: DataFrame, classes: list[str], rounds: int = 3, rate: float = 0.3) -> TextClassifier:
    """Fit on ``sample`` (``doc_id``, ``text``, ``label``), which must be bounded.

    Each class is told from all others. Features are scaled by their log ratio between
    the class and the rest, so that few telling words count among many others. A
    fifth of the rows is held out to calibrate the probabilities. Without rows every
    class has probability one half.
    """
    made = with_text_column(sample, "text", "buckets", BinaryType(),
                            lambda texts: pa.array([ngram_buckets(t or b"").tobytes() for t in texts], pa.binary()))
    rows = made.drop("text").toPandas().sort_values("doc_id", kind="stable", ignore_index=True)
    features = [np.frombuffer(x, np.int32) for x in rows["buckets"]]
    order = np.random.default_rng(7).permutation(len(rows))
    held, fitted = order[: len(rows) // 5], order[len(rows) // 5:]
    parts = []
    for name in classes:
        truth = (rows["label"] == name).to_numpy(bool)
        ratios = _log_ratios([features[i] for i in fitted], truth[fitted])
        weights, squares, bias = np.zeros_like(ratios), np.full_like(ratios, 1e-3), 0.0
        for _ in range(rounds):
            for i in fitted:
                at = features[i]
                values = ratios.take(at) / np.float32(np.sqrt(max(1, len(at))))
                weight = weights.take(at)
                error = float(_sigmoid(weight @ values + bias)) - truth[i]
                step = values * np.float32(error)
                square = squares.take(at) + step * step
                squares.put(at, square)
                weights.put(at, weight - rate * step / np.sqrt(square))
                bias -= 0.02 * error
        weights *= ratios
        logits = np.array([weights.take(features[i]).sum() / np.sqrt(max(1, len(features[i]))) + bias for i in held])
        parts.append((weights, bias, *(_calibration(logits, truth[held]) if len(held) else (1.0, 0.0))))
    return TextClassifier(classes, *[np.array(x) for x in zip(*parts, strict=True)])


def _calibration(logits: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from logits to observed shares, by
    Newton's method with bounded steps. Shares are drawn in from 0 and 1, as the rows
    are few, so that classes without any overlap have a curve too."""
    yes = truth.sum()
    target = np.where(truth > 0, (yes + 1) / (yes + 2), 1 / (len(truth) - yes + 2))
    x = np.stack([logits, np.ones_like(logits)], axis=1)
    fit = np.array([1.0, 0.0])
    for _ in range(100):
        p = _sigmoid(x @ fit)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (fit - [1, 0]))
        fit -= step / max(1.0, 2 * np.abs(step).max())
    return float(fit[0]), float(fit[1])
