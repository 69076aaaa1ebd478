"""Mixing a corpus to target shares of its domains, with soft membership.

A classifier fitted on a labelled table gives each document a probability for every
domain. Each document then gets a rate (how often it is read) such that the expected
tokens per domain come as close as they can, in least squares, to the targets, with
rates no further from one than that needs.

The rates of all documents follow from one multiplier per domain:
rate = 1 + sum(probability * multiplier), projected onto the allowed range. A round
is one aggregation over (tokens, probabilities), from which the driver gets a few
numbers per domain and takes a gradient step, scaled by how domains overlap.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from shoplake.llm.rows import with_text_column
from shoplake.llm.textmodel import TextClassifier
from shoplake.operators.lineage import checkpoint
from shoplake.session import shared_root

#: Weight of staying near rate one against meeting the targets. With an upper bound on rates,
#: targets can be out of reach, and more weight keeps the others from extremes.
NEAR_ONE, NEAR_ONE_BOUNDED = 1e-8, 1e-4


def domain_shares(docs: DataFrame, model: TextClassifier, text_col: str = "text", name: str = "domains") -> DataFrame:
    """``docs`` with a struct ``name``: ``tokens`` (words) and ``shares``, a probability
    per class of ``model`` that add up to one. NULL is an empty text without tokens."""
    kind = StructType().add("tokens", LongType()).add("shares", ArrayType(DoubleType()))

    def compute(texts: list[bytes | None]) -> pa.Array:
        found = [model.probabilities(t or b"") for t in texts]
        return pa.StructArray.from_arrays([pa.array([len((t or b"").split()) for t in texts], pa.int64()),
                                           pa.array([p / p.sum() for p in found], pa.list_(pa.float64()))], kind.names)

    return with_text_column(docs, text_col, name, kind, compute)


def _free_rate(shares: Column, multipliers: np.ndarray) -> Column:
    rate = F.lit(1.0)
    for k, m in enumerate(multipliers):
        rate += shares[k] * float(m)
    return rate


def _rate(shares: Column, multipliers: np.ndarray, most: float) -> Column:
    return F.least(F.greatest(_free_rate(shares, multipliers), F.lit(0.0)), F.lit(float(most)))


def fit_multipliers(rows: DataFrame, targets: list[float], most: float, tolerance: float = 1e-6) -> np.ndarray:
    """Multipliers for ``rows`` (``tokens``, ``shares``) and target shares per domain.

    The domain with the largest target keeps its tokens, which sets the others' in
    tokens. A target that the range of rates cannot reach is approached. Rounds go on
    until the gradient vanishes or no step lowers the convex function that it belongs to.
    """
    k = len(targets)
    near_one = NEAR_ONE if math.isinf(most) else NEAR_ONE_BOUNDED
    share, weight = F.col("shares"), F.col("tokens")

    def sums(multipliers: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        rate = _rate(share, multipliers, most)
        free = F.when((rate > 0) & (rate < most), weight).otherwise(0)
        found = rows.agg(*[F.sum(weight * rate * share[i]) for i in range(k)],
                         *[F.sum(free * share[i] * share[j]) for i in range(k) for j in range(k)],
                         F.sum(weight * rate * (_free_rate(share, multipliers) - rate / 2))).first()
        found = np.array([x or 0.0 for x in found], float)
        return found[:k], found[k:-1].reshape(k, k), found[-1]

    multipliers = np.zeros(k)
    totals, _, _ = sums(multipliers)
    if not totals.sum():
        return multipliers
    scale, main = totals.sum(), int(np.argmax(targets))
    wanted = np.array(targets) / targets[main] * totals[main] / scale

    def gradient(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        totals, overlap, height = sums(at)
        return (totals / scale - wanted + near_one * at, overlap / scale + near_one * np.eye(k),
                height / scale - wanted @ at + near_one / 2 * at @ at)

    # Just below the upper bound, where every rate is free to move.
    multipliers -= 1e-9
    slope, overlap, height = gradient(multipliers)
    length = 1.0
    while np.abs(slope).max() > tolerance and length > 1e-6:
        step = np.linalg.solve(overlap, slope)
        tried = multipliers - length * step
        new_slope, new_overlap, new_height = gradient(tried)
        if new_height <= height - 1e-4 * length * (slope @ step):
            multipliers, slope, overlap, height, length = tried, new_slope, new_overlap, new_height, 1.0
        else:
            length /= 2
    return multipliers


def document_rates(docs: DataFrame, model: TextClassifier, targets: dict[str, float], id_col: str = "doc_id",
                   text_col: str = "text", most: float = math.inf) -> DataFrame:
    """One row per row of ``docs``: id, ``tokens``, ``shares``, ``rate`` (0 to ``most``)
    and ``copies``, the rate rounded up or down by a hash of the id, so that copies
    add up to the rates on average. Rows with the same id are rounded alike. An empty
    table gives an empty result.
    """
    shared_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = checkpoint(domain_shares(rows, model).select("id", "domains.*"))
    multipliers = fit_multipliers(rows, [targets[c] for c in model.classes], most)
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    return (rows.withColumn("rate", _rate(F.col("shares"), multipliers, most))
            .withColumn("copies", F.floor(F.col("rate") + draw).cast("int")).withColumnRenamed("id", id_col))
