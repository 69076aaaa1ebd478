"""Nearest neighbours of every vector by an inverted-file index.

Vectors are assigned to the nearest of a set of centres. Each one is then compared with the
vectors of the cells whose centres are nearest to it. How many cells that takes depends on
the data, so it is measured: for a sample of vectors the true neighbours are found by
comparing all, and the number of cells is chosen that holds enough of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.lineage import checkpoint
from shoplake.session import shared_root

#: The fewest and the most centres. Where vectors have no clusters most cells must be searched,
#: and each costs a copy of the vector, so there are no more cells than their size asks for.
#: Beyond the most, cells grow and are compared block by block.
_LEAST_CENTRES, _MOST_CENTRES = 16, 4096
#: Up to so many vectors are compared directly.
_FEW = 2000
#: Vectors of a cell that meet in one task.
_BLOCK = 16_384


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector_col: str) -> Column:
    """Whether a vector has a direction: neither NULL nor all zeros, every element finite."""
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(ids: np.ndarray, other: np.ndarray, near: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` most similar of ``other`` for each of ``ids``, never itself."""
    near = np.where(ids[:, None] == other, -2.0, near)
    k = min(k, len(other))
    at = np.argpartition(-near, k - 1, axis=1)[:, :k]
    found = pd.DataFrame({"id": np.repeat(ids, k), "neighbour": other[at].reshape(-1), "similarity": np.take_along_axis(near, at, 1).reshape(-1)})
    return found[found["similarity"] > -1.5]


def _fit_centres(x: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """``count`` centres of the sampled unit vectors ``x`` by spherical k-means."""
    centres = x[np.random.default_rng(11).permutation(len(x))[:count]]
    for _ in range(rounds):
        own = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    return centres


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _cells_to_search(rows: DataFrame, sample: pd.DataFrame, centres: np.ndarray, k: int, recall: float) -> int:
    """How many cells hold the share ``recall`` of the sampled vectors' true neighbours."""
    ids, x = sample["id"].to_numpy(), unit_rows(sample["vector"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            other = unit_rows(batch["vector"])
            cells = dict(zip(batch["id"], (other @ centres.T).argmax(axis=1), strict=True))
            found = _best(ids, batch["id"].to_numpy(), x @ other.T, k)
            yield found.assign(cell=found["neighbour"].map(cells))

    true = _top(rows.mapInPandas(compare, "id long, neighbour long, similarity double, cell int"), k).toPandas()
    place = np.argsort(np.argsort(-(x @ centres.T), axis=1), axis=1)
    needed = np.sort(place[pd.Index(ids).get_indexer(true["id"]), true["cell"]]) + 1
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else 1


def nearest_neighbours(vectors: DataFrame, id_col: str, vector_col: str, k: int = 10, recall: float = 0.95,
                       cell_rows: int = 20_000, sample_rows: int = 20_000, audit_rows: int = 300) -> DataFrame:
    """The ``k`` vectors with the highest cosine for every vector: id, ``rank``,
    ``neighbour_id`` and exact ``similarity``; equal ones by ascending id.

    About the share ``recall`` of them are the true neighbours. Ids must be unique integers;
    vectors of one length. Vectors without a direction take no part. Centres are fitted on
    ``sample_rows`` vectors; all vectors are indexed.
    """
    shared_root(vectors.sparkSession)
    rows = checkpoint(vectors.where(usable(vector_col) & F.col(id_col).isNotNull())
                      .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector")))
    total = rows.count()
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(draw < 1.2 * sample_rows / max(1, total)).orderBy(draw, "id").limit(sample_rows).toPandas()
    count = 1 if total <= _FEW else min(_MOST_CENTRES, len(sample), max(_LEAST_CENTRES, -(-total // cell_rows)))
    centres = _fit_centres(unit_rows(sample["vector"]), count) if count > 1 else np.ones((1, 1))
    searched = _cells_to_search(rows, sample.head(audit_rows), centres, k, recall) if count > 1 else 1

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = -(unit_rows(batch["vector"]) @ centres.T) if count > 1 else np.zeros((len(batch), 1))
            cells = np.argsort(near, axis=1, kind="stable")[:, :searched].astype(np.int32)
            yield batch.assign(cells=list(cells))

    placed = checkpoint(rows.mapInPandas(assign, "id long, vector array<float>, cells array<int>"))
    stored = placed.select("id", "vector", F.col("cells")[0].alias("cell"))
    asked = placed.select("id", "vector", F.explode("cells").alias("cell"))
    # Each block of a cell's vectors meets each block of the vectors that ask there.
    sizes = (stored.groupBy("cell").agg(F.ceil(F.count("id") / _BLOCK).cast("int").alias("blocks"))
             .join(asked.groupBy("cell").agg(F.ceil(F.count("id") / _BLOCK).cast("int").alias("asking")), "cell"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.join(F.broadcast(sizes), "cell").withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))

    def compare(asking: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or block.empty:
            return pd.DataFrame({"id": [], "neighbour": [], "similarity": []})
        other, x = block["id"].to_numpy(), unit_rows(block["vector"])
        return pd.concat([_best(part["asking_id"].to_numpy(), other, unit_rows(part["asking_vector"]) @ x.T, k)
                          for part in (asking.iloc[i:i + 1000] for i in range(0, len(asking), 1000))])

    left = dealt(asked, "asking", "blocks")
    left = left.select(*[F.col(c).alias(f"asking_{c}") for c in left.columns])
    right = dealt(stored, "blocks", "asking")
    found = (left.groupBy("asking_cell", "asking_blocks", "asking_asking").cogroup(right.groupBy("cell", "blocks", "asking"))
             .applyInPandas(compare, "id long, neighbour long, similarity double"))
    return _top(found, k).select(F.col("id").alias(id_col), "rank", F.col("neighbour").alias("neighbour_id"), "similarity")
