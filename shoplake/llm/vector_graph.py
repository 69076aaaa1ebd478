"""Near-duplicate embeddings by search in a pruned neighbour graph.

Vectors are dealt to cells around pivots; cells that are too large are split again around
pivots of their own, so cells stay small at any number of rows. Near a border between two
pivots a vector goes to both cells, but is at home in one. In each cell a graph joins every
vector to near ones in different directions (a near one is left out if another neighbour is
clearly nearer to it) and to some far ones. The neighbour lists of all cells are united.
Each vector is then searched for in its home cell: from the cell's medoid always on to the
best vector seen, and once inside the wanted range to all neighbours, as long as these lie
inside too. What is found is verified in double precision.

How far cells must overlap depends on the data, so recall is audited: a sample of vectors
is compared with all others. If links are missing, everything is repeated with a wider
overlap and search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.rows import bounded_sample, group_values
from shoplake.operators.components import connected_components
from shoplake.operators.lineage import checkpoint
from shoplake.session import shared_root

#: A cell is split around this many pivots at most.
_PIVOTS = 64
#: Near and far neighbours of a vector in one cell, and near ones to choose from.
_NEAR, _FAR, _POOL = 12, 6, 40
#: A neighbour is left out if another is nearer to it by this factor.
_SPREAD = 1.2
#: Pairs whose similarity is computed at once.
_PAIRS = 200_000
_CELL = "cell string, node long, copies long, vector array<double>, home boolean"


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _split_cells(rows: DataFrame, least: float, overlap: float, cell_rows: int) -> DataFrame:
    """``rows`` with cells of about ``cell_rows`` rows, and ``rows_in_cell``.

    The difference of two close vectors has no special direction, so it moves the border
    between two pivots by its length over the root of the dimension, as a standard
    deviation. ``overlap`` is the number of deviations up to which both cells get a vector.
    """
    apart = np.sqrt(2 - 2 * least)

    def split(part: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
        if part.empty or pivots.empty:
            return part[["cell", "node", "copies", "vector", "home"]]
        x, centres = _unit(part["vector"]), _unit(pivots.sort_values("pivot")["centre"])
        distance = 2 - 2 * x @ centres.T
        own = distance.argmin(axis=1)
        between = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))[own]
        excess = distance - distance[np.arange(len(x)), own][:, None]
        row, cell = np.nonzero(excess <= overlap * 2 * apart * between / np.sqrt(x.shape[1]))
        out = part.iloc[row]
        return pd.DataFrame({"cell": out["cell"].to_numpy() + "/" + cell.astype(str), "node": out["node"].to_numpy(), "copies": out["copies"].to_numpy(),
                             "vector": out["vector"].to_numpy(), "home": out["home"].to_numpy() & (own[row] == cell)})

    before = rows.sparkSession.createDataFrame([], "parent string, rows_before long")
    while True:
        sizes = checkpoint(rows.groupBy("cell").agg(F.count(F.lit(1)).alias("rows_in_cell"))
                           .withColumn("parent", F.regexp_extract("cell", "(.*)/", 1)).join(before, "parent", "left"))
        # A cell that its last split hardly made smaller holds vectors too much alike.
        large = sizes.where((F.col("rows_in_cell") > cell_rows)
                            & (F.col("rows_before").isNull() | (F.col("rows_in_cell") < 0.7 * F.col("rows_before"))))
        large = large.select("cell", F.ceil(F.col("rows_in_cell") / cell_rows).cast("int").alias("parts"), "rows_in_cell")
        if large.isEmpty():
            return rows.join(sizes.select("cell", "rows_in_cell"), "cell")
        # The smallest digests of a cell's rows choose its pivots, a few at each task.
        chance = F.pmod(F.xxhash64("node"), F.lit(1 << 40)) < F.lit(float(1 << 40)) * 4 * _PIVOTS / F.col("rows_in_cell")
        drawn = rows.where("home").join(large, "cell").where(chance).withColumn("place", F.expr(
            "row_number() over (partition by cell order by xxhash64(node), node)"))
        pivots = drawn.where(F.col("place") <= F.least(F.lit(_PIVOTS), 3 * F.col("parts"))).select(
            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("of_part"), F.col("cell").alias("of_cell"),
            F.col("node").alias("pivot"), F.col("vector").alias("centre"))
        dealt = (rows.join(large.select("cell", "parts"), "cell", "left")
                 .withColumn("part", F.coalesce(F.pmod(F.xxhash64("node"), "parts").cast("int"), F.lit(0))))
        rows = checkpoint(dealt.groupBy("cell", "part").cogroup(pivots.groupBy("of_cell", "of_part")).applyInPandas(split, _CELL))
        before = before.unionByName(sizes.select(F.col("cell").alias("parent"), F.col("rows_in_cell").alias("rows_before"))).distinct()


def _tasks(rows: DataFrame, cell_rows: int) -> DataFrame:
    """``rows`` with their ``task``. A cell that stayed too large is cut into blocks, and
    each pair of blocks has a task of its own."""
    blocks = F.ceil(F.col("rows_in_cell") / (1.5 * cell_rows)).cast("int")
    return (rows.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("node", "copies", "vector", "home", "block", (F.col("block") != F.col("other")).alias("across"),
                    F.concat_ws("/", "cell", F.least("block", "other"), F.greatest("block", "other")).alias("task")))


def neighbour_lists(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from and to rows of ``x`` (unit vectors) of a pruned graph in which every row
    can be reached from every other."""
    n, random = len(x), np.random.default_rng(len(x))
    if n < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    pool, rows = min(_POOL, n - 1), []
    for start in range(0, n, 500):
        near = x[start:start + 500] @ x.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        at = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
        rows.append(np.take_along_axis(at, np.argsort(-np.take_along_axis(near, at, 1), axis=1, kind="stable"), 1))
    candidates = np.concatenate(rows)
    distance = 1 - np.einsum("id,ijd->ij", x, x[candidates])
    alive, every = np.ones(candidates.shape, bool), np.arange(n)
    edges = [(every, random.integers(0, n, n)) for _ in range(_FAR)]
    for _ in range(min(_NEAR, pool)):
        first = alive.argmax(axis=1)
        some = np.flatnonzero(alive[every, first])
        if not len(some):
            break
        taken = candidates[some, first[some]]
        edges.append((some, taken))
        beside = 1 - np.einsum("id,ijd->ij", x[taken], x[candidates[some]])
        alive[some] &= _SPREAD * beside > distance[some]
        alive[some, first[some]] = False
    # A ring through all rows keeps the graph in one piece.
    ring = random.permutation(n)
    edges.append((ring, np.roll(ring, 1)))
    a, b = (np.concatenate(side) for side in zip(*edges, strict=True))
    return np.concatenate([a, b]), np.concatenate([b, a])


def _expand(first: np.ndarray, to: np.ndarray, query: np.ndarray, node: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The neighbours of each ``node`` that its ``query`` has not seen yet, now seen."""
    degree = first[node + 1] - first[node]
    edge = np.repeat(first[node] - np.cumsum(degree) + degree, degree) + np.arange(degree.sum())
    pair = np.unique(np.repeat(query, degree) * seen.shape[1] + to[edge])
    pair = pair[~seen.reshape(-1)[pair]]
    seen.reshape(-1)[pair] = True
    return np.divmod(pair, seen.shape[1])


def search_range(x: np.ndarray, edges: tuple[np.ndarray, np.ndarray], queries: np.ndarray, least: float, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, other row) for the rows ``queries`` of ``x`` with a similarity of at least
    ``least`` that a search of ``width`` open places finds."""
    order = np.argsort(edges[0], kind="stable")
    first, to = np.searchsorted(edges[0][order], np.arange(len(x) + 1)), edges[1][order]
    medoid = int((x @ x.mean(axis=0)).argmax())
    seen = np.zeros((len(queries), len(x)), bool)
    seen[:, medoid] = True

    def similarity(query: np.ndarray, node: np.ndarray) -> np.ndarray:
        return np.concatenate([np.empty(0), *[np.einsum("ij,ij->i", x[queries[query[i:i + _PAIRS]]], x[node[i:i + _PAIRS]])
                                              for i in range(0, len(query), _PAIRS)]])

    # The best places seen by each query: query, node, similarity, not yet expanded.
    query = np.arange(len(queries))
    node = np.full(len(queries), medoid)
    near, is_open = similarity(query, node), np.ones(len(queries), bool)
    found = [(query[near >= least], node[near >= least])]
    while is_open.any():
        # Sorted by query, then best first: the first open place of each query is next.
        at = np.flatnonzero(is_open)
        at = at[np.append(True, np.diff(query[at]) > 0)]
        is_open[at] = False
        q, v = _expand(first, to, query[at], node[at], seen)
        s = similarity(q, v)
        found.append((q[s >= least], v[s >= least]))
        query, node, near, is_open = (np.concatenate(both) for both in ((query, q), (node, v), (near, s), (is_open, np.ones(len(q), bool))))
        order = np.lexsort((-near, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[place < width]
        query, node, near, is_open = query[order], node[order], near[order], is_open[order]
    todo = [np.concatenate(side) for side in zip(*found, strict=True)]
    while len(todo[0]):
        fresh = [_expand(first, to, todo[0][i:i + _PAIRS // 20], todo[1][i:i + _PAIRS // 20], seen) for i in range(0, len(todo[0]), _PAIRS // 20)]
        q, v = (np.concatenate(side) for side in zip(*fresh, strict=True))
        inside = similarity(q, v) >= least
        todo = [q[inside], v[inside]]
        found.append((todo[0], todo[1]))
    q, v = (np.concatenate(side) for side in zip(*found, strict=True))
    return queries[q], v


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the smallest one reachable over the pairs."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _linked(nodes: DataFrame, least: float, reach: float, cell_rows: int) -> DataFrame:
    """Per node and task its number of ``links``, copies counted, and a ``root``, another node
    that it is linked to, directly or not, if any. ``reach`` scales overlap and search."""
    rows = nodes.select("cell", "node", "copies", "vector", F.lit(True).alias("home"))
    dealt = checkpoint(_tasks(_split_cells(rows, least, 3 * reach, cell_rows), cell_rows))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        ids = part["node"].to_numpy()
        a, b = neighbour_lists(_unit(part["vector"]))
        ends = np.searchsorted(np.sort(a), np.arange(1, len(ids)))
        return pd.DataFrame({"node": ids, "near": np.split(ids[b[np.argsort(a, kind="stable")]], ends)})

    lists = dealt.groupBy("task").applyInPandas(build, "node long, near array<long>")
    united = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))

    def search(part: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("node", ignore_index=True)
        ids, copies, home, block = (part[c].to_numpy() for c in ("node", "copies", "home", "block"))
        a = np.repeat(np.searchsorted(ids, graph["from"].to_numpy()), graph["near"].map(len).to_numpy(int))
        to = np.concatenate([np.empty(0, np.int64), *graph["near"]])
        b = np.searchsorted(ids, to) % len(ids)
        here = ids[b] == to
        found = [search_range(_unit(part["vector"]), (a[here], b[here]), queries, least, int(16 * reach))
                 for queries in np.array_split(np.flatnonzero(home), 1 + home.sum() // 1000)]
        q, v = (np.concatenate(side) for side in zip(*found, strict=True))
        other = (q != v) & (~part["across"].iloc[0] | (block[q] != block[v]))
        q, v = q[other], v[other]
        return pd.DataFrame({"node": ids, "links": np.bincount(q, copies[v], len(ids)).astype(np.int64), "root": ids[_roots(len(ids), q, v)]})

    graph = dealt.select("task", "node").join(united, "node").select(F.col("task").alias("of_task"), F.col("node").alias("from"), "near")
    found = dealt.groupBy("task").cogroup(graph.groupBy("of_task")).applyInPandas(search, "node long, links long, root long")
    return checkpoint(found.where("links > 0 or root != node"))


def audited_recall(nodes: DataFrame, linked: DataFrame, least: float, rows: int) -> float:
    """The share of the links of ``rows`` nodes, compared with all others, that was found."""
    sample = bounded_sample(nodes.select("node", "cell", "vector"), "node", rows).toPandas()
    if sample.empty:
        return 1.0
    sampled = {cell: (part["node"].to_numpy(), _unit(part["vector"])) for cell, part in sample.groupby("cell")}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cell, part in batch.groupby("cell"):
                if cell in sampled:
                    ids, x = sampled[cell]
                    near = (x @ _unit(part["vector"]).T >= least) & (ids[:, None] != part["node"].to_numpy())
                    yield pd.DataFrame({"node": ids, "true": near @ part["copies"].to_numpy()})

    true = nodes.mapInPandas(compare, "node long, true long").groupBy("node").agg(F.sum("true").alias("true"))
    found = linked.groupBy("node").agg(F.sum("links").alias("links"))
    links, wanted = true.join(found, "node", "left").agg(F.sum("links"), F.sum("true")).first()
    return (links or 0) / wanted if wanted else 1.0


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label", least: float = 0.98,
                           recall: float = 0.98, cell_rows: int = 4000, audit_rows: int = 2000) -> DataFrame:
    """Per row its id, ``n_links`` (other rows of its group with a cosine of at least ``least``),
    ``component_id`` (the smallest id reachable over links) and ``kept`` (whether that is its own).

    No link is false; of the true ones at least the share ``recall`` is found, as measured on
    ``audit_rows`` rows. Equal vectors are compared once, so any number of copies is cheap.
    Ids must be integers. Rows whose group, id or vector is NULL, and vectors of zeros or with a NULL or
    infinite component, link with nothing, nor do vectors of different lengths. Where an id
    repeats with different vectors, one of them stands for all. An empty table gives an empty
    result; other columns are ignored.
    """
    shared_root(rows.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    sound = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
             & F.col(group_col).isNotNull() & F.col(id_col).isNotNull())
    given = rows.select(F.col(id_col).cast("long").alias("id"), F.when(sound, vector).alias("vector"),
                        F.concat(F.hex(F.col(group_col).cast("string")), F.lit(":"), F.size(vector).cast("string")).alias("cell"))
    valid = group_values(given.where("vector is not null"), ["cell", "vector"], {"node": F.min("id"), "copies": F.count(F.lit(1))}, "id", wide_keys=True)
    valid = checkpoint(valid.select("id", "node", "cell", "vector", "copies"))
    nodes = checkpoint(valid.where("id = node").groupBy("node").agg(F.max(F.struct("cell", "vector", "copies")).alias("of")).select("node", "of.*"))
    reach = 1.0
    while True:
        linked = _linked(nodes, least, reach, cell_rows)
        if audited_recall(nodes, linked, least, audit_rows) >= recall:
            break
        reach *= 2
    components = connected_components(linked.where("root != node"), "node", "root")
    found = checkpoint(linked.groupBy("node").agg(F.sum("links").alias("links")).join(components, "node", "full"))
    grouped = valid.select("id", "node", "copies").join(found, "node", "left")
    alone = given.where("vector is null").select("id", F.lit(0).alias("n_links"), F.col("id").alias("component_id"))
    every = grouped.select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return every.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
