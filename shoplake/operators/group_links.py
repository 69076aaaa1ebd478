"""Sums over the neighbours of every node, where nodes are linked by sharing groups.

Repeated passes over such a graph would shuffle every link each time. Here the nodes are dealt
into blocks and the links into cells, one for every two blocks. The links stay in their cells;
a pass moves only one array of values per block to each of its cells, and one of sums back.

Nodes of a small group are linked in pairs. A large group gets a node of its own, its hub, and
sums pass through that, so the number of links grows with the groups' size, not its square.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.lineage import checkpoint
from shoplake.operators.numbering import number_by_order

LARGEST_PAIRED = 32
LINKS_PER_CELL = 4_000_000
_LINKS_AT_ONCE = 2_000_000
_VALUES = "block long, values array<double>"


def _numbers(table: pa.Table | pa.RecordBatch, column: str) -> list[np.ndarray]:
    return [x.values.to_numpy(zero_copy_only=False) for x in table.column(column)]


def _row(**columns: object) -> pa.Table:
    return pa.table({name: pa.array([value]) for name, value in columns.items()})


def _pairs(batch: pa.RecordBatch) -> np.ndarray:
    """Both ends of every link of the groups in ``batch``."""
    members, hubs = batch.column("members"), batch.column("hub").to_numpy(zero_copy_only=False)
    starts, sizes = members.offsets.to_numpy()[:-1], np.diff(members.offsets.to_numpy())
    nodes, found = members.values.to_numpy(), []
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        table = nodes[starts[rows][:, None] + np.arange(size)]
        if size > LARGEST_PAIRED:
            found.append(np.stack([np.repeat(hubs[rows].astype(np.int64), size), table.ravel()]))
        else:
            a, b = np.triu_indices(size, 1)
            found.append(np.stack([table[:, a].ravel(), table[:, b].ravel()]))
    return np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)


@dataclass
class GroupLinks:
    """``nodes`` have the numbers from 0, and the ``hubs`` those after them. Number i stands in
    block i % ``blocks`` at place i // ``blocks``."""
    cells: DataFrame
    nodes: int
    hubs: int
    blocks: int

    @classmethod
    def of(cls, groups: DataFrame, nodes: int) -> "GroupLinks":
        """Links between the distinct ``members`` (numbers of nodes) of each row of ``groups``,
        which is read several times. Rows have distinct values of ``group``."""
        size = F.size("members").cast("long")
        large = size > LARGEST_PAIRED
        hubs, links = groups.agg(F.count_if(large), F.sum(F.when(large, size).otherwise(size * (size - 1) / 2))).first()
        blocks = max(1, math.ceil(math.sqrt(2 * (links or 0) / LINKS_PER_CELL)))
        rows = groups.where(~large).select("members", F.lit(None).cast("long").alias("hub"))
        if hubs:
            numbered = number_by_order(groups.where(large), [F.col("group")], "number")
            rows = rows.unionByName(numbered.select("members", (F.col("number") + nodes - 1).alias("hub")))

        def dealt(links: list[np.ndarray]) -> pa.RecordBatch:
            a, b = np.concatenate(links, axis=1)
            a, b = np.where(a % blocks <= b % blocks, (a, b), (b, a))
            cell = a % blocks * blocks + b % blocks
            order = np.argsort(cell, kind="stable")
            found, starts = np.unique(cell[order], return_index=True)
            offsets = pa.array([*starts, len(cell)], pa.int32())
            ends = [pa.ListArray.from_arrays(offsets, pa.array((x[order] // blocks).astype(np.int32))) for x in (a, b)]
            return pa.RecordBatch.from_arrays([pa.array(found), *ends], names=["cell", "a", "b"])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, n = [], 0
            for batch in batches:
                held.append(_pairs(batch))
                n += held[-1].shape[1]
                if n >= _LINKS_AT_ONCE:
                    yield dealt(held)
                    held, n = [], 0
            if n:
                yield dealt(held)

        cells = rows.mapInArrow(run, "cell long, a array<int>, b array<int>").repartition(blocks * (blocks + 1) // 2, "cell").sortWithinPartitions("cell")
        return cls(cells.persist(StorageLevel.MEMORY_AND_DISK), nodes, hubs, blocks)

    def is_node(self) -> Callable[[int], np.ndarray]:
        """Which places of a block are nodes; for tasks, which can't hold a DataFrame."""
        nodes, total, blocks = self.nodes, self.nodes + self.hubs, self.blocks
        return lambda block: np.arange(block, total, blocks) < nodes

    def constant(self, at_nodes: float, at_hubs: float) -> DataFrame:
        """``block`` and ``values``: one value for all nodes and one for all hubs."""
        is_node = self.is_node()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch.column(0).to_pylist():
                    yield from _row(block=block, values=np.where(is_node(block), at_nodes, at_hubs)).to_batches()

        return self.cells.sparkSession.range(self.blocks).mapInArrow(run, _VALUES)

    def passed(self, values: DataFrame) -> DataFrame:
        """Sums of ``values`` over direct links; a block has several rows, which add up."""
        blocks = self.blocks

        def add(links: pa.Table, near: pa.Table) -> pa.Table:
            if not len(links):
                return pa.table({"block": pa.array([], pa.int64()), "values": pa.array([], pa.list_(pa.float64()))})
            i, j = divmod(links.column("cell")[0].as_py(), blocks)
            x = dict(zip(near.column("block").to_pylist(), _numbers(near, "values")))
            sums = {block: np.zeros(len(x[block])) for block in (i, j)}
            for a, b in zip(_numbers(links, "a"), _numbers(links, "b")):
                sums[j] += np.bincount(b, x[i][a], len(x[j]))
                sums[i] += np.bincount(a, x[j][b], len(x[i]))
            return pa.table({"block": pa.array([*sums]), "values": pa.array([*sums.values()])})

        other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
        sent = values.select("block", "values", other).select(
            (F.least("block", "other") * blocks + F.greatest("block", "other")).alias("cell"), "block", "values")
        return self.cells.groupBy("cell").cogroup(sent.groupBy("cell")).applyInArrow(add, _VALUES)

    def sums(self, values: DataFrame) -> DataFrame:
        """For every node the sum of ``values`` over all members of its groups, once for each
        group. Small groups leave out the node itself, large ones don't: see :meth:`own`."""
        near = self.passed(values)
        if not self.hubs:
            return near
        near, is_node = checkpoint(near), self.is_node()

        def at_hubs(parts: pa.Table) -> pa.Table:
            block = parts.column("block")[0].as_py()
            return _row(block=block, values=np.where(is_node(block), 0.0, sum(_numbers(parts, "values"))))

        return near.unionByName(self.passed(near.groupBy("block").applyInArrow(at_hubs, _VALUES)))

    def own(self) -> DataFrame:
        """How often :meth:`sums` counts each node's own value."""
        return self.passed(self.constant(0.0, 1.0)) if self.hubs else self.constant(0.0, 0.0)
