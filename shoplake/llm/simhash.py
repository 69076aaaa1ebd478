"""Near-duplicates by SimHash fingerprints and vantage-point trees.

A fingerprint has a bit set where over half of the text's word shingles have it set
in their 64-bit hash. Texts that differ in few places have fingerprints that differ
in few bits.

Fingerprints are compared in shards that vantage-point trees deal out. A node of a
tree splits fingerprints by their Hamming distance to a vantage point. By the
triangle inequality two fingerprints within r bits of each other lie within r bits in
that distance too, so only those in a ring of r at the boundary go to both sides, and
every pair within r meets in one shard. Over all 64 bits that ring holds most
fingerprints, so there are three trees, each over a third of the bits: a pair within
4 bits is within 1 on some third, and the ring is one step wide.

The trees are fitted on a bounded sample; every fingerprint passes through them.
Equal fingerprints are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shoplake.llm.rows import bounded_sample, with_text_column
from shoplake.operators.components import connected_components
from shoplake.operators.lineage import checkpoint
from shoplake.session import shared_root

#: Bits are counted in bytes over this many hashes at a time.
_BYTE_SUM = 255
_CHUNK = _BYTE_SUM * 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text, unsigned; 0 without words. Only A-Z are
    lower-cased; words end at ASCII white space. A text with fewer words than a
    shingle is one shingle."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(shingle_words, len(words))
    starts, ends = (ends - lengths)[: len(words) - size + 1], ends[size - 1:]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), _CHUNK):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42)
                  for a, b in zip(starts[i:i + _CHUNK].tolist(), ends[i:i + _CHUNK].tolist(), strict=True)]
        full = np.pad(np.array(hashes, "<u8"), (0, -len(hashes) % _BYTE_SUM))
        bits = np.unpackbits(full.view(np.uint8), bitorder="little").reshape(-1, _BYTE_SUM, 64)
        ones += bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits as a signed integer) of every row."""
    def compute(texts: list[bytes | None]) -> pa.Array:
        return pa.array(np.array([fingerprint(t or b"", shingle_words) for t in texts], np.uint64).view(np.int64))

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return with_text_column(rows, "text", "fingerprint", LongType(), compute).drop("text")


@dataclass
class Node:
    """An inner node sends distances up to ``inside`` to ``near`` and those from
    ``outside`` on to ``far``; a leaf has a shard number and its number of blocks."""

    vantage: np.uint64 = np.uint64(0)
    inside: int = 0
    outside: int = 0
    near: Node | None = None
    far: Node | None = None
    shard: int = -1
    blocks: int = 1


class VantageForest:
    """Trees over equal shares of the 64 bits that bring any two fingerprints within
    ``radius`` bits together in at least one shard.

    ``share`` is the number of fingerprints that each one of ``sample`` stands for. A
    shard is split until it holds about ``shard_rows``. One that no vantage point can
    split (many fingerprints almost alike) is cut into blocks, and each pair of
    blocks is compared by a task of its own.
    """

    def __init__(self, sample: np.ndarray, share: float, radius: int, shard_rows: int = 2000, trees: int = 3):
        self.shards = 0
        self.share, self.shard_rows = share, shard_rows
        self.reach = radius // trees
        cuts = np.linspace(0, 64, trees + 1).astype(int)
        self.masks = [np.uint64(((1 << int(b - a)) - 1) << int(a)) for a, b in zip(cuts, cuts[1:], strict=False)]
        self.roots = [self._grow(sample, mask) for mask in self.masks]

    def _grow(self, sample: np.ndarray, mask: np.uint64) -> Node:
        rows = len(sample) * self.share
        best = None
        if rows > self.shard_rows and len(sample) >= 16:
            for vantage in sample[:: max(1, len(sample) // 8)]:
                upto = np.cumsum(np.bincount(np.bitwise_count((sample ^ vantage) & mask), minlength=65))
                below = np.concatenate([np.zeros(self.reach, int), upto])[:65]
                larger = np.maximum(upto, len(sample) - below)
                edge = int(larger.argmin())
                if best is None or larger[edge] < best[0]:
                    best = larger[edge], vantage, edge
        if best is None or best[0] > 0.9 * len(sample):
            self.shards += 1
            return Node(shard=self.shards - 1, blocks=max(1, int(np.ceil(rows / (10 * self.shard_rows)))))
        _, vantage, edge = best
        distance = np.bitwise_count((sample ^ vantage) & mask)
        outside = edge + 1 - self.reach
        return Node(vantage, edge, outside, self._grow(sample[distance <= edge], mask),
                    self._grow(sample[distance >= outside], mask))

    def deal(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Places in ``prints`` and the task that compares them, for all tasks."""
        for root, mask in zip(self.roots, self.masks, strict=True):
            todo = [(root, np.arange(len(prints)))]
            while todo:
                node, at = todo.pop()
                if not len(at):
                    continue
                if node.near is not None:
                    distance = np.bitwise_count((prints[at] ^ node.vantage) & mask)
                    todo += [(node.near, at[distance <= node.inside]), (node.far, at[distance >= node.outside])]
                    continue
                block = (prints[at] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(node.blocks)
                for i in range(node.blocks):
                    for j in range(i, node.blocks):
                        both = at[(block == i) | (block == j)]
                        if len(both):
                            yield both, (node.shard << 32) + (i << 16) + j


def dealt_rows(batch: pd.DataFrame, forest: VantageForest) -> Iterator[pd.DataFrame]:
    """Each row of ``batch`` once for every ``task`` that compares its ``fingerprint``.

    A batch meets thousands of tasks with few rows each. They are joined into frames of
    about the size of the batch, because a frame costs more than the rows in it.
    """
    places, tasks, rows = [], [], 0
    for at, task in forest.deal(batch["fingerprint"].to_numpy(np.int64).view(np.uint64)):
        places.append(at)
        tasks.append(np.full(len(at), task))
        rows += len(at)
        if rows >= len(batch):
            yield batch.iloc[np.concatenate(places)].assign(task=np.concatenate(tasks))
            places, tasks, rows = [], [], 0
    if rows:
        yield batch.iloc[np.concatenate(places)].assign(task=np.concatenate(tasks))


def links_within(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each of ``prints`` the place of another that is linked to it, directly or
    through others, by at most ``radius`` bits; the same place for a whole component.

    Fingerprints near a centre are linked to it and so to each other; they are then
    compared only with those that the triangle inequality leaves within reach.
    """
    parent = np.arange(len(prints))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    rest, left = np.arange(len(prints)), prints
    while len(rest):
        distance = np.bitwise_count(left ^ left[0])
        near, centre = distance <= radius, rest[0]
        if np.count_nonzero(near) == 1:  # Most fingerprints are near no other: nothing to link or to sort out.
            rest, left = rest[1:], left[1:]
            continue
        outer, outer_distance = rest[~near], distance[~near]
        for i, d in zip(rest[near].tolist(), distance[near].tolist(), strict=True):
            if i == centre:
                continue
            parent[root(i)] = root(centre)
            reach = outer[outer_distance <= d + radius]
            for k in reach[np.bitwise_count(prints[reach] ^ prints[i]) <= radius].tolist():
                parent[root(k)] = root(centre)
        rest, left = outer, prints[outer]
    return np.array([root(i) for i in range(len(prints))], np.int64)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_bits: int = 4, sample_rows: int = 20_000) -> DataFrame:
    """Id, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row:
    the smallest id reachable over links of at most ``max_bits`` differing bits.

    A NULL or empty text has fingerprint zero and links like any other. Rows that
    repeat an id are each returned. A row without an id takes the component of its
    fingerprint, NULL if no row with an id has that fingerprint. ``sample_rows``
    bounds the fingerprints on which the trees are fitted. Texts count whole, however
    long; an empty table gives an empty result and other columns are ignored.
    """
    shared_root(docs.sparkSession)
    prints = checkpoint(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = checkpoint(prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")))
    total = distinct.count()
    sample = bounded_sample(distinct.select("fingerprint"), "fingerprint", sample_rows).toPandas()
    forest = VantageForest(sample["fingerprint"].to_numpy(np.int64).view(np.uint64), total / max(1, len(sample)), max_bits)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from dealt_rows(batch, forest)

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        to = links_within(shard["fingerprint"].to_numpy(np.int64).view(np.uint64), max_bits)
        linked = to != np.arange(len(to))
        ids = shard["id"].to_numpy()
        return pd.DataFrame({"a": ids[linked], "b": ids[to[linked]]})

    dealt = distinct.mapInPandas(deal, "fingerprint long, id long, task long")
    links = checkpoint(dealt.groupBy("task").applyInPandas(link, "a long, b long").distinct())
    components = connected_components(links, "a", "b")
    # Written, so that both sides of the join below are read anew and a
    # fingerprint that many rows share can be split.
    found = checkpoint(distinct.join(components, distinct["id"] == components["node"], "left")
                       .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return (prints.join(found, "fingerprint", "left")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))
