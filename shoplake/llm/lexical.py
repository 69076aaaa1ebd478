"""Ranked lexical search: the best documents for each of a set of queries, all exact.

A document is a vector with an impact for each term, higher the more often the term occurs
and the shorter the document; a query weighs its terms by how rare they are. The score is
the inner product, in integers.

Each task takes its documents in buckets of falling vector length. By the Cauchy-Schwarz
inequality no document of a bucket can score more than the query's length times that of
the bucket's longest vector; once this is below the worst of the best scores so far, the
remaining buckets are skipped. Inside a bucket the same bound is applied to the terms not
yet looked at, heaviest terms first, and most documents drop out after a few of them. The
rest is scored in whole numbers. Nothing but each task's best rows is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import new_work_dir

#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
#: Only A-Z are lower-cased; everything else in ASCII parts terms.
_TERM_BYTES = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
_BUCKET = 1024
#: Terms of a query looked at before the bound is tried again.
_STEP = 6


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats."""
    return (text or b"").translate(_TERM_BYTES).split()


@dataclass
class Query:
    """A query's columns and weights, heaviest first, and the length of the weights from
    each place on."""

    columns: np.ndarray
    weights: np.ndarray
    rest: np.ndarray

    @classmethod
    def weighed(cls, columns: np.ndarray, weight: np.ndarray) -> Query:
        columns = columns[np.argsort(-weight[columns], kind="stable")]
        weights = weight[columns]
        squares = np.append(weights.astype(float) ** 2, 0.0)
        return cls(columns, weights, np.sqrt(np.cumsum(squares[::-1])[::-1]))


class Best:
    """The ``top`` highest scores of a query so far, equal ones by ascending id."""

    def __init__(self, top: int):
        self.top = top
        self.scores = self.ids = np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """A score below this one can't enter."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.top]
        self.scores, self.ids = scores[order], ids[order]


def search_bucket(query: Query, impacts: np.ndarray, lengths: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Adds the bucket's documents to ``best``. ``impacts`` has a row for each term and a
    column for each document, of length ``lengths``."""
    left = np.flatnonzero(query.rest[0] * lengths * (1 + 1e-9) >= best.least)
    part, square = np.zeros(len(left)), lengths[left] ** 2
    for at in range(0, len(query.columns), _STEP):
        seen = impacts[query.columns[at:at + _STEP]][:, left].astype(float)
        part += query.weights[at:at + _STEP] @ seen
        square -= (seen * seen).sum(axis=0)
        bound = part + query.rest[min(at + _STEP, len(query.columns))] * np.sqrt(np.maximum(square, 0) + 1e-6 * lengths[left] ** 2)
        stay = bound * (1 + 1e-9) >= best.least
        left, part, square = left[stay], part[stay], square[stay]
        if not len(left):
            return
    scores = query.weights @ impacts[query.columns][:, left].astype(np.int64)
    better = scores >= best.least
    best.add(scores[better], ids[left[better]])


def _rows(docs: DataFrame, id_col: str, text_col: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its id, number of terms, and columns and counts of those in ``vocabulary``."""
    size = len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, columns, counts = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                terms = terms_of(text.as_py())
                found = np.bincount(np.fromiter(map(vocabulary.get, terms, repeat(size)), np.int32, len(terms)), minlength=size)[:size]
                at = np.flatnonzero(found)
                totals.append(len(terms))
                columns.append(at.astype(np.int32))
                counts.append(found[at].astype(np.int32))
            kinds = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), pa.array(columns, kinds), pa.array(counts, kinds)],
                                             names=["id", "terms", "columns", "counts"])

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, terms long, columns array<int>, counts array<int>")


def _holding(rows: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["column", "docs"])

    found = rows.select("columns").mapInArrow(run, "column long, docs long").groupBy("column").agg(F.sum("docs").alias("docs")).toPandas()
    holding = np.zeros(size, np.int64)
    holding[found["column"]] = found["docs"]
    return holding


def _search(rows: DataFrame, queries: list[Query], size: int, documents: int, all_terms: int, top: int) -> DataFrame:
    """``query`` (its place), ``id`` and ``score`` of each task's best documents."""
    def impacts_of(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        lists = batch.column(2)
        per_row = np.diff(lists.offsets.to_numpy())
        columns, counts = lists.flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
        norm = 50 + 50 * batch.column(1).to_numpy() * documents // all_terms
        impacts = 1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(norm, per_row))
        row = np.repeat(np.arange(len(per_row)), per_row)
        return row, columns, impacts, np.sqrt(np.bincount(row, impacts.astype(float) ** 2, len(per_row)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in queries]
        for batch in batches:
            ids = batch.column(0).to_numpy()
            row, columns, impacts, lengths = impacts_of(batch)
            order = np.argsort(-lengths, kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            place = place[row]
            by_place = np.argsort(place, kind="stable")
            place, columns, impacts = place[by_place], columns[by_place], impacts[by_place]
            for start in range(0, len(order), _BUCKET):
                inside = order[start:start + _BUCKET]
                wanted = [i for i, q in enumerate(queries) if q.rest[0] * lengths[inside[0]] * (1 + 1e-9) >= best[i].least]
                if not wanted:
                    break
                a, b = np.searchsorted(place, [start, start + _BUCKET])
                # Impacts are below a million, so 32-bit floats hold them exactly.
                bucket = np.zeros((size, len(inside)), np.float32)
                bucket[columns[a:b], place[a:b] - start] = impacts[a:b]
                for i in wanted:
                    search_bucket(queries[i], bucket, lengths[inside], ids[inside], best[i])
        found = [(np.full(len(b.ids), i), b.ids, b.scores) for i, b in enumerate(best)]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found, strict=True)], names=["query", "id", "score"])

    return rows.where("size(columns) > 0").mapInArrow(run, "query long, id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id",
                   query_text: str = "text", top: int = 50, block: int = 500) -> DataFrame:
    """The ``top`` documents with the highest score above 0 for each row of ``queries``: its
    id, ``rank`` (from 1), ``id_col`` and ``score``; equal scores by ascending id.

    With N documents that hold a term, L terms in all, n in a document and df documents that
    hold a term, the term weighs floor(1000 ln((2N + 2) / (2 df + 1))); its impact in a
    document where it occurs tf times is 10^9 tf div (1000 tf + 20 m), m = 50 + 50 n N div L.

    Queries are answered in blocks of ``block``, each in one pass over the whole texts of
    all documents. Ids must be integers. Rows without an id take no part on either side;
    NULL and empty texts hold no terms, so they neither count nor match. A repeated row counts
    and is ranked each time, a repeated query is answered each time. Without documents or
    queries the result is empty. Other columns are ignored.
    """
    spark, blocks = docs.sparkSession, []
    asked = (queries.where(F.col(query_id).isNotNull()).select(F.col(query_id).alias("id"), F.col(query_text).cast("binary").alias("text"))
             .orderBy("id").toLocalIterator())
    while rows := list(islice(asked, block)):
        blocks.append(_ranked_block(docs, [(r["id"], terms_of(r["text"])) for r in rows], id_col, text_col, top))
    found = blocks[0] if blocks else spark.createDataFrame([], "query_id long, rank int, id long, score long")
    for more in blocks[1:]:
        found = found.unionByName(more)
    return found.select(F.col("query_id").cast(queries.schema[query_id].dataType).alias(query_id), "rank",
                        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "score")


def _ranked_block(docs: DataFrame, asked: list[tuple[int, list[bytes]]], id_col: str, text_col: str, top: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for _, terms in asked for t in terms))}
    path = new_work_dir(spark, "ranking")
    _rows(docs, id_col, text_col, vocabulary).write.parquet(path)
    rows = spark.read.parquet(path)
    documents, all_terms = rows.where("terms > 0").agg(F.count("id"), F.coalesce(F.sum("terms"), F.lit(0))).first()
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in _holding(rows, len(vocabulary)).tolist()], np.int64)
    weighed = [Query.weighed(np.array([vocabulary[t] for t in dict.fromkeys(terms)], np.int64), weight) for _, terms in asked]
    found = _search(rows, weighed, len(vocabulary), documents, max(1, all_terms), top)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    names = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(asked)], "query long, query_id long")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(names), "query").select("query_id", "rank", "id", "score"))
