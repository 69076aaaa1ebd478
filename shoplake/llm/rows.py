"""Helpers shared by the corpus operators: adding a column computed from texts in
Arrow batches, and values of a row's group that stay evenly spread when one group
holds a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

#: Keys that are treated one by one in ``group_values``. A key outside the most
#: frequent k has at most 1/k of all rows.
FREQUENT_KEYS = 1000


def with_text_column(docs: DataFrame, text_col: str, name: str, kind: DataType,
                     compute: Callable[[list[bytes | None]], pa.Array]) -> DataFrame:
    """``docs`` with a column ``name`` of type ``kind`` that ``compute`` makes from
    the UTF-8 texts of an Arrow batch. An older column of that name is replaced."""
    docs = docs.drop(name)
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            made = compute(batch.column(at).cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, made], names=[*batch.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, kind)]))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of ``key``. All tasks together pass on
    little more than that many, however many tasks there are."""
    share = 1.2 * most / max(1, rows.count())
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(draw < share).orderBy(draw, key).limit(most)


def group_values(rows: DataFrame, keys: list[str], values: dict[str, Column], spread: str,
                 wide_keys: bool = False) -> DataFrame:
    """``rows`` with each of ``values`` (aggregates) over the rows equal in ``keys``.

    NULL keys are equal to each other. The most frequent keys are aggregated
    before the shuffle and their values broadcast (at most ``FREQUENT_KEYS`` rows);
    their rows are then dealt out by the column ``spread``. Every other group is
    small and meets in one task. ``_frequent`` says which way a row took.
    ``wide_keys`` finds the frequent keys by a 64-bit digest first, so that long
    texts are not shuffled for it; groups are still told apart by the keys.
    """
    counted = rows
    if wide_keys:
        digests = (rows.groupBy(F.xxhash64(*keys).alias("_digest")).count().where("count > 1")
                   .orderBy(F.desc("count")).limit(FREQUENT_KEYS).select("_digest"))
        counted = rows.join(F.broadcast(digests), F.xxhash64(*keys) == F.col("_digest"), "left_semi")
    frequent = (counted.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys])
                .agg(F.count(F.lit(1)).alias("_copies"), F.struct(*[v.alias(n) for n, v in values.items()]).alias("_of"))
                .where("_copies > 1").orderBy(F.desc("_copies")).limit(FREQUENT_KEYS).drop("_copies"))
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    condition = same[0]
    for x in same[1:]:
        condition &= x
    found = rows.join(F.broadcast(frequent), condition, "left").drop(*[f"_key_{k}" for k in keys])
    found = found.withColumn("_frequent", F.col("_of").isNotNull())
    group = Window.partitionBy(*keys, F.when(F.col("_frequent"), F.col(spread)))
    return found.select(*rows.columns, "_frequent", *[
        F.when(F.col("_frequent"), F.col(f"_of.{n}")).otherwise(v.over(group)).alias(n) for n, v in values.items()])
