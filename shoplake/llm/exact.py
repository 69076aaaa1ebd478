"""Exact duplicates by block naming.

Texts are cut into fixed-size blocks. Equal blocks get the same integer name by
sorting them, then equal pairs of adjacent names get one name, and so on until a
single integer is left for each document: two documents have the same one if and
only if their texts are the same, byte for byte. No hash decides about equality.

Only the first round moves text, once. The names that it leaves are written to the
checkpoint folder, as after each later round, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.rows import group_values
from shoplake.operators.lineage import checkpoint
from shoplake.session import shared_root


def _named(rows: DataFrame, keys: list[str], wide_keys: bool = False) -> DataFrame:
    """``rows`` with ``name`` in place of ``keys``: the smallest place at which the key
    occurs. Frequent keys have names below zero, so that the two never meet."""
    named = group_values(rows, keys, {"name": F.min("place")}, "place", wide_keys)
    return checkpoint(named.withColumn("name", F.when(F.col("_frequent"), -1 - F.col("name")).otherwise(F.col("name")))
                      .drop("_frequent", *keys))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = 8192) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the largest id among equal
    texts, whose row stays), ``group_size``, ``kept`` and ``text_sha256``.

    A NULL text equals an empty one. A NULL id stays only if no other row has the
    text. Of rows equal in text and id one stays. An empty table gives an empty
    result. Very long texts are compared block by block, to their end; other columns are
    ignored. ``docs`` must come from files or a table, whose rows have fixed places.
    """
    shared_root(docs.sparkSession)
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .withColumn("row", F.monotonically_increasing_id()))
    cut = F.expr(f"transform(sequence(0, greatest(octet_length(text) - 1, 0) div {block_bytes}), "
                 f"i -> substring(cast(text as binary), cast(i * {block_bytes} + 1 as int), {block_bytes}))")
    blocks = (rows.select("row", "id", F.sha2("text", 256).alias("sha"), F.posexplode(cut).alias("at", "block"))
              .withColumn("sha", F.when(F.col("at") == 0, F.col("sha")))
              .withColumn("place", F.monotonically_increasing_id()))
    named = _named(blocks, ["block"], wide_keys=True)
    last = named.agg(F.max("at")).first()[0] or 0
    while last:
        side = F.col("at") % 2 == 0
        pairs = (named.groupBy("row", F.expr("at div 2").alias("at"))
                 .agg(F.max("id").alias("id"), F.max("sha").alias("sha"), F.min("place").alias("place"),
                      F.max(F.when(side, F.col("name"))).alias("left"),
                      F.max(F.when(~side, F.col("name"))).alias("right")))
        named = _named(pairs, ["left", "right"])
        last //= 2
    groups = group_values(named, ["name"], {"keep": F.max(F.struct("id", "row")), "group_size": F.count(F.lit(1))}, "row")
    return groups.select(F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
                         (F.col("keep.row") == F.col("row")).alias("kept"), F.col("sha").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest id.

    Of rows that repeat an id and its text one stays. Rows without an id all stay,
    as nothing tells them apart.
    """
    found = exact_duplicates(docs, id_col, text_col).where(F.col(id_col).isNotNull())
    ids = checkpoint(found.groupBy(id_col).agg(F.count(F.lit(1)).alias("_rows"), F.max("kept").alias("_kept")))
    several = ids.where("_rows > 1").select(id_col)
    single = docs.join(ids.where("_rows > 1 or not _kept").select(id_col), id_col, "left_anti")
    texts = found.where("kept").select(id_col, F.col("text_sha256").alias("_sha"))
    repeated = docs.join(several, id_col, "left_semi").withColumn("_sha", F.sha2(F.coalesce(text_col, F.lit("")), 256))
    repeated = repeated.join(texts, [id_col, "_sha"], "left_semi").dropDuplicates([id_col, "_sha"]).drop("_sha")
    return single.select(docs.columns).unionByName(repeated.select(docs.columns))
