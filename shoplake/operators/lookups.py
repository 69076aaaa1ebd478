"""Key remapping and lookup fills, both as left joins so no row is lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_mapping(mapping: DataFrame, natural: str, surrogate: str) -> DataFrame:
    """One row per natural key: the largest surrogate (the later entry) wins."""
    return mapping.groupBy(natural).agg(F.max(surrogate).alias(surrogate))


def remap_key(df: DataFrame, column: str, mapping: DataFrame, natural: str, surrogate: str) -> DataFrame:
    """Replace ``df[column]`` by the surrogate the mapping gives for it.

    Exact match only; an unknown or NULL value becomes NULL and the row stays.
    ``mapping`` must hold at most one row per natural key (see
    :func:`latest_mapping`), so the row count never changes.
    """
    m = mapping.select(F.col(natural).alias("_nat"), F.col(surrogate).alias("_sur"))
    cols = [F.col("_sur").alias(column) if c == column else F.col(c) for c in df.columns]
    return df.join(m, df[column] == m["_nat"], "left").select(*cols)


def is_blank(c: str) -> F.Column:
    """NULL or the empty string (a single space is a value)."""
    return F.col(c).isNull() | (F.col(c) == "")


def fill_from_lookup(df: DataFrame, column: str, key: str, lookup: DataFrame,
                     lookup_key: str, lookup_value: str, matched_flag: str | None = None) -> DataFrame:
    """Fill a NULL or empty ``column`` from ``lookup`` by exact ``key`` match.

    Existing values win; a miss keeps the original NULL or empty value.
    ``lookup`` must hold one row per key. With ``matched_flag`` the result also
    says whether the key had an entry.
    """
    lk = lookup.select(F.col(lookup_key).alias("_lk"), F.col(lookup_value).alias("_lv"),
                       F.lit(True).alias("_hit"))
    joined = df.join(lk, df[key] == lk["_lk"], "left")
    filled = F.when(is_blank(column) & F.col("_hit").isNotNull(), F.col("_lv")).otherwise(F.col(column))
    cols = [filled.alias(column) if c == column else F.col(c) for c in df.columns]
    if matched_flag:
        cols.append(F.coalesce(F.col("_hit"), F.lit(False)).alias(matched_flag))
    return joined.select(*cols)
