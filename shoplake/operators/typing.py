"""Projection to a stored schema and the conversions a typed insert performs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.schema import VARCHAR_LIMIT, TableSpec


def project_columns(df: DataFrame, renames: dict[str, str], columns: list[str]) -> DataFrame:
    """Rename, keep and order columns; a missing column is an error."""
    renamed = df.withColumnsRenamed(renames) if renames else df
    missing = [c for c in columns if c not in renamed.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return renamed.select(*columns)


def _checked_text(c: str, limit: int) -> F.Column:
    return F.when(F.length(c) > limit,
                  F.raise_error(F.concat(F.lit(f"{c} longer than {limit} characters: "), F.col(c)))
                  .cast("string")).otherwise(F.col(c))


def cast_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns in order with explicit, checked conversions.

    Integer measures arriving as fractions, also as text, truncate toward zero
    (2.56 -> 2);
    money keeps two decimals; ANSI casts make overflow fail; text longer than
    VARCHAR(255) fails.
    """
    out = []
    for f in spec.schema.fields:
        c = F.col(f.name)
        src = df.schema[f.name].dataType
        if f.name in spec.varchar_columns:
            expr = _checked_text(f.name, VARCHAR_LIMIT)
        elif isinstance(f.dataType, T.IntegerType) and isinstance(src, (T.DoubleType, T.FloatType, T.DecimalType, T.StringType)):
            expr = c.cast("double").cast("int")
        elif src == f.dataType:
            expr = c
        else:
            expr = c.cast(f.dataType)
        out.append(expr.alias(f.name))
    return df.select(*out)
