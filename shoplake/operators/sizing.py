"""Shuffles by key whose tasks hold a bounded number of rows.

Adaptive execution sizes tasks by compressed bytes, and there are few of those in a row of
keys. A task that keeps its rows in memory, to find repeats, then needs more memory the more
rows there are. Large inputs therefore get partitions by their number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000
#: Inputs with fewer parts than this are left to adaptive execution.
_LEAST_PARTS = 16


def parts_for(*tables: DataFrame) -> int | None:
    """Parts for a shuffle of the largest of ``tables``; None where it is small."""
    parts = max(table.count() for table in tables) // ROWS_PER_TASK
    return parts if parts >= _LEAST_PARTS else None


def parts_of(rows: int) -> int | None:
    """As :func:`parts_for`, for a table whose ``rows`` were counted before."""
    parts = rows // ROWS_PER_TASK
    return parts if parts >= _LEAST_PARTS else None


def partition_by(df: DataFrame, parts: int | None, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys``, into ``parts`` if given."""
    return df.repartition(parts, *keys) if parts else df.repartition(*keys)
