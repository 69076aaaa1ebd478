"""Reliable checkpoints that compute their input once.

An eager checkpoint runs one job to materialise the data and another to write
it; without a cache the second job recomputes the whole plan. Persisting first
makes the write read the cached blocks, and the cache is released once the
checkpoint files (in the session's checkpoint folder) hold the data.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder, with its lineage cut."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved
