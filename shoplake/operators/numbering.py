"""Gap-free row numbers 1..n without a global sort.

A single-partition window over all rows would put the whole table in one task.
Instead each row keeps its position within its file; a per-file row count gives
every file an offset (a running sum over the small one-row-per-file table), and
the number is ``offset + position + 1``. The result depends only on file names
and row positions, never on how files are split into read tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.ranking import running_total
from shoplake.sources.exports import FILE_PATH, ROW_INDEX


def number_in_file_order(df: DataFrame, name: str = "row_number",
                         file_col: str = FILE_PATH, index_col: str = ROW_INDEX) -> DataFrame:
    """Add ``name`` = position in file order (files by name, rows as stored), from 1.

    ``df`` must carry the file path and in-file row index of every row, as
    :func:`shoplake.sources.exports.read_with_position` gives them. Those two
    columns are dropped from the result.

    The offsets have one row per input file, fewer than the file list that the
    driver holds anyway, so they are broadcast and the rows never move.
    """
    per_file = df.groupBy(file_col).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        file_col, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (df.join(F.broadcast(offsets), file_col)
              .withColumn(name, (F.col("_offset") + F.col(index_col) + 1).cast("bigint"))
              .drop("_offset", file_col, index_col))


def number_by_order(df: DataFrame, order: list, name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (which must be a total order).

    For frames that do not come from files: the rows are range-partitioned on
    the order, counted per range, and numbered by a running count, so no task
    ever holds more than one range.
    """
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    return running_total(ones, order, "_one", name).drop("_one")


def add_surrogate_key(df: DataFrame, name: str, order_by: list | None = None) -> DataFrame:
    """Gap-free key 1..n: in file order by default (``df`` must carry file
    positions), else following ``order_by`` (a total order)."""
    if order_by is None:
        return number_in_file_order(df, name)
    return number_by_order(df, order_by, name)
