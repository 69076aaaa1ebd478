"""Global running totals and ranks without a single-partition window.

``Window.orderBy(...)`` with no partitioning moves every row into one task. The
operators here range-partition the rows instead (equal sort keys always land in
the same range), compute a running total inside each range, and add the total
of all earlier ranges, taken from a table with one row per range. The range
assignment is pinned with a reliable checkpoint so both passes see the same
partitions even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.lineage import checkpoint

_PART = "_range_part"


def running_total(df: DataFrame, order: list[Column], value: str, name: str,
                  inclusive: bool = True) -> DataFrame:
    """Add ``name`` = sum of ``value`` over all rows before this one in ``order``
    (and this row too when ``inclusive``). ``order`` must be a total order
    (add a unique tie-breaker) for per-row totals to be well defined."""
    ranged = df.repartitionByRange(*order).withColumn(_PART, F.spark_partition_id())
    ranged = checkpoint(ranged)
    per_part = ranged.groupBy(_PART).agg(F.sum(value).alias("_part_total"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(_PART, F.coalesce(F.sum("_part_total").over(earlier), F.lit(0)).alias("_offset"))
    end = 0 if inclusive else -1
    local = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    with_local = ranged.withColumn("_local", F.coalesce(F.sum(value).over(local), F.lit(0)))
    return (with_local.join(offsets, _PART)
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop(_PART, "_local", "_offset"))


def strictly_better_counts(df: DataFrame, column: str, higher_is_better: bool, name: str) -> DataFrame:
    """One row per distinct ``column`` value with ``name`` = number of rows of
    ``df`` whose value is strictly better.

    Rows are first collapsed to one row per distinct value, so tied values share
    one count and a value held by many rows is a single row in the ranking pass.
    """
    hist = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    key = F.col(column).desc() if higher_is_better else F.col(column).asc()
    return running_total(hist, [key], "_n", name, inclusive=False).drop("_n")


def count_strictly_better(df: DataFrame, column: str, higher_is_better: bool, name: str) -> DataFrame:
    """Add ``name`` = number of rows whose ``column`` is strictly better."""
    return df.join(strictly_better_counts(df, column, higher_is_better, name), column)


def quintile_score(better: Column, n: Column) -> Column:
    """5 for the best fifth down to 1: 5 - floor(5 * better / n)."""
    return (F.lit(5) - F.floor(F.lit(5) * better / n)).cast("int")
