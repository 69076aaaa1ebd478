"""One-pass approximate reports with stated error bounds.

* Percentiles: Spark's ``percentile_approx`` (a Greenwald-Khanna summary merged
  across tasks) returns actual values whose rank error is at most n/accuracy.
* Distinct buyers: HyperLogLog++ (``approx_count_distinct``) at 1% standard error.
* Heavy hitters: counted exactly, as one count per product and task is little to move.
* Sampled revenue: a Bernoulli sample keyed by a hash of the line id, so all
  copies of a repeated line are in or out together and only the sample is
  de-duplicated and joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import line_revenue, month_start
from shoplake.operators.lineage import checkpoint
from shoplake.plans.model import Shop

PERCENTILES = (0.5, 0.9, 0.99)


def approx_order_value_percentiles(shop: Shop, ps: tuple[float, ...] = PERCENTILES,
                                   accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of order totals; each value is an actual total whose
    rank is within n / accuracy of the exact nearest rank."""
    totals = shop.orders.where(F.col("total_amount").isNotNull())
    approx = totals.agg(F.percentile_approx("total_amount", list(ps), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("_v").alias("value"))
    return approx.where(F.size("_v") > 0).select(F.explode(pairs).alias("_pv")) \
                 .select(F.col("_pv.p").alias("p"), F.col("_pv.value").cast("decimal(10,2)").alias("value"))


def approx_distinct_buyers_by_category_month(shop: Shop, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per category name and month. A repeated
    row does not change who bought, so repeats are not removed first."""
    orders = shop.orders_all.select("order_id", "created_at", "user_id")
    return (shop.items_all.select("order_id", "product_id").join(orders, "order_id").join(shop.product_categories, "product_id")
            .groupBy("categoria", month_start("created_at").alias("month"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("buyers_approx")))


def heavy_hitter_products(shop: Shop, phi: float = 0.01) -> DataFrame:
    """Products on at least ``phi`` of all lines with a product (repeats counted), in one pass.

    Lines are counted per product on each task before the shuffle, so only one
    row per product and task moves; the counts are exact. The total comes from the counts.
    """
    counts = checkpoint(shop.raw.order_items.where("product_id is not null").groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_approx")))
    total = counts.agg(F.sum("lines_approx")).first()[0] or 0
    return counts.where(F.col("lines_approx") >= phi * total)


def bernoulli_by_key(key: str, fraction: float, seed: int = 17):
    """True for a pseudo-random ``fraction`` of key values, the same for every copy."""
    unit = (F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double")
            / float(2 ** 63))
    return unit < F.lit(fraction)


def approx_revenue_by_category_sample(shop: Shop, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Line revenue per category name estimated from a ``fraction`` sample of lines."""
    sampled = shop.raw.order_items.where(bernoulli_by_key("id", fraction, seed)).distinct()
    return (sampled.join(shop.product_categories, "product_id")
            .groupBy("categoria")
            .agg((F.sum(line_revenue()).cast("double") / F.lit(fraction)).alias("revenue_estimate")))
