"""When customers order again, who came and went, and what is bought one after another."""

from __future__ import annotations

import math
from datetime import datetime
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.lineage import checkpoint
from shoplake.plans.model import Shop
from shoplake.plans.prepared_sql import PREPARED_TABLES_SQL as _P
from shoplake.session import new_work_dir, shared_root

#: Sketches keep 2 ** SKETCH_BITS hashes: 64 KB a day at most, about 1.1 % standard error.
SKETCH_BITS = 13


def time_to_second_order(shop: Shop, as_of: datetime = datetime(2026, 1, 1)) -> DataFrame:
    """Kaplan-Meier estimate of the share of customers who wait longer than so many days for
    their second order. Customers with one order count as waiting until ``as_of``.

    Only the first two orders of each customer leave the tasks that read them. The estimate
    itself has one row per number of days, few enough for one task at any number of orders.
    """
    order = Window.partitionBy("user_id").orderBy("created_at", "order_id")
    first_two = (shop.orders.where(F.col("user_id").isNotNull() & (F.col("created_at") < F.lit(as_of).cast("timestamp_ntz")))
                 .select("user_id", "created_at", F.row_number().over(order).alias("n")).where("n <= 2"))
    again = F.max("n") == 2
    until = F.when(again, F.max("created_at")).otherwise(F.lit(as_of).cast("timestamp_ntz"))
    customers = first_two.groupBy("user_id").agg(again.alias("again"), F.extract(F.lit("DAY"), until - F.min("created_at")).cast("int").alias("days"))
    per_day = customers.groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.count_if("again").alias("second_orders"))
    at_risk = per_day.withColumn("at_risk", F.sum("n").over(Window.orderBy(F.desc("days")))).where("second_orders > 0")
    share = F.product(1 - F.col("second_orders") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "second_orders", share.alias("share_waiting"))


# ---- buyers of any days --------------------------------------------------------------
def write_daily_buyers(shop: Shop, path: str) -> DataFrame:
    """Write one small sketch of the distinct buyers of each day, and read them back."""
    orders = shop.orders_all.where("user_id is not null and created_at is not null")
    daily = orders.groupBy(F.to_date("created_at").alias("day")).agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("buyers"))
    daily.write.parquet(path)
    return shop.raw.orders.sparkSession.read.parquet(path)


def compare_buyers(daily: DataFrame, now: Column, before: Column, name: str = "period") -> DataFrame:
    """Estimated ``buyers`` of each period, those ``gained`` against an earlier one and those
    ``lost`` since, from daily sketches alone.

    ``now`` gives for a ``day`` the period that it belongs to, ``before`` the period for which
    it counts as earlier; NULL leaves the day out. So any two ranges of days can be compared.
    """
    def merged(period: Column, sketch: str) -> DataFrame:
        days = daily.select(period.alias(name), "buyers").where(F.col(name).isNotNull())
        return days.groupBy(name).agg(F.theta_union_agg("buyers", SKETCH_BITS).alias(sketch))

    def count(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch)

    both = merged(now, "_now").join(merged(before, "_before"), name, "left")
    return both.select(name, count(F.col("_now")).alias("buyers"),
                       F.coalesce(count(F.theta_difference("_now", "_before")), count(F.col("_now"))).alias("gained"),
                       F.coalesce(count(F.theta_difference("_before", "_now")), F.lit(0)).cast("bigint").alias("lost"))


def buyers_gained_and_lost(shop: Shop) -> DataFrame:
    """Each month's buyers against those of the month before, estimated from daily sketches."""
    daily = write_daily_buyers(shop, new_work_dir(shop.raw.orders.sparkSession, "daily_buyers"))
    month = F.trunc("day", "month")
    return compare_buyers(daily, month, F.add_months(month, 1), "month")


# ---- purchases in sequence --------------------------------------------------------------
def next_purchase_sequences(shop: Shop, min_share: float = 0.05) -> DataFrame:
    """Sequences of two or more products that at least ``min_share`` of the customers bought in
    that order, each at a later time than the one before, with their ``customers`` and
    ``confidence`` (their share of those who follow the sequence without its last product).

    Sequences grow by one product a round, from those that enough customers follow. Of each
    customer and sequence only the earliest time of completion is kept: whatever can follow
    a later one can follow that too.
    """
    shared_root(shop.raw.orders.sparkSession)
    orders = shop.orders_all.where("user_id is not null and created_at is not null").select("order_id", "user_id", "created_at")
    bought = checkpoint(shop.items_all.where("product_id is not null").select("order_id", "product_id").join(orders, "order_id")
                        .select("user_id", "product_id", "created_at").distinct())
    least = max(1, math.ceil(Fraction(str(min_share)) * bought.select("user_id").distinct().count()))

    def frequent(grown: DataFrame) -> DataFrame:
        counts = grown.groupBy("products").agg(F.count("user_id").alias("customers")).where(F.col("customers") >= least)
        return checkpoint(grown.join(counts, "products"))

    follow = frequent(bought.groupBy("user_id", F.array("product_id").alias("products")).agg(F.min("created_at").alias("at")))
    known = follow.select(F.col("products")[0].alias("product_id")).distinct()
    bought = checkpoint(bought.join(known, "product_id"))
    found = []
    while not follow.isEmpty():
        before = follow.select("user_id", "at", F.col("products").alias("first"), F.col("customers").alias("of"))
        grown = (before.join(bought, "user_id").where("created_at > at")
                 .groupBy("user_id", F.concat("first", F.array("product_id")).alias("products"), "of").agg(F.min("created_at").alias("at")))
        follow = frequent(grown)
        found.append(follow.select("products", "customers", (F.col("customers") / F.col("of")).alias("confidence")).distinct())
        follow = follow.drop("of")
    return reduce(DataFrame.unionByName, found) if found else follow.select("products", "customers", F.lit(0.0).alias("confidence"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
TIME_TO_SECOND_ORDER_SQL = _P + """
, o AS (SELECT user_id, created_at, row_number() OVER (PARTITION BY user_id ORDER BY created_at) AS n FROM p_orders
        WHERE user_id IS NOT NULL AND created_at < TIMESTAMP '2026-01-01'),
c AS (SELECT user_id, max(n) > 1 AS again,
             epoch_us(coalesce(min(created_at) FILTER (n = 2), TIMESTAMP '2026-01-01')) - epoch_us(min(created_at)) AS us
      FROM o GROUP BY user_id),
d AS (SELECT CAST(us // 86400000000 AS INTEGER) AS days, count(*) AS n, count(*) FILTER (again) AS s FROM c GROUP BY 1),
r AS (SELECT days, sum(n) OVER (ORDER BY days DESC) AS at_risk, s FROM d)
SELECT days, CAST(at_risk AS BIGINT) AS at_risk, s AS second_orders, product(1 - s / at_risk) OVER (ORDER BY days) AS share_waiting
FROM r WHERE s > 0
"""
