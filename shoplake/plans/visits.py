"""Visits and purchase funnels from web events.

A user with very many events is cut at midnight, so no task needs all of one user's events:
visits are first built day by day and then joined where one goes on past midnight; a funnel
looks ahead into the next day only as far as its limit.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _user_events(events: DataFrame) -> DataFrame:
    """Events with a user and a time, exact repeats once."""
    return events.where("user_id is not null and ts is not null").distinct()


def _stretches(rows: DataFrame, keys: list[str], gap: timedelta) -> DataFrame:
    """``rows`` (``start``, ``end``, ``events``, ``purchases``) joined within ``keys`` where
    one starts at most ``gap`` after the one before it ends."""
    order = Window.partitionBy(*keys).orderBy("start", "end")
    pause = F.col("start") - F.lag("end").over(order) > F.lit(gap)
    numbered = rows.withColumn("_new", F.coalesce(pause, F.lit(False)).cast("int")).withColumn("_n", F.sum("_new").over(order))
    return numbered.groupBy(*keys, "_n").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events"),
                                             F.sum("purchases").alias("purchases")).drop("_n")


def customer_visits(events: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """One row per visit: a user's events with at most ``gap`` from each to the next."""
    bought = F.coalesce(F.col("event_type") == "purchase", F.lit(False)).cast("bigint")
    single = _user_events(events).select("user_id", F.to_date("ts").alias("day"), F.col("ts").alias("start"), F.col("ts").alias("end"),
                                         F.lit(1).cast("bigint").alias("events"), bought.alias("purchases"))
    visits = _stretches(_stretches(single, ["user_id", "day"], gap), ["user_id"], gap)
    return visits.select("user_id", F.col("start").alias("visit_start"), F.col("end").alias("visit_end"), "events", "purchases")


def purchase_funnel(events: DataFrame, limit: timedelta = timedelta(hours=24)) -> DataFrame:
    """Per day its ``views``, those ``clicked`` and those then ``purchased``: the user clicks
    after the view and buys after that click, both at most ``limit`` after the view."""
    days = -(-limit // timedelta(days=1))
    part = F.floor(F.unix_date(F.to_date("ts")) / days)
    steps = _user_events(events).where("event_type in ('view', 'click', 'purchase')").select("user_id", "ts", "event_type", part.alias("part"))
    # What follows a view lies in its own part or the next.
    ahead = steps.where("event_type != 'view'").withColumn("part", F.col("part") - 1)
    later = "over (partition by user_id, part order by ts desc range between unbounded preceding and interval '0.000001' second preceding)"
    followed = (steps.unionByName(ahead)
                .withColumn("purchase", F.expr(f"min(if(event_type = 'purchase', ts, null)) {later}"))
                .withColumn("next", F.expr(f"min(if(event_type = 'click', struct(ts, purchase), null)) {later}")).where("event_type = 'view'"))
    in_time = [F.coalesce(F.col(c) - F.col("ts") <= F.lit(limit), F.lit(False)) for c in ("next.ts", "next.purchase")]
    return followed.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("views"), F.count_if(in_time[0]).alias("clicked"),
                                                              F.count_if(in_time[1]).alias("purchased"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
CUSTOMER_VISITS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh FROM e),
v AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM p)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events,
       CAST(count(*) FILTER (event_type = 'purchase') AS BIGINT) AS purchases
FROM v GROUP BY user_id, visit
"""

PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT v.rowid AS id, bool_or(c.ts IS NOT NULL) AS clicked, bool_or(p.ts IS NOT NULL) AS purchased, any_value(v.ts) AS ts
      FROM (SELECT *, row_number() OVER () AS rowid FROM e WHERE event_type = 'view') v
      LEFT JOIN e c ON c.event_type = 'click' AND c.user_id = v.user_id AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 24 HOUR
      LEFT JOIN e p ON p.event_type = 'purchase' AND p.user_id = v.user_id AND p.ts > c.ts AND p.ts <= v.ts + INTERVAL 24 HOUR
      GROUP BY v.rowid)
SELECT CAST(ts AS DATE) AS day, count(*) AS views, CAST(count(*) FILTER (clicked) AS BIGINT) AS clicked,
       CAST(count(*) FILTER (purchased) AS BIGINT) AS purchased
FROM c GROUP BY 1
"""
