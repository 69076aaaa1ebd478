"""Order-level reports: geography, shipping, delivery estimates, baskets,
reconciliation by month, timing patterns and late arrivals.

Orders and lines share the hash partitioning on ``order_id`` set up by
:class:`~shoplake.plans.model.Shop`, so per-order aggregates and the order/line
join need no further shuffle. Per-user facts are aggregated before they meet
the user table.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import month_start, parse_iso_timestamp, year_of
from shoplake.operators.ranking import running_total
from shoplake.plans.model import Shop
from shoplake.plans.prepared_sql import PREPARED_TABLES_SQL as _P
from shoplake.plans.prepared_sql import sql_avg6 as _avg6
from shoplake.plans.sales import reconcile_orders

#: Parts over which the lines of one product are dealt out.
PRODUCT_PARTS = 16


def _per_user_year(shop: Shop) -> DataFrame:
    return (shop.orders.where(F.col("user_id").isNotNull())
            .groupBy("user_id", year_of("created_at").alias("anio"))
            .agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_total")))


def revenue_by_country_year(shop: Shop) -> DataFrame:
    """Orders, distinct customers and order totals per customer country and year."""
    countries = shop.countries.select("country_code", F.col("name").alias("country"))
    users = shop.users.select("user_id", "country_code")
    return (_per_user_year(shop).join(users, "user_id")
            .join(countries, "country_code", "left")
            .groupBy("country", "anio")
            .agg(F.sum("_orders").cast("bigint").alias("pedidos"),
                 F.countDistinct("user_id").alias("clientes"),
                 F.sum("_total").cast("decimal(20,2)").alias("monto_usd")))


def sales_by_shipping_zone(shop: Shop) -> DataFrame:
    """Orders, distinct customers and order totals per shipping zone of the customer's country."""
    per_user = (shop.orders.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_total")))
    zones = shop.shipping_regions.where(F.col("country_code").isNotNull()) \
                                 .select("country_code", "shipping_zone")
    return (per_user.join(shop.users.select("user_id", "country_code"), "user_id")
            .join(zones, "country_code", "left")
            .groupBy("shipping_zone")
            .agg(F.sum("_orders").cast("bigint").alias("pedidos"),
                 F.countDistinct("user_id").alias("clientes"),
                 F.sum("_total").cast("decimal(20,2)").alias("monto_usd")))


def delivery_estimates(shop: Shop) -> DataFrame:
    """Each order with its customer's shipping zone, estimated days and expected delivery."""
    regions = shop.shipping_regions.where(F.col("country_code").isNotNull()) \
                                   .select("country_code", "shipping_zone", "estimated_days")
    days = (shop.users.select("user_id", "country_code").join(regions, "country_code")
            .select("user_id", "shipping_zone", "estimated_days"))
    joined = shop.orders.select("order_id", "created_at", "user_id").join(days, "user_id", "left")
    return joined.withColumn("estimated_delivery", F.expr("timestampadd(DAY, estimated_days, created_at)"))


def estimated_delivery_dates(shop: Shop) -> DataFrame:
    """Each order's expected delivery: order time plus its region's estimated days."""
    return delivery_estimates(shop).select("order_id", "created_at", "estimated_days", "estimated_delivery")


def reconciliation_summary_by_month(shop: Shop) -> DataFrame:
    """Per order month: orders checked, OK, mismatched and the summed absolute gap."""
    rec = reconcile_orders(shop).join(shop.orders.select("order_id", "created_at"), "order_id")
    gap = F.abs(F.col("suma_lineas") - F.col("total_amount"))
    return (rec.groupBy(month_start("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders_checked"),
                 F.sum(F.when(F.col("validacion") == "OK", 1).otherwise(0)).cast("bigint").alias("ok_orders"),
                 F.sum(F.when(F.col("validacion") == "DISCREPANCIA", 1).otherwise(0)).cast("bigint")
                  .alias("discrepancies"),
                 F.sum(gap).cast("decimal(32,2)").alias("total_gap")))


def orders_without_lines(shop: Shop) -> DataFrame:
    """Orders no line refers to."""
    lines = shop.items_all.select("order_id")
    return shop.orders.join(lines, "order_id", "left_anti") \
                      .select("order_id", "created_at", "total_amount", "user_id")


def basket_size_distribution(shop: Shop) -> DataFrame:
    """How many orders have each number of distinct lines (0 included)."""
    per_order = shop.items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    sizes = shop.orders.select("order_id").join(per_order, "order_id", "left") \
                       .select(F.coalesce("_lines", F.lit(0)).cast("int").alias("lines_per_order"))
    return sizes.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("orders"))


def order_hourly_pattern(shop: Shop) -> DataFrame:
    """Orders and totals by ISO weekday (1 = Monday) and hour of day."""
    timed = shop.orders.where(F.col("created_at").isNotNull())
    return (timed.groupBy((F.weekday("created_at") + 1).cast("int").alias("weekday"),
                          F.hour("created_at").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(20,2)").alias("monto_usd")))


def late_landed_orders(shop: Shop, max_delay: timedelta = timedelta(hours=24)) -> DataFrame:
    """Orders whose row reached the export more than ``max_delay`` after the order time."""
    raw = shop.raw.orders.select("id", "order_date", "landed_at").distinct()
    timed = raw.select(F.col("id").alias("order_id"),
                       parse_iso_timestamp("order_date", "orders.order_date").alias("order_time"),
                       F.col("landed_at").cast("timestamp_ntz").alias("landed_at"))
    delay_s = F.expr("timestampdiff(SECOND, order_time, landed_at)")
    limit = F.col("order_time") + F.expr(f"INTERVAL {int(max_delay.total_seconds())} SECONDS")
    return (timed.where(F.col("order_time").isNotNull() & (F.col("landed_at") > limit))
            .select("order_id", "order_time", "landed_at", delay_s.cast("bigint").alias("delay_seconds")))


def order_shipping_weight(shop: Shop) -> DataFrame:
    """Per order with lines: shipped weight from product weights, and lines without one.

    A product can be on a large share of all lines, so its lines are dealt out over
    ``PRODUCT_PARTS`` parts, each with a copy of the product's weight. Spark takes the
    copies for as small as the weights themselves, so it is told not to send them to every task.
    """
    weights = shop.latest_details.select("product_id", "weight", F.explode(
        F.sequence(F.lit(0), F.lit(PRODUCT_PARTS - 1))).alias("_part"))
    lines = (shop.items.select("order_id", "product_id", "quantity")
             .withColumn("_part", F.pmod(F.hash("order_id"), F.lit(PRODUCT_PARTS)))
             .join(weights.hint("merge"), ["product_id", "_part"], "left"))
    known = F.col("quantity").isNotNull() & F.col("weight").isNotNull()
    per_order = lines.groupBy("order_id").agg(
        F.sum(F.when(known, F.col("quantity").cast("bigint") * F.col("weight").cast("bigint")))
         .alias("total_weight"),
        F.sum(F.when(known, 0).otherwise(1)).cast("bigint").alias("lines_without_weight"))
    return per_order.join(shop.orders.select("order_id"), "order_id", "left_semi")


def late_landing_rate_by_month(shop: Shop, max_delay: timedelta = timedelta(hours=24)) -> DataFrame:
    """Per order month: distinct timed orders, how many reached the export later
    than ``max_delay``, that share, and the longest delay in seconds."""
    raw = shop.raw.orders.select("id", "order_date", "landed_at").distinct()
    timed = raw.select(parse_iso_timestamp("order_date", "orders.order_date").alias("order_time"),
                       F.col("landed_at").cast("timestamp_ntz").alias("landed_at")) \
               .where(F.col("order_time").isNotNull())
    delay = F.expr("timestampdiff(SECOND, order_time, landed_at)")
    late = F.col("landed_at") > F.col("order_time") + F.expr(f"INTERVAL {int(max_delay.total_seconds())} SECONDS")
    out = timed.groupBy(month_start("order_time").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_orders"),
        F.max(delay).cast("bigint").alias("max_delay_seconds"))
    return out.withColumn("late_share", F.col("late_orders") / F.col("orders"))


PERCENTILES = (0.5, 0.9, 0.99)


def average_order_value_by_year(shop: Shop) -> DataFrame:
    """Orders and mean order total (six decimals) per calendar year; NULL year is one group."""
    return shop.orders.groupBy(year_of("created_at").alias("anio")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("total_amount").cast("decimal(14,6)").alias("avg_total"))


def order_value_percentiles(shop: Shop, ps: tuple[float, ...] = PERCENTILES) -> DataFrame:
    """Exact nearest-rank percentiles of order totals: the value at position ceil(p * n).

    Totals are collapsed to one row per distinct value with its count, then a
    distributed running count finds the value whose range of positions holds
    ceil(p * n); no single task ever sees all orders.
    """
    totals = shop.orders.where(F.col("total_amount").isNotNull())
    hist = totals.groupBy("total_amount").agg(F.count(F.lit(1)).alias("_n"))
    cum = running_total(hist, [F.col("total_amount").asc()], "_n", "_cum")
    n = hist.select(F.sum("_n")).scalar()
    parts = []
    for p in ps:
        k = F.ceil(F.lit(Decimal(str(p))) * n)
        parts.append(cum.where((F.col("_cum") - F.col("_n") < k) & (F.col("_cum") >= k))
                     .select(F.lit(float(p)).alias("p"), F.col("total_amount").alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
REVENUE_BY_COUNTRY_YEAR_SQL = _P + """
SELECT c.name AS country, CAST(year(o.created_at) AS INTEGER) AS anio, CAST(count(*) AS BIGINT) AS pedidos,
       CAST(count(DISTINCT u.user_id) AS BIGINT) AS clientes, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS monto_usd
FROM p_orders o JOIN p_users u ON o.user_id = u.user_id
LEFT JOIN p_countries c ON u.country_code = c.country_code
GROUP BY 1, 2
"""

SALES_BY_SHIPPING_ZONE_SQL = _P + """
SELECT r.shipping_zone, CAST(count(*) AS BIGINT) AS pedidos,
       CAST(count(DISTINCT u.user_id) AS BIGINT) AS clientes, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS monto_usd
FROM p_orders o JOIN p_users u ON o.user_id = u.user_id
LEFT JOIN p_shipping_regions r ON u.country_code = r.country_code
GROUP BY 1
"""

ESTIMATED_DELIVERY_DATES_SQL = _P + """
SELECT o.order_id, o.created_at, r.estimated_days,
       o.created_at + r.estimated_days * INTERVAL 1 DAY AS estimated_delivery
FROM p_orders o LEFT JOIN p_users u ON o.user_id = u.user_id
LEFT JOIN p_shipping_regions r ON u.country_code = r.country_code
"""

_RECONCILE_SQL = """
, rec AS (
  SELECT o.order_id, o.created_at, o.total_amount, sum(i.quantity * i.unit_price) AS suma_lineas
  FROM p_orders o JOIN p_items i ON o.order_id = i.order_id
  GROUP BY o.order_id, o.created_at, o.total_amount
)
"""

RECONCILIATION_SUMMARY_BY_MONTH_SQL = _P + _RECONCILE_SQL + """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, CAST(count(*) AS BIGINT) AS orders_checked,
       CAST(count(*) FILTER (WHERE abs(suma_lineas - total_amount) < 0.01) AS BIGINT) AS ok_orders,
       CAST(count(*) FILTER (WHERE NOT coalesce(abs(suma_lineas - total_amount) < 0.01, false)) AS BIGINT)
         AS discrepancies,
       CAST(sum(abs(suma_lineas - total_amount)) AS DECIMAL(32,2)) AS total_gap
FROM rec GROUP BY 1
"""

ORDERS_WITHOUT_LINES_SQL = _P + """
SELECT order_id, created_at, total_amount, user_id FROM p_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_order_items i WHERE i.order_id = o.order_id)
"""

BASKET_SIZE_DISTRIBUTION_SQL = _P + """
, n AS (SELECT order_id, count(*) AS k FROM p_items GROUP BY 1)
SELECT CAST(coalesce(n.k, 0) AS INTEGER) AS lines_per_order, CAST(count(*) AS BIGINT) AS orders
FROM p_orders o LEFT JOIN n ON o.order_id = n.order_id GROUP BY 1
"""

ORDER_HOURLY_PATTERN_SQL = _P + """
SELECT CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS monto_usd
FROM p_orders WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

LATE_LANDED_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT id, order_date, landed_at FROM shop_orders),
t AS (SELECT id AS order_id, CAST(replace(order_date, 'T', ' ') AS TIMESTAMP) AS order_time,
             CAST(landed_at AS TIMESTAMP) AS landed_at FROM o)
SELECT order_id, order_time, landed_at,
       CAST(floor(epoch(landed_at - order_time)) AS BIGINT) AS delay_seconds
FROM t WHERE order_time IS NOT NULL AND landed_at > order_time + INTERVAL 24 HOURS
"""

ORDER_SHIPPING_WEIGHT_SQL = _P + """
SELECT i.order_id,
       CAST(sum(CASE WHEN i.quantity IS NOT NULL AND d.weight IS NOT NULL
                     THEN CAST(i.quantity AS BIGINT) * d.weight END) AS BIGINT) AS total_weight,
       CAST(count(*) FILTER (WHERE i.quantity IS NULL OR d.weight IS NULL) AS BIGINT) AS lines_without_weight
FROM p_items i LEFT JOIN p_latest_details d ON i.product_id = d.product_id
WHERE i.order_id IN (SELECT order_id FROM p_orders)
GROUP BY 1
"""

AVERAGE_ORDER_VALUE_BY_YEAR_SQL = _P + f"""
SELECT CAST(year(created_at) AS INTEGER) AS anio, CAST(count(*) AS BIGINT) AS orders,
       {_avg6('total_amount')} AS avg_total
FROM p_orders GROUP BY 1
"""

ORDER_VALUE_PERCENTILES_SQL = _P + """
, t AS (SELECT total_amount AS v FROM p_orders WHERE total_amount IS NOT NULL),
n AS (SELECT count(*) AS n FROM t),
r AS (SELECT v, row_number() OVER (ORDER BY v) AS rn FROM t),
ps AS (SELECT * FROM (VALUES (0.5), (0.9), (0.99)) AS ps(p))
SELECT CAST(ps.p AS DOUBLE) AS p, r.v AS value
FROM ps, n, r WHERE r.rn = CAST(ceil(ps.p * n.n) AS BIGINT)
"""

LATE_LANDING_RATE_BY_MONTH_SQL = """
WITH o AS (SELECT DISTINCT id, order_date, landed_at FROM shop_orders),
t AS (SELECT CAST(replace(order_date, 'T', ' ') AS TIMESTAMP) AS order_time, CAST(landed_at AS TIMESTAMP) AS landed_at
      FROM o WHERE order_date IS NOT NULL)
SELECT CAST(date_trunc('month', order_time) AS DATE) AS month, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE landed_at > order_time + INTERVAL 24 HOURS) AS BIGINT) AS late_orders,
       CAST(max(datediff('second', order_time, landed_at)) AS BIGINT) AS max_delay_seconds,
       count(*) FILTER (WHERE landed_at > order_time + INTERVAL 24 HOURS) / count(*) AS late_share
FROM t GROUP BY 1
"""
