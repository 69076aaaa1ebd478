"""Category revenue over time and place: by month, running totals, growth
against the previous year, each category's share, its best products, and its
revenue by customer country.

All of these start from lines joined to their product's category name. Lines
are aggregated per product (or per category and period) before any per-group
ranking, so the windows below run over tables with one row per category and
period or per product, never over raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import month_start
from shoplake.plans.model import Shop
from shoplake.plans.prepared_sql import PREPARED_TABLES_SQL as _P
from shoplake.plans.sales import revenue_by_category_year, units_per_product


def revenue_by_category_month(shop: Shop) -> DataFrame:
    """Distinct orders, units and line revenue per category name and order month."""
    return (shop.categorized_order_lines
            .withColumn("month", month_start("created_at"))
            .groupBy("categoria", "month")
            .agg(F.countDistinct("order_id").alias("pedidos"),
                 F.sum("quantity").cast("bigint").alias("unidades"),
                 F.sum("revenue").alias("revenue_usd")))


def _yearly(shop: Shop) -> DataFrame:
    return revenue_by_category_year(shop).where(F.col("anio").isNotNull()) \
        .select("categoria", "anio", "revenue_usd")


def running_revenue_by_category(shop: Shop) -> DataFrame:
    """Yearly revenue per category with its running total since the first year."""
    upto = Window.partitionBy("categoria").orderBy("anio") \
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _yearly(shop).withColumn(
        "cumulative_revenue_usd", F.sum("revenue_usd").over(upto).cast("decimal(38,2)"))


def category_growth_year_over_year(shop: Shop) -> DataFrame:
    """Revenue against the same category's revenue in the previous calendar year."""
    cur = _yearly(shop)
    prev = cur.select(F.col("categoria").alias("_cat"), (F.col("anio") + 1).alias("_anio"),
                      F.col("revenue_usd").alias("previous_revenue_usd"))
    joined = cur.join(prev, cur["categoria"].eqNullSafe(prev["_cat"]) & (cur["anio"] == prev["_anio"]), "left")
    prev_d = F.col("previous_revenue_usd").cast("double")
    growth = F.when(prev_d.isNull() | (prev_d == 0), F.lit(None).cast("double")) \
              .otherwise((F.col("revenue_usd").cast("double") - prev_d) / prev_d)
    return joined.select("categoria", "anio", "revenue_usd", "previous_revenue_usd", growth.alias("growth"))


def category_revenue(shop: Shop) -> DataFrame:
    """Line revenue per category name; the order need not exist."""
    per_product = units_per_product(shop).select("product_id", "revenue")
    return (per_product.join(shop.product_categories, "product_id")
            .groupBy("categoria").agg(F.sum("revenue").cast("decimal(31,2)").alias("revenue_usd")))


def category_revenue_share(shop: Shop) -> DataFrame:
    """Each category's share of all categorized line revenue (shares add up to 1)."""
    rev = category_revenue(shop)
    # One row per category name: a tiny table, so a global window is cheap here.
    total = F.sum(F.col("revenue_usd").cast("double")).over(Window.partitionBy())
    return rev.select("categoria", "revenue_usd",
                      F.when(total == 0, None).otherwise(F.col("revenue_usd").cast("double") / total)
                      .alias("share"))


def top_products_per_category(shop: Shop, k: int = 3) -> DataFrame:
    """The k highest-revenue products within each category name."""
    per_product = units_per_product(shop).select(
        "product_id", F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(31,2)").alias("revenue_usd"))
    named = (per_product.join(shop.product_categories, "product_id")
             .join(shop.products.select("product_id", "name"), "product_id"))
    # row_number() <= k lets Spark keep only k rows per category on each task
    # before the shuffle (a partial top-k), so a large category stays cheap.
    best = Window.partitionBy("categoria").orderBy(F.col("revenue_usd").desc(), F.col("product_id").asc())
    return (named.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("categoria", F.col("rank").cast("int").alias("rank"), "product_id", "name", "revenue_usd"))


def category_country_revenue(shop: Shop) -> DataFrame:
    """Orders and line revenue per category name and customer country.

    Lines are summed per order and category next to their order (shared
    partitioning), then per customer and category, before meeting the user
    table, so one large account is a handful of rows by the time it is joined.
    """
    per_order = (shop.categorized_order_lines.where(F.col("user_id").isNotNull())
                 .groupBy("user_id", "categoria", "order_id").agg(F.sum("revenue").alias("_rev")))
    per_user = per_order.groupBy("user_id", "categoria").agg(F.count(F.lit(1)).alias("_orders"),
                                                            F.sum("_rev").alias("_rev"))
    countries = shop.countries.select("country_code", F.col("name").alias("country"))
    return (per_user.join(shop.users.select("user_id", "country_code"), "user_id")
            .join(countries, "country_code", "left")
            .groupBy("categoria", "country")
            .agg(F.sum("_orders").cast("bigint").alias("pedidos"),
                 F.sum("_rev").cast("decimal(31,2)").alias("revenue_usd")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
REVENUE_BY_CATEGORY_MONTH_SQL = _P + """
SELECT categoria, CAST(date_trunc('month', created_at) AS DATE) AS month,
       CAST(count(DISTINCT order_id) AS BIGINT) AS pedidos, CAST(sum(quantity) AS BIGINT) AS unidades,
       CAST(sum(revenue) AS DECIMAL(31,2)) AS revenue_usd
FROM p_categorized_order_lines GROUP BY 1, 2
"""

_YEARLY_SQL = """
, yearly AS (
  SELECT categoria, anio, CAST(sum(revenue) AS DECIMAL(31,2)) AS revenue_usd
  FROM p_categorized_order_lines WHERE anio IS NOT NULL GROUP BY 1, 2
)
"""

RUNNING_REVENUE_BY_CATEGORY_SQL = _P + _YEARLY_SQL + """
SELECT categoria, anio, revenue_usd,
       CAST(sum(revenue_usd) OVER (PARTITION BY categoria ORDER BY anio
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
         AS cumulative_revenue_usd
FROM yearly
"""

CATEGORY_GROWTH_YEAR_OVER_YEAR_SQL = _P + _YEARLY_SQL + """
SELECT c.categoria, c.anio, c.revenue_usd, p.revenue_usd AS previous_revenue_usd,
       CASE WHEN p.revenue_usd IS NULL OR p.revenue_usd = 0 THEN NULL
            ELSE (CAST(c.revenue_usd AS DOUBLE) - CAST(p.revenue_usd AS DOUBLE)) / CAST(p.revenue_usd AS DOUBLE)
       END AS growth
FROM yearly c LEFT JOIN yearly p
  ON c.categoria IS NOT DISTINCT FROM p.categoria AND p.anio = c.anio - 1
"""

_CATEGORY_REVENUE_SQL = """
, rev AS (
  SELECT pc.categoria, CAST(sum(i.quantity * i.unit_price) AS DECIMAL(31,2)) AS revenue_usd
  FROM p_items i JOIN p_product_categories pc ON i.product_id = pc.product_id
  GROUP BY pc.categoria
)
"""

CATEGORY_REVENUE_SHARE_SQL = _P + _CATEGORY_REVENUE_SQL + """
SELECT categoria, revenue_usd,
       CAST(revenue_usd AS DOUBLE) / sum(CAST(revenue_usd AS DOUBLE)) OVER () AS share
FROM rev
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = _P + """
, per_product AS (
  SELECT pc.categoria, i.product_id, CAST(coalesce(sum(i.quantity * i.unit_price), 0) AS DECIMAL(31,2)) AS revenue_usd
  FROM p_items i JOIN p_product_categories pc ON i.product_id = pc.product_id
  GROUP BY 1, 2
)
SELECT categoria, CAST(rk AS INTEGER) AS rank, product_id, name, revenue_usd FROM (
  SELECT r.*, p.name,
         row_number() OVER (PARTITION BY r.categoria ORDER BY r.revenue_usd DESC, r.product_id) AS rk
  FROM per_product r JOIN p_products p ON r.product_id = p.product_id)
WHERE rk <= 3
"""

CATEGORY_COUNTRY_REVENUE_SQL = _P + """
SELECT l.categoria, c.name AS country, CAST(count(DISTINCT l.order_id) AS BIGINT) AS pedidos,
       CAST(sum(l.revenue) AS DECIMAL(31,2)) AS revenue_usd
FROM p_categorized_order_lines l JOIN p_users u ON l.user_id = u.user_id
LEFT JOIN p_countries c ON u.country_code = c.country_code
GROUP BY 1, 2
"""
