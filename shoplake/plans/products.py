"""Product reports: charged versus list prices, stock cover, ratings, the
Pareto set of top sellers and detail-row coverage.

Lines are aggregated per product (or per product and price) before they meet
the product table. One product can sit on a large share of all lines; the
partial aggregation collapses it to one row per task before any shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import line_revenue
from shoplake.operators.ranking import running_total
from shoplake.plans.model import Shop
from shoplake.plans.prepared_sql import PREPARED_TABLES_SQL as _P
from shoplake.plans.sales import units_per_product

AS_OF = datetime(2026, 1, 1)


def unit_price_vs_list_price(shop: Shop) -> DataFrame:
    """Per product: line count, price range and lines below, at and above list price."""
    per_price = (shop.items.where(F.col("unit_price").isNotNull() & F.col("product_id").isNotNull())
                 .groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("_n")))
    joined = per_price.join(shop.products.select("product_id", F.col("price").alias("list_price")), "product_id")

    def lines_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")

    return joined.groupBy("product_id", "list_price").agg(
        F.sum("_n").cast("bigint").alias("lines"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        lines_where(F.col("unit_price") < F.col("list_price")).alias("lines_below_list"),
        lines_where(F.col("unit_price") == F.col("list_price")).alias("lines_at_list"),
        lines_where(F.col("unit_price") > F.col("list_price")).alias("lines_above_list"))


def stock_coverage(shop: Shop, as_of: datetime = AS_OF, days: int = 90) -> DataFrame:
    """Units sold in the last ``days`` days against current stock, per product."""
    end = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    start = end - F.expr(f"INTERVAL {days} DAYS")
    recent = (shop.order_lines.where((F.col("created_at") >= start) & (F.col("created_at") < end))
              .groupBy("product_id").agg(F.sum("quantity").alias("_units")))
    stock = shop.latest_details.select("product_id", "stock")
    units = F.coalesce(F.col("_units"), F.lit(0)).cast("bigint")
    cover = F.when(F.col("stock").isNull() | (units == 0), F.lit(None).cast("double")) \
             .otherwise(F.col("stock").cast("double") * days / units)
    return (shop.products.select("product_id").join(stock, "product_id", "left")
            .join(recent, "product_id", "left")
            .select("product_id", "stock", units.alias("units_90d"), cover.alias("days_of_cover")))


def sales_by_rating(shop: Shop) -> DataFrame:
    """Lines, units and revenue per whole-number product rating (latest detail row)."""
    per_product = units_per_product(shop).join(shop.products.select("product_id"), "product_id")
    rated = per_product.join(shop.latest_details.select("product_id", "rating"), "product_id", "left")
    return rated.groupBy("rating").agg(F.sum("lines").cast("bigint").alias("lines"),
                                       F.sum("units").cast("bigint").alias("unidades"),
                                       F.sum("revenue").cast("decimal(31,2)").alias("revenue_usd"))


def product_revenue(shop: Shop) -> DataFrame:
    """Line revenue per existing product (lines aggregated before the join)."""
    return (shop.items.where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.sum(line_revenue()).cast("decimal(31,2)").alias("revenue_usd"))
            .join(shop.products.select("product_id"), "product_id"))


def pareto_products(shop: Shop, share: float = 0.8) -> DataFrame:
    """Top products by revenue, kept until their cumulative share first reaches ``share``."""
    rev = product_revenue(shop).where(F.col("revenue_usd") > 0)
    total = rev.select(F.sum("revenue_usd")).scalar().cast("double")
    order = [F.col("revenue_usd").desc(), F.col("product_id").asc()]
    cum = running_total(rev, order, "revenue_usd", "_running")
    before = (F.col("_running") - F.col("revenue_usd")).cast("double") / total
    return (cum.where(before < F.lit(share))
            .select("product_id", "revenue_usd", (F.col("_running").cast("double") / total).alias("cumulative_share")))


def product_details_coverage(shop: Shop) -> DataFrame:
    """Products with no or several detail rows, and detail rows naming no product."""
    details = shop.raw.product_details.groupBy("product_id").agg(F.count(F.lit(1)).alias("detail_rows"))
    catalog = shop.raw.products.select(F.col("id").alias("product_id"), F.lit(True).alias("in_catalog"))
    both = details.join(catalog, "product_id", "full")
    return (both.select("product_id", F.coalesce("detail_rows", F.lit(0)).cast("bigint").alias("detail_rows"),
                        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"))
            .where((F.col("detail_rows") != 1) | ~F.col("in_catalog")))


def discount_depth_by_category(shop: Shop) -> DataFrame:
    """Per category name: line value charged, the same units at list price, and
    the share given away as discount (1 - charged / at list).

    Only lines with quantity, unit price and a list price count. Lines are summed
    per product first (the list price is fixed per product), so a hot product is
    one pre-combined row before the join.
    """
    priced = (shop.items.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
                               & F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.sum("quantity").alias("_units"), F.sum(line_revenue()).alias("_charged")))
    listed = priced.join(shop.products.where(F.col("price").isNotNull()).select("product_id", "price"), "product_id")
    per_cat = (listed.join(shop.product_categories, "product_id")
               .groupBy("categoria")
               .agg(F.sum("_charged").cast("decimal(31,2)").alias("charged_usd"),
                    F.sum(F.col("_units") * F.col("price")).cast("decimal(31,2)").alias("list_value_usd")))
    share = F.when(F.col("list_value_usd") == 0, None) \
             .otherwise(1 - F.col("charged_usd").cast("double") / F.col("list_value_usd").cast("double"))
    return per_cat.withColumn("discount_share", share)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
UNIT_PRICE_VS_LIST_PRICE_SQL = _P + """
SELECT p.product_id, p.price AS list_price, CAST(count(*) AS BIGINT) AS lines,
       min(i.unit_price) AS min_unit_price, max(i.unit_price) AS max_unit_price,
       CAST(count(*) FILTER (WHERE i.unit_price < p.price) AS BIGINT) AS lines_below_list,
       CAST(count(*) FILTER (WHERE i.unit_price = p.price) AS BIGINT) AS lines_at_list,
       CAST(count(*) FILTER (WHERE i.unit_price > p.price) AS BIGINT) AS lines_above_list
FROM p_items i JOIN p_products p ON i.product_id = p.product_id
WHERE i.unit_price IS NOT NULL
GROUP BY 1, 2
"""

STOCK_COVERAGE_SQL = _P + """
, recent AS (
  SELECT i.product_id, sum(i.quantity) AS units
  FROM p_items i JOIN p_orders o ON i.order_id = o.order_id
  WHERE o.created_at >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 90 DAYS
    AND o.created_at < TIMESTAMP '2026-01-01 00:00:00'
  GROUP BY 1
)
SELECT p.product_id, d.stock, CAST(coalesce(r.units, 0) AS BIGINT) AS units_90d,
       CASE WHEN d.stock IS NULL OR coalesce(r.units, 0) = 0 THEN NULL
            ELSE CAST(d.stock AS DOUBLE) * 90 / r.units END AS days_of_cover
FROM p_products p LEFT JOIN p_latest_details d ON p.product_id = d.product_id
LEFT JOIN recent r ON p.product_id = r.product_id
"""

SALES_BY_RATING_SQL = _P + """
SELECT d.rating, CAST(count(*) AS BIGINT) AS lines, CAST(sum(i.quantity) AS BIGINT) AS unidades,
       CAST(sum(i.quantity * i.unit_price) AS DECIMAL(31,2)) AS revenue_usd
FROM p_items i JOIN p_products p ON i.product_id = p.product_id
LEFT JOIN p_latest_details d ON p.product_id = d.product_id
GROUP BY 1
"""

PARETO_PRODUCTS_SQL = _P + """
, rev AS (
  SELECT p.product_id, CAST(sum(i.quantity * i.unit_price) AS DECIMAL(31,2)) AS revenue_usd
  FROM p_items i JOIN p_products p ON i.product_id = p.product_id
  GROUP BY 1 HAVING sum(i.quantity * i.unit_price) > 0
), cum AS (
  SELECT product_id, revenue_usd,
         sum(revenue_usd) OVER (ORDER BY revenue_usd DESC, product_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         sum(revenue_usd) OVER () AS total
  FROM rev
)
SELECT product_id, revenue_usd, CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share
FROM cum WHERE CAST(running - revenue_usd AS DOUBLE) / CAST(total AS DOUBLE) < 0.8
"""

PRODUCT_DETAILS_COVERAGE_SQL = """
WITH d AS (SELECT product_id, count(*) AS n FROM shop_product_details GROUP BY 1),
a AS (SELECT coalesce(d.product_id, p.id) AS product_id, CAST(coalesce(d.n, 0) AS BIGINT) AS detail_rows,
             p.id IS NOT NULL AS in_catalog
      FROM d FULL OUTER JOIN shop_products p ON d.product_id = p.id)
SELECT * FROM a WHERE detail_rows <> 1 OR NOT in_catalog
"""

DISCOUNT_DEPTH_BY_CATEGORY_SQL = _P + """
SELECT pc.categoria, CAST(sum(i.quantity * i.unit_price) AS DECIMAL(31,2)) AS charged_usd,
       CAST(sum(i.quantity * p.price) AS DECIMAL(31,2)) AS list_value_usd,
       CASE WHEN sum(i.quantity * p.price) = 0 THEN NULL
            ELSE 1 - CAST(sum(i.quantity * i.unit_price) AS DOUBLE) / CAST(sum(i.quantity * p.price) AS DOUBLE) END
         AS discount_share
FROM p_items i JOIN p_products p ON i.product_id = p.product_id
JOIN p_product_categories pc ON i.product_id = pc.product_id
WHERE i.quantity IS NOT NULL AND i.unit_price IS NOT NULL AND p.price IS NOT NULL
GROUP BY 1
"""
