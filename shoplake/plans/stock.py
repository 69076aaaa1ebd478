"""Stock on hand shared out among open orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.ranking import running_total
from shoplake.plans.model import Shop
from shoplake.plans.prepared_sql import PREPARED_TABLES_SQL as _P
from shoplake.session import shared_root


def allocate_stock_to_open_orders(shop: Shop, deliveries: DataFrame) -> DataFrame:
    """Units that each line of an undelivered order gets, oldest orders first.

    The units wanted before a line are a running total over all lines in the order of their
    products, less that at the product's first line. So the lines of one very popular
    product are spread over many tasks.
    """
    shared_root(deliveries.sparkSession)
    delivered = deliveries.where("delivered_at is not null").select("order_id")
    open_orders = shop.orders.join(delivered, "order_id", "left_anti").select("order_id", "created_at")
    lines = (shop.items.where("product_id is not null and quantity > 0").join(open_orders, "order_id")
             .select("order_items_id", "order_id", "product_id", "quantity", "created_at", F.col("quantity").cast("bigint").alias("wanted")))
    order = [F.col("product_id"), F.col("created_at").asc_nulls_last(), F.col("order_id"), F.col("order_items_id")]
    running = running_total(lines, order, "wanted", "before", inclusive=False)
    first = running.groupBy("product_id").agg(F.min("before").alias("start"))
    stock = shop.latest_details.select("product_id", F.greatest(F.coalesce("stock", F.lit(0)), F.lit(0)).alias("stock"))
    left = F.coalesce("stock", F.lit(0)) - (F.col("before") - F.col("start"))
    return running.join(first, "product_id").join(stock, "product_id", "left").select(
        "order_items_id", "order_id", "product_id", "quantity", F.greatest(F.lit(0), F.least("quantity", left)).cast("int").alias("allocated"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
ALLOCATE_STOCK_TO_OPEN_ORDERS_SQL = _P + """
, l AS (SELECT i.order_items_id, i.order_id, i.product_id, i.quantity, greatest(coalesce(d.stock, 0), 0) AS stock,
               coalesce(sum(i.quantity) OVER (PARTITION BY i.product_id ORDER BY o.created_at NULLS LAST, o.order_id, i.order_items_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
        FROM p_items i JOIN p_orders o ON i.order_id = o.order_id LEFT JOIN p_latest_details d ON i.product_id = d.product_id
        WHERE i.product_id IS NOT NULL AND i.quantity > 0 AND NOT EXISTS (SELECT 1 FROM shop_deliveries x WHERE x.order_id = o.order_id AND x.delivered_at IS NOT NULL))
SELECT order_items_id, order_id, product_id, quantity, CAST(greatest(0, least(quantity, stock - before)) AS INTEGER) AS allocated FROM l
"""
