"""The bought-together graph: frequent product pairs, connected components and
PageRank.

Two products are linked when one order holds both. Materialising every pair
inside every order is quadratic in the order size, so none of these jobs does:

* Components work on the order-product incidence table (one row per distinct
  order and product), which is linear in the data.
* PageRank pairs the products of small orders only; in large ones, sums over
  neighbours become sums over a product's orders of per-order totals. Its rounds
  leave these links where they are and move arrays of ranks.
* Top-k pairs use an exact a-priori bound. Supports among a fixed candidate set
  of the most-bought products give a lower bound t for the k-th best support;
  a pair can only reach t if both products are in at least t orders, so pairs
  are counted only among those products.

Iterative jobs cut their lineage every round with a reliable checkpoint in the
session's checkpoint folder, so a lost executor recomputes one round, not all.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.components import connected_components
from shoplake.operators.group_links import GroupLinks
from shoplake.operators.lineage import checkpoint
from shoplake.operators.numbering import number_by_order
from shoplake.plans.model import Shop


def incidence(shop: Shop) -> DataFrame:
    """Distinct (order_id, product_id) with a non-NULL product; orders need not exist."""
    return (shop.raw.order_items.where(F.col("product_id").isNotNull())
            .select("order_id", "product_id").distinct())


def _pair_supports(inc: DataFrame) -> DataFrame:
    """Orders per product pair (a < b) among the products present in ``inc``."""
    a = inc.select("order_id", F.col("product_id").alias("product_a"))
    b = inc.select("order_id", F.col("product_id").alias("product_b"))
    return (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))


def frequently_bought_together(shop: Shop, k: int = 100) -> DataFrame:
    """The k product pairs held together by the most orders (ties by ids)."""
    inc = checkpoint(incidence(shop))
    support = checkpoint(inc.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders")))
    # Enough products for 2k pairs: their k-th best pair bounds what others must reach.
    t = math.ceil(2 * math.sqrt(k)) + 1
    top = F.broadcast(support.orderBy(F.col("_orders").desc(), "product_id").limit(t).select("product_id"))
    ranked = _pair_supports(inc.join(top, "product_id")).orderBy(F.col("orders_together").desc()).limit(k).collect()
    threshold = ranked[-1]["orders_together"] if len(ranked) >= k else 1
    frequent = support.where(F.col("_orders") >= threshold).select("product_id")
    pairs = _pair_supports(inc.join(frequent, "product_id", "left_semi"))
    return (pairs.where(F.col("orders_together") >= threshold)
            .orderBy(F.col("orders_together").desc(), "product_a", "product_b")
            .limit(k))


def copurchase_components(shop: Shop) -> DataFrame:
    """Component of every product: the smallest product id connected to it.

    The products of an order are connected through its smallest one, so the graph has
    one edge per distinct (product, smallest product of an order).
    """
    inc = incidence(shop)
    smallest = F.min("product_id").over(Window.partitionBy("order_id"))
    edges = inc.select("product_id", smallest.alias("first")).distinct()
    return connected_components(edges, "product_id", "first").toDF("product_id", "component_id")


def copurchase_product_rank(shop: Shop, damping: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
    """PageRank on the weighted bought-together graph (ranks sum to 1).

    For product v with rank r(v) and out-weight W(v) = sum over its orders of
    (distinct products in the order - 1), rank flowing into v is the sum of r(u)/W(u) over
    the other products u of each of its orders. Products with W = 0 spread their rank evenly.

    The rounds count in ranks of a product with W = 0, which is 1 for them. Other ranks start
    uniform, which already gives every connected component its final share of the total
    (proportional to its size), so only the spread inside components has to converge. Each
    round shrinks the distance to the result by ``damping``; rounds stop when no rank moves by
    more than ``tolerance`` relative, and the remaining error is then at most
    tolerance * damping / (1 - damping), below 1e-7 by default.
    """
    sold = shop.raw.order_items.where("product_id is not null").select("order_id", "product_id")
    products = checkpoint(number_by_order(sold.select("product_id").distinct(), [F.col("product_id")], "number"))
    orders = checkpoint(sold.join(products, "product_id").groupBy(F.col("order_id").alias("group"))
                        .agg(F.collect_set(F.col("number") - 1).alias("members")).where("size(members) > 1"))
    links = GroupLinks.of(orders, products.count())
    is_node = links.is_node()

    def array(table: pa.Table, column: str) -> np.ndarray:
        return sum(x.values.to_numpy() for x in table.column(column))

    def state(block: int, ranks: np.ndarray, weights: np.ndarray, own: np.ndarray, change: float) -> pa.Table:
        passed_on = np.divide(ranks, weights, out=np.zeros(len(ranks)), where=weights > 0)
        return pa.table({"block": [block], "ranks": [ranks], "weights": [weights], "own": [own], "values": [passed_on], "change": [change]})

    def start(sums: pa.Table, own: pa.Table) -> pa.Table:
        block, own = sums.column("block")[0].as_py(), array(own, "values")
        weights = np.where(is_node(block), array(sums, "values") - own, 0.0)
        return state(block, np.where(weights > 0, 1 / (1 - damping), 1.0), weights, own, 1.0)

    def move(before: pa.Table, sums: pa.Table) -> pa.Table:
        old, weights, own, x = (array(before, c) for c in ("ranks", "weights", "own", "values"))
        ranks = np.where(weights > 0, 1 + damping * (array(sums, "values") - own * x), 1.0)
        return state(before.column("block")[0].as_py(), ranks, weights, own, float(np.max(np.abs(ranks - old) / ranks, initial=0)))

    schema = "block long, ranks array<double>, weights array<double>, own array<double>, values array<double>, change double"
    ranks = checkpoint(links.sums(links.constant(1.0, 0.0)).groupBy("block").cogroup(links.own().groupBy("block")).applyInArrow(start, schema))
    while (ranks.agg(F.max("change")).first()[0] or 0.0) >= tolerance:
        ranks = checkpoint(ranks.groupBy("block").cogroup(links.sums(ranks).groupBy("block")).applyInArrow(move, schema))
    links.cells.unpersist()
    placed = ranks.select("block", F.posexplode("ranks").alias("place", "rank"))
    found = checkpoint(placed.select((F.col("place") * links.blocks + F.col("block") + 1).alias("number"), "rank").join(products, "number"))
    total = found.agg(F.sum("rank")).first()[0]
    return found.select("product_id", (F.col("rank") / F.lit(total)).alias("rank"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): plain pair enumeration and a recursive closure, fine
# for checking at small scale.
FREQUENTLY_BOUGHT_TOGETHER_SQL = """
WITH inc AS (SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(count(*) AS BIGINT) AS orders_together
FROM inc a JOIN inc b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
ORDER BY orders_together DESC, product_a, product_b
LIMIT 100
"""

COPURCHASE_COMPONENTS_SQL = """
WITH RECURSIVE inc AS (
  SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE product_id IS NOT NULL
), hub AS (
  SELECT order_id, min(product_id) AS m FROM inc GROUP BY 1
), edges AS (
  SELECT i.product_id AS a, h.m AS b FROM inc i JOIN hub h ON i.order_id = h.order_id
  UNION SELECT h.m AS a, i.product_id AS b FROM inc i JOIN hub h ON i.order_id = h.order_id
), reach(src, dst) AS (
  SELECT DISTINCT product_id, product_id FROM inc
  UNION
  SELECT r.src, e.b FROM reach r JOIN edges e ON r.dst = e.a
)
SELECT src AS product_id, min(dst) AS component_id FROM reach GROUP BY src
"""
