"""The shop as DataFrames: raw exports, prepared tables and shared derivations.

``Shop`` builds every table lazily, once, and hands the same DataFrame to every
report, so a query that uses a table twice shares one scan and one exchange.

Repeats: the growing exports carry repeated rows, which are equal in their id.
They are removed by that id, so only the columns that a report uses are parsed
and shuffled. Orders and lines are partitioned on ``order_id`` for it, and the
join between the two reuses that shuffle. Its parts grow in number with the exports, not in size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.columns import line_revenue, year_of
from shoplake.operators.sizing import partition_by, parts_for
from shoplake.plans import prepare as P
from shoplake.sources.csv_export import read_csv
from shoplake.sources.exports import export_path, read_export, read_with_position
from shoplake.sources.payloads import read_landed_payloads


@dataclass
class RawExports:
    """The nine raw exports. File-ordered ones carry their file positions."""
    countries: DataFrame
    categories: DataFrame
    payloads: DataFrame
    shipping_regions: DataFrame
    users: DataFrame
    products: DataFrame
    product_details: DataFrame
    orders: DataFrame
    order_items: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, export_dir: str) -> "RawExports":
        def pos(name: str) -> DataFrame:
            return read_with_position(spark, export_path(export_dir, name))

        def plain(name: str) -> DataFrame:
            return read_export(spark, export_dir, name)

        return cls(
            countries=pos("shop_countries"),
            categories=plain("shop_categories"),
            payloads=plain("category_payload"),
            shipping_regions=pos("shop_shipping_regions"),
            users=plain("shop_users"),
            products=plain("shop_products"),
            product_details=pos("shop_product_details"),
            orders=plain("shop_orders"),
            order_items=plain("shop_order_items"),
        )

    @classmethod
    def read_files(cls, spark: SparkSession, folder: str) -> "RawExports":
        """A folder with a subfolder of comma-separated files per export and one of
        landed JSON responses (``category_payload``), as :meth:`read` names them.

        Values are text until the typing steps; generated keys follow file order.
        """
        def table(name: str, columns: str, positions: bool = False) -> DataFrame:
            return read_csv(spark, f"{folder.rstrip('/')}/{name}", columns.split(), positions)

        return cls(
            countries=table("shop_countries", "code name region population", True),
            categories=table("shop_categories", "id slug name"),
            payloads=read_landed_payloads(spark, f"{folder.rstrip('/')}/category_payload"),
            shipping_regions=table("shop_shipping_regions", "country_code region shipping_zone estimated_days", True),
            users=table("shop_users", "id name email created_at country_code"),
            products=table("shop_products", "id name price category_id"),
            product_details=table("shop_product_details", "product_id stock rating weight", True),
            orders=table("shop_orders", "id order_date total_amount user_id"),
            order_items=table("shop_order_items", "id quantity unit_price order_id product_id"),
        )


class Shop:
    """Prepared shop tables and the derivations many reports share."""

    def __init__(self, raw: RawExports):
        self.raw = raw

    @classmethod
    def from_files(cls, spark: SparkSession, folder: str) -> "Shop":
        """A shop from comma-separated exports and landed JSON responses."""
        return cls(RawExports.read_files(spark, folder))

    @classmethod
    def from_exports(cls, spark: SparkSession, export_dir: str) -> "Shop":
        return cls(RawExports.read(spark, export_dir))

    # ---- lookups (fixed size) -------------------------------------------
    @cached_property
    def country_code_map(self) -> DataFrame:
        return P.country_code_map(self.raw.countries)

    @cached_property
    def category_names(self) -> DataFrame:
        return P.category_name_lookup(self.raw.payloads)

    @cached_property
    def countries(self) -> DataFrame:
        return P.prepare_countries(self.raw.countries)

    @cached_property
    def categories(self) -> DataFrame:
        return P.prepare_categories(self.raw.categories, self.category_names)

    @cached_property
    def shipping_regions(self) -> DataFrame:
        return P.prepare_shipping_regions(self.raw.shipping_regions, self.country_code_map)

    # ---- prepared tables, every row kept ----------------------------------
    @cached_property
    def users_all(self) -> DataFrame:
        return P.prepare_users(self.raw.users, self.country_code_map)

    @cached_property
    def products(self) -> DataFrame:
        return P.prepare_products(self.raw.products)

    @cached_property
    def product_details(self) -> DataFrame:
        return P.prepare_product_details(self.raw.product_details)

    @cached_property
    def orders_all(self) -> DataFrame:
        return P.prepare_orders(self.raw.orders)

    @cached_property
    def items_all(self) -> DataFrame:
        return P.prepare_order_items(self.raw.order_items)

    # ---- exact repeats counted once ---------------------------------------
    @cached_property
    def users(self) -> DataFrame:
        """Partitioned by all columns: a join on ``user_id`` then shuffles users for
        itself, which lets adaptive execution split a user with very many orders."""
        return self.users_all.dropDuplicates()

    @cached_property
    def order_parts(self) -> int | None:
        """Parts into which orders and lines are dealt by ``order_id``, the same for both."""
        return parts_for(self.raw.orders, self.raw.order_items)

    @cached_property
    def orders(self) -> DataFrame:
        return partition_by(self.orders_all, self.order_parts, "order_id").dropDuplicates(["order_id"])

    @cached_property
    def items(self) -> DataFrame:
        return partition_by(self.items_all, self.order_parts, "order_id").dropDuplicates(["order_id", "order_items_id"])

    # ---- shared derivations -----------------------------------------------
    @cached_property
    def latest_details(self) -> DataFrame:
        """Per product: its last detail row in file order, and how many it has."""
        d = self.product_details
        return d.groupBy("product_id").agg(
            F.max_by(F.struct("stock", "rating", "weight"), "product_details_id").alias("_last"),
            F.count(F.lit(1)).alias("detail_rows"),
        ).select("product_id", "_last.stock", "_last.rating", "_last.weight", "detail_rows")

    @cached_property
    def product_categories(self) -> DataFrame:
        """product_id -> categoria for products whose category exists.

        Adaptive execution broadcasts it when its measured size is small, and
        splits a hot product when it is not.
        """
        c = self.categories.select("category_id", F.col("name").alias("categoria"))
        return self.products.select("product_id", "category_id").join(c, "category_id").select("product_id", "categoria")

    @cached_property
    def categorized_lines(self) -> DataFrame:
        """Distinct lines whose product and category exist, with the category name."""
        return self.items.join(self.product_categories, "product_id")

    @cached_property
    def order_lines(self) -> DataFrame:
        """Distinct lines joined to their distinct order (co-partitioned on order_id)."""
        o = self.orders.select("order_id", "created_at", "user_id", "total_amount")
        return self.items.join(o, "order_id")

    @cached_property
    def categorized_order_lines(self) -> DataFrame:
        """Lines with an existing order, product and category."""
        return self.order_lines.join(self.product_categories, "product_id") \
                               .withColumn("anio", year_of("created_at")) \
                               .withColumn("revenue", line_revenue())
