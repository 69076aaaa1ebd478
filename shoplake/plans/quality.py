"""Data-quality reports over the raw exports: repeated rows and keys, and
references that name no parent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.plans.model import Shop


def _repeats(df: DataFrame, table: str) -> DataFrame:
    key = df.columns[0]
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return grouped.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct(key).alias("distinct_keys"),
    ).select(F.lit(table).alias("table_name"), "rows", "distinct_rows", "distinct_keys",
             (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))


def duplicate_rows_report(shop: Shop) -> DataFrame:
    """Rows, distinct rows, distinct first-column keys and repeats per growing export."""
    raw = shop.raw
    tables = {
        "shop_users": raw.users,
        "shop_products": raw.products,
        "shop_product_details": raw.product_details.drop("_file_path", "_row_index"),
        "shop_orders": raw.orders,
        "shop_order_items": raw.order_items,
    }
    return reduce(DataFrame.unionByName, [_repeats(df, name) for name, df in tables.items()])


def _orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
             child_name: str, parent_name: str) -> DataFrame:
    per_value = child.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_column).alias("_k")).distinct()
    flagged = per_value.join(keys, per_value["_v"] == keys["_k"], "left")
    orphan = F.col("_v").isNotNull() & F.col("_k").isNull()
    return flagged.agg(
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(orphan, 1)).alias("orphan_values"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
    ).select(F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"),
             "orphan_rows", "orphan_values", "null_rows")


def foreign_key_orphans(shop: Shop) -> DataFrame:
    """Per relation of the raw exports: orphan rows, orphan values and NULL references."""
    r = shop.raw
    relations = [
        (r.users, "country_code", r.countries, "code", "shop_users.country_code", "shop_countries.code"),
        (r.shipping_regions, "country_code", r.countries, "code",
         "shop_shipping_regions.country_code", "shop_countries.code"),
        (r.orders, "user_id", r.users, "id", "shop_orders.user_id", "shop_users.id"),
        (r.order_items, "order_id", r.orders, "id", "shop_order_items.order_id", "shop_orders.id"),
        (r.order_items, "product_id", r.products, "id", "shop_order_items.product_id", "shop_products.id"),
        (r.product_details, "product_id", r.products, "id",
         "shop_product_details.product_id", "shop_products.id"),
        (r.products, "category_id", r.categories, "id", "shop_products.category_id", "shop_categories.id"),
    ]
    return reduce(DataFrame.unionByName, [_orphans(*rel) for rel in relations])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
def _repeats_sql(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, CAST((SELECT count(*) FROM {table}) AS BIGINT) AS rows, "
            f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS distinct_rows, "
            f"CAST((SELECT count(DISTINCT {key}) FROM {table}) AS BIGINT) AS distinct_keys, "
            f"CAST((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) "
            f"AS BIGINT) AS repeated_rows")


DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(_repeats_sql(t, k) for t, k in [
    ("shop_users", "id"), ("shop_products", "id"), ("shop_product_details", "product_id"),
    ("shop_orders", "id"), ("shop_order_items", "id")])


def _orphans_sql(child: str, column: str, parent: str, key: str) -> str:
    return (f"SELECT '{child}.{column}' AS child, '{parent}.{key}' AS parent, "
            f"CAST(count(*) FILTER (WHERE c.{column} IS NOT NULL AND p.k IS NULL) AS BIGINT) AS orphan_rows, "
            f"CAST(count(DISTINCT c.{column}) FILTER (WHERE c.{column} IS NOT NULL AND p.k IS NULL) AS BIGINT) "
            f"AS orphan_values, "
            f"CAST(count(*) FILTER (WHERE c.{column} IS NULL) AS BIGINT) AS null_rows "
            f"FROM {child} c LEFT JOIN (SELECT DISTINCT {key} AS k FROM {parent}) p ON c.{column} = p.k")


FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL\n".join(_orphans_sql(*rel) for rel in [
    ("shop_users", "country_code", "shop_countries", "code"),
    ("shop_shipping_regions", "country_code", "shop_countries", "code"),
    ("shop_orders", "user_id", "shop_users", "id"),
    ("shop_order_items", "order_id", "shop_orders", "id"),
    ("shop_order_items", "product_id", "shop_products", "id"),
    ("shop_product_details", "product_id", "shop_products", "id"),
    ("shop_products", "category_id", "shop_categories", "id")])
