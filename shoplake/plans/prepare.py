"""Typing of the raw exports into the eight stored tables.

Each function is a pure DataFrame -> DataFrame step. Lookups (country keys,
category names) are left joins, so no row is ever lost; surrogate keys follow
file order and are assigned before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake import schema as S
from shoplake.functions.columns import parse_iso_timestamp
from shoplake.operators.lookups import fill_from_lookup, is_blank, latest_mapping, remap_key
from shoplake.operators.numbering import number_in_file_order
from shoplake.operators.typing import cast_to_schema, project_columns
from shoplake.plans.prepared_sql import PREPARED_TABLES_SQL as _P
from shoplake.sources.payloads import latest_name_lookup


def number_countries(raw_countries: DataFrame) -> DataFrame:
    """Raw countries (with file positions) plus ``country_code`` = file position."""
    return number_in_file_order(raw_countries, "country_code")


def country_code_map(raw_countries: DataFrame) -> DataFrame:
    """Each distinct text code -> the key of its last row in file order."""
    return latest_mapping(number_countries(raw_countries), "code", "country_code") \
        .select("code", "country_code")


def prepare_countries(raw_countries: DataFrame) -> DataFrame:
    """Key = file position; keep name and population; drop code and region."""
    numbered = number_countries(raw_countries)
    return cast_to_schema(project_columns(numbered, {}, S.COUNTRIES.columns), S.COUNTRIES)


def category_name_lookup(payloads: DataFrame) -> DataFrame:
    """One name per slug from the landed payloads, the latest entry winning."""
    return latest_name_lookup(payloads, "slug", "name", "payload_id", "body")


def categories_with_outcome(raw_categories: DataFrame, lookup: DataFrame) -> DataFrame:
    """Filled categories plus the raw name and whether the slug had an entry."""
    base = raw_categories.select("id", "slug", "name", F.col("name").alias("name_before"))
    filled = fill_from_lookup(base, "name", "slug", lookup, "slug", "name", matched_flag="_has_entry")
    outcome = (F.when(~is_blank("name_before"), "kept")
                .when(F.col("_has_entry"), "filled")
                .otherwise("missing"))
    return filled.withColumn("outcome", outcome)


def prepare_categories(raw_categories: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fill NULL or empty names from the lookup by exact slug; keep other names."""
    filled = fill_from_lookup(raw_categories, "name", "slug", lookup, "slug", "name")
    return cast_to_schema(project_columns(filled, {"id": "category_id"}, S.CATEGORIES.columns), S.CATEGORIES)


def prepare_shipping_regions(raw_regions: DataFrame, code_map: DataFrame) -> DataFrame:
    """Number rows in file order first, then map text codes to country keys."""
    numbered = number_in_file_order(raw_regions, "shipping_regions_id")
    remapped = remap_key(numbered, "country_code", code_map, "code", "country_code")
    return cast_to_schema(project_columns(remapped, {}, S.SHIPPING_REGIONS.columns), S.SHIPPING_REGIONS)


def prepare_users(raw_users: DataFrame, code_map: DataFrame) -> DataFrame:
    """Parse sign-up times, map text country codes to keys, rename the id."""
    remapped = remap_key(raw_users, "country_code", code_map, "code", "country_code")
    typed = remapped.withColumn("created_at", parse_iso_timestamp("created_at", "users.created_at"))
    return cast_to_schema(project_columns(typed, {"id": "user_id"}, S.USERS.columns), S.USERS)


def prepare_products(raw_products: DataFrame) -> DataFrame:
    return cast_to_schema(project_columns(raw_products, {"id": "product_id"}, S.PRODUCTS.columns), S.PRODUCTS)


def prepare_product_details(raw_details: DataFrame) -> DataFrame:
    """Number rows in file order; rating and weight truncate to whole numbers."""
    numbered = number_in_file_order(raw_details, "product_details_id")
    return cast_to_schema(project_columns(numbered, {}, S.PRODUCT_DETAILS.columns), S.PRODUCT_DETAILS)


def prepare_orders(raw_orders: DataFrame) -> DataFrame:
    """Parse order_date into created_at and rename the key; landed_at is dropped."""
    typed = raw_orders.withColumn("created_at", parse_iso_timestamp("order_date", "orders.order_date"))
    return cast_to_schema(project_columns(typed, {"id": "order_id"}, S.ORDERS.columns), S.ORDERS)


def prepare_order_items(raw_items: DataFrame) -> DataFrame:
    return cast_to_schema(project_columns(raw_items, {"id": "order_items_id"}, S.ORDER_ITEMS.columns),
                          S.ORDER_ITEMS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
COUNTRY_CODE_MAP_SQL = _P + "SELECT code, CAST(country_code AS BIGINT) AS country_code FROM p_code_map"
CATEGORY_NAME_LOOKUP_SQL = _P + "SELECT slug, name FROM p_names"
PREPARE_COUNTRIES_SQL = _P + "SELECT CAST(country_code AS BIGINT) AS country_code, name, population FROM p_countries"
PREPARE_CATEGORIES_SQL = _P + "SELECT category_id, slug, name FROM p_categories"
PREPARE_SHIPPING_REGIONS_SQL = _P + """
SELECT CAST(shipping_regions_id AS BIGINT) AS shipping_regions_id, region, shipping_zone, estimated_days,
       CAST(country_code AS BIGINT) AS country_code
FROM p_shipping_regions
"""
PREPARE_USERS_SQL = _P + """
SELECT user_id, name, email, created_at, CAST(country_code AS BIGINT) AS country_code FROM p_users_all
"""
PREPARE_PRODUCTS_SQL = _P + "SELECT product_id, name, price, category_id FROM p_products"
PREPARE_PRODUCT_DETAILS_SQL = _P + """
SELECT CAST(product_details_id AS BIGINT) AS product_details_id, product_id, stock, rating, weight
FROM p_detail_rows
"""
PREPARE_ORDERS_SQL = _P + "SELECT order_id, created_at, total_amount, user_id FROM p_orders_all"
PREPARE_ORDER_ITEMS_SQL = """
SELECT id AS order_items_id, quantity, unit_price, order_id, product_id FROM shop_order_items
"""
FILL_CATEGORY_NAMES_REPORT_SQL = _P + """
SELECT category_id, name_before, name AS name_after,
       CASE WHEN NOT (name_before IS NULL OR name_before = '') THEN 'kept'
            WHEN has_entry THEN 'filled' ELSE 'missing' END AS outcome
FROM p_categories
"""


def fill_category_names_report(raw_categories: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per category: raw name, filled name and whether it was kept, filled or left blank."""
    rows = categories_with_outcome(raw_categories, lookup)
    return rows.select(F.col("id").alias("category_id"), "name_before",
                       F.col("name").alias("name_after"), "outcome")
