"""Runnable jobs: each takes a session and the folder holding the raw exports
(``<name>.parquet`` per export) and returns the result DataFrame.

These are the entry points a scheduler or notebook calls; the report logic
itself lives in :mod:`shoplake.plans` and works on any DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators.neighbours import nearest_neighbours
from shoplake.plans import (after_sales, approximate, categories, cube, customers, graphs, loading, modeling, orders, prepare,
                            products, quality, quarantine, retention, sales, stock, tables, visits)
from shoplake.plans.model import RawExports, Shop
from shoplake.session import new_work_dir
from shoplake.sources.exports import read_export

Job = Callable[[SparkSession, str], DataFrame]


def _job(report: Callable[..., DataFrame], *exports: str) -> Job:
    """``report`` on the shop of an export folder and on the raw ``exports`` named."""
    def job(spark: SparkSession, export_dir: str) -> DataFrame:
        return report(Shop.from_exports(spark, export_dir), *[read_export(spark, export_dir, e) for e in exports])

    job.__doc__ = report.__doc__
    return job


# ---- typing steps ----------------------------------------------------------
country_code_map = _job(lambda shop: shop.country_code_map)
category_name_lookup = _job(lambda shop: shop.category_names)
prepare_countries = _job(lambda shop: shop.countries)
prepare_categories = _job(lambda shop: shop.categories)
prepare_shipping_regions = _job(lambda shop: shop.shipping_regions)
prepare_users = _job(lambda shop: shop.users_all)
prepare_products = _job(lambda shop: shop.products)
prepare_product_details = _job(lambda shop: shop.product_details)
prepare_orders = _job(lambda shop: shop.orders_all)
prepare_order_items = _job(lambda shop: shop.items_all)


def fill_category_names_report(spark: SparkSession, export_dir: str) -> DataFrame:
    raw = RawExports.read(spark, export_dir)
    return prepare.fill_category_names_report(raw.categories, prepare.category_name_lookup(raw.payloads))


def validate_shop_load(spark: SparkSession, export_dir: str) -> DataFrame:
    """Every key violation of the prepared exports, against empty stored tables."""
    return loading.validate_shop_load(loading.prepared_tables(Shop.from_exports(spark, export_dir)))


# ---- sales -----------------------------------------------------------------
order_volume = _job(sales.order_volume)
most_expensive_products = _job(sales.most_expensive_products)
first_order_by_user = _job(sales.first_order_by_user)
average_order_value = _job(sales.average_order_value)
best_selling_products = _job(sales.best_selling_products)
users_without_orders = _job(sales.users_without_orders)
reconcile_orders = _job(sales.reconcile_orders)
sales_by_category = _job(sales.sales_by_category)
top_spenders = _job(sales.top_spenders)
revenue_by_category_year = _job(sales.revenue_by_category_year)

# ---- categories ------------------------------------------------------------
category_country_revenue = _job(categories.category_country_revenue)
late_landing_rate_by_month = _job(orders.late_landing_rate_by_month)
revenue_by_category_month = _job(categories.revenue_by_category_month)
running_revenue_by_category = _job(categories.running_revenue_by_category)
category_growth_year_over_year = _job(categories.category_growth_year_over_year)
category_revenue_share = _job(categories.category_revenue_share)
top_products_per_category = _job(categories.top_products_per_category)

# ---- customers -------------------------------------------------------------
repeat_purchase_rate_by_cohort = _job(customers.repeat_purchase_rate_by_cohort)
monthly_cohort_retention = _job(customers.monthly_cohort_retention)
customer_lifetime_value = _job(customers.customer_lifetime_value)
rfm_scores = _job(customers.rfm_scores)
days_to_first_order = _job(customers.days_to_first_order)
new_vs_returning_revenue = _job(customers.new_vs_returning_revenue)
inactive_users = _job(customers.inactive_users)
users_by_email_domain = _job(customers.users_by_email_domain)
user_signups_by_country_month = _job(customers.user_signups_by_country_month)
namesake_users = _job(customers.namesake_users)
duplicate_emails = _job(customers.duplicate_emails)
unresolved_country_codes = _job(customers.unresolved_country_codes)

time_to_second_order = _job(retention.time_to_second_order)
buyers_gained_and_lost = _job(retention.buyers_gained_and_lost)
next_purchase_sequences = _job(retention.next_purchase_sequences)


def _on_export(report: Callable[..., DataFrame], export: str) -> Job:
    """``report`` on one raw export alone."""
    def job(spark: SparkSession, export_dir: str) -> DataFrame:
        return report(read_export(spark, export_dir, export))

    job.__doc__ = report.__doc__
    return job


customer_visits = _on_export(visits.customer_visits, "events")
purchase_funnel = _on_export(visits.purchase_funnel, "events")

# ---- orders ----------------------------------------------------------------
sales_cube = _job(cube.sales_cube)
allocate_stock_to_open_orders = _job(stock.allocate_stock_to_open_orders, "shop_deliveries")
revenue_by_country_year = _job(orders.revenue_by_country_year)
sales_by_shipping_zone = _job(orders.sales_by_shipping_zone)
estimated_delivery_dates = _job(orders.estimated_delivery_dates)
reconciliation_summary_by_month = _job(orders.reconciliation_summary_by_month)
orders_without_lines = _job(orders.orders_without_lines)
basket_size_distribution = _job(orders.basket_size_distribution)
order_hourly_pattern = _job(orders.order_hourly_pattern)
late_landed_orders = _job(orders.late_landed_orders)
order_shipping_weight = _job(orders.order_shipping_weight)
average_order_value_by_year = _job(orders.average_order_value_by_year)
order_value_percentiles = _job(orders.order_value_percentiles)

# ---- products --------------------------------------------------------------
unit_price_vs_list_price = _job(products.unit_price_vs_list_price)
discount_depth_by_category = _job(products.discount_depth_by_category)
stock_coverage = _job(products.stock_coverage)
sales_by_rating = _job(products.sales_by_rating)
pareto_products = _job(products.pareto_products)
product_details_coverage = _job(products.product_details_coverage)

# ---- quality ---------------------------------------------------------------
duplicate_rows_report = _job(quality.duplicate_rows_report)
foreign_key_orphans = _job(quality.foreign_key_orphans)

# ---- approximate -----------------------------------------------------------
approx_order_value_percentiles = _job(approximate.approx_order_value_percentiles)
approx_distinct_buyers_by_category_month = _job(approximate.approx_distinct_buyers_by_category_month)
heavy_hitter_products = _job(approximate.heavy_hitter_products)
approx_revenue_by_category_sample = _job(approximate.approx_revenue_by_category_sample)

# ---- returns, deliveries and payments -----------------------------------------
net_revenue_by_category_year = _job(after_sales.net_revenue_by_category_year, "shop_order_returns")
return_rate_by_category = _job(after_sales.return_rate_by_category, "shop_order_returns")
reconcile_returns = _job(after_sales.reconcile_returns, "shop_order_returns")
shipping_delay_by_zone = _job(after_sales.shipping_delay_by_zone, "shop_deliveries")


def foreign_payments_in_usd(spark: SparkSession, export_dir: str) -> DataFrame:
    return after_sales.foreign_payments_in_usd(read_export(spark, export_dir, "shop_payments"),
                                               read_export(spark, export_dir, "shop_currency_rates"))


# ---- graphs ----------------------------------------------------------------
frequently_bought_together = _job(graphs.frequently_bought_together)
copurchase_components = _job(graphs.copurchase_components)
copurchase_product_rank = _job(graphs.copurchase_product_rank)

# ---- modeling --------------------------------------------------------------
customer_segments = _job(modeling.customer_segments)
product_recommendations = _job(modeling.product_recommendations)
monthly_revenue_forecast = _job(modeling.monthly_revenue_forecast)


# ---- vectors -----------------------------------------------------------------
def nearest_vectors(spark: SparkSession, export_dir: str) -> DataFrame:
    """The ten most similar items of every item by its embedding."""
    return nearest_neighbours(read_export(spark, export_dir, "embeddings"), "vec_id", "embedding")


# ---- written tables and loads ------------------------------------------------
def order_line_facts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Write the line facts to a fresh folder under the shared root and read them back."""
    return tables.write_order_line_facts(Shop.from_exports(spark, export_dir), new_work_dir(spark, "order_line_facts"))


def product_catalog(spark: SparkSession, export_dir: str) -> DataFrame:
    """Write the product catalog to a fresh folder under the shared root and read it back."""
    return tables.write_product_catalog(Shop.from_exports(spark, export_dir), new_work_dir(spark, "product_catalog"))


def load_shop(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load the exports into a fresh database under the shared root; returns the
    per-table summary (nothing is written when any key check fails)."""
    location = new_work_dir(spark, "warehouse")
    database = "shop_" + location.rsplit("/", 1)[-1][:12]
    return loading.load_shop(spark, Shop.from_exports(spark, export_dir), database, location=location, fail_on_violation=False)


def load_shop_with_quarantine(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load all sound rows of the exports into a fresh database under the shared root and
    set the others aside there; returns the counts per table."""
    location = new_work_dir(spark, "warehouse")
    database = "sound_" + location.rsplit("/", 1)[-1][:12]
    return quarantine.load_shop_with_quarantine(spark, Shop.from_exports(spark, export_dir), database, location)
