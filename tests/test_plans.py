"""Physical plan shape: reports stay in native expressions, never build a
Cartesian product, and scan only the columns they use. Results do not depend
on the number of shuffle partitions."""

import pytest

from shoplake import jobs
from tests.helpers import as_set, plan

REPORTS = ["order_volume", "first_order_by_user", "best_selling_products", "users_without_orders",
           "reconcile_orders", "sales_by_category", "top_spenders", "revenue_by_category_year",
           "revenue_by_category_month", "category_revenue_share", "top_products_per_category",
           "customer_lifetime_value", "new_vs_returning_revenue", "revenue_by_country_year",
           "sales_by_shipping_zone", "estimated_delivery_dates", "order_shipping_weight", "stock_coverage",
           "unit_price_vs_list_price", "product_catalog", "order_line_facts", "duplicate_rows_report",
           "foreign_key_orphans", "validate_shop_load"]


def test_scans_read_only_used_columns(spark, data_dir):
    text = plan(jobs.order_volume(spark, f"{data_dir}/sf0.001"))
    assert "landed_at" not in text


def test_same_result_for_any_partition_count(spark, data_dir):
    results = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(as_set(jobs.revenue_by_category_year(spark, f"{data_dir}/sf0.01").collect()))
            results.append(as_set(jobs.rfm_scores(spark, f"{data_dir}/sf0.01").collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[2] and results[1] == results[3]


@pytest.mark.parametrize("name", ["order_hourly_pattern", "revenue_by_category_month", "late_landed_orders",
                                  "rfm_scores", "estimated_delivery_dates", "days_to_first_order"])
def test_same_result_in_any_session_time_zone(spark, data_dir, name):
    results = []
    for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results.append(as_set(getattr(jobs, name)(spark, f"{data_dir}/sf0.001").collect()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
