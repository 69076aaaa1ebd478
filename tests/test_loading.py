"""All-or-nothing loads, resumable loads, order increments and CSV exports, on
small made-up exports written by the tests."""

import datetime as dt
from decimal import Decimal as D
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from shoplake.plans.model import Shop
from shoplake.schema import LOAD_ORDER, ORDERS
from shoplake.sources.csv_export import read_csv, write_csv
from shoplake.sources.exports import export_path
from tests.helpers import plan

T = dt.datetime


def write_exports(spark, out, orphan_line=False):
    """A tiny, clean shop export set (made up for the test)."""
    tables = {
        "shop_countries": ([("AA", "Aland", "X", 10), ("NA", "Namarra", "Y", 20)],
                           "code string, name string, region string, population bigint"),
        "shop_categories": ([(1, "tools", None)], "id bigint, slug string, name string"),
        "category_payload": ([(1, T(2025, 1, 1), '[{"slug": "tools", "name": "Tools"}]')],
                             "payload_id bigint, fetched_at timestamp_ntz, body string"),
        "shop_shipping_regions": ([("NA", "Y", "EMEA", 4)],
                                  "country_code string, region string, shipping_zone string, estimated_days int"),
        "shop_users": ([(1, "Ana", "a@example.com", "2024-01-01", "NA"), (2, "Bo", "b@example.com", None, "XX")],
                       "id bigint, name string, email string, created_at string, country_code string"),
        "shop_products": ([(10, "Hammer", D("9.99"), 1)], "id bigint, name string, price decimal(10,2), "
                                                          "category_id bigint"),
        "shop_product_details": ([(10, 3, 4.7, 2.0)], "product_id bigint, stock int, rating double, weight double"),
        "shop_orders": ([(100, "2024-02-02 10:00:00", D("19.98"), 1, T(2024, 2, 2)),
                         (101, "2024-02-03", D("9.99"), None, T(2024, 2, 3))],
                        "id bigint, order_date string, total_amount decimal(10,2), user_id bigint, "
                        "landed_at timestamp_ntz"),
        "shop_order_items": ([(1000, 2, D("9.99"), 100, 10), (1001, 1, D("9.99"), 101, 10)]
                             + ([(1002, 1, D("1.00"), 999, 10)] if orphan_line else []),
                             "id bigint, quantity int, unit_price decimal(10,2), order_id bigint, product_id bigint"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(export_path(out, name))


def shuffled_below_a_join(df, table):
    """For each scan of ``table`` in the plan: whether its rows are shuffled before a join."""
    tree = plan(df).split("\n\n")[0].splitlines()
    depth = [len(line) - len(line.lstrip(" :+-*")) for line in tree]
    found = []
    for i, line in enumerate(tree):
        if table not in line:
            continue
        at, shuffled = i, False
        while "Join" not in tree[at]:
            shuffled |= "Exchange" in tree[at]
            at = max(j for j in range(at) if depth[j] < depth[at])
        found.append(shuffled)
    return found


def test_csv_binds_by_header_name(spark, tmp_dir):
    # Made-up rows: a comma and quotes inside a field, a literal NA code, empty fields.
    df = spark.createDataFrame([("x@example.com", "NA", "7", None, 'Ann, "A" ', "extra")],
                               "email string, country_code string, id string, created_at string, name string, "
                               "note string")
    write_csv(df, f"{tmp_dir}/csv")
    got = read_csv(spark, f"{tmp_dir}/csv", ["id", "name", "email", "created_at", "country_code"]).collect()
    assert [tuple(r) for r in got] == [("7", 'Ann, "A" ', "x@example.com", None, "NA")]
    with pytest.raises(ValueError):
        read_csv(spark, f"{tmp_dir}/csv", ["id", "phone"])


def test_csv_header_only(spark, tmp_dir):
    spark.createDataFrame([], "id string, name string").coalesce(1).write.option("header", "true") \
        .csv(f"{tmp_dir}/empty")
    assert read_csv(spark, f"{tmp_dir}/empty", ["id"]).count() == 0


def test_prepared_keys_follow_file_order(spark, tmp_dir):
    write_exports(spark, f"{tmp_dir}/in")
    shop = Shop.from_exports(spark, f"{tmp_dir}/in")
    assert [tuple(r) for r in shop.country_code_map.orderBy("country_code").collect()] == [("AA", 1), ("NA", 2)]
    assert shop.shipping_regions.select("shipping_regions_id", "country_code").collect()[0] == (1, 2)
    assert shop.orders_all.where(F.col("order_id") == 101).first().created_at == T(2024, 2, 3)


#: The rows of ``write_exports`` as files. Columns change places from file to file.
SHOP_FILES = {
    "shop_countries/1.csv": "code,name,region,population\nAA,Aland,X,10\n",
    "shop_countries/2.csv": "population,region,note,name,code\n20,Y,a column of its own,Namarra,NA\n",
    "shop_categories/1.csv": "slug,name,id\ntools,,1\n",
    "category_payload/1.json": '\n [{"slug": "tools", "name": "Tools"}]',
    "shop_shipping_regions/1.csv": "country_code,region,shipping_zone,estimated_days\nNA,Y,EMEA,4\n",
    "shop_users/1.csv": "id,name,email,created_at,country_code\n1,Ana,a@example.com,2024-01-01,NA\n",
    "shop_users/2.csv": "name,id,country_code,created_at,email\nBo,2,XX,,b@example.com\n",
    "shop_products/1.csv": "id,name,price,category_id\n10,Hammer,9.99,1\n",
    "shop_product_details/1.csv": "product_id,stock,rating,weight\n10,3,4.7,2.0\n",
    "shop_orders/1.csv": "id,order_date,total_amount,user_id\n100,2024-02-02 10:00:00,19.98,1\n101,2024-02-03,9.99,\n",
    "shop_order_items/1.csv": "id,quantity,unit_price,order_id,product_id\n1000,2,9.99,100,10\n1001,1,9.99,101,10\n",
}


def write_shop_files(out, changed=()):
    for name, text in (SHOP_FILES | dict(changed)).items():
        path = Path(out, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")


def test_one_file_without_a_required_column_fails_the_load(spark, tmp_dir):
    write_shop_files(tmp_dir, {"shop_users/2.csv": "phone,id,country_code,created_at,email\n555,2,XX,,b@example.com\n"})
    with pytest.raises(ValueError, match="name"):
        Shop.from_files(spark, tmp_dir)
