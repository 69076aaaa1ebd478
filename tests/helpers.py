"""Shared test helpers: result normalisation and small in-memory shops."""

import contextlib
import decimal
import io

from pyspark.sql import functions as F

from shoplake.plans.model import RawExports, Shop


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def as_set(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def positioned(df):
    """Give an in-memory frame the file position columns a Parquet scan provides."""
    return df.select("*", F.lit("file:/made-up/part-0.parquet").alias("_file_path"),
                     (F.monotonically_increasing_id()).alias("_row_index"))


def shop_from_rows(spark, countries, categories, payloads, regions, users, products, details, orders, items):
    """A Shop built from lists of raw rows (made up for the tests)."""
    def df(rows, schema):
        return spark.createDataFrame(rows, schema).coalesce(1)

    raw = RawExports(
        countries=positioned(df(countries, "code string, name string, region string, population bigint")),
        categories=df(categories, "id bigint, slug string, name string"),
        payloads=df(payloads, "payload_id bigint, fetched_at timestamp_ntz, body string"),
        shipping_regions=positioned(df(regions, "country_code string, region string, shipping_zone string, "
                                                "estimated_days int")),
        users=df(users, "id bigint, name string, email string, created_at string, country_code string"),
        products=df(products, "id bigint, name string, price decimal(10,2), category_id bigint"),
        product_details=positioned(df(details, "product_id bigint, stock int, rating double, weight double")),
        orders=df(orders, "id bigint, order_date string, total_amount decimal(10,2), user_id bigint, "
                          "landed_at timestamp_ntz"),
        order_items=df(items, "id bigint, quantity int, unit_price decimal(10,2), order_id bigint, "
                              "product_id bigint"),
    )
    return Shop(raw)


def plan(df):
    """What ``explain`` prints; after an action, the final adaptive plan comes first."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()
