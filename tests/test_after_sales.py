"""Returns, payments, quarantined loads and refreshed tables on rows made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from shoplake import schema as S
from shoplake.plans.quarantine import judge_rows, load_shop_with_quarantine
from shoplake.plans.refresh import refresh_products
from shoplake.session import new_work_dir
from tests.helpers import as_set


def test_rows_are_set_aside_with_their_reason(spark):
    rows = spark.createDataFrame([(1, "a", None, 7), (1, "a", None, 7), (1, "b", None, 7), (2, "c", None, 8), (None, "d", None, 7)],
                                 S.PRODUCTS.schema)
    parents = {"categories": spark.createDataFrame([(7, "x", "X")], S.CATEGORIES.schema)}
    got = [(r.product_id, r.name, r.copies, r.first, r.orphan) for r in judge_rows(rows, S.PRODUCTS, parents).collect()]
    assert as_set(got) == as_set([(1, "a", 1, True, False), (1, "b", 1, False, False), (2, "c", 0, True, True), (None, "d", 1, False, False)])


def test_refresh_keeps_lacking_products_and_changes_nothing_twice(spark):
    location = new_work_dir(spark, "stored")
    database = "r_" + location.rsplit("/", 1)[-1][:12]
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    old = [(1, "a", D("1.00"), None), (2, "b", D("2.00"), 7), (3, "gone", D("3.00"), 7)]
    new = [(1, "a", D("1.00"), None), (2, "b", D("2.50"), 7), (4, "d", None, 7)]
    spark.createDataFrame(old, S.PRODUCTS.schema).write.format("parquet").saveAsTable(f"{database}.products")
    export = spark.createDataFrame(new, S.PRODUCTS.schema)
    assert as_set(refresh_products(export, f"{database}.products").collect()) == as_set(
        [(1, "unchanged", D("1.00"), D("1.00")), (2, "updated", D("2.00"), D("2.50")), (4, "inserted", None, None)])
    assert as_set(spark.table(f"{database}.products").collect()) == as_set([*new, old[2]])
    where = spark.table(f"{database}.products").inputFiles()
    assert {r.change for r in refresh_products(export, f"{database}.products").collect()} == {"unchanged"}
    assert spark.table(f"{database}.products").inputFiles() == where
