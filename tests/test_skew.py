"""Reports stay exact when one customer holds a third of all orders and one
product sits on a third of all lines, with adaptive skew handling forced on.
The skewed exports are derived from the sf0.01 tables by the test."""

import os
import shutil
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.plans import categories, orders, products
from shoplake.plans.model import Shop
from shoplake.sources.exports import export_path
from tests.helpers import plan


@pytest.fixture(scope="module")
def skewed(spark, data_dir, tmp_path_factory):
    src, out = f"{data_dir}/sf0.01", str(tmp_path_factory.mktemp("skewed"))
    for f in os.listdir(src):
        if f.startswith("shop_") or f.startswith("category_"):
            shutil.copytree(f"{src}/{f}", f"{out}/{f}") if os.path.isdir(f"{src}/{f}") \
                else shutil.copy(f"{src}/{f}", f"{out}/{f}")
    o = spark.read.parquet(export_path(src, "shop_orders"))
    hot_user = o.agg(F.min("user_id")).first()[0]
    o = o.withColumn("user_id", F.when(F.col("id") % 3 == 0, F.lit(hot_user)).otherwise(F.col("user_id")))
    os.remove(export_path(out, "shop_orders"))
    o.coalesce(1).write.parquet(export_path(out, "shop_orders"))
    i = spark.read.parquet(export_path(src, "shop_order_items"))
    hot_product = i.agg(F.max("product_id")).first()[0]
    i = i.withColumn("product_id", F.when(F.col("id") % 3 == 0, F.lit(hot_product)).otherwise(F.col("product_id")))
    os.remove(export_path(out, "shop_order_items"))
    i.coalesce(1).write.parquet(export_path(out, "shop_order_items"))
    return out


@pytest.fixture
def forced_skew_handling(spark):
    keys = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            # A partition is split between the tasks that wrote it, so these must stay several.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16"}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_core_reports_exact_under_hot_keys(spark, skewed, forced_skew_handling):
    """Against pandas, from the same exports."""
    tables = {t: pd.read_parquet(export_path(skewed, f"shop_{t}")) for t in ("users", "products", "orders", "order_items")}
    users, orders, items = [tables[t].drop_duplicates("id") for t in ("users", "orders", "order_items")]

    units = items.groupby("product_id")["quantity"].sum(min_count=1)
    known = units[units.index.isin(tables["products"]["id"])].dropna()
    best = sorted(known.items(), key=lambda x: (-x[1], x[0]))[:5]
    got = jobs.best_selling_products(spark, skewed).collect()
    assert [(r.product_id, r.total_unidades) for r in got] == best

    first = orders.assign(at=pd.to_datetime(orders["order_date"], format="ISO8601")).groupby("user_id")["at"].min()
    by_name = users.assign(at=users["id"].map(first), bought=users["id"].isin(first.index)).query("bought")
    expected = by_name.groupby("name", dropna=False)["at"].min()
    got = jobs.first_order_by_user(spark, skewed).toPandas().set_index("name")["primer_pedido"]
    assert {(n or "", t) for n, t in got.dropna().items() if isinstance(n, str)} == {
        (n, t) for n, t in expected.dropna().items() if isinstance(n, str)}

    priced = items.dropna(subset=["quantity", "unit_price"])
    sums = priced.assign(value=[int(q) * p for q, p in zip(priced["quantity"], priced["unit_price"])]).groupby("order_id")["value"].sum()
    totals = orders.set_index("id")["total_amount"]
    got = jobs.reconcile_orders(spark, skewed).collect()
    assert {r.order_id for r in got} == set(items["order_id"]) & set(orders["id"])
    for r in got:
        assert r.suma_lineas == sums.get(r.order_id)
        close = None not in (r.suma_lineas, totals[r.order_id]) and abs(r.suma_lineas - totals[r.order_id]) < Decimal("0.01")
        assert r.validacion == ("OK" if close else "DISCREPANCIA")


@pytest.mark.parametrize("module,name", [(orders, "estimated_delivery_dates")])
def test_join_on_a_hot_user_is_split(spark, skewed, forced_skew_handling, module, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    report = getattr(module, name)(Shop.from_exports(spark, skewed))
    report.collect()
    final = plan(report).split("Initial Plan")[0]
    assert "skew=true" in final
    assert "BroadcastHashJoin" in final, "small lookups are still broadcast"
