"""Streaming jobs over landings written by the tests: results after a stop and
restart equal the batch answers on the same rows."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from shoplake.plans.model import Shop
from shoplake.schema import RAW_ORDERS
from shoplake.sources.exports import export_path
from shoplake.streaming import jobs as streams
from tests.helpers import as_set


def land(spark, data_dir, name, landing, parts=4):
    """Write an export into ``parts`` landing folders in file order; returns a
    function that lands chunks [a, b)."""
    rows = spark.read.parquet(export_path(data_dir, name)).withColumn("_i", F.monotonically_increasing_id())
    rows = rows.withColumn("_chunk", F.ntile(parts).over(Window.orderBy("_i")))

    def go(a, b):
        for c in range(a + 1, b + 1):
            rows.where(F.col("_chunk") == c).drop("_i", "_chunk").coalesce(1) \
                .write.parquet(f"{landing}/chunk-{c:03d}")
    return go


def forget_last_commit(checkpoint):
    """Make the last micro-batch run again at the next start."""
    commits = f"{checkpoint}/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")


@pytest.fixture
def small(data_dir):
    return f"{data_dir}/sf0.001"


def rows(df):
    return as_set(df.collect())


def test_ingest_orders_once_per_id_across_restart(spark, small, tmp_dir):
    go = land(spark, small, "shop_orders", f"{tmp_dir}/land")
    go(0, 2)
    streams.ingest_orders(spark, f"{tmp_dir}/land/*", f"{tmp_dir}/out", f"{tmp_dir}/ck").awaitTermination()
    go(2, 4)
    streams.ingest_orders(spark, f"{tmp_dir}/land/*", f"{tmp_dir}/out", f"{tmp_dir}/ck").awaitTermination()
    got = streams.read_ingested(spark, f"{tmp_dir}/out", streams.ORDER_STATE)
    assert rows(got) == rows(Shop.from_exports(spark, small).orders)


def test_revenue_stream_keeps_one_state_row_per_order(spark, small, tmp_dir):
    for name in ("shop_orders", "shop_order_items"):
        land(spark, small, name, f"{tmp_dir}/{name}")(0, 4)
    shop = Shop.from_exports(spark, small)
    query = streams.sold_lines(spark, f"{tmp_dir}/shop_orders/*", f"{tmp_dir}/shop_order_items/*", shop.product_categories,
                               f"{tmp_dir}/sold", f"{tmp_dir}/ck")
    query.awaitTermination()
    updated = [op["numRowsUpdated"] for op in query.recentProgress[0]["stateOperators"]]
    sold = shop.items_all.join(shop.product_categories, "product_id").select("order_id")
    assert updated == [shop.orders_all.select("order_id").union(sold).distinct().count()]


def test_hourly_counts_never_exceed_batch(spark, small, tmp_dir):
    go = land(spark, small, "shop_orders", f"{tmp_dir}/land")
    go(0, 4)
    streams.hourly_orders(spark, f"{tmp_dir}/land/*", f"{tmp_dir}/out", f"{tmp_dir}/ck").awaitTermination()
    got = spark.read.parquet(f"{tmp_dir}/out")
    assert got.count() > 0
    batch = (Shop.from_exports(spark, small).orders.where("created_at is not null")
             .groupBy(F.date_trunc("hour", "created_at").alias("h")).count())
    joined = got.join(batch, got.hour_start == batch.h.cast("timestamp_ntz"))
    assert joined.where(F.col("orders") > F.col("count")).count() == 0


def test_replayed_micro_batch_is_not_counted_twice(spark, small, tmp_dir):
    go = land(spark, small, "shop_orders", f"{tmp_dir}/land")
    go(0, 4)
    streams.ingest_orders(spark, f"{tmp_dir}/land/*", f"{tmp_dir}/out", f"{tmp_dir}/ck").awaitTermination()
    # As after a crash between the last micro-batch's write and its commit.
    forget_last_commit(f"{tmp_dir}/ck")
    streams.ingest_orders(spark, f"{tmp_dir}/land/*", f"{tmp_dir}/out", f"{tmp_dir}/ck").awaitTermination()
    got = streams.read_ingested(spark, f"{tmp_dir}/out", streams.ORDER_STATE)
    assert got.count() == got.select("order_id").distinct().count()
    assert rows(got) == rows(Shop.from_exports(spark, small).orders)


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_orders_that_land_too_late_are_left_out_however_files_are_batched(spark, tmp_dir, files_per_batch):
    # Made-up orders in three landings, with the time of order and of landing.
    landings = [
        [("2024-01-01 10:05:00", "10:06"), ("2024-01-01T10:10:00", "12:10"), ("2024-01-01 12:30:00", "12:31")],
        [("2024-01-01 11:15:00", "13:14"), ("2024-01-01 15:00:00", "15:01"), ("2024-01-01", "15:02")],
        [("2024-01-01 14:40:00", "16:41"), ("2024-01-01 16:30:00", "16:42"), ("2024-01-01 18:00:00", "18:01"), (None, "18:02")],
    ]
    for i, rows in enumerate(landings):
        full = [(10 * i + k, ordered, D("1.00"), 1, dt.datetime.fromisoformat(f"2024-01-01 {landed}"))
                for k, (ordered, landed) in enumerate(rows)]
        spark.createDataFrame(full, RAW_ORDERS).coalesce(1).write.parquet(f"{tmp_dir}/land/chunk-{i}")
    streams.hourly_orders(spark, f"{tmp_dir}/land/*", f"{tmp_dir}/out", f"{tmp_dir}/ck",
                          files_per_batch=files_per_batch).awaitTermination()
    got = {(r.hour_start.hour, r.orders) for r in spark.read.parquet(f"{tmp_dir}/out").collect()}
    assert got == {(10, 2), (11, 1), (12, 1), (15, 1)}


def test_state_lies_on_disk_whatever_the_session_says(spark, small, tmp_dir):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    heap = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(name, heap)
    try:
        land(spark, small, "shop_orders", f"{tmp_dir}/land")(0, 1)
        streams.ingest_orders(spark, f"{tmp_dir}/land/*", f"{tmp_dir}/out", f"{tmp_dir}/ck").awaitTermination()
        assert spark.conf.get(name) == heap
    finally:
        spark.conf.set(name, before)
    with open(f"{tmp_dir}/ck/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
