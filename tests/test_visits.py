"""Visits from a stream equal those of the batch report, also after a restart."""

import datetime as dt

from pyspark.sql import functions as F

from shoplake.plans.visits import customer_visits
from shoplake.schema import RAW_EVENTS
from shoplake.streaming import jobs as streams
from tests.helpers import as_set


def test_streamed_visits_equal_the_batch_report(spark, data_dir, tmp_dir):
    events = spark.read.parquet(f"{data_dir}/sf0.001/events.parquet").select(*RAW_EVENTS.names).where("ts is not null")
    middle = events.agg(F.percentile_approx(F.unix_micros(F.col("ts").cast("timestamp")), 0.5)).first()[0]
    first = F.unix_micros(F.col("ts").cast("timestamp")) <= middle
    # Two made-up events exactly a gap apart, and a last one that ends all visits before it.
    day = dt.datetime(2031, 1, 1)
    made_up = spark.createDataFrame([(-1, day, -1, "view", None, None), (-2, day + dt.timedelta(minutes=30), -1, "purchase", None, None),
                                     (-3, day + dt.timedelta(days=9), -2, "view", None, None)], RAW_EVENTS)
    later = events.where(~first).unionByName(made_up)

    def run():
        streams.visits(spark, f"{tmp_dir}/landing/*", f"{tmp_dir}/visits", f"{tmp_dir}/checkpoint").awaitTermination()

    events.where(first).write.parquet(f"{tmp_dir}/landing/1")
    run()
    later.where("event_id != -3").write.parquet(f"{tmp_dir}/landing/2")
    run()
    later.where("event_id = -3").write.parquet(f"{tmp_dir}/landing/3")
    run()
    expected = customer_visits(events.unionByName(made_up)).where("user_id != -2")
    got = spark.read.parquet(f"{tmp_dir}/visits")
    assert as_set(got.select(*expected.columns).collect()) == as_set(expected.collect())
    assert got.where("user_id = -1").first().events == 2
