"""Structured Streaming jobs over landed order and line exports.

Each job reads a landing folder as a file stream (new Parquet files are new
rows), types rows exactly as the batch load does, and keeps a stored result
current. Progress lives in the query's checkpoint folder, so a stopped or failed
job restarts without losing or double counting rows.

* ``ingest_orders`` / ``ingest_order_items``: write each id once. Spark's state
  store remembers the ids, its file sink writes each micro-batch exactly once.
* ``hourly_orders``: event-time windows with a watermark; orders that landed too
  late are left out.
* ``visits``: sessions of web events, written once no event can belong to them any more.
* ``customer_stats`` and ``order_reconciliation``: the state store keeps the values of
  each customer or order; a micro-batch appends those that it changed.
* ``sold_lines`` brings lines and orders together, whichever arrives first, and
  ``revenue_by_category_year`` adds up what it writes, each line once.

No micro-batch reads what earlier ones wrote. The reports' folders hold every change, so
a long-running job's reader should now and then start from a rewritten copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoplake import schema as S
from shoplake.functions.columns import line_revenue, parse_iso_timestamp, year_of
from shoplake.plans.prepare import prepare_order_items, prepare_orders
from shoplake.plans.sales import reconciliation_verdict

ORDER_STATE = T.StructType([f for f in S.ORDERS.schema.fields])
LINE_STATE = T.StructType([f for f in S.ORDER_ITEMS.schema.fields])


def _stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def order_stream(spark: SparkSession, landing: str, files_per_batch: int = 100) -> DataFrame:
    """Landed order rows, typed as the batch load types them."""
    return prepare_orders(_stream(spark, landing, S.RAW_ORDERS, files_per_batch))


def line_stream(spark: SparkSession, landing: str, files_per_batch: int = 100) -> DataFrame:
    """Landed order lines, typed as the batch load types them."""
    return prepare_order_items(_stream(spark, landing, S.RAW_ORDER_ITEMS, files_per_batch))


#: State lies on the executors' disks, within a fixed share of their memory, so it can outgrow it.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """A stream takes over the session's settings when it starts; the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _run(rows: DataFrame, writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start once over all that has landed, or for good with a micro-batch a minute."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    with _state_on_disk(rows.sparkSession):
        return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


# ---- write each id once ----------------------------------------------------
def _write(rows: DataFrame, target: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Append to Parquet files at ``target``, each micro-batch exactly once."""
    return _run(rows, rows.writeStream.outputMode("append").format("parquet").option("path", target), checkpoint, available_now)


def ingest_orders(spark: SparkSession, landing: str, target: str, checkpoint: str,
                  available_now: bool = True, files_per_batch: int = 100) -> StreamingQuery:
    """Append each order id to ``target`` once (re-exported copies are skipped)."""
    rows = order_stream(spark, landing, files_per_batch).dropDuplicates(["order_id"])
    return _write(rows, target, checkpoint, available_now)


def ingest_order_items(spark: SparkSession, landing: str, target: str, checkpoint: str,
                       available_now: bool = True, files_per_batch: int = 100) -> StreamingQuery:
    """Append each line id to ``target`` once; lines of unseen orders are kept."""
    rows = line_stream(spark, landing, files_per_batch).dropDuplicates(["order_items_id"])
    return _write(rows, target, checkpoint, available_now)


def read_ingested(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(target)


# ---- reports kept current in the state store -----------------------------------
def _append_changes(changed: DataFrame, target: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Append the groups that each micro-batch changed, with all their values.

    ``events`` counts what a group was made from and only grows, so it tells which row
    of a group is the newest. A micro-batch that runs again after a failure appends the
    same rows again, which changes nothing.
    """
    def handle(rows: DataFrame, _: int) -> None:
        rows.write.mode("append").parquet(target)

    return _run(changed, changed.writeStream.outputMode("update").foreachBatch(handle), checkpoint, available_now)


def read_current(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The newest row of each group that a report's stream wrote to ``target``."""
    changes = spark.read.parquet(target)
    values = [c for c in changes.columns if c not in (*keys, "events")]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "events").alias("newest"))
    return newest.select(*keys, "newest.*")


def customer_stats(spark: SparkSession, landing: str, target: str, checkpoint: str,
                   available_now: bool = True, files_per_batch: int = 100) -> StreamingQuery:
    """Orders, spend, first and last order per customer, updated as orders land.
    Read with ``read_current`` by ``user_id``."""
    stats = (order_stream(spark, landing, files_per_batch)
             .dropDuplicates(["order_id"])
             .where(F.col("user_id").isNotNull())
             .groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("total_spend"),
                  F.min("created_at").alias("first_order_at"), F.max("created_at").alias("last_order_at"),
                  F.count(F.lit(1)).alias("events")))
    return _append_changes(stats, target, checkpoint, available_now)


def order_reconciliation(spark: SparkSession, orders_landing: str, lines_landing: str, target: str,
                         checkpoint: str, available_now: bool = True, files_per_batch: int = 100) -> StreamingQuery:
    """Revise each order's OK / DISCREPANCIA verdict whenever its order or a line arrives.
    An order has one once both have. Read with ``read_current`` by ``order_id``."""
    orders = order_stream(spark, orders_landing, files_per_batch).select("order_id", "total_amount", F.lit(True).alias("is_order"))
    lines = line_stream(spark, lines_landing, files_per_batch).withColumn("is_order", F.lit(False))
    totals = (orders.unionByName(lines, allowMissingColumns=True)
              .dropDuplicates(["is_order", "order_id", "order_items_id"])
              .groupBy("order_id")
              .agg(F.size(F.collect_set("product_id")).cast("long").alias("items_distintos"),
                   F.sum(line_revenue()).alias("suma_lineas"), F.max("total_amount").alias("total_amount"),
                   F.count_if("is_order").alias("orders"), F.count(F.lit(1)).alias("events"))
              .where("orders > 0 and events > orders"))
    verdicts = totals.select("order_id", "items_distintos", "suma_lineas", "total_amount",
                             reconciliation_verdict().alias("validacion"), "events")
    return _append_changes(verdicts, target, checkpoint, available_now)


SOLD_LINES = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("order_items_id", T.LongType()),
    T.StructField("categoria", T.StringType()), T.StructField("anio", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()), T.StructField("revenue", T.DecimalType(21, 2)),
])


def sold_lines(spark: SparkSession, orders_landing: str, lines_landing: str, product_categories: DataFrame,
               target: str, checkpoint: str, available_now: bool = True, files_per_batch: int = 100) -> StreamingQuery:
    """Append each line with its category name and year to ``target`` once both it and its
    order have arrived, in either order. ``product_categories`` is static.

    State holds one row per order with its distinct lines. When more of an order arrives,
    all its lines are appended again, so a reader counts each ``order_items_id`` once.
    """
    orders = order_stream(spark, orders_landing, files_per_batch).select("order_id", "created_at", F.lit(True).alias("is_order"))
    line = F.struct("order_items_id", "categoria", "quantity", line_revenue().alias("revenue"))
    lines = line_stream(spark, lines_landing, files_per_batch).join(product_categories, "product_id").select("order_id", line.alias("line"))
    arrived = (orders.unionByName(lines, allowMissingColumns=True).groupBy("order_id")
               .agg(F.max("is_order").alias("is_order"), F.max("created_at").alias("created_at"), F.collect_set("line").alias("lines"))
               .where("is_order").select("order_id", year_of("created_at").alias("anio"), F.explode("lines").alias("line")))
    return _append_changes(arrived.select("order_id", "anio", "line.*"), target, checkpoint, available_now)


def revenue_by_category_year(spark: SparkSession, sold: str, target: str, checkpoint: str,
                             available_now: bool = True, files_per_batch: int = 100) -> StreamingQuery:
    """Keep orders, units and line revenue per category name and year current, from the
    folder that ``sold_lines`` writes. Read with ``read_current`` by ``categoria`` and ``anio``."""
    lines = _stream(spark, sold, SOLD_LINES, files_per_batch)
    # A row without a line id stands for an order with that category.
    orders = lines.select("categoria", "anio", "order_id")
    totals = (lines.unionByName(orders, allowMissingColumns=True)
              .dropDuplicates(["categoria", "anio", "order_id", "order_items_id"])
              .groupBy("categoria", "anio")
              .agg(F.count_if(F.col("order_items_id").isNull()).alias("pedidos"), F.sum("quantity").alias("unidades"),
                   F.sum("revenue").alias("revenue_usd"), F.count(F.lit(1)).alias("events")))
    return _append_changes(totals, target, checkpoint, available_now)


# ---- event-time windows with a watermark ---------------------------------------------
def hourly_orders(spark: SparkSession, landing: str, target: str, checkpoint: str,
                  max_lateness: str = "2 hours", available_now: bool = True,
                  files_per_batch: int = 100) -> StreamingQuery:
    """Orders per hour of order time, without those that landed over ``max_lateness``
    after it. That is judged by each row's own landing time, so the result does not
    depend on how files fall into micro-batches. An order dated without a time of day
    has no hour and is left out. An hour is written once, when the watermark passes it;
    files must land in the order of their rows' landing times."""
    ordered = parse_iso_timestamp("order_date", "orders.order_date")
    in_time = (F.length("order_date") > 10) & (F.col("landed_at") <= ordered + F.expr(f"INTERVAL {max_lateness}"))
    # Watermarks need a zoned timestamp; order times are zoneless, so they are
    # read in the session zone (UTC) and the hour bounds converted back.
    counts = (prepare_orders(_stream(spark, landing, S.RAW_ORDERS, files_per_batch).where(in_time))
              .withColumn("_event", F.col("created_at").cast("timestamp"))
              .withWatermark("_event", max_lateness)
              .dropDuplicatesWithinWatermark(["order_id"])
              .groupBy(F.window("_event", "1 hour"))
              .agg(F.count(F.lit(1)).alias("orders"))
              .select(F.col("window.start").cast("timestamp_ntz").alias("hour_start"),
                      F.col("window.end").cast("timestamp_ntz").alias("hour_end"), "orders"))
    return _write(counts, target, checkpoint, available_now)


# ---- visits ------------------------------------------------------------------
def visits(spark: SparkSession, landing: str, target: str, checkpoint: str, gap: timedelta = timedelta(minutes=30), late: str = "1 day",
           available_now: bool = True, files_per_batch: int = 100) -> StreamingQuery:
    """Append each visit to ``target`` when it is over: the rows of the batch report
    :func:`shoplake.plans.visits.customer_visits`, for events at most ``late`` behind the newest.

    State holds open visits and the events of the last ``late``, to drop exact repeats.
    """
    events = (_stream(spark, landing, S.RAW_EVENTS, files_per_batch).where("user_id is not null and ts is not null")
              .withColumn("ts", F.col("ts").cast("timestamp")).withWatermark("ts", late).dropDuplicates())
    # A session ends before its gap is over; an event right at the end still belongs to the visit.
    session = F.session_window("ts", f"{gap // timedelta(microseconds=1) + 1} microseconds")
    found = events.groupBy("user_id", session).agg(F.min("ts").cast("timestamp_ntz").alias("visit_start"),
                                                   F.max("ts").cast("timestamp_ntz").alias("visit_end"), F.count(F.lit(1)).alias("events"),
                                                   F.count_if(F.col("event_type") == "purchase").alias("purchases"))
    return _write(found.drop("session_window"), target, checkpoint, available_now)
