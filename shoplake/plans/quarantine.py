"""A load that stores every sound row and sets the others aside with their reason.

Tables are judged parents first, each against the parents as they were stored, so a
line whose order was set aside goes too. Exact copies are counted together before
anything is sorted, so one row with very many copies stays small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake import schema as S
from shoplake.plans.loading import prepared_tables, stage_tables
from shoplake.plans.model import Shop
from shoplake.plans.prepared_sql import PREPARED_TABLES_SQL as _P
from shoplake.session import new_work_dir
from shoplake.sources.catalog import append_table, create_tables, qualified, read_table

QUARANTINE = "quarantined_rows"
REPEAT, ORPHAN = "repeat", "orphan"


def judge_rows(rows: DataFrame, spec: S.TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct ``rows`` with ``copies`` (how often each occurs beyond the one that may be
    stored), ``first`` (whether one of them may be) and ``orphan``.

    Of different rows with one key the smallest, column by column, may be stored. A row
    without a key may not. ``parents`` are stored tables, whose keys are unique.
    """
    counted = rows.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("copies"))
    place = F.row_number().over(Window.partitionBy(spec.primary_key).orderBy(*spec.columns))
    judged = counted.withColumn("first", (place == 1) & F.col(spec.primary_key).isNotNull())
    orphan: Column = F.lit(False)
    for i, key in enumerate(spec.foreign_keys):
        known = parents[key.parent].select(F.col(key.parent_column).alias(key.column), F.lit(True).alias(f"_parent_{i}"))
        judged = judged.join(known, key.column, "left")
        orphan |= F.col(key.column).isNotNull() & F.col(f"_parent_{i}").isNull()
    return judged.select(*spec.columns, (F.col("copies") - F.col("first").cast("int")).alias("copies"), "first",
                         (F.col("first") & orphan).alias("orphan"))


def load_shop_with_quarantine(spark: SparkSession, shop: Shop, database: str, location: str | None = None) -> DataFrame:
    """Load the eight tables into empty ones of ``database``; one row per table with the
    rows prepared, repeated, orphaned and stored.

    ``quarantined_rows`` receives the others: table, reason, how many equal rows, and the
    values as JSON.
    """
    create_tables(spark, database, S.LOAD_ORDER, location)
    stored = {spec.name: read_table(spark, database, spec.name) for spec in S.LOAD_ORDER}
    filled = [name for name, table in stored.items() if not table.isEmpty()]
    if filled:
        raise ValueError(f"tables that should be empty hold rows: {', '.join(filled)}")
    work = new_work_dir(spark, "quarantine")
    staged, _ = stage_tables(spark, prepared_tables(shop), f"{work}/staged")
    counts = []
    for spec in S.LOAD_ORDER:
        path = f"{work}/judged/{spec.name}"
        judge_rows(staged[spec.name], spec, stored).write.parquet(path)
        judged = spark.read.parquet(path)
        append_table(judged.where("first and not orphan").select(*spec.columns), qualified(database, spec.name))
        stored[spec.name] = read_table(spark, database, spec.name)
        values = F.to_json(F.struct(*spec.columns), {"ignoreNullFields": "false"}).alias("row")
        aside = [judged.where("copies > 0").select(F.lit(REPEAT).alias("reason"), "copies", values),
                 judged.where("orphan").select(F.lit(ORPHAN).alias("reason"), F.lit(1).cast("bigint").alias("copies"), values)]
        append_table(reduce(DataFrame.unionByName, aside).select(F.lit(spec.name).alias("table_name"), "reason", "copies", "row"),
                     qualified(database, QUARANTINE))
        repeats, orphans, kept = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint") for c in (
            F.col("copies"), F.col("orphan").cast("int"), (F.col("first") & ~F.col("orphan")).cast("int"))]
        counts.append(judged.agg(repeats.alias("repeats"), orphans.alias("orphans"), kept.alias("rows_stored")).select(
            F.lit(spec.name).alias("table_name"), F.expr("repeats + orphans + rows_stored").alias("rows_prepared"),
            "repeats", "orphans", "rows_stored"))
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), for exports whose rows with one key are copies.
LOAD_SHOP_WITH_QUARANTINE_SQL = _P + """
, s_users AS (SELECT * FROM p_users),
s_products AS (SELECT * FROM p_products WHERE category_id IS NULL OR category_id IN (SELECT id FROM shop_categories)),
s_details AS (SELECT * FROM p_detail_rows WHERE product_id IS NULL OR product_id IN (SELECT product_id FROM s_products)),
s_orders AS (SELECT * FROM p_orders WHERE user_id IS NULL OR user_id IN (SELECT user_id FROM s_users)),
s_items AS (SELECT * FROM p_items WHERE (order_id IS NULL OR order_id IN (SELECT order_id FROM s_orders))
                                    AND (product_id IS NULL OR product_id IN (SELECT product_id FROM s_products))),
n AS (
  SELECT 'countries' AS t, count(*) AS a, count(*) AS d, count(*) AS s FROM p_countries
  UNION ALL SELECT 'categories', count(*), count(*), count(*) FROM p_categories
  UNION ALL SELECT 'shipping_regions', count(*), count(*), count(*) FROM p_shipping_regions
  UNION ALL SELECT 'users', (SELECT count(*) FROM shop_users), (SELECT count(*) FROM p_users), (SELECT count(*) FROM s_users)
  UNION ALL SELECT 'products', count(*), count(*), (SELECT count(*) FROM s_products) FROM p_products
  UNION ALL SELECT 'product_details', count(*), count(*), (SELECT count(*) FROM s_details) FROM p_detail_rows
  UNION ALL SELECT 'orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM p_orders), (SELECT count(*) FROM s_orders)
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM shop_order_items), (SELECT count(*) FROM p_items), (SELECT count(*) FROM s_items)
)
SELECT t AS table_name, a AS rows_prepared, a - d AS repeats, d - s AS orphans, s AS rows_stored FROM n
"""
