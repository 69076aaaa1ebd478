"""Bringing a stored table up to date with a newer full export.

The new state is written whole to a fresh folder and the table then points to it, so
readers see either the old state or the new one, and a run that stops half-way
changes nothing. Older folders stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.lineage import checkpoint
from shoplake.session import new_work_dir, shared_root


def refresh_products(export: DataFrame, table: str) -> DataFrame:
    """Insert new products into ``table``, replace changed ones and keep the rest; one row
    per product of ``export`` with its ``change``, ``old_price`` and ``new_price``.

    ``export`` has the table's columns; rows that repeat a product count once and rows
    without an id are left out. If nothing changed, the table is not written.
    """
    spark = export.sparkSession
    shared_root(spark)
    stored = spark.table(table)
    new = export.where("product_id is not null").dropDuplicates(["product_id"]).select("product_id", F.struct(*stored.columns).alias("new"))
    old = stored.select("product_id", F.struct(*stored.columns).alias("old"))
    change = (F.when(F.col("new").isNull(), "kept").when(F.col("old").isNull(), "inserted")
              .when(F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise("updated"))
    both = checkpoint(new.join(old, "product_id", "full").withColumn("change", change))
    if not both.where("change in ('inserted', 'updated')").isEmpty():
        folder = new_work_dir(spark, "products")
        both.select(F.coalesce("new", "old").alias("row")).select("row.*").write.parquet(folder)
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    return both.where("new is not null").select("product_id", "change", F.col("old.price").alias("old_price"),
                                                F.col("new.price").alias("new_price"))
