"""Landed responses of the catalog service: JSON arrays of objects.

Only ``slug`` and ``name`` of each object are used. Entries are ordered by
payload, then by position in the array, and the last entry per slug wins. A
body that is not a JSON array of objects fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.numbering import number_in_file_order


def _entries_schema(key: str, value: str) -> str:
    return f"array<struct<`{key}`:string,`{value}`:string>>"


def payload_entries(payloads: DataFrame, key: str = "slug", value: str = "name",
                    order_col: str = "payload_id", body_col: str = "body") -> DataFrame:
    """One row per array entry: order_col, pos, key, value."""
    body = F.col(body_col)
    parsed = F.from_json(body, _entries_schema(key, value), {"mode": "FAILFAST"})
    not_array = F.raise_error(F.concat(F.lit("payload is not a JSON array: "),
                                       F.col(order_col).cast("string")))
    checked = F.when(body.rlike(r"^\s*\["), parsed).otherwise(not_array.cast(_entries_schema(key, value)))
    exploded = (payloads.select(order_col, checked.alias("_entries"))
                        .select(order_col, F.posexplode("_entries").alias("pos", "_e")))
    not_object = F.raise_error(F.concat(F.lit("payload entry is not an object: "),
                                        F.col(order_col).cast("string"))).cast("string")
    return exploded.select(
        order_col, "pos",
        F.when(F.col("_e").isNull(), not_object).otherwise(F.col("_e").getField(key)).alias(key),
        F.col("_e").getField(value).alias(value),
    )


def latest_name_lookup(payloads: DataFrame, key: str = "slug", value: str = "name",
                       order_col: str = "payload_id", body_col: str = "body") -> DataFrame:
    """One row per distinct key: the value of its last entry (payload, position)."""
    entries = payload_entries(payloads, key, value, order_col, body_col)
    return (entries.where(F.col(key).isNotNull())
                   .groupBy(key)
                   .agg(F.max_by(value, F.struct(order_col, "pos")).alias(value)))


def read_landed_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read landed JSON files (one response per file) as (payload_id, body).

    payload_id is the file's position by name, so later files win.
    """
    files = spark.read.text(path, wholetext=True)
    positioned = files.select(F.col("value").alias("body"),
                              F.col("_metadata.file_path").alias("_file_path"),
                              F.lit(0).cast("bigint").alias("_row_index"))
    return number_in_file_order(positioned, "payload_id").select("payload_id", "body")


def read_json_lookup(spark: SparkSession, path: str, key: str = "slug", value: str = "name") -> DataFrame:
    """Key/value lookup from landed JSON files, the latest file winning."""
    return latest_name_lookup(read_landed_payloads(spark, path), key, value)


__all__ = ["payload_entries", "latest_name_lookup", "read_landed_payloads", "read_json_lookup"]
