"""Relational databases reached through JDBC: batched appends and typed reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10000,
                properties: dict | None = None) -> None:
    """Append rows in batches of ``batch_size``; one writer per partition."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode="append", properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a table; timestamps come back without a time zone. A numeric key
    with bounds splits the read into parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .option("preferTimestampNTZ", "true")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    return reader.load()
