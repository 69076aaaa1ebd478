"""Raw shop exports stored as Parquet, one file or folder per export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_PATH = "_file_path"
ROW_INDEX = "_row_index"


def export_path(export_dir: str, name: str) -> str:
    return f"{export_dir.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    """Scan one raw export. Projection and filters reach the Parquet reader."""
    return spark.read.parquet(export_path(export_dir, name))


def read_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Scan Parquet files keeping each row's file and its index within that file.

    The row index is the row's position in the file, independent of how the
    file is split into read tasks, so (file, index) is the file order.
    """
    return spark.read.parquet(path).select(
        "*",
        F.col("_metadata.file_path").alias(FILE_PATH),
        F.col("_metadata.row_index").alias(ROW_INDEX),
    )
