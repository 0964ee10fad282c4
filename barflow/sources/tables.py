"""Access to the stored Parquet tables of a data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
