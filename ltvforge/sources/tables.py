"""Read the input tables of a source folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
