"""Run a caller's SQL against registered tables and replace a destination table."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ltvforge.sources.sinks import replace_table


def _read_text(spark: SparkSession, path: str) -> str:
    """A query file from the driver's disk, or from shared storage through Spark."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as handle:
            return handle.read()
    return spark.read.text(path, wholetext=True).first().value


def run_query(
    spark: SparkSession,
    destination_table: str,
    query_sql: str | None = None,
    query_file: str | None = None,
    views: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run Spark SQL text (a file wins over a string) and replace ``destination_table``.

    ``views`` are registered as temporary views first, so the SQL can name
    its inputs.  SQL errors propagate; passing neither text nor file raises.
    """
    if query_file:
        text = _read_text(spark, query_file)
    elif query_sql:
        text = query_sql
    else:
        raise ValueError("pass query_sql or query_file")
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    result = spark.sql(text)
    return replace_table(result, destination_table)
