"""Sources: CSV round trip with value-based typing, the region lookup, seeded sample data."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ltvforge.sources import replace_table
from ltvforge.sources.csv import read_csv, write_csv
from tests.conftest import data_dir


def test_csv_round_trip_keeps_values_and_types(spark):
    src = spark.read.parquet(os.path.join(data_dir("odd"), "retail_orders.parquet"))
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "orders")
    write_csv(src, folder, files=3)
    got = read_csv(spark, folder)
    assert dict(got.dtypes) == dict(src.dtypes)  # zip codes with spaces stay text
    assert got.exceptAll(src.select(*got.columns)).count() == 0
    assert src.select(*got.columns).exceptAll(got).count() == 0


def test_csv_whole_numbers_are_bigint(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "small")
    df = spark.createDataFrame([(1, "007", "true", "2024-01-01T00:00:00.000001Z"), (2, "8", "False", None)], "a int, b string, c string, d string")
    write_csv(df, folder)
    types = dict(read_csv(spark, folder).dtypes)
    assert types == {"a": "bigint", "b": "bigint", "c": "boolean", "d": "timestamp"}


def test_files_of_a_table_hold_a_bounded_number_of_rows(spark):
    written = replace_table(spark.range(0, 1000, 1, 2), "bounded_files", file_rows=100)
    sizes = written.groupBy(F.input_file_name()).count()
    assert written.count() == 1000 and sizes.agg(F.max("count")).first()[0] == 100
