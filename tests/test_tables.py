"""Written tables: readers keep what they opened, writers don't disturb each other."""

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from ltvforge.plans import evaluation, retail, tables
from ltvforge.sources import append_table, drop_table, replace_partition, replace_table, table_exists, written_table
from ltvforge.sources.sinks import TableNotFoundError
from tests.conftest import data_dir


def test_readers_keep_the_state_they_opened(spark):
    name = f"shelf/{uuid.uuid4().hex}"
    first = replace_table(spark.range(5), name)
    assert replace_table(spark.range(3), name).count() == 3
    assert first.count() == 5 and written_table(spark, name).count() == 3
    before = written_table(spark, name)
    assert append_table(spark.range(2), name).count() == 5
    assert before.count() == 3
    drop_table(spark, name)
    drop_table(spark, name)
    assert not table_exists(spark, name) and before.count() == 3
    with pytest.raises(TableNotFoundError):
        written_table(spark, name)
    assert append_table(spark.range(4), name).count() == 4


def test_overlapping_writers_all_succeed(spark):
    name = f"shelf/{uuid.uuid4().hex}"
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda i: append_table(spark.range(i, i + 1), name), range(12)))
    assert sorted(r.id for r in written_table(spark, name).collect()) == list(range(12))


def test_only_given_partitions_are_replaced(spark):
    name = f"shelf/{uuid.uuid4().hex}"
    day = lambda d, n: spark.range(n).withColumn("day", F.to_date(F.lit(f"2024-01-0{d}")))
    replace_partition(day(1, 3).union(day(2, 4)), name, "day")
    found = replace_partition(day(2, 1), name, "day").groupBy("day").count().collect()
    assert sorted((str(r.day), r["count"]) for r in found) == [("2024-01-01", 3), ("2024-01-02", 1)]
    assert replace_table(day(1, 1).limit(0), name, partition_by=["day"]).count() == 0


def test_jobs_on_one_split_read_only_its_files(spark):
    rows = evaluation.training_rows(spark, data_dir("sf0.001"))
    test = evaluation.split_rows(rows, "TEST")
    read = {r[0] for r in test.select(F.input_file_name()).distinct().collect()}
    assert read and all("predefined_split_column=TEST" in path for path in read)
    assert "PartitionFilters: [isnotnull(predefined_split_column" in test._jdf.queryExecution().executedPlan().toString()


def test_lifecycle_of_a_table_of_orders(spark):
    for _ in range(2):
        rows = [tuple(r) for r in retail.table_lifecycle(spark, data_dir("odd")).collect()]
        all_, known = rows[0][3], rows[1][3]
        assert all_ > known > 0
        assert rows == [
            (1, "create", True, all_, None), (2, "replace", True, known, all_), (3, "append", True, all_, known),
            (4, "delete", False, None, None), (5, "delete_missing", False, None, None),
        ]


def test_scoring_the_last_day_skips_older_orders(spark):
    source = retail.order_features(spark, data_dir("sf0.001"))
    plan = tables.current_scoring_table(source, retail.ORDER_SPEC)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_date" in plan
