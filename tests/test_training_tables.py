"""Training and scoring tables against plain range-join SQL over the same tables."""

import datetime as dt

import pytest

from ltvforge.plans import retail, tables
from ltvforge.spec import TransactionSpec, WindowSpec
from tests.compare import assert_same_rows, read_sql
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_custom_aggregates_match_range_join(spark, folder):
    got = retail.custom_aggregate_training(spark, data_dir(folder))
    assert_same_rows(got, read_sql("plans/sql/custom_aggregate_training_table.sql"), data_dir(folder))


def test_any_aggregate_by_name(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 2, 4, 6)]
    rows = [(1, d, v) for d, v in zip(days, [0.1, 0.1, 0.1, 9.0, None])]
    df = spark.createDataFrame(rows, "customer_id long, day date, value double")
    spec = TransactionSpec(date_col="day")
    table = tables.rolling_training_table(df, spec, WindowSpec(2, 1), numeric_aggs=("Median", "STDDEV", "count", "stddev_pop"))
    found = {r.window_date.day: (r.median_value, r.stddev_value, r.count_value, r.stddev_pop_value) for r in table.collect()}
    assert found == {3: (0.1, 0.0, 3, 0.0), 4: (0.1, pytest.approx(5.1384, abs=1e-4), 3, pytest.approx(4.1955, abs=1e-4)), 5: (9.0, None, 1, 0.0)}
    scoring = tables.current_scoring_table(df, spec, WindowSpec(2, 1), numeric_aggs=("median", "max")).first()
    assert (scoring.median_value, scoring.max_value) == (9.0, 9.0)
    first = tables.first_purchase_training_table(df, spec, WindowSpec(0, 3), numeric_aggs=("skewness",)).first()
    assert (first.skewness_value, first.future_value) == (None, 9.2)
    for name in ("no_such_aggregate", "upper", "abs"):
        with pytest.raises(ValueError, match="not aggregates"):
            tables.rolling_training_table(df, spec, numeric_aggs=("avg", name))


def test_amounts_that_cannot_be_summed_are_an_error(spark):
    rows = [(1, dt.date(2024, 1, d), float("inf")) for d in (1, 5)]
    df = spark.createDataFrame(rows, "customer_id long, day date, value double")
    with pytest.raises(Exception, match="can't be summed"):
        tables.rolling_training_table(df, TransactionSpec(date_col="day"), WindowSpec(1, 1)).collect()
