"""Hand-sized transactions covering window edges, NULLs, duplicates and first-day anchors."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ltvforge.operators import pointintime
from ltvforge.plans import tables
from ltvforge.sources import append_table, written_table
from ltvforge.spec import TransactionSpec, WindowSpec

SPEC = TransactionSpec(customer_col="customer_id", date_col="day", value_col="value")
WINDOW = WindowSpec(lookback=2, lookahead=2)
ROWS = [
    (1, 1, 10.0, True, "b"),
    (1, 3, 20.0, False, "a"),
    (1, 4, 5.0, True, "a"),
    (1, 7, 7.0, None, "c"),
    (2, 3, 4.0, True, None),
    (2, 3, 4.0, True, None),
    (2, 5, 1.0, False, "x"),
    (3, 6, None, False, "y"),
]
COLS = ("customer_id", "window_date", "future_value", "days_since_last_transaction", "days_since_first_transaction",
        "count_transactions", "sum_value", "sum_flag", "n_distinct_tag", "unique_list_tag")


@pytest.fixture()
def tx(spark):
    rows = [(c, dt.date(2024, 1, d), v, f, t) for c, d, v, f, t in ROWS]
    return spark.createDataFrame(rows, "customer_id long, day date, value double, flag boolean, tag string")


def _rows(df, cols=COLS):
    out = {}
    for r in df.collect():
        vals = [r[c] if c in df.columns else None for c in cols]
        vals[1] = vals[1].day
        out[(int(vals[0]), vals[1])] = tuple(vals[2:])
    return out


def test_rolling_rows(tx):
    got = _rows(tables.rolling_training_table(tx, SPEC, WINDOW))
    assert got == {
        (1, 3): (5.0, 0, 2, 2, 30.0, 1, 2, "a b"),
        (1, 4): (0.0, 0, 1, 2, 25.0, 1, 1, "a"),
        (1, 5): (7.0, 1, 2, 2, 25.0, 1, 1, "a"),
        (2, 3): (1.0, 0, 0, 2, 8.0, 2, 0, None),
        (2, 4): (1.0, 1, 1, 2, 8.0, 2, 0, None),
        (2, 5): (0.0, 0, 2, 3, 9.0, 2, 1, "x"),
    }


@pytest.mark.parametrize("step", [1, 2])
def test_a_folded_table_unfolds_to_the_same_rows(tx, step):
    window = WindowSpec(lookback=3, lookahead=1, step_days=step)
    whole = tables.rolling_training_table(tx, SPEC, window)
    folded = tables.rolling_training_table(tx, SPEC, window, folded=True)
    unfolded = pointintime.unfold(folded, window)
    assert unfolded.dtypes == whole.dtypes
    assert sorted(map(str, unfolded.collect())) == sorted(map(str, whole.collect()))
    assert folded.count() < whole.count() or step > 1


def test_first_purchase_rows(tx):
    df = tables.first_purchase_training_table(tx, SPEC, WINDOW)
    assert _rows(df) == {
        (2, 3): (1.0, 0, 0, 2, 8.0, 2, 0, None),
        (3, 6): (0.0, 0, 0, 1, None, 0, 1, "y"),
    }
    labels = {int(r["customer_id"]): r["future_value_classification"] for r in df.collect()}
    assert labels == {2: 0, 3: 0}  # a future value of exactly 1 is not a repeat buyer


def test_current_scoring_rows(tx):
    cols = ("customer_id", "window_date", "days_since_last_transaction", "days_since_first_transaction",
            "count_transactions", "sum_value", "sum_flag", "n_distinct_tag", "unique_list_tag")
    got = _rows(tables.current_scoring_table(tx, SPEC, WINDOW), cols)
    assert got == {
        (1, 7): (0, 0, 1, 7.0, None, 1, "c"),
        (2, 7): (2, 2, 1, 1.0, 0, 1, "x"),
        (3, 7): (1, 1, 1, None, 0, 1, "y"),
    }


def test_stepped_anchors_are_a_subset(tx):
    daily = _rows(tables.rolling_training_table(tx, SPEC, WINDOW))
    stepped = _rows(tables.rolling_training_table(tx, SPEC, WindowSpec(2, 2, step_days=2)))
    assert set(stepped) == {k for k in daily if (k[1] - 3) % 2 == 0}
    assert all(stepped[k] == daily[k] for k in stepped)


def test_rows_after_the_lookahead_do_not_change_rows(spark, tx):
    base = _rows(tables.rolling_training_table(tx, SPEC, WINDOW))
    # A made-up purchase far in the future extends the spine but must not alter earlier anchors.
    late = spark.createDataFrame([(1, dt.date(2024, 1, 20), 100.0, True, "z")], tx.schema)
    extended = _rows(tables.rolling_training_table(tx.unionByName(late), SPEC, WINDOW))
    for key in [(1, 3), (1, 4), (2, 3), (2, 4), (2, 5)]:
        assert extended[key] == base[key]


def test_result_does_not_depend_on_partitioning(spark, tx):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _rows(tables.rolling_training_table(tx.repartition(5), SPEC, WINDOW))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = _rows(tables.rolling_training_table(tx.coalesce(1), SPEC, WINDOW))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_no_customer_spans_two_splits(spark):
    import os

    from ltvforge.plans import retail

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = retail.rolling_training(spark, folder)
    from pyspark.sql import functions as F

    spans = rows.groupBy("customer_id").agg(F.count_distinct("predefined_split_column").alias("n"))
    assert spans.where("n > 1").count() == 0


def test_busy_customers_merge_each_text_a_few_times(spark):
    rows = spark.range(40).select(F.lit(1).alias("customer_id"), F.date_add(F.lit("2024-01-01"), F.col("id").cast("int")).alias("day"),
                                  F.lit(1.0).alias("value"), F.array(F.lit("a"), F.lit("b"))[(F.col("id") % 2).cast("int")].alias("tag"))
    window = WindowSpec(9, 3)
    p = tables.prepare(rows, TransactionSpec(date_col="day"))
    days = pointintime.rolling_customer_days(p.tx, pointintime.FeatureRecipe(p.columns), window)
    # Periods of ten days hold each of the two texts at most twice, not five times.
    kept = days.agg(F.count("*"), F.sum(F.size(F.coalesce("__set0", F.array())))).first()
    assert kept[0] == 40 and kept[1] <= 2 * 2 * 5
    table = tables.rolling_training_table(rows, TransactionSpec(date_col="day"), window)
    assert {r[0] for r in table.select("unique_list_tag").collect()} == {"a b"}


def test_a_written_rolling_table_stores_stretches_and_gives_every_day(spark, tx):
    for step in (1, 2):
        window = WindowSpec(2, 2, step)
        whole = tables.rolling_training_table(tx, SPEC, window)
        made = tables.write_rolling_training_table(tx, SPEC, f"stretches_{step}", window)
        for read in (made, written_table(spark, f"stretches_{step}")):
            assert read.dtypes == whole.dtypes
            assert sorted(map(str, read.collect())) == sorted(map(str, whole.collect()))
    stored = spark.read.parquet(*{f.rsplit("/", 1)[0] for f in made.inputFiles()})
    assert stored.agg(F.sum(pointintime.REPEATS)).first()[0] == whole.count()
    more = append_table(whole, "stretches_2")
    assert more.count() == 2 * whole.count()
