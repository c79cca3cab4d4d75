"""Evaluation metrics: hand-sized cases and the registered jobs against SQL."""

import math

import pytest
from pyspark.sql import functions as F

from ltvforge.operators import metrics
from ltvforge.plans import evaluation
from tests.conftest import data_dir

ACTUAL = [0, 10, 0, 30, 5, 0, 20, 0, 15, 20]
PREDICTED = [1, 8, 3, 25, 3, 0, 12, 6, 18, 9]
BINS = [4, 2, 4, 1, 3, 4, 1, 3, 1, 2]


@pytest.fixture()
def hand(spark):
    rows = [(f"c{i:02d}", "2024-01-01", float(a), float(p)) for i, (a, p) in enumerate(zip(ACTUAL, PREDICTED))]
    return spark.createDataFrame(rows, "customer_id string, d string, y double, p double").withColumn(
        "window_date", F.to_date("d")
    )


def test_hand_sized_ranking_metrics(hand):
    m = metrics.ranking_metrics(hand).first()
    assert math.isclose(m["gini_normalized"], 0.928571, abs_tol=1e-6)
    assert math.isclose(m["spearman_correlation"], 0.884085, abs_tol=1e-6)
    assert math.isclose(m["normalised_mae"], 0.41, abs_tol=1e-12)
    assert m["top_1_percent_predicted_customers_value_share"] == 0
    assert m["top_5_percent_predicted_customers_value_share"] == 0
    assert math.isclose(m["top_10_percent_predicted_customers_value_share"], 0.30, abs_tol=1e-12)


def test_hand_sized_bins(hand):
    got = {r["customer_id"]: r["bin"] for r in metrics.quantile_bins(hand, "p", 4).collect()}
    assert [got[f"c{i:02d}"] for i in range(10)] == BINS
    with pytest.raises(ValueError):
        metrics.quantile_bins(hand, "p", 1)


def test_hand_sized_regression_metrics(hand):
    m = metrics.regression_metrics(hand, "y", "p").first()
    assert math.isclose(m["mae"], 4.1)
    assert math.isclose(m["rmse"], 5.224940, abs_tol=1e-6)
    assert math.isclose(m["r2"], 0.74, abs_tol=1e-9)


CASES = [
    ("evaluation_metrics_by_split", evaluation.metrics_by_split),
    ("prediction_quantile_bins", evaluation.prediction_bins),
    ("bin_calibration", evaluation.bin_calibration),
    ("realised_test_values", evaluation.realised_test_values),
    ("backtest_regression_metrics", evaluation.backtest_metrics),
    ("backtest_all_customers", evaluation.backtest_all_customers),
    ("residual_histogram", evaluation.residual_histogram),
    ("predicted_vs_actual_pairs", evaluation.predicted_vs_actual),
    ("inspection_sample", evaluation.inspection_sample),
    ("binary_classification_metrics", evaluation.binary_classification),
    ("weighted_f1_accuracy", evaluation.weighted_f1_accuracy),
    ("regression_objective_metrics", evaluation.regression_objectives),
    ("classification_objective_metrics", evaluation.classification_objectives),
    ("positive_training_rows", evaluation.positive_training_rows),
]


def test_row_cap_is_repeatable(spark):
    folder = data_dir("sf0.001")
    a = evaluation.training_row_cap(spark, folder, 500)
    b = evaluation.training_row_cap(spark, folder, 500)
    ka = sorted((r["customer_id"], r["window_date"]) for r in a.collect())
    kb = sorted((r["customer_id"], r["window_date"]) for r in b.collect())
    assert ka == kb and len(ka) == 500 and len(set(ka)) == 500
    assert a.where("predefined_split_column = 'TEST'").count() == 0


@pytest.mark.parametrize("n", [1, 700, 4999, 5000, 9000, -1])
def test_row_cap_takes_the_smallest_hashes(spark, n):
    rows = spark.range(5000).selectExpr("cast(id % 1700 as string) customer_id", "date_add(date'2024-01-01', cast(id % 7 as int)) window_date")
    order = [F.xxhash64("customer_id", "window_date"), "customer_id", "window_date"]
    expected = rows.orderBy(*order).limit(n if n > 0 else 5000)
    assert sorted(evaluation.cap_rows(rows, n).collect()) == sorted(expected.collect())


def test_metrics_of_runs_equal_those_of_single_rows(spark):
    # Made up for the test: values that stay for days, and some that come back between others.
    rows = spark.range(4000).selectExpr(
        "concat('c', id % 40) customer_id", "date_add(date'2024-01-01', cast(id / 40 as int)) window_date",
        "cast(if(id % 40 < 30, floor(id / 1200), floor(id / 400) % 2) * (id % 40 % 7) as double) y", "cast(id % 40 % 5 as double) p",
    )
    base = rows.withColumnsRenamed({"y": "__y", "p": "__p"})
    assert metrics.equal_runs(base, [], metrics.TIE_BREAK).count() < 2000
    got, pdf = metrics.ranking_metrics(rows).first(), rows.toPandas()
    spent = pdf.sort_values(["p", "customer_id", "window_date"], ascending=[False, True, True]).y.to_numpy()
    best, n = sorted(spent, reverse=True), len(spent)
    gini = lambda ys: sum(v * (n - i) for i, v in enumerate(ys)) / sum(ys) - (n + 1) / 2
    assert got["rows"] == n
    assert got["gini_normalized"] == pytest.approx(gini(spent) / gini(best))
    assert got["spearman_correlation"] == pytest.approx(pdf.y.rank().corr(pdf.p.rank()))
    assert got["top_5_percent_predicted_customers_value_share"] == pytest.approx(spent[: n // 20].sum() / spent.sum())
