"""Preprocessing, selection and models fitted on TRAIN rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ltvforge.ml import models, selection
from ltvforge.plans import evaluation, modelling
from tests.conftest import data_dir

FOLDER = "sf0.001"

CASES = [
    ("numeric_standardisation", modelling.numeric_standardisation),
    ("one_hot_encoding", modelling.one_hot_encoding),
    ("variance_feature_filter", modelling.variance_features),
    ("f_regression_ranking", modelling.f_regression_ranking),
    ("feature_selection_apply", modelling.feature_selection_apply),
]


def _train_matrix(spark, cols, label):
    rows = evaluation.split_rows(evaluation.training_rows(spark, data_dir(FOLDER)), "TRAIN")
    pdf = rows.select(*cols, label).toPandas()
    pdf["sum_Total"] = pdf["sum_Total"].fillna(0.0)
    return pdf[list(cols)].to_numpy(dtype=float), pdf[label].to_numpy(dtype=float)


def test_linear_regression_is_least_squares(spark):
    got = {r["term"]: r["coefficient"] for r in modelling.linear_regression_fit(spark, data_dir(FOLDER)).collect()}
    x, y = _train_matrix(spark, modelling.RFM_FEATURES, "future_value")
    design = np.column_stack([np.ones(len(x)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    expected = dict(zip(["intercept", *modelling.RFM_FEATURES], beta))
    for term, value in expected.items():
        assert got[term] == pytest.approx(value, rel=1e-6, abs=1e-6)


def test_logistic_regression_maximises_likelihood(spark):
    got = modelling.logistic_regression_fit(spark, data_dir(FOLDER)).collect()
    coef = np.array([r["coefficient"] for r in got])
    x, y = _train_matrix(spark, modelling.RFM_FEATURES, "future_value_classification")
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0) == 0, 1, x.std(axis=0))
    design = np.column_stack([np.ones(len(z)), z])
    p = 1 / (1 + np.exp(-design @ coef))
    gradient = design.T @ (y - p) / len(y)
    assert np.max(np.abs(gradient)) < 1e-5


def test_random_forest_beats_mean_and_repeats(spark):
    folder = data_dir(FOLDER)
    rows = evaluation.training_rows(spark, folder)
    first = modelling.random_forest_regression(spark, folder)
    second = modelling.random_forest_regression(spark, folder)
    assert sorted(first.collect()) == sorted(second.collect())
    test = evaluation.split_rows(rows, "TEST").select(*modelling.KEYS, "future_value")
    mean = evaluation.split_rows(rows, "TRAIN").agg(F.avg("future_value")).first()[0]
    joined = first.join(test, list(modelling.KEYS))
    err = joined.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("future_value")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("future_value")) ** 2)).alias("mean"),
    ).first()
    assert joined.count() == test.count()
    assert err["model"] < err["mean"]


@pytest.mark.parametrize("job", [modelling.boosted_trees_classifier, modelling.leaf_capped_boosted_classifier])
def test_classifiers_rank_better_than_chance(spark, job):
    folder = data_dir(FOLDER)
    scored = job(spark, folder)
    test = evaluation.split_rows(evaluation.training_rows(spark, folder), "TEST")
    joined = scored.join(test.select(*modelling.KEYS, "future_value_classification"), list(modelling.KEYS))
    assert joined.where("probability < 0 or probability > 1").count() == 0
    assert joined.where("prediction != cast(probability > 0.5 as int)").count() == 0
    assert modelling.roc_auc(joined, "future_value_classification", "probability") > 0.5


def test_importances_sum_to_one(spark):
    table = modelling.feature_importance_table(spark, data_dir(FOLDER)).collect()
    assert sum(r["importance"] for r in table) == pytest.approx(1.0, abs=1e-9)
    assert sorted(r["rank"] for r in table) == list(range(1, len(table) + 1))
    assert any(r["feature"].startswith("unique_list_sales_channel=") for r in table)


def test_two_step_expected_value(spark):
    out = modelling.two_step_model(spark, data_dir(FOLDER))
    assert out.where("abs(expected_value - probability * conditional_value) > 0").count() == 0
    assert out.where("probability < 0 or probability > 1").count() == 0


def test_selector_must_be_fitted(spark):
    with pytest.raises(selection.SelectorNotFittedError):
        selection.FeatureSelector().selected_features()


def test_the_objective_ranks_automatic_training(spark):
    folder = data_dir(FOLDER)
    runs = [modelling.automatic_training(spark, folder, "future_value_classification", "maximize-au-roc", 2).first() for _ in range(2)]
    assert runs[0] == runs[1] and 0.5 < runs[0].validation_objective <= 1
    with pytest.raises(ValueError, match="does not fit"):
        modelling.automatic_training(spark, folder, "future_value", "maximize-au-roc")


def test_steps_are_measured_on_their_own_rows(spark):
    folder = data_dir(FOLDER)
    scored = modelling.two_step_model(spark, folder).toPandas()
    test = evaluation.split_rows(evaluation.training_rows(spark, folder), "TEST").toPandas()
    both = scored.merge(test, on=list(modelling.KEYS))
    found = {(r.step, r.metric): (r.rows, r.value) for r in modelling.written_table(spark, "two_step_metrics").collect()}
    assert len(found) == 8
    right = ((both.probability > 0.5) == (both.future_value_classification == 1)).mean()
    assert found["classification", "accuracy"] == (len(test), pytest.approx(right))
    bought = both[both.future_value_classification == 1]
    error = (bought.conditional_value - bought.future_value).abs().mean()
    assert found["regression", "mae"] == (len(bought), pytest.approx(error))


def test_scoring_clamps_and_rounds(spark):
    folder = data_dir(FOLDER)
    modelling.fit_and_save_regression_bundle(spark, folder)
    batch = modelling.batch_scoring(spark, folder)
    assert batch.where("future_value_predicted < 0").count() == 0
    frame = modelling.frame_scoring(spark, folder).collect()
    assert all(r["predicted_value"] == round(r["predicted_value"], 2) for r in frame)
