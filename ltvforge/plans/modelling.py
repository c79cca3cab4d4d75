"""Model jobs on the rolling training table: preprocessing, selection, fits, bundles and scoring.

All fits use TRAIN rows only; VALIDATE is reserved for choosing settings
(early stopping, search) and TEST for evaluation.  Fitted preprocessing and
models travel together as one MLlib ``PipelineModel`` bundle.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvforge.functions import round_half_even
from ltvforge.ml import models, penalised, preprocessing, search, selection
from ltvforge.ml.bundle import load_bundle, save_bundle
from ltvforge.operators import metrics
from ltvforge.plans import evaluation, retail
from ltvforge.session import workspace
from ltvforge.sources import append_table, replace_partition, replace_table, written_table

log = logging.getLogger(__name__)

# The rolling table's numeric and text feature columns.
NUMERIC_FEATURES = (
    "days_since_last_transaction", "days_since_first_transaction", "count_transactions",
    "avg_Total", "max_Total", "min_Total", "sum_Total",
    "avg_promo_code_used", "max_promo_code_used", "min_promo_code_used", "sum_promo_code_used",
    "n_distinct_sales_channel",
)
TEXT_FEATURES = ("unique_list_sales_channel",)
RFM_FEATURES = ("count_transactions", "days_since_last_transaction", "days_since_first_transaction", "sum_Total")
KEYS = ("customer_id", "window_date")
# Rows of a partition when a tree model is fitted.  Each partition sends the counts of every
# tree's nodes, so beyond some number of partitions they hold more rows instead.
FIT_PARTITION_ROWS = 25_000
FIT_PARTITIONS = 32
LARGE_PARTITION_ROWS = 250_000


def models_folder(spark: SparkSession) -> str:
    return f"{workspace(spark)}/models"


def _train(rows: DataFrame) -> DataFrame:
    return evaluation.split_rows(rows, "TRAIN")


# ---------------------------------------------------------------- preprocessing


def numeric_standardisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and population standard deviation of each numeric feature over TRAIN rows."""
    return preprocessing.standardisation_stats(_train(evaluation.training_rows(spark, source_dir)), NUMERIC_FEATURES)


def one_hot_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """TRAIN categories of the text feature, their order and one-hot slots."""
    return preprocessing.one_hot_categories(_train(evaluation.training_rows(spark, source_dir)), TEXT_FEATURES)


def design_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row's model input: standardised numerics then one-hot text, fitted on TRAIN."""
    rows = evaluation.training_rows(spark, source_dir)
    design = preprocessing.fit_design(_train(rows), NUMERIC_FEATURES, TEXT_FEATURES, standardise=True)
    return design.with_array(rows).select(*KEYS, "predefined_split_column", "features")


def variance_features(spark: SparkSession, source_dir: str, threshold: float = 0.0) -> DataFrame:
    """Numeric features kept by a TRAIN variance threshold."""
    return selection.variance_filter(_train(evaluation.training_rows(spark, source_dir)), NUMERIC_FEATURES, threshold)


def f_regression_ranking(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Numeric features ranked by their F statistic against future value on TRAIN; top ``k`` selected."""
    train = _train(evaluation.training_rows(spark, source_dir))
    return selection.f_regression_scores(train, NUMERIC_FEATURES, "future_value", k)


def one_hot_slots(design: preprocessing.Design) -> dict[str, tuple[str, str]]:
    """The text column and the category behind each one-hot slot of a design."""
    parts = {name: tuple(name.split("=", 1)) for name in design.names if "=" in name}
    return {name: part for name, part in parts.items() if part[0] in design.text}


def mutual_info_ranking(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """All model inputs (numerics and one-hot slots) ranked by binned mutual information with future value."""
    train = _train(evaluation.training_rows(spark, source_dir))
    design = preprocessing.fit_design(train, NUMERIC_FEATURES, TEXT_FEATURES, standardise=False)
    return selection.mutual_info_scores(train, design.names, "future_value", k, flags=one_hot_slots(design))


def feature_selection_apply(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Every row projected onto the features an F-test selector fitted on TRAIN kept, in long form."""
    rows = evaluation.training_rows(spark, source_dir)
    selector = selection.FeatureSelector()
    selector.fit_scores(selection.f_regression_scores(_train(rows), NUMERIC_FEATURES, "future_value", k))
    kept = selector.selected_features()
    log.info("selected features: %s", kept)
    replace_table(spark.createDataFrame([(n, i + 1) for i, n in enumerate(kept)], "feature string, rank int"), "selected_features")
    return selector.long_form(rows, KEYS)


# ---------------------------------------------------------------- linear models


def _coefficients(spark: SparkSession, names, intercept: float, coefs) -> DataFrame:
    rows = [("intercept", float(intercept))] + [(n, float(c)) for n, c in zip(names, coefs)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def linear_regression_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares coefficients of future value on recency, frequency, tenure and spend (TRAIN)."""
    train = _train(evaluation.training_rows(spark, source_dir))
    design = preprocessing.fit_design(train, RFM_FEATURES, standardise=False)
    rows = design.pipeline_model().transform(train)
    models.check_independent(rows, "features")
    model = models.linear_regression("features", "future_value").fit(rows)
    return _coefficients(spark, RFM_FEATURES, model.intercept, model.coefficients.toArray())


def logistic_regression_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpenalised logistic coefficients of the buy-again label on standardised RFM features (TRAIN)."""
    train = _train(evaluation.training_rows(spark, source_dir))
    design = preprocessing.fit_design(train, RFM_FEATURES, standardise=True)
    labelled = train.withColumn("label", F.col("future_value_classification").cast("double"))
    rows = design.pipeline_model().transform(labelled)
    models.check_independent(rows, "features")
    model = models.logistic_regression("features", "label").fit(rows)
    models.check_overlap(model.transform(rows), "label")
    return _coefficients(spark, RFM_FEATURES, model.intercept, model.coefficients.toArray())


PENALTIES = {"l1": 1.0, "l2": 0.0, "elasticnet": 0.5}


def penalised_logistic_regression(
    spark: SparkSession, source_dir: str, penalties: Mapping[str, float] = PENALTIES, c: float = 1.0
) -> DataFrame:
    """Buy-again coefficients on all features under each penalty, given by name and elastic-net mix (TRAIN)."""
    train = _train(evaluation.training_rows(spark, source_dir))
    design = preprocessing.fit_design(train, NUMERIC_FEATURES, TEXT_FEATURES, standardise=True)
    rows = design.pipeline_model().transform(train).select("features", "future_value_classification").persist()
    out, start = [], None
    try:
        for penalty, mix in penalties.items():
            fit = penalised.fit_penalised(rows, "features", "future_value_classification", mix, c, start)
            start = np.r_[fit.intercept, fit.coefficients]
            out += [(penalty, t, float(w), fit.objective) for t, w in zip(["intercept", *design.names], start, strict=True)]
    finally:
        rows.unpersist()
    return spark.createDataFrame(out, "penalty string, term string, coefficient double, objective double")


# ---------------------------------------------------------------- tree models


def tree_bundle(train: DataFrame, family: str, task: str, params: dict | None = None, validation: DataFrame | None = None) -> tuple[PipelineModel, preprocessing.Design]:
    """Fit design (NULL numerics as 0, one-hot text) and a tree model on ``train`` as one bundle.

    With ``validation`` rows, boosted families stop adding rounds when the
    validation error stops improving.
    """
    design = tree_design(train, NUMERIC_FEATURES, TEXT_FEATURES)
    label = "future_value" if task == models.REGRESSION else "future_value_classification"
    data, val_col = train, None
    if validation is not None and family != "random_forest":
        val_col = "__is_validation"
        data = data.withColumn(val_col, F.lit(False)).unionByName(validation.withColumn(val_col, F.lit(True)))
    spec = models.ModelSpec(family, task, params or {}, validation_col=val_col)
    return fit_trees(data.withColumn("label", F.col(label).cast("double")), design, spec), design


def tree_design(train: DataFrame, numeric: Sequence[str], text: Sequence[str], single_rows: int = preprocessing.SINGLE_ROWS, **options) -> preprocessing.Design:
    """The design of a tree model, with thresholds if ``train`` has more than ``single_rows`` rows."""
    large = train.count() > single_rows
    thresholds = preprocessing.threshold_values(train, numeric, KEYS) if large else None
    return preprocessing.fit_design(train, numeric, text, standardise=False, thresholds=thresholds, **options)


def fit_trees(
    rows: DataFrame, design: preprocessing.Design, spec: models.ModelSpec, texts: Sequence[str] = (), after: Sequence = (),
    single_rows: int = preprocessing.SINGLE_ROWS,
) -> PipelineModel:
    """Fit a tree model and return it with all that its rows need before it.

    With a design that has thresholds, rows that no split can tell apart are merged first, so
    a fit grows with the number of different histories, not of days.  ``after`` holds
    transformers between the design and the model, which read ``texts``.
    """
    if not design.ranged:
        return Pipeline(stages=[*design.stages, *after, models.make_estimator(spec)]).fit(spread(rows))
    learnt = rows.where(~F.col(spec.validation_col)).count() if spec.validation_col else rows.count()
    # A class has no mean, so rows of different classes stay apart.
    apart = [*texts, *(["__class"] if spec.task == models.CLASSIFICATION else []), *([spec.validation_col] if spec.validation_col else [])]
    classed = rows.withColumn("__class", F.col(spec.label_col))
    merged = preprocessing.merge_alike(classed, design, spec.label_col, apart, most=-(-learnt // single_rows)).persist()
    # Merged rows hold each number's range already.
    inputs = PipelineModel(stages=[*design.encoding, *after]).transform(spread(merged, keys=merged.columns))
    kept = [spec.features_col, spec.label_col, preprocessing.WEIGHT, *([spec.validation_col] if spec.validation_col else [])]
    inputs = inputs.select(*kept).persist()
    try:
        weighted = replace(spec, weight_col=preprocessing.WEIGHT, weight=float(learnt))
        model = models.make_estimator(weighted).fit(inputs)
    finally:
        inputs.unpersist()
        merged.unpersist()
    return PipelineModel(stages=[*design.stages, *after, model])


def spread(df: DataFrame, partition_rows: int = FIT_PARTITION_ROWS, keys: Sequence[str] = KEYS) -> DataFrame:
    """Partition and order training rows by their content alone.

    Tree learners draw their samples partition by partition, so this makes a fit
    independent of the number of cores and of how the rows were stored.
    """
    rows = df.count()
    partitions = max(min(rows // partition_rows + 1, FIT_PARTITIONS), rows // LARGE_PARTITION_ROWS)
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


def _regression_predictions(bundle: PipelineModel, rows: DataFrame) -> DataFrame:
    return bundle.transform(rows).select(*KEYS, F.col("prediction").cast("double").alias("prediction"))


def _classifier_scores(bundle: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = bundle.transform(rows)
    p1 = vector_to_array("probability")[1]
    return scored.select(*KEYS, p1.alias("probability"), (p1 > 0.5).cast("int").alias("prediction"))


def _fit_regressor(spark: SparkSession, source_dir: str, family: str) -> DataFrame:
    rows = evaluation.training_rows(spark, source_dir)
    validation = evaluation.split_rows(rows, "VALIDATE") if family != "random_forest" else None
    bundle, _ = tree_bundle(_train(rows), family, models.REGRESSION, validation=validation)
    return _regression_predictions(bundle, evaluation.split_rows(rows, "TEST"))


def _fit_classifier(spark: SparkSession, source_dir: str, family: str) -> DataFrame:
    rows = evaluation.training_rows(spark, source_dir)
    validation = evaluation.split_rows(rows, "VALIDATE") if family != "random_forest" else None
    bundle, _ = tree_bundle(_train(rows), family, models.CLASSIFICATION, validation=validation)
    return _classifier_scores(bundle, evaluation.split_rows(rows, "TEST"))


def random_forest_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random forest of future value fitted on TRAIN, predicting every TEST row."""
    return _fit_regressor(spark, source_dir, "random_forest")


def boosted_trees_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Depth-limited gradient boosting of future value (early stopping on VALIDATE), predicting TEST."""
    return _fit_regressor(spark, source_dir, "boosted_trees")


def leaf_capped_boosted_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leaf-limited gradient boosting of future value, predicting TEST."""
    return _fit_regressor(spark, source_dir, "leaf_capped_boosted_trees")


def random_forest_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random forest of the buy-again label fitted on TRAIN, scoring TEST."""
    return _fit_classifier(spark, source_dir, "random_forest")


def boosted_trees_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Depth-limited boosted classifier of the buy-again label, scoring TEST."""
    return _fit_classifier(spark, source_dir, "boosted_trees")


def leaf_capped_boosted_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leaf-limited boosted classifier of the buy-again label, scoring TEST."""
    return _fit_classifier(spark, source_dir, "leaf_capped_boosted_trees")


def feature_importance(bundle: PipelineModel, names) -> DataFrame:
    """Importance of each model input of a fitted tree bundle, ranked (ties by name)."""
    spark = SparkSession.getActiveSession()
    imp = bundle.stages[-1].featureImportances.toArray()
    rows = sorted(((n, float(v)) for n, v in zip(names, imp)), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(rows)], "feature string, importance double, rank int")


def feature_importance_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """What drives the random forest's predicted value: per-input importance, ranked."""
    rows = evaluation.training_rows(spark, source_dir)
    bundle, design = tree_bundle(_train(rows), "random_forest", models.REGRESSION)
    return feature_importance(bundle, design.names)


def _two_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """TEST rows with both steps' predictions and the labels."""
    rows = evaluation.training_rows(spark, source_dir)
    train, test = _train(rows), evaluation.split_rows(rows, "TEST")
    classifier, _ = tree_bundle(train, "random_forest", models.CLASSIFICATION)
    regressor, _ = tree_bundle(train.where("future_value_classification = 1"), "random_forest", models.REGRESSION)
    chance = vector_to_array("probability")[1]
    labels = ("future_value", "future_value_classification")
    # One pass: the second model scores what the first one returns.
    first = classifier.transform(test).select(*test.columns, chance.alias("__chance"))
    return regressor.transform(first).select(
        *KEYS, F.col("__chance").alias("probability"), F.col("prediction").cast("double").alias("conditional_value"),
        (F.col("__chance") * F.col("prediction")).alias("expected_value"), *labels,
    )


TWO_STEP_COLUMNS = (*KEYS, "probability", "conditional_value", "expected_value")


def step_metrics(scored: DataFrame) -> DataFrame:
    """Each step of a scored two-step model on its own, a row for each metric.

    The classifier is measured on all rows, the regressor on those whose customer bought again.
    """
    bought = F.col("future_value_classification")
    guessed = scored.withColumn("guess", (F.col("probability") > 0.5).cast("int"))
    steps = {
        "classification": (metrics.binary_metrics(guessed, "future_value_classification", "guess"), ["accuracy", "precision", "recall", "f1"]),
        "regression": (metrics.regression_metrics(scored.where(bought == 1), "future_value", "conditional_value"), ["mae", "mape", "rmse", "r2"]),
    }
    long = [
        wide.select(F.lit(step).alias("step"), "rows", *names).unpivot(["step", "rows"], names, "metric", "value")
        for step, (wide, names) in steps.items()
    ]
    return long[0].unionByName(long[1]).select("step", "metric", "rows", "value")


def two_step_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classifier for buying again times a regressor fitted on positive TRAIN rows.

    Also writes the metrics of each step to ``two_step_metrics``.
    """
    scored = replace_table(_two_step(spark, source_dir), "two_step_predictions")
    replace_table(step_metrics(scored), "two_step_metrics")
    return scored.select(*TWO_STEP_COLUMNS)


def two_step_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Will the customer buy again, and how much if so: the metrics of each step of the two-step model."""
    two_step_model(spark, source_dir)
    return written_table(spark, "two_step_metrics")


def two_step_step_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The steps' metrics side by side: one row for the classifier, one for the regressor."""
    names = ["accuracy", "precision", "recall", "f1", "mae", "mape", "rmse", "r2"]
    wide = two_step_metrics(spark, source_dir).groupBy("step", "rows").pivot("metric", names).agg(F.first("value"))
    step = F.when(F.col("step") == "classification", "classifier").otherwise("regressor")
    return wide.select(step.alias("step"), "rows", *names)


# ---------------------------------------------------------------- bundles and scoring

REGRESSION_BUNDLE = "random_forest_regression"


def fit_and_save_regression_bundle(spark: SparkSession, source_dir: str, name: str = REGRESSION_BUNDLE) -> PipelineModel:
    """Fit the random forest regression bundle on TRAIN and save it under ``name``."""
    rows = evaluation.training_rows(spark, source_dir)
    bundle, _ = tree_bundle(_train(rows), "random_forest", models.REGRESSION)
    save_bundle(bundle, models_folder(spark), name)
    return bundle


def model_bundle_roundtrip(spark: SparkSession, source_dir: str, name: str = REGRESSION_BUNDLE) -> DataFrame:
    """Save a fitted bundle, load it back by name and score TEST with the loaded one."""
    fit_and_save_regression_bundle(spark, source_dir, name)
    loaded = load_bundle(spark, models_folder(spark), name)
    test = evaluation.split_rows(evaluation.training_rows(spark, source_dir), "TEST")
    return _regression_predictions(loaded, test)


def saved_model_evaluation(spark: SparkSession, source_dir: str, model_id: str = REGRESSION_BUNDLE, number_bins: int = 10) -> DataFrame:
    """Evaluate a saved bundle on TEST as it is and append its row to the evaluation log.

    An unknown ``model_id`` is an error and logs nothing.
    """
    started = dt.datetime.now()
    bundle = load_bundle(spark, models_folder(spark), model_id)
    test = evaluation.split_rows(evaluation.training_rows(spark, source_dir), "TEST")
    scored = bundle.transform(test).withColumn("predicted_value", F.col("prediction").cast("double"))
    return evaluation.log_evaluation(evaluation.evaluation_row(scored, model_id, number_bins=number_bins, started=started))


def score_batch(bundle: PipelineModel, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keys, the columns of ``keep`` and ``future_value_predicted`` with negative predictions clamped to 0."""
    scored = bundle.transform(rows)
    p = F.col("prediction").cast("double")
    return scored.select(
        "customer_id", "lookahead_start", "lookahead_stop", *keep,
        F.when(p < 0, F.lit(0.0)).otherwise(p).alias("future_value_predicted"),
    )


def score_frame(bundle: PipelineModel, rows: DataFrame, round_places: int = 2) -> DataFrame:
    """Keys and ``predicted_value`` rounded half to even on the stored double, negatives kept."""
    scored = bundle.transform(rows)
    return scored.select(
        "customer_id", "lookahead_start", "lookahead_stop",
        round_half_even(F.col("prediction").cast("double"), round_places).alias("predicted_value"),
    )


def batch_scoring(spark: SparkSession, source_dir: str, bundle_name: str = REGRESSION_BUNDLE) -> DataFrame:
    """Score the current scoring table, clamp negatives and append to ``batch_predictions``."""
    bundle = load_bundle(spark, models_folder(spark), bundle_name)
    scoring = retail.current_scoring(spark, source_dir)
    df = score_batch(bundle, scoring)
    append_table(df, "batch_predictions")
    return df


def frame_scoring(spark: SparkSession, source_dir: str, bundle_name: str = REGRESSION_BUNDLE) -> DataFrame:
    """Score TEST feature rows, round to cents, append to ``frame_predictions`` and return them."""
    bundle = load_bundle(spark, models_folder(spark), bundle_name)
    test = evaluation.split_rows(evaluation.training_rows(spark, source_dir), "TEST")
    df = score_frame(bundle, test)
    append_table(df, "frame_predictions")
    return df


def recurring_scoring_run(spark: SparkSession, source_dir: str, bundle_name: str = REGRESSION_BUNDLE) -> DataFrame:
    """The scheduled job: checks, current scoring rows, then this run date's predictions.

    The predictions table is partitioned by ``run_date``; a run replaces only
    its own date, so re-running a date leaves one row per customer for it.
    """
    retail.data_checks(spark, source_dir)
    bundle = load_bundle(spark, models_folder(spark), bundle_name)
    scoring = retail.current_scoring(spark, source_dir)
    preds = score_frame(bundle, scoring).withColumn("run_date", F.date_sub(F.col("lookahead_start"), 1))
    written = replace_partition(preds, "scheduled_predictions", "run_date")
    run_date = scoring.select(F.max("window_date")).first()[0]
    return written.where(F.col("run_date") == F.lit(run_date)).select(
        "run_date", "customer_id", "lookahead_start", "lookahead_stop", "predicted_value"
    )


def roc_auc(scored: DataFrame, label: str, prob: str) -> float:
    """Area under ROC of a probability column (exact, no binning)."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=prob, labelCol=label, metricName="areaUnderROC", numBins=0)
    return ev.evaluate(scored.withColumn(label, F.col(label).cast("double")))



# ---------------------------------------------------------------- search and training runs

SEARCH_BUNDLE = "search_winner"


def _search(rows: DataFrame, target: str, n_trials: int, numeric, text, objective: str | None = None) -> search.SearchResult:
    task = models.CLASSIFICATION if target == "future_value_classification" else models.REGRESSION
    train, validate = spread(_train(rows)), spread(evaluation.split_rows(rows, "VALIDATE"))
    design = preprocessing.fit_design(train, numeric, text, standardise=True)
    ranked = selection.mutual_info_scores(
        train, design.names, target, k=None, discrete_target=(task == models.CLASSIFICATION), flags=one_hot_slots(design)
    )
    ranked_names = [r["feature"] for r in ranked.orderBy("rank").collect()]
    return search.search(train, validate, design, ranked_names, task, target, n_trials, objective)


def model_search(
    spark: SparkSession, source_dir: str, target: str = "future_value", n_trials: int = 50, bundle_name: str = SEARCH_BUNDLE
) -> DataFrame:
    """Seeded search scored on VALIDATE; writes ``model_trials`` and saves the winner's bundle."""
    rows = evaluation.training_rows(spark, source_dir)
    result = _search(rows, target, n_trials, NUMERIC_FEATURES, TEXT_FEATURES)
    save_bundle(result.bundle, models_folder(spark), bundle_name)
    log.info("search winner: trial %d with features %s", result.best_trial, result.selected)
    return replace_table(result.trials, "model_trials")


def feature_columns(rows: DataFrame, target: str) -> tuple[list[str], list[str]]:
    """Every usable feature column: not an id, date, split or either target (the other would leak)."""
    from ltvforge.operators.typing import BOOLEAN, NUMERIC, STRING, kind_of

    excluded = {*KEYS, "lookback_start", "lookahead_start", "lookahead_stop", "predefined_split_column",
                "future_value", "future_value_classification"}
    numeric, text = [], []
    for f in rows.schema.fields:
        if f.name in excluded:
            continue
        kind = kind_of(f.dataType)
        if kind in (NUMERIC, BOOLEAN):
            numeric.append(f.name)
        elif kind == STRING:
            text.append(f.name)
    return numeric, text


REGRESSION_OBJECTIVES = ("minimize-rmse", "minimize-mae", "minimize-rmsle")
CLASSIFICATION_OBJECTIVES = ("maximize-au-roc", "maximize-au-prc", "minimize-log-loss")


def automatic_training(
    spark: SparkSession,
    source_dir: str,
    target: str = "future_value",
    objective: str | None = None,
    n_trials: int = 20,
    bundle_name: str = "automatic_model",
) -> DataFrame:
    """Train on every feature column, honouring the predefined split, for the given objective.

    The best of ``n_trials`` by the objective on VALIDATE is saved as a bundle, its feature
    importances are written to ``automatic_model_importance``, and one row reports the
    objective on VALIDATE and TEST.
    """
    regression = target != "future_value_classification"
    allowed = REGRESSION_OBJECTIVES if regression else CLASSIFICATION_OBJECTIVES
    objective = objective or allowed[0]
    if objective not in allowed:
        raise ValueError(f"objective {objective!r} does not fit target {target}; use one of {allowed}")
    rows = evaluation.training_rows(spark, source_dir)
    result = _search(rows, target, n_trials, *feature_columns(rows, target), objective)
    save_bundle(result.bundle, models_folder(spark), bundle_name)
    replace_table(feature_importance(result.bundle, result.selected), "automatic_model_importance")
    reached = [
        search.objective_value(result.bundle.transform(evaluation.split_rows(rows, split)).withColumn("label", F.col(target).cast("double")), objective)
        for split in ("VALIDATE", "TEST")
    ]
    return spark.createDataFrame(
        [(bundle_name, target, objective, n_trials, *reached)],
        "model_id string, target string, objective string, trials bigint, validation_objective double, test_objective double",
    )


def end_to_end_training_run(spark: SparkSession, source_dir: str, n_trials: int = 50, bundle_name: str = SEARCH_BUNDLE) -> DataFrame:
    """Checks, training table, search, saved winner and one appended evaluation row.

    A failed check raises before any model or log row is written.
    """
    retail.data_checks(spark, source_dir)
    retail.rolling_training(spark, source_dir)
    model_search(spark, source_dir, n_trials=n_trials, bundle_name=bundle_name)
    return saved_model_evaluation(spark, source_dir, bundle_name)
