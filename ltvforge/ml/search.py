"""Seeded random search over model family, feature count and parameters.

All trials are drawn from the seed before any runs, so neither the machine nor the
order in which trials end changes them.  They run side by side and start with few
trees; the better third of each round goes on with three times as many, up to the
number drawn.  Models are scored and let go at once.  The winner is fitted again and
returned as one bundle of preprocessing, feature selection and model.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ltvforge.ml import models
from ltvforge.ml.preprocessing import Design
from ltvforge.operators import metrics

TRIAL_SCHEMA = "trial_number int, family string, n_features int, params string, validation_rmse double, is_best boolean"
#: Trees of a trial's first round; each later round has this many times more and keeps this share.
FIRST_TREES, GROWTH = 10, 3
#: Trials that run at the same time.
PARALLEL = 3

#: What each objective measures on rows with ``label`` and a prediction, and whether less is better.
OBJECTIVES: dict[str, tuple[Callable[[DataFrame], DataFrame], str, bool]] = {
    "minimize-rmse": (lambda rows: metrics.regression_objectives(rows, "label", "prediction"), "rmse", True),
    "minimize-mae": (lambda rows: metrics.regression_objectives(rows, "label", "prediction"), "mae", True),
    "minimize-rmsle": (lambda rows: metrics.regression_objectives(rows, "label", "prediction"), "rmsle", True),
    "maximize-weighted-f1": (lambda rows: metrics.weighted_f1(_with_class(rows), "label", "class"), "weighted_f1", False),
    "maximize-au-roc": (lambda rows: metrics.classification_objectives(_with_chance(rows), "label", "chance"), "auc_roc", False),
    "maximize-au-prc": (lambda rows: metrics.classification_objectives(_with_chance(rows), "label", "chance"), "auc_pr", False),
    "minimize-log-loss": (lambda rows: metrics.classification_objectives(_with_chance(rows), "label", "chance"), "log_loss", True),
}


def _with_chance(rows: DataFrame) -> DataFrame:
    return rows.withColumn("chance", vector_to_array("probability")[1])


def _with_class(rows: DataFrame) -> DataFrame:
    return rows.withColumn("class", (vector_to_array("probability")[1] > 0.5).cast("int"))


def objective_value(scored: DataFrame, objective: str) -> float | None:
    """The objective on scored rows with a ``label`` column; None if it isn't defined there."""
    measure, name, _ = OBJECTIVES[objective]
    return measure(scored).first()[name]


@dataclass
class Trial:
    number: int
    family: str
    n_features: int
    params: dict
    trees: int = 0
    score: float | None = None


@dataclass
class SearchResult:
    trials: DataFrame
    bundle: PipelineModel
    best_trial: int
    selected: list[str]


def draw_trials(n_trials: int, width: int, seed: int, families: tuple[str, ...], min_features: int, max_features: int) -> list[Trial]:
    rng = random.Random(seed)
    most = max(1, min(max_features, width))
    least = min(min_features, most)
    out = []
    for number in range(n_trials):
        family = rng.choice(list(families))
        out.append(Trial(number, family, rng.randint(least, most), models.sample_params(family, rng)))
    return out


def search(
    train: DataFrame,
    validate: DataFrame,
    design: Design,
    ranked_names: list[str],
    task: str,
    label: str,
    n_trials: int = 50,
    objective: str | None = None,
    seed: int = models.SEED,
    families: tuple[str, ...] = models.FAMILIES,
    min_features: int = 5,
    max_features: int = 50,
    parallel: int = PARALLEL,
) -> SearchResult:
    """Run ``n_trials`` and fit the best again on ``train``; the same rows and seed give the same result.

    Trials are ranked by ``objective`` on ``validate`` (by default RMSE, or weighted F1 for
    a binary label), ties to the earlier one.  Each keeps the ``n_features`` first of
    ``ranked_names``.  A trial's model has as many trees as the last round it ran in, recorded
    as ``fitted_trees``; the winner is fitted again with just those.
    """
    objective = objective or ("minimize-rmse" if task == models.REGRESSION else "maximize-weighted-f1")
    less_is_better = OBJECTIVES[objective][2]
    prepared = design.pipeline_model()
    rows = {
        split: prepared.transform(data).select("features", F.col(label).cast("double").alias("label")).persist()
        for split, data in (("train", train), ("validate", validate))
    }

    def fit(trial: Trial) -> tuple[VectorSlicer, object]:
        kept = set(ranked_names[: trial.n_features])
        slicer = VectorSlicer(inputCol="features", outputCol="selected", indices=[i for i, n in enumerate(design.names) if n in kept])
        params = {**trial.params, "n_estimators": trial.trees}
        estimator = models.make_estimator(models.ModelSpec(trial.family, task, params, features_col="selected", label_col="label", seed=seed))
        return slicer, estimator.fit(slicer.transform(rows["train"]))

    def run(trial: Trial) -> None:
        slicer, model = fit(trial)
        trial.score = objective_value(model.transform(slicer.transform(rows["validate"])), objective)

    def rank(trial: Trial) -> tuple:
        return trial.score is None, (trial.score or 0) * (1 if less_is_better else -1), trial.number

    trials = draw_trials(n_trials, len(design.names), seed, families, min_features, max_features)
    if not trials:
        raise ValueError("a search needs at least one trial")
    try:
        running, trees = trials, FIRST_TREES
        while running:
            for trial in running:
                trial.trees = min(trees, trial.params["n_estimators"])
            with ThreadPoolExecutor(parallel) as pool:
                list(pool.map(inheritable_thread_target(run), running))
            better = sorted(running, key=rank)[: len(running) // GROWTH]
            running = [t for t in better if t.trees < t.params["n_estimators"]]
            trees *= GROWTH
        best = min(trials, key=rank)
        slicer, model = fit(best)
    finally:
        for data in rows.values():
            data.unpersist()
    table = train.sparkSession.createDataFrame(
        [
            (t.number, t.family, t.n_features, json.dumps({**t.params, "fitted_trees": t.trees}, sort_keys=True), t.score, t is best)
            for t in trials
        ],
        TRIAL_SCHEMA,
    )
    kept = set(ranked_names[: best.n_features])
    return SearchResult(table, PipelineModel(stages=[*design.stages, slicer, model]), best.number, [n for n in design.names if n in kept])
