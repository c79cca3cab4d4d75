"""Model families, their parameter spaces and a common fit/predict interface.

Every family is an MLlib estimator, so fitting and scoring run on the
executors.  Tree ensembles cover random forests and two gradient-boosting
families: depth-limited boosting and leaf-limited boosting (a leaf budget
``L`` caps the depth at ``floor(log2 L)``).  Boosted families may stop early
on VALIDATE rows through MLlib's validation indicator.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ltvforge.ml.selection import log2_depth

SEED = 42
REGRESSION = "regression"
CLASSIFICATION = "classification"
FAMILIES = ("random_forest", "boosted_trees", "leaf_capped_boosted_trees")

# Default settings inside each family's search space.
DEFAULT_PARAMS = {
    "random_forest": {"n_estimators": 100, "max_depth": 6, "min_samples_split": 2, "min_samples_leaf": 2, "max_features": "sqrt"},
    "boosted_trees": {
        "n_estimators": 100, "learning_rate": 0.1, "max_depth": 4, "min_child_weight": 1,
        "subsample": 0.8, "colsample_bytree": 0.8,
    },
    "leaf_capped_boosted_trees": {
        "n_estimators": 100, "learning_rate": 0.1, "num_leaves": 31, "min_child_samples": 10,
        "subsample": 0.8, "colsample_bytree": 0.8,
    },
}


def sample_params(family: str, rng: random.Random) -> dict:
    """Draw one setting from a family's search space."""
    if family == "random_forest":
        return {
            "n_estimators": rng.randint(100, 1000),
            "max_depth": rng.randint(3, 20),
            "min_samples_split": rng.randint(2, 20),
            "min_samples_leaf": rng.randint(1, 10),
            "max_features": rng.choice(["sqrt", "log2"]),
        }
    common = {
        "n_estimators": rng.randint(100, 1000),
        "learning_rate": round(10 ** rng.uniform(-2, -0.5229), 5),
        "subsample": round(rng.uniform(0.6, 1.0), 3),
        "colsample_bytree": round(rng.uniform(0.6, 1.0), 3),
    }
    if family == "boosted_trees":
        return {**common, "max_depth": rng.randint(3, 10), "min_child_weight": rng.randint(1, 10)}
    if family == "leaf_capped_boosted_trees":
        return {**common, "num_leaves": rng.randint(20, 100), "min_child_samples": rng.randint(1, 20)}
    raise ValueError(f"unknown family {family!r}")


@dataclass
class ModelSpec:
    family: str
    task: str
    params: dict
    features_col: str = "features"
    label_col: str = "label"
    seed: int = SEED
    validation_col: str | None = None
    # For rows that stand for several: the column with their number, and its sum.
    weight_col: str | None = None
    weight: float = 0.0


def _least_leaf(spec: ModelSpec, rows: int) -> dict:
    """Settings for leaves of at least ``rows`` training rows, counted by weight if they have one."""
    if spec.weight_col is None:
        return {"minInstancesPerNode": rows}
    # MLlib takes shares below a half; a leaf of more leaves no room for a second one.
    return {"weightCol": spec.weight_col, "minInstancesPerNode": 1, "minWeightFractionPerNode": min(rows / spec.weight, 0.499)}


def make_estimator(spec: ModelSpec):
    """The MLlib estimator for a family, task and parameter setting."""
    p = {**DEFAULT_PARAMS[spec.family], **spec.params}
    common = {"featuresCol": spec.features_col, "labelCol": spec.label_col, "seed": spec.seed}
    if spec.family == "random_forest":
        # MLlib has no minimum-rows-to-split; a node with fewer than twice the
        # leaf minimum cannot split, so the split minimum raises the leaf minimum.
        leaf = max(int(p["min_samples_leaf"]), (int(p["min_samples_split"]) + 1) // 2)
        cls = RandomForestRegressor if spec.task == REGRESSION else RandomForestClassifier
        return cls(
            numTrees=int(p["n_estimators"]),
            maxDepth=min(int(p["max_depth"]), 30),
            **_least_leaf(spec, leaf),
            featureSubsetStrategy=p["max_features"],
            maxMemoryInMB=128,
            cacheNodeIds=True,
            **common,
        )
    if spec.family in ("boosted_trees", "leaf_capped_boosted_trees"):
        if spec.family == "boosted_trees":
            depth, leaf = int(p["max_depth"]), int(p["min_child_weight"])
        else:
            depth, leaf = log2_depth(int(p["num_leaves"])), int(p["min_child_samples"])
        cls = GBTRegressor if spec.task == REGRESSION else GBTClassifier
        extra = {"validationIndicatorCol": spec.validation_col} if spec.validation_col else {}
        return cls(
            maxIter=int(p["n_estimators"]),
            stepSize=float(p["learning_rate"]),
            maxDepth=depth,
            **_least_leaf(spec, leaf),
            subsamplingRate=float(p["subsample"]),
            featureSubsetStrategy=str(float(p["colsample_bytree"])) if float(p["colsample_bytree"]) < 1 else "all",
            cacheNodeIds=True,
            **extra,
            **common,
        )
    raise ValueError(f"unknown family {spec.family!r}")


def linear_regression(features_col: str, label_col: str, fit_intercept: bool = True) -> LinearRegression:
    """Ordinary least squares (no penalty) by the normal equations."""
    return LinearRegression(
        featuresCol=features_col, labelCol=label_col, regParam=0.0, elasticNetParam=0.0,
        fitIntercept=fit_intercept, solver="normal", standardization=False,
    )


def logistic_regression(features_col: str, label_col: str, max_iter: int = 1000) -> LogisticRegression:
    """Unpenalised logistic regression on already standardised features."""
    return LogisticRegression(
        featuresCol=features_col, labelCol=label_col, regParam=0.0, elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=max_iter, tol=1e-10, family="binomial",
    )


class NoUniqueFitError(ValueError):
    """The data do not determine the coefficients."""


def check_independent(rows: DataFrame, features_col: str) -> None:
    """Raise unless the features are linearly independent of each other and of the intercept."""
    matrix = Correlation.corr(rows, features_col).first()[0].toArray()
    if np.isnan(matrix).any() or np.linalg.eigvalsh(matrix)[0] < 1e-9:
        raise NoUniqueFitError("some features are constant or linear combinations of others")


def check_overlap(scored: DataFrame, label_col: str) -> None:
    """Raise when a fitted logistic model separates the classes, where no finite coefficients are best."""
    margin = vector_to_array("rawPrediction")[1] * F.when(F.col(label_col) > 0, 1.0).otherwise(-1.0)
    least, classes = scored.agg(F.min(margin), F.count_distinct(label_col)).first()
    if classes < 2 or least > 0:
        raise NoUniqueFitError("the features separate the classes, or there is only one")
