"""Feature selectors fitted on TRAIN rows: variance filter, F-test and mutual information.

Scores are Spark aggregates over the training rows; the resulting score
table has one row per feature, so ranking it is cheap whatever the data size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.feature import QuantileDiscretizer, VectorSlicer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class SelectorNotFittedError(RuntimeError):
    """A selector was applied before it was fitted."""


def variance_filter(train: DataFrame, numeric: Sequence[str], threshold: float = 0.0) -> DataFrame:
    """Population variance per feature; kept when it exceeds ``threshold`` (NULL variance is not kept)."""
    wide = train.agg(*[F.var_pop(F.col(c).cast("double")).alias(c) for c in numeric])
    stacked = ", ".join(f"'{c}', `{c}`" for c in numeric)
    long = wide.selectExpr(f"stack({len(numeric)}, {stacked}) as (feature, variance)")
    return long.select("feature", "variance", F.coalesce(F.col("variance") > threshold, F.lit(False)).alias("kept"))


def _rank_scores(scores: DataFrame, score: str, k: int | None) -> DataFrame:
    # One row per feature: a global window over this table is a handful of rows.
    order = Window.orderBy(F.col(score).isNull(), F.col(score).desc(), F.col("feature"))
    ranked = scores.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.withColumn("selected", F.col("rank") <= (k if k is not None else F.lit(1 << 30)))


def f_regression_scores(train: DataFrame, numeric: Sequence[str], target: str, k: int | None = 5) -> DataFrame:
    """Univariate F statistic ``r^2 / (1 - r^2) * (m - 2)`` per feature against ``target``.

    Over the rows where the feature is present (``m`` of them); NULL when the
    feature or the target is constant there or ``m < 3``.
    """
    y = F.col(target).cast("double")
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        yy = F.when(x.isNotNull(), y)
        aggs += [
            F.count(F.when(y.isNotNull(), x)).alias(f"{c}__m"),
            F.covar_pop(x, y).alias(f"{c}__cov"),
            F.stddev_pop(F.when(y.isNotNull(), x)).alias(f"{c}__sx"),
            F.stddev_pop(yy).alias(f"{c}__sy"),
        ]
    wide = train.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}__m`, `{c}__cov`, `{c}__sx`, `{c}__sy`" for c in numeric)
    long = wide.selectExpr(f"stack({len(numeric)}, {stacked}) as (feature, m, cov, sx, sy)")
    r = F.col("cov") / (F.col("sx") * F.col("sy"))
    ok = (F.col("sx") > 0) & (F.col("sy") > 0) & (F.col("m") >= 3)
    f = F.when(ok & (F.abs(r) < 1), r * r / (1 - r * r) * (F.col("m") - 2)).when(ok, F.lit(float("inf")))
    return _rank_scores(long.select("feature", f.alias("f_score")), "f_score", k)


def mutual_info_scores(
    train: DataFrame,
    features: Sequence[str],
    target: str,
    k: int | None = 10,
    bins: int = 10,
    discrete_target: bool = False,
    flags: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Mutual information (nats) between each feature and the target, from quantile bins.

    Numeric features (and a continuous target) are cut into ``bins``
    approximate-quantile bins fitted on ``train``; NULL is a bin of its own.  A
    column of at most ``bins`` values keeps each as a bin, so a rare flag counts.
    ``flags`` gives the text column and the value of each feature that says whether a row
    has that value.  They are counted from the column's values, so rows are not repeated
    for each of them.
    """
    flags = dict(flags or {})
    feats = [c for c in features if c not in flags]
    texts = list(dict.fromkeys(column for column, _ in flags.values()))
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(f"__f{i}") for i, c in enumerate(feats)]
    ycol = F.col(target).cast("double").alias("__y")
    data = train.select(*cols, ycol, *[F.col(c).alias(f"__t{i}") for i, c in enumerate(texts)]).where(F.col("__y").isNotNull())
    ins = [f"__f{i}" for i in range(len(feats))]
    outs = [f"__b{i}" for i in range(len(feats))]
    if not discrete_target:
        ins.append("__y")
        outs.append("__yb")
    # Sketches of the default precision stay small and are as good as exact for so few values.
    distinct = data.agg(F.count("*"), *[F.approx_count_distinct(c).alias(c) for c in ins]).first()
    few = [(i, o) for i, o in zip(ins, outs) if distinct[i] <= bins]
    many = [(i, o) for i, o in zip(ins, outs) if distinct[i] > bins]
    binned = data.withColumns({o: F.col(i) for i, o in few})
    if many:
        disc = QuantileDiscretizer(
            inputCols=[i for i, _ in many], outputCols=[o for _, o in many], numBuckets=bins, handleInvalid="keep", relativeError=1e-3
        )
        binned = disc.fit(binned).transform(binned)
    ybin = (F.col("__yb") if not discrete_target else F.col("__y")).alias("yb")
    counts = []
    if feats:
        numbered = binned.select(ybin, F.posexplode(F.array(*[f"__b{i}" for i in range(len(feats))])).alias("at", "xb"))
        counted = numbered.groupBy("at", "xb", "yb").agg(F.count(F.lit(1)).alias("nxy"))
        counts.append(counted.select(F.element_at(F.array(*map(F.lit, feats)), F.col("at") + 1).alias("feature"), "xb", "yb", "nxy"))
    for i, text in enumerate(texts):
        values = binned.groupBy(F.col(f"__t{i}").alias("value"), ybin).agg(F.count(F.lit(1)).alias("rows"))
        made = [
            F.struct(F.lit(c).alias("feature"), F.col("value").eqNullSafe(F.lit(value)).cast("double").alias("xb"))
            for c, (column, value) in flags.items() if column == text and c in features
        ]
        long = values.select("yb", "rows", F.explode(F.array(*made)).alias("__p")).select("__p.feature", "__p.xb", "yb", "rows")
        counts.append(long.groupBy("feature", "xb", "yb").agg(F.sum("rows").alias("nxy")))
    joint = reduce(DataFrame.unionByName, counts)
    wx = Window.partitionBy("feature", "xb")
    wy = Window.partitionBy("feature", "yb")
    wf = Window.partitionBy("feature")
    j = joint.select(
        "feature",
        "nxy",
        F.sum("nxy").over(wx).alias("nx"),
        F.sum("nxy").over(wy).alias("ny"),
        F.sum("nxy").over(wf).alias("n"),
    )
    term = F.col("nxy") / F.col("n") * F.log(F.col("nxy") * F.col("n") / (F.col("nx") * F.col("ny")))
    scores = j.groupBy("feature").agg(F.greatest(F.sum(term), F.lit(0.0)).alias("mutual_info"))
    return _rank_scores(scores, "mutual_info", k)


@dataclass
class FeatureSelector:
    """Keeps a subset of named features; ``fit`` records which, ``transform`` projects."""

    kept: list[str] | None = None
    scores: DataFrame | None = field(default=None, repr=False)

    @property
    def fitted(self) -> bool:
        return self.kept is not None

    def fit_scores(self, ranked: DataFrame) -> FeatureSelector:
        """Keep the features whose ``selected`` flag is true in a ranked score table."""
        self.scores = ranked
        self.kept = [r["feature"] for r in ranked.where("selected").orderBy("rank").collect()]
        return self

    def selected_features(self) -> list[str]:
        if not self.fitted:
            raise SelectorNotFittedError("the feature selector has not been fitted")
        return list(self.kept)

    def slicer(self, names: Sequence[str], input_col: str = "features", output_col: str = "selected") -> VectorSlicer:
        """A vector slicer keeping the selected slots of a design matrix with slot ``names``."""
        kept = set(self.selected_features())
        indices = [i for i, n in enumerate(names) if n in kept]
        return VectorSlicer(inputCol=input_col, outputCol=output_col, indices=indices)

    def long_form(self, rows: DataFrame, keys: Sequence[str] = ("customer_id", "window_date")) -> DataFrame:
        """One row per (row, kept feature) with the value as a double, NULL kept."""
        kept = self.selected_features()
        stacked = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in kept)
        return rows.select(*keys, F.expr(f"stack({len(kept)}, {stacked}) as (feature, value)"))


def log2_depth(leaves: int) -> int:
    """The largest depth at which a binary tree has at most ``leaves`` leaves."""
    if leaves < 2:
        raise ValueError("a tree that splits has at least two leaves")
    return int(math.log2(leaves))
