"""Design matrices fitted on TRAIN rows only.

Numeric features are standardised with the TRAIN mean and *population*
standard deviation (a scale of 1 replaces a zero deviation); missing values
become 0 after scaling, i.e. the TRAIN mean.  Text features are one-hot
encoded over their TRAIN categories: NULL is a category that sorts first,
others sort by code point, the first category is dropped and unseen values
encode as all zeros.  The fitted result is a list of MLlib stages, so it is
saved and loaded with the model as one ``PipelineModel``.

Tree learners only try a few thresholds for each number.  On large tables
``threshold_values`` chooses them beforehand, and ``merge_alike`` joins rows that no
threshold tells apart.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ltvforge.operators.ranking import positions

FEATURES = "features"
# Ranges of a number that a tree can tell apart, and about how many rows their bounds are read from.
RANGES = 32
THRESHOLD_ROWS = 100_000
# Tables of up to so many rows are learnt row by row; a merged row of a larger one stands for
# at most its share of them, so that bootstrap draws stay as fine.
SINGLE_ROWS = 250_000
WEIGHT = "__weight"
PIECE = "__piece"


def _q(name: str) -> str:
    return f"`{name}`"


def standardisation_stats(train: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Per feature: non-NULL rows, mean, population std, and scale (std, or 1 when 0)."""
    aggs = []
    for c in numeric:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(F.col(c).cast("double")).alias(f"{c}__m"),
            F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__s"),
        ]
    wide = train.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}__n`, `{c}__m`, `{c}__s`" for c in numeric)
    long = wide.selectExpr(f"stack({len(numeric)}, {stacked}) as (feature, rows, mean, std)")
    scale = F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std"))
    return long.select(F.col("feature"), F.col("rows").cast("long"), "mean", "std", scale.alias("scale"))


def one_hot_categories(train: DataFrame, text: Sequence[str]) -> DataFrame:
    """Per text feature, its TRAIN categories in order: NULL first, then by code point.

    ``position`` is 1-based; ``slot`` is ``position - 2`` from the second
    category on, NULL for the first (dropped) one.
    """
    parts = [train.select(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category")).distinct() for c in text]
    cats = parts[0]
    for p in parts[1:]:
        cats = cats.unionByName(p)
    ranked = positions(cats, [F.col("category").isNotNull(), F.col("category")], "pos", groups=["feature"])
    return ranked.select(
        "feature",
        "category",
        F.col("pos").cast("int").alias("position"),
        F.when(F.col("pos") >= 2, F.col("pos") - 2).cast("int").alias("slot"),
    )


@dataclass
class Design:
    """Fitted design stages and the names of the vector's slots."""

    stages: list
    names: list[str]
    numeric: list[str]
    text: list[str]
    ranged: bool = False

    @property
    def ranging(self) -> list:
        """With thresholds, the stages that find each number's range."""
        return self.stages[:2] if self.ranged and self.numeric else []

    @property
    def encoding(self) -> list:
        """The stages after ``ranging``."""
        return self.stages[len(self.ranging) :]

    def pipeline_model(self) -> PipelineModel:
        return PipelineModel(stages=list(self.stages))

    def with_array(self, rows: DataFrame, output_col: str = FEATURES) -> DataFrame:
        """Add the model inputs as a plain array, which costs far less for each row than a vector turned into one."""
        ready = PipelineModel(stages=self.stages[: -2 if self.text else -1]).transform(rows)
        parts = [F.array(*[F.col(_q(c + ("__b" if self.ranged else "__x"))) for c in self.numeric])] if self.numeric else []
        for indexer in (s for s in self.stages if isinstance(s, StringIndexerModel)):
            # NULL, the first category and unseen ones have the index after the last slot.
            slots, at = len(indexer.labels), F.col(_q(indexer.getOutputCol())).cast("int")
            counts = [(0.0, at), (1.0, (at < slots).cast("int")), (0.0, F.greatest(slots - 1 - at, F.lit(0)))]
            parts += [F.array_repeat(F.lit(value), count) for value, count in counts]
        return ready.withColumn(output_col, F.concat(*parts))


def fit_design(
    train: DataFrame,
    numeric: Sequence[str],
    text: Sequence[str] = (),
    standardise: bool = True,
    output_col: str = FEATURES,
    thresholds: Mapping[str, Sequence[float]] | None = None,
) -> Design:
    """Fit the design matrix on ``train`` and return stages that build ``output_col``.

    With ``thresholds`` of every number, the number of its range stands for its value.
    """
    numeric, text = list(numeric), list(text)
    select = []
    if standardise and numeric:
        stats = {r["feature"]: r for r in standardisation_stats(train, numeric).collect()}
        for c in numeric:
            m = stats[c]["mean"]
            s = stats[c]["scale"]
            if m is None:
                select.append(f"0.0 AS {_q(c + '__x')}")
            else:
                select.append(f"coalesce((CAST({_q(c)} AS DOUBLE) - ({m!r})) / ({s!r}), 0.0) AS {_q(c + '__x')}")
    else:
        select += [f"coalesce(CAST({_q(c)} AS DOUBLE), 0.0) AS {_q(c + '__x')}" for c in numeric]
    stages = [SQLTransformer(statement=f"SELECT *, {', '.join(select)} FROM __THIS__")] if select else []
    names = list(numeric)
    vector_inputs = [c + "__x" for c in numeric]
    if thresholds is not None and numeric:
        bounds = [[-np.inf, *(thresholds[c] or [0.0]), np.inf] for c in numeric]
        ranges = [c + "__b" for c in numeric]
        stages.append(Bucketizer(splitsArray=bounds, inputCols=vector_inputs, outputCols=ranges))
        vector_inputs = list(ranges)
    if text:
        cats = one_hot_categories(train, text).where(F.col("slot").isNotNull()).collect()
        for c in text:
            labels = [r["category"] for r in sorted((r for r in cats if r["feature"] == c), key=lambda r: r["slot"])]
            indexer = StringIndexerModel.from_labels(labels, inputCol=c, outputCol=c + "__i", handleInvalid="keep")
            stages.append(indexer)
            names += [f"{c}={v}" for v in labels]
        encoder = OneHotEncoder(inputCols=[c + "__i" for c in text], outputCols=[c + "__o" for c in text], dropLast=True)
        pre = PipelineModel(stages=list(stages)).transform(train.limit(1))
        stages.append(encoder.fit(pre))
        vector_inputs += [c + "__o" for c in text]
    stages.append(VectorAssembler(inputCols=vector_inputs, outputCol=output_col, handleInvalid="error"))
    return Design(stages, names, numeric, text, thresholds is not None)


def threshold_values(train: DataFrame, numeric: Sequence[str], keys: Sequence[str]) -> dict[str, list[float]]:
    """Per number, the least values of its ranges but the first: all values if few, else equal-count cuts.

    They are read from rows chosen by a hash of their keys, NULL as 0, so they do not
    depend on how the rows are stored.
    """
    every = train.count() // THRESHOLD_ROWS + 1
    chosen = train.where(F.pmod(F.xxhash64(*keys), F.lit(every)) == 0)
    values = chosen.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric]).toPandas()
    found = {}
    for c in numeric:
        distinct = np.unique(values[c])
        if len(distinct) > RANGES:
            distinct = np.unique(np.quantile(values[c], np.arange(RANGES) / RANGES, method="inverted_cdf"))
        found[c] = [float(v) for v in distinct[1:]]
    return found


def merge_alike(rows: DataFrame, design: Design, label: str, apart: Sequence[str] = (), most: int | None = None) -> DataFrame:
    """Join rows with equal model inputs and equal ``apart``, with ``WEIGHT`` and their mean label.

    A split that keeps such rows together gains as much from the one row as from all of
    them.  More than ``most`` of them become several equal rows, numbered by ``PIECE``.
    Needs a design with thresholds.
    """
    ranged = PipelineModel(stages=design.ranging).transform(rows)
    inputs = [*[c + "__b" for c in design.numeric], *design.text, *apart]
    # An exact sum, so that the mean does not depend on the order of the rows.
    total = F.sum(F.col(label).cast("decimal(38,10)")).cast("double")
    merged = ranged.groupBy(*inputs).agg(F.count(F.lit(1)).alias("__rows"), total.alias("__total"))
    pieces = F.ceil(F.col("__rows") / most).cast("int") if most else F.lit(1)
    return merged.select(
        *inputs, (F.col("__total") / F.col("__rows")).alias(label), (F.col("__rows") / pieces).alias(WEIGHT),
        F.explode(F.sequence(F.lit(1), pieces)).alias(PIECE),
    )


def design_pipeline(design: Design, estimator=None) -> Pipeline:
    """A pipeline of the fitted design stages followed by an optional estimator."""
    stages = list(design.stages)
    if estimator is not None:
        stages.append(estimator)
    return Pipeline(stages=stages)
