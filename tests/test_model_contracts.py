"""Cases in which a fit must fail, keep within its limits or repeat itself."""

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ltvforge.ml import models, preprocessing
from ltvforge.ml.selection import log2_depth, mutual_info_scores
from ltvforge.plans.modelling import FIT_PARTITIONS, KEYS, fit_trees, spread, tree_design


def vectors(spark, rows, names=("a", "b")):
    table = spark.createDataFrame(rows, [*names, "label"])
    return VectorAssembler(inputCols=list(names), outputCol="features").transform(table)


def test_dependent_features_are_refused(spark):
    with pytest.raises(models.NoUniqueFitError):
        models.check_independent(vectors(spark, [(float(i), 2.0 * i + 1, 0.0) for i in range(20)]), "features")
    models.check_independent(vectors(spark, [(float(i), float(i * i), 0.0) for i in range(20)]), "features")


def test_separable_classes_are_refused(spark):
    fit = lambda rows: models.logistic_regression("features", "label").fit(rows).transform(rows)
    with pytest.raises(models.NoUniqueFitError):
        models.check_overlap(fit(vectors(spark, [(float(i), float(i % 3), float(i > 9)) for i in range(20)])), "label")
    models.check_overlap(fit(vectors(spark, [(float(i), float(i % 3), float(i % 2)) for i in range(20)])), "label")


def test_leaf_cap_holds():
    assert all(2 ** log2_depth(n) <= n for n in range(2, 300))


def test_rare_flag_that_decides_the_target_ranks_first(spark):
    rows = spark.range(4000).select(
        (F.col("id") % 20 == 0).cast("int").alias("flag"), F.rand(1).alias("noise"), (F.col("id") % 20 == 0).cast("double").alias("y")
    )
    assert mutual_info_scores(rows, ["noise", "flag"], "y", k=None).orderBy("rank").first()["feature"] == "flag"


def test_forest_does_not_depend_on_the_storage_of_its_rows(spark):
    rows = spark.range(3000).select(
        F.col("id").alias("customer_id"), F.lit("2024-01-01").alias("window_date"), F.rand(3).alias("a"), F.rand(4).alias("b")
    ).withColumn("label", F.col("a") * 3 + F.col("b")).checkpoint()
    fits = []
    for stored in (rows.repartition(2), rows.repartition(7)):
        data = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(spread(stored, partition_rows=1000))
        spec = models.ModelSpec("random_forest", models.REGRESSION, {"n_estimators": 5})
        fits.append(models.make_estimator(spec).fit(data).toDebugString.split("\n", 1)[1])
    assert fits[0] == fits[1]


def test_model_inputs_as_arrays_are_those_of_the_vectors(spark):
    rows = spark.createDataFrame([(1.0, "b"), (4.0, "a"), (None, None), (2.5, "c"), (2.5, "b")], "a double, t string")
    design = preprocessing.fit_design(rows, ["a"], ["t"])
    unseen = rows.union(spark.createDataFrame([(7.0, "z")], rows.schema))
    vectors_ = design.pipeline_model().transform(unseen).select("a", "t", vector_to_array("features").alias("features"))
    arrays = design.with_array(unseen).select("a", "t", "features")
    assert arrays.collect() == vectors_.collect()
    # No row passes through a vector.
    assert "vector" not in arrays._jdf.queryExecution().optimizedPlan().toString().lower()


def test_trees_learn_merged_rows_as_they_learn_each_row(spark):
    # Made up for the test: days that repeat a few histories, with values that differ within one.
    rows = spark.range(6000).select(
        F.concat(F.lit("c"), F.col("id") % 300).alias("customer_id"), F.date_add(F.lit("2023-01-01"), (F.col("id") / 300).cast("int")).alias("window_date"),
        (F.col("id") % 5).cast("double").alias("a"), F.when(F.col("id") % 3 > 0, F.col("id") % 7).alias("b"),
        F.element_at(F.array(F.lit("x"), F.lit("y"), F.lit(None)), (F.col("id") % 3 + 1).cast("int")).alias("t"),
        ((F.col("id") % 5) * 10 + F.coalesce(F.col("id") % 7, F.lit(0)) + F.col("id") % 2).cast("double").alias("label"),
    )
    design = preprocessing.fit_design(rows, ["a", "b"], ["t"], standardise=False, thresholds=preprocessing.threshold_values(rows, ["a", "b"], KEYS))
    merged = preprocessing.merge_alike(rows, design, "label")
    assert merged.count() <= 5 * 7 * 3 and merged.agg(F.sum(preprocessing.WEIGHT)).first()[0] == 6000
    # One tree on all rows and features draws nothing, so both ways have to give the same one.
    tree = {"featuresCol": "features", "labelCol": "label", "maxDepth": 4}
    each = DecisionTreeRegressor(**tree).fit(design.pipeline_model().transform(rows))
    once = DecisionTreeRegressor(**tree, weightCol=preprocessing.WEIGHT).fit(PipelineModel(stages=design.encoding).transform(merged))
    scored = design.pipeline_model().transform(rows)
    pairs = zip(each.transform(scored).orderBy(*KEYS).collect(), once.transform(scored).orderBy(*KEYS).collect(), strict=True)
    assert all(one.prediction == pytest.approx(other.prediction) for one, other in pairs)


def test_large_tables_are_learnt_from_fewer_rows_of_bounded_weight(spark):
    # Made up for the test: a few histories with many days each.
    rows = spark.range(8000).select(
        F.concat(F.lit("c"), F.col("id") % 400).alias("customer_id"), F.date_add(F.lit("2023-01-01"), (F.col("id") / 400).cast("int")).alias("window_date"),
        (F.col("id") % 4).cast("double").alias("a"), F.when(F.col("id") % 2 == 0, "x").otherwise("y").alias("t"), ((F.col("id") % 4) * 10.0).alias("label"),
    )
    small, large = tree_design(rows, ["a"], ["t"]), tree_design(rows, ["a"], ["t"], single_rows=100)
    assert not small.ranged and large.ranged
    merged = preprocessing.merge_alike(rows, large, "label", most=80)
    assert merged.agg(F.count("*"), F.sum(preprocessing.WEIGHT), F.max(preprocessing.WEIGHT)).first()[:] == (100, 8000, 80)
    model = fit_trees(rows, large, models.ModelSpec("random_forest", models.REGRESSION, {"n_estimators": 5}), single_rows=100)
    assert model.transform(rows).agg(F.max(F.abs(F.col("prediction") - F.col("label")))).first()[0] < 1e-6


def test_fits_of_many_rows_have_few_partitions(spark):
    rows = spark.range(200_000).select(F.col("id").alias("customer_id"), F.lit("2024-01-01").alias("window_date"))
    assert spread(rows, partition_rows=1000).rdd.getNumPartitions() == FIT_PARTITIONS


def test_categories_score_as_flags_of_their_own_do(spark):
    rows = spark.range(3000).select(
        F.element_at(F.array(F.lit("x"), F.lit("y"), F.lit(None)), (F.col("id") % 3 + 1).cast("int")).alias("t"),
        F.rand(1).alias("noise"), (F.col("id") % 6).cast("double").alias("y"),
    )
    own = rows.withColumns({f"t={v}": F.col("t").eqNullSafe(F.lit(v)).cast("int") for v in ("x", "y")})
    names = ["noise", "t=x", "t=y"]
    scores = [
        {r.feature: r.mutual_info for r in scored.collect()}
        for scored in (mutual_info_scores(rows, names, "y", flags={"t=x": ("t", "x"), "t=y": ("t", "y")}), mutual_info_scores(own.drop("t"), names, "y"))
    ]
    assert scores[0] == pytest.approx(scores[1]) and set(scores[0]) == set(names)
    assert scores[0]["t=x"] > scores[0]["noise"]
