"""Distributed positions and average ranks against a single-machine computation."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ltvforge.operators.ranking import average_ranks, positions


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 37])
def test_positions_match_sorted_order(spark, rows_per_bucket):
    rng = random.Random(7)
    # Heavy ties on the score (a third of rows are 0) broken by a unique id.
    rows = [(i, float(rng.choice([0, 0, 0, 1, 2, 3, 5.5])), rng.choice(["A", "B"])) for i in range(900)]
    df = spark.createDataFrame(rows, "id long, p double, g string")
    got = positions(df, [-F.col("p"), F.col("id")], "r", groups=["g"], rows_per_bucket=rows_per_bucket)
    got = {r["id"]: r["r"] for r in got.collect()}
    pdf = pd.DataFrame(rows, columns=["id", "p", "g"]).sort_values(["g", "p", "id"], ascending=[True, False, True])
    pdf["r"] = pdf.groupby("g").cumcount() + 1
    assert got == dict(zip(pdf["id"], pdf["r"]))


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 5])
def test_average_ranks_match_pandas(spark, rows_per_bucket):
    rng = random.Random(3)
    rows = [(i, float(rng.randint(0, 20))) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, y double")
    got = {r["id"]: r["ry"] for r in average_ranks(df, "y", "ry", rows_per_bucket=rows_per_bucket).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "y"])
    pdf["ry"] = pdf["y"].rank(method="average")
    assert got == dict(zip(pdf["id"], pdf["ry"]))


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 7])
def test_exact_quantiles_match_numpy(spark, rows_per_bucket):
    import numpy as np

    from ltvforge.operators import ranking

    rng = random.Random(11)
    # Heavy ties at 0 plus NULLs, which are skipped.
    vals = [0.0] * 40 + [round(rng.uniform(-5, 50), 2) for _ in range(61)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = ranking.exact_quantiles(df, "x", [0.25, 0.5, 0.75, 0.0, 1.0], rows_per_bucket=rows_per_bucket)
    expected = np.quantile([v for v in vals if v is not None], [0.25, 0.5, 0.75, 0.0, 1.0])
    assert np.allclose(got, expected)
    assert ranking.exact_quantiles(df.where("x is null"), "x", [0.5]) == [None]
