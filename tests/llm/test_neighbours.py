import numpy as np
from pyspark.sql import functions as F

from ltvforge.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_recall_scores_and_ties(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))
    values = (centres[rng.integers(0, 12, 3000)] + 0.7 * rng.normal(size=(3000, 16))).astype(np.float32)
    values[100:900] = values[100]  # a third of all rows are one vector
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(values)]
    rows += [(5000, None, 0), (5050, [0.0] * 16, 0), (5100, [float("nan")] * 16, 0), (5150, [None] + [1.0] * 15, 0), (5200, [1.0], 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = nearest_neighbours(table, F.col("vec_id") % 50 == 0, part_rows=200).orderBy("query_id", "rank").collect()
    units = values.astype(float) / np.linalg.norm(values.astype(float), axis=1)[:, None]
    hits = 0
    for q in range(0, 3000, 50):
        score = units @ units[q]
        score[q] = -np.inf
        expected = np.lexsort((np.arange(3000), -np.round(score, 12)))[:5]
        own = [r for r in got if r.query_id == q]
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in own], score[[r.vec_id for r in own]])
        hits += len({r.vec_id for r in own} & set(expected))
        if 100 <= q < 900:
            assert [r.vec_id for r in own] == [i for i in range(100, 107) if i != q][:5]
    assert hits >= 0.9 * 300
    assert len(got) == 300


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [1.0, 1.0], 0)], SCHEMA)
    assert [(r.query_id, r.vec_id) for r in nearest_neighbours(table, F.col("vec_id") == 0).collect()] == [(0, 1)]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_small_clusters_repeats_and_other_lengths_get_all_neighbours(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(8, 16)) * 9
    sizes = [45] * 7 + [3]
    rows = [(centres[c] + rng.normal(size=16) * 0.1).tolist() for c, n in enumerate(sizes) for _ in range(n)]
    rows = [(i, v) for i, v in enumerate(rows)]
    rows += rows[:60] + [(1000 + i, rng.normal(size=5).tolist()) for i in range(4)]
    frame = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, id int, leaf string")
    found = nearest_neighbours(frame, F.lit(True)).toPandas().groupby("query_id")["vec_id"].agg(["count", "nunique"])
    assert (found["count"] == found["nunique"]).all()
    assert (found.loc[:999, "count"] == 5).all() and (found.loc[1000:, "count"] == 3).all() and len(found) == 322
