import numpy as np
import pytest
from pyspark.sql import functions as F

from ltvforge.llm.hard_negatives import angles_to, best_in_windows, mine_hard_negatives, pick_references

VECTORS = "vec_id long, embedding array<float>, label int, rank int, score string"


def brute_force(rows, step=4):
    """Every anchor against every row, in whole numbers."""
    kept = {}
    for i, v, label in rows:
        if label is None or v is None or any(x is None or not np.isfinite(x) for x in v):
            continue
        whole = [int(np.floor(256 * float(np.float32(x)))) for x in v]
        kept[i] = min(kept.get(i, (str(label), whole)), (str(label), whole))
    out = []
    for a, (label, v) in kept.items():
        if a % step:
            continue
        score = {i: sum(x * y for x, y in zip(v, w)) for i, (_, w) in kept.items() if i != a and len(w) == len(v)}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if kept[i][0] == label][:5]:
            fits = [i for i in ranked if kept[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(fits[:10])]
    return sorted(out)


@pytest.mark.parametrize("part_rows", [8000, 60])
def test_equals_brute_force_on_odd_rows(spark, part_rows):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + 0.7 * rng.normal(size=8)).tolist(), int(rng.integers(4))) for i in range(260)]
    rows += [(300 + i, [0.5] * 8, i % 2) for i in range(30)]  # ties
    rows += [rows[0], rows[3], (400, None, 1), (404, [0.0] * 8, 1), (408, [1.0, None] * 4, 1), (412, [float("nan")] * 8, 2)]
    rows += [(416, [float("inf")] * 8, 2), (420, [1.0] * 8, None), (424, [1.0, 2.0], 1), (425, [1.0, 1.0], 1), (426, [0.5, 0.9], 2), (428, [], 1)]
    found = mine_hard_negatives(
        spark.createDataFrame([(*r, 1, "x") for r in rows], VECTORS), F.col("vec_id") % 4 == 0, part_rows=part_rows
    )
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_empty_table_gives_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def test_angles_leave_out_runs_that_cannot_matter():
    rng = np.random.default_rng(2)
    centres = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    rows = np.floor(256 * (centres[np.repeat(np.arange(16), 200)] + 0.02 * rng.normal(size=(3200, 16))))
    angles = angles_to(rows, pick_references(rows))
    labels = np.arange(3200) % 5
    asked = np.arange(0, 3200, 100)
    every = np.tile([-np.inf, np.inf], (len(asked), 1))
    request, row, score, scored = best_in_windows(
        rows[asked], np.arange(len(asked)), every, labels[asked], asked, rows, labels, angles, angles[asked], True, 5
    )
    assert scored < 0.3 * len(asked) * len(rows)
    for i, a in enumerate(asked):
        full = rows @ rows[a]
        best = sorted((j for j in range(3200) if j != a and labels[j] == labels[a]), key=lambda j: (-full[j], j))[:5]
        assert row[request == i].tolist() == best


def test_too_large_components_are_an_error(spark):
    rows = spark.createDataFrame([(0, [1e9] * 8, 1, 1, "x"), (1, [1e9] * 8, 1, 1, "x")], VECTORS)
    with pytest.raises(Exception, match="too large for exact integer scores"):
        mine_hard_negatives(rows, F.lit(True)).collect()
