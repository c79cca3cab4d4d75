"""Hard negatives for contrastive training, found exactly with angular triangle bounds.

Every row stores its angles to a few reference directions.  The angle between two rows
lies between the difference and the sum of their angles to any one reference, which
gives an interval for their cosine and, times their norms, for their score.  Rows are
compared in runs of neighbours, and a run is scored only if its interval overlaps the
scores that are still asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Reference directions are picked from at most about this many rows.
SAMPLE_ROWS = 2_000
REFERENCES = 16
#: Rows and anchors are compared in blocks of about this many.
PART_ROWS = 8_000
#: Neighbouring rows that share one interval.
RUN_ROWS = 128
#: Scores up to this size are exact in floating point, whatever the order of summation.
EXACT = 2.0**52
#: Candidates held for each task before only the best of each request stay.
HELD = 2_000_000


def pick_references(vectors: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Unit vectors far apart: each next one is the row with the least cosine to those picked before."""
    norms = np.linalg.norm(vectors, axis=1)
    units = vectors[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.eye(1, vectors.shape[1])
    picked, nearest = [0], units @ units[0]
    while len(picked) < min(count, len(units)):
        picked.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, units @ units[picked[-1]])
    return units[picked]


def angles_to(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(vectors @ references.T / np.where(norms > 0, norms, 1), -1, 1))


def score_bounds(
    angles: np.ndarray, norms: np.ndarray, least: np.ndarray, most: np.ndarray, shortest: np.ndarray, longest: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest score of each anchor with any row of each run.

    ``least`` and ``most`` are the angles of a run's rows to each reference, ``shortest``
    and ``longest`` their norms.  The bounds are widened by more than rounding can move them.
    """
    narrow = np.zeros((len(angles), len(least)))
    wide = np.full_like(narrow, np.pi)
    for a, lo, hi in zip(angles.T, least.T, most.T, strict=True):
        np.maximum(narrow, np.maximum(a[:, None] - hi, lo - a[:, None]), out=narrow)
        np.minimum(wide, np.minimum(a[:, None] + hi, 2 * np.pi - a[:, None] - lo), out=wide)
    top, bottom = np.cos(narrow), np.cos(np.maximum(wide, narrow))
    spare = 1 + 1e-5 * norms[:, None] * longest
    upper = norms[:, None] * np.where(top > 0, top * longest, top * shortest) + spare
    lower = norms[:, None] * np.where(bottom > 0, bottom * shortest, bottom * longest) - spare
    return lower, upper


def _first(request: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each request, ties to the smaller row number."""
    order = np.lexsort((row, -score, request))
    request, row, score = request[order], row[order], score[order]
    starts = np.flatnonzero(np.r_[True, request[1:] != request[:-1]]) if len(request) else np.zeros(0, int)
    place = np.arange(len(request)) - np.repeat(starts, np.diff(np.r_[starts, len(request)]))
    return request[place < k], row[place < k], score[place < k]


def best_in_windows(
    anchors: np.ndarray,
    of: np.ndarray,
    windows: np.ndarray,
    labels: np.ndarray,
    own: np.ndarray,
    rows: np.ndarray,
    row_labels: np.ndarray,
    row_angles: np.ndarray,
    anchor_angles: np.ndarray,
    same_label: bool,
    k: int,
    run_rows: int = RUN_ROWS,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """For each request the ``k`` best rows whose score lies in its window, and how many pairs were scored.

    Request ``i`` asks for anchor ``of[i]`` and scores from ``windows[i, 0]`` to ``windows[i, 1]``,
    of rows with the anchor's label or of all others.  ``own`` is each anchor's own row or -1.
    """
    norms = np.linalg.norm(rows, axis=1)
    order = np.lexsort((row_angles.min(axis=1), row_angles.argmin(axis=1)))
    starts = np.arange(0, len(rows), run_rows)
    each = lambda f, values: f.reduceat(values[order], starts, axis=0)
    lower, upper = score_bounds(
        anchor_angles, np.linalg.norm(anchors, axis=1),
        each(np.minimum, row_angles), each(np.maximum, row_angles), each(np.minimum, norms), each(np.maximum, norms),
    )
    best = np.full((len(of), k), -np.inf)
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    scored = waiting = 0
    # Each request starts with its most promising run, so that the others face a high bar.
    first = upper.argmax(axis=1)[of]
    for number, started in [(n, s) for s in (False, True) for n in range(len(starts))]:
        asked = np.flatnonzero(
            ((first == number) != started)
            & (upper[of, number] >= np.maximum(windows[:, 0], best.min(axis=1)))
            & (lower[of, number] <= windows[:, 1])
        )
        if not len(asked):
            continue
        run = order[starts[number] : starts[number] + run_rows]
        needed, at = np.unique(of[asked], return_inverse=True)
        score = anchors[needed] @ rows[run].T
        fits = ((labels[needed][:, None] == row_labels[run]) == same_label) & (own[needed][:, None] != run)
        scored += score.size
        score, wanted = score[at], windows[asked]
        fits = fits[at] & (score >= np.maximum(wanted[:, :1], best[asked].min(axis=1)[:, None])) & (score <= wanted[:, 1:])
        request, row = np.nonzero(fits)
        held.append((asked[request], run[row], score[request, row]))
        joined = np.concatenate([best[asked], np.where(fits, score, -np.inf)], axis=1)
        best[asked] = np.partition(joined, -k, axis=1)[:, -k:]
        waiting += len(request)
        if waiting > HELD:
            held = [_first(*(np.concatenate(x) for x in zip(*held, strict=True)), k)]
            waiting = len(held[0][0])
    if not held:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0), scored
    return *_first(*(np.concatenate(x) for x in zip(*held, strict=True)), k), scored


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), size)


def _whole_rows(
    vectors: DataFrame, is_anchor: Column, scale: float, id_col: str, vector_col: str, label_col: str
) -> DataFrame:
    """Usable rows, one for each id, with integer components."""
    values = F.col(vector_col).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("id"),
        F.struct(
            F.col(label_col).cast("string").alias("label"),
            F.transform(values, lambda x: F.floor(x * scale).cast("double")).alias("v"),
            F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        ).alias("row"),
    )
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: float = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Negatives that score nearly as high as a positive, for every row for which ``is_anchor`` holds.

    Components become ``floor(scale * x)`` and a score is the integer inner product, so
    results don't depend on rounding.  An anchor's positives are the ``positives`` other
    rows of its label with the highest scores.  For each, the ``negatives`` highest rows of
    other labels are returned whose score is from ``least_percent`` to ``most_percent`` of
    the positive's.  Ties go to the smaller id, and fewer rows are returned if there are
    no more.  Every row is a candidate; nothing is approximate.

    Rows with a null label or vector, or with a null or non-finite component, take no part.
    Rows that share an id count once, as the one with the least label and vector.  Vectors
    are compared with those of their own length only.  Components so large that scores
    aren't exact integers in floating point are an error.
    """
    spark = vectors.sparkSession
    rows = _whole_rows(vectors, is_anchor, scale, id_col, vector_col, label_col)
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    parts, blocks = total // part_rows + 1, asking // part_rows + 1
    picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(total // SAMPLE_ROWS + 1)) == 0).select("v").toPandas()["v"]
    sizes = picked.map(len)
    references = spark.sparkContext.broadcast(
        {int(size): pick_references(np.stack(picked[sizes == size].to_list())) for size in sizes.unique() if size}
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("v")
            lengths = column.value_lengths().to_numpy()
            angles: list = [None] * len(lengths)
            for size in np.unique(lengths):
                at = np.flatnonzero(lengths == size)
                v = _matrix(column.take(pa.array(at)), int(size))
                if (np.einsum("ij,ij->i", v, v) >= EXACT).any():
                    raise ValueError("vector components are too large for exact integer scores; use a smaller scale")
                for i, row in zip(at, angles_to(v, references.value.get(int(size), np.eye(1, size))), strict=True):
                    angles[i] = row
            yield batch.append_column("angles", pa.array(angles, pa.list_(pa.float64())))

    angled = rows.mapInArrow(measure, T.StructType([*rows.schema, T.StructField("angles", T.ArrayType(T.DoubleType()))]))
    angled = angled.withColumn("size", F.size("v")).withColumn("hash", F.xxhash64("id", F.lit(1)))
    dealt = lambda count: F.pmod("hash", F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    # Aliases keep the two sides of a comparison apart, as both come from the same rows.
    fields = [F.col(c).alias(c) for c in ("id", "label", "v", "angles", "size")]
    candidates = angled.select(*fields, dealt(parts).alias("part"), every(blocks).alias("block"))
    anchors = angled.where("asks").select("id", "label", "v", "angles", "size", dealt(blocks).alias("block"))
    kind = rows.schema["id"].dataType
    result = T.StructType([
        T.StructField("anchor", kind), T.StructField("positive", kind), T.StructField("positive_score", T.LongType()),
        T.StructField("id", kind), T.StructField("score", T.LongType()),
    ])

    def search(asked: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The ``k`` best rows for each anchor and each positive in its ``wanted`` list."""

        def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
            if not (anchors.num_rows and rows.num_rows):
                empty = {name: pa.array([], anchors["id"].type) for name in ("anchor", "positive", "id")}
                scores = {name: pa.array([], pa.int64()) for name in ("positive_score", "score")}
                return pa.table(empty | scores).select(result.names)
            rows = rows.sort_by("id").combine_chunks()
            anchors = anchors.combine_chunks()
            labels, ids = pc.unique(rows["label"]), rows["id"].combine_chunks()
            found_in = lambda column, values: pc.fill_null(pc.index_in(column, value_set=values), -1).to_numpy()
            wanted = anchors["wanted"].combine_chunks()
            of, wanted = pc.list_parent_indices(wanted).to_numpy(), wanted.flatten()
            positive, positive_score = wanted.field("positive"), wanted.field("score")
            windows = np.tile([-np.inf, np.inf], (len(of), 1))
            if not same_label:
                known = positive_score.to_numpy()
                windows = np.stack([-(-known * least_percent // 100), known * most_percent // 100], axis=1)
            size, references = len(rows["v"][0]), len(rows["angles"][0])
            request, row, score, _ = best_in_windows(
                _matrix(anchors["v"], size), of, windows, found_in(anchors["label"], labels), found_in(anchors["id"], ids),
                _matrix(rows["v"], size), found_in(rows["label"], labels), _matrix(rows["angles"], references),
                _matrix(anchors["angles"], references), same_label, k,
            )
            return pa.table({
                "anchor": anchors["id"].take(pa.array(of[request])),
                "positive": positive.take(pa.array(request)),
                "positive_score": positive_score.take(pa.array(request)),
                "id": ids.take(pa.array(row)),
                "score": pa.array(score.astype(np.int64)),
            })

        keys = ["size", "block", "part"]
        spread = asked.select("*", every(parts).alias("part"))
        found = spread.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(compare, result)
        # Each task sends its own best, and Spark keeps the first of those before the shuffle too.
        nearest = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)

    wanted = lambda positive, score: F.struct(positive.cast(kind).alias("positive"), score.cast("long").alias("score"))
    first = search(anchors.withColumn("wanted", F.array(wanted(F.lit(None), F.lit(None)))), True, positives)
    pairs = first.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(wanted(F.col("id"), F.col("score"))).alias("wanted"))
    return search(anchors.join(pairs, "id"), False, negatives).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
