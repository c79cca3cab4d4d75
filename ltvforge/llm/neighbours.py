"""Approximate nearest neighbours by cosine with a hierarchical k-means tree.

A tree of cluster centres is fitted on a bounded sample, and every vector goes to a
leaf.  A query takes the leaves in best-bin-first order from a priority queue over the
tree.  How many leaves it visits is calibrated: the number at which queries of the
sample find the wanted share of their true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The tree is fitted on at most about this many vectors.
SAMPLE_ROWS = 20_000
#: Vectors of a leaf are split into parts of about this many.
PART_ROWS = 4_000
RECALL = 0.97


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


@dataclass
class Tree:
    """``centres`` of the nodes below this one, and each one's subtree or leaf number."""

    centres: np.ndarray
    below: list[Tree | int]

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        nearest = np.argmax(vectors @ self.centres.T, axis=1)
        out = np.zeros(len(vectors), np.int64)
        for i, node in enumerate(self.below):
            own = nearest == i
            if own.any():
                out[own] = node.leaf(vectors[own]) if isinstance(node, Tree) else node
        return out

    def visit(self, vector: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        queue: list[tuple[float, int, Tree | int]] = [(0.0, 0, self)]
        pushed = 0
        while queue:
            _, _, node = heapq.heappop(queue)
            if not isinstance(node, Tree):
                yield node
                continue
            for nearness, child in zip(node.centres @ vector, node.below, strict=True):
                pushed += 1
                heapq.heappush(queue, (-nearness, pushed, child))


def fit_tree(vectors: np.ndarray, leaf_rows: int, branches: int = 8, seed: int = 3) -> tuple[Tree, int]:
    """Spherical k-means, again within each cluster until a leaf has at most ``leaf_rows``; also the number of leaves."""
    rng = np.random.default_rng(seed)
    leaves = 0

    def grow(rows: np.ndarray) -> Tree | int:
        nonlocal leaves
        distinct = np.unique(rows, axis=0) if len(rows) > leaf_rows else rows
        if len(rows) <= leaf_rows or len(distinct) <= branches:
            leaves += 1
            return leaves - 1
        centres = distinct[rng.choice(len(distinct), branches, replace=False)]
        for _ in range(15):
            nearest = np.argmax(rows @ centres.T, axis=1)
            sums = np.stack([rows[nearest == i].sum(axis=0) for i in range(branches)])
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
        nearest = np.argmax(rows @ centres.T, axis=1)
        if (np.bincount(nearest, minlength=branches) == len(rows)).any():
            leaves += 1
            return leaves - 1
        return Tree(centres, [grow(rows[nearest == i]) for i in range(branches)])

    root = grow(vectors)
    if not isinstance(root, Tree):
        root = Tree(np.zeros((1, vectors.shape[1])), [root])
    return root, leaves


def calibrate(tree: Tree, vectors: np.ndarray, k: int, recall: float, queries: int = 300) -> int:
    """Leaves to visit so that sampled queries find this share of their ``k`` nearest in the sample."""
    asked = vectors[: min(queries, len(vectors))]
    nearness = asked @ vectors.T
    nearness[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    nearest = np.argsort(-nearness, axis=1)[:, :k]
    leaf = tree.leaf(vectors)
    needed = []
    for query, found in zip(asked, nearest, strict=True):
        order = {node: i for i, node in enumerate(tree.visit(query))}
        needed += [order[leaf[i]] + 1 for i in found]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    recall: float = RECALL,
    sample_rows: int = SAMPLE_ROWS,
    part_rows: int = PART_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows by cosine of every row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``, nearest
    first and ties to the smaller id.  A row is never its own neighbour; equal vectors
    under other ids are.  Vectors that are null, zero or hold a null or non-finite
    value take no part.  Rows that share an id count once, as the one with the least
    vector.  Vectors are compared with those of their own length.  With fewer candidates
    than ``k``, all are returned.
    """
    values = F.col(vector_col).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(vector_col).isNotNull() & finite & F.exists(values, lambda x: x != 0))
    rows = usable.select(F.col(id_col).alias("id"), F.struct(values.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")).alias("row"))
    rows = rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    sizes = [r.size for r in rows.groupBy(F.size("v").alias("size")).count().orderBy("size").collect()]
    found = [_of_one_length(rows.where(F.size("v") == size), size, k, recall, sample_rows, part_rows) for size in sizes]
    if not found:
        found = [rows.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")]
    return reduce(DataFrame.unionByName, found).withColumnRenamed("id", id_col)


def _of_one_length(rows: DataFrame, size: int, k: int, recall: float, sample_rows: int, part_rows: int) -> DataFrame:
    """The search among vectors of ``size`` components, given as ``id``, ``v`` and ``asks``."""
    spark = rows.sparkSession
    id_kind = rows.schema["id"].dataType
    result = T.StructType([
        T.StructField("query_id", id_kind), T.StructField("id", id_kind), T.StructField("score", T.DoubleType()),
    ])
    total = rows.count()
    picked = rows.where(F.pmod(F.xxhash64("id", F.lit(5)), F.lit(total // sample_rows + 1)) == 0).select("id", "v").toPandas()
    picked = picked.sort_values("id", ignore_index=True)
    if picked.empty:  # possible only for a few vectors that the sample missed
        picked = rows.select("id", "v").limit(sample_rows).toPandas()
    sample = unit(np.stack(picked["v"].to_list()).astype(float))
    sample = sample[np.random.default_rng(1).permutation(len(sample))]
    tree, leaves = fit_tree(sample, leaf_rows=max(50, len(sample) // 100))
    visits = calibrate(tree, sample, k, recall)
    shared = spark.sparkContext.broadcast(tree)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value.leaf(unit(_matrix(batch.column("v"), size))) if batch.num_rows else np.zeros(0, np.int64)
            yield batch.append_column("leaf", pa.array(leaf))

    def enough(leaves: Iterator[int]) -> list[int]:
        """The calibrated number of leaves, and more while they hold too few vectors."""
        visited, within = [], 0
        for leaf in leaves:
            if len(visited) >= visits and within > k:
                break
            visited.append(leaf)
            within += held.get(leaf, 0)
        return visited

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [enough(shared.value.visit(v)) for v in (unit(_matrix(batch.column("v"), size)) if batch.num_rows else ())]
            yield batch.append_column("leaves", pa.array(found, pa.list_(pa.int64())))

    placed = rows.select("id", "v").mapInArrow(assign, T.StructType([*rows.schema.fields[:2], T.StructField("leaf", T.LongType())]))
    # One count per leaf of the tree, whose size is bounded by the sample.
    held = {r.leaf: r.n for r in placed.groupBy("leaf").agg(F.count("*").alias("n")).collect()}
    parts = {leaf: n // part_rows + 1 for leaf, n in held.items()}
    split = F.element_at(F.array(*(F.lit(parts.get(i, 1)) for i in range(leaves))), F.col("leaf").cast("int") + 1)
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id"), split))
    asked = (
        rows.where("asks")
        .select("id", "v")
        .mapInArrow(ask, T.StructType([*rows.schema.fields[:2], T.StructField("leaves", T.ArrayType(T.LongType()))]))
        .select("id", "v", F.explode("leaves").alias("leaf"))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), split.cast("long") - 1)))
    )

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_ids, ids, scores = [], [], []
        if queries.num_rows and candidates.num_rows:
            candidates = candidates.sort_by("id")
            own, known = queries["id"].to_numpy(), candidates["id"].to_numpy()
            against = unit(_matrix(candidates["v"], size))
            for query, vector in zip(own, unit(_matrix(queries["v"], size)), strict=True):
                # einsum adds in one order for every row, so equal vectors tie exactly.
                score = np.einsum("ij,j->i", against, vector)
                score[known == query] = -np.inf
                best = np.argsort(-score, kind="stable")[:k]
                best = best[score[best] > -np.inf]
                query_ids.append(np.full(len(best), query))
                ids.append(known[best])
                scores.append(score[best])
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        return pa.table({"query_id": join(query_ids, np.int64), "id": join(ids, np.int64), "score": join(scores, float)})

    found = asked.groupBy("leaf", "part").cogroup(placed.groupBy("leaf", "part")).applyInArrow(search, result)
    nearest = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "id"))), 1, k)
    return (
        found.groupBy("query_id")
        .agg(nearest.alias("near"))
        .select("query_id", F.posexplode("near").alias("at", "near"))
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("near.id").alias("id"), (-F.col("near.far")).alias("score"))
    )
