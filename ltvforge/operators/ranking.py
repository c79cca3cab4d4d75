"""Global ranks and running sums without a single-task window.

An unpartitioned window sorts every row in one task.  Instead, rows are
cut into range buckets whose boundaries come from a bounded sample of the
sort key; totals per bucket (a tiny table) give each bucket's offset, and a
window partitioned by bucket finishes the running sum inside each bucket.
The boundaries are literals in the plan, so a recomputed task assigns the
same buckets.  Including a unique tie-break in the key lets a heavily tied
value (many zero predictions, say) spread over several buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "__key"
BUCKET = "__bucket"

# Target rows per bucket and an upper bound on buckets (the bucket
# expression is a binary search of depth log2 of this).
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 1024
SAMPLES_PER_BUCKET = 64


def _as_struct_literal(row, key_type) -> Column:
    fields = key_type.fields
    return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)])


def assign_buckets(df: DataFrame, key: Column, seed: int = 42, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``__key`` (the sort key) and ``__bucket`` (its range bucket)."""
    keyed = df.withColumn(KEY, key)
    n = keyed.count()
    k = min(MAX_BUCKETS, max(1, math.ceil(n / rows_per_bucket)))
    if k == 1:
        return keyed.withColumn(BUCKET, F.lit(0))
    fraction = min(1.0, k * SAMPLES_PER_BUCKET / n)
    sample = keyed.select(KEY).sample(False, fraction, seed).orderBy(KEY).collect()
    if not sample:
        return keyed.withColumn(BUCKET, F.lit(0))
    step = len(sample) / k
    picks = [sample[min(len(sample) - 1, int(step * i))][0] for i in range(1, k)]
    key_type = keyed.schema[KEY].dataType
    bounds = [_as_struct_literal(tuple(p), key_type) for p in picks]
    expr = _bucket_expr_columns(F.col(KEY), bounds)
    return keyed.withColumn(BUCKET, expr)


def _bucket_expr_columns(key: Column, bounds: list[Column]) -> Column:
    def node(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key > bounds[mid], node(mid + 1, hi)).otherwise(node(lo, mid))

    return node(0, len(bounds))


def running_sums(
    df: DataFrame,
    order: Sequence[Column],
    weights: dict[str, Column],
    groups: Sequence[str] = (),
    seed: int = 42,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``<name>_before``: the sum of each weight over rows strictly earlier in ``order``.

    ``order`` is ascending on every expression (negate numbers for
    descending); rows are ordered within each combination of ``groups``.
    Equal keys get an arbitrary but consistent order, so pass a unique
    tie-break when ties matter.
    """
    key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])
    bucketed = assign_buckets(df, key, seed, rows_per_bucket)
    for name, w in weights.items():
        bucketed = bucketed.withColumn(f"__w_{name}", w)
    part = [*groups, BUCKET]
    totals = bucketed.groupBy(*part).agg(*[F.sum(f"__w_{n}").alias(f"__t_{n}") for n in weights])
    by_bucket = Window.partitionBy(*groups).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part, *[F.coalesce(F.sum(f"__t_{n}").over(by_bucket), F.lit(0)).alias(f"__o_{n}") for n in weights]
    )
    within = Window.partitionBy(*part).orderBy(KEY).rowsBetween(Window.unboundedPreceding, -1)
    out = bucketed.join(offsets, part)
    for n in weights:
        out = out.withColumn(f"{n}_before", F.col(f"__o_{n}") + F.coalesce(F.sum(f"__w_{n}").over(within), F.lit(0)))
    return out.drop(KEY, BUCKET, *[f"__w_{n}" for n in weights], *[f"__o_{n}" for n in weights])


def positions(df: DataFrame, order: Sequence[Column], name: str, groups: Sequence[str] = (), **kw) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within its group."""
    out = running_sums(df, order, {"__pos": F.lit(1).cast("long")}, groups, **kw)
    return out.withColumn(name, F.col("__pos_before") + 1).drop("__pos_before")


def average_ranks(df: DataFrame, value: str, name: str, groups: Sequence[str] = (), weight: str | None = None, **kw) -> DataFrame:
    """Add ``name``: the 1-based rank of ``value`` with ties given their average rank.

    Ranks are computed over the distinct values (with their counts), so
    heavy ties cost one row each, then joined back.  A row counts as often as its ``weight`` says.
    """
    counts = df.groupBy(*groups, value).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("__cnt"))
    ranked = running_sums(counts, [F.col(value)], {"__r": F.col("__cnt")}, groups, **kw)
    ranked = ranked.select(*groups, value, (F.col("__r_before") + (F.col("__cnt") + 1) / 2.0).alias(name))
    return df.join(ranked, [*groups, value])


def exact_quantiles(
    df: DataFrame, value: str, quantiles: Sequence[float], rows_per_bucket: int = ROWS_PER_BUCKET
) -> list[float | None]:
    """Linearly interpolated quantiles of ``value`` (NULLs skipped), exact at any size.

    Works on distinct values with their counts, so no task holds all values
    and heavy ties cost one row: running counts locate the values at ranks
    ``floor(h)`` and ``ceil(h)`` with ``h = (n - 1) * q``, which are then
    interpolated on the driver (two scalars per quantile).
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(value).cast("double").alias("__x")).agg(
        F.count(F.lit(1)).alias("__cnt")
    )
    ranked = running_sums(counts, [F.col("__x")], {"__r": F.col("__cnt")}, rows_per_bucket=rows_per_bucket)
    n = counts.agg(F.sum("__cnt")).first()[0]
    if not n:
        return [None for _ in quantiles]
    wanted = sorted({int(math.floor((n - 1) * q)) for q in quantiles} | {int(math.ceil((n - 1) * q)) for q in quantiles})
    hit = F.lit(False)
    for k in wanted:
        hit = hit | ((F.col("__r_before") <= k) & (F.lit(k) < F.col("__r_before") + F.col("__cnt")))
    found = ranked.where(hit).select("__x", "__r_before", "__cnt").collect()

    def at(k: int) -> float:
        for r in found:
            if r["__r_before"] <= k < r["__r_before"] + r["__cnt"]:
                return r["__x"]
        raise RuntimeError(f"rank {k} not found")

    out = []
    for q in quantiles:
        h = (n - 1) * q
        lo, hi = at(int(math.floor(h))), at(int(math.ceil(h)))
        out.append(lo + (hi - lo) * (h - math.floor(h)))
    return out
