"""Ranking, error and classification metrics of a prediction, as Spark aggregates.

Inputs are DataFrames with an actual ``y``, a prediction ``p`` and a
unique tie-break (``customer_id``, ``window_date``).  Ranks come from
:mod:`ltvforge.operators.ranking`, so no metric sorts all rows in one task.
Undefined values (zero divisors, constant ranks) are NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ltvforge.operators.ranking import average_ranks, positions, running_sums
from ltvforge.session import checkpoint_dir

TIE_BREAK = ("customer_id", "window_date")
TOP_SHARES = (1, 5, 10)


def _div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b)


def equal_runs(base: DataFrame, groups: Sequence[str], tie_break: Sequence[str]) -> DataFrame:
    """Join rows of equal ``__y`` that follow each other by ``__p`` and tie-break into one, with their number ``__n``.

    A customer's value and prediction often stay the same for many days.  Where another
    value comes between, the single rows are kept.
    """
    *owner, last = tie_break
    tie = [*groups, "__p", *owner]
    runs = base.groupBy(*tie, "__y").agg(F.count(F.lit(1)).alias("__n"), F.min(last).alias(last), F.max(last).alias("__end"))
    earlier = Window.partitionBy(*tie).orderBy(last).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("__meets", F.coalesce(F.max("__end").over(earlier) >= F.col(last), F.lit(False)))
    checkpoint_dir(base.sparkSession)
    runs = runs.withColumn("__mixed", F.max("__meets").over(Window.partitionBy(*tie))).drop("__end", "__meets").checkpoint()
    mixed = runs.where("__mixed").select(*[F.col(c).alias(f"__mixed{i}") for i, c in enumerate(tie)]).distinct()
    if mixed.isEmpty():
        return runs.drop("__mixed")
    same = [F.col(c).eqNullSafe(F.col(f"__mixed{i}")) for i, c in enumerate(tie)]
    single = base.join(mixed, same, "left_semi").withColumn("__n", F.lit(1).cast("long"))
    return runs.where("not __mixed").drop("__mixed").unionByName(single)


def ranking_metrics(
    df: DataFrame,
    y: str = "y",
    p: str = "p",
    groups: Sequence[str] = (),
    tie_break: Sequence[str] = TIE_BREAK,
    top_shares: Sequence[int] = TOP_SHARES,
) -> DataFrame:
    """Spearman, normalised Gini, normalised MAE and top-q% value shares per group.

    * ``spearman_correlation``: Pearson correlation of tie-averaged ranks.
    * ``gini_normalized``: G(p) / G(y) with
      ``G(s) = (sum(y * (n - r + 1)) / sum(y) - (n + 1) / 2) / n`` and ``r``
      the position when sorted by ``s`` descending, ties by ``tie_break``.
    * ``normalised_mae``: ``mean(|y - p|) / mean(y)``.
    * ``top_<q>_percent_predicted_customers_value_share``: share of all ``y``
      in the ``floor(q% * n)`` highest predictions (0 when that is no rows).
    """
    groups = list(groups)
    base = df.select(*groups, *tie_break, F.col(y).cast("double").alias("__y"), F.col(p).cast("double").alias("__p"))
    runs = equal_runs(base, groups, tie_break)
    ranked = running_sums(runs, [-F.col("__p"), *[F.col(c) for c in tie_break]], {"__r": F.col("__n")}, groups)
    ranked = average_ranks(ranked, "__y", "__ay", groups, weight="__n")
    ranked = average_ranks(ranked, "__p", "__ap", groups, weight="__n")
    sizes = runs.groupBy(*groups).agg(F.sum("__n").alias("__size"))
    ranked = ranked.join(F.broadcast(sizes), groups) if groups else ranked.crossJoin(F.broadcast(sizes))

    n, size, before, actual = F.col("__n"), F.col("__size"), F.col("__r_before"), F.col("__y")
    # Ranks from their mean, which is the same for both.
    ry, rp = F.col("__ay") - (size + 1) / 2.0, F.col("__ap") - (size + 1) / 2.0
    aggs = [
        F.coalesce(F.sum(n), F.lit(0)).alias("rows"),
        F.sum(actual * n).alias("__sy"),
        F.sum(actual * (before * n + n * (n + 1) / 2.0)).alias("__syrp"),
        # Equal values of y share their positions, whatever breaks the tie.
        F.sum(actual * n * (size + 1 - F.col("__ay"))).alias("__syry"),
        F.sum(n * ry * rp).alias("__cov"),
        F.sqrt(F.sum(n * ry * ry)).alias("__say"),
        F.sqrt(F.sum(n * rp * rp)).alias("__sap"),
        F.sum(n * F.abs(actual - F.col("__p"))).alias("__error"),
    ]
    for q in top_shares:
        inside = F.least(n, F.greatest(F.floor(size * q / 100.0) - before, F.lit(0)))
        aggs.append(F.sum(actual * inside).alias(f"__top{q}"))
    agg = ranked.groupBy(*groups).agg(*aggs)
    nn = F.col("rows").cast("double")

    def gini(sum_y_r: Column) -> Column:
        # sum(y * (n - r + 1)) = (n + 1) * sum(y) - sum(y * r)
        weighted = (nn + 1) * F.col("__sy") - sum_y_r
        return (_div(weighted, F.col("__sy")) - (nn + 1) / 2.0) / nn

    spearman = F.when(
        (F.col("__say") > 0) & (F.col("__sap") > 0), F.col("__cov") / (F.col("__say") * F.col("__sap"))
    )
    out = [
        *groups,
        F.col("rows").cast("long").alias("rows"),
        spearman.alias("spearman_correlation"),
        _div(gini(F.col("__syrp")), gini(F.col("__syry"))).alias("gini_normalized"),
        _div(F.col("__error"), F.col("__sy")).alias("normalised_mae"),
    ]
    for q in top_shares:
        share = F.when(F.col("__sy") != 0, F.col(f"__top{q}") / F.col("__sy"))
        out.append(share.alias(f"top_{q}_percent_predicted_customers_value_share"))
    return agg.select(*out)


def quantile_bins(df: DataFrame, p: str = "p", bins: int = 10, tie_break: Sequence[str] = TIE_BREAK) -> DataFrame:
    """Add ``bin``: equal-count prediction bins, bin 1 holding the highest predictions.

    With ``r`` the ascending position and ``n`` rows,
    ``bin = B + 1 - max(1, ceil((r - 1) * B / (n - 1)))`` in integer arithmetic.
    """
    if bins < 2:
        raise ValueError("number of bins must be at least 2")
    n = df.count()
    if n < 2:
        raise ValueError("at least two rows are needed to bin predictions")
    ranked = positions(df, [F.col(p), *[F.col(c) for c in tie_break]], "__r")
    ceil_div = F.expr(f"((__r - 1) * {bins} + {n - 2}) div {n - 1}")
    return ranked.withColumn("bin", (F.lit(bins + 1) - F.greatest(F.lit(1), ceil_div)).cast("int")).drop("__r")


def regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Rows, MAE, MAPE (over non-zero actuals, as a fraction), RMSE and R-squared."""
    err = F.col(predicted) - F.col(actual)
    a = F.col(actual)
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.when(a != 0, F.abs(err) / F.abs(a))).alias("mape"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("__sse"),
        (F.var_pop(a) * F.count(a)).alias("__sst"),
    )
    return agg.select(
        F.col("rows").cast("long"), "mae", "mape", "rmse", F.when(F.col("__sst") != 0, 1 - F.col("__sse") / F.col("__sst")).alias("r2")
    )


def binary_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1 (0 when a divisor is 0)."""
    a, p = F.col(actual), F.col(predicted)
    c = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(a == p).alias("agree"),
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if(p == 1).alias("pp"),
        F.count_if(a == 1).alias("ap"),
    )
    prec = F.when(F.col("pp") > 0, F.col("tp") / F.col("pp")).otherwise(0.0)
    rec = F.when(F.col("ap") > 0, F.col("tp") / F.col("ap")).otherwise(0.0)
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0)
    return c.select(
        F.col("rows").cast("long"),
        F.when(F.col("rows") > 0, F.col("agree") / F.col("rows")).alias("accuracy"),
        prec.alias("precision"),
        rec.alias("recall"),
        f1.alias("f1"),
    )


def weighted_f1(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Support-weighted F1 over the classes 0 and 1 that occur as actuals, and accuracy."""
    a, p = F.col(actual), F.col(predicted)
    c = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(a == p).alias("agree"),
        *[F.count_if((a == k) & (p == k)).alias(f"tp{k}") for k in (0, 1)],
        *[F.count_if(p == k).alias(f"pp{k}") for k in (0, 1)],
        *[F.count_if(a == k).alias(f"sup{k}") for k in (0, 1)],
    )
    terms = []
    for k in (0, 1):
        prec = F.when(F.col(f"pp{k}") > 0, F.col(f"tp{k}") / F.col(f"pp{k}")).otherwise(0.0)
        rec = F.when(F.col(f"sup{k}") > 0, F.col(f"tp{k}") / F.col(f"sup{k}")).otherwise(0.0)
        f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0)
        terms.append(F.col(f"sup{k}") * f1)
    return c.select(
        F.when(F.col("n") > 0, (terms[0] + terms[1]) / F.col("n")).alias("weighted_f1"),
        F.when(F.col("n") > 0, F.col("agree") / F.col("n")).alias("accuracy"),
    )


def regression_objectives(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """RMSE, MAE and RMSLE (NULL when any value is at most -1)."""
    y, p = F.col(actual), F.col(predicted)
    d = F.log1p(p) - F.log1p(y)
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg((p - y) * (p - y))).alias("rmse"),
        F.avg(F.abs(p - y)).alias("mae"),
        F.count_if((p <= -1) | (y <= -1)).alias("__bad"),
        F.sqrt(F.avg(F.when((p > -1) & (y > -1), d * d))).alias("__rmsle"),
    )
    return agg.select(
        F.col("rows").cast("long"), "rmse", "mae", F.when(F.col("__bad") == 0, F.col("__rmsle")).alias("rmsle")
    )


def classification_objectives(df: DataFrame, label: str, score: str, eps: float = 1e-15) -> DataFrame:
    """Area under ROC (ties count half), area under precision-recall and log-loss.

    Both areas work on the distinct scores with their positive and negative
    counts, so heavily tied scores collapse before any ranking.
    """
    y, q = F.col(label).cast("double"), F.col(score).cast("double")
    clipped = F.least(F.greatest(q, F.lit(eps)), F.lit(1 - eps))
    totals = df.agg(
        F.count_if(y == 1).alias("pos"),
        F.count_if(y == 0).alias("neg"),
        (-F.avg(y * F.log(clipped) + (1 - y) * F.log(1 - clipped))).alias("log_loss"),
    ).first()
    pos, neg = totals["pos"], totals["neg"]
    per_score = df.groupBy(q.alias("__q")).agg(
        F.count_if(y == 1).cast("long").alias("__tp"), F.count_if(y == 0).cast("long").alias("__fp")
    )
    # Ascending order for ROC: negatives strictly below each score, plus half the ties.
    asc = _running(per_score, [F.col("__q")])
    roc = asc.agg(F.sum(F.col("__tp") * (F.col("__fp_before") + F.col("__fp") / 2.0)).alias("u")).first()["u"]
    # Descending order for precision-recall points at thresholds q >= t.
    desc = _running(per_score, [-F.col("__q")])
    tp_cum = F.col("__tp_before") + F.col("__tp")
    fp_cum = F.col("__fp_before") + F.col("__fp")
    prec = tp_cum / (tp_cum + fp_cum)
    prev_all = F.col("__tp_before") + F.col("__fp_before")
    prev_prec = F.when(prev_all > 0, F.col("__tp_before") / prev_all).otherwise(prec)
    area = None
    if pos:
        term = (F.col("__tp") / F.lit(float(pos))) * (prec + prev_prec) / 2.0
        area = desc.agg(F.sum(term)).first()[0]
    auc = (roc / (pos * neg)) if pos and neg else None
    spark = df.sparkSession
    return spark.createDataFrame([(auc, area, totals["log_loss"])], "auc_roc double, auc_pr double, log_loss double")


def _running(per_score: DataFrame, order: list[Column]) -> DataFrame:
    return running_sums(per_score, order, {"__tp": F.col("__tp"), "__fp": F.col("__fp")})
