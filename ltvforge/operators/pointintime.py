"""Point-in-time features and future-value labels per customer and anchor day.

For an anchor day ``w`` the lookback is ``[w - LB, w]`` and the lookahead
``[w + 1, w + LA]``.  Features aggregate the lookback rows; the label sums
the value of the lookahead rows.

Plan shape:

1. ``groupBy(customer, day)`` reduces transactions to mergeable per-day
   partials (count, sum, count of non-NULL, min, max, set of strings).
   Map-side partial aggregation absorbs hot keys, and afterwards a customer
   holds at most one row per calendar day, so a guest account with a third
   of all orders is no larger than any daily buyer.
2. ``repartition(customer)`` moves only these per-day rows.
3. Rolling anchors: a customer's features change only on days when a row enters
   or leaves the lookback, and its label only when one enters or leaves the
   lookahead.  Windows over the customer's days aggregate once for each such day,
   and the stretch up to the next one is expanded to its anchors last, so expanded
   rows are neither aggregated nor sent anywhere.
   Given anchors: per-day rows are joined to the customer's anchor and merged by
   ``groupBy(customer, anchor)`` within the customer's partition.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ltvforge.functions import calendar_split, distinct_list, hash_bucket, hash_split, utc_date
from ltvforge.operators.typing import FeatureColumns
from ltvforge.spec import DEFAULT_LABEL_THRESHOLD, TransactionSpec, WindowSpec

# Internal column names; user columns never start with a double underscore here.
CUST = "__c"
DAY = "__d"
VAL = "__v"
ANCHOR = "__w"
COUNT = "__n"
START = "__from"
REPEATS = "__repeats"

NUMERIC_AGGS = ("avg", "max", "min", "sum")
STRING_AGGS = ("n_distinct", "unique_list")

# Values are summed as exact decimals so that results never depend on
# floating-point summation order.
MONEY = "decimal(38,10)"

# Aggregates that merge from per-day partials, with the partials each needs: the sum,
# the count of values, the highest, the lowest, and the moments (count, mean, squares).
SAMPLE_SPREAD = ("stddev", "stddev_samp", "std", "variance", "var_samp")
POPULATION_SPREAD = ("stddev_pop", "var_pop")
PARTIALS = {"avg": "sk", "sum": "sk", "count": "k", "max": "h", "min": "l"} | dict.fromkeys(SAMPLE_SPREAD + POPULATION_SPREAD, "skhlm")


@dataclass(frozen=True)
class FeatureRecipe:
    """Which aggregates to build over the lookback rows.

    ``numeric_aggs`` takes any one-argument aggregate that Spark knows, in any case.
    Those in ``PARTIALS`` merge from per-day partials; others are computed from the
    single rows of each lookback, which costs more.
    """

    columns: FeatureColumns
    numeric_aggs: tuple[str, ...] = NUMERIC_AGGS
    string_aggs: tuple[str, ...] = STRING_AGGS
    recency_frequency: bool = True

    def __post_init__(self):
        object.__setattr__(self, "numeric_aggs", tuple(a.lower() for a in self.numeric_aggs))
        bad = [a for a in self.named if not _is_aggregate(a)]
        if bad:
            raise ValueError(f"{bad} are not aggregates of one number")
        bad = set(self.string_aggs) - set(STRING_AGGS)
        if bad:
            raise ValueError(f"unsupported string aggregates {sorted(bad)}; use {STRING_AGGS}")

    @property
    def numbers(self) -> tuple[str, ...]:
        """Columns that numeric aggregates apply to, flags as 0 and 1."""
        return self.columns.numeric + self.columns.boolean

    @property
    def named(self) -> tuple[str, ...]:
        """Aggregates that don't merge from partials."""
        return tuple(a for a in self.numeric_aggs if a not in PARTIALS)

    @property
    def partials(self) -> set[str]:
        return set("".join(PARTIALS.get(a, "") for a in self.numeric_aggs))


def _is_aggregate(name: str) -> bool:
    """Whether Spark has a one-argument aggregate of this name; the plan is only analysed, not run."""
    spark = SparkSession.active()
    try:
        spark.range(1).groupBy().agg(F.call_function(name, F.col("id").cast("double")))
    except (AnalysisException, ParseException):
        return False
    return name.replace("_", "").isalnum()


@dataclass(frozen=True)
class SplitRule:
    """How rows are assigned to TEST / VALIDATE / TRAIN.

    ``kind='hash'``: by customer bucket.  ``kind='calendar'``: anchors in
    ``test_year``-``test_month`` are TEST, the rest VALIDATE/TRAIN by bucket.
    """

    kind: str = "hash"
    test_max: int = 15
    validate_max: int = 30
    test_year: int = 2024
    test_month: int = 3


def exact_amount(name: str) -> Column:
    """A number as an exact decimal; one that is infinite, not a number or too large is an error."""
    exact = F.expr(f"try_cast(`{name}` AS {MONEY})")
    message = F.concat(F.lit(f"column {name} holds an amount that can't be summed: "), F.col(name).cast("string"))
    return F.when(F.col(name).isNotNull(), F.coalesce(exact, F.raise_error(message).cast(MONEY)))


def prepare_transactions(df: DataFrame, spec: TransactionSpec, columns: FeatureColumns) -> DataFrame:
    """Project to customer text, UTC day number, value (NULL as 0) and feature columns.

    Only the needed columns are selected, so the scan reads just those.
    Rows lacking a customer or a day are kept here (they still count for
    the date bounds) and dropped by the engine.
    """
    day = utc_date(df, spec.date_col)
    return df.select(
        F.col(spec.customer_col).cast("string").alias(CUST),
        F.unix_date(day).alias(DAY),
        F.coalesce(exact_amount(spec.value_col), F.lit(0).cast(MONEY)).alias(VAL),
        *[F.col(c) for c in columns.features],
    )


def day_bounds(tx: DataFrame) -> tuple[int | None, int | None]:
    """Least and greatest day number over all rows (NULL days skipped).

    Returns two scalars to the driver; they become literals in later plans,
    so date filters reach the scan and the spine needs no join.
    """
    row = tx.agg(F.min(DAY).alias("lo"), F.max(DAY).alias("hi")).first()
    return row["lo"], row["hi"]


def _number(recipe: FeatureRecipe, name: str) -> Column:
    return F.col(name).cast("int") if name in recipe.columns.boolean else F.col(name)


def _partials(recipe: FeatureRecipe) -> list[Column]:
    cols = recipe.columns
    out = [F.count(F.lit(1)).alias(COUNT), F.sum(VAL).alias(VAL)]
    for i, c in enumerate(recipe.numbers):
        x = _number(recipe, c)
        real = x.cast("double")
        made = {
            "s": F.sum(exact_amount(c) if c in cols.floating else x),
            "k": F.count(x),
            "h": F.max(x),
            "l": F.min(x),
            "m": F.struct(F.count(x).alias("n"), F.avg(real).alias("mean"), (F.var_pop(real) * F.count(x)).alias("squares")),
        }
        out += [made[kind].alias(f"__{kind}{i}") for kind in sorted(recipe.partials)]
    return out


def _sets(texts: list[Column]) -> list[Column]:
    return [F.collect_set(text).alias(f"__set{j}") for j, text in enumerate(texts)]


def customer_days(tx: DataFrame, recipe: FeatureRecipe) -> DataFrame:
    """Per (customer, day) mergeable partials, partitioned by customer."""
    texts = [F.col(c) for c in recipe.columns.string]
    return _by_customer(_keyed(tx).groupBy(CUST, DAY).agg(*_partials(recipe), *_sets(texts)), False)


def rolling_customer_days(tx: DataFrame, recipe: FeatureRecipe, window: WindowSpec) -> DataFrame:
    """``customer_days`` for ``rolling_table``, with each text only on the days that its lookbacks need.

    The number of partitions is the session's for shuffles: the rows are few, but each
    becomes hundreds, so adaptive execution must not join them up.
    """
    days = _keyed(tx).groupBy(CUST, DAY).agg(*_partials(recipe))
    if recipe.columns.string:
        days = days.join(_text_days(tx, recipe, window.lookback + 1), [CUST, DAY], "left")
    return _by_customer(days, True)


def _text_days(tx: DataFrame, recipe: FeatureRecipe, length: int) -> DataFrame:
    """Sets of texts per (customer, day) that give every stretch of ``length`` days all of its texts.

    Of each period of ``length`` days a text keeps its first and last day.  A stretch that
    holds a day between them is too long to miss both, so a customer with orders on every
    day merges each text a few times, not once for each day.
    """
    texts = F.array(*[F.struct(F.lit(j).alias("of"), F.col(c).alias("text")) for j, c in enumerate(recipe.columns.string)])
    each = _keyed(tx).select(CUST, DAY, F.inline(texts)).where(F.col("text").isNotNull())
    ends = each.groupBy(CUST, "of", "text", F.floor(F.col(DAY) / length)).agg(F.array(F.min(DAY), F.max(DAY)).alias("__ends"))
    kept = ends.select(CUST, "of", "text", F.explode(F.array_distinct("__ends")).alias(DAY))
    return kept.groupBy(CUST, DAY).agg(*_sets([F.when(F.col("of") == j, F.col("text")) for j, _ in enumerate(recipe.columns.string)]))


def _keyed(tx: DataFrame) -> DataFrame:
    return tx.where(F.col(CUST).isNotNull() & F.col(DAY).isNotNull())


def _by_customer(days: DataFrame, expanding: bool) -> DataFrame:
    fixed = [int(days.sparkSession.conf.get("spark.sql.shuffle.partitions"))] if expanding else []
    return days.repartition(*fixed, CUST)


def _merge(recipe: FeatureRecipe, pick: Callable[[str], Column]) -> dict[str, Column]:
    """Aggregates that merge per-day partials; ``pick`` gives a partial on lookback days, else NULL."""
    out = {"__cnt": F.sum(pick(COUNT))}
    if recipe.recency_frequency:
        out |= {"__last": F.max(pick(DAY)), "__first": F.min(pick(DAY))}
    merge = {"s": F.sum, "k": F.sum, "h": F.max, "l": F.min, "m": F.collect_list}
    for i, _ in enumerate(recipe.numbers):
        out |= {f"__{kind}{i}": merge[kind](pick(f"__{kind}{i}")) for kind in sorted(recipe.partials)}
    return out | {f"__set{j}": F.collect_list(pick(f"__set{j}")) for j, _ in enumerate(recipe.columns.string)}


def _spread(i: int, agg: str) -> Column:
    """Variance or standard deviation from per-day moments, exactly 0 for equal values."""
    n, mean = F.col(f"__k{i}"), F.col(f"__s{i}").cast("double") / F.col(f"__k{i}")
    squares = F.aggregate(
        f"__m{i}", F.lit(0.0), lambda total, day: total + F.when(day["n"] > 0, day["squares"] + day["n"] * (day["mean"] - mean) ** 2).otherwise(0.0)
    )
    least = 2 if agg in SAMPLE_SPREAD else 1
    variance = F.when(F.col(f"__h{i}") == F.col(f"__l{i}"), 0.0).otherwise(squares / (n - (least - 1)))
    return F.when(n >= least, variance if "var" in agg else F.sqrt(variance))


def _features(recipe: FeatureRecipe) -> list[Column]:
    """Named feature columns from merged partials."""
    cols, out = recipe.columns, []
    for i, c in enumerate(recipe.numbers):
        for agg in recipe.numeric_aggs:
            some = F.col(f"__k{i}") > 0
            if agg == "avg":
                expr = F.when(some, F.col(f"__s{i}").cast("double") / F.col(f"__k{i}"))
            elif agg == "sum":
                expr = F.when(some, F.col(f"__s{i}").cast("double") if c in cols.floating else F.col(f"__s{i}"))
            elif agg == "count":
                expr = F.col(f"__k{i}").cast("long")
            elif agg in ("max", "min"):
                expr = F.col(f"__{'h' if agg == 'max' else 'l'}{i}")
            else:
                expr = _spread(i, agg) if agg in PARTIALS else F.col(f"{agg}_{c}")
            out.append(expr.alias(f"{agg}_{c}"))
    for j, c in enumerate(cols.string):
        values = F.array_distinct(F.flatten(f"__set{j}"))
        made = {"n_distinct": F.size(values).cast("long"), "unique_list": distinct_list(values)}
        out += [made[agg].alias(f"{agg}_{c}") for agg in recipe.string_aggs]
    return out


def _with_named(merged: DataFrame, tx: DataFrame, recipe: FeatureRecipe, window: WindowSpec, at: str) -> DataFrame:
    """Add aggregates that don't merge, each from the single rows in the lookback of ``at``."""
    if not recipe.named:
        return merged
    rows = tx.where(F.col(DAY).isNotNull()).select(CUST, DAY, *(_number(recipe, c).alias(c) for c in recipe.numbers))
    inside = F.col(DAY).between(F.col(at) - window.lookback, F.col(at))
    values = merged.select(CUST, at).distinct().join(rows, CUST).where(inside).groupBy(CUST, at).agg(
        *[F.call_function(agg, F.col(c)).alias(f"{agg}_{c}") for c in recipe.numbers for agg in recipe.named]
    )
    return merged.join(values, [CUST, at], "left")


def _finish(rows: DataFrame, recipe: FeatureRecipe, window: WindowSpec, split: SplitRule | None, label_threshold: float | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Result columns of rows that hold an anchor, the bucket, merged partials and named features, then ``keep``."""
    w = F.date_from_unix_date(F.col(ANCHOR))
    out = [
        F.col(CUST).alias("customer_id"),
        w.alias("window_date"),
        F.date_sub(w, window.lookback).alias("lookback_start"),
        F.date_add(w, 1).alias("lookahead_start"),
        F.date_add(w, window.lookahead).alias("lookahead_stop"),
    ]
    if label_threshold is not None:
        out += _labels(label_threshold)
    if split is not None:
        bucket = F.col("__bucket")
        if split.kind == "hash":
            rule = hash_split(bucket, split.test_max, split.validate_max)
        elif split.kind == "calendar":
            rule = calendar_split(w, bucket, split.test_year, split.test_month, split.test_max)
        else:
            raise ValueError(f"unknown split kind {split.kind!r}")
        out.append(rule.alias("predefined_split_column"))
    if recipe.recency_frequency:
        out += [
            (F.col(ANCHOR) - F.col("__last")).cast("int").alias("days_since_last_transaction"),
            (F.col(ANCHOR) - F.col("__first")).cast("int").alias("days_since_first_transaction"),
            F.col("__cnt").cast("long").alias("count_transactions"),
        ]
    names = [f"{agg}_{c}" for c in recipe.numbers for agg in recipe.numeric_aggs]
    names += [f"{agg}_{c}" for c in recipe.columns.string for agg in recipe.string_aggs]
    return rows.select(*out, *[F.col(f"`{n}`") for n in [*names, *keep]])


def _labels(threshold: float) -> list[Column]:
    value = F.coalesce(F.col("__fv"), F.lit(0).cast(MONEY))
    label = F.when(value > F.lit(threshold).cast(MONEY), F.lit(1)).otherwise(F.lit(0))
    return [value.cast("double").alias("future_value"), label.alias("future_value_classification")]


def _described(merged: DataFrame, recipe: FeatureRecipe, *keep: str) -> DataFrame:
    """Turn merged partials into features, once for each merged row."""
    kept = [*keep, "__cnt", *(["__last", "__first"] if recipe.recency_frequency else [])]
    return merged.select(CUST, *kept, hash_bucket(F.col(CUST)).alias("__bucket"), *_features(recipe))


def _change_days(days: DataFrame, *others: Column) -> DataFrame:
    """A customer's days, each with its partials in ``__own``, and ``others`` without any, as ``START``."""
    own = F.struct(*[F.col(c) for c in days.columns if c != CUST])
    marks = [F.struct(F.col(DAY).alias("at"), own.alias("own"))]
    marks += [F.struct(other.cast("int").alias("at"), F.lit(None).alias("own")) for other in others]
    found = days.select(CUST, F.explode(F.array(*marks)).alias("__mark"))
    return found.select(CUST, F.col("__mark.at").alias(START), F.col("__mark.own").alias("__own")).where(F.col(START).isNotNull())


def _anchors_of_stretch(lo: int, hi: int, step: int) -> Column:
    """Spine days ``lo + k * step`` from a change day to the day before the next one (empty when none)."""
    start = F.greatest(F.col(START), F.lit(lo))
    stop = F.least(F.col("__next") - 1, F.lit(hi))
    first = start + F.pmod(F.lit(lo) - start, F.lit(step))
    return F.when(first <= stop, F.sequence(first, stop, F.lit(step))).otherwise(F.array().cast("array<int>"))


def rolling_table(
    cd: DataFrame,
    recipe: FeatureRecipe,
    window: WindowSpec,
    lo: int,
    hi: int,
    with_labels: bool = True,
    split: SplitRule | None = SplitRule(),
    label_threshold: float = DEFAULT_LABEL_THRESHOLD,
    tx: DataFrame | None = None,
    folded: bool = False,
) -> DataFrame:
    """Rows for every (customer, spine anchor) with lookback activity.

    Anchors are ``lo, lo + step, ...`` up to ``hi`` (day numbers).  ``tx`` holds the single
    transactions, for aggregates that need them.  With ``folded`` a stretch is one row, that
    of its first anchor, with its number of anchors in ``REPEATS``; ``unfold`` gives them all.
    """
    if folded and split is not None and split.kind != "hash":
        raise ValueError("only splits by customer are the same for a whole stretch")
    d = F.col(DAY)
    changes = _change_days(cd, d + window.lookback + 1, *([d - window.lookahead] if with_labels else []))
    order = Window.partitionBy(CUST).orderBy(START)
    back, ahead = order.rangeBetween(-window.lookback, 0), order.rangeBetween(1, window.lookahead)
    merged = [c.over(back).alias(name) for name, c in _merge(recipe, lambda name: F.col(f"__own.{name}")).items()]
    if with_labels:
        merged.append(F.sum(f"__own.{VAL}").over(ahead).alias("__fv"))
    # Several changes on one day see the same rows; all but the last give an empty stretch.
    stretches = changes.select(CUST, START, F.lead(START).over(order).alias("__next"), *merged)
    stretches = stretches.where((F.col("__cnt") > 0) & (F.col("__next") > F.col(START)) & (F.col("__next") > lo) & (F.col(START) <= hi))
    stretches = _with_named(stretches, tx, recipe, window, START)
    features = _described(stretches, recipe, START, "__next", *(["__fv"] if with_labels else []))
    anchors = _anchors_of_stretch(lo, hi, window.step_days)
    if folded:
        some = features.withColumn("__anchors", anchors).where(F.size("__anchors") > 0)
        rows = some.withColumns({ANCHOR: F.col("__anchors")[0], REPEATS: F.size("__anchors")})
    else:
        rows = features.withColumn(ANCHOR, F.explode(anchors))
    return _finish(rows, recipe, window, split, label_threshold if with_labels else None, (REPEATS,) if folded else ())


def unfold(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Every anchor's row of a folded table: only the dates and the days since an order move on."""
    later = F.col("__later") * window.step_days
    moved = {c: F.date_add(c, later) for c in ("window_date", "lookback_start", "lookahead_start", "lookahead_stop")}
    moved |= {c: F.col(c) + later for c in ("days_since_last_transaction", "days_since_first_transaction")}
    each = rows.withColumn("__later", F.explode(F.sequence(F.lit(0), F.col(REPEATS) - 1)))
    return each.select(*[moved[c].alias(c) if c in moved else F.col(f"`{c}`") for c in rows.columns if c != REPEATS])


def anchored_table(
    cd: DataFrame,
    anchors: DataFrame,
    recipe: FeatureRecipe,
    window: WindowSpec,
    with_labels: bool = True,
    split: SplitRule | None = SplitRule(),
    label_threshold: float = DEFAULT_LABEL_THRESHOLD,
    tx: DataFrame | None = None,
) -> DataFrame:
    """Rows for given ``(customer, anchor day number)`` pairs with lookback activity.

    ``anchors`` has columns ``__c`` (customer text) and ``__w`` (day number).
    An equi-join on the customer keeps the date range a filter, never a
    nested loop.
    """
    d, w = F.col(DAY), F.col(ANCHOR)
    hi = w + window.lookahead if with_labels else w
    joined = cd.join(anchors, CUST).where((d >= w - window.lookback) & (d <= hi))
    merged = [c.alias(name) for name, c in _merge(recipe, lambda name: F.when(d <= w, F.col(name))).items()]
    if with_labels:
        merged.append(F.sum(F.when(d > w, F.col(VAL))).alias("__fv"))
    rows = _with_named(joined.groupBy(CUST, ANCHOR).agg(*merged).where("__cnt > 0"), tx, recipe, window, ANCHOR)
    described = _described(rows, recipe, ANCHOR, *(["__fv"] if with_labels else []))
    return _finish(described, recipe, window, split, label_threshold if with_labels else None)


def fixed_anchor_table(cd: DataFrame, recipe: FeatureRecipe, window: WindowSpec, anchor: int, tx: DataFrame | None = None) -> DataFrame:
    """Scoring rows for every customer active in ``[anchor - LB, anchor]``, anchored on ``anchor``."""
    active = cd.where(F.col(DAY).between(anchor - window.lookback, anchor))
    merged = active.groupBy(CUST).agg(*[c.alias(name) for name, c in _merge(recipe, F.col).items()])
    rows = _with_named(merged.withColumn(ANCHOR, F.lit(anchor)), tx, recipe, window, ANCHOR)
    return _finish(_described(rows, recipe, ANCHOR), recipe, window, None, None)


def spine_labels(
    tx: DataFrame, window: WindowSpec, lo: int, hi: int, label_threshold: float = DEFAULT_LABEL_THRESHOLD
) -> DataFrame:
    """Future value and label for every customer on every spine day, active or not.

    The label changes only when a day enters or leaves the lookahead, so it is summed
    once for each such day and for ``lo``, and each stretch is expanded last.
    """
    days = tx.where(F.col(CUST).isNotNull()).groupBy(CUST, DAY).agg(F.sum(VAL).alias(VAL))
    changes = _change_days(_by_customer(days, True), F.col(DAY) - window.lookahead, F.lit(lo))
    order = Window.partitionBy(CUST).orderBy(START)
    value = F.sum(f"__own.{VAL}").over(order.rangeBetween(1, window.lookahead)).alias("__fv")
    stretches = changes.select(CUST, START, F.coalesce(F.lead(START).over(order), F.lit(hi + 1)).alias("__next"), value)
    rows = stretches.withColumn(ANCHOR, F.explode(_anchors_of_stretch(lo, hi, 1)))
    w = F.date_from_unix_date(F.col(ANCHOR))
    return rows.select(
        F.col(CUST).alias("customer_id"),
        w.alias("window_date"),
        F.date_add(w, 1).alias("lookahead_start"),
        F.date_add(w, window.lookahead).alias("lookahead_stop"),
        *_labels(label_threshold),
    )
