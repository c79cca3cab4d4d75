"""Training and scoring tables built from any transaction table.

Each builder takes a DataFrame of transactions and a :class:`TransactionSpec`
naming its customer, date and value columns; feature columns are typed
from the schema.  ``numeric_aggs`` and ``string_aggs`` choose the aggregates by name.  Results are lazy DataFrames; jobs decide where to write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ltvforge.functions import hash_bucket, hash_split, utc_date
from ltvforge.operators import pointintime as pit
from ltvforge.operators.typing import FeatureColumns, detect_feature_columns
from ltvforge.sources import replace_rolling_table
from ltvforge.spec import DEFAULT_LABEL_THRESHOLD, TransactionSpec, WindowSpec

# A stored row stands for some 40 days of a customer, up to a year of them, so without a limit
# one task would get tens of millions.
TRAINING_FILE_ROWS = 10_000


@dataclass
class Prepared:
    """Transactions reduced to engine columns, their typing and date bounds."""

    columns: FeatureColumns
    tx: DataFrame
    lo: int | None
    hi: int | None


def prepare(df: DataFrame, spec: TransactionSpec, exclude: tuple[str, ...] = ()) -> Prepared:
    """Type the columns, project what is needed and fetch the day bounds (two scalars)."""
    columns = detect_feature_columns(df, spec, exclude)
    tx = pit.prepare_transactions(df, spec, columns)
    lo, hi = pit.day_bounds(tx)
    return Prepared(columns, tx, lo, hi)


def _since(df: DataFrame, spec: TransactionSpec, p: Prepared, day: int) -> DataFrame:
    """Engine columns of transactions from a day number on.

    Timestamps and dates are compared as stored, so storage can skip older files and row groups.
    """
    kind = df.schema[spec.date_col].dataType
    if isinstance(kind, T.TimestampType):
        df = df.where(F.col(spec.date_col) >= F.timestamp_seconds(F.lit(day * 86_400)))
    elif isinstance(kind, T.DateType):
        df = df.where(F.col(spec.date_col) >= F.date_from_unix_date(F.lit(day)))
    return pit.prepare_transactions(df, spec, p.columns)


def _recipe(columns: FeatureColumns, **kwargs) -> pit.FeatureRecipe:
    return pit.FeatureRecipe(columns, **kwargs)


def _empty_like(p: Prepared, window: WindowSpec, with_labels: bool, split: pit.SplitRule | None, recipe, folded: bool = False) -> DataFrame:
    cd = pit.customer_days(p.tx, recipe)
    return pit.rolling_table(cd.limit(0), recipe, window, 0, -1, with_labels, split, folded=folded)


def rolling_training_table(
    df: DataFrame,
    spec: TransactionSpec,
    window: WindowSpec = WindowSpec(),
    exclude: tuple[str, ...] = (),
    split: pit.SplitRule | None = pit.SplitRule(),
    label_threshold: float = DEFAULT_LABEL_THRESHOLD,
    numeric_aggs: tuple[str, ...] = pit.NUMERIC_AGGS,
    string_aggs: tuple[str, ...] = pit.STRING_AGGS,
    recency_frequency: bool = True,
    folded: bool = False,
) -> DataFrame:
    """Daily (or every ``step_days``) anchors from ``D0 + LB`` to ``D1 - LA`` with labels.

    One row per customer and anchor with at least one transaction in the
    lookback; ``future_value`` sums the lookahead value (0 when none).
    ``numeric_aggs`` names any aggregates of one number, such as ``stddev`` or ``median``.
    ``folded`` gives the short form that ``pointintime.unfold`` reads.
    """
    p = prepare(df, spec, exclude)
    recipe = _recipe(p.columns, numeric_aggs=numeric_aggs, string_aggs=string_aggs, recency_frequency=recency_frequency)
    if p.lo is None:
        return _empty_like(p, window, True, split, recipe, folded)
    lo, hi = p.lo + window.lookback, p.hi - window.lookahead
    cd = pit.rolling_customer_days(p.tx, recipe, window)
    return pit.rolling_table(cd, recipe, window, lo, hi, True, split, label_threshold, p.tx, folded)


def write_rolling_training_table(df: DataFrame, spec: TransactionSpec, name: str, window: WindowSpec = WindowSpec(), **options) -> DataFrame:
    """Replace table ``name`` with a ``rolling_training_table`` and return it."""
    folded = rolling_training_table(df, spec, window, folded=True, **options)
    return replace_rolling_table(folded, name, window, TRAINING_FILE_ROWS)


def first_purchase_anchors(cd: DataFrame, lo: int) -> DataFrame:
    """Each customer's first day, kept when it is at least ``lo``."""
    first = cd.groupBy(pit.CUST).agg(F.min(pit.DAY).alias(pit.ANCHOR))
    return first.where(F.col(pit.ANCHOR) >= lo)


def first_purchase_training_table(
    df: DataFrame,
    spec: TransactionSpec,
    window: WindowSpec = WindowSpec(),
    exclude: tuple[str, ...] = (),
    split: pit.SplitRule | None = pit.SplitRule(kind="calendar"),
    require_full_lookahead: bool = False,
    label_threshold: float = DEFAULT_LABEL_THRESHOLD,
    **aggregates,
) -> DataFrame:
    """One row per new customer, anchored on the first purchase day.

    Kept when the first day is at least ``D0 + LB``.  Labels cover the full
    lookahead even past the data's end unless ``require_full_lookahead``
    drops those anchors.  Default split: calendar hold-out.
    """
    p = prepare(df, spec, exclude)
    recipe = _recipe(p.columns, **aggregates)
    if p.lo is None:
        return _empty_like(p, window, True, split, recipe)
    cd = pit.customer_days(p.tx, recipe)
    anchors = first_purchase_anchors(cd, p.lo + window.lookback)
    if require_full_lookahead:
        anchors = anchors.where(F.col(pit.ANCHOR) <= p.hi - window.lookahead)
    return pit.anchored_table(cd, anchors, recipe, window, True, split, label_threshold, p.tx)


def first_purchase_scoring_table(
    df: DataFrame, spec: TransactionSpec, window: WindowSpec = WindowSpec(), exclude: tuple[str, ...] = (), **aggregates
) -> DataFrame:
    """The first-purchase rows without labels or split, for scoring new customers."""
    p = prepare(df, spec, exclude)
    recipe = _recipe(p.columns, **aggregates)
    if p.lo is None:
        return _empty_like(p, window, False, None, recipe)
    cd = pit.customer_days(p.tx, recipe)
    anchors = first_purchase_anchors(cd, p.lo + window.lookback)
    return pit.anchored_table(cd, anchors, recipe, window, False, None, tx=p.tx)


def current_scoring_table(
    df: DataFrame, spec: TransactionSpec, window: WindowSpec = WindowSpec(), exclude: tuple[str, ...] = (), **aggregates
) -> DataFrame:
    """Rows for every customer active in the last ``LB`` days, anchored on the data's last day."""
    p = prepare(df, spec, exclude)
    recipe = _recipe(p.columns, **aggregates)
    if p.hi is None:
        return _empty_like(p, window, False, None, recipe)
    recent = _since(df, spec, p, p.hi - window.lookback)
    return pit.fixed_anchor_table(pit.customer_days(recent, recipe), recipe, window, p.hi, recent)


def trigger_anchors(triggers: DataFrame, customer_col: str, trigger_col: str, wait_days: int) -> DataFrame:
    """Anchor = trigger day + wait, per customer (distinct pairs)."""
    day = F.unix_date(utc_date(triggers, trigger_col)) + F.lit(wait_days)
    return (
        triggers.where(F.col(customer_col).isNotNull() & F.col(trigger_col).isNotNull())
        .select(F.col(customer_col).cast("string").alias(pit.CUST), day.alias(pit.ANCHOR))
        .distinct()
    )


def trigger_training_table(
    df: DataFrame,
    spec: TransactionSpec,
    triggers: DataFrame,
    trigger_customer_col: str,
    trigger_col: str,
    wait_days: int = 0,
    window: WindowSpec = WindowSpec(),
    exclude: tuple[str, ...] = (),
    split: pit.SplitRule | None = pit.SplitRule(),
    label_threshold: float = DEFAULT_LABEL_THRESHOLD,
    **aggregates,
) -> DataFrame:
    """Rows anchored ``wait_days`` after each customer's trigger date (lead scoring).

    Anchors off the spine ``[D0 + LB, D1 - LA]`` or without lookback
    activity give no row.
    """
    p = prepare(df, spec, exclude)
    recipe = _recipe(p.columns, **aggregates)
    if p.lo is None:
        return _empty_like(p, window, True, split, recipe)
    lo, hi = p.lo + window.lookback, p.hi - window.lookahead
    anchors = trigger_anchors(triggers, trigger_customer_col, trigger_col, wait_days)
    anchors = anchors.where((F.col(pit.ANCHOR) >= lo) & (F.col(pit.ANCHOR) <= hi))
    cd = pit.customer_days(p.tx, recipe)
    return pit.anchored_table(cd, anchors, recipe, window, True, split, label_threshold, p.tx)


def trigger_scoring_table(
    df: DataFrame,
    spec: TransactionSpec,
    triggers: DataFrame,
    trigger_customer_col: str,
    trigger_col: str,
    wait_days: int = 0,
    window: WindowSpec = WindowSpec(),
    exclude: tuple[str, ...] = (),
    **aggregates,
) -> DataFrame:
    """Scoring rows for customers whose trigger + wait falls exactly on the data's last day."""
    p = prepare(df, spec, exclude)
    recipe = _recipe(p.columns, **aggregates)
    if p.hi is None:
        return _empty_like(p, window, False, None, recipe)
    anchors = trigger_anchors(triggers, trigger_customer_col, trigger_col, wait_days)
    anchors = anchors.where(F.col(pit.ANCHOR) == p.hi)
    recent = _since(df, spec, p, p.hi - window.lookback)
    return pit.anchored_table(pit.customer_days(recent, recipe), anchors, recipe, window, False, None, tx=recent)


def date_spine(df: DataFrame, spec: TransactionSpec, window: WindowSpec = WindowSpec()) -> DataFrame:
    """Anchor days on which a full lookback and lookahead fit inside the data."""
    day = utc_date(df, spec.date_col)
    bounds = df.agg(F.min(day).alias("d0"), F.max(day).alias("d1"))
    lo = F.date_add(F.col("d0"), window.lookback)
    hi = F.date_sub(F.col("d1"), window.lookahead)
    days = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))
    return bounds.select(F.explode(days).alias("window_date"))


def customer_hash_split(df: DataFrame, spec: TransactionSpec, test_max: int = 15, validate_max: int = 30) -> DataFrame:
    """Every distinct customer with its hash bucket and split."""
    customers = df.select(F.col(spec.customer_col).cast("string").alias("customer_id")).where("customer_id is not null").distinct()
    bucket = hash_bucket(F.col("customer_id"))
    return customers.select(
        "customer_id", bucket.alias("hash_bucket"), hash_split(bucket, test_max, validate_max).alias("predefined_split_column")
    )


def future_value_labels(
    df: DataFrame, spec: TransactionSpec, window: WindowSpec = WindowSpec(), label_threshold: float = DEFAULT_LABEL_THRESHOLD
) -> DataFrame:
    """Future value and label for every customer on every spine day, active or not."""
    tx = pit.prepare_transactions(df, spec, FeatureColumns())
    lo, hi = pit.day_bounds(tx)
    if lo is None:
        return pit.spine_labels(tx, window, 0, -1, label_threshold)
    return pit.spine_labels(tx, window, lo + window.lookback, hi - window.lookahead, label_threshold)


def restore_source_names(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Rename generated features back to source names (``avg_Total`` to ``Total``) for one-order snapshots."""
    return df.withColumnsRenamed(renames)
