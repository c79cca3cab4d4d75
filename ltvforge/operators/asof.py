"""What a customer's transactions add up to between two days, read from running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ltvforge.functions import utc_date
from ltvforge.operators.pointintime import exact_amount
from ltvforge.spec import TransactionSpec

MEASURES = ("transactions", "amounts", "total")


def totals_between(
    rows: DataFrame,
    transactions: DataFrame,
    spec: TransactionSpec,
    start_col: str = "lookahead_start",
    stop_col: str = "lookahead_stop",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Each row's customer, days and ``keep`` columns with what that customer did from start to stop.

    ``transactions`` counts them, ``amounts`` those with an amount, and ``total`` is their
    exact sum (a decimal; 0 when there are none).  Rows are distinct by customer and days.

    Every row asks twice for the customer's running totals: as of its stop, and as of the
    day before its start.  Questions and daily totals are put in order of time together,
    so a row costs two steps however long its window is, and nothing is joined.
    """
    customer = lambda name: F.col(name).cast("string").alias("customer_id")
    day = F.unix_date(utc_date(transactions, spec.date_col)).alias("__day")
    daily = (
        transactions.select(customer(spec.customer_col), day, exact_amount(spec.value_col).alias("__value"))
        .where(F.col("customer_id").isNotNull() & F.col("__day").isNotNull())
        .groupBy("customer_id", "__day")
        .agg(F.count("*").alias("transactions"), F.count("__value").alias("amounts"), F.sum("__value").alias("total"))
    )
    ask = lambda when, sign: F.struct(when.alias("day"), F.lit(sign).alias("sign"))
    asked = F.array(ask(F.unix_date(start_col) - 1, -1), ask(F.unix_date(stop_col), 1))
    questions = rows.select(customer("customer_id"), start_col, stop_col, *keep, F.explode(asked).alias("__ask"))
    questions = questions.select("customer_id", F.col("__ask.day").alias("__day"), "__ask.sign", start_col, stop_col, *keep)
    # A day's transactions come before the questions about it.
    so_far = Window.partitionBy("customer_id").orderBy("__day", F.asc_nulls_first("sign")).rowsBetween(Window.unboundedPreceding, 0)
    answers = daily.unionByName(questions, allowMissingColumns=True).select(
        "customer_id", start_col, stop_col, *keep, "sign", *[F.sum(m).over(so_far).alias(m) for m in MEASURES]
    )
    change = lambda m: F.coalesce(F.sum(F.col("sign") * F.col(m)), F.lit(0)).alias(m)
    return (
        answers.where(F.col("sign").isNotNull())
        .groupBy("customer_id", start_col, stop_col)
        .agg(*[F.any_value(k).alias(k) for k in keep], *[change(m) for m in MEASURES])
    )
