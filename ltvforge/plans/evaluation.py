"""Evaluating value predictions on the training table's splits.

The prediction under evaluation is any column of a scored table.  The jobs
registered for the shop use a stand-in prediction, the lookback spend
``sum_Total`` (NULL as 0), so metrics have an exact expected value; model
jobs pass real predictions through the same functions.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvforge.functions import round_half_even
from ltvforge.operators import asof, metrics, pointintime
from ltvforge.plans import retail, tables
from ltvforge.sources import append_table, replace_table, table_exists, written_table
from ltvforge.spec import WindowSpec

STAND_IN = "stand_in_sum_total"
REPORT_METRICS = (
    "spearman_correlation",
    "gini_normalized",
    "normalised_mae",
    "top_1_percent_predicted_customers_value_share",
    "top_5_percent_predicted_customers_value_share",
    "top_10_percent_predicted_customers_value_share",
)


def training_rows(spark: SparkSession, source_dir: str, window: WindowSpec = WindowSpec()) -> DataFrame:
    """The rolling training table over the shop's orders, stored by split.

    Stored rows are folded: days on which a customer's orders in view stay the same are one row.

    It is built once for each state of the order files and found again by later jobs, of
    other applications too.  A job on one split reads only that split's files.
    """
    files = retail.orders(spark, source_dir).select("_metadata.file_path", "_metadata.file_modification_time").distinct()
    version = files.agg(F.count("*"), F.max("file_modification_time"), F.sum(F.xxhash64("file_path").cast("decimal(38,0)"))).first()
    name = f"folded_training_rows/{hashlib.sha256(repr((source_dir, window, tuple(version))).encode()).hexdigest()[:24]}"
    if not table_exists(spark, name):
        df = tables.rolling_training_table(retail.order_features(spark, source_dir), retail.ORDER_SPEC, window, folded=True)
        replace_table(df, name, partition_by=["predefined_split_column"], file_rows=tables.TRAINING_FILE_ROWS)
    return pointintime.unfold(written_table(spark, name), window)


def with_stand_in(rows: DataFrame) -> DataFrame:
    """Add ``predicted_value``: lookback spend, NULL as 0."""
    return rows.withColumn("predicted_value", F.coalesce(F.col("sum_Total"), F.lit(0.0)))


def split_rows(rows: DataFrame, split: str) -> DataFrame:
    return rows.where(F.col("predefined_split_column") == F.lit(split))


def test_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_stand_in(split_rows(training_rows(spark, source_dir), "TEST"))


def evaluation_row(
    scored: DataFrame,
    model_id: str,
    prediction_col: str = "predicted_value",
    number_bins: int = 10,
    round_places: int = 2,
    started: dt.datetime | None = None,
) -> DataFrame:
    """One evaluation row of a scored TEST set: ranking, error and top-share metrics, rounded."""
    if number_bins < 2:
        raise ValueError("number of bins must be at least 2")
    time_run = (started or dt.datetime.now()).strftime("%d/%m/%Y %H:%M:%S")
    m = metrics.ranking_metrics(scored.select("customer_id", "window_date", F.col("future_value").alias("y"), F.col(prediction_col).alias("p")))
    return m.select(
        F.lit(time_run).alias("time_run"),
        F.lit(model_id).alias("model_id"),
        F.col("rows").alias("test_set_rows"),
        *[round_half_even(F.col(c), round_places).alias(c) for c in REPORT_METRICS],
    )


def log_evaluation(row: DataFrame, log_table: str = "evaluation_log") -> DataFrame:
    """Append an evaluation row to the log (created when missing) and return the row."""
    rows = row.collect()
    out = row.sparkSession.createDataFrame(rows, row.schema)
    append_table(out, log_table)
    return out


def evaluation_report(spark: SparkSession, source_dir: str, model_id: str = STAND_IN, number_bins: int = 10) -> DataFrame:
    """Score TEST with the stand-in and append one rounded evaluation row to the log."""
    started = dt.datetime.now()
    row = evaluation_row(test_predictions(spark, source_dir), model_id, number_bins=number_bins, started=started)
    return log_evaluation(row)


def metrics_by_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unrounded ranking and error metrics of the stand-in for each split."""
    rows = with_stand_in(training_rows(spark, source_dir))
    df = rows.select("predefined_split_column", "customer_id", "window_date", F.col("future_value").alias("y"), F.col("predicted_value").alias("p"))
    return metrics.ranking_metrics(df, groups=["predefined_split_column"])


def prediction_bins(spark: SparkSession, source_dir: str, bins: int = 10) -> DataFrame:
    """Each TEST row with its equal-count prediction bin (bin 1 highest)."""
    scored = test_predictions(spark, source_dir).select("customer_id", "window_date", "predicted_value", "future_value")
    return metrics.quantile_bins(scored, "predicted_value", bins)


def bin_calibration(spark: SparkSession, source_dir: str, bins: int = 10) -> DataFrame:
    """Mean predicted and realised future value per prediction bin."""
    binned = prediction_bins(spark, source_dir, bins)
    return binned.groupBy("bin").agg(
        F.avg("predicted_value").alias("mean_predicted_value"), F.avg("future_value").alias("mean_future_value")
    )


def calibration_long_form(calibration: DataFrame) -> DataFrame:
    """Bin calibration as (bin, series, value) rows, one series per mean, for charts."""
    return calibration.unpivot("bin", ["mean_predicted_value", "mean_future_value"], "series", "value")


def bin_calibration_long(spark: SparkSession, source_dir: str, bins: int = 10) -> DataFrame:
    """The stand-in's bin calibration as (bin, series, value) rows for charting."""
    return calibration_long_form(bin_calibration(spark, source_dir, bins))


def realised_values(rows: DataFrame, orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """What each row's customer spent in ``[lookahead_start, lookahead_stop]``, from the transactions.

    ``transactions`` counts the orders there; ``actual_value`` is NULL when none has an amount.
    """
    totals = asof.totals_between(rows, orders.select("customer_id", "order_date", "Total"), retail.ORDER_SPEC, keep=keep)
    actual = F.when(F.col("amounts") > 0, F.col("total").cast("double"))
    return totals.select("customer_id", "lookahead_start", "lookahead_stop", *keep, "transactions", actual.alias("actual_value"))


def realised_test_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Realised lookahead spend of every TEST row that bought anything."""
    test = split_rows(training_rows(spark, source_dir), "TEST")
    return realised_values(test, retail.orders(spark, source_dir)).where("transactions > 0").drop("transactions")


def backtest_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every TEST row's stand-in prediction beside what the orders say its customer spent."""
    return realised_values(test_predictions(spark, source_dir), retail.orders(spark, source_dir), ("predicted_value",))


def backtest_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Back-test rows whose customer spent something, with the prediction's error."""
    pairs = backtest_rows(spark, source_dir).where(F.col("actual_value").isNotNull()).drop("transactions")
    return pairs.withColumn("error", F.col("predicted_value") - F.col("actual_value"))


def backtest_all_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Back-test errors over all TEST rows; who bought nothing counts as 0, so the errors are unbiased."""
    rows = backtest_rows(spark, source_dir).withColumn("actual_value", F.coalesce("actual_value", F.lit(0.0)))
    silent = rows.agg(
        F.count_if(F.col("transactions") == 0).alias("rows_without_orders"),
        F.avg(F.col("predicted_value") - F.col("actual_value")).alias("mean_error"),
    )
    errors = metrics.regression_metrics(rows, "actual_value", "predicted_value")
    return errors.crossJoin(silent).select("rows", "rows_without_orders", "mean_error", "mae", "mape", "rmse", "r2")


def backtest_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """MAE, MAPE, RMSE and R-squared of the back-test pairs."""
    return metrics.regression_metrics(backtest_pairs(spark, source_dir), "actual_value", "predicted_value")


def residual_histogram(spark: SparkSession, source_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width bins of back-test errors with their counts (all bins, empty ones included)."""
    errors = backtest_pairs(spark, source_dir).select("error")
    return histogram(errors, "error", bins)


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """``bins`` equal-width bins over ``[min, max]`` (the last includes the max) and counts."""
    spark = df.sparkSession
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    schema = "bin int, bin_start double, bin_end double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    idx = F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = df.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = spark.createDataFrame([(k, lo + (k - 1) * width, lo + k * width) for k in range(1, bins + 1)], "bin int, bin_start double, bin_end double")
    return edges.join(counts, "bin", "left").select("bin", "bin_start", "bin_end", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def predicted_vs_actual(spark: SparkSession, source_dir: str, max_value: float = 300.0) -> DataFrame:
    """Back-test pairs whose realised value is below ``max_value``."""
    pairs = backtest_pairs(spark, source_dir)
    return pairs.where(F.col("actual_value") < max_value).select(
        "customer_id", "lookahead_start", "lookahead_stop", "predicted_value", "actual_value"
    )


def inspection_sample(spark: SparkSession, source_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` scored TEST rows by customer and anchor, features beside the prediction."""
    scored = test_predictions(spark, source_dir)
    return scored.orderBy("customer_id", "window_date").limit(n).select(
        "customer_id", "window_date", "count_transactions", "days_since_last_transaction", "sum_Total", "predicted_value"
    )


def _stand_in_label(rows: DataFrame) -> DataFrame:
    return rows.withColumn("predicted_label", (F.col("predicted_value") > 1).cast("int"))


def binary_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the stand-in will-buy-again label on TEST."""
    scored = _stand_in_label(test_predictions(spark, source_dir))
    return metrics.binary_metrics(scored, "future_value_classification", "predicted_label")


def weighted_f1_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support-weighted F1 and accuracy of the stand-in label on TEST."""
    scored = _stand_in_label(test_predictions(spark, source_dir))
    return metrics.weighted_f1(scored, "future_value_classification", "predicted_label")


def regression_objectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE, MAE and RMSLE of the stand-in on TEST."""
    return metrics.regression_objectives(test_predictions(spark, source_dir), "future_value", "predicted_value")


def classification_objectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area under ROC and precision-recall, and log-loss, of the stand-in score s / (1 + s) on TEST."""
    scored = test_predictions(spark, source_dir)
    s = F.greatest(F.col("predicted_value"), F.lit(0.0))
    scored = scored.withColumn("score", s / (1 + s))
    return metrics.classification_objectives(scored, "future_value_classification", "score")


def training_row_cap(spark: SparkSession, source_dir: str, n_samples: int = 10000) -> DataFrame:
    """At most ``n_samples`` TRAIN and VALIDATE rows, the same ones on every run (-1 or 0: all)."""
    rows = training_rows(spark, source_dir).where(F.col("predefined_split_column").isin("TRAIN", "VALIDATE"))
    return cap_rows(rows, n_samples)


def cap_rows(rows: DataFrame, n_samples: int, keys: tuple[str, ...] = ("customer_id", "window_date")) -> DataFrame:
    """Repeatable cap: the rows with the smallest hash of their key (ties by key).

    Counts for 65,536 ranges of hashes show where the cap falls.  Ranges below it are taken
    by a plain filter, and only the one it falls in is sorted.
    """
    if n_samples is None or n_samples <= 0:
        return rows
    key = F.xxhash64(*keys)
    section = F.shiftright(key, 48)
    taken = 0
    for at, count in rows.groupBy(section.alias("section")).count().orderBy("section").collect():
        if taken + count > n_samples:
            rest = rows.where(section == at).orderBy(key, *keys).limit(n_samples - taken)
            return rows.where(section < at).unionByName(rest)
        taken += count
    return rows


def positive_training_rows(spark: SparkSession, source_dir: str, split: str = "TRAIN", only_positive: bool = True) -> DataFrame:
    """One split of the training table, optionally only rows whose binary label is 1."""
    rows = split_rows(training_rows(spark, source_dir), split)
    if only_positive:
        rows = rows.where(F.col("future_value_classification") == 1)
    return rows
