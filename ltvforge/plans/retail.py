"""Jobs over a shop's exported tables in a source folder.

Tables read: ``retail_orders`` (one row per order line), ``customer_accounts``
and ``region_map`` (the department-to-region lookup file).  Each job builds
its result as a Spark plan, writes it to the session workspace where the
job's purpose calls for a table, and returns the written data.
"""

from __future__ import annotations

import logging
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvforge.operators import cleaning
from ltvforge.operators.typing import feature_column_table
from ltvforge.plans import tables
from ltvforge.sources import append_table, drop_table, read_table, replace_table, table_exists, written_table
from ltvforge.sources.lookup import parse_region_map
from ltvforge.spec import TransactionSpec, WindowSpec

log = logging.getLogger(__name__)

ORDERS = "retail_orders"
ACCOUNTS = "customer_accounts"
REGION_MAP = "region_map"

# Roles of the raw order export.
ORDER_SPEC = TransactionSpec(customer_col="customer_id", date_col="order_date", value_col="Total")
# Features the default tables use: the order total, the promo flag and the channel.
ORDER_FEATURES = ("Total", "promo_code_used", "sales_channel")

# The cleaned export: value rebuilt from category amounts; bookkeeping columns are not features.
CLEAN_SPEC = TransactionSpec(
    customer_col="customer_id",
    date_col="order_date",
    value_col="value",
    ignore=("order_number", "days_to_next_order", "shipping_address_dept", "shipping_address_zip", "value", "recorded_at"),
)
CLEAN_FEATURE_ORDER = (
    "value_cat1", "value_cat2", "value_cat3", "value_cat4", "value_cat5", "value_cat6", "value_uncategorized",
    "promo_code_used", "order_index", "shipping_address_reg", "sales_channel", "gift_message",
)


def orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, ORDERS)


def order_features(spark: SparkSession, source_dir: str, features=ORDER_FEATURES) -> DataFrame:
    """The order export projected to its roles and the chosen feature columns."""
    return orders(spark, source_dir).select("customer_id", "order_date", *features)


def rolling_training(spark: SparkSession, source_dir: str, window: WindowSpec = WindowSpec(), exclude: tuple[str, ...] = ()) -> DataFrame:
    """Daily point-in-time training rows with hashed customer splits; replaces ``rolling_training_table``."""
    return tables.write_rolling_training_table(order_features(spark, source_dir), ORDER_SPEC, "rolling_training_table", window, exclude=exclude)


def stepped_rolling_training(spark: SparkSession, source_dir: str, step_days: int = 30) -> DataFrame:
    """Rolling training rows on every ``step_days``-th spine day, bounding the table's size."""
    window = WindowSpec(365, 365, step_days)
    df = tables.rolling_training_table(order_features(spark, source_dir), ORDER_SPEC, window)
    return replace_table(df, "stepped_rolling_training_table")


def custom_aggregate_training(spark: SparkSession, source_dir: str, numeric_aggs: tuple[str, ...] = ("AVG", "COUNT", "STDDEV")) -> DataFrame:
    """Rolling training rows with the named aggregates of each number; replaces ``custom_aggregate_training_table``."""
    return tables.write_rolling_training_table(
        order_features(spark, source_dir), ORDER_SPEC, "custom_aggregate_training_table",
        numeric_aggs=numeric_aggs, string_aggs=("n_distinct",),
    )


def first_purchase_training(spark: SparkSession, source_dir: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    """One row per new customer at the first purchase day; March 2024 held out as TEST."""
    df = tables.first_purchase_training_table(order_features(spark, source_dir), ORDER_SPEC, exclude=exclude)
    return replace_table(df, "first_purchase_training_table")


def first_purchase_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """New customers' first-day features, for scoring; replaces ``first_purchase_scoring_table``."""
    df = tables.first_purchase_scoring_table(order_features(spark, source_dir), ORDER_SPEC)
    return replace_table(df, "first_purchase_scoring_table")


def current_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer active in the last 365 days, anchored on the data's last day."""
    df = tables.current_scoring_table(order_features(spark, source_dir), ORDER_SPEC)
    return replace_table(df, "current_scoring_table")


def lead_scoring_training(spark: SparkSession, source_dir: str, wait_days: int = 10) -> DataFrame:
    """Rows anchored ``wait_days`` after each account's sign-up, with labels and splits."""
    accounts = read_table(spark, source_dir, ACCOUNTS)
    df = tables.trigger_training_table(
        order_features(spark, source_dir), ORDER_SPEC, accounts, "customer_id", "created_at", wait_days
    )
    return replace_table(df, "lead_scoring_training_table")


def lead_scoring_scoring(spark: SparkSession, source_dir: str, wait_days: int = 10) -> DataFrame:
    """Customers whose sign-up plus ``wait_days`` is the data's last day, for scoring."""
    accounts = read_table(spark, source_dir, ACCOUNTS)
    df = tables.trigger_scoring_table(
        order_features(spark, source_dir), ORDER_SPEC, accounts, "customer_id", "created_at", wait_days
    )
    return replace_table(df, "lead_scoring_scoring_table")


def first_order_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-order-only preset: first order per customer-day, zero lookback, averages and lists only."""
    raw = orders(spark, source_dir)
    kept = cleaning.first_order_of_day(raw)
    before, after = raw.count(), kept.count()
    log.info("first-order filter removed %d rows", before - after)
    report = spark.createDataFrame([(before, after, before - after)], "rows_in bigint, rows_kept bigint, rows_removed bigint")
    replace_table(report, "first_order_filter_report")
    df = tables.rolling_training_table(
        kept.select("customer_id", "order_date", "Total", "sales_channel"),
        ORDER_SPEC,
        WindowSpec(lookback=0, lookahead=365),
        numeric_aggs=("avg",),
        string_aggs=("unique_list",),
        recency_frequency=False,
    )
    return replace_table(df, "first_order_training_table")


def future_value_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Future value and label for every customer on every spine day."""
    return tables.future_value_labels(orders(spark, source_dir).select("customer_id", "order_date", "Total"), ORDER_SPEC)


def date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Anchor days with a full 365-day lookback and lookahead inside the orders."""
    return tables.date_spine(orders(spark, source_dir), ORDER_SPEC)


def customer_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hash split of every ordering customer."""
    return tables.customer_hash_split(orders(spark, source_dir), ORDER_SPEC)


def feature_typing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature kind of every non-role column of the order export."""
    return feature_column_table(spark, orders(spark, source_dir), ORDER_SPEC)


def region_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The department-to-region lookup file, one row per department code."""
    return parse_region_map(read_table(spark, source_dir, REGION_MAP))


def cleaned_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names normalised, value rebuilt from categories, departments cleaned, regions added."""
    raw = orders(spark, source_dir)
    named = cleaning.normalise_order_names(raw)
    valued = cleaning.rebuild_value(named)
    typed = valued.withColumn("order_index", F.col("order_index").cast("string"))
    return cleaning.clean_departments(typed, region_entries(spark, source_dir))


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaned export sorted by customer and date as the transaction table."""
    df = cleaned_orders(spark, source_dir).orderBy("customer_id", "order_date")
    return replace_table(df, "transactions")


def department_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct cleaned department codes with their region, to review cleaning and lookup misses."""
    raw = orders(spark, source_dir).select("shipping_address_dept").distinct()
    return cleaning.clean_departments(raw, region_entries(spark, source_dir)).distinct()


def first_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's first order of each day."""
    return cleaning.first_order_of_day(orders(spark, source_dir))


def data_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the orders, refuse data too small or short for 365/365 modelling, replace the summary table."""
    from ltvforge.operators.checks import data_summary

    summary = data_summary(spark, orders(spark, source_dir), "customer_id", "order_date", "Total")
    return replace_table(summary, "data_summary")


def purchase_returns(spark: SparkSession, source_dir: str, lookahead: int = 365) -> DataFrame:
    """Per distinct customer-day-total, how many distinct later days within the lookahead the customer bought."""
    from ltvforge.operators.checks import future_purchase_dates, triples

    trip = triples(orders(spark, source_dir), "customer_id", "order_date", "Total")
    out = future_purchase_dates(trip, lookahead)
    return out.select(
        "customer_id", F.col("day").alias("order_date"), "lookahead_start", "lookahead_stop",
        F.col("value").alias("Total"), "future_purchase_dates",
    )


def approximate_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles of order totals and orders per customer by bounded-memory sketches."""
    from ltvforge.operators.checks import approximate_summary

    return approximate_summary(orders(spark, source_dir), "customer_id", "order_date", "Total")


DROP_REFUNDS_SQL = str(Path(__file__).resolve().parent / "sql" / "drop_refunds_cleaning.sql")


def custom_sql_cleaning(
    spark: SparkSession,
    source_dir: str,
    query_sql: str | None = None,
    query_file: str | None = DROP_REFUNDS_SQL,
    destination: str = "transactions",
) -> DataFrame:
    """Run the caller's cleaning SQL over ``retail_orders`` and replace ``destination``.

    The default text keeps orders whose total is present and not negative.
    """
    from ltvforge.sources.sql import run_query

    views = {ORDERS: orders(spark, source_dir)}
    return run_query(spark, destination, query_sql=query_sql, query_file=query_file, views=views)


def retail_ltv_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shop's own run: cleaned orders, data checks, then 180/365 daily training rows.

    Writes the cleaned transaction table, stops on failed checks, and
    replaces ``retail_ltv_training_table``.
    """
    from ltvforge.operators.checks import CheckSettings, data_summary

    cleaned = clean_orders(spark, source_dir)
    window = WindowSpec(lookback=180, lookahead=365)
    settings = CheckSettings(lookback=window.lookback, lookahead=window.lookahead)
    replace_table(data_summary(spark, cleaned, "customer_id", "order_date", "value", settings), "retail_data_summary")
    tx = cleaned.select("customer_id", "order_date", "value", *CLEAN_FEATURE_ORDER)
    return tables.write_rolling_training_table(tx, CLEAN_SPEC, "retail_ltv_training_table", window)


def table_lifecycle(spark: SparkSession, source_dir: str, name: str = "lifecycle/orders") -> DataFrame:
    """Create, replace, extend and delete a table of orders, and what each step leaves to it and to earlier readers.

    A row is an action with the table's rows afterwards and, for the second and third, the
    rows that a reader opened just before still gets.
    """
    rows = orders(spark, source_dir)
    known = F.col("customer_id").isNotNull()
    actions = [
        ("create", lambda: replace_table(rows, name)),
        ("replace", lambda: replace_table(rows.where(known), name)),
        ("append", lambda: append_table(rows.where(~known), name)),
        ("delete", lambda: drop_table(spark, name)),
        ("delete_missing", lambda: drop_table(spark, name)),
    ]
    report = []
    for number, (action, act) in enumerate(actions, start=1):
        reader = written_table(spark, name) if action in ("replace", "append") else None
        act()
        there = table_exists(spark, name)
        report.append((number, action, there, written_table(spark, name).count() if there else None, reader.count() if reader else None))
    return spark.createDataFrame(report, "action_number int, action string, table_exists boolean, rows bigint, earlier_rows bigint")


def ingest_csv(spark: SparkSession, csv_dir: str, destination: str = "transactions") -> DataFrame:
    """Read an order export delivered as CSV files and write it as the transaction table."""
    from ltvforge.sources.csv import read_csv

    return replace_table(read_csv(spark, csv_dir), destination)
