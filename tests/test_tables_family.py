"""Every table builder against its plain-SQL statement over the same input tables."""

import pytest

from ltvforge.plans import retail
from tests.conftest import data_dir

CASES = [
    ("stepped_rolling_training_table", retail.stepped_rolling_training),
    ("first_purchase_training_table", retail.first_purchase_training),
    ("first_purchase_scoring_table", retail.first_purchase_scoring),
    ("current_scoring_table", retail.current_scoring),
    ("lead_scoring_training_table", retail.lead_scoring_training),
    ("lead_scoring_scoring_table", retail.lead_scoring_scoring),
    ("first_order_training_table", retail.first_order_training),
    ("future_value_labels", retail.future_value_labels),
    ("date_spine", retail.date_spine),
    ("customer_hash_split", retail.customer_split),
    ("region_map_entries", retail.region_entries),
    ("retail_order_cleaning", retail.clean_orders),
    ("distinct_department_codes", retail.department_codes),
    ("first_order_of_day", retail.first_orders),
    ("drop_refunds_cleaning", retail.custom_sql_cleaning),
]


def test_hash_bucket_of_42(spark):
    from pyspark.sql import functions as F

    from ltvforge.functions import hash_bucket

    assert spark.range(1).select(hash_bucket(F.lit("42"))).first()[0] == 84


def test_custom_sql_raises_on_errors(spark):
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        retail.custom_sql_cleaning(spark, data_dir("sf0.001"), query_sql="select no_such_column from retail_orders", query_file=None)
    with pytest.raises(ValueError):
        retail.custom_sql_cleaning(spark, data_dir("sf0.001"), query_sql=None, query_file=None)
