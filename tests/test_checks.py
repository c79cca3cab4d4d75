"""Data checks: profile, sufficiency gate, future purchase dates, approximate quartiles."""

import duckdb
import pytest
from ltvforge.plans import retail
from tests.compare import assert_same_rows, duck_rows, read_sql
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_data_summary_matches_sql(spark, folder):
    got = retail.data_checks(spark, data_dir(folder))
    assert_same_rows(got, read_sql("plans/sql/data_checks_summary.sql"), data_dir(folder))


def test_approximate_quartiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = retail.approximate_checks(spark, folder).first().asDict()
    _, exact = duck_rows(
        "SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, CAST(timezone('UTC', order_date) AS DATE), Total FROM retail_orders)",
        folder,
    )
    assert got["number_of_rows"] == exact[0][0]
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT Total FROM (SELECT DISTINCT customer_id, CAST(timezone('UTC', order_date) AS DATE) d, Total "
        f"FROM read_parquet('{folder}/retail_orders.parquet')) WHERE Total IS NOT NULL"
    ).fetchall()
    vals = sorted(r[0] for r in rows)
    n = len(vals)
    for q in (25, 50, 75):
        v = got[f"Total_{q}_quantile"]
        assert v in set(vals)
        lo = sum(1 for x in vals if x < v)
        hi = sum(1 for x in vals if x <= v)
        target = q / 100 * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
