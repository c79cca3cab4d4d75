"""Rolling rows against a brute-force computation on random small inputs.

Inputs are generated: a few customers (one very active, some NULL ids), days
with NULLs and duplicates, amounts with NULLs, refunds and zeros.
"""

import datetime as dt
import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ltvforge.plans import tables
from ltvforge.spec import TransactionSpec, WindowSpec

SPEC = TransactionSpec(customer_col="customer_id", date_col="day", value_col="value")
BASE = dt.date(2024, 1, 1)

row = st.tuples(
    st.one_of(st.none(), st.sampled_from([1, 1, 1, 1, 2, 3, 4])),
    st.one_of(st.none(), st.integers(0, 30)),
    st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, -3.0, 10.25, 0.5])),
    st.one_of(st.none(), st.booleans()),
    st.one_of(st.none(), st.sampled_from(["a", "b", " c", "B"])),
)


def brute_force(rows, lb, la, step):
    df = pd.DataFrame(rows, columns=["c", "d", "v", "f", "t"])
    days = df["d"].dropna()
    if days.empty:
        return {}
    lo, hi = int(days.min()) + lb, int(days.max()) - la
    keyed = df.dropna(subset=["c", "d"])
    out = {}
    for w in range(lo, hi + 1, step):
        for c, g in keyed.groupby("c"):
            back = g[(g["d"] >= w - lb) & (g["d"] <= w)]
            if back.empty:
                continue
            ahead = g[(g["d"] > w) & (g["d"] <= w + la)]
            fv = float(ahead["v"].fillna(0).sum())
            vals = back["v"].dropna()
            flags = back["f"].dropna().astype(int)
            tags = sorted(set(back["t"].dropna()))
            out[(str(int(c)), w)] = (
                fv, int(fv > 1), int(w - back["d"].max()), int(w - back["d"].min()), len(back),
                float(vals.sum()) if len(vals) else None, float(vals.max()) if len(vals) else None,
                int(flags.sum()) if len(flags) else None, len(tags), " ".join(tags).strip() if tags else None,
            )
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=40), lb=st.integers(0, 6), la=st.integers(1, 6), step=st.integers(1, 3))
def test_rolling_matches_brute_force(spark, rows, lb, la, step):
    data = [(c, BASE + dt.timedelta(days=d) if d is not None else None, v, f, t) for c, d, v, f, t in rows]
    df = spark.createDataFrame(data, "customer_id long, day date, value double, flag boolean, tag string")
    got = {}
    for r in tables.rolling_training_table(df, SPEC, WindowSpec(lb, la, step)).collect():
        w = (r["window_date"] - BASE).days
        got[(r["customer_id"], w)] = (
            r["future_value"], r["future_value_classification"], r["days_since_last_transaction"],
            r["days_since_first_transaction"], r["count_transactions"], r["sum_value"], r["max_value"],
            r["sum_flag"], r["n_distinct_tag"], r["unique_list_tag"],
        )
    expected = brute_force(rows, lb, la, step)
    assert set(got) == set(expected)
    for key, exp in expected.items():
        for a, b in zip(got[key], exp):
            if isinstance(b, float):
                assert a is not None and math.isclose(a, b, abs_tol=1e-9), (key, got[key], exp)
            else:
                assert a == b, (key, got[key], exp)
