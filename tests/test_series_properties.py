"""Array and window forms of the change and lag rules agree with a
brute-force Python version on random series with NULLs and zeros."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearth.operators.series import lagged_changes, valid_changes, with_changes, with_lags

PRICES = st.lists(st.one_of(st.none(), st.just(0.0), st.floats(50.0, 500.0)), min_size=0, max_size=40)


def _month_ends(n):
    out, y, m = [], 2000, 1
    for _ in range(n):
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


def _brute(prices):
    changes = []
    for i in range(1, len(prices)):
        cur, prev = prices[i], prices[i - 1]
        if cur is not None and prev is not None and prev != 0:
            changes.append((i, cur / prev - 1))
    rows = []
    for j, (i, c) in enumerate(changes):
        if j >= 12:
            rows.append((i, c, changes[j - 1][1], changes[j - 3][1], changes[j - 6][1], changes[j - 12][1]))
    return changes, rows


@settings(max_examples=15, deadline=None)
@given(prices=PRICES)
def test_array_form_matches_brute_force(spark, prices):
    dates = _month_ends(len(prices))
    df = spark.createDataFrame([(dates, prices)], "d array<date>, v array<double>")
    series = F.arrays_zip(F.col("d").alias("date"), F.col("v").alias("value"))
    row = df.select(valid_changes(series).alias("c"), lagged_changes(valid_changes(series)).alias("l")).first()
    changes, rows = _brute(prices)
    assert [(r.date, r.pct_change) for r in row.c] == [(dates[i], c) for i, c in changes]
    assert [(r.date, r.pct_change, r.lag_1, r.lag_3, r.lag_6, r.lag_12) for r in row.l] == \
        [(dates[i], c, a, b, e, f) for i, c, a, b, e, f in rows]


@settings(max_examples=10, deadline=None)
@given(prices=PRICES)
def test_window_form_matches_brute_force(spark, prices):
    dates = _month_ends(len(prices))
    df = spark.createDataFrame([(7, d, p) for d, p in zip(dates, prices)],
                               "metro_id long, date date, zhvi_value double")
    changes, rows = _brute(prices)
    got = [(r.date, r.pct_change) for r in with_changes(df, ["metro_id"]).orderBy("date").collect()]
    assert got == [(dates[i], c) for i, c in changes]
    lagged = with_lags(with_changes(df, ["metro_id"]), ["metro_id"]).orderBy("date").collect()
    assert [(r.date, r.lag_12) for r in lagged] == [(dates[i], f) for i, _, _, _, _, f in rows]
