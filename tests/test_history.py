"""Jobs over the stored home-value fact, checked against DuckDB SQL and
against hand-derived small cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearth.operators.forecast import fixed_linear_change, recurse_with_expression, series_state
from hearth.operators.series import with_changes, with_lags
from hearth.plans import history as H
from oracle import assert_same

CASES = [
    (H.build_training_rows, H.TRAINING_ROWS_SQL),
    (H.build_forecast_seed, H.FORECAST_SEED_SQL),
    (H.build_series_state, H.SERIES_STATE_SQL),
    (H.naive_forecast_errors, H.NAIVE_FORECAST_ERRORS_SQL),
    (H.naive_errors_by_metro, H.NAIVE_ERRORS_BY_METRO_SQL),
    (H.metro_seasonality_profile, H.METRO_SEASONALITY_PROFILE_SQL),
    (H.segment_price_spread, H.SEGMENT_PRICE_SPREAD_SQL),
    (H.series_length_report, H.SERIES_LENGTH_REPORT_SQL),
    (H.check_unique_keys, H.CHECK_UNIQUE_KEYS_SQL),
    (H.check_not_null, H.CHECK_NOT_NULL_SQL),
    (H.check_foreign_keys, H.CHECK_FOREIGN_KEYS_SQL),
    (H.recursive_forecast_fixed_model, H.RECURSIVE_FORECAST_FIXED_MODEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def _month_ends(start, n):
    out, y, m = [], start.year, start.month
    for _ in range(n):
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


def _series(spark, prices, start=dt.date(2020, 1, 1), key=1):
    rows = [(key, d, p) for d, p in zip(_month_ends(start, len(prices)), prices)]
    return spark.createDataFrame(rows, "metro_id long, date date, zhvi_value double")


def test_null_price_removes_two_changes(spark):
    df = _series(spark, [100.0, 110.0, None, 120.0, 150.0])
    got = [r.pct_change for r in with_changes(df, ["metro_id"]).orderBy("date").collect()]
    assert got == pytest.approx([0.1, 0.25])


def test_zero_previous_price_gives_no_change(spark):
    df = _series(spark, [100.0, 0.0, 50.0])
    got = [r.pct_change for r in with_changes(df, ["metro_id"]).orderBy("date").collect()]
    assert got == [-1.0]


def test_clean_series_gives_n_minus_13_rows(spark):
    df = _series(spark, [100.0 + i for i in range(26)])
    assert with_lags(with_changes(df, ["metro_id"]), ["metro_id"]).count() == 13


def test_recursion_with_constant_model(spark):
    state = spark.createDataFrame(
        [(1, [0.0] * 12, 100.0, dt.date(2023, 12, 31))],
        "metro_id long, changes array<double>, last_price double, last_date date")
    out = recurse_with_expression(state, ["metro_id"], lambda h, m: F.lit(0.01)).orderBy("step").collect()
    assert [r.forecast_date for r in out][:2] == [dt.date(2024, 1, 31), dt.date(2024, 2, 29)]
    assert out[0].predicted_zhvi == pytest.approx(101.0)
    assert out[1].predicted_zhvi == pytest.approx(102.01)
    assert out[-1].forecast_date == dt.date(2024, 12, 31)
    assert out[-1].predicted_zhvi == pytest.approx(100 * 1.01 ** 12)


def test_recursion_returning_lag_12_replays_the_seed(spark):
    seed = [0.01 * i for i in range(1, 13)]
    state = spark.createDataFrame(
        [(1, seed, 100.0, dt.date(2023, 12, 31))],
        "metro_id long, changes array<double>, last_price double, last_date date")
    out = recurse_with_expression(state, ["metro_id"], lambda h, m: F.element_at(h, -12))
    assert [r.predicted_change for r in out.orderBy("step").collect()] == pytest.approx(seed)


def test_series_state_ignores_row_order(spark, small_dir):
    seed = H.build_forecast_seed(spark, small_dir, report=False)
    a = series_state(seed, ["metro_id"]).orderBy("metro_id").collect()
    b = series_state(seed.repartition(7).orderBy(F.rand(3)), ["metro_id"]).orderBy("metro_id").collect()
    assert a == b
    assert all(len(r.changes) == 12 for r in a)


def test_fixed_model_expression_matches_weights(spark):
    h = spark.createDataFrame([([float(i) for i in range(1, 13)],)], "h array<double>")
    v = h.select(fixed_linear_change(F.col("h")).alias("c")).first().c
    assert v == 0.5 * 12 + 0.25 * 10 + 0.125 * 7 + 0.0625 * 1
