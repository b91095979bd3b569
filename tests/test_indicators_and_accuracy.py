"""Forecast accuracy and market indicators against DuckDB SQL, and cases worked by hand."""

import datetime as dt

import numpy as np
import pytest

from hearth.operators.quantiles import exact_quantile
from hearth.plans import accuracy, indicators
from oracle import assert_same

CASES = [(mod, name) for mod in (accuracy, indicators) for name in dir(mod)
         if name.endswith("_SQL") and name[:-4].lower() in dir(mod) and getattr(mod, name[:-4].lower()).__module__ == mod.__name__]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("mod,name", CASES, ids=[n[:-4].lower() for _, n in CASES])
def test_matches_sql(spark, request, folder, mod, name):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(getattr(mod, name[:-4].lower())(spark, data_dir), data_dir, getattr(mod, name)) > 0


def test_quantiles_lie_between_their_neighbours(spark):
    random = np.random.default_rng(2)
    groups = {g: np.round(random.normal(size=n), 3) for g, n in enumerate((1, 2, 9, 12, 400, 3000))}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs] + [(0, None)], "g int, v double")
    for q in (0.1, 0.5, 0.9):
        for small in (100, 10_000):  # the larger groups are bracketed, or sorted whole
            found = {r.g: (r.n, r["quantile"]) for r in exact_quantile(df, ["g"], "v", q, small=small).collect()}
            assert found == {g: (len(v), pytest.approx(np.quantile(v, q))) for g, v in groups.items()}


def test_accuracy_of_hand_made_forecasts(spark, tmp_path):
    wide = "RegionID long, SizeRank int, RegionName string, RegionType string, StateName string, m_2024_01_31 double, m_2024_02_29 double"
    day = dt.datetime(2024, 1, 2)
    tables = {
        "home_value_wide": ([(1, 1, "A, TX", "msa", "TX", 100.0, 0.0)] * 2 + [(2, 2, "B, TX", "msa", "TX", 5.0, 5.0),
                            (3, 3, "B, TX", "msa", "TX", 6.0, 6.0), (4, 4, "c, TX", "msa", "TX", 7.0, float("nan"))], wide),
        "metro_roster": ([(1, "A, TX"), (2, "B, TX"), (3, "C, TX"), (4, "c, TX")], "metro_id long, zillow_region_name string"),
        "forecast_history": ([(1, dt.date(2023, 12, 31), None, "v", day), (1, dt.date(2024, 1, 31), 110.0, "v", day),
                              (1, dt.date(2024, 2, 29), 110.0, "v", day), (1, dt.date(2024, 3, 31), 110.0, "v", day),
                              (2, dt.date(2024, 1, 31), 5.0, "v", day), (3, dt.date(2024, 1, 31), 5.0, "v", day),
                              (4, dt.date(2024, 1, 31), 7.0, "v", day), (4, dt.date(2024, 2, 29), 7.0, "v", day)],
                             "metro_id long, forecast_date date, predicted_zhvi double, model_version string, created_at timestamp_ntz")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = sorted(tuple(r)[:1] + tuple(r)[2:] for r in accuracy.metro_forecast_accuracy(spark, str(tmp_path)).collect())
    assert found == [(1, dt.date(2024, 1, 31), 2, 110.0, 100.0, pytest.approx(0.1)), (1, dt.date(2024, 2, 29), 3, 110.0, 0.0, None),
                     (4, dt.date(2024, 1, 31), 1, 7.0, 7.0, 0.0)]
