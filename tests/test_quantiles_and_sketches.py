"""Exact medians of hot groups, and the sketch jobs within their bounds."""

import math

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hearth.operators.quantiles import exact_median
from hearth.plans import releases as R
from oracle import duckdb_result


def test_exact_median_odd_even_and_ties(spark):
    rows = ([("a", float(v)) for v in [5, 1, 3]] +          # odd count
            [("b", float(v)) for v in [4, 1, 3, 2]] +       # even count
            [("c", 7.0)] * 1000 + [("c", 1.0)] +            # one hot value
            [("d", None), ("d", 2.0)])                      # NULLs ignored
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.n, r.median) for r in exact_median(df, ["k"], "v").collect()}
    assert got == {"a": (3, 3.0), "b": (4, 2.5), "c": (1001, 7.0), "d": (1, 2.0)}


def test_exact_median_matches_sorting_on_a_large_group(spark):
    n = 200_001
    df = spark.range(n).select(F.lit("x").alias("k"), ((F.col("id") * 7919) % n).cast("double").alias("v"))
    row = exact_median(df, ["k"], "v", accuracy=1000).first()
    assert row.median == float((n - 1) // 2)


def _within_rank(values, q, got):
    vals = sorted(values)
    n = len(vals)
    lo = max(1, math.floor((q - 0.01) * n))
    hi = min(n, math.ceil((q + 0.01) * n))
    return vals[lo - 1] <= got <= vals[hi - 1]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_state_quantiles_within_rank_error(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = R.approx_state_value_quantiles(spark, d).collect()
    panel = duckdb_result(d, "WITH " + R.HOME_PANEL_CTE.replace(
        "SELECT RegionID, CAST", "SELECT RegionID, StateName, CAST") +
        "SELECT StateName, date, zhvi_value FROM hp WHERE StateName IS NOT NULL AND zhvi_value IS NOT NULL")
    groups = {k: g["zhvi_value"].tolist() for k, g in panel.groupby(["StateName", "date"])}
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.state, pd.Timestamp(r.date))]
        assert r.regions == len(vals)
        assert r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _within_rank(vals, q, v)


def test_growth_percentiles_within_rank_error(spark, small_dir):
    got = R.approx_growth_percentiles(spark, small_dir).collect()
    ch = duckdb_result(small_dir, "WITH " + R.HOME_CHANGES_CTE + "SELECT date, pct_change FROM hc")
    groups = {k: g["pct_change"].tolist() for k, g in ch.groupby("date")}
    assert len(got) == len(groups)
    for r in got:
        vals = groups[pd.Timestamp(r.date)]
        assert r.regions == len(vals) and r.p10 <= r.p50 <= r.p90
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _within_rank(vals, q, v)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_distinct_regions_within_five_percent(spark, request, folder):
    d = request.getfixturevalue(folder)
    exact = dict(duckdb.connect().execute(f"""
        WITH hw AS (SELECT * FROM read_parquet('{d}/home_value_wide.parquet')),
        hp AS (SELECT RegionID, StateName, v FROM hw UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('^m_'))))
        SELECT StateName, count(DISTINCT RegionID) FROM hp
        WHERE StateName IS NOT NULL AND v IS NOT NULL AND NOT isnan(v) GROUP BY 1""").fetchall())
    got = {r.state: r.regions_approx for r in R.approx_distinct_regions_by_state(spark, d).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n
