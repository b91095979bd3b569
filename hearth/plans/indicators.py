"""Market indicators that set the releases side by side: affordability, migration, indices, seasons."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions.numbers import growth, nan_to_null, safe_ratio
from hearth.operators.quantiles import exact_median
from hearth.operators.reshape import distinct_regions, month_dates, region_series, unpivot_series
from hearth.operators.series import shifted
from hearth.plans.accuracy import usable
from hearth.plans.census import (DERIVED_NAMES_CTE, MATCH_CENSUS_ALL_REGIONS_SQL, census, match_census_all_regions)
from hearth.plans.macro import BUILD_MACRO_CTE, build_macro
from hearth.plans.releases import HOME_PANEL_CTE, RENT_PANEL_CTE, home_values, rents
from hearth.sources.census import METRO_LSAD, stub_years
from hearth.sources.wide import month_columns

#: Years by which growth may trail migration.
LEADS = range(4)


def _state_medians(wide: DataFrame) -> DataFrame:
    states = wide.where(F.col("StateName").isNotNull())
    panel = unpivot_series(region_series(states, ["RegionID", "StateName"]), ["StateName"])
    return exact_median(panel.withColumnRenamed("StateName", "state"), ["state", "date"], "value")


def state_rent_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's median rent against its median home value, month by month."""
    rent = _state_medians(rents(spark, data_dir)).select(
        "state", "date", F.col("n").alias("rent_regions"), F.col("median").alias("median_rent"))
    value = _state_medians(home_values(spark, data_dir)).select(
        "state", "date", F.col("n").alias("value_regions"), F.col("median").alias("median_value"))
    return rent.join(value, ["state", "date"]).select(
        "state", "date", "rent_regions", "value_regions", "median_rent", "median_value",
        safe_ratio(12 * F.col("median_rent"), F.col("median_value")).alias("rent_to_value"))


STATE_RENT_BURDEN_SQL = "WITH " + HOME_PANEL_CTE + "," + RENT_PANEL_CTE + """,
h AS (SELECT StateName AS state, date, count(*) AS value_regions, median(zhvi_value) AS median_value
      FROM hp JOIN (SELECT DISTINCT RegionID, StateName FROM hw) USING (RegionID)
      WHERE StateName IS NOT NULL AND zhvi_value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT StateName AS state, date, count(*) AS rent_regions, median(zori_value) AS median_rent
      FROM rp JOIN (SELECT DISTINCT RegionID, StateName FROM rw) USING (RegionID)
      WHERE StateName IS NOT NULL AND zori_value IS NOT NULL GROUP BY 1, 2)
SELECT state, date, rent_regions, value_regions, median_rent, median_value,
       CASE WHEN median_value <> 0 THEN 12 * median_rent / median_value END AS rent_to_value
FROM r JOIN h USING (state, date)"""


def _unambiguous_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census rows of the metropolitan areas that match one region each, with its RegionID."""
    pairs = match_census_all_regions(spark, data_dir).where("pairs_for_cbsa = 1 AND pairs_for_region = 1")
    rows = census(spark, data_dir).where(F.col("LSAD") == METRO_LSAD).dropDuplicates(["CBSA", "NAME"])
    return pairs.select("RegionID", F.col("cbsa").alias("CBSA"), F.col("census_name").alias("NAME")).join(rows, ["CBSA", "NAME"])


def _june_growth(wide: DataFrame, years: list[int]) -> DataFrame:
    """RegionID, and an array of growth from June to June for each of ``years``."""
    june = {date.year: name for name, date in month_columns(wide) if date.month == 6}

    def value(year: int) -> Column:
        return nan_to_null(F.col(june[year])) if year in june else F.lit(None).cast("double")

    return wide.select("RegionID", F.array(*[growth(value(y), value(y - 1)) for y in years]).alias("growth")).dropDuplicates(
        ["RegionID"])


def migration_demand_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether people who move in raise home values and rents, in the same year or up to three later.

    Correlates each area's net migration rate with its growth from June to June.
    """
    areas = _unambiguous_areas(spark, data_dir)
    moved, people = (stub_years(areas.columns, stub) for stub in ("NETMIG", "POPESTIMATE"))
    years = sorted(set(moved) & set(people))
    rates = areas.select("CBSA", "RegionID", F.array(*[
        safe_ratio(F.col(moved[y]).cast("double"), F.col(people[y])) for y in years]).alias("rate"))
    later = list(range(years[0], years[-1] + LEADS[-1] + 1))
    found = []
    for measure, wide in (("home_value", home_values(spark, data_dir)), ("rent", rents(spark, data_dir))):
        pairs = F.flatten(F.array(*[F.array(*[F.struct(
            F.lit(lead).alias("lead"), F.get("rate", i).alias("rate"), F.get("growth", i + lead).alias("growth"))
            for i in range(len(years))]) for lead in LEADS]))
        found.append(rates.join(_june_growth(wide, later), "RegionID").select(
            F.lit(measure).alias("measure"), "CBSA", F.inline(pairs)))
    seen = found[0].union(found[1]).where("rate IS NOT NULL AND growth IS NOT NULL")
    varies = (F.min("rate") < F.max("rate")) & (F.min("growth") < F.max("growth"))
    counted = seen.groupBy("measure", "lead").agg(
        F.count(F.lit(1)).alias("observations"), F.count_distinct("CBSA").alias("areas"),
        F.when(varies, F.corr("rate", "growth")).alias("correlation"))
    every = spark.createDataFrame([(m, k) for m in ("home_value", "rent") for k in LEADS], "measure string, lead int")
    return every.join(counted, ["measure", "lead"], "left").select(
        "measure", "lead", F.coalesce("observations", F.lit(0)).alias("observations"),
        F.coalesce("areas", F.lit(0)).alias("areas"), "correlation")


UNAMBIGUOUS_CTE = DERIVED_NAMES_CTE + ", pr AS (SELECT * FROM (" + MATCH_CENSUS_ALL_REGIONS_SQL + """)
      WHERE pairs_for_cbsa = 1 AND pairs_for_region = 1),
ar AS (SELECT DISTINCT pr.RegionID, c.* FROM pr JOIN census_wide c ON c.CBSA = pr.cbsa AND c.NAME = pr.census_name
       AND c.LSAD = 'Metropolitan Statistical Area')
"""

MIGRATION_DEMAND_SIGNAL_SQL = "WITH " + UNAMBIGUOUS_CTE + "," + HOME_PANEL_CTE + "," + RENT_PANEL_CTE + """,
mg AS (""" + " UNION ALL ".join(
    f"SELECT CBSA, RegionID, {y} AS year, CASE WHEN POPESTIMATE{y} <> 0 THEN NETMIG{y} / POPESTIMATE{y} END AS rate FROM ar"
    for y in range(2021, 2026)) + """),
pn AS (SELECT 'home_value' AS measure, RegionID, date, zhvi_value AS v FROM hp
       UNION ALL SELECT 'rent', RegionID, date, zori_value FROM rp),
jn AS (SELECT measure, RegionID, year(date) AS year, v FROM pn WHERE month(date) = 6),
gr AS (SELECT a.measure, a.RegionID, a.year, CASE WHEN b.v <> 0 THEN a.v / b.v - 1 END AS growth
       FROM jn a JOIN jn b ON a.measure = b.measure AND a.RegionID = b.RegionID AND b.year = a.year - 1),
ob AS (SELECT measure, lead, CBSA, rate, growth FROM mg, (SELECT unnest([0, 1, 2, 3]) AS lead) l
       JOIN gr ON true WHERE gr.RegionID = mg.RegionID AND gr.year = mg.year + lead AND rate IS NOT NULL AND growth IS NOT NULL),
ev AS (SELECT m.measure, l.lead FROM (SELECT unnest(['home_value', 'rent']) AS measure) m, (SELECT unnest([0, 1, 2, 3]) AS lead) l)
SELECT measure, CAST(lead AS INTEGER) AS lead, count(rate) AS observations, count(DISTINCT CBSA) AS areas,
       CASE WHEN min(rate) < max(rate) AND min(growth) < max(growth) THEN corr(rate, growth) END AS correlation
FROM ev LEFT JOIN ob USING (measure, lead) GROUP BY 1, 2"""


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _bridged(series: pd.Series) -> pd.Series:
    """Monthly values with the gaps between two usable ones filled along a straight line; others are NaN."""
    def bridge(values: np.ndarray) -> np.ndarray:
        values = np.asarray(values, float)
        known = np.flatnonzero(np.isfinite(values) & (values > 0))
        if not len(known):
            return np.full(len(values), np.nan)
        return np.interp(np.arange(len(values)), known, values[known], left=np.nan, right=np.nan)

    return series.map(bridge)


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A monthly home-price index for each state and the nation, chained so that regions which enter
    the data don't move it; the nation's stands beside the published one.

    From one month to the next, only regions with values in both count, weighted
    by population. Gaps inside a region's series are bridged by a straight line.
    """
    weights = _unambiguous_areas(spark, data_dir).select(
        "RegionID", F.col("POPESTIMATE2020").cast("double").alias("weight")).where("weight > 0")
    wide = home_values(spark, data_dir).where(F.col("StateName").isNotNull())
    regions = distinct_regions(wide, ["RegionID", "StateName"]).join(weights, "RegionID").select(
        "StateName", "weight", _bridged("vals").alias("now"))
    months = F.arrays_zip(month_dates(wide).alias("date"), F.col("now"), shifted(F.col("now"), 1).alias("then"))
    values = regions.select("StateName", "weight", F.inline(months)).withColumns({
        c: F.when(usable(F.col(c)), F.col(c)) for c in ("now", "then")}).where("now IS NOT NULL")
    sums = values.groupBy(F.col("StateName").alias("area"), "date").agg(
        F.count(F.lit(1)).alias("regions"),
        F.sum(F.when(F.col("then").isNotNull(), F.col("weight") * F.col("now"))).alias("now"),
        F.sum(F.col("weight") * F.col("then")).alias("then"))
    nation = sums.groupBy(F.lit("US").alias("area"), "date").agg(*[F.sum(c).alias(c) for c in ("regions", "now", "then")])
    # From here on there is a row for each area and month.
    ordered = Window.partitionBy("area").orderBy("date")
    linked = sums.union(nation).withColumn("chain", F.count_if(F.col("then").isNull()).over(ordered))
    chained = Window.partitionBy("area", "chain").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    index = linked.withColumn("price_index", 100 * F.product(F.coalesce(F.col("now") / F.col("then"), F.lit(1.0))).over(chained))
    published = build_macro(spark, data_dir).select(F.lit("US").alias("area"), "date",
                                                    F.col("case_shiller_index").alias("published_index"))
    return index.join(published, ["area", "date"], "left").select("area", "date", "regions", "price_index", "published_index")


CHAINED_PRICE_INDEX_SQL = "WITH " + UNAMBIGUOUS_CTE + "," + HOME_PANEL_CTE + "," + BUILD_MACRO_CTE + """,
v0 AS (SELECT hp.RegionID, StateName, CAST(POPESTIMATE2020 AS DOUBLE) AS w, date,
              year(date) * 12 + month(date) AS m, CASE WHEN zhvi_value > 0 AND isfinite(zhvi_value) THEN zhvi_value END AS v
       FROM hp JOIN (SELECT DISTINCT RegionID, StateName FROM hw) USING (RegionID) JOIN ar USING (RegionID)
       WHERE StateName IS NOT NULL AND POPESTIMATE2020 > 0),
k AS (SELECT RegionID, m, v, lead(m) OVER w AS m2, lead(v) OVER w AS v2 FROM v0 WHERE v IS NOT NULL
      WINDOW w AS (PARTITION BY RegionID ORDER BY m)),
f AS (SELECT v0.RegionID, StateName, w, date, v0.m, coalesce(v0.v, k.v + (v0.m - k.m) * (k.v2 - k.v) / (k.m2 - k.m)) AS v
      FROM v0 LEFT JOIN k ON k.RegionID = v0.RegionID AND v0.m > k.m AND v0.m < k.m2),
p AS (SELECT a.*, b.v AS pv FROM f a LEFT JOIN f b ON a.RegionID = b.RegionID AND b.m = a.m - 1 WHERE a.v IS NOT NULL),
u AS (SELECT StateName AS area, * FROM p UNION ALL SELECT 'US', * FROM p),
sm AS (SELECT area, date, count(*) AS regions, sum(w * v) FILTER (WHERE pv IS NOT NULL) / sum(w * pv) AS r FROM u GROUP BY 1, 2),
c AS (SELECT *, count(*) FILTER (WHERE r IS NULL) OVER (PARTITION BY area ORDER BY date) AS chain FROM sm)
SELECT c.area, c.date, regions, 100 * product(coalesce(r, 1)) OVER (PARTITION BY c.area, chain ORDER BY c.date) AS price_index,
       CASE WHEN c.area = 'US' THEN case_shiller_index END AS published_index
FROM c LEFT JOIN macro ON macro.date = c.date"""


def seasonally_adjusted_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region's rents without their seasonal pattern, so that months compare with each other.

    A region's trend is the mean of its two surrounding twelve-month means. What
    rents of a calendar month are of it on average is the month's factor.
    """
    panel = unpivot_series(region_series(rents(spark, data_dir)), ["RegionID"], value_name="rent").withColumn(
        "rent", F.when(usable(F.col("rent")), F.col("rent")))
    # The panel has a row for every month, so rows before and after are months before and after.
    order = Window.partitionBy("RegionID").orderBy("date")
    trend = (F.avg("rent").over(order.rowsBetween(-6, 5)) + F.avg("rent").over(order.rowsBetween(-5, 6))) / 2
    whole = F.count("rent").over(order.rowsBetween(-6, 6)) == 13
    ratios = panel.withColumn("ratio", F.when(whole, F.col("rent") / trend)).withColumn("month", F.month("date"))
    raw = ratios.withColumn("raw", F.avg("ratio").over(Window.partitionBy("RegionID", "month")))
    # Every calendar month has its factor once in these sums, at its first row.
    region = Window.partitionBy("RegionID")
    first = F.row_number().over(Window.partitionBy("RegionID", "month").orderBy("date")) == 1
    once = raw.withColumn("once", F.when(first, F.col("raw")))
    factor = F.when(F.count("once").over(region) == 12, F.col("raw") / F.avg("once").over(region))
    adjusted = once.withColumn("seasonal_factor", factor).withColumn("adjusted_rent", F.col("rent") / F.col("seasonal_factor"))
    return adjusted.withColumn("adjusted_change", F.col("adjusted_rent") / F.lag("adjusted_rent").over(order) - 1).where(
        "rent IS NOT NULL").select("RegionID", "date", F.col("rent").alias("zori_value"), "seasonal_factor", "adjusted_rent",
                                   "adjusted_change")


SEASONALLY_ADJUSTED_RENT_SQL = "WITH " + RENT_PANEL_CTE + """,
v AS (SELECT RegionID, date, CASE WHEN zori_value > 0 AND isfinite(zori_value) THEN zori_value END AS z FROM rp),
t AS (SELECT *, CASE WHEN count(z) OVER (w ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) = 13 THEN
        z / ((avg(z) OVER (w ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING) + avg(z) OVER (w ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING)) / 2)
      END AS ratio FROM v WINDOW w AS (PARTITION BY RegionID ORDER BY date)),
m AS (SELECT RegionID, month(date) AS mo, avg(ratio) AS raw FROM t GROUP BY 1, 2),
g AS (SELECT RegionID, avg(raw) AS mean FROM m GROUP BY 1 HAVING count(raw) = 12),
a AS (SELECT t.RegionID, t.date, z, raw / mean AS sf, z / (raw / mean) AS adj
      FROM t JOIN m ON m.RegionID = t.RegionID AND m.mo = month(t.date) LEFT JOIN g ON g.RegionID = t.RegionID),
l AS (SELECT *, lag(adj) OVER (PARTITION BY RegionID ORDER BY date) AS pa FROM a)
SELECT RegionID, date, z AS zori_value, sf AS seasonal_factor, adj AS adjusted_rent, adj / pa - 1 AS adjusted_change
FROM l WHERE z IS NOT NULL"""
