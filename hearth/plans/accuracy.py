"""How good the stored forecasts were, once later releases tell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.numbers import growth
from hearth.operators.quantiles import exact_quantile
from hearth.operators.reshape import region_series, unpivot_series
from hearth.plans.releases import home_values
from hearth.sources.tables import read_table

#: The band that four of five values should fall into.
BAND = (0.1, 0.9)


def usable(value: Column) -> Column:
    """A price that errors can be taken from: finite and above 0."""
    return F.coalesce((value > 0) & (value < float("inf")), F.lit(False))


def with_steps(forecasts: DataFrame) -> DataFrame:
    """Adds ``first_date``, the earliest month of each metro's run, and ``step``, counted from 1 there."""
    starts = forecasts.groupBy("metro_id", "model_version").agg(F.min("forecast_date").alias("first_date"))
    month = [12 * F.year(c) + F.month(c) for c in ("forecast_date", "first_date")]
    return forecasts.join(starts, ["metro_id", "model_version"]).withColumn("step", (month[0] - month[1] + 1).cast("int"))


def released_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """``metro_id, forecast_date, actual_zhvi``: the current release's value of each roster metro and month.

    A name that several regions share tells none of them, so it is left out.
    """
    roster = read_table(spark, data_dir, "metro_roster").select("metro_id", F.col("zillow_region_name").alias("RegionName"))
    wide = home_values(spark, data_dir)
    named = wide.join(roster, "RegionName", "left_semi").select(*wide.columns)
    alone = named.groupBy("RegionName").agg(F.count_distinct("RegionID").alias("n")).where("n = 1").select("RegionName")
    series = region_series(named, ["RegionID", "RegionName"]).join(alone, "RegionName").join(roster, "RegionName")
    return unpivot_series(series, ["metro_id"], value_name="actual_zhvi").where(
        "actual_zhvi IS NOT NULL").withColumnRenamed("date", "forecast_date")


def metro_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The realised error of every stored forecast whose month has been released, by step."""
    forecasts = with_steps(read_table(spark, data_dir, "forecast_history")).where(
        F.col("predicted_zhvi").isNotNull() & ~F.isnan("predicted_zhvi"))
    return forecasts.join(released_values(spark, data_dir), ["metro_id", "forecast_date"]).select(
        "metro_id", "model_version", "forecast_date", "step", "predicted_zhvi", "actual_zhvi",
        growth(F.col("predicted_zhvi"), F.col("actual_zhvi")).alias("pct_error"))


ACCURACY_CTE = """
nm AS (SELECT RegionName FROM home_value_wide GROUP BY 1 HAVING count(DISTINCT RegionID) = 1),
hw AS (SELECT DISTINCT * FROM home_value_wide WHERE RegionName IN (SELECT RegionName FROM nm)),
hk AS (SELECT r.metro_id, hw.* FROM hw JOIN metro_roster r ON r.zillow_region_name = hw.RegionName),
hv AS (SELECT metro_id, CAST(strptime(substr(col, 3), '%Y_%m_%d') AS DATE) AS forecast_date, v AS actual_zhvi
       FROM hk UNPIVOT (v FOR col IN (COLUMNS('^m_'))) WHERE NOT isnan(v)),
fs AS (SELECT *, CAST(date_diff('month', min(forecast_date) OVER (PARTITION BY metro_id, model_version), forecast_date)
              + 1 AS INTEGER) AS step FROM forecast_history),
fa AS (SELECT metro_id, model_version, forecast_date, step, predicted_zhvi, actual_zhvi, created_at,
              CASE WHEN actual_zhvi <> 0 THEN predicted_zhvi / actual_zhvi - 1 END AS pct_error
       FROM fs JOIN hv USING (metro_id, forecast_date) WHERE predicted_zhvi IS NOT NULL AND NOT isnan(predicted_zhvi))
"""

METRO_FORECAST_ACCURACY_SQL = "WITH " + ACCURACY_CTE + """
SELECT metro_id, model_version, forecast_date, step, predicted_zhvi, actual_zhvi, pct_error FROM fa"""


def forecast_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """An 80% band around every stored forecast, from errors that were known when it was made.

    Those are the errors of forecasts of the same step, made on an earlier day
    for a month that was over. How often real values fall inside tells how far
    the bands can be trusted.
    """
    forecasts = with_steps(read_table(spark, data_dir, "forecast_history")).where(
        F.col("created_at").isNotNull() & usable(F.col("predicted_zhvi"))).withColumn("day", F.to_date("created_at"))
    actual = released_values(spark, data_dir).where(usable(F.col("actual_zhvi")))
    scored = forecasts.join(actual, ["metro_id", "forecast_date"], "left")
    errors = scored.where("actual_zhvi IS NOT NULL").select(
        "step", F.col("day").alias("made"), F.col("forecast_date").alias("due"),
        (F.col("actual_zhvi") / F.col("predicted_zhvi")).alias("ratio"))
    # A row for each run and step, which months bound.
    runs = F.broadcast(forecasts.select("step", "day").distinct())
    known = errors.join(runs, "step").where("made < day AND due < day")
    low, high = (exact_quantile(known, ["step", "day"], "ratio", q) for q in BAND)
    bands = low.withColumnRenamed("quantile", "low").join(high.select("step", "day", F.col("quantile").alias("high")),
                                                          ["step", "day"])
    out = scored.join(F.broadcast(bands), ["step", "day"], "left").withColumns({
        "lower_zhvi": F.col("predicted_zhvi") * F.col("low"), "upper_zhvi": F.col("predicted_zhvi") * F.col("high")})
    return out.select(
        "metro_id", "model_version", "forecast_date", "step", "predicted_zhvi",
        F.coalesce("n", F.lit(0)).alias("known_errors"), "lower_zhvi", "upper_zhvi", "actual_zhvi",
        ((F.col("actual_zhvi") >= F.col("lower_zhvi")) & (F.col("actual_zhvi") <= F.col("upper_zhvi"))).alias("inside"))


FORECAST_ERROR_BANDS_SQL = "WITH " + ACCURACY_CTE + """,
f AS (SELECT fs.*, CAST(created_at AS DATE) AS day FROM fs
      WHERE created_at IS NOT NULL AND predicted_zhvi > 0 AND isfinite(predicted_zhvi)),
a AS (SELECT * FROM hv WHERE actual_zhvi > 0 AND isfinite(actual_zhvi)),
e AS (SELECT step, day AS made, forecast_date AS due, actual_zhvi / predicted_zhvi AS ratio
      FROM f JOIN a USING (metro_id, forecast_date)),
b AS (SELECT r.step, r.day, count(*) AS n, quantile_cont(ratio, 0.1) AS low, quantile_cont(ratio, 0.9) AS high
      FROM (SELECT DISTINCT step, day FROM f) r JOIN e ON e.step = r.step AND e.made < r.day AND e.due < r.day GROUP BY 1, 2)
SELECT f.metro_id, f.model_version, f.forecast_date, f.step, f.predicted_zhvi, coalesce(n, 0) AS known_errors,
       f.predicted_zhvi * low AS lower_zhvi, f.predicted_zhvi * high AS upper_zhvi, actual_zhvi,
       actual_zhvi >= f.predicted_zhvi * low AND actual_zhvi <= f.predicted_zhvi * high AS inside
FROM f LEFT JOIN a USING (metro_id, forecast_date) LEFT JOIN b ON b.step = f.step AND b.day = f.day"""
