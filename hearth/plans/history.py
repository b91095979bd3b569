"""Jobs over the stored monthly home-value fact (``home_value_history``).

The fact is long: one row per metro, month and home type. Series work
runs as window functions partitioned by metro; one exchange and sort by
(metro, date) serves the change, the lags and the seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.numbers import nan_to_null, safe_ratio
from hearth.operators import checks
from hearth.operators.forecast import (SEED_LENGTH, fixed_linear_change,
                                       recurse_with_expression, series_state)
from hearth.operators.model import TEST_WINDOW_MONTHS, chronological_cutoff
from hearth.operators.series import latest_rows, with_changes, with_lags
from hearth.reporting import report_keys
from hearth.sources.tables import read_table

ALL_HOMES = "all_homes"
TRAINING_COLUMNS = ["metro_id", "date", "zhvi_value", "pct_change",
                    "lag_1", "lag_3", "lag_6", "lag_12", "month"]


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "home_value_history")


def all_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """metro_id, date, zhvi_value of the all-homes segment (NaN as NULL)."""
    h = history(spark, data_dir).where(F.col("home_type") == ALL_HOMES)
    return h.select("metro_id", "date", nan_to_null(F.col("zhvi_value")).alias("zhvi_value"))


def valid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a valid month-over-month change, per metro."""
    return with_changes(all_homes(spark, data_dir), ["metro_id"])


def training_rows_from(prices: DataFrame) -> DataFrame:
    """Training rows of a (metro_id, date, zhvi_value) price history."""
    return with_lags(with_changes(prices, ["metro_id"]), ["metro_id"]).select(*TRAINING_COLUMNS)


def build_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's training rows: change, its 1/3/6/12-row lags and month."""
    return training_rows_from(all_homes(spark, data_dir))


VALID_CHANGES_CTE = """
h AS (SELECT metro_id, date, CASE WHEN isnan(zhvi_value) THEN NULL ELSE zhvi_value END AS v
      FROM home_value_history WHERE home_type = 'all_homes'),
c AS (SELECT metro_id, date, v, lag(v) OVER (PARTITION BY metro_id ORDER BY date) AS pv FROM h),
valid AS (SELECT metro_id, date, v AS zhvi_value, (CASE WHEN pv <> 0 THEN v / pv END) - 1 AS pct_change
          FROM c WHERE (CASE WHEN pv <> 0 THEN v / pv END) - 1 IS NOT NULL)
"""

TRAINING_ROWS_CTE = VALID_CHANGES_CTE + """,
l AS (SELECT *, lag(pct_change, 1) OVER w AS lag_1, lag(pct_change, 3) OVER w AS lag_3,
             lag(pct_change, 6) OVER w AS lag_6, lag(pct_change, 12) OVER w AS lag_12,
             CAST(month(date) AS INTEGER) AS month
      FROM valid WINDOW w AS (PARTITION BY metro_id ORDER BY date)),
t AS (SELECT * FROM l WHERE lag_1 IS NOT NULL AND lag_3 IS NOT NULL
                        AND lag_6 IS NOT NULL AND lag_12 IS NOT NULL)
"""

TRAINING_ROWS_SQL = "WITH " + TRAINING_ROWS_CTE + """
SELECT metro_id, date, zhvi_value, pct_change, lag_1, lag_3, lag_6, lag_12, month FROM t"""


def build_forecast_seed(spark: SparkSession, data_dir: str, report: bool = True) -> DataFrame:
    """Each metro's latest 12 valid changes, taken before any lag filter.

    Metros with 1 to 11 changes are skipped and reported; metros with
    none are absent."""
    return seed_from(all_homes(spark, data_dir), report)


def seed_from(prices: DataFrame, report: bool = True) -> DataFrame:
    """Forecast seed of a (metro_id, date, zhvi_value) price history."""
    ch = with_changes(prices, ["metro_id"])
    counted = ch.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("metro_id")))
    if report:
        report_keys(counted.where(F.col("_n") < SEED_LENGTH).select("metro_id").distinct(),
                    "metros skipped for fewer than 12 valid changes")
    seed = latest_rows(counted.where(F.col("_n") >= SEED_LENGTH), ["metro_id"], "date", SEED_LENGTH)
    return seed.select("metro_id", "date", "zhvi_value", "pct_change")


FORECAST_SEED_CTE = VALID_CHANGES_CTE + """,
r AS (SELECT *, count(*) OVER (PARTITION BY metro_id) AS n,
             row_number() OVER (PARTITION BY metro_id ORDER BY date DESC) AS pos FROM valid),
seed AS (SELECT metro_id, date, zhvi_value, pct_change FROM r WHERE n >= 12 AND pos <= 12)
"""

FORECAST_SEED_SQL = "WITH " + FORECAST_SEED_CTE + "SELECT * FROM seed"


def build_series_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One state row per seeded metro: changes (oldest first), last price, last date."""
    return series_state(build_forecast_seed(spark, data_dir, report=False), ["metro_id"])


def naive_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How wrong "no change" and "last month's change again" were over the
    last 12 months, with one global cutoff."""
    rows = build_training_rows(spark, data_dir)
    cutoff = chronological_cutoff(rows, TEST_WINDOW_MONTHS)
    test = F.col("date") > cutoff
    return rows.agg(
        cutoff.alias("cutoff"),
        F.count_if(~test).alias("train_rows"),
        F.count_if(test).alias("test_rows"),
        F.avg(F.when(test, F.abs("pct_change"))).alias("zero_mae"),
        F.avg(F.when(test, F.abs(F.col("pct_change") - F.col("lag_1")))).alias("naive_mae"))


NAIVE_FORECAST_ERRORS_SQL = "WITH " + TRAINING_ROWS_CTE + """,
cut AS (SELECT CAST(max(date) - INTERVAL 12 MONTH AS DATE) AS cutoff FROM t)
SELECT (SELECT cutoff FROM cut) AS cutoff,
       count(*) FILTER (WHERE date <= (SELECT cutoff FROM cut)) AS train_rows,
       count(*) FILTER (WHERE date > (SELECT cutoff FROM cut)) AS test_rows,
       avg(abs(pct_change)) FILTER (WHERE date > (SELECT cutoff FROM cut)) AS zero_mae,
       avg(abs(pct_change - lag_1)) FILTER (WHERE date > (SELECT cutoff FROM cut)) AS naive_mae
FROM t"""


def naive_errors_by_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metro, holdout errors of the two naive forecasts."""
    rows = build_training_rows(spark, data_dir)
    cutoff = chronological_cutoff(rows, TEST_WINDOW_MONTHS)
    test = rows.where(F.col("date") > cutoff)
    out = test.groupBy("metro_id").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs("pct_change")).alias("zero_mae"),
        F.avg(F.abs(F.col("pct_change") - F.col("lag_1"))).alias("naive_mae"))
    return out.withColumn("naive_better", F.col("naive_mae") < F.col("zero_mae"))


NAIVE_ERRORS_BY_METRO_SQL = "WITH " + TRAINING_ROWS_CTE + """,
cut AS (SELECT CAST(max(date) - INTERVAL 12 MONTH AS DATE) AS cutoff FROM t),
e AS (SELECT metro_id, count(*) AS test_rows, avg(abs(pct_change)) AS zero_mae,
             avg(abs(pct_change - lag_1)) AS naive_mae
      FROM t WHERE date > (SELECT cutoff FROM cut) GROUP BY metro_id)
SELECT metro_id, test_rows, zero_mae, naive_mae, naive_mae < zero_mae AS naive_better FROM e"""


def metro_seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average change per metro and calendar month."""
    ch = valid_changes(spark, data_dir)
    return ch.groupBy("metro_id", F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.avg("pct_change").alias("mean_change"),
        F.min("pct_change").alias("min_change"),
        F.max("pct_change").alias("max_change"))


METRO_SEASONALITY_PROFILE_SQL = "WITH " + VALID_CHANGES_CTE + """
SELECT metro_id, CAST(month(date) AS INTEGER) AS month, count(*) AS changes,
       avg(pct_change) AS mean_change, min(pct_change) AS min_change, max(pct_change) AS max_change
FROM valid GROUP BY 1, 2"""


def segment_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-family against condo values per metro and month.

    The three segments are pivoted with an explicit value list, so the
    pivot is one aggregation with no extra pass to find the values."""
    h = history(spark, data_dir).where(F.col("home_type").isin("sfr", "condo", ALL_HOMES))
    wide = (h.groupBy("metro_id", "date").pivot("home_type", ["sfr", "condo", ALL_HOMES])
             .agg(F.first(nan_to_null(F.col("zhvi_value")))))
    wide = wide.where(F.col("sfr").isNotNull() & F.col("condo").isNotNull())
    return wide.select(
        "metro_id", "date", F.col("sfr").alias("sfr_value"), F.col("condo").alias("condo_value"),
        F.col(ALL_HOMES).alias("all_homes_value"),
        safe_ratio(F.col("condo"), F.col("sfr")).alias("condo_to_sfr"))


SEGMENT_PRICE_SPREAD_SQL = """
WITH p AS (SELECT metro_id, date,
                  max(zhvi_value) FILTER (WHERE home_type = 'sfr') AS sfr_value,
                  max(zhvi_value) FILTER (WHERE home_type = 'condo') AS condo_value,
                  max(zhvi_value) FILTER (WHERE home_type = 'all_homes') AS all_homes_value
           FROM home_value_history GROUP BY 1, 2)
SELECT metro_id, date, sfr_value, condo_value, all_homes_value,
       CASE WHEN sfr_value <> 0 THEN condo_value / sfr_value END AS condo_to_sfr
FROM p WHERE sfr_value IS NOT NULL AND condo_value IS NOT NULL"""


def series_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per roster metro: prices, valid changes, training rows and whether
    it will be forecast ('forecast'), skipped ('skipped') or has no data."""
    roster = read_table(spark, data_dir, "metro_roster").select("metro_id")
    rows = with_changes(all_homes(spark, data_dir), ["metro_id"], keep_invalid=True)
    valid = F.col("pct_change").isNotNull()
    # Lags count valid rows, so a metro has one training row per valid
    # change after its first twelve.
    per_metro = rows.groupBy("metro_id").agg(
        F.count("zhvi_value").alias("prices"),
        F.count_if(valid).alias("valid_changes"))
    per_metro = per_metro.withColumn(
        "training_rows", F.greatest(F.col("valid_changes") - 12, F.lit(0)).cast("long"))
    out = roster.join(per_metro, "metro_id", "left").fillna(0, ["prices", "valid_changes", "training_rows"])
    status = (F.when(F.col("valid_changes") >= SEED_LENGTH, "forecast")
               .when(F.col("valid_changes") >= 1, "skipped").otherwise("no_data"))
    return out.select("metro_id", "prices", "valid_changes", "training_rows", status.alias("status"))


SERIES_LENGTH_REPORT_SQL = "WITH " + VALID_CHANGES_CTE + """,
p AS (SELECT metro_id, count(v) AS prices FROM h GROUP BY 1),
vc AS (SELECT metro_id, count(*) AS valid_changes, greatest(count(*) - 12, 0) AS training_rows
       FROM valid GROUP BY 1)
SELECT r.metro_id, coalesce(p.prices, 0) AS prices, coalesce(vc.valid_changes, 0) AS valid_changes,
       coalesce(vc.training_rows, 0) AS training_rows,
       CASE WHEN coalesce(vc.valid_changes, 0) >= 12 THEN 'forecast'
            WHEN coalesce(vc.valid_changes, 0) >= 1 THEN 'skipped' ELSE 'no_data' END AS status
FROM metro_roster r LEFT JOIN p USING (metro_id) LEFT JOIN vc USING (metro_id)"""


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one row in the dimension and the fact."""
    roster = read_table(spark, data_dir, "metro_roster")
    h = history(spark, data_dir)
    return (checks.duplicate_keys(roster, "metro_roster", ["metro_id"])
            .unionByName(checks.duplicate_keys(roster, "metro_roster", ["zillow_region_name"]))
            .unionByName(checks.duplicate_keys(h, "home_value_history",
                                               ["metro_id", "date", "home_type"])))


CHECK_UNIQUE_KEYS_SQL = """
SELECT 'metro_roster' AS table_name, 'metro_id' AS key_columns,
       coalesce(CAST(metro_id AS VARCHAR), '') AS key_value, count(*) AS occurrences
FROM metro_roster GROUP BY metro_id HAVING count(*) > 1
UNION ALL
SELECT 'metro_roster', 'zillow_region_name', coalesce(zillow_region_name, ''), count(*)
FROM metro_roster GROUP BY zillow_region_name HAVING count(*) > 1
UNION ALL
SELECT 'home_value_history', 'metro_id,date,home_type',
       coalesce(CAST(metro_id AS VARCHAR), '') || '|' || coalesce(strftime(date, '%Y-%m-%d'), '')
       || '|' || coalesce(home_type, ''), count(*)
FROM home_value_history GROUP BY metro_id, date, home_type HAVING count(*) > 1"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every required column."""
    return (checks.null_counts(read_table(spark, data_dir, "metro_roster"), "metro_roster",
                               ["metro_id", "zillow_region_name"])
            .unionByName(checks.null_counts(history(spark, data_dir), "home_value_history",
                                            ["metro_id", "date", "home_type"])))


CHECK_NOT_NULL_SQL = """
SELECT 'metro_roster' AS table_name, 'metro_id' AS column_name, count(*) FILTER (WHERE metro_id IS NULL) AS null_rows FROM metro_roster
UNION ALL SELECT 'metro_roster', 'zillow_region_name', count(*) FILTER (WHERE zillow_region_name IS NULL) FROM metro_roster
UNION ALL SELECT 'home_value_history', 'metro_id', count(*) FILTER (WHERE metro_id IS NULL) FROM home_value_history
UNION ALL SELECT 'home_value_history', 'date', count(*) FILTER (WHERE date IS NULL) FROM home_value_history
UNION ALL SELECT 'home_value_history', 'home_type', count(*) FILTER (WHERE home_type IS NULL) FROM home_value_history"""


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact metros missing from the dimension, with their row counts."""
    return checks.missing_references(history(spark, data_dir),
                                     read_table(spark, data_dir, "metro_roster"), "metro_id")


CHECK_FOREIGN_KEYS_SQL = """
SELECT h.metro_id, count(*) AS rows FROM home_value_history h
WHERE h.metro_id IS NULL OR h.metro_id NOT IN (SELECT metro_id FROM metro_roster WHERE metro_id IS NOT NULL)
GROUP BY h.metro_id"""


def recursive_forecast_fixed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12-month recursive forecast with the fixed linear change model,
    whose recursion has an exact answer."""
    state = series_state(build_forecast_seed(spark, data_dir), ["metro_id"])
    out = recurse_with_expression(state, ["metro_id"], fixed_linear_change)
    return out.select("metro_id", "forecast_date", "step", "predicted_change", "predicted_zhvi")


RECURSIVE_FORECAST_FIXED_MODEL_SQL = "WITH RECURSIVE " + FORECAST_SEED_CTE + """,
st AS (SELECT metro_id, list(pct_change ORDER BY date) AS hist,
              arg_max(zhvi_value, date) AS price, max(date) AS d FROM seed GROUP BY metro_id),
rec(metro_id, step, hist, price, d, chg) AS (
  SELECT metro_id, 0, hist, price, d, CAST(NULL AS DOUBLE) FROM st
  UNION ALL
  SELECT metro_id, step + 1,
         list_append(hist, 0.5 * hist[-1] + 0.25 * hist[-3] + 0.125 * hist[-6] + 0.0625 * hist[-12]),
         price * (1.0 + (0.5 * hist[-1] + 0.25 * hist[-3] + 0.125 * hist[-6] + 0.0625 * hist[-12])),
         CAST(last_day(d + INTERVAL 1 DAY) AS DATE),
         0.5 * hist[-1] + 0.25 * hist[-3] + 0.125 * hist[-6] + 0.0625 * hist[-12]
  FROM rec WHERE step < 12)
SELECT metro_id, d AS forecast_date, CAST(step AS INTEGER) AS step, chg AS predicted_change,
       price AS predicted_zhvi FROM rec WHERE step >= 1"""


SERIES_STATE_SQL = "WITH " + FORECAST_SEED_CTE + """
SELECT metro_id, list(pct_change ORDER BY date) AS changes, arg_max(zhvi_value, date) AS last_price,
       max(date) AS last_date FROM seed GROUP BY metro_id"""
