"""Jobs over the wide home-value and rent releases.

A release row is a region's whole monthly series. Series work runs as
array expressions on the packed row, with no sort and no shuffle. Exact
copy rows are removed on the smallest thing available: on the compact
per-region result when it is small (growth, drawdown, gaps, seeds), or on
the packed row before it is exploded into months (panels).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.numbers import growth
from hearth.operators.forecast import (HORIZON, SEED_LENGTH, fixed_linear_change,
                                       recurse_with_expression)
from hearth.operators.quantiles import approx_quantiles, exact_median
from hearth.operators.regions import top_n_by_rank
from hearth.operators.reshape import (distinct_regions, month_dates, region_series,
                                      unpivot_series, with_series)
from hearth.operators.series import latest, lagged_changes, valid_changes
from hearth.reporting import report_keys
from hearth.sources.tables import found_table
from hearth.sources.wide import month_columns, read_wide

# Roster size of the metro dimension.
TOP_N = 50
# Regions kept per state in the growth ranking.
STATE_TOP = 10
# Rank error bound of the approximate quantile jobs is 1 / this accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-region sketch; the stated
# bound of 5% is five standard deviations away.
DISTINCT_RSD = 0.01


def home_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_wide(spark, *found_table(spark, data_dir, "home_value_wide"))


def rents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_wide(spark, *found_table(spark, data_dir, "rent_wide"))


# DuckDB: the home-value release as a long panel, copies once, NaN as NULL.
HOME_PANEL_CTE = """
hw AS (SELECT DISTINCT * FROM home_value_wide),
hp AS (SELECT RegionID, CAST(strptime(substr(col, 3), '%Y_%m_%d') AS DATE) AS date,
              CASE WHEN isnan(v) THEN NULL ELSE v END AS zhvi_value
       FROM hw UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('^m_'))))
"""

RENT_PANEL_CTE = """
rw AS (SELECT DISTINCT * FROM rent_wide),
rp AS (SELECT RegionID, CAST(strptime(substr(col, 3), '%Y_%m_%d') AS DATE) AS date,
              CASE WHEN isnan(v) THEN NULL ELSE v END AS zori_value
       FROM rw UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('^m_'))))
"""

# DuckDB: valid month-over-month changes of every region of the release.
HOME_CHANGES_CTE = HOME_PANEL_CTE + """,
hc0 AS (SELECT RegionID, date, zhvi_value,
               lag(zhvi_value) OVER (PARTITION BY RegionID ORDER BY date) AS prev_value FROM hp),
hc AS (SELECT RegionID, date, zhvi_value, prev_value,
              (CASE WHEN prev_value <> 0 THEN zhvi_value / prev_value END) - 1 AS pct_change
       FROM hc0 WHERE (CASE WHEN prev_value <> 0 THEN zhvi_value / prev_value END) - 1 IS NOT NULL)
"""


def home_value_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole home-value release as one row per region and month."""
    return unpivot_series(region_series(home_values(spark, data_dir)), ["RegionID"],
                          value_name="zhvi_value")


HOME_VALUE_PANEL_SQL = "WITH " + HOME_PANEL_CTE + "SELECT RegionID, date, zhvi_value FROM hp"


def rent_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole rent release as one row per region and month."""
    return unpivot_series(region_series(rents(spark, data_dir)), ["RegionID"],
                          value_name="zori_value")


RENT_PANEL_SQL = "WITH " + RENT_PANEL_CTE + "SELECT RegionID, date, zori_value FROM rp"


def region_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of every region across the release."""
    rs = region_series(home_values(spark, data_dir))
    ch = rs.select("RegionID", F.inline(valid_changes(F.col("series"))))
    return ch.select("RegionID", "date", F.col("value").alias("zhvi_value"), "prev_value", "pct_change")


REGION_PCT_CHANGE_SQL = "WITH " + HOME_CHANGES_CTE + """
SELECT RegionID, date, zhvi_value, prev_value, pct_change FROM hc"""


def region_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-and-lag training rows for every ranked region."""
    return training_rows_of(home_values(spark, data_dir).where(F.col("SizeRank") > 0))


def training_rows_of(wide: DataFrame) -> DataFrame:
    """Change-and-lag training rows of the regions of a release."""
    # The changes have a column of their own, because each lag reads them and would work them out again.
    changes = region_series(wide).select("RegionID", valid_changes(F.col("series")).alias("changes"))
    rows = changes.select("RegionID", F.inline(lagged_changes(F.col("changes"))))
    return rows.select("RegionID", "date", F.col("value").alias("zhvi_value"), "pct_change",
                       "lag_1", "lag_3", "lag_6", "lag_12", "month")


REGION_TRAINING_CTE = HOME_PANEL_CTE.replace(
    "SELECT DISTINCT * FROM home_value_wide", "SELECT DISTINCT * FROM home_value_wide WHERE SizeRank > 0") + """,
c0 AS (SELECT RegionID, date, zhvi_value,
              lag(zhvi_value) OVER (PARTITION BY RegionID ORDER BY date) AS pv FROM hp),
c1 AS (SELECT RegionID, date, zhvi_value, (CASE WHEN pv <> 0 THEN zhvi_value / pv END) - 1 AS pct_change
       FROM c0 WHERE (CASE WHEN pv <> 0 THEN zhvi_value / pv END) - 1 IS NOT NULL),
c2 AS (SELECT *, lag(pct_change, 1) OVER w AS lag_1, lag(pct_change, 3) OVER w AS lag_3,
              lag(pct_change, 6) OVER w AS lag_6, lag(pct_change, 12) OVER w AS lag_12,
              CAST(month(date) AS INTEGER) AS month
       FROM c1 WINDOW w AS (PARTITION BY RegionID ORDER BY date)),
rt AS (SELECT * FROM c2 WHERE lag_12 IS NOT NULL)
"""

REGION_TRAINING_ROWS_SQL = "WITH " + REGION_TRAINING_CTE + """
SELECT RegionID, date, zhvi_value, pct_change, lag_1, lag_3, lag_6, lag_12, month FROM rt"""


def _recent_changes(wide: DataFrame, n: int) -> DataFrame:
    """RegionID, changes (array<struct<date, value, prev_value, pct_change>>)
    holding the latest ``n`` valid changes, one row per distinct region."""
    dates = month_dates(wide)
    vals = F.array(*[F.nanvl(F.col(c), F.lit(None).cast("double")) for c in wide.columns[5:]])
    series = F.transform(vals, lambda v, i: F.struct(F.get(dates, i).alias("date"), v.alias("value")))
    recent = wide.select("RegionID", latest(valid_changes(series), n).alias("changes"))
    return recent.dropDuplicates(["RegionID"])


def region_recent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's latest 12 valid changes, numbered from the most recent."""
    recent = _recent_changes(home_values(spark, data_dir), SEED_LENGTH)
    out = recent.select("RegionID", F.posexplode(F.reverse("changes")).alias("pos", "c"))
    return out.select("RegionID", (F.col("pos") + 1).cast("int").alias("position"),
                      F.col("c.date").alias("date"), F.col("c.pct_change").alias("pct_change"))


REGION_RECENT_CHANGES_SQL = "WITH " + HOME_CHANGES_CTE + """,
r AS (SELECT RegionID, date, pct_change,
             row_number() OVER (PARTITION BY RegionID ORDER BY date DESC) AS position FROM hc)
SELECT RegionID, CAST(position AS INTEGER) AS position, date, pct_change FROM r WHERE position <= 12"""


def _year_over_year(wide: DataFrame, value_name: str, earlier_ok) -> DataFrame:
    """Value against the value 12 month columns earlier, per region."""
    dates = month_dates(wide)
    regions = distinct_regions(wide)
    pairs = F.transform(F.col("vals"), lambda v, i: F.struct(
        F.get(dates, i).alias("date"), v.alias("value"), F.get(F.col("vals"), i - 12).alias("year_ago")))
    kept = F.filter(pairs, lambda p: p["value"].isNotNull() & earlier_ok(p["year_ago"]))
    out = regions.select("RegionID", F.inline(kept))
    return out.select("RegionID", "date", F.col("value").alias(value_name),
                      F.col("year_ago").alias("year_ago_value"),
                      (F.col("value") / F.col("year_ago") - 1).alias("yoy_change"))


def yoy_home_value_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """This month's value against the same month a year earlier."""
    return _year_over_year(home_values(spark, data_dir), "zhvi_value",
                           lambda y: y.isNotNull() & (y != 0))


YOY_HOME_VALUE_CHANGE_SQL = "WITH " + HOME_PANEL_CTE + """
SELECT a.RegionID, a.date, a.zhvi_value, b.zhvi_value AS year_ago_value,
       a.zhvi_value / b.zhvi_value - 1 AS yoy_change
FROM hp a JOIN hp b ON a.RegionID = b.RegionID
 AND b.date = CAST(last_day(a.date - INTERVAL 12 MONTH) AS DATE)
WHERE a.zhvi_value IS NOT NULL AND b.zhvi_value IS NOT NULL AND b.zhvi_value <> 0"""


def rent_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """This month's rent against the same month a year earlier."""
    return _year_over_year(rents(spark, data_dir), "zori_value",
                           lambda y: y.isNotNull() & (y > 0))


RENT_YOY_CHANGE_SQL = "WITH " + RENT_PANEL_CTE + """
SELECT a.RegionID, a.date, a.zori_value, b.zori_value AS year_ago_value,
       a.zori_value / b.zori_value - 1 AS yoy_change
FROM rp a JOIN rp b ON a.RegionID = b.RegionID
 AND b.date = CAST(last_day(a.date - INTERVAL 12 MONTH) AS DATE)
WHERE a.zori_value IS NOT NULL AND b.zori_value IS NOT NULL AND b.zori_value > 0"""


def _present(series: Column) -> Column:
    return F.filter(series, lambda s: s["value"].isNotNull())


def region_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak value, latest value and how far below the peak each region is."""
    wide = home_values(spark, data_dir)
    rs = with_series(wide.select("RegionID", F.array(*[
        F.nanvl(F.col(c), F.lit(None).cast("double")) for c in wide.columns[5:]]).alias("vals")),
        month_dates(wide))
    present = _present(F.col("series"))
    # One pass keeps the largest value and its earliest date (strict >).
    first = F.struct(F.get(present, 0)["value"].alias("v"), F.get(present, 0)["date"].alias("d"))
    peak = F.aggregate(present, first, lambda acc, s: F.when(
        s["value"] > acc["v"], F.struct(s["value"].alias("v"), s["date"].alias("d"))).otherwise(acc))
    last = F.element_at(present, -1)
    out = rs.select(
        "RegionID",
        peak["v"].alias("peak_value"),
        peak["d"].alias("peak_date"),
        last["date"].alias("latest_date"),
        last["value"].alias("latest_value"))
    out = out.where(F.col("peak_value").isNotNull()).distinct()
    return out.withColumn("drawdown", growth(F.col("latest_value"), F.col("peak_value")))


REGION_DRAWDOWN_SQL = "WITH " + HOME_PANEL_CTE + """,
nn AS (SELECT * FROM hp WHERE zhvi_value IS NOT NULL),
s AS (SELECT RegionID, max(zhvi_value) AS peak_value, max(date) AS latest_date FROM nn GROUP BY 1),
pk AS (SELECT s.RegionID, min(nn.date) AS peak_date FROM s JOIN nn
       ON s.RegionID = nn.RegionID AND nn.zhvi_value = s.peak_value GROUP BY 1)
SELECT s.RegionID, s.peak_value, pk.peak_date, s.latest_date, l.zhvi_value AS latest_value,
       CASE WHEN s.peak_value <> 0 THEN l.zhvi_value / s.peak_value END - 1 AS drawdown
FROM s JOIN pk USING (RegionID) JOIN nn l ON l.RegionID = s.RegionID AND l.date = s.latest_date"""


def region_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span of each region's series and the empty months inside it."""
    wide = home_values(spark, data_dir)
    dates = month_dates(wide)
    vals = F.array(*[F.nanvl(F.col(c), F.lit(None).cast("double")) for c in wide.columns[5:]])
    rows = wide.select("RegionID", vals.alias("vals"))
    idx = F.filter(F.transform(F.col("vals"), lambda v, i: F.when(v.isNotNull(), i)),
                   lambda i: i.isNotNull())
    first_i, last_i = F.get(idx, 0), F.element_at(idx, -1)
    out = rows.select(
        "RegionID",
        F.get(dates, first_i).alias("first_date"),
        F.get(dates, last_i).alias("last_date"),
        F.size(idx).cast("long").alias("months_present"),
        (last_i - first_i + 1 - F.size(idx)).cast("long").alias("interior_gaps"),
        F.size(F.filter(F.col("vals"), lambda v: v == 0)).cast("long").alias("zero_values"))
    return out.where(F.col("months_present") > 0).distinct()


REGION_GAP_REPORT_SQL = "WITH " + HOME_PANEL_CTE + """,
s AS (SELECT RegionID, min(date) FILTER (WHERE zhvi_value IS NOT NULL) AS first_date,
             max(date) FILTER (WHERE zhvi_value IS NOT NULL) AS last_date,
             count(zhvi_value) AS months_present,
             count(*) FILTER (WHERE zhvi_value = 0) AS zero_values FROM hp GROUP BY 1),
g AS (SELECT s.RegionID, count(*) FILTER (WHERE hp.zhvi_value IS NULL AND hp.date > s.first_date
                                          AND hp.date < s.last_date) AS interior_gaps
      FROM s JOIN hp USING (RegionID) GROUP BY 1)
SELECT RegionID, first_date, last_date, months_present, interior_gaps, zero_values
FROM s JOIN g USING (RegionID) WHERE months_present > 0"""


def top_growth_regions_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's ten fastest-growing regions over the release's last year.

    The ranking window keeps only the top rows per state on both sides of
    the shuffle, so a state holding many regions moves ten rows per task."""
    wide = home_values(spark, data_dir).where(F.col("StateName").isNotNull())
    last_col, year_ago_col = wide.columns[-1], wide.columns[-13]
    last = F.nanvl(F.col(last_col), F.lit(None).cast("double"))
    before = F.nanvl(F.col(year_ago_col), F.lit(None).cast("double"))
    g = wide.select("StateName", "RegionID", "RegionName",
                    F.when(before > 0, last / before - 1).alias("growth"))
    g = g.where(F.col("growth").isNotNull()).distinct()
    w = Window.partitionBy("StateName").orderBy(F.col("growth").desc(), F.col("RegionID"))
    ranked = g.withColumn("state_rank", F.row_number().over(w)).where(F.col("state_rank") <= STATE_TOP)
    return ranked.select(F.col("StateName").alias("state"), "state_rank", "RegionID", "RegionName", "growth")


def top_n_regions(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The n largest regions by size rank, national row skipped."""
    regions = home_values(spark, data_dir).select(
        "RegionID", "SizeRank", "RegionName", "StateName").where(F.col("SizeRank") > 0).distinct()
    top = top_n_by_rank(regions, n)
    return top.select(F.col("position").cast("int"), "RegionID", "SizeRank", "RegionName", "StateName")


TOP_N_REGIONS_SQL = """
WITH d AS (SELECT DISTINCT RegionID, SizeRank, RegionName, StateName FROM home_value_wide WHERE SizeRank > 0),
r AS (SELECT CAST(row_number() OVER (ORDER BY SizeRank, RegionID) AS INTEGER) AS position, * FROM d)
SELECT position, RegionID, SizeRank, RegionName, StateName FROM r WHERE position <= 50"""


def state_monthly_median_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and mean home value of each state's regions per month."""
    wide = home_values(spark, data_dir).where(F.col("StateName").isNotNull())
    panel = unpivot_series(region_series(wide, ["RegionID", "StateName"]), ["StateName"],
                           value_name="zhvi_value")
    med = exact_median(panel, ["StateName", "date"], "zhvi_value")
    return med.select(F.col("StateName").alias("state"), "date", F.col("n").alias("regions"),
                      F.col("median").alias("median_value"), F.col("mean").alias("mean_value"))


STATE_MONTHLY_MEDIAN_VALUE_SQL = "WITH " + HOME_PANEL_CTE.replace(
    "SELECT RegionID, CAST", "SELECT RegionID, StateName, CAST") + """
SELECT StateName AS state, date, count(zhvi_value) AS regions, median(zhvi_value) AS median_value,
       avg(zhvi_value) AS mean_value
FROM hp WHERE StateName IS NOT NULL AND zhvi_value IS NOT NULL GROUP BY 1, 2"""


def price_to_rent_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price-to-rent ratio of regions present in both releases.

    The two releases are joined once per region on their packed rows, not
    per month, and the months are then aligned by date position."""
    hw, rw = home_values(spark, data_dir), rents(spark, data_dir)
    home = distinct_regions(hw).withColumnRenamed("vals", "h")
    rent = distinct_regions(rw).withColumnRenamed("vals", "r")
    first = month_columns(hw)[0][1]
    r_months = [d for _, d in month_columns(rw)]
    # Position of each rent month inside the home-value series.
    r_offsets = F.array(*[F.lit((d.year * 12 + d.month) - (first.year * 12 + first.month))
                          for d in r_months])
    r_dates = month_dates(rw)
    # Spark takes packed series for much smaller than they are, so neither side may be broadcast.
    joined = home.join(rent.hint("merge"), "RegionID", "inner")
    pairs = F.transform(F.col("r"), lambda v, i: F.struct(
        F.get(r_dates, i).alias("date"),
        F.get(F.col("h"), F.get(r_offsets, i)).alias("zhvi_value"),
        v.alias("zori_value")))
    kept = F.filter(pairs, lambda p: p["zhvi_value"].isNotNull() & (p["zori_value"] > 0))
    out = joined.select("RegionID", F.inline(kept))
    return out.withColumn("price_to_rent", F.col("zhvi_value") / (F.lit(12.0) * F.col("zori_value")))


PRICE_TO_RENT_RATIO_SQL = "WITH " + HOME_PANEL_CTE + "," + RENT_PANEL_CTE + """
SELECT hp.RegionID, hp.date, hp.zhvi_value, rp.zori_value, hp.zhvi_value / (12.0 * rp.zori_value) AS price_to_rent
FROM hp JOIN rp ON hp.RegionID = rp.RegionID AND hp.date = rp.date
WHERE hp.zhvi_value IS NOT NULL AND rp.zori_value IS NOT NULL AND rp.zori_value > 0"""


def _profile(wide: DataFrame, file: str) -> DataFrame:
    panel = unpivot_series(region_series(wide), ["RegionID"])
    return panel.groupBy("date").agg(
        F.lit(file).alias("file"),
        F.count("value").alias("present"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))


def wide_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and month column: regions with a value, empty cells, range."""
    out = _profile(home_values(spark, data_dir), "home_value").unionByName(
        _profile(rents(spark, data_dir), "rent"))
    return out.select("file", "date", "present", "missing", "min_value", "max_value")


WIDE_FILE_PROFILE_SQL = "WITH " + HOME_PANEL_CTE + "," + RENT_PANEL_CTE + """
SELECT 'home_value' AS file, date, count(zhvi_value) AS present, count(*) - count(zhvi_value) AS missing,
       min(zhvi_value) AS min_value, max(zhvi_value) AS max_value FROM hp GROUP BY date
UNION ALL
SELECT 'rent', date, count(zori_value), count(*) - count(zori_value), min(zori_value), max(zori_value)
FROM rp GROUP BY date"""


def _copies(wide: DataFrame, file: str) -> DataFrame:
    # Two 64-bit hashes stand for the whole row, so that the month cells are
    # never shuffled. Hashes pass over NULLs, so one of them is of where these are.
    row_hash = F.struct(F.xxhash64(*wide.columns).alias("values"),
                        F.xxhash64(*[F.col(c).isNull() for c in wide.columns]).alias("nulls"))
    per_id = wide.groupBy("RegionID").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(row_hash).alias("_variants"))
    per_id = per_id.where(F.col("copies") > 1)
    return per_id.select(F.lit(file).alias("file"), "RegionID", "copies",
                         (F.col("_variants") == 1).alias("identical"))


def duplicate_region_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions delivered in more than one row, and whether copies agree."""
    return _copies(home_values(spark, data_dir), "home_value").unionByName(
        _copies(rents(spark, data_dir), "rent"))


DUPLICATE_REGION_ROWS_SQL = """
SELECT 'home_value' AS file, RegionID, count(*) AS copies,
       count(DISTINCT home_value_wide::VARCHAR) = 1 AS identical
FROM home_value_wide GROUP BY RegionID HAVING count(*) > 1
UNION ALL
SELECT 'rent', RegionID, count(*), count(DISTINCT rent_wide::VARCHAR) = 1
FROM rent_wide GROUP BY RegionID HAVING count(*) > 1"""


def region_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region names used by more than one region id."""
    pairs = home_values(spark, data_dir).select("RegionName", "RegionID").distinct()
    out = pairs.groupBy("RegionName").agg(
        F.array_sort(F.collect_list("RegionID")).alias("region_ids"),
        F.count(F.lit(1)).alias("regions"))
    return out.where(F.col("regions") > 1)


REGION_NAME_CONFLICTS_SQL = """
SELECT RegionName, list(DISTINCT RegionID ORDER BY RegionID) AS region_ids, count(DISTINCT RegionID) AS regions
FROM home_value_wide GROUP BY RegionName HAVING count(DISTINCT RegionID) > 1"""


def rent_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions whose rent-file name differs from their home-value name."""
    home = home_values(spark, data_dir).select("RegionID", F.col("RegionName").alias("home_name")).distinct()
    rent = rents(spark, data_dir).select("RegionID", F.col("RegionName").alias("rent_name")).distinct()
    both = home.join(rent, "RegionID").where(F.col("home_name") != F.col("rent_name"))
    def plain(name: str) -> Column:
        return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))

    loose = plain("home_name") == plain("rent_name")
    return both.select("RegionID", "home_name", "rent_name", loose.alias("loose_match"))


RENT_NAME_MISMATCHES_SQL = r"""
WITH h AS (SELECT DISTINCT RegionID, RegionName AS home_name FROM home_value_wide),
r AS (SELECT DISTINCT RegionID, RegionName AS rent_name FROM rent_wide)
SELECT RegionID, home_name, rent_name, lower(regexp_replace(home_name, '^\s+|\s+$', '', 'g'))
         = lower(regexp_replace(rent_name, '^\s+|\s+$', '', 'g')) AS loose_match
FROM h JOIN r USING (RegionID) WHERE home_name <> rent_name"""


def approx_state_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of home values per state and month, rank error under 1%.

    Quantile sketches merge across partitions, so no group is gathered."""
    wide = home_values(spark, data_dir).where(F.col("StateName").isNotNull())
    panel = unpivot_series(region_series(wide, ["RegionID", "StateName"]), ["StateName"])
    panel = panel.where(F.col("value").isNotNull())
    q = panel.groupBy(F.col("StateName").alias("state"), "date").agg(
        F.count(F.lit(1)).alias("regions"),
        approx_quantiles(F.col("value"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("q"))
    return q.select("state", "date", "regions", F.get("q", 0).alias("p25"),
                    F.get("q", 1).alias("p50"), F.get("q", 2).alias("p75"))


def approx_growth_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of monthly changes across all regions, rank error under 1%."""
    ch = region_pct_change(spark, data_dir)
    q = ch.groupBy("date").agg(
        F.count(F.lit(1)).alias("regions"),
        approx_quantiles(F.col("pct_change"), [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias("q"))
    return q.select("date", "regions", F.get("q", 0).alias("p10"),
                    F.get("q", 1).alias("p50"), F.get("q", 2).alias("p90"))


def approx_distinct_regions_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct regions with data per state, from a mergeable sketch.

    Copies do not raise a distinct count, so no dedupe shuffle is needed."""
    wide = home_values(spark, data_dir).where(F.col("StateName").isNotNull())
    has_value = F.exists(F.array(*[F.col(c) for c in wide.columns[5:]]),
                         lambda v: v.isNotNull() & ~F.isnan(v))
    rows = wide.where(has_value)
    return rows.groupBy(F.col("StateName").alias("state")).agg(
        F.approx_count_distinct("RegionID", DISTINCT_RSD).alias("regions_approx"))


def _region_state(recent: DataFrame) -> DataFrame:
    """Forecast state of every region with at least 12 valid changes,
    from the output of :func:`_recent_changes`."""
    return recent.where(F.size("changes") >= SEED_LENGTH).select(
        "RegionID",
        F.transform("changes", lambda c: c["pct_change"]).alias("changes"),
        F.element_at("changes", -1)["value"].alias("last_price"),
        F.element_at("changes", -1)["date"].alias("last_date"))


def region_forecast_state(wide: DataFrame, report: bool = True) -> DataFrame:
    """Seeds of every region; regions with 1 to 11 valid changes are
    reported as skipped. The compact seeds are persisted because the
    report and the forecast both read them."""
    recent = _recent_changes(wide, SEED_LENGTH).persist(StorageLevel.MEMORY_AND_DISK)
    if report:
        report_keys(recent.where(F.size("changes") < SEED_LENGTH).select("RegionID"),
                    "regions skipped for fewer than 12 valid changes")
    return _region_state(recent)


def fixed_model_forecast_all_regions(spark: SparkSession, data_dir: str,
                                     report: bool = True) -> DataFrame:
    """The fixed-model recursive forecast for every ranked region."""
    wide = home_values(spark, data_dir).where(F.col("SizeRank") > 0)
    state = region_forecast_state(wide, report)
    out = recurse_with_expression(state, ["RegionID"], fixed_linear_change, HORIZON)
    return out.select("RegionID", "step", "forecast_date", "predicted_change", "predicted_zhvi")


FIXED_MODEL_FORECAST_ALL_REGIONS_SQL = "WITH RECURSIVE " + HOME_PANEL_CTE.replace(
    "SELECT DISTINCT * FROM home_value_wide", "SELECT DISTINCT * FROM home_value_wide WHERE SizeRank > 0") + """,
c0 AS (SELECT RegionID, date, zhvi_value, lag(zhvi_value) OVER (PARTITION BY RegionID ORDER BY date) AS pv FROM hp),
c1 AS (SELECT RegionID, date, zhvi_value, (CASE WHEN pv <> 0 THEN zhvi_value / pv END) - 1 AS pct_change
       FROM c0 WHERE (CASE WHEN pv <> 0 THEN zhvi_value / pv END) - 1 IS NOT NULL),
c2 AS (SELECT *, count(*) OVER (PARTITION BY RegionID) AS n,
              row_number() OVER (PARTITION BY RegionID ORDER BY date DESC) AS pos FROM c1),
seed AS (SELECT * FROM c2 WHERE n >= 12 AND pos <= 12),
st AS (SELECT RegionID, list(pct_change ORDER BY date) AS hist, arg_max(zhvi_value, date) AS price,
              max(date) AS d FROM seed GROUP BY RegionID),
rec(RegionID, step, hist, price, d, chg) AS (
  SELECT RegionID, 0, hist, price, d, CAST(NULL AS DOUBLE) FROM st
  UNION ALL
  SELECT RegionID, step + 1,
         list_append(hist, 0.5 * hist[-1] + 0.25 * hist[-3] + 0.125 * hist[-6] + 0.0625 * hist[-12]),
         price * (1.0 + (0.5 * hist[-1] + 0.25 * hist[-3] + 0.125 * hist[-6] + 0.0625 * hist[-12])),
         CAST(last_day(d + INTERVAL 1 DAY) AS DATE),
         0.5 * hist[-1] + 0.25 * hist[-3] + 0.125 * hist[-6] + 0.0625 * hist[-12]
  FROM rec WHERE step < 12)
SELECT RegionID, CAST(step AS INTEGER) AS step, d AS forecast_date, chg AS predicted_change,
       price AS predicted_zhvi FROM rec WHERE step >= 1"""


TOP_GROWTH_REGIONS_BY_STATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM home_value_wide WHERE StateName IS NOT NULL),
g AS (SELECT StateName, RegionID, RegionName,
             CASE WHEN NOT isnan(m_2024_12_31) AND m_2024_12_31 > 0 AND NOT isnan(m_2025_12_31)
                  THEN m_2025_12_31 / m_2024_12_31 - 1 END AS growth FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY StateName ORDER BY growth DESC, RegionID) AS state_rank
      FROM g WHERE growth IS NOT NULL)
SELECT StateName AS state, CAST(state_rank AS INTEGER) AS state_rank, RegionID, RegionName, growth
FROM r WHERE state_rank <= 10"""


def price_rent_growth_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year home-value growth beside year-over-year rent growth
    per region and month, and their gap: positive when prices outrun rents.

    Like the price-to-rent ratio, the releases are joined once per region
    on their packed rows and the months aligned by position."""
    hw, rw = home_values(spark, data_dir), rents(spark, data_dir)
    home = distinct_regions(hw).withColumnRenamed("vals", "h")
    rent = distinct_regions(rw).withColumnRenamed("vals", "r")
    first = month_columns(hw)[0][1]
    r_offsets = F.array(*[F.lit((d.year * 12 + d.month) - (first.year * 12 + first.month))
                          for _, d in month_columns(rw)])
    r_dates = month_dates(rw)
    # Spark takes packed series for much smaller than they are, so neither side may be broadcast.
    joined = home.join(rent.hint("merge"), "RegionID", "inner")
    h, r = F.col("h"), F.col("r")
    rows = F.transform(r, lambda v, i: F.struct(
        F.get(r_dates, i).alias("date"),
        F.get(h, F.get(r_offsets, i)).alias("h_now"),
        F.get(h, F.get(r_offsets, i) - 12).alias("h_ago"),
        v.alias("r_now"),
        F.get(r, i - 12).alias("r_ago")))
    kept = F.filter(rows, lambda x: x["h_now"].isNotNull() & (x["h_ago"] != 0) &
                    x["r_now"].isNotNull() & (x["r_ago"] > 0))
    out = joined.select("RegionID", F.inline(kept))
    home_yoy = F.col("h_now") / F.col("h_ago") - 1
    rent_yoy = F.col("r_now") / F.col("r_ago") - 1
    return out.select("RegionID", "date", home_yoy.alias("home_yoy"), rent_yoy.alias("rent_yoy"),
                      (home_yoy - rent_yoy).alias("growth_gap"))


PRICE_RENT_GROWTH_GAP_SQL = "WITH " + HOME_PANEL_CTE + "," + RENT_PANEL_CTE + """,
hy AS (SELECT a.RegionID, a.date, a.zhvi_value / b.zhvi_value - 1 AS home_yoy
       FROM hp a JOIN hp b ON a.RegionID = b.RegionID AND b.date = CAST(last_day(a.date - INTERVAL 12 MONTH) AS DATE)
       WHERE a.zhvi_value IS NOT NULL AND b.zhvi_value IS NOT NULL AND b.zhvi_value <> 0),
ry AS (SELECT a.RegionID, a.date, a.zori_value / b.zori_value - 1 AS rent_yoy
       FROM rp a JOIN rp b ON a.RegionID = b.RegionID AND b.date = CAST(last_day(a.date - INTERVAL 12 MONTH) AS DATE)
       WHERE a.zori_value IS NOT NULL AND b.zori_value IS NOT NULL AND b.zori_value > 0)
SELECT RegionID, date, home_yoy, rent_yoy, home_yoy - rent_yoy AS growth_gap FROM hy JOIN ry USING (RegionID, date)"""
