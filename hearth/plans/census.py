"""Census jobs: the principal-city crosswalk, the yearly population
panel, county consistency and the CBSA backfill of the metro dimension.

Census metro rows are matched to region names through a derived
principal-city name. Matching joins on that name; per-name groups are
small, and the roster side is a dimension of a few dozen rows, which
Spark broadcasts by its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.names import principal_name
from hearth.functions.numbers import safe_ratio
from hearth.operators.checks import CheckFailed
from hearth.operators.reshape import unpivot_stubs
from hearth.plans.history import all_homes
from hearth.plans.releases import home_values
from hearth.reporting import report_keys
from hearth.sources.census import (CENSUS_AREA_LSADS, COUNTY_LSAD, METRO_LSAD, read_census,
                                   stub_years)
from hearth.sources.tables import found_table, read_table

# Stub columns of the yearly measures and the type of each output column.
POPULATION_STUBS = {"population": "POPESTIMATE", "net_migration": "NETMIG"}
POPULATION_TYPES = {"population": "bigint", "net_migration": "int"}


def census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_census(spark, *found_table(spark, data_dir, "census_wide"))


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metro_roster")


def metro_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct metropolitan rows with their derived principal-city name."""
    rows = census(spark, data_dir).where(F.col("LSAD") == METRO_LSAD)
    rows = rows.select(F.col("CBSA").alias("cbsa"), F.col("NAME").alias("census_name")).distinct()
    return rows.withColumn("derived_name", principal_name(F.col("census_name")))


def census_derived_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The principal-city name of every census metropolitan area."""
    return metro_names(spark, data_dir)


DERIVED_NAMES_CTE = """
m AS (SELECT DISTINCT CBSA AS cbsa, NAME AS census_name FROM census_wide
      WHERE LSAD = 'Metropolitan Statistical Area'),
dn AS (SELECT cbsa, census_name,
              CASE WHEN strpos(census_name, ', ') > 0 THEN
                split_part(split_part(replace(census_name, '/', '-'), ', ', 1), '-', 1) || ', ' ||
                split_part(split_part(replace(census_name, '/', '-'), ', ', 2), '-', 1) END AS derived_name
       FROM m)
"""

CENSUS_DERIVED_NAMES_SQL = "WITH " + DERIVED_NAMES_CTE + "SELECT cbsa, census_name, derived_name FROM dn"


def _candidate_matches(spark: SparkSession, data_dir: str, dim: DataFrame | None = None) -> DataFrame:
    names = metro_names(spark, data_dir).where(F.col("derived_name").isNotNull())
    dim = dim if dim is not None else roster(spark, data_dir)
    metros = dim.select("metro_id", F.col("zillow_region_name").alias("derived_name"))
    return metros.join(names, "derived_name", "inner").select(
        "metro_id", "cbsa", "census_name", "derived_name")


def match_census_metros(spark: SparkSession, data_dir: str, strict: bool = False,
                        dim: DataFrame | None = None) -> DataFrame:
    """Census metro areas matched by derived name to the metros of ``dim``,
    the data folder's roster where none is given.

    A metro matched by two census rows is an error: it is reported and
    the result is empty (``strict`` raises instead)."""
    matches = _candidate_matches(spark, data_dir, dim)
    twice = matches.groupBy("metro_id").count().where(F.col("count") > 1).select("metro_id")
    if report_keys(twice, "metros matched by more than one census area"):
        if strict:
            raise CheckFailed("a metro matched more than one census area")
        return matches.limit(0)
    return matches


MATCH_CENSUS_METROS_SQL = "WITH " + DERIVED_NAMES_CTE + """,
mt AS (SELECT r.metro_id, dn.cbsa, dn.census_name, dn.derived_name
       FROM metro_roster r JOIN dn ON dn.derived_name = r.zillow_region_name)
SELECT * FROM mt WHERE (SELECT count(*) FROM (SELECT metro_id FROM mt GROUP BY 1 HAVING count(*) > 1)) = 0"""


def match_census_all_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every census metro area matched to every release region by name."""
    names = metro_names(spark, data_dir).where(F.col("derived_name").isNotNull())
    regions = home_values(spark, data_dir).select(
        "RegionID", F.col("RegionName").alias("derived_name")).distinct()
    pairs = names.join(regions, "derived_name", "inner")
    return pairs.select(
        "cbsa", "RegionID", "derived_name", "census_name",
        F.count(F.lit(1)).over(Window.partitionBy("cbsa")).alias("pairs_for_cbsa"),
        F.count(F.lit(1)).over(Window.partitionBy("RegionID")).alias("pairs_for_region"))


MATCH_CENSUS_ALL_REGIONS_SQL = "WITH " + DERIVED_NAMES_CTE + """,
rg AS (SELECT DISTINCT RegionID, RegionName FROM home_value_wide),
p AS (SELECT dn.cbsa, rg.RegionID, dn.derived_name, dn.census_name
      FROM dn JOIN rg ON dn.derived_name = rg.RegionName)
SELECT *, count(*) OVER (PARTITION BY cbsa) AS pairs_for_cbsa,
          count(*) OVER (PARTITION BY RegionID) AS pairs_for_region FROM p"""


def crosswalk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crosswalk found each roster metro, and which area."""
    per_metro = _candidate_matches(spark, data_dir).groupBy("metro_id").agg(
        F.count(F.lit(1)).alias("_n"), F.first("cbsa").alias("_cbsa"),
        F.first("census_name").alias("_name"))
    dim = roster(spark, data_dir)
    out = dim.join(per_metro, "metro_id", "left")
    matched = F.coalesce(F.col("_n") == 1, F.lit(False))
    cbsa = F.when(matched, F.col("_cbsa"))
    return out.select(
        "metro_id", "zillow_region_name", matched.alias("matched"), cbsa.alias("cbsa"),
        F.when(matched, F.col("_name")).alias("census_name"),
        F.col("census_cbsa_code").alias("old_code"),
        (matched & (F.col("census_cbsa_code").isNull() | (F.col("census_cbsa_code") != cbsa)))
        .alias("code_changes"))


CROSSWALK_COVERAGE_SQL = "WITH " + DERIVED_NAMES_CTE + """,
mt AS (SELECT r.metro_id, dn.cbsa, dn.census_name
       FROM metro_roster r JOIN dn ON dn.derived_name = r.zillow_region_name),
pm AS (SELECT metro_id, count(*) AS n, min(cbsa) AS cbsa, min(census_name) AS census_name FROM mt GROUP BY 1)
SELECT r.metro_id, r.zillow_region_name, coalesce(pm.n = 1, false) AS matched,
       CASE WHEN pm.n = 1 THEN pm.cbsa END AS cbsa,
       CASE WHEN pm.n = 1 THEN pm.census_name END AS census_name,
       r.census_cbsa_code AS old_code,
       coalesce(pm.n = 1, false) AND (r.census_cbsa_code IS NULL OR r.census_cbsa_code <> pm.cbsa) AS code_changes
FROM metro_roster r LEFT JOIN pm USING (metro_id)"""


def _population_panel(rows: DataFrame, ids: list[str]) -> DataFrame:
    stubs = {out: stub_years(rows.columns, stub) for out, stub in POPULATION_STUBS.items()}
    return unpivot_stubs(rows, ids, stubs, POPULATION_TYPES)


def census_population_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly population and migration of every metro and micro area."""
    areas = census(spark, data_dir).where(F.col("LSAD").isin(*CENSUS_AREA_LSADS)).distinct()
    panel = _population_panel(areas, ["CBSA", "LSAD"])
    return panel.select(F.col("CBSA").alias("cbsa"), F.col("LSAD").alias("lsad"), "year",
                        "population", "net_migration")


def _stub_sql(source: str, ids: str) -> str:
    years = range(2020, 2026)
    parts = []
    for y in years:
        mig = f"NETMIG{y}" if y >= 2021 else "CAST(NULL AS INTEGER)"
        parts.append(f"SELECT {ids}, {y} AS year, POPESTIMATE{y} AS population, {mig} AS net_migration FROM {source}")
    return " UNION ALL ".join(parts)


CENSUS_POPULATION_PANEL_SQL = """
WITH a AS (SELECT DISTINCT * FROM census_wide
           WHERE LSAD IN ('Metropolitan Statistical Area', 'Micropolitan Statistical Area')),
p AS (""" + _stub_sql("a", "CBSA AS cbsa, LSAD AS lsad") + """)
SELECT cbsa, lsad, CAST(year AS INTEGER) AS year, CAST(population AS BIGINT) AS population,
       CAST(net_migration AS INTEGER) AS net_migration FROM p"""


def census_county_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's population against the sum of its county rows."""
    c = census(spark, data_dir)
    years = stub_years(c.columns, "POPESTIMATE")
    areas = c.where(F.col("LSAD").isin(*CENSUS_AREA_LSADS)).select(
        F.col("CBSA").alias("cbsa"), *[F.col(col).alias(f"a{y}") for y, col in years.items()]).distinct()
    counties = c.where(F.col("LSAD") == COUNTY_LSAD).distinct()
    sums = counties.groupBy(F.col("CBSA").alias("cbsa")).agg(
        F.count(F.lit(1)).alias("counties"),
        *[F.sum(col).alias(f"c{y}") for y, col in years.items()])
    joined = areas.join(sums, "cbsa", "left")
    rows = joined.select("cbsa", F.inline(F.array(*[
        F.struct(F.lit(y).alias("year"), F.col(f"a{y}").alias("area_population"),
                 F.coalesce(F.col("counties"), F.lit(0)).alias("counties"),
                 F.col(f"c{y}").cast("long").alias("county_population"))
        for y in sorted(years)])))
    return rows.withColumn("ratio", safe_ratio(F.col("county_population").cast("double"),
                                               F.col("area_population").cast("double")))


CENSUS_COUNTY_CONSISTENCY_SQL = """
WITH c AS (SELECT DISTINCT * FROM census_wide),
a AS (SELECT DISTINCT CBSA, POPESTIMATE2020, POPESTIMATE2021, POPESTIMATE2022, POPESTIMATE2023,
             POPESTIMATE2024, POPESTIMATE2025 FROM c
      WHERE LSAD IN ('Metropolitan Statistical Area', 'Micropolitan Statistical Area')),
ap AS (""" + " UNION ALL ".join(
    f"SELECT CBSA, {y} AS year, POPESTIMATE{y} AS pop FROM a" for y in range(2020, 2026)) + """),
cp AS (""" + " UNION ALL ".join(
    f"SELECT CBSA, {y} AS year, POPESTIMATE{y} AS pop FROM c WHERE LSAD = 'County or equivalent'"
    for y in range(2020, 2026)) + """),
cs AS (SELECT CBSA, year, count(*) AS counties, sum(pop) AS county_population FROM cp GROUP BY 1, 2)
SELECT ap.CBSA AS cbsa, CAST(ap.year AS INTEGER) AS year, ap.pop AS area_population,
       coalesce(cs.counties, 0) AS counties, CAST(cs.county_population AS BIGINT) AS county_population,
       CASE WHEN ap.pop <> 0 THEN cs.county_population / ap.pop END AS ratio
FROM ap LEFT JOIN cs ON ap.CBSA = cs.CBSA AND ap.year = cs.year"""


def matched_census_rows(spark: SparkSession, data_dir: str, dim: DataFrame | None = None) -> DataFrame:
    """metro_id plus the whole matched metro census row; raises when a
    metro matched more than one census area, before anything is written."""
    matches = match_census_metros(spark, data_dir, strict=True, dim=dim)
    rows = census(spark, data_dir).where(F.col("LSAD") == METRO_LSAD).distinct()
    return matches.select("metro_id", F.col("cbsa").alias("CBSA"), F.col("census_name").alias("NAME")) \
        .join(rows, ["CBSA", "NAME"], "inner")


def build_population(spark: SparkSession, data_dir: str, dim: DataFrame | None = None) -> DataFrame:
    """The yearly population fact of matched metros."""
    panel = _population_panel(matched_census_rows(spark, data_dir, dim), ["metro_id"])
    return panel.select("metro_id", "year", "population", "net_migration")


BUILD_POPULATION_SQL = "WITH " + DERIVED_NAMES_CTE + """,
mt AS (SELECT r.metro_id, dn.cbsa, dn.census_name
       FROM metro_roster r JOIN dn ON dn.derived_name = r.zillow_region_name),
rows AS (SELECT DISTINCT mt.metro_id, c.* FROM mt JOIN census_wide c
         ON c.CBSA = mt.cbsa AND c.NAME = mt.census_name AND c.LSAD = 'Metropolitan Statistical Area'),
p AS (""" + _stub_sql("rows", "metro_id") + """)
SELECT metro_id, CAST(year AS INTEGER) AS year, CAST(population AS BIGINT) AS population,
       CAST(net_migration AS INTEGER) AS net_migration FROM p"""


def backfill_cbsa_codes(spark: SparkSession, data_dir: str, dim: DataFrame | None = None) -> DataFrame:
    """The metro dimension with matched metros' census codes written in.

    Unmatched metros keep their code; a stale code of a matched metro is
    overwritten. Applying it to its own output gives the same rows."""
    dim = dim if dim is not None else roster(spark, data_dir)
    matches = match_census_metros(spark, data_dir, strict=True, dim=dim).select(
        "metro_id", F.col("cbsa").alias("_new"))
    out = dim.join(matches, "metro_id", "left")
    return out.select("metro_id", "zillow_region_name",
                      F.coalesce(F.col("_new"), F.col("census_cbsa_code")).alias("census_cbsa_code"),
                      "state")


BACKFILL_CBSA_CODES_SQL = "WITH " + DERIVED_NAMES_CTE + """,
mt AS (SELECT r.metro_id, dn.cbsa FROM metro_roster r JOIN dn ON dn.derived_name = r.zillow_region_name)
SELECT r.metro_id, r.zillow_region_name, coalesce(mt.cbsa, r.census_cbsa_code) AS census_cbsa_code, r.state
FROM metro_roster r LEFT JOIN mt USING (metro_id)"""


def population_vs_price_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly population growth and migration beside home-value growth
    (June 30 against the June 30 before, since estimates refer to July 1)."""
    pop = build_population(spark, data_dir)
    june = all_homes(spark, data_dir).where(
        (F.month("date") == 6) & (F.dayofmonth("date") == 30)).select(
        "metro_id", F.year("date").alias("year"), F.col("zhvi_value").alias("price"))
    w = Window.partitionBy("metro_id").orderBy("year")
    both = pop.join(june, ["metro_id", "year"], "left")
    prev_pop = F.lag("population").over(w)
    prev_year = F.lag("year").over(w)
    # Previous June price, only when it belongs to the calendar year before.
    prices = june.select("metro_id", (F.col("year") + 1).alias("year"), F.col("price").alias("prev_price"))
    both = both.join(prices, ["metro_id", "year"], "left")

    def grow(cur, prev):
        return F.when((cur != 0) & (prev != 0), cur.cast("double") / prev.cast("double") - 1)

    out = both.select(
        "metro_id", "year", "population", "net_migration",
        F.when(prev_year == F.col("year") - 1, grow(F.col("population"), prev_pop)).alias("pop_growth"),
        grow(F.col("price"), F.col("prev_price")).alias("price_growth"))
    return out.where(F.col("year").between(2021, 2025))


POPULATION_VS_PRICE_GROWTH_SQL = BUILD_POPULATION_SQL.replace(
    """SELECT metro_id, CAST(year AS INTEGER) AS year, CAST(population AS BIGINT) AS population,
       CAST(net_migration AS INTEGER) AS net_migration FROM p""", """,
pp AS (SELECT metro_id, CAST(year AS INTEGER) AS year, CAST(population AS BIGINT) AS population,
       CAST(net_migration AS INTEGER) AS net_migration FROM p),
j AS (SELECT metro_id, CAST(year(date) AS INTEGER) AS year,
             CASE WHEN isnan(zhvi_value) THEN NULL ELSE zhvi_value END AS price
      FROM home_value_history WHERE home_type = 'all_homes' AND month(date) = 6 AND day(date) = 30)
SELECT a.metro_id, a.year, a.population, a.net_migration,
       CASE WHEN a.population <> 0 AND b.population <> 0 THEN a.population / b.population - 1 END AS pop_growth,
       CASE WHEN ja.price <> 0 AND jb.price <> 0 THEN ja.price / jb.price - 1 END AS price_growth
FROM pp a LEFT JOIN pp b ON a.metro_id = b.metro_id AND b.year = a.year - 1
LEFT JOIN j ja ON ja.metro_id = a.metro_id AND ja.year = a.year
LEFT JOIN j jb ON jb.metro_id = a.metro_id AND jb.year = a.year - 1
WHERE a.year BETWEEN 2021 AND 2025""")
