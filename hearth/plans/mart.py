"""The monthly mart: every fact of a metro and month side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.plans.loads import load_star_schema
from hearth.sources.warehouse import Warehouse


def monthly_mart(wh: Warehouse) -> DataFrame:
    """A row for each stored home value, with the metro's rent, the year's population and the
    national indicators of its month; what has no match is NULL."""
    values = wh.read("fact_home_values").withColumn("year", F.year("date"))
    joined = (values.join(wh.read("dim_metro"), "metro_id", "left")
              .join(wh.read("fact_rent"), ["metro_id", "date"], "left")
              .join(wh.read("fact_population"), ["metro_id", "year"], "left")
              .join(wh.read("fact_macro"), "date", "left"))
    return joined.select("metro_id", "date", "zillow_region_name", "census_cbsa_code", "zhvi_value", "zori_value",
                         "population", "mortgage_rate_30y", "case_shiller_index")


def build_mart(spark: SparkSession, data_dir: str, warehouse_root: str) -> DataFrame:
    """Loads the star schema from a folder of releases, raw downloads included, and returns the mart.

    ``data_dir`` holds ``home_value_wide``, ``rent_wide``, ``census_wide`` and
    ``macro_series``, each as Parquet or as downloaded (CSV, JSON). Into an empty
    warehouse all is loaded once; a second run returns the same rows.
    """
    wh = Warehouse(spark, warehouse_root)
    load_star_schema(spark, data_dir, wh)
    return monthly_mart(wh)
