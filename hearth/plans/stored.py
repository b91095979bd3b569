"""Jobs that keep their result in a warehouse and return the stored table.

Each job has a warehouse of its own, in the place that
:func:`~hearth.sources.warehouse.place` gives. A second call finds what the
first has written and writes nothing again; a call after a stop finishes the
work. The tables that an earlier load has left in the data folder, such as the
frozen roster, are taken over first where a job builds on them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import checks
from hearth.operators.model import MODEL_VERSION
from hearth.plans import census, forecasting, loads, macro
from hearth.session import kept
from hearth.sources.tables import read_table
from hearth.sources.warehouse import TABLE_KEYS, Warehouse, place

#: Tables of an earlier load, and what they are called in a data folder.
EARLIER = {"dim_metro": "metro_roster", "fact_home_values": "home_value_history", "fact_forecast": "forecast_history"}


def _warehouse(spark: SparkSession, data_dir: str, name: str, *taken_over: str) -> Warehouse:
    wh = Warehouse(spark, place(spark, data_dir, name))
    for table in taken_over:
        if not wh.exists(table):
            wh.write_snapshot(table, read_table(spark, data_dir, EARLIER[table]))
    return wh


def _loaded(spark: SparkSession, data_dir: str, table: str, build: Callable[[], DataFrame],
            validate: Callable[[DataFrame], None] | None = None) -> DataFrame:
    wh = _warehouse(spark, data_dir, f"load-{table}")
    wh.load_if_empty(table, build, validate)
    # A load without rows leaves an empty table, not none.
    return wh.read(table)


def _checked(table: str, dim: DataFrame | None = None) -> Callable[[DataFrame], None]:
    return lambda df: checks.validate_load(df, table, TABLE_KEYS[table], dim, "metro_id" if dim is not None else None)


def load_metro_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metro dimension of the current release, loaded once."""
    return _loaded(spark, data_dir, "dim_metro", lambda: loads.build_metro_roster(spark, data_dir))


def load_home_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly home values of roster metros, loaded once."""
    return _loaded(spark, data_dir, "fact_home_values", lambda: loads.build_home_values(spark, data_dir))


def load_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly rents of roster metros, loaded once."""
    return _loaded(spark, data_dir, "fact_rent", lambda: loads.build_rent(spark, data_dir))


def load_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly population of matched roster metros, loaded once."""
    return _loaded(spark, data_dir, "fact_population", lambda: census.build_population(spark, data_dir),
                   _checked("fact_population", census.roster(spark, data_dir)))


def load_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national monthly indicators, loaded once."""
    return _loaded(spark, data_dir, "fact_macro", lambda: macro.build_macro(spark, data_dir), _checked("fact_macro"))


def load_forecast(spark: SparkSession, data_dir: str, estimator=None) -> DataFrame:
    """The 12-month forecast of the stored home values, loaded once."""
    return _loaded(spark, data_dir, "fact_forecast", lambda: forecasting.build_forecast(spark, data_dir, estimator),
                   _checked("fact_forecast", census.roster(spark, data_dir)))


def store_cbsa_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster with matched metros' census codes, stored as a new snapshot where codes change."""
    wh = _warehouse(spark, data_dir, "codes", "dim_metro")
    return loads.backfill_warehouse_codes(spark, data_dir, wh)


def store_refreshed_home_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored home values merged with the current release, as a new snapshot where values change."""
    wh = _warehouse(spark, data_dir, "refresh", "dim_metro", "fact_home_values")
    loads.refresh_warehouse_home_values(spark, data_dir, wh.root)
    return wh.read("fact_home_values")


def monthly_forecast_run(spark: SparkSession, data_dir: str, estimator=None) -> DataFrame:
    """The monthly job over the tables of earlier loads; returns all stored forecasts."""
    wh = _warehouse(spark, data_dir, "monthly", "dim_metro", "fact_home_values", "fact_forecast")
    add_monthly_forecast(spark, data_dir, wh, estimator)
    return wh.read("fact_forecast")


def add_monthly_forecast(spark: SparkSession, data_dir: str, wh: Warehouse, estimator=None) -> int:
    """Takes in the new release, forecasts 12 months and adds the run to the stored forecasts.

    The run is named by the latest month it knows. Runs of other months stay as
    they are and block nothing, though they forecast some of the same months. A
    run that is stored already isn't made again. The new run is checked and then
    added as one part, all or nothing. Returns the rows added.
    """
    loads.refresh_warehouse_home_values(spark, data_dir, wh.root)
    prices = wh.read("fact_home_values").where(F.col("home_type") == loads.ALL_HOMES)
    latest = prices.agg(F.max("date")).first()[0]
    if latest is None:
        return 0
    version = f"{MODEL_VERSION}_{latest:%Y_%m}"
    if not wh.read("fact_forecast").where(F.col("model_version") == version).isEmpty():
        return 0
    run = kept(forecasting.forecast_from_history(prices, estimator, version))
    try:
        _checked("fact_forecast", wh.read("dim_metro"))(run)
        added = run.count()
        wh.add_rows("fact_forecast", run)
    finally:
        run.unpersist()
    return added
