"""Warehouse loads: load once, all or nothing, checks before writes."""

import datetime as dt
import os
import tempfile

import pytest
from hearth.sources.warehouse import Warehouse


def _fresh_root():
    return tempfile.mkdtemp(prefix="wh-")


def _facts(spark, rows):
    return spark.createDataFrame(rows, "metro_id long, date date, zori_value double")


def _dim(spark):
    return spark.createDataFrame([(1, "Alder, NY", None, "NY"), (2, "Birch, KY", None, "KY")],
                                 "metro_id long, zillow_region_name string, census_cbsa_code string, state string")


def test_empty_table_loads_once(spark):
    wh = Warehouse(spark, _fresh_root())
    wh.create_star_schema()
    first = _facts(spark, [(1, dt.date(2024, 1, 31), 1500.0)])
    second = _facts(spark, [(2, dt.date(2024, 2, 29), 1600.0)])
    assert wh.load_if_empty("fact_rent", lambda: first) == 1
    assert wh.load_if_empty("fact_rent", lambda: second) == 0
    assert [r.metro_id for r in wh.read("fact_rent").collect()] == [1]


def test_a_load_writes_no_more_files_than_there_are_cores(spark):
    wh = Warehouse(spark, _fresh_root())
    rows = _facts(spark, [(i, dt.date(2024, 1, 31), 1500.0) for i in range(40)]).repartition(40)
    assert wh.load_if_empty("fact_rent", lambda: rows) == 40
    assert len(wh.read("fact_rent").inputFiles()) <= spark.sparkContext.defaultParallelism


def test_uncommitted_snapshot_is_invisible(spark):
    root = _fresh_root()
    wh = Warehouse(spark, root)
    wh.create_star_schema()
    # A folder without the commit marker, as a stopped job would leave it.
    os.makedirs(os.path.join(root, "fact_rent", "v00000005"))
    _facts(spark, [(1, dt.date(2024, 1, 31), 1.0)]).write.parquet(
        os.path.join(root, "fact_rent", "v00000005", "part"))
    assert wh.row_count("fact_rent") == 0
    assert wh.load_if_empty("fact_rent", lambda: _facts(spark, [(2, dt.date(2024, 1, 31), 1.0)])) == 1


def test_conform_stamps_created_at(spark):
    wh = Warehouse(spark, _fresh_root())
    df = spark.createDataFrame([(1, dt.date(2024, 1, 31), 100.0, "v")],
                               "metro_id long, forecast_date date, predicted_zhvi double, model_version string")
    wh.write_snapshot("fact_forecast", df)
    row = wh.read("fact_forecast").first()
    assert row.created_at is not None


def test_backfill_is_idempotent(spark, small_dir):
    from hearth.plans import census
    once = census.backfill_cbsa_codes(spark, small_dir)
    twice = census.backfill_cbsa_codes(spark, small_dir, dim=once)
    assert once.exceptAll(twice).count() == 0 and once.count() == twice.count()
