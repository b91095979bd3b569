"""Jobs that keep their results: raw downloads, named places, monthly runs and price paths."""

import datetime as dt
import os

import numpy as np
import pytest

from hearth.plans import  mart, releases, segments
from hearth.sources.warehouse import STAR_SCHEMA, WAREHOUSE_KEY, Warehouse
from hearth.streaming import jobs as streaming
from hearth.streaming.sinks import BatchSink
from oracle import assert_same
from test_streaming import _run_in_two_halves


@pytest.fixture
def warehouses(spark, tmp_path):
    """A folder of warehouses that the session names for one test."""
    spark.conf.set(WAREHOUSE_KEY, str(tmp_path / "warehouses"))
    yield str(tmp_path / "warehouses")
    spark.conf.unset(WAREHOUSE_KEY)


def snapshots(root):
    return sorted(os.path.relpath(folder, root) for folder, _, files in os.walk(root) if "_SUCCESS" in files)


def test_a_changed_data_folder_has_another_place(spark, tmp_path):
    from hearth.sources.warehouse import place
    one = place(spark, str(tmp_path), "job")
    (tmp_path / "table").write_text("x")
    assert one != place(spark, str(tmp_path), "job") == place(spark, str(tmp_path), "job")


def csv_lines(header, rows):
    quoted = [",".join("" if v is None else '"' + v.replace('"', '""') + '"' if isinstance(v, str) else str(v) for v in row) for row in rows]
    return "\n".join([",".join(header), *quoted]) + "\n"


def test_mart_from_raw_downloads(spark, tmp_path):
    name, folder = 'The "Old" Town , TX', tmp_path / "downloads"
    (folder / "macro_series.json").mkdir(parents=True)
    ids = ["RegionID", "SizeRank", "RegionName", "RegionType", "StateName"]
    months = ["2020-01-31", "2020-02-29"]
    (folder / "home_value_wide.csv").write_text(csv_lines(ids + months, [
        (9, 0, "United States", "country", None, 1.0, 1.0), (7, 2, name, "msa", "TX", 100.5, None), (8, 5, "Añora, NM", "msa", "NM", 7.0, 8.0)]))
    (folder / "rent_wide.csv").write_text(csv_lines(ids + months, [(7, 1, name, "msa", "TX", 1.5, 2.5)]))
    census = ["SUMLEV", "CBSA", "MDIV", "STCOU", "NAME", "LSAD", "POPESTIMATE2020", "NETMIG2021"]
    (folder / "census_wide.csv").write_bytes(csv_lines(census, [
        ("310", "0000012", None, None, 'The "Old" Town -Other, TX-NM', "Metropolitan Statistical Area", 5000, 3),
        ("310", "0000013", None, None, "Añora, NM", "Metropolitan Statistical Area", 6000, 4)]).encode("latin-1"))
    for series, day in (("MTG30W", "2020-01-02"), ("HPIDX_SA", "2020-01-01")):
        (folder / "macro_series.json" / f"series_id={series}").mkdir()
        (folder / "macro_series.json" / f"series_id={series}" / "a.json").write_text(
            '{\n "observations": [{"date": "%s", "value": "3.5"}]\n}' % day)
    root = str(tmp_path / "warehouse")
    january, february = dt.date(2020, 1, 31), dt.date(2020, 2, 29)
    expected = [(1, january, name, "0000012", 100.5, 1.5, 5000, 3.5, 3.5), (1, february, name, "0000012", None, 2.5, 5000, None, None),
                (2, january, "Añora, NM", "0000013", 7.0, None, 6000, 3.5, 3.5), (2, february, "Añora, NM", "0000013", 8.0, None, 6000, None, None)]
    assert sorted(map(tuple, mart.build_mart(spark, str(folder), root).collect())) == expected
    before = snapshots(root)
    assert sorted(map(tuple, mart.build_mart(spark, str(folder), root).collect())) == expected and snapshots(root) == before
    comments = {(r.table_name, r.column_name): r.comment for r in Warehouse(spark, root).comments().collect()}
    assert set(comments) == {(t, c) for t, schema in STAR_SCHEMA.items() for c in [None, *schema.names]} and all(comments.values())


def test_segments_are_near_their_own_mean(spark, small_dir):
    rows = segments.market_segments(spark, small_dir).toPandas()
    profiles = segments.year_profiles(releases.home_values(spark, small_dir)).toPandas().set_index("RegionID")["profile"]
    placed = rows.dropna(subset=["segment"])
    assert rows.RegionID.is_unique and placed.RegionID.map(profiles.notna()).all()
    x = np.array(placed.RegionID.map(profiles).tolist(), float)
    means = np.array([x[placed.segment == s].mean(axis=0) for s in range(1, 9)])
    apart = np.linalg.norm(x[:, None] - means, axis=2)
    own = apart[np.arange(len(x)), placed.segment.astype(int) - 1]
    assert np.allclose(own, placed.distance) and (own > apart.min(axis=1) + 1e-9).mean() <= 0.01
    sizes = placed.groupby("segment").regions.agg(["first", "size"])
    assert (sizes["first"] == sizes["size"]).all() and sizes["size"].is_monotonic_decreasing


def test_many_small_batches_stay_in_few_files(spark, tmp_path):
    folder, schema = str(tmp_path / "sink"), spark.range(1).schema
    sink = BatchSink(spark, folder, schema)
    for i in range(125):
        if i == 57:
            sink = BatchSink(spark, folder, schema)  # as after a restart
        for _ in range(1 + (i % 40 == 0)):  # some batches are replayed
            sink.write(spark.range(i, i + 1, 1, 1), i)
    assert sorted(map(tuple, sink.read().collect())) == [(i, i) for i in range(125)]
    assert len(sink.parts()) <= 18 and len(sink.read().inputFiles()) <= 18


def test_forecast_monitor_with_late_rows_and_restart(spark, small_dir):
    def run(session, source, sink, checkpoint, max_files):
        forecasts = session.read.parquet(f"{small_dir}/forecast_history.parquet")
        streaming.run_forecast_monitor(session, source, forecasts, sink, checkpoint, max_files)

    sink = _run_in_two_halves(spark, run, spark.read.parquet(f"{small_dir}/home_value_history.parquet"))
    assert_same(streaming.read_forecast_monitor(spark, sink), small_dir, streaming.STREAM_FORECAST_MONITOR_SQL)
