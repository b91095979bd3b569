"""Raw downloads, and the clauses that keys, copies and names must keep."""

import datetime
import json

import pytest

from hearth.plans import releases
from hearth.session import checkpoint_dir
from hearth.sources.wide import month_columns, read_wide

WIDE = "RegionID long, SizeRank int, RegionName string, RegionType string, StateName string"


def test_wide_csv_with_plain_date_headers(spark, tmp_path):
    path = tmp_path / "release.csv"
    path.write_text("RegionID,SizeRank,RegionName,RegionType,StateName,2000-01-31,2000-02-29\n"
                    '7,1,"Añora, TX",msa,TX,100.5,\n', encoding="utf-8")
    wide = read_wide(spark, str(path), "csv")
    assert month_columns(wide) == [("m_2000_01_31", datetime.date(2000, 1, 31)),
                                   ("m_2000_02_29", datetime.date(2000, 2, 29))]
    assert [tuple(r) for r in wide.collect()] == [(7, 1, "Añora, TX", "msa", "TX", 100.5, None)]


def test_copies_that_differ_in_where_a_null_sits(spark):
    rows = [(1, 1, "A, TX", "msa", "TX", None, 7.0), (1, 1, "A, TX", "msa", "TX", 7.0, None),
            (2, 2, "B, TX", "msa", "TX", None, 7.0), (2, 2, "B, TX", "msa", "TX", None, 7.0)]
    wide = spark.createDataFrame(rows, WIDE + ", m_2000_01_31 double, m_2000_02_29 double")
    found = {r.RegionID: (r.copies, r.identical) for r in releases._copies(wide, "home_value").collect()}
    assert found == {1: (2, False), 2: (2, True)}


def test_names_match_loosely_whatever_white_space_ends_them(spark, tmp_path):
    for name, region, months in (("home_value_wide", "Abo, TX", "m_2000_01_31"), ("rent_wide", "abo, TX\t", "m_2015_01_31")):
        spark.createDataFrame([(1, 1, region, "msa", "TX", 1.0)], f"{WIDE}, {months} double").write.parquet(
            str(tmp_path / f"{name}.parquet"))
    assert [r.loose_match for r in releases.rent_name_mismatches(spark, str(tmp_path)).collect()] == [True]


def test_ratio_of_releases_never_broadcasts_a_release(spark, small_dir):
    plan = releases.price_to_rent_ratio(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_a_cluster_must_name_its_shared_folder():
    class Context:
        master = "spark://host:7077"

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(Session())
