"""Reshapes between wide releases, packed series and long panels.

A wide release row already holds one region's whole monthly series in
column order. Packing the month cells into one ``array<double>`` keeps
that order for free, so per-region change, lag, gap and forecast work can
run as row-local array expressions with no sort and no shuffle. The only
shuffle a wide file needs is the removal of exact copy rows, which Spark
pre-aggregates on the map side before the exchange, so a region delivered
many times is collapsed locally first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.numbers import nan_to_null
from hearth.sources.wide import month_columns


def month_dates(wide: DataFrame) -> Column:
    """A literal array of the release's month-end dates, in column order."""
    return F.array(*[F.lit(d) for _, d in month_columns(wide)])


def distinct_regions(wide: DataFrame, keep: Sequence[str] = ("RegionID",)) -> DataFrame:
    """One row per region: the ``keep`` id columns plus ``vals``, the
    month cells in column order with NaN turned into NULL.

    Rows equal in RegionID are exact copies, so any one of them stands for
    the region, and copies collapse in each task before they are shuffled.
    """
    vals = F.array(*[nan_to_null(F.col(name)) for name, _ in month_columns(wide)])
    return wide.select(*keep, vals.alias("vals")).dropDuplicates(["RegionID"])


def with_series(regions: DataFrame, dates: Column, vals: str = "vals") -> DataFrame:
    """Replaces ``vals`` by ``series``: array<struct<date, value>>."""
    series = F.transform(
        F.col(vals), lambda v, i: F.struct(F.get(dates, i).alias("date"), v.alias("value")))
    return regions.withColumn("series", series).drop(vals)


def region_series(wide: DataFrame, keep: Sequence[str] = ("RegionID",)) -> DataFrame:
    """Distinct regions with their month series as array<struct<date, value>>."""
    return with_series(distinct_regions(wide, keep), month_dates(wide))


def unpivot_series(df: DataFrame, ids: Sequence[str], series: str = "series",
                   value_name: str = "value") -> DataFrame:
    """One row per series element, empty cells kept as NULL rows.

    ``inline`` is a generator, so the rows stay in the partitions of
    their region and keep its partitioning.
    """
    return df.select(*ids, F.inline(series)).withColumnRenamed("value", value_name)


def long_panel(wide: DataFrame, value_name: str, keep: Sequence[str] = ("RegionID",)) -> DataFrame:
    """The whole release as (keep..., date, value): one row per distinct
    region and month column, NULL for an empty or NaN cell."""
    return unpivot_series(region_series(wide, keep), keep, value_name=value_name)


def unpivot_stubs(df: DataFrame, ids: Sequence[str], stubs: Mapping[str, Mapping[int, str]],
                  types: Mapping[str, str]) -> DataFrame:
    """Stub reshape: one row per id and year.

    ``stubs`` maps an output column to {year: source column}. Years are
    the union over all stubs; a year a stub lacks gives NULL. The rows are
    generated with ``inline`` over a literal-shaped array, a narrow step.
    """
    years = sorted(set().union(*[set(cols) for cols in stubs.values()]))
    structs = []
    for year in years:
        fields = [F.lit(year).cast("int").alias("year")]
        for out, cols in stubs.items():
            src = F.col(cols[year]) if year in cols else F.lit(None)
            fields.append(src.cast(types[out]).alias(out))
        structs.append(F.struct(*fields))
    return df.select(*ids, F.inline(F.array(*structs)))
