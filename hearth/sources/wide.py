"""Wide monthly releases: five id columns, then one column per month.

Each release adds month columns at the right, so the schema is built from
the header on every read: the five id columns get their fixed types and
every later column, named ``m_yyyy_MM_dd`` by its month end, is read as
double. Inference is never used; an all-empty month would otherwise come
back as text and break the reshape.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hearth.functions.dates import month_column_date

# The five leading id columns of both wide releases, in file order.
WIDE_ID_COLUMNS = ("RegionID", "SizeRank", "RegionName", "RegionType", "StateName")

_ID_TYPES = {
    "RegionID": T.LongType(),
    "SizeRank": T.IntegerType(),
    "RegionName": T.StringType(),
    "RegionType": T.StringType(),
    "StateName": T.StringType(),
}


def wide_schema(header: list[str]) -> T.StructType:
    """Explicit schema for a wide release, from its column names."""
    if tuple(header[:5]) != WIDE_ID_COLUMNS:
        raise ValueError(f"unexpected id columns {header[:5]}, want {list(WIDE_ID_COLUMNS)}")
    fields = [T.StructField(name, _ID_TYPES[name], True) for name in header[:5]]
    for name in header[5:]:
        month_column_date(name)  # fails on a column that is not a month
        fields.append(T.StructField(name, T.DoubleType(), True))
    return T.StructType(fields)


def _header(spark: SparkSession, path: str, fmt: str) -> list[str]:
    # Parquet: the footer; CSV: the first line only (no inference pass).
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", False).option("escape", '"')
    return reader.load(path).columns


def read_wide(spark: SparkSession, path: str, fmt: str = "parquet",
              encoding: str = "UTF-8") -> DataFrame:
    """Reads a wide release with an explicit schema built from its header.

    Month columns come out named ``m_yyyy_MM_dd``, also where the file, like
    a raw download, has plain dates."""
    schema = wide_schema(_header(spark, path, fmt))
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        # A quote inside a quoted name is doubled.
        reader = reader.options(header=True, encoding=encoding, escape='"', mode="FAILFAST")
    months = [f"m_{month_column_date(name):%Y_%m_%d}" for name in schema.names[5:]]
    return reader.load(path).toDF(*schema.names[:5], *months)


def month_columns(df: DataFrame) -> list[tuple[str, datetime.date]]:
    """(column, month-end date) for every month column, in file order.

    The columns must be consecutive months: series positions then stand
    for calendar months, so "12 positions earlier" is "a year earlier".
    """
    cols = [(name, month_column_date(name)) for name in df.columns[5:]]
    for (_, a), (name, b) in zip(cols, cols[1:]):
        if (b.year * 12 + b.month) - (a.year * 12 + a.month) != 1:
            raise ValueError(f"month columns are not consecutive at {name}")
    return cols
