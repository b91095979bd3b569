"""The wide census population file.

Metro, micro, division and county rows are mixed and share CBSA codes.
Codes are text (they can start with 0). Yearly measures are stub columns:
``POPESTIMATE<year>`` and ``NETMIG<year>``; only names made of the stub and
digits count as years, so ``POPESTIMATE_FLAG`` or ``RNETMIG2024`` are
ignored by the reshape.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# LSAD values of the census rows that are areas (not counties or divisions).
METRO_LSAD = "Metropolitan Statistical Area"
MICRO_LSAD = "Micropolitan Statistical Area"
COUNTY_LSAD = "County or equivalent"
CENSUS_AREA_LSADS = (METRO_LSAD, MICRO_LSAD)

_TEXT_COLUMNS = ("SUMLEV", "CBSA", "MDIV", "STCOU", "NAME", "LSAD")


def stub_years(columns: list[str], stub: str) -> dict[int, str]:
    """{year: column} for columns named exactly ``<stub><digits>``."""
    pattern = re.compile(rf"^{re.escape(stub)}(\d+)$")
    out = {}
    for name in columns:
        match = pattern.match(name)
        if match:
            out[int(match.group(1))] = name
    return out


def census_schema(header: list[str]) -> T.StructType:
    """Explicit schema: codes and names as text, population as bigint,
    migration as int, rates as double, anything else as text."""
    fields = []
    for name in header:
        if name in _TEXT_COLUMNS:
            dtype = T.StringType()
        elif re.match(r"^(POPESTIMATE|ESTIMATESBASE)\d+$", name):
            dtype = T.LongType()
        elif re.match(r"^NETMIG\d+$", name):
            dtype = T.IntegerType()
        elif re.match(r"^R[A-Z]+\d+$", name):
            dtype = T.DoubleType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def read_census(spark: SparkSession, path: str, fmt: str = "parquet",
                encoding: str = "ISO-8859-1") -> DataFrame:
    """Reads the census file with an explicit schema, codes as text.

    CSV releases are Latin-1; Spark spells that encoding ``ISO-8859-1``.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", False).option("escape", '"')
    schema = census_schema(reader.load(path).columns)
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        # A quote inside a quoted name is doubled.
        reader = reader.options(header=True, encoding=encoding, escape='"', mode="FAILFAST")
    return reader.load(path)
