"""Locating input tables inside a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """``<data_dir>/<name>.parquet``: one parquet file or folder per table."""
    return os.path.join(data_dir, f"{name}.parquet")


def found_table(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Path and format of a table that a data folder holds as Parquet or as it
    was downloaded: ``<name>.csv`` or ``<name>.json``, a file or folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(data_dir).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for fmt in ("csv", "json"):
        if fs.exists(path(data_dir, f"{name}.{fmt}")):
            return os.path.join(data_dir, f"{name}.{fmt}"), fmt
    return table_path(data_dir, name), "parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table with the schema recorded in its parquet footer."""
    return spark.read.parquet(table_path(data_dir, name))
