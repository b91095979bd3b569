"""A parquet star-schema warehouse with load-once, all-or-nothing tables.

Each table is a folder of snapshots ``<root>/<table>/v<8 digits>``. A
snapshot is written by an ordinary Spark job, whose output committer
publishes the files and then a ``_SUCCESS`` marker; only snapshots with
the marker are visible, so a job stopped half way leaves nothing a reader
can see. The current table is the newest visible snapshot. Replacing a
table (the CBSA backfill) writes a complete new snapshot first; readers
switch to it when its marker appears. Rows can be added to a snapshot as
parts of their own, ``v<8 digits>-<5 digits>``, each as all-or-nothing. A single writer is assumed, as with
the count-then-insert loads the guard models.

Files are listed through the Hadoop FileSystem of the session, so the
root can be any shared file system the cluster mounts.
"""

from __future__ import annotations

import logging
import uuid
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth import __version__
from hearth.session import checkpoint_dir, kept

log = logging.getLogger("hearth")

#: Session setting that names the folder of all warehouses.
WAREHOUSE_KEY = "spark.hearth.warehouse"

# The six stored tables, with the column types of the star schema.
STAR_SCHEMA: dict[str, T.StructType] = {
    "dim_metro": T.StructType([
        T.StructField("metro_id", T.LongType(), False),
        T.StructField("zillow_region_name", T.StringType(), False),
        T.StructField("census_cbsa_code", T.StringType(), True),
        T.StructField("state", T.StringType(), True)]),
    "fact_home_values": T.StructType([
        T.StructField("metro_id", T.LongType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("home_type", T.StringType(), False),
        T.StructField("zhvi_value", T.DoubleType(), True)]),
    "fact_rent": T.StructType([
        T.StructField("metro_id", T.LongType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("zori_value", T.DoubleType(), True)]),
    "fact_population": T.StructType([
        T.StructField("metro_id", T.LongType(), False),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("population", T.LongType(), True),
        T.StructField("net_migration", T.IntegerType(), True)]),
    "fact_macro": T.StructType([
        T.StructField("date", T.DateType(), False),
        T.StructField("mortgage_rate_30y", T.DoubleType(), True),
        T.StructField("case_shiller_index", T.DoubleType(), True)]),
    "fact_forecast": T.StructType([
        T.StructField("metro_id", T.LongType(), False),
        T.StructField("forecast_date", T.DateType(), False),
        T.StructField("predicted_zhvi", T.DoubleType(), True),
        T.StructField("model_version", T.StringType(), False),
        T.StructField("created_at", T.TimestampNTZType(), True)]),
}

# Primary keys of the stored tables.
TABLE_KEYS = {
    "dim_metro": ["metro_id"],
    "fact_home_values": ["metro_id", "date", "home_type"],
    "fact_rent": ["metro_id", "date"],
    "fact_population": ["metro_id", "year"],
    "fact_macro": ["date"],
    "fact_forecast": ["metro_id", "forecast_date", "model_version"],
}


# What each table holds, and what its columns mean; kept with the stored tables.
TABLE_COMMENTS: dict[str, tuple[str, dict[str, str]]] = {
    "dim_metro": ("One row for each metro area; every fact refers to it.", {
        "metro_id": "Number of the metro, by size when it was first loaded",
        "zillow_region_name": "Name in the home-value and rent releases, as 'City, ST'",
        "census_cbsa_code": "Code of the matching census area, NULL until one is found",
        "state": "Two-letter state"}),
    "fact_home_values": ("Typical home value of each metro, month and home type.", {
        "metro_id": "Metro", "date": "Month, by its last day",
        "home_type": "Segment of homes, such as all_homes", "zhvi_value": "Typical value in USD"}),
    "fact_rent": ("Typical rent of each metro and month.", {
        "metro_id": "Metro", "date": "Month, by its last day", "zori_value": "Typical monthly rent in USD"}),
    "fact_population": ("Population estimates of each metro and year.", {
        "metro_id": "Metro", "year": "Year of the estimate, for July 1", "population": "Residents",
        "net_migration": "People who moved in less those who moved out"}),
    "fact_macro": ("National indicators of each month.", {
        "date": "Month, by its last day", "mortgage_rate_30y": "Mean 30-year mortgage rate in percent",
        "case_shiller_index": "National home-price index"}),
    "fact_forecast": ("Forecast home values of each metro, month and model version.", {
        "metro_id": "Metro", "forecast_date": "Month that is forecast, by its last day",
        "predicted_zhvi": "Forecast typical value in USD", "model_version": "Model or run that made the forecast",
        "created_at": "When the forecast was loaded"}),
}


COMMENTS_SCHEMA = "table_name string, column_name string, comment string"


def _settled(spark: SparkSession, folder: str) -> str:
    """A short name for what a data folder holds now: its files' names, sizes and times."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(path))
    return f"{zlib.crc32(repr((folder, files)).encode()):08x}"


def place(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder where a job keeps what it stores, so that its next call finds it.

    It lies in the folder that the session setting ``spark.hearth.warehouse``
    names. Where that is unset, it lies in the checkpoint folder, and there a data
    folder whose files change gets another place, as does a new version of this
    library: neither takes over what was derived before.
    """
    root = spark.conf.get(WAREHOUSE_KEY, None)
    if root:
        return f"{root.rstrip('/')}/{name}"
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{__version__}-{_settled(spark, data_dir)}"


def conform(df: DataFrame, table: str) -> DataFrame:
    """Columns by name in schema order, cast to the stored types; columns
    the input lacks are NULL (``created_at`` defaults to the load time)."""
    cols = []
    for field in STAR_SCHEMA[table].fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name == "created_at":
            cols.append(F.localtimestamp().alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


class Warehouse:
    """The star schema under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _snapshots(self, table: str) -> list[str]:
        pattern = self._Path(f"{self.root}/{table}/v*/_SUCCESS")
        found = self._fs.globStatus(pattern) or []
        return sorted(str(s.getPath().getParent().getName()) for s in found)

    def exists(self, table: str) -> bool:
        return bool(self._snapshots(table))

    def read(self, table: str) -> DataFrame:
        snaps = self._snapshots(table)
        if not snaps:
            raise FileNotFoundError(f"{table} has no committed snapshot under {self.root}")
        current = [s for s in snaps if s[:9] == snaps[-1][:9]]
        return self.spark.read.schema(STAR_SCHEMA[table]).parquet(*[f"{self.root}/{table}/{s}" for s in current])

    def row_count(self, table: str) -> int:
        return self.read(table).count() if self.exists(table) else 0

    def write_snapshot(self, table: str, df: DataFrame) -> str:
        """Writes a complete new snapshot; it becomes current on commit."""
        snaps = self._snapshots(table)
        n = int(snaps[-1][1:9]) + 1 if snaps else 0
        # A stopped earlier attempt may have left an uncommitted folder.
        while self._fs.exists(self._Path(f"{self.root}/{table}/v{n:08d}")):
            n += 1
        path = f"{self.root}/{table}/v{n:08d}"
        conform(df, table).write.mode("errorifexists").parquet(path)
        return path

    def add_rows(self, table: str, df: DataFrame) -> None:
        """Adds rows to the current snapshot, all or nothing; what is stored stays as it is."""
        current = self._snapshots(table)[-1][:9]
        n = 1
        while self._fs.exists(self._Path(f"{self.root}/{table}/{current}-{n:05d}")):
            n += 1
        conform(df, table).write.mode("errorifexists").parquet(f"{self.root}/{table}/{current}-{n:05d}")

    def create_star_schema(self) -> None:
        """Creates every missing table as an empty committed snapshot, and stores the comments."""
        for table, schema in STAR_SCHEMA.items():
            if not self.exists(table):
                self.write_snapshot(table, self.spark.createDataFrame([], schema))
        if not self.exists("comments"):
            rows = [(table, column, text) for table, (about, columns) in TABLE_COMMENTS.items()
                    for column, text in [(None, about), *columns.items()]]
            self.spark.createDataFrame(rows, COMMENTS_SCHEMA).coalesce(1).write.parquet(
                f"{self.root}/comments/v{uuid.uuid4().hex}")

    def comments(self) -> DataFrame:
        """``table_name, column_name, comment`` of the stored tables; a table's own comment has no column_name."""
        return self.spark.read.schema(COMMENTS_SCHEMA).parquet(f"{self.root}/comments/{self._snapshots('comments')[0]}")

    def load_if_empty(self, table: str, build: Callable[[], DataFrame],
                      validate: Callable[[DataFrame], None] | None = None) -> int:
        """Loads ``build()`` only into an empty table, after validation.

        An existing row blocks the whole load, and the input is then not
        even computed; the existing row count is reported instead. Returns
        the rows written (0 when skipped)."""
        existing = self.row_count(table)
        if existing:
            log.warning("%s already has %d rows", table, existing)
            return 0
        # Computed once, for all checks and the write.
        df = build()
        df = df if df.is_cached else kept(df)
        try:
            if validate is not None:
                validate(df)
            self.write_snapshot(table, df)
        finally:
            df.unpersist()
        return self.row_count(table)
