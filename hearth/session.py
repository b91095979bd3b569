"""Spark session helpers."""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "hearth") -> SparkSession:
    """A session tuned for the housing jobs.

    AQE re-plans joins and coalesces shuffle partitions at run time, so a
    small shuffle_partitions is only a ceiling for tiny local runs; on a
    cluster pass a value sized to the data (about 128 MB per partition).
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names.

    Reads ``spark.checkpoint.dir`` from the session. Only when it is unset
    (local runs and tests) does it create a private folder and register it,
    so a cluster setting is never overridden. On a cluster it must be set:
    executors don't see the folders of the machine that starts the job.
    """
    current = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not current:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="hearth-ckpt-")
        spark.conf.set(CHECKPOINT_DIR_KEY, current)
    if current.rstrip("/") not in (spark.sparkContext.getCheckpointDir() or ""):  # each setting makes a new folder there
        spark.sparkContext.setCheckpointDir(current)
    return current


def kept(rows: DataFrame) -> DataFrame:
    """Keeps the rows of a stored table for several readers, in one part for each core.

    Spark leaves kept rows in all partitions of their last shuffle, however few
    rows there are, and every reader then starts a task for each partition. They
    are dealt out anew, as one task that sorted many partitions in turn would
    hold the memory of all.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in Python workers.

    Only jobs that run Python on executors (grouped pandas state) need
    it. The package is zipped once per session and added with
    ``addPyFile``, the way ``--py-files`` ships code on a cluster.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="hearth-pkg-"), "hearth.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
