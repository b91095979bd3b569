"""Tables and binary files in the folder that driver and executors share.

The folder is the one the cluster names in ``spark.checkpoint.dir``. Every
call gets a new place in it, so nothing that exists is ever replaced. What
only an operator's own steps need is removed when its result is stored.
"""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearth.session import checkpoint_dir, ship_package


#: The folders given out since the innermost ``stored_alone`` began.
_GIVEN_OUT: ContextVar[list[str] | None] = ContextVar("given_out", default=None)


def new_folder(spark: SparkSession, name: str) -> str:
    folder = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    if (given_out := _GIVEN_OUT.get()) is not None:
        given_out.append(folder)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written once as Parquet and read back: later steps neither
    compute them again nor depend on the executors that did."""
    path = new_folder(df.sparkSession, name)
    # Token ids take two thirds of the space that the default codec needs.
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, steps: Callable[[], DataFrame], name: str) -> DataFrame:
    """The rows that ``steps`` returns, stored; the tables and files made on the way to them are then removed.

    Only folders that ``new_folder`` has given out during this call are removed.
    """
    path, given_out = new_folder(spark, name), []
    outer = _GIVEN_OUT.set(given_out)
    try:
        rows = steps()
        rows.write.option("compression", "zstd").parquet(path)
    finally:
        _GIVEN_OUT.reset(outer)
        for folder in given_out:
            made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)
    return spark.read.schema(rows.schema).parquet(path)


def with_package(spark: SparkSession) -> SparkSession:
    """Makes this package importable in the workers that run Python."""
    ship_package(spark)
    return spark


def giving_back(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
                ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` for ``mapInArrow``, with its memory given back when a task ends.

    Workers serve one task after another, and allocators keep what a task has
    freed. Over several jobs that adds up to hundreds of megabytes a worker.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            pa.default_memory_pool().release_unused()
            if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # of the GNU C library
                trim(0)

    return run


def open_folder(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a shared folder, and the folder's path in it."""
    from pyarrow import fs

    if "://" not in folder and folder.startswith("file:"):
        folder = folder.removeprefix("file:")
    system, path = fs.FileSystem.from_uri(folder)
    return system, path.rstrip("/")


class SharedFile:
    """A file that a task writes under a name no other attempt uses.

    Readers learn the name from the row that the task returns, so what a
    lost or repeated attempt has left is never read.
    """

    def __init__(self, folder: str, suffix: str):
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self.bytes = 0
        self._out = system.open_output_stream(f"{path}/{self.name}", compression=None)

    def write(self, data: bytes) -> int:
        """Appends; returns where the data starts."""
        start = self.bytes
        self._out.write(data)
        self.bytes += len(data)
        return start

    def close(self) -> None:
        self._out.close()


def open_file(folder: str, name: str) -> pa.NativeFile:
    system, path = open_folder(folder)
    return system.open_input_file(f"{path}/{name}")


def stored_blocks(folder: str, rows: int) -> Iterator[pa.RecordBatch]:
    """A Parquet table of the shared folder as a task reads it: at most ``rows`` rows at a time."""
    from pyarrow import dataset

    system, path = open_folder(folder)
    found = dataset.dataset(path, filesystem=system, format="parquet")
    return found.to_batches(batch_size=rows, batch_readahead=1, fragment_readahead=1, use_threads=False)
