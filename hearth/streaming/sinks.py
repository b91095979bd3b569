"""A Parquet sink for micro batches: each stored once, in a bounded number of files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: So many parts of like age are merged into one.
MERGED_TOGETHER = 10
#: Bytes of a merged file, about.
FILE_BYTES = 128 << 20


class BatchSink:
    """The rows of a stream's batches, with the id of their batch as ``batch``.

    A part ``batches=<first>-<last>/attempt=<any>`` holds the batches of a range
    and counts once Spark's committer has marked it. A batch replayed after a
    stop has the same id and input, so where its id is covered nothing is
    written. Ten parts that cover few batches each are merged into one that
    covers them all, ten of those again, and so on; readers take the widest
    parts, so a merge that was stopped, or whose sources are still there,
    changes nothing. Merged sources are removed if this object wrote them.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self._spark, self._folder, self._written = spark, folder.rstrip("/"), set()
        self._schema = T.StructType([*schema.fields, T.StructField("batch", T.LongType(), True)])
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self._folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def parts(self) -> list[tuple[int, int, str]]:
        """``first, last, path`` of the parts that together hold every batch once, in order."""
        found = self._fs.globStatus(self._path(f"{self._folder}/batches=*/attempt=*/_SUCCESS")) or []
        ranges = []
        for status in found:
            attempt = status.getPath().getParent()
            first, last = attempt.getParent().getName().removeprefix("batches=").split("-")
            ranges.append((int(first), -int(last), attempt.toString()))
        out: list[tuple[int, int, str]] = []
        for first, last, path in sorted(ranges):
            if not out or -last > out[-1][1]:
                out.append((first, -last, path))
        return out

    def read(self) -> DataFrame:
        paths = [path for _, _, path in self.parts()]
        if not paths:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Stores a batch unless it is stored already; for ``foreachBatch``."""
        if any(first <= batch_id <= last for first, last, _ in self.parts()):
            return
        self._store(rows.withColumn("batch", F.lit(batch_id).cast("long")), batch_id, batch_id)
        self._merge()

    def _store(self, rows: DataFrame, first: int, last: int) -> None:
        path = self._path(f"{self._folder}/batches={first}-{last}/attempt={uuid.uuid4().hex}")
        rows.select(*self._schema.names).write.parquet(path.toString())
        self._written.add(self._fs.makeQualified(path).toString())

    def _merge(self) -> None:
        width = 1
        while any(last - first + 1 >= width for first, last, _ in self.parts()):
            alike = [part for part in self.parts() if width <= part[1] - part[0] + 1 < width * MERGED_TOGETHER]
            if len(alike) >= MERGED_TOGETHER:
                self._replace(alike)
            width *= MERGED_TOGETHER

    def _replace(self, parts: list[tuple[int, int, str]]) -> None:
        paths = [path for _, _, path in parts]
        size = sum(self._fs.getContentSummary(self._path(path)).getLength() for path in paths)
        merged = self._spark.read.schema(self._schema).parquet(*paths).coalesce(1 + size // FILE_BYTES)
        self._store(merged, parts[0][0], parts[-1][1])
        for path in self._written.intersection(paths):
            self._fs.delete(self._path(path), True)
        self._written.difference_update(paths)
