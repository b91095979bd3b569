"""Groups of equal texts, by an extendible-hash index on shared files.

Each task collapses the copies among its own rows and appends one entry for
each text to a segment file; the entries' keys, 64 bits of a digest, form
the index. A directory of key prefixes doubles where a bucket is overfull,
so that buckets are of like size. Only entries whose key occurs again are
read back: the owner of a bucket takes them in key order, keeps a chain of
the different texts under each key, and compares bytes. A text that a third
of all rows repeat leaves each task once, not once for each row. Where so many
tasks hold it that one owner would be long at it, several owners compare a
part each, and what they find equal is compared again, until one is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.shared import SharedFile, giving_back, new_folder, open_file, stored, stored_alone, with_package

#: Texts are compared without these bytes: tab to carriage return, and space.
WHITE_SPACE = b"\t\n\x0b\x0c\r "
#: A task forgets the texts it has collapsed when they reach this size.
COLLAPSE_BYTES = 16 << 20
#: Bytes of text in a bucket, beyond which it is split.
BUCKET_BYTES = 32 << 20
#: Compressed bytes of text that a task reads back, about.
READ_BYTES = 8 << 20
#: Entries of one key that an owner compares, about; with every further round it takes twice as many.
COMPARED_TOGETHER = 32
#: Bits by which the directory can grow.
MOST_BITS = 12

_ENTRY = ("file string, at long, size long, key long, digest string, points long, best long, "
          "best_at int, ids array<long>")
_LAST = (1 << 63) - 1


def _entries(docs: DataFrame, folder: str) -> DataFrame:
    """A row for each different text of each task; its bytes go to a segment file."""
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, seen, held = None, {}, 0
        codec = pa.Codec("zstd", 1)

        def rows() -> pa.RecordBatch:
            found = []
            for digest, chain in seen.items():
                for body, points, ids in chain:
                    # Most code points, then the smallest doc_id, then the first row; NULL is last.
                    best = min(range(len(ids)), key=lambda i: (-points[i], _LAST if ids[i] is None else ids[i], i))
                    packed = codec.compress(body, asbytes=True)
                    found.append({
                        "file": out.name, "at": out.write(len(body).to_bytes(8, "little") + packed),
                        "size": len(packed), "key": int.from_bytes(digest[:8], "big", signed=True),
                        "digest": digest.hex(), "points": points[best], "best": ids[best], "best_at": best, "ids": ids})
            return pa.RecordBatch.from_pylist(found, schema=_ARROW_ENTRY)

        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            lengths = pc.utf8_length(texts).to_pylist()
            for doc, text, points in zip(batch.column(0).to_pylist(), texts.cast(pa.binary()), lengths):
                body = text.as_py().translate(None, WHITE_SPACE)
                chain = seen.setdefault(hashlib.sha256(body).digest(), [])
                same = next((entry for entry in chain if entry[0] == body), None)
                if same is None:
                    chain.append(same := (body, [], []))
                    held += len(body)
                same[1].append(points)
                same[2].append(doc)
            if held >= COLLAPSE_BYTES:
                out = out or SharedFile(folder, ".texts")
                yield rows()
                seen, held = {}, 0
        if seen:
            out = out or SharedFile(folder, ".texts")
            yield rows()
        if out:
            out.close()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(giving_back(collapse), _ENTRY)


_ARROW_ENTRY = pa.schema([
    ("file", pa.string()), ("at", pa.int64()), ("size", pa.int64()), ("key", pa.int64()), ("digest", pa.string()),
    ("points", pa.int64()), ("best", pa.int64()), ("best_at", pa.int32()), ("ids", pa.list_(pa.int64()))])


def directory(sizes: dict[int, int], bucket_bytes: int = BUCKET_BYTES, most_bits: int = MOST_BITS) -> list[int]:
    """Prefix of ``most_bits`` bits -> bucket, for the bytes under each prefix.

    Begins with one bucket; whichever is overfull is split by its next bit.
    A bucket that one prefix alone overfills stays, as a longer chain.
    """
    buckets: list[int] = []

    def split(first: int, count: int) -> None:
        if count > 1 and sum(sizes.get(p, 0) for p in range(first, first + count)) > bucket_bytes:
            split(first, count // 2)
            split(first + count // 2, count // 2)
        else:
            buckets.extend([first] * count)

    split(0, 1 << most_bits)
    return buckets


def _bodies(entries: DataFrame, folder: str, tasks: int) -> DataFrame:
    """Reads the texts of entries from their segments, each file in order."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, name, segment = pa.Codec("zstd"), None, None
        for batch in batches:
            bodies, held, first = [], 0, 0
            for i, row in enumerate(batch.select(["file", "at", "size"]).to_pylist()):
                if row["file"] != name:
                    if segment:
                        segment.close()
                    name, segment = row["file"], open_file(folder, row["file"])
                segment.seek(row["at"])
                length = int.from_bytes(segment.read(8), "little")
                bodies.append(codec.decompress(segment.read(row["size"]), length, asbytes=True))
                held += length
                if held >= BUCKET_BYTES or i == batch.num_rows - 1:
                    part = batch.slice(first, i + 1 - first)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(bodies, pa.binary())],
                                                     names=[*part.schema.names, "body"])
                    bodies, held, first = [], 0, i + 1
        if segment:
            segment.close()

    ordered = entries.repartition(tasks, "file").sortWithinPartitions("file", "at")
    return ordered.mapInArrow(giving_back(fetch), "file string, at long, size long, slot long, bucket int, body binary")


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries in slot order -> for each one, the first entry of its slot that has the same text."""
    slot, chain = None, {}
    for batch in batches:
        firsts = []
        places = zip(*(batch.column(name).to_pylist() for name in ("slot", "file", "at")))
        for (of, file, at), body in zip(places, batch.column("body")):
            if of != slot:
                slot, chain = of, {}
            firsts.append(chain.setdefault(body.as_py(), (file, at)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("file"), batch.column("at"), pa.array([f for f, _ in firsts], pa.string()),
             pa.array([a for _, a in firsts], pa.int64())], names=["file", "at", "first_file", "first_at"])


def _first_entries(index: DataFrame, folder: str) -> DataFrame:
    """``file, at, first_file, first_at``: one entry to stand for all of equal text.

    Entries whose key is theirs alone are left out.
    """
    left, found, together = index.select("file", "at", "size", "key"), None, COMPARED_TOGETHER
    prefix = F.shiftrightunsigned("slot", 64 - MOST_BITS)
    while True:
        again = left.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        parts = F.ceil(F.col("n") / together)
        part = F.pmod(F.xxhash64("file", "at"), parts)
        # The first part keeps the key's own place in the directory, the others get places elsewhere.
        dealt = stored(left.join(again, "key").select(
            "file", "at", "size", "key", F.when(part == 0, F.col("key")).otherwise(F.xxhash64("key", part)).alias("slot"),
            (parts > 1).alias("split")), "text-slots")
        sizes = dealt.groupBy(prefix.alias("p")).agg(  # 2 ** MOST_BITS rows at most
            F.sum("size").alias("b"), F.max("split").alias("split")).collect()
        buckets = directory({r.p: r.b for r in sizes})
        owned = dealt.withColumn("bucket", F.get(F.lit(buckets), prefix.cast("int"))).select(
            "file", "at", "size", "slot", "bucket")
        # By the size of the texts to read, not of the entries that name them.
        readers = 1 + sum(r.b for r in sizes) // READ_BYTES
        firsts = stored(_bodies(owned, folder, readers).repartition("bucket").sortWithinPartitions("bucket", "slot")
                        .mapInArrow(giving_back(_chains), "file string, at long, first_file string, first_at long"),
                        "equal-entries")
        if found is None:
            found = firsts
        else:
            further = firsts.toDF("first_file", "first_at", "file_now", "at_now")
            found = found.join(further, ["first_file", "first_at"], "left").select(
                "file", "at", F.coalesce("file_now", "first_file").alias("first_file"),
                F.coalesce("at_now", "first_at").alias("first_at"))
        if not any(r.split for r in sizes):
            return found
        standing = firsts.where("file = first_file AND at = first_at").select("file", "at")
        left = dealt.where("split").join(standing, ["file", "at"], "left_semi").select("file", "at", "size", "key")
        together *= 2


def equal_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``: a row for each row of ``docs``.

    Texts are equal when the same without WHITE_SPACE; NULL is an empty
    text. Of each group one row is kept, that with the most code points in
    its original text, then the smallest doc_id. An empty table has no rows.
    """
    spark = with_package(docs.sparkSession)
    return stored_alone(spark, lambda: _equal_texts(docs), "equal-texts")


def _equal_texts(docs: DataFrame) -> DataFrame:
    folder = new_folder(docs.sparkSession, "text-index")
    index = stored(_entries(docs, folder), "text-entries")
    entries = stored(index.join(_first_entries(index, folder), ["file", "at"], "left"), "text-groups")
    order = F.struct(F.col("points"), -F.coalesce("best", F.lit(_LAST)), F.col("file"), F.col("at"))
    shared = entries.where("first_file IS NOT NULL")
    # Stored, so that Spark can divide the entries of a large group among tasks when they are joined.
    groups = stored(shared.groupBy("first_file", "first_at").agg(
        F.max_by(F.struct("best", "file", "at"), order).alias("keep"),
        F.sum(F.size("ids")).cast("long").alias("group_size")), "text-keepers")
    alone = entries.where("first_file IS NULL").select(
        "digest", F.struct("best", "file", "at").alias("keep"), F.size("ids").cast("long").alias("group_size"),
        "best_at", F.lit(True).alias("here"), "ids")
    together = shared.join(groups, ["first_file", "first_at"]).select(
        "digest", "keep", "group_size", "best_at",
        ((F.col("keep.file") == F.col("file")) & (F.col("keep.at") == F.col("at"))).alias("here"), "ids")
    rows = alone.union(together).select("*", F.posexplode("ids").alias("i", "doc_id"))
    return rows.select("doc_id", F.col("keep.best").alias("keep_id"), "group_size",
                       (F.col("here") & (F.col("i") == F.col("best_at"))).alias("kept"),
                       F.col("digest").alias("text_sha256"))


def without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` less those that ``verdicts`` (doc_id, kept) does not keep.

    Rows that share a doc_id stay if any of them is kept; a NULL doc_id stays.
    """
    dropped = verdicts.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept")
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
