"""Classes of near-duplicate texts, by banded weighted minwise signatures.

Texts of one shingle set are one from the start. Signatures are cut into
bands, and texts that agree in a band meet in its bucket. A bucket is not
written out as all its pairs: each member is first compared with the bucket's
leader and with its neighbour in a random order that differs from band to
band, which connects most of what is similar. Where a bucket then still
holds several classes, its members are joined on their rarest shingles, so
that no similar pair of a bucket is left out (``set_join`` says what that
costs in large groups). Comparisons count common
shingles exactly. Classes are the connected texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.set_join import meeting_pairs
from hearth.llm.shared import giving_back, stored, stored_alone, with_package
from hearth.llm.shingles import mixed, shingle_sets, signatures

SIMILARITY = 0.8
#: A pair of this similarity shares a band with probability 1 - (1 - 0.8 ** 5) ** 20 = 0.9996.
BANDS, ROWS = 20, 5
#: Members of a bucket that are ordered together, about.
MEMBERS_TOGETHER = 1000


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, same, bands, shingles``: the shingle set of each text, a digest of it, and its band keys.

    A text without a word has NULL in all three.
    """
    with_package(docs.sparkSession)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for whole in batches:
            for i in range(0, whole.num_rows, 1000):
                batch = whole.slice(i, 1000)
                elements, at = shingle_sets(pc.fill_null(batch.column(1), "").cast(pa.string()))
                values = mixed(signatures(elements, at, BANDS * ROWS) + seeds).reshape(-1, BANDS, ROWS)
                bands = mixed(values.sum(axis=2, dtype=np.uint64)).view(np.int64)
                some = np.diff(at) > 0
                sets = [elements[a:b].tobytes() if b > a else None for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0),
                    pa.array([list(b) if s else None for b, s in zip(bands.tolist(), some)], pa.list_(pa.int64())),
                    pa.array(sets, pa.binary())], names=["doc_id", "bands", "shingles"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        giving_back(sketch), "doc_id long, bands array<long>, shingles binary")
    return found.withColumn("same", F.unhex(F.sha2("shingles", 256)))


def candidate_pairs(sets: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` to compare first, of ``id, bands``; at most two for each text and band."""
    members = sets.select("id", F.explode("bands").alias("bucket")).withColumn("turn", F.xxhash64("id", "bucket"))
    buckets = members.groupBy("bucket").agg(F.min_by("id", "turn").alias("leader"), F.count(F.lit(1)).alias("n"))
    met = members.join(buckets.where("n > 1"), "bucket")
    part = F.pmod(F.col("turn"), F.ceil(F.col("n") / MEMBERS_TOGETHER))
    before = F.lag("id").over(Window.partitionBy("bucket", "part").orderBy("turn", "id"))
    others = met.withColumn("part", part).withColumn("before", before)
    pairs = others.select("id", F.explode(F.array("leader", "before")).alias("other")).where("id != other")
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs whose sets have at least this Jaccard similarity."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
                both = 0
                if min(len(x), len(y)) >= similarity * max(len(x), len(y)):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both >= similarity * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
    two = one.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    return two.select("a", "b", "x", "y").mapInArrow(giving_back(compare), "a long, b long")


def remaining_links(heads: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links ``a < b`` between the roots of texts that are similar and share a bucket.

    ``heads`` has ``id, root, bands`` and ``sets`` has ``id, shingles``. Similar
    texts without a common bucket are linked too where they meet.
    """
    members = heads.select("id", "root", F.explode("bands").alias("bucket"))
    # In a bucket of three, leader and neighbour are all there is to compare with.
    mixed = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("root").alias("least"), F.max("root").alias("most")).where(
        "n > 3 AND least < most")
    asked = members.join(mixed, "bucket", "left_semi").select("id", "root").distinct()
    open_sets = stored(asked.join(sets, "id").select("id", "root", "shingles"), "open-sets")
    pairs = stored(meeting_pairs(open_sets.withColumnRenamed("shingles", "elements"), similarity), "pairs")
    found = similar_pairs(pairs, open_sets, similarity)
    roots = open_sets.select("id", "root")
    ends = found.join(roots.select(F.col("id").alias("a"), F.col("root").alias("x")), "a").join(
        roots.select(F.col("id").alias("b"), F.col("root").alias("y")), "b")
    return ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``id, root``: the smallest id that each linked id is connected with.

    Every id first hooks on to its smallest neighbour. What links are then
    left between different hooks are few, and only these are followed on.
    """
    links = stored(links, "links")
    hooks = stored(links.union(links.select("b", "a")).groupBy(F.col("a").alias("id")).agg(
        F.least(F.min("b"), F.col("id")).alias("root")), "hooks")
    ends = links.join(hooks.select(F.col("id").alias("a"), F.col("root").alias("x")), "a").join(
        hooks.select(F.col("id").alias("b"), F.col("root").alias("y")), "b")
    tops = _followed(ends.where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
    return hooks.join(tops.select(F.col("id").alias("root"), F.col("root").alias("top")), "root", "left").select(
        "id", F.coalesce("top", "root").alias("root"))


def _followed(links: DataFrame) -> DataFrame:
    """``id, root`` as in ``connected``. Each pass takes over the smallest root
    among neighbours and then the root's own root, so that its reach doubles."""
    both = stored(links.union(links.select("b", "a")), "links")
    roots = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("root")), "roots")
    while True:
        near = both.join(roots.select(F.col("id").alias("b"), "root"), "b").groupBy(F.col("a").alias("id")).agg(
            F.min("root").alias("near"))
        better = roots.join(near, "id").select("id", "root", F.least("root", "near").alias("next"))
        jump = roots.select(F.col("id").alias("next"), F.col("root").alias("far"))
        step = stored(better.join(jump, "next").select("id", "root", F.least("next", "far").alias("next")), "roots")
        if step.where("next != root").isEmpty():
            return roots
        roots = step.select("id", F.col("next").alias("root"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id, class_size`` for every row of ``docs``.

    Texts are linked when their sets of five-word shingles have at least
    this Jaccard similarity; class_id is the smallest doc_id of a class.
    Rows that share a doc_id are classed by their own texts. A text without
    words is a class of its own. Rows with a NULL doc_id have a NULL class.
    An empty table has no rows.
    """
    return stored_alone(docs.sparkSession, lambda: _near_duplicates(docs, similarity), "near-duplicates")


def _near_duplicates(docs: DataFrame, similarity: float) -> DataFrame:
    sketched = stored(sketches(docs), "sketches")
    # Copies of one set are compared once, under a number of their own: different texts may share a doc_id.
    heads = stored(sketched.where("same IS NOT NULL AND doc_id IS NOT NULL").groupBy("same").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"),
        F.count(F.lit(1)).alias("texts")).withColumn("id", F.monotonically_increasing_id()), "heads")
    pairs = stored(candidate_pairs(heads), "pairs")
    asked = heads.join(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi")
    sets = sketched.select("same", "doc_id", "shingles").join(asked.select("same", "doc_id", "id"), ["same", "doc_id"])
    wanted = stored(sets.select("id", "shingles").dropDuplicates(["id"]), "compared-sets")
    roots = connected(similar_pairs(pairs, wanted, similarity))
    rooted = stored(heads.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")), "rooted")
    tops = connected(remaining_links(rooted, wanted, similarity)).select(
        F.col("id").alias("root"), F.col("root").alias("top"))
    found = rooted.join(tops, "root", "left").select("same", "doc_id", "texts", F.coalesce("top", "root").alias("root"))
    named = found.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.sum("texts").alias("class_size"))
    classes = found.select("same", "root").join(named, "root").select("same", "class_id", "class_size")
    worded = sketched.where("same IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "same").join(classes, "same")
    # Texts without words are classes of their own; rows without a doc_id share the NULL class.
    rest = sketched.where("same IS NULL OR doc_id IS NULL").select("doc_id")
    nameless = rest.where("doc_id IS NULL").agg(F.count(F.lit(1)).alias("n"))
    return worded.select("doc_id", "class_id", "class_size").union(rest.crossJoin(F.broadcast(nameless)).select(
        "doc_id", F.col("doc_id").alias("class_id"), F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(1)))
