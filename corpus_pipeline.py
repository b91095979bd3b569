"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, data_dir) that works on all the
documents the one before it kept. ``run`` writes every result as Parquet in
the shared folder and reads it back as the next stage's input. A document
whose text is NULL or has no words breaks the quality rules and goes in the
first stage. Columns that a corpus has besides its own stay as they are,
whatever their names, up to the last stage. No documents give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import exact_dedup, near_dedup, quality, secret_scan, sequences
from hearth.llm.jobs import SEQUENCE_TOKENS
from hearth.llm.shared import stored
from hearth.llm.token_ids import default_tokenizer
from hearth.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that break a quality rule."""
    # In one column of their own, the other columns can't be taken for measures.
    judged = quality.judged(docs.select("text", F.struct("*").alias("whole")))
    return judged.where("kept").select("whole.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return exact_dedup.without(docs, exact_dedup.equal_texts(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document of smallest doc_id of each class of near-duplicates."""
    classes = near_dedup.near_duplicates(docs)
    return exact_dedup.without(docs, classes.select(
        "doc_id", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)).alias("kept")))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks passwords, keys and tokens in the texts; every document stays."""
    others = F.struct(*[name for name in docs.columns if name != "text"]).alias("others")
    masked = secret_scan.mask_secrets(docs.select("text", others))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return masked.select(*[changed.get(name, F.col("others")[name].alias(name)) for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts the documents' token ids into pieces and gives each its place in a sequence."""
    pieces = sequences.token_pieces(docs.select("doc_id", "text"), default_tokenizer(), SEQUENCE_TOKENS, end_id=0)
    return sequences.packed(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_texts),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
