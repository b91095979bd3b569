"""Jobs over the tables of a data folder, one for each operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import (exact_dedup, filter_audit, infilling, language, near_dedup, piece_codec, quality, secret_scan,
                        sequences, sharding, token_files, top_scores, warc)
from hearth.llm.token_ids import default_tokenizer
from hearth.sources.tables import read_table

SHARDS = 40
SEQUENCE_TOKENS = 2048


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures of every document, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    return quality.judged(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes."""
    body = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("text_hash"))
    placed = sharding.balanced_shards(docs, "size", ["text_hash"], ["doc_id"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    pieces = sequences.token_pieces(docs, tokenizer or default_tokenizer(), SEQUENCE_TOKENS, end_id=0)
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return sequences.packed(slim, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's token ids, written to packed files and read back."""
    docs = read_table(spark, data_dir, "documents")
    files = token_files.write_token_files(docs, tokenizer or default_tokenizer(), end_id=2)
    return token_files.read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document: counts and places, and a digest of the base rules' places."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs).drop("text")
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of those with equal text."""
    return exact_dedup.equal_texts(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen a quarter of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language.fit(docs.where("not held_out").select("text", "lang", "doc_id"), F.col("doc_id"))
    return language.predict(docs.select("doc_id", "held_out", "text"), model)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as a web-archive record, written and read back."""
    captures = warc.with_revisits(read_table(spark, data_dir, "pages"))
    records = warc.read_archives(warc.write_archives(captures)).where("gap IS NULL")

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"(-?\d+)>$", 1).try_cast("long")

    # A stored payload speaks for itself; a revisit has none and is known by its headers.
    stored_here = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(stored_here, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored_here, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1))
        .alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near-duplicates."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every document encoded into SentencePiece ids and decoded again."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_codec.encoded(docs, model).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
        (F.crc32(F.col("decoded").cast("binary")) == F.col("text_crc32")).alias("round_trip"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors of highest inner product with each fiftieth one, components in 256ths."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("values"))
    return top_scores.top_scores(vectors, vectors.where("vec_id % 50 = 0"), 5)


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and digests of the output and what it restores to."""
    found = infilling.rearranged(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order of applying them."""
    return filter_audit.audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
