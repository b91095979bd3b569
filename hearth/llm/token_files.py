"""Corpus files of token ids, and their reader.

A file is a run of frames. A frame holds some documents' ids as Simple-8b
words: a header of five 64-bit numbers (mark, documents, ids, words,
blocks), the doc_ids, the documents' lengths, the place of each block's
first word, and the words. Everything is little-endian, so a reader maps
the parts straight to arrays and can decode any block alone.

Files are written from range-partitioned, sorted documents. The table of
files that ``write_token_files`` returns gives their order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm import word_packing
from hearth.llm.shared import SharedFile, giving_back, new_folder, open_file, stored, with_package
from hearth.llm.token_ids import encoder, read_spec

MARK = 0x31_53_44_49_4E_45_4B_54  # "TKENIDS1", read as a little-endian number
#: A frame ends with the document that reaches so many ids.
FRAME_IDS = 1 << 20
#: In place of a doc_id that is NULL.
NO_DOC = -(1 << 63)


def _frame(doc_ids: list[int], texts: list[bytes]) -> bytes:
    ids = np.frombuffer(b"".join(texts), "<u4")
    words, blocks = word_packing.encode(ids)
    lengths = np.array([len(t) // 4 for t in texts], "<u8")
    header = np.array([MARK, len(texts), len(ids), len(words), len(blocks)], "<u8")
    return b"".join(part.tobytes() for part in (
        header, np.array(doc_ids, "<i8"), lengths, blocks.astype("<u8"), words.astype("<u8")))


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, names_as_text: bool = False) -> DataFrame:
    """Writes the ids of every text and an end id; returns the table of files:
    ``folder, name, part, ids, start``, start being the ids in earlier files.

    Documents are in ascending order of doc_id, NULL first, equal ones by
    text. A NULL or empty text is its end id alone. With ``names_as_text`` no
    text makes a special token by naming it.
    """
    spark = with_package(docs.sparkSession)
    folder, spec, end = new_folder(spark, "token-files"), read_spec(tokenizer), end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(spec, names_as_text) as words:
            yield from written(batches, words.encode)

    def written(batches: Iterator[pa.RecordBatch], encode: Callable[[str | None], bytes]) -> Iterator[pa.RecordBatch]:
        out, total = None, 0
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(NO_DOC if doc is None else doc)
                texts.append(encode(text.as_py()) + end)
                size += len(texts[-1]) // 4
                if size >= FRAME_IDS:
                    out = out or SharedFile(folder, ".ids")
                    out.write(_frame(doc_ids, texts))
                    total, doc_ids, texts, size = total + size, [], [], 0
        if texts:
            out = out or SharedFile(folder, ".ids")
            out.write(_frame(doc_ids, texts))
            total += size
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict(
                {"folder": [folder], "name": [out.name], "part": [TaskContext.get().partitionId()], "ids": [total]})

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    files = stored(ordered.mapInArrow(giving_back(write), "folder string, name string, part long, ids long"), "token-file-list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the listed files.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit numbers.
    """
    with_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                with open_file(row["folder"], row["name"]) as f:
                    while head := f.read(40):
                        mark, docs, ids, words, blocks = np.frombuffer(head, "<u8").tolist()
                        if mark != MARK:
                            raise ValueError(f"{row['name']}: no frame where one should begin")
                        doc_ids = np.frombuffer(f.read(8 * docs), "<i8")
                        lengths = np.frombuffer(f.read(8 * docs), "<i8")
                        f.read(8 * blocks)
                        values = word_packing.decode(np.frombuffer(f.read(8 * words), "<u8")).astype("<u4")
                        ends = np.cumsum(lengths)
                        offsets = np.concatenate([[0], 4 * ends]).astype(np.int32)
                        yield pa.RecordBatch.from_arrays([
                            pa.array(doc_ids, mask=doc_ids == NO_DOC), pa.array(start + ends - lengths),
                            pa.array(lengths),
                            pa.Array.from_buffers(pa.binary(), docs, [None, pa.py_buffer(offsets), pa.py_buffer(values)]),
                        ], names=["doc_id", "start", "n_tokens", "ids"])
                        start += ids

    # A task for each file: the list is short, but what it names is large.
    spread = files.repartitionByRange(max(1, files.count()), "name")
    return spread.mapInArrow(giving_back(read), "doc_id long, start long, n_tokens long, ids binary")
