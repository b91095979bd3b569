"""Fill-in-the-middle rearrangement of texts, cut at line ends.

A text is cut into prefix, middle and suffix, and the middle moves to the
end, behind markers, so that a model that only reads forward learns to fill
gaps. Cuts are found for a whole batch at once: its UTF-8 bytes are viewed as
64-bit words, arithmetic on a word marks the bytes that end a line, and the
marks of each word are counted. The n-th line end then lies in the word that
a search of the running counts gives, at the n-th mark within it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.shared import giving_back, with_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_U = np.uint64
_LINE_ENDS = _U(0x0A0A0A0A0A0A0A0A)
_LOW_BITS = _U(0x7F7F7F7F7F7F7F7F)


class LineEnds:
    """The line ends among the bytes of many texts, counted by 64-bit words."""

    def __init__(self, data: np.ndarray):
        padded = np.zeros((len(data) // 8 + 1) * 8, np.uint8)
        padded[:len(data)] = data
        other = padded.view("<u8") ^ _LINE_ENDS
        # The high bit of a byte is set where the byte is a line end, and no other bit is.
        self._marks = ~(((other & _LOW_BITS) + _LOW_BITS) | other | _LOW_BITS)
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._marks), dtype=np.int64)])

    def count(self, places: np.ndarray) -> np.ndarray:
        """How many line ends lie before each place."""
        word, byte = places >> 3, (places & 7).astype(np.uint64)
        return self._before[word] + np.bitwise_count(self._marks[word] & ((_U(1) << (_U(8) * byte)) - _U(1)))

    def select(self, n: np.ndarray) -> np.ndarray:
        """The place behind the n-th line end, counted from 1."""
        word = np.searchsorted(self._before, n) - 1
        marks, left = self._marks[word], n - self._before[word]
        for skipped in range(1, 8):
            marks = np.where(left > skipped, marks & (marks - _U(1)), marks)
        lowest = marks & (~marks + _U(1))
        return 8 * word + (np.bitwise_count(lowest - _U(1)) >> 3) + 1


def _cut(texts: pa.StringArray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Lines of each text, and its three parts; the cuts are drawn from ``first`` and ``second``."""
    at = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    body = texts.buffers()[2] or pa.py_buffer(b"")
    data = np.frombuffer(body, np.uint8)[:at[-1]]
    begin, end, ends = at[:-1], at[1:], LineEnds(data)
    before = ends.count(begin)
    lines = ends.count(end) - before
    some = end > begin
    lines[some] += data[end[some] - 1] != 10
    cuts = []
    for unit in np.sort([first % (lines + 1), second % (lines + 1)], axis=0):
        place = np.where(unit == 0, begin, end)
        inside = (unit > 0) & (unit < lines)
        place[inside] = ends.select((before + unit)[inside])
        cuts.append(place)
    edges = np.append(np.column_stack([begin, *cuts]).reshape(-1), at[-1]).astype(np.int32)
    parts = pa.StringArray.from_buffers(3 * len(texts), pa.py_buffer(edges), body)
    return lines, [parts.take(pa.array(np.arange(i, 3 * len(texts), 3))) for i in range(3)]


def rearranged(docs: DataFrame, seed: int = 7, rearranged_percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """``doc_id, n, form, output, prefix_chars, middle_chars``: a row for each document.

    ``n`` counts the text's lines. ``form`` is ``psm`` (prefix, suffix, middle)
    or ``spm`` (suffix first), each part behind its marker, or ``plain``: the
    text as it is, for the rest of ``rearranged_percent``, for an empty text, and
    for one that holds a marker. Cuts and form depend on seed and doc_id alone. A
    NULL text is an empty one, a NULL doc_id counts as empty in the draw, and
    other columns are left out. An empty table has no rows.
    """
    with_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column(1).cast(pa.string())
            first, second, third, fourth = (batch.column(i).to_numpy() for i in range(2, 6))
            lines, (prefix, middle, suffix) = _cut(texts, first, second)
            plain = pc.or_(pc.equal(texts, ""), pa.array(third % 100 >= rearranged_percent))
            for marker in (PREFIX, SUFFIX, MIDDLE):
                plain = pc.or_(plain, pc.match_substring(texts, marker))
            suffix_first = pa.array(fourth % 100 < suffix_first_percent)
            moved = pc.binary_join_element_wise(
                pc.if_else(suffix_first, SUFFIX, PREFIX), pc.if_else(suffix_first, suffix, prefix),
                pc.if_else(suffix_first, PREFIX, SUFFIX), pc.if_else(suffix_first, prefix, suffix), MIDDLE, middle, "")
            none = pa.scalar(None, pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(lines), pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
                pc.if_else(plain, texts, moved),
                pc.if_else(plain, none, pc.utf8_length(prefix).cast(pa.int64())),
                pc.if_else(plain, none, pc.utf8_length(middle).cast(pa.int64()))],
                names=["doc_id", "n", "form", "output", "prefix_chars", "middle_chars"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), *draws).mapInArrow(
        giving_back(rearrange), "doc_id long, n long, form string, output string, prefix_chars long, middle_chars long")


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearranged`` made an output of."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(F.get(part, 1), F.get(part, 3), F.get(part, 2)))
            .when(form == "spm", F.concat(F.get(part, 2), F.get(part, 3), F.get(part, 1))).otherwise(output))
