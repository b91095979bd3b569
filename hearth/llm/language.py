"""Language of texts: known words first, then ever shorter character runs.

A word that the model knows scores by its frequency in each language. For
any other word the model looks at its runs of characters, the longest
length first, and takes the first length of which it knows a run. The
scores of all words of a text add up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.shared import stored, with_package

#: Labelled rows that a model is fitted on, about.
SAMPLE_ROWS = 4_000
#: Of these, and if need be on top of them, rows of each language, about; all rows of a language that has fewer.
LANGUAGE_ROWS = 200
#: Words, and runs of each length, that a model keeps for each language.
KNOWN = 20_000
LONGEST_RUN = 4
UNKNOWN = "und"
#: Scores of unseen words that a worker remembers.
REMEMBERED_WORDS = 1_000_000
_TOGETHER = 100_000

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by language, a row of ``scores`` for each known item.

    ``rows[0]`` finds the row of a word, ``rows[n]`` that of a run of n
    characters. Row 0 is all zeros, for words of which nothing is known.
    """

    languages: tuple[str, ...]
    rows: dict[int, dict[str, int]]
    scores: np.ndarray

    def evidence(self, word: str) -> list[int]:
        """The rows whose mean is the word's score."""
        known = self.rows[0].get(word)
        if known is not None:
            return [known]
        marked = f" {word} "
        for length in range(LONGEST_RUN, 0, -1):
            row = self.rows[length].get
            found = [r for i in range(len(marked) - length + 1) if (r := row(marked[i:i + length]))]
            if found:
                return found
        return [0]


def _runs(words: DataFrame, length: int) -> DataFrame:
    """The runs of ``length`` characters in words marked by a space at both ends."""
    marked = F.concat(F.lit(" "), "item", F.lit(" "))
    starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - (length - 1), F.lit(1)))
    runs = F.transform(starts, lambda i: F.substring(marked, i, F.lit(length)))
    return words.select(F.lit(length).alias("length"), "lang", F.explode(runs).alias("item"), "count")


def fit(labelled: DataFrame, unique: Column, sample_rows: int = SAMPLE_ROWS, known: int = KNOWN) -> LanguageModel:
    """Fits a model on columns ``text, lang``; rows with a NULL in either don't count.

    About ``sample_rows`` rows are read, chosen by the hash of ``unique``.
    Languages that would have fewer than LANGUAGE_ROWS among them get that
    many, so that a rare language is known as well. The model keeps the ``known`` most frequent words and runs
    of a language, so its size is bounded whatever the table.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = stored(rows.groupBy("lang").agg(F.count(F.lit(1)).alias("_rows")), "language-rows")
    share = sample_rows / max(1, sizes.agg(F.sum("_rows")).first()[0] or 0)
    wanted = F.greatest(F.lit(share), F.when(F.col("_rows") > LANGUAGE_ROWS, LANGUAGE_ROWS / F.col("_rows")).otherwise(1.0))
    chosen = rows.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64(unique, F.lit("sample")), F.lit(1 << 20)) < wanted * (1 << 20))
    words = stored(chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))
                                 .alias("item")).groupBy("lang", "item").count(), "language-words")
    counts = words.select(F.lit(0).alias("length"), "lang", "item", "count")
    for length in range(1, LONGEST_RUN + 1):
        counts = counts.union(_runs(words, length))
    counts = counts.groupBy("length", "lang", "item").agg(F.sum("count").alias("n"))
    counts = stored(counts, "language-counts")
    totals = {(r.length, r.lang): r.n for r in counts.groupBy("length", "lang").agg(F.sum("n").alias("n")).collect()}
    frequent = Window.partitionBy("length", "lang").orderBy(F.desc("n"), "item")
    best = counts.withColumn("_rank", F.row_number().over(frequent)).where(F.col("_rank") <= known).collect()
    languages = tuple(sorted({lang for _, lang in totals}))
    rows: dict[int, dict[str, int]] = {n: {} for n in range(LONGEST_RUN + 1)}
    places = [(rows[r.length].setdefault(r.item, 1 + sum(map(len, rows.values()))), languages.index(r.lang),
               r.n / totals[r.length, r.lang]) for r in best]
    # What a language doesn't have is as rare there as half of one occurrence.
    least = {n: 0.5 / max([1, *(t for (m, _), t in totals.items() if m == n)]) for n in rows}
    scores = np.zeros((1 + sum(map(len, rows.values())), len(languages)))
    for n, items in rows.items():
        scores[list(items.values())] = least[n]
    if places:
        row, column, share = map(np.array, zip(*places))
        scores[row.astype(int), column.astype(int)] += share
    scores[1:] = np.log(scores[1:])
    return LanguageModel(languages, rows, scores)


class _WordScores(dict):
    """Word -> row of ``scores``, filled as words are met."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self._model = model
        self._scores = np.zeros((REMEMBERED_WORDS, len(model.languages)))

    def _learn(self, words: list[str]) -> None:
        evidence = [self._model.evidence(w) for w in words]
        sizes = np.array([len(rows) for rows in evidence])
        sums = np.add.reduceat(self._model.scores[[r for rows in evidence for r in rows]], np.cumsum(sizes) - sizes)
        self._scores[len(self):len(self) + len(words)] = sums / sizes[:, None]
        self.update(zip(words, range(len(self), len(self) + len(words))))

    def total(self, words: list[str]) -> np.ndarray:
        total = np.zeros(self._scores.shape[1])
        for i in range(0, len(words), _TOGETHER):
            part = words[i:i + _TOGETHER]
            if len(self) + len(part) > REMEMBERED_WORDS:
                self.clear()
            if new := [w for w in set(part) if w not in self]:
                self._learn(new)
            total += self._scores[list(map(self.__getitem__, part))].sum(axis=0)
        return total


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the language's share of the likelihood.

    A text without a letter, or NULL, is ``und`` with score 0, as is every
    text if the model was fitted on nothing. Ties go to the first language
    in alphabetical order. ``text`` itself is not in the result.
    """
    spark = with_package(docs.sparkSession)
    sent = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        words = _WordScores(model)
        for batch in batches:
            at = batch.schema.get_field_index(text)
            names, shares = [], []
            for value in batch.column(at):
                found = _WORD.findall((value.as_py() or "").lower())
                if not model.languages or not any(c.isalpha() for w in found for c in w):
                    names.append(UNKNOWN)
                    shares.append(0.0)
                    continue
                total = words.total(found)
                best = int(np.argmax(total))
                names.append(model.languages[best])
                shares.append(float(1 / np.exp(total - total[best]).sum()))
            rest = [k for k in range(batch.num_columns) if k != at]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in rest), pa.array(names, pa.string()), pa.array(shares, pa.float64())],
                names=[*(batch.schema.names[k] for k in rest), "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text)
    return docs.mapInArrow(score, f"{kept}, lang_pred string, score double")
