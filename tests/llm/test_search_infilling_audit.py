"""Exact top-k search, fill-in-the-middle and the filter audit against brute force."""

import hashlib
import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.llm import filter_audit, infilling, jobs, top_scores

VECTORS = "vec_id long, values array<double>, score string"


def best(rows, k):
    """Every query's k best rows, from all scores."""
    usable = [(i, v) for i, v, _ in rows if i is not None and v is not None and all(
        x is not None and np.isfinite(x) for x in v)]
    out = []
    for q, a in usable:
        scores = sorted((-int(sum(x * y for x, y in zip(a, b))), i) for i, b in usable if i != q)
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def found(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("together", [(256, 4096), (3, 7)])
def test_top_scores_equal_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(top_scores, "QUERIES_TOGETHER", together[0])
    monkeypatch.setattr(top_scores, "ROWS_TOGETHER", together[1])
    random = np.random.default_rng(5)
    rows = [(i, random.integers(-9, 9, 6).astype(float).tolist(), "own") for i in range(150)]
    rows += [(1000 + i, rows[i % 2][1], None) for i in range(60)]  # many equal vectors, so many equal scores
    rows += [(2000, None, None), (2001, [1.0, None], None), (2002, [float("nan")], None), (2003, [float("inf")], None),
             (None, [1.0] * 6, None), (2004, [], None), (2005, [7.0], None), (2006, [2.0 ** 27] * 6, None)]
    df = spark.createDataFrame(rows, VECTORS).repartition(3)
    assert found(top_scores.top_scores(df, df, 5)) == best(rows, 5)
    few = spark.createDataFrame(rows[:3], VECTORS)
    assert found(top_scores.top_scores(few, few, 5)) == best(rows[:3], 5)
    none = df.where("false")
    assert top_scores.top_scores(none, none, 5).count() == 0 == top_scores.top_scores(df, none, 5).count()


def test_similar_vectors_of_a_folder(spark, odd_dir):
    rows = [(r.vec_id, None if r.embedding is None else [None if x is None or not np.isfinite(x) else float(np.floor(256 * x))
                                                         for x in r.embedding], None)
            for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()]
    expected = [r for r in best(rows, 5) if r[0] % 50 == 0]
    assert expected and found(jobs.similar_vectors(spark, odd_dir)) == expected


def test_line_ends_are_counted_and_selected():
    random = np.random.default_rng(1)
    data = random.choice(np.array([10, 11, 138, 0, 65], np.uint8), 1003)
    ends, places = infilling.LineEnds(data), np.flatnonzero(data == 10)
    at = np.arange(len(data) + 1)
    assert (ends.count(at) == np.searchsorted(places, at)).all()
    assert (ends.select(np.arange(1, len(places) + 1)) == places + 1).all()


def rearranged_text(doc_id, text):
    """The rule stated over code points, text by text."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", text, None, None
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(lines), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_infilling_equals_the_rule_and_is_undone(spark):
    texts = [None, "", "\n", "\n\n\n", "a", "é\n漢字\n\nß", "a <P> b\n", "<S", "x\r\ny\n", "line\n" * 5000, "S><P\nM>"] * 7
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "one\ntwo\n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    done = infilling.rearranged(docs)
    for r in done.withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect():
        text = (texts[r.doc_id] or "") if r.doc_id is not None else "one\ntwo\n"
        assert tuple(r)[1:6] == rearranged_text(r.doc_id, text) and r.back == text
    assert done.count() == len(rows) and infilling.rearranged(docs.where("false")).count() == 0
    assert {r.form for r in infilling.rearranged(docs, rearranged_percent=0).collect()} == {"plain"}


def test_infilling_of_a_folder(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = jobs.document_infilling(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, form, output, prefix, middle = rearranged_text(r.doc_id, texts[r.doc_id])
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (output, texts[r.doc_id])]
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, *digests)


def audited(docs, labels):
    """Every document sent through every order, one filter at a time."""
    first, sets, parts = {}, {}, defaultdict(list)
    for doc_id, text, _ in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for i, (doc_id, text, source) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        rules = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": doc_id > first[text]}
        sets[i] = {f for f, bad in rules.items() if bad}
        parts[source or ""].append((i, doc_id))
    out = {}
    for part, members in parts.items():
        removed_by = defaultdict(int)
        for order in map("".join, permutations("ABCDE")):
            left = list(members)
            for step, f in enumerate(order, 1):
                gone = [m for m in left if f in sets[m[0]]]
                left = [m for m in left if f not in sets[m[0]]]
                failing = [m for m in members if f in sets[m[0]]]
                removed_by[f] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(sets[i] == {f} for i, _ in members),
                    sum(labels.get(d, (0, 0))[0] == 1 for _, d in gone), sum(labels.get(d, (0, 0))[1] == 1 for _, d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return {key: tuple(row) for key, row in out.items()}


def test_filter_audit_equals_every_order_tried(spark, odd_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text", "source").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{odd_dir}/labels.parquet").collect()}
    rows = jobs.document_filter_audit(spark, odd_dir).collect()
    got = {tuple(r[:3]): tuple(r[3:]) for r in rows}
    assert len(rows) == len(got) and got == audited(docs, labels)


def test_filter_audit_of_odd_rows(spark, monkeypatch):
    docs = [(i, t, s) for i, (t, s) in enumerate([
        (None, None), ("", ""), ("A" * 30, "x"), ("one two " * 40, "x"), ("one two " * 40, "y"), ("é$", "y"), ("x y", None)] * 3)]
    labels = {0: (1, 1), 3: (None, 1), 10: (1, None)}
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 AS fails", "2 AS step")
    marks = spark.createDataFrame([(d, *v) for d, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    expected = audited(docs, labels)
    for cells in (16, 1 << 30):  # with few cells most texts may repeat, which changes nothing
        monkeypatch.setattr(filter_audit, "MOST_CELLS", cells)
        assert {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit(frame.repartition(3), marks).collect()} == expected
    assert filter_audit.audit(frame.where("false"), marks).count() == 0
    nameless = spark.createDataFrame([(None, "same", "x"), (None, "same", "x"), (4, "other", "x"), (None, "other", "x")],
                                     "doc_id long, text string, source string")
    assert sorted(r.fails for r in filter_audit.failures(nameless).collect()) == ["A", "A", "A", "AE"]
