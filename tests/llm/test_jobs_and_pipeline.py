"""The jobs over a data folder, and the pipeline, against plain versions that go through all rows."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from hearth.llm import jobs, quality

WHITE = r"[\x20\x09-\x0D]"


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}


def words_of(text):
    return [w for w in re.split(f"{WHITE}+", text) if w]


def near_classes(texts):
    """Smallest id of every group linked by a Jaccard similarity of 0.8 or more, from all pairs."""
    sets, holders = {}, defaultdict(list)
    for i, text in texts.items():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sorted(sets):
        for j, both in Counter(j for s in sets[i] for j in holders[s]).items():
            if both >= 0.8 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
        for s in sets[i]:
            holders[s].append(i)
    return {i: find(i) for i in texts}


def copies(texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(WHITE, "", text)].append(i)
    return {i: (min(ids, key=lambda k: (-len(texts[k]), k)), len(ids), hashlib.sha256(body.encode()).hexdigest())
            for body, ids in groups.items() for i in ids}


def test_copies_of_a_folder(spark, odd_dir, texts):
    rows = jobs.document_copies(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in rows} == copies(texts)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)


def test_near_duplicates_of_a_folder(spark, odd_dir, texts):
    expected = near_classes(texts)
    sizes = Counter(expected.values())
    rows = jobs.document_near_duplicates(spark, odd_dir).collect()
    assert {tuple(r) for r in rows} == {(i, c, sizes[c]) for i, c in expected.items()} and len(rows) == len(texts)


def test_secrets_of_a_folder(spark, odd_dir, texts):
    rules = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, re.I | re.A),
        "access": (r"AKIA[A-Z0-9]+", 0, 20, 0), "hex": (r"[0-9a-f]+", 0, 24, 0)}
    for r in jobs.document_secrets(spark, odd_dir).collect():
        spans = sorted((m.start(), order, kind, m.end()) for order, (kind, (regex, group, least, flags)) in enumerate(rules.items())
                       for m in re.finditer(regex, texts[r.doc_id], flags) if len(m[group]) >= least)
        count = Counter(kind for _, _, kind, _ in spans)
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == (count["assign"], count["access"], count["hex"])
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert set(filter(None, joined.split(","))) <= set(r.spans.split(","))


def test_shards_of_a_folder(spark, odd_dir, texts):
    rows = jobs.document_shards(spark, odd_dir).collect()
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        body = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32, r.law) == (len(body) + 16, zlib.crc32(body), "bytes")
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    assert set(slots) <= set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= max(sum(sizes.values()) / 100, 2 * max(map(len, texts.values())))


def test_archives_of_a_folder(spark, odd_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    first = {}
    for page in sorted(pages, reverse=True):
        first[pages[page]] = page
    expected = set()
    for page, body in pages.items():
        revisit = len(body) >= 100 and first[body] != page
        expected.add((page, len(body), hashlib.sha256(body).hexdigest(), "revisit" if revisit else "response",
                      first[body] if revisit else None))
    rows = jobs.page_archives(spark, odd_dir).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(pages)


def test_languages_of_a_folder(spark, odd_dir, texts):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = jobs.document_languages(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    asked = right = 0
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        if not any(c.isalpha() for c in texts[r.doc_id]):
            assert r.lang_pred == "und"
        elif r.held_out and langs[r.doc_id] is not None:
            asked, right = asked + 1, right + (r.lang_pred == langs[r.doc_id])
    assert asked > 50 and right >= 0.97 * asked


def test_quality_of_a_folder(spark, odd_dir, texts):
    for r in jobs.document_quality(spark, odd_dir).collect():
        text = texts[r.doc_id]
        lines = [x for x in text.split("\n") if words_of(x)]
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and r.n_dup_lines == len(lines) - len(set(lines))
        assert not (r.kept and r.base_failed)


def test_pipeline_keeps_what_plain_rules_keep(spark, odd_dir, texts):
    """The stages' decisions, made again over all rows; columns that clash with the operators' own change nothing."""
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").selectExpr(
        "*", "'mine' AS spans", "'mine' AS kept", "-1 AS n_words", "'mine' AS doc", "'mine' AS bands")
    left = {r.doc_id: texts[r.doc_id] for r in quality.judged(docs.select("doc_id", "text")).where("kept").collect()}
    expected = [set(left)]
    found = copies(left)
    left = {i: t for i, t in left.items() if found[i][0] == i}
    expected.append(set(left))
    found = near_classes(left)
    expected += [{i for i in left if found[i] == i}] * 3
    for (name, stage), ids in zip(corpus_pipeline.STAGES, expected):
        docs = stage(spark, docs, odd_dir).persist()
        rows = docs.collect()
        assert {r.doc_id for r in rows} == ids, name
        if name != "sequences":
            assert len(rows) == len(ids) and all(r.spans == r.kept == r.doc == r.bands == "mine" and r.n_words == -1 for r in rows)
        if name == "secrets":
            assert all(r.n_chars == len(r.text) for r in rows)
            assert any("<secret>" in r.text for r in rows) and not any(re.search("AKIA[A-Z0-9]{16}", r.text) for r in rows)
    fill = Counter()
    for r in rows:
        fill[r.sequence_id] += r.length
    assert max(fill.values()) <= jobs.SEQUENCE_TOKENS


def test_pipeline_of_no_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir)
    assert docs.count() == 0
