"""The text operators against brute force, round trips and odd rows."""

import io
import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hearth.llm import (exact_dedup, language, near_dedup, numbering, piece_codec, quality, secret_scan, sequences, set_join,
                        sharding, shingles, token_files, token_ids, trigrams, warc, word_packing)
from hearth.session import checkpoint_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = "the old house by the river was sold in spring and nobody knew who had bought it or why"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: NULLs, empty and long texts, copies, ties, runs of spaces."""
    long_text = " ".join(f"word{i % 997}" for i in range(9000))
    texts = [None, "", "  \n\t ", PROSE, PROSE, PROSE.replace(" ", "  "), PROSE + " then", long_text, "é 漢字 ß\x00x", "a", "a",
             "x  y   z \n\n q", "a <|endoftext|> b", "<|endoftext|>", "a<|endoftext|>  b <|endoftext|>."]
    rows = [(i, t, "en" if i % 3 else None, None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality_measures(odd_docs, no_docs):
    for r in quality.judged(odd_docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        count = Counter(windows)
        covered = {k for i, w in enumerate(windows) if count[w] > 1 for k in range(i, i + 5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert quality.judged(no_docs).count() == 0


def test_stop_words_in_capitals_and_other_scripts(spark):
    """Clean texts stay however they are written; a list of names without any function word goes."""
    names = " ".join(f"Name{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120))
    russian = " ".join(f"слово{chr(0x430 + i % 32)}{chr(0x430 + i // 32)}" for i in range(120))
    english = " ".join(f"THE WORD{chr(65 + i % 26)}{chr(65 + i // 26)}" for i in range(60))
    rows = spark.createDataFrame([(names,), (russian,), (english,)], "text string")
    assert {r.text: r.kept for r in quality.judged(rows).collect()} == {names: False, russian: True, english: True}


def test_shards_are_gapless_and_near_equal(spark, no_docs):
    rows = spark.range(4000).selectExpr("id", "id % 97 + 1 AS size", "IF(id < 1300, 0, id) AS text")
    placed = sharding.balanced_shards(rows, "size", ["text"], ["id"], 7).collect()
    slots, sizes = defaultdict(list), Counter()
    for r in placed:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert len(placed) == 4000 and set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.03 * max(sizes.values())
    assert sharding.balanced_shards(no_docs, "n_chars", ["text"], ["doc_id"], 7).count() == 0


def test_packed_words_round_trip():
    random = np.random.default_rng(3)
    for n in (0, 1, 511, 512, 513, 3000):
        for most in (1, 2, 50257, 2**64 - 1):
            values = random.integers(0, most, n, dtype=np.uint64)
            values[::7] = word_packing.ESCAPE if most > 2**60 else 0
            words, blocks = word_packing.encode(values)
            assert (word_packing.decode(words) == values).all()
            if len(blocks) > 1:
                assert (word_packing.decode(words[blocks[1]:]) == values[word_packing.BLOCK:]).all()


def test_token_files_and_sequences_hold_every_id(odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    ids = {d: whole.encode(t, add_special_tokens=False).ids for d, t in texts_of(odd_docs).items()}
    start = 0
    for r in sorted(token_files.read_token_files(token_files.write_token_files(odd_docs, path, 2)).collect()):
        assert r.start == start and np.frombuffer(r.ids, "<u4").tolist() == [*ids[r.doc_id], 2]
        start += r.n_tokens
    found, ends = defaultdict(list), Counter()
    for r in sequences.packed(sequences.token_pieces(odd_docs, path, 512, 0), 512).orderBy("sequence_id", "offset").collect():
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
        found[r.doc_id].append((r.piece, np.frombuffer(r.ids, "<u4").tolist()))
    assert max(ends.values()) <= 512
    assert {d: sum((p for _, p in sorted(x)), []) for d, x in found.items()} == {d: [*i, 0] for d, i in ids.items()}
    assert token_files.read_token_files(token_files.write_token_files(no_docs, path, 2)).count() == 0
    assert sequences.packed(sequences.token_pieces(no_docs, path, 512, 0), 512).count() == 0


def test_names_of_special_tokens_can_be_text():
    from tokenizers import Tokenizer

    path, text = tokenizer_file("byte_bpe_50k.json"), "one <|endoftext|> two"
    library, spec = Tokenizer.from_file(path), token_ids.read_spec(path)
    for as_text in (False, True):
        library.encode_special_tokens = as_text
        with token_ids.encoder(spec, as_text) as words:
            assert np.frombuffer(words.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_a_worker_keeps_the_words_it_met_first(monkeypatch):
    monkeypatch.setattr(token_ids, "KEPT_WORDS", 3)
    monkeypatch.setattr(token_ids, "REMEMBERED_WORDS", 5)
    spec, text = token_ids.read_spec(tokenizer_file("byte_bpe_50k.json")), " ".join(f"word{i}" for i in range(30))
    with token_ids.encoder(spec) as words:
        once = [words.encode(text) for _ in range(3)]
    assert len(set(once)) == 1 and list(words._words) == ["word1", "word2", "word3"]


def test_a_hot_key_is_numbered_by_many_tasks(spark):
    from pyspark import TaskContext
    from pyspark.sql import functions as F

    rows = spark.range(400_000).selectExpr("id", "IF(id % 10 = 0, id % 7, 99) AS key")
    done = numbering.numbered(rows, ["key"], F.xxhash64("id"), [F.col("id")], "n").select("key", "n")
    task = F.udf(lambda: TaskContext.get().partitionId(), "int").asNondeterministic()
    groups = done.groupBy("key").agg(F.count("n").alias("rows"), F.countDistinct("n").alias("numbers"), F.max("n").alias("last"))
    assert all(r.rows == r.numbers == r["last"] + 1 for r in groups.collect())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        shares = [r["count"] for r in done.where("key = 99").withColumn("task", task()).groupBy("task").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(shares) < 0.4 * sum(shares)


def test_patterns_use_every_length_once():
    counts = np.zeros(101, np.int64)
    counts[[100, 60, 40, 33, 34, 50, 7]] = [3, 5, 4, 20, 10, 7, 11]
    used = Counter()
    for pattern, times in sequences.plan_patterns(counts):
        assert sum(pattern) <= 100 and times > 0
        for n in pattern:
            used[n] += times
    assert used == {n: c for n, c in enumerate(counts.tolist()) if c}


def test_secrets_found_and_masked(spark, no_docs):
    # Made-up credentials for the test.
    texts = ["no secret", None, "Password: 'hunter2hunter2' end", "token=abc", "AKIA" + "Z9" * 10, "x" + "0123456789abcdef" * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.find_secrets(docs).collect()}
    assert spans == {0: [], 1: [], 2: [("assign", 0, 25)], 3: [], 4: [("access", 0, 24)], 5: [("hex", 1, 33)]}
    masked = texts_of(secret_scan.mask_secrets(docs))
    assert masked[2] == "<secret>' end" and masked[3] == "token=abc" and masked[5] == "x<secret>"
    assert secret_scan.find_secrets(no_docs).count() == 0


def test_trigram_queries_never_lose_a_match():
    texts = pa.array(["a FOObar", "foo", "bazzz qux", "", "fobar", "eee"])
    pattern, query = trigrams.compile_rule("École", False)
    assert len(trigrams.TrigramIndex(pa.array(["l'École"]), np.array(sorted(
        {t for clause in query for ts in clause for t in ts}), int)).candidates(query)) == 1
    for regex in ("[abcde]{3}", "(?:foo|baz+) ?(?:bar|q)", "ba?z{2,}", "fo{1,2}bar", "[a-z]+"):
        pattern, query = trigrams.compile_rule(regex, True)
        wanted = np.array(sorted({t for clause in query for ts in clause for t in ts}), int)
        passed = trigrams.TrigramIndex(texts, wanted).candidates(query).tolist()
        assert {i for i, t in enumerate(texts.to_pylist()) if pattern.search(t)} <= set(passed)


def test_equal_texts(odd_docs, no_docs):
    texts, groups = texts_of(odd_docs), defaultdict(list)
    for d, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t)].append(d)
    keep = {d: min(ds, key=lambda x: (-len(texts[x]), x)) for ds in groups.values() for d in ds}
    found = exact_dedup.equal_texts(odd_docs).collect()
    assert {r.doc_id: r.keep_id for r in found} == keep
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)
    assert exact_dedup.equal_texts(no_docs).count() == 0


def test_copies_in_many_tasks_are_compared_in_rounds(spark, monkeypatch):
    """Three entries of a key at a time: 40 tasks hold the same text, which then takes several rounds."""
    monkeypatch.setattr(exact_dedup, "COMPARED_TOGETHER", 3)
    rows = [(i, PROSE if i % 2 else f"{PROSE} {i % 50}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(40)
    texts, groups = dict(rows), defaultdict(list)
    for i, text in rows:
        groups[text].append(i)
    found = exact_dedup.equal_texts(docs).collect()
    assert {tuple(r)[:4] for r in found} == {(i, min(groups[t]), len(groups[t]), i == min(groups[t])) for i, t in texts.items()}
    assert len(found) == len(rows)


def test_directory_splits_only_overfull_buckets():
    assert exact_dedup.directory({0: 5, 1: 5, 7: 1}, bucket_bytes=6, most_bits=3) == [0, 1, 2, 2, 4, 4, 4, 4]


@pytest.mark.parametrize("operator", [exact_dedup.equal_texts, near_dedup.near_duplicates])
def test_only_the_result_stays_in_the_shared_folder(spark, odd_docs, operator):
    def filled():
        with os.scandir(checkpoint_dir(spark)) as folders:
            return {folder.name for folder in folders if os.listdir(folder)}

    before = filled()
    rows = operator(odd_docs)
    assert len(filled() - before) == 1
    assert rows.count() == odd_docs.count()


def test_near_duplicates(odd_docs, no_docs):
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(odd_docs).collect()}
    assert classes == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 3, 6: 3, 7: 7, 8: 8, 9: 9, 10: 9, 11: 11, 12: 12, 13: 13, 14: 14}
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_near_duplicates_within_a_large_template(spark):
    # Made-up texts: 1,500 share a long template and are 0.79 similar; every 30th has a copy at 0.82.
    template = " ".join(f"t{i}" for i in range(304))
    rows = []
    for i in range(1500):
        own = [f"w{i}x{k}" for k in range(40)]
        rows.append((i, f"{template} {' '.join(own)}"))
        if i % 30 == 0:
            rows.append((10_000 + i, f"{template} {' '.join(own[:6] + [f'v{i}x{k}' for k in range(34)])}"))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i % 10_000 for i, _ in rows}


def test_near_duplicates_of_texts_that_share_a_doc_id(spark):
    other = "quite another text about ships that left the harbour at dawn with all their sails up"
    rows = [(1, PROSE), (5, PROSE + " then"), (5, other), (7, other), (8, ""), (8, None), (None, PROSE), (None, "")]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, found)) == Counter(
        [(1, 1, 2), (5, 1, 2), (5, 5, 2), (7, 5, 2), (8, 8, 1), (8, 8, 1), (None, None, 2), (None, None, 2)])


def similar_in_all(sets, similarity):
    return {(a, b) for b in range(len(sets)) for a in range(b)
            if (n := len(np.intersect1d(sets[a], sets[b]))) >= similarity * (len(sets[a]) + len(sets[b]) - n)}


def set_rows(spark, sets, roots):
    rows = [(i, int(root), bytearray(x.astype(np.uint32).tobytes())) for i, (x, root) in enumerate(zip(sets, roots))]
    return spark.createDataFrame(rows, "id long, root long, elements binary").persist()


@pytest.mark.parametrize("similarity", [0.5, 0.8])
def test_no_similar_pair_of_sets_is_missed(spark, similarity):
    random = np.random.default_rng(11)
    base = random.choice(5000, 60, replace=False)
    sets = [np.union1d(random.choice(base, random.integers(40, 60), replace=False),
                       random.integers(5000, 9000, random.integers(0, 12))) for _ in range(150)]
    sets += [np.arange(n) for n in (1, 2, 4, 5, 6)]
    roots = np.where(np.arange(len(sets)) < 20, 0, np.arange(len(sets)))
    met = [tuple(r) for r in set_join.meeting_pairs(set_rows(spark, sets, roots), similarity).collect()]
    assert len(met) == len(set(met)) and all(a < b and roots[a] != roots[b] for a, b in met)
    assert {(a, b) for a, b in similar_in_all(sets, similarity) if roots[a] != roots[b]} <= set(met)


def test_meetings_grow_with_a_group_not_with_its_square(spark):
    """Sets that share 79% meet only if they share something rare: here each tenth has a partner at 0.8 or more."""
    def met(count):
        sets = []
        for i in range(count):
            own = 10_000 + 100 * i + np.arange(40)
            sets.append(np.r_[np.arange(300), own])
            if i % 10 == 0:
                sets.append(np.r_[np.arange(300), own[:10], own[10:] + 50])
        return set_join.meeting_pairs(set_rows(spark, sets, range(len(sets))), 0.8).count()

    assert met(300) == 30 and met(3000) <= 330


def test_signatures_estimate_weighted_similarity():
    elements, random = np.arange(60, dtype=np.uint32), np.random.default_rng(5)
    a, b = random.random(60) * 3 + 0.1, random.random(60) * 3 + 0.1
    one, two = shingles.signatures(np.r_[elements, elements], np.array([0, 60, 120]), 3000, np.r_[a, b])
    assert abs((one == two).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_pieces_of_very_long_words_equal_the_library():
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    # Made-up words, longer than what is followed together with other words.
    texts = ["x" * 65 + "ing" * 40, "漢字仮名交じり文" * 50 + "😀é€", "a" * 500 + " b", "short", "", None]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        found = piece_codec.PieceCodec(f.read()).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library.encode(t or "") for t in texts]


def test_pieces_equal_the_library(odd_docs):
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    library, texts = sentencepiece.SentencePieceProcessor(model_file=path), texts_of(odd_docs)
    for r in piece_codec.encoded(odd_docs, path).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(texts[r.doc_id])
        assert r.decoded == texts[r.doc_id]


def test_damaged_archives_lose_only_the_damaged_record():
    # Deliberately broken bytes, made for the test.
    records = [warc.build_record({"N": str(i), "WARC-Block-Digest": warc.block_digest(b"%d" % i * 90)}, b"%d" % i * 90)
               for i in range(9)]

    def zipped(data):
        c = zlib.compressobj(1, wbits=31)
        return c.compress(data) + c.flush()

    for form in (zipped, bytes):
        parts = [form(r) for r in records]
        parts[4] = parts[4][:len(parts[4]) // 2] + b"?" * 5 + parts[4][len(parts[4]) // 2 + 5:]
        found = list(warc.read_records(io.BytesIO(b"".join(parts))))
        assert [r.headers["n"] for _, _, r, _ in found if r] == [str(i) for i in range(9) if i != 4]
        start = len(b"".join(parts[:4]))
        assert [(a, b) for a, b, r, _ in found if r is None] == [(start, start + len(parts[4]))]


def test_a_member_of_many_records_loses_only_what_is_damaged():
    # Deliberately broken bytes, made for the test.
    noise = [np.random.default_rng(i).bytes(30_000) for i in range(9)]
    records = [warc.build_record({"N": str(i), "WARC-Block-Digest": warc.block_digest(b)}, b) for i, b in enumerate(noise)]

    def found(data):
        return [int(r.headers["n"]) for _, _, r, _ in warc.read_records(io.BytesIO(data)) if r]

    c = zlib.compressobj(1, wbits=31)
    whole = c.compress(b"".join(records)) + c.flush()
    assert found(whole) == list(range(9))
    assert found(whole[:len(whole) * 5 // 9 + 1000]) == [0, 1, 2, 3, 4]
    records[4] = records[4].replace(noise[4][:9], b"?" * 9)
    c = zlib.compressobj(1, wbits=31)
    assert found(c.compress(b"".join(records)) + c.flush()) == [0, 1, 2, 3, 5, 6, 7, 8]


def test_a_wrong_length_costs_one_record_and_little_time():
    # Deliberately wrong lengths, made for the test: one leads into a later record, one behind the end.
    records = [warc.build_record({"N": str(i)}, b"%d" % i * 3000) for i in range(8000)]
    for length in (20_000_000, 900_000_000):
        broken = [*records[:5], records[5].replace(b"Content-Length: 3000", b"Content-Length: %d" % length), *records[6:]]
        began = time.monotonic()
        found = [r.headers["n"] for _, _, r, _ in warc.read_records(io.BytesIO(b"".join(broken))) if r]
        assert found == [str(i) for i in range(8000) if i != 5] and time.monotonic() - began < 20


def test_a_long_plain_record_may_hold_a_version_line():
    block = b"x" * 70 + b"\r\n\r\nWARC/1.1 is a format" + b"y" * 300_000
    data = warc.build_record({"N": "0"}, block) + warc.build_record({"N": "1"}, b"z")
    assert [r and r.block for _, _, r, _ in warc.read_records(io.BytesIO(data))] == [block, b"z"]


def test_equal_pages_are_stored_once(spark):
    page = "<p>" + "x" * 200
    pages = spark.createDataFrame([(3, None, page), (1, "u", page), (2, "u v", "short"), (4, "u", "short"), (5, "u", None)],
                                  "page_id long, url string, html string")
    found = warc.read_archives(warc.write_archives(warc.with_revisits(pages))).collect()
    assert {(r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in found} == {
        ("<urn:page:1>", "response", None, 203), ("<urn:page:3>", "revisit", "<urn:page:1>", 203),
        ("<urn:page:2>", "response", None, 5), ("<urn:page:4>", "response", None, 5), ("<urn:page:5>", "response", None, 0)}


def test_a_rare_language_is_in_the_sample(spark):
    rows = spark.range(20_000).selectExpr(
        "id", "IF(id % 5000 = 7, 'hus og elv', 'house and river') AS text", "IF(id % 5000 = 7, 'da', 'en') AS lang")
    assert language.fit(rows, rows.id, sample_rows=400).languages == ("da", "en")


def test_language_of_held_out_texts(spark, no_docs):
    words = {"en": "the river house and was sold", "de": "der fluss das haus und wurde verkauft"}
    rows = [(i, " ".join(np.random.default_rng(i).choice(words[lang].split(), 8)), lang)
            for i in range(60) for lang in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 40"), docs.doc_id)
    more = spark.createDataFrame([(100, None, None), (101, "12 !", None)], docs.schema)
    found = {r.doc_id: r.lang_pred for r in language.predict(docs.where("doc_id >= 40").union(more), model).collect()}
    assert found == {i: ("en", "de")[i % 2] for i in range(40, 60)} | {100: "und", 101: "und"}
    assert language.predict(docs.limit(1), language.fit(no_docs, no_docs.doc_id)).first().lang_pred == "und"
    assert token_ids.TextEncoder(token_ids.read_spec(tokenizer_file("byte_bpe_50k.json"))).encode(None) == b""
