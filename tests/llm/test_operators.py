"""Each operator against a brute-force version or an exact round trip, odd rows included.

Texts, credentials, calls and vectors here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from talentlens.llm import chat, fingerprints, language, mixing, near, pieces, quality, secrets, topk, warc
from talentlens.llm.words import Words, text_batches

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"
WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "no", "pa", "ri") for b in ("n", "st", "ra", "lo", "mi", "t")]


def _text(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(n))


def _docs(spark, texts, sources=None):
    """Documents with a null id, a repeated row and a column that has an operator's own name."""
    rows = [(i, t, "en", (sources or ["s"])[i % len(sources or ["s"])], None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, None, None, None, None, None)], DOCS)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _spans(text: str) -> str:
    any_case = "|".join("".join(f"[{c.upper()}{c}]" for c in w) for w in ("password", "passwd", "secret", "token"))
    assign = rf"""({any_case}|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_secrets(spark, empty):
    texts = [
        "é🙂 Password = 'abcdef' token:abc secret: token: abcdefg", "AKIA" + "B2" * 9 + " AKIASHORT", "0123456789abcdef" * 2,
        "api_key=" + "0123456789abcdef" * 2, "", "api-key: none", "PASSWD:x.y-z=1 " * 300,
    ]
    got = secrets.scan_secrets(_docs(spark, texts)).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        want = _spans(texts[r.doc_id] if r.doc_id is not None else "")
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert r.n_assign == want.count("assign") and r.n_hex == want.count("hex")
    assert secrets.scan_secrets(empty).count() == 0


def test_copied_examples_are_told_from_live_secrets(spark):
    shared, own = "token=copied_example_1", "token=only_here_0001"
    docs = _docs(spark, [f"a {shared} b"] * 4 + [f"{own} end"], ["p", "q", "r", "s", "t"])
    got = {r.doc_id: (r.n_live, r.n_examples) for r in secrets.scan_secrets(docs).collect()}
    assert got[1] == (0, 1) and got[4] == (1, 0)
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert masked[1] == "a <EXAMPLE_SECRET> b" and masked[4] == "<SECRET> end" and masked[None] is None


def test_pieces_equal_the_library(spark, empty):
    model = pieces.read_model()
    library, coder = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceCoder(model)
    draw = random.Random(1)
    texts = ["", " ", "  ", "▁▁ x", "\x00a", "a" * 3000, " " * 70, "é🙂 執　x", "<s>hi</s>"]
    texts += ["".join(draw.choice("ab ▁\n.,*eth🙂é0 1執  ing²") for _ in range(draw.randrange(60))) for _ in range(3000)]
    for t in texts:
        ids = library.encode(t)
        assert coder.encode(t).tolist() == ids
        assert coder.code(t)[1] == coder.decode(ids) == library.decode(ids)
    got = pieces.encode_documents(_docs(spark, texts[:9])).collect()
    assert all(r.ids == library.encode(texts[r.doc_id] if r.doc_id is not None else "") for r in got) and len(got) == 11
    assert pieces.token_digests(empty).count() == 0


def test_near_duplicates(spark, empty):
    base = [_text(i, 400) for i in range(6)]
    words = base[0].split()
    close = [" ".join(words[:k] + ["changed"] + words[k + 1 :]) for k in (50, 150, 250)]
    far = " ".join(w if i % 9 else "other" for i, w in enumerate(base[1].split()))
    docs = _docs(spark, [*base, *close, far, base[2].upper(), "", " ", "few words", "few words"])
    got = {r.doc_id: r.class_id for r in near.near_duplicates(docs).collect()}
    assert [got[i] for i in (6, 7, 8)] == [0, 0, 0] and got[10] == 2 and got[14] == 13
    assert [got[i] for i in (1, 2, 3, 4, 5, 9)] == [1, 2, 3, 4, 5, 9]
    kept = near.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(v for v in got.values() if v is not None))
    assert near.near_duplicates(empty).count() == 0


def test_edited_copies_in_a_large_group(spark):
    """A third of all texts are versions of one, each with four changed words: 0.875 alike to it."""
    words = _text(0, 304).split()
    texts = [" ".join(words)]
    for i in range(60):
        texts.append(" ".join(f"changed{i}at{k}" if k % 70 == 20 + i % 40 and k < 280 else w for k, w in enumerate(words)))
    texts += [_text(i, 304) for i in range(1, 121)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near.near_duplicates(docs).collect()}
    assert [got[i] for i in range(181)] == [0] * 61 + list(range(61, 181))


def test_group_size_does_not_change_frequencies(spark):
    """Exact copies count once, and of many versions a few."""
    words = _text(0, 304).split()
    versions = [" ".join([*words[:k], f"changed{k}", *words[k + 1 :]]) for k in range(300)]
    docs = spark.createDataFrame([(t,) for t in [*versions, *[versions[0]] * 500, *[_text(i, 50) for i in range(1, 101)]]], "text string")
    df = near.class_frequencies(docs)
    assert df[-1] == 400 and df[:-1].max() < 10


def test_no_link_of_a_band_is_lost(spark, monkeypatch):
    """Versions of one text, about as alike as near duplicates must be, against all pairs.

    All rows count for the weights here, so that the versions are just about as alike.
    """
    monkeypatch.setattr(near, "TILE", 16)
    monkeypatch.setattr(near, "class_frequencies", near.document_frequencies)
    draw, words = random.Random(3), _text(1, 900).split()
    texts = []
    for i in range(80):
        version = [*words, *words[: i % 4 * 10]]
        for k in draw.sample(range(900), draw.randrange(1, 9)):
            version[k] = f"changed{i}at{k}"
        texts.append(" ".join(version))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near.near_duplicates(docs).collect()}

    runs = [Counter(zip(*[t.split()[k:] for k in range(5)])) for t in texts]
    df = Counter(r for c in runs for r in c)
    weigh = lambda r, n: (1 + math.log(n)) * math.log1p(80 / (df[r] + 0.8))
    total = [sum(weigh(r, n) for r, n in c.items()) for c in runs]
    counts = near.document_frequencies(docs)
    draws = near.sample_runs(pa.array(texts), counts)
    alike = near.similar_texts(pa.array(texts), np.arange(80), np.arange(80), counts)
    links, root = 0, list(range(80))
    for a in range(80):
        for b in range(a):
            both = sum(weigh(r, min(n, runs[b][r])) for r, n in runs[a].items() if r in runs[b])
            similarity = both / (total[a] + total[b] - both)
            if abs(similarity - 0.8) > 0.002:  # hashed counters differ a little from exact ones
                assert alike[a, b] == alike[b, a] == (similarity > 0.8)
            same = (draws[a] == draws[b]).reshape(near.BANDS, near.ROWS).all(1).any()
            if alike[a, b] and same:
                links += 1
                one, other = sorted((root[a], root[b]))
                root = [one if r == other else r for r in root]
    assert links > 100 and 1 < len(set(root)) < 80
    assert [got[i] for i in range(80)] == root


def test_fingerprints(spark, empty):
    texts = [_text(i, 200 + 90 * i) for i in range(8)] + ["", "a", "éé🙂"]
    docs = _docs(spark, texts)
    got = [r for r in fingerprints.compare_edits(docs).collect() if r.doc_id not in (0, None)]
    assert len(got) == len(texts) - 1
    for r in got:
        own, after = texts[r.doc_id], texts[r.doc_id - 1]
        edited = own[: len(own) - len(own) // 3] + after[: len(own) // 3]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if r.n_chars > 500:
            assert 0.5 < r.near_edited < 0.85 and r.near_next < 0.2
    one, other = fingerprints.fingerprints([texts[3], texts[3][:700] + "inserted" + texts[3][700:]])
    assert fingerprints.likeness(one, other) > 0.9
    assert fingerprints.compare_edits(empty, groups=fingerprints.document_groups(empty)).count() == 0


def test_classes_of_fingerprints_against_all_pairs(spark, monkeypatch):
    """Versions of a few texts, some just alike; links of a chain count, and copies, nulls and repeated ids."""
    monkeypatch.setattr(near, "TILE", 16)
    draw, texts = random.Random(8), []
    for i in range(240):
        chars = list(_text(i % 6, 300 + 40 * (i % 6)))
        for k in draw.sample(range(len(chars)), draw.choice([0, 2, 10, 30])):
            chars[k] = draw.choice(["", "x", chars[k] + "é"])
        texts.append("".join(chars) + " more" * draw.choice([0, 0, 20]))
    texts += [_text(i, 200) for i in range(10, 60)] + ["", None, texts[0]]
    docs = spark.createDataFrame([*enumerate(texts), (0, "another text " * 9), (None, texts[1])], "doc_id long, text string")
    rows = fingerprints.compare_edits(docs, groups=fingerprints.document_groups(docs)).collect()
    assert len(rows) == len(texts) + 2
    marks = pa.array([r.fingerprint for r in rows])
    alike = fingerprints.likenesses(marks, marks)
    for a, b in [(draw.randrange(len(rows)), draw.randrange(len(rows))) for _ in range(3000)]:
        if rows[a].fingerprint != rows[b].fingerprint:
            assert math.isclose(alike[a, b], fingerprints.likeness(rows[a].fingerprint, rows[b].fingerprint))
    links = [(a, b) for a in range(len(rows)) for b in range(a) if alike[a, b] >= 0.8 or rows[a].fingerprint == rows[b].fingerprint]
    found = sum(rows[a].class_id == rows[b].class_id for a, b in links)
    assert len(links) > 1000 and found >= 0.99 * len(links)
    root = list(range(len(rows)))
    for a, b in links:
        one, other = root[a], root[b]
        root = [one if r == other else r for r in root]
    own = {}
    for r, k in zip(rows, root, strict=True):
        own.setdefault(r.class_id, set()).add(k)
    assert all(len(k) == 1 for i, k in own.items() if i != 0)  # none is joined to what it isn't like


def test_mixing_meets_weights_and_repetition(spark, empty):
    sources = ["big"] * 8 + ["small", "tiny"]
    docs = _docs(spark, [_text(i, 40) for i in range(2000)], sources)
    got = mixing.mix_sources(docs)
    tokens = {r.source: r.n for r in got.groupBy("source").agg({"*": "count"}).withColumnRenamed("count(1)", "n").collect()}
    share = np.array([0.8, 0.1, 0.1]) ** mixing.LEAST_EXPONENT
    for s, w in zip(("big", "small", "tiny"), share / share.sum(), strict=True):
        assert math.isclose(tokens[s] / 2000, w, abs_tol=0.01)
    assert got.groupBy("doc_id", "mix_block").count().where("count > 1 and doc_id <> 0").isEmpty()
    plain = mixing.mix_sources(docs, repetition=1.0)
    assert abs(plain.count() - 2001) <= 3
    assert mixing.mix_sources(empty).count() == 0


def test_search_is_exact(spark):
    draw = np.random.default_rng(2)
    x = np.round(draw.normal(size=(700, 16)), 2)
    x[100:200] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (1000, [float("nan")] * 16), (5, x[5].tolist()), (None, x[0].tolist())]
    got = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), topk.F.coalesce(topk.F.col("vec_id") % 100 == 0, topk.F.lit(False)))
    ids = np.r_[np.arange(700), 5]
    ints = np.floor(np.r_[x, x[5:6]] * 1024).astype(int)
    want = []
    for q in range(0, 700, 100):
        score = ints @ ints[q]
        order = [j for j in np.lexsort((ids, -score)) if j != q][:10]
        want += [(q, k + 1, int(ids[j]), int(score[j])) for k, j in enumerate(order)]
    assert sorted(map(tuple, got.collect())) == want


def test_search_among_vectors_of_different_lengths(spark, monkeypatch):
    """Only vectors as long as the query are found, over several blocks of vectors and of queries."""
    monkeypatch.setattr(topk, "BLOCK", 16)
    monkeypatch.setattr(topk, "QUERIES", 8)
    draw = random.Random(4)
    rows = [(i, [draw.randrange(-9, 9) / 4 for _ in range(1 + i % 3)]) for i in range(60)] + [(60, [1.0] * 7), (61, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = []
    for q, v in rows[:60]:
        score = lambda w: sum(math.floor(1024 * a) * math.floor(1024 * b) for a, b in zip(v, w, strict=True))
        best = sorted((-score(w), i) for i, w in rows if len(w) == len(v) and i != q)[:10]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, topk.top_k(table, topk.F.lit(True)).collect())) == want
    assert topk.top_k(table.limit(0), topk.F.lit(True)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    texts = ["a\r\n\r\nWARC/1.1\r\nb", None, "", "x\r\n", "\r\n\r\n", "x\r\n\r\n\r", "a\r\n\r\nWARC/1.1\r\nb", "é🙂\r\r\n\r\n\n"]
    pages = spark.createDataFrame([(i, f"http://www.b{i % 3}.org:80/{i}", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"))
    read = warc.read_archives(spark, str(tmp_path / "w"))
    got = {r.page_id: r for r in read.collect()}
    assert {i: r.payload for i, r in got.items() if r.record_type == "response"} == {i: texts[i] or "" for i in (0, 1, 3, 4, 5, 7)}
    assert (got[2].refers_to, got[6].refers_to, got[6].payload_bytes) == (1, 0, len(texts[0]))
    keys = [r.url_key for r in warc.merge_indexes(read.drop("payload")).collect()]
    assert keys == sorted(keys) and keys[0] == "org,b0)/0"


def test_archive_digests_are_those_of_the_standard(spark):
    texts = ["", "a", "é🙂" * 50, "x" * 1000]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", warc.digest(warc.F.col("t")).alias("d")).collect()
    assert all(r.d == base64.b32encode(hashlib.sha1(r.t.encode()).digest()).decode() for r in rows)


def test_records_are_cut_in_one_pass():
    """A payload with 200,000 blank lines takes some bytes to join for each of its own, not for each line."""
    payload = "line\r\n\r\n" * 200_000 + "end\r\n"
    file = "".join(f"WARC/1.1\r\nN: {i}\r\nContent-Length: {len(p)}\r\n\r\n{p}\r\n\r\n" for i, p in enumerate([payload, "", "\r\n\r\n", payload]))
    start = time.process_time()
    got = list(warc.cut_records(x.encode() for x in file.split("\r\n\r\n")))
    assert time.process_time() - start < 5
    assert [(f["N"], p.decode()) for f, p in got] == [("0", payload), ("1", ""), ("2", "\r\n\r\n"), ("3", payload)]


def test_merged_index_of_many_runs(spark):
    """Ranges of a few captures each give one order, also within repeated captures and one hot page."""
    draw = random.Random(5)
    rows = [(draw.choice([None, *range(40)]), f"http://{draw.choice('abz')}.org/{draw.randrange(4)}", draw.choice(["2023", "2024", None]), i) for i in range(900)]
    rows += [(7, "http://b.org/hot", "2024", i) for i in range(900, 1400)]
    captures = spark.createDataFrame(rows, "page_id long, url string, captured string, n long").repartition(5)
    got = warc.merge_indexes(captures, rows=100).collect()
    assert sorted(r.n for r in got) == list(range(1400))
    order = [(r.url_key, r.captured is not None, r.captured or "", r.page_id is None, r.page_id or 0) for r in got]
    assert order == sorted(order)
    assert all((r.page_id, r.url, r.captured, r.n) == rows[r.n] for r in got)
    assert warc.merge_indexes(captures.limit(0)).count() == 0


def test_archives_of_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"))
    assert warc.merge_indexes(warc.read_archives(spark, str(tmp_path / "w")).drop("payload")).count() == 0


def test_loser_tree_merges():
    draw = random.Random(3)
    for _ in range(200):
        runs = [sorted(draw.randrange(9) for _ in range(draw.randrange(6))) for _ in range(draw.randrange(9))]
        assert list(warc.LoserTree(runs)) == list(heapq.merge(*runs))


def test_grader_on_texts_it_has_not_seen():
    good, bad = [_text(i, 60) for i in range(400)], [_text(i, 60).replace("bast", "awful") + " awful" for i in range(400, 600)]
    mid = [" ".join(w + "!!" for w in _text(i, 60).split()) for i in range(600, 800)]
    texts, grades = [*good, *bad, *mid], np.array([2] * 400 + [0] * 200 + [1] * 200)
    order = np.random.default_rng(0).permutation(800)
    fit, held = order[:600], order[600:]
    grader = quality.fit_grader(quality.pack_features(pa.array([texts[i] for i in fit])), grades[fit])
    top = grader.tails(pa.array([texts[i] for i in held]))[:, -1] > 0.5
    assert np.mean(top == (grades[held] == 2)) > 0.95
    assert np.all(np.diff(grader.thresholds) >= 0)
    assert quality.fit_grader([], np.zeros(0, "i8")).tails(pa.array(["x", None])).shape == (2, 1)


def test_rated_sample_has_one_text_an_id(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(20)] + [(3, f"words {i}") for i in range(300)], "doc_id long, text string")
    grades = spark.createDataFrame([(i, i % 3) for i in range(20)] + [(5, 9), (None, 1), (6, None)], "doc_id long, grade int")
    got = quality.labelled_sample(docs, grades).orderBy("doc_id").collect()
    assert [(r.text, r.grade) for r in got] == [(f"text {i}", i % 3) for i in range(20)]


def test_packed_features_of_odd_texts():
    """What a task packs is what grading uses; a bucket of several features holds their sum."""
    texts = pa.array(["a b a!", None, "", _text(1, 300) + " é🙂"])
    doc, bucket, value = quality.text_features(texts)
    for i, packed in enumerate(quality.pack_features(texts)):
        got = np.frombuffer(packed, quality.FEATURE)
        want = np.bincount(bucket[doc == i], value[doc == i], quality.BUCKETS)
        assert np.allclose(np.bincount(got["bucket"], got["value"], quality.BUCKETS), want) and len(got) == np.count_nonzero(want)


def test_graded_empty_tables(spark, empty):
    grader = quality.train_grader(empty, spark.createDataFrame([], "doc_id long, grade int"))
    assert quality.grade_texts(empty, grader).count() == 0
    assert [r.top_probability for r in quality.grade_texts(_docs(spark, ["x"]), grader).collect()] == [0.5] * 3


def test_language_scores(spark, empty):
    texts = [_text(i % 40, 80) for i in range(200)] + ["", "Ab aB\tzz"]
    rows = language.score_texts(_docs(spark, texts)).collect()
    fold = lambda i: __import__("zlib").crc32(str(i).encode() if i is not None else b"") % 5 == 1
    tokens = lambda t: [w for w in re.split(r"[\x20\x09-\x0d]+", (t or "").lower()) if w] + [None]
    counts = Counter(w for i, t in [*enumerate(texts), (0, texts[0]), (None, None)] if not fold(i) for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == len(texts) + 2
    for r in rows:
        own = tokens(texts[r.doc_id] if r.doc_id is not None else None)
        want = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (fold(r.doc_id), len(own), n)
        assert r.n_known == sum(counts[w] > 0 for w in own) and math.isclose(r.base_score, want, rel_tol=1e-9)
        assert r.score < 0
    assert language.score_texts(empty).count() == 0


def test_language_model_learns_word_order(spark):
    """Held-out sentences score above the unigram base, and above the same words in another order."""
    common, draw = " ".join(WORDS), random.Random(3)
    texts = [common[i * 7 % 40 :] for i in range(60)]
    mixed = [" ".join(draw.sample(t.split(), len(t.split()))) for t in texts]
    docs = _docs(spark, [*texts, *mixed, "q" * 5000])
    rows = {r.doc_id: r for r in language.score_texts(docs, held_out=docs.doc_id >= 50).collect()}
    assert all(rows[i].held_out and rows[i].score > rows[i].base_score for i in range(50, 60))
    assert all(rows[i].score > rows[i + 60].score for i in range(50, 60))
    assert all(math.isfinite(r.score) for r in rows.values())


def test_language_counts_of_common_words(spark, monkeypatch):
    """Splitting the contexts of common words, and their occurrences, changes no count."""
    texts = ["the " + " the ".join(_text(i, 60).split()) for i in range(40)]
    whole = {r.doc_id: r for r in language.score_texts(_docs(spark, texts)).collect()}
    monkeypatch.setattr(language, "common_words", lambda rows: np.array([Words(pa.array(["the"])).hash[0]]).view("i8"))
    split = {r.doc_id: r for r in language.score_texts(_docs(spark, texts)).collect()}
    for i, r in whole.items():
        assert r[:5] == split[i][:5] and math.isclose(r.base_score, split[i].base_score)
        assert math.isclose(r.score, split[i].score, rel_tol=0.02)


def test_tool_calls(spark):
    kind = "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
    use = lambda i: json.dumps({"q": {"$result": i}})
    rows = [
        (1, 0, "assistant", None, [("a", "f", use("b"))], None), (1, 1, "assistant", None, [("b", "f", use("a")), ("c", "f", '{"z":1, "q":"é"}')], None),
        (1, 2, "tool", "r", None, "c"), (1, 3, "tool", "lost", None, "q"),
        (1, 4, "assistant", None, [("c", "f", "{}"), ("d", "f", use("c")), ("e", "g", "{bad"), (None, "f", '{"q":"x"}')], None), (1, 5, "tool", "ok", None, "d"),
    ]
    tools = {"f": {"properties": {"q": {"type": "string"}, "z": {"type": "string"}}, "required": ["q"]}}
    got = {(r.turn, r.position): r for r in chat.link_tool_calls(spark.createDataFrame(rows, kind), tools).collect()}
    assert {k: r.status for k, r in got.items()} == {
        (0, 0): "cyclic", (1, 0): "cyclic", (1, 1): "invalid", (3, None): "no_call", (4, 0): "repeated",
        (4, 1): "ok", (4, 2): "unknown_tool", (4, 3): "no_result",
    }
    assert got[4, 1].level == 1 and got[1, 1].errors == ["z: not string"]
    assert got[1, 1].record == '{"arguments":{"q":"é","z":1},"id":"c","name":"f","result":"r"}'
    assert chat.link_tool_calls(spark.createDataFrame([], kind), tools).count() == 0


def test_odd_arguments_end_no_job(spark):
    """Half a surrogate pair, deep nesting, and numbers that JSON lacks; all are made up."""
    kind = "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
    deep = "[" * 100_000 + "]" * 100_000
    texts = ['{"a":"\\ud83d"}', '{"\\ud83d":1}', f'{{"a":{deep}}}', '{"a":' + "[" * 985 + "]" * 985 + "}", '{"a":NaN}', '{"a":1e999}', '{"a":"\\ud83d\\ude42"}', None, ""]
    rows = [(1, i, "assistant", None, [(str(i), "f", t)], None) for i, t in enumerate(texts)]
    tools = {"f": {"properties": {"a": {"type": "string"}}, "additionalProperties": False}}
    got = {r.turn: r for r in chat.link_tool_calls(spark.createDataFrame(rows, kind), tools).collect()}
    assert [got[i].status for i in range(9)] == ["no_result"] + ["invalid"] * 5 + ["no_result"] * 3
    assert json.loads(got[0].record)["arguments"] == {"a": "\ud83d"} and '"🙂"' in got[6].record
    for r in got.values():
        json.loads(r.record, parse_constant=lambda name: pytest.fail(name)) if r.turn not in (2, 3) else None
    assert got[2].errors == ["arguments: nested too deeply"] and got[4].errors == ["arguments: not JSON"]


def test_every_tool_result_has_a_row(spark):
    """Results without an id, of no call, and after a call's first one; all are made up."""
    kind = "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
    rows = [(1, 0, "assistant", None, [("a", "f", "{}")], None)]
    rows += [(1, k + 1, "tool", f"r{k}", None, i) for k, i in enumerate(["a", "a", "a", None, None, "q", "q"])] + [(1, 7, "tool", "r6", None, "q")]
    got = chat.link_tool_calls(spark.createDataFrame(rows, kind), {"f": {}}).collect()
    assert sorted((r.turn, r.status, json.loads(r.record)["result"]) for r in got) == [
        (0, "ok", "r0"), (2, "extra_result", "r1"), (3, "extra_result", "r2"), (4, "no_call", "r3"), (5, "no_call", "r4"),
        (6, "no_call", "r5"), (7, "no_call", "r6"), (7, "no_call", "r6"),
    ]


@pytest.mark.parametrize(
    ("schema", "good", "bad"),
    [
        ({"type": ["string", "null"]}, ["a", None], [1, True]), ({"pattern": "^a+$"}, ["aa", 1], ["ab"]),
        ({"minLength": 2, "maxLength": 3}, ["ab", "abc"], ["a", "abcd"]), ({"minItems": 1, "maxItems": 2}, [[1]], [[], [1, 2, 3]]),
        ({"const": 1}, [1, 1.0], [True, 2]), ({"enum": [0, "a"]}, [0, "a"], [False]), ({"exclusiveMinimum": 0, "exclusiveMaximum": 2}, [1], [0, 2]),
        ({"anyOf": [{"type": "string"}, {"minimum": 3}]}, ["a", 3], [2]), ({"oneOf": [{"minimum": 1}, {"maximum": 3}]}, [0, 4], [2]),
        ({"allOf": [{"minimum": 1}, {"maximum": 3}]}, [2], [0, 4]), ({"additionalProperties": {"type": "integer"}}, [{"a": 1}], [{"a": "b"}]),
        ({"$defs": {"n": {"properties": {"next": {"$ref": "#/$defs/n"}}, "required": ["v"]}}, "$ref": "#/$defs/n"}, [{"v": 1, "next": {"v": 2}}], [{"v": 1, "next": {}}]),
    ],
)
def test_schema_keywords(schema, good, bad):
    assert chat.unsupported(schema) == []
    assert not any(chat.schema_errors(x, schema) for x in good) and all(chat.schema_errors(x, schema) for x in bad)
    assert chat.schema_errors({"$result": "a"}, schema) == []


def test_schemas_that_cannot_be_checked_are_named(spark):
    assert chat.unsupported({"properties": {"a": {"format": "date"}}, "not": {}, "title": "t"}) == ["format", "not"]
    assert chat.unsupported({"$ref": "#"}) == chat.unsupported({"$ref": "other.json"}) == ["$ref"]
    kind = "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
    row = (1, 0, "assistant", None, [("a", "f", '{"a":"x"}')], None)  # made up
    got = chat.link_tool_calls(spark.createDataFrame([row], kind), {"f": {"properties": {"a": {"format": "date"}}}}).first()
    assert (got.status, got.errors) == ("unsupported_schema", ["schema: format is not supported"])


def test_batches_are_split_by_bytes():
    """One large batch gives the same rows in batches of bounded size; a longer text comes alone."""
    texts = ["a" * (i % 50) if i % 7 else None for i in range(500)] + ["long" * 100, "é" * 30, ""]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    got = list(text_batches([batch.slice(0, 3), batch.slice(3, 0), batch.slice(3)], "text", 100))
    assert pa.Table.from_batches(got).to_pydict() == {"id": list(range(len(texts))), "text": texts}
    sizes = [sum(len((t or "").encode()) for t in b.column("text").to_pylist()) for b in got]
    assert all(n <= 100 or b.num_rows == 1 for n, b in zip(sizes, got, strict=True)) and len(got) < 200
