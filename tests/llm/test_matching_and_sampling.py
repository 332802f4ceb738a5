"""Token alignment, benchmark passages and importance resampling against plain computations."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from barstack.llm import decontamination, importance_resampling, tables, token_alignment

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_common_ends_are_those_in_both_lists():
    rng = np.random.default_rng(6)
    for _ in range(200):
        size = int(rng.integers(1, 60))
        a, b = (np.union1d(rng.integers(1, size + 1, rng.integers(0, size)), [size]) for _ in range(2))
        assert token_alignment.common_ends(a, b, np.array([len(a) - 1])).tolist() == np.isin(a, b).tolist()


def overlaps(aligner, text):
    """Groups and linked ids of one text, from the byte range of every token."""
    spans = []
    for side in (aligner.a, aligner.b):
        ids, at = side.tokenizer.encode(text, add_special_tokens=False).ids, 0
        spans.append([(i, at := at + len(side.tokens[i])) for i in ids])
        if b"".join(side.tokens[i] for i in ids) != text.encode():
            return None
    a, b = ([(i, end - len(side.tokens[i]), end) for i, end in span] for span, side in zip(spans, (aligner.a, aligner.b)))
    links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
    cuts = sorted({e for *_, e in a} & {e for *_, e in b})
    written = [",".join(str(i) for i, _, e in a if s < e <= c) + "|" + ",".join(str(i) for i, _, e in b if s < e <= c) for s, c in zip([0, *cuts], cuts)]
    return a, b, written, links


def test_alignment_matches_overlapping_byte_ranges(spark, texts):
    # Made up: control strings, runs of spaces, a character that stands for a space in pieces, and one very long word.
    odd = [None, "", " ", "  x  \n y  z ", "<|endoftext|></s> a", "a▁b c", "日本語 😀 über", "abc" * 400, "don't stop\r\n", "é é  é"]
    rows = list(enumerate([*odd, *odd[6:7], *[t for _, t, _ in texts[:12]]]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    aligned = token_alignment.align(docs).withColumn("row", F.monotonically_increasing_id())
    found = token_alignment.with_link_counts(tables.written(aligned, "aligned")).collect()
    with open(token_alignment.default_byte_path(), "rb") as one, open(token_alignment.piece_model.default_model_path(), "rb") as other:
        aligner = token_alignment.Aligner(one.read(), other.read(), 1)
    expected = {i: overlaps(aligner, " " + t) if t else None for i, t in rows}
    counts = Counter(link for e in expected.values() if e for link in e[3])
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    assert len(found) == len(rows) and [i for i, e in expected.items() if e is None] == [0, 1, 5]
    for r in found:
        if expected[r.doc_id] is None:
            assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == (0, 0, 0, 0, 0, 0, "")
            continue
        a, b, written, links = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(written), len(links))
        assert r.groups_sha256 == hashlib.sha256(";".join(written).encode()).hexdigest()
        assert (r.n_best, r.count_sum) == (sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))


def test_pair_counts_looked_up_in_parts_add_up(spark, texts, monkeypatch):
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts[:10]], "doc_id long, text string")
    aligned = tables.written(token_alignment.align(docs).withColumn("row", F.monotonically_increasing_id()), "aligned")
    whole = sorted(map(tuple, token_alignment.with_link_counts(aligned).collect()))
    monkeypatch.setattr(token_alignment, "PAIR_ROWS", 20)
    assert sorted(map(tuple, token_alignment.with_link_counts(aligned).collect())) == whole


@pytest.fixture(scope="module")
def benchmark(spark, texts):
    # Made up: long and short items, repeated ones, one without words, and letters whose case depends on their neighbours.
    items = [(1, texts[0][1]), (2, texts[0][1].upper()), (3, "Just three words"), (4, "one"), (5, None), (6, "..."), (7, "ΑΣ'β γ"), (None, texts[2][1])]
    return spark.createDataFrame(items, "item_id long, text string"), items


def test_benchmark_passages_match_every_window(spark, texts, odd_docs, benchmark):
    table, items = benchmark
    source = texts[0][1].split()
    more = [(200, "x " + " ".join(source[5:18]) + " y"), (201, " ".join(source[5:14])), (202, "it is JUST, three words; one."), (203, "ΑΣ β γ"), (204, "ας β γ"), (205, " ".join(source * 9))]
    docs = odd_docs.select("doc_id", "text").where("doc_id is not null").distinct().union(spark.createDataFrame(more, "doc_id long, text string"))
    windows = defaultdict(set)
    for i, text in items:
        found = words(text)
        for at in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[at : at + 10])].add(str(i) if i else None)
    rows = {r.doc_id: r for r in decontamination.find_benchmark_passages(docs, table).collect()}
    hits = 0
    for doc_id, text in docs.collect():
        found, covered, ids = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(found) - size + 1):
                if tuple(found[at : at + size]) in windows:
                    covered |= set(range(at, at + size))
                    ids |= windows[tuple(found[at : at + size])]
        r = rows[doc_id]
        assert (r.n_words, r.n_hit, r["items"]) == (len(found), len(covered), sorted(ids - {None})), doc_id
        hits += bool(covered)
    assert hits >= 6 and rows[200].n_hit == 13 and rows[201].n_hit == 0 and rows[203].n_hit == 3 and rows[204].n_hit == 0
    assert {r.doc_id for r in decontamination.decontaminate(docs, table).collect()} == {i for i, r in rows.items() if not r.n_hit}


def test_benchmark_search_takes_empty_tables(spark, odd_docs, no_docs, benchmark):
    table, _ = benchmark
    assert decontamination.find_benchmark_passages(no_docs, table).count() == 0
    assert decontamination.find_benchmark_passages(odd_docs, table.limit(0)).where("n_hit > 0").count() == 0


def test_checksums_of_joined_texts():
    parts = [(b"", b"x"), (b"one", b" two"), (b"a" * 999, b"\xff" * 70_001)]
    crc = lambda side: np.array([zlib.crc32(p[side]) for p in parts], np.uint32)
    joined = importance_resampling.joined_crc(crc(0), crc(1), np.array([len(p[1]) for p in parts]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in parts]


def test_resampling_matches_a_plain_computation(spark, texts, odd_docs):
    docs = odd_docs.select("doc_id", "text").where("doc_id is not null").distinct()
    target = spark.createDataFrame([(t + " Extra, words",) for _, t, k in texts if k == "de"] + [(None,), ("",)], "text string")

    def buckets(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    rows = {r.doc_id: buckets(r.text) for r in docs.collect()}
    s, t = (Counter(b for found in of for b in found) for of in (rows.values(), [buckets(r.text) for r in target.collect()]))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    score = {}
    for i, found in rows.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score[i] = sum(gain[b] for b in found) + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    order = sorted((i for i, found in rows.items() if len(found) >= 57), key=lambda i: (-score[i], i))
    rank = {i: n + 1 for n, i in enumerate(order[: len(order) * 30 // 100])}
    got = importance_resampling.resample(docs, target, percent=30).collect()
    assert {r.doc_id: (r.n_features, r.score, r["rank"]) for r in got} == {i: (len(found), score[i], rank.get(i)) for i, found in rows.items()}


def test_resampling_takes_odd_and_empty_tables(spark, odd_docs, no_docs):
    rows = importance_resampling.resample(odd_docs, no_docs).collect()
    assert len(rows) == odd_docs.count() and all(r["rank"] is None for r in rows if r.doc_id in (None, 100, 101, 102))
    assert importance_resampling.resample(no_docs, odd_docs).count() == 0


def test_no_text_moves_to_compare_places(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts], "doc_id long, text string")
    items = spark.createDataFrame([("a", texts[3][1]), ("b", texts[3][1])], "item_id string, text string")
    docs = tables.written(docs, "docs")
    found = decontamination.find_benchmark_passages(docs, items)
    assert not set(found.inputFiles()) & set(docs.inputFiles())
    assert [(r.doc_id, r["items"]) for r in found.where("n_hit > 0").collect()] == [(3, ["a", "b"])]


def test_benchmark_search_runs_in_spark_alone(spark, texts, monkeypatch):
    docs = tables.written(spark.createDataFrame([(i, t) for i, t, _ in texts], "doc_id long, text string"), "docs")
    items = tables.written(spark.createDataFrame([("a", texts[3][1]), ("b", "short one")], "item_id string, text string"), "items")
    plans, write = [], tables.written
    monkeypatch.setattr(tables, "written", lambda df, label: plans.append(df) or write(df, label))
    plans.append(decontamination.find_benchmark_passages(docs, items))
    assert len(plans) > 3 and not any("InArrow" in df._jdf.queryExecution().toString() for df in plans)
