"""Language, toxicity, personal data, quality rules, pieces and fingerprints on small texts."""

from __future__ import annotations

import itertools
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barstack.llm import edit_fingerprint, language_id, personal_data, piece_codec, quality_rules, tables, toxicity


def test_word_probability_sums_all_segmentations():
    word, chances = b"_abab", {b"_": 0.1, b"_a": 0.2, b"a": 0.3, b"b": 0.15, b"ab": 0.25}
    hashes = sorted((language_id._hash(p), c) for p, c in chances.items())
    model = language_id.LanguageModel(["x"], np.array([h for h, _ in hashes], np.uint64), [1, 2], np.array([[c] for _, c in hashes]))
    expected = 0.0
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(word)]
        parts = [word[a:b] for a, b in zip([0, *ends], ends)]
        expected += np.prod([chances.get(p, 0) + language_id.BYTE_PROBABILITY * (len(p) == 1) for p in parts])
    got = language_id.word_scores(np.frombuffer(b"abab", np.uint8), np.array([0]), np.array([4]), model)
    assert got[0, 0] == pytest.approx(np.log(expected))


def test_languages_of_held_out_texts(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language_id.learn(docs.where("doc_id < 40"))
    rows = language_id.identify(docs.where("doc_id >= 40"), model).collect()
    assert len(rows) == 20 and all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in rows)


def test_maximal_runs_match_their_definition():
    pick = random.Random(1)
    for _ in range(200):
        scores = [pick.choice([0, 0, 0.25, 1.0]) for _ in range(pick.randint(1, 14))]
        places = np.flatnonzero(scores)
        got = toxicity.maximal_runs(places, np.array(scores)[places], cost=0.5)
        net = [s - 0.5 for s in scores]

        def best(a, b):
            found = [(sum(net[i:j]), i - j, -i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
            top = max(found, default=(0,))
            return [] if top[0] <= 0 else [*best(a, top[3]), (top[3], top[4] - 1, top[0]), *best(top[4], b)]

        positive = [r for r in got if r[2] > 0]
        assert sum(r[2] for r in positive) == pytest.approx(sum(r[2] for r in best(0, len(scores))))


def test_toxic_texts_score_higher(spark, texts):
    # "grumbleword" is made up and stands for an insult.
    rows = [(i + 100 * n, t + (" grumbleword you" * 3 if i % 5 == 0 else ""), int(i % 5 == 0)) for n in range(3) for i, t, _ in texts]
    docs = spark.createDataFrame([*rows, (999, None, None)], "doc_id long, text string, toxic int")
    got = toxicity.find_toxic(docs, toxicity.learn(docs)).collect()
    assert all((r.score >= 0.5) == (r.toxic == 1) for r in got)
    assert all("grumbleword" in r.passages[-1] for r in got if r.toxic == 1)
    unlabelled = toxicity.learn(docs.where("toxic = 0"))
    assert {r.passages == [] for r in toxicity.find_toxic(docs, unlabelled).collect()} == {True}


def test_personal_data_is_found_and_masked(spark):
    # All personal data here is made up.
    text = "é Mail a.b+c@x-y.example.org! 10.0.0.255 10.0.0.256, then 4111 1111 1111 1111 or +1 (555) 010-9999, password=a1b2c3d4e5f6a7b8c9"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "plain 12 words"), (5, text)], "doc_id long, text string")
    found = personal_data.detected(docs)
    classifier = personal_data.train(found)
    rows = {r.doc_id: r for r in found.select("doc_id", "text", personal_data.written_out(personal_data.all_spans(classifier)).alias("spans")).collect()}
    places = {k: (int(a), int(b)) for k, a, b in (s.split(":") for s in rows[1].spans.split(","))}
    assert [text[a:b] for a, b in places.values()] == ["a.b+c@x-y.example.org", "10.0.0.255", "4111 1111 1111 1111", "+1 (555) 010-9999", "a1b2c3d4e5f6a7b8c9"]
    assert [rows[i].spans for i in (2, 3, 4)] == ["", "", ""]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[1] == "é Mail <EMAIL>! <IP> 10.0.0.256, then <CARD> or <PHONE>, password=<SECRET>" and masked[2] is None and masked[4] == "plain 12 words"


def test_long_runs_do_not_overflow_the_patterns(spark):
    docs = spark.createDataFrame([("1 " * 40_000 + "a" * 40_000 + "@" + "b." * 20_000,)], "text string")
    assert personal_data.detected(docs).select(F.size("_base")).first()[0] == 1


def test_repeated_windows_and_lines(spark):
    text = "a b c d e f\na b c d e f\n\n \nx a b c d e"
    row = quality_rules.measure(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row[0].n_words, row[0].n_dup_lines, row[0].n_repeat_words, row[0].n_lines) == (18, 1, 17, 3)
    assert not any(row[1][c] for c in quality_rules.COUNTS)


def test_decision_list_finds_the_share_that_separates(spark, texts):
    docs = spark.createDataFrame([(i + 100 * n, t + " #$%" * (30 if i % 4 == 0 else 0), int(i % 4 != 0)) for n in range(4) for i, t, _ in texts], "doc_id long, text string, quality int")
    measured = quality_rules.measure(docs)
    rules = quality_rules.learn(measured)
    assert rules and all(r.quality == int(r.kept) for r in measured.select("quality", quality_rules.accepted(rules).alias("kept")).collect())
    assert quality_rules.learn(measured.where("quality = 1")) == []


def test_pieces_match_the_original_library_and_decode(spark):
    texts = ["", " ", "  two  spaces ", "\n\nline\n x", "日本語 😀 <s> </s> <0x0A>", "tab\tend\r\n", "ordinary words, ordinary words"]
    codec = piece_codec.codec(piece_codec._content(None), 1)
    ids, exact = codec.encode(pa.array([*texts, None]))
    codec.check(texts, ids.to_pylist()[:-1])
    assert exact.all() and ids[len(texts)].as_py() is None
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    back = piece_codec.decode(piece_codec.encode(docs)).orderBy("doc_id").collect()
    assert [r.text for r in back] == [*texts, None]


def test_every_stretch_is_compared_with_the_original_library():
    codec = piece_codec.Codec(piece_codec._content(None))
    pieces = list(codec.model.pieces)
    a, b = (next(i for i, p in enumerate(pieces) if p[0] == text) for text in ("\u2581river", "\u2581house"))
    pieces[a], pieces[b] = (pieces[b][0], *pieces[a][1:]), (pieces[a][0], *pieces[b][1:])
    codec.tokenizer = piece_codec.backend(replace(codec.model, pieces=pieces))
    assert codec.encode(pa.array(["plain words"] * 300))[1].all()
    with pytest.raises(ValueError, match="differs from the model"):
        codec.encode(pa.array([*["plain words"] * 300, "by the river", "plain words"]))


def test_fingerprints_follow_edits(spark, texts):
    text = " ".join(t for _, t, _ in texts[:20])
    changed = text[:500] + "X" + text[501:3000] + text[3001:]
    docs = spark.createDataFrame([(1, text), (2, changed), (3, text), (4, text[::-1]), (5, None), (6, "")], "doc_id long, text string")
    prints = edit_fingerprint.with_fingerprints(docs, {"text": "fingerprint"}).cache()
    value = {r.doc_id: r.fingerprint for r in prints.collect()}
    same = lambda a, b: sum(value[a][i : i + 2] == value[b][i : i + 2] for i in range(0, 256, 2)) / 128
    assert value[1] == value[3] and value[5] == value[6] and same(1, 2) > 0.6 and same(1, 4) < 0.2
    pairs = {(r.a, r.b) for r in edit_fingerprint.similar_pairs(prints, 0.6).collect()}
    assert {(1, 2), (1, 3), (5, 6)} == pairs


def test_every_labelled_text_counts(spark, monkeypatch):
    kept, written = [], tables.written
    monkeypatch.setattr(tables, "written", lambda df, label: kept.append(written(df, label)) or kept[-1])
    docs = spark.range(4000).selectExpr("id doc_id", "'the river' text", "if(id % 2 = 0, 'en', 'de') lang")
    language_id.learn(docs, rounds=1)
    assert kept[0].selectExpr("sum(n)").first()[0] == 8000
