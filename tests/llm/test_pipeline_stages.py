"""Every stage takes odd and empty tables and keeps the columns of its input."""

from __future__ import annotations

import corpus_pipeline
import pytest

STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize("name", list(STAGES))
def test_stage_takes_an_empty_table(spark, no_docs, name):
    assert STAGES[name](spark, no_docs, "").count() == 0


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_keeps_columns_and_types(spark, odd_docs, name):
    got = STAGES[name](spark, odd_docs, "")
    assert got.dtypes == odd_docs.dtypes and got.count() > 0


def test_language_stage_drops_only_texts_without_language(spark, odd_docs):
    kept = {r.doc_id for r in STAGES["language"](spark, odd_docs, "").collect()}
    assert not kept & {100, 101, 102} and set(range(60)) | {103, 104, None} <= kept


def test_language_stage_drops_texts_of_an_unlabelled_language(spark, texts):
    # Made up: half-known words of a third language, none of whose texts is labelled.
    words = "il fiume e la casa con acqua verde sotto quel piccolo ponte sopra il loro giardino dove cammina gente".split()
    foreign = [(100 + i, " ".join(words[(i * j) % len(words)] for j in range(1, 50)), None) for i in range(1, 12)]
    unlabelled = [(200 + i, t, None) for i, t, _ in texts[:6]]
    docs = spark.createDataFrame([*texts, *foreign, *unlabelled], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in STAGES["language"](spark, docs, "").collect()}
    assert kept == {i for i, *_ in texts} | {i for i, *_ in unlabelled}


def test_near_copies_stage_keeps_the_first_copy_and_rows_without_id(spark, odd_docs):
    kept = [r.doc_id for r in STAGES["near_copies"](spark, odd_docs, "").collect()]
    assert 103 not in kept and None in kept and {1, 100, 101, 102, 105} <= set(kept)


def test_pieces_stage_gives_whole_texts(spark, odd_docs):
    rows = {r.doc_id: r for r in STAGES["pieces"](spark, odd_docs, "").collect()}
    assert rows[100].ids is None and rows[101].ids == [] and rows[104].n_tokens > 10_000
    assert all(r.exact for r in rows.values()) and rows[0].score == "kept"
