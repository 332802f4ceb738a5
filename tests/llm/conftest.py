"""Small documents that the corpus tests share; all texts are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, _note string"
WORDS = {
    "en": "the river and house with green water under that small bridge over their garden where people walk".split(),
    "de": "der fluss und das haus mit grünem wasser unter jener kleinen brücke über ihrem garten wo menschen gehen".split(),
}


@pytest.fixture(scope="session")
def texts():
    """Id, text and language of 60 texts of 40 to 80 words."""
    pick = random.Random(4)
    return [(i, " ".join(pick.choice(WORDS[k]) for _ in range(40 + i % 41)), k) for i, k in enumerate(["en", "de"] * 30)]


@pytest.fixture(scope="session")
def odd_docs(spark, texts):
    """Plain rows, then null, empty, repeated, letterless and very long ones; two columns may clash with results."""
    rows = [(i, t, k, f"s{i % 3}", len(t), "kept", "n") for i, t, k in texts]
    rows += [(100, None, None, None, None, None, None), (101, "", "en", None, 0, "x", None), (102, "12 34", "en", "s0", 5, "x", "")]
    rows += [rows[0], (103, rows[1][1], "de", "s1", None, None, None), (None, rows[2][1], "en", "s2", 1, None, None)]
    rows += [(104, " ".join([rows[3][1]] * 300), "de", "s0", 1, None, None), (105, "x" * 30_000, None, "s1", 1, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
