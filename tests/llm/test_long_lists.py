"""Near copies in lists too long to pair in full, against a comparison of all pairs of sets."""

import random

import numpy as np

from barstack.llm import edit_fingerprint


def words(text):
    parts = text.lower().split()
    return {tuple(parts[i : i + 3]) for i in range(len(parts) - 2)}


def test_like_fingerprints_are_found_beside_a_common_passage(spark, monkeypatch):
    # Made-up fingerprints: all agree in the slots that make bands, but only neighbours agree in most others.
    monkeypatch.setattr(edit_fingerprint, "BLOCK", 16)
    rng = np.random.default_rng(5)
    changed = lambda of, share: np.where(rng.random(128) < share, rng.integers(0, 256, 128), of).astype(np.uint8)
    base = rng.integers(0, 256, 128)
    prints = [p for _ in range(40) for one in [changed(base, 0.4)] for p in (one, changed(one, 0.1))]
    for p in prints:
        p[np.random.default_rng(21).permutation(128)[:64]] = 7
    wanted = {(a, b) for b in range(80) for a in range(b) if (prints[a] == prints[b]).mean() >= 0.7}
    rows = spark.createDataFrame([(i, p.tobytes().hex()) for i, p in enumerate(prints)], "doc_id long, fingerprint string")
    found = edit_fingerprint.similar_pairs(rows).collect()
    assert len(found) == len(wanted) >= 40 and {(r.a, r.b) for r in found} == wanted
