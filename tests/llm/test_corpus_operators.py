"""Near copies, mixing, sharding and chat formatting against plain computations."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from barstack.llm import chat_format, mixing, sharding, tables


def _components(texts: dict[int, str | None], width: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[j : j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in sets}


def test_sifting_keeps_every_wanted_row_and_few_others(spark, monkeypatch):
    ids = [*range(-50, 3000), 1 << 62, -(1 << 62)]
    docs = spark.createDataFrame([(i, str(i)) for i in ids] + [(None, "x"), (7, "again")], "doc_id long, text string")
    wanted = {i for i in ids if i % 7 == 0}
    rows = spark.createDataFrame([(i,) for i in wanted], "doc_id long")
    kept = tables.sifted(docs, rows).collect()
    assert {r.doc_id for r in kept} >= wanted and len(kept) <= len(wanted) + 10
    assert sum(r.doc_id == 7 for r in kept) == 2
    assert tables.sifted(docs, rows.limit(0)).count() == 0
    # With so few bits that all are marked, nothing is left out.
    monkeypatch.setattr(tables, "SIFT_BITS", 8)
    assert tables.sifted(docs, rows).count() == docs.count()


def test_water_filling_meets_caps_and_weights(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, None: 200, "e": 0}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.targets(mixing.cyclic_weights(rows), 1.5, 2.0).collect()}
    weights, clamped = {"a": 3, "b": 1, "c": 2, "e": 3, None: 1}, set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in clamped)
        share = left / sum(w for s, w in weights.items() if s not in clamped)
        over = {s for s, w in weights.items() if s not in clamped and share * w >= 2 * sizes[s]}
        if not over:
            break
        clamped |= over
    for s, w in weights.items():
        assert abs(got[s] - (2 * sizes[s] if s in clamped else share * w)) < 1e-6


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rows = [(i, " w" * (1 + i % 50), f"s{i % 4 * (i % 3 > 0)}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized = tables.written(docs.select("source", mixing.seeded_order(17).alias("place"), mixing.word_count(F.col("text")).alias("size")), "sizes")
    target = {r.source: r.target for r in mixing.plan(sized).collect()}
    mixed = mixing.mix(docs, mixing.cyclic_weights).collect()
    taken = Counter()
    for r in mixed:
        taken[r.source] += len(r.text) // 2
    assert all(abs(taken[s] - t) <= 50 for s, t in target.items())
    assert max(Counter(r.doc_id for r in mixed).values()) <= 2
    assert Counter(mixing.mix(docs.repartition(7), mixing.cyclic_weights).collect()) == Counter(mixed)


def test_shards_are_even_and_keep_groups(spark):
    keys = [i if i > 400 else i % 40 for i in range(1003)] + [5] * 300
    docs = tables.written(spark.createDataFrame(list(enumerate(keys)), "doc_id long, key long"), "keys")
    rows = sharding.assign(docs, 8).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == len(keys) and len(slots) == 8
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Key 5 alone has more documents than a shard.
    assert [k for k in range(40) if len({r.shard for r in rows if r.key == k}) > 1] == [5]
    assert sharding.assign(docs.limit(0), 8).count() == 0


def test_a_group_larger_than_a_shard_leaves_others_together(spark, monkeypatch):
    keys = [-1] * 1000 + [i // 4 for i in range(1600)] + [10_000 + i for i in range(400)]
    docs = tables.written(spark.createDataFrame(list(enumerate(keys)), "doc_id long, key long"), "keys")
    for few in (sharding.FEW, 20):
        monkeypatch.setattr(sharding, "FEW", few)
        rows = sharding.assign(docs, 8).collect()
        held = defaultdict(set)
        for r in rows:
            held[r.key].add(r.shard)
        assert sorted(Counter(r.shard for r in rows).values()) == [375] * 8
        assert [k for k, s in held.items() if len(s) > 1] == [-1]


def test_chat_grammar_round_trip(spark):
    # Made up: texts that hold the grammar's own marks, escaped and not.
    hostile = ["<|end|>", "<\\|end|>", "<\\\\|text|> a <|", "<", "plain", "", None, "<|turn|>assistant<|text|>x<|end|>", "\\|"]
    turns = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(hostile)] + [(2, None, None, "x"), (2, 0, "<|a", "y"), (2, 0, "<|a", "y")]
    made = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in made.withColumn("read", chat_format.parsed(F.col("formatted"))).collect()}
    assert [(t.role, t.text) for t in rows[1].read] == [(r, t or "") for c, _, r, t in turns if c == 1]
    assert [(t.role, t.text) for t in rows[2].read] == [("", "x"), ("<|a", "y"), ("<|a", "y")]
    learned = [rows[1].formatted[m.start : m.end] for m in rows[1].loss]
    assert len(learned) == 4 and learned[1] == "<" and rows[1].escaped_turns == 4
