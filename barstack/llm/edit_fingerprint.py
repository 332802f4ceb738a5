"""Fingerprints that stay alike under edits, by a randomised embedding of edit distance.

All texts are walked by the same random rules: at each step the current character is written
out, and a bit that depends on the step and the character says whether to go on to the next one.
After an insertion or deletion two walks fall back into step, so texts a few edits apart give
outputs that differ in few places. The fingerprint samples the output at ``SLOTS`` steps. Each
slot's step is the last of a fixed, ever sparser series that lies within the text, so texts of
similar length share most of them and all parts of a text count alike.

``likeness`` is the share of equal slots. ``similar_pairs`` finds like fingerprints by bands of
sampled slots and checks each pair.

Defined cases: a null text counts as empty; all empty texts share one fingerprint. Equal texts
have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLOTS = 128
#: Steps after which the random rules repeat.
PERIOD = 256
#: Characters from the sampled place on that a slot remembers, as one byte.
GRAM = 4
BANDS, BAND_SLOTS = 16, 4
#: About how many fingerprints of a band make a block.
BLOCK = 1024


@lru_cache(1)
def _rules() -> tuple[list[bytes], np.ndarray]:
    """For step and character class the step at which the walk goes on; for each slot its series of steps."""
    random = np.random.default_rng(20)
    go_on = random.integers(0, 2, (PERIOD, 256), dtype=np.uint8)
    go_on[0] = 1
    nexts = np.zeros((PERIOD, 256), np.uint8)
    following = np.full(256, PERIOD)
    for step in range(PERIOD - 1, -1, -1):
        following = np.where(go_on[step], step, following)
        nexts[step] = (following + 1) % PERIOD
    series = np.zeros((SLOTS, 64))
    for i in range(1, 64):
        series[:, i] = np.minimum(np.floor((series[:, i - 1] + 1) / random.random(SLOTS)), 2.0**60)
    return [row.tobytes() for row in nexts], series.astype(np.int64)


def fingerprint(text: str) -> str:
    """The sampled slots of one text as hexadecimal digits, two each."""
    rules, series = _rules()
    if not text:
        return "00" * SLOTS
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = ((points * np.uint32(2654435761)) >> np.uint32(24)).astype(np.uint8)
    step = 0
    steps = np.frombuffer(bytes([step := rules[step][c] for c in classes.tobytes()]), np.uint8)
    taken = np.diff(steps, prepend=np.uint8(0))
    left_at = np.cumsum(np.where(taken == 0, PERIOD, taken), dtype=np.int64)
    sampled = series[np.arange(SLOTS), (series < left_at[-1]).sum(axis=1) - 1]
    at = np.searchsorted(left_at, sampled, side="right")
    padded = np.concatenate([points, np.zeros(GRAM, np.uint32)])
    value = np.zeros(SLOTS, np.uint32)
    for i in range(GRAM):
        value = (value ^ padded[at + i]) * np.uint32(0x01000193) + np.uint32(i + 1)
    value ^= value >> np.uint32(15)
    return ((value * np.uint32(2246822519)) >> np.uint32(24)).astype(np.uint8).tobytes().hex()


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints; ``columns`` maps each text to the new name."""
    others = [c for c in docs.columns if c not in columns and c not in columns.values()]
    schema = T.StructType([*docs.select(*others).schema, *[T.StructField(n, T.StringType()) for n in columns.values()]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array([fingerprint(t.as_py() or "") for t in batch.column(c)], pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], *made], schema.names)

    return docs.select(*others, *columns).mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """Share of slots in which two fingerprints agree, from 0 to 1."""
    pairs = F.zip_with(F.regexp_extract_all(a, F.lit(".."), F.lit(0)), F.regexp_extract_all(b, F.lit(".."), F.lit(0)), lambda x, y: (x == y).cast("int"))
    return F.aggregate(pairs, F.lit(0), lambda n, x: n + x) / SLOTS


def similar_pairs(prints: DataFrame, least: float = 0.7) -> DataFrame:
    """Documents whose fingerprints agree in at least ``least`` of the slots, as pairs with their likeness.

    ``prints`` has ``doc_id`` and ``fingerprint``. Equal fingerprints form a class that its smallest
    id stands for, and each member is paired with it. Classes that meet in a band are all compared, block
    against block, and only like ones leave a block as rows.
    """

    def run(block: pa.Table) -> pa.Table:
        ids = block.column("first").to_numpy()
        slots = np.frombuffer(bytes.fromhex("".join(block.column("fingerprint").to_pylist())), np.uint8).reshape(-1, SLOTS)
        equal = np.zeros((len(ids), len(ids)), np.int16)
        for slot in slots.T:
            equal += slot[:, None] == slot
        a, b = np.nonzero((equal / SLOTS >= least) & (ids[:, None] < ids))
        return pa.table({"a": ids[a], "b": ids[b], "likeness": equal[a, b] / SLOTS})

    slots = np.random.default_rng(21).permutation(SLOTS)[: BANDS * BAND_SLOTS].reshape(BANDS, BAND_SLOTS)
    key = lambda band: F.concat(F.lit(f"{band}:"), *[F.substring("fingerprint", int(2 * s + 1), 2) for s in slots[band]])
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    same = prints.join(classes, "fingerprint").where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"), F.lit(1.0).alias("likeness"))
    banded = classes.select("first", "fingerprint", F.explode(F.array(*map(key, range(BANDS)))).alias("band"))
    lengths = banded.groupBy("band").agg(F.floor((F.count("*") - 1) / BLOCK).alias("last"), F.count("*").alias("n")).where("n > 1")
    block = F.pmod(F.xxhash64("first"), F.col("last") + 1)
    dealt = banded.join(lengths, "band").select("band", "first", "fingerprint", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("other"))
    met = dealt.select("band", "first", "fingerprint", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    checked = met.groupBy("band", "low", "high").applyInArrow(run, "a long, b long, likeness double").distinct()
    return same.union(checked)
