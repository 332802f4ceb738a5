"""Toxic passages as maximum-scoring runs of words, with calibrated document scores.

Labelled texts give each word its log-odds of standing in toxic texts, held in check by a
Dirichlet prior with the words' overall shares. Words whose log-odds stand out form the
lexicon; every other word costs a little. One linear scan over a text then finds all its
maximal runs with a positive sum. How high runs score by chance follows an extreme-value
distribution whose two parameters come from the runs in clean texts. A document's evidence
is the summed significance of its runs, and a logistic curve turns it into a probability.

Defined cases: a null or empty text has no passage and gets the score of texts without
evidence. If the labels hold only one class or no word stands out, all texts get the same
score, the share of toxic labels. Rows with a null label are not learned from.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barstack.llm import tables
from barstack.llm.text_arrays import LOWER_ASCII, slices, span_hashes, utf8, word_spans

#: Letters: a to z after lower-casing, and every byte of a character beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[97:123] = LETTERS[128:] = True
#: What each word costs a run.
COST = 0.1
#: Standard errors by which a word's log-odds must stand above 0, and texts that must hold it.
STANDS_OUT = 3.0
LEAST_TEXTS = 5
PRIOR_TEXTS = 500.0


@dataclass
class ToxicityModel:
    words: np.ndarray
    scores: np.ndarray
    decay: float = 1.0
    rate: float = 0.01
    slope: float = 0.0
    bias: float = 0.0

    def evidence(self, runs: list[tuple[int, int, float]], n_words: int) -> float:
        """Summed significance of runs in a text of ``n_words``: 0 for what chance explains."""
        chance = math.log(max(self.rate * n_words, 1e-3))
        return sum(max(0.0, self.decay * score - chance) for _, _, score in runs)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * evidence + self.bias))))


def maximal_runs(places: np.ndarray, scores: np.ndarray, cost: float = COST) -> list[tuple[int, int, float]]:
    """All maximal scoring runs, as (first word, last word, score).

    ``places`` are the positions of the words with a score, ascending; every word in between
    costs ``cost``. A scored word starts a run, which absorbs an earlier one if joining them
    raises the sum. Each run knows the last one before it that starts from a lower sum, so the
    scan skips the rest and is linear.
    """
    runs: list[tuple[int, int, float, float, int]] = []
    gained = 0.0
    for place, score in zip(places.tolist(), scores.tolist()):
        first, low = place, gained - cost * place
        gained += score
        high = gained - cost * (place + 1)
        earlier = len(runs) - 1
        while earlier >= 0:
            if runs[earlier][2] >= low:
                earlier = runs[earlier][4]
            elif runs[earlier][3] >= high:
                break
            else:
                first, low, absorbed = runs[earlier][0], runs[earlier][2], earlier
                earlier = runs[absorbed][4]
                del runs[absorbed:]
        runs.append((first, place, low, high, earlier))
    return [(a, b, high - low) for a, b, low, high, _ in runs]


def _hits(part: pa.RecordBatch, model: ToxicityModel) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text: number of words, places and scores of lexicon words, and all words' bounds in the text."""
    data, offsets = utf8(part.column("text"))
    data = LOWER_ASCII[data]
    starts, ends, rows = word_spans(data, offsets, LETTERS)
    hashes = span_hashes(data, starts, ends)
    at = np.minimum(np.searchsorted(model.words, hashes), max(0, len(model.words) - 1))
    scores = np.where(model.words[at] == hashes, model.scores[at], 0.0) if len(model.words) else np.zeros(len(hashes))
    bounds = np.searchsorted(rows, np.arange(part.num_rows + 1))
    hit = np.flatnonzero(scores)
    of_row = np.searchsorted(hit, bounds)
    for i in range(part.num_rows):
        a, own = bounds[i], hit[of_row[i] : of_row[i + 1]]
        yield bounds[i + 1] - a, own - a, scores[own], starts[a : bounds[i + 1]] - offsets[i], ends[a : bounds[i + 1]] - offsets[i]


def lexicon(sample: DataFrame) -> ToxicityModel:
    """Words that stand out in toxic texts, with their log-odds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = utf8(part.column("text"))
            data = LOWER_ASCII[data]
            starts, ends, rows = word_spans(data, offsets, LETTERS)
            hashes, number = np.unique(span_hashes(data, starts, ends), return_inverse=True)
            pairs = np.unique(number * part.num_rows + rows)
            toxic = part.column("toxic").to_numpy()[pairs % part.num_rows]
            word = pairs // part.num_rows
            both = [np.bincount(word, toxic == k, len(hashes)).astype(np.int64) for k in (1, 0)]
            yield pa.record_batch({"word": hashes.view(np.int64), "toxic": both[0], "clean": both[1]})

    texts = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = float(texts.get(1, 0)), float(texts.get(0, 0))
    if not n_toxic or not n_clean:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    words = sample.mapInArrow(count, "word long, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    prior = PRIOR_TEXTS * (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    in_toxic, in_clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(in_toxic / (n_toxic + PRIOR_TEXTS - in_toxic + 1)) - F.log(in_clean / (n_clean + PRIOR_TEXTS - in_clean + 1))
    scored = words.where(F.col("toxic") + F.col("clean") >= LEAST_TEXTS).select("word", odds.alias("odds"), F.sqrt(1 / in_toxic + 1 / in_clean).alias("error"))
    found = sorted((r.word % (1 << 64), r.odds) for r in scored.where(F.col("odds") > STANDS_OUT * F.col("error")).collect())
    return ToxicityModel(np.array([w for w, _ in found], np.uint64), np.array([o for _, o in found], float))


def learn(labelled: DataFrame, sample_texts: int = 30_000) -> ToxicityModel:
    """Fit lexicon, chance and probability to ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    About ``sample_texts`` rows are used, chosen by a hash of their id.
    """
    labelled = labelled.select("doc_id", "text", F.col("toxic").cast("long").alias("toxic")).where("toxic in (0, 1) and text is not null")
    share = min(1.0, sample_texts / max(1, labelled.count()))
    sample = tables.written(labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003), "toxicity-sample")
    model = lexicon(sample)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [(int(n), [s for *_, s in maximal_runs(places, scores)]) for n, places, scores, _, _ in _hits(part, model)]
            yield pa.record_batch({"toxic": part.column("toxic"), "n": pa.array([n for n, _ in found], pa.int64()), "runs": pa.array([r for _, r in found], pa.list_(pa.float64()))})

    scored = tables.written(sample.mapInArrow(runs, "toxic long, n long, runs array<double>"), "toxicity-runs")
    clean = scored.where("toxic = 0").select("n", F.size("runs").alias("k"), F.aggregate("runs", F.lit(0.0), lambda a, x: a + x).alias("sum"))
    n, k, total = clean.agg(F.sum("n"), F.sum("k"), F.sum("sum")).first()
    least = float(model.scores.min()) - COST if len(model.scores) else 1.0
    above = ((total or 0.0) + 1) / ((k or 0) + 1) - least if k else 0.5
    model.decay = 1 / max(above, 0.2)
    model.rate = ((k or 0) + 1) / ((n or 0) + 1) * math.exp(min(50.0, model.decay * least))

    chance = F.log(F.greatest(F.col("n") * model.rate, F.lit(1e-3)))
    evidence = F.aggregate("runs", F.lit(0.0), lambda a, s: a + F.greatest(F.lit(0.0), s * model.decay - chance))
    binned = scored.select("toxic", F.round(F.least(evidence, F.lit(100.0)) * 4).alias("bin")).groupBy("bin").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    model.slope, model.bias = _logistic([(r.bin / 4, r.toxic, r.n) for r in binned.collect()])
    return model


def _logistic(counts: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Slope (0 at least) and bias of a logistic curve through counted outcomes, by Newton's method with a weak prior."""
    x, hits, n = (np.array(c, float) for c in zip(*counts)) if counts else (np.zeros(1), np.zeros(1), np.ones(1))
    design, weights = np.stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(weights @ design, -500, 500)))
        slope = design @ (hits - n * p) - 0.01 * weights
        bend = (design * (n * p * (1 - p))) @ design.T + 0.01 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return max(0.0, float(weights[0])), float(weights[1])


def find_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (probability of being toxic) and ``passages``, the significant toxic ones in order."""
    columns = [c for c in docs.columns if c not in ("score", "passages")]
    docs = docs.select(*columns)
    schema = T.StructType([*docs.schema, T.StructField("score", T.DoubleType()), T.StructField("passages", T.ArrayType(T.StringType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = utf8(part.column("text"))
            scores, passages = [], []
            for i, (n, places, odds, starts, ends) in enumerate(_hits(part, model)):
                runs = maximal_runs(places, odds)
                scores.append(model.probability(model.evidence(runs, int(n))))
                kept = [r for r in runs if model.evidence([r], int(n)) > 0]
                passages.append([data[offsets[i] + starts[a] : offsets[i] + ends[b]].tobytes().decode() for a, b, _ in kept])
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64()), pa.array(passages, pa.list_(pa.string()))], schema.names)

    return docs.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, by a hash of the id, are held out from learning."""
    docs = tables.documents(spark, folder).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    model = learn(docs.join(labels, "doc_id"))
    scored = find_toxic(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
