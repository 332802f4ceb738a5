"""Language identification by unigram pieces, summed over all segmentations of each word.

Every language has a probability for each piece of a fixed public vocabulary. The
probability of a word is the sum, over all ways to cut it into pieces, of the product of
its pieces' probabilities; a forward pass over the word's bytes adds them up. A text's
score for a language is the sum of its words' log-probabilities, and all words of the
text count. Piece probabilities are fitted by expectation-maximisation on the words of all
labelled texts.

Defined cases: a text that is null, empty or without a letter gets language ``und`` and
score 0. Bytes outside the vocabulary are covered by a small fixed probability each. Runs
of letters over 48 bytes are scored in stretches of 48. Languages that tie are decided for
the first in alphabetical order. Without any labelled row every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barstack.llm import piece_model, tables
from barstack.llm.text_arrays import slices, span_hashes, utf8, word_spans

UNDETERMINED = "und"
#: Letters in lower-cased UTF-8: a to z and every byte of a character beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[97:123] = LETTERS[128:] = True
WORD_BYTES = 48
#: Bytes of text that are scored at once.
TEXT_BYTES = 1 << 20
BYTE_PROBABILITY = 1e-6
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MARK = ord("_")


@dataclass
class LanguageModel:
    """``pieces``: sorted hashes of the vocabulary's pieces; ``chances``: a row each, a column per language."""

    languages: list[str]
    pieces: np.ndarray
    lengths: list[int]
    chances: np.ndarray


def vocabulary(path: str | None = None) -> tuple[np.ndarray, list[int]]:
    """Hashes and byte lengths of the lower-case pieces made of letters, marked where a word starts."""
    texts = {p.replace(piece_model.SPACE_MARK, "_") for p, _, kind in piece_model.load(path).pieces if kind == piece_model.NORMAL}
    texts = sorted(t.encode() for t in texts if t.rstrip("_") and t.lower() == t and t.replace("_", "", 1).isalpha() and "_" not in t[1:])
    found = [(_hash(t), len(t)) for t in [b"_", *texts]]
    return np.sort(np.array([h for h, _ in found], np.uint64)), sorted({n for _, n in found})


def _hash(text: bytes) -> int:
    value = 0
    for byte in text:
        value = (value * int(_BASE) + byte + 1) % (1 << 64)
    return value


Cuts = list[list[tuple[int, np.ndarray, np.ndarray]]]


def _cut(words: np.ndarray, sizes: np.ndarray, model: LanguageModel) -> Cuts:
    """For each end position the pieces that fit there: (start, words, pieces). ``words`` come longest first."""
    running = np.zeros((words.shape[1] + 1, len(words)), np.uint64)
    for j in range(words.shape[1]):
        running[j + 1] = running[j] * _BASE + words[:, j] + np.uint64(1)
    cuts: Cuts = [[]]
    for end in range(1, words.shape[1] + 1):
        active = int(np.searchsorted(-sizes, -end, side="right"))
        cuts.append([])
        for n in model.lengths:
            if n > end:
                break
            wanted = running[end, :active] - running[end - n, :active] * np.uint64(pow(int(_BASE), n, 1 << 64))
            at = np.minimum(np.searchsorted(model.pieces, wanted), len(model.pieces) - 1)
            rows = np.flatnonzero(model.pieces[at] == wanted)
            cuts[end].append((end - n, rows, at[rows]))
    return cuts


def _forward(count: int, cuts: Cuts, chances: np.ndarray) -> np.ndarray:
    """Summed probability of the first bytes of each word, by number of bytes, word and language."""
    total = np.zeros((len(cuts), count, chances.shape[1]))
    total[0] = 1
    for end in range(1, len(cuts)):
        total[end] = total[end - 1] * BYTE_PROBABILITY
        for start, rows, at in cuts[end]:
            total[end, rows] += total[start, rows] * chances[at]
    return total


def _backward(sizes: np.ndarray, cuts: Cuts, chances: np.ndarray) -> np.ndarray:
    """Summed probability of what follows each position of each word."""
    total = np.zeros((len(cuts), len(sizes), chances.shape[1]))
    total[sizes, np.arange(len(sizes))] = 1
    for end in range(len(cuts) - 1, 0, -1):
        total[end - 1] += total[end] * BYTE_PROBABILITY
        for start, rows, at in cuts[end]:
            total[start, rows] += total[end, rows] * chances[at]
    return total


def _blocks(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, languages: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words as rows of bytes behind a mark, longest first, in blocks of bounded size: (order, bytes, sizes)."""
    order = np.argsort(-sizes, kind="stable")
    done = 0
    while done < len(order):
        width = int(sizes[order[done]])
        rows = order[done : done + max(1, 2_000_000 // ((width + 2) * (languages + 2)))]
        places = starts[rows, None] + np.arange(width)
        words = np.empty((len(rows), width + 1), np.uint8)
        words[:, 0] = _MARK
        words[:, 1:] = data[np.minimum(places, len(data) - 1)]
        yield rows, words, sizes[rows] + 1
        done += len(rows)


def word_scores(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Log-probability of each word in each language, over all its segmentations."""
    out = np.empty((len(starts), len(model.languages)))
    for rows, words, lengths in _blocks(data, starts, sizes, len(model.languages)):
        total = _forward(len(rows), _cut(words, lengths, model), model.chances)
        out[rows] = np.log(total[lengths, np.arange(len(rows))])
    return out


def _distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and size of each different word, then for each word of the text its number and its row."""
    starts, ends, rows = word_spans(data, offsets, LETTERS)
    if len(starts) and (ends - starts).max() > WORD_BYTES:
        parts = -(-(ends - starts) // WORD_BYTES)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, ends, rows = np.repeat(starts, parts) + nth * WORD_BYTES, np.repeat(ends, parts), np.repeat(rows, parts)
        ends = np.minimum(ends, starts + WORD_BYTES)
    _, first, number = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    return starts[first], (ends - starts)[first], number, rows


def learn(labelled: DataFrame, model_path: str | None = None, rounds: int = 3) -> LanguageModel:
    """Fit piece probabilities from ``text`` and ``lang`` of all labelled rows.

    Each different word is fitted once, with its number; the counts travel as one row per language and piece.
    """
    labelled = labelled.where("lang is not null and text is not null").select(F.lower("text").alias("text"), "lang")
    languages = sorted(r.lang for r in labelled.select("lang").distinct().collect())
    pieces, lengths = vocabulary(model_path)
    model = LanguageModel(languages, pieces, lengths, np.full((len(pieces), max(1, len(languages))), 1 / len(pieces)))
    if not languages:
        return model

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", TEXT_BYTES):
            data, offsets = utf8(part.column("text"))
            starts, lengths, number, rows = _distinct_words(data, offsets)
            lang = np.array([languages.index(x) for x in part.column("lang").to_pylist()])
            cells, n = np.unique(number * len(languages) + lang[rows], return_counts=True)
            texts = [data[a : a + b].tobytes() for a, b in zip(starts, lengths)]
            yield pa.record_batch({"word": pa.array([texts[i] for i in cells // len(languages)], pa.binary()), "lang": cells % len(languages), "n": n})

    words = tables.written(
        labelled.mapInArrow(words_of, "word binary, lang long, n long").groupBy("word", "lang").agg(F.sum("n").alias("n")), "language-words"
    )
    for _ in range(rounds):
        counts = np.full(model.chances.shape, 0.01)
        for r in words.mapInArrow(_expected(model), "lang long, piece long, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toLocalIterator():
            counts[r.piece, r.lang] += r.n
        model.chances = counts / counts.sum(axis=0)
    return model


def _expected(model: LanguageModel):
    """How often each piece is expected in the words of each language, under the present probabilities."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(model.chances.shape)
        for batch in batches:
            data, offsets = utf8(batch.column("word"))
            lang, n = batch.column("lang").to_numpy(), batch.column("n").to_numpy()
            for rows, words, sizes in _blocks(data, offsets[:-1], np.diff(offsets), len(model.languages)):
                cuts, every = _cut(words, sizes, model), np.arange(len(rows))
                before, after = _forward(len(rows), cuts, model.chances), _backward(sizes, cuts, model.chances)
                own = lang[rows]
                weight = n[rows] / before[sizes, every, own]
                for end, found in enumerate(cuts):
                    for start, hit, at in found:
                        k = own[hit]
                        np.add.at(counts, (at, k), before[start, hit, k] * model.chances[at, k] * after[end, hit, k] * weight[hit])
        piece, lang = np.nonzero(counts)
        yield pa.record_batch({"lang": lang, "piece": piece, "n": counts[piece, lang]})

    return run


def _text_scores(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each text in each language, and its number of bytes of letters."""
    data, offsets = utf8(column)
    total = np.zeros((len(column), max(1, len(model.languages))))
    starts, sizes, number, rows = _distinct_words(data, offsets)
    if len(starts) and model.languages:
        scores = word_scores(data, starts, sizes, model)
        for k in range(len(model.languages)):
            total[:, k] = np.bincount(rows, scores[number, k], len(column))
    return total, np.bincount(rows, sizes[number], len(column)).astype(np.int64)


def floors(labelled: DataFrame, model: LanguageModel) -> dict[str, float]:
    """For each language the least log-probability per byte at which a text still counts as written in it.

    It lies between what all of its labelled texts reach in it and what they reach in the likeliest other language, at
    three quarters of the way: texts of an unknown language are about as unlikely as those of another known one.
    With a single language there is nothing to compare, and no floor.
    """
    if len(model.languages) < 2:
        return dict.fromkeys(model.languages, float("-inf"))
    labelled = labelled.where(F.col("lang").isin(model.languages) & F.col("text").isNotNull()).select(F.lower("text").alias("text"), "lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", TEXT_BYTES):
            total, size = _text_scores(part.column("text"), model)
            own = (np.arange(part.num_rows), np.array([model.languages.index(x) for x in part.column("lang").to_pylist()], int))
            inside = total[own]
            total[own] = -np.inf
            size = np.maximum(size, 1)
            yield pa.record_batch({"lang": part.column("lang"), "own": inside / size, "other": total.max(axis=1) / size, "size": size})

    typical = [F.percentile_approx(c, 0.5).alias(c) for c in ("own", "other")]
    found = labelled.mapInArrow(run, "lang string, own double, other double, size long").where("size > 1")
    return {r.lang: 0.25 * r.own + 0.75 * r.other for r in found.groupBy("lang").agg(*typical).collect()}


def identify(docs: DataFrame, model: LanguageModel, language: str = "lang_pred", score: str = "score", fit: str = "fit") -> DataFrame:
    """``docs`` with the predicted ``language``, its ``score`` and its ``fit``.

    The score is the probability of that language among the known ones, the fit the log-probability per byte of
    letters in it, which tells texts of an unknown language.
    """
    columns = [c for c in docs.columns if c not in (language, score, fit)]
    found = docs.select(*[docs[c] for c in columns], F.lower("text").alias("_lower"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    schema = docs.select(*[docs[c] for c in columns]).schema.add(language, "string").add(score, "double").add(fit, "double")
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_lower", TEXT_BYTES):
            total, size = _text_scores(part.column("_lower"), model)
            known = part.column("_letters").to_numpy(zero_copy_only=False) & bool(model.languages)
            chance = np.exp(total - total.max(axis=1, keepdims=True))
            sure = np.where(known, (chance / chance.sum(axis=1, keepdims=True)).max(axis=1), 0.0)
            best = np.where(known, total.argmax(axis=1), len(names) - 1)
            yield pa.RecordBatch.from_arrays(
                [*[part.column(c) for c in columns], pa.array(names[best], pa.string()), pa.array(sure), pa.array(total.max(axis=1) / np.maximum(size, 1))],
                [*columns, language, score, fit],
            )

    return found.mapInArrow(predict, schema)


def keep_known_languages(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without texts of no known language; languages are learned from the labelled rows among them."""
    model = learn(docs)
    found = identify(docs, model, "_language", "_sure", "_fit")
    fits = reduce(lambda other, x: other | ((F.col("_language") == x[0]) & (F.col("_fit") >= x[1])), floors(docs, model).items(), F.lit(False))
    return found.where(fits & (F.col("_sure") >= least)).select(*docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them, by a hash of the id, are held out from learning."""
    docs = tables.documents(spark, folder).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
