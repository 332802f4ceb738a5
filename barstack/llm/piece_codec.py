"""Encode and decode text with a SentencePiece model, on the tokenizers library.

The model file is parsed and its encoder rebuilt: normaliser, mark for spaces, merges (or
unigram scores) and bytes for characters without a piece. No piece of usual models reaches
over the start of a run of spaces or over a line break, so a text is cut there and every
different stretch is encoded once, by several threads, and remembered for later batches. Models
with a piece that does are used on uncut texts.

The SentencePiece library itself encodes every different stretch as well; a difference stops
the job. ``exact`` tells for each text whether decoding its ids gives it back.

Defined cases: a null text has null ids, an empty text none. With a model that rewrites
characters or drops spaces, ids follow the rewritten text and ``exact`` tells the difference.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

from barstack.llm import piece_model, tables
from barstack.llm.piece_model import SPACE_MARK, PieceModel
from barstack.llm.text_arrays import slices, span_hashes, utf8

#: Bytes of text that are encoded at once; the encoder keeps far more for each new stretch than its ids until all are done.
BATCH_BYTES = 1 << 18
#: How many stretches, and ids in them, a process remembers; with more it starts anew.
KNOWN_STRETCHES = 400_000
KNOWN_IDS = 4_000_000
#: Behind a model file, this sets its ``add_dummy_prefix`` and ``remove_extra_whitespaces`` to false.
AS_IS = b"\x1a\x04\x18\x00\x20\x00"


def merges(model: PieceModel) -> list[tuple[str, str]]:
    """Pairs of pieces that join to a piece, in the order in which the model prefers the result."""
    known = {text for text, _, kind in model.pieces if kind == piece_model.NORMAL}
    ranked = sorted((p for p in model.pieces if p[2] == piece_model.NORMAL), key=lambda p: -p[1])
    return [(t[:i], t[i:]) for t, _, _ in ranked for i in range(1, len(t)) if t[:i] in known and t[i:] in known]


def backend(model: PieceModel) -> Tokenizer:
    """The encoder proper, for text that is already normalised and starts with its own space."""
    kinds = [kind for _, _, kind in model.pieces]
    unknown = kinds.index(piece_model.UNKNOWN)
    if model.model_type == piece_model.UNIGRAM:
        core = models.Unigram([(t, s) for t, s, _ in model.pieces], unk_id=unknown, byte_fallback=model.byte_fallback)
    elif model.model_type == piece_model.BPE:
        ids = {t: i for i, (t, _, _) in enumerate(model.pieces)}
        core = models.BPE(ids, merges(model), unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        raise ValueError(f"model type {model.model_type} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARK)
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE_MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
    tokenizer.add_tokens([AddedToken(t) for t, _, kind in model.pieces if kind == piece_model.USER_DEFINED])
    return tokenizer


class Stretches:
    """The ids of stretches of text: sorted hashes ``keys``, and for each its ``places`` and ``sizes`` in ``ids``."""

    def __init__(self):
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.places, self.sizes, self.differs = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def has(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys

    def add(self, keys: np.ndarray, ids: list[list[int]], differs: np.ndarray) -> None:
        sizes = np.array([len(x) for x in ids], np.int64)
        places = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum()))
        self.keys = np.append(self.keys, keys)
        order = np.argsort(self.keys, kind="stable")
        self.keys = self.keys[order]
        self.places, self.sizes = np.append(self.places, places)[order], np.append(self.sizes, sizes)[order]
        self.differs = np.append(self.differs, differs)[order]


class Codec:
    """Encodes and decodes texts; made once in each Python process from the bytes of a model file."""

    def __init__(self, content: bytes):
        self.content = content
        self.model = piece_model.parse(content)
        self.tokenizer = backend(self.model)
        inner = [t for t, _, kind in self.model.pieces if kind in (piece_model.NORMAL, piece_model.USER_DEFINED)]
        # Unknown characters on both sides of a cut would share one id.
        self.cuts = self.model.byte_fallback and not any(SPACE_MARK in t.lstrip(SPACE_MARK) or " " in t or "\n" in t and len(t) > 1 for t in inner)
        steps = [normalizers.Precompiled(self.model.charsmap)] if self.model.charsmap else []
        if self.model.remove_extra_whitespaces:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
        self.rewrite = normalizers.Sequence(steps) if steps else None
        self.known = Stretches()

    @cached_property
    def original(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def unprefixed(self) -> sentencepiece.SentencePieceProcessor:
        """The original for stretches, which are normalised and have their own space where one belongs."""
        return sentencepiece.SentencePieceProcessor(model_proto=self.content + AS_IS)

    def encode(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The ids of each text, and whether they decode to that text."""
        same = np.ones(len(column), bool)
        if self.rewrite:
            before = column.to_pylist()
            column = pa.array([None if t is None else self.rewrite.normalize_str(t) for t in before], pa.string())
            same = np.array([a == b for a, b in zip(before, column.to_pylist())], bool)
        data, offsets = utf8(column)
        starts, ends = self._stretches(data, offsets)
        rows = np.searchsorted(offsets, starts, side="right") - 1
        first = np.isin(starts, offsets) & self.model.add_dummy_prefix
        hashes = span_hashes(data, starts, ends) ^ first.astype(np.uint64)
        keys, where, number = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known.keys) > KNOWN_STRETCHES or len(self.known.ids) > KNOWN_IDS:
            self.known = Stretches()
        new = ~self.known.has(keys)
        if new.any():
            texts = [" " * bool(first[i]) + data[starts[i] : ends[i]].tobytes().decode() for i in where[new]]
            ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            _compare(self.unprefixed, texts, ids)
            back = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
            self.known.add(keys[new], ids, np.array([a != b for a, b in zip(texts, back)], bool))
        at = np.searchsorted(self.known.keys, keys)[number]
        same[rows[self.known.differs[at]]] = False

        places, lengths = self.known.places[at], self.known.sizes[at]
        behind = np.cumsum(lengths) - lengths
        tokens = self.known.ids[np.repeat(places - behind, lengths) + np.arange(lengths.sum())]
        bounds = np.searchsorted(np.repeat(rows, lengths), np.arange(len(offsets)))
        missing = column.is_null().to_numpy(zero_copy_only=False)
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens), mask=pa.array(missing)), same

    def _stretches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        cut = np.zeros(len(data), bool)
        if self.cuts and len(data):
            space, line = data == 0x20, data == 0x0A
            cut = space | line
            cut[1:] &= ~(space[1:] & space[:-1])
            cut[1:] |= line[:-1]
        cut[heads] = True
        starts = np.flatnonzero(cut)
        return starts, np.append(starts[1:], len(data))[: len(starts)]

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The texts that lists of ids stand for."""
        texts = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        return [t.removeprefix(" ") for t in texts] if self.model.add_dummy_prefix else texts

    def check(self, texts: list[str], ids: list[list[int]]) -> None:
        """Raise if the SentencePiece library encodes a text otherwise."""
        _compare(self.original, texts, ids)


def _compare(library: sentencepiece.SentencePieceProcessor, texts: list[str], ids: list[list[int]]) -> None:
    for text, ours, theirs in zip(texts, ids, library.encode(texts, num_threads=1)):
        if ours != theirs:
            raise ValueError(f"the rebuilt encoder differs from the model on a text that starts with {text[:80]!r}")


@lru_cache(1)
def codec(content: bytes, threads: int) -> Codec:
    os.environ["TOKENIZERS_PARALLELISM"] = "true"
    os.environ["RAYON_NUM_THREADS"] = str(threads)
    return Codec(content)


def _content(path: str | None) -> bytes:
    with open(path or piece_model.default_model_path(), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model_path: str | None = None, threads: int = 2) -> DataFrame:
    """``docs`` with ``text`` replaced by its ``ids``, their number ``n_tokens`` and ``exact``."""
    content = _content(model_path)
    columns = [c for c in docs.columns if c not in ("text", "ids", "n_tokens", "exact")]
    docs = docs.select(*columns, "text")
    schema = docs.select(*columns).schema.add("ids", T.ArrayType(T.IntegerType())).add("n_tokens", "long").add("exact", "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(content, threads)
        for part in slices(batches, "text", BATCH_BYTES):
            ids, exact = tool.encode(part.column("text"))
            sizes = ids.value_lengths().cast(pa.int64()).fill_null(0)
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in columns], ids, sizes, pa.array(exact)], schema.names)

    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, model_path: str | None = None, threads: int = 2) -> DataFrame:
    """``encoded`` with ``ids`` replaced by the ``text`` they stand for."""
    content = _content(model_path)
    columns = [c for c in encoded.columns if c not in ("ids", "text")]
    encoded = encoded.select(*columns, "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(content, threads)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = part.column("ids").to_pylist()
                texts = [None if x is None else t for x, t in zip(ids, tool.decode([x or [] for x in ids]))]
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in columns], pa.array(texts, pa.string())], [*columns, "text"])

    return encoded.mapInArrow(run, encoded.select(*columns).schema.add("text", "string"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document."""
    return encode(tables.documents(spark, folder).select("doc_id", "text"))
