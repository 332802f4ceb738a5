"""Align the tokens that two tokenizers make of the same text, and count which tokens go together.

Both tokenizers cut a text into byte ranges. Where ranges of both end together, the text can be cut; what
lies between two such cuts is a group of tokens that stand for the same bytes. The cuts are found by
divide and conquer: take a common end near the middle, found by bisection, and go on with both halves,
until a part has no common end inside.

Neither tokenizer lets a token reach over the start of a run of spaces behind a visible character, so
texts are cut there first and every different stretch of a slice is encoded and aligned once.

Two tokens are linked where their byte ranges overlap. How often each pair of ids is linked in all texts
is counted by Spark; the counts are looked up in parts small enough to be sent to every executor.

Defined cases: texts that are null or empty, or that a tokenizer doesn't give back byte by byte, have no
tokens. Strings of special tokens inside a text are plain text. Rows are kept apart even if they repeat
an id.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barstack.llm import piece_codec, piece_model, tables
from barstack.llm.text_arrays import slices, span_hashes, utf8

SLICE_BYTES = 1 << 20
#: Most rows of the pair counts that are sent to every executor at once.
PAIR_ROWS = 2_000_000
#: Different stretches that are encoded as one text.
TOGETHER = 256
COLUMNS = ["n_a", "n_b", "n_groups", "groups_sha256", "a", "b"]
SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, a array<int>, b array<int>"


def default_byte_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_tokens(content: bytes) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for.

    Its entries write printable Latin-1 characters as themselves and the other bytes, in order, as the
    characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    made = json.loads(content)
    entries = made["model"]["vocab"] | {t["content"]: t["id"] for t in made["added_tokens"]}
    tokens = [b""] * (max(entries.values()) + 1)
    for text, number in entries.items():
        tokens[number] = bytes(byte[c] for c in text)
    return tokens


def piece_tokens(model: piece_model.PieceModel) -> list[bytes]:
    """The bytes that each piece stands for."""
    return [bytes([int(t[3:5], 16)]) if kind == piece_model.BYTE else t.replace(piece_model.SPACE_MARK, " ").encode() for t, _, kind in model.pieces]


def common_ends(a: np.ndarray, b: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of the rising byte ends ``a`` are in ``b`` as well; those at places ``last`` are known to be.

    All parts between known common ends are worked on at once: each tries the end in its middle, then its
    neighbours one by one, and is halved at the first that bisection finds in ``b``.
    """
    common = np.zeros(len(a), bool)
    common[last] = True
    high = np.flatnonzero(common)
    low = np.concatenate([[0], high[:-1] + 1])
    tried = np.zeros(len(low), np.int64)
    while len(low):
        left = tried < high - low
        low, high, tried = low[left], high[left], tried[left]
        i = (low + high - 1) // 2 + (tried + 1) // 2 * np.where(tried % 2, 1, -1)
        hit = b[np.searchsorted(b, a[i])] == a[i]
        common[i[hit]] = True
        low, high = np.concatenate([low[~hit], low[hit], i[hit] + 1]), np.concatenate([high[~hit], i[hit], high[hit]])
        tried = np.concatenate([tried[~hit] + 1, np.zeros(2 * hit.sum(), np.int64)])
    return common


class Side:
    """One tokenizer with the bytes of its tokens, and their ids as text with a comma or a mark behind."""

    def __init__(self, tokenizer: Tokenizer, tokens: list[bytes], mark: str):
        self.tokenizer, self.tokens = tokenizer, tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.written = [f"{i}{c}" for c in (",", mark) for i in range(len(tokens))]

    def encode(self, texts: list[bytes]) -> list[list[int]]:
        """The ids of each text, none if their bytes aren't those of the text."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]
        return [ids if b"".join([self.tokens[i] for i in ids]) == t else [] for t, ids in zip(texts, found)]

    def joined(self, found: list[list[int]], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end and the byte at which each ends; a text without ids gets one that covers it."""
        counts = np.array([len(ids) or 1 for ids in found])
        ids = np.fromiter(chain.from_iterable(ids or [0] for ids in found), np.int64, counts.sum())
        sizes = self.sizes[ids]
        empty = np.array([not ids for ids in found])
        sizes[(np.cumsum(counts) - 1)[empty]] = lengths[empty]
        return ids, np.cumsum(sizes)


class Aligner:
    """Aligns texts under two tokenizers; made once in each Python process from their files' bytes."""

    def __init__(self, byte_content: bytes, piece_content: bytes, threads: int):
        pieces = piece_codec.codec(piece_content, threads)
        if pieces.rewrite or not pieces.cuts:
            raise ValueError("the piece model rewrites texts or has pieces that reach over spaces")
        plain = Tokenizer.from_buffer(byte_content)
        plain.encode_special_tokens = True
        self.a = Side(plain, byte_tokens(byte_content), "|")
        self.b = Side(pieces.tokenizer, piece_tokens(pieces.model), ";")
        self.written = pa.array(self.a.written + self.b.written, pa.binary())

    def encode(self, data: bytes, limits: np.ndarray, open_end: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray], np.ndarray]:
        """Ids and byte ends under both tokenizers of stretches that lie end to end, and which of these fail.

        Many stretches are encoded as one text. A text ends behind a stretch with an ``open_end``, which might run
        into the next; if its tokens don't give it back, its stretches are tried alone.
        """
        last = open_end | (np.arange(1, len(limits)) % TOGETHER == 0)
        last[-1:] = True
        while True:
            cuts = np.concatenate([[0], limits[1:][last]])
            texts = [data[i:j] for i, j in zip(cuts[:-1], cuts[1:])]
            a, b = self.a.encode(texts), self.b.encode(texts)
            failed = np.array([not (x and y) for x, y in zip(a, b)], bool)
            alone = np.diff(np.flatnonzero(last), prepend=-1) == 1
            text_of = np.cumsum(last) - last
            if not (failed & ~alone).any():
                return self.a.joined(a, np.diff(cuts)), self.b.joined(b, np.diff(cuts)), failed[text_of]
            last |= failed[text_of]

    def align(self, column: pa.Array) -> pa.RecordBatch:
        """Counts, digest of the groups and linked ids of each text."""
        data, offsets = utf8(column)
        starts, ends = stretches(data, offsets)
        if not len(starts):
            return self._empty(len(column))
        rows = np.searchsorted(offsets, starts, side="right") - 1
        _, where, number = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        lengths = ends[where] - starts[where]
        limits = np.concatenate([[0], np.cumsum(lengths)])
        distinct = data[np.repeat(starts[where] - limits[:-1], lengths) + np.arange(limits[-1])]
        (a, a_end), (b, b_end), failed = self.encode(distinct.tobytes(), limits, ~_visible(distinct)[limits[1:]])

        a_upto, b_upto = np.searchsorted(a_end, limits, side="right"), np.searchsorted(b_end, limits, side="right")
        if (a_end[a_upto[1:] - 1] != limits[1:]).any() or (b_end[b_upto[1:] - 1] != limits[1:]).any():
            raise ValueError("a token reaches over the start of a run of spaces")
        a_cut = common_ends(a_end, b_end, a_upto[1:] - 1)
        b_cut = np.zeros(len(b), bool)
        b_cut[np.searchsorted(b_end, a_end[a_cut])] = True
        good = np.bincount(rows[failed[number]], minlength=len(column)) == 0
        good &= offsets[1:] > offsets[:-1]

        total = lambda each: pa.array(np.bincount(rows, each[number], len(column)).astype(np.int64) * good)
        n_groups = np.diff(np.concatenate([[0], np.cumsum(a_cut)])[a_upto])
        digests = self._digests(a, b, a_cut, b_cut, a_upto + b_upto, number, np.searchsorted(rows, np.arange(len(offsets))), good)

        # Every end of a token of either side closes one overlap of two tokens.
        links = np.union1d(a_end, b_end)
        bounds = np.searchsorted(links, limits, side="right")
        first, count = bounds[:-1][number], np.diff(bounds)[number] * good[rows]
        taken = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
        edges = pa.array(np.concatenate([[0], np.cumsum(np.bincount(rows, count, len(column)))]).astype(np.int32))
        linked = [ids[np.searchsorted(end, links)].astype(np.int32)[taken] for ids, end in ((a, a_end), (b, b_end))]
        lists = [pa.ListArray.from_arrays(edges, pa.array(side)) for side in linked]
        return pa.RecordBatch.from_arrays([total(np.diff(a_upto)), total(np.diff(b_upto)), total(n_groups), digests, *lists], COLUMNS)

    def _digests(self, a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray, upto: np.ndarray, number: np.ndarray, limits: np.ndarray, good: np.ndarray) -> pa.Array:
        """SHA-256 of each text's groups, written as ids of ``a``, a bar, ids of ``b``, with semicolons between groups."""
        place = np.empty(len(a) + len(b), np.int64)
        a_before, b_before = np.flatnonzero(a_cut) + 1, np.concatenate([[0], np.flatnonzero(b_cut) + 1])
        place[np.arange(len(a)) + b_before[np.cumsum(a_cut) - a_cut]] = a + a_cut * len(self.a.tokens)
        place[np.arange(len(b)) + a_before[np.cumsum(b_cut) - b_cut]] = b + b_cut * len(self.b.tokens) + len(self.a.written)
        _, ends, text = self.written.take(pa.array(place)).buffers()
        edges = np.frombuffer(ends, np.int32)[upto]
        written = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), text]).take(pa.array(number))
        _, ends, text = written.buffers()
        edges, text = np.frombuffer(ends, np.int32)[limits], memoryview(text)
        return pa.array([sha256(text[i : j - 1]).hexdigest() if ok else "" for i, j, ok in zip(edges[:-1], edges[1:], good)], pa.string())

    @staticmethod
    def _empty(n: int) -> pa.RecordBatch:
        zeros, lists = pa.array(np.zeros(n, np.int64)), pa.array([[]] * n, pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays([zeros, zeros, zeros, pa.array([""] * n, pa.string()), lists, lists], COLUMNS)


def _visible(data: np.ndarray) -> np.ndarray:
    """For each place, the one behind the last byte too, whether a visible character ends there.

    Only ASCII characters and those of two bytes from U+00C0 on are taken for visible, since some longer ones are spaces.
    """
    visible = np.zeros(len(data) + 1, bool)
    visible[1:] = (data > 0x20) & (data < 0x7F)
    visible[2:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    return visible


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the parts of texts that begin at a space behind a visible character."""
    cut = (data == 0x20) & _visible(data)[:-1]
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data))[: len(starts)]


@lru_cache(1)
def _aligner(byte_content: bytes, piece_content: bytes, threads: int) -> Aligner:
    return Aligner(byte_content, piece_content, threads)


def align(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None, threads: int = 2) -> DataFrame:
    """Numbers of tokens and groups of each text behind a space, a digest of the groups, and the linked ids ``a`` and ``b``."""
    with open(byte_path or default_byte_path(), "rb") as one, open(piece_path or piece_model.default_model_path(), "rb") as other:
        contents = one.read(), other.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            made = _aligner(*contents, threads).align(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *made.columns], ["doc_id", *COLUMNS])

    text = F.when(F.col("text") != "", F.concat(F.lit(" "), F.col("text")))
    return docs.select("doc_id", text.alias("text")).mapInArrow(run, SCHEMA)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each two ids are linked, ``n``, and whether no other ``a`` is linked with that ``b`` more often."""
    linked = aligned.select(F.inline(F.arrays_zip("a", "b")))
    pairs = tables.written(linked.groupBy("a", "b").agg(F.count("*").alias("n")), "token-pairs")
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))
    return pairs.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned``, a written table with a column ``row`` that tells its rows apart, with what its links add up to."""
    counts = tables.written(pair_counts(aligned), "pair-counts")
    parts = max(1, -(-counts.count() // PAIR_ROWS))
    links = aligned.select("row", F.inline(F.arrays_zip("a", "b")))
    of_part = lambda i: F.broadcast(counts.where(F.pmod(F.xxhash64("a", "b"), F.lit(parts)) == i))
    found = [links.join(of_part(i), ["a", "b"]).groupBy("row").agg(F.count("*").alias("n_links"), F.sum("best").alias("n_best"), F.sum("n").alias("count_sum")) for i in range(parts)]
    sums = reduce(DataFrame.union, found).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")])
    return aligned.drop("a", "b").join(sums, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"]).drop("row")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens under a byte-level and a piece vocabulary, in groups and links."""
    aligned = align(tables.documents(spark, folder)).withColumn("row", F.monotonically_increasing_id())
    found = with_link_counts(tables.written(aligned, "aligned-tokens"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
