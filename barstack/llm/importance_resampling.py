"""Draw documents so that their word runs are spread like those of a target corpus.

A feature is a run of one to ``LONGEST`` words; a CRC puts it in one of ``BUCKETS`` buckets. A bucket
gains what the target has more of it than the documents, and a document weighs the sum of its
features' gains. Random noise that depends on nothing but the document's id and a seed turns the
highest scores into a sample without replacement.

Texts are read as whole Arrow columns. Words become numbers by dictionary encoding, a longer run is
the number of the run before it paired with the next word, and only distinct pairs get a checksum,
which is put together from those of their parts. Counts travel as one number for each bucket.

Defined cases: a null or empty text has no features, weighs 0 and is never drawn; so is a row without
``doc_id``, whose score is null. Rows that repeat an id score alike and take a rank each. Without
target texts all features of a bucket gain by its rarity alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barstack.llm import tables
from barstack.llm.text_arrays import slices

BUCKETS = 10_000
LONGEST = 3
#: What lies between words once A to Z are in lower case.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@lru_cache(1)
def _zero_bytes() -> list[np.ndarray]:
    """What 1, 2, 4, ... zero bytes behind a text do to its CRC-32, as tables for each of its four bytes."""
    table = np.array([zlib.crc32(bytes([i ^ 0xFF])) for i in range(256)], np.uint32) ^ np.uint32(0xFF000000)
    values = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    steps = [table[values & np.uint32(255)] ^ (values >> np.uint32(8))]
    while len(steps) < 32:
        steps.append(_apply(steps[-1], steps[-1]))
    return steps


def _apply(step: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return step[0][crc & 255] ^ step[1][(crc >> 8) & 255] ^ step[2][(crc >> 16) & 255] ^ step[3][crc >> 24]


def joined_crc(left: np.ndarray, right: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of texts end to end, from those of both parts and the right part's size in bytes."""
    crc = left.copy()
    for bit in range(int(sizes.max(initial=0)).bit_length()):
        longer = np.flatnonzero(sizes >> bit & 1)
        crc[longer] = _apply(_zero_bytes()[bit], crc[longer])
    return crc ^ right


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... words: the row that each occurrence belongs to, and its bucket."""
    parts = pc.split_pattern_regex(pc.ascii_lower(column), BETWEEN)
    words, lengths = pc.list_flatten(parts), pc.fill_null(pc.list_value_length(parts), 0)
    filled = pc.greater(pc.binary_length(words), 0)
    rows = np.repeat(np.arange(len(column)), lengths.to_numpy())[filled.to_numpy(zero_copy_only=False)]
    coded = words.filter(filled).dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_pylist()
    behind = np.array([zlib.crc32(w, zlib.crc32(b" ")) for w in distinct], np.uint32)
    sizes = np.array([len(w) + 1 for w in distinct], np.int64)
    number = coded.indices.to_numpy().astype(np.int64)

    crcs, runs, at = np.array([zlib.crc32(w) for w in distinct], np.uint32), number, np.arange(len(number))
    for n in range(1, LONGEST + 1):
        yield rows[at], (crcs % BUCKETS).astype(np.int64)[runs]
        going_on = at[: np.searchsorted(at, len(rows) - n)]
        going_on = rows[going_on + n] == rows[going_on]
        at, runs = at[: len(going_on)][going_on], runs[: len(going_on)][going_on]
        pairs = pa.array(runs * len(distinct) + number[at + n]).dictionary_encode()
        run, word = np.divmod(pairs.dictionary.to_numpy(), max(1, len(distinct)))
        crcs, runs = joined_crc(crcs[run], behind[word], sizes[word]), pairs.indices.to_numpy().astype(np.int64)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for part in slices(batches, "text"):
            for _, buckets in features(part.column("text")):
                found += np.bincount(buckets, minlength=BUCKETS)
        bucket = np.flatnonzero(found)
        yield pa.record_batch({"bucket": bucket, "n": found[bucket]})

    total = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[total.column("bucket").to_numpy()] = total.column("n").to_numpy()
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    s, t = documents.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weighed(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            counts, weight = [], np.zeros(part.num_rows)
            for rows, buckets in features(part.column("text")):
                counts.append(np.bincount(rows, minlength=part.num_rows))
                weight += np.bincount(rows, gain[buckets], part.num_rows)
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_words": counts[0], "n_features": sum(counts), "weight": weight.astype(np.int64)})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def drawn(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` with ``rank`` 1, 2, ... for the ``percent`` of eligible rows that score highest, null for others.

    Rows are dealt by ranges of the order, so each task ranks its own range behind those before it.
    """
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id")]
    dealt = tables.written(scored.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "score-ranges")
    sizes = dealt.groupBy("range").agg(F.count("*").alias("n"), F.count_if("eligible").alias("n_eligible"))
    before = F.sum("n").over(Window.orderBy("range")) - F.col("n")
    wanted = F.floor(F.sum("n_eligible").over(Window.partitionBy()) * percent / 100)
    placed = dealt.join(F.broadcast(sizes.select("range", before.alias("before"), wanted.alias("wanted"))), "range")
    rank = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return placed.withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= F.col("wanted"), F.col("rank"))).drop("range", "before", "wanted")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Score all ``docs`` by their likeness to the ``target`` texts and draw ``percent`` of those with enough words.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score``, ``eligible`` and ``rank`` (null if not drawn).
    """
    found = tables.written(weighed(docs, gains(bucket_counts(docs), bucket_counts(target))), "weights")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    eligible = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    return drawn(found.withColumn("score", F.col("weight") + noise).withColumn("eligible", eligible), percent)


def sampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents scored against the benchmark texts, with the rank of the 5% that are drawn."""
    found = resample(tables.documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
