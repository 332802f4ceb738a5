r"""Find passages of benchmark items in documents, word for word, by a prefix-filtered set join.

An item is cut into windows of ``WINDOW`` consecutive words (a shorter item is one window). A
document that holds a window holds all its shingles, so it is enough to look for the one that is
rarest in the documents. What remains are few places where a window may stand; its length and the
shingle's position in it say where it would start and end, and there the words are compared.

Documents are read twice: first to count the benchmark's shingles, then to find the rarest of each
window. A sieve of bits leaves out nearly all other shingles as they are read, and the words around a
place go with it, so no text is moved to compare them. A window with a shingle that no document has is
given up at once. Windows name the group of items that have them; the items' ids join last, once for
each document.

Words are compared with A to Z in lower case. Defined cases: a null text, or one without words, has no
words and is in nothing; an item without words matches nothing. A null ``item_id`` isn't reported,
but its text counts. Rows that repeat a ``doc_id`` are compared each with its own text.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barstack.llm import tables

#: What stands between words: all of ASCII but digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10
SHINGLE = 5


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN), "")


def plain(words: Column) -> Column:
    """Words joined by a space, A to Z in lower case."""
    return F.translate(F.array_join(words, " "), string.ascii_uppercase, string.ascii_lowercase)


def shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """``texts`` with a row for each run of ``widths`` words: a hash ``key`` of it and the number ``at`` of words before it.

    ``_words`` has all words of the text. The hash is taken of upper-case words, for case is told apart when words are compared.
    Runs that would end behind the text have no key. The ``head`` row is there once for every text, even without words.
    """
    words = texts.withColumn("_words", words_of(F.col("text"))).drop("text")
    hashed = words.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(F.upper(w))))
    # The outer form, for the other one makes Spark compute all hashes twice, first to leave out texts without words.
    placed = hashed.select("*", F.posexplode_outer("_hashes").alias("at", "_first"))
    key = lambda width: F.when(
        F.col("at") + width <= F.size("_hashes"), F.xxhash64(F.lit(width), "_first", *[F.get("_hashes", F.col("at") + i) for i in range(1, width)])
    )
    if len(widths) == 1:
        keyed = placed.select("*", F.lit(0).alias("_nth"), key(widths[0]).alias("key"))
    else:
        keyed = placed.select("*", F.posexplode(F.array(*map(key, widths))).alias("_nth", "key"))
    return keyed.withColumn("head", (F.coalesce("at", F.lit(0)) == 0) & (F.col("_nth") == 0)).drop("_hashes", "_first", "_nth")


def windows(items: DataFrame) -> DataFrame:
    """Distinct windows of all items: ``window`` (its text), ``length`` in words, and the ``items`` that have it."""
    words = items.select("item_id", words_of(F.col("text")).alias("_words")).where(F.size("_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - (WINDOW - 1), F.lit(1)))
    cut = words.select("item_id", "_words", F.explode(starts).alias("_start")).select("item_id", F.slice("_words", F.col("_start"), WINDOW).alias("_part"))
    return cut.groupBy(plain(F.col("_part")).alias("window"), F.size("_part").alias("length")).agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def _window_shingles(wanted: DataFrame, widths: list[int]) -> DataFrame:
    """The shingles of each window: their ``key`` and how many words stand before them (``offset``)."""
    own = [shingles(wanted.where(F.least("length", F.lit(SHINGLE)) == w).withColumn("text", F.col("window")), [w]) for w in widths]
    return reduce(DataFrame.unionByName, own).where("key is not null").select("window", "length", "owners", "key", F.col("at").alias("offset"))


def _scanned(docs: DataFrame, prefix: DataFrame, widths: list[int]) -> DataFrame:
    """Where the documents have a window's rarest shingle, with the words around it, of which ``before`` stand before it.

    A document's ``head`` row is always there; it tells ``n_words``.
    """
    before = F.least("at", F.lit(WINDOW - SHINGLE))
    found = tables.sieved(shingles(docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text"), widths), prefix, F.col("head"))
    return found.select(
        "doc_id", "text_id", "head", F.size("_words").cast("long").alias("n_words"), "key", "at", before.alias("before"),
        F.slice("_words", F.col("at") - before + 1, before + WINDOW).alias("around"),
    )


def _covered(spans: Column) -> Column:
    """How many words lie in at least one of the spans, which are sorted by their start."""
    return F.aggregate(
        spans,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, x: F.struct(
            F.greatest(done["end"], x["start"] + x["length"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), x["start"] + x["length"] - F.greatest(x["start"], done["end"]))).alias("n"),
        ),
        lambda done: done["n"],
    )


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, the ``spans`` of words that stand in a benchmark item, ``n_hit`` and the ``items``' ids."""
    owners = F.sha2(F.to_json(F.struct(F.sort_array("items").alias("items"))), 256)
    wanted = tables.written(windows(items).withColumn("owners", owners), "benchmark-windows")
    widths = sorted(r[0] for r in wanted.select(F.least("length", F.lit(SHINGLE))).distinct().collect()) or [SHINGLE]
    parts = tables.written(_window_shingles(wanted, widths), "benchmark-shingles")

    counts = tables.sieved(shingles(docs.select("text"), widths).select("key"), parts).groupBy("key").agg(F.count("*").alias("n"))
    counted = parts.join(counts, "key")
    # A window that lacks one of its shingles in the documents isn't in them.
    whole = F.count("*") == F.first("length") - F.least(F.first("length"), F.lit(SHINGLE)) + 1
    rarest = counted.groupBy("window", "owners").agg(F.first("length").alias("length"), F.min(F.struct("n", "key", "offset")).alias("rarest"), whole.alias("whole"))
    prefix = tables.written(rarest.where("whole").select("window", "length", "owners", "rarest.key", "rarest.offset"), "benchmark-prefixes")

    scanned = tables.written(_scanned(docs, prefix, widths), "benchmark-places")
    near = scanned.join(tables.small(prefix), "key")
    words = F.when(F.col("before") >= F.col("offset"), F.slice("around", F.greatest(F.col("before") - F.col("offset"), F.lit(0)) + 1, F.col("length")))
    span = F.struct((F.col("at") - F.col("offset")).cast("int").alias("start"), "length")
    hit = near.where(plain(words) == F.col("window")).select("doc_id", "text_id", span.alias("span"), "owners")
    spans = hit.groupBy("doc_id", "text_id").agg(F.sort_array(F.collect_set("span")).alias("_spans"))
    ids = hit.select("doc_id", "text_id", "owners").distinct().join(wanted.select("owners", "items").dropDuplicates(["owners"]), "owners")
    ids = ids.groupBy("doc_id", "text_id").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("_items"))

    every = scanned.where("head").select("doc_id", "text_id", "n_words").join(spans.join(ids, ["doc_id", "text_id"]), ["doc_id", "text_id"], "left")
    every = every.withColumn("spans", F.coalesce("_spans", F.array()))
    return every.select("doc_id", "n_words", "spans", _covered(F.col("spans")).cast("long").alias("n_hit"), F.coalesce("_items", F.array()).alias("items"))


def decontaminate(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a passage of a benchmark item."""
    hit = find_benchmark_passages(docs, items).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the words and items of the benchmark that it holds."""
    found = find_benchmark_passages(tables.documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
