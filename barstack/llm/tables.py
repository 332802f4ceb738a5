"""Written intermediate tables, and joins whose small side is checked before it is sent around."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barstack.session import fresh_dir

#: Most rows of a table that is sent to every executor.
BROADCAST_ROWS = 100_000
#: Bits that stand for ids when rows are sifted: 16 MB at most, however many ids there are.
SIFT_BITS = 1 << 27
#: Most rows of 64 bits that stand for hashes when rows are sieved.
SIEVE_ROWS = 1 << 20


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Later steps start from files that every executor sees, so a lost executor
    costs its running tasks and never the steps before.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table for broadcast if it has at most ``limit`` rows; else leave the join to Spark."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def sifted(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``doc_id`` is in ``ids``, and few others, found without moving ``df``.

    Each id marks one bit, and the bits go to every executor. Two ids can share a bit, so a join has to follow;
    it then moves little more than the rows it needs. The more ids there are, the less is left out.
    """
    at = F.pmod(F.xxhash64("doc_id"), F.lit(SIFT_BITS))
    bucket, bit = F.bitmap_bucket_number(at).alias("_bucket"), F.bitmap_bit_position(at).alias("_bit")
    marks = ids.select(bucket, bit).repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = df.select(*df.columns, bucket, bit).join(F.broadcast(marks), "_bucket")
    return marked.where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1).select(*df.columns)


def sieved(df: DataFrame, keys: DataFrame, always: Column | None = None) -> DataFrame:
    """Rows of ``df`` whose hash ``key`` is in ``keys``, those with ``always``, and few others, found without moving ``df``.

    Each key marks one of 64 bits in one of at most ``SIEVE_ROWS`` rows, which go to every executor. Two keys can share a
    bit, so a join has to follow.
    """
    row, bit = F.pmod("key", F.lit(SIEVE_ROWS)).alias("_row"), F.expr("cast(shiftright(key, 40) & 63 as int)")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_mark")
    marks = keys.select(row, mark).groupBy("_row").agg(F.bit_or("_mark").alias("_marks"))
    marked = F.getbit("_marks", bit) == 1
    return df.withColumn("_row", row).join(F.broadcast(marks), "_row", "left").where(marked if always is None else marked | always).select(*df.columns)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")
