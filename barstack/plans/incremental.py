"""Incremental jobs: streaming append, merges of correction loads and as-of snapshots.

Stream jobs run with an available-now trigger over the landed tables and
return the resulting table; their sinks and checkpoints live under a fresh
folder of the session's shared scratch area.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barstack.operators.staging import staged_bars
from barstack.session import fresh_dir
from barstack.sources import tables
from barstack.streaming import merge, streams

REFRESH_COLUMNS = [
    "symbol", "trade_date", "open", "high", "low", "close", "volume", "year", "quarter", "month", "month_name",
    "year_quarter", "year_month", "is_weekday", "daily_range", "pct_change", "ma_7", "ma_30", "ma_90",
    "prev_close", "day_change", "volatility_7",
]


def stream_clean_append(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "append")
    target = os.path.join(root, "staged_stream")
    query = streams.stream_clean_append(
        streams.raw_stream(spark, folder, "market_raw"), target, os.path.join(root, "checkpoint")
    )
    query.awaitTermination()
    return spark.read.parquet(target)


def upsert_bars(spark: SparkSession, folder: str) -> DataFrame:
    target = staged_bars(tables.market_raw(spark, folder))
    merged = os.path.join(fresh_dir(spark, "upsert"), "staged_bars")
    merge.upsert_bars(target, tables.market_updates(spark, folder)).write.parquet(merged)
    return spark.read.parquet(merged)


def stream_upsert_bars(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "upsert")
    table = streams.BucketedTable(spark, os.path.join(root, "staged_bars"))
    table.write(staged_bars(tables.market_raw(spark, folder), bucket=table.bucket), 0)
    query = streams.stream_upsert(
        streams.raw_stream(spark, folder, "market_updates"), table, os.path.join(root, "checkpoint")
    )
    query.awaitTermination()
    return table.read()


def stream_refresh(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "refresh")
    bars = streams.BucketedTable(spark, os.path.join(root, "staged_bars"))
    fact = streams.BucketedTable(spark, os.path.join(root, "market_fact"))
    bars.write(staged_bars(tables.market_raw(spark, folder), bucket=bars.bucket), 0)
    fact.write(streams.bucketed_fact(bars), 0)
    query = streams.stream_refresh(
        streams.raw_stream(spark, folder, "market_updates"), bars, fact,
        os.path.join(root, "quality_log"), os.path.join(root, "checkpoint"),
    )
    query.awaitTermination()
    return fact.read().select(*REFRESH_COLUMNS)


def snapshot_as_of(spark: SparkSession, folder: str, as_of: str = "2016-06-30 00:00:00") -> DataFrame:
    history = [tables.market_raw(spark, folder), tables.market_updates(spark, folder)]
    return merge.snapshot_as_of(history, as_of).select(
        "symbol", "trade_date", "open", "high", "low", "close", "volume", "_file_name", "_loaded_at"
    )
