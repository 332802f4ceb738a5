"""Readers for the landed tables the library works on.

Every table is read by name from a folder holding one Parquet dataset per
table (``<folder>/<name>.parquet``).  Reads are lazy: Catalyst prunes the
columns and pushes filters into the Parquet scan of each query.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_PRICE_COLUMNS = [
    "symbol", "date", "open", "high", "low", "close", "volume",
    "sp500", "dow_jones", "usd_index", "gold_etf", "oil_etf",
]
COMPANION_COLUMNS = ["sp500", "dow_jones", "usd_index", "gold_etf", "oil_etf"]

RAW_PRICE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_PRICE_COLUMNS]
    + [
        T.StructField("_file_name", T.StringType()),
        T.StructField("_loaded_at", T.TimestampNTZType()),
        T.StructField("_run_id", T.StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``folder``, one file or a folder of files."""
    return spark.read.parquet(table_path(folder, name))


def market_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "market_raw")


def market_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "market_updates")


def indicator_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "indicator_raw")


def production_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "production_lines")


def market_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "market_events")


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_log")
