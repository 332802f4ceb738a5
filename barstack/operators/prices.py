"""Close-only cleaning of raw price rows for the monthly study.

Unlike the staged bars this path ignores low and high: it keeps any row
with a parseable date and a positive close, rounds the close to
``decimal(14,4)`` and picks one row per symbol and date by file name,
then load time, then close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barstack.functions.parsing import parse_trade_date, price_decimal, volume_number, volume_whole
from barstack.operators.staging import TRADE_DATE_SQL, latest_per_key

CLEAN_PRICE_COLUMNS = ["symbol", "trade_date", "close", "volume", "_file_name", "_run_id"]


def normalize_dates(raw: DataFrame) -> DataFrame:
    """Raw date text and the parsed trade date for every raw row."""
    return raw.select("symbol", "date", parse_trade_date("date").alias("trade_date"))


def normalize_volumes(raw: DataFrame) -> DataFrame:
    """Raw volume text and its numeric value for every raw row."""
    return raw.select("symbol", "volume", volume_number("volume").alias("volume_value"))


def clean_prices(raw: DataFrame) -> DataFrame:
    """One close and volume per symbol and trade date."""
    typed = raw.select(
        "symbol",
        parse_trade_date("date").alias("trade_date"),
        price_decimal("close").alias("close"),
        volume_whole("volume").alias("volume"),
        "_file_name", "_loaded_at", "_run_id",
    ).filter(F.col("trade_date").isNotNull() & (F.col("close") > 0))
    order = ["_file_name", "_loaded_at", "close", "volume", "_run_id"]
    return latest_per_key(typed, ["symbol", "trade_date"], order, CLEAN_PRICE_COLUMNS + ["_loaded_at"]).select(
        *CLEAN_PRICE_COLUMNS
    )


def flag_outliers(clean: DataFrame, z: float = 3.0) -> DataFrame:
    """Flag, and keep, closes more than ``z`` deviations from the symbol's whole-history mean."""
    whole = Window.partitionBy("symbol")
    c = F.col("close").cast("double")
    sd = F.stddev_samp(c).over(whole)
    dev = F.abs(c - F.avg(c).over(whole))
    flag = F.when((sd > 0) & (dev > z * sd), True).otherwise(False)
    return clean.select("symbol", "trade_date", "close", "volume", flag.alias("is_outlier"))


def monthly_price_stats(clean: DataFrame) -> DataFrame:
    """Mean close, volatility (deviation over mean) and summed volume per symbol and month."""
    c = F.col("close").cast("double")
    mean = F.avg(c)
    return clean.groupBy("symbol", F.trunc("trade_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_days"),
        mean.alias("avg_close"),
        F.try_divide(F.stddev_samp(c), F.nullif(mean, F.lit(0.0))).alias("volatility"),
        F.sum("volume").alias("total_volume"),
    )


# Reference SQL (DuckDB) for the close-only cleaner and the queries on it.
CLEAN_PRICES_CTE = r"""
typed_prices AS (
  SELECT symbol, """ + TRADE_DATE_SQL + r""" AS trade_date,
         CASE WHEN regexp_matches(replace(trim(close), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$')
              THEN CAST(replace(trim(close), ',', '') AS DECIMAL(14,4)) END AS close,
         CASE WHEN regexp_matches(replace(trim(volume), ',', ''), '^([+-]?[0-9]+(\.[0-9]+)?)([KkMmBb]?)$')
              THEN CAST(round(CAST(regexp_extract(replace(trim(volume), ',', ''), '^([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(28,10))
                   * CASE upper(regexp_extract(replace(trim(volume), ',', ''), '([KkMmBb])$', 1))
                       WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 WHEN 'B' THEN 1000000000 ELSE 1 END, 0) AS BIGINT) END
           AS volume,
         _file_name, _loaded_at, _run_id
  FROM market_raw
),
clean AS (
  SELECT symbol, trade_date, close, volume, _file_name, _run_id FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
                                 ORDER BY _file_name DESC, _loaded_at DESC, close DESC, volume DESC NULLS LAST,
                                          _run_id DESC) AS rn
    FROM typed_prices WHERE trade_date IS NOT NULL AND close > 0) WHERE rn = 1
)"""

CLEAN_PRICES_SQL = "WITH " + CLEAN_PRICES_CTE + "\nSELECT * FROM clean"

FLAG_OUTLIERS_SQL = "WITH " + CLEAN_PRICES_CTE + """
SELECT symbol, trade_date, close, volume,
       coalesce(stddev_samp(close::DOUBLE) OVER w > 0
                AND abs(close::DOUBLE - avg(close::DOUBLE) OVER w) > 3 * stddev_samp(close::DOUBLE) OVER w, false) AS is_outlier
FROM clean WINDOW w AS (PARTITION BY symbol)"""

MONTHLY_PRICE_STATS_SQL = "WITH " + CLEAN_PRICES_CTE + """
SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS n_days, avg(close::DOUBLE) AS avg_close,
       CASE WHEN avg(close) <> 0 THEN stddev_samp(close::DOUBLE) / avg(close::DOUBLE) END AS volatility,
       sum(volume) AS total_volume
FROM clean GROUP BY ALL"""

NORMALIZE_DATES_SQL = "SELECT symbol, date, " + TRADE_DATE_SQL + " AS trade_date FROM market_raw"

NORMALIZE_VOLUMES_SQL = r"""
SELECT symbol, volume,
       CASE WHEN regexp_matches(replace(trim(volume), ',', ''), '^([+-]?[0-9]+(\.[0-9]+)?)([KkMmBb]?)$')
            THEN (CAST(regexp_extract(replace(trim(volume), ',', ''), '^([+-]?[0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(28,10))
                  * CASE upper(regexp_extract(replace(trim(volume), ',', ''), '([KkMmBb])$', 1))
                      WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 WHEN 'B' THEN 1000000000 ELSE 1 END)::DOUBLE END AS volume_value
FROM market_raw"""
