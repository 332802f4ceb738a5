"""The daily fact table: staged bars plus calendar, intraday and trailing measures.

All trailing measures share one window specification (per symbol, ordered
by trade date, frames counting rows), so Spark plans one shuffle on
``symbol`` and one sort for the whole table.  After staging a symbol holds
at most one bar per calendar day, so a per-symbol partition stays bounded
by the length of the history however large the raw input grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barstack.functions.numeric import exact, pct_change, rounded
from barstack.functions.calendar import CALENDAR_DAYS, CALENDAR_START, FACT_CALENDAR_COLUMNS, calendar_columns_in_range
from barstack.operators.staging import BAR_COLUMNS, STAGED_BARS_CTE

MA_SIZES = (7, 30, 90)


def by_symbol(partition: str | list[str] = "symbol", order: str = "trade_date"):
    return Window.partitionBy(partition).orderBy(order)


def intraday_measures() -> list:
    """Daily range to 2 places and open-to-close percent change to 4 places."""
    return [
        rounded(exact("high") - exact("low"), 2).alias("daily_range"),
        pct_change("close", "open", 4).alias("pct_change"),
    ]


def trailing_measures(sizes=MA_SIZES, vol_rows: int = 7, partition: str | list[str] = "symbol") -> list:
    """Moving averages, previous close, day change and short-term volatility."""
    w = by_symbol(partition)
    cols = [F.avg("close").over(w.rowsBetween(1 - n, 0)).alias(f"ma_{n}") for n in sizes]
    prev = F.lag("close").over(w)
    cols += [
        prev.alias("prev_close"),
        (F.col("close") - prev).alias("day_change"),
        F.stddev_samp("close").over(w.rowsBetween(1 - vol_rows, 0)).alias(f"volatility_{vol_rows}"),
    ]
    return cols


def market_fact(bars: DataFrame, start: str = CALENDAR_START, days: int = CALENDAR_DAYS, partition: str | list[str] = "symbol") -> DataFrame:
    """Staged bars with calendar attributes, intraday and trailing measures.

    ``partition`` tells symbols apart; a column that the symbol decides may come first, to use a shuffle by it.
    """
    return bars.select(
        *[F.col(c) for c in bars.columns],
        *calendar_columns_in_range(F.col("trade_date"), FACT_CALENDAR_COLUMNS, start, days),
        *intraday_measures(),
        *trailing_measures(partition=partition),
    )


FACT_COLUMNS = BAR_COLUMNS + FACT_CALENDAR_COLUMNS + [
    "daily_range", "pct_change", "ma_7", "ma_30", "ma_90", "prev_close", "day_change", "volatility_7",
]

# Reference SQL (DuckDB) for the fact table, reusing the staged-bar fragments.
FACT_CTE = STAGED_BARS_CTE + r""",
fact AS (
  SELECT s.*,
         CASE WHEN inside THEN year(trade_date) END AS year,
         CASE WHEN inside THEN quarter(trade_date) END AS quarter,
         CASE WHEN inside THEN month(trade_date) END AS month,
         CASE WHEN inside THEN strftime(trade_date, '%b') END AS month_name,
         CASE WHEN inside THEN year(trade_date) || '-Q' || quarter(trade_date) END AS year_quarter,
         CASE WHEN inside THEN strftime(trade_date, '%Y-%m') END AS year_month,
         CASE WHEN inside THEN dayofweek(trade_date) NOT IN (0, 6) END AS is_weekday,
         round(CAST(high AS DECIMAL(18,6)) - CAST(low AS DECIMAL(18,6)), 2)::DOUBLE AS daily_range,
         CASE WHEN open IS NOT NULL AND open <> 0 THEN round((close - open) / open * 100.0, 4) END AS pct_change,
         avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma_7,
         avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma_30,
         avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS ma_90,
         lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close,
         close - lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS day_change,
         stddev_samp(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
           AS volatility_7
  FROM (SELECT *, trade_date BETWEEN DATE '2011-01-01' AND DATE '2019-12-31' AS inside FROM staged) s
)"""

FACT_SQL = "WITH " + FACT_CTE + "\nSELECT * EXCLUDE (inside) FROM fact"
