"""Per-symbol aggregates over the daily fact table.

Each operator is one ``groupBy(...).agg(...)``, which Spark runs as a
partial aggregate in every task followed by a final aggregate after the
shuffle, so only one row per group and task crosses the network.  Price
means are taken in decimal arithmetic before rounding (see
:mod:`barstack.functions.numeric`).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barstack.functions.numeric import exact, exact_avg, pct_change, rounded
from barstack.functions.stats import corr
from barstack.operators.fact import FACT_CTE
from barstack.operators.staging import STAGED_BARS_CTE


def price_summary(fact: DataFrame) -> DataFrame:
    """All-time high and low close, mean and deviation of the close per symbol."""
    return fact.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.max("close").alias("high_close"),
        F.min("close").alias("low_close"),
        rounded(exact_avg("close"), 2).alias("avg_close"),
        rounded(F.stddev_samp("close"), 2).alias("sd_close"),
    )


def quarterly_average(fact: DataFrame) -> DataFrame:
    """Mean close per symbol and calendar quarter (``YYYY-Qn``)."""
    return fact.groupBy("symbol", "year_quarter").agg(rounded(exact_avg("close"), 2).alias("avg_close"))


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Mean, highest and lowest close and mean volume per symbol and month."""
    return fact.groupBy("symbol", "year_month").agg(
        F.count(F.lit(1)).alias("n_days"),
        rounded(exact_avg("close"), 2).alias("avg_close"),
        rounded(exact(F.max("close")), 2).alias("high_close"),
        rounded(exact(F.min("close")), 2).alias("low_close"),
        rounded(F.avg(F.col("volume").cast("decimal(38,0)")), 0).alias("avg_volume"),
    )


def period_quarterly_range(fact: DataFrame, from_year: int = 2014, to_year: int = 2016) -> DataFrame:
    """Quarterly mean, minimum and maximum close and day count within a year range."""
    return (
        fact.filter(F.col("year").between(from_year, to_year))
        .groupBy("symbol", "year_quarter")
        .agg(
            rounded(exact_avg("close"), 2).alias("avg_close"),
            rounded(exact(F.min("close")), 2).alias("min_close"),
            rounded(exact(F.max("close")), 2).alias("max_close"),
            F.count(F.lit(1)).alias("n_days"),
        )
    )


def annual_summary(fact: DataFrame) -> DataFrame:
    """Trading days, price range, mean, total volume and first-to-last return per symbol and year."""
    first = F.min_by("close", "trade_date")
    last = F.max_by("close", "trade_date")
    return fact.groupBy("symbol", F.year("trade_date").alias("year")).agg(
        F.count(F.lit(1)).alias("trading_days"),
        rounded(exact(F.min("close")), 2).alias("low_close"),
        rounded(exact(F.max("close")), 2).alias("high_close"),
        rounded(exact_avg("close"), 2).alias("avg_close"),
        F.sum("volume").alias("total_volume"),
        pct_change(last, first, 2).alias("year_return_pct"),
    )


def annual_pair_comparison(fact: DataFrame, a: str = "GOLD", b: str = "OIL") -> DataFrame:
    """Annual mean close and volume of ``a``, and of ``b`` measured on ``a``'s dates only."""
    left = fact.filter(F.col("symbol") == a).select("trade_date", F.col("close").alias("a_close"), F.col("volume").alias("a_volume"))
    right = fact.filter(F.col("symbol") == b).select("trade_date", F.col("close").alias("b_close"), F.col("volume").alias("b_volume"))
    return (
        left.join(right, "trade_date", "left")
        .groupBy(F.year("trade_date").alias("year"))
        .agg(
            rounded(exact_avg("a_close"), 2).alias("a_avg_close"),
            rounded(exact_avg("b_close"), 2).alias("b_avg_close"),
            rounded(F.avg(F.col("a_volume").cast("decimal(38,0)")), 0).alias("a_avg_volume"),
            rounded(F.avg(F.col("b_volume").cast("decimal(38,0)")), 0).alias("b_avg_volume"),
        )
    )


def _volatility_columns(ret: str = "pct_change", days: int = 252) -> list:
    sd = F.stddev_samp(ret)
    return [
        rounded(sd, 3).alias("daily_vol_pct"),
        rounded(sd * math.sqrt(days), 1).alias("annual_vol_pct"),
    ]


def annualised_volatility(fact: DataFrame) -> DataFrame:
    """Daily and annualised volatility of intraday percent returns per symbol."""
    return (
        fact.filter(F.col("pct_change").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_returns"), *_volatility_columns())
    )


def volatility_by_year(fact: DataFrame) -> DataFrame:
    """As :func:`annualised_volatility`, per symbol and calendar year, with the day count."""
    return fact.groupBy("symbol", F.year("trade_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count("pct_change").alias("n_returns"),
        *_volatility_columns(),
    )


def big_move_frequency(fact: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Count and share of days whose absolute intraday move exceeds ``threshold`` percent."""
    return (
        fact.filter(F.col("pct_change").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("n_returns"),
            F.count_if(F.abs("pct_change") > threshold).alias("big_moves"),
        )
        .withColumn(
            "big_move_pct",
            rounded(F.col("big_moves").cast("decimal(38,0)") * 100 / F.col("n_returns").cast("decimal(38,0)"), 1),
        )
    )


def extreme_price_dates(fact: DataFrame) -> DataFrame:
    """Every date a symbol closed at its all-time high or low, ties included."""
    w = Window.partitionBy("symbol")
    marked = fact.select(
        "symbol",
        "trade_date",
        "close",
        F.filter(
            F.array(
                F.when(F.col("close") == F.max("close").over(w), F.lit("ALL-TIME HIGH")),
                F.when(F.col("close") == F.min("close").over(w), F.lit("ALL-TIME LOW")),
            ),
            lambda m: m.isNotNull(),
        ).alias("markers"),
    )
    return marked.select("symbol", F.explode("markers").alias("marker"), "trade_date", "close")


def describe_series(bars: DataFrame, value: str = "close", key: str = "symbol") -> DataFrame:
    """Count, mean, deviation, minimum, interpolated quartiles and maximum per key.

    Exact percentiles hold one group's values in memory; a symbol's staged
    history has at most one value per calendar day, so that stays bounded.
    """
    q = F.percentile(value, [0.25, 0.5, 0.75])
    return (
        bars.groupBy(key)
        .agg(
            F.count(value).alias("n"),
            rounded(exact_avg(value), 2).alias("mean"),
            rounded(F.stddev_samp(value), 2).alias("sd"),
            rounded(exact(F.min(value)), 2).alias("min"),
            q.alias("_q"),
            rounded(exact(F.max(value)), 2).alias("max"),
        )
        .select(
            key, "n", "mean", "sd", "min",
            *[rounded(exact(F.col("_q")[i]), 2).alias(n) for i, n in enumerate(["q25", "q50", "q75"])],
            "max",
        )
    )


def approx_series_quartiles(bars: DataFrame, value: str = "close", key: str = "symbol", accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles in one bounded-memory pass (rank error about n / accuracy)."""
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return bars.groupBy(key).agg(F.count(value).alias("n"), q.alias("_q")).select(
        key, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75"])]
    )


def symbol_risk_profile(fact: DataFrame, threshold: float = 2.0, z: float = 2.0, days: int = 252) -> DataFrame:
    """One risk row per symbol: range, volatility, worst drawdown, big moves, volume anomalies.

    Computed in a single aggregate over the fact rows, after two window
    columns (running peak and whole-history volume moments) that share the
    fact's per-symbol partitioning.
    """
    ordered = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("symbol")
    vol_z = F.round(
        F.try_divide(F.col("volume") - F.avg("volume").over(whole), F.stddev_samp("volume").over(whole)), 2
    )
    peak = F.max("close").over(ordered)
    rows = fact.select(
        "symbol", "close", "pct_change",
        ((F.col("close") - peak) / peak * 100).alias("dd"),
        vol_z.alias("vz"),
    )
    has_ret = F.col("pct_change").isNotNull()
    sd = F.stddev_samp("pct_change")
    n_ret = F.count("pct_change")
    big = F.count_if(has_ret & (F.abs("pct_change") > threshold))
    return rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.max("close").alias("high_close"),
        F.min("close").alias("low_close"),
        rounded(exact_avg("close"), 2).alias("avg_close"),
        rounded(sd * math.sqrt(days), 1).alias("annual_vol_pct"),
        rounded(F.min("dd"), 1).alias("max_drawdown_pct"),
        F.when(n_ret > 0, rounded(big.cast("decimal(38,0)") * 100 / n_ret.cast("decimal(38,0)"), 1)).alias("big_move_pct"),
        F.count_if(F.col("vz") > z).alias("high_volume_events"),
        F.count_if(F.col("vz") < -z).alias("low_volume_events"),
    )


def inverse_link_test(fact: DataFrame, driver: str = "usd_index") -> DataFrame:
    """Correlation of the close level with a quoted driver series, with a verdict."""
    r = corr(F.col("close"), F.col(driver))
    return (
        fact.filter(F.col(driver).isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_days"), r.alias("_r"))
        .select(
            "symbol", "n_days",
            rounded(F.col("_r"), 3).alias("level_corr"),
            F.when(F.col("_r") < -0.5, "STRONG INVERSE - hypothesis supported")
            .when(F.col("_r") < 0, "MILD INVERSE")
            .otherwise("NO INVERSE RELATIONSHIP")
            .alias("verdict"),
        )
    )


def safe_haven_test(fact: DataFrame, asset: str = "GOLD", index: str = "sp500", q: float = 0.05) -> DataFrame:
    """Mean intraday return of ``asset`` on the index's worst close-to-close days."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    rows = fact.filter((F.col("symbol") == asset) & F.col(index).isNotNull())
    prev = F.lag(index).over(w)
    rets = rows.select(
        "symbol", "pct_change",
        F.try_divide((F.col(index) - prev) * 100, F.nullif(prev, F.lit(0.0))).alias("sp_ret"),
    )
    cut = F.percentile("sp_ret", q).over(Window.partitionBy("symbol"))
    worst = rets.select("*", cut.alias("_cut")).filter(F.col("sp_ret") <= F.col("_cut"))
    a_mean = F.avg("pct_change")
    return worst.agg(
        F.count(F.lit(1)).alias("worst_days"),
        rounded(F.avg("sp_ret"), 2).alias("avg_sp_return_pct"),
        rounded(a_mean, 3).alias("avg_a_return_pct"),
        F.when(a_mean > 0, "SAFE HAVEN BEHAVIOUR CONFIRMED").otherwise("NO SAFE-HAVEN EFFECT").alias("verdict"),
    )


def volume_move_test(fact: DataFrame, q: float = 0.95) -> DataFrame:
    """Days and mean absolute intraday move for top-volume days against the rest."""
    rows = fact.filter(F.col("volume").isNotNull() & F.col("pct_change").isNotNull())
    cut = F.percentile("volume", q).over(Window.partitionBy("symbol"))
    bucket = F.when(F.col("volume") >= cut, "TOP_5PCT_VOLUME").otherwise("NORMAL")
    return (
        rows.select("symbol", "pct_change", bucket.alias("vol_bucket"))
        .groupBy("symbol", "vol_bucket")
        .agg(F.count(F.lit(1)).alias("days"), rounded(F.avg(F.abs("pct_change")), 3).alias("avg_abs_move_pct"))
    )


def volatility_clustering_test(fact: DataFrame) -> DataFrame:
    """Lag-one autocorrelation of absolute intraday returns per symbol."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    rows = fact.filter(F.col("pct_change").isNotNull()).select(
        "symbol", F.abs("pct_change").alias("x"), F.lag(F.abs("pct_change")).over(w).alias("x_prev")
    )
    return (
        rows.groupBy("symbol")
        .agg(F.count("x_prev").alias("n_pairs"), corr(F.col("x"), F.col("x_prev")).alias("_r"))
        .select(
            "symbol", "n_pairs",
            rounded(F.col("_r"), 3).alias("autocorr_lag1"),
            F.when(F.col("_r") > 0.2, "VOLATILITY CLUSTERS - risk is persistent")
            .when(F.col("_r") > 0.1, "MILD CLUSTERING")
            .otherwise("NO CLUSTERING")
            .alias("verdict"),
        )
    )


# Reference SQL (DuckDB) for the fact-table aggregates, built on the fact-table fragments.
_FACT = "WITH " + FACT_CTE + "\n"

PRICE_SUMMARY_SQL = _FACT + """
SELECT symbol, count(*) AS n_days, max(close) AS high_close, min(close) AS low_close,
       round(avg(CAST(close AS DECIMAL(18,6))), 2) AS avg_close, round(stddev_samp(close), 2) AS sd_close
FROM fact GROUP BY symbol"""

QUARTERLY_AVERAGE_SQL = _FACT + """
SELECT symbol, year_quarter, round(avg(CAST(close AS DECIMAL(18,6))), 2) AS avg_close
FROM fact GROUP BY symbol, year_quarter"""

MONTHLY_SUMMARY_SQL = _FACT + """
SELECT symbol, year_month, count(*) AS n_days, round(avg(CAST(close AS DECIMAL(18,6))), 2) AS avg_close,
       round(max(close), 2) AS high_close, round(min(close), 2) AS low_close, round(avg(volume), 0) AS avg_volume
FROM fact GROUP BY symbol, year_month"""

PERIOD_QUARTERLY_RANGE_SQL = _FACT + """
SELECT symbol, year_quarter, round(avg(CAST(close AS DECIMAL(18,6))), 2) AS avg_close,
       round(min(close), 2) AS min_close, round(max(close), 2) AS max_close, count(*) AS n_days
FROM fact WHERE year BETWEEN 2014 AND 2016 GROUP BY symbol, year_quarter"""

ANNUAL_SUMMARY_SQL = _FACT + """
SELECT symbol, year(trade_date) AS year, count(*) AS trading_days, round(min(close), 2) AS low_close,
       round(max(close), 2) AS high_close, round(avg(CAST(close AS DECIMAL(18,6))), 2) AS avg_close,
       sum(volume) AS total_volume,
       round((arg_max(close, trade_date) / arg_min(close, trade_date) - 1) * 100, 2) AS year_return_pct
FROM fact GROUP BY symbol, year(trade_date)"""

ANNUALISED_VOLATILITY_SQL = _FACT + """
SELECT symbol, count(*) AS n_returns, round(stddev_samp(pct_change), 3) AS daily_vol_pct,
       round(stddev_samp(pct_change) * sqrt(252), 1) AS annual_vol_pct
FROM fact WHERE pct_change IS NOT NULL GROUP BY symbol"""

VOLATILITY_BY_YEAR_SQL = _FACT + """
SELECT symbol, year(trade_date) AS year, count(*) AS n_days, count(pct_change) AS n_returns,
       round(stddev_samp(pct_change), 3) AS daily_vol_pct, round(stddev_samp(pct_change) * sqrt(252), 1) AS annual_vol_pct
FROM fact GROUP BY symbol, year(trade_date)"""

BIG_MOVE_FREQUENCY_SQL = _FACT + """
SELECT symbol, count(*) AS n_returns, count(*) FILTER (WHERE abs(pct_change) > 2) AS big_moves,
       round(100.0 * count(*) FILTER (WHERE abs(pct_change) > 2) / count(*), 1) AS big_move_pct
FROM fact WHERE pct_change IS NOT NULL GROUP BY symbol"""

EXTREME_PRICE_DATES_SQL = _FACT + """
SELECT symbol, 'ALL-TIME HIGH' AS marker, trade_date, close FROM fact f
WHERE close = (SELECT max(close) FROM fact g WHERE g.symbol = f.symbol)
UNION ALL
SELECT symbol, 'ALL-TIME LOW', trade_date, close FROM fact f
WHERE close = (SELECT min(close) FROM fact g WHERE g.symbol = f.symbol)"""

DESCRIBE_SERIES_SQL = "WITH " + STAGED_BARS_CTE + """
SELECT symbol, count(close) AS n, round(avg(CAST(close AS DECIMAL(18,6))), 2) AS mean, round(stddev_samp(close), 2) AS sd,
       round(min(close), 2) AS min, round(quantile_cont(close, 0.25), 2) AS q25, round(quantile_cont(close, 0.5), 2) AS q50,
       round(quantile_cont(close, 0.75), 2) AS q75, round(max(close), 2) AS max
FROM staged GROUP BY symbol"""

ANNUAL_PAIR_COMPARISON_SQL = _FACT + """
SELECT year(a.trade_date) AS year, round(avg(CAST(a.close AS DECIMAL(18,6))), 2) AS a_avg_close,
       round(avg(CAST(b.close AS DECIMAL(18,6))), 2) AS b_avg_close, round(avg(a.volume), 0) AS a_avg_volume,
       round(avg(b.volume), 0) AS b_avg_volume
FROM (SELECT * FROM fact WHERE symbol = 'GOLD') a LEFT JOIN (SELECT * FROM fact WHERE symbol = 'OIL') b USING (trade_date)
GROUP BY year(a.trade_date)"""

VOLUME_MOVE_TEST_SQL = _FACT + """, f AS (SELECT * FROM fact WHERE volume IS NOT NULL AND pct_change IS NOT NULL),
p AS (SELECT symbol, quantile_cont(volume, 0.95) AS p95 FROM f GROUP BY symbol)
SELECT f.symbol, CASE WHEN volume >= p95 THEN 'TOP_5PCT_VOLUME' ELSE 'NORMAL' END AS vol_bucket, count(*) AS days,
       round(avg(abs(pct_change)), 3) AS avg_abs_move_pct
FROM f JOIN p USING (symbol) GROUP BY ALL"""

VOLATILITY_CLUSTERING_TEST_SQL = _FACT + """, r AS (
  SELECT symbol, abs(pct_change) AS x, lag(abs(pct_change)) OVER (PARTITION BY symbol ORDER BY trade_date) AS xp
  FROM fact WHERE pct_change IS NOT NULL),
a AS (SELECT symbol, count(xp) AS n_pairs,
             CASE WHEN count(xp) >= 2 AND var_samp(x) FILTER (WHERE xp IS NOT NULL) > 0 AND var_samp(xp) > 0
                  THEN corr(x, xp) END AS r
      FROM r GROUP BY symbol)
SELECT symbol, n_pairs, round(r, 3) AS autocorr_lag1,
       CASE WHEN r > 0.2 THEN 'VOLATILITY CLUSTERS - risk is persistent' WHEN r > 0.1 THEN 'MILD CLUSTERING'
            ELSE 'NO CLUSTERING' END AS verdict
FROM a"""

INVERSE_LINK_TEST_SQL = _FACT + """, a AS (
  SELECT symbol, count(*) AS n_days,
         CASE WHEN count(*) >= 2 AND var_samp(close) > 0 AND var_samp(usd_index) > 0 THEN corr(close, usd_index) END AS r
  FROM fact WHERE usd_index IS NOT NULL GROUP BY symbol)
SELECT symbol, n_days, round(r, 3) AS level_corr,
       CASE WHEN r < -0.5 THEN 'STRONG INVERSE - hypothesis supported' WHEN r < 0 THEN 'MILD INVERSE'
            ELSE 'NO INVERSE RELATIONSHIP' END AS verdict
FROM a"""

SAFE_HAVEN_TEST_SQL = _FACT + """, g AS (
  SELECT pct_change, sp500, lag(sp500) OVER (ORDER BY trade_date) AS prev FROM fact WHERE symbol = 'GOLD' AND sp500 IS NOT NULL),
r AS (SELECT pct_change, CASE WHEN prev <> 0 THEN (sp500 - prev) * 100 / prev END AS sp_ret FROM g),
w AS (SELECT * FROM r WHERE sp_ret <= (SELECT quantile_cont(sp_ret, 0.05) FROM r WHERE sp_ret IS NOT NULL))
SELECT count(*) AS worst_days, round(avg(sp_ret), 2) AS avg_sp_return_pct, round(avg(pct_change), 3) AS avg_a_return_pct,
       CASE WHEN avg(pct_change) > 0 THEN 'SAFE HAVEN BEHAVIOUR CONFIRMED' ELSE 'NO SAFE-HAVEN EFFECT' END AS verdict
FROM w"""

SYMBOL_RISK_PROFILE_SQL = _FACT + """, p AS (
  SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS peak,
         round((volume - avg(volume) OVER (PARTITION BY symbol))
               / nullif(stddev_samp(volume) OVER (PARTITION BY symbol), 0), 2) AS vz
  FROM fact)
SELECT symbol, count(*) AS n_days, max(close) AS high_close, min(close) AS low_close,
       round(avg(CAST(close AS DECIMAL(18,6))), 2) AS avg_close, round(stddev_samp(pct_change) * sqrt(252), 1) AS annual_vol_pct,
       round(min((close - peak) / peak * 100), 1) AS max_drawdown_pct,
       CASE WHEN count(pct_change) > 0
            THEN round(100.0 * count(*) FILTER (WHERE abs(pct_change) > 2) / count(pct_change), 1) END AS big_move_pct,
       count(*) FILTER (WHERE vz > 2) AS high_volume_events, count(*) FILTER (WHERE vz < -2) AS low_volume_events
FROM p GROUP BY symbol"""
