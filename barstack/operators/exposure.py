"""How instruments move with common drivers, with indicators before them, and against each other.

Every measure is taken per pair on the dates or months that both sides have, and all pairs go through
one plan: drivers become rows, so a new one adds rows, not passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barstack.functions.stats import corr
from barstack.operators.indicators import OBSERVATIONS_CTE
from barstack.operators.prices import CLEAN_PRICES_CTE
from barstack.operators.staging import STAGED_BARS_CTE
from barstack.sources.tables import COMPANION_COLUMNS

#: Enough for any price with up to 8 decimals, so that products of two are exact.
FACTOR = "decimal(18,8)"


def _varies(c: Column | str) -> Column:
    return F.min(c) < F.max(c)


def drivers_of(bars: DataFrame, assets: list[str], quotes: list[str], carrier: str) -> DataFrame:
    """One row per date with the drivers that have a value on it: closes of ``assets`` and ``quotes`` on ``carrier``'s bars."""
    entry = lambda name, value: F.struct(F.lit(name).alias("driver"), value.alias("level"))
    found = [F.when(F.col("symbol") == a, entry(a, F.col("close"))) for a in assets]
    found += [F.when((F.col("symbol") == carrier) & (F.col(q) != 0), entry(q, F.col(q))) for q in quotes]
    return bars.where(F.col("symbol").isin(carrier, *assets)).groupBy("trade_date").agg(
        F.flatten(F.collect_list(F.array_compact(F.array(*found)))).alias("drivers")
    )


def driver_exposure(bars: DataFrame, assets: list[str] = ["GOLD", "OIL"], quotes: list[str] = COMPANION_COLUMNS, carrier: str = "GOLD") -> DataFrame:
    """Correlation and slope of every symbol's returns on each driver's, over the dates that both have.

    A return spans two such dates in a row, so a gap on either side lengthens both returns alike.
    """
    paired = bars.select("symbol", "trade_date", "close").join(drivers_of(bars, assets, quotes, carrier), "trade_date")
    rows = paired.select("symbol", "trade_date", "close", F.inline("drivers")).where("symbol <> driver")
    by_date = Window.partitionBy("symbol", "driver").orderBy("trade_date")
    change = lambda c: F.col(c) / F.lag(c).over(by_date) - 1
    returns = rows.select("symbol", "driver", change("close").alias("y"), change("level").alias("x")).where("y is not null")
    return returns.groupBy("symbol", "driver").agg(
        F.count("*").alias("n_returns"),
        F.when(_varies("x") & _varies("y"), corr(F.col("x"), F.col("y"))).alias("corr"),
        F.when(_varies("x"), F.try_divide(F.covar_samp("y", "x"), F.var_samp("x"))).alias("beta"),
    )


def spread_zscore(bars: DataFrame, a: str = "GOLD", n: int = 30, limit: float = 2.0) -> DataFrame:
    """The ratio of ``a``'s close to every other symbol's on shared dates, and how far it is from its last ``n``.

    Whether all ratios of a window are equal is decided on cross products of the decimal closes, since
    equal ratios can differ in their last binary digit.
    """
    base = bars.where(F.col("symbol") == a).select("trade_date", F.col("close").alias("a_close"))
    pairs = bars.where(F.col("symbol") != a).select(F.col("symbol").alias("b_symbol"), "trade_date", F.col("close").alias("b_close")).join(base, "trade_date")
    by_date = Window.partitionBy("b_symbol").orderBy("trade_date")
    one, other = F.col("a_close").try_cast(FACTOR), F.col("b_close").try_cast(FACTOR)
    moved = one * F.lag(other).over(by_date) != F.lag(one).over(by_date) * other
    rows = pairs.select("b_symbol", "trade_date", (F.col("a_close") / F.col("b_close")).alias("ratio"), moved.alias("_moved"))
    rows = rows.withColumn("_moved", F.coalesce("_moved", F.col("ratio") != F.lag("ratio").over(by_date)))
    last = by_date.rowsBetween(1 - n, 0)
    full = F.count("*").over(last) == n
    still = F.count_if("_moved").over(by_date.rowsBetween(2 - n, 0)) == 0
    measured = rows.select(
        F.lit(a).alias("a_symbol"), "b_symbol", "trade_date", "ratio",
        F.when(full, F.avg("ratio").over(last)).alias(f"mean_{n}"),
        F.when(full, F.when(still, 0.0).otherwise(F.stddev_samp("ratio").over(last))).alias(f"sd_{n}"),
    )
    z = F.try_divide(F.col("ratio") - F.col(f"mean_{n}"), F.nullif(F.col(f"sd_{n}"), F.lit(0.0)))
    return measured.withColumn("z", z).withColumn("is_stretched", F.coalesce(F.abs("z") > limit, F.lit(False)))


def _month_change(table: DataFrame, key: str, value: str, change) -> DataFrame:
    """``change(value, value of the calendar month before)`` where both months have one."""
    by_month = Window.partitionBy(key).orderBy("month_start")
    follows = F.add_months(F.lag("month_start").over(by_month), 1) == F.col("month_start")
    return table.select(key, "month_start", F.when(follows, change(F.col(value), F.lag(value).over(by_month))).alias("change")).where("change is not null")


def indicator_lead_lag(prices: DataFrame, indicators: DataFrame, assets: list[str] = ["GOLD", "OIL"], lags: int = 6) -> DataFrame:
    """Correlation of monthly returns with each indicator's change 0 to ``lags`` months earlier.

    ``prices`` has ``avg_close`` per symbol and month, ``indicators`` has ``avg_value`` per series and
    month. Every combination has a row, also one without a common month.
    """
    returns = _month_change(prices.where(F.col("symbol").isin(*assets)), "symbol", "avg_close", lambda now, before: 100 * (now / before - 1))
    moves = _month_change(indicators, "series", "avg_value", lambda now, before: now - before)
    later = moves.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(lags)))).select(
        "series", "lag", F.expr("add_months(month_start, lag)").alias("month_start"), F.col("change").alias("move")
    )
    found = later.join(returns, "month_start").groupBy("symbol", "series", "lag").agg(
        F.count("*").alias("n_pairs"),
        F.when(_varies("change") & _varies("move"), corr(F.col("change"), F.col("move"))).alias("corr"),
    )
    every = indicators.select("series").distinct().select(F.explode(F.array(*map(F.lit, assets))).alias("symbol"), "series")
    every = every.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(lags))))
    return every.join(found, ["symbol", "series", "lag"], "left").fillna(0, ["n_pairs"])


# Reference SQL (DuckDB).
DRIVER_EXPOSURE_SQL = "WITH " + STAGED_BARS_CTE + """,
d AS (SELECT trade_date, symbol AS driver, close AS level FROM staged WHERE symbol IN ('GOLD', 'OIL')
      UNION ALL (UNPIVOT (SELECT trade_date, sp500, dow_jones, usd_index, gold_etf, oil_etf FROM staged WHERE symbol = 'GOLD')
                 ON sp500, dow_jones, usd_index, gold_etf, oil_etf INTO NAME driver VALUE level)),
r AS (SELECT s.symbol, d.driver, close / lag(close) OVER w - 1 AS y, level / lag(level) OVER w - 1 AS x
      FROM staged s JOIN d ON d.trade_date = s.trade_date AND d.driver <> s.symbol AND level <> 0
      WINDOW w AS (PARTITION BY s.symbol, d.driver ORDER BY s.trade_date))
SELECT symbol, driver, count(*) AS n_returns, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS corr,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta
FROM r WHERE y IS NOT NULL GROUP BY symbol, driver"""

SPREAD_ZSCORE_SQL = "WITH " + STAGED_BARS_CTE + """,
r AS (SELECT 'GOLD' AS a_symbol, b.symbol AS b_symbol, b.trade_date, a.close / b.close AS ratio
      FROM staged a JOIN staged b ON a.trade_date = b.trade_date AND a.symbol = 'GOLD' AND b.symbol <> 'GOLD'),
m AS (SELECT *, CASE WHEN count(*) OVER w = 30 THEN avg(ratio) OVER w END AS mean_30,
             CASE WHEN count(*) OVER w = 30 THEN stddev_samp(ratio) OVER w END AS sd_30
      FROM r WINDOW w AS (PARTITION BY b_symbol ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT *, (ratio - mean_30) / nullif(sd_30, 0) AS z, coalesce(abs((ratio - mean_30) / nullif(sd_30, 0)) > 2, false) AS is_stretched FROM m"""

INDICATOR_LEAD_LAG_SQL = "WITH " + CLEAN_PRICES_CTE + ", " + OBSERVATIONS_CTE + """,
p AS (SELECT symbol, date_trunc('month', trade_date)::DATE AS m, avg(close::DOUBLE) AS v FROM clean WHERE symbol IN ('GOLD', 'OIL') GROUP BY ALL),
i AS (SELECT series, date_trunc('month', obs_date)::DATE AS m, avg(value) AS v FROM obs GROUP BY ALL),
r AS (SELECT a.symbol, a.m, 100 * (a.v / b.v - 1) AS x FROM p a JOIN p b ON a.symbol = b.symbol AND b.m = a.m - INTERVAL 1 MONTH),
c AS (SELECT a.series, a.m, a.v - b.v AS y FROM i a JOIN i b ON a.series = b.series AND b.m = a.m - INTERVAL 1 MONTH),
k AS (SELECT symbol, series, CAST(lag AS INTEGER) AS lag FROM (VALUES ('GOLD'), ('OIL')) s(symbol), (SELECT DISTINCT series FROM i), range(7) l(lag)),
j AS (SELECT k.*, x, y FROM k JOIN r ON r.symbol = k.symbol JOIN c ON c.series = k.series AND c.m = r.m - to_months(k.lag))
SELECT k.symbol, k.series, k.lag, count(x) AS n_pairs,
       CASE WHEN count(x) > 1 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS corr
FROM k LEFT JOIN j USING (symbol, series, lag) GROUP BY k.symbol, k.series, k.lag"""
