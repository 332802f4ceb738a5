"""The monthly cross-asset layer: monthly fact, signals and their profiles.

Monthly frames hold one row per month of one asset pair, so the ordered
windows over them (lags, 12-month rolling correlations) run on a single
partition whose size is bounded by the calendar, not by the raw input.
Every heavy step before them (cleaning, monthly aggregation) is a
distributed aggregate keyed by symbol or series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barstack.functions.numeric import rounded
from barstack.functions.stats import corr_over
from barstack.operators.indicators import OBSERVATIONS_CTE
from barstack.operators.prices import CLEAN_PRICES_CTE, monthly_price_stats

def _months() -> Window:
    """One row per month of a single pair: a bounded, single-partition series."""
    return Window.partitionBy(F.lit(0)).orderBy("month_start")


def _pct_from(x: str, prev: Column) -> Column:
    return F.try_divide(100 * (F.col(x) - prev), F.nullif(prev, F.lit(0.0)))


def monthly_market_fact(
    clean: DataFrame,
    indicators: DataFrame,
    production: DataFrame,
    a: str = "GOLD",
    b: str = "OIL",
    usd_series: str = "usd_broad",
    cpi_series: str = "cpi_all",
    vix_series: str = "vol_index",
) -> DataFrame:
    """Monthly pair fact with dollar, inflation, volatility gauge and production.

    ``indicators`` is the monthly indicator roll-up; ``production`` the
    monthly production rows.  ``in_overlap`` flags months from the latest of
    the four inputs' first months on, with dollar and gauge present.
    """
    stats = monthly_price_stats(clean.filter(F.col("symbol").isin(a, b)))

    def side(sym: str, p: str) -> DataFrame:
        return stats.filter(F.col("symbol") == sym).select(
            "month_start",
            F.col("avg_close").alias(f"{p}_avg_close"),
            F.col("volatility").alias(f"{p}_volatility"),
            F.col("total_volume").alias(f"{p}_volume"),
        )

    def series(name: str, cols: dict[str, str]) -> DataFrame:
        return indicators.filter(F.col("series") == name).select(
            "month_start", *[F.col(src).alias(dst) for src, dst in cols.items()]
        )

    a_side, b_side = side(a, "a"), side(b, "b")
    usd = series(usd_series, {"avg_value": "usd"})
    cpi = series(cpi_series, {"last_value": "cpi"})
    vix = series(vix_series, {"avg_value": "vix", "sd_value": "vix_vol_of_vol", "high_value": "vix_high", "low_value": "vix_low"})

    firsts = (
        a_side.select(F.lit("a").alias("k"), "month_start")
        .unionByName(b_side.select(F.lit("b").alias("k"), "month_start"))
        .unionByName(usd.select(F.lit("usd").alias("k"), "month_start"))
        .unionByName(vix.select(F.lit("vix").alias("k"), "month_start"))
        .groupBy("k")
        .agg(F.min("month_start").alias("first"))
    )
    floor = firsts.select(F.when(F.count(F.lit(1)) == 4, F.max("first")).alias("floor")).scalar()

    joined = (
        a_side.join(b_side, "month_start", "inner")
        .join(usd, "month_start", "left")
        .join(cpi, "month_start", "left")
        .join(vix, "month_start", "left")
        .join(production.select("month_start", "production", "granularity"), "month_start", "left")
    )
    overlap = F.coalesce((F.col("month_start") >= floor) & F.col("usd").isNotNull() & F.col("vix").isNotNull(), F.lit(False))
    return joined.select(
        "month_start", "a_avg_close", "a_volatility", "a_volume", "b_avg_close", "b_volatility", "b_volume",
        "usd", "cpi", "vix", "vix_vol_of_vol", "vix_high", "vix_low", "production", "granularity",
        overlap.alias("in_overlap"),
    )


def vix_regime(vix: Column, stressed: float = 25.0, calm: float = 17.0) -> Column:
    """``stressed`` at or above 25, ``calm`` below 17, else (null included) ``neutral``."""
    return F.when(vix >= stressed, "stressed").when(vix < calm, "calm").otherwise("neutral")


def rolling_overlap_correlations(monthly: DataFrame, n: int = 12) -> DataFrame:
    """Population correlations of the ``a`` level over the last ``n`` overlap months."""
    frame = _months().rowsBetween(1 - n, 0)
    ov = monthly.filter("in_overlap")
    x = F.col("a_avg_close")
    return ov.select(
        "month_start",
        *[corr_over(x, F.col(c), frame).alias(name) for c, name in
          (("b_avg_close", "corr_ab_12m"), ("usd", "corr_a_usd_12m"), ("vix", "corr_a_vix_12m"))],
    )


def market_signals(monthly: DataFrame, n: int = 12) -> DataFrame:
    """Monthly returns and changes, volatility regime and rolling correlations."""
    def lag(c: str, k: int = 1) -> Column:
        return F.lag(c, k).over(_months())

    derived = monthly.select(
        "month_start", "a_avg_close", "b_avg_close", "usd", "cpi", "vix", "in_overlap",
        _pct_from("a_avg_close", lag("a_avg_close")).alias("a_return_pct"),
        _pct_from("b_avg_close", lag("b_avg_close")).alias("b_return_pct"),
        _pct_from("usd", lag("usd")).alias("usd_change_pct"),
        (F.col("vix") - lag("vix")).alias("vix_change"),
        _pct_from("cpi", lag("cpi", 12)).alias("inflation_yoy_pct"),
        vix_regime(F.col("vix")).alias("vix_regime"),
    )
    return derived.join(rolling_overlap_correlations(monthly, n), "month_start", "left")


def volatility_regime_profile(signals: DataFrame, monthly: DataFrame) -> DataFrame:
    """Overlap months by gauge band: count and means of gauge, vol of vol and returns."""
    ov = signals.filter("in_overlap").join(monthly.select("month_start", "vix_vol_of_vol"), "month_start", "left")
    rets = ov.select(
        "vix", "vix_vol_of_vol",
        _pct_from("a_avg_close", F.lag("a_avg_close").over(_months())).alias("a_ret"),
        _pct_from("b_avg_close", F.lag("b_avg_close").over(_months())).alias("b_ret"),
    )
    v = F.col("vix")
    band = F.when(v < 15, "LOW").when(v <= 25, "MEDIUM").when(v > 25, "HIGH")
    return (
        rets.select("*", band.alias("vix_band"))
        .filter(F.col("vix_band").isNotNull())
        .groupBy("vix_band")
        .agg(
            F.count(F.lit(1)).alias("months"),
            rounded(F.avg("vix"), 2).alias("avg_vix"),
            rounded(F.avg("vix_vol_of_vol"), 2).alias("avg_vol_of_vol"),
            rounded(F.avg("a_ret"), 2).alias("avg_a_return_pct"),
            rounded(F.avg("b_ret"), 2).alias("avg_b_return_pct"),
        )
    )


def event_impact(events: DataFrame, clean: DataFrame, a: str = "GOLD", b: str = "OIL", days: int = 30) -> DataFrame:
    """Mean close of each asset in the ``days`` before and after every event date.

    Each event expands to its ``2 * days + 1`` calendar dates, which turns the
    range condition into an equi-join on the date.  ``b`` is measured only on
    dates where ``a`` has a close.
    """
    ev = events.select("event_date", "event_type", "description").distinct()
    spread = ev.select("*", F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("off")).withColumn(
        "d", F.date_add("event_date", F.col("off"))
    )
    a_px = clean.filter(F.col("symbol") == a).select(F.col("trade_date").alias("d"), F.col("close").cast("double").alias("a_close"))
    b_px = clean.filter(F.col("symbol") == b).select(F.col("trade_date").alias("d"), F.col("close").cast("double").alias("b_close"))
    prices = a_px.join(b_px, "d", "left")
    j = spread.join(prices, "d", "left")
    before, after = F.col("off") <= 0, F.col("off") >= 0
    return j.groupBy("event_date", "event_type", "description").agg(
        F.avg(F.when(before, F.col("a_close"))).alias("a_avg_before"),
        F.avg(F.when(after, F.col("a_close"))).alias("a_avg_after"),
        F.avg(F.when(before, F.col("b_close"))).alias("b_avg_before"),
        F.avg(F.when(after, F.col("b_close"))).alias("b_avg_after"),
    )


def annual_supply_vs_price(clean: DataFrame, annual: DataFrame, b: str = "OIL") -> DataFrame:
    """Annual mean close joined to annual production, with year-on-year changes."""
    yearly = clean.filter(F.col("symbol") == b).groupBy(F.year("trade_date").alias("year")).agg(
        F.avg(F.col("close").cast("double")).alias("avg_close")
    )
    w = Window.partitionBy(F.lit(0)).orderBy("year")
    j = yearly.join(annual.select("year", "production"), "year", "inner")
    return j.select(
        "year", "avg_close", "production",
        ((F.col("avg_close") / F.lag("avg_close").over(w) - 1) * 100).alias("return_yoy_pct"),
        (F.col("production") - F.lag("production").over(w)).alias("production_change"),
    )


def volatility_distribution(clean: DataFrame) -> DataFrame:
    """Box-plot figures of within-month volatility per symbol."""
    mv = monthly_price_stats(clean).filter(F.col("volatility").isNotNull()).select("symbol", "volatility")
    q = F.percentile("volatility", [0.25, 0.5, 0.75]).over(Window.partitionBy("symbol"))
    rows = mv.select("symbol", "volatility", q.alias("_q")).select(
        "symbol", "volatility", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    v = F.col("volatility")
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    return rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.avg(v).alias("mean_vol"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        (F.first("q3") - F.first("q1")).alias("iqr"),
        F.min(F.when(v >= lo, v)).alias("whisker_lo"),
        F.max(F.when(v <= hi, v)).alias("whisker_hi"),
        F.count_if((v < lo) | (v > hi)).alias("outliers"),
    )


# Reference SQL (DuckDB) for the event windows and period overlap, on the cleaner's fragments.
EVENT_IMPACT_SQL = "WITH " + CLEAN_PRICES_CTE + """, ev AS (SELECT DISTINCT event_date, event_type, description FROM market_events),
a AS (SELECT trade_date, close::DOUBLE AS c FROM clean WHERE symbol = 'GOLD'),
b AS (SELECT a.trade_date, o.close::DOUBLE AS c FROM a JOIN clean o ON o.symbol = 'OIL' AND o.trade_date = a.trade_date)
SELECT e.event_date, e.event_type, e.description,
       (SELECT avg(c) FROM a WHERE trade_date BETWEEN e.event_date - 30 AND e.event_date) AS a_avg_before,
       (SELECT avg(c) FROM a WHERE trade_date BETWEEN e.event_date AND e.event_date + 30) AS a_avg_after,
       (SELECT avg(c) FROM b WHERE trade_date BETWEEN e.event_date - 30 AND e.event_date) AS b_avg_before,
       (SELECT avg(c) FROM b WHERE trade_date BETWEEN e.event_date AND e.event_date + 30) AS b_avg_after
FROM ev e"""

PERIOD_OVERLAP_SQL = "WITH " + CLEAN_PRICES_CTE + ", " + OBSERVATIONS_CTE + """,
a AS (SELECT DISTINCT trade_date AS d FROM clean WHERE symbol = 'GOLD'),
b AS (SELECT DISTINCT obs_date AS d FROM obs WHERE series = 'usd_broad'),
dd AS (SELECT d FROM a INTERSECT SELECT d FROM b),
mm AS (SELECT date_trunc('month', d)::DATE AS d FROM a INTERSECT SELECT date_trunc('month', d)::DATE FROM b)
SELECT 'day' AS grain, count(*) AS shared, min(d) AS first_shared, max(d) AS last_shared FROM dd
UNION ALL
SELECT 'month', count(*), min(d), max(d) FROM mm"""

# Reference SQL (DuckDB) for the monthly fact and signals of the GOLD/OIL pair.
# Production comes from the exports and has its own reference in the tests, so it is left out here.
MONTHLY_FACT_CTE = CLEAN_PRICES_CTE + ", " + OBSERVATIONS_CTE + """,
ms AS (
  SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start, avg(close::DOUBLE) AS avg_close,
         CASE WHEN avg(close) <> 0 THEN stddev_samp(close::DOUBLE) / avg(close::DOUBLE) END AS volatility,
         sum(volume) AS total_volume
  FROM clean WHERE symbol IN ('GOLD', 'OIL') GROUP BY ALL),
im AS (
  SELECT series, date_trunc('month', obs_date)::DATE AS month_start, avg(value) AS avg_value,
         arg_max(value, obs_date) AS last_value, stddev_samp(value) AS sd_value, max(value) AS high_value, min(value) AS low_value
  FROM obs GROUP BY ALL),
firsts AS (
  SELECT min(month_start) AS f FROM ms WHERE symbol = 'GOLD' UNION ALL SELECT min(month_start) FROM ms WHERE symbol = 'OIL'
  UNION ALL SELECT min(month_start) FROM im WHERE series = 'usd_broad' UNION ALL SELECT min(month_start) FROM im WHERE series = 'vol_index'),
fl AS (SELECT CASE WHEN count(f) = 4 THEN max(f) END AS floor FROM firsts),
monthly AS (
  SELECT a.month_start, a.avg_close AS a_avg_close, a.volatility AS a_volatility, a.total_volume AS a_volume,
         b.avg_close AS b_avg_close, b.volatility AS b_volatility, b.total_volume AS b_volume,
         u.avg_value AS usd, c.last_value AS cpi, v.avg_value AS vix, v.sd_value AS vix_vol_of_vol,
         v.high_value AS vix_high, v.low_value AS vix_low,
         coalesce(a.month_start >= (SELECT floor FROM fl) AND u.avg_value IS NOT NULL AND v.avg_value IS NOT NULL, false)
           AS in_overlap
  FROM (SELECT * FROM ms WHERE symbol = 'GOLD') a JOIN (SELECT * FROM ms WHERE symbol = 'OIL') b USING (month_start)
  LEFT JOIN (SELECT * FROM im WHERE series = 'usd_broad') u USING (month_start)
  LEFT JOIN (SELECT * FROM im WHERE series = 'cpi_all') c USING (month_start)
  LEFT JOIN (SELECT * FROM im WHERE series = 'vol_index') v USING (month_start))"""

MONTHLY_FACT_SQL = "WITH " + MONTHLY_FACT_CTE + "\nSELECT * FROM monthly"

MARKET_SIGNALS_CTE = MONTHLY_FACT_CTE + """,
d AS (
  SELECT month_start, a_avg_close, b_avg_close, usd, cpi, vix, in_overlap,
         CASE WHEN lag(a_avg_close) OVER w <> 0 THEN 100 * (a_avg_close - lag(a_avg_close) OVER w) / lag(a_avg_close) OVER w END
           AS a_return_pct,
         CASE WHEN lag(b_avg_close) OVER w <> 0 THEN 100 * (b_avg_close - lag(b_avg_close) OVER w) / lag(b_avg_close) OVER w END
           AS b_return_pct,
         CASE WHEN lag(usd) OVER w <> 0 THEN 100 * (usd - lag(usd) OVER w) / lag(usd) OVER w END AS usd_change_pct,
         vix - lag(vix) OVER w AS vix_change,
         CASE WHEN lag(cpi, 12) OVER w <> 0 THEN 100 * (cpi - lag(cpi, 12) OVER w) / lag(cpi, 12) OVER w END AS inflation_yoy_pct,
         CASE WHEN vix >= 25 THEN 'stressed' WHEN vix < 17 THEN 'calm' ELSE 'neutral' END AS vix_regime
  FROM monthly WINDOW w AS (ORDER BY month_start)),
r AS (
  SELECT month_start,
         covar_pop(a_avg_close, b_avg_close) OVER f AS cab, stddev_pop(a_avg_close) OVER f AS sa,
         stddev_pop(b_avg_close) OVER f AS sb,
         covar_pop(a_avg_close, usd) OVER f AS cau, stddev_pop(a_avg_close) FILTER (WHERE usd IS NOT NULL) OVER f AS sau,
         stddev_pop(usd) OVER f AS su,
         covar_pop(a_avg_close, vix) OVER f AS cav, stddev_pop(a_avg_close) FILTER (WHERE vix IS NOT NULL) OVER f AS sav,
         stddev_pop(vix) OVER f AS sv
  FROM monthly WHERE in_overlap WINDOW f AS (ORDER BY month_start ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)),
signals AS (
  SELECT d.*, CASE WHEN sa * sb > 0 THEN cab / (sa * sb) END AS corr_ab_12m,
         CASE WHEN sau * su > 0 THEN cau / (sau * su) END AS corr_a_usd_12m,
         CASE WHEN sav * sv > 0 THEN cav / (sav * sv) END AS corr_a_vix_12m
  FROM d LEFT JOIN r USING (month_start))"""

MARKET_SIGNALS_SQL = "WITH " + MARKET_SIGNALS_CTE + "\nSELECT * FROM signals"

VOLATILITY_REGIME_PROFILE_SQL = "WITH " + MARKET_SIGNALS_CTE + """,
ov AS (
  SELECT s.vix, m.vix_vol_of_vol,
         CASE WHEN lag(s.a_avg_close) OVER w <> 0
              THEN 100 * (s.a_avg_close - lag(s.a_avg_close) OVER w) / lag(s.a_avg_close) OVER w END AS a_ret,
         CASE WHEN lag(s.b_avg_close) OVER w <> 0
              THEN 100 * (s.b_avg_close - lag(s.b_avg_close) OVER w) / lag(s.b_avg_close) OVER w END AS b_ret
  FROM signals s LEFT JOIN monthly m USING (month_start) WHERE s.in_overlap WINDOW w AS (ORDER BY month_start))
SELECT CASE WHEN vix < 15 THEN 'LOW' WHEN vix <= 25 THEN 'MEDIUM' ELSE 'HIGH' END AS vix_band, count(*) AS months,
       round(avg(vix), 2) AS avg_vix, round(avg(vix_vol_of_vol), 2) AS avg_vol_of_vol,
       round(avg(a_ret), 2) AS avg_a_return_pct, round(avg(b_ret), 2) AS avg_b_return_pct
FROM ov WHERE vix IS NOT NULL GROUP BY 1"""

EXECUTIVE_DASHBOARD_SQL = "WITH " + MARKET_SIGNALS_CTE + """,
ev AS (
  SELECT date_trunc('month', event_date)::DATE AS month_start,
         string_agg(description, '; ' ORDER BY event_date, description) AS events_in_month
  FROM market_events WHERE description IS NOT NULL GROUP BY 1)
SELECT s.month_start, s.a_avg_close, s.b_avg_close, s.a_return_pct, s.b_return_pct, m.a_volatility * 100 AS a_vol_pct,
       m.b_volatility * 100 AS b_vol_pct, s.usd, s.inflation_yoy_pct, s.vix, s.vix_regime, s.vix_change, s.corr_ab_12m,
       s.corr_a_usd_12m, s.corr_a_vix_12m, ev.events_in_month
FROM signals s LEFT JOIN monthly m USING (month_start) LEFT JOIN ev USING (month_start)"""

VOLATILITY_DISTRIBUTION_SQL = "WITH " + CLEAN_PRICES_CTE + """,
x AS (SELECT symbol, v FROM (
        SELECT symbol, CASE WHEN avg(close) <> 0 THEN stddev_samp(close::DOUBLE) / avg(close::DOUBLE) END AS v
        FROM clean GROUP BY symbol, date_trunc('month', trade_date)) WHERE v IS NOT NULL),
q AS (SELECT symbol, count(*) AS n, avg(v) AS mean, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med,
             quantile_cont(v, 0.75) AS q3 FROM x GROUP BY symbol)
SELECT q.symbol, n AS n_months, mean AS mean_vol, q1, med AS median, q3, q3 - q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_lo, max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN x USING (symbol) GROUP BY q.symbol, n, mean, q1, med, q3"""
