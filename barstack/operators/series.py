"""Per-symbol time-series operators built on ordered windows.

Windows are always partitioned by ``symbol`` and ordered by trade date, so
Spark shuffles once on the symbol and evaluates every symbol's history in
parallel.  Staged histories hold one row per calendar day at most, which
bounds each window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barstack.functions.numeric import exact, pct_change, rounded
from barstack.operators.fact import FACT_CTE
from barstack.operators.staging import STAGED_BARS_CTE


def _by_symbol():
    return Window.partitionBy("symbol").orderBy("trade_date")


def ma_cross_signals(fact: DataFrame, fast: int = 7, slow: int = 30) -> DataFrame:
    """Days on which the fast moving average crosses the slow one.

    The crossing test compares the averages of the decimal closes, so two
    averages of the same rows are exactly equal and never signal.
    """
    c = exact("close")
    f_ma = F.avg(c).over(_by_symbol().rowsBetween(1 - fast, 0))
    s_ma = F.avg(c).over(_by_symbol().rowsBetween(1 - slow, 0))
    rows = fact.select("symbol", "trade_date", "close", f"ma_{fast}", f"ma_{slow}", f_ma.alias("_f"), s_ma.alias("_s"))
    pf, ps = F.lag("_f").over(_by_symbol()), F.lag("_s").over(_by_symbol())
    signal = (
        F.when((pf <= ps) & (F.col("_f") > F.col("_s")), F.lit("GOLDEN_CROSS (bullish)"))
        .when((pf >= ps) & (F.col("_f") < F.col("_s")), F.lit("DEATH_CROSS (bearish)"))
    )
    return (
        rows.select("symbol", "trade_date", "close", f"ma_{fast}", f"ma_{slow}", signal.alias("signal"))
        .filter(F.col("signal").isNotNull())
    )


def _with_peak(fact: DataFrame) -> DataFrame:
    peak = F.max("close").over(_by_symbol().rowsBetween(Window.unboundedPreceding, 0))
    return fact.select("symbol", "trade_date", "close", peak.alias("running_peak")).withColumn(
        "_dd", (F.col("close") - F.col("running_peak")) / F.col("running_peak") * 100
    )


def drawdown(fact: DataFrame) -> DataFrame:
    """Running peak close and percent below it, per symbol and day."""
    return _with_peak(fact).select(
        "symbol", "trade_date", "close", "running_peak",
        pct_change("close", "running_peak", 2).alias("drawdown_pct"),
    )


def max_drawdown(fact: DataFrame) -> DataFrame:
    """Worst drawdown from a running peak per symbol, one decimal place."""
    return _with_peak(fact).groupBy("symbol").agg(rounded(F.min("_dd"), 1).alias("max_drawdown_pct"))


def volume_anomalies(fact: DataFrame, z: float = 2.0) -> DataFrame:
    """Days whose whole-history volume z-score, rounded to 2 places, is beyond ``z``."""
    whole = Window.partitionBy("symbol")
    rows = fact.filter(F.col("volume").isNotNull())
    vz = F.round(F.try_divide(F.col("volume") - F.avg("volume").over(whole), F.stddev_samp("volume").over(whole)), 2)
    event = F.when(F.col("volume_z") > z, "HIGH_VOLUME_EVENT").when(F.col("volume_z") < -z, "LOW_VOLUME_EVENT")
    return (
        rows.select("symbol", "trade_date", "volume", vz.alias("volume_z"))
        .withColumn("event", event)
        .filter(F.col("event").isNotNull())
    )


def within_year_return(fact: DataFrame) -> DataFrame:
    """First and last close of each year and the return between them."""
    first, last = F.min_by("close", "trade_date"), F.max_by("close", "trade_date")
    return (
        fact.groupBy("symbol", F.year("trade_date").alias("year"))
        .agg(first.alias("first_close"), last.alias("last_close"))
        .withColumn(
            "return_pct",
            pct_change("last_close", "first_close", 2),
        )
    )


def year_end_return(bars: DataFrame) -> DataFrame:
    """Return between consecutive year-end closes; a symbol's first year is dropped."""
    ends = bars.groupBy("symbol", F.year("trade_date").alias("year")).agg(
        F.max_by("close", "trade_date").alias("year_end_close")
    )
    prev = F.lag("year_end_close").over(Window.partitionBy("symbol").orderBy("year"))
    return (
        ends.select("*", prev.alias("_prev"))
        .filter(F.col("_prev").isNotNull())
        .select(
            "symbol", "year", "year_end_close",
            pct_change("year_end_close", "_prev", 1).alias("return_pct"),
        )
    )


def close_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close percent returns on consecutive recorded dates."""
    return (
        bars.select(
            "symbol", "trade_date",
            F.lag("trade_date").over(_by_symbol()).alias("prev_date"),
            "close",
            F.lag("close").over(_by_symbol()).alias("prev_close"),
        )
        .filter(F.col("prev_date").isNotNull())
        .withColumn("ret_pct", (F.col("close") / F.col("prev_close") - 1) * 100)
    )


def smoothed_volume(bars: DataFrame, n: int = 21) -> DataFrame:
    """Trailing mean volume in thousands over the last ``n`` days that report volume."""
    frame = _by_symbol().rowsBetween(1 - n, 0)
    rows = bars.filter(F.col("volume").isNotNull())
    mean = F.when(F.count("volume").over(frame) == n, F.avg("volume").over(frame) / 1000)
    return rows.select("symbol", "trade_date", mean.alias(f"volume_k_{n}"))


def monthly_seasonality(returns: DataFrame, days_per_month: int = 21) -> DataFrame:
    """Mean daily return per calendar month, scaled to a month."""
    return returns.groupBy("symbol", F.month("trade_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_returns"), (F.avg("ret_pct") * days_per_month).alias("monthly_pct")
    )


def return_histogram(returns: DataFrame, bins: int = 25) -> DataFrame:
    """Counts of returns in equal-width bins from the smallest to the largest, zero bins included."""
    whole = Window.partitionBy("symbol")
    lo, hi = F.min("ret_pct").over(whole), F.max("ret_pct").over(whole)
    width = (hi - lo) / bins
    bin_no = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("ret_pct") - lo) / width).cast("int") + 1, F.lit(bins))
    )
    counts = returns.select("symbol", bin_no.alias("bin")).groupBy("symbol", "bin").agg(F.count(F.lit(1)).alias("n"))
    ranges = returns.groupBy("symbol").agg(F.min("ret_pct").alias("lo"), F.max("ret_pct").alias("hi"))
    grid = ranges.select("symbol", "lo", ((F.col("hi") - F.col("lo")) / bins).alias("width"),
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["symbol", "bin"], "left").select(
        "symbol", "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
    )


def period_volume_shift(bars: DataFrame, cutoff: str = "2014-07-01", during_end: str = "2016-01-01") -> DataFrame:
    """Mean volume before a cut-off and within ``[cutoff, during_end)``, and the change."""
    d = F.col("trade_date")
    v = F.col("volume").cast("decimal(38,0)")
    before = F.avg(F.when(d < F.to_date(F.lit(cutoff)), v))
    during = F.avg(F.when((d >= F.to_date(F.lit(cutoff))) & (d < F.to_date(F.lit(during_end))), v))
    return (
        bars.filter(F.col("volume").isNotNull())
        .groupBy("symbol")
        .agg(before.alias("_b"), during.alias("_d"))
        .select(
            "symbol",
            F.col("_b").cast("double").alias("before_avg"),
            F.col("_d").cast("double").alias("during_avg"),
            ((F.try_divide(F.col("_d"), F.nullif(F.col("_b"), F.lit(0))) - 1) * 100).cast("double").alias("change_pct"),
        )
    )


def top_volume_days(anomalies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-volume high-volume anomaly days per symbol; ties to the earlier date."""
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("volume").desc(), "trade_date"))
    return (
        anomalies.filter(F.col("event") == "HIGH_VOLUME_EVENT")
        .select("symbol", rank.alias("rank_no"), "trade_date", "volume", "volume_z")
        .filter(F.col("rank_no") <= k)
    )


def largest_moves(fact: DataFrame, k: int = 15, min_move: float = 2.0) -> DataFrame:
    """The ``k`` largest absolute intraday moves above ``min_move`` per symbol."""
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.abs("pct_change").desc(), "trade_date"))
    return (
        fact.filter(F.abs("pct_change") > min_move)
        .select("symbol", rank.alias("rank_no"), "trade_date", "pct_change", "prev_close", "day_change")
        .filter(F.col("rank_no") <= k)
    )


def latest_rows(fact: DataFrame, k: int = 90) -> DataFrame:
    """The newest ``k`` fact rows per symbol."""
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("trade_date").desc()))
    return (
        fact.select("symbol", "trade_date", "close", "ma_7", "ma_30", "ma_90", "pct_change", rank.alias("_rn"))
        .filter(F.col("_rn") <= k)
        .drop("_rn")
    )


def best_worst_days(fact: DataFrame, measures=("close", "pct_change")) -> DataFrame:
    """Date and value of each measure's maximum and minimum per symbol; ties to the earliest date."""
    day = F.datediff(F.col("trade_date"), F.lit("1970-01-01"))
    aggs = []
    for m in measures:
        present = F.col(m).isNotNull()
        aggs.append(F.max(F.when(present, F.struct(F.col(m).alias("v"), (-day).alias("k"), F.col("trade_date").alias("d")))).alias(f"{m}|max"))
        aggs.append(F.min(F.when(present, F.struct(F.col(m).alias("v"), day.alias("k"), F.col("trade_date").alias("d")))).alias(f"{m}|min"))
    wide = fact.groupBy("symbol").agg(*aggs)
    entries = [
        F.struct(F.lit(m).alias("measure"), F.lit(e).alias("extreme"),
                 F.col(f"`{m}|{e}`.d").alias("trade_date"), F.col(f"`{m}|{e}`.v").cast("double").alias("value"))
        for m in measures for e in ("max", "min")
    ]
    return wide.select("symbol", F.inline(F.array(*entries)))


# Reference SQL (DuckDB) for the window operators, built on the fact-table fragments.
_FACT = "WITH " + FACT_CTE + "\n"

DRAWDOWN_SQL = _FACT + """
SELECT symbol, trade_date, close, peak AS running_peak,
       round((CAST(close AS DECIMAL(18,6)) - CAST(peak AS DECIMAL(18,6))) / CAST(peak AS DECIMAL(18,6)) * 100, 2) AS drawdown_pct
FROM (SELECT symbol, trade_date, close,
             max(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS peak FROM fact)"""

MAX_DRAWDOWN_SQL = _FACT + """
SELECT symbol, round(min((close - peak) / peak * 100), 1) AS max_drawdown_pct
FROM (SELECT symbol, close, max(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS peak
      FROM fact) GROUP BY symbol"""

VOLUME_ANOMALIES_SQL = _FACT + """
SELECT symbol, trade_date, volume, volume_z,
       CASE WHEN volume_z > 2 THEN 'HIGH_VOLUME_EVENT' ELSE 'LOW_VOLUME_EVENT' END AS event
FROM (SELECT symbol, trade_date, volume,
             round((volume - avg(volume) OVER w) / nullif(stddev_samp(volume) OVER w, 0), 2) AS volume_z
      FROM fact WHERE volume IS NOT NULL WINDOW w AS (PARTITION BY symbol))
WHERE volume_z > 2 OR volume_z < -2"""

WITHIN_YEAR_RETURN_SQL = _FACT + """
SELECT symbol, year, first_close, last_close,
       round((CAST(last_close AS DECIMAL(18,6)) - CAST(first_close AS DECIMAL(18,6))) / CAST(first_close AS DECIMAL(18,6)) * 100, 2)
         AS return_pct
FROM (SELECT symbol, year(trade_date) AS year, arg_min(close, trade_date) AS first_close,
             arg_max(close, trade_date) AS last_close FROM fact GROUP BY symbol, year(trade_date))"""

CLOSE_RETURNS_SQL = "WITH " + STAGED_BARS_CTE + """
SELECT * FROM (
  SELECT symbol, trade_date, lag(trade_date) OVER w AS prev_date, close, lag(close) OVER w AS prev_close,
         (close / lag(close) OVER w - 1) * 100 AS ret_pct
  FROM staged WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)) WHERE prev_date IS NOT NULL"""

LATEST_ROWS_SQL = _FACT + """
SELECT symbol, trade_date, close, ma_7, ma_30, ma_90, pct_change FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rn FROM fact) WHERE rn <= 90"""

LARGEST_MOVES_SQL = _FACT + """
SELECT symbol, rank_no, trade_date, pct_change, prev_close, day_change FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY abs(pct_change) DESC, trade_date) AS INTEGER) AS rank_no
  FROM fact WHERE abs(pct_change) > 2) WHERE rank_no <= 15"""

YEAR_END_RETURN_SQL = "WITH " + STAGED_BARS_CTE + """, e AS (
  SELECT symbol, year(trade_date) AS year, arg_max(close, trade_date) AS year_end_close FROM staged GROUP BY ALL),
l AS (SELECT *, lag(year_end_close) OVER (PARTITION BY symbol ORDER BY year) AS prev FROM e)
SELECT symbol, year, year_end_close,
       round((CAST(year_end_close AS DECIMAL(18,6)) / CAST(prev AS DECIMAL(18,6)) - 1) * 100, 1) AS return_pct
FROM l WHERE prev IS NOT NULL"""

SMOOTHED_VOLUME_SQL = "WITH " + STAGED_BARS_CTE + """
SELECT symbol, trade_date,
       CASE WHEN count(volume) OVER w = 21 THEN avg(volume) OVER w / 1000 END AS volume_k_21
FROM staged WHERE volume IS NOT NULL
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)"""

MONTHLY_SEASONALITY_SQL = "WITH " + STAGED_BARS_CTE + """, r AS (
  SELECT symbol, trade_date, (close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1) * 100 AS ret_pct
  FROM staged)
SELECT symbol, CAST(month(trade_date) AS INTEGER) AS month, count(*) AS n_returns, avg(ret_pct) * 21 AS monthly_pct
FROM r WHERE ret_pct IS NOT NULL GROUP BY ALL"""

PERIOD_VOLUME_SHIFT_SQL = "WITH " + STAGED_BARS_CTE + """, a AS (
  SELECT symbol, avg(volume) FILTER (WHERE trade_date < DATE '2014-07-01') AS b,
         avg(volume) FILTER (WHERE trade_date >= DATE '2014-07-01' AND trade_date < DATE '2016-01-01') AS d
  FROM staged WHERE volume IS NOT NULL GROUP BY symbol)
SELECT symbol, b AS before_avg, d AS during_avg, CASE WHEN b <> 0 THEN (d / b - 1) * 100 END AS change_pct FROM a"""

TOP_VOLUME_DAYS_SQL = _FACT + """, anomalies AS (
  SELECT symbol, trade_date, volume, volume_z,
         CASE WHEN volume_z > 2 THEN 'HIGH_VOLUME_EVENT' ELSE 'LOW_VOLUME_EVENT' END AS event
  FROM (SELECT symbol, trade_date, volume,
               round((volume - avg(volume) OVER w) / nullif(stddev_samp(volume) OVER w, 0), 2) AS volume_z
        FROM fact WHERE volume IS NOT NULL WINDOW w AS (PARTITION BY symbol))
  WHERE volume_z > 2 OR volume_z < -2)
SELECT symbol, rank_no, trade_date, volume, volume_z FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY volume DESC, trade_date) AS INTEGER) AS rank_no
  FROM anomalies WHERE event = 'HIGH_VOLUME_EVENT') WHERE rank_no <= 10"""

BEST_WORST_DAYS_SQL = _FACT + """
SELECT symbol, 'close' AS measure, 'max' AS extreme, arg_max(trade_date, (close, -epoch(trade_date))) AS trade_date,
       max(close) AS value FROM fact GROUP BY symbol
UNION ALL
SELECT symbol, 'close', 'min', arg_min(trade_date, (close, epoch(trade_date))), min(close) FROM fact GROUP BY symbol
UNION ALL
SELECT symbol, 'pct_change', 'max', arg_max(trade_date, (pct_change, -epoch(trade_date))) FILTER (WHERE pct_change IS NOT NULL),
       max(pct_change) FROM fact GROUP BY symbol
UNION ALL
SELECT symbol, 'pct_change', 'min', arg_min(trade_date, (pct_change, epoch(trade_date))) FILTER (WHERE pct_change IS NOT NULL),
       min(pct_change) FROM fact GROUP BY symbol"""

MA_CROSS_SIGNALS_SQL = _FACT + """, m AS (
  SELECT symbol, trade_date, close, ma_7, ma_30,
         avg(CAST(close AS DECIMAL(18,6))) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS f,
         avg(CAST(close AS DECIMAL(18,6))) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s
  FROM fact),
l AS (SELECT *, lag(f) OVER (PARTITION BY symbol ORDER BY trade_date) AS pf,
             lag(s) OVER (PARTITION BY symbol ORDER BY trade_date) AS ps FROM m)
SELECT symbol, trade_date, close, ma_7, ma_30,
       CASE WHEN pf <= ps AND f > s THEN 'GOLDEN_CROSS (bullish)' ELSE 'DEATH_CROSS (bearish)' END AS signal
FROM l WHERE (pf <= ps AND f > s) OR (pf >= ps AND f < s)"""

RETURN_HISTOGRAM_SQL = "WITH " + STAGED_BARS_CTE + """, r AS (
  SELECT symbol, (close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1) * 100 AS ret_pct FROM staged),
rr AS (SELECT * FROM r WHERE ret_pct IS NOT NULL),
rg AS (SELECT symbol, min(ret_pct) AS lo, (max(ret_pct) - min(ret_pct)) / 25 AS w FROM rr GROUP BY symbol),
b AS (SELECT rr.symbol, CASE WHEN w = 0 THEN 1 ELSE least(CAST(floor((ret_pct - lo) / w) AS INTEGER) + 1, 25) END AS bin
      FROM rr JOIN rg USING (symbol)),
g AS (SELECT symbol, lo, w, CAST(unnest(range(1, 26)) AS INTEGER) AS bin FROM rg),
c AS (SELECT symbol, bin, count(*) AS n FROM b GROUP BY ALL)
SELECT g.symbol, g.bin, lo + (g.bin - 1) * w AS bin_lo, lo + g.bin * w AS bin_hi, coalesce(c.n, 0) AS n
FROM g LEFT JOIN c USING (symbol, bin)"""
