"""Data-quality checks, profiles and coverage reports.

The raw-layer checks run as one aggregate per symbol (a single scan of the
raw table, partial aggregation in every task), then unpivot into one log
row per check.  Coverage and calendar checks run on staged bars.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barstack.functions.parsing import CSV_NULL_TOKENS, INDICATOR_NULL_TOKENS, PRICE_NULL_TOKENS, is_missing, is_plain_numeral, null_tokens, parse_trade_date, plain_double
from barstack.functions.numeric import exact_avg, rounded, rounded_ratio
from barstack.operators.indicators import OBSERVATIONS_CTE
from barstack.operators.prices import CLEAN_PRICES_CTE
from barstack.operators.staging import STAGED_BARS_CTE, TRADE_DATE_SQL
from barstack.sources.tables import COMPANION_COLUMNS

QUALITY_LOG_COLUMNS = [
    "check_id", "run_ts", "symbol", "check_name", "issue_count", "total_rows", "pct_affected", "severity",
]


def raw_quality_checks(raw: DataFrame, run_ts: str) -> DataFrame:
    """Six graded checks per symbol over raw price rows, as quality-log rows; null tokens count as missing.

    ``run_ts`` is the run time (``yyyy-MM-dd HH:mm:ss``) stamped on every row;
    ``check_id`` is a hash of run time, symbol and check, unique per row.
    """
    o, h, lo, c = (plain_double(x) for x in ("open", "high", "low", "close"))
    raw = raw.select("symbol", *[null_tokens(x, CSV_NULL_TOKENS).alias(x) for x in ("date", "open", "high", "low", "close", "volume")])
    low_above_high = lo > h
    ohlc = low_above_high | (o > h) | (o < lo) | (c > h) | (c < lo)
    per_symbol = raw.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("date").isNull()).alias("blank_dates"),
        F.count_distinct("date").alias("distinct_dates"),
        F.max(F.col("date").isNull().cast("int")).alias("null_date_group"),
        F.count_if(F.col("close").isNull() | F.col("volume").isNull()).alias("null_values"),
        F.count_if(is_plain_numeral("close") & (c <= 0)).alias("non_positive"),
        F.count_if(ohlc).alias("ohlc"),
        F.count_if(low_above_high).alias("low_above_high"),
    )
    dup = F.col("total_rows") - F.col("distinct_dates") - F.col("null_date_group")
    checks = [
        ("TOTAL_ROW_COUNT", F.lit(0).cast("bigint"), F.lit("LOW")),
        ("NULL_OR_BLANK_DATE", F.col("blank_dates"), F.lit("HIGH")),
        ("DUPLICATE_DATES", dup, F.lit("HIGH")),
        ("NULL_PRICE_OR_VOLUME", F.col("null_values"), F.lit("MEDIUM")),
        ("NON_POSITIVE_CLOSE_PRICE", F.col("non_positive"), F.lit("HIGH")),
        ("OHLC_LOGIC_VIOLATION", F.col("ohlc"), F.when(F.col("low_above_high") > 0, "HIGH").otherwise("LOW")),
    ]
    entries = F.array(*[
        F.struct(F.lit(name).alias("check_name"), issues.cast("bigint").alias("issue_count"), sev.alias("_sev"))
        for name, issues, sev in checks
    ])
    ts = F.to_timestamp_ntz(F.lit(run_ts))
    rows = per_symbol.select("symbol", "total_rows", F.inline(entries))
    return rows.select(
        F.xxhash64(ts, "symbol", "check_name").alias("check_id"),
        ts.alias("run_ts"),
        "symbol", "check_name", "issue_count", "total_rows",
        rounded(F.try_divide(F.col("issue_count").cast("decimal(38,0)") * 100, F.col("total_rows").cast("decimal(38,0)")), 2)
        .alias("pct_affected"),
        F.when(F.col("issue_count") == 0, F.lit("LOW")).otherwise(F.col("_sev")).alias("severity"),
    )


def raw_profile(raw: DataFrame) -> DataFrame:
    """Counts, distinct dates, missing and unparseable closes and parsed date span per symbol."""
    d = parse_trade_date("date")
    missing = is_missing("close")
    return raw.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.trim("date")).alias("distinct_dates"),
        F.count_if(missing).alias("missing_close"),
        F.count_if(~missing & ~is_plain_numeral("close")).alias("unparseable_close"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Null count per column and the number of fully repeated rows."""
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("_distinct"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)])
    return wide.select(
        F.inline(entries), F.col("_total").alias("total_rows"), (F.col("_total") - F.col("_distinct")).alias("duplicate_rows")
    )


def layer_row_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """Row count per layer and symbol, stacked."""
    out = None
    for name, df in layers.items():
        counted = df.groupBy("symbol").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("layer"), "symbol", "row_count"
        )
        out = counted if out is None else out.unionByName(counted)
    return out


def series_coverage(frames: dict[str, tuple[DataFrame, str, str, str]]) -> DataFrame:
    """First and last date, count and mean value per series of each source.

    ``frames`` maps a source label to ``(df, series_col, date_col, value_col)``.
    """
    out = None
    for source, (df, key, d, v) in frames.items():
        part = df.groupBy(F.col(key).alias("series")).agg(
            F.min(d).alias("first_date"), F.max(d).alias("last_date"),
            F.count(F.lit(1)).alias("n_obs"), rounded(exact_avg(v), 2).alias("avg_value"),
        ).select(F.lit(source).alias("source"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def weekend_rows(bars: DataFrame) -> DataFrame:
    """Bars dated on a Saturday or Sunday, with the full day name."""
    return bars.filter(F.dayofweek("trade_date").isin(1, 7)).select(
        "symbol", "trade_date", "close", F.date_format("trade_date", "EEEE").alias("day_name")
    )


def calendar_gaps(bars: DataFrame, days: int = 5) -> DataFrame:
    """Consecutive recorded dates of a symbol more than ``days`` calendar days apart."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    return (
        bars.select("symbol", F.lag("trade_date").over(w).alias("prev_date"), "trade_date")
        .withColumn("gap_days", F.datediff("trade_date", "prev_date"))
        .filter(F.col("gap_days") > days)
    )


def coverage_calendar(bars: DataFrame) -> DataFrame:
    """Recorded days per symbol, year and month."""
    return bars.groupBy("symbol", F.year("trade_date").alias("year"), F.month("trade_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days")
    )


def sentinel_to_null(bars: DataFrame, cols: list[str] = COMPANION_COLUMNS, sentinel: float = 0.0) -> DataFrame:
    """Companion quotes with placeholder zeros turned into nulls, on bars carrying any quote."""
    any_quote = F.lit(False)
    for c in cols:
        any_quote = any_quote | F.col(c).isNotNull()
    return bars.filter(any_quote).select(
        "symbol", "trade_date", *[F.nullif(F.col(c), F.lit(sentinel)).alias(c) for c in cols]
    )


def zero_and_stale_quotes(obs: DataFrame) -> DataFrame:
    """Non-positive, zero and unchanged observations per series and the stale share."""
    w = Window.partitionBy("series").orderBy("obs_date")
    rows = obs.select("series", "value", (F.col("value") == F.lag("value").over(w)).alias("_same"))
    return rows.groupBy("series").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value") <= 0).alias("non_positive"),
        F.count_if(F.col("value") == 0).alias("zeros"),
        F.count_if(F.col("_same")).alias("stale"),
    ).withColumn("stale_share", F.when(F.col("n") >= 2, F.col("stale") / (F.col("n") - 1)))


def trend_flag_accuracy(df: DataFrame, price: str, flag: Column, key: str = "symbol", order: str = "trade_date") -> DataFrame:
    """Share of rows after the first where a 0/1 ``flag`` equals "price rose from the previous row".

    Rows where the flag or either price is null are not scored.
    """
    w = Window.partitionBy(key).orderBy(order)
    rose = (F.col(price) > F.lag(price).over(w)).cast("int")
    scored = df.select(key, flag.cast("int").alias("_flag"), rose.alias("_rose")).filter(
        F.col("_flag").isNotNull() & F.col("_rose").isNotNull()
    )
    return scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("_flag") == F.col("_rose")).alias("matches"),
    ).withColumn("accuracy", F.col("matches") / F.col("n_scored"))


def quality_report(raw: DataFrame, flagged: DataFrame) -> DataFrame:
    """Raw against clean counts, outliers, clean date span and missing share per symbol."""
    raw_side = raw.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.trim("close").isNull() | F.trim("close").isin(PRICE_NULL_TOKENS)).alias("_missing"),
    )
    clean_side = flagged.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if("is_outlier").alias("outliers"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    j = raw_side.join(clean_side, "symbol", "left")
    clean = F.coalesce(F.col("clean_rows"), F.lit(0))
    return j.select(
        "symbol", "raw_rows", clean.alias("clean_rows"), (F.col("raw_rows") - clean).alias("dropped_rows"),
        F.coalesce(F.col("outliers"), F.lit(0)).alias("outliers"), "first_date", "last_date",
        rounded(F.col("_missing").cast("decimal(38,0)") * 100 / F.col("raw_rows").cast("decimal(38,0)"), 2).alias("missing_pct"),
    )


def indicator_quality(raw: DataFrame, obs: DataFrame) -> DataFrame:
    """Landed rows against cleaned observations per indicator series, in the columns of :func:`quality_report`."""
    landed = raw.groupBy("series").agg(F.count("*").alias("raw_rows"), F.count_if(is_missing("value", INDICATOR_NULL_TOKENS)).alias("_missing"))
    kept = obs.groupBy("series").agg(F.count("*").alias("clean_rows"), F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"))
    clean = F.coalesce("clean_rows", F.lit(0))
    return landed.join(kept, "series", "left").select(
        F.col("series").alias("dataset"), "raw_rows", clean.alias("clean_rows"), (F.col("raw_rows") - clean).alias("dropped_rows"),
        F.lit(0).cast("bigint").alias("outliers"), "first_date", "last_date",
        rounded_ratio(F.col("_missing").cast("decimal(20,0)"), F.col("raw_rows").cast("decimal(20,0)"), 2, times=100).alias("missing_pct"),
    )


def export_quality(lines: DataFrame, production: DataFrame) -> DataFrame:
    """Lines against the years read from them per export file; ``production`` has a row per file and year."""
    years = production.groupBy("file_name").agg(F.count_distinct("year").alias("clean_rows"), F.min("year").alias("_first"), F.max("year").alias("_last"))
    landed = lines.groupBy("file_name").agg(F.count("*").alias("raw_rows"))
    new_year = lambda year: F.make_date(year, F.lit(1), F.lit(1))
    return landed.join(years, "file_name", "left").select(
        F.col("file_name").alias("dataset"), "raw_rows", F.coalesce("clean_rows", F.lit(0)).alias("clean_rows"),
        F.lit(None).cast("bigint").alias("dropped_rows"), F.lit(0).cast("bigint").alias("outliers"),
        new_year("_first").alias("first_date"), new_year("_last").alias("last_date"), F.lit(None).cast("double").alias("missing_pct"),
    )


def study_quality_report(prices: DataFrame, indicators: DataFrame, exports: DataFrame) -> DataFrame:
    """The three quality reports under one another, each row with its ``source``."""
    named = {"price": prices.withColumnRenamed("symbol", "dataset"), "indicator": indicators, "export": exports}
    return reduce(DataFrame.unionByName, [rows.select(F.lit(source).alias("source"), "*") for source, rows in named.items()])


# Reference SQL (DuckDB) for the calendar checks on staged bars.
WEEKEND_ROWS_SQL = "WITH " + STAGED_BARS_CTE + """
SELECT symbol, trade_date, close, strftime(trade_date, '%A') AS day_name FROM staged WHERE dayofweek(trade_date) IN (0, 6)"""

CALENDAR_GAPS_SQL = "WITH " + STAGED_BARS_CTE + """
SELECT symbol, prev_date, trade_date, CAST(trade_date - prev_date AS INTEGER) AS gap_days FROM (
  SELECT symbol, trade_date, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_date FROM staged)
WHERE trade_date - prev_date > 5"""

COVERAGE_CALENDAR_SQL = "WITH " + STAGED_BARS_CTE + """
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, CAST(month(trade_date) AS INTEGER) AS month, count(*) AS days
FROM staged GROUP BY ALL"""

SENTINEL_TO_NULL_SQL = "WITH " + STAGED_BARS_CTE + """
SELECT symbol, trade_date, nullif(sp500, 0) AS sp500, nullif(dow_jones, 0) AS dow_jones, nullif(usd_index, 0) AS usd_index,
       nullif(gold_etf, 0) AS gold_etf, nullif(oil_etf, 0) AS oil_etf
FROM staged WHERE coalesce(sp500, dow_jones, usd_index, gold_etf, oil_etf) IS NOT NULL"""

LAYER_ROW_COUNTS_SQL = "WITH " + STAGED_BARS_CTE + """
SELECT 'RAW' AS layer, symbol, count(*) AS row_count FROM market_raw GROUP BY symbol
UNION ALL SELECT 'STAGING', symbol, count(*) FROM staged GROUP BY symbol
UNION ALL SELECT 'FACT', symbol, count(*) FROM staged GROUP BY symbol"""

RAW_PROFILE_SQL = r"""
SELECT symbol, count(*) AS total_rows, count(DISTINCT trim(date)) AS distinct_dates,
       count(*) FILTER (WHERE trim(close) IS NULL OR trim(close) IN ('NULL','null','N/A','n/a','NaN','NA','.','')) AS missing_close,
       count(*) FILTER (WHERE NOT (trim(close) IS NULL OR trim(close) IN ('NULL','null','N/A','n/a','NaN','NA','.',''))
                        AND NOT regexp_matches(trim(close), '^[+-]?[0-9]+(\.[0-9]+)?$')) AS unparseable_close,
       min(d) AS first_date, max(d) AS last_date
FROM (SELECT *, """ + TRADE_DATE_SQL + r""" AS d FROM market_raw) GROUP BY symbol"""

NULL_PROFILE_SQL = """
WITH t AS (SELECT count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM market_raw)) AS d FROM market_raw)
SELECT column_name, null_count, (SELECT n FROM t) AS total_rows, (SELECT n - d FROM t) AS duplicate_rows FROM (
  UNPIVOT (SELECT count(*) - count(symbol) AS symbol, count(*) - count(date) AS date, count(*) - count(open) AS open,
                  count(*) - count(high) AS high, count(*) - count(low) AS low, count(*) - count(close) AS close,
                  count(*) - count(volume) AS volume, count(*) - count(sp500) AS sp500,
                  count(*) - count(dow_jones) AS dow_jones, count(*) - count(usd_index) AS usd_index,
                  count(*) - count(gold_etf) AS gold_etf, count(*) - count(oil_etf) AS oil_etf,
                  count(*) - count(_file_name) AS _file_name, count(*) - count(_loaded_at) AS _loaded_at,
                  count(*) - count(_run_id) AS _run_id FROM market_raw)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count)"""

QUALITY_REPORT_SQL = "WITH " + CLEAN_PRICES_CTE + """,
f AS (SELECT symbol, trade_date,
             coalesce(stddev_samp(close::DOUBLE) OVER w > 0
                      AND abs(close::DOUBLE - avg(close::DOUBLE) OVER w) > 3 * stddev_samp(close::DOUBLE) OVER w, false)
               AS is_outlier
      FROM clean WINDOW w AS (PARTITION BY symbol)),
r AS (SELECT symbol, count(*) AS raw_rows,
             count(*) FILTER (WHERE trim(close) IS NULL OR trim(close) IN ('NULL','null','N/A','n/a','NaN','NA','.','')) AS miss
      FROM market_raw GROUP BY symbol),
c AS (SELECT symbol, count(*) AS clean_rows, count(*) FILTER (WHERE is_outlier) AS outliers,
             min(trade_date) AS first_date, max(trade_date) AS last_date FROM f GROUP BY symbol)
SELECT r.symbol, raw_rows, coalesce(clean_rows, 0) AS clean_rows, raw_rows - coalesce(clean_rows, 0) AS dropped_rows,
       coalesce(outliers, 0) AS outliers, first_date, last_date, round(100.0 * miss / raw_rows, 2) AS missing_pct
FROM r LEFT JOIN c USING (symbol)"""

SERIES_COVERAGE_SQL = "WITH " + STAGED_BARS_CTE + ", " + OBSERVATIONS_CTE + """
SELECT 'bars' AS source, symbol AS series, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_obs,
       round(avg(CAST(close AS DECIMAL(18,6))), 2) AS avg_value FROM staged GROUP BY symbol
UNION ALL
SELECT 'indicator', series, min(obs_date), max(obs_date), count(*), round(avg(CAST(value AS DECIMAL(18,6))), 2)
FROM obs GROUP BY series"""

TREND_FLAG_ACCURACY_SQL = "WITH " + STAGED_BARS_CTE + """, g AS (
  SELECT symbol, CAST(gold_etf > lag(gold_etf) OVER w AS INTEGER) AS flag, CAST(close > lag(close) OVER w AS INTEGER) AS rose
  FROM staged WHERE symbol = 'GOLD' WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT symbol, count(*) AS n_scored, count(*) FILTER (WHERE flag = rose) AS matches,
       count(*) FILTER (WHERE flag = rose) / count(*) AS accuracy
FROM g WHERE flag IS NOT NULL AND rose IS NOT NULL GROUP BY symbol"""
