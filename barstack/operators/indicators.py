"""Macro indicator observations: cleaning and monthly roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barstack.functions.parsing import INDICATOR_NULL_TOKENS, null_tokens, parse_iso_date, plain_double
from barstack.operators.repair import REPAIRED_CTE
from barstack.operators.staging import latest_per_key


def clean_indicator(raw: DataFrame) -> DataFrame:
    """One observation per series and date: ISO date, numeric value, latest load winning.

    Zero and negative values are kept; rows without a date or value are dropped.
    """
    typed = raw.select(
        "series",
        parse_iso_date("obs_date").alias("obs_date"),
        plain_double(null_tokens("value", INDICATOR_NULL_TOKENS)).alias("value"),
        "_loaded_at",
    ).filter(F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    return latest_per_key(typed, ["series", "obs_date"], ["_loaded_at", "value"], ["series", "obs_date", "value", "_loaded_at"]).select(
        "series", "obs_date", "value"
    )


def indicator_monthly(obs: DataFrame) -> DataFrame:
    """Mean, last value, deviation, high, low and count per series and month."""
    return obs.groupBy("series", F.trunc("obs_date", "month").alias("month_start")).agg(
        F.avg("value").alias("avg_value"),
        F.max_by("value", "obs_date").alias("last_value"),
        F.stddev_samp("value").alias("sd_value"),
        F.max("value").alias("high_value"),
        F.min("value").alias("low_value"),
        F.count(F.lit(1)).alias("n_obs"),
    )


def with_last_observed(bars: DataFrame, obs: DataFrame, series: dict[str, str]) -> DataFrame:
    """Add the latest value of each series on or before ``trade_date``, and its age in days, to every bar.

    ``series`` maps a series to its new column. Values are carried over the distinct dates, at most one row a
    calendar day and series, and then joined to the bars by date, however many instruments there are.
    """
    named = F.create_map(*[F.lit(x) for pair in series.items() for x in pair])
    seen = obs.where(F.col("series").isin(*series)).select(named[F.col("series")].alias("name"), F.col("obs_date").alias("day"), F.struct("value", "obs_date").alias("seen"), F.lit(False).alias("asked"))
    days = bars.select(F.col("trade_date").alias("day")).distinct()
    asked = days.select(F.explode(F.array(*map(F.lit, series.values()))).alias("name"), "day", F.lit(None).cast(seen.schema["seen"].dataType).alias("seen"), F.lit(True).alias("asked"))
    # Dates on which a value is observed come before the same dates asked for.
    so_far = Window.partitionBy("name").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, 0)
    carried = seen.unionByName(asked).withColumn("seen", F.last("seen", ignorenulls=True).over(so_far)).where("asked")
    per_day = carried.groupBy(F.col("day").alias("trade_date")).agg(*[F.max(F.when(F.col("name") == c, F.col("seen"))).alias(f"_{c}") for c in series.values()])
    columns = [e for c in series.values() for e in (F.col(f"_{c}.value").alias(c), F.datediff("trade_date", f"_{c}.obs_date").alias(f"{c}_age_days"))]
    return bars.join(per_day, "trade_date", "left").select(*bars.columns, *columns)


# Reference SQL (DuckDB) for cleaned observations and the queries on them.
OBSERVATIONS_CTE = r"""
typed_obs AS (
  SELECT series,
         CASE WHEN regexp_matches(trim(obs_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
              THEN CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) END AS obs_date,
         CASE WHEN trim(value) IN ('.', 'NA', 'N/A', 'null', 'NULL', '') THEN NULL
              WHEN regexp_matches(trim(value), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(value) AS DOUBLE) END AS value,
         _loaded_at
  FROM indicator_raw
),
obs AS (
  SELECT series, obs_date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY series, obs_date ORDER BY _loaded_at DESC, value DESC) AS rn
    FROM typed_obs WHERE obs_date IS NOT NULL AND value IS NOT NULL) WHERE rn = 1
)"""

INDICATOR_MONTHLY_SQL = "WITH " + OBSERVATIONS_CTE + """
SELECT series, date_trunc('month', obs_date)::DATE AS month_start, avg(value) AS avg_value,
       arg_max(value, obs_date) AS last_value, stddev_samp(value) AS sd_value, max(value) AS high_value,
       min(value) AS low_value, count(*) AS n_obs
FROM obs GROUP BY ALL"""

ZERO_AND_STALE_QUOTES_SQL = "WITH " + OBSERVATIONS_CTE + """, l AS (
  SELECT series, value, value = lag(value) OVER (PARTITION BY series ORDER BY obs_date) AS same FROM obs)
SELECT series, count(*) AS n, count(*) FILTER (WHERE value <= 0) AS non_positive, count(*) FILTER (WHERE value = 0) AS zeros,
       count(*) FILTER (WHERE same) AS stale,
       CASE WHEN count(*) >= 2 THEN count(*) FILTER (WHERE same) / (count(*) - 1) END AS stale_share
FROM l GROUP BY series"""

MACRO_PANEL_SQL = "WITH " + REPAIRED_CTE + "," + OBSERVATIONS_CTE.rstrip().rstrip(",") + """
SELECT b.symbol, b.trade_date, b.repaired_close, b.repaired_ret_pct,
       u.value AS usd, b.trade_date - u.obs_date AS usd_age_days, v.value AS vix, b.trade_date - v.obs_date AS vix_age_days,
       c.value AS cpi, b.trade_date - c.obs_date AS cpi_age_days
FROM repaired_returns b
ASOF LEFT JOIN (SELECT * FROM obs WHERE series = 'usd_broad') u ON b.trade_date >= u.obs_date
ASOF LEFT JOIN (SELECT * FROM obs WHERE series = 'vol_index') v ON b.trade_date >= v.obs_date
ASOF LEFT JOIN (SELECT * FROM obs WHERE series = 'cpi_all') c ON b.trade_date >= c.obs_date"""
