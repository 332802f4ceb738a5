"""Merging correction loads into staged bars, and as-of snapshots.

The merge is one aggregate over the union of target and change rows keyed
by ``(symbol, trade_date)``: no join and a single shuffle, which comes before
the aggregate so that a task sorts one partition of it.  Per key it keeps

* the target row when no change touches the key;
* prices, volume and load time from the newest change (nulls overwrite)
  and companion quotes and file name from the target when both exist;
* the change row itself when the key is new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barstack.operators.daily_stats import annual_summary
from barstack.operators.fact import FACT_CTE
from barstack.operators.staging import BAR_COLUMNS, STAGED_BARS_CTE, TYPED_BARS_CTE, dealt, staged_bars, typed_bars, valid_bars
from barstack.sources.tables import COMPANION_COLUMNS

KEYS = ["symbol", "trade_date"]
UPDATED = ["open", "high", "low", "close", "volume", "_loaded_at"]
KEPT = [*COMPANION_COLUMNS, "_file_name"]
LOAD_ORDER = ["_loaded_at", "close", "high", "low", "open", "volume", *COMPANION_COLUMNS, "_file_name"]


def valid_changes(raw_changes: DataFrame) -> DataFrame:
    """Correction rows typed and validated like staged bars (bad corrections dropped)."""
    return valid_bars(typed_bars(raw_changes))


def merge_bars(target: DataFrame, changes: DataFrame, insert_from: str = "latest", bucket: Column | None = None) -> DataFrame:
    """Apply typed, validated change rows to staged bars.

    ``insert_from`` chooses which change row supplies the companion columns
    of a new key: ``latest`` (the winning row, as when the changes are first
    reduced to one row per key) or ``earliest`` (the first load, as when
    loads are applied one after another). With a ``bucket``, which the symbol
    decides, the result has it as a column and each bucket in one partition.
    """
    order = [F.col(c) for c in LOAD_ORDER]
    rest = [F.col(c) for c in BAR_COLUMNS if c not in KEYS and c not in LOAD_ORDER]
    row = F.struct(*order, *rest)
    tagged = target.select(*KEYS, F.lit(0).alias("_t"), row.alias("_r")).unionByName(
        changes.select(*KEYS, F.lit(1).alias("_t"), row.alias("_r"))
    )
    is_t, is_c = F.col("_t") == 0, F.col("_t") == 1
    if insert_from == "earliest":
        # Earliest load first; within that load the row its own reduction would keep.
        earliest = F.struct((-F.unix_micros(F.col("_r._loaded_at").cast("timestamp"))).alias("k"), F.col("_r").alias("r"))
        first_change = F.max(F.when(is_c, earliest))["r"]
    else:
        first_change = F.max(F.when(is_c, F.col("_r")))
    rows, by = dealt(tagged, KEYS, bucket)
    per_key = rows.groupBy(*by).agg(
        F.max(F.when(is_t, F.col("_r"))).alias("t"),
        F.max(F.when(is_c, F.col("_r"))).alias("c"),
        first_change.alias("c0"),
    )
    t, c, c0 = F.col("t"), F.col("c"), F.col("c0")
    applies = c.isNotNull()
    cols = []
    for name in BAR_COLUMNS:
        if name in KEYS:
            cols.append(F.col(name))
        elif name in UPDATED:
            cols.append(F.when(applies, c[name]).otherwise(t[name]).alias(name))
        else:
            cols.append(F.when(t.isNotNull(), t[name]).otherwise(c0[name]).alias(name))
    return per_key.select(*cols, *by[: -len(KEYS)])


def upsert_bars(target: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Merge correction loads, reduced to one row per key by the staging rules, into staged bars."""
    return merge_bars(target, staged_bars(raw_changes), insert_from="latest")


def restated_figures(bars: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Figures of the annual summary that a merge of the corrections would change, with both values.

    Only years that a valid correction falls into are summarised, before and after.
    """
    changes = staged_bars(raw_changes)
    touched = changes.select(F.col("symbol").alias("_symbol"), F.year("trade_date").alias("_year")).distinct()
    current = bars.join(touched, F.col("symbol").eqNullSafe(F.col("_symbol")) & (F.year("trade_date") == F.col("_year")), "left_semi")
    before, after = annual_summary(current), annual_summary(merge_bars(current, changes))
    names = [c for c in before.columns if c not in ("symbol", "year")]
    both = before.withColumn("merged", F.lit(False)).unionByName(after.withColumn("merged", F.lit(True)))
    value = lambda c, merged: F.max(F.when(F.col("merged") == merged, F.col(c))).cast("double")
    figure = lambda c: F.struct(F.lit(c).alias("figure"), value(c, False).alias("before_value"), value(c, True).alias("after_value"))
    return both.groupBy("symbol", "year").agg(F.array(*map(figure, names)).alias("figures")).select("symbol", "year", F.inline("figures")).where(
        "not (before_value <=> after_value)"
    )


def snapshot_as_of(history: list[DataFrame], as_of: str) -> DataFrame:
    """Staged bars rebuilt from the raw rows loaded at or before ``as_of``."""
    raw = history[0]
    for more in history[1:]:
        raw = raw.unionByName(more)
    cut = raw.filter(F.col("_loaded_at") <= F.to_timestamp_ntz(F.lit(as_of)))
    return staged_bars(cut)


def _staged_from(source: str, typed: str, staged: str) -> str:
    """The staged-bar fragments over another raw relation, under new names."""
    return (
        STAGED_BARS_CTE.replace("FROM market_raw", f"FROM {source}")
        .replace("typed_bars", typed)
        .replace("staged AS (", f"{staged} AS (")
    )


# Reference SQL (DuckDB): the merge as a full outer join of staged bars and staged corrections.
MERGED_CTE = STAGED_BARS_CTE + ", " + _staged_from("market_updates", "typed_changes", "changes") + """,
merged AS (
  SELECT coalesce(t.symbol, c.symbol) AS symbol, coalesce(t.trade_date, c.trade_date) AS trade_date,
         CASE WHEN c.symbol IS NOT NULL THEN c.open ELSE t.open END AS open,
         CASE WHEN c.symbol IS NOT NULL THEN c.high ELSE t.high END AS high,
         CASE WHEN c.symbol IS NOT NULL THEN c.low ELSE t.low END AS low,
         CASE WHEN c.symbol IS NOT NULL THEN c.close ELSE t.close END AS close,
         CASE WHEN c.symbol IS NOT NULL THEN c.volume ELSE t.volume END AS volume,
         CASE WHEN t.symbol IS NOT NULL THEN t.sp500 ELSE c.sp500 END AS sp500,
         CASE WHEN t.symbol IS NOT NULL THEN t.dow_jones ELSE c.dow_jones END AS dow_jones,
         CASE WHEN t.symbol IS NOT NULL THEN t.usd_index ELSE c.usd_index END AS usd_index,
         CASE WHEN t.symbol IS NOT NULL THEN t.gold_etf ELSE c.gold_etf END AS gold_etf,
         CASE WHEN t.symbol IS NOT NULL THEN t.oil_etf ELSE c.oil_etf END AS oil_etf,
         CASE WHEN t.symbol IS NOT NULL THEN t._file_name ELSE c._file_name END AS _file_name,
         CASE WHEN c.symbol IS NOT NULL THEN c._loaded_at ELSE t._loaded_at END AS _loaded_at
  FROM staged t FULL OUTER JOIN changes c ON t.symbol = c.symbol AND t.trade_date = c.trade_date
)"""

UPSERT_BARS_SQL = "WITH " + MERGED_CTE + "\nSELECT * FROM merged"

SNAPSHOT_AS_OF_SQL = "WITH " + STAGED_BARS_CTE.replace(
    "FROM market_raw",
    "FROM (SELECT * FROM market_raw UNION ALL BY NAME SELECT * FROM market_updates) h "
    "WHERE h._loaded_at <= TIMESTAMP '2016-06-30 00:00:00'",
) + """
SELECT symbol, trade_date, open, high, low, close, volume, _file_name, _loaded_at FROM staged"""

STREAM_CLEAN_APPEND_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT * FROM typed_bars
WHERE trade_date IS NOT NULL AND close > 0 AND low IS NOT NULL AND high IS NOT NULL AND low <= high"""

STREAM_REFRESH_SQL = "WITH " + MERGED_CTE + FACT_CTE[len(STAGED_BARS_CTE):].replace("FROM staged) s", "FROM merged) s") + """
SELECT symbol, trade_date, open, high, low, close, volume, year, quarter, month, month_name, year_quarter, year_month,
       is_weekday, daily_range, pct_change, ma_7, ma_30, ma_90, prev_close, day_change, volatility_7
FROM fact"""
