"""What the load history says about each bar, and what became of each landed row.

Loads deliver the same bars again, corrected or not. :func:`bar_versions` turns all loads into
validity periods, so a reader can ask for the bars as they stood at any time without replaying
loads. :func:`reconcile_loads` accounts for every landed row of every load.

Both reduce repeated rows with aggregates that Spark combines before the shuffle; windows run per
bar, over the few loads that touched it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barstack.operators.staging import LATEST_FIRST, STAGED_BARS_CTE, latest_per_key, typed_bars, valid_bars

VALUES = ["open", "high", "low", "close", "volume"]
LOAD = ["symbol", "_file_name", "_loaded_at", "_run_id"]
#: Why a row can't become a bar, in the order in which the reasons are tried.
REJECTIONS = ["no_date", "bad_close", "bad_range"]


def bar_versions(raw: DataFrame) -> DataFrame:
    """Every version of every bar with the period in which it was current.

    A load's valid row for a bar is the bar's state from the load time on. Loads that repeat the state
    before them open no version; one that returns to earlier values does.
    """
    states = latest_per_key(
        valid_bars(typed_bars(raw)), ["symbol", "trade_date", "_loaded_at"], ["close", "high", "low", "open", "volume"],
        ["symbol", "trade_date", "_loaded_at", *VALUES],
    )
    bar = Window.partitionBy("symbol", "trade_date").orderBy("_loaded_at")
    state = F.struct(*VALUES)
    opened = states.withColumn("_new", F.lag(F.lit(True)).over(bar).isNull() | ~F.lag(state).over(bar).eqNullSafe(state)).where("_new")
    return opened.select(
        "symbol", "trade_date",
        F.row_number().over(bar).alias("version_no"),
        F.col("_loaded_at").alias("valid_from"),
        F.lead("_loaded_at").over(bar).alias("valid_to"),
        *VALUES,
    )


def bars_at(versions: DataFrame, time: Column) -> DataFrame:
    """The bars as they stood at ``time``, from their version history."""
    current = (F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))
    return versions.where(current).select("symbol", "trade_date", *VALUES)


def _rejection() -> Column:
    """The first reason that keeps a typed row from becoming a bar; null for a valid row."""
    close_ok = F.coalesce(F.col("close") > 0, F.lit(False))
    range_ok = F.coalesce(F.col("low") <= F.col("high"), F.lit(False))
    return F.when(F.col("trade_date").isNull(), "no_date").when(~close_ok, "bad_close").when(~range_ok, "bad_range")


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Landed rows that can't become bars, as landed, each with its ``reason``."""
    typed = typed_bars(raw.select("*", F.struct(*[F.col(c) for c in raw.columns]).alias("_landed")), keep=["_landed"])
    return typed.select("_landed", _rejection().alias("reason")).where("reason is not null").select("_landed.*", "reason")


def reconcile_loads(raw: DataFrame) -> DataFrame:
    """Per load the number of its rows, and of those rejected, superseded by another row, and staged.

    Each bar is staged from one row of one load, so counting winners by load needs no ranking of rows,
    and of identical rows one at most counts as staged.
    """
    typed = typed_bars(raw, keep=["_run_id"]).withColumn("_reason", _rejection())
    fates = typed.groupBy(*LOAD).agg(
        F.count("*").alias("landed_rows"),
        *[F.count_if(F.col("_reason") == r).alias(f"{r}_rows") for r in REJECTIONS],
        F.count_if(F.col("_reason").isNull()).alias("_valid"),
        F.lit(0).cast("bigint").alias("staged_rows"),
    )
    order = [*LATEST_FIRST, "_run_id"]
    winners = latest_per_key(typed.where("_reason is null"), ["symbol", "trade_date"], order, ["symbol", "trade_date", *LOAD[1:]])
    staged = winners.groupBy(*LOAD).agg(F.count("*").alias("staged_rows"))
    counts = ["landed_rows", *[f"{r}_rows" for r in REJECTIONS], "_valid", "staged_rows"]
    total = fates.unionByName(staged, allowMissingColumns=True).groupBy(*LOAD).agg(*[F.sum(c).alias(c) for c in counts])
    return total.select(*LOAD, *counts[:4], (F.col("_valid") - F.col("staged_rows")).alias("superseded_rows"), "staged_rows")


# Reference SQL (DuckDB): versions by comparing each load's state with the one before, and fates by ranking rows.
BAR_VERSIONS_SQL = "WITH " + STAGED_BARS_CTE.replace(
    "FROM market_raw", "FROM (SELECT * FROM market_raw UNION ALL BY NAME SELECT * FROM market_updates)"
).replace("PARTITION BY symbol, trade_date", "PARTITION BY symbol, trade_date, _loaded_at") + """,
s AS (SELECT symbol, trade_date, _loaded_at, {'o': open, 'h': high, 'l': low, 'c': close, 'v': volume} AS state FROM staged),
n AS (SELECT *, lag(_loaded_at) OVER w IS NULL OR lag(state) OVER w IS DISTINCT FROM state AS opens
      FROM s WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY _loaded_at))
SELECT symbol, trade_date, CAST(row_number() OVER w AS INTEGER) AS version_no, _loaded_at AS valid_from,
       lead(_loaded_at) OVER w AS valid_to, state.o AS open, state.h AS high, state.l AS low, state.c AS close, state.v AS volume
FROM n WHERE opens WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY _loaded_at)"""

LOAD_RECONCILIATION_SQL = "WITH " + STAGED_BARS_CTE.replace("_file_name, _loaded_at\n  FROM market_raw", "_file_name, _loaded_at, _run_id\n  FROM market_raw") + """,
r AS (SELECT *, CASE WHEN trade_date IS NULL THEN 'no_date' WHEN NOT coalesce(close > 0, false) THEN 'bad_close'
                     WHEN NOT coalesce(low <= high, false) THEN 'bad_range' ELSE 'valid' END AS fate FROM typed_bars),
k AS (SELECT *, fate = 'valid' AND row_number() OVER (
          PARTITION BY symbol, trade_date, fate = 'valid'
          ORDER BY _loaded_at DESC, close DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST,
                   volume DESC NULLS LAST, sp500 DESC NULLS LAST, dow_jones DESC NULLS LAST, usd_index DESC NULLS LAST,
                   gold_etf DESC NULLS LAST, oil_etf DESC NULLS LAST, _file_name DESC, _run_id DESC) = 1 AS picked FROM r)
SELECT symbol, _file_name, _loaded_at, _run_id, count(*) AS landed_rows, count(*) FILTER (WHERE fate = 'no_date') AS no_date_rows,
       count(*) FILTER (WHERE fate = 'bad_close') AS bad_close_rows, count(*) FILTER (WHERE fate = 'bad_range') AS bad_range_rows,
       count(*) FILTER (WHERE fate = 'valid' AND NOT picked) AS superseded_rows, count(*) FILTER (WHERE picked) AS staged_rows
FROM k GROUP BY symbol, _file_name, _loaded_at, _run_id"""
