"""Daily-grain jobs: each takes a session and the folder of landed tables.

Query jobs build their result lazily from the landed tables (raw rows to
staged bars to the fact table, then the operator), so Catalyst sees one
plan and prunes columns and pushes filters into the Parquet scans.  Build
jobs write their layer tables under a fresh folder of the session's
shared scratch area and return the table read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barstack.operators import daily_stats as ds
from barstack.operators import episodes as ep
from barstack.operators import exposure as ex
from barstack.operators import hypothesis as hy
from barstack.operators import pairs as pr
from barstack.operators import prices as px
from barstack.operators import quality as qa
from barstack.operators import series as se
from barstack.operators.fact import market_fact
from barstack.operators.indicators import clean_indicator
from barstack.operators.staging import BAR_COLUMNS, staged_bars
from barstack.plans.layers import Layers, RunLog
from barstack.session import fresh_dir
from barstack.sources import tables


#: Columns of a bar that jobs on prices and volumes alone read.
QUOTED = ["symbol", "trade_date", "open", "high", "low", "close", "volume"]
CLOSES = ["symbol", "trade_date", "close"]


def staged(spark: SparkSession, folder: str, columns: list[str] = BAR_COLUMNS) -> DataFrame:
    return staged_bars(tables.market_raw(spark, folder), columns)


def fact(spark: SparkSession, folder: str, columns: list[str] = BAR_COLUMNS) -> DataFrame:
    return market_fact(staged(spark, folder, columns))


def clean(spark: SparkSession, folder: str) -> DataFrame:
    return px.clean_prices(tables.market_raw(spark, folder))


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


# Build jobs -----------------------------------------------------------------

def build_staged(spark: SparkSession, folder: str, layers: Layers) -> DataFrame:
    """Write the staged bars table, replacing the previous one."""
    return layers.write(staged(spark, folder), "staged_bars")


def build_fact(spark: SparkSession, layers: Layers) -> DataFrame:
    """Rebuild the fact table from the staged bars table."""
    return layers.write(market_fact(layers.read(spark, "staged_bars")), "market_fact")


def append_quality_checks(spark: SparkSession, folder: str, layers: Layers, run_ts: str) -> DataFrame:
    """Append this run's graded raw-layer checks to the quality log."""
    rows = qa.raw_quality_checks(tables.market_raw(spark, folder), run_ts)
    layers.append(rows, "quality_log")
    return layers.read(spark, "quality_log").filter(F.col("run_ts") == F.to_timestamp_ntz(F.lit(run_ts)))


def run_daily_batch(spark: SparkSession, folder: str, layers: Layers, run_ts: str | None = None) -> DataFrame:
    """Audit raw rows, stage bars, rebuild the fact table and serve the annual summary.

    Every table step replaces its table and the audit appends under the run
    time, so a re-run after a stop at any step converges to the same tables. An audit that fails is
    reported and doesn't keep the tables from being built.
    """
    try:
        append_quality_checks(spark, folder, layers, run_ts or _now())
    except Exception:
        logging.getLogger(__name__).exception("the quality audit failed")
    build_staged(spark, folder, layers)
    fact_table = build_fact(spark, layers)
    return ds.annual_summary(fact_table)


def daily_staging_build(spark: SparkSession, folder: str) -> DataFrame:
    return build_staged(spark, folder, Layers(fresh_dir(spark, "daily")))


def daily_fact_build(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(fresh_dir(spark, "daily"))
    build_staged(spark, folder, layers)
    return build_fact(spark, layers)


def daily_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    return append_quality_checks(spark, folder, Layers(fresh_dir(spark, "daily")), _now())


def daily_batch_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return run_daily_batch(spark, folder, Layers(fresh_dir(spark, "daily")))


# Raw-row normalisation and profiles --------------------------------------------

def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    return px.normalize_dates(tables.market_raw(spark, folder))


def normalize_volumes(spark: SparkSession, folder: str) -> DataFrame:
    return px.normalize_volumes(tables.market_raw(spark, folder))


def raw_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw rows of every symbol and log the step."""
    layers = Layers(fresh_dir(spark, "profile"))
    profile, n = layers.write_counted(qa.raw_profile(tables.market_raw(spark, folder)), "raw_profile")
    run_log = RunLog(spark, layers)
    run_log.log(3, "RAW", "profile_raw", "RAW.PROFILE", n, "OK")
    run_log.flush()
    return profile


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return qa.null_profile(tables.market_raw(spark, folder))


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.market_raw(spark, folder)
    bars = staged_bars(raw)
    return qa.layer_row_counts({"RAW": raw, "STAGING": bars, "FACT": market_fact(bars)})


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    obs = clean_indicator(tables.indicator_raw(spark, folder))
    return qa.series_coverage({
        "bars": (staged(spark, folder, CLOSES), "symbol", "trade_date", "close"),
        "indicator": (obs, "series", "obs_date", "value"),
    })


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.market_raw(spark, folder)
    return qa.quality_report(raw, px.flag_outliers(px.clean_prices(raw)))


def weekend_rows(spark: SparkSession, folder: str) -> DataFrame:
    return qa.weekend_rows(staged(spark, folder))


def calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return qa.calendar_gaps(staged(spark, folder, CLOSES))


def coverage_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return qa.coverage_calendar(staged(spark, folder, CLOSES))


def sentinel_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return qa.sentinel_to_null(staged(spark, folder))


def trend_flag_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How often the flagship ETF quote's daily direction, as a 0/1 flag, matches the close's."""
    bars = staged(spark, folder).filter(F.col("symbol") == "GOLD")
    w = Window.partitionBy("symbol").orderBy("trade_date")
    flagged = bars.select("symbol", "trade_date", "close", (F.col("gold_etf") > F.lag("gold_etf").over(w)).alias("etf_up"))
    return qa.trend_flag_accuracy(flagged, "close", F.col("etf_up"))


# Fact-table aggregates ---------------------------------------------------------

def price_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ds.price_summary(fact(spark, folder, QUOTED))


def quarterly_average(spark: SparkSession, folder: str) -> DataFrame:
    return ds.quarterly_average(fact(spark, folder, QUOTED))


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ds.monthly_summary(fact(spark, folder, QUOTED))


def period_quarterly_range(spark: SparkSession, folder: str) -> DataFrame:
    return ds.period_quarterly_range(fact(spark, folder, QUOTED))


def annual_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ds.annual_summary(fact(spark, folder, QUOTED))


def annual_pair_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return ds.annual_pair_comparison(fact(spark, folder, QUOTED))


def annualised_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return ds.annualised_volatility(fact(spark, folder, QUOTED))


def volatility_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return ds.volatility_by_year(fact(spark, folder, QUOTED))


def big_move_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return ds.big_move_frequency(fact(spark, folder, QUOTED))


def extreme_price_dates(spark: SparkSession, folder: str) -> DataFrame:
    return ds.extreme_price_dates(fact(spark, folder, QUOTED))


def symbol_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ds.symbol_risk_profile(fact(spark, folder, QUOTED))


def describe_series(spark: SparkSession, folder: str) -> DataFrame:
    return ds.describe_series(staged(spark, folder, CLOSES))


def approx_series_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return ds.approx_series_quartiles(staged(spark, folder, CLOSES))


def inverse_link_test(spark: SparkSession, folder: str) -> DataFrame:
    return ds.inverse_link_test(fact(spark, folder))


def safe_haven_test(spark: SparkSession, folder: str) -> DataFrame:
    return ds.safe_haven_test(fact(spark, folder))


def volume_move_test(spark: SparkSession, folder: str) -> DataFrame:
    return ds.volume_move_test(fact(spark, folder, QUOTED))


def volatility_clustering_test(spark: SparkSession, folder: str) -> DataFrame:
    return ds.volatility_clustering_test(fact(spark, folder, QUOTED))


def welch_test(spark: SparkSession, folder: str) -> DataFrame:
    return hy.seasonal_half_test(fact(spark, folder, QUOTED))


def slope_test(spark: SparkSession, folder: str) -> DataFrame:
    return hy.return_persistence_test(fact(spark, folder, QUOTED))


# Windows, top-k and pairs --------------------------------------------------------

def ma_cross_signals(spark: SparkSession, folder: str) -> DataFrame:
    return se.ma_cross_signals(fact(spark, folder, QUOTED))


def drawdown(spark: SparkSession, folder: str) -> DataFrame:
    return se.drawdown(fact(spark, folder, QUOTED))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    return se.max_drawdown(fact(spark, folder, QUOTED))


def drawdown_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return ep.drawdown_episodes(staged(spark, folder, CLOSES))


def cross_signal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return ep.cross_signal_backtest(fact(spark, folder, QUOTED))


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return se.volume_anomalies(fact(spark, folder, QUOTED))


def within_year_return(spark: SparkSession, folder: str) -> DataFrame:
    return se.within_year_return(fact(spark, folder, QUOTED))


def year_end_return(spark: SparkSession, folder: str) -> DataFrame:
    return se.year_end_return(staged(spark, folder, CLOSES))


def close_returns(spark: SparkSession, folder: str) -> DataFrame:
    return se.close_returns(staged(spark, folder, CLOSES))


def smoothed_volume(spark: SparkSession, folder: str) -> DataFrame:
    return se.smoothed_volume(staged(spark, folder, QUOTED))


def monthly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return se.monthly_seasonality(se.close_returns(staged(spark, folder, CLOSES)))


def return_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return se.return_histogram(se.close_returns(staged(spark, folder, CLOSES)))


def period_volume_shift(spark: SparkSession, folder: str) -> DataFrame:
    return se.period_volume_shift(staged(spark, folder, QUOTED))


def top_volume_days(spark: SparkSession, folder: str) -> DataFrame:
    return se.top_volume_days(se.volume_anomalies(fact(spark, folder, QUOTED)))


def largest_moves(spark: SparkSession, folder: str) -> DataFrame:
    return se.largest_moves(fact(spark, folder, QUOTED))


def latest_rows(spark: SparkSession, folder: str) -> DataFrame:
    return se.latest_rows(fact(spark, folder))


def best_worst_days(spark: SparkSession, folder: str) -> DataFrame:
    return se.best_worst_days(fact(spark, folder, QUOTED))


def aligned_panel(spark: SparkSession, folder: str) -> DataFrame:
    return pr.aligned_panel(staged(spark, folder, QUOTED))


def daily_combined(spark: SparkSession, folder: str) -> DataFrame:
    return pr.daily_combined(fact(spark, folder, QUOTED))


def panel_to_long(spark: SparkSession, folder: str) -> DataFrame:
    return pr.panel_to_long(staged(spark, folder))


def yearly_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return pr.yearly_correlation(fact(spark, folder, QUOTED))


def regime_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return pr.regime_correlation(fact(spark, folder, QUOTED))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return pr.correlation_matrix(staged(spark, folder))


def rolling_correlation_full(spark: SparkSession, folder: str) -> DataFrame:
    return pr.rolling_correlation_full(pr.aligned_panel(staged(spark, folder, QUOTED)))


def correlation_stability(spark: SparkSession, folder: str) -> DataFrame:
    return pr.correlation_stability(pr.aligned_panel(staged(spark, folder, QUOTED)))


def cross_source_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return pr.cross_source_agreement(staged(spark, folder))


def driver_exposure_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Staged bars are written first, since both sides of each pair come from them."""
    return ex.driver_exposure(build_staged(spark, folder, Layers(fresh_dir(spark, "exposure"))))


def spread_zscore(spark: SparkSession, folder: str) -> DataFrame:
    return ex.spread_zscore(Layers(fresh_dir(spark, "spread")).write(staged(spark, folder, CLOSES), "staged_closes"))


def rebase_index(spark: SparkSession, folder: str) -> DataFrame:
    return pr.rebase_index(pr.aligned_panel(staged(spark, folder, QUOTED)))
