"""Text parsing rules and the staging rules on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barstack.functions import parsing
from barstack.operators.fact import market_fact
from barstack.operators.staging import staged_bars
from barstack.sources.tables import RAW_PRICE_SCHEMA


def test_dates_first_real_layout_wins(spark):
    rows = [("2012-04-03",), ("03/04/2012",), ("04/13/2012",), ("31/02/2012",), ("5/1/2012",), (" 2012-4-3 ",),
            ("2012/04/03",), ("N/A",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parsing.parse_trade_date("s")).collect()]
    d = dt.date
    assert got == [d(2012, 4, 3), d(2012, 4, 3), d(2012, 4, 13), None, d(2012, 1, 5), d(2012, 4, 3), None, None, None, None]


def test_volumes_with_separators_and_suffixes(spark):
    rows = [("1,234",), ("1.5K",), ("2m",), ("1B",), ("-",), ("12x",), ("1.36M",), ("",), (None,), (" 20.6k ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parsing.volume_number("s")).collect()]
    assert got == [1234.0, 1500.0, 2e6, 1e9, None, None, 1360000.0, None, None, 20600.0]


def test_plain_numerals_reject_junk(spark):
    rows = [("12.5",), ("1d",), ("NaN",), ("1,529.47",), ("-3",), ("#VALUE!",), (" 7 ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parsing.plain_double("s")).collect()]
    assert got == [12.5, None, None, None, -3.0, None, 7.0]


def _raw(spark, rows):
    full = []
    for r in rows:
        base = dict(symbol="X", date=None, open="10", high="11", low="9", close="10", volume="100", sp500=None,
                    dow_jones=None, usd_index=None, gold_etf=None, oil_etf=None, _file_name="f.csv",
                    _loaded_at=dt.datetime(2015, 1, 1), _run_id="r1")
        base.update(r)
        full.append(tuple(base[f.name] for f in RAW_PRICE_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_PRICE_SCHEMA)


def test_invalid_rows_are_dropped_and_close_above_high_kept(spark):
    raw = _raw(spark, [
        {"date": "2015-01-01", "close": "0"},
        {"date": "2015-01-02", "close": "-1"},
        {"date": "2015-01-03", "close": "abc"},
        {"date": "2015-01-04", "close": "NaN"},
        {"date": "2015-01-05", "low": "12", "high": "11"},
        {"date": "2015-01-06", "low": None},
        {"date": "2015-01-07", "close": "12"},
        {"date": "31/02/2015"},
    ])
    got = staged_bars(raw).collect()
    assert [(r.trade_date, r.close) for r in got] == [(dt.date(2015, 1, 7), 12.0)]


def test_newest_valid_load_wins_and_bad_correction_never_displaces(spark):
    t0, t1, t2 = dt.datetime(2015, 1, 1), dt.datetime(2016, 1, 1), dt.datetime(2017, 1, 1)
    raw = _raw(spark, [
        {"date": "2015-02-02", "close": "10", "_loaded_at": t0},
        {"date": "02/02/2015", "close": "10.5", "_loaded_at": t1},
        {"date": "2015-02-02", "close": "0", "_loaded_at": t2},
        {"date": "2015-02-03", "close": "10", "_loaded_at": t1},
        {"date": "2015-02-03", "close": "10.8", "_loaded_at": t1},
    ])
    got = {r.trade_date: (r.close, r._loaded_at) for r in staged_bars(raw).collect()}
    assert got == {dt.date(2015, 2, 2): (10.5, t1), dt.date(2015, 2, 3): (10.8, t1)}


def test_staging_is_idempotent(spark, small):
    from barstack.plans import daily

    once = daily.staged(spark, small)
    as_text = once.select(
        "symbol", F.col("trade_date").cast("string").alias("date"),
        *[F.col(c).cast("string").alias(c) for c in ["open", "high", "low", "close", "volume", "sp500", "dow_jones",
                                                   "usd_index", "gold_etf", "oil_etf"]],
        "_file_name", "_loaded_at", F.lit("r").alias("_run_id"),
    )
    twice = staged_bars(as_text)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_zero_open_gives_null_change_and_first_row_has_no_volatility(spark):
    raw = _raw(spark, [
        {"date": "2015-03-02", "open": "0", "close": "10"},
        {"date": "2015-03-03", "open": "10", "close": "10.5"},
    ])
    rows = market_fact(staged_bars(raw)).orderBy("trade_date").collect()
    assert rows[0].pct_change is None and rows[0].volatility_7 is None and rows[0].prev_close is None
    assert rows[1].pct_change == 5.0 and rows[1].day_change == 0.5 and rows[1].ma_7 == 10.25
    assert rows[0].month_name == "Mar" and rows[0].year_quarter == "2015-Q1" and rows[0].is_weekday is True


def test_outside_calendar_has_null_attributes(spark):
    raw = _raw(spark, [{"date": "2020-01-02"}])
    row = market_fact(staged_bars(raw)).collect()[0]
    assert row.year is None and row.year_month is None and row.daily_range == 2.0


def test_quality_checks_grade_each_rule(spark):
    from barstack.operators.quality import raw_quality_checks

    raw = _raw(spark, [
        {"date": "2015-01-01"},
        {"date": "2015-01-01", "close": "12"},
        {"date": None},
        {"date": "  "},
        {"date": "2015-01-03", "close": "-2", "volume": None},
        {"date": "2015-01-04", "close": "abc"},
        {"date": "2015-01-05", "low": "12", "high": "11"},
    ])
    out = {r.check_name: r for r in raw_quality_checks(raw, "2020-01-01 00:00:00").collect()}
    assert out["TOTAL_ROW_COUNT"].issue_count == 0 and out["TOTAL_ROW_COUNT"].total_rows == 7
    assert (out["NULL_OR_BLANK_DATE"].issue_count, out["NULL_OR_BLANK_DATE"].severity) == (2, "HIGH")
    # One repeated date, and one missing date more than the first; a blank date is a missing one.
    assert out["DUPLICATE_DATES"].issue_count == 2
    assert (out["NULL_PRICE_OR_VOLUME"].issue_count, out["NULL_PRICE_OR_VOLUME"].severity) == (1, "MEDIUM")
    assert out["NON_POSITIVE_CLOSE_PRICE"].issue_count == 1
    # Close above high (row 2), close below low (row 5) and low above high (row 7).
    assert (out["OHLC_LOGIC_VIOLATION"].issue_count, out["OHLC_LOGIC_VIOLATION"].severity) == (3, "HIGH")
    assert out["NULL_OR_BLANK_DATE"].pct_affected == 28.57
    assert len({r.check_id for r in out.values()}) == 6


def test_ohlc_without_low_above_high_is_low_severity(spark):
    from barstack.operators.quality import raw_quality_checks

    raw = _raw(spark, [{"date": "2015-01-01", "close": "12"}])
    out = {r.check_name: r for r in raw_quality_checks(raw, "2020-01-01 00:00:00").collect()}
    assert (out["OHLC_LOGIC_VIOLATION"].issue_count, out["OHLC_LOGIC_VIOLATION"].severity) == (1, "LOW")
    assert out["DUPLICATE_DATES"].severity == "LOW"


def test_daily_batch_rerun_replaces_tables_and_appends_checks(spark, small):
    import tempfile

    from barstack.plans import daily
    from barstack.plans.layers import Layers

    layers = Layers(tempfile.mkdtemp(prefix="daily-"))
    first = daily.run_daily_batch(spark, small, layers, "2020-01-01 00:00:00").collect()
    staged_once = layers.read(spark, "staged_bars").collect()
    second = daily.run_daily_batch(spark, small, layers, "2020-01-02 00:00:00").collect()
    assert sorted(first) == sorted(second)
    assert sorted(staged_once) == sorted(layers.read(spark, "staged_bars").collect())
    log = layers.read(spark, "quality_log")
    per_run = {r.run_ts: r["count"] for r in log.groupBy("run_ts").count().collect()}
    assert len(per_run) == 2 and len(set(per_run.values())) == 1
    assert layers.read(spark, "market_fact").count() == len(staged_once)


def test_rows_are_shuffled_by_key_before_they_are_sorted(spark):
    plan = staged_bars(spark.createDataFrame([], RAW_PRICE_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    before = plan.rsplit("Exchange", 1)[1]
    assert plan.count("Exchange") == 1 and "Sort" not in before and "Aggregate" not in before
