"""Load histories, episodes, exposures and study reports: the laws they keep, and small cases worked by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from barstack.functions.numeric import exact, pct_change, rounded_ratio
from barstack.operators import exposure, history, production, quality
from barstack.operators.series import max_drawdown
from barstack.operators.staging import staged_bars
from barstack.plans import daily, loads, monthly
from barstack.plans.layers import Layers
from barstack.sources import files, tables
from barstack.sources.tables import RAW_PRICE_SCHEMA
from barstack.streaming import merge

DAY = dt.date(2015, 1, 1)


def raw_rows(spark, rows):
    base = {"symbol": "GOLD", "date": "2015-05-04", "open": "10", "high": "11", "low": "9", "close": "10", "volume": "100",
            "_file_name": "a.csv", "_loaded_at": dt.datetime(2015, 6, 1), "_run_id": "r"}
    return spark.createDataFrame([tuple((base | r).get(f.name) for f in RAW_PRICE_SCHEMA.fields) for r in rows], RAW_PRICE_SCHEMA)


def closes(spark, series):
    """Bars of one a day for each symbol; a null close leaves its day out."""
    rows = [(s, DAY + dt.timedelta(i), float(c)) for s, values in series.items() for i, c in enumerate(values) if c is not None]
    return spark.createDataFrame(rows, "symbol string, trade_date date, close double")


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_versions_by_hand(spark):
    at = [dt.datetime(2015, 6, d) for d in range(1, 7)]
    loads_ = [{"close": "10"}, {"close": "10", "_file_name": "b.csv"}, {"close": "0"}, {"close": "10.5", "volume": None}, {"close": "10.5", "volume": "x"}, {"close": "10"}]
    found = history.bar_versions(raw_rows(spark, [r | {"_loaded_at": t} for r, t in zip(loads_, at)])).orderBy("version_no").collect()
    assert [(r.version_no, r.valid_from, r.valid_to, r.close, r.volume) for r in found] == [
        (1, at[0], at[3], 10.0, 100), (2, at[3], at[5], 10.5, None), (3, at[5], None, 10.0, 100)]


@pytest.mark.parametrize("time_", ["2012-03-01 00:00:00", "2016-06-30 00:00:00", "2020-03-15 00:00:00", "2099-01-01 00:00:00"])
def test_versions_at_a_time_are_the_snapshot_of_that_time(spark, small, time_):
    both = [tables.market_raw(spark, small), tables.market_updates(spark, small)]
    versions = history.bar_versions(both[0].unionByName(both[1]))
    snapshot = merge.snapshot_as_of(both, time_).select("symbol", "trade_date", *history.VALUES)
    assert same_rows(history.bars_at(versions, F.to_timestamp_ntz(F.lit(time_))), snapshot)


def test_each_landed_row_has_one_fate(spark):
    rows = [{}, {}, {"close": "11"}, {"date": "31/02/2015", "close": "x"}, {"close": None}, {"close": "0"}, {"low": "12"}, {"high": None}, {"_run_id": "s"}]
    found = {r._run_id: r for r in history.reconcile_loads(raw_rows(spark, rows)).collect()}
    assert tuple(found["r"])[4:] == (8, 1, 2, 2, 2, 1) and tuple(found["s"])[4:] == (1, 0, 0, 0, 1, 0)


def test_fates_add_up_to_the_landed_rows(spark, medium):
    raw = tables.market_raw(spark, medium)
    layers = Layers(tempfile.mkdtemp(prefix="loads-"))
    account = loads.reconcile(raw, layers)
    fates = [c for c in account.columns if c.endswith("_rows") and c != "landed_rows"]
    total = account.agg(*[F.sum(c).alias(c) for c in ["landed_rows", *fates]]).first()
    assert total.landed_rows == raw.count() == sum(total[c] for c in fates) and account.where(" + ".join(fates) + " <> landed_rows").count() == 0
    assert same_rows(account.groupBy("symbol").agg(F.sum("staged_rows")), staged_bars(raw).groupBy("symbol").count())
    kept = {r.reason: r["count"] for r in layers.read(spark, "quarantine").groupBy("reason").count().collect()}
    assert kept == {r: total[f"{r}_rows"] for r in history.REJECTIONS}


def test_a_copy_of_a_driver_has_correlation_and_slope_one(spark):
    gold = [10, 11, 10.5, 12, None, 11, 13]
    bars = closes(spark, {"GOLD": gold, "COPY": [None if g is None else 3 * g for g in gold], "OIL": [50, None, 51, 49, 49, None, 53], "STILL": [7] * 7, "ONCE": [1, 2]})
    quotes = [F.when(F.col("symbol") == "GOLD", F.col("close") * 2 if c == "sp500" else F.lit(0.0)).alias(c) for c in tables.COMPANION_COLUMNS]
    found = {(r.symbol, r.driver): r for r in exposure.driver_exposure(bars.select("*", *quotes)).collect()}
    assert {d for _, d in found} == {"GOLD", "OIL", "sp500"} and ("GOLD", "GOLD") not in found
    copy = found["COPY", "GOLD"]
    assert (copy.n_returns, copy["corr"], copy.beta) == (5, pytest.approx(1), pytest.approx(1))
    assert found["GOLD", "OIL"].n_returns == 3 and found["STILL", "GOLD"].beta == 0 and found["STILL", "GOLD"]["corr"] is None
    assert found["ONCE", "GOLD"].n_returns == 1 and found["ONCE", "GOLD"].beta is None


def test_spreads_don_t_depend_on_the_scale_of_a_side(spark):
    moves = [3.1, 2.7, 2.9, 5.3, 3.3, 3.7, 2.3, 9.1, 3.1, 3.2, 3.3]
    other = [1.1, 1.3, 1.7, 1.9, 2.3, 2.9, 3.1, 3.7, 4.1, 4.3, 4.7]
    bars = closes(spark, {"GOLD": moves, "B": other, "SCALED": [round(o * 0.7, 2) for o in other], "SAME": [round(m * 0.3, 2) for m in moves], "LATE": [None] * 8 + [1, 2, 3]})
    rows = exposure.spread_zscore(bars, n=4, limit=1.2).orderBy("trade_date").collect()
    of = lambda s: [r for r in rows if r.b_symbol == s]
    assert [r.z is None for r in of("B")] == [True] * 3 + [False] * 8 and any(r.is_stretched for r in of("B"))
    assert [(r.z, r.is_stretched) for r in of("SCALED")] == [(r.z and pytest.approx(r.z), r.is_stretched) for r in of("B")]
    # Equal ratios whose binary quotients differ in the last digit.
    assert len({r.ratio for r in of("SAME")}) > 1 and {(r.z, r.is_stretched) for r in of("SAME")} == {(None, False)}
    assert [r.mean_4 for r in of("LATE")] == [None] * 3


def test_lead_and_lag_pair_calendar_months(spark):
    month = lambda n: dt.date(2015 + n // 12, n % 12 + 1, 1)
    driver = [1.0, 4.0, 2.0, 7.0, 3.0, 9.0, 4.0, 1.0, 6.0, 2.0]
    price = [100.0]
    for a, b in zip(driver, driver[1:]):
        price.append(price[-1] * (1 + (b - a) / 100))
    # The price repeats each move of the driver two months later; its ninth month is missing.
    prices = spark.createDataFrame([("GOLD", month(i + 2), p) for i, p in enumerate(price) if i != 8], "symbol string, month_start date, avg_close double")
    series = {"x": driver, "shifted": [3 * v + 50 for v in driver], "still": [1.0] * 10}
    indicators = spark.createDataFrame([(s, month(i), v) for s, values in series.items() for i, v in enumerate(values)], "series string, month_start date, avg_value double")
    found = {(r.symbol, r.series, r.lag): r for r in exposure.indicator_lead_lag(prices, indicators).collect()}
    assert len(found) == 2 * 3 * 7 and found["GOLD", "x", 2].n_pairs == 7 and found["GOLD", "x", 2]["corr"] == pytest.approx(1)
    assert found["OIL", "x", 0].n_pairs == 0 and found["GOLD", "still", 2]["corr"] is None
    assert all(found["GOLD", "x", k]["corr"] == pytest.approx(found["GOLD", "shifted", k]["corr"]) for k in range(7))


def test_percentages_are_rounded_once(spark):
    pairs = [("10.78125", "10.8662"), ("99.21875", "100"), ("100.78125", "100"), ("1.5", "0"), ("3", "3"), ("1", "3"), ("1234567.8901", "0.0003"), ("10.335", "10")]
    rows = spark.createDataFrame([(float(a), float(b)) for a, b in pairs], "a double, b double")
    found = rows.select(pct_change("a", "b", 4).alias("p"), rounded_ratio(exact("a"), exact("b"), 2).alias("r")).collect()
    for (a, b), r in zip(pairs, found):
        a, b = Decimal(a), Decimal(b)
        expected = None if not b else (float(((a - b) / b * 100).quantize(Decimal("0.0001"), ROUND_HALF_UP)), float((a / b).quantize(Decimal("0.01"), ROUND_HALF_UP)))
        assert (r.p and (r.p, r.r)) == (expected if r.p else r.p), (a, b)


def test_percent_changes_equal_decimal_arithmetic(spark, medium):
    for r in daily.fact(spark, medium, daily.QUOTED).where("open <> 0").select("open", "close", "pct_change").toLocalIterator():
        o, c = Decimal(repr(r.open)), Decimal(repr(r.close))
        assert r.pct_change == float(((c - o) / o * 100).quantize(Decimal("0.0001"), ROUND_HALF_UP))


def test_audit_reads_null_tokens(spark):
    rows = [{"date": " N/A "}, {"date": "NULL"}, {"date": None}, {"close": "NULL"}, {"close": "-"}, {"volume": "n/a"}, {"date": "2015-05-05", "close": "-1"}]
    found = {r.check_name: (r.issue_count, r.severity) for r in quality.raw_quality_checks(raw_rows(spark, rows), "2020-01-01 00:00:00").collect()}
    assert found["NULL_OR_BLANK_DATE"] == (3, "HIGH") and found["DUPLICATE_DATES"] == (4, "HIGH") and found["NULL_PRICE_OR_VOLUME"] == (2, "MEDIUM")
    assert found["NON_POSITIVE_CLOSE_PRICE"] == (1, "HIGH") and found["TOTAL_ROW_COUNT"] == (0, "LOW")


def test_study_load_logs_what_its_tables_hold(spark):
    root = tempfile.mkdtemp(prefix="study-load-")
    texts = {"p/x.csv": "date,open,high,low,close,volume,a,b,c,d,e\n2015-01-02,1,2,1,1.5,NULL,,,,,\nshort,1\n",
             "i/v.csv": "obs_date,value\n2015-01-02, . \n2015-01-03,4.5,extra\n2015-01-04\n", "e/one.csv": "a,b\n\nlast"}
    for name, text in texts.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w") as file:
            file.write(text)
    at = dt.datetime(2015, 2, 1)
    prices = spark.createDataFrame([("x.csv", "landed/x.csv", "GOLD", at, "r1")], "path string, _file_name string, symbol string, _loaded_at timestamp_ntz, _run_id string")
    series = spark.createDataFrame([("v.csv", "vol", "landed/v.csv", at, "r2")], "path string, series string, _source_file string, _loaded_at timestamp_ntz, _run_id string")
    layers = Layers(os.path.join(root, "raw"))
    job = lambda manifest: loads.study_raw_load(spark, layers, (f"{root}/p", manifest), (f"{root}/i", series), f"{root}/e").collect()
    first, second = job(prices), job(prices.limit(0))
    assert {r.object_name: (r.rows_out, r.status) for r in first} == {"market_raw": (1, "OK"), "indicator_raw": (2, "OK"), "production_lines": (3, "OK")}
    assert {r.status for r in second if r.object_name == "market_raw"} == {"WARN"} and len({r.run_id for r in first + second}) == 2
    assert [layers.read(spark, t).count() for t in ("market_raw", "indicator_raw", "production_lines")] == [1, 4, 6]
    assert {(r.obs_date, r.value, r.series) for r in layers.read(spark, "indicator_raw").collect()} == {("2015-01-02", None, "vol"), ("2015-01-03", "4.5", "vol")}


def test_study_load_goes_on_after_a_failure(spark):
    layers = Layers(tempfile.mkdtemp(prefix="study-load-"))
    good = spark.range(3)
    with pytest.raises(Exception, match="made up"):
        loads.load_raw_files(layers, good.select(F.raise_error(F.lit("made up")).alias("x")), good, good)
    log = {r.object_name: (r.rows_out, r.status) for r in layers.read(spark, "run_log").collect()}
    assert log == {"market_raw": (None, "FAIL"), "indicator_raw": (3, "OK"), "production_lines": (3, "OK")}


def test_file_times_don_t_depend_on_the_time_zone(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="inventory-")
    open(os.path.join(root, "a.csv"), "w").close()
    os.utime(os.path.join(root, "a.csv"), (1_500_000_000, 1_500_000_000))
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert files.landing_inventory(spark, root).select(F.unix_timestamp("modified")).first()[0] == 1_500_000_000
    finally:
        monkeypatch.undo()
        time.tzset()


def test_study_reports_and_log(spark, small):
    study = monthly.MonthlyStudy(spark, small, Layers(tempfile.mkdtemp(prefix="study-")))
    study.run()
    suite = {r.hypothesis_id: r for r in study.hypotheses().collect()}
    for r in study.hypothesis_report().collect():
        assert r.verdict_95 == suite[r.hypothesis_id].verdict_95 and f"n={r.min_n}" in r.readout
        assert r.readout.startswith("significant") == (r.verdict_95 == "REJECT H0") and ("caution" in r.readout) == (r.grain == "annual")
    report = study.quality_report()
    log = {r.step_name: r for r in study.run_log.entries().collect()}
    assert log["executive_dashboard"].rows_out == study.signals().count() and "of 6 tests reject H0" in log["hypothesis_report"].message
    lines = tables.production_lines(spark, small)
    assert {r.source: r.n for r in report.groupBy("source").agg(F.sum("raw_rows").alias("n")).collect()} == {
        "price": tables.market_raw(spark, small).count(), "indicator": tables.indicator_raw(spark, small).count(), "export": lines.count()}
    years = production.production_by_file(lines).select("file_name", "year").distinct().count()
    assert report.where("source = 'export'").agg(F.sum("clean_rows")).first()[0] == years


def test_wide_exports_equal_a_plain_reading(spark, medium):
    import csv
    import re

    expected = {}
    by_file: dict[str, list] = {}
    for r in tables.production_lines(spark, medium).where("file_name like 'exports/production/wide_%'").orderBy("ln").collect():
        by_file.setdefault(r.file_name, []).append([c.strip() for c in next(csv.reader([r.line]), [""])])
    for name, lines in by_file.items():
        is_year = lambda c: re.fullmatch("[0-9]{4}", c)
        at = max(range(len(lines)), key=lambda i: (sum(map(bool, map(is_year, lines[i]))), -i))
        header = lines[at][next(i for i, c in enumerate(lines[at]) if is_year(c)) :]
        for cells in lines[at + 1 :]:
            label = next((i for i, c in enumerate(cells) if c and not re.fullmatch("-?[0-9][0-9.,]*", c)), None)
            if label is not None and "world" in cells[label].lower():
                for year, value in zip(header, cells[label + 1 :]):
                    value = value.replace(",", "")
                    if is_year(year) and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value):
                        expected[name, int(year)] = max(expected.get((name, int(year)), float("-inf")), float(value))
    assert {(r.file_name, r.year): r.production for r in monthly.wide_years_to_long(spark, medium).collect()} == expected and len(expected) > 100
