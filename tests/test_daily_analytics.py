"""Thresholds and null rules of the daily analytics on small hand-made fact rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barstack.operators import daily_stats as ds
from barstack.operators import hypothesis as hy
from barstack.operators import quality as qa
from barstack.operators import series as se

FACT_SCHEMA = "symbol string, trade_date date, close double, volume bigint, pct_change double, ma_7 double, ma_30 double"


def _fact(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_volume_z_is_rounded_before_comparing(spark):
    # 20 days: volume 100 on 19 days and one outlier; z of the outlier is about 4.36.
    d0 = dt.date(2015, 1, 1)
    rows = [("A", d0 + dt.timedelta(days=i), 10.0, 100, 0.0, None, None) for i in range(19)]
    rows.append(("A", d0 + dt.timedelta(days=19), 10.0, 1000, 0.0, None, None))
    out = se.volume_anomalies(_fact(spark, rows)).collect()
    assert [(r.event, r.volume) for r in out] == [("HIGH_VOLUME_EVENT", 1000)]
    const = [("C", d0 + dt.timedelta(days=i), 10.0, 50, 0.0, None, None) for i in range(5)]
    assert se.volume_anomalies(_fact(spark, const)).count() == 0


def test_drawdown_never_positive_and_zero_on_new_peak(spark, small):
    from barstack.plans import daily

    dd = daily.drawdown(spark, small)
    assert dd.filter(F.col("drawdown_pct") > 0).count() == 0
    assert dd.filter((F.col("close") == F.col("running_peak")) & (F.col("drawdown_pct") != 0)).count() == 0


def test_ma_cross_never_signals_on_equal_averages(spark):
    d0 = dt.date(2015, 1, 1)
    closes = [10.0] * 8 + [11.0, 9.0, 8.0, 12.0]
    rows = [("A", d0 + dt.timedelta(days=i), c, 1, 0.0, None, None) for i, c in enumerate(closes)]
    out = se.ma_cross_signals(_fact(spark, rows)).orderBy("trade_date").collect()
    # Rows 10 and 12 have exactly equal averages (70/7 and 100/10, 70/7 and 120/12): no signal there.
    assert [(r.signal, r.trade_date) for r in out] == [
        ("GOLDEN_CROSS (bullish)", d0 + dt.timedelta(days=8)),
        ("DEATH_CROSS (bearish)", d0 + dt.timedelta(days=10)),
    ]


def test_calendar_gap_of_five_days_is_not_a_gap(spark):
    d0 = dt.date(2015, 1, 1)
    days = [d0, d0 + dt.timedelta(days=5), d0 + dt.timedelta(days=11)]
    bars = spark.createDataFrame([("A", d) for d in days], "symbol string, trade_date date")
    out = qa.calendar_gaps(bars).collect()
    assert [(r.prev_date, r.gap_days) for r in out] == [(days[1], 6)]


def test_welch_with_one_row_group_has_null_statistic(spark):
    df = spark.createDataFrame([("k", 1.0, "a"), ("k", 2.0, "a"), ("k", 3.0, "b")], "k string, y double, g string")
    out = hy.welch_test(df, ["k"], F.col("y"), F.col("g") == "a", F.col("g") == "b").collect()[0]
    assert (out.n_a, out.n_b, out.test_statistic, out.p_value, out.verdict_95) == (2, 1, None, None, "fail to reject H0")


def test_welch_matches_hand_computation(spark):
    import math

    a, b = [1.0, 2.0, 3.0, 4.0], [2.0, 4.0, 6.0, 8.0, 10.0]
    rows = [("k", v, "a") for v in a] + [("k", v, "b") for v in b]
    df = spark.createDataFrame(rows, "k string, y double, g string")
    out = hy.welch_test(df, ["k"], F.col("y"), F.col("g") == "a", F.col("g") == "b").collect()[0]
    ma, mb = sum(a) / 4, sum(b) / 5
    va = sum((x - ma) ** 2 for x in a) / 3
    vb = sum((x - mb) ** 2 for x in b) / 4
    t = (ma - mb) / math.sqrt(va / 4 + vb / 5)
    p = math.erfc(abs(t) / math.sqrt(2))
    assert out.effect == round(ma - mb, 4) and abs(out.test_statistic - t) < 1e-4 and abs(out.p_value - p) < 1e-4


def test_slope_undefined_for_perfect_fit(spark):
    df = spark.createDataFrame([("k", float(i), 2.0 * i) for i in range(5)], "k string, x double, y double")
    out = hy.slope_test(df, ["k"], F.col("y"), F.col("x")).collect()[0]
    assert out.n == 5 and out.slope is None and out.p_value is None


def test_best_worst_days_ties_go_to_earliest_date(spark):
    d0 = dt.date(2015, 1, 1)
    rows = [("A", d0, 10.0, 1, None, None, None), ("A", d0 + dt.timedelta(days=1), 12.0, 1, 1.0, None, None),
            ("A", d0 + dt.timedelta(days=2), 12.0, 1, -1.0, None, None)]
    out = {(r.measure, r.extreme): (r.trade_date, r.value) for r in se.best_worst_days(_fact(spark, rows)).collect()}
    assert out[("close", "max")] == (d0 + dt.timedelta(days=1), 12.0)
    assert out[("pct_change", "min")] == (d0 + dt.timedelta(days=2), -1.0)


def test_risk_profile_agrees_with_its_parts(spark, small):
    from barstack.plans import daily

    fact = daily.fact(spark, small)
    prof = {r.symbol: r for r in ds.symbol_risk_profile(fact).collect()}
    vol = {r.symbol: r.annual_vol_pct for r in ds.annualised_volatility(fact).collect()}
    dd = {r.symbol: r.max_drawdown_pct for r in se.max_drawdown(fact).collect()}
    highs = {}
    for r in se.volume_anomalies(fact).collect():
        highs[r.symbol] = highs.get(r.symbol, 0) + (r.event == "HIGH_VOLUME_EVENT")
    for s, p in prof.items():
        assert p.annual_vol_pct == vol.get(s) and p.max_drawdown_pct == dd[s]
        assert p.high_volume_events == highs.get(s, 0)


def test_approx_quartiles_within_rank_error(spark, small):
    import math

    from barstack.plans import daily

    bars = daily.staged(spark, small)
    approx = {r.symbol: r for r in ds.approx_series_quartiles(bars).collect()}
    closes = {}
    for r in bars.select("symbol", "close").collect():
        closes.setdefault(r.symbol, []).append(r.close)
    for s, vals in closes.items():
        vals.sort()
        n = len(vals)
        for p, q in ((0.25, approx[s].q25), (0.5, approx[s].q50), (0.75, approx[s].q75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(r - math.ceil(p * n)) for r in ranks) <= max(1, 0.01 * n)


def test_student_t_option_gives_larger_p_for_small_groups(spark):
    from barstack.functions.stats import t_cdf

    rows = [("k", v, "a") for v in (1.0, 2.0, 3.5)] + [("k", v, "b") for v in (4.0, 5.5, 6.0, 7.0)]
    df = spark.createDataFrame(rows, "k string, y double, g string")
    a, b = F.col("g") == "a", F.col("g") == "b"
    normal = hy.welch_test(df, ["k"], F.col("y"), a, b).collect()[0]
    student = hy.welch_test(df, ["k"], F.col("y"), a, b, dist="t").collect()[0]
    assert student.p_value > normal.p_value
    ya, yb = [1.0, 2.0, 3.5], [4.0, 5.5, 6.0, 7.0]
    ma, mb = sum(ya) / 3, sum(yb) / 4
    qa = sum((x - ma) ** 2 for x in ya) / 2 / 3
    qb = sum((x - mb) ** 2 for x in yb) / 3 / 4
    t = (ma - mb) / (qa + qb) ** 0.5
    dof = (qa + qb) ** 2 / (qa * qa / 2 + qb * qb / 3)
    assert abs(student.p_value - round(2 * t_cdf(-abs(t), dof), 4)) < 1e-4
