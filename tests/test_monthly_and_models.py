"""Monthly layer rules, the study tests and the models, on small hand-made monthly rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from barstack.functions.stats import t_cdf, t_quantile
from barstack.operators import models as md
from barstack.operators import monthly as mo


def test_vix_regimes_and_bands(spark):
    vix = spark.createDataFrame([(15.0,), (17.0,), (25.0,), (None,), (16.99,)], "vix double")
    got = [r[0] for r in vix.select(mo.vix_regime(F.col("vix"))).collect()]
    assert got == ["calm", "neutral", "stressed", "neutral", "calm"]


def test_event_without_prices_gets_null_means(spark):
    events = spark.createDataFrame([(dt.date(2030, 1, 1), "MACRO", "made-up event for the test")],
                                   "event_date date, event_type string, description string")
    clean = spark.createDataFrame([("GOLD", dt.date(2015, 1, 1), 10.0)], "symbol string, trade_date date, close double")
    row = mo.event_impact(events, clean).collect()[0]
    assert row.a_avg_before is None and row.b_avg_after is None


def test_event_day_counts_in_both_windows(spark):
    d = dt.date(2015, 3, 10)
    events = spark.createDataFrame([(d, "MACRO", "x"), (d, "MACRO", "x")], "event_date date, event_type string, description string")
    clean = spark.createDataFrame(
        [("GOLD", d - dt.timedelta(days=31), 1.0), ("GOLD", d, 10.0), ("GOLD", d + dt.timedelta(days=30), 20.0),
         ("OIL", d, 5.0), ("OIL", d + dt.timedelta(days=1), 7.0)],
        "symbol string, trade_date date, close double")
    rows = mo.event_impact(events, clean).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.a_avg_before, r.a_avg_after, r.b_avg_before, r.b_avg_after) == (10.0, 15.0, 5.0, 5.0)


def test_t_quantiles_match_published_values():
    for df, q in ((1, 12.7062), (5, 2.5706), (10, 2.2281), (30, 2.0423), (120, 1.9799)):
        assert abs(t_quantile(0.975, df) - q) < 1e-4
    assert abs(t_cdf(0.0, 7) - 0.5) < 1e-12


def _features(spark, n=40, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        g = i % 3
        rows.append((dt.date(2010, 1, 1) + dt.timedelta(days=31 * i),
                     *[float(v) for v in rng.normal(loc=[g * 3, -g, g, 0, 2 * g], scale=0.3)]))
    raw = spark.createDataFrame(rows, "month_start date, a_return double, b_return double, a_vol double, b_vol double, inflation double")
    moments = {c: (np.mean([r[i + 1] for r in rows]), np.std([r[i + 1] for r in rows])) for i, c in
               enumerate(["a_return", "b_return", "a_vol", "b_vol", "inflation"])}
    z = raw.select("month_start", *[((F.col(n_) - moments[n_][0]) / moments[n_][1]).alias(zc) for n_, _, zc in md.FEATURES],
                   *[F.col(n_) for n_, _, _ in md.FEATURES])
    return z, rows


def test_kmeans_partition_laws(spark):
    z, _ = _features(spark)
    out = md.cluster_regimes(z).join(z, "month_start").toPandas()
    zs = out[md.Z_COLUMNS].to_numpy()
    cents = np.array([zs[out.cluster == c].mean(axis=0) for c in range(3)])
    nearest = np.argmin(((zs[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == out.cluster.to_numpy()).all()
    assert sorted(out.cluster.unique()) == [0, 1, 2]
    assert list(np.argsort(cents[:, 0])) == [0, 1, 2]


def test_pca_matches_numpy_eigen(spark):
    z, _ = _features(spark)
    got = md.pca_projection(z).join(z, "month_start").toPandas()
    x = got[md.Z_COLUMNS].to_numpy()
    vals, vecs = np.linalg.eigh(x.T @ x)
    order = np.argsort(vals)[::-1]
    for j, col in enumerate(["pc1", "pc2"]):
        v = vecs[:, order[j]]
        v = v if v[np.abs(v).argmax()] > 0 else -v
        assert np.allclose(x @ v, got[col].to_numpy(), atol=1e-6)
        assert abs(got[f"ratio{j + 1}"].iloc[0] - vals[order[j]] / vals.sum()) < 1e-9


def test_fit_band_contains_fitted_line(spark):
    rows = spark.createDataFrame([(dt.date(2010, 1, 1) + dt.timedelta(days=31 * i), float(i), 2.0 * i + (i % 3))
                                  for i in range(12)], "month_start date, x double, y double")
    out = md.linear_fit_band(rows, "y", "x").toPandas()
    assert (out.lower <= out.fitted).all() and (out.fitted <= out.upper).all()
    slope, intercept = np.polyfit(out.x, out.y, 1)
    assert np.allclose(out.fitted, intercept + slope * out.x)


def test_study_logs_every_step_under_one_run_id(spark, small):
    import tempfile

    from barstack.plans.layers import Layers
    from barstack.plans.monthly import MonthlyStudy

    study = MonthlyStudy(spark, small, Layers(tempfile.mkdtemp(prefix="study-")))
    brief = study.run().collect()
    log = study.run_log.entries().collect()
    assert {r.run_id for r in log} == {study.run_log.run_id}
    steps = {r.step_name: r for r in log}
    assert {"load_raw_files", "reshape_production", "profile_raw", "clean_prices", "indicator_monthly",
            "monthly_market_fact", "overlap_window", "market_signals", "hypothesis_tests", "recommendations"} <= set(steps)
    assert steps["clean_prices"].rows_out == study.clean_prices().count()
    assert steps["hypothesis_tests"].rows_out == 6 and steps["hypothesis_tests"].status == "OK"
    assert steps["profile_raw"].status == "OK"
    sections = [r.section for r in brief]
    assert sections[:2] == ["CONTEXT", "KPI"] and sections.count("FINDING") == 6 and sections.count("RECOMMENDATION") == 6


def test_hypothesis_suite_matches_brute_force(spark, medium):
    import math

    from barstack.plans import monthly

    study = monthly.study(spark, medium)
    sig = study.signals().toPandas()
    ann = study.annual_supply().toPandas()
    got = {r.hypothesis_id: r for r in study.hypotheses().collect()}

    def p_of(t):
        return None if t is None else math.erfc(abs(t) / math.sqrt(2))

    def welch(a, b):
        na, nb = len(a), len(b)
        if na < 2 or nb < 2:
            return na, nb, None
        ma, mb = sum(a) / na, sum(b) / nb
        va = sum((x - ma) ** 2 for x in a) / (na - 1)
        vb = sum((x - mb) ** 2 for x in b) / (nb - 1)
        se = math.sqrt(va / na + vb / nb)
        return na, nb, (ma - mb) / se if se > 0 else None

    def slope(y, x):
        n = len(y)
        mx, my = sum(x) / n, sum(y) / n
        sxx = sum((v - mx) ** 2 for v in x)
        syy = sum((v - my) ** 2 for v in y)
        sxy = sum((u - mx) * (v - my) for u, v in zip(x, y))
        r = sxy / math.sqrt(sxx * syy)
        return n, r * math.sqrt((n - 2) / (1 - r * r))

    y = sig["a_return_pct"]
    ok = y.notna()
    usd, infl, reg = sig["usd_change_pct"], sig["inflation_yoy_pct"], sig["vix_regime"]
    m = infl[ok & infl.notna()].mean()
    cases = {
        "H1": welch(list(y[ok & (usd < 0)]), list(y[ok & (usd >= 0)])),
        "H2": welch(list(y[ok & (infl >= m)]), list(y[ok & (infl < m)])),
        "H4": welch(list(y[ok & (reg == "stressed")]), list(y[ok & (reg == "calm")])),
    }
    ya, pc = ann["return_yoy_pct"], ann["production_change"]
    cases["H3"] = welch(list(ya[ya.notna() & (pc < 0)]), list(ya[ya.notna() & (pc > 0)]))
    for hid, (na, nb, t) in cases.items():
        r = got[hid]
        assert (r.n_a, r.n_b) == (na, nb), hid
        if t is None:
            assert r.test_statistic is None
        else:
            assert abs(r.test_statistic - t) < 1e-3 and abs(r.p_value - p_of(t)) < 1e-3, hid
    for hid, col in (("H5", "vix_change"), ("H6", "usd_change_pct")):
        both = ok & sig[col].notna()
        n, t = slope(list(y[both]), list(sig[col][both]))
        assert got[hid].n_a == n and got[hid].n_b is None
        assert abs(got[hid].test_statistic - t) < 1e-3 and abs(got[hid].p_value - p_of(t)) < 1e-3
        assert got[hid].min_n == n
